"""Readers and writers: tables, CSV, JSON lines, partitioned lake folders, JDBC."""
