"""Relational building blocks: aggregation, top-k, windows, joins, set operations, upserts."""
