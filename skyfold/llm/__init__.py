"""Operators that prepare text corpora for training language models.

Each module holds one operator and a `run_*` function that applies it to the tables of a data
folder. Nothing else in the library imports this package.
"""
