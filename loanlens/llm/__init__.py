"""Operators that prepare text corpora for training language models.

Each module holds one operator: a function from DataFrames to DataFrames with
its parameters as arguments, and the job that applies it to a folder of tables
named ``<table>.parquet``. ``text``, ``lattice``, ``graph`` and ``storage`` are
shared by them.
"""
