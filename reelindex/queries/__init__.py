"""Predefined jobs and reports over a folder of Parquet tables.

Every query is a function of ``(spark, data_dir)`` that returns a DataFrame. Queries that write
use a fresh folder in the shared workspace and leave ``data_dir`` untouched. Where the result can
be expressed in SQL, a ``*_SQL`` constant next to the query holds the DuckDB equivalent, and the
tests compare the two.
"""
