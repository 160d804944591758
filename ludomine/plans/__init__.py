"""Catalogue analyses, composed from the operators.

Functions that take `(spark, data_dir)` are standalone queries over a directory of Parquet tables. The
others take DataFrames and are shared with the jobs. `sql/` contains DuckDB reference implementations
of many of the queries for independent validation.
"""
