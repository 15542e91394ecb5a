"""Queries over the delivered tables, each a function of (spark, folder).

``folder`` holds the tables as ``<folder>/<name>.parquet``. Where a query's result can be
stated in SQL, the SQL sits beside it as a ``*_SQL`` constant for DuckDB over the same
tables.
"""
