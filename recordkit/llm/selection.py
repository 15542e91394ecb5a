"""Carry an operator's decisions back to the rows that it judged."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordkit.operators.joins import anti_join, semi_join


def _free_name(rows: DataFrame) -> str:
    """A column name that ``rows`` doesn't have."""
    return "_" * (1 + max(map(len, rows.columns), default=0))


def row_key(id_col: str, text_col: str) -> Column:
    """A 64-bit key of a row's id and text, also where either is NULL or the id repeats."""
    return F.xxhash64(F.col(id_col), F.col(text_col))


def without_rows(rows: DataFrame, rejected: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``rows`` except those whose key occurs in ``rejected.row_key``; columns unchanged."""
    key = _free_name(rows)
    keyed = rows.withColumn(key, row_key(id_col, text_col))
    return anti_join(keyed, rejected.select(F.col("row_key").alias(key)), key).drop(key)


def once_each(rows: DataFrame, repeated: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``rows`` with a single row left for every key in ``repeated.row_key``."""
    key = _free_name(rows)
    keyed = rows.withColumn(key, row_key(id_col, text_col))
    keys = repeated.select(F.col("row_key").alias(key))
    single = semi_join(keyed, keys, key).dropDuplicates([key])
    return anti_join(keyed, keys, key).unionByName(single).drop(key)
