"""Numeric statistics over mixed comma-separated lines (``number_lines``).

Only tokens made of ASCII digits count: '007' is 7, while signs, points, exponents,
spaces, letters and full-width digits do not. A counted token above 2147483647 fails
the query rather than being skipped or wrapped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recordkit.operators.aggregates import numeric_mean
from recordkit.operators.tokens import explode_tokens, filter_numeric_tokens
from recordkit.plans.sql import tokens_sql
from recordkit.sources.tables import read_table

COMMA_SQL = "','"

# Digit-only tokens of number_lines with their value and position.
NUMERIC_TOKENS_SQL = f"""
SELECT line_id, CAST(token_no AS INTEGER) AS token_no, CAST(token AS INTEGER) AS number
FROM {tokens_sql('number_lines', 'line', COMMA_SQL, 'line_id, file_name,')}
WHERE regexp_full_match(token, '[0-9]+')
"""


def numeric_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """One row per digit-only token: [line_id, token_no, number]."""
    tokens = explode_tokens(read_table(spark, folder, "number_lines"), "line", ",",
                            keep=["line_id"], pos_col="token_no")
    return filter_numeric_tokens(tokens, "token").select("line_id", "token_no", "number")


def numeric_mean_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivered number file: sum, count and truncated mean of digit-only tokens."""
    return numeric_mean(read_table(spark, folder, "number_lines"), "line", ",",
                        by=["file_name"])


NUMERIC_MEAN_PER_FILE_SQL = f"""
SELECT file_name, CAST(sum(v) AS BIGINT) AS total, count(*) AS n,
       CAST(sum(v) // count(*) AS BIGINT) AS mean
FROM (SELECT file_name, CAST(token AS INTEGER) AS v
      FROM {tokens_sql('number_lines', 'line', COMMA_SQL, 'file_name,')}
      WHERE regexp_full_match(token, '[0-9]+'))
GROUP BY file_name
"""

NUMERIC_MEAN_SQL = f"""
SELECT CAST(sum(v) AS BIGINT) AS total, count(*) AS n, CAST(sum(v) // count(*) AS BIGINT) AS mean
FROM (SELECT CAST(token AS INTEGER) AS v
      FROM {tokens_sql('number_lines', 'line', COMMA_SQL)}
      WHERE regexp_full_match(token, '[0-9]+'))
HAVING count(*) > 0
"""
