"""Token operators: one row per separated token, and digit-only token filtering."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordkit.functions.fields import digits_value, is_digits, split_fields


def explode_tokens(
    df: DataFrame,
    col: str,
    sep: str = " ",
    keep: list[str] | None = None,
    token_col: str = "token",
    pos_col: str | None = None,
) -> DataFrame:
    """One row per token of ``col`` split at ``sep``.

    Tokens are exact: no trimming, case folding or punctuation removal. Leading and
    inner empty tokens are kept and trailing ones dropped, so an empty line gives one
    empty token and a line of only separators none. ``keep`` columns are carried along;
    ``pos_col`` adds the 1-based position of the token in its line.
    """
    keep = list(keep or [])
    parts = split_fields(col, sep)
    if pos_col is None:
        return df.select(*keep, F.explode(parts).alias(token_col))
    return df.select(*keep, F.posexplode(parts).alias("_pos", token_col)).select(
        *keep, (F.col("_pos") + 1).cast("int").alias(pos_col), token_col
    )


def filter_numeric_tokens(df: DataFrame, col: str = "token", number_col: str = "number") -> DataFrame:
    """Keep tokens made only of ASCII digits and add their int value.

    '007' is 7; '-5', '+6', '3.5', ' 4' and full-width digits are dropped. A digit-only
    token beyond 2147483647 fails the query.
    """
    return df.where(is_digits(col)).withColumn(number_col, digits_value(col))
