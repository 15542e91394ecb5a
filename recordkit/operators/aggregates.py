"""Keyed and global aggregations: word count, integer mean, sorted value lists.

All of them aggregate partially on the map side before the shuffle, so a key holding a
large share of the rows costs one partial row per task, not one row per record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordkit.operators.tokens import explode_tokens, filter_numeric_tokens


def word_count(
    df: DataFrame, col: str, sep: str = " ", by: list[str] | None = None
) -> DataFrame:
    """Occurrences of every ``sep``-separated token: [*by, word, count]."""
    by = list(by or [])
    tokens = explode_tokens(df, col, sep, keep=by, token_col="word")
    return tokens.groupBy(*by, "word").agg(F.count(F.lit(1)).alias("count"))


def truncated_mean(total: str, n: str) -> Column:
    """``total div n``: integer division truncated toward zero, exact in 64 bits.

    Not ``avg``, which is floating point, and not a decimal division, which rounds.
    """
    return F.expr(f"`{total}` div `{n}`")


def mean_stats(number: Column) -> list[Column]:
    """[total, n] aggregate expressions over an int column, summed in 64 bits."""
    return [
        F.sum(number.cast("bigint")).alias("total"),
        F.count(number).alias("n"),
    ]


def numeric_mean(
    df: DataFrame, col: str, sep: str = ",", by: list[str] | None = None
) -> DataFrame:
    """Integer mean of digit-only tokens: [*by, total, n, mean].

    Only tokens of ASCII digits count ('007' is 7; signs, points, spaces and letters do
    not). With no counted token a group has no row; globally, the result is empty.
    """
    by = list(by or [])
    numbers = filter_numeric_tokens(explode_tokens(df, col, sep, keep=by))
    grouped = numbers.groupBy(*by) if by else numbers
    stats = grouped.agg(*mean_stats(F.col("number")))
    return stats.where(F.col("n") > 0).select(
        *by, "total", "n", truncated_mean("total", "n").alias("mean")
    )


def sorted_values_per_group(
    df: DataFrame, keys: list[str], value: str, ascending: bool = True, values_col: str = "values",
    expand: bool = True,
) -> DataFrame:
    """Each group's values in order, duplicates kept: [*keys, values].

    Values are first counted per (group, value) on the map side, so the shuffle carries
    one row per distinct value, not one per record. Only the final projection expands
    the counts into the list, and a group's list must fit in one array (fewer than 2^31
    elements). With ``expand=False`` the list stays in run-length form, an ordered array
    of (v, n) pairs whose size is the number of distinct values, for groups too large to
    expand.
    """
    counted = (
        df.where(F.col(value).isNotNull())
        .groupBy(*keys, value)
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    pairs = counted.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct(F.col(value).alias("v"), F.col("_n").alias("n"))),
                     asc=ascending).alias("_pairs")
    )
    if not expand:
        return pairs.select(*keys, F.col("_pairs").alias(values_col))
    expanded = F.flatten(
        F.transform("_pairs", lambda p: F.array_repeat(p["v"], p["n"].cast("int")))
    )
    return pairs.select(*keys, expanded.alias(values_col))


def score_stats(df: DataFrame, keys: list[str], value: str = "score") -> DataFrame:
    """[*keys, n, total, mean, min_<value>, max_<value>] per group."""
    v = F.col(value)
    return df.groupBy(*keys).agg(
        F.count(v).alias("n"),
        F.sum(v.cast("bigint")).alias("total"),
        F.min(v).alias(f"min_{value}"),
        F.max(v).alias(f"max_{value}"),
    ).select(
        *keys, "n", "total", truncated_mean("total", "n").alias("mean"),
        f"min_{value}", f"max_{value}",
    )
