"""Per-group top-n and bottom-n.

Ranking uses ``row_number() <= n`` over a window partitioned by the group, which Spark
plans with a partial ``WindowGroupLimit`` before the shuffle: each task forwards at most
``n`` rows per group, so a group holding a third of the data still costs ``n`` rows per
task after the map side. Ties take separate slots (not ``rank``/``dense_rank``).

The wide-slot operators first count each (group, value) in a hash aggregation, which
combines on the map side, and rank only distinct values: no task sorts raw records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_within_groups(
    df: DataFrame, keys: list[str], order: list[Column], n: int, rank_col: str = "rank"
) -> DataFrame:
    """The first ``n`` rows of each group in ``order``, with their 1-based rank."""
    if n < 1:
        raise ValueError("n must be positive")
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def n_per_group_from_counts(
    counts: DataFrame, keys: list[str], value: str, count_col: str, n: int = 5,
    descending: bool = True, prefix: str = "s",
) -> DataFrame:
    """Wide slots from (keys, value, count) rows: each group's ``n`` highest (or lowest)
    values, a value occurring c times filling min(c, n) consecutive slots.

    Only each group's ``n`` best distinct values are kept (a per-task group limit before
    the shuffle), so the slots never need the group's records themselves.
    """
    v = F.col(value)
    best = rank_within_groups(
        counts.where(v.isNotNull()), keys, [v.desc() if descending else v.asc()], n, "_rank"
    )
    pairs = best.groupBy(*keys).agg(
        F.sort_array(
            F.collect_list(F.struct(v.alias("v"), F.col(count_col).alias("c"))),
            asc=not descending,
        ).alias("_pairs")
    )
    repeated = F.transform(
        "_pairs", lambda p: F.array_repeat(p["v"], F.least(p["c"], F.lit(n)).cast("int"))
    )
    filled = pairs.select(*keys, F.slice(F.flatten(repeated), 1, n).alias("_vals"))
    return filled.select(*keys, *[F.get("_vals", i).alias(f"{prefix}{i + 1}") for i in range(n)])


def _n_per_group(
    df: DataFrame, keys: list[str], value: str, n: int, descending: bool, prefix: str
) -> DataFrame:
    counts = (
        df.where(F.col(value).isNotNull())
        .groupBy(*keys, value)
        .agg(F.count(F.lit(1)).alias("_count"))
    )
    return n_per_group_from_counts(counts, keys, value, "_count", n, descending, prefix)


def top_n_per_group(
    df: DataFrame, keys: list[str], value: str, n: int = 5, prefix: str = "s"
) -> DataFrame:
    """Each group's ``n`` highest values, descending, in one wide row.

    [*keys, s1..sn]; slots beyond the group's size are NULL; NULL values are ignored.
    """
    return _n_per_group(df, keys, value, n, True, prefix)


def bottom_n_per_group(
    df: DataFrame, keys: list[str], value: str, n: int = 5, prefix: str = "s"
) -> DataFrame:
    """Each group's ``n`` lowest values, ascending, in one wide row: [*keys, s1..sn]."""
    return _n_per_group(df, keys, value, n, False, prefix)


def places_within_groups(df: DataFrame, keys: list[str], value: str, place_col: str = "place",
                         size_col: str = "n_in_group") -> DataFrame:
    """[*keys, value, place_col, size_col]: the place that each value of a group takes in
    descending order, and the group's number of rows.

    Equal values share a place and the next one follows after as many rows: 95, 90, 90, 80
    take places 1, 2, 2, 4. Rows are first counted per group and value, so the running sums
    run over distinct values: a group with a tenth of all rows is never sorted whole.
    """
    counts = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    whole = Window.partitionBy(*keys)
    better = whole.orderBy(F.desc(value)).rowsBetween(Window.unboundedPreceding, -1)
    return counts.select(
        *keys, value, (F.coalesce(F.sum("_n").over(better), F.lit(0)) + 1).alias(place_col),
        F.sum("_n").over(whole).alias(size_col))
