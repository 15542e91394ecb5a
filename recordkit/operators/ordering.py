"""Sharded, sorted output: reproducible shards, each ordered by a composite key."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordkit.functions.fields import join_fields
from recordkit.functions.hashing import shard_of

_PARTITION_ID_SHIFT = 1 << 33  # monotonically_increasing_id() = partition << 33 | row


def shard_by_key(df: DataFrame, key: str, n: int = 2, shard_col: str = "shard") -> DataFrame:
    """Add the reproducible shard of ``key`` (see recordkit.functions.hashing)."""
    return df.withColumn(shard_col, shard_of(key, n))


def secondary_sort(
    df: DataFrame,
    key: str,
    then_by: list[str | Column] | None = None,
    n: int = 2,
    shard_col: str = "shard",
    files_per_shard: int = 1,
    sharded: bool = False,
) -> DataFrame:
    """Rows laid out by shard, each shard sorted by ``key`` (binary string order) then
    ``then_by``, all ascending.

    With ``files_per_shard=1`` there are ``n`` partitions and partition i holds shard i:
    one exchange places every key in its shard's partition and a local sort orders it, so
    each shard is one task and one output file. For large inputs, ``files_per_shard=k``
    range-partitions on (shard, key, then_by) into ``n * k`` partitions sorted in
    parallel; written with ``partitionBy(shard)``, each shard folder then holds ordered
    part files whose concatenation in part-number order is the shard's order. With
    ``n=1`` the output is one global order from a parallel range-partitioned sort. The
    order is physical, so this must be the last step before a sink.

    With ``sharded``, ``shard_col`` already holds the shards of :func:`shard_by_key`.
    """
    then_by = list(then_by or [])
    if n == 1:
        return df.withColumn(shard_col, F.lit(0)).orderBy(key, *then_by)
    if not sharded:
        df = shard_by_key(df, key, n, shard_col)
    if files_per_shard > 1:
        return df.repartitionByRange(n * files_per_shard, shard_col, key, *then_by) \
            .sortWithinPartitions(shard_col, key, *then_by)
    return df.repartitionById(n, F.col(shard_col)).sortWithinPartitions(
        shard_col, key, *then_by
    )


def with_shard_positions(sorted_df: DataFrame, shard_col: str = "shard", pos_col: str = "pos") -> DataFrame:
    """Add each row's 1-based position within its shard, as produced by
    :func:`secondary_sort` with ``n > 1`` (partition index equals shard number)."""
    mono = F.monotonically_increasing_id()
    return sorted_df.withColumn(
        pos_col, mono - F.col(shard_col).cast("bigint") * F.lit(_PARTITION_ID_SHIFT) + 1
    )


def write_sharded_lines(
    sorted_df: DataFrame, path: str, cols: list[str], sep: str = "\t", shard_col: str = "shard"
) -> None:
    """Write each shard of a :func:`secondary_sort` result as one ordered text file,
    ``<path>/shard=<i>/part-....txt``. Fails if ``path`` exists."""
    lines = sorted_df.select(shard_col, join_fields(cols, sep).alias("value"))
    lines.write.mode("errorifexists").partitionBy(shard_col).text(path)


def write_sorted_ranges(
    sorted_df: DataFrame, path: str, cols: list[str], n: int, sep: str = "\t",
    shard_col: str = "shard", pos_col: str = "pos",
) -> DataFrame:
    """Write a :func:`secondary_sort` result of several ranges per shard as one ordered text
    file per shard, like :func:`write_sharded_lines`; returns its rows with their 1-based
    position in the shard.

    The sorted ranges are stored first. One task per shard then reads them one after the
    other and holds no more than a row at a time.
    """
    stored = sorted_df.checkpoint(eager=True)
    shards = [stored.where(F.col(shard_col) == i).coalesce(1).withColumn(pos_col, F.monotonically_increasing_id() + 1)
              for i in range(n)]
    for i, rows in enumerate(shards):
        rows.select(join_fields(cols, sep).alias("value")).write.mode("errorifexists").text(f"{path}/{shard_col}={i}")
    return reduce(DataFrame.unionByName, shards)
