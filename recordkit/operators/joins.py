"""Semi-join and anti-join: keep left rows by whether their key occurs on the right side.

Left duplicates survive, right duplicates never multiply rows, only left columns are
returned. The right side's distinct key set is broadcast only after its size has been
estimated and found below a bound; beyond the bound the join is a shuffle join, where
adaptive execution splits left partitions swollen by a hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A broadcast key set is shipped to every executor and held in memory there.
DEFAULT_MAX_BROADCAST_BYTES = 64 * 1024 * 1024
_BYTES_PER_ROW_OVERHEAD = 48


def distinct_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """The set of key values of ``df``: the build side of a semi-join."""
    return df.select(*keys).distinct()


def key_set_bytes(df: DataFrame, keys: list[str] | None = None) -> int:
    """Approximate in-memory size of the distinct keys of ``df``.

    One aggregation that shuffles a fixed-size summary per task, never the keys: the
    number of distinct keys from a sketch, times the longest key.
    """
    keys = keys or df.columns
    size_expr = sum(
        (F.coalesce(F.octet_length(F.col(c).cast("string")), F.lit(0)) for c in keys), F.lit(0)
    )
    row = df.agg(
        F.approx_count_distinct(F.xxhash64(*keys), 0.02).alias("n"), F.max(size_expr).alias("b")
    ).first()
    return int(row["n"] or 0) * (int(row["b"] or 0) + _BYTES_PER_ROW_OVERHEAD)


def _keep(left: DataFrame, right: DataFrame, on: list[str] | str, how: str,
          broadcast: bool | None, max_broadcast_bytes: int) -> DataFrame:
    on = [on] if isinstance(on, str) else list(on)
    keys = right.select(*on)
    if broadcast is None and not right.isStreaming:
        broadcast = key_set_bytes(keys) <= max_broadcast_bytes
    if broadcast:
        joined = left.join(F.broadcast(distinct_keys(keys, on)), on=on, how=how)
    else:
        # Both sides reach the join straight from their shuffles, so adaptive execution
        # can split a left partition swollen by a hot key (repeated right keys do not
        # matter here, so they need no aggregation first).
        joined = left.join(keys, on=on, how=how)
    return joined.select(*[left[c] for c in left.columns])


def semi_join(
    left: DataFrame,
    right: DataFrame,
    on: list[str] | str,
    broadcast: bool | None = None,
    max_broadcast_bytes: int = DEFAULT_MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Left rows whose ``on`` key equals a key of ``right``, byte for byte.

    ``broadcast=None`` estimates the distinct key set and broadcasts it only when it is
    at most ``max_broadcast_bytes``; ``True``/``False`` force the choice.
    """
    return _keep(left, right, on, "left_semi", broadcast, max_broadcast_bytes)


def anti_join(
    left: DataFrame,
    right: DataFrame,
    on: list[str] | str,
    broadcast: bool | None = None,
    max_broadcast_bytes: int = DEFAULT_MAX_BROADCAST_BYTES,
) -> DataFrame:
    """The complement of :func:`semi_join`: left rows whose key is NULL or equals no key
    of ``right``."""
    return _keep(left, right, on, "left_anti", broadcast, max_broadcast_bytes)
