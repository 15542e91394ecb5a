"""Dated histories: what was valid when, from rows that each say "from this day on".

A history is reduced to one row per key and day first, so a key never has more rows than
there are days, however often its rows were reported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def last_of_each_day(rows: DataFrame, keys: list[str], day: str, order: list[str]) -> DataFrame:
    """``rows`` without the columns of ``order``, only the greatest in ``order`` left of those
    with equal keys and day: a later report corrects an earlier one."""
    values = [c for c in rows.columns if c not in (*keys, day, *order)]
    last = rows.groupBy(*keys, day).agg(F.max_by(F.struct(*values), F.struct(*order)).alias("_last"))
    return last.select(*keys, day, "_last.*")


def merged_periods(history: DataFrame, keys: list[str], day: str, start: str = "valid_from",
                   end: str = "valid_until") -> DataFrame:
    """[*keys, start, end, values]: successive days with equal values become one period.

    ``history`` has one row per key and day. A period ends where the next one of its key
    starts (NULL for the last), so periods neither overlap nor leave gaps; a return to
    earlier values starts a new one. NULL values are equal to each other.
    """
    values = [c for c in history.columns if c not in (*keys, day)]
    in_order = Window.partitionBy(*keys).orderBy(day)
    state = F.struct(*values)
    changes = history.withColumn("_before", F.lag(F.struct(state.alias("s"))).over(in_order)).where(
        F.col("_before").isNull() | ~F.col("_before.s").eqNullSafe(state))
    return changes.select(*keys, F.col(day).alias(start), F.lead(day).over(in_order).alias(end), *values)


def timelines(history: DataFrame, keys: list[str], day: str) -> DataFrame:
    """[*keys, timeline]: each key's rows of ``history``, one per day, as an array from the
    latest to the earliest."""
    values = [c for c in history.columns if c not in keys]
    rows = F.collect_list(F.struct(day, *[c for c in values if c != day]))
    return history.groupBy(*keys).agg(F.sort_array(rows, asc=False).alias("timeline"))


def as_of(rows: DataFrame, lines: DataFrame, keys: list[str], at: str) -> DataFrame:
    """``rows`` with what was valid at each row's ``at``: the fields of the latest entry of
    its key's timeline up to and including that day, NULL if there is none.

    ``lines`` comes from :func:`timelines`. Each row meets its key once, not each of its
    days. If ``lines`` is a stored table, adaptive execution can split the rows of a key
    that has very many.
    """
    entry = lines.schema["timeline"].dataType.elementType
    day = F.col(at)
    valid = F.get(F.filter("timeline", lambda e: e[entry.names[0]] <= day), 0)
    return rows.join(lines, keys, "left").select(*[rows[c] for c in rows.columns], *[
        valid[name].alias(name) for name in entry.names])
