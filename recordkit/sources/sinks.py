"""Writing delimited text output as part files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordkit.functions.fields import join_fields


def unsafe_value_check(cols: list[str], sep: str) -> Column:
    """An expression that fails the job on a value containing ``sep`` or a line break.

    The line format has no quoting or escaping, so such a value cannot be written.
    """
    bad = F.lit(False)
    for c in cols:
        s = F.col(c).cast("string")
        bad = bad | F.coalesce(
            F.instr(s, sep) > 0, F.lit(False)
        ) | F.coalesce(s.rlike(r"[\r\n]"), F.lit(False))
    return F.when(
        bad, F.raise_error(F.lit("value contains the separator or a line break; not writable"))
    )


def delimited_lines(df: DataFrame, cols: list[str] | None = None, sep: str = "\t",
                    strict: bool = True) -> DataFrame:
    """[value] lines made from ``cols`` joined by ``sep``; NULL is written as ''."""
    cols = list(cols or df.columns)
    line = join_fields(cols, sep)
    if strict:
        line = F.coalesce(unsafe_value_check(cols, sep).cast("string"), line)
    return df.select(line.alias("value"))


def sink_delimited(
    df: DataFrame,
    path: str,
    cols: list[str] | None = None,
    sep: str = "\t",
    mode: str = "errorifexists",
    strict: bool = True,
) -> None:
    """Write ``cols`` of ``df`` as ``sep``-joined text lines, one part file per task.

    Fails when ``path`` exists (``mode="errorifexists"``), and, with ``strict``, on any
    value holding the separator or a line break.
    """
    delimited_lines(df, cols, sep, strict).write.mode(mode).text(path)
