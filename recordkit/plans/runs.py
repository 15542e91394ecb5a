"""What batch jobs share: their result, and a check of their outputs."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from recordkit.sources.tables import read_if_exists


@dataclass
class JobRun:
    """What a job produced: its result rows, where it wrote them, and its counters."""

    result: DataFrame
    output: str
    metrics: dict = field(default_factory=dict)


def require_new(spark: SparkSession, *outputs: str | None) -> None:
    """Fail before anything is computed if one of ``outputs`` exists."""
    for path in outputs:
        if path is not None and read_if_exists(spark, path, "text") is not None:
            raise FileExistsError(f"output folder exists: {path}")


def write_report(df: DataFrame, out: str) -> JobRun:
    """Write ``df`` as a Parquet table at ``out``, which must not exist, and read it back.

    Unlike delimited text, the table tells NULL from an empty string and keeps any value.
    """
    df.write.mode("errorifexists").parquet(out)
    return JobRun(df.sparkSession.read.parquet(out), out)
