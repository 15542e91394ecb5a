"""Intermediate tables in the shared folder of the session.

A written table cuts the lineage, survives the loss of executors, and tells the planner
its real size, so that joins with it are planned by measurement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from recordkit.session import new_output_dir
from recordkit.sources.tables import shuffles_removed, small_batches


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to a new shared folder and read back."""
    spark = df.sparkSession
    path = new_output_dir(spark, name)
    with shuffles_removed(spark), small_batches(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
