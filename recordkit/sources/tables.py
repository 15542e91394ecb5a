"""Reading the delivered tables.

The line tables (grade, roster, residence, word and number lines) hold one row per
delivered file line; ``doc_files`` holds whole files. Each table is one Parquet dataset
``<folder>/<name>.parquet``; column pruning and filters reach the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from recordkit.session import new_output_dir

LINE_TABLES = ("grade_lines", "roster_lines", "residence_lines", "word_lines", "number_lines")
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` stored under ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def read_if_exists(spark: SparkSession, path: str, kind: str = "parquet") -> DataFrame | None:
    """The table at ``path``; None if the path doesn't exist. Any other error, such as an
    unreadable or damaged table, is raised."""
    try:
        return spark.read.format(kind).load(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Within the block, Spark removes the shuffle files of a query when it ends.

    Otherwise they stay until the driver's garbage collector finds them unused, so that a job
    of many steps holds those of all steps on disk.
    """
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)


@contextmanager
def small_batches(spark: SparkSession, size: str = "4m") -> Iterator[None]:
    """Within the block, rows travel to Python workers in batches of about ``size``.

    An executor holds each batch several times over, in the JVM and in the worker, and by
    default a batch of whole texts may take 64 MB.
    """
    before = spark.conf.get(BATCH_BYTES, None)
    spark.conf.set(BATCH_BYTES, size)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(BATCH_BYTES)
        else:
            spark.conf.set(BATCH_BYTES, before)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as a Parquet table in the shared scratch folder and read it back.

    What reads it is computed from one result, and joins with it are planned by its real
    size: a small table is broadcast, and a hot key of a large one can be split.
    """
    path = new_output_dir(df.sparkSession, f"{name}-table")
    with shuffles_removed(df.sparkSession), small_batches(df.sparkSession):
        df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
