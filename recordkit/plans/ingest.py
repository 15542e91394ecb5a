"""Incremental load of delivered grade lines into a typed grade table keyed by line_id.

A delivery is one file landing at one time: a pair of ``file_name`` and ``arrived_at``. Each
call loads the deliveries that no committed batch holds, whatever order or part of a month
they come in, one batch per arrival month. Each batch

* keeps the accepted lines (exactly four fields, a valid score) and merges them into the
  table, where every line_id keeps the row of its earliest accepted delivery;
* writes rejected lines with a reason to the quarantine;
* records its deliveries and the parts of the table that it wrote in the commit table, in
  one file, once both writes have succeeded.

The table is kept in blocks of line_ids. A batch reads and rewrites only the blocks that its
lines fall into (as ``batch=<n>/block=<b>``, one file each), and readers take every block from
the latest committed batch that wrote it. So a failed batch is never seen and its rerun
replaces its files, and the result equals a single load of all deliveries.
"""

from __future__ import annotations

import logging
from datetime import datetime, timedelta

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordkit.functions.fields import field, strict_int
from recordkit.operators.joins import anti_join, semi_join
from recordkit.operators.projection import with_fields
from recordkit.operators.validation import reject_reason
from recordkit.plans.sql import GRADE_FIELDS_CTE
from recordkit.session import new_output_dir
from recordkit.sources.tables import materialize, read_if_exists, read_table

log = logging.getLogger(__name__)

TARGET_COLUMNS = ["line_id", "student_id", "name", "class_name", "score", "written_at",
                  "first_arrived_at"]


def _classified(lines: DataFrame) -> DataFrame:
    staged = with_fields(lines, "line", name="_f")
    n = F.size("_f").cast("int")
    score = strict_int(field("_f", 3))
    reason = reject_reason(F.col("_f"))
    return staged.select(
        "line_id", "file_name", "line_no", "line", "written_at", "arrived_at",
        field("_f", 0).alias("student_id"), field("_f", 1).alias("name"),
        field("_f", 2).alias("class_name"), score.alias("score"),
        n.alias("n_fields"), reason.alias("reason"),
    )


# Line ids are grouped in blocks of this size; a batch reads and writes only its blocks.
ID_BLOCK = 1 << 20

COMMIT = "batch int, file_name string, arrived_at timestamp_ntz, block bigint"


def _block(col: str):
    return F.floor(F.col(col) / F.lit(ID_BLOCK)).cast("bigint").alias("block")


def _committed(spark: SparkSession, commits: str) -> DataFrame:
    found = read_if_exists(spark, commits)
    return spark.createDataFrame([], COMMIT) if found is None else found


def new_deliveries(lines: DataFrame, commits: DataFrame) -> DataFrame:
    """[file_name, arrived_at] of the deliveries in ``lines`` that no batch has committed."""
    return anti_join(lines.select("file_name", "arrived_at").distinct(),
                     commits.where("block is null"), ["file_name", "arrived_at"])


def _current_rows(spark: SparkSession, target: str, blocks: DataFrame) -> DataFrame | None:
    """Rows of the table in ``blocks`` ([batch, block]; one row per million line_ids, so it
    can be broadcast); the scan opens only those partitions.

    Batch and block are compared as one value: as two, the scan would also open blocks that a
    later batch has replaced.
    """
    table = read_if_exists(spark, target)
    if table is None:
        return None
    wanted = blocks.where("block > -9223372036854775808").select(F.struct("batch", "block").alias("part"))
    part = F.struct("batch", F.col("block").cast("bigint").alias("block"))
    return table.join(F.broadcast(wanted), part == F.col("part"))


def _latest_blocks(commits: DataFrame) -> DataFrame:
    return commits.where("block is not null").groupBy("block").agg(F.max("batch").alias("batch"))


def merge_batch(spark: SparkSession, batch_lines: DataFrame, batch: int, target: str,
                quarantine: str, commits: str) -> None:
    """Merge one batch of deliveries into ``target`` and ``quarantine``, and commit it."""
    classified = _classified(batch_lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rows = classified.where(F.col("reason").isNull()).select(
            *TARGET_COLUMNS[:-1], F.col("arrived_at").alias("first_arrived_at"))
        # Stored, as Spark doesn't limit a scan to partitions that it finds in cached rows.
        touched = materialize(rows.select(_block("line_id")).distinct(), "grade_blocks")
        latest = _latest_blocks(_committed(spark, commits))
        existing = _current_rows(spark, target, latest.join(F.broadcast(touched), "block"))
        if existing is not None:
            rows = rows.unionByName(existing.select(*TARGET_COLUMNS))
        # Dealt out by block before rows are combined, so that they are shuffled and sorted once.
        merged = rows.select("*", _block("line_id")).repartition("block").groupBy("block", "line_id").agg(
            F.min_by(F.struct(*TARGET_COLUMNS[1:]), F.col("first_arrived_at")).alias("_r")
        ).select("line_id", "_r.*", "block")
        merged.write.mode("overwrite").partitionBy("block").parquet(f"{target}/batch={batch}")
        classified.where(F.col("reason").isNotNull()).select(
            "line_id", "file_name", "line_no", "line", "n_fields", "reason", "arrived_at"
        ).write.mode("overwrite").parquet(f"{quarantine}/batch={batch}")
        done = classified.select("file_name", "arrived_at", F.lit(None).cast("bigint").alias("block")).distinct()
        done = done.unionByName(touched, allowMissingColumns=True).select(
            F.lit(batch).alias("batch"), "file_name", "arrived_at", "block")
        done.coalesce(1).write.mode("append").parquet(commits)
    finally:
        classified.unpersist()


def _arrived_in(rows: DataFrame, month: datetime) -> DataFrame:
    """``rows`` of one arrival month. As a range of times the condition reaches the scan, which
    skips all parts of a file outside of it."""
    following = (month.replace(day=1) + timedelta(days=32)).replace(day=1)
    start, end = (F.lit(t.isoformat(" ")).cast("timestamp_ntz") for t in (month, following))
    return rows.where((F.col("arrived_at") >= start) & (F.col("arrived_at") < end))


def _by_month(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """The lines of ``deliveries``, stored in a folder per arrival month, so that ``lines`` are
    read once for all batches."""
    path = new_output_dir(lines.sparkSession, "grade_months")
    due = semi_join(lines, deliveries, ["file_name", "arrived_at"])
    due = due.withColumn("arrival_month", F.trunc("arrived_at", "month"))
    due.write.partitionBy("arrival_month").parquet(path)
    return lines.sparkSession.read.schema(due.schema).parquet(path)


def ingest_grade_lines(spark: SparkSession, lines: DataFrame, target: str, quarantine: str,
                       commits: str) -> list[int]:
    """Load the deliveries of ``lines`` that aren't loaded yet; returns the batches written."""
    loaded = []
    fresh = new_deliveries(lines, _committed(spark, commits)).persist()
    try:
        # One small row per month reaches the driver.
        month = F.date_trunc("month", "arrived_at").cast("timestamp_ntz")
        months = [r["m"] for r in fresh.select(month.alias("m")).distinct().orderBy("m").collect()]
        stored = _by_month(lines, fresh) if len(months) > 1 else None
        for start in months:
            last = _committed(spark, commits).agg(F.max("batch")).first()[0]
            batch = 0 if last is None else last + 1
            if stored is None:
                due = semi_join(_arrived_in(lines, start), fresh, ["file_name", "arrived_at"])
            else:
                due = stored.where(F.col("arrival_month") == F.lit(start.date()))
            merge_batch(spark, due, batch, target, quarantine, commits)
            log.info("grade ingest: committed batch %s", batch)
            loaded.append(batch)
    finally:
        fresh.unpersist()
    return loaded


def read_grade_table(spark: SparkSession, target: str, commits: str) -> DataFrame:
    """The merged table as of the last committed batch."""
    rows = _current_rows(spark, target, _latest_blocks(_committed(spark, commits)))
    if rows is None:
        return spark.createDataFrame([], "line_id bigint, student_id string, name string, class_name string, "
                                         "score int, written_at timestamp_ntz, first_arrived_at timestamp_ntz")
    return rows.select(*TARGET_COLUMNS)


def read_quarantine(spark: SparkSession, quarantine: str, commits: str) -> DataFrame:
    """Rejected lines of all committed batches."""
    return semi_join(spark.read.parquet(quarantine), _committed(spark, commits), "batch").drop("batch")


def grade_ingest_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Load all delivered grade lines incrementally by arrival month; the merged table."""
    root = new_output_dir(spark, "grade_ingest")
    target, quarantine, commits = f"{root}/grades", f"{root}/quarantine", f"{root}/commits"
    ingest_grade_lines(spark, read_table(spark, folder, "grade_lines"), target, quarantine, commits)
    return read_grade_table(spark, target, commits)


GRADE_INGEST_MERGE_SQL = f"""
WITH {GRADE_FIELDS_CTE}
SELECT line_id, any_value(student_id) AS student_id, any_value(name) AS name,
       any_value(class_name) AS class_name, any_value(score) AS score,
       any_value(written_at) AS written_at, min(arrived_at) AS first_arrived_at
FROM grade_parsed WHERE n_fields = 4 AND score IS NOT NULL
GROUP BY line_id
"""
