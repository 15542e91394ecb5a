"""The batch jobs: read delivered lines, compute, write tab-separated part files.

Every ``run_*`` function takes input DataFrames and output folders and returns a
:class:`JobRun`. Outputs are written with ``errorifexists``, so a job never overwrites
an earlier run. The ``(spark, folder)`` functions run a job on the tables in ``folder``
and write under the session's shared scratch folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import logging
import math

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from recordkit.functions.fields import field as field_at
from recordkit.functions.fields import join_fields, strict_int
from recordkit.operators.aggregates import numeric_mean, word_count
from recordkit.operators.joins import semi_join
from recordkit.operators.ordering import (
    secondary_sort,
    shard_by_key,
    with_shard_positions,
    write_sharded_lines,
    write_sorted_ranges,
)
from recordkit.operators.projection import project_fields, with_fields
from recordkit.operators.ranking import n_per_group_from_counts
from recordkit.operators.validation import reject_reason
from recordkit.plans.records import ROSTER_SPEC, key_rows, parse_grade_records
from recordkit.plans.runs import JobRun, require_new
from recordkit.plans.sql import (
    GRADE_FIELDS_CTE,
    fields_sql,
    residence_keys_cte,
    slots_sql,
    string_hash31_sql,
)
from recordkit.session import new_output_dir
from recordkit.sources.sinks import sink_delimited
from recordkit.sources.tables import materialize, read_table

log = logging.getLogger(__name__)

# Most rows of a shard that a single task sorts.
SORTED_ROWS = 1 << 20


# -- word count -------------------------------------------------------------------------

def run_word_count(spark: SparkSession, lines: DataFrame, out: str, col: str = "line") -> JobRun:
    """Count every space-separated token and write ``word<TAB>count`` lines to ``out``.

    Tokens may hold tabs or carriage returns; they are written as they are (the count is
    always the last field).
    """
    require_new(spark, out)
    counts = materialize(word_count(lines, col, " "), "word_count")
    sink_delimited(counts, out, ["word", "count"], strict=False)
    return JobRun(counts, out)


def word_count_job(spark: SparkSession, folder: str) -> DataFrame:
    """Word count over every delivered text line, written as tab-separated lines."""
    lines = read_table(spark, folder, "word_lines")
    return run_word_count(spark, lines, new_output_dir(spark, "word_count")).result


# -- numeric mean -----------------------------------------------------------------------

def run_numeric_mean(spark: SparkSession, lines: DataFrame, out: str, col: str = "line") -> JobRun:
    """Integer mean of digit-only comma-separated tokens, written as one line
    ``total<TAB>n<TAB>mean`` (no line when nothing counted)."""
    require_new(spark, out)
    stats = materialize(numeric_mean(lines, col, ","), "numeric_mean")
    sink_delimited(stats.coalesce(1), out, ["total", "n", "mean"])
    return JobRun(stats, out)


def numeric_mean_job(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric mean over every delivered number line."""
    lines = read_table(spark, folder, "number_lines")
    return run_numeric_mean(spark, lines, new_output_dir(spark, "numeric_mean")).result


# -- semi-join --------------------------------------------------------------------------

def run_roster_with_residence(
    spark: SparkSession, roster: DataFrame, residence: DataFrame, out: str
) -> JobRun:
    """Enrolment lines of students with a well-formed residence line, written as four
    tab-separated fields. The residence side may be of any size: its key set is
    broadcast only when measured small, otherwise both sides are shuffled."""
    require_new(spark, out)
    rows = project_fields(roster, "line", ROSTER_SPEC, keep=["line_id"], on_error="null")
    kept = semi_join(rows, key_rows(residence), "student_id")
    kept = materialize(kept, "roster_with_residence")
    sink_delimited(kept, out, list(ROSTER_SPEC), strict=False)
    return JobRun(kept, out)


def roster_with_residence_job(spark: SparkSession, folder: str) -> DataFrame:
    """Semi-join of enrolment lines with the students that have a residence line."""
    return run_roster_with_residence(
        spark, read_table(spark, folder, "roster_lines"),
        read_table(spark, folder, "residence_lines"),
        new_output_dir(spark, "roster_with_residence"),
    ).result


ROSTER_WITH_RESIDENCE_SQL = f"""
WITH {residence_keys_cte()}
SELECT line_id, f[1] AS student_id, f[2] AS name, f[3] AS course_id, f[4] AS class_name
FROM (SELECT line_id, {fields_sql('line')} AS f FROM roster_lines)
WHERE f[1] IN (SELECT student_id FROM residence_keys)
"""


# -- secondary sort ---------------------------------------------------------------------

def classified_grade_lines(lines: DataFrame) -> DataFrame:
    """[line_id, line, _f, reason]: the fields of every grade line and why the sort does
    not accept it (NULL if it does)."""
    staged = with_fields(lines, "line", keep=["line_id", "line"], name="_f")
    return staged.withColumn("reason", reject_reason(F.col("_f")))


def accepted_grade_lines(lines: DataFrame) -> DataFrame:
    """Grade lines with exactly four fields and a valid score, typed, with the score
    also kept as written (``score_text``, e.g. '+085')."""
    staged = with_fields(lines, "line", keep=["line_id"], name="_f")
    return staged.where(F.size("_f") == 4).select("line_id", *_typed_fields()).where(F.col("score").isNotNull())


def _typed_fields() -> list[Column]:
    return [
        field_at("_f", 0).alias("student_id"),
        field_at("_f", 1).alias("name"),
        field_at("_f", 2).alias("class_name"),
        field_at("_f", 3).alias("score_text"),
        strict_int(field_at("_f", 3)).alias("score"),
    ]


def _sharded_grade_lines(lines: DataFrame, shards: int) -> DataFrame:
    """[line_id, reason, n_fields, line] of every grade line, with the typed fields and the
    shard of accepted ones; only rejected ones keep their ``line``."""
    accepted = F.col("reason").isNull()
    judged = classified_grade_lines(lines).select(
        "line_id", "reason", F.size("_f").cast("int").alias("n_fields"),
        F.when(~accepted, F.col("line")).alias("line"), F.when(accepted, F.col("_f")).alias("_f"))
    typed = judged.select("line_id", "reason", "n_fields", "line", *_typed_fields())
    return shard_by_key(typed, "student_id", shards)


def run_secondary_sort(
    spark: SparkSession,
    lines: DataFrame,
    out: str,
    rejects_out: str | None = None,
    then_by: list[str] | tuple[str, ...] = ("score",),
    shards: int = 2,
    with_positions: bool = False,
    files_per_shard: int = 1,
) -> JobRun:
    """Split accepted grade lines into ``shards`` files by the reproducible id hash, each
    ordered by student id (binary) then ``then_by``; optionally write the rejects as a
    Parquet table and number each row within its shard (``pos``, 1-based).

    By default each shard is one file. Shards of more than ``SORTED_ROWS`` rows are sorted in
    parallel ranges first, so the task that writes a shard only reads them in order.
    ``files_per_shard`` > 1 sorts each shard in that many parallel ranges and writes that
    many ordered part files per shard (positions need one file per shard).
    """
    if with_positions and files_per_shard != 1:
        raise ValueError("positions are numbered within one file per shard")
    require_new(spark, out, rejects_out)
    # Each line is split, judged and given its shard once; the sort, the rejects and the
    # result read that.
    written_lines = Observation()
    classified = materialize(
        _sharded_grade_lines(lines, shards).observe(written_lines, F.count(F.lit(1)).alias("n")), "grade_lines")
    accepted = classified.where(F.col("reason").isNull()).drop("reason", "n_fields", "line")
    ranges = files_per_shard
    if shards > 1 and files_per_shard == 1:
        # Lines of a repeated task count twice, which gives more ranges and the same files.
        ranges = max(1, math.ceil(written_lines.get["n"] / (shards * SORTED_ROWS)))
    ordered = secondary_sort(accepted, "student_id", list(then_by), n=shards, files_per_shard=ranges,
                             sharded=True)
    written = ["student_id", "name", "class_name", "score_text"]
    if ranges > files_per_shard:
        ordered = write_sorted_ranges(ordered, out, written, shards)
    else:
        if with_positions:
            ordered = with_shard_positions(ordered)
        write_sharded_lines(ordered, out, written)
    if rejects_out is not None:
        rejected = classified.where(F.col("reason").isNotNull()).select(
            "line_id", "line", "n_fields", "reason")
        rejected.write.mode("errorifexists").parquet(rejects_out)
    cols = ["line_id", "shard", "student_id", "name", "class_name", "score_text", "score"]
    if with_positions:
        result = ordered.select(*cols, "pos")
    else:
        # The rows do not depend on their order, so reading them needs no sort.
        result = accepted.select(*cols)
    return JobRun(result, out, {"rejects": rejects_out})


def grade_secondary_sort_job(spark: SparkSession, folder: str) -> DataFrame:
    """The two-shard secondary sort of grade lines, with a rejects table."""
    out = new_output_dir(spark, "grade_secondary_sort")
    return run_secondary_sort(
        spark, read_table(spark, folder, "grade_lines"), out, rejects_out=out + "-rejects"
    ).result


def run_grade_sorted_single_output(spark: SparkSession, lines: DataFrame, out: str) -> JobRun:
    """All accepted grade lines in one global order by (student id, score), written as
    ordered part files, each row with its 1-based position in the whole output.

    The sort is a parallel range-partitioned sort. Positions come from the order
    actually produced: the sorted rows are checkpointed, each partition's row count is
    taken (one small row per partition), and a partition's offset is the count of all
    partitions before it.
    """
    require_new(spark, out)
    accepted = accepted_grade_lines(lines)
    ordered = accepted.orderBy("student_id", "score").checkpoint(eager=True)
    indexed = ordered.select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mono"),
    )
    sizes = indexed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(_all_rows_by("_part")) - F.col("_n")).alias("_offset"),
    )
    # One row per partition: a bounded broadcast.
    positioned = indexed.join(F.broadcast(offsets), "_part").select(
        "line_id", "student_id", "name", "class_name", "score_text", "score",
        (F.col("_offset") + F.col("_mono") - F.col("_part").cast("bigint") * F.lit(1 << 33) + 1)
        .alias("pos"),
    )
    sink_delimited(ordered, out, ["student_id", "name", "class_name", "score_text"],
                   strict=False)
    return JobRun(positioned, out)


def _all_rows_by(order_col: str):
    from pyspark.sql import Window

    return Window.orderBy(order_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def grade_sorted_single_output(spark: SparkSession, folder: str) -> DataFrame:
    """The secondary sort with one shard: one globally ordered output with positions."""
    return run_grade_sorted_single_output(
        spark, read_table(spark, folder, "grade_lines"),
        new_output_dir(spark, "grade_sorted_single_output"),
    ).result


GRADE_SECONDARY_SORT_SQL = f"""
WITH {GRADE_FIELDS_CTE}
SELECT line_id, CAST({string_hash31_sql('student_id')} % 2 AS INTEGER) AS shard,
       student_id, name, class_name, score_text, score
FROM grade_parsed WHERE n_fields = 4 AND score IS NOT NULL
"""


# -- top five and bottom five -------------------------------------------------------------

def _run_n_per_class(
    spark: SparkSession, lines: DataFrame, out: str, descending: bool, n: int = 5
) -> JobRun:
    """One pass over the lines counts every (class, score), with all rejected lines in
    one group; the slots and the exact reject count both come from those counts."""
    require_new(spark, out)
    name = "class_top_five" if descending else "class_bottom_five"
    staged = with_fields(lines, "line", keep=[], name="_f")
    score = strict_int(field_at("_f", 3))
    valid = (F.size("_f") >= 4) & score.isNotNull()
    counted = staged.select(
        valid.alias("valid"),
        F.when(valid, field_at("_f", 2)).alias("class_name"),
        F.when(valid, score).alias("score"),
    ).groupBy("valid", "class_name", "score").agg(F.count(F.lit(1)).alias("n"))
    counted = materialize(counted, f"{name}-counts")
    totals = {r["valid"]: r["n"] for r in counted.groupBy("valid").agg(F.sum("n").alias("n")).collect()}
    metrics = {"lines_read": sum(totals.values()), "lines_rejected": totals.get(False, 0)}
    slots = n_per_group_from_counts(counted.where("valid"), ["class_name"], "score", "n", n,
                                    descending, "s")
    slots = materialize(slots, name)
    log.info("per-class %s %d: %s", "top" if descending else "bottom", n, metrics)
    sink_delimited(slots, out, ["class_name"] + [f"s{i}" for i in range(1, n + 1)],
                   strict=False)
    return JobRun(slots, out, metrics)


def run_class_top_five(spark: SparkSession, lines: DataFrame, out: str) -> JobRun:
    """Each class's five highest scores, descending, one ``class<TAB>s1..s5`` line per
    class; ``metrics['lines_rejected']`` reports the lines that gave no score."""
    return _run_n_per_class(spark, lines, out, True)


def run_class_bottom_five(spark: SparkSession, lines: DataFrame, out: str) -> JobRun:
    """Each class's five lowest scores, ascending, one ``class<TAB>s1..s5`` line per
    class; ``metrics['lines_rejected']`` reports the lines that gave no score."""
    return _run_n_per_class(spark, lines, out, False)


def class_top_five_job(spark: SparkSession, folder: str) -> DataFrame:
    lines = read_table(spark, folder, "grade_lines")
    return run_class_top_five(spark, lines, new_output_dir(spark, "class_top_five")).result


def class_bottom_five_job(spark: SparkSession, folder: str) -> DataFrame:
    lines = read_table(spark, folder, "grade_lines")
    return run_class_bottom_five(spark, lines, new_output_dir(spark, "class_bottom_five")).result


CLASS_TOP_FIVE_SQL = f"WITH {GRADE_FIELDS_CTE}\n{slots_sql('grade_records', descending=True)}"
CLASS_BOTTOM_FIVE_SQL = f"WITH {GRADE_FIELDS_CTE}\n{slots_sql('grade_records', descending=False)}"


# -- export -----------------------------------------------------------------------------

def run_grade_records_export(spark: SparkSession, lines: DataFrame, out: str) -> JobRun:
    """Write typed grade records as ``student_id<TAB>name<TAB>class_name<TAB>score``
    part files. Fails if ``out`` exists or a value holds a tab or line break."""
    records = parse_grade_records(lines)
    cols = ["student_id", "name", "class_name", "score"]
    sink_delimited(records, out, cols, strict=True)
    result = records.select("line_id", join_fields(cols).alias("text"))
    return JobRun(result, out)


def grade_records_export(spark: SparkSession, folder: str) -> DataFrame:
    lines = read_table(spark, folder, "grade_lines")
    return run_grade_records_export(spark, lines, new_output_dir(spark, "grade_records")).result


GRADE_RECORDS_EXPORT_SQL = f"""
WITH {GRADE_FIELDS_CTE}
SELECT line_id, concat_ws(chr(9), student_id, name, class_name, CAST(score AS VARCHAR)) AS text
FROM grade_records
"""
