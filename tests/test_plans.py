"""The physical plans have the shape the operators are designed for."""

import contextlib
import io
import os
import re

from recordkit.plans import jobs, records, words
from recordkit.operators import numeric_mean, secondary_sort, word_count
from recordkit.sources.tables import read_table
from tests.conftest import data_dir

FOLDER_NAME = "sf0.01"


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def folder():
    return os.path.join(data_dir(), FOLDER_NAME)


def test_word_count_aggregates_partially_without_python(spark):
    plan = plan_of(word_count(read_table(spark, folder(), "word_lines"), "line"))
    assert "partial_count" in plan
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "ReadSchema: struct<line:string>" in plan


def test_numeric_mean_is_one_partial_then_final_aggregate(spark):
    plan = plan_of(numeric_mean(read_table(spark, folder(), "number_lines"), "line"))
    assert "partial_sum" in plan and "partial_count" in plan
    assert "Python" not in plan


def test_secondary_sort_has_one_exchange(spark):
    accepted = jobs.accepted_grade_lines(read_table(spark, folder(), "grade_lines"))
    plan = plan_of(secondary_sort(accepted, "student_id", ["score"]))
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.M)) == 1


def test_filters_and_columns_reach_the_scan(spark):
    plan = plan_of(records.grade_rejects_by_file(spark, folder()))
    assert "ReadSchema: struct<file_name:string,line:string>" in plan
    plan = plan_of(words.word_count_per_file(spark, folder()))
    assert "ReadSchema: struct<file_name:string,line:string>" in plan


def test_shuffled_semi_join_splits_a_hot_key(spark):
    """A key holding a third of the left rows is split across tasks by adaptive execution."""
    from pyspark.sql import functions as F

    from recordkit.operators import semi_join

    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    }
    saved = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        left = spark.range(300_000).select(
            F.when(F.col("id") % 3 == 0, F.lit("hot"))
            .otherwise((F.col("id") % 5000).cast("string")).alias("k"),
            "id",
        )
        right = spark.range(2000).select(F.col("id").cast("string").alias("k")).union(
            spark.createDataFrame([("hot",), ("hot",)], "k string")
        )
        joined = semi_join(left, right, "k", broadcast=False)
        assert len(joined.collect()) == 100_000 + 200_000 * 2000 // 5000
        assert "SortMergeJoin(skew=true)" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_lines_are_dealt_out_before_they_are_sorted(spark):
    rows = spark.range(10).selectExpr("id AS line_id", "id AS arrived_at", "string(id) AS name")
    steps = re.findall(r"^\(\d+\) (\w+)", plan_of(records.once_per_line(rows, rows)), re.M)
    assert steps.count("Exchange") == 1
    assert steps.index("Exchange") < steps.index("Sort") < steps.index("SortAggregate")


def test_tasks_that_find_first_deliveries_grow_with_the_lines(spark, monkeypatch):
    monkeypatch.setattr(records, "TASK_LINES", 100)
    rows = spark.range(5000).selectExpr("id AS line_id", "id AS arrived_at", "string(id) AS name")
    assert records.once_per_line(rows, rows).rdd.getNumPartitions() == 50
