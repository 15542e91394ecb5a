"""Incremental grade ingest: any order of loads equals one load. Rows are made up for the tests."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from recordkit.plans import ingest

SCHEMA = ("line_id long, file_name string, line_no int, line string, "
          "written_at timestamp_ntz, arrived_at timestamp_ntz")
W = datetime(2026, 9, 1)
SEPTEMBER, LATE_SEPTEMBER, OCTOBER = datetime(2026, 9, 2), datetime(2026, 9, 20), datetime(2026, 10, 5)
ROWS = [
    (1, "a", 1, "s1\tAl\tc1\t90", W, SEPTEMBER),
    (2, "a", 2, "s2\tBo\tc1\t+070", W, SEPTEMBER),
    (3, "a", 3, "s3\tCy\tc1", W, SEPTEMBER),
    (6, "d", 1, "s7\tGu\tc1\t3", W, LATE_SEPTEMBER),
    (7, "d", 2, "s8\tHa\tc1\tx", W, LATE_SEPTEMBER),
    (1, "a", 1, "s1\tAl\tc1\t90", W, OCTOBER),
    (2, "a", 2, "s2\tBo\tc1\t+070", W, OCTOBER),
    (3, "a", 3, "s3\tCy\tc1", W, OCTOBER),
    (5, "b", 2, "s5\tEd\tc2\t-1", W, datetime(2026, 10, 6)),
    (5_000_000, "c", 1, "s6\tFa\tc3\t100", W, datetime(2026, 11, 21)),
    (5_000_000, "c", 1, "s6\tFa\tc3\t100", W, datetime(2026, 11, 21)),
]


def state(spark, paths):
    return (sorted(tuple(r) for r in ingest.read_grade_table(spark, paths[0], paths[2]).collect()),
            sorted((r["line_id"], r["reason"], r["arrived_at"]) for r in
                   ingest.read_quarantine(spark, paths[1], paths[2]).collect()))


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


@pytest.fixture(scope="module")
def one_load(spark, lines, tmp_path_factory):
    paths = [str(tmp_path_factory.mktemp("once") / n) for n in ("t", "q", "c")]
    assert ingest.ingest_grade_lines(spark, lines, *paths) == [0, 1, 2]
    return state(spark, paths)


def test_one_load(one_load):
    table, rejects = one_load
    assert [(r[0], r[4], r[6]) for r in table] == [
        (1, 90, SEPTEMBER), (2, 70, SEPTEMBER), (5, -1, datetime(2026, 10, 6)),
        (6, 3, LATE_SEPTEMBER), (5_000_000, 100, datetime(2026, 11, 21))]
    assert rejects == [(3, "fields", SEPTEMBER), (3, "fields", OCTOBER), (7, "score", LATE_SEPTEMBER)]


@pytest.mark.parametrize("steps", [
    ["arrived_at < '2026-09-10'", "true"],  # the middle of a month, then the rest
    ["month(arrived_at) = 10", "month(arrived_at) = 9", "true"],  # October before September
])
def test_loads_in_any_order_equal_one_load(spark, lines, one_load, tmp_path, steps):
    paths = [str(tmp_path / n) for n in ("t", "q", "c")]
    for landed in steps:
        assert ingest.ingest_grade_lines(spark, lines.where(landed), *paths)
    assert state(spark, paths) == one_load
    assert ingest.ingest_grade_lines(spark, lines, *paths) == []
    assert state(spark, paths) == one_load


def test_a_batch_that_never_committed_is_not_read_and_is_replaced(spark, lines, one_load, tmp_path):
    paths = [str(tmp_path / n) for n in ("t", "q", "c")]
    ingest.ingest_grade_lines(spark, lines.where("month(arrived_at) = 9"), *paths)
    before = state(spark, paths)
    spark.read.parquet(f"{paths[0]}/batch=0").withColumn("name", F.lit("junk")).write.partitionBy("block").parquet(
        f"{paths[0]}/batch=1")
    assert state(spark, paths) == before
    ingest.ingest_grade_lines(spark, lines, *paths)
    assert state(spark, paths) == one_load


def test_a_batch_writes_one_file_per_block(spark, lines, tmp_path):
    paths = [str(tmp_path / n) for n in ("t", "q", "c")]
    ingest.ingest_grade_lines(spark, lines, *paths)
    files = spark.read.parquet(paths[0]).select("batch", "block", F.col("_metadata.file_path").alias("f")).distinct()
    assert files.groupBy("batch", "block").count().agg(F.max("count")).first()[0] == 1
    blocks = spark.createDataFrame([(0, 0)], "batch int, block bigint")
    plan = ingest._current_rows(spark, paths[0], blocks)._jdf.queryExecution().executedPlan().toString()
    assert "dynamicpruning" in plan


def test_replaced_blocks_are_not_opened(spark, tmp_path):
    paths = [str(tmp_path / n) for n in ("t", "q", "c")]

    def load(line_ids, month):
        rows = [(i, "a", 1, "s1\tAl\tc1\t90", W, datetime(2026, month, 2)) for i in line_ids]
        ingest.ingest_grade_lines(spark, spark.createDataFrame(rows, SCHEMA), *paths)

    load([1, 2_000_000], 9)
    load([2_000_001], 10)
    replaced, = (tmp_path / "t/batch=0/block=1").glob("*.parquet")
    replaced.write_bytes(b"damaged for this test")
    load([2], 11)
    assert {r[0] for r in state(spark, paths)[0]} == {1, 2, 2_000_000, 2_000_001}


def test_a_batch_scans_only_its_month(spark, lines, tmp_path):
    lines.write.parquet(str(tmp_path / "lines"))
    due = ingest._arrived_in(spark.read.parquet(str(tmp_path / "lines")), datetime(2026, 10, 1))
    assert {r["arrived_at"] for r in due.collect()} == {OCTOBER, datetime(2026, 10, 6)}
    assert "GreaterThanOrEqual(arrived_at,2026-10-01T00:00)" in due._jdf.queryExecution().executedPlan().toString()


def test_a_load_of_several_months_reads_the_lines_once(spark, lines, tmp_path):
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    counted = lines.coalesce(1).mapInArrow(count, lines.schema)
    assert ingest.ingest_grade_lines(spark, counted, *(str(tmp_path / n) for n in ("t", "q", "c"))) == [0, 1, 2]
    assert read.value == 2 * len(ROWS)  # once to find new deliveries, once to load them
