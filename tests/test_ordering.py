"""Sharded and globally sorted outputs are checked on the files actually written."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from recordkit.functions.hashing import shard_of
from recordkit.plans import jobs
from recordkit.sources.tables import read_table
from tests.conftest import data_dir


def java_hash(s: str) -> int:
    h = 0
    data = s.encode("utf-16-be")
    for i in range(0, len(data), 2):
        h = (31 * h + int.from_bytes(data[i:i + 2], "big")) % (1 << 32)
    return h & 0x7FFFFFFF


def utf8_key(s: str) -> bytes:
    return s.encode("utf-8")


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_dir(), "sf0.01")


def test_string_hash_examples(spark):
    values = ["", "s1", "s2", "s10", "张三", "😀x", "Customer#000000123", "polygenelubricants",
              " 202400012345", "a\tb"]
    df = spark.createDataFrame([(v,) for v in values], "k string")
    got = {r["k"]: r["shard"] for r in df.select("k", shard_of("k", 1000003).alias("shard")).collect()}
    for v in values:
        assert got[v] == java_hash(v) % 1000003


def test_secondary_sort_shards_are_ordered_files(spark, tmp_path, folder):
    lines = read_table(spark, folder, "grade_lines")
    out = str(tmp_path / "sorted")
    run = jobs.run_secondary_sort(spark, lines, out, rejects_out=str(tmp_path / "rejects"))
    result = run.result.collect()
    for shard in (0, 1):
        files = [f for f in glob.glob(f"{out}/shard={shard}/part-*")]
        assert len(files) == 1
        with open(files[0], "rb") as fh:
            rows = [line.decode("utf-8").split("\t") for line in fh.read().split(b"\n")[:-1]]
        keys = [(utf8_key(r[0]), int(r[3])) for r in rows]
        assert keys == sorted(keys)
        assert all(java_hash(r[0]) % 2 == shard for r in rows)
        assert len(rows) == sum(1 for r in result if r["shard"] == shard)
    rejects = spark.read.parquet(str(tmp_path / "rejects"))
    assert rejects.count() + len(result) == lines.count()
    with pytest.raises(Exception):
        jobs.run_secondary_sort(spark, lines, out)


@pytest.mark.parametrize("job", [jobs.run_word_count, jobs.run_numeric_mean, jobs.run_secondary_sort,
                                 jobs.run_grade_sorted_single_output, jobs.run_class_top_five])
def test_jobs_compute_nothing_if_their_output_exists(spark, tmp_path, job):
    unreadable = spark.range(1).selectExpr("id AS line_id", "string(raise_error('computed')) AS line")
    (tmp_path / "out").mkdir()
    with pytest.raises(FileExistsError):
        job(spark, unreadable, str(tmp_path / "out"))


def test_single_output_positions_follow_the_written_order(spark, tmp_path, folder):
    lines = read_table(spark, folder, "grade_lines")
    out = str(tmp_path / "single")
    run = jobs.run_grade_sorted_single_output(spark, lines, out)
    rows = sorted(run.result.collect(), key=lambda r: r["pos"])
    assert [r["pos"] for r in rows] == list(range(1, len(rows) + 1))
    keys = [(utf8_key(r["student_id"]), r["score"]) for r in rows]
    assert keys == sorted(keys)
    written = []
    for part in sorted(glob.glob(f"{out}/part-*")):
        with open(part, "rb") as fh:
            written += [line.decode("utf-8").split("\t") for line in fh.read().split(b"\n")[:-1]]
    assert [(utf8_key(r[0]), int(r[3])) for r in written] == keys


def test_secondary_sort_in_parallel_ranges_keeps_each_shard_ordered(spark, tmp_path, folder):
    lines = read_table(spark, folder, "grade_lines")
    out = str(tmp_path / "ranges")
    run = jobs.run_secondary_sort(spark, lines, out, files_per_shard=4)
    total = 0
    for shard in (0, 1):
        parts = sorted(glob.glob(f"{out}/shard={shard}/part-*"))
        assert len(parts) > 1
        rows = []
        for part in parts:
            with open(part, "rb") as fh:
                rows += [line.decode("utf-8").split("\t") for line in fh.read().split(b"\n")[:-1]]
        keys = [(utf8_key(r[0]), int(r[3])) for r in rows]
        assert keys == sorted(keys)
        assert all(java_hash(r[0]) % 2 == shard for r in rows)
        total += len(rows)
    assert total == run.result.count()


def test_large_shards_are_sorted_in_ranges_and_written_as_one_file(spark, tmp_path, folder, monkeypatch):
    monkeypatch.setattr(jobs, "SORTED_ROWS", 1000)
    sorted_ranges = []
    write = jobs.write_sorted_ranges
    monkeypatch.setattr(jobs, "write_sorted_ranges", lambda df, *rest: sorted_ranges.append(df) or write(df, *rest))
    lines = read_table(spark, folder, "grade_lines")
    out = str(tmp_path / "sorted")
    result = jobs.run_secondary_sort(spark, lines, out, with_positions=True).result.collect()
    sizes = [r["count"] for r in sorted_ranges[0].groupBy(F.spark_partition_id()).count().collect()]
    assert max(sizes) < 3000 < len(result) / 2
    for shard in (0, 1):
        file, = glob.glob(f"{out}/shard={shard}/part-*")
        with open(file, "rb") as fh:
            rows = [line.decode("utf-8").split("\t") for line in fh.read().split(b"\n")[:-1]]
        keys = [(utf8_key(r[0]), int(r[3])) for r in rows]
        assert keys == sorted(keys)
        placed = sorted((r for r in result if r["shard"] == shard), key=lambda r: r["pos"])
        assert [r["pos"] for r in placed] == list(range(1, len(rows) + 1))
        assert [[r["student_id"], r["name"], r["class_name"], r["score_text"]] for r in placed] == rows


def test_shards_are_worked_out_once_for_the_files_and_the_result(spark, tmp_path):
    # Made up for this test.
    ids = ["s1", "s1", "", "a student id of more than sixteen characters", "😀x"]
    rejected = [None, "", "no fields but more than sixteen characters", "s2\tB\tc1\tx", "s2\tB\tc1\t1\tmore"]
    lines = [(None if i == 0 else i, f"{s}\tA\tc1\t+07") for i, s in enumerate(ids)] + [(9, r) for r in rejected]
    df = spark.createDataFrame(lines, "line_id long, line string")
    run = jobs.run_secondary_sort(spark, df, str(tmp_path / "out"), rejects_out=str(tmp_path / "rejects"))
    got = [tuple(r) for r in run.result.collect()]
    want = [(None if i == 0 else i, java_hash(s) % 2, s, "A", "c1", "+07", 7) for i, s in enumerate(ids)]
    assert sorted(got, key=str) == sorted(want, key=str)
    rejects = spark.read.parquet(str(tmp_path / "rejects"))
    assert {(r["line"], r["n_fields"], r["reason"]) for r in rejects.collect()} == {
        (None, 0, "fields"), ("", 1, "fields"), (rejected[2], 1, "fields"), (rejected[3], 4, "score"),
        (rejected[4], 5, "fields")}
    assert "ascii(" not in run.result._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("shards", [1, 2])
def test_secondary_sort_of_no_lines(spark, tmp_path, shards):
    none = spark.createDataFrame([], "line_id long, line string")
    assert jobs.run_secondary_sort(spark, none, str(tmp_path / "out"), shards=shards).result.count() == 0
    stored = spark.range(3).selectExpr("id AS line_id", "'x' AS line").where("false")
    assert jobs.run_secondary_sort(spark, stored, str(tmp_path / "out2"), shards=shards).result.count() == 0
