"""Small hand-made cases with known answers. All rows are invented for the tests."""

import os

import pytest
from pyspark.sql import functions as F

from recordkit.operators import (
    bottom_n_per_group,
    filter_well_formed,
    malformed_rows,
    numeric_mean,
    project_fields,
    sorted_values_per_group,
    top_n_per_group,
    word_count,
)
from recordkit.plans import jobs
from recordkit.plans.records import GRADE_SPEC
from recordkit.sources import (
    sink_delimited,
)


def write_lines(path, lines):
    with open(path, "wb") as fh:
        fh.write("\n".join(lines).encode("utf-8") + b"\n")
    return str(path)


def lines_df(spark, lines, col="line"):
    return spark.createDataFrame([(s,) for s in lines], f"{col} string")


def tabbed(rows):
    return [r.replace("|", "\t") for r in rows]


def test_word_count_null_line_gives_no_token(spark):
    df = lines_df(spark, [None, "a"])
    assert {r["word"]: r["count"] for r in word_count(df, "line").collect()} == {"a": 1}


@pytest.mark.parametrize(
    "lines,expected",
    [
        (["1,2,abc,中文", "007,-5,3.5, 4,+6", "１２,9,,"], [(19, 4, 4)]),
        (["a,b"], []),
        (["2147483647,2147483647"], [(4294967294, 2, 2147483647)]),
        (["12\r,3"], [(3, 1, 3)]),
    ],
)
def test_numeric_mean(spark, lines, expected):
    got = [tuple(r) for r in numeric_mean(lines_df(spark, lines), "line").collect()]
    assert got == expected


def test_numeric_mean_fails_beyond_32_bits(spark):
    with pytest.raises(Exception, match="32-bit"):
        numeric_mean(lines_df(spark, ["1,2147483648"]), "line").collect()


def test_well_formed_and_malformed_partition_the_input(spark):
    rows = tabbed(["s2|Bo|A|70", "s3|Cy|B", "s3|Cy|B|", "s3|Cy|B|1|x", "", "a||c|d", "|||"])
    df = lines_df(spark, rows + [None])
    kept = [r["line"] for r in filter_well_formed(df, "line").collect()]
    bad = [(r["line"], r["n_fields"]) for r in malformed_rows(df, "line").collect()]
    assert sorted(kept) == sorted(tabbed(["s2|Bo|A|70", "a||c|d"]))
    assert sorted(bad, key=str) == sorted(
        [(tabbed(["s3|Cy|B"])[0], 3), (tabbed(["s3|Cy|B|"])[0], 3),
         (tabbed(["s3|Cy|B|1|x"])[0], 5), ("", 1), ("\t\t\t", 0), (None, 0)], key=str)


def test_secondary_sort_golden(spark, tmp_path):
    rows = tabbed(["s2|Bo|A|70", "s1|Al|A|100", "s10|Eli|B|55", "s1|Al|A|9", "s2|Bo|A|-3",
                   "s1|Al|A|+080", "s3|Cy|B", "s3|Cy|B|", "s3|Cy|B|1|x", ""])
    df = lines_df(spark, rows).withColumn("line_id", F.monotonically_increasing_id())
    out = str(tmp_path / "out")
    jobs.run_secondary_sort(spark, df, out, rejects_out=str(tmp_path / "rej"))
    shards = {}
    for shard in (0, 1):
        [part] = [p for p in os.listdir(f"{out}/shard={shard}") if p.startswith("part-")]
        with open(f"{out}/shard={shard}/{part}", encoding="utf-8") as fh:
            shards[shard] = fh.read().splitlines()
    assert shards[0] == tabbed(["s1|Al|A|9", "s1|Al|A|+080", "s1|Al|A|100", "s10|Eli|B|55"])
    assert shards[1] == tabbed(["s2|Bo|A|-3", "s2|Bo|A|70"])
    rejects = spark.read.parquet(str(tmp_path / "rej")).select("line", "n_fields").collect()
    assert sorted(map(tuple, rejects)) == sorted(
        [(tabbed(["s3|Cy|B"])[0], 3), (tabbed(["s3|Cy|B|"])[0], 3),
         (tabbed(["s3|Cy|B|1|x"])[0], 5), ("", 1)])


SCORES = {"A": [90, 70, 100, 70, 9, 85, 60], "B": [5, 4, 3, 2, 1], "C": [50, 40]}


def score_records(spark):
    lines = [f"s{i}\tname\t{c}\t{v}" for c, vs in SCORES.items() for i, v in enumerate(vs)]
    return project_fields(lines_df(spark, lines), "line", GRADE_SPEC, min_fields=4)


def test_top_and_bottom_five(spark):
    records = score_records(spark)
    top = {r[0]: list(r[1:]) for r in top_n_per_group(records, ["class_name"], "score").collect()}
    bottom = {r[0]: list(r[1:]) for r in bottom_n_per_group(records, ["class_name"], "score").collect()}
    assert top == {"A": [100, 90, 85, 70, 70], "B": [5, 4, 3, 2, 1], "C": [50, 40, None, None, None]}
    assert bottom == {"A": [9, 60, 70, 70, 85], "B": [1, 2, 3, 4, 5], "C": [40, 50, None, None, None]}
    lists = {r[0]: r[1] for r in sorted_values_per_group(records, ["class_name"], "score").collect()}
    for c, vs in SCORES.items():
        assert lists[c] == sorted(vs)
        assert lists[c][:5] == [v for v in bottom[c] if v is not None]


@pytest.mark.parametrize("line", ["s1\tAl\tA", "s1\tAl\tA\t5.0", "s1\tAl\tA\t 5"])
def test_strict_projection_errors(spark, line):
    df = lines_df(spark, [line])
    assert project_fields(df, "line", GRADE_SPEC, min_fields=4, on_error="drop").collect() == []
    with pytest.raises(Exception, match="malformed record"):
        project_fields(df, "line", GRADE_SPEC, min_fields=4, on_error="fail").collect()


@pytest.fixture
def file_tree(tmp_path):
    root = tmp_path / "tree"
    (root / "sub").mkdir(parents=True)
    (root / "_hidden_dir").mkdir()
    files = {
        "a.txt": "s1\t张三\r\ns2\t李四\n".encode("utf-8"),
        "cr.txt": b"a\rb",
        "sub/bom.txt": b"\xef\xbb\xbfs1\n",
        "bad.txt": b"a\xffb",
        "empty.txt": b"",
        "_h.txt": b"x",
        ".x.crc": b"y",
        "_hidden_dir/in.txt": b"z",
    }
    for name, data in files.items():
        (root / name).write_bytes(data)
    return str(root)


def test_sink_refuses_existing_folder_and_unsafe_values(spark, tmp_path):
    df = spark.createDataFrame([("a", 1, None)], "x string, y int, z string")
    out = str(tmp_path / "out")
    sink_delimited(df, out)
    [part] = [p for p in os.listdir(out) if p.startswith("part-") and os.path.getsize(f"{out}/{p}")]
    with open(f"{out}/{part}", encoding="utf-8") as fh:
        assert fh.read() == "a\t1\t\n"
    with pytest.raises(Exception):
        sink_delimited(df, out)
    bad = spark.createDataFrame([("a\tb",)], "x string")
    with pytest.raises(Exception, match="separator or a line break"):
        sink_delimited(bad, str(tmp_path / "bad"))


def test_top_five_job_reports_exact_rejects(spark, tmp_path):
    lines = lines_df(spark, ["s1\tAl\tA\t90", "s2\tBo\tA\t90", "s3\tCy\tB\t1",
                             "bad", "s4\tDi\tB\t5.0", None])
    run = jobs.run_class_top_five(spark, lines, str(tmp_path / "top"))
    assert run.metrics == {"lines_read": 6, "lines_rejected": 3}
    assert sorted(tuple(r) for r in run.result.collect()) == [
        ("A", 90, 90, None, None, None), ("B", 1, None, None, None, None)]


def test_sorted_values_in_run_length_form(spark):
    records = score_records(spark)
    runs = {r[0]: [(p["v"], p["n"]) for p in r[1]]
            for r in sorted_values_per_group(records, ["class_name"], "score", expand=False).collect()}
    assert runs["A"] == [(9, 1), (60, 1), (70, 2), (85, 1), (90, 1), (100, 1)]
    assert runs["C"] == [(40, 1), (50, 1)]
