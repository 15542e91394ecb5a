"""Laws that must hold for any input, on generated lines (nulls, tabs, CRs and signs)."""

import re
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from recordkit.functions.fields import split_fields, strict_int
from recordkit.operators import (
    bottom_n_per_group,
    filter_well_formed,
    malformed_rows,
    numeric_mean,
    project_fields,
    semi_join,
    sorted_values_per_group,
    word_count,
)
from recordkit.plans.records import GRADE_SPEC

LINES = st.lists(
    st.one_of(st.none(), st.text(alphabet="ab1 \t,+-9\r中", max_size=12)), max_size=30
)
SETTINGS = settings(max_examples=20, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def model_split(s, sep):
    """Fields as the line format defines them: trailing empty fields dropped."""
    if s is None:
        return []
    if s == "":
        return [""]
    parts = s.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def model_int(s):
    if s is None or not re.fullmatch(r"[+-]?[0-9]+", s, re.ASCII):
        return None
    v = int(s)
    return v if -2**31 <= v < 2**31 else None


def frame(spark, lines):
    return spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "line_id long, line string")


@SETTINGS
@given(lines=LINES)
def test_split_and_parse_match_the_model(spark, lines):
    df = frame(spark, lines)
    rows = df.select("line_id", split_fields("line", "\t").alias("t"), split_fields("line", " ").alias("s"),
                     strict_int(F.get(split_fields("line", "\t"), 0)).alias("v")).collect()
    for r in rows:
        line = lines[r["line_id"]]
        assert r["t"] == model_split(line, "\t")
        assert r["s"] == model_split(line, " ")
        first = (model_split(line, "\t") or [None])[0]
        assert r["v"] == model_int(first)


@SETTINGS
@given(lines=LINES)
def test_counts_sum_to_tokens_and_survive_repartitioning(spark, lines):
    df = frame(spark, lines)
    counts = {r["word"]: r["count"] for r in word_count(df, "line").collect()}
    want = Counter(t for s in lines for t in model_split(s, " "))
    assert counts == dict(want)
    again = {r["word"]: r["count"] for r in word_count(df.repartition(3), "line").collect()}
    assert again == counts


@SETTINGS
@given(lines=LINES)
def test_validation_partitions_the_input(spark, lines):
    df = frame(spark, lines)
    kept = {r["line_id"] for r in filter_well_formed(df, "line", 4).collect()}
    bad = {r["line_id"]: r["n_fields"] for r in malformed_rows(df, "line", 4).collect()}
    assert kept.isdisjoint(bad) and kept | set(bad) == set(range(len(lines)))
    for i, n in bad.items():
        assert n == len(model_split(lines[i], "\t")) != 4


@SETTINGS
@given(left=LINES, right=LINES)
def test_semi_join_ignores_right_duplicates(spark, left, right):
    lf, rf = frame(spark, left), frame(spark, right).select(F.col("line").alias("k"))
    lk = lf.select("line_id", F.col("line").alias("k"))
    once = sorted(r["line_id"] for r in semi_join(lk, rf, "k").collect())
    twice = sorted(r["line_id"] for r in semi_join(lk, rf.unionAll(rf), "k", broadcast=False).collect())
    keys = {s for s in right if s is not None}
    assert once == twice == sorted(i for i, s in enumerate(left) if s in keys)


@SETTINGS
@given(scores=st.lists(st.tuples(st.sampled_from(["A", "B", "c "]), st.integers(-5, 105)), max_size=40))
def test_bottom_five_is_a_prefix_of_the_sorted_list(spark, scores):
    lines = [f"s\tn\t{c}\t{v:+d}" for c, v in scores]
    records = project_fields(frame(spark, lines), "line", GRADE_SPEC, min_fields=4)
    lists = {r[0]: r[1] for r in sorted_values_per_group(records, ["class_name"], "score").collect()}
    bottom = {r[0]: [v for v in r[1:] if v is not None]
              for r in bottom_n_per_group(records, ["class_name"], "score").collect()}
    assert set(lists) == set(bottom) == {c for c, _ in scores}
    for c, values in lists.items():
        assert values == sorted(v for k, v in scores if k == c)
        assert bottom[c] == values[:5]


@SETTINGS
@given(lines=st.lists(st.text(alphabet="0123,a- .", max_size=10), max_size=20))
def test_numeric_mean_matches_the_model(spark, lines):
    nums = [int(t) for s in lines for t in model_split(s, ",") if re.fullmatch(r"[0-9]+", t)]
    got = [tuple(r) for r in numeric_mean(frame(spark, lines), "line").collect()]
    assert got == ([(sum(nums), len(nums), sum(nums) // len(nums))] if nums else [])


def model_hash(s):
    h = 0
    data = s.encode("utf-16-be", "surrogatepass")
    for i in range(0, len(data), 2):
        h = (31 * h + int.from_bytes(data[i:i + 2], "big")) % (1 << 32)
    return h & 0x7FFFFFFF


@SETTINGS
@given(keys=st.lists(st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=24),
                     min_size=1, max_size=30))
def test_string_hash_matches_utf16_model(spark, keys):
    from recordkit.functions.hashing import string_hash31

    df = spark.createDataFrame([(i, k) for i, k in enumerate(keys)], "i int, k string")
    for r in df.select("i", string_hash31("k").alias("h")).collect():
        assert r["h"] == model_hash(keys[r["i"]])


def model_lines(text):
    if not text:
        return []
    body = re.sub(r"(\r\n|\r|\n)\Z", "", text)
    return re.split(r"\r\n|\r|\n", body)
