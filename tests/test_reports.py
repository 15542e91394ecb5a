"""Laws and odd cases of the reporting jobs and of the operators beneath them."""

import itertools
import random
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from recordkit.operators.effects import adjusted_means
from recordkit.operators.history import as_of, last_of_each_day, merged_periods, timelines
from recordkit.operators.ranking import places_within_groups
from recordkit.operators.similar import one_edit_apart
from recordkit.plans import classes, deliveries, residence, students

LINE = "line_id bigint, file_name string, line_no int, line string, written_at timestamp_ntz, arrived_at timestamp_ntz"


def lines(spark, *texts, day=1, start=0, file="a"):
    """Delivered lines made up for the test, all written on one day."""
    at = datetime(2026, 9, day)
    return spark.createDataFrame(
        [(start + i, file, i + 1, text, at, at) for i, text in enumerate(texts)], LINE)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def distance(a, b):
    """Edit distance without swaps, by the textbook table."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_one_edit_apart_equals_brute_force(spark):
    alphabet = ["", "a", "é", "😀"]
    left = ["".join(c) for c in itertools.product(alphabet, repeat=3)]
    left = sorted(set(left)) + ["2024", " 2024", "x" * 300]
    right = sorted(set(left) | {"2042", "204", "x" * 299, "x" * 301 + "y"})
    found = one_edit_apart(spark.createDataFrame([(x,) for x in [*left, None]], "l string"),
                           spark.createDataFrame([(x,) for x in [*right, None]], "r string"), "l", "r")
    want = sorted((a, b) for a in left for b in right if abs(len(a) - len(b)) < 2 and distance(a, b) == 1)
    assert sorted(map(tuple, found.collect())) == want


def test_places_share_ties_and_skip_after_them(spark):
    df = spark.createDataFrame([("a", v) for v in (95, 90, 90, 80)] + [("b", 1)], "k string, v int")
    assert rows(places_within_groups(df, ["k"], "v")) == [
        ("a", 80, 4, 4), ("a", 90, 2, 4), ("a", 95, 1, 4), ("b", 1, 1, 1)]


def test_adjusted_means_equal_least_squares(spark):
    rng = random.Random(3)
    values = [(f"c{rng.randrange(12)}", f"s{rng.randrange(40)}", rng.randrange(-50, 101)) for _ in range(300)]
    values += [(f"d{i + j}", f"chain{i}", rng.randrange(100)) for i in range(9) for j in (0, 1, 1)]
    values += [("alone", "x", 3), ("alone", "x", 4), ("alone", "y", 4), ("", "z", 1), ("é", "z", 2)]
    keys, others = (sorted({v[i] for v in values}) for i in (0, 1))
    design = np.zeros((len(values), len(keys) + len(others)))
    for row, (k, o, _) in enumerate(values):
        design[row, keys.index(k)] = design[row, len(keys) + others.index(o)] = 1
    levels = np.linalg.lstsq(design, np.array([v[2] for v in values], float), rcond=None)[0]
    first = {k: "c0" if k[:1] == "c" else "d0" if k[:1] == "d" else "" if k in ("", "é") else k for k in keys}
    want = {}
    for k in keys:
        own = [v for v in values if v[0] == k]
        others_mean = np.mean([levels[len(keys) + others.index(o)] for c, o, _ in values if first[c] == first[k]])
        want[k] = (first[k], len(own), np.mean([v[2] for v in own]), levels[keys.index(k)] + others_mean)
    df = spark.createDataFrame([*values, (None, "s1", 5), ("c1", None, 5), ("c1", "s1", None)], "k string, o string, v int")
    found = {r[0]: tuple(r[1:]) for r in adjusted_means(df, "k", "o", "v").collect()}
    assert found.keys() == want.keys()
    for k in keys:
        assert found[k][:2] == want[k][:2] and found[k][2:] == pytest.approx(want[k][2:], abs=1e-8)
    assert found["alone"][2] == found["alone"][3]


def test_history_merges_corrects_and_looks_back(spark):
    d = lambda n: date(2026, 1, n)
    moves = spark.createDataFrame([
        ("s", d(1), "x", 1), ("s", d(3), "wrong", 1), ("s", d(3), "x", 2), ("s", d(5), "y", 1), ("s", d(7), "x", 1),
        ("t", d(2), None, 1), ("t", d(4), None, 1), ("t", d(6), "z", 1)], "k string, day date, place string, seen int")
    history = last_of_each_day(moves, ["k"], "day", ["seen"])
    assert rows(merged_periods(history, ["k"], "day")) == sorted([
        ("s", d(1), d(5), "x"), ("s", d(5), d(7), "y"), ("s", d(7), None, "x"), ("t", d(2), d(6), None), ("t", d(6), None, "z")],
        key=str)
    asked = spark.createDataFrame([(1, "s", d(4)), (2, "s", d(5)), (3, "t", d(1)), (4, "u", d(9)), (5, None, d(9)), (6, "s", None)],
                                  "id int, k string, at date")
    found = as_of(asked, timelines(history, ["k"], "day"), ["k"], "at").select("id", "day", "place")
    assert rows(found) == [(1, d(3), "x"), (2, d(5), "y"), (3, None, None), (4, None, None), (5, None, None), (6, None, None)]


def test_cities_add_up_and_missing_homes_count_under_empty_names(spark, tmp_path):
    grades = lines(spark, "s\tn\tc\t-7", "s\tn\tc\t0", "t\tn\tc\t9", "u\tn\tc\t1")
    homes = lines(spark, "s\tP\tA\td", "t\tP\t\td")
    found = rows(residence.run_region_scores(spark, grades, homes, str(tmp_path / "out")).result)
    assert found == sorted([("P", "A", 1, 2, -3), ("P", "", 1, 1, 9), ("", "", 1, 1, 1), ("P", None, 2, 3, 0), ("", None, 1, 1, 1),
                            (None, None, 3, 4, 0)], key=str)


def test_a_student_of_one_table_has_a_profile(spark, tmp_path):
    found = rows(students.run_student_profile(
        spark, lines(spark, "r\tOld\tc1\tx", "r\t\tc1\ty", "r\tNew\t\tx"), lines(spark, "g\t\tx\t5", "g\t\tx\t6"),
        lines(spark, "h\tP\tC\tD"), str(tmp_path / "out")).result)
    assert found == [("g", None, 0, 2, 5, None, None), ("h", None, 0, 0, None, "P", "C"), ("r", "New", 1, 0, None, None, None)]


def test_agreed_name_is_its_own_agreed_name(spark, tmp_path):
    found = classes.run_class_spellings(
        spark, lines(spark, "s\tn\tArt\t1", "s\tn\tart \tx", "s\tn\tart \t1", "s\tn\ta rt\t1"), lines(spark, "s\tn\tc\tART\r"),
        str(tmp_path / "out")).result
    assert rows(found) == [("ART\r", "art ", 1), ("Art", "art ", 1), ("a rt", "a rt", 1), ("art ", "art ", 2)]


def test_audit_counts_gaps_lost_and_recoverable_lines(spark, tmp_path):
    first, again = datetime(2026, 9, 3, 1), datetime(2026, 9, 4)
    feed = spark.createDataFrame([
        (1, "f", 2, "x", datetime(2026, 9, 1), first), (1, "f", 2, "x", datetime(2026, 9, 1), first),
        (2, "f", 1000000000, None, datetime(2026, 9, 1), first), (3, "f", 5, None, datetime(2026, 9, 1), first),
        (2, "f", 1000000000, "", datetime(2026, 9, 1), again)], LINE)
    found = deliveries.run_delivery_audit(spark, {"grade_lines": feed, "word_lines": feed.limit(0)}, str(tmp_path / "out")).result
    assert rows(found) == [("grade_lines", "f", 3, 2, 1, 1, 999999997, 1, 1, first, 2)]


def test_keywords_leave_out_words_of_all_files(spark, tmp_path):
    both = lines(spark, "the cat  cat", "", None, " the").unionByName(lines(spark, "the dog", file="b"))
    found = deliveries.run_file_keywords(spark, both, str(tmp_path / "out")).result.select("file_name", "rank", "word", "count")
    assert rows(found) == [("a", 1, "cat", 2), ("b", 1, "dog", 1)]


JOBS = {
    "standings": lambda s, df, out: classes.run_class_standings(s, df, out),
    "strictness": lambda s, df, out: classes.run_class_strictness(s, df, out),
    "spellings": lambda s, df, out: classes.run_class_spellings(s, df, df, out),
    "regions": lambda s, df, out: residence.run_region_scores(s, df, df, out),
    "periods": lambda s, df, out: residence.run_student_residence_periods(s, df, out),
    "grades then": lambda s, df, out: residence.run_grades_by_residence_then(s, df, df, out),
    "profile": lambda s, df, out: students.run_student_profile(s, df, df, df, out),
    "gaps": lambda s, df, out: students.run_enrolment_gaps(s, df, df, out),
    "misspelt": lambda s, df, out: students.run_misspelt_student_ids(s, df, df, out),
    "clashes": lambda s, df, out: students.run_course_clashes(s, df, out),
    "audit": lambda s, df, out: deliveries.run_delivery_audit(s, {"grade_lines": df}, out),
    "keywords": lambda s, df, out: deliveries.run_file_keywords(s, df, out),
}


@pytest.mark.parametrize("job", JOBS)
def test_empty_input_gives_an_empty_report_that_is_never_overwritten(spark, tmp_path, job):
    out = str(tmp_path / "out")
    empty = spark.createDataFrame([], LINE)
    assert JOBS[job](spark, empty, out).result.count() == 0
    with pytest.raises(FileExistsError):
        JOBS[job](spark, empty, out)


def test_repeated_deliveries_change_nothing(spark, tmp_path):
    """A line delivered again, later and damaged or complete, counts as first accepted."""
    grades = lines(spark, "1\tn\tc\t5", "1\tn\tc\t7", "2\tn\tc\t6", "3\tn\td\t1")
    later = grades.withColumn("arrived_at", F.expr("arrived_at + interval 3 days"))
    again = grades.unionByName(later.withColumn("line", F.concat("line", F.lit("0")))).unionByName(grades)
    for name, job in {"standings": classes.run_class_standings, "strictness": classes.run_class_strictness,
                      "then": lambda s, df, out: residence.run_grades_by_residence_then(s, df, df, out)}.items():
        once, twice = (rows(job(spark, df, str(tmp_path / f"{name}{i}")).result) for i, df in enumerate((grades, again)))
        assert once == twice
