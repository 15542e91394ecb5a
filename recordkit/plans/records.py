"""Parsing and validating the delivered line tables.

Grade lines are ``student_id<TAB>name<TAB>class_name<TAB>score``; roster lines
``student_id<TAB>name<TAB>course_id<TAB>class_name``; residence lines
``student_id<TAB>province<TAB>city<TAB>district``. Fields are taken by position from
the tab split with trailing empty fields dropped (see recordkit.functions.fields).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordkit.functions.fields import field, strict_int
from recordkit.functions.hashing import shard_of
from recordkit.operators.joins import anti_join, distinct_keys
from recordkit.operators.projection import project_fields, with_fields
from recordkit.operators.validation import filter_well_formed, malformed_rows
from recordkit.plans.sql import (
    GRADE_FIELDS_CTE,
    fields_sql,
    residence_keys_cte,
    string_hash31_sql,
)
from recordkit.session import new_output_dir
from recordkit.sources.tables import read_table

GRADE_SPEC = {
    "student_id": (0, "string"),
    "name": (1, "string"),
    "class_name": (2, "string"),
    "score": (3, "int"),
}
ROSTER_SPEC = {
    "student_id": (0, "string"),
    "name": (1, "string"),
    "course_id": (2, "string"),
    "class_name": (3, "string"),
}


def parse_grade_records(lines: DataFrame, keep: list[str] | None = None,
                        exact_fields: bool = False) -> DataFrame:
    """Typed grade records [*keep, student_id, name, class_name, score].

    A line gives a record when it has at least four fields (exactly four with
    ``exact_fields``) and its fourth field is a valid score; other lines are dropped.
    """
    keep = ["line_id"] if keep is None else keep
    return project_fields(
        lines, "line", GRADE_SPEC, keep=keep, on_error="drop",
        min_fields=4, exact_fields=4 if exact_fields else None,
    )


def key_rows(lines: DataFrame) -> DataFrame:
    """[student_id]: the first field of every line with exactly four fields, repeats kept.

    This is what a semi-join takes as its right side: the join measures the distinct
    key set itself, and in a shuffled join raw keys let adaptive execution split hot
    left keys (an aggregate in between would prevent it).
    """
    return (
        with_fields(lines, "line", keep=[], name="_f")
        .where(F.size("_f") == 4)
        .select(field("_f", 0).alias("student_id"))
    )


def valid_residence_keys(residence_lines: DataFrame) -> DataFrame:
    """[student_id]: distinct first fields of residence lines with exactly four fields."""
    return distinct_keys(key_rows(residence_lines), ["student_id"])


def grade_records(spark: SparkSession, folder: str) -> DataFrame:
    """Typed grade records of every grade line with a valid score, re-deliveries kept."""
    return parse_grade_records(read_table(spark, folder, "grade_lines"))


GRADE_RECORDS_SQL = f"""
WITH {GRADE_FIELDS_CTE}
SELECT line_id, student_id, name, class_name, score FROM grade_records
"""


def grade_well_formed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Grade lines with exactly four fields, unchanged (the score is not checked)."""
    return filter_well_formed(read_table(spark, folder, "grade_lines"), "line", 4)


GRADE_WELL_FORMED_LINES_SQL = f"""
WITH {GRADE_FIELDS_CTE}
SELECT line_id, file_name, line_no, line, written_at, arrived_at
FROM grade_parsed WHERE n_fields = 4
"""


def store_malformed_lines(lines: DataFrame, out: str) -> DataFrame:
    """Write the grade lines without exactly four fields, with their field count, as a
    table at ``out``, where they can be inspected later; returns the table."""
    columns = ["line_id", "file_name", "line_no", "line", "n_fields"]
    malformed_rows(lines, "line", 4).select(*columns).write.mode("errorifexists").parquet(out)
    return lines.sparkSession.read.parquet(out)


def grade_malformed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The stored rejects: grade lines without exactly four fields."""
    return store_malformed_lines(read_table(spark, folder, "grade_lines"), new_output_dir(spark, "grade_malformed_lines"))


GRADE_MALFORMED_LINES_SQL = f"""
WITH {GRADE_FIELDS_CTE}
SELECT line_id, file_name, line_no, line, n_fields FROM grade_parsed WHERE n_fields <> 4
"""


def roster_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Enrolment lines as named string columns; missing fields NULL, extras ignored."""
    return project_fields(
        read_table(spark, folder, "roster_lines"), "line", ROSTER_SPEC,
        keep=["line_id"], on_error="null",
    )


ROSTER_FIELDS_SQL = f"""
SELECT line_id, f[1] AS student_id, f[2] AS name, f[3] AS course_id, f[4] AS class_name
FROM (SELECT line_id, {fields_sql('line')} AS f FROM roster_lines)
"""


def residence_students(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct ids of students with a well-formed residence line: the join's key set."""
    return valid_residence_keys(read_table(spark, folder, "residence_lines"))


RESIDENCE_STUDENTS_SQL = f"""
WITH {residence_keys_cte()}
SELECT student_id FROM residence_keys
"""


def student_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The output shard (of two) of every student id found in a four-field grade line."""
    staged = with_fields(read_table(spark, folder, "grade_lines"), "line", keep=[], name="_f")
    ids = distinct_keys(staged.where(F.size("_f") == 4).select(field("_f", 0).alias("student_id")),
                        ["student_id"])
    return ids.select("student_id", shard_of("student_id", 2).alias("shard"))


def grade_rejects_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Per grade file: rows read, rows with the wrong field count, rows with a bad score."""
    lines = read_table(spark, folder, "grade_lines")
    staged = with_fields(lines, "line", keep=["file_name"], name="_f")
    n = F.size("_f")
    bad_score = (n == 4) & strict_int(field("_f", 3)).isNull()
    return staged.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(n != 4).alias("n_wrong_fields"),
        F.count_if(bad_score).alias("n_bad_score"),
    )


GRADE_REJECTS_BY_FILE_SQL = f"""
WITH {GRADE_FIELDS_CTE}
SELECT file_name, count(*) AS n_rows,
       count(*) FILTER (WHERE n_fields <> 4) AS n_wrong_fields,
       count(*) FILTER (WHERE n_fields = 4 AND score IS NULL) AS n_bad_score
FROM grade_parsed GROUP BY file_name
"""


STUDENT_SHARDS_SQL = f"""
WITH {GRADE_FIELDS_CTE}
SELECT student_id, CAST({string_hash31_sql('student_id')} % 2 AS INTEGER) AS shard
FROM (SELECT DISTINCT student_id FROM grade_parsed WHERE n_fields = 4)
"""


def roster_without_residence(spark: SparkSession, folder: str) -> DataFrame:
    """Enrolment lines of students without a well-formed residence line, the complement of
    the semi-join: whose address has to be asked for."""
    rows = project_fields(read_table(spark, folder, "roster_lines"), "line", ROSTER_SPEC, keep=["line_id"],
                          on_error="null")
    return anti_join(rows, key_rows(read_table(spark, folder, "residence_lines")), "student_id")


ROSTER_WITHOUT_RESIDENCE_SQL = f"""
WITH {residence_keys_cte()}
SELECT line_id, f[1] AS student_id, f[2] AS name, f[3] AS course_id, f[4] AS class_name
FROM (SELECT line_id, {fields_sql('line')} AS f FROM roster_lines)
WHERE f[1] IS NULL OR f[1] NOT IN (SELECT student_id FROM residence_keys WHERE student_id IS NOT NULL)
"""


#: Which of several lines is the latest: the last written file, the last line in it.
LINE_ORDER = ["written_at", "file_name", "line_no", "line_id"]


#: Most delivered lines that one task sorts to find their first delivery, on average.
TASK_LINES = 1 << 18


def once_per_line(records: DataFrame, lines: DataFrame) -> DataFrame:
    """``records`` ([line_id, arrived_at, ...]) with each line once, as its earliest
    delivery in ``records`` has it; ``arrived_at`` is dropped. ``lines`` is the table that
    they were read from: the number of tasks grows with its rows, so that none needs more memory.

    Records are dealt out by line before they are combined: deliveries of a line rarely meet
    before that, and combining them there would sort all that a task reads."""
    rest = [c for c in records.columns if c not in ("line_id", "arrived_at")]
    tasks = max(1, math.ceil(lines.count() / TASK_LINES))
    dealt = records.repartition("line_id") if tasks == 1 else records.repartition(tasks, "line_id")
    first = dealt.groupBy("line_id").agg(F.min_by(F.struct(*rest), "arrived_at").alias("_first"))
    return first.select("line_id", "_first.*")


def score_lines(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """[line_id, *keep, student_id, name, class_name, score]: every grade line with exactly
    four fields and a valid score, once however often it was delivered."""
    return once_per_line(parse_grade_records(lines, ["line_id", "arrived_at", *(keep or [])], exact_fields=True), lines)


def residence_by_student(lines: DataFrame) -> DataFrame:
    """[student_id, province, city]: where each student lives by the latest residence line
    with exactly four fields."""
    spec = {"student_id": (0, "string"), "province": (1, "string"), "city": (2, "string")}
    found = once_per_line(project_fields(lines, "line", spec, exact_fields=4, keep=["arrived_at", *LINE_ORDER]), lines)
    latest = found.groupBy("student_id").agg(
        F.max_by(F.struct("province", "city"), F.struct(*LINE_ORDER)).alias("_place"))
    return latest.select("student_id", "_place.*")
