"""Jobs about students: consolidated records, reconciled enrolments, misspelt ids, clashes.

Every ``run_*`` function takes the delivered lines and a new output folder, which it writes
as a Parquet table; the ``(spark, folder)`` functions run a job on the tables in ``folder``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordkit.operators.aggregates import truncated_mean
from recordkit.operators.joins import anti_join, distinct_keys, semi_join
from recordkit.operators.projection import project_fields
from recordkit.operators.similar import one_edit_apart
from recordkit.plans.classes import plain_class_name
from recordkit.plans.records import GRADE_SPEC, LINE_ORDER, ROSTER_SPEC, once_per_line, score_lines
from recordkit.plans.runs import JobRun, require_new, write_report
from recordkit.plans.sql import GRADE_FIELDS_CTE, RESIDENCE_NOW_CTE, SCORE_LINES_CTE, fields_sql, once_per_line_sql
from recordkit.session import new_output_dir
from recordkit.sources.tables import materialize, read_table


def run_student_profile(spark: SparkSession, roster: DataFrame, grades: DataFrame, residence: DataFrame,
                        out: str) -> JobRun:
    """One record for every student found in any of the three tables.

    The lines of all tables meet in one aggregation, so no student is lost in a join and a
    student with very many lines is combined before the shuffle.
    """
    require_new(spark, out)
    order = [c for c in LINE_ORDER if c != "line_id"]
    enrolled = once_per_line(project_fields(roster, "line", ROSTER_SPEC, exact_fields=4, keep=["line_id", "arrived_at", *order]), roster)
    spec = {"student_id": (0, "string"), "province": (1, "string"), "city": (2, "string")}
    homes = once_per_line(project_fields(residence, "line", spec, exact_fields=4, keep=["line_id", "arrived_at", *order]), residence)
    at = F.struct(*LINE_ORDER)
    name = F.when(F.col("name") != "", F.struct(at.alias("at"), "name")).alias("name")
    facts = enrolled.select("student_id", name, F.nullif("course_id", F.lit("")).alias("course_id")).unionByName(
        score_lines(grades, keep=order).select("student_id", name, F.col("score").cast("bigint").alias("score")),
        allowMissingColumns=True).unionByName(
        homes.select("student_id", F.struct(at.alias("at"), "province", "city").alias("home")), allowMissingColumns=True)
    profile = facts.groupBy("student_id").agg(
        F.max("name").alias("name"), F.count_distinct("course_id").alias("n_courses"), F.count("score").alias("n_scores"),
        F.sum("score").alias("total"), F.max("home").alias("home"))
    mean = F.when(F.col("n_scores") > 0, truncated_mean("total", "n_scores"))
    return write_report(profile.select("student_id", "name.name", "n_courses", "n_scores", mean.alias("mean_score"),
                                       "home.province", "home.city"), out)


def student_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    """Name, courses, scores and residence of every student."""
    tables = (read_table(spark, folder, f"{t}_lines") for t in ("roster", "grade", "residence"))
    return run_student_profile(spark, *tables, new_output_dir(spark, "student_profile")).result


STUDENT_PROFILE_SQL = f"""
WITH {SCORE_LINES_CTE}, {RESIDENCE_NOW_CTE},
roster_parsed AS (SELECT *, {fields_sql('line')} AS f FROM roster_lines),
enrolled AS ({once_per_line_sql('(SELECT * FROM roster_parsed WHERE len(f) = 4)')}),
names AS (
    SELECT f[1] AS student_id, f[2] AS name, written_at, file_name, line_no, line_id FROM enrolled
    UNION ALL
    SELECT student_id, fields[2], written_at, file_name, line_no, line_id FROM score_lines
),
latest AS (
    SELECT student_id, max_by(name, (written_at, file_name, line_no, line_id)) AS name
    FROM names WHERE name <> '' GROUP BY student_id
),
courses AS (SELECT f[1] AS student_id, count(DISTINCT nullif(f[3], '')) AS n_courses FROM enrolled GROUP BY 1),
scores AS (
    SELECT student_id, count(*) AS n_scores, CAST(sum(score) // count(*) AS BIGINT) AS mean_score
    FROM score_lines GROUP BY 1
),
students AS (SELECT student_id FROM names UNION SELECT student_id FROM residence_now)
SELECT s.student_id, l.name, coalesce(n_courses, 0) AS n_courses, coalesce(n_scores, 0) AS n_scores, mean_score,
       province, city
FROM students s LEFT JOIN latest l ON s.student_id = l.student_id LEFT JOIN courses c ON s.student_id = c.student_id
LEFT JOIN scores g ON s.student_id = g.student_id LEFT JOIN residence_now r ON s.student_id = r.student_id
"""


def run_enrolment_gaps(spark: SparkSession, roster: DataFrame, grades: DataFrame, out: str) -> JobRun:
    """Pairs of student and class found among the enrolments or among the grades, not in both.

    One aggregation over both tables: repeated lines are combined before the shuffle, and
    neither table is joined with the other.
    """
    require_new(spark, out)
    plain = plain_class_name(F.col("class_name")).alias("class_name")
    pairs = project_fields(roster, "line", ROSTER_SPEC, exact_fields=4, keep=["line_id"]).select(
        "student_id", plain, "line_id", F.lit(0).alias("graded")).unionByName(
        project_fields(grades, "line", GRADE_SPEC, exact_fields=4, keep=["line_id"]).select(
            "student_id", plain, "line_id", F.lit(1).alias("graded")))
    found = pairs.groupBy("student_id", "class_name").agg(
        F.min("graded").alias("least"), F.max("graded").alias("most"), F.count_distinct("line_id").alias("n_lines"))
    return write_report(found.where("least = most").select(
        "student_id", "class_name", F.when(F.col("least") == 0, "no_grade").otherwise("no_enrolment").alias("gap"),
        "n_lines"), out)


def enrolment_gaps_job(spark: SparkSession, folder: str) -> DataFrame:
    """Students enrolled in a class without a grade there, and the other way round."""
    return run_enrolment_gaps(spark, read_table(spark, folder, "roster_lines"), read_table(spark, folder, "grade_lines"),
                              new_output_dir(spark, "enrolment_gaps")).result


ENROLMENT_GAPS_SQL = f"""
WITH {GRADE_FIELDS_CTE},
pairs AS (
    SELECT f[1] AS student_id, lower(trim(f[4], ' ' || chr(13))) AS class_name, line_id, 'no_grade' AS gap
    FROM (SELECT line_id, {fields_sql('line')} AS f FROM roster_lines) WHERE len(f) = 4
    UNION ALL
    SELECT student_id, lower(trim(class_name, ' ' || chr(13))), line_id, 'no_enrolment'
    FROM grade_parsed WHERE n_fields = 4 AND score IS NOT NULL
)
SELECT student_id, class_name, min(gap) AS gap, count(DISTINCT line_id) AS n_lines
FROM pairs GROUP BY student_id, class_name HAVING count(DISTINCT gap) = 1
"""


def run_misspelt_student_ids(spark: SparkSession, grades: DataFrame, roster: DataFrame, out: str) -> JobRun:
    """Graded ids that nobody is enrolled under, with every enrolled id one typing error away.

    Only ids that are in no roster are looked up, and only the lines of those that found a
    partner are read again, for their number and names.
    """
    require_new(spark, out)
    graded = project_fields(grades, "line", GRADE_SPEC, exact_fields=4, keep=["line_id"]).select(
        F.col("student_id").alias("graded_id"), "name", "line_id")
    enrolled = project_fields(roster, "line", ROSTER_SPEC, exact_fields=4).select(
        F.col("student_id").alias("enrolled_id"), "name")
    unknown = anti_join(distinct_keys(graded, ["graded_id"]), enrolled.withColumnRenamed("enrolled_id", "graded_id"),
                        "graded_id")
    pairs = materialize(one_edit_apart(unknown, distinct_keys(enrolled, ["enrolled_id"]), "graded_id", "enrolled_id"),
                        "misspelt_ids")

    suspects = materialize(semi_join(graded, pairs, "graded_id").distinct(), "misspelt_lines")
    n_lines = suspects.groupBy("graded_id").agg(F.count_distinct("line_id").alias("n_lines"))
    names = suspects.where("name != ''").select("graded_id", "name").distinct()
    same = pairs.join(names, "graded_id").join(enrolled, ["enrolled_id", "name"], "left_semi").select(
        "graded_id", "enrolled_id", F.lit(True).alias("same")).distinct()
    candidates = pairs.groupBy("graded_id").agg(F.count(F.lit(1)).alias("n_candidates"))
    report = pairs.join(n_lines, "graded_id").join(candidates, "graded_id").join(same, ["graded_id", "enrolled_id"], "left")
    return write_report(report.select("graded_id", "enrolled_id", "n_lines", "n_candidates",
                                      F.coalesce("same", F.lit(False)).alias("same_name")), out)


def misspelt_student_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Graded ids that are one typing error from an enrolled id, to correct them."""
    return run_misspelt_student_ids(spark, read_table(spark, folder, "grade_lines"), read_table(spark, folder, "roster_lines"),
                                    new_output_dir(spark, "misspelt_student_ids")).result


MISSPELT_STUDENT_IDS_SQL = f"""
WITH {GRADE_FIELDS_CTE},
graded AS (SELECT student_id AS graded_id, name, line_id FROM grade_parsed WHERE n_fields = 4 AND score IS NOT NULL),
enrolled AS (
    SELECT DISTINCT f[1] AS enrolled_id, f[2] AS name FROM (SELECT {fields_sql('line')} AS f FROM roster_lines)
    WHERE len(f) = 4
),
unknown AS (SELECT DISTINCT graded_id FROM graded WHERE graded_id NOT IN (SELECT enrolled_id FROM enrolled)),
ids AS (SELECT DISTINCT enrolled_id FROM enrolled),
masked AS (
    SELECT graded_id AS id, true AS is_graded, unnest(range(1, length(graded_id) + 1)) AS i FROM unknown
    UNION ALL SELECT enrolled_id, false, unnest(range(1, length(enrolled_id) + 1)) FROM ids
),
parts AS (
    SELECT *, length(id) AS n, substring(id, 1, i - 1) || substring(id, i + 1) AS shorter,
           substring(id, 1, i - 1) AS head FROM masked
),
pairs AS (
    SELECT a.id AS graded_id, b.id AS enrolled_id FROM parts a JOIN parts b
    ON a.shorter = b.shorter AND a.i = b.i AND a.n = b.n WHERE a.is_graded AND NOT b.is_graded
    UNION SELECT graded_id, id FROM unknown JOIN parts ON graded_id = shorter AND NOT is_graded
    UNION SELECT id, enrolled_id FROM parts JOIN ids ON shorter = enrolled_id AND is_graded
)
SELECT graded_id, enrolled_id,
       (SELECT count(DISTINCT line_id) FROM graded g WHERE g.graded_id = p.graded_id) AS n_lines,
       count(*) OVER (PARTITION BY graded_id) AS n_candidates,
       EXISTS (SELECT 1 FROM graded g JOIN enrolled e ON g.name = e.name
               WHERE g.graded_id = p.graded_id AND e.enrolled_id = p.enrolled_id AND g.name <> '') AS same_name
FROM pairs p
"""


def run_course_clashes(spark: SparkSession, roster: DataFrame, out: str) -> JobRun:
    """Every pair of courses with the number of students who take both.

    Students with the same courses are counted together before pairs are made, and pairs are
    summed within each task before the shuffle. A student's set of courses is bounded by the
    number of courses, whatever the number of enrolment lines.
    """
    require_new(spark, out)
    taken = project_fields(roster, "line", ROSTER_SPEC, exact_fields=4).where(
        "student_id != '' and course_id != ''").groupBy("student_id").agg(
        F.sort_array(F.collect_set("course_id")).alias("courses"))
    timetables = taken.where(F.size("courses") > 1).groupBy("courses").agg(F.count(F.lit(1)).alias("n"))
    first = timetables.select("n", "courses", F.posexplode("courses").alias("at", "course_a"))
    others = F.slice("courses", F.col("at") + 2, F.size("courses"))
    pairs = first.select("n", "course_a", F.explode(others).alias("course_b"))
    return write_report(pairs.groupBy("course_a", "course_b").agg(F.sum("n").alias("n_students")), out)


def course_clashes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Courses whose exams can't be held at once, with the number of students concerned."""
    return run_course_clashes(spark, read_table(spark, folder, "roster_lines"), new_output_dir(spark, "course_clashes")).result


COURSE_CLASHES_SQL = f"""
WITH taken AS (
    SELECT DISTINCT f[1] AS student_id, f[3] AS course_id FROM (SELECT {fields_sql('line')} AS f FROM roster_lines)
    WHERE len(f) = 4 AND f[1] <> '' AND f[3] <> ''
)
SELECT a.course_id AS course_a, b.course_id AS course_b, count(*) AS n_students
FROM taken a JOIN taken b ON a.student_id = b.student_id AND a.course_id < b.course_id
GROUP BY 1, 2
"""
