"""Jobs about where students live: regional scores, residence histories, grades by place.

Every ``run_*`` function takes the delivered lines and a new output folder, which it writes
as a Parquet table; the ``(spark, folder)`` functions run a job on the tables in ``folder``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordkit.operators.aggregates import truncated_mean
from recordkit.operators.history import as_of, last_of_each_day, merged_periods, timelines
from recordkit.operators.projection import project_fields
from recordkit.plans.records import LINE_ORDER, once_per_line, residence_by_student, score_lines
from recordkit.plans.runs import JobRun, require_new, write_report
from recordkit.plans.sql import LINE_ORDER_SQL, RESIDENCE_NOW_CTE, SCORE_LINES_CTE, fields_sql, once_per_line_sql
from recordkit.session import new_output_dir
from recordkit.sources.tables import materialize, read_table


def run_region_scores(spark: SparkSession, grades: DataFrame, residence: DataFrame, out: str) -> JobRun:
    """Students, scores and mean score per city, per province and in all.

    Scores are summed per student before the join, and each student lives in one place, so
    the number of students adds up on every level and needs no distinct count. Students
    without a residence line count under '' for both; a subtotal has NULL as city, the total
    NULL for both. Without any score the report is empty.
    """
    require_new(spark, out)
    students = score_lines(grades).groupBy("student_id").agg(
        F.sum(F.col("score").cast("bigint")).alias("total"), F.count(F.lit(1)).alias("n"))
    placed = students.join(residence_by_student(residence), "student_id", "left").select(
        F.coalesce("province", F.lit("")).alias("province"), F.coalesce("city", F.lit("")).alias("city"), "n", "total")
    cities = placed.groupBy("province", "city").agg(
        F.count(F.lit(1)).alias("students"), F.sum("n").alias("n"), F.sum("total").alias("total"))
    report = cities.rollup("province", "city").agg(
        F.sum("students").alias("n_students"), F.sum("n").alias("n_scores"), F.sum("total").alias("all_points"))
    return write_report(report.select("province", "city", "n_students", "n_scores",
                                      truncated_mean("all_points", "n_scores").alias("mean_score")), out)


def region_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    """Scores by province and city with subtotals, each student where they live now."""
    return run_region_scores(spark, read_table(spark, folder, "grade_lines"), read_table(spark, folder, "residence_lines"),
                             new_output_dir(spark, "region_scores")).result


REGION_SCORES_SQL = f"""
WITH {SCORE_LINES_CTE}, {RESIDENCE_NOW_CTE}
SELECT province, city, count(DISTINCT student_id) AS n_students, count(*) AS n_scores,
       CAST(sum(score) // count(*) AS BIGINT) AS mean_score
FROM (SELECT s.student_id, score, coalesce(province, '') AS province, coalesce(city, '') AS city
      FROM score_lines s LEFT JOIN residence_now r ON s.student_id = r.student_id)
GROUP BY ROLLUP (province, city) HAVING count(*) > 0
"""


def calendar_day(text: Column) -> Column:
    """The date written as YYYY-MM-DD in ASCII digits; NULL for other forms and for days that
    don't exist."""
    return F.when(text.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date"))


MOVE_SPEC = {"student_id": (0, "string"), "province": (1, "string"), "city": (2, "string"),
             "district": (3, "string"), "moved_on": (4, "string")}


def moves_by_day(lines: DataFrame) -> DataFrame:
    """[student_id, moved_on, province, city, district]: valid moves, of several of a student
    on one day the last reported."""
    moves = project_fields(lines, "line", MOVE_SPEC, exact_fields=5, keep=["arrived_at", *LINE_ORDER])
    dated = moves.withColumn("moved_on", calendar_day(F.col("moved_on"))).where("moved_on is not null")
    return last_of_each_day(once_per_line(dated, lines), ["student_id"], "moved_on", LINE_ORDER)


def run_student_residence_periods(spark: SparkSession, moves: DataFrame, out: str) -> JobRun:
    """Where each student lived from when until when."""
    require_new(spark, out)
    return write_report(merged_periods(moves_by_day(moves), ["student_id"], "moved_on"), out)


def student_residence_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Residence history of every student, with repeated reports merged and corrections applied."""
    return run_student_residence_periods(spark, read_table(spark, folder, "move_lines"),
                                         new_output_dir(spark, "student_residence_periods")).result


MOVES_CTE = f"""
move_fields AS (
    SELECT *, {fields_sql('line')} AS f FROM move_lines
),
dated AS (
    SELECT *, CASE WHEN regexp_full_match(f[5], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(f[5] AS DATE) END AS moved_on
    FROM move_fields WHERE len(f) = 5
),
moves AS (
    SELECT f[1] AS student_id, moved_on, f[2] AS province, f[3] AS city, f[4] AS district
    FROM ({once_per_line_sql('(SELECT * FROM dated WHERE moved_on IS NOT NULL)')})
    QUALIFY row_number() OVER (PARTITION BY f[1], moved_on ORDER BY {LINE_ORDER_SQL}) = 1
)"""

STUDENT_RESIDENCE_PERIODS_SQL = f"""
WITH {MOVES_CTE},
changes AS (
    SELECT * FROM moves
    QUALIFY (province, city, district) IS DISTINCT FROM
            lag((province, city, district)) OVER (PARTITION BY student_id ORDER BY moved_on)
)
SELECT student_id, moved_on AS valid_from,
       lead(moved_on) OVER (PARTITION BY student_id ORDER BY moved_on) AS valid_until, province, city, district
FROM changes
"""


def run_grades_by_residence_then(spark: SparkSession, grades: DataFrame, moves: DataFrame, out: str) -> JobRun:
    """Each score line with the place where its student lived on the day it was written."""
    require_new(spark, out)
    scores = score_lines(grades, keep=["written_at"]).withColumn("day", F.to_date("written_at"))
    places = materialize(timelines(moves_by_day(moves), ["student_id"], "moved_on"), "student_timelines")
    return write_report(as_of(scores, places, ["student_id"], "day").select(
        "line_id", "student_id", "class_name", "score", "moved_on", "province", "city", "district"), out)


def grades_by_residence_then(spark: SparkSession, folder: str) -> DataFrame:
    """Grades by the place of residence at the time, which later moves don't change."""
    return run_grades_by_residence_then(spark, read_table(spark, folder, "grade_lines"),
                                        read_table(spark, folder, "move_lines"),
                                        new_output_dir(spark, "grades_by_residence_then")).result


GRADES_BY_RESIDENCE_THEN_SQL = f"""
WITH {SCORE_LINES_CTE}, {MOVES_CTE}
SELECT line_id, s.student_id, class_name, score, moved_on, province, city, district
FROM (SELECT *, CAST(written_at AS DATE) AS day FROM score_lines) s
ASOF LEFT JOIN moves m ON s.student_id = m.student_id AND s.day >= m.moved_on
"""
