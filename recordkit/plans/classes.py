"""Jobs about classes: ranking lists, strictness, and one agreed name for each class.

Every ``run_*`` function takes the delivered lines and a new output folder, which it writes
as a Parquet table; the ``(spark, folder)`` functions run a job on the tables in ``folder``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordkit.operators.aggregates import truncated_mean
from recordkit.operators.effects import adjusted_means
from recordkit.operators.projection import project_fields
from recordkit.operators.ranking import places_within_groups
from recordkit.plans.records import score_lines
from recordkit.plans.runs import JobRun, require_new, write_report
from recordkit.plans.sql import SCORE_LINES_CTE, fields_sql
from recordkit.session import new_output_dir
from recordkit.sources.tables import materialize, read_table


def run_class_standings(spark: SparkSession, lines: DataFrame, out: str) -> JobRun:
    """Each student's mean score in each class, their place in the class and its size.

    The means are stored once. The places, one row per class and mean, are looked up in a
    join, where adaptive execution can split the students of a very large class.
    """
    require_new(spark, out)
    means = score_lines(lines).groupBy("class_name", "student_id").agg(
        F.sum(F.col("score").cast("bigint")).alias("total"), F.count(F.lit(1)).alias("n_scores"))
    means = materialize(means.select("class_name", "student_id", truncated_mean("total", "n_scores").alias("mean_score"),
                                     "n_scores"), "class_standings-means")
    places = materialize(places_within_groups(means, ["class_name"], "mean_score", "place", "n_students"),
                         "class_standings-places")
    return write_report(means.join(places, ["class_name", "mean_score"]).select(
        "class_name", "student_id", "mean_score", "place", "n_students", "n_scores"), out)


def class_standings_job(spark: SparkSession, folder: str) -> DataFrame:
    """Full ranking list of every class."""
    return run_class_standings(spark, read_table(spark, folder, "grade_lines"),
                               new_output_dir(spark, "class_standings")).result


CLASS_STANDINGS_SQL = f"""
WITH {SCORE_LINES_CTE},
means AS (
    SELECT class_name, student_id, CAST(sum(score) // count(*) AS BIGINT) AS mean_score, count(*) AS n_scores
    FROM score_lines GROUP BY class_name, student_id
)
SELECT class_name, student_id, mean_score,
       rank() OVER (PARTITION BY class_name ORDER BY mean_score DESC) AS place,
       count(*) OVER (PARTITION BY class_name) AS n_students, n_scores
FROM means
"""


def run_class_strictness(spark: SparkSession, lines: DataFrame, out: str) -> JobRun:
    """Each class's mean score, as it is and adjusted for how its students score elsewhere.

    A class whose adjusted mean is below those of its group grades strictly, whoever attends it.
    """
    require_new(spark, out)
    means = adjusted_means(score_lines(lines), "class_name", "student_id", "score")
    return write_report(means.withColumnRenamed("n", "n_scores"), out)


def class_strictness_job(spark: SparkSession, folder: str) -> DataFrame:
    """Which classes grade strictly or mildly."""
    return run_class_strictness(spark, read_table(spark, folder, "grade_lines"),
                                new_output_dir(spark, "class_strictness")).result


def plain_class_name(name: Column) -> Column:
    """A class name without spaces and carriage returns at its ends, in lower case: what all
    spellings of one class have in common."""
    return F.lower(F.btrim(name, F.lit(" \r")))


def run_class_spellings(spark: SparkSession, grades: DataFrame, roster: DataFrame, out: str) -> JobRun:
    """Every class name as written with the spelling that most lines of its class have.

    Lines are counted per name before anything else, so later steps see distinct names only.
    """
    require_new(spark, out)
    names = project_fields(grades, "line", {"class_name": (2, "string")}, exact_fields=4).unionByName(
        project_fields(roster, "line", {"class_name": (3, "string")}, exact_fields=4))
    counts = materialize(names.groupBy("class_name").agg(F.count(F.lit(1)).alias("n_rows")).withColumn(
        "plain", plain_class_name(F.col("class_name"))), "class_spellings-names")
    agreed = counts.groupBy("plain").agg(
        F.min(F.struct((-F.col("n_rows")).alias("n"), "class_name"))["class_name"].alias("agreed_name"))
    return write_report(counts.join(agreed, "plain").select("class_name", "agreed_name", "n_rows"), out)


def class_spellings_job(spark: SparkSession, folder: str) -> DataFrame:
    """Lookup from every spelling of a class name to one agreed name."""
    return run_class_spellings(spark, read_table(spark, folder, "grade_lines"), read_table(spark, folder, "roster_lines"),
                               new_output_dir(spark, "class_spellings")).result


CLASS_SPELLINGS_SQL = f"""
WITH names AS (
    SELECT f[3] AS class_name FROM (SELECT {fields_sql('line')} AS f FROM grade_lines) WHERE len(f) = 4
    UNION ALL
    SELECT f[4] FROM (SELECT {fields_sql('line')} AS f FROM roster_lines) WHERE len(f) = 4
),
counts AS (SELECT class_name, count(*) AS n_rows FROM names GROUP BY class_name)
SELECT class_name,
       first_value(class_name) OVER (PARTITION BY lower(trim(class_name, ' ' || chr(13)))
                                     ORDER BY n_rows DESC, class_name) AS agreed_name,
       n_rows
FROM counts
"""
