"""Operational reports over the delivered tables: grade distributions, delivery quality
and current student locations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordkit.functions.fields import field
from recordkit.operators.projection import with_fields
from recordkit.operators.validation import reject_reason
from recordkit.plans.records import parse_grade_records
from recordkit.plans.sql import GRADE_FIELDS_CTE, fields_sql
from recordkit.sources.tables import read_table


def class_score_histogram(spark: SparkSession, folder: str, width: int = 10) -> DataFrame:
    """Per class, the number of valid scores in each band of ``width`` points.

    [class_name, band_start, n]: a score s falls in the band starting at
    floor(s / width) * width, so 100 opens its own band and -3 falls in [-10, 0).
    """
    records = parse_grade_records(read_table(spark, folder, "grade_lines"), keep=[])
    band = (F.floor(F.col("score") / F.lit(width)) * F.lit(width)).cast("int")
    return records.groupBy("class_name", band.alias("band_start")).agg(
        F.count(F.lit(1)).alias("n")
    )


CLASS_SCORE_HISTOGRAM_SQL = f"""
WITH {GRADE_FIELDS_CTE}
SELECT class_name, CAST(floor(score / 10) * 10 AS INTEGER) AS band_start, count(*) AS n
FROM grade_records GROUP BY ALL
"""


def grade_rejects_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per write day and reason, the number of rejected grade lines (re-deliveries
    included): 'fields' for a wrong field count, 'score' for an invalid score."""
    staged = with_fields(read_table(spark, folder, "grade_lines"), "line",
                         keep=["written_at"], name="_f")
    rejects = staged.select(
        F.to_date("written_at").alias("day"), reject_reason(F.col("_f")).alias("reason")
    ).where(F.col("reason").isNotNull())
    return rejects.groupBy("day", "reason").agg(F.count(F.lit(1)).alias("n"))


GRADE_REJECTS_DAILY_SQL = f"""
WITH {GRADE_FIELDS_CTE}
SELECT CAST(written_at AS DATE) AS day,
       CASE WHEN n_fields <> 4 THEN 'fields' ELSE 'score' END AS reason, count(*) AS n
FROM grade_parsed WHERE n_fields <> 4 OR score IS NULL
GROUP BY ALL
"""


def student_current_residence(spark: SparkSession, folder: str) -> DataFrame:
    """Per student with a well-formed residence line, the location from the latest one:
    the line of the most recently written file, the last such line in that file.

    [student_id, province, city, district, written_at]. The latest line is chosen
    with ``max_by`` inside a partial aggregation, so a student with many moves costs
    one row per task before the shuffle.
    """
    staged = with_fields(read_table(spark, folder, "residence_lines"), "line",
                         keep=["written_at", "file_name", "line_no"], name="_f")
    valid = staged.where(F.size("_f") == 4).select(
        field("_f", 0).alias("student_id"),
        F.struct(
            field("_f", 1).alias("province"), field("_f", 2).alias("city"),
            field("_f", 3).alias("district"), F.col("written_at"),
        ).alias("_loc"),
        F.struct("written_at", "file_name", "line_no").alias("_order"),
    )
    latest = valid.groupBy("student_id").agg(F.max_by("_loc", "_order").alias("_loc"))
    return latest.select("student_id", "_loc.*")


STUDENT_CURRENT_RESIDENCE_SQL = f"""
SELECT f[1] AS student_id, f[2] AS province, f[3] AS city, f[4] AS district, written_at
FROM (SELECT {fields_sql('line')} AS f, written_at, file_name, line_no FROM residence_lines)
WHERE len(f) = 4
QUALIFY row_number() OVER (PARTITION BY f[1]
                           ORDER BY written_at DESC, file_name DESC, line_no DESC) = 1
"""
