"""Jobs about delivered files: what is missing in them, and what each is about.

Every ``run_*`` function takes the delivered lines and a new output folder, which it writes
as a Parquet table; the ``(spark, folder)`` functions run a job on the tables in ``folder``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordkit.operators.aggregates import word_count
from recordkit.operators.ranking import rank_within_groups
from recordkit.plans.runs import JobRun, require_new, write_report
from recordkit.session import new_output_dir
from recordkit.sources.tables import LINE_TABLES, materialize, read_table


def run_delivery_audit(spark: SparkSession, feeds: dict[str, DataFrame], out: str) -> JobRun:
    """Per feed and file: its deliveries, and which lines are missing, lost or recoverable.

    Every delivered line is reduced to one narrow row, stored once; the lines, line numbers
    and deliveries of a file are counted from that. Missing line numbers are the highest one
    less the number of different ones, so no row is made for a number that isn't there.
    """
    require_new(spark, out)
    lines = reduce(DataFrame.unionByName, [
        df.select(F.lit(feed).alias("feed"), "file_name", "line_id", "line_no", "written_at", "arrived_at",
                  F.col("line").isNull().alias("empty")) for feed, df in feeds.items()])
    copy = ["feed", "file_name", "line_id", "arrived_at"]
    # Distinct line numbers are taken from the same rows, so they keep every one of a copy.
    seen = materialize(lines.groupBy(*copy, "line_no").agg(
        F.count(F.lit(1)).alias("n"), F.min("empty").alias("lost"), F.max("empty").alias("gap"),
        F.min("written_at").alias("written_at")), "delivery_audit-lines")

    file = ["feed", "file_name"]
    by_line = seen.groupBy(*file, "line_id").agg(F.min("lost").alias("lost"), F.max("gap").alias("gap")).groupBy(*file).agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_if("lost").alias("n_lost"),
        F.count_if(F.col("gap") & ~F.col("lost")).alias("n_recoverable"))
    by_number = seen.where("line_no > 0").groupBy(*file, "line_no").agg(F.lit(1)).groupBy(*file).agg(
        (F.max("line_no") - F.count(F.lit(1))).alias("n_missing"))
    by_delivery = materialize(seen.groupBy(*copy).agg(F.sum("n").alias("n"), F.min("written_at").alias("written_at"))
                              .groupBy(*file, "arrived_at").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(F.col("n") - 1).alias("copies"), F.min("written_at").alias("written_at")),
        "delivery_audit-deliveries")

    late = F.greatest(F.lit(0), F.expr("extract(day from (min(arrived_at) - min(written_at)))")).cast("bigint")
    deliveries = by_delivery.join(by_line, file).groupBy(*file).agg(
        F.first("n_lines").alias("n_lines"), F.count(F.lit(1)).alias("n_deliveries"),
        F.count_if(F.col("lines") < F.col("n_lines")).alias("n_partial"), F.sum("copies").alias("n_copies"),
        F.first("n_lost").alias("n_lost"), F.first("n_recoverable").alias("n_recoverable"),
        F.min("arrived_at").alias("first_arrived_at"), late.alias("days_late"))
    return write_report(deliveries.join(by_number, file, "left").select(
        *file, "n_lines", "n_deliveries", "n_partial", "n_copies", F.coalesce("n_missing", F.lit(0)).cast("bigint").alias("n_missing"),
        "n_lost", "n_recoverable", "first_arrived_at", "days_late"), out)


def delivery_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    """Delivery report over all line feeds."""
    return run_delivery_audit(spark, {feed: read_table(spark, folder, feed) for feed in LINE_TABLES},
                              new_output_dir(spark, "delivery_audit")).result


DELIVERY_AUDIT_SQL = f"""
WITH lines AS ({' UNION ALL '.join(
    f"SELECT '{t}' AS feed, file_name, line_id, line_no, line, written_at, arrived_at FROM {t}" for t in LINE_TABLES)}),
per_line AS (
    SELECT feed, file_name, line_id, bool_and(line IS NULL) AS lost, bool_or(line IS NULL) AS gap
    FROM lines GROUP BY ALL
),
per_file AS (
    SELECT feed, file_name, count(*) AS n_lines, count(*) FILTER (WHERE lost) AS n_lost,
           count(*) FILTER (WHERE gap AND NOT lost) AS n_recoverable FROM per_line GROUP BY ALL
),
per_delivery AS (SELECT feed, file_name, arrived_at, count(DISTINCT line_id) AS lines FROM lines GROUP BY ALL),
partial AS (
    SELECT d.feed, d.file_name, count(*) FILTER (WHERE lines < n_lines) AS n_partial
    FROM per_delivery d JOIN per_file f ON d.feed = f.feed AND d.file_name = f.file_name GROUP BY ALL
),
numbers AS (
    SELECT feed, file_name, (SELECT count(*) FROM range(1, top + 1) r(i) WHERE NOT list_contains(present, i)) AS n_missing
    FROM (SELECT feed, file_name, max(line_no) AS top, list(DISTINCT line_no) AS present FROM lines GROUP BY ALL)
)
SELECT l.feed, l.file_name, any_value(n_lines) AS n_lines, count(DISTINCT arrived_at) AS n_deliveries,
       any_value(n_partial) AS n_partial, count(*) - count(DISTINCT (line_id, arrived_at)) AS n_copies,
       any_value(n_missing) AS n_missing, any_value(n_lost) AS n_lost, any_value(n_recoverable) AS n_recoverable,
       min(arrived_at) AS first_arrived_at,
       greatest(0, date_sub('day', min(written_at), min(arrived_at))) AS days_late
FROM lines l JOIN per_file f ON l.feed = f.feed AND l.file_name = f.file_name
JOIN partial p ON l.feed = p.feed AND l.file_name = p.file_name
JOIN numbers n ON l.feed = n.feed AND l.file_name = n.file_name
GROUP BY l.feed, l.file_name
"""


def run_file_keywords(spark: SparkSession, lines: DataFrame, out: str, n: int = 10) -> JobRun:
    """The ``n`` words of each file with the highest weight: how often the file has the word,
    times the logarithm of how few files have it.

    Words are counted per file once and stored; a word that most files have is then one row
    per file, which adaptive execution can split in the join. Each task forwards at most ``n``
    words of a file to the ranking.
    """
    require_new(spark, out)
    counts = materialize(word_count(lines, "line", by=["file_name"]).where("word != ''"), "file_keywords-counts")
    n_files = counts.select("file_name").distinct().count()
    spread = materialize(counts.groupBy("word").agg(F.count(F.lit(1)).alias("n_files")).where(F.col("n_files") < n_files),
                         "file_keywords-words")
    weight = F.col("count") * F.log(F.lit(float(n_files)) / F.col("n_files"))
    best = rank_within_groups(counts.join(spread, "word").withColumn("weight", weight), ["file_name"],
                              [F.round("weight", 6).desc(), F.col("word").asc()], n)
    return write_report(best.select("file_name", F.col("rank").cast("int").alias("rank"), "word", "count", "n_files",
                                    "weight"), out)


def file_keywords_job(spark: SparkSession, folder: str) -> DataFrame:
    """The ten words most characteristic of each delivered text file."""
    return run_file_keywords(spark, read_table(spark, folder, "word_lines"), new_output_dir(spark, "file_keywords")).result


FILE_KEYWORDS_SQL = """
WITH counts AS (
    SELECT file_name, word, count(*) AS count
    FROM (SELECT file_name, unnest(string_split(line, ' ')) AS word FROM word_lines)
    WHERE word <> '' GROUP BY ALL
),
weighed AS (
    SELECT *, count(*) OVER (PARTITION BY word) AS n_files, (SELECT count(DISTINCT file_name) FROM counts) AS n_all
    FROM counts
)
SELECT file_name, CAST(row_number() OVER (PARTITION BY file_name ORDER BY round(count * ln(n_all / n_files), 6) DESC, word)
                       AS INTEGER) AS rank,
       word, count, n_files, count * ln(n_all / n_files) AS weight
FROM weighed WHERE n_files < n_all QUALIFY rank <= 10
"""
