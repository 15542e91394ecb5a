"""Word statistics over delivered text lines (``word_lines``).

Tokens come from splitting each line at every single space, exactly as the word count
has always split them: leading and inner empty tokens kept, trailing ones dropped, no
trimming, case folding or Unicode normalization.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordkit.operators.aggregates import word_count
from recordkit.operators.sketches import approx_distinct, heavy_hitters
from recordkit.operators.tokens import explode_tokens
from recordkit.plans.sql import tokens_sql
from recordkit.sources.tables import read_table

SPACE_SQL = "' '"


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "word_lines")


def word_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """One row per token of every text line, with its 1-based position in the line."""
    return explode_tokens(_lines(spark, folder), "line", " ", keep=["line_id"],
                          pos_col="token_no")


WORD_TOKENS_SQL = f"""
SELECT line_id, CAST(token_no AS INTEGER) AS token_no, token
FROM {tokens_sql('word_lines', 'line', SPACE_SQL, 'line_id,')}
"""


def word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of every token over all delivered text lines: [word, count]."""
    return word_count(_lines(spark, folder), "line", " ")


WORD_COUNTS_SQL = f"""
SELECT token AS word, count(*) AS count
FROM {tokens_sql('word_lines', 'line', SPACE_SQL)}
GROUP BY token
"""


def word_count_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of every token within each delivered file: [file_name, word, count]."""
    return word_count(_lines(spark, folder), "line", " ", by=["file_name"])


WORD_COUNT_PER_FILE_SQL = f"""
SELECT file_name, token AS word, count(*) AS count
FROM {tokens_sql('word_lines', 'line', SPACE_SQL, 'file_name,')}
GROUP BY file_name, token
"""


def top_words(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent tokens, by count descending then word (binary order).

    The limit runs as a per-task top-k followed by a merge of k rows per task, so no
    task sorts the whole vocabulary.
    """
    ordering = [F.col("count").desc(), F.col("word").asc()]
    top = word_counts(spark, folder).orderBy(*ordering).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*ordering)).cast("int").alias("rank"),
        "word", "count",
    )


TOP_WORDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
FROM ({WORD_COUNTS_SQL}) ORDER BY count DESC, word LIMIT 100
"""


def approx_distinct_words(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog estimate of the number of distinct tokens (the empty token included)."""
    tokens = explode_tokens(_lines(spark, folder), "line", " ")
    return approx_distinct(tokens, "token", out_col="n_distinct_est")


def word_heavy_hitters(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens making up at least 0.1% of all tokens, with counts estimated in one pass."""
    tokens = explode_tokens(_lines(spark, folder), "line", " ")
    return heavy_hitters(tokens, "token", min_share=0.001, out_col="word", count_col="count_est")
