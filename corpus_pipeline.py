"""From raw documents to token ids: filter, deduplicate, mix and encode a corpus.

Each stage takes the documents that its predecessor kept and returns those that it keeps,
with the same columns; the last returns token ids. Stages are written as Parquet to the
shared folder of the session, so a stage can be inspected or repeated by itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordkit.llm.bpe import tokenize
from recordkit.llm.exact_dedup import without_duplicates
from recordkit.llm.jaccard_join import without_near_duplicates
from recordkit.llm.quality import score_texts
from recordkit.llm.queries import held_out, mixed_documents, word_vocabulary
from recordkit.llm.selection import without_rows
from recordkit.llm.storage import stored
from recordkit.sources.tables import read_table


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    labels = read_table(spark, sf_dir, "labels")
    scored = stored(score_texts(docs, labels, learn_from=~held_out()), "quality")
    return without_rows(docs, scored.where("predicted = 0"), "doc_id", "text")


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of all with equal texts."""
    return without_duplicates(docs, "doc_id", "text")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group linked by four fifths of their five-word shingles."""
    return without_near_duplicates(docs, "doc_id", "text", words=5, per_hundred=80)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents drawn for the target weights; one drawn in two epochs appears twice."""
    return mixed_documents(docs).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    return tokenize(docs, word_vocabulary()).select("doc_id", F.size("token_ids").alias("n_tokens"), "token_ids")


STAGES = [
    ("quality classifier", keep_quality),
    ("exact dedup", drop_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("mixing sources to target weights", mix),
    ("BPE encoding and decoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, one after the other, over the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "pipeline")
    return docs
