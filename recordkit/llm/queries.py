"""The operators applied to the corpus tables: each query is (spark, folder) -> DataFrame.

Tables are ``<folder>/<name>.parquet``: ``documents`` (doc_id, text, lang, source),
``labels`` (doc_id, quality, toxic), ``embeddings`` (vec_id, embedding) and ``pages``
(page_id, url, html).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordkit.llm.bpe import tokenize
from recordkit.llm.exact_dedup import exact_duplicates
from recordkit.llm.exact_search import top_k
from recordkit.llm.fill_middle import fill_in_middle, restored
from recordkit.llm.html_text import extract_text
from recordkit.llm.jaccard_join import jaccard_groups
from recordkit.llm.licenses import find_licences
from recordkit.llm.mixing import mix_sources
from recordkit.llm.quality import score_texts
from recordkit.llm.simhash import simhash_groups
from recordkit.llm.storage import stored
from recordkit.llm.url_filter import host_of, judge_urls, path_of
from recordkit.llm.warc import index_archives, read_records, with_revisits, write_archives
from recordkit.session import new_output_dir
from recordkit.sources.tables import read_table

# Share of each language and kind of text in the mixed corpus; sources weigh alike.
MIX_WEIGHTS = {
    "domain": {"note": 0.1, "article": 0.5, "book": 0.4},
    "language": {"en": 0.6, "de": 0.15, "fr": 0.15, "es": 0.1},
}


def word_vocabulary(folder: str | None = None) -> str:
    """The JSON text of the word-level vocabulary in ``folder`` ($TOKENIZER_DIR if None)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def token_digests(documents: DataFrame) -> DataFrame:
    """Number of tokens of every text, and digests of its ids and of their decoded text."""
    return tokenize(documents, word_vocabulary()).select(
        "doc_id", F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded and decoded with the word-level vocabulary."""
    return token_digests(read_table(spark, folder, "documents"))


def mix_levels() -> dict[str, Column]:
    """The tree over documents: kind of text by length, language, source."""
    length = F.coalesce(F.length("text"), F.lit(0))
    kind = F.when(length < 1000, "note").when(length < 8000, "article").otherwise("book")
    return {"domain": kind, "language": F.col("lang"), "source": F.col("source")}


def mixed_documents(documents: DataFrame) -> DataFrame:
    """The documents drawn for the target weights, within as many words as there are."""
    return mix_sources(documents, mix_levels(), "doc_id", "text", MIX_WEIGHTS)


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are drawn, in which epoch, for the target weights."""
    return mixed_documents(read_table(spark, folder, "documents")).select(
        "doc_id", "lang", "source", "mix_leaf", "mix_epoch", "mix_tokens")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return jaccard_groups(read_table(spark, folder, "documents"), "doc_id", "text", words=3, per_hundred=90).select(
        "doc_id", "n_shingles", "component_id")


def held_out() -> Column:
    """Whether a document's labels are kept for measuring the classifier."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learnt from the labels that are not held out."""
    scored = score_texts(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"),
                         learn_from=~held_out())
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with equal texts, and the one of each that stays."""
    return exact_duplicates(read_table(spark, folder, "documents"), "doc_id", "text").drop("row_key")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty best matches of every twentieth vector among all others."""
    vectors = read_table(spark, folder, "embeddings")
    return top_k(vectors, F.col("vec_id") % 20 == 0, "vec_id", "embedding", k=20)


#: Sites that are blocked or allowed whatever their reputation.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def page_outcomes(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """[host, bad] of pages whose document is labelled; a page's path ends with the number
    of its document. A page is bad if the document is of low quality or toxic."""
    number = F.regexp_extract(path_of("url"), r"^/[^/]*/(\d{1,18})", 1)
    numbered = pages.select(host_of("url").alias("host"), number.try_cast("bigint").alias("doc_id"))
    bad = ((F.col("quality") == 0) | (F.col("toxic") == 1)).cast("int")
    judged = labels.groupBy("doc_id").agg(F.max(bad).alias("bad"))
    return numbered.join(judged, "doc_id").select("host", "bad")


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's host and path, the rule that fits, and whether the page is let through."""
    pages = read_table(spark, folder, "pages")
    outcomes = page_outcomes(pages, read_table(spark, folder, "labels"))
    return judge_urls(pages, outcomes, "page_id", "url", URL_RULES)


def page_archive_records(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to archives and read back: size, digest and kind of each record."""
    archives = new_output_dir(spark, "archives")
    pages = read_table(spark, folder, "pages").select(
        F.col("page_id").alias("id"), "url", F.col("html").alias("payload"))
    write_archives(with_revisits(pages), archives, "2026-01-01T00:00:00Z")
    index = stored(index_archives(spark, archives), "archive_index")

    def page(column: str) -> Column:
        return F.regexp_extract(column, r"(-?\d+)>$", 1).try_cast("bigint")

    return read_records(index).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("refers_to").alias("refers_to"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(read_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("bigint"))


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice in the documents, with its place."""
    return find_licences(read_table(spark, folder, "documents"), "doc_id", "text")


def similar_fingerprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose fingerprints differ in two bits at most."""
    return simhash_groups(read_table(spark, folder, "documents"), "doc_id", "text").drop("row_key")


def middle_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as a fill-in-the-middle sample, with digests of the sample and of the
    text rebuilt from it."""
    samples = fill_in_middle(read_table(spark, folder, "documents"), "doc_id", "text")
    return samples.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                          F.sha2(restored("output", "form"), 256).alias("restored_sha256"))
