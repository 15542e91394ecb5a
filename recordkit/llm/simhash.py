"""SimHash near-duplicates: texts whose 64-bit fingerprints differ in two bits at most.

A fingerprint is cut into two segments. If two fingerprints differ in two bits at most, one of
their segments differs in one bit at most, so both have the same variant of that segment with
one bit deleted. Every fingerprint is listed under the 64 deletion variants of its segments;
two that meet under one are compared whole.

Under a variant that more fingerprints have, comparing all with all would grow with the
square of their number. These are listed under the 65 fingerprints that differ from them in
one bit at most instead: two share one of those exactly if they differ in two bits at most,
and no such list is longer than 65.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from recordkit.llm.arrow_text import ASCII_LOWER, flat_bytes, slices, word_bounds
from recordkit.llm.selection import row_key
from recordkit.operators.graphs import connected_components
from recordkit.sources.tables import materialize

SEED = 42
# Shingles whose bits are counted at once.
COUNTED = 1 << 16
# Fingerprints under one variant that are compared with each other: a single pair, so that the
# pairs never outgrow the fingerprints.
COMPARED = 2


def spaced_words(data: np.ndarray, offsets: np.ndarray) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """(bytes, start, end, first word of each text and the end): the words of all texts in
    lower case, one space after each."""
    start, end, first = word_bounds(data, offsets)
    sizes = end - start + 1
    new_end = np.cumsum(sizes)
    out = np.full(int(new_end[-1]) if len(sizes) else 0, 32, np.uint8)
    shift = np.repeat(start - (new_end - sizes), sizes)
    at = np.arange(len(out))
    within = np.ones(len(out), bool)
    within[new_end - 1] = False
    out[within] = ASCII_LOWER[data[(at + shift)[within]]]
    return out.tobytes(), new_end - sizes, new_end - 1, first


def simhashes(texts: pa.Array, words: int = 3) -> np.ndarray:
    """The fingerprint of every text: a bit is set if more than half of the hashes of its
    ``words``-word shingles have it. Repeated shingles count each time."""
    data, start, end, first = spaced_words(*flat_bytes(texts))
    n_words = np.diff(first)
    counts = np.where(n_words >= words, n_words - words + 1, np.minimum(n_words, 1))
    bounds = np.concatenate(([0], np.cumsum(counts)))
    owner = np.repeat(np.arange(len(counts)), counts)
    begins = np.arange(int(bounds[-1])) + np.repeat(first[:-1] - bounds[:-1], counts)
    lasts = begins + np.minimum(n_words, words)[owner] - 1
    totals = np.zeros((len(counts), 64), np.int64)
    for a in range(0, len(owner), COUNTED):
        part = slice(a, a + COUNTED)
        hashes = np.array([xxh64_intdigest(data[x:y], SEED) for x, y in zip(
            start[begins[part]].tolist(), end[lasts[part]].tolist())], np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        at = np.flatnonzero(np.append(True, owner[part][1:] != owner[part][:-1]))
        totals[owner[part][at]] += np.add.reduceat(bits, at, axis=0, dtype=np.int32)
    most = (2 * totals > counts[:, None]).astype(np.uint8)
    return np.packbits(most, axis=1, bitorder="little").view(np.uint64).ravel()


def _describe(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column("text")):
                rows = batch.slice(a, b - a)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("id"), rows.column("row_key"), pa.array(simhashes(rows.column("text"), words).view(np.int64))],
                    ["id", "row_key", "bits"])
    return run


def _signed(bits: int) -> Column:
    return F.lit(bits - (1 << 64) if bits >> 63 else bits)


def deletion_variants(bits: str) -> Column:
    """The halves of a fingerprint, each with every one of its bits deleted. The number of the
    deleted bit lies above the other 32 of a variant."""
    low, high = F.col(bits), F.shiftrightunsigned(bits, 32)
    return F.array(*[half.bitwiseAND(F.lit(0xFFFFFFFF ^ 1 << i)).bitwiseOR(F.lit(n * 32 + i << 32))
                     for n, half in enumerate((low, high)) for i in range(32)])


def close_fingerprints(bits: str) -> Column:
    """A fingerprint and all that differ from it in one bit."""
    return F.array(F.col(bits), *[F.col(bits).bitwiseXOR(_signed(1 << i)) for i in range(64)])


def fingerprint_links(prints: DataFrame, compared: int = COMPARED) -> DataFrame:
    """[a, b]: links that connect all distinct fingerprints ``prints`` ([bits]) which differ
    in two bits at most, directly or through others; all of them are such pairs, or both
    ends differ from a third fingerprint in one bit."""
    listed = prints.select("bits", F.explode(deletion_variants("bits")).alias("variant"))
    shared = materialize(listed.groupBy("variant").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "shared_variants")
    met = materialize(listed.join(shared, "variant"), "met_fingerprints")

    few = met.where(F.col("n") <= compared).groupBy("variant").agg(F.collect_list("bits").alias("all"))
    pairs = few.select("all", F.explode("all").alias("a")).select("a", F.explode("all").alias("b")).where(
        (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= 2))
    crowded = met.where(F.col("n") > compared).select("bits").distinct()
    around = crowded.select("bits", F.explode(close_fingerprints("bits")).alias("centre")).groupBy("centre").agg(
        F.collect_list("bits").alias("all")).where(F.size("all") > 1)
    stars = around.select(F.array_min("all").alias("a"), F.explode("all").alias("b")).where("a != b")
    return pairs.unionByName(stars).distinct()


def simhash_groups(texts: DataFrame, id_col: str, text_col: str, words: int = 3) -> DataFrame:
    """[id_col, fingerprint, component_id, row_key] for every row of ``texts``.

    Words are runs of characters other than ASCII white space, A-Z lower-cased; shingles are
    ``words`` words joined by spaces (with fewer words, the whole sequence). ``fingerprint``
    has 16 hexadecimal digits; ``component_id`` is the smallest id reachable through
    fingerprints that differ in two bits at most, itself included.

    Texts that are NULL, empty or without words have the fingerprint zero, which links like
    any other. Repeated rows, and rows that share an id, are each returned. A NULL id is never
    a component's smallest id unless there is no other. ``row_key`` finds the row again (see
    ``selection``). Other columns are not read. An empty table gives an empty result.
    """
    source = texts.select(F.col(id_col).alias("id"), row_key(id_col, text_col).alias("row_key"),
                          F.col(text_col).cast("string").alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    described = materialize(source.mapInArrow(_describe(words), f"id {id_type}, row_key bigint, bits bigint"), "simhashes")
    prints = materialize(described.groupBy("bits").agg(F.min("id").alias("least")), "fingerprints")
    groups = connected_components(fingerprint_links(prints.select("bits")), "a", "b")
    rooted = prints.join(groups.withColumnRenamed("node", "bits"), "bits", "left").select(
        "bits", "least", F.coalesce("component", "bits").alias("component"))
    smallest = rooted.groupBy("component").agg(F.min("least").alias("component_id"))
    labelled = materialize(rooted.join(smallest, "component").select("bits", "component_id"), "fingerprint_groups")
    return described.join(labelled, "bits").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id", "row_key")
