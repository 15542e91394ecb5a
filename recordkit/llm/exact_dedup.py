"""Exact duplicates of whole texts by composable polynomial fingerprints.

A text is cut into chunks of bytes; the fingerprint of a chunk is a polynomial in its
bytes, and fingerprints of neighbouring parts combine by shifting one by the length of
the other, so chunks of huge texts are hashed side by side. Texts with equal fingerprints
are then compared chunk by chunk: of all texts in a group only the least and the greatest
version of each chunk travel, whatever the size of the group.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordkit.llm.arrow_text import ASCII_LOWER, flat_bytes, slices
from recordkit.llm.selection import once_each, row_key, without_rows
from recordkit.llm.storage import stored
from recordkit.operators.joins import semi_join

CHUNK = 1 << 16
HASHED_CHUNKS = 32  # chunks hashed side by side, which bounds the memory for a text of any size
COMPARED_CHARS = 1 << 14
MODULI = (2147483647, 2147483629)  # the two largest primes below 2**31
BASES = (1103515245, 1220703125)


def combine(left: int, right: int, left_length: int, modulus: int, base: int) -> int:
    """The fingerprint of two joined parts from theirs and the length of the left one."""
    return (left + right * pow(base, left_length, modulus)) % modulus


def fingerprints(data: np.ndarray, offsets: np.ndarray, modulus: int, base: int) -> np.ndarray:
    """The polynomial fingerprint of every text in a flat array of bytes, A-Z lower-cased."""
    sizes = np.diff(offsets)
    out = np.zeros(len(sizes), np.int64)
    if not len(data):
        return out
    powers = np.ones(CHUNK, np.int64)
    for i in range(16):  # doubled from 1 to CHUNK entries
        powers[1 << i : 2 << i] = powers[: 1 << i] * pow(base, 1 << i, modulus) % modulus
    chunks = -(-sizes // CHUNK)
    owner = np.repeat(np.arange(len(sizes)), chunks)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(chunks) - chunks, chunks)
    start = offsets[owner] + nth * CHUNK
    length = np.diff(np.append(start, len(data)))
    parts = np.zeros(len(start), np.int64)
    cuts = np.searchsorted(start, np.arange(0, len(data), HASHED_CHUNKS * CHUNK))
    cuts = np.unique(np.append(cuts, len(start))).tolist()
    for a, b in zip(cuts, cuts[1:]):
        piece = ASCII_LOWER[data[start[a]:start[b - 1] + length[b - 1]]]
        at = start[a:b] - start[a]
        place = np.arange(len(piece)) - np.repeat(at, length[a:b])
        # A chunk's sum stays below 2**8 * 2**31 * 2**16.
        parts[a:b] = np.add.reduceat((piece.astype(np.int64) + 1) * powers[place], at) % modulus
    single = nth == 0
    out[owner[single]] = parts[single]
    for i in np.flatnonzero(~single).tolist():
        row = owner[i]
        out[row] = combine(int(out[row]), int(parts[i]), int(nth[i]) * CHUNK, modulus, base)
    return out


def _digest(text: np.ndarray) -> str:
    """SHA-256 of a text with A-Z lower-cased, a run of chunks at a time."""
    digest, step = hashlib.sha256(), HASHED_CHUNKS * CHUNK
    for start in range(0, len(text), step):
        digest.update(ASCII_LOWER[text[start:start + step]])
    return digest.hexdigest()


def _describe(moduli: tuple[int, int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column("text")):
                data, offsets = flat_bytes(batch.column("text")[a:b])
                one, two = (fingerprints(data, offsets, m, p) for m, p in zip(moduli, BASES))
                at = offsets.tolist()
                digests = [_digest(data[x:y]) for x, y in zip(at, at[1:])]
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c)[a:b] for c in ("id", "row_key", "text_key")), pa.array((one << 31) + two),
                     pa.array(np.diff(offsets)), pa.array(digests)],
                    ["id", "row_key", "text_key", "fingerprint", "n_bytes", "text_sha256"])
    return run


def exact_duplicates(texts: DataFrame, id_col: str, text_col: str,
                     moduli: tuple[int, int] = MODULI) -> DataFrame:
    """[id_col, keep_id, group_size, kept, text_sha256, row_key] for every row of ``texts``.

    Texts are equal when identical after lower-casing A-Z; NULL counts as empty. Of equal
    texts the row with the largest id stays (``keep_id``, ``kept``); ``text_sha256`` is
    the digest of the lower-cased text in UTF-8. Repeated rows count in ``group_size``,
    and rows that repeat the id that stays are all marked as kept. A NULL id stays only if
    its group has no other. Other columns are not read; an empty table gives an empty
    result. ``row_key`` finds the row again (see ``selection``). ``moduli`` are the primes of the fingerprint; smaller ones only let more
    different texts meet, which the comparison tells apart.
    """
    source = texts.select(F.col(id_col).alias("id"), row_key(id_col, text_col).alias("row_key"),
                          F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    keyed = source.withColumn("text_key", F.xxhash64("text"))
    id_type = source.schema["id"].dataType.simpleString()
    described = stored(keyed.mapInArrow(
        _describe(moduli),
        f"id {id_type}, row_key bigint, text_key bigint, fingerprint bigint, n_bytes bigint, text_sha256 string"), "fingerprints")

    key = ["fingerprint", "n_bytes"]
    met = described.groupBy(*key, "text_key").agg(F.count(F.lit(1)).alias("n"))
    repeated = met.groupBy(*key).agg(F.sum("n").alias("n")).where("n > 1").select(*key)
    compared = stored(met.join(repeated, key, "left_semi").select(*key, "text_key"), "met_texts")
    chunk = F.explode(F.sequence(F.lit(0), F.floor((F.length("text") - 1) / COMPARED_CHARS).cast("int")))
    chunks = (
        semi_join(keyed, compared, "text_key").where("text != ''").join(compared, "text_key")
        .withColumn("nth", chunk)
        .select(*key, "nth", F.translate(
            F.substring("text", F.col("nth") * COMPARED_CHARS + 1, F.lit(COMPARED_CHARS)),
            "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz").alias("part"))
    )
    differing = stored(
        chunks.groupBy(*key, "nth").agg(F.min("part").alias("a"), F.max("part").alias("b"))
        .where("a != b").select(*key).distinct().withColumn("differs", F.lit(True)), "collisions")

    # Only texts that met by chance need their digest to be told apart.
    split = described.join(differing, key, "left").withColumn(
        "told_by", F.when(F.col("differs"), F.col("text_sha256")).otherwise(""))
    # Stored, so that adaptive execution can split a group with very many copies in the join.
    groups = stored(split.groupBy(*key, "told_by").agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")),
                    "copy_groups")
    return split.join(groups, [*key, "told_by"]).select(
        F.col("id").alias(id_col), "keep_id", "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256", "row_key")


def without_duplicates(texts: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``texts`` with one row left of all that have equal texts; columns unchanged."""
    judged = stored(exact_duplicates(texts, id_col, text_col), "duplicates")
    repeated = judged.where("kept").groupBy("row_key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return once_each(without_rows(texts, judged.where("not kept"), id_col, text_col), repeated, id_col, text_col)
