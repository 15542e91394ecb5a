"""Byte-pair encoding and decoding with a public vocabulary file.

A task looks up the space-separated pieces of its texts in a table of pieces that it has
encoded before. All pieces that are new in a slice of texts are encoded together: the
symbols of all their words lie in one flat array, and each round finds the lowest-ranked
pair of every word by binary search over the sorted pair keys and merges it everywhere in
that word.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordkit.llm.arrow_text import flat_bytes, release_memory, slices

_NO_RANK = np.iinfo(np.int32).max


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary:
    printable Latin-1 characters for themselves, the others from U+0100 on, in order."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in set(own))}
    return [chr(others.get(b, b)) for b in range(256)]


class Vocabulary:
    """A byte-level BPE vocabulary with word ends, from the JSON text of its file.

    ``cached_pieces`` bounds the table of pieces in memory; a full table is started anew,
    which costs time and changes no result.
    """

    def __init__(self, source: str, cached_pieces: int = 200_000):
        spec = json.loads(source)
        model = spec["model"]
        ids: dict[str, int] = model["vocab"]
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        tokens = {i: t for t, i in chain(ids.items(), self.added.items())}
        self.tokens = pa.array([tokens.get(i, "") for i in range(max(tokens) + 1)])
        self.split_added = regex.compile("(" + "|".join(map(regex.escape, self.added)) + ")")
        self.words = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"] + "| ")
        end = model["end_of_word_suffix"] or ""
        self.inner = np.array([ids[c] for c in byte_symbols()], np.int64)
        self.final = np.array([ids[c + end] for c in byte_symbols()], np.int64)
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        keys = np.array([(ids[a] << 32) + ids[b] for a, b in merges], np.int64)
        made = np.array([ids[a + b] for a, b in merges], np.int64)
        # Sorted by key for the search, with two guards at the end.
        order = np.argsort(keys, kind="stable")
        self.keys = np.append(keys[order], np.iinfo(np.int64).max)
        self.ranks = np.append(order.astype(np.int32), _NO_RANK)
        self.made = np.append(made[order], -1)
        self.cached_pieces = cached_pieces
        self._forget()

    def _forget(self) -> None:
        self.row: dict[str, int] = {"": 0}
        self.piece_ids = [np.zeros(0, np.int32)]
        self.piece_sizes = [np.zeros(1, np.int64)]

    def merge_words(self, raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all words, ids per word) of the words in a flat byte array: merge
        rounds over all words at once."""
        n_words = len(offsets) - 1
        symbol = self.inner[raw]
        symbol[offsets[1:] - 1] = self.final[raw[offsets[1:] - 1]]
        word = np.repeat(np.arange(n_words), np.diff(offsets))
        place = np.arange(len(raw))
        finished = []
        while len(symbol):
            key = (symbol[:-1] << 32) + symbol[1:]
            found = np.searchsorted(self.keys, key)
            hit = (self.keys[found] == key) & (word[1:] == word[:-1])
            rank = np.append(np.where(hit, self.ranks[found], _NO_RANK), _NO_RANK)
            begins = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            lengths = np.diff(np.append(begins, len(word)))
            lowest = np.repeat(np.minimum.reduceat(rank, begins), lengths)
            done = lowest == _NO_RANK
            if done.any():
                finished.append((place[done], word[done], symbol[done]))
            merge = (rank == lowest) & ~done
            # In a run such as "aaaa" every other pair is merged, from the left.
            at = np.flatnonzero(merge)
            run = np.append(True, np.diff(at) != 1)[: len(at)]
            run_start = np.maximum.accumulate(np.where(run, np.arange(len(at)), 0))
            at = at[(np.arange(len(at)) - run_start) % 2 == 0]
            symbol[at] = self.made[found[at]]
            keep = ~done
            keep[at + 1] = False
            symbol, word, place = symbol[keep], word[keep], place[keep]
        if not finished:
            return np.zeros(0, np.int32), np.zeros(n_words, np.int64)
        place, word, symbol = (np.concatenate(x) for x in zip(*finished))
        return symbol[np.argsort(place)].astype(np.int32), np.bincount(word, minlength=n_words)

    def _learn(self, pieces: list[str]) -> None:
        """Encode new pieces, all in one pass, and add them to the table."""
        joined = " ".join(pieces)
        if not joined.isascii():
            # Characters are lower-cased one by one, so a final sigma has no own form.
            joined = unicodedata.normalize("NFC", joined).replace("Σ", "σ")
        found = pa.array(self.words.findall(joined.lower()), pa.string())
        gap = pc.equal(found, " ").to_numpy(zero_copy_only=False)
        words_before = np.cumsum(~gap)
        ends = np.append(words_before[gap], words_before[-1] if len(gap) else 0)
        ids, sizes = self.merge_words(*flat_bytes(found.filter(pa.array(~gap))))
        id_ends = np.concatenate(([0], np.cumsum(sizes)))[ends]
        self.row.update(zip(pieces, range(len(self.row), len(self.row) + len(pieces))))
        self.piece_ids.append(ids)
        self.piece_sizes.append(np.diff(np.concatenate(([0], id_ends))))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(ids, offsets): the token ids of text i are ``ids[offsets[i]:offsets[i+1]]``."""
        if len(self.row) > self.cached_pieces:
            self._forget()
        split = [self._pieces(t) for t in texts]
        new = set().union(*split).difference(self.row)
        if new:
            self._learn(list(new))
            self.piece_ids = [np.concatenate(self.piece_ids)]
            self.piece_sizes = [np.concatenate(self.piece_sizes)]
            self.starts = np.cumsum(self.piece_sizes[0]) - self.piece_sizes[0]
        elif len(self.row) == 1:
            self.starts = np.zeros(1, np.int64)
        counts = np.fromiter(map(len, split), np.int64, len(split))
        rows = np.fromiter(map(self.row.__getitem__, chain.from_iterable(split)), np.int64, int(counts.sum()))
        sizes = self.piece_sizes[0][rows]
        ends = np.concatenate(([0], np.cumsum(sizes)))
        at = np.arange(ends[-1]) + np.repeat(self.starts[rows] - ends[:-1], sizes)
        return self.piece_ids[0][at], ends[np.concatenate(([0], np.cumsum(counts)))]

    def _pieces(self, text: str) -> list[str]:
        if self.added and any(t in text for t in self.added):
            parts = self.split_added.split(text)
            for i in range(1, len(parts), 2):
                if parts[i] not in self.row:
                    self.row[parts[i]] = len(self.row)
                    self.piece_ids.append(np.array([self.added[parts[i]]], np.int32))
                    self.piece_sizes.append(np.ones(1, np.int64))
                    self.piece_ids = [np.concatenate(self.piece_ids)]
                    self.piece_sizes = [np.concatenate(self.piece_sizes)]
                    self.starts = np.cumsum(self.piece_sizes[0]) - self.piece_sizes[0]
            return [p for i, part in enumerate(parts) for p in ([part] if i % 2 else self._plain(part))]
        return self._plain(text)

    @staticmethod
    def _plain(text: str) -> list[str]:
        return text.replace("\n", " ").replace("\t", " ").split(" ")

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """The texts of token ids: the tokens, special ones too, joined by one space."""
        lists = pa.LargeListArray.from_arrays(
            pa.array(offsets, pa.int64()), self.tokens.take(pa.array(ids)).cast(pa.large_string()))
        return pc.binary_join(lists, pa.scalar(" ", pa.large_string())).cast(pa.string())


def tokenize(texts: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """[id_col, token_ids, decoded]: the token ids of every whole text and the text that
    they decode to. ``vocabulary`` is the JSON text of a tokenizer file.

    No special tokens are added; their strings in a text become those tokens. NULL counts
    as an empty text, which has no ids and decodes to an empty text. Repeated rows are
    each encoded; rows are independent, so ids may be NULL or repeated. Other columns are
    not read.
    """
    source = texts.select(F.col(id_col).alias("id"),
                          F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    shared = texts.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = Vocabulary(shared.value)
        for batch in batches:
            for a, b in slices(batch.column("text")):
                ids, offsets = bpe.encode(batch.column("text")[a:b].to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id")[a:b],
                     pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids)),
                     bpe.decode(ids, offsets)], ["id", "token_ids", "decoded"])
        del bpe
        release_memory()

    id_type = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(run, f"id {id_type}, token_ids array<int>, decoded string").withColumnRenamed("id", id_col)
