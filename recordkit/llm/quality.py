"""Quality classifier for texts: kernel ridge regression on document statistics.

Each text is described by a few dozen statistics (lengths, character classes, repeated
words and lines). Random Fourier features approximate a Gaussian kernel over them; every
task sums its share of the normal equations, and their small total is solved for the ridge
weights. Isotonic regression on scores of rows held back from a fit turns raw scores into
probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordkit.llm.arrow_text import flat_bytes, mix, slices, word_hashes
from recordkit.llm.selection import row_key
from recordkit.llm.storage import stored

# Classes of bytes whose shares of a text are statistics.
CLASSES = {
    "lower": b"abcdefghijklmnopqrstuvwxyz", "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digit": b"0123456789",
    "space": b" \t", "line": b"\n\r", "stop": b".!?", "comma": b",;:", "quote": b"'\"()-", "bar": b"|",
    "mark": b"*#$%&", "link": b"/@_=~^+\\", "bracket": b"<>{}[]`", "high": bytes(range(128, 256)),
}
N_STATISTICS = len(CLASSES) + 11
FOLDS = 5
_CLASS = np.full(256, len(CLASSES), np.int64)
for _i, _bytes in enumerate(CLASSES.values()):
    _CLASS[list(_bytes)] = _i


def _distinct(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(number of distinct hashes, count of the most frequent one) for each text."""
    n, owner = np.diff(first), np.repeat(np.arange(len(first) - 1), np.diff(first))
    distinct, most = np.zeros(len(n)), np.zeros(len(n))
    if len(owner):
        order = np.lexsort((hashes[first[0]:first[-1]], owner))
        h = hashes[first[0]:first[-1]][order]
        at = np.flatnonzero(np.append(True, (h[1:] != h[:-1]) | (owner[1:] != owner[:-1])))
        np.add.at(distinct, owner[at], 1)
        np.maximum.at(most, owner[at], np.diff(np.append(at, len(h))))
    return distinct, most


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of :data:`N_STATISTICS` numbers for each text; all are finite."""
    data, offsets = flat_bytes(texts)
    n, size = len(offsets) - 1, np.diff(offsets)
    owner = np.repeat(np.arange(n), size)
    counts = np.bincount(owner * (len(CLASSES) + 1) + _CLASS[data], minlength=n * (len(CLASSES) + 1))
    shares = counts.reshape(n, -1)[:, :-1] / np.maximum(size, 1)[:, None]
    word, start, end, first = word_hashes(data, offsets)
    length = end - start
    n_words = np.diff(first)
    some = np.maximum(n_words, 1)
    word_owner = np.repeat(np.arange(n), n_words)
    mean = np.bincount(word_owner, length, n) / some
    spread = np.sqrt(np.maximum(np.bincount(word_owner, length.astype(float) ** 2, n) / some - mean**2, 0))
    long_words = np.bincount(word_owner, length > 15, n) / some
    distinct, most = _distinct(word, first)
    # Lines: a hash of each from the sum of its words, each at its place in the line.
    starts = np.unique(np.concatenate((offsets[:-1][size > 0], np.flatnonzero(data == 10) + 1)))
    starts = starts[starts < len(data)]
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(
        data.astype(np.uint64) + (np.arange(len(data), dtype=np.uint64)
                                  - np.repeat(starts, np.diff(np.append(starts, len(data)))).astype(np.uint64)
                                  if len(data) else np.zeros(0, np.uint64)) * np.uint64(257)))))
    line = sums[np.append(starts[1:], len(data))] - sums[starts] if len(starts) else np.zeros(0, np.uint64)
    first_line = np.searchsorted(starts, offsets)
    n_lines = np.diff(first_line)
    distinct_lines, most_line = _distinct(line, first_line)
    return np.column_stack((
        shares, np.log1p(size), np.log1p(n_words), mean, spread, long_words,
        distinct / some, most / some, np.log1p(n_words / np.maximum(n_lines, 1)), np.log1p(n_lines),
        distinct_lines / np.maximum(n_lines, 1), most_line / np.maximum(n_lines, 1)))


def describe(texts: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """[id, row_key, statistics] for every row; NULL counts as an empty text."""
    source = texts.select(F.col(id_col).alias("id"), row_key(id_col, text_col).alias("row_key"),
                          F.col(text_col).cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column("text")):
                numbers = statistics(batch.column("text")[a:b])
                lists = pa.ListArray.from_arrays(
                    pa.array(np.arange(len(numbers) + 1, dtype=np.int32) * N_STATISTICS), pa.array(numbers.ravel()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id")[a:b], batch.column("row_key")[a:b], lists], ["id", "row_key", "statistics"])

    id_type = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(run, f"id {id_type}, row_key bigint, statistics array<double>")


@dataclass
class Model:
    """Scaling, random features, ridge weights and the isotonic steps of the score."""

    center: np.ndarray
    scale: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray
    levels: np.ndarray

    def features(self, statistics: np.ndarray) -> np.ndarray:
        scaled = np.clip((statistics - self.center) / self.scale, -8, 8)
        waves = np.sqrt(2 / len(self.phases)) * np.cos(scaled @ self.frequencies + self.phases)
        return np.column_stack((np.ones(len(scaled)), waves))

    def raw(self, statistics: np.ndarray) -> np.ndarray:
        return self.features(statistics) @ self.weights

    def score(self, statistics: np.ndarray) -> np.ndarray:
        """Probability of label 1, between 0 and 1."""
        return np.interp(self.raw(statistics), self.thresholds, self.levels)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, N_STATISTICS)


def isotonic(weight: np.ndarray, mean: np.ndarray) -> np.ndarray:
    """The closest non-decreasing sequence: neighbours out of order are pooled."""
    blocks: list[list[float]] = []
    for w, m in zip(weight.tolist(), mean.tolist()):
        blocks.append([w, m, 1])
        while len(blocks) > 1 and blocks[-2][1] >= blocks[-1][1]:
            w2, m2, n2 = blocks.pop()
            w1, m1, n1 = blocks.pop()
            blocks.append([w1 + w2, (w1 * m1 + w2 * m2) / (w1 + w2), n1 + n2])
    return np.repeat([b[1] for b in blocks], [int(b[2]) for b in blocks])


def fit(labelled: DataFrame, n_features: int = 256, ridge: float = 1e-3, width: float = 1.0,
        max_rows: int = 100_000, bins: int = 200, seed: int = 7) -> Model:
    """Fit on [id, statistics, label]; ``label`` is 0 or 1.

    At most about ``max_rows`` labelled rows are used, chosen by a hash of their id. The
    score of each fold under weights fitted without it calibrates the score. Without both labels every text scores the
    average label, or one half without any.
    """
    n = labelled.count()
    chance = F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(1_000_000)) / 1_000_000
    used = labelled.where(chance < min(1.0, max_rows / max(n, 1))).withColumn(
        "fold", F.pmod(F.xxhash64("id", F.lit(seed + 1)), F.lit(FOLDS)))
    # Few partitions: each sends one matrix of n_features squared numbers.
    used = stored(used.select("statistics", F.col("label").cast("double").alias("label"), "fold"), "labelled").coalesce(8)

    moments = used.agg(
        *[F.avg(F.col("statistics")[i]).alias(f"m{i}") for i in range(N_STATISTICS)],
        *[F.stddev_pop(F.col("statistics")[i]).alias(f"s{i}") for i in range(N_STATISTICS)],
        F.avg("label").alias("rate")).first()
    rate = 0.5 if moments["rate"] is None else moments["rate"]
    center = np.array([moments[f"m{i}"] or 0.0 for i in range(N_STATISTICS)])
    scale = np.array([moments[f"s{i}"] or 1.0 for i in range(N_STATISTICS)])
    random = np.random.default_rng(seed)
    model = Model(center, scale, random.normal(size=(N_STATISTICS, n_features)) * width / np.sqrt(N_STATISTICS),
                  random.uniform(0, 2 * np.pi, n_features), np.zeros(n_features + 1),
                  np.array([0.0, 1.0]), np.array([rate, rate]))
    if rate in (0.0, 1.0) or not n:
        return model

    def equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FOLDS, n_features + 1, n_features + 2))
        for batch in batches:
            z, fold = model.features(_matrix(batch.column("statistics"))), batch.column("fold").to_numpy()
            both = np.column_stack((z, batch.column("label").to_numpy()))
            for k in range(FOLDS):
                total[k] += z[fold == k].T @ both[fold == k]
        yield pa.RecordBatch.from_pydict({"sums": [total.tobytes()]})

    folds = sum(np.frombuffer(p["sums"]).reshape(FOLDS, n_features + 1, n_features + 2)
                for p in used.mapInArrow(equations, "sums binary").toLocalIterator())

    def solve(total: np.ndarray) -> np.ndarray:
        penalty = ridge * max(total[0, 0], 1) * np.eye(n_features + 1) / n_features
        penalty[0, 0] = 1e-9
        return np.linalg.solve(total[:, :-1] + penalty, total[:, -1])

    model.weights = solve(folds.sum(axis=0))
    held_back = np.column_stack([solve(folds.sum(axis=0) - folds[k]) for k in range(FOLDS)])

    def binned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((bins, 2))
        for batch in batches:
            z, fold = model.features(_matrix(batch.column("statistics"))), batch.column("fold").to_numpy()
            raw = (z @ held_back)[np.arange(len(z)), fold]
            at = np.clip(((raw + 0.5) / 2 * bins).astype(int), 0, bins - 1)
            np.add.at(counts, at, np.column_stack((np.ones(len(at)), batch.column("label").to_numpy())))
        yield pa.RecordBatch.from_pydict({"sums": [counts.tobytes()]})

    counts = sum(np.frombuffer(p["sums"]).reshape(bins, 2)
                 for p in used.mapInArrow(binned, "sums binary").toLocalIterator())
    seen = np.flatnonzero(counts[:, 0])
    levels = isotonic(counts[seen, 0], counts[seen, 1] / counts[seen, 0])
    model.thresholds, model.levels = (seen + 0.5) / bins * 2 - 0.5, levels
    return model


def score_texts(texts: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                label_col: str = "quality", learn_from: Column | None = None, threshold: float = 0.7,
                max_rows: int = 100_000) -> DataFrame:
    """[id_col, score, predicted, row_key] for every row of ``texts``.

    ``labels`` holds [id_col, label_col]; labels other than 0 and 1 are left out, and so
    are rows where ``learn_from`` (a condition on id_col) isn't true. ``score`` is the
    probability of label 1 by the whole text alone; ``predicted`` is 1 from ``threshold``
    on. NULL counts as an empty text. Repeated rows are each scored; a NULL id matches no
    label. ``row_key`` finds the row again (see ``selection``).
    Other columns are not read; an empty table gives an empty result. The model is
    fitted on ``max_rows`` labelled rows at most.
    """
    described = stored(describe(texts, id_col, text_col), "text_statistics")
    usable = labels.where(F.col(label_col).isin(0, 1))
    usable = (usable if learn_from is None else usable.where(learn_from)).groupBy(
        F.col(id_col).alias("id")).agg(F.max(label_col).alias("label"))
    shared = texts.sparkSession.sparkContext.broadcast(fit(described.join(usable, "id"), max_rows=max_rows))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = shared.value.score(_matrix(batch.column("statistics")))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(score), pa.array((score >= threshold).astype(np.int32)),
                 batch.column("row_key")], ["id", "score", "predicted", "row_key"])

    id_type = described.schema["id"].dataType.simpleString()
    return described.mapInArrow(run, f"id {id_type}, score double, predicted int, row_key bigint").withColumnRenamed("id", id_col)
