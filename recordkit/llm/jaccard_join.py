"""N-gram Jaccard join: groups of texts whose word shingles overlap almost fully.

The global order of all shingles (by hash) is cut into fragments, the same cuts for every
text. Two linked texts differ in few shingles, so with more fragments than differences some
fragments hold exactly the same shingles in both. How many there must be at least is known
for each text: one that shares fewer with all others together, as texts with a common
passage do, can't have a link and is set aside. The others that share a fragment, directly
or through others, form a family; within it the overlap of every pair is counted fragment by
fragment and summed. No link is missed and none is estimated.

Equal shingle sets are joined up front and compared once. Linked sets are of similar size, so
large families are first cut by size, and then into blocks of
bounded size. Each block is compared within itself and with a few pivots of the family, which
joins most of a family of near copies into one group. Only the texts outside of its largest
group then meet the other blocks, so the work grows with the family and not with its square.
A block returns a spanning forest of its links, never its pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordkit.llm.arrow_text import mix, shingle_sets, slices
from recordkit.llm.selection import row_key, without_rows
from recordkit.operators.graphs import connected_components
from recordkit.operators.joins import semi_join
from recordkit.sources.tables import materialize

# Most texts and about the most shingles of a block, texts of a family that all its blocks are
# compared with, and shingles counted at once within a tile.
TILE_TEXTS = 1024
TILE_SHINGLES = 4_000_000
PIVOTS = 4
FRAGMENT_COLUMNS = 4096
# Bytes per shingle up to which a text travels as it is.
TEXT_BYTES = 16
# Shingles of at most so many texts in a tile are counted pair by pair, others by matrix.
RARE = 48


class Bands:
    """Size classes of shingle sets, with the number of fragments for each.

    A pair belongs to the band of its larger set. ``per_hundred`` is the similarity in
    hundredths. Texts in a band of M shingles at most differ in at most
    2 * M * (100 - s) / (100 + s) shingles if they are linked. With ``spare``
    more fragments, linked texts have more than ``spare`` equal ones, most of them not
    empty; the rare text with more empty fragments than that registers them too.
    """

    def __init__(self, per_hundred: int, ratio: float = 1.5, more: float = 0.25):
        self.s = per_hundred
        self.low, self.fragments, self.spare = [1], [0], [0]
        while self.low[-1] < 1 << 31:
            low, high = self.low[-1], max(self.low[-1] + 1, int(self.low[-1] * ratio))
            differences = 2 * (high - 1) * (100 - self.s) // (100 + self.s)
            spare = 0
            for _ in range(20 if differences else 0):
                n = differences + 1 + spare
                empty = n * math.exp(-low / n)
                spare = min(differences + 4, math.ceil(more * differences + empty + 4 * math.sqrt(empty)))
            self.fragments[-1] = differences + 1 + spare if differences else 0
            self.spare[-1] = spare
            self.low.append(high), self.fragments.append(0), self.spare.append(0)
        self.low = np.array(self.low)
        self.fragments = np.array(self.fragments)
        self.spare = np.array(self.spare)

    def of(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last band in which a set of each size can have a partner as large
        or larger."""
        first = np.searchsorted(self.low, sizes, side="right") - 1
        last = np.searchsorted(self.low, sizes * 100 // self.s, side="right") - 1
        return first, last


def _set_sums(hashes: np.ndarray, bounds: np.ndarray, salt: int) -> np.ndarray:
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(hashes + np.uint64(salt)))))
    return mix(sums[bounds[1:]] - sums[bounds[:-1]] + np.diff(bounds).astype(np.uint64))


def set_fingerprints(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """(64-bit, 128-bit) fingerprints of each shingle set; the first is half the second."""
    one, two = _set_sums(hashes, bounds, 1), _set_sums(hashes, bounds, 2)
    both = np.column_stack((one, two)).tobytes()
    whole = pa.Array.from_buffers(pa.binary(16), len(one), [None, pa.py_buffer(both)])
    return one.view(np.int64), whole.cast(pa.binary())


def fragment_signatures(hashes: np.ndarray, bounds: np.ndarray, node: np.ndarray,
                        bands: Bands) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(signature, node, need) for every fragment of every set that can have partners.
    ``need`` is the band, times 2**32, plus the number of fragments that a linked set has
    in common with this one at least."""
    sizes = np.diff(bounds)
    first, last = bands.of(sizes)
    found, owner, need = [], [], []
    for step in range(int((last - first).max(initial=0)) + 1):
        band = first + step
        rows = np.flatnonzero((band <= last) & (bands.fragments[np.minimum(band, last)] > 0) & (sizes > 0))
        if not len(rows):
            continue
        n = sizes[rows]
        start = np.concatenate(([0], np.cumsum(n)))
        own = np.repeat(np.arange(len(rows)), n)
        h = hashes[np.arange(start[-1]) + np.repeat(bounds[rows] - start[:-1], n)]
        count = bands.fragments[band[rows]].astype(np.uint64)
        fragment = ((h >> np.uint64(32)) * count[own]) >> np.uint64(32)
        new = np.ones(len(h), bool)
        new[1:] = (own[1:] != own[:-1]) | (fragment[1:] != fragment[:-1])
        at = np.flatnonzero(new)
        tag = (band[rows][own[at]].astype(np.uint64) << np.uint64(40)) + fragment[at]
        found.append(mix(np.add.reduceat(mix(h), at) + mix(tag)))
        owner.append(node[rows[own[at]]])
        filled = np.bincount(own[at], minlength=len(rows))
        spare = bands.spare[band[rows]]
        lacking = count.astype(np.int64) - filled
        needed = (band[rows] << 32) + 1 + spare - np.minimum(lacking, spare)
        need.append(needed[own[at]])
        for i in np.flatnonzero(lacking > spare):
            empty = np.setdiff1d(np.arange(int(count[i]), dtype=np.uint64), fragment[at][own[at] == i])
            found.append(mix(mix((np.uint64(band[rows[i]]) << np.uint64(40)) + empty)))
            owner.append(np.full(len(empty), node[rows[i]]))
            need.append(np.full(len(empty), needed[i]))
    if not found:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(found), np.concatenate(owner), np.concatenate(need)


def _sets(batches: Iterator[pa.RecordBatch], words: int):
    for batch in batches:
        for a, b in slices(batch.column("text")):
            rows = batch.slice(a, b - a)
            yield rows, *shingle_sets(rows.column("text"), words)


def _describe(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, hashes, bounds in _sets(batches, words):
            node, whole = set_fingerprints(hashes, bounds)
            yield pa.RecordBatch.from_arrays(
                [*(rows.column(c) for c in ("id", "row_key", "text_key")), pa.array(np.diff(bounds)), pa.array(node), whole],
                ["id", "row_key", "text_key", "n_shingles", "node", "set_key"])
    return run


def _signatures(words: int, bands: Bands):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, hashes, bounds in _sets(batches, words):
            node, _ = set_fingerprints(hashes, bounds)
            # Copies in a slice of texts register once.
            _, first = np.unique(node, return_index=True)
            size = np.zeros(len(node), np.int64)
            size[first] = np.diff(bounds)[first]
            hashes = hashes[np.repeat(size > 0, np.diff(bounds))]
            # 48 bits tell fragments apart well enough, as links are counted whole later; the
            # two zero bytes cost nothing in a compressed shuffle, which mostly holds these.
            signature, owner, need = fragment_signatures(
                hashes, np.concatenate(([0], np.cumsum(size))), node, bands)
            yield pa.RecordBatch.from_arrays(
                [pa.array((signature >> np.uint64(16)).view(np.int64)), pa.array(owner), pa.array(need)], ["signature", "node", "need"])
    return run


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by signature and node, those whose signature another node has too,
    once each, with the smallest node of that signature."""
    held = np.zeros((4, 0), np.int64)  # the last row waits for its successor
    for batch in chain(batches, [None]):
        rows = held
        if batch is not None:
            signature, node, need = (batch.column(i).to_numpy() for i in range(3))
            rows = np.hstack((held, np.vstack((signature, node, need, node))))
        if not rows.shape[1]:
            continue
        rows = rows[:, np.append(True, (rows[:2, 1:] != rows[:2, :-1]).any(axis=0))]
        follows = np.append(False, rows[0, 1:] == rows[0, :-1])
        rows[3] = rows[3, np.maximum.accumulate(np.where(follows, 0, np.arange(len(follows))))]
        ready = rows.shape[1] - (batch is not None)
        shared = (rows[3] != rows[1]) | np.append(follows[1:], False)
        found, held = rows[:, :ready][:, shared[:ready]], rows[:, ready:]
        yield pa.RecordBatch.from_arrays(list(map(pa.array, found)), ["signature", "node", "need", "least"])


def _members(words: int):
    """Texts as they travel to their tiles: as they are, since hashes can't be compressed, or
    as their shingles if these are far smaller, as in a text that repeats itself."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, hashes, bounds in _sets(batches, words):
            text = rows.column("text")
            short = pc.binary_length(text).to_numpy(zero_copy_only=False) <= TEXT_BYTES * np.diff(bounds)
            size = np.where(short, 0, np.diff(bounds))
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(size))).astype(np.int32)),
                                             pa.array(hashes[np.repeat(~short, np.diff(bounds))].view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [*(rows.column(c) for c in ("set_key", "family", "tiles")), text.take(pa.array(np.arange(len(text)), mask=~short)), lists],
                ["set_key", "family", "tiles", "text", "shingles"])
    return run


def _tile_sets(table: pa.Table, words: int) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """(set keys, hashes, bounds) of the texts in a tile, in any order."""
    keys, found, sizes = [], [], []
    for rows in table.combine_chunks().to_batches():
        whole = rows.filter(rows.column("text").is_valid())
        for part, hashes, bounds in _sets(iter([whole]), words):
            keys.append(part.column("set_key")), found.append(hashes), sizes.append(np.diff(bounds))
        rest = rows.filter(rows.column("text").is_null())
        lists = rest.column("shingles")
        keys.append(rest.column("set_key")), found.append(lists.flatten().to_numpy().view(np.uint64))
        sizes.append(np.diff(lists.offsets.to_numpy()))
    return pa.concat_arrays(keys), np.concatenate(found), np.concatenate(([0], np.cumsum(np.concatenate(sizes))))


def overlaps(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sizes of the intersections of all pairs of sets: the shingles that occur in more
    than one set are cut into fragments, whose overlaps are counted apart and summed."""
    n = len(bounds) - 1
    owner = np.repeat(np.arange(n), np.diff(bounds))
    _, column, times = np.unique(hashes, return_inverse=True, return_counts=True)
    total = np.zeros((n, n), np.float32 if len(hashes) < 1 << 24 else np.float64)
    few = (times[column] > 1) & (times[column] <= RARE)
    order = np.argsort(column[few], kind="stable")
    rare, of = column[few][order], owner[few][order]
    for apart in range(1, RARE if len(rare) else 0):
        same = np.flatnonzero(rare[apart:] == rare[:-apart])
        if not len(same):
            break
        pair, count = np.unique(of[same] * n + of[same + apart], return_counts=True)
        total.ravel()[pair] += count
    total += total.T
    shared = times > RARE
    renumbered = np.cumsum(shared) - 1
    keep = shared[column]
    owner, column = owner[keep], renumbered[column[keep]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    for start in range(0, int(shared.sum()), FRAGMENT_COLUMNS):
        a, b = np.searchsorted(column, (start, start + FRAGMENT_COLUMNS))
        has = np.zeros((n, min(FRAGMENT_COLUMNS, int(shared.sum()) - start)), total.dtype)
        has[owner[a:b], column[a:b] - start] = 1
        total += has @ has.T
    return total


def _tile_links(words: int, per_hundred: int):
    def run(table: pa.Table) -> pa.Table:
        keys, hashes, bounds = _tile_sets(table, words)
        size = np.diff(bounds).astype(np.float64)
        both = overlaps(hashes, bounds)
        linked = 100 * both.astype(np.float64) >= per_hundred * (size[:, None] + size[None, :] - both)
        np.fill_diagonal(linked, True)
        label = np.arange(len(size))
        while True:
            lower = np.where(linked, label[None, :], len(label)).min(axis=1)
            lower = lower[lower]
            if (lower == label).all():
                break
            label = lower
        at = np.flatnonzero(label != np.arange(len(label)))
        return pa.table({"a": keys.take(pa.array(at)), "b": keys.take(pa.array(label[at]))})
    return run


def _placed(described: DataFrame, families: DataFrame, per_hundred: int) -> DataFrame:
    """One text of each set that belongs to a family, with its block and the family's pivots.

    In a family of several blocks, sizes are cut into bands so wide that linked sets lie in the
    same band or in neighbouring ones. Each band then forms a family with the one below it.
    """
    texts = described.join(families.withColumnRenamed("component", "family"), "node").groupBy("set_key", "family").agg(
        F.min("text_key").alias("text_key"), F.max("n_shingles").alias("n_shingles"))
    texts = materialize(texts, "family_texts")
    number = F.count(F.lit(1)) / TILE_TEXTS
    large = materialize(texts.groupBy("family").agg(F.greatest(number, F.sum("n_shingles") / TILE_SHINGLES).alias("size"))
                        .where("size > 1"), "large_families")
    # A little wider than the limit, for rounding.
    band = F.floor(F.log("n_shingles") / (1.001 * math.log(100 / per_hundred) + 1e-9))
    parts = F.when(F.col("size").isNull(), F.array("family")).otherwise(
        F.array(F.xxhash64("family", band), F.xxhash64("family", band + 1)))
    texts = materialize(texts.join(large, "family", "left").select(
        "set_key", "text_key", "n_shingles", F.explode(parts).alias("family")), "family_parts")
    blocks = F.greatest(F.count(F.lit(1)) / TILE_TEXTS, F.sum("n_shingles") / TILE_SHINGLES)
    pivots = F.array(*[F.min_by("set_key", F.xxhash64("set_key", F.lit(i))) for i in range(PIVOTS)])
    sizes = materialize(texts.groupBy("family").agg(F.ceil(blocks).cast("int").alias("n_blocks"), pivots.alias("pivots")),
                        "family_sizes")
    block = F.pmod(F.xxhash64("set_key"), F.col("n_blocks")).cast("int")
    return materialize(texts.join(sizes, "family").withColumn("block", block), "family_blocks")


def _apart(placed: DataFrame, groups: DataFrame) -> DataFrame | None:
    """The tiles in which texts outside of their family's largest group meet all others of the
    family; None if there are no such texts."""
    grouped = materialize(placed.join(groups.withColumnRenamed("node", "set_key"), "set_key", "left").withColumn(
        "component", F.coalesce("component", "set_key")), "family_groups")
    largest = grouped.groupBy("family", "component").agg(F.count(F.lit(1)).alias("n")).groupBy("family").agg(
        F.max_by("component", F.struct("n", "component")).alias("largest"), F.sum("n").alias("all"), F.max("n").alias("most"))
    left = materialize(largest.where("most < all"), "family_largest")
    if left.isEmpty():
        return None
    share = F.col("most") / F.col("all") * F.col("n_blocks")
    texts = grouped.join(left, "family").select(
        "*", (F.col("component") == F.col("largest")).alias("in_largest"), F.ceil(share).cast("int").alias("n_largest"),
        F.ceil(F.col("n_blocks") - share).cast("int").alias("n_apart"))

    def block(n: str) -> Column:
        return F.pmod(F.xxhash64("set_key", F.lit(PIVOTS)), F.col(n)).cast("int")

    def every(n: str, tile) -> Column:
        return F.transform(F.sequence(F.lit(0), F.col(n) - 1), tile)

    own = block("n_apart")
    with_each_other = every("n_apart", lambda i: F.concat_ws("-", F.least(i, own), F.greatest(i, own)))
    with_largest = every("n_largest", lambda i: F.concat_ws(":", own, i))
    tiles = F.when(F.col("in_largest"), every("n_apart", lambda i: F.concat_ws(":", i, block("n_largest")))).otherwise(
        F.concat(with_each_other, with_largest))
    return texts.select("text_key", "set_key", "family", tiles.alias("tiles"))


def jaccard_groups(texts: DataFrame, id_col: str, text_col: str, words: int = 5,
                   per_hundred: int = 80) -> DataFrame:
    """[id_col, n_shingles, component_id, row_key] for every row of ``texts``.

    Words are runs of characters other than ASCII white space, A-Z lower-cased; a text's
    set holds its distinct ``words``-word shingles (with fewer words, the whole sequence
    as one). Two texts link when their intersection is at least ``per_hundred`` / 100 of
    their union; ``component_id`` is the smallest id reachable through links, itself
    included.

    Texts that are NULL, empty or without words have an empty set and link with nothing.
    Repeated rows, and rows that share an id, are each returned; their texts count like
    any others. A NULL id is never a component's smallest id unless there is no other.
    ``row_key`` finds the row again (see ``selection``). Other columns are not read. An empty table gives an empty result.
    """
    bands = Bands(per_hundred)
    source = texts.select(F.col(id_col).alias("id"), row_key(id_col, text_col).alias("row_key"),
                          F.col(text_col).cast("string").alias("text"))
    keyed = source.withColumn("text_key", F.xxhash64("text"))
    id_type = source.schema["id"].dataType.simpleString()

    described = materialize(keyed.mapInArrow(
        _describe(words),
        f"id {id_type}, row_key bigint, text_key bigint, n_shingles bigint, node bigint, set_key binary"), "shingle_sets")
    def shared(signatures: DataFrame) -> DataFrame:
        return signatures.repartition("signature").sortWithinPartitions("signature", "node").mapInArrow(
            _shared, "signature bigint, node bigint, need bigint, least bigint")

    met = materialize(shared(source.select("text").mapInArrow(
        _signatures(words, bands), "signature bigint, node bigint, need bigint")), "shared_fragments")
    able = met.groupBy("node", "need").agg(F.count(F.lit(1)).alias("n")).where("n >= need % 4294967296")
    met = met.join(able, ["node", "need"], "left_semi").select("signature", "node", "need")
    edges = shared(met).select("node", "least").distinct()
    families = materialize(connected_components(edges, "node", "least"), "families")

    placed = _placed(described, families, per_hundred)

    def links(texts: DataFrame) -> DataFrame:
        """Links within the tiles that ``texts`` ([text_key, set_key, family, tiles]) are in."""
        dealt = (
            semi_join(keyed, texts, "text_key").groupBy("text_key").agg(F.first("text").alias("text"))
            .join(texts, "text_key").select("text", "set_key", "family", "tiles")
            .mapInArrow(_members(words), "set_key binary, family bigint, tiles array<string>, text string, shingles array<bigint>")
            .select("set_key", "family", F.explode("tiles").alias("tile"), "text", "shingles")
        )
        return materialize(dealt.groupBy("family", "tile").applyInArrow(_tile_links(words, per_hundred), "a binary, b binary"), "links")

    every_block = F.sequence(F.lit(0), F.col("n_blocks") - 1)
    own = F.when(F.array_contains("pivots", F.col("set_key")), every_block).otherwise(F.array("block"))
    found = links(placed.select("text_key", "set_key", "family", own.cast("array<string>").alias("tiles")))
    groups = connected_components(found, "a", "b")
    apart = _apart(placed.where("n_blocks > 1"), groups)
    if apart is not None:
        groups = connected_components(found.unionByName(links(apart)), "a", "b")

    sets = described.where("n_shingles > 0").groupBy("set_key").agg(F.min("id").alias("least_id"))
    rooted = sets.join(groups.withColumnRenamed("node", "set_key"), "set_key", "left").withColumn(
        "component", F.coalesce("component", "set_key"))
    least = rooted.groupBy("component").agg(F.min("least_id").alias("component_id"))
    labelled = materialize(rooted.join(least, "component").select("set_key", "component_id"), "set_groups")
    return (
        described.join(labelled, "set_key", "left")
        .select(F.col("id").alias(id_col), "n_shingles",
                F.coalesce("component_id", "id").alias("component_id"), "row_key")
    )


def without_near_duplicates(texts: DataFrame, id_col: str, text_col: str, words: int = 5,
                            per_hundred: int = 80) -> DataFrame:
    """``texts`` with the row of the smallest id left of each group; columns unchanged."""
    groups = materialize(jaccard_groups(texts, id_col, text_col, words, per_hundred), "near_duplicates")
    return without_rows(texts, groups.where(f"not ({id_col} <=> component_id)"), id_col, text_col)
