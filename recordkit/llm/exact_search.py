"""Exact top-k search by inner product over integer vectors, term at a time.

A block of vectors is turned into postings: for each component (a term) the weights of all
vectors of the block. A query row adds its weight times each of its terms' postings to a
dense array with one score per vector; the best k of a block are selected by partition,
and the best of all blocks are merged. Every query meets every vector.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordkit.llm.storage import stored

# Components of the queries of a block, and vectors of a block. Every vector is sent once for
# each block of queries, so those are as large as a task's memory allows.
QUERY_VALUES = 4_000_000
VECTOR_BLOCK = 8192


def postings(vectors: pa.ListArray) -> list[tuple[int, slice | np.ndarray, np.ndarray]]:
    """(term, rows, weights) of each component that is not zero everywhere. ``rows`` is a
    slice over the whole block where most vectors have the term."""
    offsets, values = vectors.offsets.to_numpy(), vectors.values.to_numpy(zero_copy_only=False)
    values = values[offsets[0]:offsets[-1]]
    row = np.repeat(np.arange(len(vectors)), np.diff(offsets))
    term = np.arange(len(values)) - np.repeat(offsets[:-1] - offsets[0], np.diff(offsets))
    order = np.argsort(term, kind="stable")
    order = order[values[order] != 0]
    term, row, weight = term[order], row[order], values[order]
    bounds = np.flatnonzero(np.append(True, term[1:] != term[:-1])) if len(term) else np.zeros(0, int)
    found = []
    for a, b in zip(bounds, np.append(bounds[1:], len(term))):
        if 4 * (b - a) > len(vectors):
            dense = np.zeros(len(vectors), np.int64)
            dense[row[a:b]] = weight[a:b]
            found.append((int(term[a]), slice(None), dense))
        else:
            found.append((int(term[a]), row[a:b], weight[a:b]))
    return found


def _search(k: int):
    def run(key, queries: pa.Table, vectors: pa.Table) -> pa.Table:
        query_id = queries.column("id").to_numpy()
        vector_id = vectors.column("id").to_numpy()
        out = []
        if len(query_id) and len(vector_id):
            order = np.argsort(vector_id, kind="stable")
            vector_id = vector_id[order]
            terms = postings(vectors.column("vector").combine_chunks().take(pa.array(order)))
            score = np.empty(len(vector_id), np.int64)
            for own, asked in zip(query_id.tolist(), queries.column("vector")):
                weights = asked.as_py()
                score[:] = 0
                for term, rows, posted in terms:
                    if term < len(weights) and weights[term]:
                        score[rows] += weights[term] * posted
                others = np.flatnonzero(vector_id != own)
                if len(others) > k:
                    # All scores that tie with the k-th best, then the smallest ids of those.
                    least = np.partition(score[others], len(others) - k)[len(others) - k]
                    others = others[score[others] >= least]
                best = others[np.argsort(-score[others], kind="stable")[:k]]
                out.append((np.full(len(best), own), vector_id[best], score[best]))
        parts = [np.concatenate(c) for c in zip(*out)] if out else [np.zeros(0, np.int64)] * 3
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(pa.array, parts))))
    return run


def top_k(vectors: DataFrame, is_query: Column, id_col: str, vector_col: str, k: int = 20,
          scale: float = 64.0) -> DataFrame:
    """[query_id, rank, vec_id, score]: the ``k`` best vectors for each row where
    ``is_query`` holds, a query's own id left out.

    A component x counts as floor(scale * x); the score is the integer inner product, and
    ties go to the smaller id. Shorter vectors count as ending in zeros, so an
    empty one scores 0 everywhere. Vectors that are NULL, or hold a NULL or a component that
    is not finite, take no part, nor do rows without an id. Rows that repeat an id and a vector count once; another vector
    under the same id is a candidate of its own. Other columns are not read.
    """
    whole = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("bigint"))
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf")))
    usable = vectors.where(F.col(id_col).isNotNull() & finite)
    rows = stored(usable.select(F.col(id_col).cast("bigint").alias("id"), is_query.alias("asks"),
                                whole.alias("vector")).distinct(), "vectors")
    values = F.sum(F.when(F.col("asks"), F.size("vector") + 1))
    count = rows.agg(F.count(F.lit(1)).alias("all"), values.alias("asking")).first()
    n_queries = max(1, math.ceil((count["asking"] or 0) / QUERY_VALUES))
    n_vectors = max(1, math.ceil(count["all"] / VECTOR_BLOCK))

    # Blocks of queries against blocks of vectors: each pair of blocks is one group.
    def block(n: int, salt: int) -> Column:
        return F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    asking = rows.where("asks").select(block(n_queries, 1).alias("q"), every(n_vectors).alias("v"), "id", "vector")
    asked = rows.select(every(n_queries).alias("q"), block(n_vectors, 2).alias("v"), "id", "vector")
    found = asking.groupBy("q", "v").cogroup(asked.groupBy("q", "v")).applyInArrow(
        _search(k), "query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
