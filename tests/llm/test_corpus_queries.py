"""The corpus queries and the pipeline on small tables. All texts are made up for the tests."""

import hashlib
import math
import os
import random

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from recordkit.llm import queries

DOCUMENTS = "doc_id long, text string, lang string, source string, row_key string, whole int"
LABELS = "doc_id long, quality int, toxic int"


def write(spark, folder, **tables):
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(2).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def shingles(text, n=5):
    words = (text or "").lower().split()
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Prose, junk, copies in either case, near copies, and texts that are missing or empty."""
    rng = random.Random(11)
    words = "the river bank was quiet and they walked home after a long day in town while rain fell softly on old roofs".split()
    prose = [" ".join(rng.choice(words) for _ in range(90)).capitalize() + "." for _ in range(60)]
    junk = ["$$ CLICK!!! " * rng.randrange(5, 20) + str(i) for i in range(40)]
    near = [prose[0] + f" End {i}." for i in range(8)]
    texts = [*prose, *junk, *near, *(p.upper() for p in prose[:10]), *prose[:10], None, None, "", "   "]
    rows = [(i, t, rng.choice(["en", "de", None]), rng.choice("abc"), "x", i) for i, t in enumerate(texts)]
    labels = [(i, int(not t or "$$" not in t), 0) for i, t, *_ in rows]
    return write(spark, tmp_path_factory.mktemp("corpus"), documents=(rows, DOCUMENTS), labels=(labels, LABELS))


def test_every_stage_works_on_what_the_one_before_kept(spark, corpus):
    docs = queries.read_table(spark, corpus, "documents")
    columns, kept = docs.columns, []
    for _, stage in corpus_pipeline.STAGES:
        docs = queries.stored(stage(spark, docs, corpus), "stage")
        kept.append(docs.collect())
    good, single, apart, mixed, encoded = kept
    assert all(list(rows[0].asDict()) == columns for rows in kept[:4])
    assert not any("$$" in (r["text"] or "") for r in good)
    assert {r["doc_id"] for r in good} >= set(range(60))
    lowered = [(r["text"] or "").lower() for r in single]
    assert len(set(lowered)) == len(lowered) and set(lowered) == {(r["text"] or "").lower() for r in good}
    sets = [shingles(r["text"]) for r in apart]
    assert not any(a and 5 * len(a & b) >= 4 * len(a | b) for i, a in enumerate(sets) for b in sets[:i])
    assert len(apart) == len(single) - 8
    assert {r["doc_id"] for r in mixed} <= {r["doc_id"] for r in apart}
    assert sorted(r["doc_id"] for r in encoded) == sorted(r["doc_id"] for r in mixed)
    assert all(r["n_tokens"] == len(r["token_ids"]) for r in encoded)


def test_pipeline_of_no_documents(spark, tmp_path):
    folder = write(spark, tmp_path, documents=([], DOCUMENTS), labels=([], LABELS))
    assert corpus_pipeline.run(spark, folder).count() == 0


def test_document_queries_return_one_row_each(spark, corpus):
    texts = {r["doc_id"]: r["text"] or "" for r in queries.read_table(spark, corpus, "documents").collect()}
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    want = []
    for i, text in texts.items():
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        want.append((i, len(ids), digest(" ".join(map(str, ids))), digest(tokenizer.decode(ids, skip_special_tokens=False))))
    assert sorted(map(tuple, queries.document_tokens(spark, corpus).collect())) == want
    scored = queries.document_quality(spark, corpus).collect()
    assert sorted(r["doc_id"] for r in scored) == sorted(texts)
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.7) for r in scored)
    groups = {r["doc_id"]: r for r in queries.duplicate_documents(spark, corpus).collect()}
    for i, text in texts.items():
        same = [j for j, other in texts.items() if other.lower() == text.lower()]
        assert tuple(groups[i])[1:5] == (max(same), len(same), i == max(same), digest(text.lower()))


def test_nearest_vectors_equal_brute_force(spark, tmp_path):
    rng = random.Random(2)
    vectors = [(i, [rng.choice([0.0, -0.01, rng.uniform(-1, 1)]) for _ in range(8)]) for i in range(90)]
    vectors += [(100, None), (101, [None] * 8), (120, [math.nan] * 8), (140, vectors[3][1])]
    folder = write(spark, tmp_path, embeddings=(vectors, "vec_id long, embedding array<float>"))
    stored = {r["vec_id"]: r["embedding"] for r in queries.read_table(spark, folder, "embeddings").collect()}
    whole = {i: [math.floor(64 * x) for x in v] for i, v in stored.items() if v and all(x is not None and math.isfinite(x) for x in v)}
    want = []
    for q in (i for i in whole if i % 20 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        want += [(q, rank, i, -score) for rank, (score, i) in enumerate(scores[:20], 1)]
    assert sorted(map(tuple, queries.nearest_vectors(spark, folder).select("query_id", "rank", "vec_id", "score").collect())) == sorted(want)
