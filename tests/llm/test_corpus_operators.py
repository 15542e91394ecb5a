"""Operators on whole texts against brute force. All texts are made up for the tests."""

import hashlib
import itertools
import os
import random
import re
import subprocess
import sys
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from recordkit.llm.arrow_text import shingle_sets, slices
from recordkit.llm.bpe import tokenize
from recordkit.llm.exact_dedup import BASES, MODULI, _describe, combine, exact_duplicates, fingerprints, without_duplicates
from recordkit.llm.jaccard_join import jaccard_groups, without_near_duplicates
from recordkit.llm.licenses import NOTICES, align, find_licences
from recordkit.llm.mixing import leaf_budgets, mix_sources
from recordkit.llm.quality import isotonic, score_texts, statistics

LOWER = {i: i + 32 for i in range(65, 91)}


def texts(spark, rows, schema="doc_id long, text string, row_key string, component_id int, id string"):
    """Rows with extra columns whose names clash with those that operators use."""
    return spark.createDataFrame([(i, t, "x", 1, "y") for i, t in rows], schema)


def prose(rng, n):
    return [f"w{rng.randrange(3000)}" for _ in range(n)]


@pytest.fixture(scope="module")
def odd_rows():
    """Copies, near copies in a star and in a chain, tiny, empty, missing and long texts."""
    rng = random.Random(5)
    rows, base = [], prose(rng, 300)
    for i in range(60):
        words = list(base)
        for _ in range(rng.randrange(0, 12)):
            words[rng.randrange(len(words))] = f"n{i}x{rng.random()}"
        rows.append(" ".join(words))
    for n in (*range(1, 40), 5000, 60_000):
        words = prose(rng, n)
        rows += [" ".join(words), "\n ".join(words).upper(), " ".join([*words, "end"]), " ".join(words[1:])]
    passage = " ".join(prose(rng, 60))
    rows += [f"{' '.join(prose(rng, 80))} {passage}" for _ in range(30)]
    rows += [None, None, "", " \t\n", "é", "É", "a b c", "x" * 200_000]
    return list(enumerate(rows))


def jaccard_truth(rows, words, per_hundred):
    sets, root, by = {}, {}, {}
    for i, t in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(LOWER))
        sets[i] = {tuple(w[k:k + words]) for k in range(max(1, len(w) - words + 1))} if w else set()
        root[i] = i
        for s in sets[i]:
            by.setdefault(s, []).append(i)

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i in sets:
        for j in {j for s in sets[i] for j in by[s] if j < i}:
            both = len(sets[i] & sets[j])
            if 100 * both >= per_hundred * (len(sets[i]) + len(sets[j]) - both):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: (len(sets[i]), find(i)) for i in sets}


@pytest.mark.parametrize("words,per_hundred", [(3, 90), (5, 80)])
def test_jaccard_groups_equal_brute_force(spark, odd_rows, words, per_hundred, monkeypatch):
    # Small tiles, so that a family is dealt out over several.
    monkeypatch.setattr("recordkit.llm.jaccard_join.TILE_TEXTS", 16)
    got = jaccard_groups(texts(spark, odd_rows), "doc_id", "text", words, per_hundred).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == jaccard_truth(odd_rows, words, per_hundred)


def test_texts_that_repeat_themselves_link_by_their_distinct_shingles(spark):
    rng = random.Random(6)
    base = prose(rng, 100)
    rows = [(i, " ".join([*base * (1 + i % 2 * 30), *prose(rng, i % 7)])) for i in range(30)]
    got = jaccard_groups(texts(spark, rows), "doc_id", "text", 5, 80).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == jaccard_truth(rows, 5, 80)


@pytest.mark.parametrize("moduli", [MODULI, (3, 5)])
def test_exact_duplicates_equal_brute_force(spark, odd_rows, moduli):
    """With tiny moduli most fingerprints collide, and only the comparison tells texts apart."""
    groups = {}
    for i, t in odd_rows:
        groups.setdefault((t or "").translate(LOWER), []).append(i)
    want = {i: (max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
    got = exact_duplicates(texts(spark, odd_rows), "doc_id", "text", moduli).collect()
    assert {r["doc_id"]: tuple(r)[1:5] for r in got} == want


def test_fingerprints_of_parts_combine():
    data = np.random.default_rng(1).integers(0, 256, 200_000, dtype=np.uint8)
    for cut in (1, 70_000, 199_999):
        for m, b in zip(MODULI, BASES):
            whole = fingerprints(data, np.array([0, len(data)]), m, b)[0]
            total = 0
            for byte in reversed(data.tolist()):
                total = (total * b + byte + 1 + 32 * (65 <= byte <= 90)) % m
            assert whole == total
            left, right = fingerprints(data, np.array([0, cut, len(data)]), m, b).tolist()
            assert combine(left, right, cut, m, b) == whole


def test_fingerprints_do_not_depend_on_neighbours():
    """A short last text that lies over the bound of what is hashed together."""
    data = np.random.default_rng(2).integers(0, 256, (1 << 21) + 9, dtype=np.uint8)
    offsets = np.array([0, 5, 5, 70_000, (1 << 21) - 3, len(data)])
    alone = [fingerprints(data[a:b], np.array([0, b - a]), MODULI[0], BASES[0])[0] for a, b in zip(offsets, offsets[1:])]
    assert fingerprints(data, offsets, MODULI[0], BASES[0]).tolist() == alone


def test_a_very_long_text_needs_a_few_times_its_size():
    size = 60_000_000
    batch = pa.RecordBatch.from_pydict({"id": [1, 2], "row_key": [1, 2], "text_key": [1, 2], "text": ["aB c é" * (size // 7), None]})
    tracemalloc.start()
    try:
        found = pa.Table.from_batches(_describe(MODULI)([batch])).to_pylist()
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 4 * size
    assert found[0]["text_sha256"] == hashlib.sha256(("ab c é" * (size // 7)).encode()).hexdigest()
    assert found[1]["text_sha256"] == hashlib.sha256().hexdigest()


def test_memory_for_many_texts_is_that_of_a_slice():
    rng = random.Random(8)
    column = pa.array([" ".join(prose(rng, 400)) for _ in range(2000)])
    assert column.nbytes > 4_000_000
    tracemalloc.start()
    try:
        sets = [len(shingle_sets(column[a:b], 5)[1]) - 1 for a, b in slices(column)]
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert sum(sets) == 2000
    assert peak < 25_000_000


def test_worker_returns_the_memory_of_a_finished_batch():
    """In a process of its own, as others' memory would count too."""
    code = """if True:
        import re
        import numpy as np, pyarrow as pa
        from recordkit.llm.arrow_text import slices

        def held():
            return int(re.search(r"VmRSS:\\s+(\\d+)", open("/proc/self/status").read())[1]) // 1024

        column = pa.array(["a b"])
        before = held()
        parts = [np.ones(12_000) for _ in range(1500)]  # 144 MB in pieces that the allocator keeps
        last = np.ones(12_000)
        del parts
        list(slices(column))
        print(held() - before)
    """
    grown = subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, check=True).stdout
    assert int(grown) < 30


def test_filters_keep_columns_and_one_row_of_each_group(spark):
    long = " ".join(f"w{i}" for i in range(100))
    rows = texts(spark, [(1, "a b"), (2, "A b"), (2, "A b"), (3, None), (4, ""), (None, "c"), (5, long), (6, long + " z")])
    left = without_duplicates(rows, "doc_id", "text")
    assert left.columns == rows.columns
    assert sorted((r["doc_id"] or 0, r["text"]) for r in left.collect()) == [
        (0, "c"), (2, "A b"), (4, ""), (5, long), (6, long + " z")]
    near = without_near_duplicates(left, "doc_id", "text")
    assert near.columns == rows.columns
    assert sorted(r["doc_id"] or 0 for r in near.collect()) == [0, 2, 4, 5]


def test_tokens_equal_the_tokenizers_library(spark, odd_rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rng = random.Random(3)
    rows = [*odd_rows, *enumerate((
        "<|endoftext|>Hi<|startoftext|>  x", "ΑΣ Σ İI ﬁ Á", "aaaaaaa !!!!!!! 12345", "don't I'LL we've",
        "日本語 한국어 😀👨‍👩‍👧", "\x00 a\x00b\x85c\x1cd", *("".join(rng.choice("abAB'st 1!…éßΣ́\n\t中<|") for _ in range(40))
                                               for _ in range(300))), 10_000)]
    with open(path, encoding="utf-8") as file:
        got = {r["doc_id"]: r for r in tokenize(texts(spark, rows), file.read()).collect()}
    library = Tokenizer.from_file(path)
    for i, t in rows:
        ids = library.encode(t or "", add_special_tokens=False).ids
        assert got[i]["token_ids"] == ids
        assert got[i]["decoded"] == library.decode(ids, skip_special_tokens=False)


def test_quality_of_held_out_texts(spark):
    rng = random.Random(2)
    rows = [(i, " ".join(w + ("***" if i % 4 == 0 else "") for w in prose(rng, rng.randrange(5, 200)))) for i in range(800)]
    docs = texts(spark, [*rows, (9000, None), (9001, ""), (None, "a")])
    labels = spark.createDataFrame([*((i, int(i % 4 != 0)) for i, _ in rows), (9000, None), (None, 1)], "doc_id long, quality int")
    got = score_texts(docs, labels, learn_from=F.col("doc_id") < 500).collect()
    assert len(got) == 803 and all(0 <= r["score"] <= 1 and r["predicted"] == int(r["score"] >= 0.7) for r in got)
    held = [r for r in got if r["doc_id"] is not None and 500 <= r["doc_id"] < 800]
    assert sum(r["predicted"] == int(r["doc_id"] % 4 != 0) for r in held) >= 0.97 * len(held)


def test_statistics_are_finite_and_isotonic_levels_rise():
    numbers = statistics(pa.array([None, "", " ", "\n\n", "a", "é\n\nb\nb", "x" * 100_000]))
    assert len(numbers) == 7 and np.isfinite(numbers).all()
    assert isotonic(np.array([1, 1, 2, 1]), np.array([0.5, 0.1, 0.2, 0.9])).tolist() == [0.25, 0.25, 0.25, 0.9]


def test_shortages_go_to_siblings_before_the_next_branch(spark):
    leaves = spark.createDataFrame([("a", "x", 100), ("a", "y", 10), ("b", "x", 1000), ("b", None, 5)],
                                   "d string, s string, tokens long")

    def budgets(total):
        return {(r["d"], r["s"]): r["budget"] for r in leaf_budgets(leaves, ["d", "s"], total, None, 2).collect()}

    assert budgets(300) == {("a", "x"): 130, ("a", "y"): 20, ("b", "x"): 140, ("b", None): 10}
    assert budgets(600) == {("a", "x"): 200, ("a", "y"): 20, ("b", "x"): 370, ("b", None): 10}


def test_mixture_meets_its_weights(spark):
    rows = [(i, " ".join(["w"] * (1 + i % 20)), "big" if i % 10 else "small") for i in range(6000)]
    docs = spark.createDataFrame([*rows, (7000, None, None), (7001, "", "big")], "doc_id long, text string, source string")
    levels = {"source": F.col("source")}
    drawn = mix_sources(docs, levels, "doc_id", "text", {"source": {"big": 0.75, "small": 0.25}}, budget=20_000)
    got = {r["source"]: r for r in drawn.groupBy("source").agg(
        F.sum("mix_tokens").alias("n"), F.max("mix_epoch").alias("e"), F.countDistinct("doc_id", "mix_epoch").alias("d"),
        F.count(F.lit(1)).alias("c")).collect()}
    assert abs(got["big"]["n"] - 15_000) <= 20 and abs(got["small"]["n"] - 5_000) <= 20
    assert all(r["d"] == r["c"] for r in got.values())
    assert sorted(drawn.collect()) == sorted(mix_sources(
        docs.repartition(7), levels, "doc_id", "text", {"source": {"big": 0.75, "small": 0.25}}, budget=20_000).collect())


def test_mixture_leaves_out_weight_zero_and_allows_any_column_name(spark):
    rows = [(i, "w " * 5, "abc"[i % 3], i, i, i) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, tokens string, whole int, end int, leaf int")
    levels = {"tokens": F.col("tokens"), "end": F.lit("x")}

    def drawn(weights):
        return mix_sources(docs, levels, "doc_id", "text", {"tokens": weights}, budget=600)

    some = drawn({"a": 0, "b": 1})
    assert some.columns == [*docs.columns, "mix_leaf", "mix_epoch", "mix_tokens"]
    assert Counter(r["tokens"] for r in some.collect()) == {"b": 60, "c": 60}
    assert all(r["whole"] == r["end"] == r["doc_id"] for r in some.collect())
    assert drawn({"a": 0, "b": 0, "c": 0}).collect() == []


def test_dropped_rows_leave_all_columns(spark):
    docs = spark.createDataFrame([(1, "a", "x"), (2, "A", "y"), (2, "A", "y"), (3, "b", "z")], "doc_id long, text string, _row_key string")
    left = without_duplicates(docs, "doc_id", "text")
    assert left.columns == docs.columns and sorted(map(tuple, left.collect())) == [(2, "A", "y"), (3, "b", "z")]


def test_small_leaves_draw_the_whole_start_of_their_order(spark):
    rng = random.Random(7)
    rows = [(i, "w " * rng.choice((0, 1, 5, 40, 300)), f"s{i % 60}") for i in range(1500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    n_words = {i: len(t.split()) for i, t, _ in rows}
    tokens = Counter()
    for i, _, s in rows:
        tokens[s] += n_words[i]
    budget = int(0.9 * sum(tokens.values()))
    leaves = spark.createDataFrame(list(tokens.items()), "source string, tokens long")
    orders = [docs.select("source", "doc_id", F.xxhash64(F.lit(0), F.lit(epoch), "doc_id").alias("place")).orderBy("place").collect()
              for epoch in range(4)]
    want = set()
    for leaf in leaf_budgets(leaves, ["source"], budget).collect():
        whole, before = int(leaf["budget"] // leaf["tokens"]), 0
        for i in (r["doc_id"] for r in orders[whole] if r["source"] == leaf["source"]):
            more = before + n_words[i] / 2 < leaf["budget"] - whole * leaf["tokens"]
            want |= {(i, epoch) for epoch in range(whole + more)}
            before += n_words[i]
    drawn = mix_sources(docs, {"source": F.col("source")}, "doc_id", "text", budget=budget)
    assert {(r["doc_id"], r["mix_epoch"]) for r in drawn.collect()} == want


def test_licences_with_changed_words(spark):
    rows = texts(spark, [
        (1, "é Licensed — under the APACHE license version 2.0 x"), (2, None), (3, ""), (5, "Released under the"), (6, "MIT License."),
        (4, "Released under the MIT License. Released, under the MIT License"), (7, "Licensed under CC BY-NC 4.0.")])
    text = {r["doc_id"]: r["text"] for r in rows.collect()}
    found = sorted((r["doc_id"], r["licence"], text[r["doc_id"]][r["start"]:r["end"]]) for r in find_licences(rows, "doc_id", "text").collect())
    assert found == [
        (1, "Apache-2.0", "Licensed — under the APACHE license version 2.0"), (4, "MIT", "Released under the MIT License"),
        (4, "MIT", "Released, under the MIT License"), (7, "CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0")]


def test_similar_licences_keep_their_names(spark):
    rows = [
        ("This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.", ["CC-BY-NC-4.0"]),
        ("Licensed under a Creative Commons Attribution-Non-Commercial-Share Alike 3.0 Unported License.", ["CC-BY-NC-SA-3.0"]),
        ("This work is licensed under the GNU Affero General Public License, version 3.", ["AGPL-3.0"]),
        ("This work is licensed under the GNU Lesser General Public License, version 2.1.", ["LGPL-2.1"]),
        ("This work is licensed under the GNU General Public License, version 2.", ["GPL-2.0"]),
        ("Released under the ISC License.", ["ISC"]), ("Released under the BSD 3-Clause License.", ["BSD-3-Clause"]),
        ("Licensed under the MIT License or the Apache License, Version 2.0.", ["Apache-2.0", "MIT"]),
        ("Licensed under the Apache License, Version 2.1.", []), ("Released under the Other License.", [])]
    found = find_licences(texts(spark, [(i, t) for i, (t, _) in enumerate(rows)]), "doc_id", "text").collect()
    assert [sorted(r["licence"] for r in found if r["doc_id"] == i) for i in range(len(rows))] == [names for _, names in rows]


def test_alignment_equals_brute_force():
    rng = random.Random(8)
    for _ in range(300):
        template, words = ([rng.randrange(4) for _ in range(rng.randrange(1, n))] for n in (6, 9))
        band, found = rng.randrange(3), []
        pairs = [(i, j) for i, a in enumerate(template) for j, b in enumerate(words) if a == b and 0 <= j - i <= 2 * band]
        for n in range(1, len(template) + 1):
            for chosen in itertools.combinations(pairs, n):
                if all(a < c and b < d for (a, b), (c, d) in itertools.pairwise(chosen)):
                    found.append((n, chosen[0][1] - chosen[-1][1], -chosen[-1][1]))
        count, first, last = align(template, words, band)
        assert (count, first - last, -last) == max(found) if found else count == 0


def test_whole_licences_and_official_openings(spark):
    everyone = ("Everyone is permitted to copy and distribute verbatim copies\n of this license document, but changing it is "
                "not allowed.")
    boston = "51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA"
    openings = {
        "GPL-2.0 text": f"GNU GENERAL PUBLIC LICENSE\n   Version 2, June 1991\n\n Copyright (C) 1989, 1991 Free Software "
                        f"Foundation, Inc.,\n {boston}\n {everyone}",
        "LGPL-2.1 text": f"GNU LESSER GENERAL PUBLIC LICENSE\n  Version 2.1, February 1999\n\n Copyright (C) 1991, 1999 Free "
                         f"Software Foundation, Inc.\n 59 Temple Place, Suite 330, Boston, MA 02111-1307 USA\n {everyone}",
        "GPL-3.0 text": f"GNU GENERAL PUBLIC LICENSE\n Version 3, 29 June 2007\n\n Copyright (C) 2007 Free Software Foundation, "
                        f"Inc. <https://fsf.org/>\n {everyone}"}
    whole = {name: NOTICES[name][-1] for name in (
        "MIT text", "ISC text", "0BSD text", "BSD-2-Clause text", "BSD-3-Clause text", "BSD-4-Clause text")}
    cases = [*openings.items(), *whole.items()]
    rows = [(i, f"Copyright (c) 2020 é\n\n{text}\n\nPreamble of a work") for i, (_, text) in enumerate(cases)]
    found = sorted(tuple(r) for r in find_licences(texts(spark, rows), "doc_id", "text").collect())
    assert [(r[0], r[1]) for r in found] == [(i, name) for i, (name, _) in enumerate(cases)]
    for i, name, coverage, start, end in found:
        assert rows[i][1][start:end] == cases[i][1].rstrip(".")
        assert coverage == 1 or name in openings and coverage >= 0.8


def test_empty_tables_give_empty_results(spark):
    none = texts(spark, [])
    labels = spark.createDataFrame([], "doc_id long, quality int")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        assert tokenize(none, file.read()).count() == 0
    for result in (jaccard_groups(none, "doc_id", "text"), exact_duplicates(none, "doc_id", "text"), score_texts(none, labels),
                   mix_sources(none, {"id": F.col("id")}, "doc_id", "text"), find_licences(none, "doc_id", "text")):
        assert result.count() == 0
