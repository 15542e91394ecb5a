"""Fill-in-the-middle samples and SimHash groups against plain Python versions.
All texts are made up for the tests."""

import hashlib
import random
import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from recordkit.llm import queries
from recordkit.llm.fill_middle import SkipList
from recordkit.llm.simhash import fingerprint_links

LOWER = {i: i + 32 for i in range(65, 91)}


def clashing(spark, rows):
    """Documents with extra columns whose names clash with those that operators use."""
    return spark.createDataFrame([(i, t, "x", "y", 1) for i, t in rows],
                                 "doc_id long, text string, digest string, bits string, n int")


def stored_documents(spark, folder, rows):
    clashing(spark, rows).write.parquet(f"{folder}/documents.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def odd_rows():
    rng = random.Random(3)
    texts = [None, "", " ", "a", "é", "ab<P>cd", "x <S", "<M>", "P> <S", "😀é\na-b  C\t", "a b", "A B", "a\x0bb c\x1cd", "z" * 90_000]
    texts += ["".join(rng.choice("ab C<P>S\n é😀.") for _ in range(rng.randrange(60))) for _ in range(250)]
    for n in (3, 30, 300, 30_000):
        base = [f"w{rng.randrange(500)}" for _ in range(n)]
        for _ in range(12):
            copy = list(base)
            copy[rng.randrange(n)] = "other"
            texts += [" ".join(copy), "\n".join(copy).upper()]
    return [*enumerate(texts), (5, texts[5]), (1, "")]


def sample(doc_id, text):
    """(n, form, prefix, middle, output digest, text digest) by the plain rules."""
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    parts = ["".join(units[:a]), "".join(units[a:b]), "".join(units[b:])]
    form = "spm" if h[3] % 100 < 20 else "psm"
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        form, output = "plain", text
    elif form == "psm":
        output = f"<P>{parts[0]}<S>{parts[2]}<M>{parts[1]}"
    else:
        output = f"<S>{parts[2]}<P>{parts[0]}<M>{parts[1]}"
    sizes = (None, None) if form == "plain" else (len(parts[0]), len(parts[1]))
    return (doc_id, len(units), form, *sizes, *(hashlib.sha256(x.encode()).hexdigest() for x in (output, text)))


def test_middle_samples_equal_the_plain_rules(spark, tmp_path, odd_rows):
    folder = stored_documents(spark, tmp_path, odd_rows)
    got = sorted(map(tuple, queries.middle_samples(spark, folder).collect()), key=str)
    assert got == sorted((sample(*row) for row in odd_rows), key=str)
    assert {row[2] for row in got} == {"plain", "psm", "spm"}


@pytest.mark.parametrize("n", [0, 1, 15, 16, 17, 256, 5000])
def test_skip_list_finds_every_rank(n):
    widths = np.random.default_rng(n).integers(1, 9, n).astype(np.int32)
    found = SkipList(widths).characters_before(np.arange(n + 1))
    assert (found == np.concatenate(([0], np.cumsum(widths)))).all()


def simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << i for i in range(64) if 2 * sum(h >> i & 1 for h in hashes) > len(hashes))


def groups_of(prints):
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a in prints:
        for b in prints:
            if a < b and (a ^ b).bit_count() <= 2:
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {p: find(p) for p in prints}


def test_simhash_groups_equal_brute_force(spark, tmp_path, odd_rows):
    folder = stored_documents(spark, tmp_path, odd_rows)
    prints = [(i, simhash(t)) for i, t in odd_rows]
    group = groups_of({p for _, p in prints})
    least = {}
    for i, p in prints:
        least[group[p]] = min(i, least.get(group[p], i))
    got = sorted(map(tuple, queries.similar_fingerprint_documents(spark, folder).collect()))
    assert got == sorted((i, f"{p:016x}", least[group[p]]) for i, p in prints)
    assert len({p for _, p in prints}) > len(set(group.values())) > 100


@pytest.mark.parametrize("compared", [0, 4, 1000])
def test_links_connect_what_differs_in_two_bits(spark, compared):
    """Crowded variants give the same groups as sparse ones."""
    rng = random.Random(8)
    prints = {0, 1 << 63, (1 << 64) - 1}
    for _ in range(12):
        centre = rng.getrandbits(64)
        for _ in range(25):
            value = centre
            for _ in range(rng.randrange(5)):
                value ^= 1 << rng.randrange(64)
            prints.add(value)
    rows = spark.createDataFrame([(p - (1 << 64) if p >> 63 else p,) for p in prints], "bits long")
    links = [(r["a"] % (1 << 64), r["b"] % (1 << 64)) for r in fingerprint_links(rows, compared).collect()]
    root = {p: p for p in prints}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    assert {p: find(p) for p in prints} == groups_of(prints)


def test_empty_table_gives_no_rows(spark, tmp_path):
    folder = stored_documents(spark, tmp_path, [])
    assert queries.middle_samples(spark, folder).count() == 0
    assert queries.similar_fingerprint_documents(spark, folder).count() == 0
