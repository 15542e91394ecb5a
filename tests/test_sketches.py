"""Approximate queries are checked against exact answers computed by DuckDB."""

import math
import os

import pytest

from recordkit.plans import words
from recordkit.plans.sql import tokens_sql
from tests.conftest import data_dir, duck

FOLDERS = ["sf0.01", "odd"]
TOKENS = tokens_sql("word_lines", "line", "' '")


@pytest.mark.parametrize("name", FOLDERS)
def test_approx_distinct_words_within_five_percent(spark, name):
    folder = os.path.join(data_dir(), name)
    exact = duck(folder).execute(f"SELECT count(DISTINCT token) FROM {TOKENS}").fetchone()[0]
    est = words.approx_distinct_words(spark, folder).collect()
    assert len(est) == 1
    assert abs(est[0]["n_distinct_est"] - exact) <= 0.05 * exact


@pytest.mark.parametrize("name", FOLDERS)
def test_word_heavy_hitters_bounds(spark, name):
    folder = os.path.join(data_dir(), name)
    con = duck(folder)
    n = con.execute(f"SELECT count(*) FROM {TOKENS}").fetchone()[0]
    exact = dict(con.execute(f"SELECT token, count(*) FROM {TOKENS} GROUP BY token").fetchall())
    got = {r["word"]: r["count_est"] for r in words.word_heavy_hitters(spark, folder).collect()}
    must = {w for w, c in exact.items() if c >= 0.001 * n}
    assert must <= set(got)
    for w, est in got.items():
        assert exact[w] >= 0.0005 * n
        assert abs(est - exact[w]) <= 0.01 * exact[w]
