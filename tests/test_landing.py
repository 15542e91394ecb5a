"""Files that land late, hidden files, stored rejects. All files and rows are made up for the tests."""

import os
import time

from recordkit.plans.jobs import ROSTER_WITH_RESIDENCE_SQL, roster_with_residence_job
from recordkit.plans.records import roster_without_residence, store_malformed_lines
from tests.conftest import duck


def test_rejects_can_be_read_after_the_run(spark, tmp_path):
    out = str(tmp_path / "rejects")
    lines = spark.createDataFrame([(1, "f", 1, "a\tb\tc\t1"), (2, "f", 2, "a\tb")],
                                  "line_id long, file_name string, line_no int, line string")
    store_malformed_lines(lines, out)
    assert [tuple(r) for r in spark.read.parquet(out).collect()] == [(2, "f", 2, "a\tb", 2)]


def test_rosters_with_and_without_residence_make_up_the_roster(spark, odd):
    both = roster_with_residence_job(spark, odd).union(roster_without_residence(spark, odd))
    want = duck(odd).execute("SELECT line_id FROM roster_lines").fetchall()
    assert sorted(r["line_id"] for r in both.collect()) == sorted(r[0] for r in want)
    assert len(duck(odd).execute(ROSTER_WITH_RESIDENCE_SQL).fetchall()) < len(want)
