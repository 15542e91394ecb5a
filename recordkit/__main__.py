"""Command-line runner for the batch jobs over folders of line files.

    python -m recordkit word-count IN OUT
    python -m recordkit numeric-mean IN OUT
    python -m recordkit semi-join LOCATIONS STUDENTS OUT
    python -m recordkit secondary-sort IN OUT [--shards N] [--files-per-shard K]
    python -m recordkit top-five IN OUT
    python -m recordkit bottom-five IN OUT
    python -m recordkit read-files IN OUT

IN is a text file or a folder of text files (hidden files skipped); OUT must not exist.
With ``--master`` unset, the session comes from the environment (e.g. spark-submit).
"""

from __future__ import annotations

import argparse
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordkit.plans import jobs
from recordkit.session import local_session
from recordkit.sources.files import scan_file_bytes, scan_lines


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the files under ``path`` as [line_id, line]."""
    return scan_lines(spark, path).select(
        F.monotonically_increasing_id().alias("line_id"), F.col("value").alias("line")
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="recordkit", description=__doc__.split("\n\n")[0])
    parser.add_argument("--master", help="run locally with this many cores, e.g. 8")
    sub = parser.add_subparsers(dest="job", required=True)
    for name in ("word-count", "numeric-mean", "top-five", "bottom-five", "read-files"):
        p = sub.add_parser(name)
        p.add_argument("input")
        p.add_argument("output")
    p = sub.add_parser("semi-join")
    p.add_argument("locations")
    p.add_argument("students")
    p.add_argument("output")
    p = sub.add_parser("secondary-sort")
    p.add_argument("input")
    p.add_argument("output")
    p.add_argument("--shards", type=int, default=2)
    p.add_argument("--files-per-shard", type=int, default=1,
                   help="sort each shard in this many parallel ranges (ordered part files)")
    args = parser.parse_args(argv)

    logging.basicConfig(level=logging.INFO)
    spark = (local_session(int(args.master)) if args.master
             else SparkSession.builder.appName("recordkit").getOrCreate())
    if args.job == "word-count":
        jobs.run_word_count(spark, _lines(spark, args.input), args.output)
    elif args.job == "numeric-mean":
        jobs.run_numeric_mean(spark, _lines(spark, args.input), args.output)
    elif args.job == "semi-join":
        jobs.run_roster_with_residence(
            spark, _lines(spark, args.students), _lines(spark, args.locations), args.output
        )
    elif args.job == "secondary-sort":
        jobs.run_secondary_sort(spark, _lines(spark, args.input), args.output,
                                rejects_out=args.output + "-rejects", shards=args.shards,
                                files_per_shard=args.files_per_shard)
    elif args.job == "top-five":
        run = jobs.run_class_top_five(spark, _lines(spark, args.input), args.output)
        print(f"rejected lines: {run.metrics.get('lines_rejected')}")
    elif args.job == "bottom-five":
        run = jobs.run_class_bottom_five(spark, _lines(spark, args.input), args.output)
        print(f"rejected lines: {run.metrics.get('lines_rejected')}")
    elif args.job == "read-files":
        scan_file_bytes(spark, args.input).write.mode("errorifexists").parquet(args.output)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
