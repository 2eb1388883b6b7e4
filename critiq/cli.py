"""Command line for the review job, for ``spark-submit``.

    spark-submit critiq/cli.py report --input s3a://b/reviews --output s3a://b/report --errors s3a://b/errors
    spark-submit critiq/cli.py csv-report --input s3a://b/csv --output ... --errors ...
    spark-submit critiq/cli.py windowed-report --input ... --output ... --errors ...

``report`` and ``windowed-report`` read a Parquet review table; ``csv-report``
reads a folder of headered review CSV files. Each writes the JSON report
folder and the error-log folder, overwriting both.
"""

from __future__ import annotations

import argparse
import os
import sys

if __package__ in (None, ""):
    sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from pyspark.sql import SparkSession

from critiq.plans.review_job import run_csv_review_job, run_review_job


def parse_args(argv: list[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="critiq", description="Validate reviews and write the report.")
    parser.add_argument("command", choices=["report", "windowed-report", "csv-report"])
    parser.add_argument("--input", required=True, help="review table (Parquet) or CSV folder")
    parser.add_argument("--output", required=True, help="folder for the JSON report")
    parser.add_argument("--errors", required=True, help="folder for the error log")
    parser.add_argument("--top-helpful", type=int, default=10)
    parser.add_argument("--top-reviewers", type=int, default=5)
    return parser.parse_args(argv)


def main(argv: list[str] | None = None) -> int:
    args = parse_args(argv)
    spark = SparkSession.builder.appName(f"critiq-{args.command}").getOrCreate()
    sizes = {"n_helpful": args.top_helpful, "n_users": args.top_reviewers}
    if args.command == "csv-report":
        run_csv_review_job(spark, args.input, args.output, args.errors, **sizes)
    else:
        run_review_job(
            spark, args.input, args.output, args.errors,
            windowed=args.command == "windowed-report", **sizes,
        )
    return 0


if __name__ == "__main__":
    sys.exit(main())
