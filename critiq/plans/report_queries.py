"""The four-part report as queries: whole input, per window, from CSV, combined.

Each runs the real job, so its outputs (the JSON report folder and the error
log folder) are written under a fresh folder in the session's shared
checkpoint folder, and the query returns the report as read back from JSON.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from critiq.operators.validate import flag_reviews
from critiq.plans.review_job import read_report, run_csv_review_job, run_review_job, write_report_outputs
from critiq.schema import CSV_FIELDS
from critiq.session import new_run_dir, stored
from critiq.sources.review_csv import accepted_reviews, rejected_records, scan_review_lines
from critiq.sources.tables import read_table, table_path


def _outputs(spark: SparkSession, label: str) -> tuple[str, str]:
    run = new_run_dir(spark, label)
    return os.path.join(run, "report"), os.path.join(run, "errors")


def review_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole job over the ``reviews`` table; one report row."""
    out, err = _outputs(spark, "review_report")
    return run_review_job(spark, table_path(tables_dir, "reviews"), out, err)


def windowed_review_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One report per non-empty 12-hour event-time window."""
    out, err = _outputs(spark, "windowed_review_report")
    return run_review_job(spark, table_path(tables_dir, "reviews"), out, err, windowed=True)


def deduplicated_review_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report after dropping repeated copies of the same review."""
    out, err = _outputs(spark, "deduplicated_review_report")
    return run_review_job(
        spark, table_path(tables_dir, "reviews"), out, err, distinct_reviews=True
    )


def run_combined_report(
    spark: SparkSession, reviews: DataFrame, lines: DataFrame, output_dir: str, error_dir: str
) -> DataFrame:
    """One report over split review rows and raw CSV lines together.

    Valid reviews and accepted CSV records form one bag; the rejects of both
    inputs go to one error log.
    """
    flagged = flag_reviews(reviews)
    records = stored(scan_review_lines(lines), "csv-records")
    valid = flagged.where(F.col("error").isNull()).select(*CSV_FIELDS, "timestamp")
    bag = valid.unionByName(accepted_reviews(records))
    rejects = [flagged.where(F.col("error").isNotNull()), rejected_records(records)]
    write_report_outputs(bag, rejects, output_dir, error_dir)
    return read_report(spark, output_dir)


def combined_review_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report over ``reviews`` and ``review_lines`` at once."""
    out, err = _outputs(spark, "combined_review_report")
    return run_combined_report(
        spark,
        read_table(spark, tables_dir, "reviews"),
        read_table(spark, tables_dir, "review_lines"),
        out,
        err,
    )


def csv_folder_report(spark: SparkSession, csv_dir: str, work_dir: str | None = None) -> DataFrame:
    """The job from a folder of raw CSV files (see :func:`run_csv_review_job`)."""
    run = work_dir or new_run_dir(spark, "csv_folder_report")
    return run_csv_review_job(
        spark, csv_dir, os.path.join(run, "report"), os.path.join(run, "errors")
    )
