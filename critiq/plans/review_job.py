"""The review job: validate, log rejects, build and write the report.

``run_review_job`` is the job end to end: it reads reviews, flags every row,
writes the rejected rows as ``date,reason`` lines to an error-log folder, and
writes the four-part report as one compact JSON document per line to an output
folder. Both writes overwrite, so a rerun replaces the previous outputs.

The input is scanned once for the log and twice for the report. Nothing is cached:
validation is cheap, and filling a cache with the input would cost more than
reading its few columns again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from critiq.functions.dates import window_start
from critiq.operators.report import build_report, report_json
from critiq.operators.validate import flag_reviews
from critiq.schema import CSV_FIELDS, REPORT_SCHEMA
from critiq.session import stored
from critiq.sources.review_csv import accepted_reviews, read_review_csv, rejected_records
from critiq.sources.sinks import write_error_log, write_json_lines


def parse_report_docs(docs: DataFrame, by: Sequence[tuple[str, str]] = ()) -> DataFrame:
    """Typed report rows from JSON documents in a ``value`` column."""
    ddl = ", ".join(
        [f"`{n}` {t}" for n, t in by]
        + [f"`{f.name}` {f.dataType.simpleString()}" for f in REPORT_SCHEMA.fields]
    )
    return docs.select(F.from_json("value", ddl).alias("r")).select("r.*")


def read_report(spark: SparkSession, path: str, by: Sequence[tuple[str, str]] = ()) -> DataFrame:
    """Reads back report documents written by the job, typed by the report schema."""
    return parse_report_docs(spark.read.text(path), by)


def write_report_outputs(
    valid: DataFrame,
    rejects: Sequence[DataFrame],
    output_dir: str,
    error_dir: str,
    by: Sequence[str] = (),
    n_helpful: int = 10,
    n_users: int = 5,
) -> None:
    """Writes the error log of all reject frames and the report of ``valid``."""
    write_error_log(error_dir, *rejects)
    report = build_report(valid, by, n_helpful, n_users)
    write_json_lines(report_json(report, by), output_dir, single_file=not by)


def run_review_job(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    error_dir: str,
    n_helpful: int = 10,
    n_users: int = 5,
    windowed: bool = False,
    distinct_reviews: bool = False,
) -> DataFrame:
    """Runs the job over a Parquet review table and returns the written report.

    ``windowed`` writes one report per 12-hour event-time window (with a
    ``window_start`` key) instead of one over all rows. ``distinct_reviews``
    keeps one copy of reviews whose eight fields are equal.
    """
    flagged = flag_reviews(spark.read.parquet(input_path).select(*CSV_FIELDS))
    valid = flagged.where(F.col("error").isNull()).drop("error")
    rejected = flagged.where(F.col("error").isNotNull())
    if distinct_reviews:
        valid = valid.dropDuplicates(list(CSV_FIELDS))
    by: list[str] = []
    if windowed:
        valid = valid.withColumn("window_start", window_start("timestamp"))
        by = ["window_start"]
    write_report_outputs(valid, [rejected], output_dir, error_dir, by, n_helpful, n_users)
    return read_report(spark, output_dir, [("window_start", "bigint")] if windowed else [])


def run_csv_review_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    error_dir: str,
    n_helpful: int = 10,
    n_users: int = 5,
    windowed: bool = False,
) -> DataFrame:
    """Runs the job from raw CSV files and returns the written report.

    Every file under ``input_dir`` is read; columns bind by header name and the
    job fails if files disagree on column order. Empty fields are empty strings.
    The parsed records are stored once in the shared folder, and both outputs are
    made from them. ``windowed`` writes one report per 12-hour event-time window.
    """
    records = stored(read_review_csv(spark, input_dir), "csv-records")
    valid = accepted_reviews(records)
    by: list[str] = []
    if windowed:
        valid = valid.withColumn("window_start", window_start("timestamp"))
        by = ["window_start"]
    write_report_outputs(valid, [rejected_records(records)], output_dir, error_dir, by, n_helpful, n_users)
    return read_report(spark, output_dir, [("window_start", "bigint")] if windowed else [])
