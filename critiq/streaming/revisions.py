"""The review report while reviewers revise their opinions.

A newer review of a manufacturer replaces the same reviewer's older one, in whatever order they arrive.
The job keeps the reviews that count, spread over buckets by reviewer and manufacturer, of which a batch
rewrites only those that it touches. The report is made from the kept reviews after each batch, so a replaced
one leaves every figure, the smallest and largest ratings and the top lists included.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from critiq.operators.report import build_report, report_json
from critiq.operators.reviews import helpful_order, ranked_top
from critiq.operators.validate import valid_reviews
from critiq.plans.review_job import parse_report_docs
from critiq.schema import CSV_FIELDS
from critiq.streaming.buckets import BucketedTable
from critiq.streaming.review_stream import read_review_stream
from critiq.streaming.versioned import VersionedTables, run_until_done

OPINIONS = (
    "manufacturer string, numHelpful bigint, rating bigint, text string, title string, username string, "
    "doRecommend string, date string, timestamp bigint"
)


def newest_opinions(valid: DataFrame) -> DataFrame:
    """The newest review of each username and manufacturer; of several, the first by helpfulness."""
    order = [F.col("timestamp").desc(), *helpful_order()]
    return ranked_top(valid, order, 1, by=["username", "manufacturer"]).drop("rank")


def _opinions(tables: VersionedTables) -> BucketedTable:
    return BucketedTable(tables, "opinions", OPINIONS, ["username", "manufacturer"])


def revise(tables: VersionedTables, batch: DataFrame, batch_id: int) -> None:
    """Takes in one batch of review rows and publishes the corrected report. May be repeated after a failure."""
    fresh = newest_opinions(valid_reviews(batch)).select(*CSV_FIELDS, "timestamp")
    _opinions(tables).merge(fresh, newest_opinions, batch_id)
    report = build_report(_opinions(tables).read(batch_id))
    tables.write("report", report_json(report).coalesce(1), batch_id)
    tables.commit(batch_id)


def revised_report(spark: SparkSession, output_dir: str) -> DataFrame:
    """The report as of the last complete batch."""
    tables = VersionedTables(spark, output_dir)
    return parse_report_docs(tables.read("report", tables.last_committed(), "value string"))


def start_revisions(
    spark: SparkSession, source: str, checkpoint_dir: str, output_dir: str,
    max_files_per_trigger: int | None = None, once: bool = True,
):
    tables = VersionedTables(spark, output_dir)
    writer = (
        read_review_stream(spark, source, max_files_per_trigger)
        .writeStream.foreachBatch(lambda batch, batch_id: revise(tables, batch, batch_id))
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="30 seconds")
    return writer.start()


def revised_review_report(spark: SparkSession, source: str, work_dir: str) -> DataFrame:
    """Runs the stream until its input is drained; returns the report."""
    output = os.path.join(work_dir, "out")
    run_until_done(start_revisions(spark, source, os.path.join(work_dir, "checkpoint"), output))
    return revised_report(spark, output)
