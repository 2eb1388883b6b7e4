"""Streaming jobs over review rows arriving as Parquet files.

* :func:`start_window_counts` keeps valid-review counts per 12-hour window in
  Spark's state store (complete mode, no watermark, so no row is ever dropped
  for lateness) and publishes the full count table after each batch.
* :func:`report_from_state` builds the four-part report from merged state;
  the live report streams are in :mod:`critiq.streaming.live_report`.
* :func:`start_reviewer_upsert` merges each batch into a per-username table of
  review counts and latest review time.

All of them take a checkpoint folder for Spark's progress and a folder for
their versioned outputs (see :mod:`critiq.streaming.versioned`).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from critiq.functions.dates import window_start
from critiq.operators.report import _sorted_list, merge_report
from critiq.operators.reviews import helpful_order, percent_of, ranked_top, reviewer_order
from critiq.operators.validate import flag_reviews
from critiq.schema import REVIEW_RECORD_FIELDS
from critiq.streaming.buckets import BucketedTable
from critiq.streaming.versioned import VersionedTables, run_until_done

REVIEW_TABLE_DDL = (
    "manufacturer string, numHelpful bigint, rating bigint, text string, title string, "
    "username string, doRecommend string, date string, source_file string, source_line bigint"
)


def read_review_stream(
    spark: SparkSession, source: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Review rows from Parquet files arriving under ``source``.

    ``source`` is a folder or a glob. A single Parquet file (a table stored as
    one file) is read through a glob matching only that file, since the file
    stream source lists folders.
    """
    reader = spark.readStream.schema(REVIEW_TABLE_DDL)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if source.endswith(".parquet") and os.path.isfile(source):
        source = f"{source[:-1]}[{source[-1]}]"
    return reader.parquet(source)


def start_batches(df, checkpoint_dir, handler, output_mode="append", once=True):
    """Hands every batch of a stream to ``handler``, until the input is drained or, unless ``once``, for good."""
    writer = (
        df.writeStream.outputMode(output_mode)
        .foreachBatch(handler)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")
    return writer.start()


# -- window counts --------------------------------------------------------------


def start_window_counts(
    spark: SparkSession, source: str, checkpoint_dir: str, output_dir: str,
    max_files_per_trigger: int | None = None, once: bool = True,
):
    stream = flag_reviews(read_review_stream(spark, source, max_files_per_trigger))
    counts = (
        stream.where(F.col("error").isNull())
        .groupBy(window_start("timestamp").alias("window_start"))
        .agg(F.count(F.lit(1)).alias("count"))
    )
    tables = VersionedTables(spark, output_dir)

    def publish(batch: DataFrame, batch_id: int) -> None:
        tables.write("counts", batch, batch_id)
        tables.commit(batch_id)

    return start_batches(counts, checkpoint_dir, publish, "complete", once)


def current_window_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    tables = VersionedTables(spark, output_dir)
    return tables.read("counts", tables.last_committed(), "window_start bigint, count bigint")


def streaming_window_counts(
    spark: SparkSession, source: str, work_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Runs the window-count stream until its input is drained; returns the counts."""
    q = start_window_counts(
        spark, source, os.path.join(work_dir, "checkpoint"), os.path.join(work_dir, "out"),
        max_files_per_trigger,
    )
    run_until_done(q)
    return current_window_counts(spark, os.path.join(work_dir, "out"))


# -- the report ---------------------------------------------------------------------

USERS_DDL = "username string, n bigint"
RATIOS_DDL = "doRecommend string, n bigint"
RATINGS_DDL = "n bigint, s decimal(38,0), lo bigint, hi bigint"
HELPFUL_DDL = (
    "manufacturer string, date string, doRecommend string, numHelpful bigint, rating bigint, "
    "text string, title string, username string, timestamp bigint"
)


def report_from_state(
    users: DataFrame, ratios: DataFrame, ratings: DataFrame, helpful: DataFrame,
    n_helpful: int = 10, n_users: int = 5,
) -> DataFrame:
    """The four-part report from merged state instead of raw rows."""
    top_h = ranked_top(helpful, helpful_order(), n_helpful).groupBy().agg(
        _sorted_list("rank", F.struct(*REVIEW_RECORD_FIELDS), "helpful")
    )
    top_u = ranked_top(users.withColumnRenamed("n", "numRatings"), reviewer_order(), n_users)
    top_u = top_u.groupBy().agg(_sorted_list("rank", F.struct("username", "numRatings"), "users"))
    total = ratings.select(F.col("n").alias("_total"))
    shares = ratios.crossJoin(F.broadcast(total)).select(
        "doRecommend", F.col("n").alias("numVotes"),
        percent_of(F.col("n"), F.col("_total")).alias("Percent"),
    ).groupBy().agg(_sorted_list("doRecommend", F.struct("doRecommend", "numVotes", "Percent"), "ratios"))
    overview = ratings.select(
        F.try_divide(F.col("s").cast("double"), F.col("n").cast("double")).alias("mean"),
        F.col("lo").alias("min"), F.col("hi").alias("max"),
    )
    return merge_report(top_h, top_u, overview, shares)


# -- per-reviewer upsert --------------------------------------------------------------

REVIEWER_TABLE_DDL = "username string, reviews bigint, last_timestamp bigint"


def _reviewers(tables: VersionedTables) -> BucketedTable:
    return BucketedTable(tables, "reviewers", REVIEWER_TABLE_DDL, ["username"])


def merge_reviewer_counts(counts: DataFrame) -> DataFrame:
    """One row per username from the stored and the new counts."""
    return counts.groupBy("username").agg(
        F.sum("reviews").cast("bigint").alias("reviews"),
        F.max("last_timestamp").alias("last_timestamp"),
    )


def start_reviewer_upsert(
    spark: SparkSession, source: str, checkpoint_dir: str, output_dir: str,
    max_files_per_trigger: int | None = None, once: bool = True,
):
    stream = flag_reviews(read_review_stream(spark, source, max_files_per_trigger))
    valid = stream.where(F.col("error").isNull())
    tables = VersionedTables(spark, output_dir)

    def merge(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.groupBy("username").agg(
            F.count(F.lit(1)).alias("reviews"), F.max("timestamp").alias("last_timestamp")
        )
        _reviewers(tables).merge(fresh, merge_reviewer_counts, batch_id)
        tables.commit(batch_id)

    return start_batches(valid, checkpoint_dir, merge, "append", once)


def current_reviewers(spark: SparkSession, output_dir: str) -> DataFrame:
    tables = VersionedTables(spark, output_dir)
    return _reviewers(tables).read(tables.last_committed())


def reviewer_counts_upsert(
    spark: SparkSession, source: str, work_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Runs the upsert stream until its input is drained; returns the stored table."""
    q = start_reviewer_upsert(
        spark, source, os.path.join(work_dir, "checkpoint"), os.path.join(work_dir, "out"),
        max_files_per_trigger,
    )
    run_until_done(q)
    return current_reviewers(spark, os.path.join(work_dir, "out"))
