"""The four-part report kept current by two cooperating streams.

Per-batch work grows with the batch and the keys it touches, not with all
users seen so far:

* The *counts* stream turns every valid row into three keyed rows (its
  username, its recommendation value, and one global key) and aggregates them
  in Spark's state store, in update mode, so each batch hands over only the
  keys whose totals changed. Counts never decrease, so the top reviewers are
  exact when the previous top entries are merged with the changed users: a
  user outside the top can only enter by changing. Recommendation totals (one
  row per distinct value) and the rating summary are small tables.
* The *rows* stream keeps the most helpful reviews (the top of the previous
  top plus the batch is the top of everything) and appends each batch's
  rejected rows to the error log.
* After every batch, each stream publishes a report built from its own new
  state and the other stream's newest committed state;
  :func:`current_report` returns the most recently published one.

Both write versioned tables keyed by batch id (see
:mod:`critiq.streaming.versioned`), so replays overwrite instead of adding.
The report is published from the newest committed state of both.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from critiq.functions.formats import error_line
from critiq.operators.report import report_json
from critiq.operators.reviews import helpful_order, ranked_top, reviewer_order
from critiq.operators.validate import flag_reviews
from critiq.plans.review_job import parse_report_docs
from critiq.schema import REVIEW_RECORD_FIELDS
from critiq.streaming.review_stream import (
    HELPFUL_DDL,
    RATINGS_DDL,
    RATIOS_DDL,
    USERS_DDL,
    read_review_stream,
    report_from_state,
)
from critiq.streaming.versioned import VersionedTables, run_until_done

USER, VALUE, ALL = "u", "r", "g"


def keyed_counts(valid: DataFrame) -> DataFrame:
    """Per (kind, key): rows, rating sum, min and max, for three kinds of key."""
    keys = F.array(
        F.struct(F.lit(USER).alias("kind"), F.col("username").alias("key")),
        F.struct(F.lit(VALUE).alias("kind"), F.col("doRecommend").alias("key")),
        F.struct(F.lit(ALL).alias("kind"), F.lit("").alias("key")),
    )
    exploded = valid.select(F.explode(keys).alias("k"), "rating").select("k.kind", "k.key", "rating")
    return exploded.groupBy("kind", "key").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("rating").cast("decimal(28,0)")).alias("s"),
        F.min("rating").alias("lo"), F.max("rating").alias("hi"),
    )


def merge_changed_counts(
    tables: VersionedTables, rows_tables: VersionedTables, changed: DataFrame, batch_id: int,
    n_helpful: int, n_users: int,
) -> None:
    prev = tables.last_committed(before=batch_id)
    # Kept for the batch: otherwise each table below would update the state store again.
    changed = changed.persist()
    try:
        users = changed.where(F.col("kind") == USER).select(F.col("key").alias("username"), "n")
        candidates = tables.read("top_users", prev, USERS_DDL).unionByName(users)
        latest = candidates.groupBy("username").agg(F.max("n").alias("numRatings"))
        top = ranked_top(latest, reviewer_order(), n_users).select("username", F.col("numRatings").alias("n"))
        values = changed.where(F.col("kind") == VALUE).select(F.col("key").alias("doRecommend"), "n")
        # Counts never decrease, so the newest count of a value is its largest.
        ratios = tables.read("ratios", prev, RATIOS_DDL).unionByName(values).groupBy("doRecommend").agg(F.max("n").alias("n"))
        overall = changed.where(F.col("kind") == ALL).select("n", "s", "lo", "hi")
        # The global totals only grow, so the newest row is the one with most rows.
        ratings = overall.unionByName(tables.read("ratings", prev, RATINGS_DDL)).orderBy(
            F.col("n").desc()
        ).limit(1)
        tables.write("top_users", top, batch_id)
        tables.write("ratios", ratios, batch_id)
        tables.write("ratings", ratings, batch_id)
        tables.write("report", _report_docs(tables, batch_id, rows_tables, None, n_helpful, n_users), batch_id)
        tables.commit(batch_id)
    finally:
        changed.unpersist()


def merge_rows(
    tables: VersionedTables, counts_tables: VersionedTables, batch: DataFrame, batch_id: int,
    n_helpful: int, n_users: int,
) -> None:
    prev = tables.last_committed(before=batch_id)
    batch = batch.persist()
    try:
        rejected = batch.where(F.col("error").isNotNull())
        tables.write(
            "errors",
            rejected.select(error_line(F.coalesce("date", F.lit("")), "error").alias("value")),
            batch_id,
        )
        candidates = tables.read("helpful", prev, HELPFUL_DDL).unionByName(
            batch.where(F.col("error").isNull()).select(*REVIEW_RECORD_FIELDS)
        )
        tables.write("helpful", ranked_top(candidates, helpful_order(), n_helpful).drop("rank"), batch_id)
        tables.write("report", _report_docs(counts_tables, None, tables, batch_id, n_helpful, n_users), batch_id)
        tables.commit(batch_id)
    finally:
        batch.unpersist()


def _streams(spark: SparkSession, source: str, work_dir: str, max_files_per_trigger, once, n_helpful, n_users):
    counts_tables = VersionedTables(spark, os.path.join(work_dir, "counts"))
    rows_tables = VersionedTables(spark, os.path.join(work_dir, "rows"))
    flagged = flag_reviews(read_review_stream(spark, source, max_files_per_trigger))
    counts = keyed_counts(flagged.where(F.col("error").isNull()))

    def trigger(writer):
        return writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")

    def counts_stream():
        return trigger(
            counts.writeStream.outputMode("update")
            .foreachBatch(
                lambda df, bid: merge_changed_counts(counts_tables, rows_tables, df, bid, n_helpful, n_users)
            )
            .option("checkpointLocation", os.path.join(work_dir, "checkpoint-counts"))
        ).start()

    def rows_stream():
        return trigger(
            flagged.select(*REVIEW_RECORD_FIELDS, "error").writeStream.outputMode("append")
            .foreachBatch(
                lambda df, bid: merge_rows(rows_tables, counts_tables, df, bid, n_helpful, n_users)
            )
            .option("checkpointLocation", os.path.join(work_dir, "checkpoint-rows"))
        ).start()

    return counts_stream, rows_stream


def start_live_report(
    spark: SparkSession, source: str, work_dir: str, max_files_per_trigger: int | None = None,
    once: bool = True, n_helpful: int = 10, n_users: int = 5,
):
    """Starts both streams side by side; returns them (counts stream first).

    Running side by side, a stream may publish before seeing the other's
    newest batch; the next batch of either brings the report up to date.
    """
    counts_stream, rows_stream = _streams(
        spark, source, work_dir, max_files_per_trigger, once, n_helpful, n_users
    )
    return counts_stream(), rows_stream()


def _report_docs(
    counts_tables: VersionedTables, counts_version: int | None,
    rows_tables: VersionedTables, rows_version: int | None,
    n_helpful: int, n_users: int,
) -> DataFrame:
    """The report as JSON text from given state versions.

    A version of None means the other stream's newest committed one; within a
    batch the stream passes its own fresh (not yet committed) version.
    """
    c = counts_version if counts_version is not None else counts_tables.last_committed()
    r = rows_version if rows_version is not None else rows_tables.last_committed()
    # A total over all keys always gives a row, also when no review was valid yet.
    ratings = counts_tables.read("ratings", c, RATINGS_DDL).agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.sum("s").alias("s"), F.min("lo").alias("lo"), F.max("hi").alias("hi")
    )
    report = report_from_state(
        counts_tables.read("top_users", c, USERS_DDL),
        counts_tables.read("ratios", c, RATIOS_DDL),
        ratings,
        rows_tables.read("helpful", r, HELPFUL_DDL),
        n_helpful,
        n_users,
    )
    return report_json(report).coalesce(1)


def current_report(spark: SparkSession, work_dir: str) -> DataFrame:
    """The report published by the most recently committed batch of either stream."""
    newest = None
    for name in ("counts", "rows"):
        tables = VersionedTables(spark, os.path.join(work_dir, name))
        version = tables.last_committed()
        if version is None:
            continue
        marker = spark.read.parquet(os.path.join(work_dir, name, "_commits", f"batch_id={version}"))
        stamp = marker.select(F.max("_metadata.file_modification_time")).collect()[0][0]
        if newest is None or stamp > newest[0]:
            newest = (stamp, tables, version)
    if newest is None:
        return publish_report(spark, work_dir)
    return parse_report_docs(newest[1].read("report", newest[2], "value string"))


def publish_report(spark: SparkSession, work_dir: str, n_helpful: int = 10, n_users: int = 5) -> DataFrame:
    """Builds the report from the newest committed state of both streams and writes it."""
    counts_tables = VersionedTables(spark, os.path.join(work_dir, "counts"))
    rows_tables = VersionedTables(spark, os.path.join(work_dir, "rows"))
    docs = _report_docs(counts_tables, None, rows_tables, None, n_helpful, n_users)
    path = os.path.join(work_dir, "report")
    docs.write.mode("overwrite").text(path)
    return parse_report_docs(spark.read.text(path))


def live_error_log(spark: SparkSession, work_dir: str) -> DataFrame:
    tables = VersionedTables(spark, os.path.join(work_dir, "rows"))
    last = tables.last_committed()
    if last is None:
        return spark.createDataFrame([], "value string")
    errors = spark.read.parquet(os.path.join(work_dir, "rows", "errors"))
    return errors.where(F.col("batch_id") <= last).select("value")


def live_review_report(
    spark: SparkSession, source: str, work_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Drains the input through both streams, one after the other, and publishes.

    The rows stream runs after the counts stream has finished, so its last
    published report already sees both streams' final state.
    """
    counts_stream, rows_stream = _streams(spark, source, work_dir, max_files_per_trigger, True, 10, 5)
    run_until_done(counts_stream())
    run_until_done(rows_stream())
    return publish_report(spark, work_dir)
