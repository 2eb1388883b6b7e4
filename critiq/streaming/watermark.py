"""Per-window counts over deliveries processed one batch at a time, in order.

Each micro-batch is one delivery (one file; ``maxFilesPerTrigger`` = 1, files
taken in arrival order). The watermark before a batch is the newest valid
event time of all earlier batches minus the allowed delay. A row whose
12-hour window ends at or before the watermark is too late: it is written to
a ``dropped`` table, apart from the counted rows, and counted as dropped. The
newest event time so far is carried from batch to batch as versioned state,
so a replayed batch sees the same watermark it saw the first time.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from critiq.functions.dates import window_start
from critiq.operators.validate import flag_reviews
from critiq.schema import HALF_DAY_SECONDS
from critiq.streaming.review_stream import REVIEW_TABLE_DDL, read_review_stream
from critiq.streaming.versioned import VersionedTables, run_until_done

STATE_DDL = "newest bigint"
COUNTS_DDL = "window_start bigint, kept bigint, dropped bigint"


def classify_delivery(rows: DataFrame, newest_before: int | None, delay: int) -> DataFrame:
    """Valid distinct rows of one delivery with ``window_start`` and ``_kept``."""
    valid = flag_reviews(rows.dropDuplicates()).where(F.col("error").isNull()).drop("error")
    marked = valid.withColumn("window_start", window_start("timestamp", HALF_DAY_SECONDS))
    if newest_before is None:
        return marked.withColumn("_kept", F.lit(True))
    mark = newest_before - delay
    return marked.withColumn("_kept", F.col("window_start") + F.lit(HALF_DAY_SECONDS) > F.lit(mark))


def start_watermarked_counts(
    spark: SparkSession, source: str, checkpoint_dir: str, output_dir: str,
    delay: int = 7 * 86400, once: bool = True,
):
    tables = VersionedTables(spark, output_dir)
    stream = read_review_stream(spark, source, max_files_per_trigger=1)

    def deliver(batch: DataFrame, batch_id: int) -> None:
        prev = tables.last_committed(before=batch_id)
        state = tables.read("state", prev, STATE_DDL).collect()
        newest_before = state[0].newest if state else None
        classified = classify_delivery(batch, newest_before, delay).persist()
        try:
            counts = classified.groupBy("window_start").agg(
                F.count_if("_kept").alias("kept"), F.count_if(~F.col("_kept")).alias("dropped")
            )
            tables.write("counts", counts, batch_id)
            tables.write("dropped", classified.where(~F.col("_kept")).drop("_kept"), batch_id)
            newest = classified.agg(F.max("timestamp")).collect()[0][0]
            candidates = [v for v in (newest_before, newest) if v is not None]
            value = max(candidates) if candidates else None
            tables.write("state", spark.createDataFrame([(value,)], STATE_DDL), batch_id)
            tables.commit(batch_id)
        finally:
            classified.unpersist()

    writer = stream.writeStream.foreachBatch(deliver).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="30 seconds")
    return writer.start()


def watermarked_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Kept and dropped rows per window over all committed deliveries."""
    tables = VersionedTables(spark, output_dir)
    last = tables.last_committed()
    if last is None:
        return spark.createDataFrame([], COUNTS_DDL)
    counts = spark.read.parquet(os.path.join(output_dir, "counts")).where(F.col("batch_id") <= last)
    return counts.groupBy("window_start").agg(
        F.sum("kept").cast("bigint").alias("kept"), F.sum("dropped").cast("bigint").alias("dropped")
    )


def dropped_rows(spark: SparkSession, output_dir: str) -> DataFrame:
    """The late rows themselves, as recorded by committed deliveries."""
    tables = VersionedTables(spark, output_dir)
    last = tables.last_committed()
    if last is None:
        return spark.createDataFrame([], REVIEW_TABLE_DDL)
    dropped = spark.read.parquet(os.path.join(output_dir, "dropped"))
    return dropped.where(F.col("batch_id") <= last).drop("batch_id")


def streaming_watermarked_counts(spark: SparkSession, source: str, work_dir: str) -> DataFrame:
    """Runs the delivery stream until drained; returns kept and dropped per window."""
    q = start_watermarked_counts(
        spark, source, os.path.join(work_dir, "checkpoint"), os.path.join(work_dir, "out")
    )
    run_until_done(q)
    return watermarked_counts(spark, os.path.join(work_dir, "out"))
