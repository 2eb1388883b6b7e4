"""File deliveries: per-file counts, repeat deliveries, lateness, watermarks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from critiq.functions.dates import SECONDS_PER_DAY, instant_seconds, window_start
from critiq.schema import HALF_DAY_SECONDS

def first_arrivals(files: DataFrame) -> DataFrame:
    """Earliest delivery instant per file name (``file_name, arrival``)."""
    return files.groupBy("file_name").agg(F.min("delivered_at").alias("arrival"))


def file_row_counts(flagged: DataFrame, files: DataFrame) -> DataFrame:
    """Rows, valid rows and rejects per source file, with its delivery count."""
    per_file = flagged.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("error").isNull()).alias("valid"),
        F.count_if(F.col("error").isNotNull()).alias("rejected"),
    )
    deliveries = files.groupBy(F.col("file_name").alias("source_file")).agg(
        F.count(F.lit(1)).alias("deliveries")
    )
    return per_file.join(deliveries, "source_file", "left").select(
        "source_file", "rows", "valid", "rejected",
        F.coalesce(F.col("deliveries"), F.lit(0)).cast("bigint").alias("deliveries"),
    )


def redelivered_files(files: DataFrame) -> DataFrame:
    per_file = files.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min("delivered_at").alias("first_delivered_at"),
        F.max("delivered_at").alias("last_delivered_at"),
    )
    return per_file.where(F.col("deliveries") >= 2)


def delivery_day_counts(files: DataFrame) -> DataFrame:
    """Per UTC arrival day: deliveries, distinct files and repeat deliveries.

    A delivery is a repeat unless it is its file's earliest (by instant, then
    id). The earliest per file is a grouped minimum joined back on the file
    name, both keyed by file, so no ordered scan over all deliveries is needed.
    """
    first = files.groupBy("file_name").agg(
        F.min(F.struct("delivered_at", "delivery_id")).alias("_first")
    )
    marked = files.join(first, "file_name").withColumn(
        "_repeat",
        F.struct("delivered_at", "delivery_id") != F.col("_first"),
    )
    seconds = instant_seconds("delivered_at")
    day = F.date_from_unix_date(((seconds - F.pmod(seconds, F.lit(SECONDS_PER_DAY))) / SECONDS_PER_DAY).cast("int"))
    return marked.groupBy(day.alias("day")).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct("file_name").alias("files"),
        F.count_if("_repeat").alias("repeats"),
    )


def late_reviews(valid: DataFrame, files: DataFrame, allowed: int = 7 * 86400) -> DataFrame:
    """Valid reviews dated more than ``allowed`` seconds before their file arrived."""
    arrivals = first_arrivals(files).withColumnRenamed("file_name", "source_file")
    joined = valid.join(arrivals, "source_file")
    lag = instant_seconds("arrival") - F.col("timestamp")
    return joined.where(lag > allowed).select(
        "source_file", "source_line", "date", "timestamp", "arrival",
        lag.cast("bigint").alias("lag_seconds"),
    )


def watermarked_window_counts(
    valid: DataFrame, all_reviews: DataFrame, files: DataFrame, delay: int = 7 * 86400
) -> DataFrame:
    """Window counts when deliveries arrive in order and late rows are dropped.

    Deliveries are processed in order of arrival (then id). Each brings one
    copy of each distinct row of its file. The watermark before a delivery is
    the newest valid event time of all earlier deliveries minus ``delay``; a row
    is kept when its window ends after that watermark.

    The newest event time before a delivery is the larger of two: that of all
    earlier days of arrival, found from one row per day, and that of earlier
    deliveries of its own day. Repeated rows are recognised by a 256-bit digest,
    so that texts are not shuffled.
    """
    digest = F.sha2(F.to_json(F.struct(*all_reviews.columns)), 256)
    distinct_valid = valid.select("source_file", "timestamp", digest.alias("_digest")).distinct()
    arriving = distinct_valid.drop("_digest").join(
        files.select(F.col("file_name").alias("source_file"), "delivery_id", "delivered_at"),
        "source_file",
    )
    newest = arriving.groupBy("delivery_id", "delivered_at").agg(F.max("timestamp").alias("_newest"))
    newest = newest.withColumn("_day", F.floor(instant_seconds("delivered_at") / SECONDS_PER_DAY))
    before = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    days = newest.groupBy("_day").agg(F.max("_newest").alias("_top")).select(
        "_day", F.max("_top").over(before(Window.orderBy("_day"))).alias("_earlier_days")
    )
    same_day = F.max("_newest").over(before(Window.partitionBy("_day").orderBy("delivered_at", "delivery_id")))
    marks = newest.withColumn("_same_day", same_day).join(days, "_day").select(
        "delivery_id", (F.greatest("_same_day", "_earlier_days") - F.lit(delay)).alias("_watermark")
    )
    # Deliveries without valid rows do not move the watermark; they have no
    # rows to classify either, so they need no mark of their own.
    classified = arriving.join(marks, "delivery_id").withColumn(
        "window_start", window_start("timestamp", HALF_DAY_SECONDS)
    ).withColumn(
        "_kept",
        F.col("_watermark").isNull()
        | (F.col("window_start") + F.lit(HALF_DAY_SECONDS) > F.col("_watermark")),
    )
    return classified.groupBy("window_start").agg(
        F.count_if("_kept").alias("kept"), F.count_if(~F.col("_kept")).alias("dropped")
    )
