"""Distinct reviewers over any range of days, from one small summary per day.

A summary is a HyperLogLog sketch of the usernames of a day: a few kilobytes, however many reviewers
there are. Sketches of several days, or of parts of a day, combine into the sketch of them all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from critiq.functions.dates import utc_day
from critiq.operators.primitives import attach_scalar
from critiq.streaming.versioned import VersionedTables

#: A sketch has 2 ** 13 one-byte counters; estimates are off by about one percent.
SKETCH_BITS = 13
SUMMARIES = "day date, reviewers binary"


def daily_reviewers(valid: DataFrame) -> DataFrame:
    """``(day, reviewers)``: one sketch of usernames per UTC day."""
    return valid.groupBy(utc_day("timestamp").alias("day")).agg(
        F.hll_sketch_agg("username", F.lit(SKETCH_BITS)).alias("reviewers")
    )


def add_reviews(tables: VersionedTables, valid: DataFrame, batch_id: int) -> None:
    """Adds newly arrived reviews to the stored summaries, as version ``batch_id``.

    The same batch may be added again after a failure, and repeated reviews change nothing.
    """
    before = tables.read("reach", tables.last_committed(before=batch_id), SUMMARIES)
    merged = before.unionByName(daily_reviewers(valid)).groupBy("day").agg(
        F.hll_union_agg("reviewers").alias("reviewers"))
    tables.write("reach", merged, batch_id)
    tables.commit(batch_id)


def stored_summaries(tables: VersionedTables) -> DataFrame:
    """The newest summaries."""
    return tables.read("reach", tables.last_committed(), SUMMARIES)


def reach_by_months(summaries: DataFrame) -> DataFrame:
    """Estimated distinct reviewers from the first day of one month to the last day of another.

    Has a row for every two months with reviews. Each first month's sketches are combined in order, so
    that every range takes one more step than the one before it.
    """
    months = summaries.groupBy(F.trunc("day", "month").alias("last")).agg(F.hll_union_agg("reviewers").alias("reviewers"))
    starts = F.expr("sequence(earliest, last, interval 1 month)")
    ranges = attach_scalar(months, months.agg(F.min("last").alias("earliest"))).select(
        "last", "reviewers", F.explode(starts).alias("first"))
    ranges = ranges.join(months.select(F.col("last").alias("first")), "first", "left_semi")
    so_far = Window.partitionBy("first").orderBy("last").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    named = lambda month: F.date_format(month, "yyyy-MM").alias(f"{month}_month")
    estimate = F.hll_sketch_estimate(F.hll_union_agg("reviewers").over(so_far)).cast("double")
    return ranges.select(named("first"), named("last"), estimate.alias("estimate"))
