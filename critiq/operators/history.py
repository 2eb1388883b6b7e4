"""What was known before each review was written, and figures at every level of detail."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from critiq.functions.dates import utc_month

#: Histories are summed up in pieces of this many seconds, so that no task has to hold one key's whole history.
PIECE_SECONDS = 30 * 86400


def earlier_ratings(valid: DataFrame, key: str) -> DataFrame:
    """Per ``key`` and instant: the ratings of all earlier instants, and of the latest one among them.

    Columns: ``key``, ``timestamp``, ``reviews``, ``total`` (sum of ratings), ``latest`` (struct of the
    latest earlier ``timestamp`` with its ``reviews`` and ``total``, NULL if there is none).

    Ratings are first summed per instant. Running sums then cover one piece of time each, and what
    earlier pieces add up to is carried over to them. Both are made from one shuffle of the instants.
    """
    instants = valid.groupBy(key, "timestamp").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("rating").cast("decimal(38,0)")).alias("t")
    ).withColumn("piece", F.floor(F.col("timestamp") / PIECE_SECONDS)).repartition(key, "piece")
    instant = F.struct("timestamp", F.col("n").alias("reviews"), F.col("t").alias("total"))
    pieces = instants.groupBy(key, "piece").agg(
        F.sum("n").alias("n"), F.sum("t").alias("t"), F.max_by(instant, "timestamp").alias("last")
    )
    before = lambda *keys: Window.partitionBy(key, *keys[:-1]).orderBy(keys[-1]).rowsBetween(
        Window.unboundedPreceding, -1)
    carried = pieces.select(
        key, "piece",
        F.sum("n").over(before("piece")).alias("carried_n"),
        F.sum("t").over(before("piece")).alias("carried_t"),
        F.last("last").over(before("piece")).alias("carried_last"),
    )
    within = before("piece", "timestamp")
    running = instants.select(
        key, "piece", "timestamp",
        F.sum("n").over(within).alias("n"), F.sum("t").over(within).alias("t"), F.last(instant).over(within).alias("last"),
    )
    added = lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))
    # Every piece has its carried row. An inner join would add a filter on this side alone, and the reviews would then be
    # read and summed up again for the other side.
    return running.join(carried, [key, "piece"], "left").select(
        key, "timestamp",
        added("n", "carried_n").alias("reviews"),
        added("t", "carried_t").alias("total"),
        F.coalesce("last", "carried_last").alias("latest"),
    )


def review_history_features(valid: DataFrame) -> DataFrame:
    """Every valid review with the standing of its maker and reviewer just before it was written.

    Only reviews of earlier instants count, so that nothing a model learns from these columns was
    unknown at the time.
    """
    rows = valid.select("source_file", "source_line", "timestamp", "rating", "manufacturer", "username")
    mean = lambda of: F.try_divide(F.col(f"{of}.total").cast("double"), F.col(f"{of}.reviews"))
    for key, side in (("manufacturer", "maker"), ("username", "reviewer")):
        known = earlier_ratings(valid, key)
        rows = rows.join(known.select(key, "timestamp", F.struct("reviews", "total", "latest").alias(side)),
                         [key, "timestamp"])
    return rows.select(
        "source_file", "source_line", "timestamp", "rating",
        F.col("maker.reviews").alias("manufacturer_reviews"),
        mean("maker").alias("manufacturer_mean"),
        mean("maker.latest").alias("manufacturer_latest"),
        F.col("reviewer.reviews").alias("reviewer_reviews"),
        mean("reviewer").alias("reviewer_mean"),
        (F.col("timestamp") - F.col("reviewer.latest.timestamp")).alias("reviewer_gap"),
    )


def rating_cube(valid: DataFrame) -> DataFrame:
    """Reviews, distinct reviewers and mean rating by maker, month and recommendation, with all subtotals.

    A NULL key means all of its values. Each reviewer is summed up within the finest groups first, so
    that the eight levels are made from those sums and not from the reviews.
    """
    month = utc_month("timestamp").alias("month")
    finest = valid.groupBy("manufacturer", month, "doRecommend", "username").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("rating").cast("decimal(38,0)")).alias("total")
    )
    return finest.cube("manufacturer", "month", "doRecommend").agg(
        F.sum("n").alias("reviews"),
        F.count_distinct("username").alias("reviewers"),
        (F.sum("total").cast("double") / F.sum("n")).alias("mean"),
    )
