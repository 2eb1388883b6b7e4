"""Signs of review campaigns, and makers whose reviewers overlap."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from critiq.functions.dates import utc_day
from critiq.operators.primitives import attach_scalar


def review_bursts(days: DataFrame, least: int = 5, times: int = 5) -> DataFrame:
    """``(manufacturer, start, end)`` of the runs of days on which a maker gets unusually many reviews.

    ``days`` has the number ``n`` of reviews per ``manufacturer`` and ``day``. A day belongs to a burst
    with at least ``least`` reviews and ``times`` the maker's usual daily rate.
    """
    maker = Window.partitionBy("manufacturer")
    span = F.date_diff(F.max("day").over(maker), F.min("day").over(maker)) + 1
    busy = days.withColumn("usual", F.sum("n").over(maker) * times).withColumn("span", span).where(
        (F.col("n") >= least) & (F.col("n") * F.col("span") >= F.col("usual")))
    # Days in a row keep the same distance from their rank.
    runs = busy.withColumn("run", F.date_sub("day", F.row_number().over(maker.orderBy("day"))))
    return runs.groupBy("manufacturer", "run").agg(F.min("day").alias("start"), F.max("day").alias("end")).drop("run")


def simultaneous_review_bursts(valid: DataFrame, least: int = 5, times: int = 5) -> DataFrame:
    """Pairs of bursts of two makers that share a day, with the reviewers who took part in both on shared days.

    Bursts meet on the first day they share, so each pair is found once. The reviewers of both sides are
    then gathered per pair; one who shows up on both sides is shared.
    """
    took_part = valid.groupBy("manufacturer", utc_day("timestamp").alias("day"), "username").agg(F.count(F.lit(1)).alias("n"))
    bursts = review_bursts(took_part.groupBy("manufacturer", "day").agg(F.sum("n").alias("n")), least, times)
    open_ = bursts.withColumn("day", F.explode(F.sequence("start", "end")))
    side = lambda x: open_.select("day", *[F.col(c).alias(f"{c}_{x}") for c in ("manufacturer", "start", "end")])
    pairs = side("a").join(side("b"), "day").where(
        (F.col("manufacturer_a") < F.col("manufacturer_b")) & (F.col("day") == F.greatest("start_a", "start_b")))
    shared = F.explode(F.sequence("day", F.least("end_a", "end_b")))
    sides = F.explode(F.array(F.col("manufacturer_a"), F.col("manufacturer_b")))
    names = ["manufacturer_a", "start_a", "end_a", "manufacturer_b", "start_b", "end_b"]
    wanted = pairs.select(*names, shared.alias("day")).withColumn("manufacturer", sides)
    both = wanted.join(took_part, ["manufacturer", "day"]).groupBy(*names, "username").agg(
        (F.min("manufacturer") != F.max("manufacturer")).alias("both"))
    return both.groupBy(*names).agg(F.count_if("both").alias("shared_reviewers"))


def next_manufacturer_rules(valid: DataFrame, least: int = 2, per_mille: int = 3) -> DataFrame:
    """For sets of makers that many reviewers share: who reviewed all but one tends to review that one as well.

    A set of three or more makers counts with at least ``least`` reviewers and ``per_mille`` thousandths of all.
    Spark's FP-growth finds such sets without trying all combinations: it splits the search by maker, and leaves a
    set alone once too few reviewers share it.
    """
    baskets = valid.groupBy("username").agg(F.collect_set("manufacturer").alias("items"))
    users = baskets.count()
    needed = max(least, -(-per_mille * users // 1000))
    # The model rounds its share of all baskets up to a whole number; half a basket less keeps clear of rounding errors.
    found = FPGrowth(minSupport=min(1.0, (needed - 0.5) / max(users, 1))).fit(baskets).freqItemsets
    sets = found.select(F.array_sort("items").alias("items"), "freq").checkpoint()
    members = sets.where(F.size("items") >= 3).withColumn("suggested", F.explode("items")).select(
        F.array_remove("items", F.col("suggested")).alias("given"), "suggested", F.col("freq").alias("shared"))
    given = sets.select(F.col("items").alias("given"), F.col("freq").alias("with_given"))
    single = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("suggested"), F.col("freq").alias("with_suggested"))
    confidence = F.col("shared") / F.col("with_given")
    return members.join(given, "given").join(single, "suggested").select(
        "given", "suggested", "shared", confidence.alias("confidence"),
        (confidence / (F.col("with_suggested") / F.lit(users))).alias("lift"),
    )
