"""Further analyses of valid reviews: makers, ratings, time, reviewers, text.

All take valid reviews (with ``timestamp``) and return lazy DataFrames. Keys
are compared verbatim. Every grouped count is a hash aggregation with a
map-side partial step, so a key holding a third of all rows costs one partial
row per partition, not one task holding all its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from critiq.functions.dates import epoch_day, iso_weekday, utc_day, utc_month
from critiq.functions.text import NON_WORD, char_length, fold_username
from critiq.operators.primitives import attach_scalar
from critiq.operators.reviews import percent_of, ranked_top, reviewer_order
from critiq.schema import CSV_FIELDS, REVIEW_RECORD_FIELDS
from critiq.session import stored

def _count(alias: str = "reviews") -> Column:
    return F.count(F.lit(1)).alias(alias)


def _mean(alias: str = "mean") -> Column:
    return F.avg("rating").cast("double").alias(alias)


def _recommend_percent() -> Column:
    return percent_of(F.count_if(F.col("doRecommend") == "TRUE"), F.count(F.lit(1))).alias(
        "recommend_percent"
    )


# -- makers -------------------------------------------------------------------


def manufacturer_overview(valid: DataFrame) -> DataFrame:
    return valid.groupBy("manufacturer").agg(
        _count(), _mean(), F.min("rating").alias("min"), F.max("rating").alias("max"),
        _recommend_percent(),
    )


def manufacturer_rating_rank(valid: DataFrame) -> DataFrame:
    """Makers ranked by mean rating; equal means share a rank, gaps follow.

    Means are compared exactly, as a whole part and 36 decimal digits by long
    division: two different means of up to 10^18 reviews each differ within
    these. The ranking window sees one row per maker, not per review.
    """
    total, digits = F.sum(F.col("rating").cast("decimal(19,0)")).cast("decimal(38,0)"), F.lit(10**18).cast("decimal(19,0)")
    exact = lambda value: value.cast("decimal(38,0)")
    quotient = lambda dividend: exact((dividend - F.pmod(dividend, F.col("_n"))) / F.col("_n"))
    makers = (
        valid.groupBy("manufacturer").agg(_count(), _mean(), total.alias("_total"))
        .withColumn("_n", F.col("reviews").cast("decimal(19,0)"))
        .withColumn("_rest", exact(F.pmod("_total", "_n")) * digits)
        .withColumn("_further", exact(F.pmod("_rest", "_n")) * digits)
    )
    order = [quotient(F.col(c)).desc() for c in ("_total", "_rest", "_further")]
    return makers.select("manufacturer", "reviews", "mean", F.rank().over(Window.orderBy(*order)).cast("int").alias("rank"))


def manufacturer_monthly_ratings(valid: DataFrame) -> DataFrame:
    return valid.groupBy("manufacturer", utc_month("timestamp").alias("month")).agg(
        _count(), _mean()
    )


def top_reviewers_per_manufacturer(valid: DataFrame, n: int = 5) -> DataFrame:
    counts = valid.groupBy("manufacturer", "username").agg(_count("numRatings"))
    top = ranked_top(counts, reviewer_order(), n, ["manufacturer"])
    return top.select("manufacturer", F.col("rank").cast("int"), "username", "numRatings")


# -- ratings ------------------------------------------------------------------


def rating_histogram(valid: DataFrame) -> DataFrame:
    """Count and share per rating value; the total sums the per-value counts."""
    counts = valid.groupBy("rating").agg(_count("count"))
    total = F.sum("count").over(Window.partitionBy())
    return counts.select("rating", "count", percent_of(F.col("count"), total).alias("percent"))


def rating_recommend_crosstab(valid: DataFrame) -> DataFrame:
    return valid.groupBy("rating", "doRecommend").agg(_count("count"))


def helpful_votes_by_rating(valid: DataFrame) -> DataFrame:
    return valid.groupBy("rating").agg(
        _count(),
        F.sum("numHelpful").alias("helpful_votes"),
        F.count_if(F.col("numHelpful") > 0).alias("helpful_reviews"),
        (F.sum("numHelpful").cast("double") / F.count(F.lit(1)).cast("double")).alias("mean_helpful"),
    )


def review_length_by_rating(valid: DataFrame) -> DataFrame:
    length = char_length("text")
    return valid.groupBy("rating").agg(
        _count(),
        F.avg(length).cast("double").alias("mean_chars"),
        F.max(length).alias("max_chars"),
        F.count_if(F.col("text") == "").alias("empty_texts"),
    )


# -- time -----------------------------------------------------------------------


def monthly_rating_trend(valid: DataFrame) -> DataFrame:
    return valid.groupBy(utc_month("timestamp").alias("month")).agg(
        _count(), _mean(), _recommend_percent()
    )


def daily_review_counts(valid: DataFrame) -> DataFrame:
    return valid.groupBy(utc_day("timestamp").alias("day")).agg(_count(), _mean())


def weekday_review_counts(valid: DataFrame) -> DataFrame:
    return valid.groupBy(iso_weekday("timestamp").alias("weekday")).agg(_count(), _mean())


def rolling_rating(valid: DataFrame, days: int = 7) -> DataFrame:
    """Per day with reviews: its count, and count and mean over the last ``days`` days.

    Reviews are first reduced to one row per day. Each day's totals are then
    sent to the ``days`` days whose window contains it and summed there, so no
    single task has to hold the whole calendar.
    """
    daily = valid.groupBy(epoch_day("timestamp").alias("d")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("rating").cast("decimal(19,0)")).alias("s")
    )
    spread = daily.select(
        F.explode(F.sequence(F.col("d"), F.col("d") + F.lit(days - 1))).alias("d"), "n", "s"
    )
    windowed = spread.groupBy("d").agg(
        F.sum("n").alias("window_reviews"), F.sum("s").alias("_ws")
    )
    return daily.join(windowed, "d").select(
        F.date_from_unix_date("d").alias("day"),
        F.col("n").alias("reviews"),
        "window_reviews",
        (F.col("_ws").cast("double") / F.col("window_reviews").cast("double")).alias("window_mean"),
    )


# -- reviewers ----------------------------------------------------------------


def reviewer_profiles(valid: DataFrame) -> DataFrame:
    return valid.groupBy("username").agg(
        _count(),
        _mean(),
        F.sum("numHelpful").alias("helpful_votes"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
        F.count_distinct("manufacturer").alias("manufacturers"),
    )


def first_review_per_user(valid: DataFrame) -> DataFrame:
    """Each username's earliest review under a total order, as a grouped minimum.

    The order is timestamp, date, title, text, rating, doRecommend,
    manufacturer ascending, then numHelpful descending (``~x`` reverses the
    order of a bigint without overflow). A minimum aggregates partially on each
    partition, so a name shared by many people costs no more than any other.
    """
    key = F.struct(
        F.col("timestamp").alias("k0"), F.col("date").alias("k1"), F.col("title").alias("k2"),
        F.col("text").alias("k3"), F.col("rating").alias("k4"),
        F.col("doRecommend").alias("k5"), F.col("manufacturer").alias("k6"),
        F.bitwise_not("numHelpful").alias("k7"),
    )
    first = valid.groupBy("username").agg(F.min(key).alias("m")).select(
        "username", F.col("m.k0").alias("timestamp"), F.col("m.k1").alias("date"), F.col("m.k2").alias("title"),
        F.col("m.k3").alias("text"), F.col("m.k4").alias("rating"), F.col("m.k5").alias("doRecommend"),
        F.col("m.k6").alias("manufacturer"), F.bitwise_not("m.k7").alias("numHelpful"),
    )
    return first.select(*REVIEW_RECORD_FIELDS)


def reviewer_sessions(valid: DataFrame, gap: int = 30 * 86400, chunk: int = 1 << 22) -> DataFrame:
    """Per username, runs of reviews with no pause longer than ``gap`` seconds.

    Built to stay parallel when one name (say ``Anonymous``) holds a third of
    all reviews:

    1. rows are reduced to distinct (username, timestamp) with counts;
    2. each username's timeline is cut into ``chunk``-second pieces and
       sessions are found within each (username, piece) by an ordered scan;
    3. the pieces' local sessions, a few rows per piece, are stitched per
       username where the pause between neighbours is at most ``gap``.
    """
    instants = valid.groupBy("username", "timestamp").agg(F.count(F.lit(1)).alias("n"))
    piece = (F.col("timestamp") - F.pmod(F.col("timestamp"), F.lit(chunk))).alias("_piece")
    w1 = Window.partitionBy("username", "_piece").orderBy("timestamp")
    local = (
        instants.select("username", "timestamp", "n", piece)
        .withColumn(
            "_new", F.when(F.col("timestamp") - F.lag("timestamp").over(w1) > gap, 1).otherwise(0)
        )
        .withColumn("_local", F.sum("_new").over(w1.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("username", "_piece", "_local")
        .agg(
            F.min("timestamp").alias("session_start"), F.max("timestamp").alias("session_end"), F.sum("n").alias("reviews")
        )
    )
    return merge_sessions(local.drop("_piece", "_local"), gap)


def merge_sessions(sessions: DataFrame, gap: int) -> DataFrame:
    """Sessions of each username joined where they overlap or pause for no longer than ``gap`` seconds."""
    by_start = Window.partitionBy("username").orderBy("session_start", "session_end")
    ended = F.max("session_end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    numbered = sessions.withColumn("_new", F.when(F.col("session_start") - ended > gap, 1).otherwise(0)).withColumn(
        "_session", F.sum("_new").over(by_start.rowsBetween(Window.unboundedPreceding, 0))
    )
    return numbered.groupBy("username", "_session").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("reviews").cast("bigint").alias("reviews"),
    ).drop("_session")


def top_reviewers_case_insensitive(valid: DataFrame, n: int = 5) -> DataFrame:
    counts = valid.groupBy(fold_username("username").alias("username_key")).agg(
        _count("numRatings")
    )
    order = [F.col("numRatings").desc(), F.col("username_key").asc()]
    return ranked_top(counts, order, n).select(
        F.col("rank").cast("int"), "username_key", "numRatings"
    )


def case_variant_usernames(valid: DataFrame) -> DataFrame:
    """Folded keys shared by two or more exact usernames, with those names."""
    exact = valid.groupBy("username").agg(F.count(F.lit(1)).alias("n"))
    grouped = exact.groupBy(fold_username("username").alias("username_key")).agg(
        F.array_sort(F.collect_list("username")).alias("variants"),
        F.sum("n").alias("rows"),
    )
    return grouped.where(F.size("variants") >= 2)


def distinct_reviewer_count(valid: DataFrame) -> DataFrame:
    return valid.agg(
        F.count_distinct("username").alias("distinct_usernames"),
        F.count_distinct(fold_username("username")).alias("distinct_folded"),
    )


def distinct_reviewers_approx(valid: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct usernames (relative std. error ``rsd``)."""
    return valid.agg(F.approx_count_distinct("username", rsd).cast("double").alias("estimate"))


def heavy_reviewers(valid: DataFrame, percent: int = 1) -> DataFrame:
    """Usernames holding at least ``percent`` % of all valid rows, with their counts.

    Counts are exact (a partial then final hash aggregation), which is within
    any error bound; the total is one aggregated row broadcast to the filter,
    and the threshold is compared in integers (``100 * c >= percent * N``) so
    a count exactly on it is never lost to rounding.
    """
    counts = valid.groupBy("username").agg(F.count(F.lit(1)).alias("c"))
    total = counts.agg(F.sum("c").alias("_n"))
    return (
        counts.crossJoin(F.broadcast(total))
        .where(F.col("c") * F.lit(100) >= F.col("_n") * F.lit(percent))
        .select("username", F.col("c").cast("double").alias("estimate"))
    )


# -- helpful-vote distribution ------------------------------------------------

QUANTILES = (0.5, 0.9, 0.99, 0.999)


def helpful_quantiles(valid: DataFrame, qs=QUANTILES, accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles of ``numHelpful`` (rank error about 1/accuracy).

    The sketch merges partially per partition; one row per requested quantile,
    with NULL values when there are no rows.
    """
    sketch = valid.agg(
        F.percentile_approx("numHelpful", list(qs), accuracy).alias("v")
    )
    return sketch.select(
        F.posexplode(F.array(*[F.lit(float(q)) for q in qs])).alias("i", "q"), "v"
    ).select("q", F.col("v")[F.col("i")].alias("value"))


def helpful_median_by_manufacturer(valid: DataFrame, accuracy: int = 10000) -> DataFrame:
    return valid.groupBy("manufacturer").agg(
        _count(), F.percentile_approx("numHelpful", 0.5, accuracy).alias("median")
    )


# -- text ---------------------------------------------------------------------


def word_frequencies(valid: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` most frequent lower-cased words of review texts, ranked.

    Texts are split on runs of non-word characters and each word is
    lower-cased after the explode, which keeps the whole step compiled.
    """
    pieces = valid.select(F.explode(F.split("text", NON_WORD)).alias("w")).where(F.col("w") != "")
    counts = pieces.groupBy(F.lower("w").alias("word")).agg(F.count(F.lit(1)).alias("count"))
    order = [F.col("count").desc(), F.col("word").asc()]
    return ranked_top(counts, order, n).select(F.col("rank").cast("int"), "word", "count")


def complaint_words(valid: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` words that set reviews advising against a product apart, ranked.

    ``gap`` is the share of such reviews that use the word minus the share of
    recommending ones, in percentage points. Ranks compare exact fractions.
    """
    told = valid.where(F.col("doRecommend").isin("FALSE", "TRUE")).withColumn("no", F.col("doRecommend") == "FALSE")
    totals = told.agg(F.count_if("no").alias("_no"), F.count_if(~F.col("no")).alias("_yes"))
    words = F.array_distinct(F.transform(F.split("text", NON_WORD), F.lower))
    used = told.select("no", F.explode(words).alias("word")).where(F.col("word") != "")
    counts = used.groupBy("word").agg(F.count_if("no").alias("against"), F.count_if(~F.col("no")).alias("in_favour"))
    whole = lambda c: F.col(c).cast("decimal(18,0)")
    lead = whole("against") * whole("_yes") - whole("in_favour") * whole("_no")
    ahead = attach_scalar(counts, totals).where("_no > 0 and _yes > 0").withColumn("_lead", lead).where("_lead > 0")
    gap = (F.col("against") / F.col("_no") - F.col("in_favour") / F.col("_yes")) * 100
    return ranked_top(ahead, [F.col("_lead").desc(), F.col("word").asc()], n).select(
        F.col("rank").cast("int"), "word", "against", "in_favour", gap.alias("gap")
    )


def manufacturers_reviewed_together(valid: DataFrame) -> DataFrame:
    """For each pair of makers, how many usernames reviewed both, and each of them.

    A username that many people share adds one row per maker at most.
    """
    wrote = valid.select("username", F.col("manufacturer").alias("manufacturer_a")).distinct()
    also = wrote.withColumnRenamed("manufacturer_a", "manufacturer_b")
    pairs = wrote.join(also, "username").where("manufacturer_a < manufacturer_b")
    reviewers = wrote.groupBy("manufacturer_a").agg(_count("reviewers_a"))
    others = reviewers.toDF("manufacturer_b", "reviewers_b")
    shared = pairs.groupBy("manufacturer_a", "manufacturer_b").agg(_count("shared"))
    return shared.join(reviewers, "manufacturer_a").join(others, "manufacturer_b").select(
        "manufacturer_a", "manufacturer_b", "shared", "reviewers_a", "reviewers_b"
    )


def manufacturer_rating_shifts(valid: DataFrame) -> DataFrame:
    """The day that best splits each maker's ratings into two levels.

    The best split leaves the least squared difference from the mean of either
    side. Days whose result is within a billionth of the maker's whole squared
    difference count as equal, and the earliest wins. Reviews are summed up per
    maker and day first, so a maker's history is at most one row per day.
    """
    days = valid.groupBy("manufacturer", utc_day("timestamp").alias("shift_day")).agg(
        _count("n"), F.sum(F.col("rating").cast("decimal(38,0)")).alias("total"),
        (F.var_pop("rating") * F.count(F.lit(1))).alias("spread"), F.min("rating").alias("low"), F.max("rating").alias("high"),
    )
    maker = Window.partitionBy("manufacturer")
    earlier = maker.orderBy("shift_day").rowsBetween(Window.unboundedPreceding, -1)
    mean = lambda total, n: F.col(total).cast("double") / F.col(n)
    splits = days.withColumns({
        "reviews_before": F.sum("n").over(earlier), "total_before": F.sum("total").over(earlier),
        "all_n": F.sum("n").over(maker), "all_total": F.sum("total").over(maker),
        "varies": F.min("low").over(maker) < F.max("high").over(maker),
    }).withColumns({
        "reviews_after": F.col("all_n") - F.col("reviews_before"), "total_after": F.col("all_total") - F.col("total_before"),
    }).withColumns({
        "mean_before": mean("total_before", "reviews_before"), "mean_after": mean("total_after", "reviews_after"),
        "whole": F.sum(F.col("spread") + F.col("n") * F.pow(mean("total", "n") - mean("all_total", "all_n"), F.lit(2))).over(maker),
    })
    # What a split takes off the whole squared difference.
    gain = F.pow(F.col("mean_before") - F.col("mean_after"), F.lit(2)) * F.col("reviews_before") / F.col("all_n") * F.col("reviews_after")
    best = splits.withColumn("gain", gain).withColumn("best", F.max("gain").over(maker)).where(
        F.col("varies") & (F.col("best") - F.col("gain") < F.col("whole") * 1e-9)
    )
    found = ["shift_day", "reviews_before", "reviews_after", "mean_before", "mean_after"]
    return best.groupBy("manufacturer").agg(F.min_by(F.struct(*found), "shift_day").alias("s")).select("manufacturer", "s.*")


# -- all rows -------------------------------------------------------------------


def duplicate_reviews(reviews: DataFrame) -> DataFrame:
    """Sets of rows equal in all eight fields (NULL equals NULL), with sizes.

    Hashes that occur once are ruled out first. Those that repeat are stored, so
    Spark knows their size and, if they are few, sends them to the rows; then only
    rows that may have a copy are shuffled and compared.
    """
    hashed = reviews.withColumn("_hash", F.xxhash64(*CSV_FIELDS))
    repeated = hashed.groupBy("_hash").count().where("count > 1").select("_hash")
    groups = hashed.join(stored(repeated, "repeated-hashes"), "_hash", "left_semi").groupBy(*CSV_FIELDS).agg(
        F.count(F.lit(1)).alias("copies"), F.count_distinct("source_file").alias("files")
    )
    return groups.where(F.col("copies") > 1)


def column_profile(df: DataFrame) -> DataFrame:
    """One row per column: nulls, distinct values, empty strings, lengths, range.

    Strings of 64 characters or more are told apart by a 256-bit digest, so that
    long texts are not shuffled; as text the digest has 64 characters itself.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    specs = []
    for f in df.schema.fields:
        c, is_str = F.col(f"`{f.name}`"), isinstance(f.dataType, T.StringType)
        is_int = isinstance(f.dataType, (T.LongType, T.IntegerType))
        i = len(specs)
        value = F.when(F.length(c) >= 64, F.sha2(c, 256)).otherwise(c) if is_str else c
        aggs += [F.count_if(c.isNull()).alias(f"n{i}"), F.count_distinct(value).alias(f"d{i}")]
        if is_str:
            aggs += [F.count_if(c == "").alias(f"e{i}"), F.max(char_length(c)).alias(f"x{i}")]
        if is_int:
            aggs += [F.min(c).cast("bigint").alias(f"lo{i}"), F.max(c).cast("bigint").alias(f"hi{i}")]
        specs.append((f.name, is_str, is_int))
    wide = df.agg(*aggs)
    none = F.lit(None).cast("bigint")
    rows = [
        F.struct(
            F.lit(name).alias("column"),
            F.col(f"n{i}").alias("nulls"),
            F.col(f"d{i}").alias("distinct_values"),
            (F.col(f"e{i}") if is_str else none).alias("empty_strings"),
            (F.col(f"x{i}") if is_str else none).alias("max_chars"),
            (F.col(f"lo{i}") if is_int else none).alias("min_value"),
            (F.col(f"hi{i}") if is_int else none).alias("max_value"),
        )
        for i, (name, is_str, is_int) in enumerate(specs)
    ]
    return wide.select(F.explode(F.array(*rows)).alias("p")).select("p.*")
