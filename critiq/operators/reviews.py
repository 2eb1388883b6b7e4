"""The four review analyses, each over the whole input or per group.

Every function takes valid reviews and an optional ``by`` list of grouping
columns. With ``by=()`` the result covers all rows (the global window); with
``by=("window_start",)`` it is computed per event-time window, and with
``by=("manufacturer",)`` per maker. Results are flat frames; nesting them into
the report happens in :mod:`critiq.operators.report`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from critiq.schema import HELPFUL_TIE_BREAKS, REVIEW_RECORD_FIELDS


def _check_n(n: int) -> None:
    if not isinstance(n, int) or n < 1:
        raise ValueError(f"top-k size must be a positive integer, got {n!r}")


def helpful_order() -> list[Column]:
    """Total order of reviews by helpfulness (most helpful first)."""
    return [F.col("numHelpful").desc()] + [F.col(c).asc() for c in HELPFUL_TIE_BREAKS]


def reviewer_order() -> list[Column]:
    return [F.col("numRatings").desc(), F.col("username").asc()]


def ranked_top(
    df: DataFrame, order: list[Column], n: int, by: Sequence[str] = ()
) -> DataFrame:
    """The first ``n`` rows of each group under ``order``, with a 1-based ``rank``.

    Globally this is ``orderBy().limit()`` (a partial top-k on every partition,
    then a merge of at most ``n`` rows per partition), followed by numbering the
    ``n`` survivors. Per group it is ``row_number() <= n``, which Spark turns into
    a partial group limit before the shuffle, so a group holding a third of all
    rows still ships only ``n`` rows per input partition.
    """
    _check_n(n)
    if not by:
        top = df.orderBy(*order).limit(n)
        return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)


def ratings_overview(valid: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Unrounded mean, min and max rating (one row per group)."""
    return valid.groupBy(*by).agg(
        F.avg("rating").cast("double").alias("mean"),
        F.min("rating").alias("min"),
        F.max("rating").alias("max"),
    )


def top_helpful_reviews(valid: DataFrame, n: int = 10, by: Sequence[str] = ()) -> DataFrame:
    """The ``n`` most helpful reviews, ``rank`` plus the review record fields."""
    top = ranked_top(valid, helpful_order(), n, by)
    return top.select(*by, F.col("rank").cast("int"), *REVIEW_RECORD_FIELDS)


def reviewer_counts(valid: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Valid rows per exact username (``numRatings``), with map-side partial counts."""
    return valid.groupBy(*by, "username").agg(F.count(F.lit(1)).alias("numRatings"))


def top_reviewers(valid: DataFrame, n: int = 5, by: Sequence[str] = ()) -> DataFrame:
    """The ``n`` usernames with most valid rows: ``rank, username, numRatings``."""
    counts = reviewer_counts(valid, by)
    top = ranked_top(counts, reviewer_order(), n, by)
    return top.select(*by, F.col("rank").cast("int"), "username", "numRatings")


def percent_of(part: Column, total: Column) -> Column:
    """``100 * part / total`` as an unrounded double (multiplied first)."""
    return F.try_divide(part.cast("double") * F.lit(100.0), total.cast("double"))


def recommendation_ratio(valid: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Votes and percentage for each distinct ``doRecommend`` value.

    The total is a window sum over the already aggregated counts (one row per
    value, or per group and value), so the reviews are read once and no row
    of them is gathered in one place.
    """
    counts = valid.groupBy(*by, "doRecommend").agg(F.count(F.lit(1)).alias("numVotes"))
    with_total = counts.withColumn("_total", F.sum("numVotes").over(Window.partitionBy(*by)))
    return with_total.select(
        *by,
        "doRecommend",
        "numVotes",
        percent_of(F.col("numVotes"), F.col("_total")).alias("Percent"),
    )
