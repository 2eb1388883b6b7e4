"""Nesting the four analyses into the chart-ready report.

The report has an irregular shape that readers of it depend on:
``top_helpful_reviews`` is one chart wrapper, ``top_users_most_reviews`` is an
array holding one wrapper, ``ratings_overview`` is one wrapper, and
``recommend_ratios`` holds one wrapper per recommendation value, sorted by it.
Chart kinds: ratings 0 (none), recommendations 1 (pie), the two rankings 2 (bar).

Lists are gathered from at most ``n`` ranked rows per group and sorted inside
the array by rank, because ``collect_list`` promises no order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from critiq.functions.formats import tag_chart, to_json_document
from critiq.operators import reviews as R
from critiq.schema import CHART_BAR, CHART_NONE, CHART_PIE, REPORT_COLUMNS, REVIEW_RECORD_FIELDS


def _sorted_list(key: str, payload, alias: str):
    """``collect_list`` of payload structs, sorted by ``key`` then dropped."""
    gathered = F.array_sort(F.collect_list(F.struct(F.col(key).alias("k"), payload.alias("v"))))
    return F.transform(gathered, lambda x: x["v"]).alias(alias)


def report_parts(
    valid: DataFrame, by: Sequence[str] = (), n_helpful: int = 10, n_users: int = 5
) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """The four analyses, each reduced to one row per group.

    Reviewer counts, recommendation counts and the rating summary all derive
    from one digest: valid rows counted per (username, doRecommend, rating).
    The digest is one shuffle of partial counts; its three consumers share
    that exchange, so the reviews are scanned once for them and once more for
    the most helpful reviews (a partial top-k per partition).
    """
    by = list(by)
    helpful = R.top_helpful_reviews(valid, n_helpful, by).groupBy(*by).agg(
        _sorted_list("rank", F.struct(*REVIEW_RECORD_FIELDS), "helpful")
    )
    digest = valid.groupBy(*by, "username", "doRecommend", "rating").agg(
        F.count(F.lit(1)).alias("_n")
    )
    per_user = digest.groupBy(*by, "username").agg(F.sum("_n").alias("numRatings"))
    top_users = R.ranked_top(per_user, R.reviewer_order(), n_users, by)
    users = top_users.groupBy(*by).agg(
        _sorted_list("rank", F.struct("username", "numRatings"), "users")
    )
    ratings = digest.groupBy(*by).agg(
        (F.sum(F.col("rating").cast("decimal(19,0)") * F.col("_n").cast("decimal(19,0)")).cast("double") / F.sum("_n").cast("double")).alias("mean"),
        F.min("rating").alias("min"),
        F.max("rating").alias("max"),
    )
    votes = digest.groupBy(*by, "doRecommend").agg(F.sum("_n").alias("numVotes"))
    shares = votes.withColumn("_total", F.sum("numVotes").over(Window.partitionBy(*by))).select(
        *by, "doRecommend", "numVotes",
        R.percent_of(F.col("numVotes"), F.col("_total")).alias("Percent"),
    )
    ratios = shares.groupBy(*by).agg(
        _sorted_list("doRecommend", F.struct("doRecommend", "numVotes", "Percent"), "ratios")
    )
    return helpful, users, ratings, ratios


def merge_report(
    helpful: DataFrame,
    users: DataFrame,
    ratings: DataFrame,
    ratios: DataFrame,
    by: Sequence[str] = (),
) -> DataFrame:
    """Combines the four reduced parts into report rows.

    Globally each part is exactly one row (a global aggregate), so they are
    attached with cross joins against single rows. Per group they are joined on
    the group keys; every non-empty group appears in all four parts.
    """
    by = list(by)
    if by:
        merged = ratings.join(helpful, by).join(users, by).join(ratios, by)
    else:
        merged = (
            ratings.crossJoin(F.broadcast(helpful))
            .crossJoin(F.broadcast(users))
            .crossJoin(F.broadcast(ratios))
        )
    return merged.select(
        *by,
        tag_chart(F.col("helpful"), CHART_BAR).alias("top_helpful_reviews"),
        F.array(tag_chart(F.col("users"), CHART_BAR)).alias("top_users_most_reviews"),
        tag_chart(F.struct("mean", "min", "max"), CHART_NONE).alias("ratings_overview"),
        F.transform("ratios", lambda r: tag_chart(r, CHART_PIE)).alias("recommend_ratios"),
    )


def build_report(
    valid: DataFrame, by: Sequence[str] = (), n_helpful: int = 10, n_users: int = 5
) -> DataFrame:
    """The four-part report over valid reviews, one row globally or per group.

    Globally, empty input still gives one row: NULL statistics, empty lists.
    Per group, only non-empty groups have a row.
    """
    parts = report_parts(valid, by, n_helpful, n_users)
    return merge_report(*parts, by=by)


def report_json(report: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One compact JSON document per report row, as a ``value`` text column."""
    return report.select(to_json_document(*by, *REPORT_COLUMNS).alias("value"))
