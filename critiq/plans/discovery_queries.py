"""Queries that look across reviews and payments: histories, cubes, campaigns, search and standings.

The SQL constants state the same results in DuckDB SQL over the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from critiq.operators import campaigns, history, reach, search, standing
from critiq.plans.review_queries import load_valid
from critiq.plans.sql_common import UTC_DAY_SQL, VALID_REVIEWS_SQL
from critiq.plans.transaction_queries import load_transactions
from critiq.session import new_run_dir
from critiq.streaming.versioned import VersionedTables

V = f"({VALID_REVIEWS_SQL})"

#: What a product team looks for in reviews by default.
SEARCH_PHRASES = ["battery died", "screen cracked", "useless customer service", "easy for kids", "Café reader"]

REVIEW_HISTORY_FEATURES_SQL = f"""WITH v AS (SELECT * FROM {V}),
  latest AS (SELECT manufacturer, timestamp, lag(mean) OVER (PARTITION BY manufacturer ORDER BY timestamp) AS latest
             FROM (SELECT manufacturer, timestamp, avg(rating) AS mean FROM v GROUP BY ALL))
SELECT source_file, source_line, timestamp, rating,
       count(*) OVER m AS manufacturer_reviews, avg(rating) OVER m AS manufacturer_mean, latest AS manufacturer_latest,
       count(*) OVER u AS reviewer_reviews, avg(rating) OVER u AS reviewer_mean,
       timestamp - max(timestamp) OVER u AS reviewer_gap
FROM v JOIN latest USING (manufacturer, timestamp)
WINDOW m AS (PARTITION BY manufacturer ORDER BY timestamp RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       u AS (PARTITION BY username ORDER BY timestamp RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""


def review_history_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid review with what was known of its maker and reviewer before it."""
    return history.review_history_features(load_valid(spark, tables_dir))


RATING_CUBE_SQL = f"""SELECT manufacturer, strftime({UTC_DAY_SQL}, '%Y-%m') AS month, doRecommend,
       count(*) AS reviews, count(DISTINCT username) AS reviewers, avg(rating)::DOUBLE AS mean
FROM {V} GROUP BY CUBE (manufacturer, month, doRecommend)"""


def rating_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review figures by maker, month and recommendation with every subtotal."""
    return history.rating_cube(load_valid(spark, tables_dir))


def reviewer_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct reviewers between any two months, from stored daily summaries."""
    tables = VersionedTables(spark, new_run_dir(spark, "reviewer-reach"))
    reach.add_reviews(tables, load_valid(spark, tables_dir), batch_id=0)
    return reach.reach_by_months(reach.stored_summaries(tables))


SIMULTANEOUS_REVIEW_BURSTS_SQL = f"""WITH v AS (SELECT manufacturer, username, {UTC_DAY_SQL} AS day FROM {V}),
  days AS (SELECT manufacturer, day, count(*) AS n FROM v GROUP BY ALL),
  usual AS (SELECT manufacturer, sum(n) / (max(day) - min(day) + 1) AS rate FROM days GROUP BY ALL),
  busy AS (SELECT manufacturer, day, day - CAST(row_number() OVER (PARTITION BY manufacturer ORDER BY day) AS INTEGER) AS run
           FROM days JOIN usual USING (manufacturer) WHERE n >= 5 AND n >= 5 * rate),
  bursts AS (SELECT manufacturer, min(day) AS s, max(day) AS e FROM busy GROUP BY manufacturer, run),
  pairs AS (SELECT a.manufacturer AS ma, a.s AS sa, a.e AS ea, b.manufacturer AS mb, b.s AS sb, b.e AS eb
            FROM bursts a JOIN bursts b ON a.manufacturer < b.manufacturer AND a.s <= b.e AND b.s <= a.e)
SELECT ma AS manufacturer_a, sa AS start_a, ea AS end_a, mb AS manufacturer_b, sb AS start_b, eb AS end_b,
       (SELECT count(*) FROM (
          SELECT username FROM v WHERE manufacturer = ma AND day BETWEEN greatest(sa, sb) AND least(ea, eb)
          INTERSECT
          SELECT username FROM v WHERE manufacturer = mb AND day BETWEEN greatest(sa, sb) AND least(ea, eb))) AS shared_reviewers
FROM pairs"""


def simultaneous_review_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Makers whose sudden bursts of reviews fall on the same days."""
    return campaigns.simultaneous_review_bursts(load_valid(spark, tables_dir))


def next_manufacturer_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which maker the reviewers of two or more others tend to review as well."""
    return campaigns.next_manufacturer_rules(load_valid(spark, tables_dir))


def review_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten reviews that best match each of the usual phrases."""
    phrases = spark.createDataFrame([(phrase,) for phrase in SEARCH_PHRASES], "phrase string")
    return search.search_reviews(load_valid(spark, tables_dir), phrases)


def fair_manufacturer_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Makers' mean ratings with the generosity of their reviewers taken out."""
    return standing.fair_manufacturer_scores(load_valid(spark, tables_dir))


def account_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How central each account is in the payment network."""
    return standing.account_importance(load_transactions(spark, tables_dir))
