"""Queries over the ``reviews`` table: validation, the four analyses, windows.

Every function reads ``reviews`` from ``tables_dir`` and returns a lazy
DataFrame. Reviews are validated first (see :mod:`critiq.operators.validate`);
unless stated otherwise the analyses see valid rows only, repeated rows count
each time and keys are compared verbatim.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from critiq.functions.dates import date_error, epoch_seconds, window_start
from critiq.operators import reviews as R
from critiq.operators.validate import error_log_rows, flag_reviews, rejected_reviews, valid_reviews
from critiq.plans.sql_common import (
    DATE_SHAPE_RE,
    EPOCH_SQL,
    FLAGGED_REVIEWS_SQL,
    VALID_REVIEWS_SQL,
    WINDOW_START_SQL,
)
from critiq.schema import HALF_DAY_SECONDS, REVIEW_RECORD_FIELDS
from critiq.session import new_run_dir
from critiq.sources.sinks import write_error_log
from critiq.sources.tables import read_table

HELPFUL_ORDER_SQL = (
    "numHelpful DESC, date, username, title, text, rating, doRecommend, manufacturer"
)


def load_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "reviews")


def load_valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return valid_reviews(load_reviews(spark, tables_dir))


def with_window(valid: DataFrame) -> DataFrame:
    return valid.withColumn("window_start", window_start("timestamp", HALF_DAY_SECONDS))


# -- validation ---------------------------------------------------------------

SPLIT_REJECTS_SQL = VALID_REVIEWS_SQL.replace("SELECT *,", "SELECT * EXCLUDE (error),", 1)


def split_rejects_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid review rows, unchanged, with their event time in epoch seconds."""
    return load_valid(spark, tables_dir)


ERROR_LOG_SQL = f"""SELECT coalesce(date, '') AS date, error,
       coalesce(date, '') || ',' || error AS line, source_file, source_line
FROM ({FLAGGED_REVIEWS_SQL}) WHERE error IS NOT NULL"""


def error_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rejected row as ``date, error, line`` plus where it came from.

    The lines are also written as a text folder, the error log.
    """
    rejected = rejected_reviews(load_reviews(spark, tables_dir))
    write_error_log(os.path.join(new_run_dir(spark, "error_log"), "errors"), rejected)
    return error_log_rows(rejected, ("source_file", "source_line"))


PARSE_EPOCH_SQL = f"""SELECT date,
       CASE WHEN reason IS NULL THEN {EPOCH_SQL} END AS timestamp, reason AS error
FROM (SELECT date,
             CASE WHEN NOT regexp_full_match(date, '{DATE_SHAPE_RE}') THEN 'bad_date_format'
                  WHEN try_strptime(substr(date, 1, 10), '%Y-%m-%d') IS NULL THEN 'bad_date_value'
             END AS reason
      FROM (SELECT DISTINCT date FROM reviews WHERE date IS NOT NULL))"""


def parse_epoch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct date text with its epoch seconds, or why it has none."""
    dates = load_reviews(spark, tables_dir).select("date").where(F.col("date").isNotNull())
    return dates.distinct().select(
        "date", epoch_seconds("date").alias("timestamp"), date_error("date").alias("error")
    )


REJECT_COUNTS_SQL = f"""SELECT error, count(*) AS count
FROM ({FLAGGED_REVIEWS_SQL}) WHERE error IS NOT NULL GROUP BY error"""


def reject_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected rows per reason."""
    rejected = rejected_reviews(load_reviews(spark, tables_dir))
    return rejected.groupBy("error").agg(F.count(F.lit(1)).alias("count"))


REVIEW_COUNTS_SQL = f"""SELECT count(*) AS rows_read,
       count(*) FILTER (WHERE error IS NULL) AS rows_valid,
       count(*) FILTER (WHERE error IS NOT NULL) AS rows_rejected
FROM ({FLAGGED_REVIEWS_SQL})"""


def review_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows read, accepted and rejected, in one pass."""
    flagged = flag_reviews(load_reviews(spark, tables_dir))
    valid = F.col("error").isNull()
    return flagged.agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(valid).alias("rows_valid"),
        F.count_if(~valid).alias("rows_rejected"),
    )


# -- the four analyses, globally ---------------------------------------------

RATINGS_OVERVIEW_SQL = f"""SELECT avg(rating)::DOUBLE AS mean, min(rating) AS min, max(rating) AS max,
       0::INTEGER AS graph_type
FROM ({VALID_REVIEWS_SQL})"""


def ratings_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, min and max rating over all valid reviews; chart type 0."""
    return R.ratings_overview(load_valid(spark, tables_dir)).withColumn(
        "graph_type", F.lit(0).cast("int")
    )


TOP_HELPFUL_REVIEWS_SQL = f"""SELECT rank, {", ".join(REVIEW_RECORD_FIELDS)} FROM (
  SELECT *, CAST(row_number() OVER (ORDER BY {HELPFUL_ORDER_SQL}) AS INTEGER) AS rank
  FROM ({VALID_REVIEWS_SQL})) WHERE rank <= 10"""


def top_helpful_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most helpful valid reviews, ranked, in a total order."""
    return R.top_helpful_reviews(load_valid(spark, tables_dir), 10)


TOP_REVIEWERS_SQL = f"""SELECT rank, username, numRatings FROM (
  SELECT username, numRatings,
         CAST(row_number() OVER (ORDER BY numRatings DESC, username) AS INTEGER) AS rank
  FROM (SELECT username, count(*) AS numRatings FROM ({VALID_REVIEWS_SQL}) GROUP BY username))
WHERE rank <= 5"""


def top_reviewers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five usernames with the most valid reviews."""
    return R.top_reviewers(load_valid(spark, tables_dir), 5)


RECOMMENDATION_RATIO_SQL = f"""SELECT doRecommend, numVotes,
       CAST(numVotes AS DOUBLE) * 100.0 / CAST(sum(numVotes) OVER () AS DOUBLE) AS Percent,
       1::INTEGER AS graph_type
FROM (SELECT doRecommend, count(*) AS numVotes FROM ({VALID_REVIEWS_SQL}) GROUP BY doRecommend)"""


def recommendation_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Votes and share of valid reviews per recommendation value; chart type 1."""
    return R.recommendation_ratio(load_valid(spark, tables_dir)).withColumn(
        "graph_type", F.lit(1).cast("int")
    )


# -- per 12-hour event-time window -------------------------------------------

WINDOWED_VALID_SQL = f"SELECT *, {WINDOW_START_SQL} AS window_start FROM ({VALID_REVIEWS_SQL})"

WINDOW_REVIEW_COUNTS_SQL = f"""SELECT window_start, window_start + 43200 AS window_end, count(*) AS count
FROM ({WINDOWED_VALID_SQL}) GROUP BY window_start"""


def window_review_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid reviews per non-empty 12-hour window (epoch-aligned, UTC)."""
    valid = with_window(load_valid(spark, tables_dir))
    return valid.groupBy("window_start").agg(
        (F.col("window_start") + F.lit(HALF_DAY_SECONDS)).alias("window_end"),
        F.count(F.lit(1)).alias("count"),
    )


RATINGS_OVERVIEW_BY_WINDOW_SQL = f"""SELECT window_start, avg(rating)::DOUBLE AS mean, min(rating) AS min,
       max(rating) AS max, 0::INTEGER AS graph_type
FROM ({WINDOWED_VALID_SQL}) GROUP BY window_start"""


def ratings_overview_by_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, min and max rating per non-empty 12-hour window."""
    valid = with_window(load_valid(spark, tables_dir))
    return R.ratings_overview(valid, ["window_start"]).withColumn(
        "graph_type", F.lit(0).cast("int")
    )


TOP_HELPFUL_REVIEWS_BY_WINDOW_SQL = f"""SELECT window_start, rank, {", ".join(REVIEW_RECORD_FIELDS)} FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY window_start ORDER BY {HELPFUL_ORDER_SQL}) AS INTEGER) AS rank
  FROM ({WINDOWED_VALID_SQL})) WHERE rank <= 10"""


def top_helpful_reviews_by_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most helpful valid reviews of each 12-hour window."""
    valid = with_window(load_valid(spark, tables_dir))
    return R.top_helpful_reviews(valid, 10, ["window_start"])


TOP_REVIEWERS_BY_WINDOW_SQL = f"""SELECT window_start, rank, username, numRatings FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY window_start ORDER BY numRatings DESC, username) AS INTEGER) AS rank
  FROM (SELECT window_start, username, count(*) AS numRatings FROM ({WINDOWED_VALID_SQL})
        GROUP BY window_start, username)) WHERE rank <= 5"""


def top_reviewers_by_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most active usernames of each 12-hour window."""
    valid = with_window(load_valid(spark, tables_dir))
    return R.top_reviewers(valid, 5, ["window_start"])


RECOMMENDATION_RATIO_BY_WINDOW_SQL = f"""SELECT window_start, doRecommend, numVotes,
       CAST(numVotes AS DOUBLE) * 100.0 / CAST(sum(numVotes) OVER (PARTITION BY window_start) AS DOUBLE) AS Percent,
       1::INTEGER AS graph_type
FROM (SELECT window_start, doRecommend, count(*) AS numVotes FROM ({WINDOWED_VALID_SQL})
      GROUP BY window_start, doRecommend)"""


def recommendation_ratio_by_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Votes and share per recommendation value within each 12-hour window."""
    valid = with_window(load_valid(spark, tables_dir))
    return R.recommendation_ratio(valid, ["window_start"]).withColumn(
        "graph_type", F.lit(1).cast("int")
    )
