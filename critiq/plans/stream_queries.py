"""Streaming jobs run over the ``reviews`` table until it is drained.

The table's files are the stream's input; progress and outputs go to a fresh
folder under the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from critiq.plans.sql_common import VALID_REVIEWS_SQL, WINDOW_START_SQL
from critiq.session import new_run_dir
from critiq.sources.tables import table_path
from critiq.streaming import review_stream as S
from critiq.streaming import live_sessions, revisions
from critiq.streaming.live_report import live_review_report


STREAMING_WINDOW_COUNTS_SQL = f"""SELECT {WINDOW_START_SQL} AS window_start, count(*) AS count
FROM ({VALID_REVIEWS_SQL}) GROUP BY ALL"""


def streaming_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-window valid-review counts kept by a restartable stream."""
    return S.streaming_window_counts(
        spark, table_path(tables_dir, "reviews"), new_run_dir(spark, "streaming_window_counts")
    )


def streaming_review_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four-part report kept current by a restartable stream."""
    return live_review_report(
        spark, table_path(tables_dir, "reviews"), new_run_dir(spark, "streaming_review_report")
    )


def revised_review_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report over each reviewer's newest opinion of each maker, kept right by a restartable stream."""
    return revisions.revised_review_report(
        spark, table_path(tables_dir, "reviews"), new_run_dir(spark, "revised_review_report")
    )


def live_reviewer_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reviewer's sessions of activity, kept current by a restartable stream that takes in late reviews."""
    return live_sessions.live_reviewer_sessions(
        spark, table_path(tables_dir, "reviews"), new_run_dir(spark, "live_reviewer_sessions")
    )


REVIEWER_COUNTS_UPSERT_SQL = f"""SELECT username, count(*) AS reviews, max(timestamp) AS last_timestamp
FROM ({VALID_REVIEWS_SQL}) GROUP BY username"""


def reviewer_counts_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-username counts and latest time, merged batch by batch into a stored table."""
    return S.reviewer_counts_upsert(
        spark, table_path(tables_dir, "reviews"), new_run_dir(spark, "reviewer_counts_upsert")
    )
