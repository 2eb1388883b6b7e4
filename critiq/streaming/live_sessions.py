"""Reviewer sessions kept current while reviews arrive, however late.

The stored table holds one row per session. A batch's own sessions are found first and then merged with the
stored ones of the same buckets of reviewers. A late review may open a session, extend one or join two. None is
dropped, and no review is kept for it: a session's bounds and count are enough.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from critiq.operators.insights import merge_sessions, reviewer_sessions
from critiq.operators.validate import valid_reviews
from critiq.streaming.buckets import BucketedTable
from critiq.streaming.review_stream import read_review_stream, start_batches
from critiq.streaming.versioned import VersionedTables, run_until_done

SESSIONS = "username string, session_start bigint, session_end bigint, reviews bigint"


def _sessions(tables: VersionedTables) -> BucketedTable:
    return BucketedTable(tables, "sessions", SESSIONS, ["username"])


def start_sessions(
    spark: SparkSession, source: str, checkpoint_dir: str, output_dir: str,
    max_files_per_trigger: int | None = None, once: bool = True, gap: int = 30 * 86400,
):
    """Starts the stream. ``gap`` is the longest pause in seconds within a session; it must not change later."""
    tables = VersionedTables(spark, output_dir)

    def merge(batch: DataFrame, batch_id: int) -> None:
        fresh = reviewer_sessions(valid_reviews(batch), gap)
        _sessions(tables).merge(fresh, lambda sessions: merge_sessions(sessions, gap), batch_id)
        tables.commit(batch_id)

    return start_batches(read_review_stream(spark, source, max_files_per_trigger), checkpoint_dir, merge, once=once)


def current_sessions(spark: SparkSession, output_dir: str) -> DataFrame:
    """All sessions as of the last complete batch."""
    tables = VersionedTables(spark, output_dir)
    return _sessions(tables).read(tables.last_committed())


def live_reviewer_sessions(spark: SparkSession, source: str, work_dir: str) -> DataFrame:
    """Runs the stream until its input is drained; returns the sessions."""
    output = os.path.join(work_dir, "out")
    run_until_done(start_sessions(spark, source, os.path.join(work_dir, "checkpoint"), output))
    return current_sessions(spark, output)
