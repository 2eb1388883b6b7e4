"""Physical plans: no Python in the core analyses, no full sort for top-k,
partial limits before shuffles, and null checks pushed to the scan."""

from __future__ import annotations

import pytest

from critiq.plans import insight_queries as IQ
from critiq.plans import review_queries as Q


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


CORE = [
    Q.split_rejects_query, Q.error_log, Q.ratings_overview, Q.top_helpful_reviews,
    Q.top_reviewers, Q.recommendation_ratio, Q.window_review_counts,
    Q.top_helpful_reviews_by_window, IQ.reviewer_sessions, IQ.first_review_per_user,
    IQ.review_word_frequencies, IQ.rolling_rating_7d,
]


@pytest.mark.parametrize("query", CORE, ids=lambda q: q.__name__)
def test_core_queries_run_without_python(spark, sf0001, query):
    text = plan_text(query(spark, sf0001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in text


def test_global_top_k_does_not_sort_everything(spark, sf0001):
    text = plan_text(Q.top_helpful_reviews(spark, sf0001))
    assert "TakeOrderedAndProject" in text


def test_per_window_top_k_limits_before_the_shuffle(spark, sf0001):
    df = Q.top_helpful_reviews_by_window(spark, sf0001)
    df._jdf.queryExecution().executedPlan()
    text = df._jdf.queryExecution().optimizedPlan().toString()
    assert "WindowGroupLimit" in text


def test_validity_null_checks_reach_the_scan(spark, sf0001):
    text = plan_text(Q.split_rejects_query(spark, sf0001))
    assert "PushedFilters: [IsNotNull(manufacturer)" in text


def test_projections_are_pruned_at_the_scan(spark, sf0001):
    text = plan_text(IQ.rating_histogram(spark, sf0001))
    scan = [line for line in text.splitlines() if "FileScan" in line][0]
    assert "source_file" not in scan and "source_line" not in scan


def test_report_parts_share_one_digest(spark, sf0001):
    from critiq.operators.report import build_report

    df = build_report(Q.load_valid(spark, sf0001))
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert final.count("ReusedExchange") >= 2
    assert final.count("FileScan") == 2


def test_recommendation_ratio_reads_reviews_once(spark, sf0001):
    df = Q.recommendation_ratio(spark, sf0001)
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert final.count("FileScan") == 1


def test_histories_read_the_reviews_once_per_key_and_once_for_the_rows(spark, sf0001):
    from critiq.operators.history import review_history_features

    df = review_history_features(Q.load_valid(spark, sf0001))
    df.collect()
    final = plan_text(df).split("Initial Plan")[0]
    assert final.count("FileScan") == 3
    assert final.count("ReusedExchange") == 2
