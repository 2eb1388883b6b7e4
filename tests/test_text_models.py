"""Learned text models beat their trivial baselines on held-out reviews."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from critiq.plans import insight_queries as IQ
from critiq.plans.review_queries import load_valid


def _training(spark, tables_dir):
    return load_valid(spark, tables_dir).where(F.pmod("source_line", F.lit(5)) != 0)


def test_recommendation_beats_majority_and_ranks_scores(spark, sf001):
    rows = IQ.recommend_from_text(spark, sf001).collect()
    labels = Counter(
        r.doRecommend for r in _training(spark, sf001).where(F.col("doRecommend").isin("TRUE", "FALSE")).collect()
    )
    majority = max(labels.values()) / sum(labels.values())
    accuracy = sum(r.predicted == r.label for r in rows) / len(rows)
    assert accuracy > majority
    true_scores = [r.score for r in rows if r.label == "TRUE"]
    false_scores = [r.score for r in rows if r.label == "FALSE"]
    assert sum(true_scores) / len(true_scores) > sum(false_scores) / len(false_scores)
    assert all(0.0 <= r.score <= 1.0 and r.predicted in ("TRUE", "FALSE") for r in rows)
    held = load_valid(spark, sf001).where(
        (F.pmod("source_line", F.lit(5)) == 0) & F.col("doRecommend").isin("TRUE", "FALSE")
    )
    assert len(rows) == held.count()


def test_rating_beats_training_median(spark, sf001):
    rows = IQ.rating_from_text(spark, sf001).collect()
    labels = sorted(
        r.rating for r in _training(spark, sf001).where(F.col("rating").between(1, 5)).collect()
    )
    median = labels[len(labels) // 2]
    mae = sum(abs(r.predicted - r.label) for r in rows) / len(rows)
    baseline = sum(abs(median - r.label) for r in rows) / len(rows)
    assert mae < baseline
    assert all(1.0 <= r.predicted <= 5.0 for r in rows)


def test_topics_cover_every_review(spark, sf0001):
    topics = IQ.review_topic_clusters(spark, sf0001)
    assert topics.count() == load_valid(spark, sf0001).count()
    assert topics.select("topic").distinct().count() > 1
