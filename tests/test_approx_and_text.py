"""Approximate queries meet their error bounds; word counts match a brute force."""

from __future__ import annotations

from collections import Counter

import regex

from critiq.operators import text_models
from critiq.plans import insight_queries as IQ
from critiq.plans import review_queries as Q


def test_distinct_estimate_within_five_percent(spark, sf001):
    exact = IQ.distinct_reviewer_count(spark, sf001).collect()[0].distinct_usernames
    estimate = IQ.distinct_reviewers_approx(spark, sf001).collect()[0].estimate
    assert abs(estimate - exact) <= 0.05 * exact


def test_quantiles_within_rank_error(spark, sf001):
    values = sorted(r.numHelpful for r in Q.load_valid(spark, sf001).select("numHelpful").collect())
    n = len(values)
    rows = IQ.helpful_quantiles_approx(spark, sf001).orderBy("q").collect()
    assert [r.q for r in rows] == [0.5, 0.9, 0.99, 0.999]
    assert [r.value for r in rows] == sorted(r.value for r in rows)
    for r in rows:
        lo = sum(1 for v in values if v < r.value)
        hi = sum(1 for v in values if v <= r.value)
        assert lo - 0.01 * n <= r.q * n <= hi + 0.01 * n


def test_medians_per_maker_within_rank_error(spark, sf001):
    valid = Q.load_valid(spark, sf001).select("manufacturer", "numHelpful").collect()
    groups = {}
    for r in valid:
        groups.setdefault(r.manufacturer, []).append(r.numHelpful)
    for r in IQ.helpful_median_by_manufacturer_approx(spark, sf001).collect():
        vals = groups[r.manufacturer]
        m = len(vals)
        assert r.reviews == m and r.median in vals
        lo = sum(1 for v in vals if v < r.median)
        hi = sum(1 for v in vals if v <= r.median)
        assert lo - 0.01 * m - 1 <= 0.5 * m <= hi + 0.01 * m + 1


def test_heavy_reviewers_reported_exactly(spark, sf001):
    names = Counter(r.username for r in Q.load_valid(spark, sf001).select("username").collect())
    n = sum(names.values())
    got = {r.username: r.estimate for r in IQ.top_reviewers_approx(spark, sf001).collect()}
    assert {u for u, c in names.items() if c >= 0.01 * n} <= set(got)
    for u, est in got.items():
        assert names[u] >= 0.009 * n and abs(est - names[u]) <= 0.001 * n


def test_word_frequencies_match_brute_force(spark, odd_dir):
    texts = [r.text for r in Q.load_valid(spark, odd_dir).select("text").collect()]
    counts = Counter(w.lower() for t in texts for w in regex.findall(r"[\p{L}\p{Nd}]+", t))
    want = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:100]
    got = IQ.review_word_frequencies(spark, odd_dir).orderBy("rank").collect()
    assert [(r.word, r["count"]) for r in got] == want
    assert [r.rank for r in got] == list(range(1, len(got) + 1))


def test_clustering_deals_many_words_out_to_more_tasks(spark, monkeypatch):
    rows = [("f", i, " ".join(f"{kind}{(i + j) % 9}" for j in range(10))) for i in range(200) for kind in ("red", "blue")]
    valid = spark.createDataFrame(rows, "source_file string, source_line bigint, text string").coalesce(1)
    parts = []

    class Noted(text_models.KMeans):
        def fit(self, vectors):
            parts.append(vectors.rdd.getNumPartitions())
            return super().fit(vectors)

    monkeypatch.setattr(text_models, "KMeans", Noted)
    for most in (5_000_000, 250):
        topics = text_models.topic_clusters(valid, k=2, num_features=256, words_a_task=most)
        assert topics.count() == len(rows) and topics.select("topic").distinct().count() == 2
    assert parts[0] < 16 < parts[1] == 17
