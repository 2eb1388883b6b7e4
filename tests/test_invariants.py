"""Laws the results obey whatever the data: partitions of the input, sums,
shares, and independence from partitioning."""

from __future__ import annotations

from pyspark.sql import functions as F

from critiq.operators import insights as I
from critiq.operators import reviews as R
from critiq.operators.validate import rejected_reviews, valid_reviews
from critiq.plans import insight_queries as IQ
from critiq.plans import review_queries as Q


def test_valid_and_rejected_partition_the_input(spark, odd_dir):
    reviews = Q.load_reviews(spark, odd_dir)
    counts = Q.review_counts(spark, odd_dir).collect()[0]
    assert counts.rows_read == reviews.count()
    assert counts.rows_valid + counts.rows_rejected == counts.rows_read
    assert valid_reviews(reviews).count() == counts.rows_valid
    assert rejected_reviews(reviews).count() == counts.rows_rejected
    assert sum(r["count"] for r in Q.reject_counts(spark, odd_dir).collect()) == counts.rows_rejected


def test_votes_and_shares_add_up(spark, odd_dir):
    n = Q.load_valid(spark, odd_dir).count()
    ratios = Q.recommendation_ratio(spark, odd_dir).collect()
    assert sum(r.numVotes for r in ratios) == n
    assert abs(sum(r.Percent for r in ratios) - 100.0) < 1e-9
    per_window = Q.recommendation_ratio_by_window(spark, odd_dir)
    sums = per_window.groupBy("window_start").agg(F.sum("Percent").alias("p")).collect()
    assert all(abs(r.p - 100.0) < 1e-9 for r in sums)
    windows = Q.window_review_counts(spark, odd_dir).agg(F.sum("count")).collect()[0][0]
    assert windows == n
    days = IQ.daily_review_counts(spark, odd_dir).agg(F.sum("reviews")).collect()[0][0]
    assert days == n


def test_results_do_not_depend_on_partitioning(spark, odd_dir):
    valid = Q.load_valid(spark, odd_dir)
    for df in (valid, valid.repartition(13), valid.coalesce(1)):
        top = R.top_helpful_reviews(df, 10).orderBy("rank").collect()
        users = R.top_reviewers(df, 5).orderBy("rank").collect()
        first = sorted(I.first_review_per_user(df).collect())
        if df is valid:
            want = (top, users, first)
        else:
            assert (top, users, first) == want


def test_top_k_rejects_non_positive_sizes(spark, odd_dir):
    import pytest

    valid = Q.load_valid(spark, odd_dir)
    with pytest.raises(ValueError):
        R.top_helpful_reviews(valid, 0)
    with pytest.raises(ValueError):
        R.top_reviewers(valid, -1)


def test_sessions_cover_all_rows_and_do_not_overlap(spark, odd_dir):
    sessions = IQ.reviewer_sessions(spark, odd_dir).collect()
    assert sum(s.reviews for s in sessions) == Q.load_valid(spark, odd_dir).count()
    by_user = {}
    for s in sessions:
        by_user.setdefault(s.username, []).append((s.session_start, s.session_end))
    for spans in by_user.values():
        spans.sort()
        for (a0, a1), (b0, b1) in zip(spans, spans[1:]):
            assert a1 < b0 and b0 - a1 > 30 * 86400


def test_case_variants_and_distinct_counts_agree(spark, odd_dir):
    counts = IQ.distinct_reviewer_count(spark, odd_dir).collect()[0]
    assert counts.distinct_folded <= counts.distinct_usernames
    variants = IQ.case_variant_usernames(spark, odd_dir).collect()
    extra = sum(len(v.variants) - 1 for v in variants)
    assert counts.distinct_usernames - counts.distinct_folded == extra
    for v in variants:
        assert v.variants == sorted(v.variants) and len(v.variants) >= 2
        assert all(u.strip(" ").lower() == v.username_key for u in v.variants)


def test_sessions_do_not_depend_on_the_time_pieces(spark, odd_dir):
    valid = Q.load_valid(spark, odd_dir)
    base = sorted(map(tuple, I.reviewer_sessions(valid).collect()))
    for chunk in (86400, 5 * 86400, 1 << 30):
        assert sorted(map(tuple, I.reviewer_sessions(valid, chunk=chunk).collect())) == base
