"""Searches, standings, rules and sketches against plain versions of the same definitions."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
import regex

from critiq.operators import campaigns, history, reach, search, standing
from critiq.plans import discovery_queries as Q
from critiq.plans.review_queries import load_valid
from critiq.session import stored
from critiq.streaming.versioned import VersionedTables

DAY = 86400


def test_reach_is_close_and_parts_add_up_to_the_whole(spark, sf001, scratch_dir):
    valid = load_valid(spark, sf001).select("username", "timestamp").cache()
    whole = {tuple(r)[:2]: r.estimate for r in Q.reviewer_reach(spark, sf001).collect()}
    by_month = defaultdict(set)
    for name, month in valid.selectExpr("username", "date_format(timestamp_seconds(timestamp), 'yyyy-MM')").collect():
        by_month[month].add(name)
    for first, last in combinations(sorted([*by_month, *by_month]), 2):
        exact = len(set().union(*[names for month, names in by_month.items() if first <= month <= last]))
        assert abs(whole[first, last] - exact) <= 0.08 * exact
    assert len(whole) == len(by_month) * (len(by_month) + 1) // 2

    tables = VersionedTables(spark, f"{scratch_dir}/reach")
    for batch, part in enumerate(valid.randomSplit([1.0, 1.0, 1.0], seed=1)):
        reach.add_reviews(tables, part, batch)
        reach.add_reviews(tables, part, batch)  # a batch that is replayed changes nothing
    kept = reach.stored_summaries(tables)
    assert kept.count() == kept.select("day").distinct().count()
    added = {tuple(r)[:2]: r.estimate for r in reach.reach_by_months(kept).collect()}
    assert added.keys() == whole.keys()
    assert all(abs(added[k] - whole[k]) <= 0.02 * whole[k] + 1e-9 for k in whole)


def test_rules_equal_a_search_of_all_sets(spark):
    rng = random.Random(3)
    baskets = {f"u{i}": set(rng.sample("ABCDEFG", rng.randint(0, 5))) for i in range(60)}
    rows = [(user, maker) for user, makers in baskets.items() for maker in makers]
    table = spark.createDataFrame(rows + rows[:20], "username string, manufacturer string")
    users = [makers for makers in baskets.values() if makers]
    count = lambda makers: sum(set(makers) <= basket for basket in users)
    for least, per_mille in ((2, 3), (2, 100), (4, 3)):
        needed = max(least, per_mille * len(users) / 1000)
        want = {}
        for size in range(3, 8):
            for found in combinations("ABCDEFG", size):
                if (shared := count(found)) >= needed:
                    for one in found:
                        given = tuple(m for m in found if m != one)
                        sure = shared / count(given)
                        want[given, one] = (shared, round(sure, 9), round(sure / (count([one]) / len(users)), 9))
        got = campaigns.next_manufacturer_rules(table, least, per_mille).collect()
        assert {(tuple(r.given), r.suggested): (r.shared, round(r.confidence, 9), round(r.lift, 9)) for r in got} == want
        assert len(got) == len(want) > 0


def plain_search(rows, phrase, n=10):
    words = lambda text: [w.lower() for w in regex.findall(r"[\p{L}\p{Nd}]+", text)]
    copies = Counter(rows)
    texts = {doc: Counter(words(" ".join(doc))) for doc in copies}
    mean = sum(sum(c.values()) for c in texts.values()) / len(texts)
    scores = {}
    for word in set(words(phrase)):
        holding = [doc for doc, counts in texts.items() if counts[word]]
        for doc in holding:
            f, length = texts[doc][word], sum(texts[doc].values())
            rarity = math.log(1 + (len(texts) - len(holding) + 0.5) / (len(holding) + 0.5))
            scores[doc] = scores.get(doc, 0) + rarity * 2.2 * f / (f + 0.3 + 0.9 * length / mean)
    best = sorted(scores, key=lambda doc: (-round(scores[doc], 8), doc))[:n]
    return [(i + 1, *doc, copies[doc], round(scores[doc], 6)) for i, doc in enumerate(best)]


def test_search_ranks_like_a_plain_version(spark, odd_dir):
    valid = load_valid(spark, odd_dir)
    rows = [tuple(r) for r in valid.select("title", "text").collect()]
    asked = ["Battery DIED", "screen cracked screen", "easy for kids", "nosuchword", "Café reader"]
    phrases = spark.createDataFrame([(p,) for p in asked], "phrase string")
    got = defaultdict(list)
    for r in search.search_reviews(valid, phrases).orderBy("phrase", "rank").collect():
        got[r.phrase].append((r.rank, r.title, r.text, r.reviews, round(r.score, 6)))
    assert dict(got) == {p: found for p in asked if (found := plain_search(rows, p))}


def test_fair_scores_solve_the_equations(spark, odd_dir):
    valid = load_valid(spark, odd_dir)
    rows = [tuple(r) for r in valid.select("manufacturer", "username", "rating").collect()]
    makers, users = ({name: i for i, name in enumerate(sorted({r[k] for r in rows}))} for k in (0, 1))
    size, mean = len(makers) + len(users), sum(r[2] for r in rows) / len(rows)
    left, right = 5 * np.eye(size), np.zeros(size)
    for maker, user, rating in rows:
        at = [makers[maker], len(makers) + users[user]]
        left[np.ix_(at, at)] += 1
        right[at] += rating - mean
    offsets = np.linalg.solve(left, right)
    got = {r.manufacturer: r for r in standing.fair_manufacturer_scores(valid).collect()}
    assert got.keys() == makers.keys()
    for name, i in makers.items():
        assert got[name].score == pytest.approx(mean + offsets[i], rel=1e-7)
        ratings = [r[2] for r in rows if r[0] == name]
        assert (got[name].reviews, got[name].mean) == (len(ratings), pytest.approx(sum(ratings) / len(ratings)))


def test_importance_solves_the_equations(spark, odd_dir):
    tx = Q.load_transactions(spark, odd_dir)
    rows = {r.id: r for r in tx.collect()}.values()
    names = sorted({n for r in tx.collect() for n in (r.sender, r.receiver) if n is not None})
    place, many = {n: i for i, n in enumerate(names)}, len(names)
    paid = np.zeros((many, many))
    for r in rows:
        if r.receiver not in (None, r.sender) and r.amount is not None and 0 < r.amount < math.inf:
            paid[place[r.receiver], place[r.sender]] += r.amount
    sums = paid.sum(axis=0)
    follow = np.where(sums > 0, paid / np.where(sums > 0, sums, 1), 1 / many)
    want = np.linalg.solve(np.eye(many) - 0.85 * follow, np.full(many, 0.15 / many))
    got = {r.account: r.importance for r in standing.account_importance(tx).collect()}
    assert got.keys() == place.keys()
    assert all(got[n] == pytest.approx(want[i], rel=1e-6) for n, i in place.items())
    assert sum(got.values()) == pytest.approx(1)


def test_tables_without_rows(spark):
    reviews = spark.createDataFrame([], """manufacturer string, username string, rating bigint, timestamp bigint,
        title string, text string, doRecommend string, source_file string, source_line bigint""")
    phrases = spark.createDataFrame([("red",)], "phrase string")
    for found in (campaigns.next_manufacturer_rules(reviews), campaigns.simultaneous_review_bursts(reviews),
                  standing.fair_manufacturer_scores(reviews), search.search_reviews(reviews, phrases),
                  reach.reach_by_months(reach.daily_reviewers(reviews)), history.review_history_features(reviews)):
        assert found.count() == 0
    assert standing.account_importance(spark.createDataFrame(
        [], "id bigint, sender string, receiver string, amount double")).count() == 0


def test_a_maker_with_a_long_history_is_carried_across_pieces(spark):
    rng = random.Random(8)
    rows = [("M", rng.choice("xyz"), rng.randint(1, 5), rng.randrange(400) * DAY, "f", i) for i in range(300)]
    table = spark.createDataFrame(
        rows, "manufacturer string, username string, rating bigint, timestamp bigint, source_file string, source_line bigint")
    for r in history.review_history_features(table).collect():
        before = [x for x in rows if x[3] < r.timestamp]
        last = [x[2] for x in before if x[3] == max(b[3] for b in before)]
        assert r.manufacturer_reviews == len(before)
        assert r.manufacturer_latest == (pytest.approx(sum(last) / len(last)) if last else None)


def test_histories_of_reviews_without_maker_reviewer_time_or_rating(spark):
    rows = [("M", "x", 4, 5 * DAY, "f", 1), ("M", "x", 2, 90 * DAY, "f", 2), ("M", "x", 2, 90 * DAY, "f", 2),
            (None, "x", 1, DAY, "f", 3), ("M", None, 1, DAY, "f", 4), ("M", "x", 1, None, "f", 5), ("M", "x", None, 6 * DAY, "f", 6)]
    table = spark.createDataFrame(
        rows, "manufacturer string, username string, rating bigint, timestamp bigint, source_file string, source_line bigint")
    got = sorted(map(tuple, history.review_history_features(table).collect()), key=lambda r: r[1])
    # A review without reviewer still counts for its maker, and the other way round; one without time comes before all others.
    assert got == [
        ("f", 1, 5 * DAY, 4, 2, 1.0, 1.0, 2, 1.0, 4 * DAY),
        ("f", 2, 90 * DAY, 2, 4, 1.5, None, 4, 1.5, 84 * DAY),
        ("f", 2, 90 * DAY, 2, 4, 1.5, None, 4, 1.5, 84 * DAY),
        ("f", 6, 6 * DAY, None, 3, 2.0, 4.0, 3, 2.0, DAY),
    ]


def test_phrases_go_to_the_reviews_instead_of_shuffling_all_words(spark, monkeypatch):
    reviews = spark.createDataFrame(
        [(f"Title {i}", f"red words and more of number {i}") for i in range(20)], "title string, text string")
    plans = []

    def noted(table, label):
        plans.append((label, table._jdf.queryExecution().executedPlan().toString()))
        return stored(table, label)

    monkeypatch.setattr(search, "stored", noted)
    phrases = spark.createDataFrame([("RED number",)], "phrase string")
    assert search.search_reviews(reviews, phrases).count() == 10
    matches = dict(plans)["matches"]
    assert "BroadcastHashJoin [word" in matches and "SortMergeJoin [word" not in matches


def test_steps_of_importance_move_no_payments(spark, monkeypatch):
    steps = []

    def noted(table, label):
        if label == "standing":
            steps.append(table._jdf.queryExecution().executedPlan().toString())
        return stored(table, label)

    monkeypatch.setattr(standing, "stored", noted)
    tx = spark.createDataFrame(
        [(i, f"a{i % 7}", f"a{i % 5}", 1.0 + i) for i in range(60)], "id bigint, sender string, receiver string, amount double")
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    spark.conf.set(threshold, "-1")
    try:
        assert standing.account_importance(tx).count() == 7
    finally:
        spark.conf.unset(threshold)
    # Once the first step has made them, nothing but a filter stands between the kept payments and the importances they meet.
    kept = re.compile(r"SortMergeJoin \[payer[^\n]*\n[ :]*:- (Filter[^\n]*\n[ :]*\+- )?InMemoryTableScan")
    assert len(steps) > 2 and all(map(kept.search, steps[1:]))
