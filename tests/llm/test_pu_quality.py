"""The share of good documents that quality scores assume. Texts and labels are made up for these tests."""

import random

import numpy as np

from critiq.llm.pu_quality import non_negative_fit, score_quality


def test_labels_of_absent_documents_do_not_lower_the_scores(spark):
    rng = random.Random(7)
    prose = lambda: " ".join(f"{rng.choice('abcdefgh')}{rng.randrange(400):x}" for _ in range(100)) + "."
    docs = spark.createDataFrame([(i, prose()) for i in range(300)], "doc_id bigint, text string")
    labels = [(i, 1) for i in range(0, 300, 3)] + [(i, 0) for i in range(1000, 2000)]
    rows = score_quality(docs, spark.createDataFrame(labels, "doc_id bigint, quality int")).collect()
    assert sum(r.predicted for r in rows) > 0.95 * len(rows)


def test_weights_have_the_least_risk_that_is_not_negative():
    rng = np.random.default_rng(3)
    for prior in (0.3, 0.7, 0.95):
        good = np.c_[np.ones(40), rng.random((40, 12)) < 0.4].astype(float)
        other = np.c_[np.ones(60), rng.random((60, 12)) < 0.6].astype(float)
        mixed = np.r_[good, other]
        moments = [rows.T @ rows / len(rows) for rows in (good, mixed)]
        ridge = 1e-3
        loss = lambda w, rows, y: ((rows @ w - y) ** 2).mean() / 4
        risk = lambda w: (
            prior * loss(w, good, 1) + max(0, loss(w, mixed, -1) - prior * loss(w, good, -1)) + ridge * (w[1:] @ w[1:]) / 4)
        best = non_negative_fit(*moments, prior, ridge)
        steps = rng.normal(size=(3000, 13)) * 10.0 ** -rng.integers(1, 6, (3000, 1))
        assert min(risk(best + step) for step in steps) > risk(best) - 1e-6


def test_trusted_documents_alone_are_enough(spark):
    rng = random.Random(9)
    prose = lambda: " ".join(f"{rng.choice('abcdefgh')}{rng.randrange(400):x}" for _ in range(100)) + "."
    junk = lambda: " ".join(rng.choice(["$$", "WIN!!", "###", "9999"]) for _ in range(60))
    docs = spark.createDataFrame([(i, prose() if i % 3 else junk()) for i in range(900)], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, 1) for i in range(0, 900, 2) if i % 3], "doc_id bigint, quality int")
    rows = score_quality(docs, labels).collect()
    assert sum(r.predicted == (r.doc_id % 3 > 0) for r in rows) > 0.97 * len(rows)
