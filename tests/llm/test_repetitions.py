"""Runs of repeated words against a search over every period and start, on invented short texts."""

from __future__ import annotations

import random

import numpy as np

from critiq.llm.repetitions import collapse_runs, find_runs, lyndon_lengths


def plain_runs(letters, least_length, least_exponent):
    found = []
    for period in range(1, len(letters) // 2 + 1):
        start = 0
        while start + period < len(letters):
            stop = start
            while stop + period < len(letters) and letters[stop] == letters[stop + period]:
                stop += 1
            length = stop + period - start
            seen = any(a <= start and start + length <= a + b and period % q == 0 for a, b, q in found)
            if length >= 2 * period and not seen:
                found.append((start, length, period))
            start = stop + 1
    long = [r for r in found if r[1] >= least_length and r[1] >= least_exponent * r[2]]
    return sorted(long, key=lambda run: (run[0], run[2]))


def invented_letters(rng):
    letters = [rng.randrange(rng.choice([1, 2, 3, 9])) for _ in range(rng.randrange(30))]
    return letters + letters[-rng.randint(1, 5):] * rng.randrange(6) + letters[:3]


def test_lyndon_words_are_the_longest():
    rng = random.Random(1)
    for _ in range(300):
        letters = invented_letters(rng)
        longest = [
            max(b - a for b in range(a + 1, len(letters) + 1)
                if all(letters[a:b] < letters[c:b] for c in range(a + 1, b)))
            for a in range(len(letters))
        ]
        assert lyndon_lengths(letters) == longest


def test_runs_equal_a_plain_search():
    rng = random.Random(2)
    for _ in range(500):
        letters = invented_letters(rng)
        for least in ((2, 2.0), (6, 4.0), (5, 2.5)):
            assert find_runs(np.array(letters, "i8"), *least) == plain_runs(letters, *least)


def test_collapsed_texts(spark):
    rng = random.Random(3)
    cases = [" ".join("abcdefghi"[i] for i in invented_letters(rng)) for _ in range(200)]
    cases += [None, "", " \n", "one", "ha " * 5, "ha\t" * 6, "so it goes " * 4 + "on", "no break " * 6]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(cases)], "doc_id long, text string, runs string")
    for exponent, least in ((4.0, 6), (2.0, 2)):
        got = collapse_runs(docs, least_length=least, least_exponent=exponent).collect()
        assert len(got) == len(cases)
        for row in got:
            words = (cases[row.doc_id] or "").encode().split()
            runs = plain_runs(words, least, exponent)
            dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
            assert [tuple(run) for run in row.runs] == runs
            assert row.collapsed == b" ".join(w for i, w in enumerate(words) if i not in dropped).decode()
    assert collapse_runs(docs.where("doc_id < 0")).count() == 0


def test_a_long_loop_takes_little_time():
    letters = np.array([0, 1, 2] * 40_000 + list(range(3, 5_000)))
    assert find_runs(letters, 6, 4.0) == [(0, 120_000, 3)]
