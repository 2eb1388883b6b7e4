"""Credentials found by learned formats. All credentials here are made up for these tests."""

import random

import pytest

from critiq.llm.credentials import FormatAutomaton, all_spans, learn_formats, scan_credentials


def _format(length: int, seed: int = 3):
    rng = random.Random(seed)
    key = lambda: "k7" + "".join(rng.choice("abcdef0123456789") for _ in range(length - 2))
    return FormatAutomaton([key() for _ in range(300)]), key


@pytest.mark.parametrize("before", ["auth=", "PGPASS=", "http://h.example/?sig=", "oauth2_id="])
def test_a_value_is_found_behind_any_name(before):
    learned, key = _format(24)
    found = [all_spans(f"{before}{key()}&x", [learned])[1] for _ in range(50)]
    assert sum(spans == [(len(before), len(before) + 24, "format")] for spans in found) > 40


def test_formats_of_short_credentials_find_short_ones():
    learned, key = _format(12)
    assert sum(len(all_spans(f"use {key()} here", [learned])[1]) for _ in range(50)) > 35
    assert all_spans("k7ab", [learned])[1] == []


def test_short_words_with_numbers_are_no_credentials():
    rng = random.Random(1)
    signs = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789-"
    learned = FormatAutomaton(["".join(rng.choice(signs) for _ in range(rng.randrange(8, 24))) for _ in range(1000)])
    text = "version2 of covid2019 in the 19th-century, an mp3player, html5-video and a 30-year-old iphone12pro"
    assert all_spans(text, [learned])[1] == []


def test_a_rare_kind_keeps_its_examples_beside_a_frequent_one(spark):
    rng = random.Random(5)
    sign = lambda signs, n: "".join(rng.choice(signs) for _ in range(n))
    rows = [(sign("0123456789abcdef", 40),) for _ in range(400)] + [(f"secret={sign('GHJKLM789', 16)}",) for _ in range(12)]
    learned = learn_formats(spark.createDataFrame(rows, "text string"), "text", examples=50)
    assert len(learned) == 2


def test_spans_do_not_depend_on_how_rows_are_dealt_out(spark):
    rng = random.Random(6)
    key = lambda: "tk9" + "".join(rng.choice("QRSTUV234567") for _ in range(25))
    rows = [(i, f"token={key()} and later {key()}") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = [
        sorted((r.doc_id, r.spans) for r in scan_credentials(docs.repartition(n), examples=100).collect())
        for n in (1, 8)
    ]
    assert found[0] == found[1]
    assert sum("format:" in spans for _, spans in found[0]) > 350


def test_added_spans_keep_clear_of_known_ones():
    learned, key = _format(24)
    text = " ".join(f"{key()} {'0a' * 20}{i}z password={key()}" for i in range(50))
    base, spans = all_spans(text, [learned])
    added = [s for s in spans if s not in base]
    assert len(added) > 40
    assert not any(a < end and start < b for a, b, _ in added for start, end, _ in base)
