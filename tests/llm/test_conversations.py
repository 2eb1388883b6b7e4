"""Conversation repair against a search of all edits. All turns here are made up for the tests."""

from __future__ import annotations

import random

from critiq.llm.conversations import COMPLETE, FOLLOWS, cheapest_edits, repair_conversations


def every_repair(turns, inserts=3, speaker="", cost=0, audit=""):
    """(cost, audit) of every way to end up with a sound conversation, with up to three insertions."""
    if not turns and speaker in COMPLETE:
        yield cost, audit
    if inserts:
        other = "a" if speaker == "u" else "u"
        yield from every_repair(turns, inserts - 1, other, cost + 5, audit + "I")
    if turns:
        (initial, fault), *others = turns
        yield from every_repair(others, inserts, speaker, cost + 2, audit + "D")
        if fault not in ("blank", "duplicate"):
            more = 5 if fault == "truncated" else 0
            for edit, spoken, price in (("K", initial, 0), ("R", "u", 1), ("R", "a", 1)):
                if spoken and spoken in FOLLOWS[speaker]:
                    yield from every_repair(others, inserts, spoken, cost + price + more, audit + edit)


def test_edits_are_the_cheapest_however_the_search_is_cut():
    rng = random.Random(1)
    for _ in range(300):
        turns = [(rng.choice(["s", "u", "a", "u", "a", "t", ""]),
                  rng.choice([None, None, None, "blank", "duplicate", "truncated"])) for _ in range(rng.randint(0, 5))]
        best = min(every_repair(turns))[1]
        assert [cheapest_edits(turns, at_once=at_once) for at_once in (64, 1, 2, 3)] == [best] * 4


def test_long_conversations_take_time_in_proportion():
    assert cheapest_edits([("u", None), ("a", None)] * 50_000) == "K" * 100_000


def test_turns_with_faults_edits_and_insertions(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 3, "user", "Hi there."),
        (2, 0, "user", "Same."), (2, 1, "assistant", "Yes."), (2, 2, "user", "Same."), (2, 3, "assistant", " \n"),
        (3, 5, "user", "A question?"), (4, None, None, None), (None, 1, "assistant", "Alone."),
    ]
    table = spark.createDataFrame([(*r, "x", 9) for r in rows],
                                  "conv_id long, turn int, role string, text string, edit string, _c int")
    got = repair_conversations(table)
    assert got.columns[:4] == ["conv_id", "turn", "role", "text"]
    found = {}
    for r in got.orderBy("conv_id", "place").collect():
        found.setdefault(r.conv_id, []).append((r.turn, r.role, r.text, r.fault, r.missing, r.out_of_order, r.edit, r.cost))
    assert found == {
        1: [(0, "system", "Be kind.", None, 0, False, "K", 0), (1, "user", "Hello?", None, 0, False, "K", 0),
            (3, "assistant", "Hi there.", None, 1, True, "R", 1)],
        2: [(0, "user", "Same.", None, 0, False, "K", 0), (1, "assistant", "Yes.", None, 0, False, "K", 0),
            (2, "user", "Same.", "duplicate", 0, False, "D", 2), (3, "assistant", " \n", "blank", 0, False, "D", 2)],
        3: [(5, "user", "A question?", None, 0, False, "D", 2)],
        4: [(None, None, None, "blank", 0, False, "D", 2)],
        None: [(1, "assistant", "Alone.", None, 0, False, "D", 2)],
    }
    assert repair_conversations(table.where("turn > 99")).count() == 0


def test_an_inserted_turn_has_no_number_and_an_empty_text(spark):
    rows = [(7, 0, "user", "One."), (7, 1, "user", "Two."), (7, 2, "assistant", "Three."), (7, 3, "user", "Four.")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    dear = {"K": 0, "R": 9, "D": 9, "I": 1, "truncated": 5}
    got = repair_conversations(table, costs=dear).orderBy("place").drop("conv_id", "place").collect()
    empty = (None, "assistant", "", None, 0, False, "I", 1)
    assert [tuple(r) for r in got] == [
        (0, "user", "One.", None, 0, False, "K", 0), empty, (1, "user", "Two.", None, 0, True, "K", 0),
        (2, "assistant", "Three.", None, 0, False, "K", 0), (3, "user", "Four.", None, 0, False, "K", 0), empty,
    ]
