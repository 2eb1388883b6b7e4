"""Card transactions: counting per key two ways, amounts, components."""

from __future__ import annotations

import random

from critiq.operators import transactions as T

SCHEMA = "id long, sender string, receiver string, card_type string, amount double"


def test_counting_per_key_both_ways_on_the_worked_example(spark):
    # 18 made-up transactions in three partitions; three card types, 8, 7 and 3 times.
    types = ["Visa"] * 8 + ["Mastercard"] * 7 + ["Amex"] * 3
    rows = [(i, f"s{i}", f"r{i}", t, float(i)) for i, t in enumerate(types)]
    tx = spark.createDataFrame(rows, SCHEMA).repartition(3)
    by_sum = {r.card_type: r["count"] for r in T.card_type_counts(tx).collect()}
    pairs = T.pair_with_one(tx, "card_type")
    by_gather = {r.card_type: r["count"] for r in T.group_then_reduce(pairs, "card_type").collect()}
    assert by_sum == by_gather == {"Visa": 8, "Mastercard": 7, "Amex": 3}


def test_null_card_type_is_its_own_group(spark):
    rows = [(1, "a", "b", None, 1.0), (2, "a", "b", None, None), (3, "a", None, "visa", 2.0)]
    tx = spark.createDataFrame(rows, SCHEMA)
    assert {r.card_type: r["count"] for r in T.card_type_counts(tx).collect()} == {None: 2, "visa": 1}


def test_net_flow_balances_and_counts_copies_once(spark):
    rows = [(1, "a", "b", "x", 10.0), (1, "a", "b", "x", 10.0), (2, "b", "c", "x", 4.0),
            (3, "c", "c", "x", 2.5), (4, "d", None, "x", 7.0), (5, "e", "a", "x", None)]
    flows = {r.account: (r.sent, r.received, r.net) for r in T.account_net_flow(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert flows == {
        "a": (10.0, 0.0, -10.0), "b": (4.0, 10.0, 6.0), "c": (2.5, 6.5, 4.0),
        "d": (7.0, 0.0, -7.0), "e": (0.0, 0.0, 0.0),
    }


def _components_by_union_find(rows):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for _, s, r, _, _ in rows:
        find(s)
        if r is not None:
            a, b = find(s), find(r)
            if a != b:
                parent[max(a, b)] = min(a, b)
    return {x: find(x) for x in list(parent)}


def test_components_match_union_find(spark):
    rng = random.Random(3)
    names = [f"acct{i:03d}" for i in range(120)]
    rows = []
    for i in range(150):
        s = rng.choice(names)
        r = rng.choice(names + [None]) if i % 7 else None
        rows.append((i, s, r, "x", 1.0))
    # A long chain needs several rounds of label spreading.
    chain = [f"z{i:03d}" for i in range(40)]
    rows += [(1000 + i, chain[i + 1], chain[i], "x", 1.0) for i in range(len(chain) - 1)]
    tx = spark.createDataFrame(rows, SCHEMA)
    got = {r.account: r.component for r in T.transfer_components(tx).collect()}
    assert got == _components_by_union_find(rows)


def test_components_of_a_long_valley_of_accounts(spark):
    # Names fall to the middle and rise again, so the smallest one is far from both ends.
    names = [f"n{abs(1500 - i):05d}{'r' if i > 1500 else 'l'}" for i in range(3001)]
    rows = [(i, a, b, "x", 1.0) for i, (a, b) in enumerate(zip(names, names[1:]))]
    found = T.transfer_components(spark.createDataFrame(rows, SCHEMA)).select("component").distinct().collect()
    assert [r.component for r in found] == [min(names)]
