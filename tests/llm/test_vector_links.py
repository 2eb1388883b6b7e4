"""How vectors are dealt to tasks before they are compared."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from critiq.llm import vector_links
from critiq.llm.vector_links import link_vectors, pair_links, place_vectors


def _clustered(spark, clusters: int, each: int = 40):
    rng = np.random.default_rng(clusters)
    centers = rng.normal(size=(clusters, 32))
    rows = [(i, (centers[i % clusters] + rng.normal(scale=0.1, size=32)).tolist()) for i in range(clusters * each)]
    return spark.createDataFrame(rows, "class_id bigint, vector array<double>")


def _compared(table) -> int:
    """Pairs of vectors that meet in a task: those of a region, and its residents with its guests."""
    known = {"kind": 0, "copies": 1, "members": table.count()}
    placed = place_vectors(table.withColumns({k: F.lit(v).cast("bigint") for k, v in known.items()}), 0.93, 50, 1024)
    homes = placed.groupBy("region").agg(F.count(F.lit(1)).alias("n"))
    guests = placed.select(F.explode("guest_of").alias("region")).groupBy("region").agg(F.count(F.lit(1)).alias("g"))
    return homes.join(guests, "region", "left").agg(F.sum(F.col("n") * (F.col("n") + F.coalesce("g", F.lit(0))))).first()[0]


def test_comparisons_grow_with_the_number_of_clusters_not_its_square(spark):
    few, many = _compared(_clustered(spark, 20)), _compared(_clustered(spark, 80))
    assert many < 8 * few
    assert many < (80 * 40) ** 2 / 8


def test_links_across_regions_equal_all_pairs(spark):
    table = _clustered(spark, 12, 60).withColumn("label", F.lit(1))
    vectors = np.array([r.vector for r in table.orderBy("class_id").collect()])
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    want = ((vectors @ vectors.T) >= 0.93).sum(axis=1) - 1
    for block, centers in ((50, 1024), (50, 2)):
        got = link_vectors(table, "class_id", "vector", block=block, centers=centers).orderBy("class_id").collect()
        assert [r.n_links for r in got] == want.tolist()
    assert want.max() > 10


def _region(vectors: np.ndarray, copies: np.ndarray, guest: np.ndarray) -> pd.DataFrame:
    return pd.DataFrame({
        "class_id": np.arange(len(vectors)), "vector": list(vectors), "copies": copies, "guest": guest, "counted": True,
    })


def test_steps_of_a_region_do_not_follow_its_number_of_vectors(monkeypatch):
    """Most vectors far from each other, and some close to 30 others: work goes into few large matrix products."""
    steps, measure = [], vector_links.distances
    monkeypatch.setattr(vector_links, "distances", lambda cosines: steps.append(1) or measure(cosines))

    def walked(n: int) -> int:
        rng = np.random.default_rng(n)
        vectors = rng.normal(size=(n, 64))
        vectors[: n // 4] = np.repeat(vectors[: n // 120], 30, axis=0)[: n // 4] + rng.normal(scale=0.05, size=(n // 4, 64))
        steps.clear()
        found = pair_links(_region(vectors, np.ones(n, np.int64), np.zeros(n, bool)), 0.93)
        assert found["links"].sum() == n // 4 * 29
        return len(steps)

    assert walked(2400) < 2400 / 10


@pytest.mark.parametrize("guests", [False, True])
def test_links_of_a_region_equal_all_pairs(guests):
    """Clusters tighter than the link distance, about as wide as it and wider, and vectors without neighbours."""
    rng = np.random.default_rng(7)
    parts = [rng.normal(size=64) + rng.normal(scale=s, size=(n, 64)) for s, n in ((0.05, 600), (0.2, 300), (0.27, 300), (0.4, 100))]
    vectors = rng.permutation(np.concatenate([*parts, rng.normal(size=(700, 64))]))
    copies, guest = rng.integers(1, 4, len(vectors)), (np.arange(len(vectors)) % 3 == 0) & guests
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    linked = (unit @ unit.T >= 0.93) & ~(guest[:, None] & guest)
    np.fill_diagonal(linked, False)

    found = pair_links(_region(vectors, copies, guest), 0.93)
    want = linked @ copies
    assert dict(zip(found["class_id"], found["links"])) == {i: n for i, n in enumerate(want) if n}
    group = np.arange(len(vectors))
    while (lower := np.minimum(group, np.where(linked, group, len(group)).min(axis=1))).tolist() != group.tolist():
        group = lower
    assert dict(zip(found["class_id"], found["joined"])) == {i: group[i] for i in np.flatnonzero(want)}


def test_very_long_and_short_vectors_are_linked_by_their_cosine():
    vectors = np.array([[3.0, 4.0], [3e200, 4e200], [3e-200, 4e-200], [-4.0, 3.0], [3.0, 4.1]])
    found = pair_links(_region(vectors, np.ones(5, np.int64), np.zeros(5, bool)), 0.93)
    assert dict(zip(found["class_id"], found["links"])) == {0: 3, 1: 3, 2: 3, 4: 3}


def test_zeros_of_either_sign_are_equal(spark):
    rows = [(1, [0.0, 1.0], 5), (2, [-0.0, 1.0], 5), (3, [1.0, -0.0], 5), (4, [1.0, 0.0], None), (5, [0.0, -0.0], 5)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")
    got = {tuple(r) for r in link_vectors(table).collect()}
    assert got == {(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True), (4, 0, 4, True), (5, 0, 5, True)}
