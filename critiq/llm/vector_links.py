"""Near-duplicate vectors: exact threshold links by dual traversal of cover trees."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from critiq.llm.tables import merge_linked
from critiq.operators.components import connected_components
from critiq.session import stored

#: Added to distance bounds, far above the rounding error of a distance between unit vectors.
SLACK = 1e-6


@dataclass
class Node:
    """A ball of a cover tree: ``rows`` lie within ``radius`` of the row ``center``.

    ``below`` has the parts that the next level cuts the ball into. A ball without them is compared as a whole.
    """

    rows: np.ndarray
    center: int
    radius: float
    below: list[Node] = field(default_factory=list)


def cover(vectors: np.ndarray, rows: np.ndarray, radius: float, least: int) -> tuple[list[np.ndarray], np.ndarray]:
    """The rows by the first center within ``radius``, and those whose center has fewer than ``least`` rows.

    Centers are picked in row order among the rows that no center before holds, so they lie further apart than
    ``radius``. Single precision will do, since radii are measured afterwards.
    """
    closest = 1 - radius * radius / 2
    left, balls, loose = vectors[rows].astype(np.float32), [], []
    while len(rows):
        near = left[:256] @ left.T >= closest
        np.fill_diagonal(near, True)
        free, centers = np.ones(len(near), bool), []
        for k in range(len(near)):
            if free[k]:
                centers.append(k)
                free &= ~near[k, : len(free)]
        ball, row = np.divmod(np.flatnonzero(near[centers]), len(rows))
        home = np.full(len(rows), len(centers))
        np.minimum.at(home, row, ball)
        held = home < len(centers)
        sizes = np.bincount(home[held], minlength=len(centers))
        balls += [rows[held & (home == k)] for k in np.flatnonzero(sizes >= least)]
        loose.append(rows[np.append(sizes, least)[home] < least])
        rows, left = rows[~held], left[~held]
    return balls, np.concatenate(loose)


def cover_tree(vectors: np.ndarray, rows: np.ndarray, least: int = 2, radius: float = 1.0) -> Node:
    """A tree over unit vectors: each level covers a ball's rows by balls of half the radius of the level above.

    A ball whose rows all lie in one smaller ball goes on with that one's radius. Rows that share a ball with fewer
    than ``least`` rows form one part without balls of its own, as do balls with a radius below 0.001.
    """
    node = Node(rows, rows[0], distances(vectors[rows] @ vectors[rows[0]]).max())
    while len(rows) > least and radius >= 1e-3:
        balls, loose = cover(vectors, rows, radius, least)
        radius /= 2
        if not balls:
            break
        if len(balls) > 1 or len(loose):
            node.below = [cover_tree(vectors, ball, least, radius) for ball in balls]
            node.below += [cover_tree(vectors, loose, least, 0.0)] if len(loose) else []
            break
    return node


def nested_order(node: Node) -> list[int]:
    """All rows of a tree, those of the same ball next to each other on every level."""
    return [row for part in node.below for row in nested_order(part)] if node.below else node.rows.tolist()


def unit_vectors(vectors: pd.Series) -> np.ndarray:
    """The vectors as rows of a matrix, each divided by its length.

    They are brought near 1 by a power of two before, which rounds nothing, so that no square is too large or small.
    """
    rows = np.stack(vectors.to_numpy()).astype(np.float64)
    rows = np.ldexp(rows, -np.frexp(np.abs(rows).max(axis=1))[1][:, None])
    return rows / np.sqrt((rows * rows).sum(axis=1))[:, None]


def distances(cosines: np.ndarray) -> np.ndarray:
    """Euclidean distances of unit vectors with these cosines."""
    return np.sqrt(np.maximum(0.0, 2.0 - 2.0 * cosines))


def balls_in_reach(vectors: np.ndarray, a: Node, b: Node, cosine: float):
    """Yields the pairs of balls, one from each tree, that hold all row pairs with at least this cosine.

    With each pair comes whether all its rows are linked for certain. Both trees are walked together. Two balls are
    followed only if their centers are no further apart than both radii and the distance that belongs to ``cosine``,
    and no further down than to where that distance spans both. For ``a is b``, each pair of balls comes once.
    """
    reach = distances(np.array(cosine))
    top = [a]
    work = [(top, top if a is b else [b])]
    while work:
        left, right = work.pop()
        gaps = distances(vectors[[x.center for x in left]] @ vectors[[x.center for x in right]].T)
        spans = np.array([x.radius for x in left])[:, None] + np.array([x.radius for x in right])
        follow = gaps <= spans + reach + SLACK
        for i, j in zip(*np.nonzero(np.triu(follow) if left is right else follow)):
            a, b, linked = left[i], right[j], gaps[i, j] + spans[i, j] <= reach - SLACK
            if linked or not (a.below or b.below):
                yield a, b, linked
            else:
                work.append((a.below or [a], b.below or [b]))


def linked_tiles(vectors: np.ndarray, low: np.ndarray, a: np.ndarray, b: np.ndarray, cosine: float, tile: int = 512):
    """Yields ``(i, j, linked)``: parts of the rows ``a`` and ``b``, and which of their pairs have at least this cosine.

    ``low`` has the vectors in single precision, which is enough to pass over parts without any link. For
    ``a is b``, each pair of different rows comes once.
    """
    surely_less = cosine - (low.shape[1] + 4) * np.finfo(np.float32).eps
    for x in range(0, len(a), tile):
        i = a[x : x + tile]
        for y in range(x if a is b else 0, len(b), tile):
            j = b[y : y + tile]
            near = low[i] @ low[j].T
            if a is b and x == y:
                near = np.triu(near, 1)
            if near.max() >= surely_less:
                linked = vectors[i] @ vectors[j].T >= cosine
                linked = np.triu(linked, 1) if a is b and x == y else linked
                if linked.any():
                    yield i, j, linked


def pair_links(rows: pd.DataFrame, cosine: float) -> pd.DataFrame:
    """Links among the residents of a region, and between them and its guests.

    Residents marked ``counted`` are linked with each other here; where a region meets several sets of guests, that
    is so for one set only. Returns for each linked vector how many vectors it is linked to here and one vector of
    its group, which together join all linked vectors.
    """
    vectors, copies = unit_vectors(rows["vector"]), rows["copies"].to_numpy(np.float64)
    low = vectors.astype(np.float32)
    links, labels = np.zeros(len(rows)), np.arange(len(rows))
    residents, guests = np.flatnonzero(~rows["guest"]), np.flatnonzero(rows["guest"])
    meetings = []
    if len(residents):
        tree = cover_tree(vectors, residents, 32)
        meetings = ([tree] if rows["counted"].any() else []) + ([cover_tree(vectors, guests, 32)] if len(guests) else [])
    for other in meetings:
        for a, b, all_linked in balls_in_reach(vectors, tree, other, cosine):
            if all_linked:
                links[a.rows] += copies[b.rows].sum()
                if a is b:
                    links[a.rows] -= copies[a.rows]
                else:
                    links[b.rows] += copies[a.rows].sum()
                both = np.concatenate([a.rows, b.rows])
                labels = merge_linked(labels, both[:1].repeat(len(both)), both)
                continue
            for i, j, linked in linked_tiles(vectors, low, a.rows, b.rows, cosine):
                links[i] += linked @ copies[j]
                links[j] += copies[i] @ linked
                x, y = np.nonzero(linked & (labels[i][:, None] != labels[j]))
                labels = merge_linked(labels, i[x], j[y])
    linked = np.flatnonzero(links)
    ids = rows["class_id"].to_numpy()
    return pd.DataFrame({"class_id": ids[linked], "links": links[linked].astype(np.int64), "joined": ids[labels[linked]]})


def regions_in_reach(vectors: np.ndarray, ball: np.ndarray, balls: pd.DataFrame, cosine: float) -> np.ndarray:
    """For each vector and ball, whether the ball may hold vectors with at least this cosine to the vector.

    A linked vector lies within the ball's radius of its center, and no closer to the center of the vector's own
    ball than to that of its own.
    """
    reach = distances(np.array(cosine)) + SLACK
    gaps = distances(vectors @ unit_vectors(balls["center"]).T)
    place = np.searchsorted(balls["ball"].to_numpy(), ball)
    own = gaps[np.arange(len(gaps)), place]
    return gaps <= np.minimum(balls["radius"].to_numpy()[None, :], own[:, None] + reach) + reach


def place_vectors(classes: DataFrame, cosine: float, block: int, centers: int) -> DataFrame:
    """The region where each vector lives and the ``guest_of`` regions before it that may hold vectors linked to it.

    ``classes`` holds vectors with their ``kind`` and its number of ``members``. A kind of up to ``block`` vectors is
    one region. In a larger kind, a cover tree over one vector in 16, and at most ``centers``, gives balls in nested
    order. Every vector joins the ball with the nearest center, and the balls' exact radii are measured. Regions of
    ``block`` vectors then follow that order; a ball may span several. All steps work on chunks of a kind, so a large
    one is spread over tasks.
    """
    numbers = classes.schema["vector"].dataType.simpleString()
    whole = classes.where(F.col("members") <= block)
    chunks = F.ceil(F.col("members") / min(4 * block, 8192)).cast("int")
    crowd = classes.where(F.col("members") > block).withColumn("chunk", F.pmod(F.xxhash64("class_id"), chunks).cast("int"))

    first = Window.partitionBy("kind").orderBy(F.xxhash64("class_id", F.lit("center")), "class_id")
    sample = crowd.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= centers)
    sample = sample.where(F.col("rank") <= F.ceil(F.col("members") / 16))

    def order_centers(rows: pd.DataFrame) -> pd.DataFrame:
        vectors = unit_vectors(rows["vector"])
        ordered = rows.iloc[nested_order(cover_tree(vectors, np.arange(len(rows))))]
        return pd.DataFrame({
            "kind": ordered["kind"], "ball": np.arange(len(rows)), "center": ordered["vector"], "members": ordered["members"],
        })

    balls = stored(
        sample.select("kind", "vector", "members").groupBy("kind")
        .applyInPandas(order_centers, f"kind bigint, ball int, center {numbers}, members bigint"),
        "vector-balls",
    )
    spread = lambda found: found.withColumn("chunk", F.explode(F.sequence(F.lit(0), chunks - 1))).groupBy("kind", "chunk")

    def nearest(rows: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        cosines = unit_vectors(rows["vector"]) @ unit_vectors(found["center"]).T
        best = cosines.argmax(axis=1)
        return rows.drop(columns="members").assign(
            ball=found["ball"].to_numpy()[best], gap=distances(cosines[np.arange(len(rows)), best])
        )

    columns = f"kind bigint, class_id bigint, vector {numbers}, copies bigint"
    joined = stored(
        crowd.select("kind", "class_id", "vector", "copies", "chunk", "members").groupBy("kind", "chunk")
        .cogroup(spread(balls)).applyInPandas(nearest, f"{columns}, chunk int, ball int, gap double"),
        "vectors-in-balls",
    )
    filled = joined.groupBy("kind", "ball").agg(F.max("gap").alias("radius"), F.count(F.lit(1)).alias("size"))
    before = Window.partitionBy("kind").orderBy("ball")
    filled = balls.join(filled, ["kind", "ball"]).withColumn("end", F.sum("size").over(before)).checkpoint()

    def visit(rows: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        found = found.sort_values("ball")
        ball, ids = rows["ball"].to_numpy(), rows["class_id"].to_numpy()
        sizes, ends = found["size"].to_numpy(), found["end"].to_numpy()
        starts = np.arange(0, ends[-1], block)
        place = np.searchsorted(found["ball"].to_numpy(), ball)
        region = (ends[place] - 1 - ids % sizes[place]) // block
        near = regions_in_reach(unit_vectors(rows["vector"]), ball, found, cosine)
        seen = np.pad(near.cumsum(axis=1, dtype=np.int32), ((0, 0), (1, 0)))
        first, last = np.searchsorted(ends, starts, "right"), np.searchsorted(ends - sizes, starts + block)
        guest_of = [np.flatnonzero(seen[i, last[:r]] > seen[i, first[:r]]) for i, r in enumerate(region)]
        return rows[["kind", "class_id", "vector", "copies"]].assign(region=region, guest_of=guest_of)

    placed = joined.groupBy("kind", "chunk").cogroup(spread(filled)).applyInPandas(
        visit, f"{columns}, region int, guest_of array<int>"
    )
    alone = whole.select(
        "kind", "class_id", "vector", "copies", F.lit(0).alias("region"), F.array().cast("array<int>").alias("guest_of")
    )
    return stored(placed.unionByName(alone), "vector-regions")


def link_vectors(
    table: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    cosine: float = 0.93,
    block: int = 8192,
    centers: int = 1024,
) -> DataFrame:
    """Every vector's number of links and its group among the vectors of its label.

    Vectors of the same label are linked if their cosine in double precision is at least ``cosine``. Returns the key,
    ``n_links``, ``component_id`` (smallest key reachable over links, the own key included) and ``kept`` (whether that
    is the own key). Vectors that are NULL, all zero or hold a NULL or non-finite number, and those without a label,
    have no links; vectors of different lengths are never linked.

    Equal vectors are compared once and counted as often as they occur. A large label is cut into regions of about
    ``block`` vectors along the upper levels of a cover tree, which are built from at most ``centers`` vectors. A
    vector is sent only to regions that can hold a vector linked to it. A task holds one region and about as many of
    its guests, and walks the lower levels of both. Balls that are too small to cut further are compared by matrix
    products.
    """
    usable = F.col("label").isNotNull() & F.coalesce(
        F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("vector", lambda x: x != 0),
        F.lit(False),
    )
    rows = table.select(F.col(key).alias("key"), F.col(vector).alias("vector"), F.col(label).alias("label"))
    rows = rows.withColumn("usable", usable)
    classes = stored(
        rows.where("usable").groupBy("label", "vector").agg(F.count(F.lit(1)).alias("copies"), F.min("key").alias("first_key"))
        .withColumn("class_id", F.monotonically_increasing_id()),
        "vector-classes",
    )
    same_kind = ["label", F.size("vector").alias("width")]
    kinds = classes.groupBy(*same_kind).agg(F.min("class_id").alias("kind"), F.count(F.lit(1)).alias("members")).checkpoint()
    kinds = F.broadcast(kinds) if kinds.count() < 10_000 else kinds
    placed = place_vectors(
        classes.withColumn("width", F.size("vector")).join(kinds, ["label", "width"]).drop("label", "width", "first_key"),
        cosine, block, centers,
    )
    guests = placed.withColumn("region", F.explode("guest_of")).select(
        "kind", "region", "class_id", "vector", "copies", F.lit(True).alias("guest")
    )
    sets = guests.groupBy("kind", "region").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("sets")).checkpoint()
    sets = F.broadcast(sets) if sets.count() < 100_000 else sets
    guests = guests.join(sets, ["kind", "region"]).withColumn("set", F.pmod(F.xxhash64("class_id"), "sets").cast("int"))
    residents = placed.join(sets, ["kind", "region"], "left").select(
        "kind", "region", "class_id", "vector", "copies", F.lit(False).alias("guest"),
        F.explode(F.sequence(F.lit(0), F.coalesce("sets", F.lit(1)) - 1)).alias("set"),
    )
    meetings = residents.unionByName(guests.drop("sets")).withColumn("counted", F.col("set") == 0)
    found = stored(
        meetings.groupBy("kind", "region", "set").applyInPandas(
            lambda group: pair_links(group, cosine), "class_id bigint, links bigint, joined bigint"
        ),
        "vector-links",
    )
    totals = found.groupBy("class_id").agg(F.sum("links").alias("links"))
    groups = connected_components(found, "class_id", "joined").withColumnRenamed("node", "class_id")
    grouped = classes.join(totals, "class_id", "left").join(groups, "class_id", "left").select(
        "class_id", "copies", "first_key", F.coalesce("links", F.lit(0)).alias("links"),
        F.coalesce("component", "class_id").alias("component"),
    ).checkpoint()
    named = grouped.groupBy("component").agg(F.min("first_key").alias("component_id"))
    known = grouped.join(named, "component").select(
        "class_id", (F.col("links") + F.col("copies") - 1).alias("n_links"), "component_id"
    )
    # Sorting by a hash before the vector saves comparing vectors number by number.
    by_vector = ["hash", "label", "vector", "usable"]
    hashed = lambda found: found.withColumn("hash", F.xxhash64("label", "vector"))
    members = hashed(classes.select("class_id", "label", "vector", F.lit(True).alias("usable")))
    rows = hashed(rows).join(members, by_vector, "left").select("key", "class_id")
    return rows.join(known, "class_id", "left").select(
        F.col("key").alias(key),
        F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        F.coalesce("component_id", "key").alias("component_id"),
        F.coalesce(F.col("key") == F.coalesce("component_id", "key"), F.lit(True)).alias("kept"),
    )
