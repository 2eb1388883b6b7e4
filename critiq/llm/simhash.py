"""Near-duplicate documents by SimHash fingerprints and a Gray-order index."""

from __future__ import annotations

from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from critiq.llm.tables import merge_linked, with_results
from critiq.operators.components import connected_components
from critiq.session import stored

FANOUT = 16
PAIRS_AT_ONCE = 1 << 20
SIZED_FROM = 64


def fingerprint(text: str | None, shingle: int) -> int:
    """The 64-bit SimHash of a text's ``shingle``-word runs, as a signed integer.

    Upper-case A-Z count as lower case and words end at ASCII white space. A
    text with fewer words is one run; one without words has fingerprint 0. A
    bit is set if it is set in over half of the runs' XXH64 hashes.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    width = min(shingle, len(words))
    runs = map(b" ".join, zip(*(words[i:] for i in range(width))))
    count = len(words) - width + 1
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=42), runs), np.uint64, count)
    ones = np.zeros(64, np.int64)
    for start in range(0, count, 1 << 16):
        block = hashes[start : start + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view(np.int64)[0])


def with_fingerprints(docs: DataFrame, text: str = "text", shingle: int = 4) -> DataFrame:
    """``docs`` with the column ``fingerprint`` (bigint)."""
    return with_results(
        docs, text, "fingerprint bigint", lambda: lambda texts: [[fingerprint(t, shingle) for t in texts]]
    )


def _gray_rank(codes: np.ndarray) -> np.ndarray:
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def link_codes(codes: np.ndarray, groups: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all codes of a group lying within ``distance`` bits of each other.

    Codes are sorted by Gray rank within their group. Every 16 neighbours form
    a node that keeps the bits they all share, 16 nodes form an upper node, and
    so on up to one node per group. From the top, pairs of nodes whose shared
    bits already differ in more than ``distance`` places are dropped with all
    codes below them, and so are pairs whose codes are all joined already. The
    result holds one link per joined code instead of all pairs.
    """
    if not len(codes):
        return codes, codes
    order = np.lexsort((_gray_rank(codes), groups))
    codes, groups = codes[order], groups[order]
    # Per level: bits set in all codes, bits set in any, first child of each node, owning group.
    levels = [(codes, codes, None, groups)]
    while True:
        every, some, _, owner = levels[-1]
        first = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
        if len(first) == len(owner):
            break
        place = np.arange(len(owner)) - np.repeat(first, np.diff(np.r_[first, len(owner)]))
        starts = np.flatnonzero(place % FANOUT == 0)
        levels.append(
            (np.bitwise_and.reduceat(every, starts), np.bitwise_or.reduceat(some, starts), starts, owner[starts])
        )
    labels = np.arange(len(codes))
    top = np.arange(len(levels[-1][0]))
    work = [(len(levels) - 1, top, top)]
    while work:
        level, a, b = work.pop()
        if len(a) > PAIRS_AT_ONCE // FANOUT**2 and level:
            half = len(a) // 2
            work += [(level, a[half:], b[half:]), (level, a[:half], b[:half])]
            continue
        if level == 0:
            labels = merge_linked(labels, a, b)
            continue
        low, high = _label_range(labels, levels, level)
        open_ = ~((low[a] == high[a]) & (low[b] == high[b]) & (low[a] == low[b]))
        a, b = _children(levels, level, a[open_], b[open_])
        every, some = levels[level - 1][:2]
        differ = (every[a] & ~some[b]) | (every[b] & ~some[a])
        near = np.bitwise_count(differ) <= distance
        if near.any():
            work.append((level - 1, a[near], b[near]))
    joined = np.flatnonzero(labels != np.arange(len(codes)))
    return codes[joined], codes[labels[joined]]


def _label_range(labels: np.ndarray, levels: list, level: int) -> tuple[np.ndarray, np.ndarray]:
    low = high = labels
    for _, _, starts, _ in levels[1 : level + 1]:
        low, high = np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts)
    return low, high


def _children(levels: list, level: int, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of a child of ``a[k]`` and a child of ``b[k]``, each pair once."""
    starts = levels[level][2]
    sizes = np.diff(np.r_[starts, len(levels[level - 1][0])])
    counts = sizes[a] * sizes[b]
    pair = np.repeat(np.arange(len(a)), counts)
    nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    left = starts[a[pair]] + nth // sizes[b[pair]]
    right = starts[b[pair]] + nth % sizes[b[pair]]
    # Within one node, a pair of children is taken in one order only; a code is never paired with itself.
    once = (a[pair] != b[pair]) | ((left < right) if level == 1 else (left <= right))
    return left[once], right[once]


def near_codes(codes: DataFrame, distance: int = 4, group_limit: int = 200_000) -> DataFrame:
    """Links ``(a, b)`` between distinct fingerprints that join all pairs within ``distance`` bits.

    Fingerprints are cut into ``distance + 3`` blocks. Two within ``distance``
    bits agree on three whole blocks at least, so each goes to one group per choice
    of three blocks and meets all its neighbours there. Groups are then searched by
    :func:`link_codes`. One with over ``group_limit`` codes is cut into parts and every two
    parts meet in a group of their own. Group sizes are estimated from one fingerprint in
    ``SIZED_FROM``; they decide only how the work is spread, not which links are found.
    """
    ends = np.linspace(0, 64, distance + 4).astype(int).tolist()
    blocks = [((1 << high) - (1 << low)) for low, high in zip(ends, ends[1:])]
    masks = [sum(kept) for kept in combinations(blocks, 3)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.array(*[
        F.struct(F.lit(i).alias("masked"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("shared"))
        for i, m in enumerate(signed)
    ])
    dealt = codes.select("fingerprint", F.explode(keys).alias("key")).select("fingerprint", "key.*")
    seen = dealt.where(F.pmod(F.xxhash64("fingerprint"), F.lit(SIZED_FROM)) == 0).groupBy("masked", "shared").count()
    parts = F.ceil(F.col("count") * SIZED_FROM / group_limit).cast("int")
    large = stored(seen.select("masked", "shared", parts.alias("parts")).where("parts > 1"), "large-groups")
    dealt = dealt.join(large, ["masked", "shared"], "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    own = F.pmod(F.hash("fingerprint"), F.col("parts"))
    dealt = dealt.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    pair = F.least("own", "other") * F.col("parts") + F.greatest("own", "other")
    dealt = dealt.select("fingerprint", F.xxhash64("masked", "shared", pair).alias("group"))
    tasks = max(codes.sparkSession.sparkContext.defaultParallelism, codes.count() * len(masks) // 2_000_000 + 1)

    def search(batches):
        held = [(b.column("fingerprint").to_numpy(), b.column("group").to_numpy()) for b in batches]
        if not held:
            return
        fingerprints, groups = (np.concatenate(part) for part in zip(*held))
        a, b = link_codes(*_shared_groups(fingerprints.view(np.uint64), groups), distance)
        yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    return dealt.repartition(tasks, "group").mapInArrow(search, "a bigint, b bigint")


def _shared_groups(codes: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Without the codes that are alone in their group."""
    order = np.argsort(groups, kind="stable")
    codes, groups = codes[order], groups[order]
    same = groups[1:] == groups[:-1]
    shared = np.r_[same, False] | np.r_[False, same]
    return codes[shared], groups[shared]


def near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 4, distance: int = 4
) -> DataFrame:
    """``docs`` without ``text``, with ``fingerprint`` and ``component_id``.

    Documents whose fingerprints differ in ``distance`` bits or fewer are
    linked; ``component_id`` is the smallest key reachable over links, a
    document's own key included. Equal texts share a fingerprint and are
    searched once. Texts without words have fingerprint 0 and are linked like
    any other. A NULL key never names a component unless all its keys are NULL.
    """
    marked = stored(with_fingerprints(docs.drop("fingerprint", "component_id"), text, shingle).drop(text), "simhash")
    codes = stored(marked.groupBy("fingerprint").agg(F.min(key).alias("first_key")), "simhash-codes")
    groups = connected_components(near_codes(codes, distance), "a", "b").withColumnRenamed("node", "fingerprint")
    grouped = codes.join(groups, "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    ).checkpoint()
    named = grouped.groupBy("component").agg(F.min("first_key").alias("component_id")).checkpoint()
    ids = grouped.join(named, "component").select("fingerprint", "component_id").checkpoint()
    return marked.join(ids, "fingerprint")
