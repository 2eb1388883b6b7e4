"""A quality score learned from trusted good documents and unlabelled text."""

from __future__ import annotations

from dataclasses import dataclass, field, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from critiq.session import stored

BINS = 12
STEPS = 20


def traits(text: Column, words: Column) -> dict[str, Column]:
    """What a text looks like, as numbers that do not depend on its language."""
    n = F.size(words) + F.lit(1)
    chars = F.length(text) + F.lit(1)
    lines = F.split(text, "\n")
    follower = F.slice(words, F.lit(2), F.size(words))
    repeats = F.zip_with(words, follower, lambda a, b: F.when(a == b, F.lit(1)))
    per = lambda pattern, total: F.regexp_count(text, F.lit(pattern)) / total
    return {
        "length": F.ln(n),
        "distinct_words": F.size(F.array_distinct(words)) / n * F.sqrt(n),
        "echoes": F.size(F.array_compact(repeats)) / n,
        "symbols": per(r"[#*$%&|<>{}=_~^]", n),
        "capitals": per(r"\p{Lu}", chars),
        "digits": per(r"[0-9]", chars),
        "shouts": per(r"[!?]", n),
        "stops": per(r"[.,;:]", n),
        "word_length": chars / n,
        "line_length": n / F.size(lines),
        "distinct_lines": F.size(F.array_distinct(lines)) / F.size(lines),
    }


@dataclass
class QualityModel:
    """Weights of a sum over binned traits; trait ``k`` in bin ``b`` has weight ``k * BINS + b + 1``."""

    edges: dict[str, list[float]]
    weights: list[float]
    curve: list[float] = field(default_factory=lambda: [i / STEPS for i in range(STEPS + 1)])

    def place(self) -> Column:
        """The weighted sum, from -1 (bad) to 1 (good), as a position from 0 to ``STEPS`` on the curve."""
        weights = F.array(*map(F.lit, self.weights))
        total = F.aggregate(bins(self.edges), F.lit(0.0), lambda acc, b: acc + F.get(weights, b))
        return F.greatest(F.lit(0.0), F.least(F.lit(1.0), (total + 1) / 2)) * STEPS

    def score(self, place: Column) -> Column:
        """The estimated probability that a document at this place is good, read off the curve."""
        curve, step = F.array(*map(F.lit, self.curve)), F.least(F.floor(place), F.lit(STEPS - 1)).cast("int")
        low, high = F.get(curve, step), F.get(curve, step + 1)
        return low + (high - low) * (place - step)


def bins(edges: dict[str, list[float]]) -> Column:
    """The positions of a row's non-zero inputs: the constant one and one bin per trait."""
    found = [F.lit(0)]
    for k, (name, cuts) in enumerate(edges.items()):
        above = sum((F.col(name) > F.lit(cut)).cast("int") for cut in cuts) if cuts else F.lit(0)
        found.append(above + F.lit(k * BINS + 1))
    return F.array(*found)


def non_negative_fit(
    positive: np.ndarray, unlabelled: np.ndarray, prior: float, ridge: float
) -> np.ndarray:
    """Weights with the least non-negative positive-unlabelled risk, under the squared loss.

    Both arguments are second-moment matrices of the inputs, whose first input is always 1. With
    ``l(z, y) = (z - y)^2 / 4`` the risk is ``prior * E_p l(z, 1) + max(0, bad)``, and
    ``bad = E_u l(z, -1) - prior * E_p l(z, -1)`` estimates the loss on bad documents, which cannot be below zero. Where
    the minimum without the bound has ``bad < 0``, the least risk lies on the boundary ``bad = 0``. There the weights
    minimise the first part plus ``share`` times the second for some share from 0 to 1, which bisection finds.
    """
    free = ridge * np.eye(len(unlabelled))
    free[0, 0] = 1e-9

    def weights(share: float) -> np.ndarray:
        moments = share * unlabelled + (1 - share) * prior * positive
        return np.linalg.solve(moments + free, (1 + share) * prior * positive[0] - share * unlabelled[0])

    def bad(w: np.ndarray) -> float:
        loss = lambda moments: (w @ moments @ w + 2 * w @ moments[0] + 1) / 4
        return loss(unlabelled) - prior * loss(positive)

    if bad(weights(1.0)) >= 0:
        return weights(1.0)
    low, high = 0.0, 1.0
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (middle, high) if bad(weights(middle)) >= 0 else (low, middle)
    return weights(low)


def estimated_prior(counts: dict[int, tuple[int, int]], least: float = 0.5) -> float:
    """The share of good documents, from trusted and unlabelled ones at each place of the curve.

    Good documents lie among the unlabelled ones as the trusted ones lie, so no part of the curve can hold fewer
    unlabelled documents than ``prior`` times the trusted share of that part. The upper part in which bad documents are
    rarest therefore gives the prior. Parts with under ``least`` of the trusted documents are too small to tell.
    """
    trusted, unlabelled = (sum(c[k] for c in counts.values()) for k in (0, 1))
    shares, p, u = [1.0], 0, 0
    for place in sorted(counts, reverse=True):
        p, u = p + counts[place][0], u + counts[place][1]
        if p >= least * trusted:
            shares.append((u / unlabelled) / (p / trusted))
    return min(shares)


def fit(seen: DataFrame, class_prior: float | None) -> QualityModel:
    """Learns from rows with traits and the flag ``trusted``; all rows serve as unlabelled text.

    Cut points and moments are taken over all rows. Inputs are 0 or 1, so the moments are counts of bins
    that occur together, and the driver gets as many numbers as there are pairs of bins. Without a
    ``class_prior``, a first fit that takes half of the documents as good puts them in order, the prior is estimated from
    that order, and the model is fitted again with it. Few trusted documents call for smaller weights: the ridge penalty
    falls with their number.
    """
    names = [c for c in seen.columns if c != "trusted"]
    shares = [i / BINS for i in range(1, BINS)]
    quantiles = seen.agg(*[F.percentile_approx(c, shares, 1000).alias(c) for c in names]).first()
    edges = {c: sorted(set(quantiles[c] or [])) for c in names}
    pair = F.explode(F.flatten(F.transform("b", lambda i: F.transform("b", lambda j: i * 10_000 + j))))
    counts = (
        seen.select("trusted", bins(edges).alias("b")).select("trusted", pair.alias("pair"))
        .groupBy("pair").agg(F.count_if("trusted").alias("p"), F.count(F.lit(1)).alias("u")).collect()
    )
    size = len(names) * BINS + 1
    positive, unlabelled = np.zeros((size, size)), np.zeros((size, size))
    for row in counts:
        at = divmod(row["pair"], 10_000)
        positive[at], unlabelled[at] = row["p"], row["u"]
    if not positive[0, 0]:
        return QualityModel(edges, [2 * (0.5 if class_prior is None else class_prior) - 1] + [0.0] * (size - 1))
    ridge = size / (10 * positive[0, 0])
    positive, unlabelled = positive / positive[0, 0], unlabelled / unlabelled[0, 0]

    def placed(prior: float) -> tuple[QualityModel, dict[int, tuple[int, int]]]:
        model = QualityModel(edges, non_negative_fit(positive, unlabelled, prior, ridge).tolist())
        found = seen.groupBy(F.round(model.place()).cast("int").alias("place")).agg(
            F.count_if("trusted").alias("p"), F.count(F.lit(1)).alias("u"))
        return model, {r["place"]: (r["p"], r["u"]) for r in found.collect()}

    if class_prior is None:
        class_prior = estimated_prior(placed(0.5)[1])
    model, at_place = placed(class_prior)
    return replace(model, curve=rising_curve(at_place, class_prior))


def rising_curve(counts: dict[int, tuple[int, int]], prior: float) -> list[float]:
    """The share of good documents at each place, from how many trusted and how many unlabelled ones lie there.

    The share is ``prior`` times the ratio of the two densities. Neighbouring places are pooled until shares rise.
    """
    trusted, unlabelled = (sum(c[k] for c in counts.values()) for k in (0, 1))
    pools: list[list[float]] = []
    for place in range(STEPS + 1):
        p, u = counts.get(place, (0, 0))
        pools.append([p / trusted * prior, u / unlabelled, 1])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            pools[-2:] = [[a + b for a, b in zip(*pools[-2:])]]
    return [min(1.0, p / u) if u else 1.0 for p, u, size in pools for _ in range(size)]


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    threshold: float = 0.3,
    class_prior: float | None = None,
) -> DataFrame:
    """``docs`` without ``text``, with ``held_out``, ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on).

    Rows labelled 1 are the trusted positives; everything else counts as unlabelled. Rows whose key has a
    CRC-32 divisible by 5 are held out: neither their labels nor their texts are learned from. Without
    ``class_prior``, the share of good documents in ``docs`` is estimated from the trusted and the unlabelled ones; bad
    documents need no labels. It is taken as a half where nothing is trusted. Texts that are NULL count as empty and get a score like any other; with several labels for
    a key the smallest counts. Texts are read once, and all later steps use their stored traits. Columns of the result's names in ``docs`` are replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    kept = [c for c in docs.columns if c.lower() not in ("held_out", "score", "predicted", text.lower())]
    worded = docs.withColumn("_words", F.array_remove(F.split(body, r"[\x20\x09-\x0D]+"), ""))
    named = {f"_{name}": value for name, value in traits(body, F.col("_words")).items()}
    held_out = F.coalesce(F.crc32(F.col(key).cast("string")) % 5 == 0, F.lit(False))
    measured = stored(worded.select(*kept, held_out.alias("held_out"), *[v.alias(k) for k, v in named.items()]), "traits")
    usable = labels.select(F.col(key).alias("_key"), F.col(label).alias("_label")).where(
        F.col("_label").isNotNull() & (F.crc32(F.col("_key").cast("string")) % 5 != 0)
    ).groupBy("_key").agg(F.min("_label").alias("_label"))
    learned_from = measured.where("not held_out").select(F.col(key).alias("_doc"), *named)
    seen = learned_from.join(usable, F.col("_doc") == F.col("_key"), "left")
    model = fit(seen.select(*named, F.coalesce(F.col("_label") == 1, F.lit(False)).alias("trusted")), class_prior)
    scored = measured.withColumn("_place", model.place()).withColumn("score", model.score(F.col("_place")))
    return scored.select(*kept, "held_out", "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
