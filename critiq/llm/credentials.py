"""Finding credentials in texts by known patterns and by learned formats."""

from __future__ import annotations

import hashlib
import math
import re
from bisect import bisect_left
from collections import Counter
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from critiq.llm.tables import with_results

#: Kind, pattern, group holding the credential, and its least length.
PATTERNS = [
    ("assign", re.compile(
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 8),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    ("hex", re.compile(r"[0-9a-f]+"), 0, 32),
]
#: Each kind's pattern can only match a text in which this one does.
HINTS = {
    "assign": re.compile(r"[:=]"),
    "access": re.compile("AKIA"),
    "hex": re.compile(r"[0-9a-f]{32}"),
}
#: A run with letters and digits that a learned format may fit. ``=`` counts only as padding at its end, so that the
#: value in ``name=value`` stands alone.
CANDIDATE = (
    r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[0-9+/_-]*[A-Za-z])[A-Za-z0-9+/_-]{%d,}"
    r"(?:={1,2}(?![A-Za-z0-9+/_=-]))?"
)
RUNS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|[0-9]+")
LEARNED = "format"
LONGEST_EXAMPLE = 256


def pattern_matches(text: str) -> list[tuple[int, int, str, str]]:
    """``(start, end, kind, credential)`` of the known patterns, by start and then kind as listed."""
    found = []
    for order, (kind, pattern, group, least) in enumerate(PATTERNS):
        if HINTS[kind].search(text):
            found += [
                (m.start(), order, m.end(), kind, m[group])
                for m in pattern.finditer(text) if len(m[group]) >= least
            ]
    return [(start, end, kind, value) for start, _, end, kind, value in sorted(found)]


class FormatAutomaton:
    """A probabilistic automaton for the format of some credentials.

    The credentials are laid out as a prefix tree with a count per state and character. States are visited breadth
    first; each is merged, with all below it, into the first earlier state whose continuations are statistically
    compatible, by Hoeffding's bound at level ``alpha``. Fixed prefixes stay chains of states, and random parts
    fold into loops that accept any length.
    """

    def __init__(self, examples: list[str], alpha: float = 0.05):
        self.bound = math.sqrt(0.5 * math.log(2 / alpha))
        self.seen, self.ends, self.next = [0], [0], [{}]
        self.taken: list[Counter] = [Counter()]
        for example in examples:
            self._add(example)
        self._merge_states()
        scores = sorted(map(self.score, examples))
        self.least = scores[len(scores) // 50]
        self.shortest = min(20, *map(len, examples))

    def _add(self, example: str) -> None:
        state = 0
        for char in example:
            self.seen[state] += 1
            self.taken[state][char] += 1
            if char not in self.next[state]:
                self.next[state][char] = len(self.seen)
                self.seen.append(0), self.ends.append(0), self.next.append({}), self.taken.append(Counter())
            state = self.next[state][char]
        self.seen[state] += 1
        self.ends[state] += 1

    def _merge_states(self) -> None:
        settled = [0]
        edges = lambda: ((s, c) for s in settled for c in sorted(self.next[s]) if self.next[s][c] not in settled)
        while edge := next(edges(), None):
            origin, char = edge
            state = self.next[origin][char]
            match = next((s for s in settled if self._compatible(s, state)), None)
            if match is None:
                settled.append(state)
            else:
                self.next[origin][char] = match
                self._fold(match, state)

    def _compatible(self, a: int, b: int) -> bool:
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            n, m = self.seen[a], self.seen[b]
            allowed = self.bound * (1 / math.sqrt(n) + 1 / math.sqrt(m))
            if abs(self.ends[a] / n - self.ends[b] / m) > allowed:
                return False
            for char in self.taken[a].keys() | self.taken[b].keys():
                if abs(self.taken[a][char] / n - self.taken[b][char] / m) > allowed:
                    return False
            pairs += [(self.next[a][c], below) for c, below in self.next[b].items() if c in self.next[a]]
        return True

    def _fold(self, into: int, state: int) -> None:
        """Adds the tree below ``state`` to the states reached from ``into``."""
        pairs = [(into, state)]
        while pairs:
            a, b = pairs.pop()
            self.seen[a] += self.seen[b]
            self.ends[a] += self.ends[b]
            self.taken[a] += self.taken[b]
            for char, below in self.next[b].items():
                if char in self.next[a]:
                    pairs.append((self.next[a][char], below))
                else:
                    self.next[a][char] = below

    def score(self, text: str) -> float:
        """Mean log-likelihood of a character; minus infinity if the format rules the text out."""
        state, total = 0, 0.0
        for char in text:
            if char not in self.next[state]:
                return -math.inf
            total += math.log(self.taken[state][char] / self.seen[state])
            state = self.next[state][char]
        return total / max(len(text), 1) if self.ends[state] else -math.inf

    def accepts(self, text: str) -> bool:
        """Whether ``text`` is as likely as all but the least likely fiftieth of the examples.

        It must have 20 characters, or as many as the shortest example if that has fewer.
        """
        return len(text) >= self.shortest and self.score(text) >= self.least


def learn_formats(docs: DataFrame, text: str, examples: int) -> list[FormatAutomaton]:
    """One automaton per kind, from credentials that the known patterns label.

    Up to ``examples`` different credentials of each kind are learned from, those that come first in hash order, so
    that the choice does not depend on how the table is dealt out. Longer ones than ``LONGEST_EXAMPLE`` are left out.
    """

    def offer(texts):
        found = [{f"{kind}:{secret}" for _, _, kind, secret in pattern_matches(value or "")
                  if len(secret) <= LONGEST_EXAMPLE} for value in texts]
        return [list(map(list, found))]

    offers = with_results(docs.select(text), text, "offers array<string>", lambda: offer).select(
        F.explode("offers").alias("offer")).distinct()
    ranked = offers.withColumns({"kind": F.substring_index("offer", ":", 1), "hash": F.xxhash64("offer")})
    # The first ones of every part hold the first ones of all.
    for keys in (["kind", F.col("hash") % 64], ["kind"]):
        order = Window.partitionBy(*keys).orderBy("hash", "offer")
        ranked = ranked.withColumn("place", F.row_number().over(order)).where(F.col("place") <= examples)
    by_kind: dict[str, list[str]] = {}
    for row in ranked.orderBy("kind", "place").select("offer").collect():
        kind, secret = row["offer"].split(":", 1)
        by_kind.setdefault(kind, []).append(secret)
    return [FormatAutomaton(found) for _, found in sorted(by_kind.items()) if len(found) >= 10]


def reads_as_words(text: str) -> bool:
    """Whether a short text is words and numbers, such as ``covid2019``: its runs of one kind have three characters or more.

    A format of random letters and digits cannot tell these from short credentials.
    """
    runs = RUNS.findall(text)
    return len(text) < 20 and sum(map(len, runs)) >= 3 * len(runs)


def all_spans(text: str, formats: list[FormatAutomaton]) -> tuple[list, list]:
    """The spans ``(start, end, kind)`` of known patterns, and those with the learned formats' added."""
    base = [(start, end, kind) for start, end, kind, _ in pattern_matches(text)]
    if not formats:
        return base, base
    candidates = re.compile(CANDIDATE % max(1, min(f.shortest for f in formats) - 2))
    starts = [start for start, _, _ in base]
    reached = [0, *accumulate((end for _, end, _ in base), max)]
    added = [
        (m.start(), m.end(), LEARNED) for m in candidates.finditer(text)
        if reached[bisect_left(starts, m.end())] <= m.start()
        and not reads_as_words(m[0]) and any(f.accepts(m[0]) for f in formats)
    ]
    return base, sorted(base + added, key=lambda span: span[0]) if added else base


def spelled(spans: list[tuple[int, int, str]]) -> str:
    """Spans as ``kind:start:end``, comma-joined."""
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def redacted(text: str, spans: list[tuple[int, int, str]], mark: str) -> str:
    """``text`` with every span, or run of overlapping spans, replaced by ``mark``."""
    parts, done = [], 0
    for start, end, _ in spans:
        if start >= done:
            parts += [text[done:start], mark]
        done = max(done, end)
    return "".join(parts) + text[done:]


def scan_credentials(
    docs: DataFrame, text: str = "text", examples: int = 1500, mark: str = "[credential]"
) -> DataFrame:
    """``docs`` with the credentials found in their texts.

    Adds ``n_assign``, ``n_access`` and ``n_hex`` (matches per known pattern), ``base_sha256`` (digest of their
    spans), ``spans`` (all spans, those of learned formats as kind ``format``) and ``safe_text`` (the text with all
    spans replaced by ``mark``). Spans count code points, end exclusive. A NULL text counts as empty; its
    ``safe_text`` is NULL. Columns of these names are replaced.
    """
    formats = learn_formats(docs, text, examples)

    def scan(value: str | None) -> tuple:
        base, spans = all_spans(value or "", formats)
        kinds = Counter(kind for _, _, kind in base)
        digest = hashlib.sha256(spelled(base).encode()).hexdigest()
        safe = redacted(value, spans, mark) if spans else value
        return kinds["assign"], kinds["access"], kinds["hex"], digest, spelled(spans), safe

    columns = "n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string, safe_text string"
    return with_results(docs, text, columns, lambda: lambda texts: list(zip(*map(scan, texts))) or [[]] * 6)
