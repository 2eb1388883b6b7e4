"""Stretches of text that repeat a few words over and over, such as stuck loops of a generator.

A run is a stretch with a smallest period that cannot be extended on either side. Every run starts
with a Lyndon word, a word smaller than all its proper endings, under the usual order of its letters
or under the reverse one. The longest Lyndon words come out of the first phase of Baier's suffix
sorter, which groups positions by exactly these words; each is then extended as far as it repeats.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame

from critiq.llm.tables import with_results


def lyndon_lengths(letters: list[int]) -> list[int]:
    """The length of the longest Lyndon word that starts at each position.

    Positions start out grouped by letter. Groups are taken from the highest to the lowest. When a
    group is taken, its words are final, and each joins the word of the nearest position before it
    that lies in a lower group. Positions of one group that took in more words move to a higher new
    group just above the others.
    """
    n = len(letters)
    at = sorted(range(n), key=letters.__getitem__)
    place, group, size = [0] * n, [0] * n, [0] * n
    length, lower = [1] * n, [-1] * n
    head = 0
    for slot, i in enumerate(at):
        if letters[i] != letters[at[head]]:
            head = slot
        place[i], group[i] = slot, head
        size[head] += 1
    top = n
    while top:
        head = group[at[top - 1]]
        taken: dict[int, int] = {}
        for i in sorted(at[head:top]):
            j = i - 1
            while j >= 0 and group[j] >= head:
                j = lower[j]
            lower[i] = j
            if j >= 0:
                taken[j] = taken.get(j, 0) + 1
        word = length[at[head]]
        for count in sorted(set(taken.values()), reverse=True):
            moved = [j for j, times in taken.items() if times == count]
            for j in moved:
                length[j] += count * word
                size[group[j]] -= 1
                here, last = place[j], group[j] + size[group[j]]
                at[here], at[last] = at[last], j
                place[at[here]], place[j] = here, last
            above = [group[j] + size[group[j]] for j in moved]
            for j, new in zip(moved, above):
                group[j] = new
                size[new] += 1
        top = head
    return length


class Extensions:
    """How far two positions of a sequence agree, from numbers given to its pieces of 1, 2, 4, ... letters."""

    def __init__(self, letters: np.ndarray):
        self.levels = [np.unique(letters, return_inverse=True)[1].astype("i4")]
        while 2 ** len(self.levels) <= len(letters):
            half, last = 2 ** (len(self.levels) - 1), self.levels[-1]
            different, pairs = np.unique(last[:-half].astype("i8") << 32 | last[half:], return_inverse=True)
            self.levels.append(pairs.astype("i4"))
            if len(different) == len(pairs):
                break
        self.size = len(letters)

    def after(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Equal letters from positions ``a < b`` onwards."""
        return self._agree(a, b, 1)

    def before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Equal letters just before positions ``a < b``, going back."""
        return self._agree(a, b, -1)

    def _agree(self, a: np.ndarray, b: np.ndarray, way: int) -> np.ndarray:
        a, b, found = a.copy(), b.copy(), np.zeros_like(a)
        top = len(self.levels) - 1
        for level in [top, *range(top, -1, -1)]:
            step, names = 2**level, self.levels[level]
            while True:
                low, high = (a, b) if way > 0 else (a - step, b - step)
                inside = np.flatnonzero((low >= 0) & (high + step <= self.size))
                equal = inside[names[low[inside]] == names[high[inside]]]
                a[equal] += way * step
                b[equal] += way * step
                found[equal] += step
                if level < top or not len(equal):
                    break
        return found


def find_runs(letters: np.ndarray, least_length: int, least_exponent: float) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run that is long enough, by start and then period."""
    if len(letters) < max(2, least_length):
        return []
    extensions, found = Extensions(letters), []
    for ordered in (letters, -letters):
        period = np.array(lyndon_lengths(ordered.tolist()))
        first = np.flatnonzero(np.arange(len(letters)) + period < len(letters))
        period = period[first]
        back, on = extensions.before(first, first + period), extensions.after(first, first + period)
        length = back + period + on
        long = (length >= least_length) & (length >= np.maximum(2, least_exponent) * period)
        found.append(np.stack([first - back, length, period], axis=1)[long])
    runs = np.unique(np.concatenate(found), axis=0)
    return sorted(map(tuple, runs.tolist()), key=lambda run: (run[0], run[2]))


def repeated_parts(words: list[bytes], gram: int) -> list[tuple[int, int]]:
    """``(start, end)`` of the longest stretches in which every ``gram`` words occur again in the text.

    Words are compared by hash, so that a stretch may now and then be longer than it should.
    """
    if len(words) <= gram:
        return []
    hashes = np.fromiter(map(hash, words), "i8", len(words)).view("u8")
    mixed = np.zeros(len(words) - gram + 1, "u8")
    for at in range(gram):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + hashes[at : at + len(mixed)]
    order = np.argsort(mixed, kind="stable")
    same = np.diff(mixed[order]) == 0
    again = np.zeros(len(mixed) + 2, bool)
    again[1:-1][order[1:][same]] = True
    again[1:-1][order[:-1][same]] = True
    edges = np.flatnonzero(np.diff(again)).tolist()
    return [(a, b + gram - 1) for a, b in zip(edges[::2], edges[1::2])]


def collapse_runs(
    docs: DataFrame, text: str = "text", least_length: int = 6, least_exponent: float = 4.0
) -> DataFrame:
    """``docs`` with the ``runs`` of words in each whole text and the ``collapsed`` text.

    ``runs`` (array<struct<start, length, period>>) lists every run of at least ``least_length`` words
    that repeats its period ``least_exponent`` times or more (2 at least). Words are separated by ASCII
    white space and numbered from 0. ``collapsed`` keeps one period of each run, and joins words with
    one space. NULL and empty texts have no runs and collapse to the empty text. Columns of these names
    that exist already are replaced.

    Within a run, enough words in a row always occur twice. Other parts of a text hold no run and are
    passed over.
    """
    exponent = max(2.0, least_exponent)
    longest = max(2, least_length)
    gram = min(max(longest, math.ceil(exponent * q)) - 2 * q + 1 for q in range(1, longest + 1))

    def collapse(value):
        words = (value or "").encode().split()
        runs = []
        for a, b in repeated_parts(words, gram):
            names: dict[bytes, int] = {}
            letters = np.array([names.setdefault(word, len(names)) for word in words[a:b]])
            runs += [(a + start, length, period) for start, length, period in find_runs(letters, longest, exponent)]
        if runs:
            runs.sort(key=lambda run: (run[0], run[2]))
            kept = np.ones(len(words), bool)
            for start, length, period in runs:
                kept[start + period : start + length] = False
            words = [words[i] for i in np.flatnonzero(kept).tolist()]
        return runs, b" ".join(words).decode()

    def work(texts):
        return list(zip(*map(collapse, texts))) or [[], []]

    kind = "runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string"
    return with_results(docs, text, kind, lambda: work)
