"""Finding licence notices in documents by an exact set-similarity join."""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from critiq.llm.tables import with_results

WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Phrases that name a licence on their own, with its label.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Customary notices of common licences, with their labels.
NOTICES = [
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction"),
    ("apache", "you may not use this file except in compliance with the License. You may obtain a copy of the License"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License as published by the Free Software Foundation"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution International License"),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
]


def words_of(text: str | None) -> list[bytes]:
    """A text's words: runs of a-z, 0-9 and non-ASCII characters, with A-Z in lower case."""
    return WORD.findall((text or "").encode().lower())


class NoticeIndex:
    """Finds every block of words that contains a notice's words to a given share.

    A block is any stretch of up to twice the notice's length, wherever it starts. It matches a notice of ``t``
    different words if it has at least ``need = ceil(containment * t)`` of them.

    A notice's words are ordered from rare to frequent by ``frequency``. The rarest word that a matching block shares
    with the notice is one of the notice's first ``t - need + 1`` (prefix filter), so the search starts from those. All
    other shared words come later in the order; where fewer than ``need`` different ones stand near enough, no block
    can match (position filter). Texts with fewer than ``need`` words are passed over (length filter).
    """

    def __init__(self, notices: list[tuple[str, str]], frequency: dict[bytes, int], containment: float):
        self.notices = []
        self.lookup: dict[bytes, list[tuple[int, int]]] = {}
        self.rare: set[bytes] = set()
        for n, (label, text) in enumerate(notices):
            words = words_of(text)
            ordered = sorted(set(words), key=lambda w: (frequency.get(w, 0), w))
            need = max(1, math.ceil(containment * len(ordered)))
            self.notices.append((label, len(ordered), need, 2 * len(words)))
            self.rare.update(ordered[: len(ordered) - need + 1])
            for place, word in enumerate(ordered):
                self.lookup.setdefault(word, []).append((n, place))

    def find(self, words: list[bytes]) -> list[tuple[str, int, int, float]]:
        """Matching blocks as ``(label, first word, end, share of the notice's words)``, in order of their start.

        Of blocks of one notice that overlap, the one with most of its words counts, or else the shortest.
        """
        if self.rare.isdisjoint(words):
            return []
        hits: dict[int, list[tuple[int, int]]] = {}
        for at, word in enumerate(words):
            for n, place in self.lookup.get(word, ()):
                hits.setdefault(n, []).append((at, place))
        found = []
        for n, shared in hits.items():
            label, size, need, width = self.notices[n]
            taken: list[tuple[int, int]] = []
            for count, length, first in sorted(self._matches(shared, size, need, width)) if len(words) >= need else ():
                if all(first + length <= a or b <= first for a, b in taken):
                    taken.append((first, first + length))
                    found.append((label, first, first + length, -count / size))
        return sorted(found, key=lambda block: (block[1], block[2], block[0]))

    @staticmethod
    def _matches(shared: list[tuple[int, int]], size: int, need: int, width: int) -> set[tuple[int, int, int]]:
        """``(-different words, length, first word)`` of the matching blocks around each rare word."""
        matches = set()
        for at, rarest in shared:
            if rarest > size - need:
                continue
            low, high = bisect_left(shared, (at - width + 1, 0)), bisect_left(shared, (at + width, 0))
            near = shared[low:high]
            if len({place for _, place in near if place >= rarest}) < need:
                continue
            inside: Counter = Counter()
            left = 0
            for last, place in near:
                inside[place] += 1
                while last - near[left][0] >= width or inside[near[left][1]] > 1:
                    inside[near[left][1]] -= 1
                    inside += Counter()
                    left += 1
                if len(inside) >= need:
                    matches.add((-len(inside), last + 1 - near[left][0], near[left][0]))
        return matches


def phrase_places(words: list[bytes], phrases: dict[bytes, str]) -> list[tuple[int, str]]:
    """Every place where a phrase's words stand one after another, as (first word, label)."""
    line = b" " + b" ".join(words) + b" "
    places = []
    for phrase, label in phrases.items():
        at = line.find(phrase)
        counted = spaces = 0
        while at >= 0:
            spaces += line.count(b" ", counted, at)
            counted = at
            places.append((spaces, label))
            at = line.find(phrase, at + 1)
    return places


def notice_word_counts(docs: DataFrame, text: str, notices: list[tuple[str, str]]) -> dict[bytes, int]:
    """In how many documents each word of the notices occurs; as many rows as the notices have words."""
    vocabulary = sorted({w.decode() for _, notice in notices for w in words_of(notice)})
    words = F.split(F.lower(F.col(text)), NOT_WORD)
    present = F.explode(F.array_intersect(words, F.array(*map(F.lit, vocabulary))))
    return {r["word"].encode(): r["count"] for r in docs.select(present.alias("word")).groupBy("word").count().collect()}


def scan_licenses(
    docs: DataFrame,
    text: str = "text",
    containment: float = 0.8,
    phrases: dict[str, str] = PHRASES,
    notices: list[tuple[str, str]] = NOTICES,
) -> DataFrame:
    """``docs`` with the licences that their texts name or quote.

    Adds ``n_words``; ``n_base``, ``first_word`` and ``last_word`` (number, smallest and largest start of the
    places with a licence phrase, NULL where there is none); ``base_labels`` from the phrases; ``labels`` from phrases
    and notices; ``score``, 1 for a phrase and else the best containment of a notice found, 0 without any; and
    ``blocks``, every block of words that matches a notice: its label, first word, end (exclusive) and containment.
    ``notices`` may hold whole licence texts of any length. Label lists are sorted and comma-joined. A NULL
    text counts as empty. Columns of these names are replaced.
    """
    index = NoticeIndex(notices, notice_word_counts(docs, text, notices), containment)
    wanted = {b" " + b" ".join(words_of(phrase)) + b" ": label for phrase, label in phrases.items()}

    def scan(value: str | None) -> tuple:
        words = words_of(value)
        places = phrase_places(words, wanted)
        starts = [at for at, _ in places]
        base = {label for _, label in places}
        blocks = index.find(words)
        labels = base | {label for label, *_ in blocks}
        return (
            len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted(base)),
            ",".join(sorted(labels)), 1.0 if base else max((share for *_, share in blocks), default=0.0),
            [dict(zip(("label", "first_word", "end", "share"), block)) for block in blocks],
        )

    columns = (
        "n_words bigint, n_base bigint, first_word bigint, last_word bigint, "
        "base_labels string, labels string, score double, "
        "blocks array<struct<label: string, first_word: bigint, end: bigint, share: double>>"
    )
    return with_results(docs, text, columns, lambda: lambda texts: list(zip(*map(scan, texts))) or [[]] * 8)
