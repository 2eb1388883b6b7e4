"""Exact tokenizer encoding that reuses work across documents."""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from critiq.llm.tables import with_results

WORDS_HELD = 1_000_000
CHUNKS_HELD = 8_192
CHUNK_BITS = 11

#: One random number per byte value for the rolling hash.
GEAR = np.random.default_rng(7).integers(0, 1 << 32, 256, dtype=np.uint32)


#: A word of Latin-1 letters in UTF-8, and the full stops and commas after it.
LETTERS = re.compile(rb"((?:[A-Za-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])+)([.,]*)")

#: The characters that stand for bytes in byte-level vocabularies: bytes that print stand for themselves, and the others
#: for the characters from 256 on, in order.
PRINTED = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_CHARACTERS = {byte: 256 + i for i, byte in enumerate(b for b in range(256) if b not in PRINTED)}


class Encoder:
    """Encodes texts with a tokenizer file, as the tokenizer itself would.

    Ids are kept as little-endian unsigned 32-bit integers in ``bytes``. Some
    tokenizers drop white space, so that a text's ids are those of its words one
    after another; their words are encoded once and looked up from then on.
    """

    def __init__(self, path: str):
        # Spark runs a task per core already; the tokenizer's own threads would only compete with them.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        plain = lambda text: self.tokenizer.encode(text, add_special_tokens=False).ids
        self.by_word = plain("a b\n") == plain("a") + plain("b")
        self.known: dict[bytes, bytes] = {}
        self.by_letters = self.by_word and all(
            self.packed(plain(word + mark)) == self._letter_ids(word.lower().encode()) + self.packed(plain(mark))
            for word in ("a", "Of", "THE", "Xylophones", "zqxj", "Été", "ßÞÿ") for mark in ("", ".", ",")
        )
        self.chunk = lru_cache(CHUNKS_HELD)(self.ids)
        self.joins_cleanly = lru_cache(CHUNKS_HELD)(self._joins_cleanly)

    @staticmethod
    @lru_cache(2)
    def load(path: str) -> Encoder:
        """The encoder of a tokenizer file, kept for later tasks of the same Python process."""
        return Encoder(path)

    @staticmethod
    def packed(ids: list[int]) -> bytes:
        return np.array(ids, "<u4").tobytes()

    def ids(self, text: bytes) -> bytes:
        """The ids of a whole UTF-8 text."""
        if not self.by_word:
            return self.packed(self.tokenizer.encode(text.decode(), add_special_tokens=False).ids)
        words = text.split()
        try:
            return b"".join(map(self.known.__getitem__, words))
        except KeyError:
            if len(self.known) > WORDS_HELD:
                self.known.clear()
            self._learn(set(words).difference(self.known))
            return b"".join(map(self.known.__getitem__, words))

    def _learn(self, new: set[bytes]) -> None:
        """Looks up new words.

        If the tokenizer lower-cases text and separates letters from a following full stop or comma, words of Latin
        letters skip its text handling, which takes most of its time: their letters go to its merge model directly, once
        for all cases and marks they come with.
        """
        known = self.known
        known[b""] = b""
        if self.by_letters:
            lettered = [match for match in map(LETTERS.fullmatch, new) if match]
            new = new.difference([match[0] for match in lettered])
            new.update({match[2] for match in lettered}.difference(known))
        if new:
            found = self.tokenizer.encode_batch_fast([w.decode() for w in new], add_special_tokens=False)
            known.update((w, array("I", e.ids).tobytes()) for w, e in zip(new, found))
        if self.by_letters:
            for match in lettered:
                core = match[1].decode().lower().encode()
                if core not in known:
                    known[core] = self._letter_ids(core)
                known[match[0]] = known[core] + known[match[2]]

    def _letter_ids(self, word: bytes) -> bytes:
        """What the merge model makes of a lower-case word, whose bytes it takes as characters."""
        characters = word.decode("latin-1").translate(BYTE_CHARACTERS)
        return array("I", [token.id for token in self.tokenizer.model.tokenize(characters)]).tobytes()

    def _joins_cleanly(self, before: bytes, after: bytes) -> bool:
        encode = lambda text: self.tokenizer.encode(text.decode(), add_special_tokens=False).ids
        return encode(before + after) == encode(before) + encode(after)

    def ids_by_chunk(self, text: bytes) -> bytes:
        """The ids of a whole text, encoded in chunks that documents may share.

        Neighbouring chunks are joined where encoding across the join agrees
        with encoding both sides alone. Where it does not, the two chunks are
        re-encoded as one, and its joins are checked in turn.
        """
        parts: list[bytes] = []
        for piece in chunks(text):
            while parts and not self.joins_cleanly(last_word(parts[-1]), first_word(piece)):
                piece = parts.pop() + piece
            parts.append(piece)
        return b"".join(map(self.chunk, parts))


def last_word(text: bytes) -> bytes:
    """The end of ``text`` from its last word on."""
    body = text.rstrip()
    return text[max(body.rfind(b" "), body.rfind(b"\n")) + 1 :]


def first_word(text: bytes) -> bytes:
    """``text`` up to the end of its first word."""
    return re.match(rb"\s*\S*", text)[0]


def chunks(text: bytes) -> list[bytes]:
    """Cuts a text where the rolling hash of the last 32 bytes is small.

    Equal passages are therefore cut alike wherever they stand. A cut moves on
    to the next white space, which starts the following chunk; chunks have about
    2 KB on average.
    """
    data = np.frombuffer(text, np.uint8)
    if len(data) < 64:
        return [text] if text else []
    rolled = GEAR[data]
    for span in (1, 2, 4, 8, 16):
        rolled[span:] = rolled[span:] + (rolled[:-span] << np.uint32(span))
    cuts = np.flatnonzero(rolled[32:] < (1 << (32 - CHUNK_BITS))) + 32
    if not len(cuts):
        return [text]
    blank = (data == 32) | ((data >= 9) & (data <= 13))
    starts = np.flatnonzero(blank[1:] & ~blank[:-1]) + 1
    at = np.searchsorted(starts, cuts)
    ends = [0, *np.unique(starts[at[at < len(starts)]]).tolist(), len(text)]
    return [text[a:b] for a, b in zip(ends, ends[1:])]


def encode_and_decode(docs: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """``docs`` with their token ids and the text these ids decode to.

    Adds ``ids`` (array<int>) and ``decoded``. A NULL text counts as empty.
    """

    def start():
        encoder = Encoder.load(tokenizer)

        def work(texts):
            ids = [np.frombuffer(encoder.ids_by_chunk((t or "").encode()), "<u4").tolist() for t in texts]
            return ids, encoder.tokenizer.decode_batch(ids, skip_special_tokens=False)

        return work

    return with_results(docs, text, "ids array<int>, decoded string", start)


def round_trip_digests(docs: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """``docs`` with ``n_tokens`` and digests of their ids and of the decoded text.

    Computed where the ids are, so that neither ids nor decoded texts travel.
    ``ids_sha256`` is taken over little-endian unsigned 32-bit ids and
    ``decoded_sha256`` over UTF-8. A NULL text counts as empty.
    """

    def start():
        encoder = Encoder.load(tokenizer)

        def work(texts):
            counts, of_ids, of_text = [], [], []
            for value in texts:
                packed = encoder.ids_by_chunk((value or "").encode())
                ids = np.frombuffer(packed, "<u4").tolist()
                decoded = encoder.tokenizer.decode(ids, skip_special_tokens=False)
                counts.append(len(ids))
                of_ids.append(hashlib.sha256(packed).hexdigest())
                of_text.append(hashlib.sha256(decoded.encode()).hexdigest())
            return counts, of_ids, of_text

        return work

    return with_results(docs, text, "n_tokens bigint, ids_sha256 string, decoded_sha256 string", start)
