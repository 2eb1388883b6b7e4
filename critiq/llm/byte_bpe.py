"""Byte-level BPE encoding and decoding with recursive DuckDB queries inside Spark tasks.

Spark deals out the texts; each task finds the words it has not met before and hands them to a
recursive query. There, every row is a token at its position in a word. In each round, neighbouring
rows meet the table of merges and every word contracts its pair of the lowest rank, the leftmost of
several, until no word has a pair left to merge. Decoding joins ids with the vocabulary and puts the
bytes together in order of their positions.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections import deque
from functools import lru_cache

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Regex, pre_tokenizers

from critiq.llm.tables import with_results

#: The public split pattern of this vocabulary family; each match is encoded by itself.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: A single space between two words. The pattern always starts a new match at it, so texts may be cut there first.
WORD_GAP = re.compile(r" (?<=\S )(?=\S)")

#: What the pattern always cuts into Latin letters, with the space before them, and the marks after them.
PLAIN_WORD = re.compile(r"( ?[A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?]*)")

WORDS_A_QUERY = 40_000
TOKENS_A_QUERY = 1_000_000
WORDS_HELD = 400_000
LONG_WORD = 256

#: ``code`` holds a pair's rank above its position, so that the least one is the leftmost pair of the lowest rank.
CONTRACT = """
WITH RECURSIVE state(open, word, pos, fin, token) AS (
    SELECT true, word, pos, fin, token FROM positions
    UNION ALL
    (WITH pairs AS (
        SELECT a.word, b.pos AS gone, b.fin, rank << 32 | a.pos AS code
        FROM state a JOIN state b ON b.pos = a.fin JOIN merges ON pair = a.token::BIGINT << 16 | b.token
        WHERE a.open AND b.open
    ), least AS (
        SELECT word, min(code) AS code, arg_min(gone, code) AS gone, arg_min(fin, code) AS fin
        FROM pairs GROUP BY word
    )
    SELECT code IS NOT NULL, word, pos,
        CASE WHEN pos = code & 4294967295 THEN least.fin ELSE state.fin END,
        CASE WHEN pos = code & 4294967295 THEN (code >> 32)::INTEGER ELSE token END
    FROM state LEFT JOIN least USING (word)
    WHERE open AND pos IS DISTINCT FROM gone)
)
SELECT word, token FROM state WHERE NOT open ORDER BY pos
"""

DECODE = """
SELECT text, string_agg(piece, '' ORDER BY pos) AS piece
FROM tokens JOIN vocabulary USING (token)
GROUP BY text ORDER BY text
"""


class ByteMerges:
    """A rank file's merges and vocabulary as tables of a database inside the Python process.

    Ids are kept as little-endian unsigned 32-bit integers in ``bytes``.
    """

    def __init__(self, ranks_file: str, pattern: str = PATTERN):
        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.ranks, self.pieces = ranks, {rank: token for token, rank in ranks.items()}
        self.byte_tokens = np.array([ranks[bytes([value])] for value in range(256)], "i4")
        self.split = pre_tokenizers.Split(Regex(pattern), "isolated")
        self.plain_word = PLAIN_WORD.fullmatch if pattern == PATTERN else lambda unit: None
        self.known: dict[str, bytes] = {}
        self.whole = lru_cache(100_000)(self._whole)
        halves = [
            (ranks[token[:cut]] << 16 | ranks[token[cut:]], rank)
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        ]
        # Without a temporary folder the database keeps to its memory; queries take limited numbers of rows.
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "400MB", "temp_directory": ""})
        pair, rank = np.array(halves, "i8").T
        self._keep("merges", pair=pair, rank=rank)
        letters = [token.decode("latin-1") for token in ranks]
        self._keep("vocabulary", token=np.array(list(ranks.values()), "i4"), piece=letters)

    @staticmethod
    @lru_cache(2)
    def load(ranks_file: str) -> ByteMerges:
        """The tables of a rank file, kept for later tasks of the same Python process."""
        return ByteMerges(ranks_file)

    def _keep(self, name: str, **columns) -> None:
        self.db.register("given", pa.table(columns))
        self.db.execute(f"CREATE TABLE {name} AS SELECT * FROM given")
        self.db.unregister("given")

    def _ask(self, query: str, name: str, **columns) -> dict:
        self.db.register(name, pa.table(columns))
        found = self.db.execute(query).fetchnumpy()
        self.db.unregister(name)
        return found

    def contract(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word, by the recursive query."""
        found = []
        for first in range(0, len(words), WORDS_A_QUERY):
            part = words[first : first + WORDS_A_QUERY]
            sizes = np.fromiter(map(len, part), "i4", len(part))
            word = np.repeat(np.arange(len(part), dtype="i4"), sizes)
            # One position stays free between words, so that their tokens never meet.
            pos = np.arange(len(word), dtype="i4") + word
            token = self.byte_tokens[np.frombuffer(b"".join(part), np.uint8)]
            rows = self._ask(CONTRACT, "positions", word=word, pos=pos, fin=pos + np.int32(1), token=token)
            ids = rows["token"].astype("<u4").tobytes()
            ends = (4 * np.searchsorted(rows["word"], np.arange(1, len(part) + 1))).tolist()
            found += [ids[a:b] for a, b in zip([0, *ends], ends)]
        return found

    def _whole(self, pair: tuple[int, int]) -> bool:
        """Whether two neighbouring tokens stay as they are when their bytes are encoded alone."""
        return self.contract([self.pieces[pair[0]] + self.pieces[pair[1]]]) == [np.array(pair, "<u4").tobytes()]

    def contract_long(self, word: bytes) -> bytes:
        """The ids of a word of any length, from windows of limited length.

        Tokens are right once every two neighbours would be encoded the same way alone. Where windows
        meet otherwise, the tokens around that place are encoded anew, with a longer reach each time.
        """
        windows = self.contract([word[at : at + LONG_WORD] for at in range(0, len(word), LONG_WORD)])
        ahead = deque(np.frombuffer(ids, "<u4").tolist() for ids in windows)
        done, reach = [], LONG_WORD // 16
        while ahead:
            part = ahead.popleft()
            if part and done and not self.whole((done[-1][-1], part[0])):
                last = done.pop()
                text = b"".join(self.pieces[i] for i in last[-reach:] + part[:reach])
                middle = np.frombuffer(self.contract([text])[0], "<u4").tolist()
                ahead.extendleft([part[reach:], middle, last[:-reach]])
                reach += 1
            elif part:
                done.append(part)
        return np.array([i for part in done for i in part], "<u4").tobytes()

    def _learn(self, units: set[str]) -> None:
        """Looks up texts between word gaps that are new."""
        cut = {}
        for unit in units:
            plain = self.plain_word(unit)
            pieces = [plain[1], plain[2]] if plain else [piece for piece, _ in self.split.pre_tokenize_str(unit)]
            cut[unit] = [piece.encode() for piece in pieces if piece]
        pieces = {piece for found in cut.values() for piece in found}
        ids = {piece: np.array([self.ranks[piece]], "<u4").tobytes() for piece in pieces if piece in self.ranks}
        short = [piece for piece in pieces if piece not in ids and len(piece) <= LONG_WORD]
        ids.update(zip(short, self.contract(short)))
        ids.update((piece, self.contract_long(piece)) for piece in pieces if piece not in ids)
        self.known.update((unit, b"".join(map(ids.__getitem__, found))) for unit, found in cut.items())

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text; None counts as empty."""
        cut = []
        for text in texts:
            first, *others = WORD_GAP.split(text or "")
            cut.append([first, *[" " + word for word in others]])
        units = set().union(*cut)
        if len(self.known) > WORDS_HELD:
            self.known.clear()
        self._learn(units.difference(self.known))
        return [b"".join(map(self.known.__getitem__, units)) for units in cut]

    def decode(self, ids: list[bytes]) -> list[bytes]:
        """The bytes that each row of ids stands for; ids outside the vocabulary stand for none."""
        sizes = np.fromiter((len(row) // 4 for row in ids), "i8", len(ids))
        text = np.repeat(np.arange(len(ids)), sizes)
        token = np.frombuffer(b"".join(ids), "<u4").astype("i8")
        decoded = [b""] * len(ids)
        for at in range(0, len(token), TOKENS_A_QUERY):
            part = slice(at, at + TOKENS_A_QUERY)
            rows = self._ask(DECODE, "tokens", text=text[part], pos=np.arange(len(token[part])), token=token[part])
            for row, piece in zip(rows["text"].tolist(), rows["piece"].tolist()):
                decoded[row] += piece.encode("latin-1")
        return decoded


def _in_parts(texts: list, size: int = 2_000_000):
    """Consecutive parts of ``texts``, each with about ``size`` characters or one longer text."""
    part, held = [], 0
    for text in texts:
        part.append(text)
        held += len(text or "")
        if held > size:
            yield part
            part, held = [], 0
    if part:
        yield part


def encode_bytes(docs: DataFrame, ranks_file: str, text: str = "text") -> DataFrame:
    """``docs`` with ``ids``, the token ids (array<int>) of each whole text.

    A NULL text counts as empty and has no ids. A column ``ids`` that exists already is replaced.
    ``ranks_file`` must be readable on every executor.
    """

    def start():
        merges = ByteMerges.load(ranks_file)

        def work(texts):
            found = [ids for part in _in_parts(texts) for ids in merges.encode(part)]
            return [[np.frombuffer(ids, "<u4").tolist() for ids in found]]

        return work

    return with_results(docs, text, "ids array<int>", start)


def decode_bytes(table: DataFrame, ranks_file: str, ids: str = "ids") -> DataFrame:
    """``table`` with ``decoded``, the bytes (binary) that each row of token ids stands for.

    NULL counts as no ids. Ids outside the vocabulary stand for no bytes.
    """

    def start():
        merges = ByteMerges.load(ranks_file)
        return lambda rows: [merges.decode([np.array(row or [], "<u4").tobytes() for row in rows])]

    return with_results(table, ids, "decoded binary", start)


def byte_round_trip_digests(docs: DataFrame, ranks_file: str, text: str = "text") -> DataFrame:
    """``docs`` with ``n_tokens`` and digests of their ids and of the bytes these decode to.

    Computed where the ids are, so that neither ids nor decoded texts travel. ``ids_sha256`` is taken
    over little-endian unsigned 32-bit ids. A NULL text counts as empty. Columns of these names that
    exist already are replaced.
    """

    def start():
        merges = ByteMerges.load(ranks_file)

        def work(texts):
            counts, of_ids, of_bytes = [], [], []
            for part in _in_parts(texts):
                ids = merges.encode(part)
                counts += [len(row) // 4 for row in ids]
                of_ids += [hashlib.sha256(row).hexdigest() for row in ids]
                of_bytes += [hashlib.sha256(row).hexdigest() for row in merges.decode(ids)]
            return counts, of_ids, of_bytes

        return work

    return with_results(docs, text, "n_tokens bigint, ids_sha256 string, decoded_sha256 string", start)
