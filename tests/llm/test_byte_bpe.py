"""Byte-level BPE against the public library, on invented texts with odd spacing, scripts and lengths."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
import tiktoken

from critiq.llm.byte_bpe import PATTERN, ByteMerges, byte_round_trip_digests, decode_bytes, encode_bytes
from critiq.llm.queries import byte_ranks_path

ODD = [
    None, "", " ", "  ", "a  b", " a\n\n b \t c ", "it's  we'll x", "a\x1cb \x1c c\x85d", "x\r\n y", " " * 300 + "x",
    "Ünï çödé 日本語テキスト 🙂🙂  end ", "a" * 1501, "ab" * 700, "…" * 200, "zwölf Äpfel, 3½ Maß!!", "don't 'sure' 'twas",
]


@pytest.fixture(scope="module")
def library():
    ranks = ByteMerges.load(byte_ranks_path()).ranks
    return tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_ids_equal_the_librarys_and_decode_to_the_text(library):
    rng = random.Random(4)
    texts = ODD + ["".join(rng.choices(" \n\tab'sé1!Ж\x1c", k=rng.randint(0, 40))) for _ in range(1000)]
    texts += ["".join(map(chr, range(first, first + 400))) for first in range(0, 0x3000, 400)]
    merges = ByteMerges.load(byte_ranks_path())
    ids = merges.encode(texts)
    assert [np.frombuffer(row, "<u4").tolist() for row in ids] == [library.encode_ordinary(t or "") for t in texts]
    assert merges.decode(ids) == [(t or "").encode() for t in texts]


def test_long_words_meet_their_windows_cleanly(library):
    word = "".join(random.Random(5).choices("abcdefgh", k=3000))
    merges = ByteMerges.load(byte_ranks_path())
    assert np.frombuffer(merges.encode([word])[0], "<u4").tolist() == library.encode_ordinary(word)


def test_columns_for_texts_and_ids(spark):
    docs = spark.createDataFrame([(1, "red fox", "x"), (1, "red fox", "x"), (2, None, "y"), (3, "", None)],
                                 "doc_id long, text string, decoded string")
    found = decode_bytes(encode_bytes(docs, byte_ranks_path()), byte_ranks_path())
    rows = sorted((r.doc_id, r.ids, bytes(r.decoded)) for r in found.collect())
    fox = ByteMerges.load(byte_ranks_path()).encode(["red fox"])[0]
    ids = np.frombuffer(fox, "<u4").tolist()
    assert rows == [(1, ids, b"red fox"), (1, ids, b"red fox"), (2, [], b""), (3, [], b"")]
    empty = byte_round_trip_digests(docs.where("doc_id > 9"), byte_ranks_path())
    assert empty.count() == 0
    digests = byte_round_trip_digests(docs.where("doc_id = 1"), byte_ranks_path()).first()
    assert digests.n_tokens == len(ids)
    assert digests.ids_sha256 == hashlib.sha256(fox).hexdigest()
    assert digests.decoded_sha256 == hashlib.sha256(b"red fox").hexdigest()


def test_ids_outside_the_vocabulary_stand_for_nothing(spark):
    table = spark.createDataFrame([([999999999],), (None,)], "ids array<int>")
    assert [bytes(r.decoded) for r in decode_bytes(table, byte_ranks_path()).collect()] == [b"", b""]
