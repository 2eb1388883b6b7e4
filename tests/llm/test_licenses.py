"""Where licence notices stand in a text. The texts are made up for these tests."""

import math
import random

from critiq.llm.licenses import NOTICES, NoticeIndex, scan_licenses, words_of


def test_every_block_with_a_notice_is_returned(spark):
    filler = " ".join(f"w{i}" for i in range(500))
    label, notice = NOTICES[0]
    length = len(words_of(notice))
    rows = [(1, f"{filler} {notice} {filler} {notice}"), (2, filler)]
    found = {r.doc_id: r for r in scan_licenses(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    blocks = found[1].blocks
    for start in (500, 1000 + length):
        assert any(b.first_word <= start and start + length <= b.end and b.share == 1.0 for b in blocks)
    assert {b.label for b in blocks} == {label} and all(b.end <= found[1].n_words for b in blocks)
    assert (found[1].labels, found[1].score, found[2].blocks) == (label, 1.0, [])


def test_a_changed_notice_is_found_wherever_it_starts():
    rng = random.Random(2)
    label, notice = NOTICES[0]
    words = words_of(notice)
    changed = [w if i % 9 else b"other" for i, w in enumerate(words)]
    index = NoticeIndex(NOTICES, {}, 0.8)
    for start in range(2 * len(words)):
        text = [b"w%d" % rng.randrange(999) for _ in range(start)] + changed + [b"end"] * 40
        (block,) = index.find(text)
        assert block[0] == label and start <= block[1] and block[2] <= start + len(words)


def test_matches_equal_a_search_of_every_stretch():
    rng = random.Random(4)
    for _ in range(400):
        letters = [b"%c" % c for c in range(97, 97 + rng.choice([6, 12, 20]))]
        notice = rng.choices(letters, k=rng.randint(2, 8))
        text = rng.choices(letters, k=rng.randint(0, 50))
        share = rng.choice([0.5, 0.8, 1.0])
        frequency = {w: rng.randrange(5) for w in letters}
        found = NoticeIndex([("x", b" ".join(notice).decode())], frequency, share).find(text)
        need, width = math.ceil(share * len(set(notice))), 2 * len(notice)
        best = [len(set(notice) & set(text[a : a + width])) for a in range(len(text))]
        assert bool(found) == any(n >= need for n in best)
        if found:
            assert max(block[3] for block in found) == max(best) / len(set(notice))
        for _, first, end, part in found:
            assert end - first <= width and len(set(notice) & set(text[first:end])) == part * len(set(notice))
