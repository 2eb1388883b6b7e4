"""Each pipeline stage on small invented documents, also when the cluster changes between reads."""

from __future__ import annotations

import random
import zlib

import pytest

import corpus_pipeline
from critiq.llm.queries import tokenizer_path
from critiq.llm.tokens import Encoder

STAGES = dict(corpus_pipeline.STAGES)
SCHEMA = "doc_id long, text string, kept string, spans string, _row int, _label int, place string, n_chars long"


def prose(seed, words=90):
    """Made-up words in sentences; no two seeds share a phrase."""
    rng = random.Random(seed)
    made = ["".join(rng.choices("aeioulnrst", k=rng.randint(2, 9))) for _ in range(words)]
    return " ".join(w.capitalize() if i % 12 == 0 else w + "." * (i % 12 == 11) for i, w in enumerate(made))


@pytest.fixture()
def stored_docs(spark, tmp_path):
    def write(texts):
        rows = [(i, t, "mine", f"s{i}", i, -i, "here", len(t or "")) for i, t in enumerate(texts)]
        path = str(tmp_path / f"docs-{len(rows)}")
        spark.createDataFrame(rows, SCHEMA).repartition(7).write.parquet(path)
        return spark.read.parquet(path)

    return write


def kept(table):
    """Texts by doc_id, once every other column is seen to be the document's own."""
    found = {}
    for r in table.collect():
        own = (r.kept, r.spans, r._row, r._label, r.place)
        assert own == ("mine", f"s{r.doc_id}", r.doc_id, -r.doc_id, "here") and (r.n_chars or 0) == len(r.text or "")
        assert r.doc_id not in found
        found[r.doc_id] = r.text
    return found


def test_quality_rules_take_out_lines_and_documents(spark, stored_docs):
    good = prose(1)
    docs = stored_docs([good, good + "\n$$ | ## | ** | && | >>", "Too short.", None, ""])
    assert kept(STAGES["quality rules"](spark, docs, "")) == {0: good, 1: good}


def test_classifier_and_dedup_keep_the_same_rows_when_scans_are_dealt_anew(spark, stored_docs, tmp_path):
    texts = [prose(i) if i % 10 else "$$ ## 11 22 33 !! ?? ** " * 20 + str(i) for i in range(300)]
    texts[250:260] = [texts[1]] * 10
    docs = stored_docs(texts)
    labels = [(i, int(i % 10 != 0)) for i in range(300)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    setting = "spark.sql.files.minPartitionNum"
    try:
        for name, want in (
            ("quality classifier", {i for i in range(300) if i % 10 or 250 <= i < 260}),
            ("near-dedup", {i for i in range(300) if not 250 <= i < 260}),
        ):
            spark.conf.set(setting, "1")
            result = STAGES[name](spark, docs, str(tmp_path))
            spark.conf.set(setting, "64")
            got = kept(result)
            if name == "near-dedup":  # short texts of few different words may be near each other
                got = {i for i in got if i % 10}
                want = {i for i in want if i % 10}
            assert set(got) == want
    finally:
        spark.conf.unset(setting)


def test_credential_scan_blanks_values(spark, stored_docs):
    # The password is made up for this test.
    docs = stored_docs(["Use password=abcd1234efgh now.", "Nothing here.", None])
    assert kept(STAGES["secret scan"](spark, docs, "")) == {
        0: "Use [credential] now.", 1: "Nothing here.", 2: None}


def test_packing_places_every_document_once(spark, stored_docs):
    docs = stored_docs([prose(i, 300 + i) for i in range(40)] + [None])
    packed = STAGES["packing"](spark, docs, "").collect()
    assert {r.doc_id for r in packed} == set(range(41))
    ends = {}
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 2048


def test_packed_sequences_hold_the_tokens_of_every_text(spark, stored_docs):
    texts = [prose(i, 900 * i) for i in range(5)] + [None, "One more."]
    packed = STAGES["packing"](spark, stored_docs(texts), "").collect()
    encoder = Encoder(tokenizer_path())
    found = {}
    for r in sorted(packed, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(found.setdefault(r.doc_id, [])) and r.length == len(r.ids)
        assert r.ids_crc32 == zlib.crc32(encoder.packed(r.ids))
        found[r.doc_id] += r.ids
    assert max(r.piece for r in packed) > 0
    plain = lambda text: encoder.tokenizer.encode(text or "", add_special_tokens=False).ids
    assert found == {i: [*plain(text), 0] for i, text in enumerate(texts)}
