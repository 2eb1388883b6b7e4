"""The corpus operators applied to whole tables, as ``(spark, tables_dir)`` queries."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from critiq.sources.tables import read_table


def tokenizer_path() -> str:
    """The word-level BPE vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def byte_ranks_path() -> str:
    """The byte-level BPE ranks in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard out of 40 and its place there; shards follow from ``doc_id`` alone."""
    from critiq.llm.sharding import shard_records

    sharded = shard_records(read_table(spark, tables_dir, "documents"), [1.0] * 40)
    return sharded.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def document_line_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of every document and whether it passes line-by-line cleaning."""
    from critiq.llm.line_quality import clean_lines

    return clean_lines(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def document_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's probability of being good text, learned from trusted good ones."""
    from critiq.llm.pu_quality import score_quality

    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = score_quality(docs, read_table(spark, tables_dir, "labels"))
    return scored.select("doc_id", "held_out", "score", "predicted")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that every document names or quotes."""
    from critiq.llm.licenses import scan_licenses

    return scan_licenses(read_table(spark, tables_dir, "documents").select("doc_id", "text")).drop("text", "blocks")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint and its group of near-duplicates."""
    from critiq.llm.simhash import near_duplicates

    found = near_duplicates(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")


def document_credentials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document holds passwords, keys and tokens."""
    from critiq.llm.credentials import scan_credentials

    found = scan_credentials(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.drop("text", "safe_text")


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding's near-duplicates within its label."""
    from critiq.llm.vector_links import link_vectors

    return link_vectors(read_table(spark, tables_dir, "embeddings"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of every web page."""
    from critiq.llm.page_text import extract_text

    return extract_text(read_table(spark, tables_dir, "pages"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as token pieces, packed into sequences of up to 2048 tokens."""
    from critiq.llm.packing import pack_sequences

    packed = pack_sequences(read_table(spark, tables_dir, "documents").select("doc_id", "text"), tokenizer_path())
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def document_token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    from critiq.llm.tokens import round_trip_digests

    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return round_trip_digests(docs, tokenizer_path()).drop("text")


def document_byte_token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's byte-level token ids and of the bytes they decode to."""
    from critiq.llm.byte_bpe import byte_round_trip_digests

    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return byte_round_trip_digests(docs, byte_ranks_path()).drop("text")
