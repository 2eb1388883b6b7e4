"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and returns a table that is written
and read again as the next one's ``docs``. All stages but the last return the
columns of ``documents``; columns beyond ``doc_id`` and ``text`` pass through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from critiq.llm.credentials import scan_credentials
from critiq.llm.line_quality import clean_lines
from critiq.llm.packing import pack_sequences
from critiq.llm.pu_quality import score_quality
from critiq.llm.queries import tokenizer_path
from critiq.llm.simhash import near_duplicates
from critiq.llm.tables import with_places
from critiq.session import stored
from critiq.sources.tables import read_table


def _texts(docs: DataFrame) -> DataFrame:
    """``text``, and all other columns in the struct ``row``, where no name can clash with an operator's results."""
    return docs.select("text", F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("row"))


def _with_text(found: DataFrame, text: str, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` from :func:`_texts`, with the column ``text`` as the text and its length as ``n_chars``."""
    new = {"text": F.col(text), "n_chars": F.length(text).cast("bigint")}
    return found.select(*[new.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes out lines that are not prose, and documents with too little left.

    Rejected documents leave through an exploded array without elements. Spark would push a plain filter
    below the statistics and compute them again for every mention in it.
    """
    kept = F.explode(F.when(F.col("kept"), F.array("clean_text")))
    return _with_text(clean_lines(_texts(docs)).withColumn("clean_text", kept), "clean_text", docs)


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps documents whose learned quality score is 0.3 or more."""
    rows = with_places(docs)
    scored = score_quality(rows.select("row.doc_id", "row.text", "file", "place"), read_table(spark, sf_dir, "labels"))
    good = scored.where("predicted = 1").select("file", "place")
    return rows.join(good, ["file", "place"], "left_semi").select("row.*")


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates: the one with the smallest ``doc_id``.

    Of rows that share that ``doc_id``, one stays.
    """
    rows = with_places(docs)
    grouped = near_duplicates(rows.select("row.doc_id", "row.text", "file", "place"))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "file", "place")).alias("first")
    kept = grouped.groupBy("component_id").agg(first).select("first.file", "first.place")
    return rows.join(kept, ["file", "place"], "left_semi").select("row.*")


def credential_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Blanks out passwords, keys and tokens."""
    return _with_text(scan_credentials(_texts(docs)), "safe_text", docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs all documents into sequences of up to 2048 tokens."""
    return pack_sequences(docs.select("doc_id", "text"), tokenizer_path())


STAGES = [
    ("quality rules", quality_rules),
    ("quality classifier", quality_classifier),
    ("near-dedup", near_dedup),
    ("secret scan", credential_scan),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; returns the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
