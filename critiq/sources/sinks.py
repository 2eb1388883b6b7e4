"""Writers: text folders, the error log, JSON reports and review CSV files.

Every writer overwrites its target folder, so rerunning a job replaces its
previous output instead of adding to it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from critiq.functions.csvline import parse_integer
from critiq.functions.formats import error_line
from critiq.schema import CSV_FIELDS, INTEGER_FIELDS


def union_all(*frames: DataFrame) -> DataFrame:
    """Bag union of frames with the same columns (duplicates kept)."""
    if not frames:
        raise ValueError("union_all needs at least one frame")
    return reduce(lambda a, b: a.unionByName(b), frames)


def write_text(lines: DataFrame, path: str, column: str = "value") -> None:
    """Writes each value of ``column`` as one line of a text folder."""
    lines.select(F.col(column).alias("value")).write.mode("overwrite").text(path)


def error_log_lines(*rejects: DataFrame) -> DataFrame:
    """``date,reason`` lines of any number of reject frames (``date``, ``error``)."""
    parts = [r.select(error_line("date", "error").alias("value")) for r in rejects]
    return union_all(*parts)


def write_error_log(path: str, *rejects: DataFrame) -> None:
    """Gathers every reject frame into one error log, one line per rejected row."""
    write_text(error_log_lines(*rejects), path)


def write_json_lines(docs: DataFrame, path: str, single_file: bool = False) -> None:
    """Writes a ``value`` column of JSON documents, one per line.

    ``single_file`` is for results known to be one row (the global report);
    per-window reports grow with the data and keep their partitioning.
    """
    if single_file:
        docs = docs.coalesce(1)
    write_text(docs, path)


# -- review CSV files ---------------------------------------------------------

CSV_HEADER = ",".join(CSV_FIELDS)


def csv_field(value: Column) -> Column:
    """A field as written: quoted when it holds a comma, quote, CR, LF or edge space."""
    text = value.cast("string")
    needs_quotes = text.rlike(r'[,"\r\n]|\A | \z')
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(needs_quotes, quoted).otherwise(text)


def csv_lines(reviews: DataFrame) -> DataFrame:
    """One CSV line per review (``value``), fields in header order."""
    return reviews.select(
        F.concat_ws(",", *[F.coalesce(csv_field(F.col(c)), F.lit("")) for c in CSV_FIELDS]).alias(
            "value"
        )
    )


def write_reviews_csv(reviews: DataFrame, path: str) -> None:
    """Writes the eight review fields as headered UTF-8 CSV files.

    Each partition becomes one file, whatever limit the session sets on a file's
    rows, and its first line gets the header put in front.
    """
    row_in_partition = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    header = F.when(row_in_partition == 0, F.lit(CSV_HEADER + "\n")).otherwise("")
    lines = csv_lines(reviews).select(F.concat(header, "value").alias("value"))
    lines.write.mode("overwrite").option("maxRecordsPerFile", 0).text(path)


def read_reviews_csv(spark: SparkSession, path: str) -> DataFrame:
    """Reads review CSV files written by :func:`write_reviews_csv`.

    Fields may span lines (quoted CR and LF), so files are read whole. Empty
    fields are empty strings; integer fields are parsed strictly.
    """
    raw = (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "FAILFAST")
        .schema(", ".join(f"`{c}` string" for c in CSV_FIELDS))
        .csv(path)
    )
    cols = []
    for c in CSV_FIELDS:
        text = F.coalesce(F.col(c), F.lit(""))
        cols.append((parse_integer(text) if c in INTEGER_FIELDS else text).alias(c))
    return raw.select(*cols)
