"""Review CSV files: header binding and parsing into typed, flagged records.

Input comes either as a table of raw lines (``file_name, line_no, line``) or as
headered CSV files in a folder. Line 1 of a file is its header, usually with a
UTF-8 byte-order mark; some files end lines with CR LF. Columns bind by header
name, so files whose columns are consistently reordered still parse, but an
input whose files disagree on column order is refused, because a positional
reading would silently swap fields.

Every data line becomes one record: the file name, the line number (when
known), the eight review fields as text (an empty field is the empty string),
``numHelpful`` and ``rating`` as bigint when they are plain integers, the event
time in epoch seconds, and ``error`` naming the first reject reason, if any:
``malformed_row`` (wrong field count or an unclosed quote; its fields are all
NULL), ``bad_integer``, ``bad_date_format`` or ``bad_date_value``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from critiq.functions.csvline import parse_integer, raw_fields, strip_bom, strip_line_end, unquote
from critiq.functions.dates import date_error, epoch_seconds
from critiq.schema import BAD_INTEGER, CSV_FIELDS, INTEGER_FIELDS, MALFORMED_ROW
from critiq.session import stored

RECORD_COLUMNS = ("file_name", "line_no", *CSV_FIELDS, "timestamp", "error")


class HeaderMismatch(ValueError):
    """Files of one input disagree on their header, or a header cannot be bound."""


def clean_header(line: Column | str) -> Column:
    return strip_bom(strip_line_end(line))


def bind_header(headers: DataFrame) -> list[str]:
    """The single header shared by all files, as a list of column names.

    ``headers`` has one text column ``header`` (already stripped). At most two
    distinct values are fetched: one is the answer, two is a mismatch.
    """
    found = [r[0] for r in headers.select("header").distinct().limit(2).collect()]
    if len(found) > 1:
        raise HeaderMismatch(f"files disagree on column order: {found[0]!r} vs {found[1]!r}")
    if not found:
        return list(CSV_FIELDS)
    columns = found[0].split(",")
    if sorted(columns) != sorted(CSV_FIELDS):
        raise HeaderMismatch(f"header does not name the review columns: {found[0]!r}")
    return columns


def parse_data_lines(lines: DataFrame, columns: list[str]) -> DataFrame:
    """Parses data lines (``file_name, line_no, line``) under a bound header."""
    fields = raw_fields(strip_line_end("line"))
    malformed = fields.isNull() | (F.size(fields) != len(columns))
    parsed = lines.select(
        "file_name",
        F.col("line_no").cast("bigint").alias("line_no"),
        F.when(~malformed, fields).alias("_f"),
    )
    values = {}
    for pos, name in enumerate(columns):
        raw = unquote(F.col("_f")[pos])
        values[name] = parse_integer(raw) if name in INTEGER_FIELDS else raw
    typed = parsed.select(
        "file_name",
        "line_no",
        *[values[c].alias(c) for c in CSV_FIELDS],
        F.col("_f").isNull().alias("_malformed"),
    )
    bad_int = F.col("numHelpful").isNull() | F.col("rating").isNull()
    error = (
        F.when(F.col("_malformed"), F.lit(MALFORMED_ROW))
        .when(bad_int, F.lit(BAD_INTEGER))
        .otherwise(date_error("date"))
    )
    return (
        typed.withColumn("error", error)
        .withColumn("timestamp", F.when(F.col("error").isNull(), epoch_seconds("date")))
        .select(*RECORD_COLUMNS)
    )


def scan_review_lines(lines: DataFrame) -> DataFrame:
    """Typed, flagged records from a table of raw CSV lines.

    Line 1 of each file is its header; every later line is one record, repeats
    kept. Fails with :class:`HeaderMismatch` when headers disagree.
    """
    headers = lines.where(F.col("line_no") == 1).select(clean_header("line").alias("header"))
    columns = bind_header(headers)
    return parse_data_lines(lines.where(F.col("line_no") > 1), columns)


def number_lines(raw: DataFrame) -> DataFrame:
    """``file_name, line_no, line`` for rows of a text file scan, with exact numbers.

    ``raw`` is ``spark.read.text(...)`` with its ``_metadata``. Spark's line
    reader hands every line to exactly one file split, in file order, and ids
    from ``monotonically_increasing_id`` are consecutive within a scan
    partition. So a line's number is its id minus the first id of its split,
    plus the lines of the file's earlier splits. Only one row per split is
    aggregated; the lines themselves are never sorted or shuffled for numbering.

    Splits and ids follow from how the cluster deals out files at that moment,
    so the lines are stored with them first and never scanned a second time.
    """
    rows = line_sources(raw).withColumn("_id", F.monotonically_increasing_id())
    return number_scanned_lines(stored(rows, "csv-lines"))


def line_sources(raw: DataFrame) -> DataFrame:
    """Each scanned line with the file and split it came from."""
    return raw.select(
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("value").alias("line"),
    )


# Split tables up to this many rows (one per file split, about 100 bytes each)
# are broadcast to the lines; larger ones are joined the way Spark chooses.
BROADCAST_SPLITS_LIMIT = 2_000_000


def number_scanned_lines(rows: DataFrame) -> DataFrame:
    """Line numbers for stored :func:`line_sources` rows carrying scan-order ids (``_id``).

    The per-split table has one row per file split, so it is counted first
    and broadcast when that count is within :data:`BROADCAST_SPLITS_LIMIT`;
    the lines then stay where they were read.
    """
    splits = rows.groupBy("_path", "_block").agg(
        F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).select(
        "_path", "_block", "_first", "_before"
    )
    if splits.count() <= BROADCAST_SPLITS_LIMIT:
        splits = F.broadcast(splits)
    numbered = rows.join(splits, ["_path", "_block"])
    return numbered.select(
        "file_name",
        (F.col("_before") + F.col("_id") - F.col("_first") + 1).cast("bigint").alias("line_no"),
        "line",
    )


def read_review_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw lines of the CSV files under ``path`` as ``file_name, line_no, line``.

    Lines split on LF only, so a CR at a line end stays and is stripped later.
    """
    raw = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(path)
    return number_lines(raw)


def read_review_csv(spark: SparkSession, path: str) -> DataFrame:
    """Typed, flagged records from every CSV file under ``path``.

    Line 1 of each file is its header; all files must share one header.
    """
    return scan_review_lines(read_review_lines(spark, path))


def _keep(records: DataFrame, condition: Column, columns: list[str]) -> DataFrame:
    """Rows meeting ``condition``, selected after the parse has run once.

    A plain filter on a parsed column would be pushed below the parse and
    repeat it for every reference to a parsed field; exploding a one-element
    (or empty) array keeps the condition above the parse.
    """
    kept = F.explode(F.when(condition, F.array(F.struct(*columns))).otherwise(F.array()))
    return records.select(kept.alias("_r")).select("_r.*")


def accepted_reviews(records: DataFrame) -> DataFrame:
    """Records that passed validation: the eight fields and ``timestamp``."""
    return _keep(records, F.col("error").isNull(), [*CSV_FIELDS, "timestamp"])


def rejected_records(records: DataFrame) -> DataFrame:
    """Records that failed validation, all columns."""
    return _keep(records, F.col("error").isNotNull(), list(records.columns))
