"""Loading newly arrived review CSV files into a typed table, once per file name.

Files land in a folder; a file stream picks up new ones. Each micro-batch
skips file names loaded by earlier batches (and keeps the delivery with the
smallest path of a name arriving twice in one batch), parses the rest as in
:mod:`critiq.sources.review_csv`, and writes three outputs under its batch id:
the parsed records, the ``date,reason`` lines of rejected records, and the
file names it loaded. Later batches read the committed names to skip repeat
deliveries, so the set of loaded names survives restarts along with Spark's
own checkpoint.

Files are read line by line (splittable), and lines get their exact numbers
from their file split and scan position (see
:func:`critiq.sources.review_csv.number_lines`), so a delivery of any size is
read in parallel.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from critiq.functions.formats import error_line
from critiq.session import stored
from critiq.sources.review_csv import (
    RECORD_COLUMNS,
    bind_header,
    clean_header,
    line_sources,
    number_scanned_lines,
    parse_data_lines,
    rejected_records,
)
from critiq.streaming.versioned import VersionedTables, run_until_done

RECORD_DDL = (
    "file_name string, line_no bigint, manufacturer string, numHelpful bigint, rating bigint, "
    "text string, title string, username string, doRecommend string, date string, "
    "timestamp bigint, error string"
)


def read_file_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None):
    reader = spark.readStream.option("recursiveFileLookup", True).option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return line_sources(reader.text(landing_dir))


def _loaded_names(spark: SparkSession, tables: VersionedTables, upto: int | None) -> DataFrame:
    if upto is None:
        return spark.createDataFrame([], "file_name string")
    names = spark.read.parquet(os.path.join(tables.root, "loaded"))
    return names.where(F.col("batch_id") <= upto).select("file_name")


def ingest_batch(spark: SparkSession, tables: VersionedTables, scanned: DataFrame, batch_id: int) -> None:
    prev = tables.last_committed(before=batch_id)
    # Ids are taken once, on the batch's own scan, and stored with the lines.
    scanned = stored(scanned.withColumn("_id", F.monotonically_increasing_id()), "ingest-lines")
    # One delivery per new file name: the first path seen for it.
    paths = scanned.groupBy("file_name").agg(F.min("_path").alias("_path"))
    fresh = paths.join(_loaded_names(spark, tables, prev), "file_name", "left_anti")
    lines = number_scanned_lines(scanned.join(fresh.select("_path"), "_path", "left_semi"))
    # The header of earlier batches binds this one too: files of one table must agree on it.
    headers = lines.where(F.col("line_no") == 1).select(clean_header("line").alias("header"))
    headers = headers.union(tables.read("header", prev, "header string")).distinct()
    tables.write("header", headers, batch_id)
    columns = bind_header(tables.read("header", batch_id, "header string"))
    records = parse_data_lines(lines.where(F.col("line_no") > 1), columns)
    tables.write("records", records.select(*RECORD_COLUMNS), batch_id)
    rejects = rejected_records(tables.read("records", batch_id, RECORD_DDL))
    tables.write("errors", rejects.select(error_line("date", "error").alias("value")), batch_id)
    tables.write("loaded", fresh.select("file_name"), batch_id)
    tables.commit(batch_id)


def start_csv_ingest(
    spark: SparkSession, landing_dir: str, checkpoint_dir: str, output_dir: str,
    max_files_per_trigger: int | None = None, once: bool = True,
):
    tables = VersionedTables(spark, output_dir)
    stream = read_file_stream(spark, landing_dir, max_files_per_trigger)
    writer = (
        stream.writeStream.foreachBatch(lambda df, bid: ingest_batch(spark, tables, df, bid))
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="30 seconds")
    return writer.start()


def ingested_records(spark: SparkSession, output_dir: str) -> DataFrame:
    """All records loaded by committed batches."""
    tables = VersionedTables(spark, output_dir)
    last = tables.last_committed()
    if last is None:
        return spark.createDataFrame([], RECORD_DDL)
    records = spark.read.parquet(os.path.join(output_dir, "records"))
    return records.where(F.col("batch_id") <= last).select(*RECORD_COLUMNS)


def incremental_csv_ingest(
    spark: SparkSession, landing_dir: str, work_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Runs the ingest stream until the landing folder is drained; returns the table."""
    q = start_csv_ingest(
        spark, landing_dir, os.path.join(work_dir, "checkpoint"), os.path.join(work_dir, "out"),
        max_files_per_trigger,
    )
    run_until_done(q)
    return ingested_records(spark, os.path.join(work_dir, "out"))
