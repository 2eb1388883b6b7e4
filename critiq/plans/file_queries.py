"""Queries about files: CSV scanning and headers, deliveries, lateness."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from critiq.functions.csvline import BOM
from critiq.operators import deliveries as D
from critiq.operators.validate import flag_reviews
from critiq.plans.review_queries import load_reviews, load_valid
from critiq.plans.sql_common import FLAGGED_REVIEWS_SQL, VALID_REVIEWS_SQL, WINDOW_START_SQL
from critiq.schema import CSV_FIELDS
from critiq.session import new_run_dir
from critiq.sources.review_csv import scan_review_lines
from critiq.sources.sinks import read_reviews_csv
from critiq.sources.sinks import write_reviews_csv as write_csv
from critiq.sources.tables import read_table


def load_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "review_files")


def csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every data line of the raw CSV files as a typed record with its reject reason."""
    return scan_review_lines(read_table(spark, tables_dir, "review_lines"))


CSV_HEADER_CHECK_SQL = f"""SELECT file_name,
       CASE WHEN h IS NOT NULL THEN starts_with(h, chr(65279)) END AS has_bom,
       CASE WHEN h IS NOT NULL THEN ends_with(h, chr(13)) END AS crlf,
       CASE WHEN h IS NOT NULL THEN string_split(regexp_replace(regexp_replace(h, '^' || chr(65279), ''), chr(13) || '$', ''), ',') END AS columns,
       coalesce(regexp_replace(regexp_replace(h, '^' || chr(65279), ''), chr(13) || '$', '') = '{",".join(CSV_FIELDS)}', false) AS canonical,
       data_lines
FROM (SELECT file_name, min(line) FILTER (WHERE line_no = 1) AS h,
             count(DISTINCT line_no) FILTER (WHERE line_no > 1) AS data_lines
      FROM review_lines GROUP BY file_name)"""


def csv_header_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per CSV file: byte-order mark, CRLF, header columns, canonical order, data lines."""
    lines = read_table(spark, tables_dir, "review_lines")
    per_file = lines.groupBy("file_name").agg(
        F.min(F.when(F.col("line_no") == 1, F.col("line"))).alias("h"),
        F.count_distinct(F.when(F.col("line_no") > 1, F.col("line_no"))).alias("data_lines"),
    )
    clean = F.regexp_replace(F.regexp_replace("h", rf"\A{BOM}", ""), r"\r\z", "")
    columns = F.split(clean, ",")
    canonical = F.array(*[F.lit(c) for c in CSV_FIELDS])
    return per_file.select(
        "file_name",
        F.col("h").startswith(BOM).alias("has_bom"),
        F.col("h").endswith("\r").alias("crlf"),
        columns.alias("columns"),
        F.coalesce(columns == canonical, F.lit(False)).alias("canonical"),
        "data_lines",
    )


FILE_ROW_COUNTS_SQL = f"""SELECT source_file, count(*) AS rows, count(*) FILTER (WHERE error IS NULL) AS valid,
       count(*) FILTER (WHERE error IS NOT NULL) AS rejected,
       coalesce((SELECT count(*) FROM review_files f WHERE f.file_name = r.source_file), 0) AS deliveries
FROM ({FLAGGED_REVIEWS_SQL}) r GROUP BY source_file"""


def file_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source file: rows, valid, rejected and number of deliveries."""
    flagged = flag_reviews(load_reviews(spark, tables_dir))
    return D.file_row_counts(flagged, load_files(spark, tables_dir))


REDELIVERED_FILES_SQL = """SELECT file_name, count(*) AS deliveries, min(delivered_at) AS first_delivered_at,
       max(delivered_at) AS last_delivered_at
FROM review_files GROUP BY file_name HAVING count(*) >= 2"""


def redelivered_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files delivered more than once, with first and last arrival."""
    return D.redelivered_files(load_files(spark, tables_dir))


DELIVERY_DAY_COUNTS_SQL = """SELECT CAST(timezone('UTC', delivered_at) AS DATE) AS day, count(*) AS deliveries,
       count(DISTINCT file_name) AS files, count(*) FILTER (WHERE rn > 1) AS repeats
FROM (SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY delivered_at, delivery_id) AS rn
      FROM review_files) GROUP BY ALL"""


def delivery_day_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC arrival day: deliveries, distinct files and repeat deliveries."""
    return D.delivery_day_counts(load_files(spark, tables_dir))


LATE_REVIEWS_SQL = f"""SELECT source_file, source_line, date, timestamp, arrival,
       CAST(epoch(arrival) AS BIGINT) - timestamp AS lag_seconds
FROM ({VALID_REVIEWS_SQL}) v
JOIN (SELECT file_name, min(delivered_at) AS arrival FROM review_files GROUP BY file_name) f
  ON f.file_name = v.source_file
WHERE CAST(epoch(arrival) AS BIGINT) - timestamp > 604800"""


def late_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid reviews dated more than a week before their file first arrived."""
    return D.late_reviews(load_valid(spark, tables_dir), load_files(spark, tables_dir))


WATERMARKED_WINDOW_COUNTS_SQL = f"""WITH d AS (SELECT DISTINCT * FROM reviews),
v AS (SELECT * FROM ({VALID_REVIEWS_SQL.replace("FROM reviews", "FROM d")})),
a AS (SELECT v.*, f.delivery_id, f.delivered_at FROM v JOIN review_files f ON f.file_name = v.source_file),
m AS (SELECT delivery_id, max(max(timestamp)) OVER (ORDER BY delivered_at, delivery_id
                                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 604800 AS wm
      FROM a GROUP BY delivery_id, delivered_at),
c AS (SELECT {WINDOW_START_SQL} AS window_start, wm FROM a JOIN m USING (delivery_id))
SELECT window_start,
       count(*) FILTER (WHERE wm IS NULL OR window_start + 43200 > wm) AS kept,
       count(*) FILTER (WHERE NOT (wm IS NULL OR window_start + 43200 > wm)) AS dropped
FROM c GROUP BY window_start"""


def watermarked_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-window counts with rows more than seven days behind the newest dropped."""
    reviews = load_reviews(spark, tables_dir)
    valid = load_valid(spark, tables_dir)
    return D.watermarked_window_counts(valid, reviews, load_files(spark, tables_dir))


WRITE_REVIEWS_CSV_SQL = f"SELECT {', '.join(CSV_FIELDS)} FROM ({VALID_REVIEWS_SQL})"


def write_reviews_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid reviews written as headered CSV files, then read back from them."""
    path = os.path.join(new_run_dir(spark, "write_reviews_csv"), "reviews_csv")
    write_csv(load_valid(spark, tables_dir).select(*CSV_FIELDS), path)
    return read_reviews_csv(spark, path)
