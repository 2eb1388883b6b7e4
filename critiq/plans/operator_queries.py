"""One query per building block, each run over the whole ``reviews`` table.

These make every step of the review job runnable and checkable on its own:
the source and sinks, projections, pairing, attaching side inputs, global
aggregates, top-n, unions, formats, event time and windows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from critiq.functions import formats
from critiq.functions.formats import error_line
from critiq.operators import primitives as P
from critiq.operators import transactions as T
from critiq.operators.report import build_report, report_json
from critiq.operators.reviews import helpful_order, percent_of, top_reviewers
from critiq.operators import validate
from critiq.operators.validate import split_rejects
from critiq.plans.review_job import run_review_job
from critiq.plans.review_queries import load_reviews, load_valid
from critiq.plans.sql_common import FLAGGED_REVIEWS_SQL, VALID_REVIEWS_SQL
from critiq.schema import CHART_NONE, CSV_FIELDS, REVIEW_RECORD_FIELDS
from critiq.session import new_run_dir
from critiq.sources.review_csv import accepted_reviews, rejected_records, scan_review_lines
from critiq.sources import sinks
from critiq.sources.sinks import write_error_log, write_text
from critiq.sources.tables import read_table, table_path

V = f"({VALID_REVIEWS_SQL})"


TEXT_SINK_SQL = f"""SELECT coalesce(date, '') || ',' || error AS value
FROM ({FLAGGED_REVIEWS_SQL}) WHERE error IS NOT NULL"""


def text_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error-log lines written as a text folder and read back."""
    rejected = split_rejects(load_reviews(spark, tables_dir))[1]
    path = os.path.join(new_run_dir(spark, "text_sink"), "lines")
    write_text(rejected.select(error_line("date", "error").alias("value")), path)
    return spark.read.text(path)


def error_log_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejects of the review table and of the raw CSV lines in one written log."""
    rejected = split_rejects(load_reviews(spark, tables_dir))[1]
    csv_rejects = rejected_records(scan_review_lines(read_table(spark, tables_dir, "review_lines")))
    path = os.path.join(new_run_dir(spark, "error_log_sink"), "errors")
    write_error_log(path, rejected, csv_rejects)
    return spark.read.text(path)


PROJECT_FIELD_SQL = f"SELECT rating FROM {V}"


def project_field(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rating of every valid review, duplicates kept."""
    return P.project_field(load_valid(spark, tables_dir), "rating")


PAIR_WITH_ONE_SQL = f"SELECT username, CAST(1 AS BIGINT) AS one FROM {V}"


def pair_with_one(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(username, 1)`` for every valid review."""
    return P.pair_with_one(load_valid(spark, tables_dir), "username")


DROP_KEY_SQL = f"SELECT CAST(1 AS BIGINT) AS one FROM {V}"


def drop_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The values of the recommendation pairs: one 1 per valid review."""
    pairs = P.pair_with_one(load_valid(spark, tables_dir), "doRecommend")
    return P.drop_key(pairs, "doRecommend")


TAG_CHART_SQL = f"""SELECT {{'mean': avg(rating)::DOUBLE, 'min': min(rating), 'max': max(rating)}} AS data,
       0::INTEGER AS graph_type FROM {V}"""


def tag_chart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rating overview wrapped as ``{data, graph_type}``."""
    valid = load_valid(spark, tables_dir)
    overview = valid.agg(F.avg("rating").cast("double").alias("mean"), F.min("rating").alias("min"),
                         F.max("rating").alias("max"))
    wrapped = formats.tag_chart(F.struct("mean", "min", "max"), CHART_NONE)
    return overview.select(wrapped.alias("c")).select("c.*")


ATTACH_SCALAR_SQL = f"""SELECT username, rating, count(*) OVER () AS total FROM {V}"""


def attach_scalar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid review's username and rating with the total valid count attached."""
    valid = load_valid(spark, tables_dir)
    total = valid.agg(F.count(F.lit(1)).alias("total"))
    return P.attach_scalar(valid.select("username", "rating"), total)


def attach_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each recommendation value's count with the five top reviewers attached."""
    valid = load_valid(spark, tables_dir)
    counts = valid.groupBy("doRecommend").agg(F.count(F.lit(1)).alias("numVotes"))
    top = top_reviewers(valid, 5).select("rank", "username", "numRatings")
    return P.attach_list(counts, top, "top_users", ["rank"])


GLOBAL_MEAN_SQL = f"SELECT avg(rating)::DOUBLE AS mean FROM {V}"
GLOBAL_MIN_SQL = f"SELECT min(rating) AS min FROM {V}"
GLOBAL_MAX_SQL = f"SELECT max(rating) AS max FROM {V}"
GLOBAL_SUM_SQL = f"SELECT count(*)::BIGINT AS sum FROM {V}"


def global_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unrounded mean rating of valid reviews."""
    return P.global_mean(load_valid(spark, tables_dir), "rating")


def global_min(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Smallest rating of valid reviews."""
    return P.global_min(load_valid(spark, tables_dir), "rating")


def global_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Largest rating of valid reviews."""
    return P.global_max(load_valid(spark, tables_dir), "rating")


def global_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum of ones over valid reviews: their count."""
    pairs = P.pair_with_one(load_valid(spark, tables_dir), "doRecommend")
    return P.global_sum(pairs, "one")


SUM_PER_KEY_SQL = f"SELECT doRecommend, count(*) AS count FROM {V} GROUP BY doRecommend"


def sum_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid reviews per recommendation value, as partial-then-final sums of ones."""
    pairs = P.pair_with_one(load_valid(spark, tables_dir), "doRecommend")
    return T.sum_per_key(pairs, "doRecommend")


def group_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid reviews per recommendation value, by gathering then reducing values."""
    pairs = P.pair_with_one(load_valid(spark, tables_dir), "doRecommend")
    return T.group_then_reduce(pairs, "doRecommend")


GROUP_BY_KEY_SQL = SUM_PER_KEY_SQL

TOP_N_SQL = f"""SELECT rank, {", ".join(REVIEW_RECORD_FIELDS)} FROM (
  SELECT *, CAST(row_number() OVER (ORDER BY numHelpful DESC, date, username, title, text, rating,
         doRecommend, manufacturer) AS INTEGER) AS rank FROM {V}) WHERE rank <= 10"""


def top_n(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten largest valid reviews under the helpfulness order."""
    ranked = P.top_n(load_valid(spark, tables_dir), 10, helpful_order())
    return ranked.select(F.col("rank").cast("int"), *REVIEW_RECORD_FIELDS)


def union_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid reviews of the table and accepted records of the raw CSV lines, as one bag."""
    valid = load_valid(spark, tables_dir).select(*CSV_FIELDS, "timestamp")
    csv = accepted_reviews(scan_review_lines(read_table(spark, tables_dir, "review_lines")))
    return sinks.union_all(valid, csv)

PERCENT_OF_TOTAL_SQL = f"""SELECT doRecommend, CAST(count(*) AS DOUBLE) * 100.0 / CAST(sum(count(*)) OVER () AS DOUBLE) AS percent
FROM {V} GROUP BY doRecommend"""


def percent_of_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each recommendation value's share of valid reviews, 0-100, unrounded."""
    counts = load_valid(spark, tables_dir).groupBy("doRecommend").agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n").alias("total"))
    return P.attach_scalar(counts, total).select(
        "doRecommend", percent_of(F.col("n"), F.col("total")).alias("percent")
    )


FORMAT_ERROR_LINES_SQL = f"""SELECT coalesce(date, '') || ',' || error AS line
FROM ({FLAGGED_REVIEWS_SQL}) WHERE error IS NOT NULL"""


def format_error_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``date,reason`` text of every rejected review."""
    rejected = split_rejects(load_reviews(spark, tables_dir))[1]
    return rejected.select(error_line("date", "error").alias("line"))


def to_json_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report serialised as one compact JSON document."""
    return report_json(build_report(load_valid(spark, tables_dir)))


ASSIGN_EVENT_TIME_SQL = f"SELECT source_file, source_line, timestamp, to_timestamp(timestamp) AS event_time FROM {V}"


def assign_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid reviews with their event time as a timestamp column."""
    valid = validate.assign_event_time(load_valid(spark, tables_dir))
    return valid.select("source_file", "source_line", "timestamp", "event_time")


GLOBAL_WINDOW_SQL = f"SELECT count(*) AS reviews, min(timestamp) AS first, max(timestamp) AS last FROM {V}"


def global_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All valid reviews in one window: count and event-time span."""
    return load_valid(spark, tables_dir).agg(
        F.count(F.lit(1)).alias("reviews"), F.min("timestamp").alias("first"),
        F.max("timestamp").alias("last"),
    )


FIXED_WINDOW_SQL = f"""SELECT timestamp - (timestamp % 43200 + 43200) % 43200 AS window_start,
       timestamp - (timestamp % 43200 + 43200) % 43200 + 43200 AS window_end, count(*) AS count
FROM {V} GROUP BY ALL"""


def fixed_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid reviews per 12-hour tumbling event-time window (Spark's ``window``)."""
    timed = validate.assign_event_time(load_valid(spark, tables_dir))
    windows = P.fixed_window(timed).groupBy("window").agg(F.count(F.lit(1)).alias("count"))
    return windows.select(
        F.unix_seconds("window.start").alias("window_start"),
        F.unix_seconds("window.end").alias("window_end"),
        "count",
    )


RESHUFFLE_SQL = f"SELECT rating, username, doRecommend FROM {V}"


def reshuffle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid reviews spread evenly over partitions; the bag is unchanged."""
    return P.reshuffle(load_valid(spark, tables_dir).select("rating", "username", "doRecommend"))


def merge_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four analyses merged into one report row (no files written)."""
    return build_report(load_valid(spark, tables_dir))


def review_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole job with its two outputs; returns the report as written."""
    run = new_run_dir(spark, "review_job")
    return run_review_job(
        spark, table_path(tables_dir, "reviews"), os.path.join(run, "report"), os.path.join(run, "errors")
    )
