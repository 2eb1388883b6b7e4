"""Unusual inputs that jobs must survive: extreme numbers, huge lines, small files."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from critiq.functions.csvline import split_fields
from critiq.operators.report import build_report
from critiq.plans.review_job import run_csv_review_job
from critiq.schema import CSV_FIELDS
from critiq.sources.sinks import CSV_HEADER, read_reviews_csv, write_reviews_csv

COLUMNS = "manufacturer string, numHelpful bigint, rating bigint, text string, title string, " \
          "username string, doRecommend string, date string, timestamp bigint"


def _reviews(spark, ratings):
    rows = [("m", 1, r, "t", "h", f"u{i}", "TRUE", "2019-01-01T00:00:00.000Z", 1546300800) for i, r in enumerate(ratings)]
    return spark.createDataFrame(rows, COLUMNS)


def test_lines_with_thousands_of_fields_or_quotes_are_split(spark):
    quotes = '"' + '""' * 20_000 + '"'
    lines = spark.createDataFrame([(1, "," * 20_000), (2, f"a,{quotes},b")], "n int, line string")
    sizes = lines.select("n", split_fields("line").alias("f")).select("n", F.size("f"), F.length(F.col("f")[1])).collect()
    assert sorted(map(tuple, sizes)) == [(1, 20_001, 0), (2, 3, 20_000)]


def test_largest_ratings_do_not_overflow_the_report(spark):
    top = 2**63 - 1
    overview = build_report(_reviews(spark, [top, top])).first().ratings_overview.data
    assert (overview.mean, overview.min, overview.max) == (float(top), top, top)


def test_csv_files_keep_all_rows_under_a_row_limit(spark, scratch_dir):
    spark.conf.set("spark.sql.files.maxRecordsPerFile", 5)
    try:
        folder = os.path.join(scratch_dir, "csv")
        write_reviews_csv(_reviews(spark, range(12)).repartition(2), folder)
        assert sorted(r.rating for r in read_reviews_csv(spark, folder).collect()) == list(range(12))
    finally:
        spark.conf.unset("spark.sql.files.maxRecordsPerFile")


def test_csv_job_reports_per_window(spark, scratch_dir):
    days = ["2019-01-01T01:00:00.000Z", "2019-01-01T02:00:00.000Z", "2019-01-02T01:00:00.000Z"]
    lines = [CSV_HEADER, *[f"m,1,5,t,h,u,TRUE,{day}" for day in days]]
    source = os.path.join(scratch_dir, "in")
    spark.createDataFrame([(line,) for line in lines], "value string").coalesce(1).write.text(source)
    report = run_csv_review_job(
        spark, source, os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "errors"), windowed=True
    )
    votes = {r.window_start: r.recommend_ratios[0].data.numVotes for r in report.collect()}
    assert votes == {1546300800: 2, 1546387200: 1}
    assert len(CSV_FIELDS) == 8
