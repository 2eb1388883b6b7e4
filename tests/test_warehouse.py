"""Stored review tables and repaired dates, against results worked out by hand."""

from __future__ import annotations

from pyspark.sql import functions as F

from critiq.functions.dates import epoch_seconds
from critiq.plans.warehouse import load_warehouse, recover_reviews, repair_rejects

# Made-up reviews: a valid one with edge spaces and a newline, one with a loosely written date, one without a date.
SCHEMA = (
    "manufacturer string, numHelpful bigint, rating bigint, text string, title string, username string, "
    "doRecommend string, date string, source_file string, source_line bigint"
)
ROWS = [
    ("Acme", 1, 5, " good\n\"x\" ", "", "ann", "TRUE", "2018-01-20T00:00:00.000Z", "a.csv", 2),
    ("Acme", 1, 5, " good\n\"x\" ", "", "ann", "TRUE", "2018-01-20T00:00:00.000Z", "a.csv", 2),
    ("Acme", 0, 1, "bad", "t", "bob", "FALSE", "2018-01-20 1:00:00+02", "a.csv", 3),
    ("Acme", 0, 1, "bad", "t", "bob", "FALSE", None, "a.csv", 4),
]


DATES = [
    ("2018-01-20T00:00:00.00Z", "2018-01-20T00:00:00.000Z"),
    ("207-09-03T00:00:00.000Z", None),
    ("2018-01-01t0:5:9.98765z", "2018-01-01T00:05:09.987Z"),
    ("2018-01-01 00:30:00+01", "2017-12-31T23:30:00.000Z"),
    ("2018-12-31T23:00:00-14", "2019-01-01T13:00:00.000Z"),
    ("2018-02-30T00:00:00Z", None),
    ("2018-01-01T24:00:00Z", None),
    ("2018-01-01T00:00:00+15", None),
    ("2018-01-01T00:00:00Z\n", None),
    ("0000-01-01T00:00:00+01", None),
    ("9999-12-31T23:00:00-01", None),
    ("0000-01-01T01:00:00+01", "0000-01-01T00:00:00.000Z"),
    ("", None),
    (None, None),
]


def test_repaired_dates(spark):
    rows = [("Acme", 1, 5, "", "", "ann", "TRUE", date, "a.csv", i) for i, (date, _) in enumerate(DATES)]
    repaired = repair_rejects(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {(r["date"], r["repaired_date"]) for r in repaired} == set(DATES)
    renewed = spark.createDataFrame([(r["repaired_date"], r["timestamp"]) for r in repaired], "date string, timestamp bigint")
    assert renewed.where(~epoch_seconds("date").eqNullSafe(F.col("timestamp"))).isEmpty()


def test_second_load_replaces_the_first(spark, tmp_path):
    reviews = spark.createDataFrame(ROWS, SCHEMA)
    for _ in range(2):
        tables = load_warehouse(spark, reviews, str(tmp_path))
        stored = tables["reviews"].collect()
        assert [(r["text"], r["title"], str(r["day"])) for r in stored] == [(" good\n\"x\" ", "", "2018-01-20")] * 2
        assert sorted(r["error"] for r in tables["rejects"].collect()) == ["bad_date_format", "malformed_row"]
        assert tables["report"].first()["ratings_overview"]["data"]["mean"] == 5.0


def test_repaired_reviews_join_the_accepted_ones(spark, tmp_path):
    tables = recover_reviews(spark, spark.createDataFrame(ROWS, SCHEMA), str(tmp_path))
    accepted = sorted((r["date"], r["timestamp"]) for r in tables["accepted"].collect())
    assert accepted == [("2018-01-19T23:00:00.000Z", 1516402800)] + [("2018-01-20T00:00:00.000Z", 1516406400)] * 2
    assert [(r["source_line"], r["error"]) for r in tables["rejects"].collect()] == [(4, "malformed_row")]
