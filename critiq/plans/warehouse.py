"""Stored tables for later use: the warehouse load and the repair of rejected reviews.

Every load writes a new version of its tables and commits it at the end. Readers
take the newest committed version, so a load that is run again replaces rows
instead of adding them, and one that fails half-way changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from critiq.functions.dates import LOOSE_DATE, loose_epoch_seconds, utc_day, utc_text
from critiq.operators.report import build_report
from critiq.operators.validate import rejected_reviews, valid_reviews
from critiq.plans.review_queries import load_reviews
from critiq.schema import BAD_DATE_FORMAT, CSV_FIELDS, REVIEW_RECORD_FIELDS
from critiq.session import new_run_dir, stored
from critiq.streaming.versioned import VersionedTables


def _load(spark: SparkSession, folder: str, tables: dict[str, DataFrame], by_day: str = "") -> dict[str, DataFrame]:
    """Writes all tables as one new version and returns them as read back."""
    store = VersionedTables(spark, folder)
    last = store.last_committed()
    version = 0 if last is None else last + 1
    for name, table in tables.items():
        if name == by_day:
            store.write(name, table.hint("rebalance", "day"), version, ("day",))
        else:
            store.write(name, table, version)
    store.commit(version)
    return {name: store.read(name, version, table.schema).select(*table.columns) for name, table in tables.items()}


def load_warehouse(spark: SparkSession, reviews: DataFrame, folder: str) -> dict[str, DataFrame]:
    """Fills the tables ``reviews`` (valid rows, divided by UTC day), ``rejects`` (whole rows with their reason)
    and ``report`` (one row with nested columns)."""
    valid = valid_reviews(reviews)
    tables = {
        "reviews": valid.select(*REVIEW_RECORD_FIELDS, utc_day("timestamp").alias("day")),
        "rejects": rejected_reviews(reviews),
        "report": build_report(valid.select(*CSV_FIELDS, "timestamp")),
    }
    return _load(spark, folder, tables, by_day="reviews")


def review_warehouse_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads the review table into a fresh warehouse folder; returns the stored reviews."""
    return load_warehouse(spark, load_reviews(spark, tables_dir), new_run_dir(spark, "warehouse"))["reviews"]


def repair_rejects(reviews: DataFrame) -> DataFrame:
    """Every rejected row with ``error``, and ``repaired_date`` and ``timestamp`` where only its date's form was wrong."""
    instant = F.when(F.col("error") == BAD_DATE_FORMAT, loose_epoch_seconds("date"))
    return (
        rejected_reviews(reviews)
        .withColumn("_instant", instant)
        .withColumn("repaired_date", utc_text("_instant", F.regexp_extract("date", LOOSE_DATE, 5)))
        .withColumn("timestamp", F.when(F.col("repaired_date").isNotNull(), F.col("_instant")))
        .drop("_instant")
    )


def recover_reviews(spark: SparkSession, reviews: DataFrame, folder: str) -> dict[str, DataFrame]:
    """Stores valid and repaired reviews as ``accepted``, and the others whole with their reason as ``rejects``.

    ``examined`` has every rejected row with its repaired date, if it has one. Rejects are examined once.
    """
    rejects = stored(repair_rejects(reviews), "examined-rejects")
    repaired = rejects.where(F.col("repaired_date").isNotNull()).withColumn("date", F.col("repaired_date"))
    left = rejects.where(F.col("repaired_date").isNull()).drop("repaired_date", "timestamp")
    accepted = valid_reviews(reviews).unionByName(repaired.drop("error", "repaired_date"))
    return _load(spark, folder, {"accepted": accepted, "rejects": left}) | {"examined": rejects}


def recover_rejected_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rejected review with its repaired date, if it has one; accepted and remaining rows are stored."""
    return recover_reviews(spark, load_reviews(spark, tables_dir), new_run_dir(spark, "recovered"))["examined"]
