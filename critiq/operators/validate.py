"""Validating review rows and routing rejects.

Every input row gets exactly one outcome: it is valid, or it carries the first
reject reason that applies (missing text fields, then unparseable integers,
then a wrong date shape, then a day that does not exist). Valid rows keep all
their columns and gain ``timestamp``, the event time in epoch seconds. Both
outputs are filters over one flagged frame, so a single scan feeds both.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from critiq.functions.dates import date_error, epoch_seconds, is_valid_date, shaped_epoch_seconds
from critiq.functions.formats import error_line
from critiq.schema import BAD_INTEGER, INTEGER_FIELDS, MALFORMED_ROW, STRING_FIELDS


def reject_reason() -> Column:
    """The first reason that applies to a review row, or NULL if it is valid."""
    missing_text = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in STRING_FIELDS])
    missing_int = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in INTEGER_FIELDS])
    return (
        F.when(missing_text, F.lit(MALFORMED_ROW))
        .when(missing_int, F.lit(BAD_INTEGER))
        .otherwise(date_error("date"))
    )


def is_valid_review() -> Column:
    """True exactly for rows with no reject reason (never NULL).

    Cheaper than the reason itself: a conjunction of null checks (which Parquet
    can evaluate from its statistics) and one date check.
    """
    filled = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in (*STRING_FIELDS, *INTEGER_FIELDS)])
    return filled & is_valid_date("date")


def flag_reviews(reviews: DataFrame) -> DataFrame:
    """Adds ``timestamp`` (epoch seconds, NULL for rejects) and ``error``."""
    return reviews.withColumn("error", reject_reason()).withColumn(
        "timestamp", F.when(F.col("error").isNull(), epoch_seconds("date"))
    )


def split_rejects(reviews: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Splits reviews into (valid rows with ``timestamp``, rejected rows with ``error``)."""
    return valid_reviews(reviews), rejected_reviews(reviews)


def valid_reviews(reviews: DataFrame) -> DataFrame:
    """Valid rows only, every input column unchanged plus ``timestamp``."""
    return reviews.where(is_valid_review()).withColumn("timestamp", shaped_epoch_seconds("date"))


def rejected_reviews(reviews: DataFrame) -> DataFrame:
    """Rejected rows only, every input column unchanged plus ``error``."""
    return reviews.where(~is_valid_review()).withColumn("error", reject_reason())


def error_log_rows(rejected: DataFrame, passthrough: tuple[str, ...] = ()) -> DataFrame:
    """``date, error, line`` for each reject; ``line`` is ``date,error``.

    The date is the raw text, or the empty string when it is missing.
    """
    date = F.coalesce(F.col("date"), F.lit(""))
    return rejected.select(
        date.alias("date"),
        F.col("error"),
        error_line(date, "error").alias("line"),
        *passthrough,
    )


def assign_event_time(valid: DataFrame) -> DataFrame:
    """Adds ``event_time`` as a TimestampType built from epoch ``timestamp``."""
    return valid.withColumn("event_time", F.timestamp_seconds("timestamp"))
