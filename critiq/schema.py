"""Field names, result schemas and chart types shared by the whole package."""

from __future__ import annotations

from pyspark.sql import types as T

# The eight review fields, in the column order of the CSV files.
CSV_FIELDS = (
    "manufacturer",
    "numHelpful",
    "rating",
    "text",
    "title",
    "username",
    "doRecommend",
    "date",
)

# Integer-valued review fields; all others are text.
INTEGER_FIELDS = ("numHelpful", "rating")

# String-valued review fields.
STRING_FIELDS = tuple(f for f in CSV_FIELDS if f not in INTEGER_FIELDS)

# The eight fields plus the parsed event time, in report order.
REVIEW_RECORD_FIELDS = (
    "manufacturer",
    "date",
    "doRecommend",
    "numHelpful",
    "rating",
    "text",
    "title",
    "username",
    "timestamp",
)

# Total order used to rank reviews by helpfulness: numHelpful descending, then
# these fields ascending (code-point order for strings).
HELPFUL_TIE_BREAKS = (
    "date",
    "username",
    "title",
    "text",
    "rating",
    "doRecommend",
    "manufacturer",
)

# Chart kinds attached to each report part: none = 0, pie = 1, bar = 2.
CHART_NONE = 0
CHART_PIE = 1
CHART_BAR = 2

# Length of the event-time windows, in seconds (12 hours).
HALF_DAY_SECONDS = 12 * 60 * 60

# Reject reasons, in the order they are tested.
MALFORMED_ROW = "malformed_row"
BAD_INTEGER = "bad_integer"
BAD_DATE_FORMAT = "bad_date_format"
BAD_DATE_VALUE = "bad_date_value"

REVIEW_SCHEMA = T.StructType(
    [
        T.StructField("manufacturer", T.StringType()),
        T.StructField("numHelpful", T.LongType()),
        T.StructField("rating", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("username", T.StringType()),
        T.StructField("doRecommend", T.StringType()),
        T.StructField("date", T.StringType()),
    ]
)

REVIEW_RECORD = T.StructType(
    [
        T.StructField("manufacturer", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("doRecommend", T.StringType()),
        T.StructField("numHelpful", T.LongType()),
        T.StructField("rating", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("username", T.StringType()),
        T.StructField("timestamp", T.LongType()),
    ]
)

USER_REVIEWS = T.StructType(
    [
        T.StructField("username", T.StringType()),
        T.StructField("numRatings", T.LongType()),
    ]
)

COMPUTED_RATING = T.StructType(
    [
        T.StructField("mean", T.DoubleType()),
        T.StructField("min", T.LongType()),
        T.StructField("max", T.LongType()),
    ]
)

RECOMMEND_RATIO = T.StructType(
    [
        T.StructField("doRecommend", T.StringType()),
        T.StructField("numVotes", T.LongType()),
        T.StructField("Percent", T.DoubleType()),
    ]
)


def _chart(data: T.DataType) -> T.StructType:
    return T.StructType(
        [T.StructField("data", data), T.StructField("graph_type", T.IntegerType())]
    )


# The four-part report, one JSON document per row.
REPORT_SCHEMA = T.StructType(
    [
        T.StructField("top_helpful_reviews", _chart(T.ArrayType(REVIEW_RECORD))),
        T.StructField(
            "top_users_most_reviews", T.ArrayType(_chart(T.ArrayType(USER_REVIEWS)))
        ),
        T.StructField("ratings_overview", _chart(COMPUTED_RATING)),
        T.StructField("recommend_ratios", T.ArrayType(_chart(RECOMMEND_RATIO))),
    ]
)

REPORT_COLUMNS = tuple(f.name for f in REPORT_SCHEMA.fields)
