"""Queries over valid reviews beyond the four report parts.

Each function reads ``reviews`` from ``tables_dir``, validates it and runs one
analysis from :mod:`critiq.operators.insights`. The SQL constants state the
same results in DuckDB SQL over the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from critiq.operators import insights as I
from critiq.operators import reviews as R
from critiq.plans.review_queries import HELPFUL_ORDER_SQL, load_reviews, load_valid
from critiq.plans.sql_common import UTC_DAY_SQL, VALID_REVIEWS_SQL
from critiq.schema import REVIEW_RECORD_FIELDS

V = f"({VALID_REVIEWS_SQL})"
MONTH_SQL = f"strftime({UTC_DAY_SQL}, '%Y-%m')"
FOLD_SQL = "trim(lower(username), ' ')"
PCT_TRUE_SQL = "CAST(count(*) FILTER (WHERE doRecommend = 'TRUE') AS DOUBLE) * 100.0 / CAST(count(*) AS DOUBLE)"

MANUFACTURER_OVERVIEW_SQL = f"""SELECT manufacturer, count(*) AS reviews, avg(rating)::DOUBLE AS mean,
       min(rating) AS min, max(rating) AS max, {PCT_TRUE_SQL} AS recommend_percent
FROM {V} GROUP BY manufacturer"""


def manufacturer_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per maker: valid reviews, rating mean/min/max and share recommending."""
    return I.manufacturer_overview(load_valid(spark, tables_dir))


MANUFACTURER_RATING_RANK_SQL = f"""SELECT manufacturer, reviews, mean,
       CAST(rank() OVER (ORDER BY mean DESC) AS INTEGER) AS rank
FROM (SELECT manufacturer, count(*) AS reviews, avg(rating)::DOUBLE AS mean FROM {V} GROUP BY manufacturer)"""


def manufacturer_rating_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Makers ranked by mean rating, ties sharing a rank."""
    return I.manufacturer_rating_rank(load_valid(spark, tables_dir))


MANUFACTURER_MONTHLY_RATINGS_SQL = f"""SELECT manufacturer, {MONTH_SQL} AS month, count(*) AS reviews,
       avg(rating)::DOUBLE AS mean
FROM {V} GROUP BY ALL"""


def manufacturer_monthly_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per maker and UTC calendar month: valid reviews and mean rating."""
    return I.manufacturer_monthly_ratings(load_valid(spark, tables_dir))


TOP_REVIEWERS_PER_MANUFACTURER_SQL = f"""SELECT manufacturer, rank, username, numRatings FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY manufacturer ORDER BY numRatings DESC, username) AS INTEGER) AS rank
  FROM (SELECT manufacturer, username, count(*) AS numRatings FROM {V} GROUP BY ALL)) WHERE rank <= 5"""


def top_reviewers_per_manufacturer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each maker, its five most active usernames."""
    return I.top_reviewers_per_manufacturer(load_valid(spark, tables_dir))


TOP_HELPFUL_PER_MANUFACTURER_SQL = f"""SELECT rank, {", ".join(REVIEW_RECORD_FIELDS)} FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY manufacturer ORDER BY {HELPFUL_ORDER_SQL}) AS INTEGER) AS rank
  FROM {V}) WHERE rank <= 10"""


def top_helpful_per_manufacturer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each maker, its ten most helpful valid reviews."""
    top = R.top_helpful_reviews(load_valid(spark, tables_dir), 10, ["manufacturer"])
    return top.select("rank", *REVIEW_RECORD_FIELDS)


RECOMMENDATION_RATIO_BY_MANUFACTURER_SQL = f"""SELECT manufacturer, doRecommend, numVotes,
       CAST(numVotes AS DOUBLE) * 100.0 / CAST(sum(numVotes) OVER (PARTITION BY manufacturer) AS DOUBLE) AS Percent
FROM (SELECT manufacturer, doRecommend, count(*) AS numVotes FROM {V} GROUP BY ALL)"""


def recommendation_ratio_by_manufacturer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each maker, votes and share of each recommendation value."""
    return R.recommendation_ratio(load_valid(spark, tables_dir), ["manufacturer"])


RATING_HISTOGRAM_SQL = f"""SELECT rating, count, CAST(count AS DOUBLE) * 100.0 / CAST(sum(count) OVER () AS DOUBLE) AS percent
FROM (SELECT rating, count(*) AS count FROM {V} GROUP BY rating)"""


def rating_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and share of valid reviews at each rating value."""
    return I.rating_histogram(load_valid(spark, tables_dir))


RATING_RECOMMEND_CROSSTAB_SQL = f"SELECT rating, doRecommend, count(*) AS count FROM {V} GROUP BY ALL"


def rating_recommend_crosstab(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid reviews per (rating, recommendation value) pair."""
    return I.rating_recommend_crosstab(load_valid(spark, tables_dir))


HELPFUL_VOTES_BY_RATING_SQL = f"""SELECT rating, count(*) AS reviews, sum(numHelpful)::BIGINT AS helpful_votes,
       count(*) FILTER (WHERE numHelpful > 0) AS helpful_reviews,
       CAST(sum(numHelpful) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS mean_helpful
FROM {V} GROUP BY rating"""


def helpful_votes_by_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How helpful votes spread over rating values."""
    return I.helpful_votes_by_rating(load_valid(spark, tables_dir))


REVIEW_LENGTH_BY_RATING_SQL = f"""SELECT rating, count(*) AS reviews, avg(length(text))::DOUBLE AS mean_chars,
       max(length(text))::BIGINT AS max_chars, count(*) FILTER (WHERE text = '') AS empty_texts
FROM {V} GROUP BY rating"""


def review_length_by_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and longest text length (code points) per rating value."""
    return I.review_length_by_rating(load_valid(spark, tables_dir))


MONTHLY_RATING_TREND_SQL = f"""SELECT {MONTH_SQL} AS month, count(*) AS reviews, avg(rating)::DOUBLE AS mean,
       {PCT_TRUE_SQL} AS recommend_percent
FROM {V} GROUP BY ALL"""


def monthly_rating_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC calendar month: volume, mean rating and share recommending."""
    return I.monthly_rating_trend(load_valid(spark, tables_dir))


DAILY_REVIEW_COUNTS_SQL = f"""SELECT {UTC_DAY_SQL} AS day, count(*) AS reviews, avg(rating)::DOUBLE AS mean
FROM {V} GROUP BY ALL"""


def daily_review_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC calendar day: valid reviews and mean rating."""
    return I.daily_review_counts(load_valid(spark, tables_dir))


WEEKDAY_REVIEW_COUNTS_SQL = f"""SELECT CAST(isodow({UTC_DAY_SQL}) AS INTEGER) AS weekday, count(*) AS reviews,
       avg(rating)::DOUBLE AS mean
FROM {V} GROUP BY ALL"""


def weekday_review_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ISO weekday (1 = Monday): valid reviews and mean rating."""
    return I.weekday_review_counts(load_valid(spark, tables_dir))


ROLLING_RATING_7D_SQL = f"""WITH d AS (SELECT {UTC_DAY_SQL} AS day, count(*) AS n, sum(rating) AS s FROM {V} GROUP BY ALL)
SELECT a.day, a.n AS reviews, sum(b.n)::BIGINT AS window_reviews,
       CAST(sum(b.s) AS DOUBLE) / CAST(sum(b.n) AS DOUBLE) AS window_mean
FROM d a JOIN d b ON b.day BETWEEN a.day - INTERVAL 6 DAY AND a.day
GROUP BY a.day, a.n"""


def rolling_rating_7d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day with reviews: the mean rating over that day and the six before."""
    return I.rolling_rating(load_valid(spark, tables_dir), 7)


REVIEWER_PROFILES_SQL = f"""SELECT username, count(*) AS reviews, avg(rating)::DOUBLE AS mean,
       sum(numHelpful)::BIGINT AS helpful_votes, min(timestamp) AS first_timestamp,
       max(timestamp) AS last_timestamp, count(DISTINCT manufacturer) AS manufacturers
FROM {V} GROUP BY username"""


def reviewer_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One activity profile per exact username."""
    return I.reviewer_profiles(load_valid(spark, tables_dir))


FIRST_REVIEW_PER_USER_SQL = f"""SELECT {", ".join(REVIEW_RECORD_FIELDS)} FROM (
  SELECT *, row_number() OVER (PARTITION BY username ORDER BY timestamp, date, title, text, rating,
         doRecommend, manufacturer, numHelpful DESC) AS rn FROM {V}) WHERE rn = 1"""


def first_review_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each username's earliest valid review."""
    return I.first_review_per_user(load_valid(spark, tables_dir))


REVIEWER_SESSIONS_SQL = f"""SELECT username, min(timestamp) AS session_start, max(timestamp) AS session_end,
       count(*) AS reviews
FROM (SELECT *, sum(CASE WHEN timestamp - prev > 2592000 THEN 1 ELSE 0 END)
                OVER (PARTITION BY username ORDER BY timestamp ROWS UNBOUNDED PRECEDING) AS session
      FROM (SELECT username, timestamp, lag(timestamp) OVER (PARTITION BY username ORDER BY timestamp) AS prev FROM {V}))
GROUP BY username, session"""


def reviewer_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each username's activity sessions, split at pauses over thirty days."""
    return I.reviewer_sessions(load_valid(spark, tables_dir), 30 * 86400)


TOP_REVIEWERS_CASE_INSENSITIVE_SQL = f"""SELECT rank, username_key, numRatings FROM (
  SELECT *, CAST(row_number() OVER (ORDER BY numRatings DESC, username_key) AS INTEGER) AS rank
  FROM (SELECT {FOLD_SQL} AS username_key, count(*) AS numRatings FROM {V} GROUP BY ALL)) WHERE rank <= 5"""


def top_reviewers_case_insensitive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most active reviewers with case and edge spaces folded."""
    return I.top_reviewers_case_insensitive(load_valid(spark, tables_dir))


CASE_VARIANT_USERNAMES_SQL = f"""SELECT username_key, list(username ORDER BY username) AS variants, sum(n) AS rows
FROM (SELECT {FOLD_SQL} AS username_key, username, count(*) AS n FROM {V} GROUP BY ALL)
GROUP BY username_key HAVING count(*) >= 2"""


def case_variant_usernames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Folded names written in two or more exact ways, with the ways and rows."""
    return I.case_variant_usernames(load_valid(spark, tables_dir))


DISTINCT_REVIEWER_COUNT_SQL = f"""SELECT count(DISTINCT username) AS distinct_usernames,
       count(DISTINCT {FOLD_SQL}) AS distinct_folded FROM {V}"""


def distinct_reviewer_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct usernames, verbatim and folded."""
    return I.distinct_reviewer_count(load_valid(spark, tables_dir))


def distinct_reviewers_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct usernames (HyperLogLog++)."""
    return I.distinct_reviewers_approx(load_valid(spark, tables_dir))


TOP_REVIEWERS_APPROX_SQL = f"""SELECT username, CAST(c AS DOUBLE) AS estimate
FROM (SELECT username, count(*) AS c, sum(count(*)) OVER () AS total FROM {V} GROUP BY username)
WHERE c * 100 >= total"""


def top_reviewers_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviewers writing at least one percent of all valid reviews."""
    return I.heavy_reviewers(load_valid(spark, tables_dir), 1)


def helpful_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate percentiles 50, 90, 99 and 99.9 of helpful votes."""
    return I.helpful_quantiles(load_valid(spark, tables_dir))


def helpful_median_by_manufacturer_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per maker: exact review count and approximate median helpful votes."""
    return I.helpful_median_by_manufacturer(load_valid(spark, tables_dir))




def review_word_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hundred most frequent words in valid review texts."""
    return I.word_frequencies(load_valid(spark, tables_dir), 100)


DUPLICATE_REVIEWS_SQL = """SELECT manufacturer, numHelpful, rating, text, title, username, doRecommend, date,
       count(*) AS copies, count(DISTINCT source_file) AS files
FROM reviews GROUP BY ALL HAVING count(*) > 1"""


def duplicate_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews whose eight fields occur more than once (all rows considered)."""
    return I.duplicate_reviews(load_reviews(spark, tables_dir))


REVIEW_COLUMN_PROFILE_SQL = """SELECT 'manufacturer' AS column, count(*) FILTER (WHERE manufacturer IS NULL) AS nulls, count(DISTINCT manufacturer) AS distinct_values, count(*) FILTER (WHERE manufacturer = '') AS empty_strings, max(length(manufacturer))::BIGINT AS max_chars, NULL::BIGINT AS min_value, NULL::BIGINT AS max_value FROM reviews
UNION ALL
SELECT 'numHelpful', count(*) FILTER (WHERE numHelpful IS NULL), count(DISTINCT numHelpful), NULL::BIGINT, NULL::BIGINT, min(numHelpful), max(numHelpful) FROM reviews
UNION ALL
SELECT 'rating', count(*) FILTER (WHERE rating IS NULL), count(DISTINCT rating), NULL::BIGINT, NULL::BIGINT, min(rating), max(rating) FROM reviews
UNION ALL
SELECT 'text' AS column, count(*) FILTER (WHERE text IS NULL) AS nulls, count(DISTINCT text) AS distinct_values, count(*) FILTER (WHERE text = '') AS empty_strings, max(length(text))::BIGINT AS max_chars, NULL::BIGINT AS min_value, NULL::BIGINT AS max_value FROM reviews
UNION ALL
SELECT 'title' AS column, count(*) FILTER (WHERE title IS NULL) AS nulls, count(DISTINCT title) AS distinct_values, count(*) FILTER (WHERE title = '') AS empty_strings, max(length(title))::BIGINT AS max_chars, NULL::BIGINT AS min_value, NULL::BIGINT AS max_value FROM reviews
UNION ALL
SELECT 'username' AS column, count(*) FILTER (WHERE username IS NULL) AS nulls, count(DISTINCT username) AS distinct_values, count(*) FILTER (WHERE username = '') AS empty_strings, max(length(username))::BIGINT AS max_chars, NULL::BIGINT AS min_value, NULL::BIGINT AS max_value FROM reviews
UNION ALL
SELECT 'doRecommend' AS column, count(*) FILTER (WHERE doRecommend IS NULL) AS nulls, count(DISTINCT doRecommend) AS distinct_values, count(*) FILTER (WHERE doRecommend = '') AS empty_strings, max(length(doRecommend))::BIGINT AS max_chars, NULL::BIGINT AS min_value, NULL::BIGINT AS max_value FROM reviews
UNION ALL
SELECT 'date' AS column, count(*) FILTER (WHERE date IS NULL) AS nulls, count(DISTINCT date) AS distinct_values, count(*) FILTER (WHERE date = '') AS empty_strings, max(length(date))::BIGINT AS max_chars, NULL::BIGINT AS min_value, NULL::BIGINT AS max_value FROM reviews
UNION ALL
SELECT 'source_file' AS column, count(*) FILTER (WHERE source_file IS NULL) AS nulls, count(DISTINCT source_file) AS distinct_values, count(*) FILTER (WHERE source_file = '') AS empty_strings, max(length(source_file))::BIGINT AS max_chars, NULL::BIGINT AS min_value, NULL::BIGINT AS max_value FROM reviews
UNION ALL
SELECT 'source_line', count(*) FILTER (WHERE source_line IS NULL), count(DISTINCT source_line), NULL::BIGINT, NULL::BIGINT, min(source_line), max(source_line) FROM reviews"""


def review_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls, empty strings, distinct values and extremes of every column."""
    return I.column_profile(load_reviews(spark, tables_dir))


def _text_models():
    """The model module, loaded on first use: Spark ML needs numpy, which the
    other queries do not."""
    from critiq.operators import text_models

    return text_models


def recommend_from_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out reviews scored for recommending, from their text and title."""
    return _text_models().recommend_from_text(load_valid(spark, tables_dir))


def rating_from_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out reviews with their star rating predicted from text and title."""
    return _text_models().rating_from_text(load_valid(spark, tables_dir))


def review_topic_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid reviews grouped into topics by the words of their text."""
    return _text_models().topic_clusters(load_valid(spark, tables_dir))


COMPLAINT_WORDS_SQL = f"""WITH told AS (SELECT doRecommend = 'FALSE' AS no, text FROM {V} WHERE doRecommend IN ('FALSE', 'TRUE')),
  totals AS (SELECT count(*) FILTER (WHERE no) AS f, count(*) FILTER (WHERE NOT no) AS t FROM told),
  used AS (SELECT no, unnest(list_distinct(list_transform(
             regexp_split_to_array(text, '[^\\p{{L}}\\p{{Nd}}]+'), lambda w: lower(w)))) AS word FROM told),
  counts AS (SELECT word, count(*) FILTER (WHERE no) AS against, count(*) FILTER (WHERE NOT no) AS in_favour
             FROM used WHERE word <> '' GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY against * t - in_favour * f DESC, word) AS INTEGER) AS rank, word, against, in_favour,
       100 * (against / f - in_favour / t) AS gap
FROM counts, totals WHERE f > 0 AND t > 0 AND against * t > in_favour * f ORDER BY rank LIMIT 50"""


def complaint_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifty words most typical of reviews that advise against a product."""
    return I.complaint_words(load_valid(spark, tables_dir))


MANUFACTURERS_REVIEWED_TOGETHER_SQL = f"""WITH wrote AS (SELECT DISTINCT username, manufacturer FROM {V}),
  sizes AS (SELECT manufacturer, count(*) AS reviewers FROM wrote GROUP BY manufacturer)
SELECT a.manufacturer AS manufacturer_a, b.manufacturer AS manufacturer_b, count(*) AS shared,
       any_value(sa.reviewers) AS reviewers_a, any_value(sb.reviewers) AS reviewers_b
FROM wrote a JOIN wrote b ON a.username = b.username AND a.manufacturer < b.manufacturer
JOIN sizes sa ON sa.manufacturer = a.manufacturer JOIN sizes sb ON sb.manufacturer = b.manufacturer
GROUP BY ALL"""


def manufacturers_reviewed_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of makers with the reviewers they share."""
    return I.manufacturers_reviewed_together(load_valid(spark, tables_dir))


MANUFACTURER_RATING_SHIFTS_SQL = f"""WITH v AS (SELECT manufacturer, rating, {UTC_DAY_SQL} AS day FROM {V}),
  splits AS (SELECT d.manufacturer, d.day AS shift_day,
               count(*) FILTER (WHERE v.day < d.day) AS reviews_before, count(*) FILTER (WHERE v.day >= d.day) AS reviews_after,
               avg(rating) FILTER (WHERE v.day < d.day) AS mean_before, avg(rating) FILTER (WHERE v.day >= d.day) AS mean_after,
               var_pop(rating) FILTER (WHERE v.day < d.day) * reviews_before
                 + var_pop(rating) FILTER (WHERE v.day >= d.day) * reviews_after AS rest,
               var_pop(rating) * count(*) AS whole
             FROM (SELECT DISTINCT manufacturer, day FROM v) d JOIN v ON v.manufacturer = d.manufacturer GROUP BY ALL),
  least AS (SELECT *, min(rest) OVER (PARTITION BY manufacturer) AS best FROM splits WHERE reviews_before > 0 AND whole > 0)
SELECT manufacturer, shift_day, reviews_before, reviews_after, mean_before, mean_after FROM least
WHERE rest - best < whole * 1e-9 QUALIFY row_number() OVER (PARTITION BY manufacturer ORDER BY shift_day) = 1"""


def manufacturer_rating_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each maker, the day on which its ratings changed most."""
    return I.manufacturer_rating_shifts(load_valid(spark, tables_dir))
