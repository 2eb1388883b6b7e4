"""SQL fragments shared by the reference SQL of several queries (DuckDB)."""

# Java/RE2-compatible shape of a review date (full match).
DATE_SHAPE_RE = (
    "[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9][.][0-9]{3}Z"
)

# Reject reason of a review row, or NULL when it is valid.
REJECT_REASON_SQL = f"""CASE
    WHEN manufacturer IS NULL OR text IS NULL OR title IS NULL OR username IS NULL
         OR doRecommend IS NULL OR date IS NULL THEN 'malformed_row'
    WHEN numHelpful IS NULL OR rating IS NULL THEN 'bad_integer'
    WHEN NOT regexp_full_match(date, '{DATE_SHAPE_RE}') THEN 'bad_date_format'
    WHEN try_strptime(substr(date, 1, 10), '%Y-%m-%d') IS NULL THEN 'bad_date_value'
  END"""

# Epoch seconds of a strictly shaped date with a real day.
EPOCH_SQL = """(CAST(CAST(try_strptime(substr(date, 1, 10), '%Y-%m-%d') AS DATE) - DATE '1970-01-01' AS BIGINT) * 86400
    + CAST(substr(date, 12, 2) AS BIGINT) * 3600
    + CAST(substr(date, 15, 2) AS BIGINT) * 60
    + CAST(substr(date, 18, 2) AS BIGINT))"""

# Valid reviews with their event time.
VALID_REVIEWS_SQL = f"""SELECT *, {EPOCH_SQL} AS timestamp
FROM (SELECT *, {REJECT_REASON_SQL} AS error FROM reviews)
WHERE error IS NULL"""

# Every review row with its reject reason (NULL when valid).
FLAGGED_REVIEWS_SQL = f"""SELECT *, {REJECT_REASON_SQL} AS error FROM reviews"""

# Start of the 12-hour window holding a timestamp.
WINDOW_START_SQL = "(timestamp - (timestamp % 43200 + 43200) % 43200)"

# UTC calendar day of a timestamp.
UTC_DAY_SQL = "(DATE '1970-01-01' + CAST(floor(timestamp / 86400) AS INTEGER))"
