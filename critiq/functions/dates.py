"""Strict review-date parsing and event-time helpers.

Review dates must look exactly like ``2019-05-06T07:08:09.987Z``: four-digit
year, two-digit month and day, hour 00-23, minute and second 00-59, exactly
three fraction digits, upper-case ``T`` and ``Z``. Spark's own timestamp parser
is more lenient than that (it takes two fraction digits, a lower-case ``t``, an
offset), so the shape is checked with a regular expression first and only the
calendar day is checked with leap-year arithmetic. The epoch value is the day number of
the calendar date times 86400 plus the clock fields, so it needs no text
formatter, is independent of the session time zone and floors towards minus
infinity by construction.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from critiq.schema import BAD_DATE_FORMAT, BAD_DATE_VALUE, HALF_DAY_SECONDS

# The only accepted layout of a review date (Java regular expression).
DATE_SHAPE = (
    r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
    r"\.[0-9]{3}Z\z"
)

SECONDS_PER_DAY = 86400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def has_date_shape(date: Column | str) -> Column:
    """True when the text has the exact layout; NULL for a NULL date."""
    return _col(date).rlike(DATE_SHAPE)


def _field(d: Column, pos: int, length: int) -> Column:
    return F.substring(d, pos, length).try_cast("bigint")


def is_real_day(date: Column | str) -> Column:
    """For a shaped date: the month is 1-12 and the day exists in that month."""
    d = _col(date)
    y, m, day = _field(d, 1, 4), _field(d, 6, 2), _field(d, 9, 2)
    leap = ((F.pmod(y, F.lit(4)) == 0) & (F.pmod(y, F.lit(100)) != 0)) | (F.pmod(y, F.lit(400)) == 0)
    month_days = (
        F.when(m == 2, F.when(leap, F.lit(29)).otherwise(F.lit(28)))
        .when(m.isin(4, 6, 9, 11), F.lit(30))
        .otherwise(F.lit(31))
    )
    return (m >= 1) & (m <= 12) & (day >= 1) & (day <= month_days)


def is_valid_date(date: Column | str) -> Column:
    """Exact shape and a real calendar day; false (never NULL) otherwise."""
    d = _col(date)
    return F.coalesce(has_date_shape(d) & is_real_day(d), F.lit(False))


def shaped_epoch_seconds(date: Column | str) -> Column:
    """Epoch seconds of a date already known to be valid (no checks).

    The day number comes from ``make_date`` (a plain calendar date, no text
    parsing); call it only where validity is established, e.g. after a filter
    or inside ``F.when(is_valid_date(...), ...)``.
    """
    d = _col(date)
    day = F.make_date(
        _field(d, 1, 4).cast("int"), _field(d, 6, 2).cast("int"), _field(d, 9, 2).cast("int")
    )
    clock = _field(d, 12, 2) * 3600 + _field(d, 15, 2) * 60 + _field(d, 18, 2)
    return F.unix_date(day).cast("bigint") * SECONDS_PER_DAY + clock


def epoch_seconds(date: Column | str) -> Column:
    """Whole epoch seconds (UTC) of a strictly shaped real date, else NULL.

    The fraction is dropped; since it is never negative, this is a floor.
    """
    d = _col(date)
    return F.when(is_valid_date(d), shaped_epoch_seconds(d))


def date_error(date: Column | str) -> Column:
    """Why a date cannot be parsed: a reason code, or NULL when it can.

    A NULL or empty date is a wrong shape.
    """
    d = _col(date)
    return (
        F.when(d.isNull() | ~has_date_shape(d), F.lit(BAD_DATE_FORMAT))
        .when(~is_real_day(d), F.lit(BAD_DATE_VALUE))
    )


#: A date and time that names one instant though it is not written as required: the groups are day, hour, minute,
#: second, decimals and offset in hours.
LOOSE_DATE = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[Tt ]([01]?[0-9]|2[0-3]):([0-5]?[0-9]):([0-5]?[0-9])(?:\.([0-9]+))?"
    r"(?:[Zz]|([+-](?:0[0-9]|1[0-4])))\z"
)


def loose_epoch_seconds(date: Column | str) -> Column:
    """Whole epoch seconds (UTC) of a loosely written date, NULL if it names no single instant or no real day."""
    d = _col(date)
    local = F.when(d.rlike(LOOSE_DATE), F.regexp_replace(d, LOOSE_DATE, "$1T$2:$3:$4Z").try_cast("timestamp"))
    return F.unix_seconds(local) - F.coalesce(F.regexp_extract(d, LOOSE_DATE, 6).try_cast("bigint"), F.lit(0)) * 3600


def utc_text(ts: Column | str, decimals: Column) -> Column:
    """Epoch seconds as ``yyyy-MM-ddTHH:mm:ss.SSSZ``, with ``decimals`` cut or filled up to three digits.

    NULL outside the years 0000 to 9999.
    """
    clock = F.pmod(_col(ts), F.lit(SECONDS_PER_DAY))
    time = F.format_string("T%02d:%02d:%02d.", F.floor(clock / 3600), F.floor(clock / 60) % 60, clock % 60)
    day = utc_day(ts)
    return F.when(F.year(day).between(0, 9999), F.concat(day.cast("string"), time, F.rpad(decimals, 3, "0"), F.lit("Z")))


def window_start(ts: Column | str, size: int = HALF_DAY_SECONDS) -> Column:
    """Start, in epoch seconds, of the epoch-aligned window holding ``ts``."""
    t = _col(ts).cast("bigint")
    return t - F.pmod(t, F.lit(size).cast("bigint"))


def epoch_day(ts: Column | str) -> Column:
    """Days since 1970-01-01 of an epoch-seconds value, floored."""
    t = _col(ts).cast("bigint")
    return ((t - F.pmod(t, F.lit(SECONDS_PER_DAY))) / F.lit(SECONDS_PER_DAY)).cast("int")


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of an epoch-seconds value (time-zone independent)."""
    return F.date_from_unix_date(epoch_day(ts))


def utc_month(ts: Column | str) -> Column:
    """UTC calendar month of an epoch-seconds value, written ``yyyy-MM``."""
    return F.substring(utc_day(ts).cast("string"), 1, 7)


def iso_weekday(ts: Column | str) -> Column:
    """ISO day of week (1 = Monday .. 7 = Sunday) of an epoch-seconds value."""
    # 1970-01-01 was a Thursday (ISO 4).
    return (F.pmod(epoch_day(ts) + F.lit(3), F.lit(7)) + F.lit(1)).cast("int")


def instant_seconds(ts: Column | str) -> Column:
    """Epoch seconds of a TimestampType column."""
    return F.unix_seconds(_col(ts))
