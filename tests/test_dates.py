"""Strict date parsing: the accepted layout, calendar checks and epoch values."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from critiq.functions.dates import date_error, epoch_seconds, iso_weekday, utc_day, window_start

# Made-up date texts: valid ones with their epoch seconds, and malformed ones
# with the reason they are rejected.
CASES = [
    ("2019-05-06T07:08:09.987Z", 1557126489, None),
    ("2020-02-29T12:00:00.000Z", 1582977600, None),
    ("1969-12-31T23:59:59.500Z", -1, None),
    ("1970-01-01T00:00:00.000Z", 0, None),
    ("2000-02-29T00:00:00.000Z", 951782400, None),
    ("219-05-06T00:00:00.000Z", None, "bad_date_format"),
    ("2019-05-06T00:00:00.00Z", None, "bad_date_format"),
    ("2019-05-06T00:00:0.000Z", None, "bad_date_format"),
    ("2019-05-06t00:00:00.000z", None, "bad_date_format"),
    ("2019-05-06T00:00:00.000+01", None, "bad_date_format"),
    ("2019-05-06T00:00:00Z", None, "bad_date_format"),
    ("2019-05-06T7:08:09.000Z", None, "bad_date_format"),
    ("2019-05-06T24:00:00.000Z", None, "bad_date_format"),
    ("2019-05-06T23:59:60.000Z", None, "bad_date_format"),
    ("2019-05-06 00:00:00.000Z", None, "bad_date_format"),
    ("2019-05-06T00:00:00.000Z\n", None, "bad_date_format"),
    (" 2019-05-06T00:00:00.000Z", None, "bad_date_format"),
    ("", None, "bad_date_format"),
    (None, None, "bad_date_format"),
    ("2019-02-30T00:00:00.000Z", None, "bad_date_value"),
    ("2019-04-31T00:00:00.000Z", None, "bad_date_value"),
    ("1900-02-29T00:00:00.000Z", None, "bad_date_value"),
    ("2019-13-01T00:00:00.000Z", None, "bad_date_value"),
    ("2019-00-10T00:00:00.000Z", None, "bad_date_value"),
    ("2019-01-00T00:00:00.000Z", None, "bad_date_value"),
]


def test_date_cases(spark):
    df = spark.createDataFrame([(c[0],) for c in CASES], "date string")
    got = {
        r.date: (r.ts, r.err)
        for r in df.select("date", epoch_seconds("date").alias("ts"), date_error("date").alias("err")).collect()
    }
    for text, ts, err in CASES:
        assert got[text] == (ts, err), text


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Kolkata"])
def test_results_do_not_depend_on_session_time_zone(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([("2019-05-06T23:30:00.000Z",)], "date string")
        row = df.select(
            epoch_seconds("date").alias("t"),
            utc_day(epoch_seconds("date")).alias("d"),
            iso_weekday(epoch_seconds("date")).alias("w"),
            window_start(epoch_seconds("date")).alias("s"),
        ).collect()[0]
        assert row.t == 1557185400
        assert str(row.d) == "2019-05-06" and row.w == 1
        assert row.s == 1557144000
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_window_start_floors_negative_times(spark):
    df = spark.createDataFrame([(-1,), (0,), (43199,), (43200,)], "t long")
    assert [r.s for r in df.select(window_start("t").alias("s")).collect()] == [-43200, 0, 0, 43200]


def test_epoch_matches_python_on_many_dates(spark):
    import datetime

    days = [datetime.date(1601, 1, 1) + datetime.timedelta(days=i * 37) for i in range(4000)]
    texts = [f"{d.isoformat()}T13:14:15.999Z" for d in days]
    df = spark.createDataFrame([(t,) for t in texts], "date string")
    got = [r.t for r in df.select(epoch_seconds("date").alias("t")).collect()]
    epoch = datetime.datetime(1970, 1, 1)
    want = [int((datetime.datetime.combine(d, datetime.time(13, 14, 15)) - epoch).total_seconds()) for d in days]
    assert got == want
    assert df.select(F.count_if(date_error("date").isNotNull())).collect()[0][0] == 0
