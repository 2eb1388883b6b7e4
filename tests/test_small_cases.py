"""Small invented inputs with results worked out by hand."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from critiq.operators import deliveries as D
from critiq.operators import insights as I
from critiq.operators import primitives as P
from critiq.operators import text_models as M
from critiq.operators import transactions as T
from critiq.sources.sinks import union_all, write_error_log

DAY = 86400


def test_attach_list_gives_every_row_the_sorted_list(spark):
    main = spark.createDataFrame([("x",), ("y",)], "k string")
    side = spark.createDataFrame([(2, "b"), (1, "a")], "rank int, name string")
    got = P.attach_list(main, side, "names", ["rank"]).collect()
    assert {r.k: [s.name for s in r.names] for r in got} == {"x": ["a", "b"], "y": ["a", "b"]}


def test_attach_list_refuses_a_side_that_is_too_long_for_every_row(spark):
    main = spark.createDataFrame([("x",)], "k string")
    side = spark.range(1000).select(F.col("id").alias("rank"), F.repeat(F.lit("n"), 100).alias("name"))
    with pytest.raises(ValueError, match="more than the 50000"):
        P.attach_list(main, side, "names", ["rank"], limit_bytes=50_000)
    assert len(P.attach_list(main, side, "names", ["rank"], limit_bytes=200_000).first().names) == 1000


def test_union_keeps_repeated_rows(spark):
    a, b = spark.createDataFrame([(1,), (2,)], "n int"), spark.createDataFrame([(2,)], "n int")
    assert sorted(r.n for r in union_all(a, b).collect()) == [1, 2, 2]


def test_error_log_gathers_all_rejects(spark, scratch_dir):
    a = spark.createDataFrame([("2020", "bad_date_format")], "date string, error string")
    b = spark.createDataFrame([(None, "malformed_row")], "date string, error string")
    write_error_log(f"{scratch_dir}/log", a, b)
    assert sorted(r.value for r in spark.read.text(f"{scratch_dir}/log").collect()) == [
        ",malformed_row", "2020,bad_date_format",
    ]


def test_card_amounts_and_senders_count_copies_once(spark):
    tx = spark.createDataFrame(
        [(1, "a", "b", "visa", 10.0), (1, "a", "b", "visa", 10.0), (2, "a", "c", "visa", None), (3, "c", "a", "amex", 4.0)],
        "id int, sender string, receiver string, card_type string, amount double",
    )
    assert sorted(map(tuple, T.card_type_amounts(tx).collect())) == [("amex", 1, 4.0, 4.0, 0), ("visa", 2, 10.0, 10.0, 1)]
    assert [tuple(r) for r in T.top_senders(tx, 1).collect()] == [(1, "a", 10.0, 2)]


def test_a_dominant_key_is_gathered_in_short_lists(spark):
    pairs = spark.range(100, numPartitions=3).select(F.lit("k").alias("k"), F.lit(1).alias("one"))
    assert [tuple(r) for r in T.group_then_reduce(pairs, "k", list_bits=2).collect()] == [("k", 100)]


def test_rebalanced_rows_are_the_same_bag(spark):
    assert sorted(r.id for r in P.reshuffle(spark.range(50)).collect()) == list(range(50))


@pytest.fixture()
def files(spark):
    at = lambda day, hour=0: datetime(1970, 1, 1 + day, hour, tzinfo=timezone.utc)
    return spark.createDataFrame(
        [(1, "a", at(20)), (2, "b", at(20, 1)), (3, "c", at(21)), (4, "a", at(22))],
        "delivery_id long, file_name string, delivered_at timestamp",
    )


def test_deliveries_per_day(files):
    got = sorted((r.day.day, r.deliveries, r.files, r.repeats) for r in D.delivery_day_counts(files).collect())
    assert got == [(21, 2, 2, 0), (22, 1, 1, 0), (23, 1, 1, 1)]


def test_late_reviews_are_more_than_a_week_old_on_arrival(spark, files):
    valid = spark.createDataFrame(
        [("a", 1, "", 13 * DAY), ("a", 2, "", 13 * DAY - 1)], "source_file string, source_line long, date string, timestamp long"
    )
    assert [(r.source_line, r.lag_seconds) for r in D.late_reviews(valid, files).collect()] == [(2, 7 * DAY + 1)]


def test_watermark_follows_deliveries_within_and_across_days(spark, files):
    # a brings day 10; b, an hour later, day 2 (dropped) and day 12; c, a day later, day 4 (dropped) and day 5.
    # The second delivery of a comes last, with a watermark of day 5.
    reviews = spark.createDataFrame(
        [("a", 10 * DAY), ("a", 10 * DAY), ("b", 2 * DAY), ("b", 12 * DAY), ("c", 4 * DAY), ("c", 5 * DAY)],
        "source_file string, timestamp long",
    )
    got = {r.window_start // DAY: (r.kept, r.dropped) for r in D.watermarked_window_counts(reviews, reviews, files).collect()}
    assert got == {10: (2, 0), 2: (0, 1), 12: (1, 0), 4: (0, 1), 5: (1, 0)}


def test_rolling_mean_over_seven_days(spark):
    valid = spark.createDataFrame([(0, 1), (6 * DAY, 3), (7 * DAY, 5)], "timestamp long, rating long")
    got = sorted((r.day.day, r.window_reviews, r.window_mean) for r in I.rolling_rating(valid).collect())
    assert got == [(1, 1, 1.0), (7, 2, 2.0), (8, 2, 4.0)]


def test_makers_rank_by_exact_means(spark):
    # The first two means differ by less than a double can show; b and c are equal.
    big = 2**62
    valid = spark.createDataFrame(
        [("a", big + 1), ("a", big), ("b", big), ("b", big), ("c", big), ("d", -1), ("d", -2), ("e", -2)],
        "manufacturer string, rating long",
    )
    assert {r.manufacturer: r["rank"] for r in I.manufacturer_rating_rank(valid).collect()} == {
        "a": 1, "b": 2, "c": 2, "d": 4, "e": 5,
    }


def test_long_texts_count_as_distinct_values(spark):
    table = spark.createDataFrame([("x" * 100,), ("x" * 101,), ("x" * 100,), ("y",), (None,)], "t string")
    row = I.column_profile(table).first()
    assert (row.nulls, row.distinct_values, row.max_chars) == (1, 3, 101)


def test_topics_recover_planted_vocabularies(spark):
    # Invented texts from two separate vocabularies, and one empty text.
    kinds = [["lens", "zoom", "shutter", "focus"], ["soap", "scent", "lather", "skin"]]
    rows = [("f", i, " ".join(kinds[i % 2][j] for j in range(4) if j != i % 4 or i % 3)) for i in range(60)]
    valid = spark.createDataFrame([*rows, ("f", 60, "")], "source_file string, source_line long, text string")
    found = {r.source_line: r for r in M.topic_clusters(valid, k=2, top_words=3).collect()}
    assert len(found) == 61
    assert len({found[i].topic for i in range(0, 60, 2)}) == len({found[i].topic for i in range(1, 60, 2)}) == 1
    assert found[0].topic != found[1].topic


def test_training_rows_are_bounded(spark):
    rows = spark.range(10_000).select(F.lit("f").alias("source_file"), F.col("id").alias("source_line"))
    assert M.bounded_rows(rows, 10_000).count() == 10_000
    assert 800 < M.bounded_rows(rows, 1000).count() < 1200
