"""Streaming jobs: restarting at any point neither loses nor double-counts rows."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from critiq.operators import insights as I
from critiq.operators import reviews as R
from critiq.operators.report import build_report
from critiq.plans import review_queries as Q
from critiq.schema import CSV_FIELDS
from critiq.streaming import review_stream as S
from critiq.streaming.versioned import run_until_done


def _arrivals(spark, tables_dir, landing, parts):
    """Yields after writing each of ``parts`` slices of the reviews table into ``landing``.

    Every row lands in exactly one slice, so the slices together are the table.
    """
    reviews = Q.load_reviews(spark, tables_dir).withColumn(
        "_part", F.pmod(F.xxhash64("source_file", "source_line"), F.lit(parts))
    )
    for i in range(parts):
        folder = os.path.join(landing, f"arrival-{i}")
        reviews.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(folder)
        yield folder


def _drain(start, source, work, **kw):
    q = start(source=source, checkpoint_dir=os.path.join(work, "ck"), output_dir=os.path.join(work, "out"), **kw)
    run_until_done(q)


@pytest.mark.parametrize("table_set", ["sf0001", "odd_dir"])
def test_window_counts_survive_restarts(spark, table_set, request, scratch_dir):
    tables_dir = request.getfixturevalue(table_set)
    landing = os.path.join(scratch_dir, "landing")
    work = os.path.join(scratch_dir, "work")
    for _ in _arrivals(spark, tables_dir, landing, 4):  # files arrive between runs; each run is a restart
        _drain(lambda **k: S.start_window_counts(spark, **k), landing + "/*", work, max_files_per_trigger=1)
    _drain(lambda **k: S.start_window_counts(spark, **k), landing + "/*", work)  # nothing new
    got = sorted(map(tuple, S.current_window_counts(spark, os.path.join(work, "out")).collect()))
    want = sorted(map(tuple, Q.window_review_counts(spark, tables_dir).select("window_start", "count").collect()))
    assert got == want


@pytest.mark.parametrize("table_set", ["sf0001", "odd_dir"])
def test_upsert_survives_restarts(spark, table_set, request, scratch_dir):
    tables_dir = request.getfixturevalue(table_set)
    landing = os.path.join(scratch_dir, "landing")
    upsert_work = os.path.join(scratch_dir, "u")
    for _ in _arrivals(spark, tables_dir, landing, 3):
        _drain(lambda **k: S.start_reviewer_upsert(spark, **k), landing + "/*", upsert_work)
    valid = Q.load_valid(spark, tables_dir)
    upserted = sorted(map(tuple, S.current_reviewers(spark, os.path.join(upsert_work, "out")).collect()))
    profiles = I.reviewer_profiles(valid).select("username", "reviews", "last_timestamp")
    assert upserted == sorted(map(tuple, profiles.collect()))


@pytest.mark.parametrize("table_set", ["sf0001", "odd_dir"])
def test_live_sessions_take_in_late_reviews(spark, table_set, request, scratch_dir):
    from critiq.streaming import live_sessions

    tables_dir = request.getfixturevalue(table_set)
    landing, work = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "work")
    for _ in _arrivals(spark, tables_dir, landing, 3):  # slices mix all dates, so later ones join earlier sessions
        _drain(lambda **k: live_sessions.start_sessions(spark, **k), landing + "/*", work)
    got = live_sessions.current_sessions(spark, os.path.join(work, "out")).collect()
    want = I.reviewer_sessions(Q.load_valid(spark, tables_dir)).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, want))


def test_bucketed_table_rewrites_only_touched_buckets(spark, scratch_dir):
    from critiq.streaming.buckets import BucketedTable
    from critiq.streaming.versioned import VersionedTables

    tables = VersionedTables(spark, scratch_dir)
    table = BucketedTable(tables, "sums", "name string, n bigint", ["name"], buckets=16)
    total = lambda rows: rows.groupBy("name").agg(F.sum("n").alias("n"))
    names = [f"user {i}" for i in range(40)] + [None]
    batches = [[(name, 1) for name in names], [("user 3", 5)], [], [(None, 2), ("new", 1)]]
    for batch_id, rows in enumerate(batches):
        for _ in range(2):  # the same batch twice, as after a failure
            table.merge(spark.createDataFrame(rows, "name string, n bigint"), total, batch_id)
        tables.commit(batch_id)
    assert len([d for d in os.listdir(os.path.join(scratch_dir, "sums", "batch_id=1")) if d.startswith("bucket=")]) == 1
    want = dict.fromkeys(names, 1) | {"user 3": 6, None: 3, "new": 1}
    assert {r.name: r.n for r in table.read(tables.last_committed()).collect()} == want


def test_replayed_batch_overwrites_its_own_version(spark, scratch_dir):
    from critiq.streaming.versioned import VersionedTables

    tables = VersionedTables(spark, os.path.join(scratch_dir, "t"))
    batch = spark.createDataFrame([("ana", 1)], "username string, n bigint")
    for _ in range(2):  # the same batch id twice, as after a failure
        prev = tables.read("users", tables.last_committed(before=0), "username string, n bigint")
        tables.write("users", prev.unionByName(batch), 0)
        tables.commit(0)
    assert tables.read("users", tables.last_committed(), "username string, n bigint").collect()[0].n == 1


def test_top_k_merges_exactly_across_batches(spark, sf0001):
    valid = Q.load_valid(spark, sf0001)
    halves = valid.randomSplit([0.5, 0.5], seed=1)
    merged = R.ranked_top(
        R.ranked_top(halves[0], R.helpful_order(), 10).drop("rank").unionByName(
            R.ranked_top(halves[1], R.helpful_order(), 10).drop("rank")
        ),
        R.helpful_order(), 10,
    )
    assert merged.orderBy("rank").collect() == R.ranked_top(valid, R.helpful_order(), 10).orderBy("rank").collect()


def test_csv_ingest_loads_each_file_once_across_restarts(spark, scratch_dir):
    from critiq.streaming.csv_ingest import incremental_csv_ingest as ingest

    # Made-up CSV deliveries: a.csv arrives twice (second copy altered to show
    # it is skipped), b.csv once, each in its own run.
    header = "\ufeffmanufacturer,numHelpful,rating,text,title,username,doRecommend,date"
    good = "Acme,1,5,ok,t,ana,TRUE,2020-01-01T00:00:00.000Z"
    bad = "Acme,x,5,ok,t,ana,TRUE,2020-01-01T00:00:00.000Z"
    deliveries = [
        ("d1", "a.csv", f"{header}\r\n{good}\r\n{bad}\r\n"),
        ("d2", "b.csv", f"{header}\n{good}\n"),
        ("d3", "a.csv", f"{header}\n{good}\n{good}\n{good}\n"),
    ]
    landing, work = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "work")
    for folder, name, text in deliveries:
        os.makedirs(os.path.join(landing, folder))
        with open(os.path.join(landing, folder, name), "w", encoding="utf-8", newline="") as fh:
            fh.write(text)
        table = ingest(spark, landing, work)
    rows = sorted((r.file_name, r.line_no, r.error) for r in table.collect())
    assert rows == [("a.csv", 2, None), ("a.csv", 3, "bad_integer"), ("b.csv", 2, None)]
    errors = spark.read.parquet(os.path.join(work, "out", "errors")).collect()
    assert [e.value for e in errors] == ["2020-01-01T00:00:00.000Z,bad_integer"]

    # A later file with another column order would swap fields under the stored header.
    os.makedirs(os.path.join(landing, "d4"))
    with open(os.path.join(landing, "d4", "c.csv"), "w", encoding="utf-8") as fh:
        fh.write("numHelpful,manufacturer,rating,text,title,username,doRecommend,date\n")
    with pytest.raises(Exception, match="disagree on column order"):
        ingest(spark, landing, work)


def test_delivery_stream_matches_declarative_watermark_counts(spark, sf001, scratch_dir):
    import time

    from critiq.plans.file_queries import watermarked_window_counts
    from critiq.streaming.watermark import dropped_rows, streaming_watermarked_counts

    reviews = Q.load_reviews(spark, sf001)
    files = spark.read.parquet(os.path.join(sf001, "review_files.parquet"))
    order = files.orderBy("delivered_at", "delivery_id").select("delivery_id", "file_name").collect()
    landing = os.path.join(scratch_dir, "deliveries")
    base = time.time() - 10 * len(order)
    for seq, d in enumerate(order):  # one file per delivery, arrival times in order
        folder = os.path.join(landing, f"tmp-{seq:05d}")
        reviews.where(F.col("source_file") == d.file_name).distinct().coalesce(1).write.parquet(folder)
        part = [p for p in os.listdir(folder) if p.endswith(".parquet")][0]
        target = os.path.join(landing, f"{seq:05d}-{d.delivery_id}.parquet")
        os.link(os.path.join(folder, part), target)
        os.utime(target, (base + 10 * seq, base + 10 * seq))
    got = streaming_watermarked_counts(spark, os.path.join(landing, "*.parquet"), os.path.join(scratch_dir, "w"))
    want = watermarked_window_counts(spark, sf001)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    dropped = sum(r.dropped for r in want.collect())
    assert dropped > 0 and dropped_rows(spark, os.path.join(scratch_dir, "w", "out")).count() == dropped


def test_live_report_survives_restarts(spark, sf0001, scratch_dir):
    from critiq.streaming.live_report import current_report, live_error_log, live_review_report

    landing, work = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "work")
    for _ in _arrivals(spark, sf0001, landing, 3):
        report = live_review_report(spark, landing + "/*", work, max_files_per_trigger=1)
    want = build_report(Q.load_valid(spark, sf0001)).collect()
    assert report.collect() == want
    # Each stream published after its last batch; the newer one saw both states.
    assert current_report(spark, work).collect() == want
    assert live_error_log(spark, work).count() == Q.error_log(spark, sf0001).count()


def test_changed_counts_are_computed_once_a_batch(spark, scratch_dir):
    from critiq.streaming.live_report import RATIOS_DDL, merge_changed_counts
    from critiq.streaming.versioned import VersionedTables

    computed = spark.sparkContext.accumulator(0)

    def noted(parts):
        for part in parts:
            computed.add(part.num_rows)
            yield part

    counts, rows = (VersionedTables(spark, os.path.join(scratch_dir, name)) for name in ("counts", "rows"))
    batches = [[("u", "ann", 3), ("r", "TRUE", 2), ("r", "FALSE", 1), ("g", "", 3)],
               [("u", "bob", 1), ("r", "TRUE", 3), ("r", "", 1), ("g", "", 5)]]
    schema = "kind string, key string, n bigint, s decimal(38,0), lo bigint, hi bigint"
    for i, batch in enumerate(batches):
        changed = spark.createDataFrame([(*row, None, 1, 5) for row in batch], schema).mapInArrow(noted, schema)
        merge_changed_counts(counts, rows, changed, i, 10, 5)
    assert computed.value == 8
    assert sorted(map(tuple, counts.read("ratios", 1, RATIOS_DDL).collect())) == [("", 1), ("FALSE", 1), ("TRUE", 3)]


@pytest.mark.parametrize("table_set", ["sf0001", "odd_dir"])
def test_revised_report_counts_newest_opinions_in_any_order_of_arrival(spark, table_set, request, scratch_dir):
    from critiq.streaming import revisions

    tables_dir = request.getfixturevalue(table_set)
    landing, work = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "work")
    for _ in _arrivals(spark, tables_dir, landing, 3):  # each run is a restart
        _drain(lambda **k: revisions.start_revisions(spark, **k), landing + "/*", work)
    rows = [r.asDict() for r in Q.load_valid(spark, tables_dir).select(*CSV_FIELDS, "timestamp").collect()]
    order = lambda r: (-r["timestamp"], -r["numHelpful"], r["date"], r["username"], r["title"], r["text"], r["rating"],
                       r["doRecommend"], r["manufacturer"])
    newest = {}
    for row in sorted(rows, key=order):
        newest.setdefault((row["username"], row["manufacturer"]), row)
    fields = "manufacturer string, numHelpful bigint, rating bigint, text string, title string, username string, "
    counted = spark.createDataFrame(list(newest.values()), fields + "doRecommend string, date string, timestamp bigint")
    got = revisions.revised_report(spark, os.path.join(work, "out")).collect()
    assert got == build_report(counted).collect()
    assert sum(r.data.numVotes for r in got[0].recommend_ratios) == len(newest)
