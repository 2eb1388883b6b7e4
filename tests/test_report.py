"""The four-part report: golden CSV input, empty input, and agreement with the
flat queries on the test tables."""

from __future__ import annotations

import glob
import json
import os

import pytest

from critiq.plans import report_queries as RQ
from critiq.plans import review_queries as Q
from critiq.plans.review_job import run_csv_review_job
from critiq.sources.review_csv import HeaderMismatch

# A small invented CSV: quoting, an empty title, a duplicate, case-sensitive
# names, an empty recommendation, ties at both cut-offs and two rejected rows.
GOLDEN_CSV = (
    "\ufeffmanufacturer,numHelpful,rating,text,title,username,doRecommend,date\n"
    'Acme,9,5,"Says ""hello"", then sings",Loud & clear,ana,TRUE,2020-01-01T00:00:00.000Z\n'
    "Acme,7,4,Does the job,,bo,TRUE,2020-01-01T11:59:59.999Z\n"
    "Acme,7,1,Broke in a week,Poor,Ana,FALSE,2020-01-01T12:00:00.000Z\n"
    "Acme,0,5,Bought another,Again,ana,TRUE,2020-01-02T00:00:00.000Z\n"
    "Acme,0,5,Bought another,Again,ana,TRUE,2020-01-02T00:00:00.000Z\n"
    "Zenith,2,3,Not sure yet,Early days,cy,,2020-01-02T06:00:00.000Z\n"
    "Zenith,1,2,Dim screen,Meh,cy,FALSE,2020-01-02T07:00:00.000Z\n"
    "Zenith,0,4,Good value,Fine,bo,TRUE,2020-01-02T08:00:00.000Z\n"
    "Acme,99,1,Short fraction,Rejected,dee,FALSE,2020-01-03T00:00:00.00Z\n"
    "Acme,50,1,No such day,Rejected,dee,FALSE,2020-02-30T00:00:00.000Z\n"
)

EXPECTED_GOLDEN = {
    "top_helpful_reviews": {
        "data": [
            {"manufacturer": "Acme", "date": "2020-01-01T00:00:00.000Z", "doRecommend": "TRUE",
             "numHelpful": 9, "rating": 5, "text": 'Says "hello", then sings',
             "title": "Loud & clear", "username": "ana", "timestamp": 1577836800},
            {"manufacturer": "Acme", "date": "2020-01-01T11:59:59.999Z", "doRecommend": "TRUE",
             "numHelpful": 7, "rating": 4, "text": "Does the job", "title": "",
             "username": "bo", "timestamp": 1577879999},
        ],
        "graph_type": 2,
    },
    "top_users_most_reviews": [
        {"data": [{"username": "ana", "numRatings": 3}, {"username": "bo", "numRatings": 2}],
         "graph_type": 2}
    ],
    "ratings_overview": {"data": {"mean": 3.625, "min": 1, "max": 5}, "graph_type": 0},
    "recommend_ratios": [
        {"data": {"doRecommend": "", "numVotes": 1, "Percent": 12.5}, "graph_type": 1},
        {"data": {"doRecommend": "FALSE", "numVotes": 2, "Percent": 25.0}, "graph_type": 1},
        {"data": {"doRecommend": "TRUE", "numVotes": 5, "Percent": 62.5}, "graph_type": 1},
    ],
}


def _write(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)


def _read_lines(folder: str) -> list[str]:
    lines = []
    for part in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(part, encoding="utf-8") as fh:
            lines.extend(fh.read().splitlines())
    return lines


def test_golden_csv_through_both_sinks(spark, scratch_dir):
    _write(os.path.join(scratch_dir, "in", "a.csv"), GOLDEN_CSV)
    out, err = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "err")
    from critiq.plans.review_job import run_csv_review_job as job

    # Smaller top-k sizes make both cut-offs fall on ties.
    job(spark, os.path.join(scratch_dir, "in"), out, err, n_helpful=2, n_users=2)
    docs = [json.loads(line) for line in _read_lines(out)]
    assert docs == [EXPECTED_GOLDEN]
    assert sorted(_read_lines(err)) == [
        "2020-01-03T00:00:00.00Z,bad_date_format",
        "2020-02-30T00:00:00.000Z,bad_date_value",
    ]
    # Rerunning overwrites both outputs.
    job(spark, os.path.join(scratch_dir, "in"), out, err, n_helpful=2, n_users=2)
    assert len(_read_lines(out)) == 1 and len(_read_lines(err)) == 2


def test_crlf_and_reordered_columns_bind_by_name(spark, scratch_dir):
    header = "date,username,manufacturer,numHelpful,rating,text,title,doRecommend"
    body = "2020-01-01T00:00:00.000Z,ana,Acme,1,5,ok,t,TRUE"
    _write(os.path.join(scratch_dir, "in", "a.csv"), f"{header}\r\n{body}\r\n")
    _write(os.path.join(scratch_dir, "in", "b.csv"), f"\ufeff{header}\n{body}\n")
    report = run_csv_review_job(
        spark, os.path.join(scratch_dir, "in"),
        os.path.join(scratch_dir, "o"), os.path.join(scratch_dir, "e"),
    ).collect()[0]
    assert report.ratings_overview.data.mean == 5.0
    assert report.top_users_most_reviews[0].data[0].asDict() == {"username": "ana", "numRatings": 2}
    assert report.top_helpful_reviews.data[0].manufacturer == "Acme"


def test_files_disagreeing_on_column_order_fail(spark, scratch_dir):
    _write(os.path.join(scratch_dir, "in", "a.csv"),
           "manufacturer,numHelpful,rating,text,title,username,doRecommend,date\n")
    _write(os.path.join(scratch_dir, "in", "b.csv"),
           "date,numHelpful,rating,text,title,username,doRecommend,manufacturer\n")
    with pytest.raises(HeaderMismatch):
        run_csv_review_job(spark, os.path.join(scratch_dir, "in"),
                           os.path.join(scratch_dir, "o"), os.path.join(scratch_dir, "e"))


def test_header_only_input_gives_empty_report(spark, scratch_dir):
    _write(os.path.join(scratch_dir, "in", "a.csv"),
           "manufacturer,numHelpful,rating,text,title,username,doRecommend,date\n"
           "Acme,x,5,t,t,u,TRUE,2020-01-01T00:00:00.000Z\n")
    report = run_csv_review_job(
        spark, os.path.join(scratch_dir, "in"),
        os.path.join(scratch_dir, "o"), os.path.join(scratch_dir, "e"),
    ).collect()
    assert len(report) == 1
    r = report[0]
    assert r.ratings_overview.data.asDict() == {"mean": None, "min": None, "max": None}
    assert r.top_helpful_reviews.data == [] and r.recommend_ratios == []
    assert r.top_users_most_reviews[0].data == []
    raw = json.loads(_read_lines(os.path.join(scratch_dir, "o"))[0])
    assert raw["ratings_overview"] == {"data": {"mean": None, "min": None, "max": None}, "graph_type": 0}
    assert raw["recommend_ratios"] == [] and raw["top_helpful_reviews"]["data"] == []


def test_report_agrees_with_flat_queries(spark, sf001):
    report = RQ.review_report(spark, sf001).collect()
    assert len(report) == 1
    r = report[0]
    helpful = [row.asDict() for row in Q.top_helpful_reviews(spark, sf001).orderBy("rank").collect()]
    assert [h.asDict() for h in r.top_helpful_reviews.data] == [
        {k: v for k, v in h.items() if k != "rank"} for h in helpful
    ]
    users = Q.top_reviewers(spark, sf001).orderBy("rank").collect()
    assert [(u.username, u.numRatings) for u in r.top_users_most_reviews[0].data] == [
        (u.username, u.numRatings) for u in users
    ]
    overview = Q.ratings_overview(spark, sf001).collect()[0]
    assert r.ratings_overview.data.asDict() == {"mean": overview.mean, "min": overview.min, "max": overview.max}
    ratios = Q.recommendation_ratio(spark, sf001).orderBy("doRecommend").collect()
    assert [x.data.asDict() for x in r.recommend_ratios] == [
        {"doRecommend": x.doRecommend, "numVotes": x.numVotes, "Percent": x.Percent} for x in ratios
    ]
    assert {x.graph_type for x in r.recommend_ratios} == {1}
    assert r.top_helpful_reviews.graph_type == 2 and r.ratings_overview.graph_type == 0


def test_windowed_report_matches_window_queries(spark, sf001):
    report = RQ.windowed_review_report(spark, sf001)
    counts = {r.window_start: r["count"] for r in Q.window_review_counts(spark, sf001).collect()}
    rows = report.collect()
    assert {r.window_start for r in rows} == set(counts)
    for r in rows:
        assert sum(x.data.numVotes for x in r.recommend_ratios) == counts[r.window_start]
        assert len(r.top_helpful_reviews.data) == min(10, counts[r.window_start])


def test_deduplicated_report_has_no_repeated_review(spark, sf001):
    r = RQ.deduplicated_review_report(spark, sf001).collect()[0]
    data = [tuple(x) for x in r.top_helpful_reviews.data]
    assert len(data) == len(set(data)) == 10


def test_missing_input_path_fails(spark, scratch_dir):
    from pyspark.errors import AnalysisException

    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        run_csv_review_job(spark, os.path.join(scratch_dir, "nothing-here"),
                           os.path.join(scratch_dir, "o"), os.path.join(scratch_dir, "e"))


def test_windowed_report_of_empty_input_has_no_rows(spark, sf0001):
    from critiq.operators.report import build_report

    valid = Q.load_valid(spark, sf0001).limit(0).withColumn("window_start", Q.window_start("timestamp"))
    assert build_report(valid, ["window_start"]).count() == 0
    assert build_report(valid.drop("window_start")).count() == 1


def test_combined_report_counts_both_inputs(spark, odd_dir):
    from critiq.plans.file_queries import csv_scan
    from critiq.sources.review_csv import accepted_reviews

    report = RQ.combined_review_report(spark, odd_dir).collect()[0]
    expected = Q.load_valid(spark, odd_dir).count() + accepted_reviews(csv_scan(spark, odd_dir)).count()
    assert sum(x.data.numVotes for x in report.recommend_ratios) == expected


def test_command_line_writes_both_outputs(spark, sf0001, scratch_dir):
    from critiq.cli import main

    out, err = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "err")
    assert main(["report", "--input", os.path.join(sf0001, "reviews.parquet"),
                 "--output", out, "--errors", err]) == 0
    docs = [json.loads(line) for line in _read_lines(out)]
    assert len(docs) == 1 and set(docs[0]) == {
        "top_helpful_reviews", "top_users_most_reviews", "ratings_overview", "recommend_ratios"}
    assert len(_read_lines(err)) == Q.error_log(spark, sf0001).count()
    # A rerun replaces both outputs instead of adding to them.
    main(["report", "--input", os.path.join(sf0001, "reviews.parquet"), "--output", out, "--errors", err])
    assert len(_read_lines(out)) == 1
    assert len(_read_lines(err)) == Q.error_log(spark, sf0001).count()


def test_windowed_report_parts_equal_per_window_queries(spark, odd_dir):
    report = {r.window_start: r for r in RQ.windowed_review_report(spark, odd_dir).collect()}
    helpful, users, ratios = {}, {}, {}
    for r in Q.top_helpful_reviews_by_window(spark, odd_dir).orderBy("window_start", "rank").collect():
        d = r.asDict()
        helpful.setdefault(d.pop("window_start"), []).append({k: v for k, v in d.items() if k != "rank"})
    for r in Q.top_reviewers_by_window(spark, odd_dir).orderBy("window_start", "rank").collect():
        users.setdefault(r.window_start, []).append((r.username, r.numRatings))
    for r in Q.recommendation_ratio_by_window(spark, odd_dir).orderBy("window_start", "doRecommend").collect():
        ratios.setdefault(r.window_start, []).append((r.doRecommend, r.numVotes, r.Percent))
    overview = {r.window_start: (r.mean, r.min, r.max) for r in Q.ratings_overview_by_window(spark, odd_dir).collect()}
    assert set(report) == set(overview)
    for w, r in report.items():
        assert [x.asDict() for x in r.top_helpful_reviews.data] == helpful[w]
        assert [(x.username, x.numRatings) for x in r.top_users_most_reviews[0].data] == users[w]
        assert [(x.data.doRecommend, x.data.numVotes, x.data.Percent) for x in r.recommend_ratios] == ratios[w]
        assert (r.ratings_overview.data.mean, r.ratings_overview.data.min, r.ratings_overview.data.max) == overview[w]
