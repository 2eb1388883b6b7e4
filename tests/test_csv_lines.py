"""CSV line splitting and CSV files written and read back."""

from __future__ import annotations

import csv
import io
import random


from critiq.functions.csvline import split_fields
from critiq.schema import CSV_FIELDS
from critiq.sources.review_csv import scan_review_lines
from critiq.sources.sinks import read_reviews_csv, write_reviews_csv


def _python_split(line: str):
    """Brute-force reading of one line under the same grammar, or None."""
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, value = i + 1, []
            while True:
                k = line.find('"', j)
                if k < 0:
                    return None
                value.append(line[j:k])
                if k + 1 < n and line[k + 1] == '"':
                    value.append('"')
                    j = k + 2
                    continue
                i = k + 1
                break
            fields.append("".join(value))
            if i == n:
                return fields
            if line[i] != ",":
                return None
            i += 1
        else:
            k = line.find(",", i)
            if k < 0:
                fields.append(line[i:])
                return fields
            fields.append(line[i:k])
            i = k + 1
            if i == n:
                fields.append("")
                return fields


# Made-up CSV lines, including malformed ones.
LINES = [
    'a,,"b,""c""",',
    "",
    "x",
    '"unclosed,x',
    '"ok" ,x',
    '"a""b"',
    'plain"quote,y',
    ",",
    '"",""',
    "émoji 👍,Ünï",
    '"multi, comma, text",5,"say ""hi"""',
]


def test_split_matches_brute_force_on_fixed_and_random_lines(spark):
    rng = random.Random(7)
    alphabet = ['a', 'b', ',', '"', ' ', 'é']
    lines = LINES + ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 12))) for _ in range(400)]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, line string")
    got = {r.i: r.f for r in df.select("i", split_fields("line").alias("f")).collect()}
    for i, line in enumerate(lines):
        assert got[i] == _python_split(line), repr(line)


def test_python_csv_agrees_on_well_formed_lines():
    for line in ['a,"b,c",d', '"x""y",', "p,q"]:
        assert next(csv.reader(io.StringIO(line))) == _python_split(line)


def test_scan_flags_each_reason(spark):
    # Made-up CSV lines, one per reject reason plus a valid one.
    header = ",".join(CSV_FIELDS)
    rows = [
        ("f.csv", 1, "\ufeff" + header + "\r"),
        ("f.csv", 2, 'Acme,1,5,"t, with comma",,ana,TRUE,2020-01-01T00:00:00.000Z\r'),
        ("f.csv", 3, "Acme,1,5,t,t,ana,TRUE\r"),
        ("f.csv", 4, "Acme, 1,5,t,t,ana,TRUE,2020-01-01T00:00:00.000Z\r"),
        ("f.csv", 5, "Acme,1,5,t,t,ana,TRUE,2020-01-01T00:00:00.00Z"),
        ("f.csv", 6, "Acme,1,5,t,t,ana,TRUE,2020-02-30T00:00:00.000Z"),
        ("f.csv", 7, 'Acme,1,5,"open,t,ana,TRUE,2020-01-01T00:00:00.000Z'),
    ]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    got = {r.line_no: r for r in scan_review_lines(lines).collect()}
    assert got[2].error is None and got[2].text == "t, with comma" and got[2].title == ""
    assert got[2].timestamp == 1577836800
    assert got[3].error == "malformed_row" and got[3].manufacturer is None
    assert got[4].error == "bad_integer"
    assert got[5].error == "bad_date_format"
    assert got[6].error == "bad_date_value"
    assert got[7].error == "malformed_row"


def test_reviews_csv_round_trip_keeps_every_byte(spark, scratch_dir):
    # Made-up review fields with the characters that need quoting.
    rows = [
        ("Acme", 1, 5, 'line\nbreak, "quoted"', " lead", "trail ", "TRUE", "2020-01-01T00:00:00.000Z"),
        ("Zen", 0, 1, "", "", "", "", "2020-01-01T00:00:00.000Z"),
        ("Ünï", 3, 4, "cr\rinside", "crlf\r\nz", "😀", "false", "2020-01-01T00:00:00.000Z"),
        ("Acme", 1, 5, 'line\nbreak, "quoted"', " lead", "trail ", "TRUE", "2020-01-01T00:00:00.000Z"),
    ]
    schema = ", ".join(f"{c} {'long' if c in ('numHelpful', 'rating') else 'string'}" for c in CSV_FIELDS)
    df = spark.createDataFrame(rows, schema).repartition(3)
    path = scratch_dir + "/csv"
    write_reviews_csv(df, path)
    back = read_reviews_csv(spark, path)
    assert sorted(map(tuple, back.collect())) == sorted(rows)
    write_reviews_csv(df, path)  # rerun overwrites
    assert read_reviews_csv(spark, path).count() == len(rows)
    text = "".join(open(p, encoding="utf-8").read() for p in __import__("glob").glob(path + "/part-*"))
    assert '" lead"' in text and '"trail "' in text and ",,,," in text


def test_line_numbers_are_exact_across_file_splits(spark, scratch_dir):
    import os

    from critiq.sources.review_csv import read_review_lines

    # Made-up files: one long file cut into many splits, one tiny, one CRLF.
    files = {
        "long.csv": [f"row {i}," + "x" * (i % 37) for i in range(3000)],
        "tiny.csv": ["only line"],
        "crlf.csv": [f"r{i}\r" for i in range(50)],
    }
    folder = os.path.join(scratch_dir, "lines")
    os.makedirs(folder)
    for name, lines in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(lines) + "\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1024")
    try:
        got = read_review_lines(spark, folder)
        assert got.rdd.getNumPartitions() > 10
        rows = got.collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    want = {(name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)}
    assert len(rows) == len(want) and {(r.file_name, r.line_no, r.line) for r in rows} == want


def test_line_numbers_stay_when_files_are_dealt_anew(spark, scratch_dir):
    from critiq.sources.review_csv import read_review_lines

    folder = f"{scratch_dir}/dealt"
    spark.range(3000).selectExpr("concat('line ', id, ' ', repeat('x', int(id % 50))) AS value").coalesce(1).write.text(folder)
    settings = {"spark.sql.files.maxPartitionBytes": ("2048", "700"), "spark.sql.files.minPartitionNum": ("1", "64")}
    old = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, (before, _) in settings.items():
            spark.conf.set(key, before)
        lines = read_review_lines(spark, folder)
        for key, (_, after) in settings.items():
            spark.conf.set(key, after)
        got = sorted((r.line_no, r.line.split()[1]) for r in lines.collect())
    finally:
        for key, value in old.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    assert got == [(i + 1, str(i)) for i in range(3000)]


def test_read_review_csv_types_and_flags_file_records(spark, scratch_dir):
    import os

    from critiq.sources.review_csv import read_review_csv

    # A made-up delivery with one good line and one with a bad integer.
    folder = os.path.join(scratch_dir, "csv")
    os.makedirs(folder)
    with open(os.path.join(folder, "x.csv"), "w", encoding="utf-8", newline="") as fh:
        fh.write("\ufeff" + ",".join(CSV_FIELDS) + "\r\n")
        fh.write('Acme,3,4,"a, b",,ana,TRUE,2020-01-01T00:00:00.000Z\r\n')
        fh.write("Acme,n/a,4,t,t,bo,TRUE,2020-01-01T00:00:00.000Z\r\n")
    rows = {r.line_no: r for r in read_review_csv(spark, folder).collect()}
    assert set(rows) == {2, 3}
    assert rows[2].error is None and rows[2].text == "a, b" and rows[2].numHelpful == 3
    assert rows[3].error == "bad_integer" and rows[3].file_name == "x.csv"


def test_header_check_of_a_file_without_its_first_line(spark, scratch_dir):
    import os

    from critiq.plans.file_queries import csv_header_check

    # Made-up raw lines: one canonical CRLF file with a mark, one headless file.
    rows = [
        ("a.csv", 1, "\ufeff" + ",".join(CSV_FIELDS) + "\r"),
        ("a.csv", 2, "x"),
        ("a.csv", 2, "x"),
        ("b.csv", 2, "y"),
        ("b.csv", 3, "z"),
    ]
    spark.createDataFrame(rows, "file_name string, line_no long, line string").write.parquet(
        os.path.join(scratch_dir, "review_lines.parquet")
    )
    got = {r.file_name: r for r in csv_header_check(spark, scratch_dir).collect()}
    assert (got["a.csv"].has_bom, got["a.csv"].crlf, got["a.csv"].canonical) == (True, True, True)
    assert got["a.csv"].columns == list(CSV_FIELDS) and got["a.csv"].data_lines == 1
    b = got["b.csv"]
    assert (b.has_bom, b.crlf, b.columns, b.canonical, b.data_lines) == (None, None, None, False, 2)
