"""The upload parser against a line-by-line Python reading of the dialect."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from assayflow.sources import uploads
from assayflow.sources.tables import UPLOAD_LINES, read_table

from . import dialect_oracle as oracle

# Made-up upload files for the test, covering each rejection rule and dialect quirk.
HANDMADE = [
    (1, "in/2024-01-01/users_000001.csv", 1, ""),
    (1, "in/2024-01-01/users_000001.csv", 2, "  "),
    (1, "in/2024-01-01/users_000001.csv", 3, " User_ID,\tName,\tEMAIL,\tsignup_date\r"),
    (1, "in/2024-01-01/users_000001.csv", 4, "7,\tLee, Jr,\tlee@example.org,\t2023-01-01"),
    (1, "in/2024-01-01/users_000001.csv", 5, "8,\t,\tx@example.org,\tNA\r"),
    (1, "in/2024-01-01/users_000001.csv", 6, "9,\tNA,\t,\t"),
    (1, "in/2024-01-01/users_000001.csv", 7, "\"10\",\tQuoted,\tq@example.org,\t2023-02-02"),
    (1, "in/2024-01-01/users_000001.csv", 8, "11,\ttoo,\tmany,\tfields,\there"),
    (1, "in/2024-01-01/users_000001.csv", 9, "12, Plain, comma, 2023-03-03"),
    (1, "in/2024-01-01/users_000001.csv", 10, "\r"),
    (2, "in/2024-01-01/compounds_000002.csv", 1, "compound_id,\tcompound_name"),
    (2, "in/2024-01-01/compounds_000002.csv", 2, "5,\tAspirin"),
    (3, "in/2024-01-01/user_experiments_000003.csv", 1, "experiment_id,\tuser_id,\texperiment_compound_ids,\texperiment_run_time"),
    (3, "in/2024-01-01/user_experiments_000003.csv", 2, "100,\t7,\t1;2;3,\t15"),
    (3, "in/2024-01-01/user_experiments_000003.csv", 3, "101,\t7,\t,\tNA"),
    (3, "in/2024-01-01/user_experiments_000003.csv", 4, "102,\t7,\t3;,\t-1"),
    (3, "in/2024-01-01/user_experiments_000003.csv", 5, "103,\t7,\t4,\tfast"),
    (3, "in/2024-01-01/user_experiments_000003.csv", 6, "104,\tx7,\t4,\t5"),
    (4, "in/2024-01-01/orders_000004.csv", 1, "a,\tb"),
    (4, "in/2024-01-01/orders_000004.csv", 2, "1,\t2"),
    (5, "in/2024-01-01/compounds_000005.csv", 1, "compound_structure,\tcompound_id,\tcompound_name"),
    (5, "in/2024-01-01/compounds_000005.csv", 2, "NA,\t0042,\tBeta, Blocker"),
    (5, "in/2024-01-01/compounds_000005.csv", 3, "C2H6O,\t43,\t"),
    (6, "in/2024-01-01/users_000006.csv", 1, "\r"),
]


def _check(spark, lines_df, rows):
    records, quarantine, headers, status = oracle.parse(rows)
    classified = uploads.classify(lines_df)
    for kind in oracle.KINDS:
        got = Counter(tuple(r) for r in uploads.parsed_records(classified, kind).collect())
        assert got == Counter(records[kind]), kind
    got_q = Counter(tuple(r) for r in uploads.quarantine(classified).collect())
    assert got_q == Counter(quarantine)
    got_h = Counter(tuple(r) for r in uploads.header_names(lines_df).collect())
    assert got_h == Counter(headers)
    got_s = {tuple(r) for r in uploads.ingest_summary(classified).collect()}
    assert got_s == oracle.summary(status)
    total = lines_df.count()
    parts = classified.groupBy("status").count().agg(F.sum("count")).first()[0]
    assert parts == total


def test_handmade_lines(spark):
    df = spark.createDataFrame(HANDMADE, UPLOAD_LINES)
    _check(spark, df, HANDMADE)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_given_upload_lines(spark, data_root, scale):
    df = read_table(spark, f"{data_root}/{scale}", "upload_lines")
    _check(spark, df, [tuple(r) for r in df.collect()])


def test_kind_filter_matches_full_parse(spark, data_root):
    df = read_table(spark, f"{data_root}/sf0.001", "upload_lines")
    full = uploads.parsed_records(uploads.classify(df), "users")
    only = uploads.parsed_records(uploads.classify(df, ["users"]), "users")
    assert Counter(map(tuple, full.collect())) == Counter(map(tuple, only.collect()))


def test_file_report_adds_up(spark, data_root):
    df = read_table(spark, f"{data_root}/odd", "upload_lines")
    records, quarantine, headers, status = oracle.parse([tuple(r) for r in df.collect()])
    report = {r["upload_id"]: r for r in uploads.file_report(uploads.classify(df)).collect()}
    per_file = {}
    for (upload_id, _), (_, st) in status.items():
        per_file.setdefault(upload_id, Counter())[st] += 1
    assert set(report) == set(per_file)
    for upload_id, c in per_file.items():
        r = report[upload_id]
        assert (r["lines"], r["records"], r["rejected"], r["blank_lines"]) == (
            sum(c.values()), c["record"], c["rejected"], c["blank"])
        assert sum(r[x] for x in uploads.REASONS) == r["rejected"]
