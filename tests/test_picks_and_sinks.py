"""Pick rules on small hand-built cases, publish-if-changed, exports and normalisers."""

import json
import unicodedata
from collections import Counter

import pytest
from pyspark.sql import functions as F

from assayflow.operators import picks as pk
from assayflow.operators.diff import row_differences, tables_equal
from assayflow.operators.features import build_feature_table
from assayflow.operators.usage import compound_lists, user_compound_counts
from assayflow.plans import reports
from assayflow.sinks.export import json_records
from assayflow.sinks.tables import create_table_if_absent, publish_if_changed
from assayflow.sources.tables import COMPOUNDS, EXPERIMENTS, RESEARCHERS, LabTables

CASES = [
    # (lists of one user, most_frequent picks, legacy picks)
    (["1;2", "2;3"], [2], [1]),
    (["4;5;6"], [4, 5, 6], [4, 5, 6]),
    (["4;5", "4;5"], [4, 5], [4]),
    (["9;9;10"], [9], [10]),
    (["7;7"], [7], [7]),
    ([None, "3"], [3], [3]),
    (["01;1"], [1], [1]),
    (["4;7", "7;9"], [7], [4]),
    ([" 12 ;n/a;;CMPD-3;12;"], [12], [12]),
]


def _experiments(spark, lists):
    rows = [(i, 1, lst, 10, None, None) for i, lst in enumerate(lists)]
    return spark.createDataFrame(rows, EXPERIMENTS)


@pytest.mark.parametrize("lists,frequent,legacy", CASES)
def test_pick_rules(spark, lists, frequent, legacy):
    counts = user_compound_counts(_experiments(spark, lists))
    assert sorted(r[0] for r in pk.picks(counts, pk.MOST_FREQUENT).select("compound_id").collect()) == frequent
    assert sorted(r[0] for r in pk.picks(counts, pk.LEGACY).select("compound_id").collect()) == legacy


def test_compound_list_has_counts(spark):
    counts = user_compound_counts(_experiments(spark, ["3;1;3", "10;1"]))
    assert compound_lists(counts).first()["compounds"] == [(1, 2), (3, 2), (10, 1)]


def test_unmatched_rows_are_kept(spark):
    # Made-up records: user 2 has no experiments, user 3 is unregistered, compound 9 is
    # never picked and compound 8 is not registered.
    people = spark.createDataFrame([(1, "a", "a@x", "2023-01-01"), (2, "b", "b@x", "2023-02-30"),
                                    (1, "a", "a@x", "2023-01-01")], RESEARCHERS)
    runs = spark.createDataFrame([(1, 1, "5", 10, None, None), (2, 3, "8", None, None, None),
                                  (3, None, "5", 7, None, None)], EXPERIMENTS)
    catalog = spark.createDataFrame([(5, "five", "C5"), (9, "nine", None)], COMPOUNDS)
    rows = Counter(tuple(r) for r in build_feature_table(people, runs, catalog).collect())
    from datetime import datetime
    jan = datetime(2023, 1, 1)
    assert rows == Counter({
        (1, "a", "a@x", jan, 1, 10.0, 5, "five", "C5"): 2,
        (2, "b", "b@x", None, None, None, None, None, None): 1,
        (3, None, None, None, 1, None, 8, None, None): 1,
        (None, None, None, None, None, None, 9, "nine", None): 1,
    })


def test_publish_only_when_changed(spark):
    table = "publish_test.t"
    df = spark.createDataFrame([(1, "a", 1.5), (2, None, 2.0), (2, None, 2.0)], "k BIGINT, s STRING, v DOUBLE")
    assert publish_if_changed(spark, df, table).changed
    assert not publish_if_changed(spark, df.orderBy(F.desc("k")), table).changed
    extra = df.unionByName(df.limit(1).where("k = 1"))
    assert publish_if_changed(spark, extra, table).changed
    changed = extra.withColumn("v", F.when(F.col("k") == 2, 2.5).otherwise(F.col("v")))
    assert publish_if_changed(spark, changed, table).changed
    retyped = changed.withColumn("k", F.col("k").cast("int"))
    res = publish_if_changed(spark, retyped, table)
    assert res.changed and res.rows == 4
    assert dict(spark.table(table).dtypes)["k"] == "int"
    assert not publish_if_changed(spark, retyped, table).changed


def test_create_leaves_existing_table(spark):
    table = "create_test.t"
    df = spark.createDataFrame([(1, "a")], "k BIGINT, s STRING")
    assert create_table_if_absent(spark, df, table)
    other = spark.createDataFrame([(2, 3)], "k INT, x INT")
    assert not create_table_if_absent(spark, other, table)
    assert [tuple(r) for r in spark.table(table).collect()] == [(1, "a")]


def test_row_differences_counts_copies(spark):
    a = spark.createDataFrame([(1, None), (1, None), (2, "x")], "k BIGINT, s STRING")
    b = spark.createDataFrame([(1, None), (3, "y"), (3, "y")], "k BIGINT, s STRING")
    got = Counter(tuple(r) for r in row_differences(a, b).collect())
    assert got == Counter({("removed", 1, 1, None): 1, ("removed", 1, 2, "x"): 1, ("added", 2, 3, "y"): 1})
    assert tables_equal(a, a.orderBy("s")) and not tables_equal(a, b)


def test_json_records_keep_nulls_and_millis(spark):
    df = spark.sql("SELECT 1L AS id, CAST(NULL AS STRING) AS s, TIMESTAMP_NTZ'2023-01-01 00:00:00' AS t, "
                   "0.1D + 0.2D AS v, 'é/\"' AS u")
    rec = json.loads(json_records(df).first()["json"])
    assert rec == {"id": 1, "s": None, "t": 1672531200000, "v": 0.1 + 0.2, "u": 'é/"'}


def test_text_normalisers_match_python(spark, data_root):
    data_dir = f"{data_root}/odd"
    t = LabTables(spark, data_dir)
    by_norm = {}
    for r in t.researchers.collect():
        if r["email"] is None:
            continue
        norm = unicodedata.normalize("NFKC", r["email"]).strip().lower()
        if norm:
            ids, n = by_norm.get(norm, (set(), 0))
            by_norm[norm] = (ids | {r["user_id"]}, n + 1)
    want = {k: (sorted(v[0]), v[1]) for k, v in by_norm.items() if len(v[0]) >= 2}
    got = {r[0]: (r[1], r[2]) for r in reports.researcher_email_duplicates(spark, data_dir).collect()}
    assert got == want

    import re
    names = {}
    for r in t.compounds.collect():
        if r["compound_name"] is None:
            continue
        k = unicodedata.normalize("NFKC", r["compound_name"]).lower()
        k = re.sub(r"\s*-\s*", "-", re.sub(r"\s+", " ", k)).strip()
        if k:
            ids, raw = names.get(k, (set(), set()))
            names[k] = (ids | {r["compound_id"]}, raw | {r["compound_name"]})
    want = {k: (sorted(v[0]), len(v[1])) for k, v in names.items() if len(v[0]) >= 2}
    got = {r[0]: (r[1], r[2]) for r in reports.compound_name_variants(spark, data_dir).collect()}
    assert got == want
