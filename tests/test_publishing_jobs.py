"""Publishing jobs: exact round trips and the incremental refresh against a full rebuild."""

import json
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from assayflow.operators.features import build_feature_table
from assayflow.operators.versions import current_experiments
from assayflow.plans import features, publishing, refresh, reports
from assayflow.sources.tables import EXPERIMENT_CHANGES, LabTables


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_incremental_refresh_equals_full_rebuild(spark, data_root, scale, tmp_path):
    d = f"{data_root}/{scale}"
    t = LabTables(spark, d)
    got = refresh.incremental_feature_refresh(spark, d, path=str(tmp_path / "features"), buckets=8)
    want = build_feature_table(t.researchers, reports.merged_experiments(spark, d), t.compounds)
    assert got.dtypes == want.dtypes
    assert _rows(got) == _rows(want)


def test_refresh_of_one_researcher_leaves_other_buckets_alone(spark, data_root, tmp_path):
    t, path = LabTables(spark, f"{data_root}/sf0.001"), str(tmp_path / "features")
    base = current_experiments(t.experiments)
    refresh.write_bucketed(build_feature_table(t.researchers, base, t.compounds), path, 8)
    row = base.where("user_id IS NOT NULL").orderBy("experiment_id").first()
    change = spark.createDataFrame([(1, row["experiment_id"], "delete", None, None, None, None, row["started_at"], 1)], EXPERIMENT_CHANGES)
    done = refresh.refresh_features(spark, path, base, change, t.researchers, t.compounds, 8)
    assert (done.touched_users, done.rewritten_buckets) == (1, 2)
    assert len(list((tmp_path / "features" / "version=2").glob("user_bucket=*"))) == 2
    want = build_feature_table(t.researchers, base.where(F.col("experiment_id") != row["experiment_id"]), t.compounds)
    assert _rows(refresh.read_bucketed(spark, path).select(*want.columns)) == _rows(want)
    # A version without its success mark, as a killed write leaves it, is not read.
    (tmp_path / "features" / "version=3" / "user_bucket=0").mkdir(parents=True)
    assert refresh.read_bucketed(spark, path).count() == want.count()


def test_scan_and_create_return_the_feature_rows(spark, data_root):
    d = f"{data_root}/sf0.001"
    want = features.feature_table(spark, d)
    for job in (publishing.scan_published_features, publishing.create_feature_table):
        got = job(spark, d)
        assert got.dtypes == want.dtypes
        assert _rows(got) == _rows(want)


def test_json_export_round_trips(spark, data_root):
    d = f"{data_root}/odd"
    table = features.feature_table(spark, d)
    epoch = datetime(1970, 1, 1)

    def as_record(r):
        rec = r.asDict()
        if rec["signup_date"] is not None:
            rec["signup_date"] = int((rec["signup_date"] - epoch).total_seconds() * 1000)
        return tuple(sorted(rec.items()))

    want = Counter(as_record(r) for r in table.collect())
    got = Counter(tuple(sorted(json.loads(r["json"]).items()))
                  for r in publishing.export_feature_json(spark, d).collect())
    assert got == want


def test_partitioned_export_round_trips(spark, data_root, tmp_path):
    d = f"{data_root}/odd"
    path = str(tmp_path / "by_month")
    table = features.feature_table(spark, d)
    want = Counter(tuple(r) + (None if r["signup_date"] is None else r["signup_date"].strftime("%Y-%m"),)
                   for r in table.collect())
    assert _rows(publishing.export_features_partitioned(spark, d, path=path)) == want
    # A rerun replaces the folder's contents rather than adding to them.
    assert _rows(publishing.export_features_partitioned(spark, d, path=path)) == want
