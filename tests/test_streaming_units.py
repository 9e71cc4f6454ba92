"""Streaming building blocks on small hand-built inputs (all records made up)."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from assayflow.operators.versions import apply_changes
from assayflow.sources.tables import EXPERIMENT_CHANGES, EXPERIMENTS
from assayflow.streaming import change_apply, daily_activity, user_stats

UTC = timezone.utc


def ts(day, hour=0):
    return datetime(2024, 1, 1, tzinfo=UTC) + timedelta(days=day, hours=hour)


BASE = [(1, 10, "1;2", 5, ts(0), ts(0, 1)), (2, 10, "3", 7, ts(1), ts(1, 1)),
        (3, 20, "2", None, ts(2), ts(2, 1))]
CHANGES = [
    (100, 1, "upsert", 30, "4", 9, ts(0), ts(5), 1),
    (101, 2, "delete", None, None, None, None, ts(6), 1),
    (102, 1, "upsert", 40, "5", 1, ts(0), ts(3), 2),   # older than change 100, later batch
    (103, 9, "upsert", 20, "6", 2, ts(4), ts(7), 2),   # insert
    (101, 2, "delete", None, None, None, None, ts(6), 2),  # redelivered copy
    (104, 2, "upsert", 10, "3", 7, ts(1), ts(5), 3),   # older than the delete
]


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _base(spark):
    return spark.createDataFrame(BASE, EXPERIMENTS)


def test_change_batches_are_idempotent_and_order_safe(spark, tmp_path):
    base = _base(spark)
    changes = spark.createDataFrame(CHANGES, EXPERIMENT_CHANGES)
    want = _rows(apply_changes(base, changes))
    for order in ([1, 2, 3], [3, 1, 2, 2], [2, 2, 1, 3, 1]):
        path = str(tmp_path / f"target{''.join(map(str, order))}")
        change_apply.write_initial_target(base, path)
        assert _rows(change_apply.read_experiments(spark, path)) == _rows(base.drop("ingested_at"))
        for b in order:
            change_apply.merge_changes(changes.where(F.col("batch_no") == b), path)
        assert _rows(change_apply.read_experiments(spark, path)) == want
        change_apply.compact(spark, path, path + "-compact")
        assert _rows(change_apply.read_experiments(spark, path + "-compact")) == want
    assert [r[0] for r in want] == [1, 3, 9]


def _stream_files(spark, root, batches, schema):
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{root}/part={i:03d}")
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
            .option("recursiveFileLookup", "true").parquet(root))


def test_user_stats_follow_corrections(spark, tmp_path):
    first = [(1, 10, "1", 10, ts(0), ts(0, 1)), (2, 10, "2", None, ts(0), ts(0, 2))]
    second = [(1, 20, "1", 30, ts(0), ts(1)),          # correction moves experiment 1 to user 20
              (2, 10, "2", None, ts(0), ts(0, 2)),     # redelivered copy
              (3, None, "3", 5, ts(1), ts(1, 1))]      # no researcher
    stream = _stream_files(spark, str(tmp_path / "in"), [first, second], EXPERIMENTS)
    out, ckpt = str(tmp_path / "stats"), str(tmp_path / "ckpt")
    user_stats.start_user_stats(stream, out, ckpt).awaitTermination()
    assert _rows(user_stats.read_user_stats(spark, out)) == [(10, 1, None), (20, 1, 30.0)]
    # A restart with nothing new changes nothing.
    user_stats.start_user_stats(stream, out, ckpt).awaitTermination()
    assert _rows(user_stats.read_user_stats(spark, out)) == [(10, 1, None), (20, 1, 30.0)]


def test_daily_activity_counts_late_rows(spark, tmp_path):
    early = [(1, 10, "1", 1, ts(0, 5), ts(0, 6)), (1, 10, "1", 2, ts(0, 5), ts(2)),   # corrected, same day
             (2, 10, "1", 1, ts(0, 7), ts(3))]
    later = [(3, 10, "1", 1, ts(20), ts(20, 1)),
             (4, 10, "1", 1, ts(1), ts(9, 1)),                                          # 8 days after day 1 closed
             (4, 10, "1", 1, ts(1), ts(9, 1)),                                          # its redelivered copy
             (5, 10, "1", 1, ts(2), ts(10))]                                            # exactly at the limit: late
    stream = _stream_files(spark, str(tmp_path / "in"), [early, later], EXPERIMENTS)
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")
    daily_activity.start_daily_activity(stream, sink, ckpt).awaitTermination()
    got = {(r["day"].isoformat(), r["experiments"], r["late_rows"])
           for r in daily_activity.read_daily_activity(spark, sink).collect()}
    assert got == {("2024-01-01", 2, 0), ("2024-01-02", 0, 1), ("2024-01-03", 0, 1), ("2024-01-21", 1, 0)}
    # Records arrived after the limits of the first three days; 2024-01-21 is still open.
    closed = {(r["day"].isoformat(), r["experiments"], r["late_rows"])
              for r in daily_activity.read_daily_activity(spark, sink, True).collect()}
    assert closed == {("2024-01-01", 2, 0), ("2024-01-02", 0, 1), ("2024-01-03", 0, 1)}


def test_future_start_and_repeated_batches_change_no_day(spark, tmp_path):
    first = [(1, 10, "1", 1, ts(400), ts(0, 1)), (2, 10, "1", 1, ts(0), ts(0, 2))]  # one starts 400 days ahead
    second = [(3, 10, "1", 1, ts(1), ts(1, 2))]
    third = [(4, 10, "1", 1, ts(9), ts(9, 2))]
    sink = str(tmp_path / "sink")
    for batch_id, rows in ((0, first), (1, second), (1, second), (2, third), (2, third)):
        daily_activity.record_batch(spark.createDataFrame(rows, EXPERIMENTS), batch_id, sink)
    got = {(r["day"].isoformat(), r["experiments"]) for r in daily_activity.read_daily_activity(spark, sink).collect()}
    assert got == {("2024-01-01", 1), ("2024-01-02", 1), ("2024-01-10", 1), ("2025-02-04", 1)}
    closed = daily_activity.read_daily_activity(spark, sink, True)
    assert {r["day"].isoformat() for r in closed.collect()} == {"2024-01-01", "2024-01-02"}


def test_user_stats_keep_integers_exact_beside_nulls(spark, tmp_path):
    big = 2**53 + 1
    first = [(1, 10, "1", None, ts(0), ts(0, 1)), (1, 10, "1", 5, ts(0), ts(0, 2)), (2, 10, "1", 3, ts(0), ts(0, 1)),
             (2, None, "1", 3, ts(0), ts(0, 0)), (3, big, "1", big, ts(0), ts(0, 1)), (3, None, "1", None, ts(0), ts(0, 0))]
    second = [(1, 10, "1", 7, ts(0), ts(1)), (2, 20, "1", 3, ts(0), ts(1)), (2, None, "1", None, ts(0), ts(0, 5))]
    stream = _stream_files(spark, str(tmp_path / "in"), [first, second], EXPERIMENTS)
    out, ckpt = str(tmp_path / "stats"), str(tmp_path / "ckpt")
    user_stats.start_user_stats(stream, out, ckpt).awaitTermination()
    assert _rows(user_stats.read_user_stats(spark, out)) == [(10, 1, 7.0), (20, 1, 3.0), (big, 1, float(big))]


def test_user_stats_take_the_greatest_version_in_any_order(spark, tmp_path, capsys):
    new, old, body = (1, 20, "1", 30, ts(0), ts(5)), (1, 10, "1", 10, ts(0), ts(1)), (1, 20, "1", 31, ts(0), ts(5))
    batches = [[old, new, old], [old], [new, (2, 10, "1", 4, ts(0), ts(1))], [body, new], [new]]
    stream = _stream_files(spark, str(tmp_path / "in"), batches, EXPERIMENTS)
    user_stats.experiment_deltas(stream).explain()
    assert "Pandas" not in capsys.readouterr().out  # a Python call for each experiment is far too slow
    out = str(tmp_path / "stats")
    user_stats.start_user_stats(stream, out, str(tmp_path / "ckpt")).awaitTermination()
    assert _rows(user_stats.read_user_stats(spark, out)) == [(10, 1, 4.0), (20, 1, 31.0)]


def test_user_stats_can_become_empty(spark, tmp_path):
    first = [(1, 10, "1", 10, ts(0), ts(0, 1))]
    second = [(1, None, "1", 10, ts(0), ts(1))]   # correction removes the researcher
    stream = _stream_files(spark, str(tmp_path / "in"), [first, second], EXPERIMENTS)
    out, ckpt = str(tmp_path / "stats"), str(tmp_path / "ckpt")
    user_stats.start_user_stats(stream, out, ckpt).awaitTermination()
    assert _rows(user_stats.read_user_stats(spark, out)) == []


def test_batch_reads_only_the_months_it_closes(spark, tmp_path):
    sink = tmp_path / "sink"
    for batch_id, day in enumerate((0, 40, 50)):
        daily_activity.record_batch(spark.createDataFrame([(day, 10, "1", 1, ts(day), ts(day, 1))], EXPERIMENTS), batch_id, str(sink))
    # Spoilt on purpose: reading a month that was closed before would now fail.
    for file in (sink / "on_time" / "month=2024-01-01").glob("*.parquet"):
        file.write_bytes(b"spoilt for this test")
        file.with_name(f".{file.name}.crc").unlink()
    late = [(60, 10, "1", 1, ts(60), ts(60, 1)), (61, 10, "1", 1, ts(0), ts(60, 2)), (62, 10, "1", 1, ts(41), ts(60, 2))]
    daily_activity.record_batch(spark.createDataFrame(late, EXPERIMENTS), 3, str(sink))
    closed = daily_activity.read_daily_activity(spark, str(sink), True).collect()
    assert {(r["day"].isoformat(), r["experiments"], r["late_rows"]) for r in closed} == {
        ("2024-01-01", 1, 1), ("2024-02-10", 1, 0), ("2024-02-11", 0, 1), ("2024-02-20", 1, 0)}


def test_user_totals_of_other_researchers_stay_untouched(spark, tmp_path):
    schema = f"{user_stats.RESEARCHER}, {user_stats.TOTALS}"
    user_stats.fold_deltas(spark.createDataFrame([(u, 1, u, 1) for u in range(50)], schema), 0, str(tmp_path), 8)
    before = {p: p.stat().st_mtime_ns for p in tmp_path.rglob("*.parquet")}
    for _ in range(2):  # the second time as after a stop
        user_stats.fold_deltas(spark.createDataFrame([(7, 1, 5, 1), (7, -1, -7, -1)], schema), 1, str(tmp_path), 8)
    after = {p: p.stat().st_mtime_ns for p in tmp_path.rglob("*.parquet")}
    assert before.items() <= after.items() and len({p.parent for p in after.keys() - before.keys()}) == 1
    assert _rows(user_stats.read_user_stats(spark, str(tmp_path))) == [(u, 1, float(u) if u != 7 else 5.0) for u in range(50)]
