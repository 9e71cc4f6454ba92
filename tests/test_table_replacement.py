"""Replacing a stored table survives failed and interrupted writes."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from assayflow.sinks import tables


@pytest.fixture
def target(spark):
    tables.ensure_namespace(spark, "replacement")
    spark.sql("DROP TABLE IF EXISTS replacement.t")
    tables.overwrite_table(spark.range(5).toDF("old"), "replacement.t")
    return "replacement.t"


def test_failed_write_keeps_the_old_table(spark, target):
    broken = spark.range(100).select(F.when(F.col("id") == 99, F.raise_error(F.lit("broken"))).otherwise(F.lit("x")).alias("new"))
    with pytest.raises(Exception, match="broken"):
        tables.overwrite_table(broken, target)
    assert sorted(r.old for r in spark.table(target).collect()) == [0, 1, 2, 3, 4]
    tables.overwrite_table(spark.range(3).toDF("new"), target)
    assert spark.table(target).columns == ["new"] and spark.table(target).count() == 3


@pytest.mark.parametrize("dropped", [False, True])
def test_next_run_settles_an_interrupted_replacement(spark, target, dropped):
    spark.range(7).toDF("new").write.format("parquet").saveAsTable(target + tables.NEXT)
    if dropped:  # stopped between dropping the old table and renaming the new one
        spark.sql(f"DROP TABLE {target}")
    tables.finish_replacement(spark, target)
    assert spark.table(target).count() == (7 if dropped else 5)
    assert not tables.table_exists(spark, target + tables.NEXT)


def test_files_of_a_killed_write_do_not_block_the_next(spark, target):
    folder = spark.catalog.getDatabase("replacement").locationUri
    spark.range(2).write.parquet(f"{folder}/fresh")  # left without a table
    assert tables.publish_if_changed(spark, spark.range(4).toDF("n"), "replacement.fresh").changed
    assert spark.table("replacement.fresh").count() == 4


def stored_files(spark, namespace):
    """Every file under a namespace with rows in it, by table folder."""
    folder = Path(spark.catalog.getDatabase(namespace).locationUri.removeprefix("file:"))
    return {p.parent.name for p in folder.rglob("*.parquet")}


def test_only_the_current_table_s_files_stay(spark, tmp_path):
    tables.ensure_namespace(spark, "tidy", str(tmp_path / "tidy"))
    for n in (3, 5, 5, 7):
        tables.publish_if_changed(spark, spark.range(n).toDF("n"), "tidy.t")
        assert stored_files(spark, "tidy") == {"t"} and spark.table("tidy.t").count() == n
    tables.overwrite_table(spark.table("tidy.t").where("n < 2"), "tidy.t")
    assert stored_files(spark, "tidy") == {"t"} and spark.table("tidy.t").count() == 2


def test_digest_tells_every_difference(spark, target, monkeypatch):
    rows = [(1, "a", 0.5), (2, None, None), (None, "2", 0.5), (2, None, None)]
    first = spark.createDataFrame(rows, "i INT, s STRING, d DOUBLE")
    assert tables.publish_if_changed(spark, first, target).changed
    monkeypatch.setattr(tables, "content_digest", None)  # the stored rows are not needed
    again = tables.publish_if_changed(spark, first.orderBy("s").repartition(3), target)
    assert (again.changed, again.rows) == (False, 4)
    others = [rows[:3], rows + rows[:1], [*rows[:3], (2, "", None)], [*rows[:2], (None, "2", 0.6), rows[3]], [rows[0], (None, "2", None), (2, None, 0.5), rows[3]]]
    for other in others:
        assert tables.publish_if_changed(spark, spark.createDataFrame(other, first.schema), target).changed
        assert tables.publish_if_changed(spark, first, target).changed
    assert tables.publish_if_changed(spark, first.withColumn("i", F.col("i").cast("bigint")), target).changed


def test_tables_of_other_writers_are_compared_by_their_rows(spark, target):
    spark.sql(f"DROP TABLE {target}")
    spark.range(4).toDF("n").write.saveAsTable(target)
    assert not tables.publish_if_changed(spark, spark.range(4).toDF("n"), target).changed
    assert tables.publish_if_changed(spark, spark.range(5).toDF("n"), target).changed
