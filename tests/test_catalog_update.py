"""The compound catalog after uploads, on made-up entries."""

from assayflow.plans.upkeep import catalog_changes, update_compound_catalog


def test_latest_upload_wins(spark):
    catalog = spark.createDataFrame([(1, "one", "C1"), (2, "two", None), (3, "three", "C3"), (4, "four", "C4")],
                                    "compound_id BIGINT, compound_name STRING, compound_structure STRING")
    header = "compound_id,\tcompound_name,\tcompound_structure"
    files = [(9, "compounds_9.csv", ["1,\tundated,\tX", "5,\tfive,\tC5"]),
             (1, "in/2024-02-01/compounds_1.csv", ["1,\tfirst,\tA", "1,\tlast,\tNA", "2,\ttwo,\tNA"]),
             (2, "in/2024-01-01/compounds_2.csv", ["1,\tolder,\tB", "4,\t,\tC4", "x,\tbad,\tC"])]
    lines = spark.createDataFrame([(u, f, n, line) for u, f, rest in files for n, line in enumerate([header, *rest], 1)],
                                  "upload_id BIGINT, file_name STRING, line_no INT, line STRING")
    updated = catalog_changes(catalog, lines)
    assert sorted(map(tuple, updated.collect())) == [
        (1, "last", None, "updated"), (2, "two", None, "unchanged"), (3, "three", "C3", "unchanged"),
        (4, "", "C4", "updated"), (5, "five", "C5", "added")]
    assert {r.change for r in catalog_changes(updated.drop("change"), lines).collect()} == {"unchanged"}


def test_update_writes_the_catalog(spark, data_root):
    spark.sql("CREATE NAMESPACE IF NOT EXISTS catalog_update")
    updated = update_compound_catalog(spark, f"{data_root}/sf0.001", "catalog_update.compounds")
    stored = spark.table("catalog_update.compounds")
    assert sorted(map(tuple, stored.collect()), key=lambda r: r[0]) == sorted(
        map(tuple, updated.drop("change").collect()), key=lambda r: r[0])
