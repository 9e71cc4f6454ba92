"""Jobs that keep the stored tables right: one row for each person, an up-to-date catalog, erasure."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from assayflow.functions.dates import parse_signup_date
from assayflow.functions.text import normalize_email
from assayflow.operators.features import build_feature_table
from assayflow.operators.graph import connected_components
from assayflow.plans.ingest import STAGING_TABLES, StagedUploads, new_namespace, staged_beside, staged_features
from assayflow.session import cut_lineage
from assayflow.sinks.tables import overwrite_table, publish_if_changed
from assayflow.sources import uploads
from assayflow.sources.tables import LabTables

UPLOAD_DAY = r"(?:^|/)([0-9]{4}-[0-9]{2}-[0-9]{2})/"


def consolidate_researchers(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row for each person: ids linked by a shared address, with their figures taken together."""
    t = LabTables(spark, data_dir)
    people = t.researchers.select("user_id", "email", parse_signup_date(F.col("signup_date")).alias("signup"))
    norms = (people.select("email").where(F.col("email").isNotNull()).distinct()
             .select("email", normalize_email(F.col("email")).alias("address"))
             .where(F.col("address").isNotNull()))
    addresses = cut_lineage(people.join(norms, "email").select("user_id", "address").distinct())
    # Linking each id to the smallest one with its address is enough to connect them all.
    smallest = addresses.groupBy("address").agg(F.min("user_id").alias("b"))
    links = addresses.join(smallest, "address").select(F.col("user_id").alias("a"), "b")
    persons = (connected_components(people.select(F.col("user_id").alias("node")), links)
               .select(F.col("node").alias("user_id"), F.col("component_id").alias("person_id")))

    signups = people.groupBy("user_id").agg(F.min("signup").alias("signup"))
    runs = (t.experiments.where(F.col("user_id").isNotNull()).groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("runs"), F.sum("experiment_run_time").alias("minutes"),
                 F.count("experiment_run_time").alias("timed")))
    merged = (persons.join(signups, "user_id").join(runs, "user_id", "left").groupBy("person_id")
              .agg(F.array_sort(F.collect_list("user_id")).alias("user_ids"), F.min("signup").alias("first_signup"),
                   F.sum("runs").alias("experiment_count"),
                   F.try_divide(F.sum("minutes"), F.sum("timed")).alias("avg_experiment_run_time")))
    emails = (addresses.join(persons, "user_id").groupBy("person_id")
              .agg(F.array_sort(F.collect_set("address")).alias("emails")))
    return merged.join(emails, "person_id", "left").select(
        "person_id", "user_ids", F.coalesce("emails", F.array().cast("array<string>")).alias("emails"),
        "first_signup", "experiment_count", "avg_experiment_run_time")


def catalog_changes(catalog: DataFrame, lines: DataFrame) -> DataFrame:
    """The catalog after the uploads in ``lines``, each entry marked added, updated or unchanged.

    An entry's latest upload counts, by the day in its file's path, then upload and line.
    """
    day = F.regexp_extract("file_name", UPLOAD_DAY, 1)  # '' without a day, which sorts first
    days = lines.groupBy("upload_id").agg(F.max(day).alias("day"))
    entries = uploads.parsed_records(uploads.classify(lines, ["compounds"]), "compounds").join(days, "upload_id")
    new = (entries.groupBy("compound_id")
           .agg(F.max(F.struct("day", "upload_id", "line_no", "compound_name", "compound_structure")).alias("new")))
    old = catalog.select("compound_id", F.struct("compound_name", "compound_structure").alias("old"))
    values = {c: F.when(F.col("new").isNotNull(), F.col(f"new.{c}")).otherwise(F.col(f"old.{c}"))
              for c in ("compound_name", "compound_structure")}
    same = F.lit(True)
    for name, value in values.items():
        same = same & value.eqNullSafe(F.col(f"old.{name}"))
    change = F.when(F.col("old").isNull(), "added").when(same, "unchanged").otherwise("updated")
    return old.join(new, "compound_id", "full").select(
        "compound_id", *[v.alias(n) for n, v in values.items()], change.alias("change"))


def update_compound_catalog(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write the catalog brought up to date from the uploaded files; return it with each entry's change."""
    t = LabTables(spark, data_dir)
    updated = cut_lineage(catalog_changes(t.compounds, t.upload_lines))
    overwrite_table(updated.drop("change"), target or f"{new_namespace(spark, 'catalog')}.compounds")
    return updated


def erase_researchers(requesters: DataFrame, namespace: str) -> DataFrame:
    """Erase the ``user_id`` values in ``requesters`` from the stored tables of ``namespace``.

    Their rows in ``researchers`` go; ``experiments`` and ``experiment_changes`` stay, without the
    id; ``features`` is built again from what is left.  Returns ``table_name, rows_before,
    rows_after, requester_rows``.  Tables without a requester are not written, so a run after
    a stop does the rest and a further one changes nothing.  The catalog removes the files of replaced
    tables, so nothing of the requesters stays in the namespace.
    """
    spark = requesters.sparkSession
    asked = cut_lineage(requesters.select("user_id", F.lit(True).alias("asked"))
                        .where(F.col("user_id").isNotNull()).distinct())

    def counts(name: str) -> tuple[int, int]:
        stored = spark.table(f"{namespace}.{name}").select("user_id").join(asked, "user_id", "left")
        return tuple(stored.agg(F.count(F.lit(1)), F.count("asked")).first())

    before = {name: counts(name) for name in ("researchers", "experiments", "experiment_changes", "features")}
    for name in ("experiments", "experiment_changes", "researchers"):
        if before[name][1]:
            stored = spark.table(f"{namespace}.{name}")
            if name == "researchers":
                kept = stored.join(asked, "user_id", "left_anti")
            else:
                kept = stored.join(asked, "user_id", "left").withColumn(
                    "user_id", F.when(F.col("asked").isNull(), F.col("user_id")))
            overwrite_table(kept.select(*stored.columns), f"{namespace}.{name}")
    features = build_feature_table(*[spark.table(f"{namespace}.{n}") for n in ("researchers", "experiments", "compounds")])
    publish_if_changed(spark, features, f"{namespace}.features")
    return spark.createDataFrame(
        [(name, rows, counts(name)[0], asked_rows) for name, (rows, asked_rows) in before.items()],
        "table_name STRING, rows_before BIGINT, rows_after BIGINT, requester_rows BIGINT")


def withdraw_uploads(withdrawn: DataFrame, target: str) -> DataFrame:
    """Take back what the files in ``withdrawn.upload_id`` delivered to ``target``, and return it corrected.

    Their records leave the staging tables beside the target and their rejected lines the quarantine; copies
    that other files delivered stay.  The published table is then built from what is left.  Files
    that were never loaded, or are withdrawn again, change nothing.
    """
    spark, staged = withdrawn.sparkSession, StagedUploads(staged_beside(target))
    files = cut_lineage(withdrawn.select("upload_id").distinct())
    for name in [*map(staged.table, STAGING_TABLES), staged.quarantine]:
        stored = spark.table(name)
        if not stored.join(files, "upload_id", "left_semi").isEmpty():
            overwrite_table(stored.join(files, "upload_id", "left_anti").select(*stored.columns), name)
    publish_if_changed(spark, staged_features(spark, staged), target)
    return spark.table(target)


def personal_records(requesters: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """``user_id, source, record``: every row of ``tables`` with a ``user_id`` in ``requesters``, as a JSON object.

    ``source`` is the table's name.  Records have all columns; nulls are written out and timestamps are whole
    milliseconds since 1970.  Several tables may share a name up to a slash.
    """
    asked = requesters.select("user_id").where(F.col("user_id").isNotNull()).distinct()

    def records(source: str, rows: DataFrame) -> DataFrame:
        columns = [F.unix_millis(f.name).alias(f.name) if isinstance(f.dataType, T.TimestampType) else F.col(f.name) for f in rows.schema]
        record = F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})
        return rows.join(asked, "user_id", "left_semi").select("user_id", F.lit(source.split("/")[0]).alias("source"), record.alias("record"))

    return reduce(DataFrame.unionByName, [records(source, rows) for source, rows in tables.items()])


def stored_about(requesters: DataFrame, lab: LabTables, folder: str) -> DataFrame:
    """Everything stored about ``requesters`` in the lab's tables and upload files.

    Also written to ``folder``, each requester's records in a folder ``user_id=<id>`` of their own.
    """
    classified = uploads.classify(lab.upload_lines, ["users", "user_experiments"])
    found = personal_records(requesters, {
        **{name: getattr(lab, name) for name in ("researchers", "experiments", "experiment_changes")},
        **{f"upload_lines/{kind}": uploads.parsed_records(classified, kind) for kind in ("users", "user_experiments")}})
    found.hint("rebalance", "user_id").write.partitionBy("user_id").json(folder)
    return lab.spark.read.schema(found.schema).json(folder).select(*found.columns)
