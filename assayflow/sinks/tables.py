"""Catalog tables: create if absent, replace, and publish only when the contents changed.

Tables are written in Parquet through the session catalog.  A target name is
``namespace.table``.  Every write makes a table of its own beside the target, whose name
starts with ``<table>__next``.  Once it is complete, the old table is dropped and the new one gets
its name.  The catalog removes a dropped table's files, so only those of the current table stay.  A
failed or stopped write leaves the old table as it was, and the next run finishes or discards what it
finds.  One writer per target is assumed.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession

from assayflow.operators.diff import content_digest, digest_of, digest_parts
from assayflow.session import path_exists

TABLE_FORMAT = "parquet"
NEXT = "__next"  # follows the target's name in that of a table about to replace it
DIGEST = "assayflow.digest"


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def ensure_namespace(spark: SparkSession, namespace: str, location: str | None = None) -> None:
    """``CREATE NAMESPACE IF NOT EXISTS``, optionally at a given folder."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {_quote(namespace)}{where}")


def namespace_of(table: str) -> str | None:
    parts = table.split(".")
    return ".".join(parts[:-1]) if len(parts) > 1 else None


def table_exists(spark: SparkSession, table: str) -> bool:
    return spark.catalog.tableExists(table)


def _waiting(spark: SparkSession, table: str) -> list[str]:
    """Tables written to replace ``table`` whose replacement was not completed."""
    namespace, name = namespace_of(table) or spark.catalog.currentDatabase(), table.split(".")[-1]
    found = spark.sql(f"SHOW TABLES IN {_quote(namespace)} LIKE '{name}{NEXT}*'").collect()
    return [f"{namespace}.{row.tableName}" for row in found]


def finish_replacement(spark: SparkSession, table: str) -> None:
    """Complete or discard a replacement of ``table`` that an earlier run left behind."""
    for waiting in _waiting(spark, table):
        if table_exists(spark, table):
            spark.sql(f"DROP TABLE {_quote(waiting)}")
        else:
            spark.sql(f"ALTER TABLE {_quote(waiting)} RENAME TO {_quote(table)}")


@dataclass(frozen=True)
class Written:
    """A complete table that waits to take another one's place."""

    name: str
    rows: int
    digest: str


def _write_beside(df: DataFrame, table: str) -> Written:
    """Write ``df`` as a table of its own beside ``table``, counting rows and taking the digest on the way."""
    spark = df.sparkSession
    database = spark.catalog.getDatabase(namespace_of(table) or spark.catalog.currentDatabase())
    folder = f"{database.locationUri.rstrip('/')}/{table.split('.')[-1]}"
    name, seen = f"{table}{NEXT}_{uuid.uuid4().hex}", Observation()
    writer = df.observe(seen, *digest_parts(df)).write.format(TABLE_FORMAT)
    if not table_exists(spark, table) and path_exists(spark, folder):
        writer = writer.option("path", f"{folder}-{uuid.uuid4().hex}")  # something else lies in the table's place
    writer.saveAsTable(name)
    written = Written(name, seen.get["rows"], digest_of(df, seen.get))
    spark.sql(f"ALTER TABLE {_quote(name)} SET TBLPROPERTIES ('{DIGEST}' = '{written.digest}')")
    return written


def _take_place(spark: SparkSession, table: str) -> None:
    spark.sql(f"DROP TABLE IF EXISTS {_quote(table)}")
    finish_replacement(spark, table)


def overwrite_table(df: DataFrame, table: str) -> None:
    """Replace the table's schema and rows with ``df`` (created if missing)."""
    finish_replacement(df.sparkSession, table)
    _write_beside(df, table)
    _take_place(df.sparkSession, table)


def stored_digest(spark: SparkSession, table: str) -> str:
    """The digest kept with ``table``; worked out from its rows if another writer made it."""
    kept = {row.key: row.value for row in spark.sql(f"SHOW TBLPROPERTIES {_quote(table)}").collect()}
    return kept.get(DIGEST) or content_digest(spark.table(table))


def create_table_if_absent(spark: SparkSession, df: DataFrame, table: str,
                           namespace_location: str | None = None) -> bool:
    """Create the namespace and the table typed from ``df``'s schema and load ``df``,
    unless the table exists; an existing table is left untouched.  Returns whether it
    created the table.  ``namespace_location`` places a newly created namespace."""
    ns = namespace_of(table)
    if ns:
        ensure_namespace(spark, ns, namespace_location)
    finish_replacement(spark, table)
    if table_exists(spark, table):
        return False
    overwrite_table(df, table)
    return True


def read_table(spark: SparkSession, table: str) -> DataFrame:
    """The whole stored table, with its stored column names and types."""
    return spark.table(table)


@dataclass(frozen=True)
class PublishResult:
    table: str
    changed: bool
    rows: int


def publish_if_changed(spark: SparkSession, df: DataFrame, table: str) -> PublishResult:
    """Replace ``table`` with ``df`` only when it is missing or differs.

    The new result is computed and written once, beside the table.  Its digest is then compared with the
    one kept with the table, whose rows are not read.  Differences are column names, types (nullability
    ignored) or rows as a multiset; row order is not a difference.
    """
    ns = namespace_of(table)
    if ns:
        ensure_namespace(spark, ns)
    finish_replacement(spark, table)
    fresh = _write_beside(df, table)
    if table_exists(spark, table) and stored_digest(spark, table) == fresh.digest:
        spark.sql(f"DROP TABLE {_quote(fresh.name)}")
        return PublishResult(table, False, fresh.rows)
    _take_place(spark, table)
    return PublishResult(table, True, fresh.rows)
