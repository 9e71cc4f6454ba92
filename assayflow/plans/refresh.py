"""Incremental refresh of a published feature table after a batch of changes.

The table lives in a Parquet folder as ``version=<n>/user_bucket=<b>``, where the bucket is
``pmod(xxhash64(user_id), buckets)`` and -1 holds the rows of never-picked compounds (null
user).  A refresh:

1. finds the touched researchers, old owners and new owners of every changed experiment,
   and merges the changes into the experiments of those researchers only;
2. recomputes their feature rows and keeps the other rows of their buckets as stored;
3. recomputes the never-picked compound rows from the catalog and everyone's picks;
4. writes the touched buckets and bucket -1 as a new version.

A reader takes the newest complete version of each bucket.  Of untouched buckets only two columns are read
back, for the picked compounds, and nothing is written; a refresh that stops part-way leaves the table as it was.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from assayflow.functions.dates import parse_signup_date
from assayflow.operators.features import (COMPOUND_COLUMNS, FEATURE_COLUMNS, FEATURE_SCHEMA,
                                          build_feature_table)
from assayflow.operators.picks import MOST_FREQUENT, picks
from assayflow.operators.usage import experiment_stats, user_compound_counts
from assayflow.operators.versions import apply_changes, current_experiments, touched_users
from assayflow.session import cut_lineage, scratch_path
from assayflow.sources.tables import LabTables
from assayflow.streaming.storage import path_exists, subfolders

USER_BUCKET = "user_bucket"
ORPHAN_BUCKET = -1
VERSION = "version="
DEFAULT_BUCKETS = 64


def user_bucket(buckets: int) -> F.Column:
    return (F.when(F.col("user_id").isNull(), F.lit(ORPHAN_BUCKET))
            .otherwise(F.pmod(F.xxhash64("user_id"), F.lit(buckets))).cast("int"))


def _newest_buckets(spark: SparkSession, path: str) -> tuple[int, dict[str, str]]:
    """The last version number used, and the folder of each bucket's newest complete version."""
    versions = sorted(int(name.removeprefix(VERSION)) for name in subfolders(spark, path) if name.startswith(VERSION))
    newest = {}
    for version in versions:
        folder = f"{path}/{VERSION}{version}"
        if path_exists(spark, f"{folder}/_SUCCESS"):
            newest |= {bucket: f"{folder}/{bucket}" for bucket in subfolders(spark, folder) if bucket.startswith(USER_BUCKET)}
    return max(versions, default=0), newest


def _write_buckets(rows: DataFrame, touched: DataFrame, path: str) -> None:
    """Write ``rows`` as the new version of the ``touched`` buckets.

    Each bucket also gets one row without a researcher and a compound, so that a bucket that
    became empty replaces its earlier version too.
    """
    version = _newest_buckets(rows.sparkSession, path)[0] + 1
    marks = touched.select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in FEATURE_SCHEMA.fields], USER_BUCKET)
    (rows.select(*FEATURE_COLUMNS, USER_BUCKET).unionByName(marks).hint("rebalance", USER_BUCKET)
     .write.partitionBy(USER_BUCKET).parquet(f"{path}/{VERSION}{version}"))


def write_bucketed(features: DataFrame, path: str, buckets: int = DEFAULT_BUCKETS) -> None:
    """Write a full feature table into the bucketed layout.

    Every later refresh of the folder must use the same ``buckets``."""
    every = features.sparkSession.range(ORPHAN_BUCKET, buckets).select(F.col("id").cast("int").alias(USER_BUCKET))
    _write_buckets(features.withColumn(USER_BUCKET, user_bucket(buckets)), every, path)


def read_bucketed(spark: SparkSession, path: str, only: set[int] | None = None) -> DataFrame:
    """The current rows with their bucket, of all buckets or ``only`` some."""
    schema = T.StructType(FEATURE_SCHEMA.fields + [T.StructField(USER_BUCKET, T.IntegerType())])
    newest = _newest_buckets(spark, path)[1]
    folders = [f for name, f in newest.items() if only is None or int(name.split("=")[1]) in only]
    if not folders:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).option("basePath", path).parquet(*folders)
    return rows.where(F.col("user_id").isNotNull() | F.col("compound_id").isNotNull()).select(*schema.names)


@dataclass(frozen=True)
class RefreshResult:
    touched_users: int
    rewritten_buckets: int


def refresh_features(spark: SparkSession, path: str, base: DataFrame, changes: DataFrame,
                     researchers: DataFrame, compounds: DataFrame, buckets: int,
                     policy: str = MOST_FREQUENT) -> RefreshResult:
    """Bring the bucketed table at ``path`` (built from ``base`` with ``buckets``
    buckets) up to date with ``changes``; see the module doc."""
    spark = base.sparkSession
    touched = cut_lineage(touched_users(base, changes).withColumn(USER_BUCKET, user_bucket(buckets)))
    users = touched.select("user_id")
    # Changed experiments belong to touched researchers before and after, or to nobody.
    runs = apply_changes(base.join(users, "user_id", "left_semi"), changes).join(users, "user_id", "left_semi")
    stats = experiment_stats(runs)
    chosen = picks(user_compound_counts(runs), policy)
    people = (researchers.join(touched.select("user_id"), "user_id", "left_semi")
              .select("user_id", "name", "email", parse_signup_date(F.col("signup_date")).alias("signup_date")))
    catalog = compounds.select(*COMPOUND_COLUMNS)
    fresh = (people.join(stats, "user_id", "full")
             .join(chosen.join(catalog, "compound_id", "left"), "user_id", "left")
             .select(*FEATURE_COLUMNS))

    numbers = {r[0] for r in touched.select(USER_BUCKET).distinct().collect()}
    kept = read_bucketed(spark, path, numbers).join(users, "user_id", "left_anti")
    stored = read_bucketed(spark, path)
    picked_elsewhere = (stored.where(F.col("user_id").isNotNull() & F.col("compound_id").isNotNull())
                        .join(touched.select("user_id"), "user_id", "left_anti").select("compound_id"))
    picked = picked_elsewhere.unionByName(chosen.select("compound_id")).distinct()
    orphans = catalog.join(picked, "compound_id", "left_anti").select(
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in FEATURE_SCHEMA.fields
          if f.name not in COMPOUND_COLUMNS], *COMPOUND_COLUMNS).select(*FEATURE_COLUMNS)

    rewritten = spark.createDataFrame([(n,) for n in sorted(numbers | {ORPHAN_BUCKET})], f"{USER_BUCKET} INT")
    replacement = kept.select(*FEATURE_COLUMNS).unionByName(fresh).unionByName(orphans)
    _write_buckets(replacement.withColumn(USER_BUCKET, user_bucket(buckets)), rewritten, path)
    return RefreshResult(touched.count(), len(numbers) + 1)


def incremental_feature_refresh(spark: SparkSession, data_dir: str, path: str | None = None,
                                buckets: int | None = None) -> DataFrame:
    """Publish the feature table over current experiments, refresh it with the whole
    change feed touching only affected researchers, and return the refreshed table.

    ``buckets`` defaults to the cluster's parallelism, so a bucket stays a task's share
    of the table as the cluster grows.
    """
    buckets = buckets or max(spark.sparkContext.defaultParallelism, 1)
    t = LabTables(spark, data_dir)
    target = path or scratch_path(spark, "features-bucketed")
    base = current_experiments(t.experiments)
    write_bucketed(build_feature_table(t.researchers, base, t.compounds), target, buckets)
    refresh_features(spark, target, base, t.experiment_changes, t.researchers, t.compounds, buckets)
    return read_bucketed(spark, target).select(*FEATURE_COLUMNS)
