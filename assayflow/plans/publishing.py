"""Publishing the feature table: create, replace, publish if changed, read back, export."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from assayflow.operators.features import FEATURE_SCHEMA
from assayflow.plans.features import feature_table
from assayflow.plans.ingest import new_namespace
from assayflow.session import scratch_path
from assayflow.sinks import export
from assayflow.sinks.tables import create_table_if_absent, publish_if_changed, read_table


def scan_published_features(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Publish the feature table (if changed) and read the whole stored table back."""
    target = target or f"{new_namespace(spark, 'published')}.features"
    publish_if_changed(spark, feature_table(spark, data_dir), target)
    return read_table(spark, target)


def create_feature_table(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Create namespace and table if absent and load it; a second call changes nothing."""
    location = None
    if target is None:
        target = f"assayflow_create_{uuid.uuid4().hex[:10]}.features"
        location = scratch_path(spark, "create-db")
    df = feature_table(spark, data_dir)
    create_table_if_absent(spark, df, target, location)
    create_table_if_absent(spark, df, target, location)
    return read_table(spark, target)


def export_feature_json(spark: SparkSession, data_dir: str, target: str | None = None,
                        path: str | None = None) -> DataFrame:
    """Serve the published feature table as one JSON object per row (JSON Lines)."""
    stored = scan_published_features(spark, data_dir, target)
    out = path or scratch_path(spark, "features-json")
    export.write_json_records(stored, out)
    return export.read_json_records(spark, out)


FEATURES_BY_MONTH = T.StructType(FEATURE_SCHEMA.fields + [T.StructField("signup_month", T.StringType())])


def export_features_partitioned(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the feature table partitioned by signup month and read the folder back."""
    out = path or scratch_path(spark, "features-by-month")
    export.write_partitioned_by_month(feature_table(spark, data_dir), out, "signup_date", "signup_month")
    return export.read_partitioned(spark, out, FEATURES_BY_MONTH)
