"""Typed readers for the lab tables.

Each table is read with an explicit schema, so no file footer has to be sampled for
inference and every job sees the same types.  Selecting columns after ``read`` is enough
for Catalyst to prune the Parquet scan to those columns and push filters into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RESEARCHERS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("signup_date", T.StringType()),
])

COMPOUNDS = T.StructType([
    T.StructField("compound_id", T.LongType()),
    T.StructField("compound_name", T.StringType()),
    T.StructField("compound_structure", T.StringType()),
])

EXPERIMENTS = T.StructType([
    T.StructField("experiment_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("experiment_compound_ids", T.StringType()),
    T.StructField("experiment_run_time", T.LongType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("ingested_at", T.TimestampType()),
])

EXPERIMENT_CHANGES = T.StructType([
    T.StructField("change_id", T.LongType()),
    T.StructField("experiment_id", T.LongType()),
    T.StructField("op", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("experiment_compound_ids", T.StringType()),
    T.StructField("experiment_run_time", T.LongType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("changed_at", T.TimestampType()),
    T.StructField("batch_no", T.IntegerType()),
])

UPLOAD_LINES = T.StructType([
    T.StructField("upload_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

SCHEMAS = {
    "researchers": RESEARCHERS,
    "compounds": COMPOUNDS,
    "experiments": EXPERIMENTS,
    "experiment_changes": EXPERIMENT_CHANGES,
    "upload_lines": UPLOAD_LINES,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one lab table from ``<data_dir>/<name>.parquet`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


class LabTables:
    """The five lab tables under one folder, read lazily on first use."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)
