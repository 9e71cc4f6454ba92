"""Exports of a table for downstream readers: JSON records and partitioned folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from assayflow.functions.dates import epoch_millis_ntz


def json_records(df: DataFrame) -> DataFrame:
    """One ``json`` string per row with every column as a key.

    Nulls are written as JSON null; zone-less timestamps become integer milliseconds
    since 1970-01-01 00:00; doubles keep full precision.
    """
    cols = [epoch_millis_ntz(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, T.TimestampNTZType) else F.col(f.name)
            for f in df.schema.fields]
    return df.select(F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}).alias("json"))


def write_json_records(df: DataFrame, path: str) -> None:
    """Write ``json_records(df)`` as JSON Lines text files under ``path`` (replaced)."""
    json_records(df).write.mode("overwrite").text(path)


def read_json_records(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path).select(F.col("value").alias("json"))


def write_partitioned_by_month(df: DataFrame, path: str, ts_column: str,
                               partition_column: str) -> None:
    """Write ``df`` under ``path`` partitioned by ``'YYYY-MM'`` of ``ts_column``.

    Rows with a null timestamp go to the null partition.  The folder's previous contents
    are replaced.  Rows are gathered by month, so a month has few files; adaptive execution
    splits a busy month over several writers.
    """
    (df.withColumn(partition_column, F.date_format(F.col(ts_column), "yyyy-MM"))
     .hint("rebalance", partition_column)
     .write.mode("overwrite").partitionBy(partition_column).parquet(path))


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a partitioned folder with an explicit schema (no partition type guessing)."""
    return spark.read.schema(schema).parquet(path)
