"""Whole-table comparison as multisets of rows."""

from __future__ import annotations

import hashlib
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def schema_signature(schema: T.StructType) -> list[tuple[str, str]]:
    """Column names and types, ignoring nullability."""
    def strip(dt: T.DataType) -> str:
        return dt.simpleString()
    return [(f.name, strip(f.dataType)) for f in schema.fields]


def row_differences(before: DataFrame, after: DataFrame) -> DataFrame:
    """``side, copies, <columns>`` for each row value whose number of copies differs.

    One shuffle: both tables are stacked with weights -1 and +1 and summed per distinct
    row (nulls group with nulls); partial aggregation folds repeats map-side.
    """
    cols = after.columns
    stacked = (before.select(*cols, F.lit(-1).alias("_w"))
               .unionByName(after.select(*cols, F.lit(1).alias("_w"))))
    delta = stacked.groupBy(*cols).agg(F.sum("_w").alias("_d")).where(F.col("_d") != 0)
    return delta.select(
        F.when(F.col("_d") > 0, F.lit("added")).otherwise(F.lit("removed")).alias("side"),
        F.abs("_d").cast("bigint").alias("copies"), *cols)


def digest_parts(df: DataFrame) -> list[Column]:
    """Aggregates that tell the rows of ``df`` apart from any others, whatever their order: ``rows, first, second``.

    Each is a sum over rows, of two 64-bit hashes of all columns, so every value and every extra copy counts.
    """
    values = [F.col(f"`{name}`") for name in df.columns]
    missing = [value.isNull() for value in values]  # hashes skip nulls
    hashes = [F.xxhash64(*values, *missing), F.xxhash64(F.lit("second"), *missing, *values)]
    return [F.count(F.lit(1)).alias("rows"),
            *[F.sum(h.cast("decimal(20,0)")).alias(name) for h, name in zip(hashes, ("first", "second"))]]


def digest_of(df: DataFrame, parts: dict[str, Any]) -> str:
    """One text for the columns, their types and the values of ``digest_parts``."""
    told = [schema_signature(df.schema), *[str(parts[name] or 0) for name in ("rows", "first", "second")]]
    return hashlib.sha256(repr(told).encode()).hexdigest()


def content_digest(df: DataFrame) -> str:
    """The digest of ``df``, from one pass without a shuffle of its rows."""
    return digest_of(df, df.agg(*digest_parts(df)).first().asDict())


def tables_equal(before: DataFrame, after: DataFrame) -> bool:
    """Same column names and types and the same multiset of rows."""
    if schema_signature(before.schema) != schema_signature(after.schema):
        return False
    return row_differences(before, after).isEmpty()
