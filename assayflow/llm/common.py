"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayflow.session import scratch_path

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as Parquet to a new folder in the shared scratch space and read back.

    Cuts the lineage, so later steps neither repeat the work nor depend on files that only
    one executor holds.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def keeps_columns(stage: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Keep columns of ``docs`` apart from the helper columns of ``stage``, whose names begin with an underscore."""

    @wraps(stage)
    def run(docs: DataFrame, *args, **options) -> DataFrame:
        aside = {name: f"kept {name}" for name in docs.columns if name.startswith("_")}
        return stage(docs.withColumnsRenamed(aside), *args, **options).withColumnsRenamed({new: old for old, new in aside.items()})

    return run


def rows_with(docs: DataFrame, key: Column, keys: DataFrame, how: str = "left_semi") -> DataFrame:
    """``docs`` joined with ``keys`` on ``key``, a column that ``keys`` has as ``_key``.

    Keys are structs of an id and a hash of the text, so rows without an id and different texts
    under one id stay apart.  Of rows with the same key one stays; each map task drops its own
    repeats before anything is shuffled.
    """
    return docs.withColumn("_key", key).dropDuplicates(["_key"]).join(keys, "_key", how)


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character as it was."""
    only_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, so that few texts are Python objects at once."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def utf8(column: pa.Array) -> list[bytes]:
    """A text column as UTF-8 bytes; null counts as empty."""
    return [value or b"" for value in column.cast(pa.binary()).to_pylist()]


def strings(column: pa.Array) -> list[str]:
    """A text column as Python strings; null counts as empty."""
    return [value or "" for value in column.to_pylist()]
