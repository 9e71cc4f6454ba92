"""Running totals inside groups of any size, without bringing a group into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BLOCK = 4096


def totals_before(df: DataFrame, group: str, value: str, key: Column, ties: list[str],
                  name: str, rows: int) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of the same ``group`` that come earlier.

    Rows are ordered by ``key``, a uniform 64-bit hash, then by ``ties``.  The hash range is
    cut into blocks of about ``ROWS_PER_BLOCK`` rows (``rows`` is the table's row count);
    block sums give each block its start, and only the rows of a block are sorted
    together.  ``group`` must not be null.
    """
    blocks = max(1, -(-rows // ROWS_PER_BLOCK))
    placed = (df.withColumn("_key", key)
              .withColumn("_block", F.floor((F.col("_key") / F.lit(2.0 ** 64) + 0.5) * blocks)))
    earlier = Window.partitionBy(group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy(group, "_block").agg(F.sum(value).alias("_sum"))
              .select(group, "_block", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start")))
    inside = (Window.partitionBy(group, "_block").orderBy("_key", *ties)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (placed.join(starts, [group, "_block"])
            .withColumn(name, F.col("_start") + F.sum(value).over(inside) - F.col(value))
            .drop("_key", "_block", "_start"))
