"""Global ordering with dense 1-based positions, without funnelling rows into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assayflow.session import cut_lineage

_LOCAL_BITS = 33  # monotonically_increasing_id packs (partition << 33) + row index


def with_positions(df: DataFrame, order: list[Column], name: str = "position",
                   partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1-based place of each row in ``order`` (which must be a total order).

    Rows are range-partitioned and sorted within partitions; each row's place is its
    partition's offset (a running total over one small row per partition) plus its index
    inside the partition.  The numbered rows are checkpointed first so both passes see
    the same partition boundaries.
    """
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    sorted_df = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    numbered = cut_lineage(sorted_df.withColumn("_mid", F.monotonically_increasing_id()))
    numbered = numbered.withColumn("_part", F.shiftright("_mid", _LOCAL_BITS)).withColumn(
        "_idx", F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)))
    sizes = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    # One row per partition, so this window runs on a handful of rows.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.sum("_size").over(before).alias("_offset"))
    # The offsets table has one row per partition: its size is bounded by ``n``.
    return (numbered.join(F.broadcast(offsets), "_part")
            .select(*df.columns, (F.coalesce("_offset", F.lit(0)) + F.col("_idx") + 1)
                    .cast("bigint").alias(name)))
