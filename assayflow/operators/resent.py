"""Upload files whose records another file delivers too."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayflow.session import cut_lineage
from assayflow.sources import uploads


def delivered_records(lines: DataFrame) -> DataFrame:
    """``upload_id, record``: each file's distinct good records, as digests of kind and values."""
    classified = uploads.classify(lines)

    def of(kind: str) -> DataFrame:
        records = uploads.parsed_records(classified, kind)
        values = F.to_json(F.struct(F.lit(kind).alias("kind"), *[c for c in records.columns if c not in ("upload_id", "line_no")]))
        return records.select("upload_id", F.sha2(values, 256).alias("record"))

    return reduce(DataFrame.unionByName, map(of, uploads.KIND_COLUMNS)).distinct()


def covered_files(lines: DataFrame) -> DataFrame:
    """``upload_id, records, covered_by`` for each file all of whose records another file has.

    That file has more records or, with the same ones, the smaller id; of several the one with the most records is named,
    then the smallest id.

    Files with the same records are first reduced to one, so copies never meet as pairs.  Each of these is then compared only
    with the larger files that have its rarest record.
    """
    delivered = cut_lineage(delivered_records(lines))
    number = [F.sum(F.xxhash64(F.lit(seed), "record").cast("decimal(20,0)")) for seed in (1, 2)]
    files = delivered.groupBy("upload_id").agg(F.count(F.lit(1)).alias("records"), F.struct(*number).alias("content"))
    first = files.groupBy("content", "records").agg(F.min("upload_id").alias("first"))
    kept = cut_lineage(delivered.join(first.select(F.col("first").alias("upload_id"), "records"), "upload_id"))

    spread = kept.groupBy("record").agg(F.count(F.lit(1)).alias("files"))
    rarest = (kept.join(spread, "record").groupBy("upload_id", "records").agg(F.min(F.struct("files", "record")).alias("least"))
              .select("upload_id", "records", F.col("least.record").alias("record")))
    larger = kept.select("record", F.col("upload_id").alias("other"), F.col("records").alias("size"))
    pairs = rarest.join(larger, "record").where("size > records").drop("record")
    shared = (pairs.join(kept.select("upload_id", "record"), "upload_id")
              .join(larger.select("record", "other"), ["record", "other"], "left_semi"))
    whole = shared.groupBy("upload_id", "records", "other", "size").agg(F.count(F.lit(1)).alias("found")).where("found = records")
    best = whole.groupBy(F.col("upload_id").alias("first")).agg(F.max(F.struct("size", (-F.col("other")).alias("minus"))).alias("best"))
    covered_by = F.coalesce(-F.col("best.minus"), F.nullif("first", "upload_id"))
    return (files.join(first, ["content", "records"]).join(best, "first", "left")
            .select("upload_id", "records", covered_by.alias("covered_by")).where("covered_by IS NOT NULL"))
