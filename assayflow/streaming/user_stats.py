"""Per-researcher experiment count and mean run time, kept current from a record stream.

Records arrive in ingestion order; a redelivered copy counts once and a later version
of an experiment replaces the earlier one, even when it moves the experiment to another
researcher.  Two stages:

1. A streaming aggregation by experiment_id keeps the delivered versions of each experiment
   in the state store (checkpointed, partitioned by key), each with the time of its micro-batch.
   The greatest version without this batch and with it give signed deltas: minus the old
   version's contribution, plus the new one's.
2. ``foreachBatch`` adds the deltas to the stored totals of each researcher.  It reads and
   writes only the buckets of researchers that the batch touches; replaying a batch
   changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from assayflow.streaming.figures import add_figures, read_figures
from assayflow.streaming.storage import query_partitions

VERSION_FIELDS = ["ingested_at", "user_id", "experiment_compound_ids", "experiment_run_time", "started_at"]
RESEARCHER = "user_id BIGINT"
TOTALS = "experiment_count BIGINT, run_time_sum BIGINT, run_time_n BIGINT"


def _contribution(version: Column, sign: int) -> Column:
    """What ``version`` adds to its researcher's totals, or takes from them."""
    run_time = version["experiment_run_time"]
    return F.struct(version["user_id"].alias("user_id"), F.lit(sign).cast("bigint").alias("experiment_count"),
                    (sign * F.coalesce(run_time, F.lit(0))).cast("bigint").alias("run_time_sum"),
                    (sign * run_time.isNotNull().cast("bigint")).alias("run_time_n"))


def experiment_deltas(records: DataFrame) -> DataFrame:
    """Signed per-researcher deltas from a stream of experiment records, for the output mode "update".

    The greatest version wins: by ingested_at, then the body; nulls sort lowest.  A copy that comes
    again within a micro-batch is kept once.  The time of a micro-batch is part of the checkpoint, so a
    repeated batch gives the same deltas.
    """
    batch = F.current_timestamp()
    versions = (records.select("experiment_id", F.struct(*VERSION_FIELDS, batch.alias("delivered")).alias("version"))
                .groupBy("experiment_id").agg(F.collect_set("version").alias("versions")))
    best = (versions.withColumn("batch", batch)
            .select(F.array_max("versions").alias("new"),
                    F.array_max(F.filter("versions", lambda v: v["delivered"] != F.col("batch"))).alias("old")))
    new, old = _contribution(F.col("new"), 1), _contribution(F.col("old"), -1)
    same = F.col("old").isNotNull() & F.col("old.user_id").eqNullSafe(F.col("new.user_id")) & (
        F.col("old.experiment_run_time").eqNullSafe(F.col("new.experiment_run_time")))
    return best.where(~same).select(F.explode(F.array(new, old)).alias("delta")).where("delta.user_id IS NOT NULL").select("delta.*")


def fold_deltas(deltas: DataFrame, batch_id: int, stats_path: str, buckets: int) -> None:
    """Add one batch of deltas to the stored totals."""
    changed = deltas.groupBy("user_id").agg(*[F.sum(c).alias(c) for c in deltas.columns if c != "user_id"]).persist()
    add_figures(changed, stats_path, RESEARCHER, TOTALS, batch_id, buckets)
    changed.unpersist()


def start_user_stats(records: DataFrame, stats_path: str, checkpoint: str,
                     trigger: dict | None = None, partitions: int | None = None, buckets: int = 16) -> StreamingQuery:
    """Start the query; ``trigger`` is passed to ``writeStream.trigger`` (default:
    process what is available now, then stop); ``partitions`` sets the state partitions
    on first start (default: the cluster's parallelism).  ``buckets`` divides the stored
    totals; it stays the same over restarts, and large tables need more."""
    spark = records.sparkSession
    deltas = experiment_deltas(records)
    writer = (deltas.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, batch_id: fold_deltas(df, batch_id, stats_path, buckets)))
    with query_partitions(spark, partitions):
        return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_user_stats(spark: SparkSession, stats_path: str) -> DataFrame:
    """The current per-researcher table: count and mean run time."""
    totals = read_figures(spark, stats_path, RESEARCHER, TOTALS).where(F.col("experiment_count") > 0)
    mean = F.when(F.col("run_time_n") > 0, F.col("run_time_sum") / F.col("run_time_n"))
    return totals.select("user_id", "experiment_count", mean.alias("avg_experiment_run_time"))
