"""Apply the experiment change feed batch by batch to an experiments table.

The target folder holds the experiments as they were at the start (``base``) and every change
applied since (``changes``).  A micro-batch only appends its own changes, one for each experiment;
reading merges both, and the latest change of an experiment wins.  Appending a batch again after
a stop, whole or in part, therefore changes nothing, and an older change that arrives late
loses to the newer one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from assayflow.operators.versions import BODY, apply_changes, deciding_changes
from assayflow.streaming.storage import query_partitions, read_or_empty

BODY_SCHEMA = "user_id BIGINT, experiment_compound_ids STRING, experiment_run_time BIGINT, started_at TIMESTAMP"
BASE_SCHEMA = f"experiment_id BIGINT, {BODY_SCHEMA}"
CHANGE_SCHEMA = f"experiment_id BIGINT, changed_at TIMESTAMP, change_id BIGINT, op STRING, {BODY_SCHEMA}"


def write_initial_target(current: DataFrame, path: str) -> None:
    """Start a new target from the current experiments."""
    current.select("experiment_id", *BODY).write.parquet(f"{path}/base")


def merge_changes(changes: DataFrame, path: str) -> None:
    """Append the deciding change of each experiment in one batch."""
    (deciding_changes(changes).select("experiment_id", "_c.*")
     .write.mode("append").parquet(f"{path}/changes"))


def compact(spark: SparkSession, path: str, new_path: str) -> None:
    """Copy the target to ``new_path`` with one change for each experiment at most.

    Run it between two runs of the stream, which then goes on with ``new_path``.
    """
    spark.read.schema(BASE_SCHEMA).parquet(f"{path}/base").write.parquet(f"{new_path}/base")
    merge_changes(read_or_empty(spark, f"{path}/changes", CHANGE_SCHEMA), new_path)


def start_change_apply(changes: DataFrame, path: str, checkpoint: str, trigger: dict | None = None,
                       partitions: int | None = None) -> StreamingQuery:
    """Start the query; ``partitions`` sets the shuffle partitions of its micro-batches
    (default: the cluster's parallelism)."""
    writer = (changes.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, batch_id: merge_changes(df, path)))
    with query_partitions(changes.sparkSession, partitions):
        return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_experiments(spark: SparkSession, path: str) -> DataFrame:
    """The experiments with all changes applied."""
    return apply_changes(spark.read.schema(BASE_SCHEMA).parquet(f"{path}/base"),
                         read_or_empty(spark, f"{path}/changes", CHANGE_SCHEMA))
