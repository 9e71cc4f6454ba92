"""Record versions: redelivered and corrected experiments, and the change feed.

Both reductions are a single partial aggregate per experiment id: the maximum of a struct
ordered by the version's sort key.  No window, no sort, one shuffle on experiment_id;
redelivered copies collapse inside each map task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BODY = ["user_id", "experiment_compound_ids", "experiment_run_time", "started_at"]


def current_experiments(experiments: DataFrame) -> DataFrame:
    """Latest record per experiment_id by ingested_at.

    Ties on ingested_at go to the greatest (user_id, list, run time, started_at), nulls
    lowest, text by code point (Spark compares strings by UTF-8 bytes, which orders
    code points the same way).
    """
    latest = F.max(F.struct("ingested_at", *BODY)).alias("_v")
    return (experiments.groupBy("experiment_id").agg(latest)
            .select("experiment_id", *[F.col(f"_v.{c}").alias(c) for c in BODY],
                    F.col("_v.ingested_at").alias("ingested_at")))


def experiment_history(experiments: DataFrame) -> DataFrame:
    """Each experiment's versions with the time span in which they were current: ``valid_from`` to ``valid_to``.

    A delivery with unchanged values starts no new span; the last span is open.  Deliveries of one moment count
    as the one that ``current_experiments`` would choose.
    """
    by_time = Window.partitionBy("experiment_id").orderBy("valid_from")
    versions = (experiments.groupBy("experiment_id", F.col("ingested_at").alias("valid_from")).agg(F.max(F.struct(*BODY)).alias("_v"))
                .withColumn("_before", F.lag("_v").over(by_time)))
    return (versions.where(~F.col("_v").eqNullSafe(F.col("_before")))
            .select("experiment_id", "valid_from", F.lead("valid_from").over(by_time).alias("valid_to"), "_v.*"))


def deciding_changes(changes: DataFrame) -> DataFrame:
    """Per experiment, the change that wins: last by changed_at, then change_id.

    Redelivered copies share their change_id and whole row, so they cannot change the
    winner and need no separate de-duplication pass.
    """
    last = F.max(F.struct("changed_at", "change_id", "op", *BODY)).alias("_c")
    return changes.groupBy("experiment_id").agg(last)


def apply_changes(base: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge a change feed into current experiments: upsert, insert and delete.

    ``base`` needs experiment_id and the four body columns; the result has
    ``experiment_id, user_id, experiment_compound_ids, experiment_run_time, started_at``.
    Upserts take every body value from the change, nulls included.
    """
    decided = deciding_changes(changes)
    merged = base.select("experiment_id", *BODY).join(decided, "experiment_id", "full")
    has_change = F.col("_c").isNotNull()
    return (merged
            .where(~has_change | (F.col("_c.op") != F.lit("delete")))
            .select("experiment_id", *[
                F.when(has_change, F.col(f"_c.{c}")).otherwise(F.col(c)).alias(c) for c in BODY]))


def touched_users(base: DataFrame, changes: DataFrame) -> DataFrame:
    """Users whose figures a change batch can alter: old owners and new owners."""
    changed_ids = changes.select("experiment_id").distinct()
    old_owners = base.join(changed_ids, "experiment_id", "left_semi").select("user_id")
    new_owners = changes.where(F.col("op") == F.lit("upsert")).select("user_id")
    return old_owners.unionByName(new_owners).where(F.col("user_id").isNotNull()).distinct()
