"""Per-researcher activity: experiment statistics and compound usage counts.

Scale notes.  One researcher may hold a large share of all experiment rows.  Every
aggregate here is algebraic (count, sum, max, min over structs), so Spark runs it as a
partial aggregation inside each map task before the shuffle: a hot researcher costs one
row per map task and distinct compound, never one row per experiment on one reducer.
Compound uses are counted by the pair (user, compound) first, so later per-user steps
see at most one row per distinct compound a user touched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayflow.functions.tokens import explode_valid_ids

LOW_BITS = 20


def run_time_sums(experiments: DataFrame, user: str = "user_id", run_time: str = "experiment_run_time") -> DataFrame:
    """``user_id, experiment_count, minutes, timed``: rows, their total run time and how many have one.

    The total is a whole number of any size, so figures of several deliveries can be added.  Upper and lower
    bits are summed apart: both sums stay within 64 bits, which is faster than adding decimals.
    """
    minutes = F.col(run_time).cast("bigint")
    upper, lower = F.sum(F.shiftright(minutes, LOW_BITS)), F.sum(minutes.bitwiseAND((1 << LOW_BITS) - 1))
    return (experiments.where(F.col(user).isNotNull()).groupBy(user)
            .agg(F.count(F.lit(1)).alias("experiment_count"),
                 (upper.cast("decimal(20,0)") * F.lit(1 << LOW_BITS) + lower).cast("decimal(38,0)").alias("minutes"),
                 F.count(run_time).alias("timed")))


def mean_run_time() -> Column:
    """The mean from ``minutes`` and ``timed``, rounded once, so that it does not depend on the order of rows."""
    return F.try_divide(F.col("minutes").cast("double"), F.col("timed")).alias("avg_experiment_run_time")


def experiment_stats(experiments: DataFrame, user: str = "user_id",
                     run_time: str = "experiment_run_time") -> DataFrame:
    """``user_id, experiment_count, avg_experiment_run_time`` over rows with a user.

    Every row counts, repeated and corrected ones too; the mean skips null run times.
    """
    return run_time_sums(experiments, user, run_time).select(user, "experiment_count", mean_run_time())


def experiment_counts(experiments: DataFrame, user: str = "user_id") -> DataFrame:
    return experiment_stats(experiments, user).select(user, "experiment_count")


def mean_run_times(experiments: DataFrame, user: str = "user_id") -> DataFrame:
    return experiment_stats(experiments, user).select(user, "avg_experiment_run_time")


def compound_uses(experiments: DataFrame, user: str = "user_id",
                  ids: str = "experiment_compound_ids", keep: tuple = ()) -> DataFrame:
    """One row per valid token of every row with a user: ``user_id, compound_id`` (+ keep)."""
    return explode_valid_ids(experiments.where(F.col(user).isNotNull()), [user, *keep], ids)


def user_compound_counts(experiments: DataFrame, user: str = "user_id",
                         ids: str = "experiment_compound_ids") -> DataFrame:
    """``user_id, compound_id, occurrences``: uses of each compound by each researcher."""
    return (compound_uses(experiments, user, ids)
            .groupBy(user, "compound_id")
            .agg(F.count(F.lit(1)).alias("occurrences")))


def distinct_user_compound_pairs(experiments: DataFrame, user: str = "user_id",
                                 ids: str = "experiment_compound_ids") -> DataFrame:
    return compound_uses(experiments, user, ids).select(user, "compound_id").distinct()


def max_compound_counts(counts: DataFrame, user: str = "user_id") -> DataFrame:
    """``user_id, max_occurrences`` from user_compound_counts."""
    return counts.groupBy(user).agg(F.max("occurrences").alias("max_occurrences"))


def compound_lists(counts: DataFrame, user: str = "user_id") -> DataFrame:
    """``user_id, compounds``: each compound with how often it was used, ascending by id.

    A row holds one element per distinct compound, so the catalog bounds its size.
    """
    pairs = F.array_sort(F.collect_list(F.struct("compound_id", "occurrences")))
    return counts.groupBy(user).agg(pairs.alias("compounds"))


def users_repeating_compounds(counts: DataFrame, user: str = "user_id") -> DataFrame:
    """Researchers whose top count is above 1, with how many compounds reach it."""
    per_user = counts.groupBy(user).agg(F.max("occurrences").alias("max_occurrences"),
                                        F.count(F.lit(1)).alias("compounds"))
    repeaters = per_user.where(F.col("max_occurrences") > 1)
    at_max = (counts.join(repeaters.select(user, "max_occurrences"), user)
              .where(F.col("occurrences") == F.col("max_occurrences"))
              .groupBy(user).agg(F.count(F.lit(1)).alias("compounds_at_max")))
    return (repeaters.join(at_max, user)
            .select(user, "max_occurrences", "compounds_at_max", "compounds"))
