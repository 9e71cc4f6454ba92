"""Estimates that size or summarise the data in one pass with bounded state.

* distinct researchers per compound: HyperLogLog++ (``approx_count_distinct``);
* run-time quantiles per researcher: Greenwald-Khanna summaries (``percentile_approx``);
* distinct (researcher, compound) pairs: one HyperLogLog++ sketch over the pair;
* heavy-hitter compounds: a frequent-items sketch (``approx_top_k``) of fixed size.
All four merge per-task partial states, so a hot key never meets its rows on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayflow.functions.tokens import explode_valid_ids

# Relative standard deviations chosen so the stated error bounds sit several standard
# deviations away: 5% at rsd 1%, 2% at rsd 0.5%.
DISTINCT_RSD = 0.01
PAIR_RSD = 0.005
# Rank accuracy of the quantile summaries: relative rank error 1/accuracy.
QUANTILE_ACCURACY = 10_000


def _user_uses(experiments: DataFrame) -> DataFrame:
    return explode_valid_ids(experiments.where(F.col("user_id").isNotNull()), ["user_id"])


def approx_researchers_per_compound(experiments: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    return (_user_uses(experiments).groupBy("compound_id")
            .agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("researchers_estimate")))


def approx_run_time_quantiles(experiments: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    q = F.percentile_approx("experiment_run_time", [0.5, 0.9, 0.99], accuracy)
    return (experiments.where(F.col("user_id").isNotNull() & F.col("experiment_run_time").isNotNull())
            .groupBy("user_id").agg(q.alias("_q"))
            .select("user_id", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def approx_pair_count(experiments: DataFrame, rsd: float = PAIR_RSD) -> DataFrame:
    return _user_uses(experiments).agg(
        F.approx_count_distinct(F.struct("user_id", "compound_id"), rsd).cast("double").alias("pairs_estimate"))


# Frequent-items sketch: its count error is at most 3.5 / map size of all items, so a map
# of 2**16 counters keeps it near 0.005% of the total, far inside the error budget.
HEAVY_HITTER_MAP = 1 << 16


def heavy_hitter_compounds(experiments: DataFrame, share: float = 0.001) -> DataFrame:
    """Compounds with at least ``share`` of all valid token uses, with estimated counts.

    One pass: a mergeable frequent-items sketch of fixed size per task plus the token
    total.  With a count error ``e`` well below ``share / 4`` of the total, reporting the
    items whose estimate reaches ``0.75 * share`` keeps every item at or above ``share``
    and drops every item below ``share / 2``.
    """
    uses = explode_valid_ids(experiments, [])
    k = int(2 / share)  # more than the number of items that can reach 0.75 * share
    top = F.call_function("approx_top_k", F.col("compound_id"), F.lit(k), F.lit(HEAVY_HITTER_MAP))
    summary = uses.agg(top.alias("_top"),
                       F.count(F.lit(1)).alias("_total"))
    return (summary.select(F.explode("_top").alias("_i"), "_total")
            .where(F.col("_i.count") >= F.lit(0.75 * share) * F.col("_total"))
            .select(F.col("_i.item").cast("bigint").alias("compound_id"),
                    F.col("_i.count").cast("bigint").alias("occurrences_estimate")))
