"""Jobs around the per-researcher feature table and its three features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayflow.operators import features as feat
from assayflow.operators import picks as pk
from assayflow.operators import usage
from assayflow.operators.ordering import with_positions
from assayflow.operators import versions
from assayflow.plans.common import AS_OF_CUTOFF, HISTORY_CUTOFF, arrived_before
from assayflow.sources.tables import LabTables


def _experiments(spark: SparkSession, data_dir: str) -> DataFrame:
    return LabTables(spark, data_dir).experiments


def _counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.user_compound_counts(_experiments(spark, data_dir))


def experiment_count_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """First feature: experiment records per researcher (repeats and versions counted)."""
    return usage.experiment_counts(_experiments(spark, data_dir))


def mean_run_time_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Second feature: mean of the researcher's non-null run times."""
    return usage.mean_run_times(_experiments(spark, data_dir))


def user_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Researcher rows with count and mean; unregistered researchers kept with null text."""
    t = LabTables(spark, data_dir)
    stats = usage.experiment_stats(t.experiments)
    return (feat.user_activity(t.researchers, stats)
            .select("user_id", "name", "email", "signup_date", "experiment_count",
                    "avg_experiment_run_time"))


def user_compound_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uses of each compound by each researcher over all list tokens."""
    return _counts(spark, data_dir)


def distinct_user_compound_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.distinct_user_compound_pairs(_experiments(spark, data_dir))


def max_compound_count_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.max_compound_counts(_counts(spark, data_dir))


def compound_lists_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.compound_lists(_counts(spark, data_dir))


def mode_compound_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return pk.mode_compound(_counts(spark, data_dir))


def top_compounds_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Third feature, documented rule: every compound at the researcher's top count."""
    return pk.top_compounds(_counts(spark, data_dir))


def top_compounds_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Third feature, legacy rule of the originally published table."""
    return pk.legacy_picks(_counts(spark, data_dir))


def picks_with_compound_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    t = LabTables(spark, data_dir)
    chosen = pk.top_compounds(usage.user_compound_counts(t.experiments))
    return feat.picks_with_attributes(chosen, t.compounds)


def users_repeating_compounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.users_repeating_compounds(_counts(spark, data_dir))


def policy_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    return pk.policy_disagreements(_counts(spark, data_dir))


def rank_user_compound_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pair counts with their 1-based place, most used first."""
    order = [F.desc("occurrences"), F.asc("user_id"), F.asc("compound_id")]
    return with_positions(_counts(spark, data_dir), order, "position")


def feature_table_from(t: LabTables, policy: str = pk.MOST_FREQUENT,
                       experiments: DataFrame | None = None) -> DataFrame:
    exp = t.experiments if experiments is None else experiments
    return feat.build_feature_table(t.researchers, exp, t.compounds, policy)


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table with the documented pick rule (all ties kept)."""
    return feature_table_from(LabTables(spark, data_dir))


def feature_table_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table with the legacy pick rule."""
    return feature_table_from(LabTables(spark, data_dir), pk.LEGACY)


def feature_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the feature table, for the run's status message."""
    return feature_table(spark, data_dir).agg(F.count(F.lit(1)).alias("rows"))


def features_as_of(spark: SparkSession, data_dir: str, cutoff: str = AS_OF_CUTOFF) -> DataFrame:
    """The feature table as it would have been built from records arrived before ``cutoff``."""
    t = LabTables(spark, data_dir)
    return feature_table_from(t, experiments=t.experiments.where(arrived_before(cutoff)))


def users_without_experiments(spark: SparkSession, data_dir: str) -> DataFrame:
    t = LabTables(spark, data_dir)
    # Distinct experiment users first: partial aggregation collapses a hot researcher's
    # rows inside each map task before anything is shuffled.
    active = t.experiments.select("user_id").where(F.col("user_id").isNotNull()).distinct()
    return t.researchers.select("user_id").distinct().join(active, "user_id", "left_anti")


def unpicked_compounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered compounds no researcher gets as a pick, under each rule."""
    t = LabTables(spark, data_dir)
    counts = usage.user_compound_counts(t.experiments)
    parts = []
    for policy in pk.POLICIES:
        chosen = pk.picks(counts, policy)
        parts.append(feat.unpicked_catalog(chosen, t.compounds.select("compound_id"))
                     .select("compound_id", F.lit(policy).alias("policy")))
    return parts[0].unionByName(parts[1])


def validate_feature_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of the five key problems that make strict publishing refuse."""
    t = LabTables(spark, data_dir)
    return feat.feature_key_checks(t.experiments, feature_table_from(t))


def table_diff(spark: SparkSession, data_dir: str, cutoff: str = HISTORY_CUTOFF) -> DataFrame:
    """Rows added and removed between the build from records before ``cutoff`` and the
    build from all records."""
    from assayflow.operators.diff import row_differences
    t = LabTables(spark, data_dir)
    earlier = feature_table_from(t, experiments=t.experiments.where(arrived_before(cutoff)))
    return row_differences(earlier, feature_table_from(t))


def feature_drift_between_runs(spark: SparkSession, data_dir: str,
                               cutoff: str = HISTORY_CUTOFF) -> DataFrame:
    """Researchers whose count or mean changed between the earlier and the latest run."""
    from assayflow.operators.quality import feature_drift
    exp = _experiments(spark, data_dir)
    return feature_drift(usage.experiment_stats(exp.where(arrived_before(cutoff))),
                         usage.experiment_stats(exp))


def current_experiments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current version of each experiment: latest arrival, exact repeats once."""
    return versions.current_experiments(_experiments(spark, data_dir))
