"""Reports over the raw tables: quality, activity, usage and text normalisation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayflow.functions import text
from assayflow.functions.dates import parse_signup_date
from assayflow.functions.tokens import split_list
from assayflow.operators import activity, cousage, quality, versions
from assayflow.session import scratch_path
from assayflow.operators.formulas import molar_masses
from assayflow.operators.quality import distorted_means
from assayflow.sources.tables import LabTables


def _current(t: LabTables) -> DataFrame:
    return versions.current_experiments(t.experiments)


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys held by more than one row, per input table, with copies and versions."""
    t = LabTables(spark, data_dir)
    return quality.duplicate_key_report([
        ("researchers", t.researchers, "user_id"),
        ("compounds", t.compounds, "compound_id"),
        ("experiments", t.experiments, "experiment_id"),
        ("experiment_changes", t.experiment_changes, "change_id"),
    ])


def orphan_experiments(spark: SparkSession, data_dir: str) -> DataFrame:
    t = LabTables(spark, data_dir)
    return quality.orphan_experiments(t.experiments, t.researchers, t.compounds)


def compound_token_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    t = LabTables(spark, data_dir)
    return quality.token_audit(t.experiments, t.compounds)


def experiment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each experiment with the time span in which it was current."""
    return versions.experiment_history(LabTables(spark, data_dir).experiments)


def compound_molar_masses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each registered compound's composition and molar mass."""
    return molar_masses(LabTables(spark, data_dir).compounds)


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.late_arrivals(LabTables(spark, data_dir).experiments)


def monthly_activity_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.monthly_activity(_current(LabTables(spark, data_dir)))


def signup_cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    t = LabTables(spark, data_dir)
    return activity.cohort_activity(t.researchers, _current(t))


def rolling_30_day_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.rolling_activity(_current(LabTables(spark, data_dir)), 30)


def run_time_median_per_compound(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.run_time_median_per_compound(_current(LabTables(spark, data_dir)))


def compound_usage_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    t = LabTables(spark, data_dir)
    return activity.compound_usage_totals(t.experiments, t.compounds)


def top_compounds_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    t = LabTables(spark, data_dir)
    return activity.top_compounds_overall(t.experiments, t.compounds, 100)


def compound_co_usage_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return cousage.co_usage_pairs(_current(LabTables(spark, data_dir)))


def compound_pair_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return cousage.pair_rules(_current(LabTables(spark, data_dir)), 20)


def strip_delimiters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Researchers with commas and tabs deleted from every text column."""
    return text.strip_delimiters_all(LabTables(spark, data_dir).researchers)


def split_compound_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    e = LabTables(spark, data_dir).experiments
    return e.select("experiment_id", "user_id", split_list("experiment_compound_ids").alias("tokens"))


def explode_compound_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per raw token with its 1-based position; null lists keep one row."""
    e = LabTables(spark, data_dir).experiments
    return (e.select("experiment_id", "user_id", "experiment_run_time",
                     F.posexplode_outer(split_list("experiment_compound_ids")).alias("_pos", "token"))
            .select("experiment_id", "user_id", (F.col("_pos") + 1).cast("int").alias("position"),
                    "token", "experiment_run_time"))


def parse_signup_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    r = LabTables(spark, data_dir).researchers
    return r.select("user_id", F.col("signup_date").alias("signup_text"),
                    parse_signup_date(F.col("signup_date")).alias("signup_date"))


def researcher_email_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses shared by distinct researcher ids after NFKC, trimming and lower-casing.

    The Python normaliser sees each distinct raw address once.
    """
    r = LabTables(spark, data_dir).researchers.select("user_id", "email")
    norms = (r.select("email").where(F.col("email").isNotNull()).distinct()
             .select("email", text.normalize_email(F.col("email")).alias("email_norm"))
             .where(F.col("email_norm").isNotNull()))
    return (r.join(norms, "email")
            .groupBy("email_norm")
            .agg(F.array_sort(F.collect_set("user_id")).alias("user_ids"),
                 F.count(F.lit(1)).alias("records"))
            .where(F.size("user_ids") >= 2))


def compound_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered compounds whose names match after Unicode, case and spacing folding."""
    c = LabTables(spark, data_dir).compounds.select("compound_id", "compound_name")
    norms = (c.select("compound_name").where(F.col("compound_name").isNotNull()).distinct()
             .select("compound_name", text.normalize_compound_name(F.col("compound_name")).alias("name_norm"))
             .where(F.col("name_norm").isNotNull()))
    return (c.join(norms, "compound_name")
            .groupBy("name_norm")
            .agg(F.array_sort(F.collect_set("compound_id")).alias("compound_ids"),
                 F.count_distinct("compound_name").alias("variants"))
            .where(F.size("compound_ids") >= 2))


def merged_experiments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current experiments with the whole change feed applied (lazy, not written)."""
    t = LabTables(spark, data_dir)
    return versions.apply_changes(_current(t), t.experiment_changes)


def apply_experiment_changes(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Merge the change feed into the current experiments and write the merged table.

    ``target`` is the folder to write (Parquet, replaced); by default a new folder under
    the session's checkpoint root.  Returns the table read back from ``target``.
    """
    path = target or scratch_path(spark, "merged-experiments")
    merged_experiments(spark, data_dir).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def quarterly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active, new, retained and churned researchers per quarter of experiment start."""
    return activity.quarterly_retention(_current(LabTables(spark, data_dir)))


def compound_co_usage_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of compounds used together, counted per calendar month of experiment start."""
    return cousage.co_usage_pairs_by_month(_current(LabTables(spark, data_dir)))


def compound_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """New and cumulative researchers adopting each compound per month of first use."""
    return activity.compound_adoption(_current(LabTables(spark, data_dir)))


def list_quality_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month of start, experiment rows with null lists, empty, malformed or
    unregistered tokens, to follow the quality of the lab's exports."""
    t = LabTables(spark, data_dir)
    return quality.list_quality_by_month(t.experiments, t.compounds)


def distorted_run_time_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Researchers whose mean run time includes impossible or extreme values, and the mean without them."""
    return distorted_means(LabTables(spark, data_dir).experiments)
