"""Activity over time and per compound, from current experiment versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from assayflow.functions.dates import parse_signup_date, utc_date, utc_month
from assayflow.functions.tokens import distinct_compound_ids, explode_valid_ids


def monthly_activity(current: DataFrame) -> DataFrame:
    """``user_id, month, experiments, total_run_time`` per UTC calendar month."""
    return (current.where(F.col("user_id").isNotNull())
            .groupBy("user_id", utc_month(F.col("started_at")).alias("month"))
            .agg(F.count(F.lit(1)).alias("experiments"),
                 F.sum("experiment_run_time").alias("total_run_time")))


def signup_cohorts(researchers: DataFrame) -> DataFrame:
    """``user_id, cohort_month``: month of the earliest parseable signup per user."""
    return (researchers.select("user_id", parse_signup_date(F.col("signup_date")).alias("_s"))
            .where(F.col("_s").isNotNull())
            .groupBy("user_id").agg(F.min("_s").alias("_s"))
            .select("user_id", F.trunc(F.to_date("_s"), "month").alias("cohort_month")))


def cohort_activity(researchers: DataFrame, current: DataFrame) -> DataFrame:
    """Active users and experiments per (signup month, activity month)."""
    per_user = (current.where(F.col("user_id").isNotNull())
                .groupBy("user_id", utc_month(F.col("started_at")).alias("activity_month"))
                .agg(F.count(F.lit(1)).alias("_n")))
    return (per_user.join(signup_cohorts(researchers), "user_id")
            .groupBy("cohort_month", "activity_month")
            .agg(F.count(F.lit(1)).alias("active_users"), F.sum("_n").alias("experiments")))


def rolling_activity(current: DataFrame, days: int = 30) -> DataFrame:
    """``user_id, day, experiments_day, experiments_{days}d`` on each active day.

    Rows are first reduced to one per (user, day), so the per-user window holds at most
    one row per calendar day however active the user is.
    """
    daily = (current.where(F.col("user_id").isNotNull())
             .groupBy("user_id", utc_date(F.col("started_at")).alias("day"))
             .agg(F.count(F.lit(1)).alias("experiments_day")))
    trailing = (Window.partitionBy("user_id").orderBy(F.unix_date("day"))
                .rangeBetween(-(days - 1), 0))
    return daily.select("user_id", "day", "experiments_day",
                        F.sum("experiments_day").over(trailing).alias(f"experiments_{days}d"))


def late_arrivals(experiments: DataFrame, late_after_hours: int = 24) -> DataFrame:
    """Per UTC month of start: rows, rows later than the limit, largest delay in seconds."""
    delay_us = F.unix_micros("ingested_at") - F.unix_micros("started_at")
    return (experiments.groupBy(utc_month(F.col("started_at")).alias("month"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(delay_us > F.lit(late_after_hours * 3_600_000_000)).alias("late_rows"),
                 F.max(F.floor(delay_us / F.lit(1_000_000))).cast("bigint").alias("max_delay_seconds")))


def run_time_median_per_compound(current: DataFrame) -> DataFrame:
    """Exact median run time of the experiments using each compound.

    ``percentile`` keeps a value -> count map per group and merges maps across tasks, so a
    heavily used compound costs one entry per distinct run time, not per experiment.
    """
    return (current.select("experiment_run_time",
                           F.explode(distinct_compound_ids("experiment_compound_ids")).alias("compound_id"))
            .groupBy("compound_id")
            .agg(F.count(F.lit(1)).alias("experiments"),
                 F.percentile("experiment_run_time", 0.5).alias("median_run_time")))


def compound_usage_totals(experiments: DataFrame, compounds: DataFrame) -> DataFrame:
    """Per used compound: token occurrences, distinct experiments, distinct researchers."""
    uses = explode_valid_ids(experiments, ["experiment_id", "user_id"])
    totals = uses.groupBy("compound_id").agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.count_distinct("experiment_id").alias("experiments"),
        F.count_distinct("user_id").alias("researchers"))
    known = compounds.select("compound_id", F.lit(True).alias("_known"))
    return (totals.join(known, "compound_id", "left")
            .select("compound_id", "occurrences", "experiments", "researchers",
                    F.coalesce("_known", F.lit(False)).alias("registered")))


def researchers_per_compound(experiments: DataFrame) -> DataFrame:
    """``compound_id, researchers``: distinct non-null users with a valid token of it."""
    return (explode_valid_ids(experiments.where(F.col("user_id").isNotNull()), ["user_id"])
            .distinct()
            .groupBy("compound_id").agg(F.count(F.lit(1)).alias("researchers")))


def top_compounds_overall(experiments: DataFrame, compounds: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` compounds with the most distinct researchers, ranked, with their names.

    ``orderBy(...).limit(k)`` runs as a per-task top-k merged on one task, which holds at
    most k rows per input task; the name lookup then touches only k rows.
    """
    top = (researchers_per_compound(experiments)
           .orderBy(F.desc("researchers"), F.asc("compound_id")).limit(k))
    names = compounds.select("compound_id", "compound_name")
    ranked = Window.orderBy(F.desc("researchers"), F.asc("compound_id"))
    return (top.join(names, "compound_id", "left")
            .select(F.row_number().over(ranked).cast("int").alias("rank"),
                    "compound_id", "researchers", "compound_name"))


def quarterly_retention(current: DataFrame) -> DataFrame:
    """Per UTC calendar quarter of start: active researchers, how many were new, how many
    were active again the next quarter (retained) and how many were not (churned).

    The last quarter in the data has no next quarter yet, so its retained and churned
    counts are null.  Rows are first reduced to distinct (researcher, quarter) pairs.
    """
    quarter = F.trunc(utc_date(F.col("started_at")), "quarter")
    active = current.where(F.col("user_id").isNotNull()).select("user_id", quarter.alias("quarter")).distinct()
    first = active.groupBy("user_id").agg(F.min("quarter").alias("_first"))
    following = active.select("user_id", F.add_months("quarter", -3).alias("quarter"),
                              F.lit(True).alias("_next"))
    last = active.select(F.max("quarter")).scalar()
    open_quarter = F.col("quarter") == last
    return (active.join(following, ["user_id", "quarter"], "left").join(first, "user_id")
            .groupBy("quarter")
            .agg(F.count(F.lit(1)).alias("active"),
                 F.count_if(F.col("_first") == F.col("quarter")).alias("new"),
                 F.count_if(F.col("_next").isNotNull()).alias("_retained"),
                 F.count_if(F.col("_next").isNull()).alias("_churned"))
            .select("quarter", "active", "new",
                    F.when(~open_quarter, F.col("_retained")).alias("retained"),
                    F.when(~open_quarter, F.col("_churned")).alias("churned")))


def compound_adoption(current: DataFrame) -> DataFrame:
    """``compound_id, month, adopters, total_adopters``: researchers whose first use of a
    compound falls in each UTC month, and the running total since the first month.

    First uses are one partial aggregate per (researcher, compound); the running total is a
    window per compound over at most one row per calendar month.
    """
    uses = explode_valid_ids(current.where(F.col("user_id").isNotNull()), ["user_id", "started_at"])
    first = uses.groupBy("user_id", "compound_id").agg(F.min("started_at").alias("_first"))
    monthly = (first.groupBy("compound_id", utc_month(F.col("_first")).alias("month"))
               .agg(F.count(F.lit(1)).alias("adopters")))
    running = (Window.partitionBy("compound_id").orderBy("month")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return monthly.select("compound_id", "month", "adopters",
                          F.sum("adopters").over(running).alias("total_adopters"))
