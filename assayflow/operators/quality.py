"""Data-quality reports over the raw lab tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayflow.functions.tokens import has_bad_token, has_empty_token, named_compound_ids, split_list, token_as_id


def duplicate_keys(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """``table_name, key_value, copies, versions`` for keys held by more than one row.

    Two partial aggregates: rows are first counted per (key, whole row), which collapses
    exact repeats map-side, then per key.
    """
    return (df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
            .groupBy(key).agg(F.sum("_n").alias("copies"), F.count(F.lit(1)).alias("versions"))
            .where(F.col("copies") > 1)
            .select(F.lit(table_name).alias("table_name"), F.col(key).cast("bigint").alias("key_value"),
                    F.col("copies").cast("bigint").alias("copies"), "versions"))


def duplicate_key_report(tables: list[tuple[str, DataFrame, str]]) -> DataFrame:
    return reduce(DataFrame.unionByName, [duplicate_keys(df, name, key) for name, df, key in tables])


def orphan_experiments(experiments: DataFrame, researchers: DataFrame, compounds: DataFrame) -> DataFrame:
    """``experiment_id, problem, rows``: rows whose researcher or compounds do not resolve."""
    ids = F.col("experiment_compound_ids")
    flags = experiments.select(
        "experiment_id",
        F.filter(F.array(
            F.when(F.col("user_id").isNull(), F.lit("null_user")),
            F.when(ids.isNull(), F.lit("null_list")),
            F.when(ids.isNotNull() & has_empty_token(ids), F.lit("empty_token")),
            F.when(ids.isNotNull() & has_bad_token(ids), F.lit("bad_token")),
        ), lambda p: p.isNotNull()).alias("_p"))
    row_level = (flags.select("experiment_id", F.explode("_p").alias("problem"))
                 .groupBy("experiment_id", "problem").agg(F.count(F.lit(1)).alias("rows")))

    registered_users = researchers.select("user_id").distinct()
    unknown_user = (experiments.where(F.col("user_id").isNotNull())
                    .join(registered_users, "user_id", "left_anti")
                    .groupBy("experiment_id").agg(F.count(F.lit(1)).alias("rows"))
                    .select("experiment_id", F.lit("unknown_user").alias("problem"), "rows"))

    # Identical (experiment, list) rows behave alike, so count them once with a weight.
    lists = (experiments.where(ids.isNotNull())
             .groupBy("experiment_id", "experiment_compound_ids").agg(F.count(F.lit(1)).alias("_w")))
    unknown_compound = (
        lists.select("experiment_id", "experiment_compound_ids", "_w",
                     F.explode(named_compound_ids(ids)).alias("compound_id"))
        .join(compounds.select("compound_id"), "compound_id", "left_anti")
        .select("experiment_id", "experiment_compound_ids", "_w").distinct()
        .groupBy("experiment_id").agg(F.sum("_w").alias("rows"))
        .select("experiment_id", F.lit("unknown_compound").alias("problem"),
                F.col("rows").cast("bigint").alias("rows")))
    return row_level.unionByName(unknown_user).unionByName(unknown_compound)


def token_audit(experiments: DataFrame, compounds: DataFrame) -> DataFrame:
    """``token, compound_id, registered, occurrences`` for every distinct raw token."""
    tokens = (experiments.select(F.explode(split_list("experiment_compound_ids")).alias("token"))
              .groupBy("token").agg(F.count(F.lit(1)).alias("occurrences"))
              .withColumn("compound_id", token_as_id(F.col("token"))))
    known = compounds.select("compound_id", F.lit(True).alias("_known"))
    return (tokens.join(known, "compound_id", "left")
            .select("token", "compound_id", F.coalesce("_known", F.lit(False)).alias("registered"),
                    "occurrences"))


def feature_drift(before: DataFrame, after: DataFrame, user: str = "user_id") -> DataFrame:
    """Users whose count or mean differs between two statistics tables (null-safe)."""
    b = before.select(user, F.col("experiment_count").alias("count_before"),
                      F.col("avg_experiment_run_time").alias("mean_before"))
    a = after.select(user, F.col("experiment_count").alias("count_after"),
                     F.col("avg_experiment_run_time").alias("mean_after"))
    same = (F.col("count_before").eqNullSafe(F.col("count_after"))
            & F.col("mean_before").eqNullSafe(F.col("mean_after")))
    return (b.join(a, user, "full").where(~same)
            .select(user, "count_before", "count_after", "mean_before", "mean_after"))


def list_quality_by_month(experiments: DataFrame, compounds: DataFrame) -> DataFrame:
    """Per UTC month of start: experiment rows and how many carry a null list, an empty
    token, a malformed token or a valid id that is not registered.

    Identical (month, list) rows are counted once with a weight, so the token work and
    the catalog join see each distinct list of a month once.
    """
    from assayflow.functions.dates import utc_month
    ids = F.col("experiment_compound_ids")
    lists = (experiments.groupBy(utc_month(F.col("started_at")).alias("month"), "experiment_compound_ids")
             .agg(F.count(F.lit(1)).alias("_w")))
    unregistered = (lists.where(ids.isNotNull())
                    .select("month", "experiment_compound_ids",
                            F.explode(named_compound_ids(ids)).alias("compound_id"))
                    .join(compounds.select("compound_id"), "compound_id", "left_anti")
                    .select("month", "experiment_compound_ids", F.lit(True).alias("_unregistered"))
                    .distinct())
    flagged = lists.join(unregistered, ["month", "experiment_compound_ids"], "left")

    def weighted(cond):
        return F.sum(F.when(cond, F.col("_w")).otherwise(0)).cast("bigint")

    return flagged.groupBy("month").agg(
        F.sum("_w").cast("bigint").alias("rows"),
        weighted(ids.isNull()).alias("null_list"),
        weighted(ids.isNotNull() & has_empty_token(ids)).alias("empty_token"),
        weighted(ids.isNotNull() & has_bad_token(ids)).alias("bad_token"),
        weighted(F.col("_unregistered").isNotNull()).alias("unregistered"))


def distorted_means(experiments: DataFrame, factor: float = 100.0) -> DataFrame:
    """``user_id, implausible_rows, published_mean, plausible_mean`` where some run time is implausible.

    A run time is implausible if it is 0 or less, or more than ``factor`` times the median of
    the researcher's positive run times.  Counting equal run times first keeps the rows of a busy
    researcher few.
    """
    run_time = F.col("experiment_run_time")
    counts = (experiments.where(F.col("user_id").isNotNull() & run_time.isNotNull())
              .groupBy("user_id", "experiment_run_time").agg(F.count(F.lit(1)).alias("n")))
    medians = counts.where(run_time > 0).groupBy("user_id").agg(F.percentile("experiment_run_time", 0.5, F.col("n")).alias("_median"))
    odd = (run_time <= 0) | (run_time > factor * F.col("_median"))
    total = run_time * F.col("n")
    sums = counts.join(medians, "user_id", "left").groupBy("user_id").agg(
        F.sum(F.when(odd, F.col("n")).otherwise(0)).alias("implausible_rows"), F.sum("n").alias("_n"),
        F.sum(total).alias("_sum"), F.sum(F.when(odd, 0).otherwise(total)).alias("_plausible"))
    left = F.col("_n") - F.col("implausible_rows")
    return sums.where("implausible_rows > 0").select(
        "user_id", "implausible_rows", (F.col("_sum") / F.col("_n")).alias("published_mean"),
        F.when(left > 0, F.col("_plausible") / left).alias("plausible_mean"))
