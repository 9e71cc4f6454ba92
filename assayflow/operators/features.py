"""The per-researcher feature table.

Columns: ``user_id, name, email, signup_date, experiment_count, avg_experiment_run_time,
compound_id, compound_name, compound_structure``; one row per (researcher row, pick).

Logical shape: researchers FULL JOIN user statistics on user_id, FULL JOIN
(picks FULL JOIN compounds on compound_id) on user_id.  Physically the last full join
is split in two, because every compound nobody picked carries a null user id and would
otherwise all hash to one reducer:

* researchers-with-statistics LEFT JOIN picks-with-attributes (every picked user has
  statistics, since both come from the same experiment rows), and
* compounds LEFT ANTI JOIN the picked compound ids, appended with null user columns.

Adaptive execution broadcasts the compound catalog when its measured size allows and
otherwise splits skewed join partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from assayflow.functions.dates import parse_signup_date
from assayflow.operators.picks import MOST_FREQUENT, picks
from assayflow.operators.usage import experiment_stats, user_compound_counts

FEATURE_COLUMNS = [
    "user_id", "name", "email", "signup_date", "experiment_count",
    "avg_experiment_run_time", "compound_id", "compound_name", "compound_structure",
]

FEATURE_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("signup_date", T.TimestampNTZType()),
    T.StructField("experiment_count", T.LongType()),
    T.StructField("avg_experiment_run_time", T.DoubleType()),
    T.StructField("compound_id", T.LongType()),
    T.StructField("compound_name", T.StringType()),
    T.StructField("compound_structure", T.StringType()),
])

COMPOUND_COLUMNS = ["compound_id", "compound_name", "compound_structure"]


def user_activity(researchers: DataFrame, stats: DataFrame) -> DataFrame:
    """Researcher rows full-joined with their statistics; unregistered users kept."""
    return researchers.join(stats, "user_id", "full")


def picks_with_attributes(chosen: DataFrame, compounds: DataFrame) -> DataFrame:
    """Picks full-joined with the compound catalog: ``user_id`` plus compound columns.

    Written as picks LEFT JOIN catalog plus the unpicked catalog rows, which avoids
    routing every null-user row to the same reducer.
    """
    catalog = compounds.select(*COMPOUND_COLUMNS)
    picked = chosen.select("user_id", "compound_id").join(catalog, "compound_id", "left")
    return picked.select("user_id", *COMPOUND_COLUMNS).unionByName(
        unpicked_catalog(chosen, catalog).select(F.lit(None).cast("bigint").alias("user_id"),
                                                 *COMPOUND_COLUMNS))


def unpicked_catalog(chosen: DataFrame, compounds: DataFrame) -> DataFrame:
    picked_ids = chosen.select("compound_id").distinct()
    return compounds.join(picked_ids, "compound_id", "left_anti")


def build_feature_table(researchers: DataFrame, experiments: DataFrame, compounds: DataFrame,
                        policy: str = MOST_FREQUENT) -> DataFrame:
    """Feature table from researchers, experiments and compounds (see module doc)."""
    people = researchers.select(
        "user_id", "name", "email", parse_signup_date(F.col("signup_date")).alias("signup_date"))
    return assemble_features(people, experiment_stats(experiments),
                             picks(user_compound_counts(experiments), policy), compounds)


def assemble_features(people: DataFrame, stats: DataFrame, chosen: DataFrame, compounds: DataFrame) -> DataFrame:
    """Feature table from researcher rows, each researcher's statistics and picks, and the catalog."""
    users = user_activity(people, stats)
    catalog = compounds.select(*COMPOUND_COLUMNS)
    picked = chosen.join(catalog, "compound_id", "left")
    main = users.join(picked, "user_id", "left").select(*FEATURE_COLUMNS)
    orphans = unpicked_catalog(chosen, catalog).select(
        *[F.lit(None).cast(t).alias(c) for c, t in (
            ("user_id", "bigint"), ("name", "string"), ("email", "string"),
            ("signup_date", "timestamp_ntz"), ("experiment_count", "bigint"),
            ("avg_experiment_run_time", "double"))],
        *COMPOUND_COLUMNS)
    return main.unionByName(orphans)


def feature_key_checks(experiments: DataFrame, features: DataFrame) -> DataFrame:
    """``check, rows`` for the five problems that make strict publishing refuse.

    Two aggregations in total: one pass over the experiments and one over the table.
    """
    from assayflow.functions.tokens import has_bad_token, has_empty_token

    ids = F.col("experiment_compound_ids")
    e = experiments.agg(
        F.count_if(F.col("user_id").isNull()).alias("null_user"),
        F.count_if(ids.isNotNull() & has_empty_token(ids)).alias("empty_token"),
        F.count_if(ids.isNotNull() & has_bad_token(ids)).alias("bad_token"))
    f = features.agg(
        F.count_if(F.col("user_id").isNotNull() & F.col("compound_id").isNull()).alias("user_without_pick"),
        F.count_if(F.col("compound_id").isNotNull() & F.col("user_id").isNull()).alias("compound_without_user"))
    return (e.unionByName(f, allowMissingColumns=True)
            .select(F.explode(F.array(*[
                F.struct(F.lit(c).alias("check"), F.col(c).alias("rows"))
                for c in ("null_user", "empty_token", "bad_token", "user_without_pick",
                          "compound_without_user")])).alias("c"))
            .where(F.col("c.rows").isNotNull())
            .select("c.check", F.col("c.rows").cast("bigint").alias("rows")))
