"""Which compounds a researcher is known for: the third feature.

Two pick rules exist.

``most_frequent`` (the documented rule): the compounds whose count equals the
researcher's highest count, every tie kept, so a researcher whose compounds each occur
once gets all of them.

``legacy`` (the rule behind the originally published table): if the highest count is 1,
all compounds; otherwise exactly one compound, the one whose id as decimal text is
smallest in text order among all the researcher's compounds, whatever its count
(``10`` beats ``9``).

Both start from the (user, compound, occurrences) pair counts.  The per-user figures
(max count, smallest id as text) are partial aggregates joined back on the user key;
adaptive execution broadcasts that per-user side when it measures small and otherwise
splits a skewed user partition across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST_FREQUENT = "most_frequent"
LEGACY = "legacy"
POLICIES = (MOST_FREQUENT, LEGACY)


def top_compounds(counts: DataFrame, user: str = "user_id") -> DataFrame:
    """``user_id, compound_id, occurrences`` for every compound at the user's top count."""
    best = counts.groupBy(user).agg(F.max("occurrences").alias("_max"))
    return (counts.join(best, user)
            .where(F.col("occurrences") == F.col("_max"))
            .select(user, "compound_id", "occurrences"))


def legacy_picks(counts: DataFrame, user: str = "user_id") -> DataFrame:
    """``user_id, compound_id`` under the legacy rule."""
    per_user = counts.groupBy(user).agg(
        F.max("occurrences").alias("_max"),
        F.min(F.col("compound_id").cast("string")).alias("_first_text"))
    return (counts.join(per_user, user)
            .where((F.col("_max") == 1)
                   | (F.col("compound_id").cast("string") == F.col("_first_text")))
            .select(user, "compound_id"))


def picks(counts: DataFrame, policy: str = MOST_FREQUENT, user: str = "user_id") -> DataFrame:
    """``user_id, compound_id`` under either pick rule."""
    if policy == MOST_FREQUENT:
        return top_compounds(counts, user).select(user, "compound_id")
    if policy == LEGACY:
        return legacy_picks(counts, user)
    raise ValueError(f"unknown pick policy {policy!r}; expected one of {POLICIES}")


def mode_compound(counts: DataFrame, user: str = "user_id") -> DataFrame:
    """Single most used compound per user; ties go to the smallest id as text.

    One partial aggregate: the minimum of (-count, id text) per user.
    """
    best = F.min(F.struct((-F.col("occurrences")).alias("neg"),
                          F.col("compound_id").cast("string").alias("text"),
                          F.col("compound_id").alias("id")))
    return (counts.groupBy(user).agg(best.alias("_b"))
            .select(user, F.col("_b.id").alias("compound_id"),
                    (-F.col("_b.neg")).alias("occurrences")))


def policy_disagreements(counts: DataFrame, user: str = "user_id") -> DataFrame:
    """Users whose picks differ between the two rules, with both sorted id lists.

    Only users whose top count is above 1 can differ, and for those the legacy rule picks
    one compound, so both lists are bounded by the user's ties.
    """
    frequent = (top_compounds(counts, user).where(F.col("occurrences") > 1)
                .groupBy(user).agg(F.array_sort(F.collect_list("compound_id")).alias("frequent_ids")))
    legacy = (legacy_picks(counts, user).join(frequent.select(user), user, "left_semi")
              .groupBy(user).agg(F.array_sort(F.collect_list("compound_id")).alias("legacy_ids")))
    return (frequent.join(legacy, user)
            .where(F.col("frequent_ids") != F.col("legacy_ids"))
            .select(user, "frequent_ids", "legacy_ids"))
