"""Packed compound lists: ``'12;003083; 7;n/a'`` and friends.

A list is text holding compound ids separated by ``;``.  Raw tokens keep everything
(no trimming, empty tokens kept).  A *valid* token is one that, trimmed of blanks, is all
ASCII digits; its compound id is the integer value, so ``003083`` and ``3083`` are the
same compound.  Everything here is a higher-order array expression evaluated in the JVM.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LIST_SEPARATOR = ";"
ALL_DIGITS = r"^[0-9]+\z"  # unlike $, \z does not match before a final line break


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_list(c: Column | str, sep: str = LIST_SEPARATOR) -> Column:
    """Raw tokens in list order; ``''`` gives ``['']`` and ``'12;'`` gives ``['12', '']``."""
    return F.split(_col(c), re.escape(sep), -1)


def trimmed_tokens(c: Column | str, sep: str = LIST_SEPARATOR) -> Column:
    return F.transform(split_list(c, sep), lambda t: F.trim(t))


def is_valid_token(trimmed: Column) -> Column:
    return trimmed.rlike(ALL_DIGITS)


def valid_compound_ids(c: Column | str, sep: str = LIST_SEPARATOR) -> Column:
    """Array of the list's valid compound ids (BIGINT) in list order, repeats kept.

    Digit strings too long for BIGINT cannot name a registered compound and are left out.
    """
    ids = F.transform(
        F.filter(trimmed_tokens(c, sep), is_valid_token),
        lambda t: t.try_cast("bigint"),
    )
    return F.filter(ids, lambda x: x.isNotNull())


def distinct_compound_ids(c: Column | str, sep: str = LIST_SEPARATOR) -> Column:
    """The list's set of valid compound ids, ascending."""
    return F.array_sort(F.array_distinct(valid_compound_ids(c, sep)))


def named_compound_ids(c: Column | str, sep: str = LIST_SEPARATOR) -> Column:
    """The list's set of valid ids, with a null if some are too long for BIGINT: no compound has those."""
    return F.array_distinct(F.transform(F.filter(trimmed_tokens(c, sep), is_valid_token), lambda t: t.try_cast("bigint")))


def has_empty_token(c: Column | str, sep: str = LIST_SEPARATOR) -> Column:
    return F.exists(trimmed_tokens(c, sep), lambda t: t == F.lit(""))


def has_bad_token(c: Column | str, sep: str = LIST_SEPARATOR) -> Column:
    return F.exists(trimmed_tokens(c, sep), lambda t: (t != F.lit("")) & ~is_valid_token(t))


def token_as_id(raw_token: Column) -> Column:
    """A raw token's compound id, or null when it is not a valid token."""
    t = F.trim(raw_token)
    return F.when(is_valid_token(t), t.try_cast("bigint"))


def explode_valid_ids(df: DataFrame, keep: list[str], ids: str = "experiment_compound_ids",
                      sep: str = LIST_SEPARATOR, name: str = "compound_id") -> DataFrame:
    """One row per valid token of each row: ``keep`` columns plus ``name`` (BIGINT).

    Written as explode, then filter and cast, so the whole step stays inside one
    whole-stage-generated pipeline together with the scan and the partial aggregate
    that usually follows.
    """
    tok = F.trim(F.col("_tok"))
    return (df.select(*keep, F.explode(split_list(ids, sep)).alias("_tok"))
            .select(*keep, F.when(tok.rlike(ALL_DIGITS), tok.try_cast("bigint")).alias(name))
            .where(F.col(name).isNotNull()))
