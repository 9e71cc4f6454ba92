"""Exact duplicates: group by a 128-bit content hash and compare the texts inside each group."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayflow.llm.common import ascii_lower, keeps_columns, rows_with, written


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     keep: str = "smallest", normalise: Callable[[Column], Column] = ascii_lower,
                     digest: Callable[[Column], Column] = F.md5) -> DataFrame:
    """One row per document: ``id_col, keep_id, group_size, kept, text_sha256``.

    Texts are equal when ``normalise`` makes them identical; null counts as empty.  Of each
    group the row with the ``keep`` ("smallest" or "largest") id stays.  The grouping key
    is the content hash together with the text itself, so texts whose hashes collide end in
    different groups.  Each map task first reduces its own copies to one row, so a text that
    a third of all rows share costs one row per task.

    A null id never wins against another id; a group with only null ids keeps them.  Rows
    that repeat both id and text are one document and are marked alike.  An empty table
    gives an empty result.
    """
    best = {"smallest": F.min, "largest": F.max}[keep]
    texts = docs.select(F.col(id_col).alias("_id"),
                        normalise(F.coalesce(F.col(text_col), F.lit(""))).alias("_text"))
    keys = [F.unhex(digest("_text")).alias("_digest"), F.unhex(F.sha2("_text", 256)).alias("_sha")]
    groups = (texts.groupBy(keys[0], "_text")
              .agg(best("_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
              .select("_digest", keys[1], "keep_id", "group_size"))
    # Read back from storage, both sides of the join are plain shuffles, which adaptive
    # execution can split where one text has very many copies.
    members = texts.select("_id", *keys).join(written(groups, "copies"), ["_digest", "_sha"])
    return members.select(F.col("_id").alias(id_col), "keep_id", "group_size",
                          F.col("_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                          F.lower(F.hex("_sha")).alias("text_sha256"))


@keeps_columns
def without_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   normalise: Callable[[Column], Column] = ascii_lower, **options) -> DataFrame:
    """``docs`` with one row of each group of equal texts; options as in ``exact_duplicates``.

    Different texts all stay, also where they share an id or have none.
    """
    groups = exact_duplicates(docs, id_col, text_col, normalise=normalise, **options)
    kept = groups.where("kept").select(F.struct(F.col(id_col).alias("id"), F.col("text_sha256").alias("text")).alias("_key"))
    text = F.sha2(normalise(F.coalesce(F.col(text_col), F.lit(""))), 256)
    return rows_with(docs, F.struct(F.col(id_col).alias("id"), text.alias("text")), kept).select(*docs.columns)
