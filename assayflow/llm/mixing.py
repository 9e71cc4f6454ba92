"""Mixing sources to target weights: a hash-random order per source, cut at an exact budget."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from assayflow.llm.common import keeps_columns, rows_with, written
from assayflow.llm.running import totals_before

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: Sequence[int], share: float, epochs: int) -> DataFrame:
    """Add ``target`` to one row per source (``source, source_size``).

    The sources, in code point order with null last, weigh ``weights``, repeating.  They
    divide ``share`` times the total size by weight; none gets more than ``epochs`` times its
    own size, and what that leaves goes to the others by weight.

    The common level (size per unit of weight) comes from one pass over the sources in the
    order in which they reach their limit.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    filling = Window.orderBy(F.col("_limit") / F.col("_weight"), "_place")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left_over = F.lit(share) * F.sum("source_size").over(everything) - F.coalesce(F.sum("_limit").over(before), F.lit(0.0))
    still_open = F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(before), F.lit(0))
    return (sizes.withColumn("_place", F.row_number().over(order))
            .withColumn("_weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("_place") - 1) % len(weights) + 1))
            .withColumn("_limit", F.col("source_size") * F.lit(float(epochs)))
            .withColumn("_level", left_over / still_open)
            .withColumn("_level", F.max(F.when(F.col("_level") * F.col("_weight") <= F.col("_limit"), F.col("_level")))
                        .over(everything))
            .withColumn("target", F.least("_limit", F.coalesce(F.col("_level") * F.col("_weight"), "_limit")))
            .select("source", "source_size", "target", F.col("_place").alias("_source")))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: Sequence[int] = (5, 2, 1), share: float = 1.5, epochs: int = 2, seed: int = 1) -> DataFrame:
    """One row per document: ``id_col, source, content, size, source_size, target, taken``.

    ``content`` is a hash of the text, ``size`` its number of words (null text: 0) and ``taken`` the number of words that the
    mix takes, repeats counted.  Each source is read in a random order fixed by ``seed``, again
    from the start where its target exceeds its size, and stops exactly at the whole part
    of its target; the document at that point is taken in part.  No document is taken more than
    ``epochs`` times.  Empty documents and empty sources give 0; documents without a source
    form one source.
    """
    sized = written(docs.select(F.col(id_col).alias("_id"), F.col(source_col).alias("source"),
                                F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))).alias("content"),
                                F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0))
                                .cast("bigint").alias("size")), "sizes")
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, epochs)
    known = sized.join(targets.withColumnRenamed("source", "_name"), F.col("source").eqNullSafe(F.col("_name")))
    ordered = totals_before(known.drop("_name"), "_source", "size", F.xxhash64("_id", "content", F.lit(seed)),
                            ["_id", "content"], "_before", sized.count())
    budget = F.floor("target")
    rounds = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(F.lit(0))
    rest = budget - rounds * F.col("source_size")
    last = F.greatest(F.lit(0), F.least("size", rest - F.col("_before")))
    return ordered.select(F.col("_id").alias(id_col), "source", "content", "size", "source_size", "target",
                          (rounds * F.col("size") + last).cast("bigint").alias("taken"))


@keeps_columns
def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                    **options) -> DataFrame:
    """The documents of the mix: one row for each time that a document is taken.

    A document taken in part keeps its first words, joined by single spaces.  Rows that repeat
    id, source and text are one document, taken as often as all of them together.
    """
    taken = (mix_sources(docs, id_col, text_col, source_col, **options).where("taken > 0")
             .groupBy(F.struct(F.col(id_col).alias("id"), "source", "content").alias("_key"))
             .agg(F.first("size").alias("_size"), F.sum("taken").alias("_taken")))
    key = F.struct(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                   F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))).alias("content"))
    left = F.col("_taken") - F.col("_round") * F.col("_size")
    words = F.filter(F.split(F.col(text_col), r"[\x20\x09-\x0D]+"), lambda word: word != "")
    cut = F.array_join(F.slice(words, F.lit(1), left.cast("int")), " ")
    rows = (rows_with(docs, key, taken, "inner")
            .withColumn("_round", F.explode(F.sequence(F.lit(0), F.ceil(F.col("_taken") / F.col("_size")).cast("int") - 1))))
    return (rows.withColumn(text_col, F.when(left < F.col("_size"), cut).otherwise(F.col(text_col)))
            .select(*docs.columns))
