"""Near duplicates by SimHash: an inverted index over byte positions with count filtering."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayflow.llm.common import keeps_columns, rows_with, small_batches, utf8, written
from assayflow.operators.graph import connected_components

BYTES = 8  # of a fingerprint
HASH_SEED = 42


def simhash(text: bytes, shingle_words: int) -> int:
    """The unsigned 64-bit fingerprint: each bit is 1 if set in over half the shingle hashes.

    Shingles are runs of ``shingle_words`` words joined by one space, repeats included; a
    shorter text is one shingle, and a text without words has fingerprint 0.
    """
    words = text.lower().split()  # bytes: only A-Z change, only ASCII white space splits
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words))))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles), np.uint64)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 4096):
        block = hashes[start:start + 4096].astype("<u8").view(np.uint8).reshape(-1, BYTES)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """``id_col, _content, _print``: a hash of each text, and its fingerprint as a signed 64-bit integer."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            prints = np.array([simhash(t, shingle_words) for t in utf8(batch.column(1))], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(prints.view(np.int64))],
                                             [id_col, "_content", "_print"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col, _content(text_col)).mapInArrow(run, f"`{id_col}` {kind}, _content bigint, _print bigint")


def _content(text_col: str) -> Column:
    return F.xxhash64(F.coalesce(F.col(text_col), F.lit("")))


def _byte(fingerprint: Column, position: int) -> Column:
    return F.shiftrightunsigned(fingerprint, 8 * position).bitwiseAND(F.lit(255))


def close_pairs(prints: DataFrame, max_bits: int) -> DataFrame:
    """``a, b``: every pair of distinct fingerprints (``_print``) with at most ``max_bits`` differing bits.

    Such a pair shares at least ``8 - max_bits`` of its bytes by position.  The index
    therefore has one posting for each choice of that many positions with the bytes found
    there; pairs that meet in a posting list are tallied over all eight positions, pairs below the
    guaranteed count are dropped, and the rest are verified bit by bit.

    The postings are many times larger than the fingerprints, which Spark's size estimate does not
    see; the join is therefore told to shuffle them, as a broadcast would gather them in the driver.
    """
    least = BYTES - max_bits
    masks = [sum(0xFF << 8 * p for p in chosen) for chosen in combinations(range(BYTES), least)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    postings = prints.select("_print", F.posexplode(F.array(*[F.col("_print").bitwiseAND(F.lit(m)) for m in signed]))
                             .alias("_positions", "_bytes"))
    left, right = (postings.withColumnRenamed("_print", name) for name in "ab")
    a, b = F.col("a"), F.col("b")
    shared = sum(((_byte(a, p) == _byte(b, p)).cast("int") for p in range(BYTES)), F.lit(0))
    bits = F.bit_count(a.bitwiseXOR(b))
    return (left.join(right.hint("merge"), ["_positions", "_bytes"])
            .where((a < b) & (shared >= least) & (bits <= max_bits)).select("a", "b").distinct())


def _grouped(docs: DataFrame, id_col: str, text_col: str, shingle_words: int, max_bits: int) -> DataFrame:
    """The ``fingerprints`` with ``_group``, one value for each group, and ``component_id``, its smallest id."""
    prints = written(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    distinct = written(prints.groupBy("_print").agg(F.min(id_col).alias("_first")), "distinct")
    edges = written(close_pairs(distinct.select("_print"), max_bits), "links")
    ends = edges.select(F.col("a").alias("node")).unionByName(edges.select(F.col("b").alias("node")))
    linked = connected_components(ends, edges).select(F.col("node").alias("_print"), F.col("component_id").alias("_group"))
    groups = distinct.join(linked, "_print", "left").withColumn("_group", F.coalesce("_group", "_print"))
    smallest = groups.groupBy("_group").agg(F.min("_first").alias("component_id"))
    named = written(groups.join(smallest, "_group").select("_print", "_group", "component_id"), "groups")
    return prints.join(named, "_print")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """One row per document: ``id_col, fingerprint`` (16 hex digits) and ``component_id``.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked;
    ``component_id`` is the smallest id that can be reached over links, the document's own
    included.  Only distinct fingerprints are compared, so copies never meet as pairs.

    Null texts count as empty; texts without words share fingerprint 0.  A null id is kept
    in the result and becomes a ``component_id`` only where no linked row has an id.
    """
    return _grouped(docs, id_col, text_col, shingle_words, max_bits).select(
        id_col, F.lower(F.lpad(F.hex("_print"), 16, "0")).alias("fingerprint"), "component_id")


@keeps_columns
def without_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one document of each group of near duplicates: one with the smallest id.

    A group without any id keeps one document too.
    """
    grouped = _grouped(docs, id_col, text_col, shingle_words, max_bits)
    kept = (grouped.where(F.col(id_col).eqNullSafe(F.col("component_id")))
            .groupBy("_group", "component_id").agg(F.min("_content").alias("content"))
            .select(F.struct(F.col("component_id").alias("id"), "content").alias("_key")))
    key = F.struct(F.col(id_col).alias("id"), _content(text_col).alias("content"))
    return rows_with(docs, key, kept).select(*docs.columns)
