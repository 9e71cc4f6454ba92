"""Document fingerprints from the phrases of a Lempel-Ziv parse.

Two texts that compress well together share many dictionary phrases, so the overlap of
their phrase sets is a cheap stand-in for compression distance.  Minimum hashes of the set
estimate the overlap from fingerprints alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HASHES = 64
MULTIPLIERS = np.random.default_rng(7).integers(1, 2 ** 63, HASHES, np.uint64) * np.uint64(2) + np.uint64(1)
MOST_BLOCKS = 10_000


def parse(text: str, start: int, known: set[str]) -> list[str]:
    """Cut ``text`` from ``start`` into the shortest phrases not in ``known``, adding them to it."""
    new, end, size = [], start + 1, len(text)
    while end <= size:
        phrase = text[start:end]
        if phrase not in known:
            known.add(phrase)
            new.append(phrase)
            start = end
        end += 1
    return new  # what is left over is a phrase already known


def minima(phrases: list[str]) -> np.ndarray:
    """The least value of each hash function over a phrase set."""
    least = np.full(HASHES, np.iinfo(np.uint64).max)
    hashes = np.fromiter((xxhash.xxh64_intdigest(p) for p in phrases), np.uint64, len(phrases))
    for start in range(0, len(hashes), 2048):
        least = np.minimum(least, (hashes[start:start + 2048, None] * MULTIPLIERS).min(axis=0))
    return least


def signature(least: np.ndarray) -> np.ndarray:
    """16 bits of each minimum, taken where small and large values look alike."""
    return (least >> np.uint64(16)).astype(np.uint16)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of phrases that two signatures have in common."""
    return float((a == b).mean())


class Parsed:
    """A text whose parse can be continued with another ending."""

    def __init__(self, text: str):
        self.text, self.cut = text, len(text) - len(text) // 4
        self.known: set[str] = set()
        head = parse(text[:self.cut], 0, self.known)
        self.open = sum(map(len, head))  # where the phrase begins that the cut interrupts
        self.least = minima(head)
        self.print = self.ending(text[self.open:])

    def ending(self, rest: str) -> np.ndarray:
        """The signature of the closed phrases followed by ``rest``."""
        new = parse(rest, 0, self.known)
        self.known.difference_update(new)
        return signature(np.minimum(self.least, minima(new)))

    def edited(self, following: str) -> tuple[str, np.ndarray]:
        """The text with its last quarter replaced by as much of the ``following`` text, and its signature."""
        text = self.text[:self.cut] + following[:len(self.text) - self.cut]
        return text, self.ending(text[self.open:])


def compare_with_next(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its fingerprint, and how alike it is to an edited text and to the next document.

    Columns: ``id_col, n_chars, edited_text, fingerprint, edited_fingerprint, near_edited,
    near_next``.  The edited text has its last quarter replaced by the start of the next
    document in ascending id order; the first follows the last.

    Documents are dealt out in blocks of consecutive ids.  The first document of a block is
    also sent to the block before it, so every task sees what follows its last row, and it
    holds only one document at a time.  Null texts count as empty, and two empty texts are fully
    alike.  Rows without an id come first; rows with the same id are ordered by text.
    """
    lowest = -(1 << 63)
    rows = docs.select(F.col(id_col).alias("_id"), F.coalesce(F.col(id_col), F.lit(lowest)).alias("_key"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
    count = rows.count()
    blocks = min(MOST_BLOCKS, max(1, count // 1024))
    cuts = F.percentile_approx("_key", F.array(*[F.lit(i / blocks) for i in range(blocks)]), 10 * MOST_BLOCKS)
    least, found = rows.select("_key").agg(F.min("_key"), cuts).first()
    starts = np.array(sorted({least, *(found or [])} - {None}), np.int64)  # at most MOST_BLOCKS + 1 ids

    @F.pandas_udf("array<int>")
    def places(keys):
        """The block of each id and, for the first id of a block, the block before."""
        import pandas as pd

        at = np.searchsorted(starts, keys.to_numpy(), "right") - 1
        first = starts[at] == keys.to_numpy()
        return pd.Series([[b, (b - 1) % len(starts)] if f else [b] for b, f in zip(at.tolist(), first.tolist())])

    placed = rows.select("*", F.posexplode(places("_key")).alias("_ahead", "_block"))
    ordered = (placed.repartition(max(1, len(starts)), "_block")
               .sortWithinPartitions("_block", "_ahead", "_key", "_text").select("_block", "_ahead", "_id", "_text"))
    kind = docs.schema[id_col].dataType.simpleString()
    names = [id_col, "n_chars", "edited_text", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last: tuple[int, pa.Scalar, Parsed] | None = None
        for batch in batches:
            done = []
            for row in range(batch.num_rows):
                block, ahead = batch.column(0)[row].as_py(), batch.column(1)[row].as_py()
                if ahead and (last is None or last[0] != block):
                    continue  # another row with the id that starts the next block
                parsed = Parsed(batch.column(3)[row].as_py())
                if last and last[0] == block:
                    text, edited = last[2].edited(parsed.text)
                    done.append((last[1], len(last[2].text), text, last[2].print.astype(">u2").tobytes().hex(),
                                 edited.astype(">u2").tobytes().hex(), likeness(last[2].print, edited),
                                 likeness(last[2].print, parsed.print)))
                last = None if ahead else (block, batch.column(2)[row].as_py(), parsed)
            if done:
                types = [batch.column(2).type, pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), types)], names)

    return ordered.mapInArrow(run, f"`{id_col}` {kind}, n_chars bigint, edited_text string, fingerprint string, "
                                   "edited_fingerprint string, near_edited double, near_next double")
