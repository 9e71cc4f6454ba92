"""Toxicity scores: sparse logistic regression over hashed word n-grams and skip-grams."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayflow.llm.common import small_batches, strings

WORD = re.compile(r"\w+")
BITS = 20
BIAS = 0  # feature number kept free for the constant term
MIX = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """64-bit hashes of words, remembered up to a limit."""

    LIMIT = 300_000

    def __missing__(self, word: str) -> int:
        value = xxhash.xxh64_intdigest(word)
        if len(self) < self.LIMIT:
            self[word] = value
        return value


def features(text: str, hashes: WordHashes) -> np.ndarray:
    """Numbers of the features present: words, pairs of neighbours, and pairs with one word between."""
    words = np.fromiter(map(hashes.__getitem__, WORD.findall(text.lower())), np.uint64)
    pairs = [words[:-gap] * MIX + np.uint64(gap) + (words[gap:] >> np.uint64(1)) for gap in (1, 2) if len(words) > gap]
    mixed = np.concatenate([words, *pairs]) * MIX >> np.uint64(64 - BITS)
    return np.unique(np.append(mixed.astype(np.int32), BIAS))


class Ftrl:
    """Follow the regularised leader: a learning rate per coordinate, and L1 that keeps most weights at zero."""

    def __init__(self, alpha: float = 3.0, beta: float = 1.0, l1: float = 4.0, l2: float = 0.5):
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2
        self.z, self.n = np.zeros(1 << BITS), np.zeros(1 << BITS)

    def weights(self, at: np.ndarray | slice) -> np.ndarray:
        z = self.z[at]
        rate = (self.beta + np.sqrt(self.n[at])) / self.alpha + self.l2
        return np.where(np.abs(z) <= self.l1, 0.0, (np.sign(z) * self.l1 - z) / rate)

    def learn(self, at: np.ndarray, label: int) -> None:
        w = self.weights(at)
        gradient = chance(w.sum()) - label
        self.z[at] += gradient - (np.sqrt(self.n[at] + gradient ** 2) - np.sqrt(self.n[at])) / self.alpha * w
        self.n[at] += gradient ** 2


def chance(margin: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(margin, -35, 35))))


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic", max_rows: int = 15_000, passes: int = 4,
                 repeats: int = 4) -> np.ndarray:
    """Weights by feature, learned from the labelled documents.

    About ``max_rows`` labelled rows are used, chosen by a hash of their id; one task
    learns from their features, a bounded amount of data.  Toxic documents are rare, so each is
    learned ``repeats`` times in each of the ``passes``.
    """
    known = labels.where(F.col(label_col).isNotNull()).select(id_col, F.col(label_col).cast("int").alias("_label"))
    share = min(1.0, max_rows / max(1, known.count()))
    picked = known.where(F.pmod(F.xxhash64(id_col, F.lit(9)), F.lit(1 << 20)) < int(share * (1 << 20)))
    rows = docs.select(id_col, text_col).join(picked, id_col).select(F.xxhash64(id_col).alias("_order"), "_label", text_col)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in small_batches(batches):
            found = [features(t, hashes) for t in strings(batch.column(2))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, pa.list_(pa.int32()))],
                                             ["_order", "_label", "_features"])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, examples = Ftrl(), []
        for batch in batches:
            values = batch.column(2)
            examples += [(values[i].values.to_numpy(), label) for i, label in enumerate(batch.column(1).to_pylist())]
        for _ in range(passes):
            for at, label in examples:
                for _ in range(repeats if label else 1):
                    model.learn(at, label)
        weights = model.weights(slice(None))
        used = np.flatnonzero(weights)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(weights[used])], ["feature", "weight"])

    examples = rows.mapInArrow(extract, "_order bigint, _label int, _features array<int>")
    learned = examples.repartition(1).sortWithinPartitions("_order", "_label").mapInArrow(learn, "feature int, weight double")
    weights = np.zeros(1 << BITS, np.float32)
    for feature, weight in learned.collect():  # at most 2 ** BITS rows
        weights[feature] = weight
    return weights


def score_toxicity(docs: DataFrame, weights: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col, score`` from 0 to 1 for its whole text; null counts as empty."""
    used = np.flatnonzero(weights)
    shared = docs.sparkSession.sparkContext.broadcast((used, weights[used]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, hashes = np.zeros(1 << BITS, np.float32), WordHashes()
        table[shared.value[0]] = shared.value[1]
        for batch in small_batches(batches):
            scores = [chance(table[features(t, hashes)].sum(dtype=np.float64)) for t in strings(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], [id_col, "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {kind}, score double")
