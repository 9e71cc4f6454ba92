"""Vector compression by product codes: each part of a vector becomes the number of a codebook entry.

The nearest entry is found with a geometric near-neighbour access tree (GNAT).  Everything counts
in whole numbers, so the codes do not depend on how rows are dealt to tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from assayflow.llm.common import written

SCALE = 1024
ENTRIES = 256  # a part's code is one byte
ROWS = 4096  # searched together


def countable(*tables: np.ndarray) -> type:
    """A number type in which squared distances between rows of these whole numbers are exact, floats if possible."""
    reach = 2 * max(int(np.abs(table).max(initial=0)) for table in tables)
    return np.float64 if tables[0].shape[1] * reach ** 2 < 2 ** 53 else np.int64


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of the rows of ``a`` to those of ``b``, both of a type that ``countable`` chose."""
    if a.dtype != np.float64:
        return ((a[:, None] - b) ** 2).sum(-1)
    table = a @ (-2 * b.T)
    table += (b * b).sum(1)
    table += (a * a).sum(1)[:, None]
    return table


class SplitTree:
    """A GNAT over codebook entries.

    A node's split points lie far apart; every other entry belongs to the nearest one.  For each
    split point and each subtree the node keeps the range of distances between them.
    """

    SPLITS, LEAF = 8, 64

    def __init__(self, entries: np.ndarray, members: np.ndarray | None = None):
        members = np.arange(len(entries)) if members is None else members
        self.entries, self.points, self.children = entries, members, []
        if len(members) <= self.LEAF:
            return
        chosen, least = [0], distances(entries[members], entries[members[:1]])[:, 0]
        while len(chosen) < self.SPLITS:
            least[chosen[-1]] = -1  # not again
            chosen.append(int(least.argmax()))
            least = np.minimum(least, distances(entries[members], entries[members[chosen[-1:]]])[:, 0])
        self.points = np.sort(members[chosen])
        rest = np.setdiff1d(members, self.points)
        apart = distances(entries[rest], entries[self.points])
        nearest = apart.argmin(1)
        for split in np.unique(nearest):
            near = np.sqrt(apart[nearest == split])
            self.children.append((near.min(0), near.max(0), SplitTree(entries, rest[nearest == split])))

    def search(self, queries: np.ndarray, rows: np.ndarray, least: np.ndarray, found: np.ndarray) -> None:
        """Update the ``least`` distance and the entry ``found`` for these ``rows`` of ``queries``.

        A subtree is left out only if its ranges say that all its entries are farther away than the best so
        far, with room for rounding; equal distances are compared as whole numbers, and the lower entry wins.
        """
        near = distances(queries[rows], self.entries[self.points])
        best = near.argmin(1)
        distance, entry, before = near[np.arange(len(rows)), best], self.points[best], least[rows]
        better = (distance < before) | ((distance == before) & (entry < found[rows]))
        least[rows[better]], found[rows[better]] = distance[better], entry[better]
        if self.children:
            root, reach = np.sqrt(near), np.sqrt(least[rows])[:, None]
            slack = (root + reach + 1) * 1e-9
            nearest, farthest = root - reach - slack, root + reach + slack
            for low, high, child in self.children:
                inside = rows[((nearest <= high) & (farthest >= low)).all(1)]
                if len(inside):
                    child.search(queries, inside, least, found)


def nearest_entries(entries: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each row of ``queries`` and its squared distance, all in whole numbers."""
    kind = countable(queries, entries)
    tree, queries = split_tree(entries.shape, entries.astype(kind).tobytes(), kind), queries.astype(kind)
    least = np.full(len(queries), np.iinfo(np.int64).max, kind)
    found = np.full(len(queries), len(entries))
    for start in range(0, len(queries), ROWS):
        tree.search(queries, np.arange(start, min(start + ROWS, len(queries))), least, found)
    return found, least.astype(np.int64)


@lru_cache(maxsize=64)
def split_tree(shape: tuple[int, int], entries: bytes, kind: type) -> SplitTree:
    """The tree over a codebook, made once for all batches of a process."""
    return SplitTree(np.frombuffer(entries, kind).reshape(shape))


def whole_numbers(vectors: pa.Array, width: int) -> np.ndarray:
    """``floor(1024 * x)`` of each component, one row a vector, filled up with zeros to ``width``.

    Components whose squared distances would not fit into 64 bits count as the largest that do.
    """
    lengths, limit = vectors.value_lengths().to_numpy(), math.isqrt(2 ** 60 // width) // 2
    rows, ends = np.repeat(np.arange(len(lengths)), lengths), np.cumsum(lengths)
    table = np.zeros((len(lengths), width), np.int64)
    values = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE)
    table[rows, np.arange(len(rows)) - np.repeat(ends - lengths, lengths)] = np.clip(values, -limit, limit)
    return table


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _sums(rows: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """``[part, entry]``: the sum of the parts nearest to the entry, and after it their number."""
    parts, _, size = codebooks.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts, codebooks.shape[1], size + 1), np.int64)
        for batch in batches:
            vectors = _matrix(batch.column(0), parts * size)
            for part, book in enumerate(codebooks):
                values = vectors[:, part * size:(part + 1) * size]
                np.add.at(total[part], nearest_entries(book, values)[0], np.pad(values, ((0, 0), (0, 1)), constant_values=1))
        places = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(total.ravel()[places])], ["place", "total"])

    # One number for each component of the codebooks, however many rows there are.
    totals = rows.select("_whole").mapInArrow(run, "place bigint, total bigint").groupBy("place").agg(F.sum("total").alias("total"))
    table = np.zeros((parts, codebooks.shape[1], size + 1), np.int64)
    for place, total in totals.collect():
        table.ravel()[place] = total
    return table


def compress_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", keep: tuple[str, ...] = (),
                     parts: int = 4, rounds: int = 4) -> tuple[DataFrame, np.ndarray]:
    """Each vector's code and the codebooks, as ``[part, entry, position]``.

    The first result has one row for each vector: ``id_col``, the columns ``keep``, ``code`` (two hex
    digits for each part) and ``error``, the squared distance to the entries that the code names.

    Components become ``floor(1024 * x)``, and vectors are cut into ``parts`` equal parts.  A part's
    codebook starts as that part of the 256 vectors with the smallest ids (or all, if there are fewer;
    null ids count as largest, equal ids go by vector).  In each round every part goes to its nearest entry, and
    each entry becomes the mean of its parts, rounded down; unused ones stay.

    Vectors that are null or have a null or infinite component or NaN are left out.  Shorter vectors
    are filled up with zeros to the longest length, made a multiple of ``parts``.  Repeated rows each count.
    An empty table gives no rows and codebooks without entries.
    """
    finite = F.forall(vector_col, lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)))
    kept = vectors.where(F.col(vector_col).isNotNull() & finite)
    longest = kept.agg(F.max(F.size(vector_col))).first()[0] or 1
    size = -(-longest // parts)
    width = size * parts
    names = [id_col, *keep]
    outer = [vectors.schema[name] for name in names]

    def scaled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = whole_numbers(batch.column(len(names)), width)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(table) + 1) * width, pa.int32()), pa.array(table.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(names)], lists], [*names, "_whole"])

    whole = StructType([*outer, *vectors.sparkSession.createDataFrame([], "_whole array<bigint>").schema])
    rows = written(kept.select(*names, F.col(vector_col).cast("array<double>")).mapInArrow(scaled, whole), "vectors")
    first = [r[0] for r in rows.orderBy(F.col(id_col).asc_nulls_last(), "_whole").select("_whole").limit(ENTRIES).collect()]
    codebooks = np.array(first, np.int64).reshape(-1, parts, size).swapaxes(0, 1).copy()
    for _ in range(rounds if first else 0):
        table = _sums(rows, codebooks)
        used = table[..., -1] > 0
        codebooks[used] = table[used][:, :-1] // table[used][:, -1:]

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = _matrix(batch.column(len(names)), width)
            found = [nearest_entries(book, table[:, part * size:(part + 1) * size]) for part, book in enumerate(codebooks)]
            digits = np.stack([entry for entry, _ in found], 1).astype(np.uint8).tobytes().hex()
            codes = [digits[at:at + 2 * parts] for at in range(0, len(digits), 2 * parts)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(names)], pa.array(codes, pa.string()),
                                              pa.array(sum(error for _, error in found))], [*names, "code", "error"])

    result = StructType([*outer, StructField("code", StringType()), StructField("error", LongType())])
    return rows.mapInArrow(coded, result), codebooks
