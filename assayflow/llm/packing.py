"""Packing tokenised documents into sequences: dominance reduction, then best fit.

How sequences are filled depends only on how many pieces there are of each length, and there
are no more lengths than tokens in a sequence.  So Spark counts the lengths, the driver
plans on that small table, and Spark hands every piece its place.
"""

from __future__ import annotations

import bisect
import json
import os
import struct
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayflow.llm.common import small_batches, strings, written
from assayflow.llm.running import totals_before

END_TOKEN = 1
TOKEN_BYTES = 4


def words_stand_alone(settings: dict) -> bool:
    """Whether a vocabulary drops white space and case, so that a text's ids are those of its chunks."""
    normalizer, splitter = (settings[part] or {"type": None} for part in ("normalizer", "pre_tokenizer"))
    steps = [step["type"] for step in normalizer.get("normalizers", [normalizer])]
    first = splitter.get("pretokenizers", [splitter])[0]
    return ("Lowercase" in steps and {*steps} <= {"NFC", "Replace", "Lowercase"} and first["type"] == "Split"
            and first["behavior"] == "Removed" and first["invert"] and first["pattern"].get("Regex", "").endswith(r"[^\s\p{L}\p{N}]+"))


class TokenBytes(dict):
    """Token ids of white-space separated chunks of text, as little-endian 32-bit integers.

    Where the vocabulary drops white space and case, a text's ids are those of its chunks, one
    after the other.  Chunks recur, which makes the lookup much cheaper than tokenising every
    text.  Texts are tokenised whole with any other vocabulary.
    """

    LIMIT = 400_000

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__()
        tokenizer = Tokenizer.from_file(path)
        self.encode, self.by_chunk = tokenizer.encode, words_stand_alone(json.loads(tokenizer.to_str()))

    def whole(self, text: str) -> bytes:
        ids = self.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def learn(self, chunks: set[str]) -> list[str]:
        """Tokenise the unknown ones of ``chunks`` as one text; returns what was added."""
        new = [chunk for chunk in chunks if chunk not in self]
        if new:
            found = self.encode("\n".join(new), add_special_tokens=False)
            starts = np.cumsum([0, *(len(chunk) + 1 for chunk in new)])
            places = np.fromiter((start for start, _ in found.offsets), np.int64, len(found.ids))
            ids, ends = np.array(found.ids, "<u4").tobytes(), np.searchsorted(places, starts) * TOKEN_BYTES
            self.update(zip(new, map(ids.__getitem__, map(slice, ends[:-1].tolist(), ends[1:].tolist()))))
        return new

    def __missing__(self, chunk: str) -> bytes:
        return self[chunk[:-1]] + self[chunk[-1]]  # a word and its punctuation are never merged

    def of(self, texts: list[str]) -> list[bytes]:
        """The ids of each text.  The chunks met first stay known, as the common ones are among them."""
        if not self.by_chunk:
            return list(map(self.whole, texts))
        split = []
        for text in texts:
            for space in "\n\t\r":
                text = text.replace(space, " ")
            split.append(list(filter(None, text.split(" "))))
        chunks = {chunk for chunk in set().union(*split) if chunk not in self}
        ended = {chunk for chunk in chunks if chunk[-1] in ".," and chunk[:-1].isalpha()}
        new = self.learn({chunk[:-1] for chunk in ended} | {*".,"} | chunks - ended)
        found = [b"".join(map(self.__getitem__, chunks)) for chunks in split]
        if len(self) > self.LIMIT:
            for chunk in new:
                del self[chunk]
        return found


@lru_cache(maxsize=2)
def token_bytes(path: str) -> TokenBytes:
    """The vocabulary's table, kept by a process from task to task."""
    return TokenBytes(path)


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int, id_col: str, text_col: str) -> DataFrame:
    """``id_col, piece, start, length, ids_crc32``: each document's ids and end token, cut at ``capacity``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, end = token_bytes(tokenizer_file), struct.pack("<I", END_TOKEN)
        step = capacity * TOKEN_BYTES
        for batch in small_batches(batches):
            rows, pieces = [], []
            for row, ids in enumerate(table.of(strings(batch.column(1)))):
                ids += end
                for piece, at in enumerate(range(0, len(ids), step)):
                    part = ids[at:at + step]
                    rows.append(row)
                    pieces.append((piece, at // TOKEN_BYTES, len(part) // TOKEN_BYTES, zlib.crc32(part)))
            piece, start, length, crc = (list(c) for c in zip(*pieces)) if pieces else ([], [], [], [])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                 pa.array(length, pa.int64()), pa.array(crc, pa.int64())],
                [id_col, "piece", "start", "length", "ids_crc32"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        run, f"`{id_col}` {kind}, piece int, start bigint, length bigint, ids_crc32 bigint")


class Run(NamedTuple):
    """Places for consecutive pieces of one length: ``each`` of them in every sequence from ``sequence`` on."""

    length: int
    first: int  # number of the run's first piece among those of its length
    each: int
    sequence: int
    offset: int


class Packer:
    """Plans sequences from the number of pieces of each length, many alike at a time."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.capacity, self.left = capacity, {w: n for w, n in counts.items() if n}
        self.lengths = sorted(self.left)
        self.used: dict[int, int] = defaultdict(int)
        self.sequences, self.runs = 0, []

    def place(self, length: int, sequence: int, sequences: int, each: int, offset: int) -> None:
        """Put ``each`` pieces of ``length`` into each of these sequences."""
        self.runs.append(Run(length, self.used[length], each, sequence, offset))
        self.used[length] += sequences * each
        self.left[length] -= sequences * each
        if not self.left[length]:
            del self.left[length]
            self.lengths.pop(bisect.bisect_left(self.lengths, length))

    def open(self, sequences: int) -> int:
        self.sequences += sequences
        return self.sequences - sequences

    def reduce(self) -> None:
        """Fix every set of one or two pieces that dominates all other sets with its largest piece.

        For a piece of length w in a sequence with room r left, no other filling is better than
        (1) nothing, if nothing fits; (2) one piece of exactly r; (3) the largest piece that
        fits, if no two pieces fit together.  Such sets leave the instance for good.
        """
        changed = True
        while changed:
            changed = False
            for length in self.lengths[::-1]:
                while self.left.get(length) and (partner := self.partner(length)) is not None:
                    changed = True
                    if not partner:
                        n = self.left[length] if 2 * length > self.capacity else 1
                        self.place(length, self.open(n), n, 1, 0)
                    elif partner == length:
                        n = self.left[length] // 2
                        self.place(length, self.open(n), n, 2, 0)
                    else:
                        n = min(self.left[length], self.left[partner])
                        at = self.open(n)
                        self.place(length, at, n, 1, 0)
                        self.place(partner, at, n, 1, length)

    def partner(self, length: int) -> int | None:
        """What fills the rest of the dominating set: a length, 0 for nothing, None if there is no such set."""
        room, single = self.capacity - length, self.left[length] == 1
        at = bisect.bisect_right(self.lengths, room) - 1
        if at >= 0 and single and self.lengths[at] == length:
            at -= 1  # the piece itself is no partner
        if at < 0 or self.lengths[at] == room:
            return self.lengths[at] if at >= 0 else 0
        smallest = []  # two pieces, this one left out
        for other in self.lengths[:3]:
            smallest += [other] * min(2, self.left[other] - (other == length))
        return self.lengths[at] if sum(smallest[:2]) > room or len(smallest) < 2 else None

    def best_fit(self) -> None:
        """Place the rest, longest first, each piece where it leaves the least room."""
        open_by_room: dict[int, list[tuple[int, int]]] = defaultdict(list)
        rooms: list[int] = []

        def keep(room: int, sequence: int, sequences: int) -> None:
            if room and sequences:
                if not open_by_room[room]:
                    bisect.insort(rooms, room)
                open_by_room[room].append((sequence, sequences))

        for length in self.lengths[::-1]:
            while count := self.left.get(length, 0):
                at = bisect.bisect_left(rooms, length)
                if at < len(rooms):
                    room = rooms[at]
                    sequence, sequences = open_by_room[room].pop()
                    if not open_by_room[room]:
                        rooms.pop(at)
                else:
                    room, sequences = self.capacity, -(-count // (self.capacity // length))
                    sequence = self.open(sequences)
                each = room // length
                whole = min(sequences, count // each)
                if whole:
                    self.place(length, sequence, whole, each, self.capacity - room)
                    keep(room - each * length, sequence, whole)
                if whole < sequences:
                    some = self.left.get(length, 0)
                    if some:  # fewer than fill one more sequence
                        self.place(length, sequence + whole, 1, some, self.capacity - room)
                        keep(room - some * length, sequence + whole, 1)
                        whole += 1
                    keep(room, sequence + whole, sequences - whole)


def plan_sequences(counts: dict[int, int], capacity: int) -> list[Run]:
    """Where each piece goes, given the number of pieces of each length."""
    packer = Packer(counts, capacity)
    packer.reduce()
    packer.best_fit()
    return packer.runs


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 4096,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece: ``id_col, piece, start, length, ids_crc32, sequence_id, offset``.

    Every document becomes its token ids and an end token.  Only documents longer than
    ``capacity`` are cut, into pieces of that length.  Pieces lie in their sequences without gaps.
    A null or empty text is its end token alone.  Repeated rows are packed as often as they
    occur; an empty table gives an empty result.
    """
    pieces = written(token_pieces(docs, tokenizer_file, capacity, id_col, text_col), "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most ``capacity`` rows
    runs = sorted(plan_sequences(counts, capacity))
    ordered = totals_before(pieces.withColumn("_one", F.lit(1)), "length", "_one", F.xxhash64(id_col, "piece"),
                            [id_col, "piece", "ids_crc32"], "_number", sum(counts.values()))
    names, table = pieces.columns, np.array(runs, np.int64).reshape(-1, len(Run._fields))
    shift = 40  # piece numbers stay below 2 ** 40, lengths far below 2 ** 23

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        starts = (table[:, 0] << shift) + table[:, 1]
        for batch in batches:
            length, number = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("length", "_number"))
            _, first, each, sequence, offset = table[np.searchsorted(starts, (length << shift) + number, "right") - 1].T
            places = [pa.array(sequence + (number - first) // each), pa.array(offset + (number - first) % each * length)]
            yield pa.RecordBatch.from_arrays([batch.column(name) for name in names] + places, [*names, "sequence_id", "offset"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return ordered.select(*names, F.col("_number").cast("bigint")).mapInArrow(
        run, f"{fields}, sequence_id bigint, offset bigint")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
