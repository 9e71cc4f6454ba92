"""Removing passages that already occurred earlier in the corpus, with an FM-index per shard.

Every window of words has an anchor: the smallest hash among the short word runs in it.  Equal
windows have equal anchors, so neighbouring windows with one anchor travel as one segment to
the shard of that anchor, and no document has to meet the index of another shard.  Anchors that
occur once cannot belong to a repeated window; a filter of fixed size drops them beforehand.

A phrase that many documents surround with words of their own gives its anchor as many different
segments.  The windows of such a crowded anchor are told apart by digests of their own, which
spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayflow.llm.common import small_batches, utf8, written
from assayflow.llm.fm_index import FmIndex

RUN = 6  # words hashed together for an anchor
LONGEST = 48  # windows in a segment, so that a set of them fits an integer
SHARD_WORDS = 200_000  # from which a task builds an index and starts the next
MOST_CONTENTS = 500  # different segments of one anchor that go to one index
MOST_FILTER_BITS = 29
ODD, MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


class Words:
    """The words of a batch of texts, as places in one buffer."""

    def __init__(self, texts: list[bytes]):
        self.buffer = b" ".join([b"", *texts, b"       "])
        data = np.frombuffer(self.buffer, np.uint8)
        inside = (data != 32) & (data - np.uint8(9) > 4)
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        self.begin, self.end = edges[::2], edges[1::2]
        self.text_begin = np.cumsum([1, *(len(t) + 1 for t in texts)])[:-1]
        self.row = np.searchsorted(self.text_begin, self.begin, "right") - 1
        self.first = np.searchsorted(self.row, np.arange(len(texts)))  # number of each text's first word

    def hashes(self) -> np.ndarray:
        """A hash of each word's first and last eight bytes and its length: quick, and enough for anchors."""
        eight = np.ndarray((len(self.buffer) - 7,), "<u8", self.buffer, strides=(1,))
        size = self.end - self.begin
        unused = (8 * np.maximum(0, 8 - size)).astype(np.uint64)
        head = eight[self.begin] << unused
        tail = eight[np.where(size > 8, self.end - 8, self.begin)] << unused
        mixed = (head ^ head >> np.uint64(31)) * ODD + (tail ^ tail >> np.uint64(33)) * MIX + size.astype(np.uint64)
        return (mixed ^ mixed >> np.uint64(32)) * ODD

    def joined(self, first: int, last: int) -> bytes:
        """The words from ``first`` to ``last`` with one space between."""
        return b" ".join(self.buffer[self.begin[first]:self.end[last]].split())


class Segments:
    """Runs of neighbouring windows with the same anchor, over a batch of texts.

    ``anchor``, ``start`` (number of the first window's first word), ``count`` (windows) by segment;
    ``again`` has anchors whose words come more than once, where one segment alone can hold
    equal windows.
    """

    def __init__(self, words: Words, window: int):
        self.anchor = self.again = np.empty(0, np.uint64)
        self.start = self.count = np.empty(0, np.int64)
        run = min(RUN, window)
        if len(words.row) < window:
            return
        h = words.hashes()
        least = h[:len(h) - run + 1].copy()
        for i in range(1, run):
            least = least * ODD + h[i:len(h) - run + 1 + i]
        least = (least ^ least >> np.uint64(29)) * MIX
        ordered = np.sort(least)
        again = ordered[1:][ordered[1:] == ordered[:-1]]
        span, width = window - run + 1, 1
        while width < span:
            step = min(width, span - width)
            least, width = np.minimum(least[:-step], least[step:]), width + step
        places = np.flatnonzero(words.row[:len(least)] == words.row[window - 1:])  # windows inside one text
        least = least[places]
        opens = np.ones(len(places), bool)
        opens[1:] = (least[1:] != least[:-1]) | (np.diff(places) > 1)
        starts = np.flatnonzero(opens)
        counts = np.diff(np.append(starts, len(places)))
        parts = -(-counts // LONGEST)  # long stretches of repeated words are cut
        nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        starts = np.repeat(starts, parts) + nth * LONGEST
        self.count = np.minimum(np.repeat(counts, parts) - nth * LONGEST, LONGEST)
        self.start = places[starts]
        # Minima are small numbers; multiplying spreads them over the filter again.
        self.anchor, self.again = least[starts] * ODD, np.unique(again) * ODD
        self.again = self.anchor[np.isin(self.anchor, self.again)]


def _bit_set(anchors: DataFrame) -> tuple[int, np.ndarray]:
    """A filter that knows all ``anchors`` and few others: its address bits, and the packed set.

    Beyond its largest size it lets more through, which costs time but changes no result.
    """
    kept = written(anchors, "anchors")
    bits = min(MOST_FILTER_BITS, max(16, (16 * kept.count()).bit_length()))
    place = F.shiftrightunsigned("anchor", 64 - bits)
    one = F.expr(f"shiftleft(1L, cast(shiftrightunsigned(anchor, {64 - bits}) & 63 as int))")
    rows = kept.groupBy(F.shiftright(place, 6).alias("word")).agg(F.bit_or(one).alias("set")).toArrow()
    table = np.zeros(1 << bits - 6, np.int64)  # one row for each of these at most
    table[rows.column("word").to_numpy()] = rows.column("set").to_numpy()
    return bits, table.view(np.uint64)


def _known(anchors: np.ndarray, bits: int, table: np.ndarray) -> np.ndarray:
    place = anchors >> np.uint64(64 - bits)
    return np.flatnonzero(table[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63)) & np.uint64(1))


def _loops(content: bytes, count: int, window: int) -> bool:
    """Whether two of the segment's windows are equal."""
    words = content.split(b" ")
    return len({*words[:count]}) < count and len({tuple(words[i:i + window]) for i in range(count)}) < count


def _first_windows(contents: list[tuple[list[bytes], int, int, int]], window: int) -> list[int]:
    """For each ``(words, id, hash of the text, start)``, the set of its windows that occur nowhere earlier.

    Builds the index over all contents and searches it for every window.
    """
    number: dict[bytes, int] = {}
    text, keys, starts = [], [], []
    for words, doc, hashed, start in contents:
        starts.append(len(text))
        text += [number.setdefault(w, len(number) + 1) for w in words]
        text.append(0)
        keys.append((doc, hashed, start))
    text = np.array(text, np.int64)
    lengths = np.array([len(words) for words, *_ in contents])
    windows = lengths - window + 1
    begin = np.repeat(np.array(starts), windows)
    offset = np.arange(len(begin)) - np.repeat(np.cumsum(windows) - windows, windows)
    place = begin + offset
    # The order of all windows by document, then by place in it.
    docs, hashes, at = (np.repeat(np.array(k, np.int64), windows) for k in zip(*keys))
    turn = np.full(len(text), np.iinfo(np.int64).max)
    turn[place[np.lexsort((at + offset, hashes, docs))]] = np.arange(len(place))
    index = FmIndex(text, window)
    low, high = index.search(np.lib.stride_tricks.sliding_window_view(text, window)[place])
    ranges, back = np.unique(low, return_inverse=True)
    ends = np.zeros(len(ranges), np.int64)
    ends[back] = high
    edges = np.column_stack([ranges, ends]).ravel()
    earliest = np.minimum.reduceat(np.append(turn[index.order], np.iinfo(np.int64).max), edges)[::2]
    first = (earliest[back] == turn[place]).astype(np.int64) << offset
    return np.add.reduceat(first, np.cumsum(windows) - windows).tolist()


def _new_windows(contents: DataFrame, window: int) -> DataFrame:
    """``_anchor, _digest, _new``: as bits, the windows of each content that occur nowhere earlier.

    Windows meet by digest, and each map task sends one row for equal ones, so neither an anchor
    nor a window that is everywhere fills a task.
    """
    kind = contents.schema["_first"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            digests, windows, offsets, rows = [], [], [], []
            for row, content in enumerate(batch.column(1).to_pylist()):
                words = content.split(b" ")
                # The content itself comes along with offset -1, so that it has a row even if no window is new.
                found = [content, *(b" ".join(words[i:i + window]) for i in range(len(words) - window + 1))]
                windows += map(xxhash.xxh64_intdigest, found)
                offsets += range(-1, len(found) - 1)
                rows += [row] * len(found)
                digests += [windows[-len(found)]] * len(found)
            taken = batch.take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [taken.column(0), pa.array(np.array(digests, np.uint64).view(np.int64)), pa.array(np.array(windows, np.uint64).view(np.int64)),
                 pa.array(offsets, pa.int32()), taken.column(2)], ["_anchor", "_digest", "_window", "_offset", "_first"])

    place = F.struct("_first._id", "_first._text", (F.col("_first._start") + F.greatest("_offset", F.lit(0))).alias("_at"), "_digest", "_offset")
    bit = F.expr("if(_place._offset < 0, 0L, shiftleft(1L, _place._offset))")
    return (contents.select("_anchor", "_words", "_first")
            .mapInArrow(run, f"_anchor bigint, _digest bigint, _window bigint, _offset int, _first {kind}")
            .groupBy("_anchor", "_window", (F.col("_offset") < 0).alias("_whole")).agg(F.min(place).alias("_place"))
            .groupBy("_anchor", F.col("_place._digest").alias("_digest")).agg(F.bit_or(bit).alias("_new")))


def repeated_passages(docs: DataFrame, id_col: str, text_col: str, window: int) -> DataFrame:
    """``_id, _text, _start, _windows``: sets of windows that start earlier too, as bits from ``_start`` on.

    ``_text`` is a hash of the text, which tells apart documents with one id or none.
    """
    kind, context = docs.schema[id_col].dataType.simpleString(), docs.sparkSession.sparkContext

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = Segments(Words(utf8(batch.column(0))), window)
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([found.anchor, found.again]).view(np.int64))], ["anchor"])

    def cut(chosen, crowded=None):
        """Segments with a chosen anchor: a digest of their words or, if crowded anchors are given, the words."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            bits, table = chosen.value
            for batch in small_batches(batches):
                words = Words(utf8(batch.column(1)))
                found = Segments(words, window)
                keep = _known(found.anchor, bits, table)
                first, counts = found.start[keep], found.count[keep]
                contents = [words.joined(a, b) for a, b in zip(first.tolist(), (first + counts + window - 2).tolist())]
                rows = words.row[first]
                shared = [pa.array(found.anchor[keep].view(np.int64)), batch.column(0).take(pa.array(rows)),
                          batch.column(2).take(pa.array(rows)), pa.array((first - words.first[rows]).astype(np.int32))]
                if crowded:
                    many = np.zeros(len(keep), bool)
                    many[_known(found.anchor[keep], *crowded.value)] = True
                    yield pa.RecordBatch.from_arrays([*shared, pa.array(contents, pa.binary()), pa.array(many)],
                                                     ["_anchor", "_id", "_text", "_start", "_words", "_crowded"])
                else:
                    digests = np.array([xxhash.xxh64_intdigest(c) for c in contents], np.uint64).view(np.int64)
                    loops = [_loops(c, n, window) for c, n in zip(contents, counts.tolist())]
                    yield pa.RecordBatch.from_arrays(
                        [*shared, pa.array(digests), pa.array(counts.astype(np.int32)), pa.array(loops, pa.bool_())],
                        ["_anchor", "_id", "_text", "_start", "_digest", "_count", "_loops"])

        return run

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0

        def found() -> pa.RecordBatch:
            lowest = -(1 << 63)
            sets = _first_windows([(r["_words"].split(b" "), lowest if r["_first"]["_id"] is None else r["_first"]["_id"],
                                    r["_first"]["_text"], r["_first"]["_start"]) for r in rows], window)
            digests = np.array([xxhash.xxh64_intdigest(r["_words"]) for r in rows], np.uint64).view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array([r["_anchor"] for r in rows], pa.int64()), pa.array(digests),
                                               pa.array(sets, pa.int64())], ["_anchor", "_digest", "_new"])

        for batch in small_batches(batches, 4096):
            for row in batch.to_pylist():
                if size >= SHARD_WORDS and row["_anchor"] != rows[-1]["_anchor"]:
                    yield found()
                    rows, size = [], 0
                rows.append(row)
                size += row["_words"].count(b" ") + 2
        if rows:
            yield found()

    counted = docs.select(text_col).mapInArrow(count, "anchor bigint").groupBy("anchor").count()
    repeated = context.broadcast(_bit_set(counted.where("count > 1").select("anchor")))
    texts = docs.select(id_col, text_col, F.xxhash64(text_col).alias("_text"))
    pieces = written(texts.mapInArrow(cut(repeated), f"_anchor bigint, _id {kind}, _text bigint, _start int, _digest bigint, "
                                                            "_count int, _loops boolean"), "segments")
    contents = written(pieces.groupBy("_anchor", "_digest")
                       .agg(F.min(F.struct("_id", "_text", "_start")).alias("_first"), F.max("_loops").alias("_loops")), "contents")
    # Where all segments of an anchor are copies, the first one is new and the others are not.  Only
    # anchors whose segments differ, or hold equal windows, need the index.
    differ = contents.groupBy(F.col("_anchor").alias("anchor")).agg(F.count(F.lit(1)).alias("n"), F.max("_loops").alias("loops"))
    differ = written(differ.where("n > 1 or loops"), "anchors")
    unclear = context.broadcast(_bit_set(differ.select("anchor")))
    crowded = context.broadcast(_bit_set(differ.where(F.col("n") > MOST_CONTENTS).select("anchor")))
    unlike = written(texts.mapInArrow(cut(unclear, crowded), f"_anchor bigint, _id {kind}, _text bigint, _start int, _words binary, _crowded boolean")
                     .groupBy("_anchor", "_words", "_crowded").agg(F.min(F.struct("_id", "_text", "_start")).alias("_first")), "unlike")
    new = (unlike.where("not _crowded").drop("_crowded")
           .repartition("_anchor").sortWithinPartitions("_anchor")
           .mapInArrow(search, "_anchor bigint, _digest bigint, _new bigint")
           .union(_new_windows(unlike.where("_crowded"), window)))
    first = written(contents.join(new, ["_anchor", "_digest"], "left").select("_anchor", "_digest", "_first", "_new"), "first")
    everything = F.expr("shiftleft(1L, _count) - 1")
    is_first = F.struct("_id", "_text", "_start") == F.col("_first")
    seen = F.when(is_first, everything.bitwiseAND(F.bitwise_not(F.coalesce("_new", everything)))).otherwise(everything)
    return (pieces.join(first, ["_anchor", "_digest"]).select("_id", "_text", "_start", seen.alias("_windows")).where("_windows != 0"))


def without_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 20) -> DataFrame:
    """One row per document: ``id_col, n_words, n_removed, kept_text``.

    A word goes if it lies in a run of ``window`` words that also starts earlier: in a document
    with a smaller id, or further up in the same one.  What is repeated is judged on the
    texts as given, not on what is left of them.  Words are split at ASCII white space and
    kept as they are; ``kept_text`` joins the rest by single spaces.

    Ids are integers.  Null texts have no words.  A null id comes before all others.  Different
    texts under one id, or without one, are documents of their own, in the order of a hash; rows
    equal in both are taken for the same document.
    """
    spans = (repeated_passages(docs, id_col, text_col, window).groupBy("_id", "_text")
             .agg(F.collect_list(F.struct("_start", "_windows")).alias("_spans")))
    spans = written(spans, "passages")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            counts, removed, kept = [], [], []
            for text, found in zip(utf8(batch.column(1)), batch.column(2).to_pylist()):
                words = text.split()
                gone = np.zeros(len(words) + 1, np.int64)
                for span in found or ():
                    at = span["_start"] + np.flatnonzero(np.unpackbits(np.array([span["_windows"]], "<i8").view(np.uint8), bitorder="little"))
                    gone[at] += 1
                    gone[at + window] -= 1
                stays = np.cumsum(gone[:-1]) == 0
                left = [words[i] for i in np.flatnonzero(stays)] if found else words
                counts.append(len(words))
                removed.append(len(words) - len(left))
                kept.append(b" ".join(left))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                                              pa.array(kept, pa.binary()).cast(pa.string())], [id_col, "n_words", "n_removed", "kept_text"])

    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col), F.col(text_col))
    same = F.col(id_col).eqNullSafe(F.col("_id")) & (F.xxhash64(text_col) == F.col("_text"))
    return (texts.join(spans, same, "left").select(id_col, text_col, "_spans")
            .mapInArrow(keep, f"`{id_col}` {kind}, n_words bigint, n_removed bigint, kept_text string"))
