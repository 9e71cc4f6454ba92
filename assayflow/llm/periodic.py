"""Runs: stretches of a text in which a sequence of words is repeated over and over.

A suffix automaton of the words says which endings of the text so far occurred before.  Its states
form a tree by suffix links; appending a word recolours the path from the word's state to the
root with the word's place.  Where the path had the colour of an earlier place not farther
away than the ending is long, the two occurrences touch, so the words between repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from assayflow.llm.common import small_batches, utf8

TIMES = 4  # a run repeats its words at least so often
LEAST = 6  # and has at least so many
RUNS = ArrayType(StructType([StructField(name, LongType()) for name in ("start", "length", "period")]))


def suffix_automaton(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """The suffix link and the longest length of each state, and the state of each beginning of ``words``."""
    links, longest, arcs, prefixes = [-1], [0], [{}], [0]
    for word in words:
        state, at = len(links), prefixes[-1]
        links.append(0)
        longest.append(longest[at] + 1)
        arcs.append({})
        while at >= 0 and word not in arcs[at]:
            arcs[at][word] = state
            at = links[at]
        if at >= 0:
            shared = arcs[at][word]
            if longest[shared] > longest[at] + 1:  # only its shorter strings end here as well
                whole, shared = shared, len(links)
                links.append(links[whole])
                longest.append(longest[at] + 1)
                arcs.append(arcs[whole].copy())
                links[whole] = shared
                while at >= 0 and arcs[at].get(word) == whole:
                    arcs[at][word] = shared
                    at = links[at]
            links[state] = shared
        prefixes.append(state)
    return links, longest, prefixes[1:]


def path_heads(links: list[int], longest: list[int]) -> list[int]:
    """Cut the tree of links into paths by following the largest subtree; each state's path by its top state."""
    order = np.argsort(longest, kind="stable").tolist()
    size, heavy = [1] * len(links), [-1] * len(links)
    for state in reversed(order[1:]):
        above = links[state]
        size[above] += size[state]
        if heavy[above] < 0 or size[state] > size[heavy[above]]:
            heavy[above] = state
    heads = [0] * len(links)
    for state in order[1:]:
        heads[state] = heads[links[state]] if heavy[links[state]] == state and links[state] else state
    return heads


def repetitions(words: list[int]) -> list[tuple[int, int, int]]:
    """``start, length, period`` of every run in ``words``.

    A path's colours are kept as a stack of stretches, nearest to the root on top, each with the greatest length
    in it.  Taking the path up to a state removes the stretches that it covers.  Places nearer to the
    root are more recent, so a period found is always the smallest.
    """
    links, longest, prefixes = suffix_automaton(words)
    heads = path_heads(links, longest)
    colours: list[list[tuple[int, int]]] = [[] for _ in links]
    ends: dict[tuple[int, int], int] = {}
    for place, state in enumerate(prefixes):
        latest = place
        while state > 0:
            length, stretches, met = longest[state], colours[heads[state]], []
            while stretches and stretches[-1][0] <= length:
                met.append(stretches.pop())
            if stretches and (not met or met[-1][0] < length):
                met.append((length, stretches[-1][1]))  # covered in part
            for same, before in reversed(met):  # longest first; only the longest ending of a colour counts
                period = place - before
                if before != latest and same >= (TIMES - 1) * period and same + period >= LEAST:
                    ends[place - same - period + 1, period] = place
                latest = before
            stretches.append((length, place))
            state = links[heads[state]]
    return sorted((start, end - start + 1, period) for (start, period), end in ends.items())


def possible_places(words: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Which words can lie in a run at all, for the words of several texts in a row.

    Three words in a row anywhere in a run occur there again at most a period away, and a period is at most a
    quarter of the run.  Everything else is ruled out, until nothing changes any more.
    """
    if len(words) < LEAST:
        return np.zeros(len(words), bool)
    a, b, c, text = (x.astype(np.uint64) for x in (words[:-2], words[1:-1], words[2:], texts[:-2]))
    keys = ((a * np.uint64(0x9E3779B97F4A7C15) + b) * np.uint64(0xC2B2AE3D27D4EB4F) + c) * np.uint64(0x165667B19E3779F9) + text
    order = np.argsort(keys, kind="stable")
    gaps = np.where(keys[order[1:]] == keys[order[:-1]], np.diff(order), len(words))
    nearest = np.full(len(keys), len(words))
    nearest[order[1:]] = gaps
    nearest[order[:-1]] = np.minimum(nearest[order[:-1]], gaps)
    alive = (nearest < len(words)) & (texts[:-2] == texts[2:])
    while True:
        covered = np.zeros(len(words), bool)
        for shift in range(3):
            covered[shift:len(words) - 2 + shift] |= alive
        edges = np.flatnonzero(np.diff(covered, prepend=False, append=False))
        sizes = edges[1::2] - edges[::2]
        room = np.zeros(len(words), np.int64)
        room[covered] = np.repeat(np.where(sizes >= LEAST, sizes, 0), sizes)
        left = alive & (nearest * TIMES <= room[:-2])
        if (left == alive).all():
            return covered & (room > 0)
        alive = left


def find_runs(texts: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
    """The runs of each text, given as words, by start and period."""
    sizes = np.array([len(words) for words in texts], np.int64)
    codes = pa.array([word for words in texts for word in words], pa.large_binary()).dictionary_encode().indices.to_numpy()
    owners, starts = np.repeat(np.arange(len(texts)), sizes), np.cumsum(sizes) - sizes
    covered = possible_places(codes, owners)
    # A stretch ends where the possible places or the text end.
    cuts = np.flatnonzero(np.diff(np.where(covered, owners, -1), prepend=-1, append=-1))
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for start, end in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
        if covered[start] and end - start >= LEAST:
            text = owners[start]
            shift = start - int(starts[text])
            found[text] += [(at + shift, length, period) for at, length, period in repetitions(codes[start:end].tolist())]
    return found


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, runs, collapsed``: the runs in each text's words, and the text with each run cut to its first round.

    Words are separated by ASCII white space.  A run is a stretch with period ``q``, the smallest, of at
    least six words and four rounds that goes on in neither direction.  ``runs`` has ``start`` (words counted from 0), ``length`` and ``period``,
    by start and period.  A word is left out of ``collapsed`` if it lies in some run after its first ``q`` words; the
    others are joined by single spaces.  Null and empty texts have no runs and an empty text.  Every
    row gets a row, repeated ones too; an empty table gives an empty result.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            texts = [text.split() for text in utf8(batch.column(1))]
            found, left = find_runs(texts), []
            for words, runs in zip(texts, found):
                if runs:
                    stays = np.ones(len(words), bool)
                    for start, length, period in runs:
                        stays[start + period:start + length] = False
                    words = [words[at] for at in np.flatnonzero(stays)]
                left.append(b" ".join(words))
            rows = [[dict(zip(("start", "length", "period"), one)) for one in runs] for runs in found]
            kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, kind), pa.array(left, pa.binary()).cast(pa.string())],
                                             [id_col, "runs", "collapsed"])

    schema = StructType([docs.schema[id_col], StructField("runs", RUNS), StructField("collapsed", StringType())])
    return docs.select(id_col, text_col).mapInArrow(run, schema)
