"""Byte-pair encoding as a finite automaton over tokens.

The merges of a vocabulary are compiled into a deterministic automaton that accepts exactly
the token sequences that they produce.  Encoding a word then means following arcs that
spell it, and decoding means reading off the arcs' labels.
"""

from __future__ import annotations

import json
import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from assayflow.llm.common import small_batches, strings

#: Unicode white space, as the splitting rule of byte-level vocabularies has it.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: No merge crosses the place before white space that follows other characters.
CHUNK = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
#: Letters and then punctuation are one word each; apostrophes may begin one of the abbreviated endings.
SIMPLE = re.compile(r"( ?[A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")
CLOSED = -1
LONG = 100  # characters from which a word is not split recursively


class MergeAutomaton:
    """What may follow what, built by one gadget for each merge.

    At first there is a single state, to which every basic symbol leads back.  A merge of ``a`` and
    ``b`` into ``c`` closes the path ``a b``: ``a`` now leads to a copy of its state without ``b``.
    Wherever ``a`` can be read, ``c`` can be read too, and leads where ``b`` led.  Every
    token has one target, so there are no more states than merges.

    A state is stored as its difference from the state it was copied from: the token it lacks and the
    number of the merge that made it.  ``step`` fills a row of the transition table with each
    arc that is asked for.
    """

    def __init__(self, symbols: list[int], merges: list[tuple[int, int, int]]):
        self.parent, self.lacks, self.made = [0], [CLOSED], [0]
        self.target = dict.fromkeys(symbols, 0)
        self.left = dict.fromkeys(symbols, CLOSED)
        self.born = dict.fromkeys(symbols, 0)
        self.rows: list[dict[int, int]] = [{}]
        for number, (a, b, c) in enumerate(merges, 1):
            if a not in self.target or b not in self.target or c in self.target:
                raise ValueError(f"merge {number} joins tokens that no earlier merge makes, or makes one a second time")
            before, after = self.target[a], self.target[b]
            if not self.open(before, b):
                self.target[c], self.left[c], self.born[c] = 0, c, number  # never made
                continue
            self.parent.append(before)
            self.lacks.append(b)
            self.made.append(number)
            self.rows.append({})
            self.target[a] = len(self.parent) - 1
            self.target[c], self.left[c], self.born[c] = after, a, number
        for row in self.rows:
            row.clear()

    def open(self, state: int, token: int) -> bool:
        """Whether ``token`` can be read in ``state``."""
        while True:
            born = self.born[token]
            while self.made[state] > born:
                if self.lacks[state] == token:
                    return False
                state = self.parent[state]
            first = self.left[token]
            if first in (CLOSED, token):
                return first == CLOSED
            token = first  # the arc came with that of the token's first part

    def step(self, state: int, token: int) -> int:
        """The state that ``token`` leads to from ``state``, or ``CLOSED``."""
        row = self.rows[state]
        if (after := row.get(token)) is None:
            after = row[token] = self.target[token] if self.open(state, token) else CLOSED
        return after


def byte_symbols() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes get the characters from 256 on.
    """
    shown = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [byte for byte in range(256) if byte not in shown]
    return {chr(b): b for b in shown} | {chr(256 + n): b for n, b in enumerate(others)}


class Codec(dict):
    """Turns texts into token ids and back, by the automaton of one vocabulary file.

    As a dictionary it holds the ids of chunks met so far after a single space, as 32-bit integers:
    chunks recur, and the common ones are met first.
    """

    LIMIT = 400_000

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__()
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        model, added = settings["model"], settings["added_tokens"]
        plain = (model["type"] == "BPE" and not settings["normalizer"] and settings["pre_tokenizer"]["type"] == "ByteLevel"
                 and not settings["pre_tokenizer"]["add_prefix_space"] and not model.get("ignore_merges") and not model.get("dropout")
                 and not any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added))
        if not plain:
            raise ValueError(f"{path} is no plain byte-level BPE vocabulary")
        ids, merges = model["vocab"], [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        symbols = byte_symbols()
        self.bytes = {ord(symbol): chr(byte) for symbol, byte in symbols.items()}
        self.automaton = MergeAutomaton([ids[s] for s in symbols], [(ids[a], ids[b], ids[a + b]) for a, b in merges])
        self.labels = {i: bytes(map(symbols.__getitem__, token)) for token, i in ids.items()}
        spelled = {token.translate(self.bytes): i for token, i in ids.items()}
        self.spelled = {token[:end]: CLOSED for token in spelled for end in range(1, len(token))} | spelled
        self.endings: dict[str, tuple[int, bytes]] = {}
        self.split = Tokenizer.from_file(path).pre_tokenizer.pre_tokenize_str
        self.special = {t["content"]: np.int32(t["id"]).tobytes() for t in added}
        self.labels |= {t["id"]: t["content"].encode() for t in added}
        self.around = re.compile("|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")

    def beginnings(self, word: str, start: int) -> list[tuple[int, int]]:
        """The tokens that ``word`` has from ``start`` on and where they end, longest first."""
        end, size, found, spelled = start + 1, len(word), [], self.spelled.get
        while end <= size and (token := spelled(word[start:end])) is not None:
            if token != CLOSED:
                found.append((token, end))
            end += 1
        found.reverse()
        return found

    def word(self, word: str) -> tuple[int, bytes]:
        """The first token and all ids of ``word``, which has one character for each byte.

        One path of the automaton spells a word, and what follows its first token is the path of the
        remaining word.  So a token comes first if the path of the rest can go on from it.  Endings
        are shared by many words and kept.
        """
        if (known := self.endings.get(word)) is not None:
            return known
        target, step = self.automaton.target, self.automaton.step
        for token, end in self.beginnings(word, 0):
            first, ids = self.word(word[end:]) if end < len(word) else (None, b"")
            if step(target[token], first) != CLOSED if ids else step(0, token) != CLOSED:
                break
        known = token, token.to_bytes(4, "little") + ids
        if len(self.endings) < self.LIMIT:
            self.endings[word] = known
        return known

    def long_word(self, word: str) -> bytes:
        """The ids of a word of any length, from its last character to its first."""
        target, step = self.automaton.target, self.automaton.step
        first, after = [0] * len(word), [0] * len(word)
        for start in reversed(range(len(word))):
            for token, end in self.beginnings(word, start):
                if step(target[token], first[end]) != CLOSED if end < len(word) else step(0, token) != CLOSED:
                    first[start], after[start] = token, end
                    break
        ids, start = [], 0
        while start < len(word):
            ids.append(first[start])
            start = after[start]
        return struct.pack(f"<{len(ids)}i", *ids)

    def chunk(self, chunk: str) -> bytes:
        """The ids of a text that no merge connects with its surroundings."""
        if simple := SIMPLE.fullmatch(chunk):
            words = [part.encode().decode("latin-1") for part in simple.groups() if part]
        else:
            words = [word.translate(self.bytes) for word, _ in self.split(chunk)]
        return b"".join([self.word(word)[1] if len(word) <= LONG else self.long_word(word) for word in words])

    def __missing__(self, chunk: str) -> bytes:
        if not chunk or chunk[0].isspace() or chunk[-1].isspace():
            raise KeyError(chunk)  # white space beside the space it was cut at
        ids = self.chunk(" " + chunk)
        if len(self) < self.LIMIT and len(chunk) <= 64:
            self[chunk] = ids
        return ids

    def plain(self, text: str) -> bytes:
        """The ids of a text without special tokens."""
        first, *rest = text.split(" ")
        try:
            return b"".join([self.chunk(first), *map(self.__getitem__, rest)])
        except KeyError:
            return b"".join(map(self.chunk, CHUNK.findall(text)))

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian 32-bit integers; special tokens' strings become their ids."""
        found, start = [], 0
        for special in self.around.finditer(text):
            found += self.plain(text[start:special.start()]), self.special[special.group()]
            start = special.end()
        return b"".join(found) + self.plain(text[start:])

    def decode(self, ids: list[int]) -> str:
        """The labels of ``ids`` one after the other; bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(self.labels.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def codec(path: str) -> Codec:
    """The vocabulary's codec, made once in each process."""
    return Codec(path)


def encode_documents(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                     decoded_col: str | None = None) -> DataFrame:
    """``id_col, ids``: the token ids of each whole text.

    With ``decoded_col`` that column has the text decoded from the ids, as ``decode_documents`` gives it.
    Null and empty texts have no ids.  Every row gets a row, repeated ones too; an empty table gives an
    empty result.  The vocabulary must be a plain byte-level one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = codec(tokenizer_file)
        for batch in small_batches(batches):
            found = [known.encode(text) for text in strings(batch.column(1))]
            ends = np.cumsum([0, *map(len, found)]) // 4
            ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), "<i4")))
            texts = [pa.array([known.decode(np.frombuffer(one, "<i4").tolist()) for one in found], pa.string())] if decoded_col else []
            yield pa.RecordBatch.from_arrays([batch.column(0), ids, *texts], schema.names)

    schema = StructType([docs.schema[id_col], StructField("ids", ArrayType(IntegerType()))])
    if decoded_col:
        schema = schema.add(decoded_col, StringType())
    return docs.select(id_col, text_col).mapInArrow(run, schema)


def decode_documents(encoded: DataFrame, tokenizer_file: str, ids_col: str = "ids", text_col: str = "decoded") -> DataFrame:
    """``encoded`` with the text of its token ids as ``text_col``; null ids give an empty text."""
    place, schema = encoded.columns.index(ids_col), StructType([*encoded.schema.fields, StructField(text_col, StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = codec(tokenizer_file).decode
        for batch in small_batches(batches):
            texts = [decode(ids or []) for ids in batch.column(place).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], schema.names)

    return encoded.mapInArrow(run, schema)
