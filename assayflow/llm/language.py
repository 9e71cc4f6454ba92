"""Language identification: word frequencies first, character n-grams for words not seen."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

from assayflow.llm.common import keeps_columns, small_batches, strings, written

WORD = re.compile(r"[^\W\d_]+")
UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageModel:
    """Log frequencies by language of the commonest words and character n-grams."""

    languages: list[str]
    words: dict[str, np.ndarray]
    grams: dict[str, np.ndarray]
    longest: int


def _words(texts: DataFrame) -> DataFrame:
    """``lang, word, n``: how often each language has each word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = [WORD.findall(t.lower()) for t in strings(batch.column(1))]
            rows = np.repeat(np.arange(len(found)), [len(f) for f in found])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows)), pa.array([w for f in found for w in f], pa.string())], ["lang", "word"])

    return texts.mapInArrow(run, "lang string, word string").groupBy("lang", "word").agg(F.count(F.lit(1)).alias("n"))


def _table(counts: DataFrame, key: str, languages: list[str], most: int) -> dict[str, np.ndarray]:
    """Smoothed log frequency by language of the ``most`` commonest keys."""
    index = {lang: i for i, lang in enumerate(languages)}
    totals = np.ones(len(languages))
    for r in counts.groupBy("lang").agg(F.sum("n").alias("n")).collect():
        totals[index[r["lang"]]] += r["n"]
    common = (counts.groupBy(key).agg(F.sum("n").alias("all"), F.collect_list(F.struct("lang", "n")).alias("by"))
              .orderBy(F.desc("all"), key).limit(most))
    table = {}
    for r in common.toLocalIterator():
        row = np.full(len(languages), 0.5)
        for lang, n in r["by"]:
            row[index[lang]] += n
        table[r[key]] = np.log(row / totals).astype(np.float32)
    return table


def fit_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                  max_rows: int = 20_000, max_words: int = 50_000, max_grams: int = 50_000,
                  longest: int = 4) -> LanguageModel:
    """Learn from the rows that have a language.

    About ``max_rows`` rows are used, chosen by a hash of their id; the model keeps the
    ``max_words`` commonest words and the ``max_grams`` commonest n-grams of up to ``longest``
    characters, so its size has a fixed bound.
    """
    labelled = docs.where(F.col(lang_col).isNotNull())
    share = min(1.0, max_rows / max(1, labelled.count()))
    picked = F.pmod(F.xxhash64(id_col), F.lit(1 << 20)) < int(share * (1 << 20))
    words = written(_words(labelled.where(picked).select(F.col(lang_col).alias("lang"), text_col)), "words")
    languages = sorted(r[0] for r in words.select("lang").distinct().collect())
    padded = F.concat(F.lit(" "), "word", F.lit(" "))
    parts = [F.transform(F.sequence(F.lit(1), F.greatest(F.lit(1), F.char_length(padded) - (n - 1))),
                         lambda i, n=n: F.substring(padded, i, F.lit(n))) for n in range(1, longest + 1)]
    grams = words.select("lang", "n", F.explode(F.array_distinct(F.concat(*parts))).alias("gram")).where("gram != ' '")
    grams = grams.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    return LanguageModel(languages, _table(words, "word", languages, max_words),
                         _table(grams, "gram", languages, max_grams), longest)


class WordScores(dict):
    """Row numbers of words in a table of scores, worked out when a word is first met.

    A known word scores its own log frequencies.  Any other word scores the mean of its
    longest n-grams that are known; a word of unknown characters says nothing.  Row 0 is
    for runs without a letter, which are no words.
    """

    LIMIT = 500_000

    def __init__(self, model: LanguageModel):
        super().__init__()
        self.model = model
        self.scores = np.zeros((self.LIMIT + 1, len(model.languages)), np.float32)

    def __missing__(self, word: str) -> int:
        if not any(map(str.isalpha, word)):
            return 0
        row = len(self) + 1
        self.scores[row] = self.score(word)
        self[word] = row
        return row

    def score(self, word: str) -> np.ndarray | float:
        if (known := self.model.words.get(word)) is not None:
            return known
        padded, grams = f" {word} ", self.model.grams
        for n in range(self.model.longest, 0, -1):
            found = [row for i in range(len(padded) - n + 1) if (row := grams.get(padded[i:i + n])) is not None]
            if found:
                return sum(found) / len(found)
        return 0.0

    def of(self, text: str) -> tuple[np.ndarray, bool]:
        """The text's score in each language, and whether it has letters."""
        total, letters = np.zeros(self.scores.shape[1]), False
        words = WORD.findall(text.lower())
        for start in range(0, len(words), 10_000):
            if len(self) > self.LIMIT - 10_000:
                self.clear()
            rows = np.fromiter(map(self.__getitem__, words[start:start + 10_000]), np.int64)
            letters = letters or bool(rows.any())
            total += self.scores[rows].sum(axis=0, dtype=np.float64)
        return total, letters


def _predictions(docs: DataFrame, model: LanguageModel, text_col: str, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of every row with ``_lang, _score`` and ``_letters``, whether it has any."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by the model's own limits
    rows = docs.select(*dict.fromkeys([*keep, text_col]))
    place, fields = rows.columns.index(text_col), [rows.schema[name] for name in keep]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, languages = WordScores(shared.value), shared.value.languages
        for batch in small_batches(batches):
            names, scores, lettered = [], [], []
            for text in strings(batch.column(place)):
                total, letters = words.of(text)
                lettered.append(letters)
                if letters and languages:
                    best = int(total.argmax())
                    names.append(languages[best])
                    scores.append(1.0 / float(np.exp(np.maximum(total - total[best], -700.0)).sum()))
                else:
                    names.append(UNDETERMINED)
                    scores.append(0.0)
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(keep)], pa.array(names, pa.string()), pa.array(scores, pa.float64()),
                                              pa.array(lettered, pa.bool_())], [*keep, "_lang", "_score", "_letters"])

    found = [StructField("_lang", StringType()), StructField("_score", DoubleType()), StructField("_letters", BooleanType())]
    return rows.mapInArrow(run, StructType([*fields, *found]))


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col, lang_pred, score`` from its whole text.

    ``score`` is the predicted language's share of the likelihood.  A text that is null or has
    no letters is ``und`` with score 0, as is every text if no language was learned.
    """
    return _predictions(docs, model, text_col, [id_col]).drop("_letters").withColumnsRenamed({"_lang": "lang_pred", "_score": "score"})


def fold(id_col: str, folds: int) -> Column:
    """The fold of a row: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(id_col).cast("string")) % folds


@keeps_columns
def with_known_language(docs: DataFrame, model: LanguageModel, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``docs`` with every missing language filled in as predicted, without the documents that have none.

    A text that is null or without a letter has no language and goes, whatever ``lang_col`` says.  Languages
    that are given stay.  If no language was learned, missing ones stay null.  Repeated rows are
    treated alike; an empty table gives an empty result.
    """
    told = _predictions(docs, model, text_col, docs.columns).where("_letters")
    return told.withColumn(lang_col, F.coalesce(lang_col, F.nullif("_lang", F.lit(UNDETERMINED)))).select(*docs.columns)
