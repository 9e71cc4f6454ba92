"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and works on everything that the stage before
kept.  All but the last return the columns of ``documents``; the last returns the pieces of
each document with their places in the sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from assayflow.llm.common import written
from assayflow.llm.exact_dedup import without_copies
from assayflow.llm.language import fit_languages, with_known_language
from assayflow.llm.mixing import mixed_documents
from assayflow.llm.packing import pack_documents, tokenizer_path
from assayflow.llm.simhash import without_near_copies

VOCABULARY = "word_bpe_49k.json"


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Fill in missing languages; drop documents that have none, as they have not a single letter."""
    return with_known_language(docs, fit_languages(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group whose texts differ at most in the case of A-Z."""
    return without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return without_near_copies(docs, shingle_words=3, max_bits=2)


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each source up to its share of the mix, repeating documents where it needs more."""
    return mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise the mix and pack it into sequences of 4096 tokens."""
    return pack_documents(docs, tokenizer_path(VOCABULARY))


STAGES = [
    ("identify_language", identify_language),
    ("drop_exact_copies", drop_exact_copies),
    ("drop_near_copies", drop_near_copies),
    ("mix_to_weights", mix_to_weights),
    ("pack_sequences", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``, writing what each one keeps."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name)
    return docs
