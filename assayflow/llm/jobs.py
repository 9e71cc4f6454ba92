"""The corpus operators applied to the whole tables of a data folder."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayflow.llm.common import written
from assayflow.llm.exact_dedup import exact_duplicates
from assayflow.llm.language import fit_languages, fold, identify_languages
from assayflow.llm.licenses import scan_licenses
from assayflow.llm.merge_automaton import encode_documents
from assayflow.llm.mixing import mix_sources
from assayflow.llm.packing import pack_documents, tokenizer_path
from assayflow.llm.periodic import collapse_runs
from assayflow.llm.phrases import compare_with_next
from assayflow.llm.secrets import count_kind, secrets_by_path, spans
from assayflow.llm.simhash import near_duplicates
from assayflow.llm.substrings import without_repeated_passages
from assayflow.llm.toxicity import fit_toxicity, score_toxicity
from assayflow.llm.vector_codes import compress_vectors

PACKING_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.json"
TOXIC_FROM = 0.7  # score from which a document counts as toxic


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with the same text but for the case of A-Z; the largest id stays."""
    return exact_duplicates(documents(spark, data_dir), keep="largest")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's language, learned from four fifths of the labelled documents."""
    docs = documents(spark, data_dir)
    held_out = fold("doc_id", 5) == 0
    model = fit_languages(docs.where(~held_out))
    return identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document goes into a mix of one and a half times the corpus."""
    return mix_sources(documents(spark, data_dir)).select("doc_id", "size", "source_size", "target", "taken", "source", "content")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints of three-word shingles differ in at most two bits."""
    return near_duplicates(documents(spark, data_dir), shingle_words=3, max_bits=2)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents tokenised and packed into sequences of 4096 tokens."""
    return pack_documents(documents(spark, data_dir), tokenizer_path(PACKING_VOCABULARY))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in each document: counts by kind, all spans, and their digest."""
    found = secrets_by_path(documents(spark, data_dir)).withColumn("spans", spans(F.col("findings")))
    counts = [count_kind(F.col("findings"), kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")]
    return found.select("doc_id", *counts, F.sha2("spans", 256).alias("base_sha256"), "spans")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's phrase fingerprint against that of an edited text and of the next document."""
    compared = compare_with_next(documents(spark, data_dir))
    return compared.select("doc_id", "n_chars", F.sha2("edited_text", 256).alias("edited_sha256"), "fingerprint",
                           "edited_fingerprint", "near_edited", "near_next")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's toxicity, learned from two thirds of the labelled documents."""
    docs, held_out = documents(spark, data_dir), fold("doc_id", 3) == 1
    weights = fit_toxicity(docs, spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out))
    return score_toxicity(docs, weights).select("doc_id", held_out.alias("held_out"), "score",
                                                (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences whose text or notice each document carries."""
    return scan_licenses(documents(spark, data_dir))


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without runs of 20 words that occurred earlier."""
    left = without_repeated_passages(documents(spark, data_dir))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's token ids, and its text decoded from them, as digests."""
    vocabulary = tokenizer_path(BYTE_VOCABULARY)
    texts = encode_documents(documents(spark, data_dir), vocabulary, decoded_col="decoded")
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return texts.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def compressed_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding's code, its error, and the error of all embeddings with its label."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    coded, codebooks = compress_vectors(vectors, keep=("label",))
    coded = written(coded, "codes")
    totals = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return (coded.join(totals, F.col("label").eqNullSafe(F.col("_label")))
            .select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))


def repetition_report(docs: DataFrame) -> DataFrame:
    """The runs of repeated words in each of ``docs``: the strongest one, and digests of all and of the text without them."""
    runs = F.col("runs")
    best = F.aggregate(runs, F.try_element_at(runs, F.lit(1)), lambda best, run: F.when(
        run.length * best.period > best.length * run.period, run).otherwise(best))
    lines = F.transform(runs, lambda run: F.concat(F.concat_ws(",", run.start, run.length, run.period), F.lit("\n")))
    return (collapse_runs(docs).withColumn("_best", best)
            .select("doc_id", F.size(runs).cast("bigint").alias("n_runs"), "_best.start", "_best.length", "_best.period",
                    F.expr("_best.length * 1000 div _best.period").alias("exponent_milli"),
                    F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")))
