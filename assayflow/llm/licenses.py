"""Licence scans: hash-join canonical texts to the digests of known licences."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayflow.llm.license_texts import LICENSES

#: Spellings that licence texts use for the same word, as (pattern, spelling kept).
SPELLINGS = (
    ("licence", "license"),
    ("sub-? ?license", "sublicense"),
    ("non-? ?commercial", "noncommercial"),
    ("(organi|authori|recogni|utili)sation", "$1zation"),
    ("copyright (holder|owner)s?", "copyright holder"),
    ("https?://", ""),
)
#: Its parts stay within one line, so that blank lines are not read again and again.
COPYRIGHT_LINE = r"(?m)^[^\p{L}\p{N}©\n\r\x{85}\x{2028}\x{2029}]*(?:(?:copyright|\(c\)|©)(?=[^\n]*(?:\d{4}|\(c\)|©|<))[^\n]*|all rights reserved[^\w\n\r\x{85}\x{2028}\x{2029}]*)$"


def canonical(text: Column) -> Column:
    """``text`` in lower case without copyright lines, punctuation and spelling variants."""
    text = F.regexp_replace(F.lower(text), COPYRIGHT_LINE, " ")
    for pattern, kept in SPELLINGS:
        text = F.regexp_replace(text, pattern, kept)
    return F.trim(F.regexp_replace(text, r"[^\p{L}\p{N}]+", " "))


def known_digests(docs: DataFrame, licenses: Mapping[str, str]) -> DataFrame:
    """``digest, license`` of the given texts, made canonical the same way as the documents."""
    rows = docs.sparkSession.createDataFrame(sorted(licenses.items()), "license string, text string")
    name = F.split_part("license", F.lit("/"), F.lit(1))
    return rows.groupBy(F.md5(canonical(F.col("text"))).alias("digest")).agg(F.min(name).alias("license"))


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  licenses: Mapping[str, str] = LICENSES) -> DataFrame:
    """One row per document: ``id_col, digest, license, notices``.

    ``license`` names the licence whose text the whole document is, or is null; ``notices`` lists the
    licences whose notice is the whole text of one of the document's lines, in alphabetical order.
    Both are looked up by the digest of the canonical text.  ``licenses`` maps names to texts;
    what follows a slash in a name tells apart texts of one licence.  The table of known digests
    has at most one row per text given, so it is broadcast.

    Null and empty texts match nothing.  Repeated rows each get their own result, as do different
    texts under one id or none.
    """
    known = F.broadcast(known_digests(docs, licenses))
    text = F.coalesce(F.col(text_col), F.lit(""))
    key = F.struct(F.col(id_col).alias("id"), F.xxhash64(text).alias("text")).alias("_key")
    whole = docs.select(F.col(id_col), key, F.md5(canonical(text)).alias("digest")).join(known, "digest", "left")
    lines = docs.select(key, F.explode(F.split(text, "\n")).alias("_line")).where("_line != ''")
    notices = (lines.select("_key", F.md5(canonical(F.col("_line"))).alias("digest")).join(known, "digest")
               .groupBy("_key").agg(F.sort_array(F.collect_set("license")).alias("notices")))
    return (whole.join(notices, "_key", "left")
            .select(id_col, "digest", "license", F.coalesce("notices", F.array().cast("array<string>")).alias("notices")))
