"""Secret scans over a ledger of contents, so that no content is scanned twice under one set of rules."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assayflow.llm.common import small_batches, strings, written
from assayflow.streaming.storage import read_or_empty

#: Names the rules below; a change to a rule needs a new version.
RULES_VERSION = "2027-01"
#: (kind, pattern, group that is the secret, fewest characters in it, text that any match contains)
RULES = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.IGNORECASE | re.ASCII), 2, 6, (":", "=")),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20, ("AKIA",)),
    ("hex", re.compile(r"[0-9a-f]{24,}"), 0, 24, ("",)),
)
FINDINGS = "array<struct<kind:string,start:int,end:int>>"
LEDGER = f"blob binary, rules string, findings {FINDINGS}"


def find_secrets(text: str) -> list[tuple[int, int, str, int]]:
    """``(start, place of the kind, kind, end)`` of each secret, in code points, in order."""
    found = []
    for place, (kind, pattern, group, least, needed) in enumerate(RULES):
        if any(n in text for n in needed):
            found += [(m.start(), place, kind, m.end()) for m in pattern.finditer(text) if len(m[group]) >= least]
    return sorted(found)


def scan_blobs(blobs: DataFrame) -> DataFrame:
    """``blob, rules, findings`` for contents given as ``blob, text``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in small_batches(batches):
            found = [[{"kind": k, "start": s, "end": e} for s, _, k, e in find_secrets(t)] for t in strings(batch.column(1))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([RULES_VERSION] * len(found), pa.string()), pa.array(found, kind)],
                ["blob", "rules", "findings"])

    return blobs.select("blob", "text").mapInArrow(run, LEDGER)


def _address(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def update_ledger(versions: DataFrame, ledger: DataFrame | None = None, text_col: str = "text") -> DataFrame:
    """The ledger entries (``blob, rules, findings``) that ``versions`` adds.

    ``versions`` holds every version of every file.  A content's address is its SHA-256, and
    only contents that the ledger does not have under the current rules are scanned, each once.
    Null texts count as empty.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    blobs = versions.select(_address(text).alias("blob"), text.alias("text"))
    if ledger is not None:
        seen = ledger.where(F.col("rules") == RULES_VERSION).select("blob")
        blobs = blobs.join(seen, "blob", "left_anti")
    return scan_blobs(blobs.distinct())


def stored_ledger(spark: SparkSession, path: str) -> DataFrame:
    """The ledger kept under ``path``, empty at first; entries that two runs added at once count once."""
    return read_or_empty(spark, path, LEDGER).dropDuplicates(["blob", "rules"])


def extend_ledger(versions: DataFrame, path: str, text_col: str = "text") -> DataFrame:
    """Scan the contents that the ledger under ``path`` lacks, append their entries and return the whole ledger."""
    spark = versions.sparkSession
    update_ledger(versions, stored_ledger(spark, path), text_col).write.mode("append").parquet(path)
    return stored_ledger(spark, path)


def secrets_by_path(versions: DataFrame, ledger: DataFrame | None = None, path_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """One row per version: ``path_col, findings``, joined back from the ledger.

    Contents that ``ledger`` lacks are scanned first.  Repeated rows each get their findings.
    """
    entries = written(update_ledger(versions, ledger, text_col), "ledger")
    if ledger is not None:
        entries = entries.unionByName(ledger.where(F.col("rules") == RULES_VERSION))
    addressed = versions.select(F.col(path_col), _address(F.coalesce(F.col(text_col), F.lit(""))).alias("blob"))
    return addressed.join(entries.select("blob", "findings"), "blob").select(path_col, "findings")


def spans(findings: Column) -> Column:
    """Findings as text: ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")


def count_kind(findings: Column, kind: str) -> Column:
    return F.size(F.filter(findings, lambda f: f["kind"] == kind)).cast("bigint")
