"""Upload ingestion and the end-to-end job: raw upload lines to a published table."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayflow.operators.features import build_feature_table, feature_key_checks
from assayflow.operators.picks import MOST_FREQUENT
from assayflow.session import cut_lineage, scratch_path
from assayflow.sinks.tables import ensure_namespace, overwrite_table, publish_if_changed
from assayflow.sources import uploads
from assayflow.sources.delimited import read_upload_files
from assayflow.sources.tables import LabTables
from assayflow.sources.unknown import load_unknown_files

STAGING_TABLES = {
    "users": "staging_researchers",
    "compounds": "staging_compounds",
    "user_experiments": "staging_experiments",
}
QUARANTINE_TABLE = "quarantine"


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return LabTables(spark, data_dir).upload_lines


def parse_researcher_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed researcher records from every uploaded users file."""
    return uploads.parsed_records(uploads.classify(_lines(spark, data_dir), ["users"]), "users")


def parse_compound_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed compound records from every uploaded compounds file."""
    return uploads.parsed_records(uploads.classify(_lines(spark, data_dir), ["compounds"]), "compounds")


def parse_experiment_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed experiment records from every uploaded user_experiments file."""
    kind = "user_experiments"
    return uploads.parsed_records(uploads.classify(_lines(spark, data_dir), [kind]), kind)


def clean_header_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each upload file's header fields as clean column names, by position."""
    return uploads.header_names(_lines(spark, data_dir))


def upload_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per upload file: lines, good records, rejects by reason, blank lines and where the
    header sits, so senders of bad files can be followed up."""
    return uploads.file_report(uploads.classify(_lines(spark, data_dir)))


def new_namespace(spark: SparkSession, label: str) -> str:
    """A fresh namespace whose tables live under the session's checkpoint root."""
    name = f"assayflow_{label}_{uuid.uuid4().hex[:10]}"
    ensure_namespace(spark, name, scratch_path(spark, f"{label}-db"))
    return name


@dataclass(frozen=True)
class StagedUploads:
    prefix: str
    summary: DataFrame | None = None

    def table(self, kind: str) -> str:
        return f"{self.prefix}{STAGING_TABLES[kind]}"

    @property
    def quarantine(self) -> str:
        return f"{self.prefix}{QUARANTINE_TABLE}"


def staged_features(spark: SparkSession, staged: StagedUploads, policy: str = MOST_FREQUENT) -> DataFrame:
    """The feature table over everything in the staging tables."""
    people, catalog, runs = (spark.table(staged.table(kind)).drop("upload_id", "line_no") for kind in STAGING_TABLES)
    return build_feature_table(people, runs, catalog, policy)


def staged_beside(target: str) -> str:
    """How the names of the staging tables and the quarantine of ``target`` begin."""
    namespace, _, name = target.rpartition(".")
    return f"{namespace or 'default'}.{name}_"


def stage_uploads(spark: SparkSession, lines: DataFrame, namespace: str, prefix: str = "") -> StagedUploads:
    """Parse all upload lines once and write three typed staging tables and the
    quarantine into ``namespace`` (each replaced, so a rerun holds every line once).
    ``prefix`` starts the names of all four."""
    ensure_namespace(spark, namespace)
    classified = cut_lineage(uploads.classify(lines))
    staged = StagedUploads(f"{namespace}.{prefix}", uploads.ingest_summary(classified))
    for kind in STAGING_TABLES:
        overwrite_table(uploads.parsed_records(classified, kind), staged.table(kind))
    overwrite_table(uploads.quarantine(classified), staged.quarantine)
    return staged


def quarantine_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every rejected upload line with its reason to a quarantine table; return it."""
    ns = new_namespace(spark, "quarantine")
    classified = uploads.classify(_lines(spark, data_dir))
    overwrite_table(uploads.quarantine(classified), f"{ns}.{QUARANTINE_TABLE}")
    return spark.table(f"{ns}.{QUARANTINE_TABLE}")


def load_experiment_file(spark: SparkSession, path: str, quarantine_table: str) -> DataFrame:
    """Typed records, with line numbers, of one experiments file of any size.

    Many tasks read the file in splits.  Rejected lines replace ``quarantine_table``.
    """
    classified = uploads.classify(read_upload_files(spark, path))
    overwrite_table(uploads.quarantine(classified), quarantine_table)
    return uploads.parsed_records(classified, "user_experiments").drop("upload_id")


def load_unknown_delimited_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every upload as a file of unknown columns; return the type found for each column."""
    return load_unknown_files(_lines(spark, data_dir), new_namespace(spark, "unknown"))


def ingest_upload_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage all upload files and summarise per file kind what they yielded."""
    staged = stage_uploads(spark, _lines(spark, data_dir), new_namespace(spark, "ingest"))
    return staged.summary


@dataclass(frozen=True)
class EtlReport:
    status: str
    message: str
    rows: int
    changed: bool
    target: str


def run_etl(spark: SparkSession, lines: DataFrame, target: str, strict: bool = False,
            policy: str = MOST_FREQUENT,
            on_step: Callable[[str], None] | None = None) -> EtlReport:
    """Uploads in, feature table published to ``target`` only if changed, status out.

    Staging and quarantine tables stand beside the target, their names starting with its
    name (``lab.features`` has ``lab.features_quarantine``).  In strict mode the run
    refuses to publish when any key check fails.  ``on_step`` is called after each
    step with its name (``staged``, ``built``, ``published``), e.g. for progress logs.
    A failing step yields a failed report and leaves the target as it was.
    """
    step = on_step or (lambda name: None)
    namespace = target.rsplit(".", 1)[0] if "." in target else "default"
    try:
        staged = stage_uploads(spark, lines, namespace, f"{target.split('.')[-1]}_")
        step("staged")
        features = staged_features(spark, staged, policy)
        if strict:
            runs = spark.table(staged.table("user_experiments"))
            failing = [r["check"] for r in feature_key_checks(runs, features).where(F.col("rows") > 0).collect()]
            if failing:
                raise ValueError(f"strict mode: key checks failed: {', '.join(failing)}")
        step("built")
        result = publish_if_changed(spark, features, target)
        step("published")
    except Exception as exc:
        return EtlReport("failed", f"nothing published: {exc}", 0, False, target)
    return EtlReport("success", f"{target} holds {result.rows} rows", result.rows,
                     result.changed, target)


def etl_end_to_end(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Run the whole job on the upload lines and return the target table afterwards."""
    target = target or f"{new_namespace(spark, 'etl')}.features"
    report = run_etl(spark, _lines(spark, data_dir), target)
    if report.status != "success":
        raise RuntimeError(report.message)
    return spark.table(target)
