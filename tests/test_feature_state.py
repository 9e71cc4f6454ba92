"""Figures kept over deliveries against the feature table built from all records."""

import pytest
from pyspark.sql import functions as F

from assayflow.operators.features import build_feature_table
from assayflow.plans import ingest, upkeep
from assayflow.sources.tables import LabTables
from tests.support import rows_of_spark


def test_withdrawn_files_leave_no_trace(spark, data_root):
    lines = LabTables(spark, f"{data_root}/sf0.001").upload_lines
    target = f"{ingest.new_namespace(spark, 'taken_back')}.features"
    ingest.run_etl(spark, lines, target)
    for rest in (2, 0, 0):  # one after the other, and once more
        upkeep.withdraw_uploads(lines.where(F.col("upload_id") % 4 == rest), target)
    other = f"{ingest.new_namespace(spark, 'never_loaded')}.features"
    ingest.run_etl(spark, lines.where(F.col("upload_id") % 2 == 1), other)
    for name in ("", "_quarantine", "_staging_researchers", "_staging_compounds", "_staging_experiments"):
        assert rows_of_spark(spark.table(target + name)) == rows_of_spark(spark.table(other + name))
    assert upkeep.withdraw_uploads(lines, target).isEmpty()
