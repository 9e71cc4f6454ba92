"""Jobs that help to plan the lab's capacity and stock."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from assayflow.operators import planning
from assayflow.operators.versions import current_experiments
from assayflow.plans.common import arrived_before
from assayflow.sources.tables import LabTables

FORECAST_MONTH = "2024-12-01"


def lab_load_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Experiments started, the most that ran at once and the minutes run, for each UTC day."""
    return planning.load_by_day(current_experiments(LabTables(spark, data_dir).experiments))


def compound_demand_forecast(spark: SparkSession, data_dir: str, month: str = FORECAST_MONTH) -> DataFrame:
    """Experiments expected to need each compound in ``month``, from records that arrived before it."""
    known = LabTables(spark, data_dir).experiments.where(arrived_before(month))
    return planning.compound_demand(current_experiments(known), month)


def features_at_experiment_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each experiment with its researcher's earlier experiments, mean run time and new compounds."""
    records = LabTables(spark, data_dir).experiments
    return planning.known_at_start(records, current_experiments(records))
