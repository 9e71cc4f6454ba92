"""The forecast, which no SQL states: held-out months; and load on made-up runs."""

import math

import pytest
from pyspark.sql import functions as F

from assayflow.functions.tokens import explode_valid_ids
from assayflow.operators.planning import load_by_day
from assayflow.operators.versions import current_experiments
from assayflow.plans.common import arrived_before, utc_instant
from assayflow.plans.planning import compound_demand_forecast
from assayflow.sources.tables import LabTables


def _uses_in(current, start, end):
    started = current.where((F.col("started_at") >= utc_instant(start)) & (F.col("started_at") < utc_instant(end)))
    pairs = explode_valid_ids(started, ["experiment_id"]).distinct()
    return {r[0]: r[1] for r in pairs.groupBy("compound_id").count().collect()}


@pytest.mark.parametrize("before,month,after", [("2024-11-01", "2024-12-01", "2025-01-01"),
                                                ("2024-04-01", "2024-05-01", "2024-06-01")])
def test_forecast_beats_repeating_the_last_month(spark, data_root, before, month, after):
    data_dir = f"{data_root}/sf0.01"
    experiments = LabTables(spark, data_dir).experiments
    forecast = {r[0]: r[1] for r in compound_demand_forecast(spark, data_dir, month).collect()}
    actual = _uses_in(current_experiments(experiments), month, after)
    last = _uses_in(current_experiments(experiments.where(arrived_before(month))), before, month)
    assert set(last) <= set(forecast) and min(forecast.values()) >= 0

    def loss(expected):
        return sum((math.sqrt(expected.get(c, 0)) - math.sqrt(actual.get(c, 0))) ** 2 for c in forecast) / len(forecast)

    assert loss(forecast) < loss(last)


def test_load_counts_long_runs_on_every_day_and_no_touching_runs(spark):
    # Made-up runs: one over three days, two that touch at noon, one without length.
    rows = [("2024-01-01 12:00:00", 2880), ("2024-01-03 11:00:00", 60), ("2024-01-03 12:00:00", 30), ("2024-01-04 00:00:00", 0),
            ("2024-01-05 23:59:00", 2**62)]
    current = spark.createDataFrame(rows, "t STRING, experiment_run_time BIGINT").select(
        F.col("t").cast("timestamp").alias("started_at"), "experiment_run_time")
    got = [tuple(r)[1:] for r in load_by_day(current).orderBy("day").collect()]
    assert got == [(1, 1, 720.0), (0, 1, 1440.0), (2, 2, 810.0), (0, 0, 0.0), (1, 1, 1.0)]
    assert load_by_day(current.where("false")).count() == 0
