from pyspark.sql import functions as F

from assayflow.operators.usage import experiment_stats, run_time_sums


def test_means_do_not_depend_on_the_order_of_rows(spark):
    values = [2 ** 62, 2 ** 62, -3, 1, None, 2 ** 53 + 1, -(2 ** 61)] * 3
    runs = spark.createDataFrame([(1, v) for v in values] + [(2, None), (3, -5), (3, 2)], "user_id BIGINT, experiment_run_time BIGINT")
    known = [v for v in values if v is not None]
    assert int(run_time_sums(runs).where("user_id = 1").first().minutes) == sum(known)
    want = {(1, 21, float(sum(known)) / len(known)), (2, 1, None), (3, 2, -1.5)}
    for order in ("experiment_run_time", F.desc("experiment_run_time")):
        assert {tuple(r) for r in experiment_stats(runs.orderBy(order).repartition(3)).collect()} == want
