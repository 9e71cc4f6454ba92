"""Experiments per UTC start day from a record stream, with a seven-day lateness limit.

A record is on time when it arrives before its start day closed plus seven days (00:00 UTC
of day + 8).  Each micro-batch appends its distinct on-time and late records to the sink and
notes the latest arrival so far.  A day is final once a record has arrived at or after its
limit, so the days whose limit that clock has passed are emitted.  The clock follows
arrival times alone: a start date far in the future changes no other day.  On-time records are
stored by month, so a batch reads back only the months of the days that it makes final.

Reading counts distinct records, so a batch appended again after a stop counts once.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from assayflow.functions.dates import utc_date
from assayflow.streaming.storage import query_partitions, read_or_empty

LATE_AFTER_DAYS = 7
ON_TIME_SCHEMA = "day DATE, experiment_id BIGINT, month DATE"
CLOSED_SCHEMA = "batch_id BIGINT, day DATE, experiments BIGINT"
CLOCK_SCHEMA = "batch_id BIGINT, arrived DATE"
LATE_SCHEMA = ("day DATE, experiment_id BIGINT, user_id BIGINT, experiment_compound_ids STRING, "
               "experiment_run_time BIGINT, started_at TIMESTAMP, ingested_at TIMESTAMP")


def record_batch(records: DataFrame, batch_id: int, sink: str) -> None:
    """Append one batch to the sink and emit the days that it makes final."""
    spark = records.sparkSession
    rows = records.withColumns({"day": utc_date(F.col("started_at")), "arrived": utc_date(F.col("ingested_at"))}).persist()
    latest = rows.agg(F.max("arrived")).first()[0]
    if latest is None:
        rows.unpersist()
        return
    late = F.datediff("arrived", "day") > LATE_AFTER_DAYS
    (rows.where(~late).select("day", "experiment_id").distinct()
     .withColumn("month", F.trunc("day", "month").cast("date")).hint("rebalance", "month")
     .write.mode("append").partitionBy("month").parquet(f"{sink}/on_time"))
    late_rows = rows.where(late).select("day", *[c for c in records.columns if c in LATE_SCHEMA]).distinct()
    late_rows.write.mode("append").parquet(f"{sink}/late")
    earlier = F.col("batch_id") < batch_id
    before = read_or_empty(spark, f"{sink}/clock", CLOCK_SCHEMA).where(earlier).agg(F.max("arrived")).first()[0]
    now = max(latest, before or latest)
    spark.createDataFrame([(batch_id, now)], CLOCK_SCHEMA).write.mode("append").parquet(f"{sink}/clock")

    def limit_passed(at) -> F.Column:
        return F.datediff(F.lit(at), F.col("day")) > LATE_AFTER_DAYS

    on_time = read_or_empty(spark, f"{sink}/on_time", ON_TIME_SCHEMA)
    final = on_time.where(limit_passed(now))
    if before is not None:
        open_since = before - timedelta(days=LATE_AFTER_DAYS)
        final = final.where(~limit_passed(before) & (F.col("month") >= F.lit(open_since.replace(day=1))))
    final = final.groupBy("day").agg(F.count_distinct("experiment_id").alias("experiments"))
    emitted = read_or_empty(spark, f"{sink}/closed", CLOSED_SCHEMA).where(earlier)
    # Days never emitted: those that this batch makes final, and those with nothing but late records.
    new_days = [r["day"] for r in late_rows.select("day").distinct().join(emitted, "day", "left_anti").collect()]
    their_months = F.col("month").isin(sorted({day.replace(day=1) for day in new_days}))
    only_late = (spark.createDataFrame([(day,) for day in new_days], "day DATE").join(on_time.where(their_months), "day", "left_anti")
                 .select("day", F.lit(0).cast("bigint").alias("experiments")))
    (final.unionByName(only_late).select(F.lit(batch_id).cast("bigint").alias("batch_id"), "day", "experiments")
     .write.mode("append").parquet(f"{sink}/closed"))
    rows.unpersist()


def start_daily_activity(records: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None,
                         partitions: int | None = None) -> StreamingQuery:
    """Start the query; ``partitions`` sets the shuffle partitions of its micro-batches
    (default: the cluster's parallelism)."""
    writer = (records.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, batch_id: record_batch(df, batch_id, sink)))
    with query_partitions(records.sparkSession, partitions):
        return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_daily_activity(spark: SparkSession, sink: str, closed_only: bool = False) -> DataFrame:
    """``day, experiments, late_rows`` of every day seen so far, or of the days emitted as final."""
    late = read_or_empty(spark, f"{sink}/late", LATE_SCHEMA).distinct()
    late = late.groupBy("day").agg(F.count(F.lit(1)).alias("late_rows"))
    if closed_only:
        days = read_or_empty(spark, f"{sink}/closed", CLOSED_SCHEMA).groupBy("day").agg(F.max("experiments").alias("experiments"))
        joined = days.join(late, "day", "left")
    else:
        days = (read_or_empty(spark, f"{sink}/on_time", ON_TIME_SCHEMA)
                .groupBy("day").agg(F.count_distinct("experiment_id").alias("experiments")))
        joined = days.join(late, "day", "full")
    return joined.select("day", F.coalesce("experiments", F.lit(0)).alias("experiments"),
                         F.coalesce("late_rows", F.lit(0)).alias("late_rows"))
