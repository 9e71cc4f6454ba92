"""Planning the lab: load per day, compound demand, and what was known when a run started."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from assayflow.functions.dates import utc_date, utc_month
from assayflow.functions.tokens import distinct_compound_ids, explode_valid_ids

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
LONGEST_RUN_MINUTES = 6_000_000_000  # longer than the calendar of Spark's timestamps
MONTHLY_DECAY = 0.8  # weight of a month's uses against the month after it


def load_by_day(current: DataFrame) -> DataFrame:
    """``day, started, peak_running, running_minutes`` for each UTC day with or without a start.

    Starts and ends become +1 and -1 events, so a run of many days costs two rows.  Running
    totals are taken within each hour and carried over from the totals of the hours before, which
    keeps every window small; the carrying window has one row for each hour of the calendar.
    """
    spark = current.sparkSession
    start = F.unix_micros("started_at")
    runs = current.where(F.col("experiment_run_time") > 0).select(
        start.alias("begin"),
        (start + F.least("experiment_run_time", F.lit(LONGEST_RUN_MINUTES)) * MICROS_PER_MINUTE).alias("end"))
    first, last = runs.agg(F.min("begin"), F.max("begin")).first()
    if first is None:
        return spark.createDataFrame([], "day DATE, started BIGINT, peak_running BIGINT, running_minutes DOUBLE")
    day_micros = 24 * MICROS_PER_HOUR
    first_hour = first // day_micros * 24
    end_hour = (last // day_micros + 1) * 24
    # Each hour has an event at its very start, so the number running then is among those compared.
    hours = spark.range(first_hour, end_hour).select(
        (F.col("id") * MICROS_PER_HOUR).alias("at"), F.lit(0).alias("change"), F.lit(0).alias("start"))
    changes = (runs.select(F.explode(F.array(
        F.struct(F.col("begin").alias("at"), F.lit(1).alias("change"), F.lit(1).alias("start")),
        F.struct(F.col("end").alias("at"), F.lit(-1).alias("change"), F.lit(0).alias("start")))).alias("e"))
        .select("e.*").where(F.col("at") < end_hour * MICROS_PER_HOUR))
    moments = (changes.unionByName(hours).groupBy("at")
               .agg(F.sum("change").alias("change"), F.sum("start").alias("start"))
               .withColumn("hour", F.floor(F.col("at") / MICROS_PER_HOUR)))
    within = Window.partitionBy("hour").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    left_in_hour = (F.col("hour") + 1) * MICROS_PER_HOUR - F.col("at")
    per_hour = (moments.withColumn("running", F.sum("change").over(within))
                .groupBy("hour").agg(F.max("running").alias("peak"), F.sum("change").alias("change"),
                                     F.sum("start").alias("start"),
                                     F.sum(F.col("change") * left_in_hour).alias("micros")))
    before = F.coalesce(F.sum("change").over(
        Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    carried = per_hour.withColumn("carried", before)
    run_micros = (F.col("carried") * MICROS_PER_HOUR + F.col("micros")).cast("decimal(20,0)")
    return (carried.groupBy(F.date_from_unix_date(F.floor(F.col("hour") / 24).cast("int")).alias("day"))
            .agg(F.sum("start").alias("started"),
                 F.max(F.col("carried") + F.col("peak")).alias("peak_running"),
                 (F.sum(run_micros).cast("double") / MICROS_PER_MINUTE).alias("running_minutes")))


def compound_demand(current: DataFrame, month: str) -> DataFrame:
    """``compound_id, expected_experiments`` for the calendar month that starts on ``month``.

    The forecast is the mean of the months before, each weighing ``MONTHLY_DECAY`` times the
    month after it: steadier than the last month alone, yet quick to follow a change.
    """
    target = F.lit(month).cast("date")
    age = F.months_between(target, utc_month(F.col("started_at"))).cast("int")
    uses = explode_valid_ids(
        current.select(age.alias("age"), F.array_join(distinct_compound_ids("experiment_compound_ids"), ";").alias("ids")),
        ["age"], "ids")
    oldest = current.agg(F.max(age)).first()[0] or 1
    total_weight = sum(MONTHLY_DECAY ** (a - 1) for a in range(1, max(oldest, 1) + 1))
    weight = F.when(F.col("age") >= 1, F.pow(F.lit(MONTHLY_DECAY), F.col("age") - 1)).otherwise(0.0)
    return uses.groupBy("compound_id").agg((F.sum(weight) / total_weight).alias("expected_experiments"))


def known_at_start(records: DataFrame, current: DataFrame) -> DataFrame:
    """Each current experiment with its researcher's record at the moment it started.

    Only rows that had arrived by then count.  A researcher's rows are counted within each day
    and carried over from the days before, so that no window holds all rows of a busy one.
    """
    owned = current.where(F.col("user_id").isNotNull())
    arrivals = records.where(F.col("user_id").isNotNull())
    none = F.lit(None).cast("bigint")
    events = arrivals.select(
        "user_id", F.col("ingested_at").alias("at"), F.lit(1).alias("rows"),
        F.col("experiment_run_time").alias("minutes"), none.alias("experiment_id"), none.alias("experiment_run_time"),
    ).unionByName(owned.select(
        "user_id", F.col("started_at").alias("at"), F.lit(0).alias("rows"), none.alias("minutes"),
        "experiment_id", "experiment_run_time")).withColumn("day", utc_date(F.col("at")))

    figures = {"rows": F.col("rows"), "minutes": F.col("minutes"), "timed": F.col("minutes").isNotNull().cast("int")}
    earlier_days = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    # Starts sort before arrivals of the same moment, which therefore do not count.
    same_day = Window.partitionBy("user_id", "day").orderBy("at", "rows").rowsBetween(Window.unboundedPreceding, 0)
    days = (events.groupBy("user_id", "day").agg(*[F.sum(c).alias(n) for n, c in figures.items()])
            .select("user_id", "day", *[F.coalesce(F.sum(n).over(earlier_days), F.lit(0)).alias(f"{n}_before") for n in figures]))
    starts = (events.select("*", *[F.coalesce(F.sum(c).over(same_day), F.lit(0)).alias(f"{n}_today") for n, c in figures.items()])
              .where(F.col("experiment_id").isNotNull())
              .join(days, ["user_id", "day"]))
    rows, minutes, timed = (F.col(f"{n}_before") + F.col(f"{n}_today") for n in figures)

    first_use = (explode_valid_ids(arrivals, ["user_id", "ingested_at"])
                 .groupBy("user_id", "compound_id").agg(F.min("ingested_at").alias("first_use")))
    unseen = (explode_valid_ids(owned, ["experiment_id", "user_id", "started_at"]).distinct()
              .join(first_use, ["user_id", "compound_id"])
              .where(F.col("first_use") >= F.col("started_at"))
              .groupBy("experiment_id").agg(F.count(F.lit(1)).alias("new_compounds")))
    return starts.join(unseen, "experiment_id", "left").select(
        "experiment_id", "user_id", F.col("at").alias("started_at"), "experiment_run_time",
        rows.alias("prior_experiments"), F.when(timed > 0, minutes / timed).alias("prior_avg_run_time"),
        F.coalesce("new_compounds", F.lit(0)).cast("bigint").alias("new_compounds"))
