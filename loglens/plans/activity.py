"""How many visitors are there: distinct hosts over any range of days, and visits open
at the same time."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.functions.timecols import MICROS_PER_HOUR, utc_date
from loglens.operators.logs import parse_access_log
from loglens.plans.visits import SESSION_ROWS_SQL, sessionize_hosts
from loglens.session import materialize
from loglens.sources.versioned import MergedTable

#: Base-2 logarithm of a sketch's registers: a standard error of 0.6%, in 16 to 32 KB a day.
SKETCH_SIZE = 15


def _daily_sketches(spark: SparkSession, store_path: str) -> MergedTable:
    return MergedTable(spark, store_path, "day date, sketch binary", lambda sketch: F.hll_union_agg(sketch))


def summarize_days(log: DataFrame, store_path: str) -> None:
    """Add the hosts of ``log`` to the sketches stored at ``store_path``, one for each UTC
    day of request time. A sketch that gets a host again stays the same, so lines may
    come late, in any order and repeatedly."""
    active = parse_access_log(log, ["host", "event_time"]).select(utc_date(F.col("event_time")).alias("day"), "host").distinct()
    sketches = active.groupBy("day").agg(F.hll_sketch_agg("host", SKETCH_SIZE).alias("sketch"))
    _daily_sketches(log.sparkSession, store_path).apply(f"hosts-{uuid.uuid4().hex}", sketches)


def distinct_hosts_any_range(spark: SparkSession, store_path: str) -> DataFrame:
    """The estimated number of distinct hosts from first_day to last_day, for each pair
    of stored days, from the sketches alone. For each first day, one running
    union over the days after it answers all its ranges."""
    days = materialize(_daily_sketches(spark, store_path).current(), "daily-sketches")
    later = days.select(F.col("day").alias("first_day")).join(days, F.col("day") >= F.col("first_day"))
    running = Window.partitionBy("first_day").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return later.select("first_day", F.col("day").alias("last_day"),
                        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(running)).alias("hosts_estimate"))


def concurrent_visits_per_hour(log: DataFrame) -> DataFrame:
    """The most visits open at one instant of each UTC hour, and the first such instant.

    Starts and ends are counted by instant. Their difference, summed over the hours
    before, is the number of visits an hour begins with, and a running sum inside the
    hour does the rest. Log times are whole seconds, so a running sum goes over at most
    3,600 rows, and the one over hours has a row for each hour of the log.
    """
    visits = materialize(sessionize_hosts(log).select("session_start", "session_end"), "visits")
    ends = visits.select(F.unix_micros("session_start").alias("at"), F.lit(1).alias("started"), F.lit(0).alias("ended")).union(
        visits.select(F.unix_micros("session_end"), F.lit(0), F.lit(1)))
    hour = F.floor(F.col("at") / F.lit(MICROS_PER_HOUR))
    instants = materialize(ends.groupBy("at").agg(F.sum("started").alias("started"), F.sum("ended").alias("ended"))
                           .withColumn("hour", hour), "visit-ends")
    changes = instants.groupBy("hour").agg(F.sum(F.col("started") - F.col("ended")).alias("change"))
    hours = (instants.agg(F.min("hour").alias("first"), F.max("hour").alias("last")).where("first IS NOT NULL")
             .select(F.explode(F.sequence("first", "last")).alias("hour")))
    before = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = hours.join(changes, "hour", "left").select(
        (F.col("hour") * MICROS_PER_HOUR).alias("at"), F.coalesce(F.sum("change").over(before), F.lit(0)).alias("started"),
        F.lit(0).cast("bigint").alias("ended"), "hour")
    in_hour = Window.partitionBy("hour").orderBy("at")
    # Visits carried into an hour count as started at its first instant, and an end counts after its instant.
    counted = (instants.unionByName(carried).groupBy("hour", "at").agg(F.sum("started").alias("started"), F.sum("ended").alias("ended"))
               .select("hour", "at", (F.sum("started").over(in_hour) - F.sum("ended").over(in_hour) + F.col("ended")).alias("open")))
    peak = F.max(F.struct("open", (-F.col("at")).alias("before")))
    return (counted.groupBy("hour").agg(peak.alias("peak")).where("peak.open > 0")
            .select(F.timestamp_micros(F.col("hour") * MICROS_PER_HOUR).alias("hour_start"),
                    F.col("peak.open").alias("peak_visits"), F.timestamp_micros(-F.col("peak.before")).alias("peak_at")))


CONCURRENT_VISITS_PER_HOUR_SQL = f"""
WITH {SESSION_ROWS_SQL},
visits AS (SELECT host, min(event_time) AS s, max(event_time) AS e FROM session_rows GROUP BY host, session_no),
hours AS (SELECT DISTINCT date_trunc('hour', event_time) AS h FROM session_rows),
instants AS (SELECT h, h AS t FROM hours UNION SELECT date_trunc('hour', s), s FROM visits),
opened AS (SELECT h, t, count(*) AS n FROM instants JOIN visits ON s <= t AND e >= t GROUP BY h, t)
SELECT h AS hour_start, max(n)::BIGINT AS peak_visits, arg_min(t, (-n, t)) AS peak_at FROM opened GROUP BY h
"""
