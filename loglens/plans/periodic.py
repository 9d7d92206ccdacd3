"""Hosts that call at a fixed interval, such as monitors and scheduled jobs."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions.timecols import seconds_between
from loglens.operators.logs import parse_access_log

LEAST_GAPS = 20
REGULAR_PERCENT = 80
#: How far a gap may be from the period, as a share of it.
TOLERANCE = 0.02
SHORTEST, LONGEST = 10, 86_400
#: Whole numbers to a unit of the logarithmic scale.
STEPS = 1_000_000_000


def periodic_hosts(log: DataFrame) -> DataFrame:
    """(host, period_seconds) of hosts whose requests, or those for one of their URLs, come at
    regular intervals: of at least ``LEAST_GAPS`` gaps between different times,
    ``REGULAR_PERCENT`` percent lie within ``TOLERANCE`` of one period.

    Gaps are counted by length first. On a logarithmic scale all gaps that fit one period
    lie in a range of fixed width, so one window over a series' few different lengths
    finds the fullest range. The period is the mean of the gaps in it, for the series with
    most of them. A series has at most one time for each second of the log.
    """
    requests = parse_access_log(log, ["host", "event_time", "url"])
    series = requests.select("host", "event_time", F.explode(F.array(F.lit(None).cast("string"), F.col("url"))).alias("url")).distinct()
    in_order = Window.partitionBy("host", "url").orderBy("event_time")
    gaps = series.select("host", "url", seconds_between(F.col("event_time"), F.lag("event_time").over(in_order)).alias("gap"))
    counted = gaps.where("gap IS NOT NULL").groupBy("host", "url", "gap").agg(F.count(F.lit(1)).alias("n"))
    width = math.ceil(STEPS * math.log((1 + TOLERANCE) / (1 - TOLERANCE)))
    fitting = Window.partitionBy("host", "url").orderBy(F.floor(STEPS * F.log("gap"))).rangeBetween(0, width)
    ranges = counted.select("host", "url", "gap", F.sum("n").over(fitting).alias("regular"), F.max("gap").over(fitting).alias("longest"),
                            (F.sum(F.col("n") * F.col("gap")).over(fitting) / F.sum("n").over(fitting)).alias("mean"),
                            F.sum("n").over(Window.partitionBy("host", "url")).alias("all"))
    found = ranges.where((F.col("all") >= LEAST_GAPS) & (100 * F.col("regular") >= REGULAR_PERCENT * F.col("all"))
                         & (F.col("gap") >= SHORTEST * (1 - TOLERANCE)) & (F.col("longest") <= LONGEST * (1 + TOLERANCE)))
    best = F.max_by("mean", F.struct("regular", -F.col("gap")))
    return found.groupBy("host").agg(F.greatest(F.lit(float(SHORTEST)), F.least(F.lit(float(LONGEST)), best)).alias("period_seconds"))
