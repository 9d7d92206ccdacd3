"""The host-to-country lookup and the joins that attach its labels.

A host may have several lookup entries; ``unique_lookup`` keeps the greatest
non-NULL label in byte order, so every join below is many-to-one and never
multiplies requests. Matching is exact text. Joins are written without hints:
the adaptive planner broadcasts the lookup when its measured size is under
``spark.sql.adaptive.autoBroadcastJoinThreshold`` and otherwise sort-merge
joins, splitting skewed partitions. It can only split a side that comes straight
from a shuffle, so the aggregated lookup is stored before request rows join it. Where a job only needs per-host totals,
it aggregates per host before joining, so a host with a large share of the
traffic arrives at the join as one pre-aggregated row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.session import materialize

UNKNOWN_LOCATION = "Unknown Location"


def drop_unknown(df: DataFrame, label: str = UNKNOWN_LOCATION, column: str = "country") -> DataFrame:
    """Rows whose label is not exactly ``label``; NULL labels stay."""
    return df.where(~F.col(column).eqNullSafe(F.lit(label)))


def unique_lookup(lookup: DataFrame) -> DataFrame:
    """One (host, country) per host: its greatest non-NULL label in byte order."""
    return (lookup.where(F.col("country").isNotNull())
            .groupBy("host").agg(F.max("country").alias("country")))


def attach_country(requests: DataFrame, lookup: DataFrame) -> DataFrame:
    """Inner many-to-one join of request rows with their host's label. The
    labels are stored first (an eager job), so a busy host can be split."""
    return requests.join(materialize(unique_lookup(lookup), "host-labels"), "host", "inner")


def host_counts_with_country(hosts: DataFrame, lookup: DataFrame) -> DataFrame:
    """(host, country, requests) for hosts with both requests and a label.

    ``hosts`` has one row per request; it is counted per host (partial counts
    map-side) before the join.
    """
    counts = hosts.groupBy("host").agg(F.count(F.lit(1)).alias("requests"))
    return counts.join(unique_lookup(lookup), "host", "inner").select("host", "country", "requests")


def label_or_null(df: DataFrame, lookup: DataFrame) -> DataFrame:
    """Left join: every row of ``df`` with its host's label, NULL when it has none."""
    return df.join(unique_lookup(lookup), "host", "left")
