"""Sketch-based and top-k summaries.

Distinct counts and quantiles use Spark's mergeable sketches
(HyperLogLog++ and the Greenwald-Khanna summary of ``percentile_approx``):
each task builds a partial sketch, so only one small sketch per group and
task crosses the shuffle, whatever a group's share of the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.operators.logs import log_hosts, parse_access_log
from loglens.operators.lookup import attach_country, unique_lookup
from loglens.operators.text import tokenize
from loglens.session import materialize

HEAVY_HITTER_SHARE = 0.01


def approx_distinct_hosts_per_country(log: DataFrame, lookup: DataFrame,
                                      relative_sd: float = 0.01) -> DataFrame:
    """Estimated distinct requesting hosts per country label.

    Repeated deliveries cannot change a distinct count, so no line_id
    deduplication is needed; hosts are reduced to distinct values map-side
    first, so the lookup join sees one row per host however busy it is.
    """
    hosts = log_hosts(log.select("line_id", "line")).select("host").distinct()
    return (hosts.join(unique_lookup(lookup), "host")
            .groupBy("country")
            .agg(F.approx_count_distinct("host", relative_sd).cast("bigint").alias("hosts_estimate")))


def approx_bytes_quantiles(log: DataFrame, lookup: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of response bytes per
    country label; each is a bytes value of that label, within 1/accuracy in rank."""
    rows = parse_access_log(log, ["host", "bytes"]).where(F.col("bytes").isNotNull()).select("host", "bytes")
    q = F.percentile_approx("bytes", [0.5, 0.9, 0.99], accuracy)
    return (attach_country(rows, lookup)
            .groupBy("country").agg(q.alias("_q"))
            .select("country", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def heavy_hitter_urls(log: DataFrame, share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """URLs with at least ``share`` of all requests, with their counts.

    Counts are exact: a partial count per task and URL, then one row per URL.
    The counts are written once to the shared checkpoint folder (an eager
    job); the total is a scalar subquery over them.
    """
    counts = materialize(parse_access_log(log, ["url"]).groupBy("url")
                         .agg(F.count(F.lit(1)).alias("requests_estimate")), "url-counts")
    total = counts.agg(F.sum("requests_estimate")).scalar()
    return counts.where(F.col("requests_estimate") >= F.lit(share) * total)


def approx_top_words(text: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words with their counts (ties by word).

    The limit after the sort runs as a top-k in every task followed by a merge
    of the per-task candidates, never a full sort of the vocabulary.
    """
    counts = tokenize(text, "text").groupBy("word").agg(F.count(F.lit(1)).alias("occurrences_estimate"))
    return counts.orderBy(F.col("occurrences_estimate").desc(), F.col("word").asc()).limit(k)
