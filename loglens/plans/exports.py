"""Exports of tables and reports as tab-separated text folders."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.operators.logs import parse_access_log
from loglens.operators.lookup import unique_lookup
from loglens.plans.reports import country_url_counts
from loglens.session import materialize
from loglens.sources.sinks import read_grouped_report, write_grouped_report, write_report


WRITE_REPORT_SQL = """
SELECT host || chr(9) || coalesce(country, '') AS line FROM host_country
"""


def export_lookup(lookup: DataFrame, path: str) -> None:
    """Write the lookup as ``host TAB country`` lines to a new folder."""
    write_report(lookup.select("host", "country"), path)


def export_urls_by_country(log: DataFrame, lookup: DataFrame, path: str) -> None:
    """Write the URL-per-country report ('Unknown Location' left out) as one
    folder per country label, each holding ``url TAB requests`` lines ordered
    by requests descending, then url."""
    counts = country_url_counts(log, lookup, keep_unknown=False)
    write_grouped_report(counts, "country", ["url", "requests"],
                         [F.col("requests").desc(), F.col("url").asc()], path)


def read_urls_by_country(spark: SparkSession, path: str) -> DataFrame:
    """Rows of an ``export_urls_by_country`` folder: (country, url, requests).
    The URL is everything before the last tab, since URLs may contain tabs."""
    lines = read_grouped_report(spark, path, "country")
    count_text = F.substring_index(F.col("line"), "\t", -1)
    url = F.col("line").substr(F.lit(1), F.length("line") - F.length(count_text) - 1)
    return lines.select("country", url.alias("url"), count_text.cast("bigint").alias("requests"))


def read_report_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of an exported report folder, one per written row."""
    return spark.read.option("lineSep", "\n").text(path).select(F.col("value").alias("line"))


def keyed_token(value: Column, key: bytes) -> Column:
    """HMAC-SHA-256 of a text in hex: equal texts get equal tokens, and without the
    key nobody can test a guess. Composed of Spark's own hash functions."""
    if len(key) < 16:
        raise ValueError("the secret key needs at least 16 bytes")
    block = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(64, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in block)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, F.encode(value, "UTF-8")), 256))), 256)


def export_pseudonymized_log(log: DataFrame, lookup: DataFrame, path: str, key: bytes) -> None:
    """Write the request records without anything that names a person: hosts and
    user names as tokens, the URL without its query, no referrer or agent.

    Query plans, and so Spark's event logs, hold the key: keep them as private.
    The labels are stored first, so that a busy host can be split in the join.
    """
    records = parse_access_log(log, ["host", "auth_user", "event_time", "method", "url", "status", "bytes"])
    user = F.col("auth_user")
    records.join(materialize(unique_lookup(lookup), "host-labels"), "host", "left").select(
        "line_id", keyed_token(F.concat(F.lit("host "), "host"), key).alias("host_token"),
        F.when(user != "-", keyed_token(F.concat(F.lit("user "), user), key)).alias("user_token"),
        "country", "event_time", "method", F.substring_index("url", "?", 1).alias("path"), "status", "bytes",
    ).write.parquet(path)
