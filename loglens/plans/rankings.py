"""Rankings, shares and rollups over the aggregated reports.

Per-group top-k lists use a rank filter, which Spark evaluates as a
per-partition group limit before the final window, so a large group is cut to
k rows early. Grand totals come from a scalar subquery instead of joining
every row with a one-row table; a result read twice is first written once to
the shared checkpoint folder (an eager job).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.operators.logs import request_hosts
from loglens.operators.lookup import host_counts_with_country, unique_lookup
from loglens.plans.reports import (
    LOG_REQUESTS_SQL,
    REQUEST_HOSTS_SQL,
    UNIQUE_LOOKUP_SQL,
    country_url_counts,
    requests_per_country,
)
from loglens.session import materialize

URLS_PER_COUNTRY_ROWS_SQL = f"""
WITH {LOG_REQUESTS_SQL}, {UNIQUE_LOOKUP_SQL},
requests AS (SELECT DISTINCT line_id, host, url FROM log_requests)
SELECT u.country, r.url, count(*)::BIGINT AS requests
FROM requests r JOIN unique_lookup u USING (host)
WHERE u.country <> 'Unknown Location'
GROUP BY u.country, r.url
"""


def top_urls_per_country(log: DataFrame, lookup: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest URLs of each country label ('Unknown Location' left
    out), ranked by requests descending, then url."""
    counts = country_url_counts(log, lookup, keep_unknown=False)
    order = Window.partitionBy("country").orderBy(F.col("requests").desc(), F.col("url").asc())
    return (counts.withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k)
            .select("country", F.col("rank").cast("int"), "url", "requests"))


TOP_URLS_PER_COUNTRY_SQL = f"""
WITH counts AS ({URLS_PER_COUNTRY_ROWS_SQL})
SELECT country, rank::INTEGER AS rank, url, requests FROM (
  SELECT *, row_number() OVER (PARTITION BY country ORDER BY requests DESC, url) AS rank FROM counts
) WHERE rank <= 10
"""


def top_hosts(log: DataFrame, lookup: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` busiest hosts (ties by host) with their label or NULL."""
    counts = request_hosts(log).groupBy("host").agg(F.count(F.lit(1)).alias("requests"))
    order = Window.orderBy(F.col("requests").desc(), F.col("host").asc())
    top = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return (top.join(unique_lookup(lookup), "host", "left")
            .select(F.col("rank").cast("int"), "host", "requests", "country"))


TOP_HOSTS_SQL = f"""
WITH {REQUEST_HOSTS_SQL}, {UNIQUE_LOOKUP_SQL},
counts AS (SELECT host, count(*)::BIGINT AS requests FROM request_hosts GROUP BY host),
ranked AS (SELECT *, row_number() OVER (ORDER BY requests DESC, host) AS rank FROM counts)
SELECT r.rank::INTEGER AS rank, r.host, r.requests, u.country
FROM ranked r LEFT JOIN unique_lookup u USING (host) WHERE r.rank <= 100
"""


def url_rank_within_country(log: DataFrame, lookup: DataFrame) -> DataFrame:
    """Dense rank of each URL within its country label by requests.

    The rank depends only on the distinct count values of a country, so
    those (at most about the square root of twice the country's requests per
    country) are ranked and joined back, instead of ordering all of a
    country's URLs in one task.
    """
    counts = materialize(country_url_counts(log, lookup, keep_unknown=False), "country-url-counts")
    levels = counts.select("country", "requests").distinct()
    ranked = levels.withColumn(
        "rank", F.row_number().over(Window.partitionBy("country").orderBy(F.col("requests").desc())))
    return (counts.join(ranked, ["country", "requests"])
            .select("country", "url", "requests", F.col("rank").cast("int")))


URL_RANK_WITHIN_COUNTRY_SQL = f"""
WITH counts AS ({URLS_PER_COUNTRY_ROWS_SQL})
SELECT country, url, requests,
       dense_rank() OVER (PARTITION BY country ORDER BY requests DESC)::INTEGER AS rank
FROM counts
"""


def country_share(log: DataFrame, lookup: DataFrame) -> DataFrame:
    """Each country label's requests and share of all matched requests."""
    per_country = materialize(requests_per_country(log, lookup), "country-counts")
    total = per_country.agg(F.sum("requests")).scalar()
    return per_country.select("country", "requests", (F.col("requests") / total).alias("share"))


COUNTRY_SHARE_SQL = f"""
WITH {REQUEST_HOSTS_SQL}, {UNIQUE_LOOKUP_SQL},
counts AS (SELECT u.country, count(*)::BIGINT AS requests
           FROM request_hosts r JOIN unique_lookup u USING (host) GROUP BY u.country)
SELECT country, requests, requests::DOUBLE / (SELECT sum(requests) FROM counts) AS share FROM counts
"""


def country_url_rollup(log: DataFrame, lookup: DataFrame) -> DataFrame:
    """URL counts per country ('Unknown Location' left out) with per-country
    subtotals (url NULL, level 1) and the grand total (both NULL, level 2)."""
    counts = country_url_counts(log, lookup, keep_unknown=False)
    rolled = counts.rollup("country", "url").agg(F.sum("requests").cast("bigint").alias("requests"),
                                                 F.grouping_id().alias("_gid"))
    level = F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).otherwise(2).cast("int")
    return rolled.select("country", "url", level.alias("level"), "requests")


COUNTRY_URL_ROLLUP_SQL = f"""
WITH counts AS ({URLS_PER_COUNTRY_ROWS_SQL})
SELECT country, url, (CASE grouping_id(country, url) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END)::INTEGER AS level,
       sum(requests)::BIGINT AS requests
FROM counts GROUP BY ROLLUP (country, url)
"""


def distinct_hosts_per_country(log: DataFrame, lookup: DataFrame) -> DataFrame:
    """Distinct requesting hosts and their requests per country label."""
    per_host = host_counts_with_country(request_hosts(log), lookup)
    return per_host.groupBy("country").agg(F.count(F.lit(1)).alias("hosts"),
                                           F.sum("requests").cast("bigint").alias("requests"))


DISTINCT_HOSTS_PER_COUNTRY_SQL = f"""
WITH {REQUEST_HOSTS_SQL}, {UNIQUE_LOOKUP_SQL}
SELECT u.country, count(DISTINCT r.host)::BIGINT AS hosts, count(*)::BIGINT AS requests
FROM request_hosts r JOIN unique_lookup u USING (host) GROUP BY u.country
"""
