"""The five reports: requests per country, URLs per country, users and their
messages, requests per host, and word counts.

Each report is one lazy DataFrame. The ``*_SQL`` constants state the same
results as DuckDB SQL over tables registered under their own names; the tests
compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.operators.aggregates import count_by, sum_by
from loglens.operators.lookup import drop_unknown, host_counts_with_country, unique_lookup
from loglens.operators.logs import distinct_requests, request_hosts
from loglens.operators.ordering import sort_by_count, sort_within_group
from loglens.operators.records import message_records
from loglens.operators.sets import tagged_union
from loglens.operators.text import tokenize

# DuckDB building blocks shared by the SQL statements of this package.
REQUEST_HOSTS_SQL = """
request_hosts AS (
  SELECT DISTINCT line_id, split_part(line, ' ', 1) AS host
  FROM access_log
  WHERE line IS NOT NULL AND NOT regexp_full_match(line, ' +')
)"""

UNIQUE_LOOKUP_SQL = """
unique_lookup AS (
  SELECT host, max(country) AS country
  FROM host_country WHERE country IS NOT NULL GROUP BY host
)"""

LOG_REQUESTS_SQL = """
log_requests AS (
  SELECT line_id, split_part(line, ' ', 1) AS host,
         string_split(rtrim(split_part(line, '"', 2), ' '), ' ')[2] AS url
  FROM access_log
  WHERE line IS NOT NULL AND position('"' IN line) > 0
    AND string_split(rtrim(split_part(line, '"', 2), ' '), ' ')[2] IS NOT NULL
)"""

MESSAGE_RECORDS_SQL = """
message_records AS (
  SELECT line_id, f[1] AS user_id, f[2] AS message
  FROM (SELECT line_id, string_split(regexp_replace(line, ',+$', ''), ',') AS f
        FROM message_lines WHERE line IS NOT NULL)
  WHERE len(f) = 2
)"""

WORDS_SQL = """
tokens AS (
  SELECT line_id, source, unnest(regexp_split_to_array(text, '[ \\t\\n\\r\\f]+')) AS token
  FROM text_lines WHERE text IS NOT NULL
),
words AS (
  SELECT line_id, source, regexp_replace(token, '[^A-Za-z0-9_]', '', 'g') AS word
  FROM tokens WHERE token <> ''
)"""


def requests_per_country(log: DataFrame, lookup: DataFrame, keep_unknown: bool = True) -> DataFrame:
    """Requests per country label, busiest first (ties by label).

    Each distinct line_id is one request; requests whose host has no label
    are dropped. Hosts explicitly labelled 'Unknown Location' are kept unless
    ``keep_unknown`` is false. Plan: dedupe on line_id, count per host
    (partial counts map-side), join the per-host counts to the lookup, sum per
    label, range-sort.
    """
    per_host = host_counts_with_country(request_hosts(log), lookup)
    if not keep_unknown:
        per_host = drop_unknown(per_host)
    return sort_by_count(sum_by(per_host, "country", "requests"), "country", "requests")


REQUESTS_PER_COUNTRY_SQL = f"""
WITH {REQUEST_HOSTS_SQL}, {UNIQUE_LOOKUP_SQL}
SELECT u.country, count(*)::BIGINT AS requests
FROM request_hosts r JOIN unique_lookup u USING (host)
GROUP BY u.country
ORDER BY requests DESC, country
"""


def host_url_counts(log: DataFrame) -> DataFrame:
    """(host, url, n) of well-formed, distinct requests."""
    return distinct_requests(log).groupBy("host", "url").agg(F.count(F.lit(1)).alias("n"))


def country_url_counts(log: DataFrame, lookup: DataFrame, keep_unknown: bool) -> DataFrame:
    """(country, url, requests) of labelled, well-formed, distinct requests.

    Requests are first counted per (host, url), so the join with the lookup
    sees one row per distinct pair instead of one per request. ``log`` may also be a
    table of such counts (``host_url_counts``), which is then used as it is.
    """
    pairs = log if "n" in log.columns else host_url_counts(log)
    labels = unique_lookup(lookup)
    if not keep_unknown:
        labels = drop_unknown(labels)
    return (pairs.join(labels, "host", "inner")
            .groupBy("country", "url").agg(F.sum("n").cast("bigint").alias("requests")))


def urls_per_country(log: DataFrame, lookup: DataFrame, keep_unknown: bool = False) -> DataFrame:
    """Requests per (country, url), by country then busiest URL.

    Hosts labelled exactly 'Unknown Location' are left out unless
    ``keep_unknown``. Lines without a well-formed quoted request are not
    counted (``loglens.plans.stores.store_url_counts`` keeps them too).
    """
    return sort_within_group(country_url_counts(log, lookup, keep_unknown), "country", "url", "requests")


URLS_PER_COUNTRY_SQL = f"""
WITH {LOG_REQUESTS_SQL}, {UNIQUE_LOOKUP_SQL},
requests AS (SELECT DISTINCT line_id, host, url FROM log_requests)
SELECT u.country, r.url, count(*)::BIGINT AS requests
FROM requests r JOIN unique_lookup u USING (host)
WHERE u.country <> 'Unknown Location'
GROUP BY u.country, r.url
ORDER BY country, requests DESC, url
"""


def user_messages(users: DataFrame, lines: DataFrame) -> DataFrame:
    """Every user record as (user_id, 'A', name) and every valid message as
    (user_id, 'B', message), ordered by user_id, tag, payload (NULL first).

    Names are never paired with messages; ids without a user and users
    without messages both appear.
    """
    union = tagged_union([
        (users, "user_id", "A", "name"),
        (message_records(lines), "user_id", "B", "message"),
    ])
    return (union.orderBy(F.col("key").asc_nulls_first(), F.col("tag").asc(),
                          F.col("payload").asc_nulls_first())
            .select(F.col("key").alias("user_id"), "tag", "payload"))


USER_MESSAGES_SQL = f"""
WITH {MESSAGE_RECORDS_SQL}
SELECT user_id, 'A' AS tag, name AS payload FROM users
UNION ALL
SELECT user_id, 'B' AS tag, message AS payload FROM message_records
ORDER BY user_id, tag, payload NULLS FIRST
"""


def requests_per_host(log: DataFrame) -> DataFrame:
    """Requests per client host (each line_id once), ordered by host."""
    return count_by(request_hosts(log), "host", "requests").orderBy("host")


REQUESTS_PER_HOST_SQL = f"""
WITH {REQUEST_HOSTS_SQL}
SELECT host, count(*)::BIGINT AS requests FROM request_hosts GROUP BY host ORDER BY host
"""


def word_count(df: DataFrame, column: str = "text") -> DataFrame:
    """Occurrences of each word, ordered by word; '' is a word."""
    return count_by(tokenize(df, column), "word", "occurrences").orderBy("word")


WORD_COUNT_SQL = f"""
WITH {WORDS_SQL}
SELECT word, count(*)::BIGINT AS occurrences FROM words GROUP BY word ORDER BY word
"""
