"""Quality of the host lookup against the log: conflicts, coverage, and hosts
present on one side only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions.logline import has_host, host_of
from loglens.operators.logs import log_hosts, parse_access_log, request_hosts
from loglens.operators.lookup import UNKNOWN_LOCATION, unique_lookup
from loglens.plans.reports import REQUEST_HOSTS_SQL, UNIQUE_LOOKUP_SQL
from loglens.plans.traffic import IPV4_PATTERN, PARSED_LOG_SQL
from loglens.session import materialize


def lookup_conflicts(lookup: DataFrame) -> DataFrame:
    """Hosts with two or more distinct non-NULL labels: the sorted labels and
    the one ``unique_lookup`` keeps. Exact repeats collapse before grouping, so
    a host's list is bounded by its distinct labels."""
    pairs = lookup.where(F.col("country").isNotNull()).select("host", "country").distinct()
    grouped = pairs.groupBy("host").agg(F.count(F.lit(1)).alias("_n"),
                                        F.collect_list("country").alias("_labels"))
    return (grouped.where(F.col("_n") >= 2)
            .select("host", F.array_sort("_labels").alias("labels"),
                    F.array_max("_labels").alias("chosen")))


LOOKUP_CONFLICTS_SQL = """
SELECT host, list_sort(list(DISTINCT country)) AS labels, max(country) AS chosen
FROM host_country WHERE country IS NOT NULL
GROUP BY host HAVING count(DISTINCT country) >= 2
"""


def lookup_coverage(log: DataFrame, lookup: DataFrame) -> DataFrame:
    """Per log file, and overall (log_file NULL): requests, those whose host
    has a label, and the matched share."""
    line = F.col("line")
    requests = (log.where(has_host(line))
                .select("line_id", "log_file", host_of(line).alias("host"))
                .distinct())
    per_file_host = requests.groupBy("log_file", "host").agg(F.count(F.lit(1)).alias("n"))
    labelled = unique_lookup(lookup).select("host", F.lit(True).alias("matched"))
    joined = per_file_host.join(labelled, "host", "left")
    rolled = joined.rollup("log_file").agg(
        F.sum("n").cast("bigint").alias("requests"),
        F.coalesce(F.sum(F.when(F.col("matched"), F.col("n"))), F.lit(0)).cast("bigint").alias("matched"))
    return rolled.withColumn("matched_share", F.col("matched") / F.col("requests"))


LOOKUP_COVERAGE_SQL = f"""
WITH {UNIQUE_LOOKUP_SQL},
req AS (
  SELECT DISTINCT line_id, log_file, split_part(line, ' ', 1) AS host FROM access_log
  WHERE line IS NOT NULL AND NOT regexp_full_match(line, ' +')
)
SELECT r.log_file, count(*)::BIGINT AS requests, count(u.host)::BIGINT AS matched,
       count(u.host)::DOUBLE / count(*) AS matched_share
FROM req r LEFT JOIN unique_lookup u USING (host)
GROUP BY ROLLUP (r.log_file)
"""


def unmatched_hosts(log: DataFrame, lookup: DataFrame) -> DataFrame:
    """Requesting hosts without a usable label, with their request counts."""
    counts = request_hosts(log).groupBy("host").agg(F.count(F.lit(1)).alias("requests"))
    return counts.join(unique_lookup(lookup), "host", "left_anti")


UNMATCHED_HOSTS_SQL = f"""
WITH {REQUEST_HOSTS_SQL}, {UNIQUE_LOOKUP_SQL}
SELECT host, count(*)::BIGINT AS requests FROM request_hosts
WHERE host NOT IN (SELECT host FROM unique_lookup)
GROUP BY host
"""


def idle_lookup_hosts(log: DataFrame, lookup: DataFrame) -> DataFrame:
    """Lookup hosts that never appear as a log host, with their label (NULL
    when all their labels are NULL). Log hosts are reduced to distinct values
    map-side before the anti join."""
    active = log_hosts(log.select("line_id", "line")).select("host").distinct()
    labels = lookup.groupBy("host").agg(F.max("country").alias("country"))
    return labels.join(active, "host", "left_anti")


IDLE_LOOKUP_HOSTS_SQL = """
SELECT host, max(country) AS country FROM host_country
WHERE host NOT IN (SELECT split_part(line, ' ', 1) FROM access_log
                   WHERE line IS NOT NULL AND NOT regexp_full_match(line, ' +'))
GROUP BY host
"""


def network_of(host: Column) -> Column:
    """What a host shares with its neighbours: an IPv4 address without its last
    number, a name without its first part; NULL for a host without a dot."""
    return (F.when(host.rlike(IPV4_PATTERN), F.concat(F.lit("address "), F.regexp_extract(host, r"^(.*)\.", 1)))
            .when(host.contains("."), F.concat(F.lit("name "), F.regexp_extract(host, r"(?s)^[^.]*\.(.*)", 1))))


def suggest_missing_labels(log: DataFrame, lookup: DataFrame) -> DataFrame:
    """For requesting hosts without a label, the label most labelled hosts of
    their network have (the greatest on a tie), with the hosts that agree.

    Labels are counted per network before the join, one stored row for each."""
    known = unique_lookup(lookup).where(~F.col("country").isin(UNKNOWN_LOCATION, ""))
    votes = known.groupBy(network_of(F.col("host")).alias("network"), "country").agg(F.count(F.lit(1)).alias("n"))
    chosen = votes.where("network IS NOT NULL").groupBy("network").agg(
        F.max(F.struct("n", "country")).alias("most"), F.sum("n").alias("known_hosts"))
    return (unmatched_hosts(log, lookup).withColumn("network", network_of(F.col("host")))
            .join(materialize(chosen, "network-labels"), "network")
            .select("host", "requests", F.col("most.country").alias("suggested_country"),
                    F.col("most.n").alias("agreeing_hosts"), "known_hosts"))


_NETWORK_SQL = f"""CASE WHEN regexp_matches(host, '{IPV4_PATTERN}') THEN 'address ' || regexp_extract(host, '^(.*)[.]', 1)
     WHEN contains(host, '.') THEN 'name ' || substr(host, strpos(host, '.') + 1) END"""

SUGGEST_MISSING_LABELS_SQL = f"""
WITH {REQUEST_HOSTS_SQL}, {UNIQUE_LOOKUP_SQL},
unplaced AS (SELECT host, {_NETWORK_SQL} AS network, count(*)::BIGINT AS requests FROM request_hosts
             WHERE host NOT IN (SELECT host FROM unique_lookup) GROUP BY host),
known AS (SELECT country, {_NETWORK_SQL} AS network FROM unique_lookup WHERE country NOT IN ('Unknown Location', '')),
votes AS (SELECT network, country, count(*) AS n FROM known GROUP BY network, country)
SELECT host, requests, list(country ORDER BY n DESC, country DESC)[1] AS suggested_country,
       max(n)::BIGINT AS agreeing_hosts, sum(n)::BIGINT AS known_hosts
FROM unplaced JOIN votes USING (network) GROUP BY host, requests
"""


def label_periods(batches: DataFrame) -> DataFrame:
    """(host, country, since, until, latest): when each label of a host held, the
    label at any time being the greatest received so far. ``until`` is NULL for the
    last one, ``latest``. Windows run over one row per host and batch."""
    in_order = Window.partitionBy("host").orderBy("received_at")
    received = (batches.where("country IS NOT NULL").groupBy("host", "received_at").agg(F.max("country").alias("country"))
                .select("host", "received_at", F.max("country").over(in_order).alias("country")))
    changes = (received.withColumn("before", F.lag("country").over(in_order))
               .where("before IS NULL OR country > before"))
    return changes.select("host", "country", F.col("received_at").alias("since"),
                          F.lead("received_at").over(in_order).alias("until"),
                          F.max("country").over(Window.partitionBy("host")).alias("latest"))


def requests_per_country_as_of(log: DataFrame, batches: DataFrame) -> DataFrame:
    """Requests per label that their host had at the time, and how many of them
    come from a host with another label today. The periods are stored first, so
    that a busy host can be split in the join."""
    requests = parse_access_log(log, ["host", "event_time"])
    periods = materialize(label_periods(batches), "label-periods")
    held = ((requests["host"] == periods["host"]) & (F.col("event_time") >= F.col("since"))
            & (F.col("until").isNull() | (F.col("event_time") < F.col("until"))))
    return requests.join(periods, held).groupBy("country").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.col("latest") != F.col("country")).alias("relabelled"))


REQUESTS_PER_COUNTRY_AS_OF_SQL = f"""
WITH {PARSED_LOG_SQL},
labelled AS (SELECT p.line_id, p.host, max(b.country) AS country
             FROM parsed_log p JOIN lookup_batches b ON b.host = p.host AND epoch_us(b.received_at) <= epoch_us(p.event_time)
             GROUP BY 1, 2),
latest AS (SELECT host, max(country) AS latest FROM lookup_batches GROUP BY host)
SELECT country, count(*)::BIGINT AS requests, count(*) FILTER (WHERE latest <> country)::BIGINT AS relabelled
FROM labelled JOIN latest USING (host) WHERE country IS NOT NULL GROUP BY country
"""


def spellings(hosts: DataFrame, name: str) -> DataFrame:
    """Each host as it is and with each one of its characters left out: ``name``,
    ``spelling`` (a hash), ``at`` (the place of the character left out, NULL if none) and
    ``left_out``."""
    host = F.col(name)
    without = F.transform(F.sequence(F.lit(1), F.char_length(host)), lambda k: F.struct(
        F.xxhash64(F.concat(F.substring(host, F.lit(1), k - 1), F.substring(host, k + 1, F.char_length(host)))).alias("spelling"),
        k.alias("at"), F.substring(host, k, F.lit(1)).alias("left_out")))
    whole = F.array(F.struct(F.xxhash64(host).alias("spelling"), F.lit(None).cast("int").alias("at"), F.lit(None).cast("string").alias("left_out")))
    return hosts.select(name, F.explode(F.when(host == "", whole).otherwise(F.concat(whole, without))).alias("_s")).select(name, "_s.*")


def lookup_typos(log: DataFrame, lookup: DataFrame) -> DataFrame:
    """Hosts without a label beside the lookup hosts one typing error away: a character
    inserted, left out or replaced, or two neighbours swapped.

    Two such hosts agree once a character is left out of one or both, so they are joined on
    these spellings, and no host is compared with all others. Where the characters were left
    out tells whether it is one error: in one host only; in the same place; or in
    neighbouring places, if they are the same character.
    """
    counts = materialize(request_hosts(log).groupBy("host").agg(F.count(F.lit(1)).alias("requests")), "host-requests")
    labels = materialize(unique_lookup(lookup).select(F.col("host").alias("lookup_host"), "country"), "host-labels")
    missing = counts.join(labels, F.col("host") == F.col("lookup_host"), "left_anti")
    near = spellings(missing, "host").alias("a").join(spellings(labels, "lookup_host").alias("b"), "spelling")
    one_error = (F.col("a.at").isNull() | F.col("b.at").isNull() | (F.col("a.at") == F.col("b.at"))
                 | ((F.abs(F.col("a.at") - F.col("b.at")) == 1) & (F.col("a.left_out") == F.col("b.left_out"))))
    pairs = near.where(one_error).select("host", "lookup_host").distinct()
    theirs = counts.select(F.col("host").alias("lookup_host"), F.col("requests").alias("lookup_requests"))
    return (pairs.join(counts, "host").join(labels, "lookup_host").join(theirs, "lookup_host", "left")
            .select("host", "requests", "lookup_host", "country", F.coalesce("lookup_requests", F.lit(0)).alias("lookup_requests")))


LOOKUP_TYPOS_SQL = f"""
WITH {REQUEST_HOSTS_SQL}, {UNIQUE_LOOKUP_SQL},
counts AS (SELECT host, count(*) AS requests FROM request_hosts GROUP BY host)
SELECT c.host, c.requests::BIGINT AS requests, u.host AS lookup_host, u.country, coalesce(o.requests, 0)::BIGINT AS lookup_requests
FROM counts c JOIN unique_lookup u ON damerau_levenshtein(c.host, u.host) = 1 LEFT JOIN counts o ON o.host = u.host
WHERE c.host NOT IN (SELECT host FROM unique_lookup)
"""
