"""URLs that visitors request in the same visit.

Few URLs stand in enough visits to be part of a frequent pair, so all others go first.
Most visits then hold a handful of URLs, and all their pairs are counted. A few
very long visits, such as a robot's, would add a pair for every two frequent URLs.
They are set aside: so few that a pair must also stand in a visit of ordinary length
to be frequent. For the pairs found there, the long visits are counted by
bitmaps, one of 64 visits for each URL and block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.operators.logs import parse_access_log
from loglens.operators.sessions import session_urls
from loglens.plans.visits import SESSION_ROWS_SQL
from loglens.session import materialize

#: A frequent pair stands in at least one visit of this many.
ONE_VISIT_IN = 1000


def longest_paired(lengths: dict[int, int], set_aside: int) -> int:
    """The number of URLs up to which visits are paired, so that at most
    ``set_aside`` visits are longer; ``lengths`` counts visits by number of URLs."""
    for length in sorted(lengths, reverse=True):
        set_aside -= lengths[length]
        if set_aside < 0:
            return length
    return 0


def pair_counts(visits: DataFrame) -> DataFrame:
    """(a, b, together): the visits (arrays ``urls``) that hold both a and the later b."""
    firsts = visits.select("urls", F.posexplode("urls").alias("place", "a"))
    pairs = firsts.select("a", F.explode(F.slice("urls", F.col("place") + 2, F.size("urls"))).alias("b"))
    return pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("together"))


def bitmaps(visits: DataFrame) -> DataFrame:
    """(url, block, bits): which of each 64 ``visits`` hold the URL."""
    bit = F.expr("shiftleft(1L, CAST(visit & 63 AS INT))")
    return (visits.select(F.explode("urls").alias("url"), F.shiftright("visit", 6).alias("block"), bit.alias("bit"))
            .groupBy("url", "block").agg(F.bit_or("bit").alias("bits")))


def urls_requested_together(log: DataFrame, one_visit_in: int = ONE_VISIT_IN) -> DataFrame:
    """Pairs of URLs that at least one visit in ``one_visit_in`` holds together: url_a
    and the greater url_b, the visits with both and with each, and lift, how many
    times more often they meet than URLs requested independently would."""
    visited = materialize(session_urls(parse_access_log(log, ["host", "event_time", "url"])), "visit-urls")
    total = visited.select("host", "session_start").distinct().count()
    frequent = materialize(visited.groupBy("url").agg(F.count(F.lit(1)).alias("visits"))
                           .where(F.col("visits") * one_visit_in >= total)
                           .withColumn("number", F.monotonically_increasing_id()), "frequent-urls")
    visits = materialize(visited.join(frequent.select("url", "number"), "url").groupBy("host", "session_start")
                         .agg(F.sort_array(F.collect_list("number")).alias("urls")).where(F.size("urls") > 1)
                         .select("urls", F.monotonically_increasing_id().alias("visit")), "visits-as-lists")
    lengths = {row[0]: row[1] for row in visits.groupBy(F.size("urls")).count().collect()}
    limit = longest_paired(lengths, total // (2 * one_visit_in))
    long_visits = sum(count for length, count in lengths.items() if length > limit)

    pairs = pair_counts(visits.where(F.size("urls") <= limit))
    if long_visits:
        pairs = materialize(pairs.where((F.col("together") + long_visits) * one_visit_in >= total), "candidate-pairs")
        bits = materialize(bitmaps(visits.where(F.size("urls") > limit)), "long-visits")
        shared = (pairs.join(bits.select(F.col("url").alias("a"), "block", F.col("bits").alias("_a")), "a")
                  .join(bits.select(F.col("url").alias("b"), "block", F.col("bits").alias("_b")), ["b", "block"])
                  .groupBy("a", "b").agg(F.sum(F.bit_count(F.col("_a").bitwiseAND(F.col("_b")))).alias("more")))
        pairs = pairs.join(shared, ["a", "b"], "left").select(
            "a", "b", (F.col("together") + F.coalesce("more", F.lit(0))).alias("together"))
    pairs = pairs.where(F.col("together") * one_visit_in >= total)
    named = (pairs.join(frequent.select(F.col("number").alias("a"), F.struct("url", "visits").alias("_a")), "a")
             .join(frequent.select(F.col("number").alias("b"), F.struct("url", "visits").alias("_b")), "b")
             .select("together", F.least("_a", "_b").alias("first"), F.greatest("_a", "_b").alias("second")))
    lift = F.col("together") * F.lit(float(total)) / (F.col("first.visits") * F.col("second.visits"))
    return named.select(F.col("first.url").alias("url_a"), F.col("second.url").alias("url_b"),
                        F.col("together").alias("visits"), F.col("first.visits").alias("a_visits"),
                        F.col("second.visits").alias("b_visits"), lift.alias("lift"))


URLS_REQUESTED_TOGETHER_SQL = f"""
WITH {SESSION_ROWS_SQL},
visited AS (SELECT DISTINCT host, session_no, url FROM session_rows),
total AS (SELECT count(*) AS v FROM (SELECT DISTINCT host, session_no FROM visited)),
supports AS (SELECT url, count(*) AS n FROM visited GROUP BY url HAVING 1000 * count(*) >= (SELECT v FROM total)),
kept AS (SELECT host, session_no, url FROM visited JOIN supports USING (url)),
pairs AS (
  SELECT a.url AS url_a, b.url AS url_b, count(*) AS visits
  FROM kept a JOIN kept b ON a.host = b.host AND a.session_no = b.session_no AND a.url < b.url
  GROUP BY 1, 2 HAVING 1000 * count(*) >= (SELECT v FROM total)
)
SELECT url_a, url_b, visits::BIGINT AS visits, sa.n::BIGINT AS a_visits, sb.n::BIGINT AS b_visits,
       visits::DOUBLE * (SELECT v FROM total) / (sa.n::DOUBLE * sb.n) AS lift
FROM pairs JOIN supports sa ON sa.url = url_a JOIN supports sb ON sb.url = url_b
"""
