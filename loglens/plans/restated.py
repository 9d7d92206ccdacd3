"""Request totals per country label that stay right while log lines and lookup
changes both keep arriving.

A lookup batch closes all lines received up to its time. A request counts under the
greatest label its host has had so far, so a new label takes the host's earlier
requests with it: they are taken off the old label's total and added to the new one.

Stored are one row per host (its label and requests, see ``versioned``) and, for every
batch, by how much each total changed. All batches that wait are merged
in one job, however many they are: for each host, at most one row per batch is put in
order. Only hosts with new lines or labels are looked up among those stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions.logline import has_host, host_of
from loglens.plans.reports import REQUEST_HOSTS_SQL
from loglens.session import materialize
from loglens.sources.tables import read_stored
from loglens.sources.versioned import MergedTable

CHANGES_SCHEMA = "closed bigint, country string, change bigint, folder string"


def _hosts(spark, store_path: str) -> MergedTable:
    return MergedTable(spark, f"{store_path.rstrip('/')}/hosts", "host string, country string, requests bigint",
                       {"country": F.max, "requests": F.sum})


def _merged_up_to(table: MergedTable) -> int | None:
    """The time, in microseconds, of the last batch merged."""
    return max((int(name.removeprefix("received-")) for name in table.batch_ids()), default=None)


def _received_after(rows: DataFrame, column: str, micros: int | None) -> DataFrame:
    return rows if micros is None else rows.where(F.col(column) > F.timestamp_micros(F.lit(micros)))


def _first_at_or_after(moment: Column, times: list[int]) -> Column:
    """The smallest of the sorted ``times`` that is not before ``moment``, found by halving."""
    if len(times) == 1:
        return F.lit(times[0])
    half = len(times) // 2
    return (F.when(moment <= times[half - 1], _first_at_or_after(moment, times[:half]))
            .otherwise(_first_at_or_after(moment, times[half:])))


def _requests(log: DataFrame) -> DataFrame:
    """(line_id, host, received) of each distinct line with a host."""
    return log.where(has_host(F.col("line"))).select(
        "line_id", host_of(F.col("line")).alias("host"), F.unix_micros("ingested_at").alias("received")).distinct()


def merge_arrivals(log: DataFrame, batches: DataFrame, store_path: str) -> None:
    """Bring the totals stored at ``store_path`` up to the newest of ``batches`` (host,
    country, received_at). ``log`` and ``batches`` may hold rows that were merged
    before; those change nothing. When a batch is merged, it must be complete,
    and so must the lines received until then."""
    spark, root = log.sparkSession, store_path.rstrip("/")
    table = _hosts(spark, root)
    before = _merged_up_to(table)
    batches = _received_after(batches, "received_at", before)
    times = sorted(row[0] for row in batches.select(F.unix_micros("received_at")).where("received_at IS NOT NULL").distinct().collect())
    if not times:
        return
    closed = _received_after(log, "ingested_at", before).where(F.col("ingested_at") <= F.timestamp_micros(F.lit(times[-1])))
    requests = _requests(closed).groupBy("host", _first_at_or_after(F.col("received"), times).alias("closed")).agg(
        F.lit(None).cast("string").alias("country"), F.count(F.lit(1)).alias("requests"))
    labels = batches.groupBy("host", F.unix_micros("received_at").alias("closed")).agg(
        F.max("country").alias("country"), F.lit(0).cast("bigint").alias("requests"))
    arrived = materialize(requests.unionByName(labels), "arrivals")

    known = table.current().join(arrived.select("host").distinct(), "host", "left_semi").select(
        "host", F.lit(before if before is not None else times[0] - 1).cast("bigint").alias("closed"), "country", "requests")
    by_time = Window.partitionBy("host").orderBy("closed")
    steps = (arrived.unionByName(known).groupBy("host", "closed")
             .agg(F.max("country").alias("country"), F.sum("requests").alias("new"))
             .withColumn("label", F.max("country").over(by_time)).withColumn("all", F.sum("new").over(by_time))
             .withColumn("old_label", F.lag("label").over(by_time)))
    stays = F.col("label") == F.col("old_label")
    changes = (steps.where(F.col("closed") >= times[0]).select("closed", F.explode(F.array(
        F.struct(F.col("label").alias("country"), F.when(stays, F.col("new")).otherwise(F.col("all")).alias("change")),
        F.struct(F.col("old_label").alias("country"),
                 F.when(stays, F.lit(0)).otherwise(F.col("new") - F.col("all")).alias("change")))).alias("part"))
               .where("part.country IS NOT NULL").groupBy("closed", "part.country").agg(F.sum("part.change").alias("change")))
    # A row without a country for each batch, as one may change no total.
    marks = spark.createDataFrame([(t, None, 0) for t in times], "closed bigint, country string, change bigint")
    table.apply(f"received-{times[-1]}", arrived,
                lambda folder: changes.unionByName(marks).write.parquet(f"{root}/changes/folder={folder}"))


def totals_by_batch(spark, store_path: str) -> DataFrame:
    """(received_at, country, requests): the stored totals as they stood after each batch."""
    root = store_path.rstrip("/")
    stored = read_stored(spark, f"{root}/changes", CHANGES_SCHEMA)
    if stored is None:
        return spark.createDataFrame([], "received_at timestamp, country string, requests bigint")
    changes = materialize(stored.join(_hosts(spark, root).batch_folders(), "folder", "left_semi").drop("folder"), "total-changes")
    firsts = changes.where("country IS NOT NULL").groupBy("country").agg(F.min("closed").alias("_first"))
    batches = changes.where("country IS NULL").select("closed")
    by_time = Window.partitionBy("country").orderBy("closed")
    return (firsts.join(batches, F.col("closed") >= F.col("_first")).select("closed", "country")
            .join(changes, ["closed", "country"], "left")
            .select(F.timestamp_micros("closed").alias("received_at"), "country", F.sum("change").over(by_time).alias("requests"))
            .where("requests > 0"))


def totals_now(log: DataFrame, store_path: str) -> DataFrame:
    """(country, requests) over all of ``log``: the stored hosts, and the lines no batch
    has closed yet."""
    table = _hosts(log.sparkSession, store_path)
    before = _merged_up_to(table)
    open_lines = log if before is None else log.where(
        F.col("ingested_at").isNull() | (F.col("ingested_at") > F.timestamp_micros(F.lit(before))))
    waiting = _requests(open_lines).groupBy("host").agg(F.count(F.lit(1)).alias("requests"))
    hosts = (table.current().unionByName(waiting, allowMissingColumns=True).groupBy("host")
             .agg(F.max("country").alias("country"), F.sum("requests").alias("requests")))
    return (hosts.where("country IS NOT NULL AND requests > 0").groupBy("country").agg(F.sum("requests").alias("requests")))


def country_totals_restated(log: DataFrame, batches: DataFrame, store_path: str) -> DataFrame:
    """Merge what is new, then return the totals after each batch and, with received_at
    NULL, those over everything received."""
    merge_arrivals(log, batches, store_path)
    now = totals_now(log, store_path).select(F.lit(None).cast("timestamp").alias("received_at"), "country", "requests")
    return totals_by_batch(log.sparkSession, store_path).unionByName(now)


COUNTRY_TOTALS_RESTATED_SQL = f"""
WITH {REQUEST_HOSTS_SQL},
received AS (SELECT DISTINCT r.line_id, r.host, a.ingested_at FROM request_hosts r JOIN access_log a USING (line_id)),
times AS (SELECT DISTINCT received_at AS t, received_at AS received_at FROM lookup_batches
          UNION ALL SELECT TIMESTAMPTZ '9999-01-01', NULL),
labels AS (SELECT t, host, max(country) AS country FROM times JOIN lookup_batches b ON b.received_at <= t
           WHERE country IS NOT NULL GROUP BY t, host),
counts AS (SELECT t, host, count(*) AS n FROM times JOIN received ON ingested_at <= t GROUP BY t, host)
SELECT times.received_at, country, sum(n)::BIGINT AS requests
FROM times JOIN labels USING (t) JOIN counts USING (t, host) GROUP BY t, times.received_at, country
"""
