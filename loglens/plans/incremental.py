"""Stored tables kept up to date batch by batch: a host dimension, running
host and word totals, and a per-day country report refreshed day by day.

Batches are Spark jobs over a slice of the input; the loop over batch ids
runs on the driver, one distributed job per batch. Re-running a batch is a
no-op (see ``loglens.sources.versioned``).
"""

from __future__ import annotations

import datetime
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions.timecols import utc_date
from loglens.operators.logs import request_hosts
from loglens.operators.text import tokenize
from loglens.plans.traffic import requests_per_country_day
from loglens.sources.tables import read_stored
from loglens.sources.versioned import MergedTable

MANIFEST_SCHEMA = "day date, attempt string"
DAY_SCHEMA = "country string, requests bigint, day date"
HISTORY_SCHEMA = "host string, received_at timestamp, old_country string, new_country string, folder string"


def _batch_ids(df: DataFrame, column: str) -> list:
    return [r[0] for r in df.select(column).distinct().orderBy(column).collect()]


def merge_lookup_batches(lookup: DataFrame, store_path: str, batches: int = 4) -> DataFrame:
    """Merge ``lookup`` into the host dimension stored at ``store_path`` in
    ``batches`` slices (by a hash of the row); each host keeps its greatest
    non-NULL label. Returns the stored table after the last batch.

    A slice is named by a digest of its rows, so rows that were merged before are
    skipped as a whole and a delivery with anything new in it counts."""
    spark = lookup.sparkSession
    table = MergedTable(spark, store_path, "host string, country string", F.max)
    row = F.xxhash64("host", "country")
    sliced = lookup.select("host", "country", row.alias("_row"), F.pmod(row, F.lit(batches)).alias("_batch"))
    digests = sliced.distinct().groupBy("_batch").agg(F.count("*").alias("rows"), F.bit_xor("_row").alias("digest"))
    for batch in digests.orderBy("_batch").collect():
        table.apply(f"lookup-{batch.rows}-{batch.digest}", sliced.where(F.col("_batch") == batch["_batch"]))
    return table.current()


def merge_label_history(batches: DataFrame, store_path: str) -> DataFrame:
    """Merge lookup batches (the rows of one received_at each) in time order into
    the host labels stored below ``store_path``, and store every label change:
    host, received_at, old_country (NULL at first) and new_country.

    A batch's changes count once the batch itself is committed, so an interrupted
    run leaves none behind and merging a batch again adds none. Returns the history.
    """
    spark, root = batches.sparkSession, store_path.rstrip("/")
    table = MergedTable(spark, f"{root}/labels", "host string, country string", F.max)
    for micros in _batch_ids(batches.select(F.unix_micros("received_at").alias("_batch")), "_batch"):
        rows = batches.where(F.col("received_at") == F.timestamp_micros(F.lit(micros)))
        stored = table.current().select("host", F.col("country").alias("old_country"))
        changes = (rows.groupBy("host", "received_at").agg(F.max("country").alias("new_country"))
                   .join(stored, "host", "left")
                   .where("new_country IS NOT NULL AND (old_country IS NULL OR new_country > old_country)"))
        table.apply(f"received-{micros}", rows,
                    lambda folder, changes=changes: changes.write.parquet(f"{root}/history/folder={folder}"))
    history = read_stored(spark, f"{root}/history", HISTORY_SCHEMA)
    if history is None:
        history = spark.createDataFrame([], HISTORY_SCHEMA)
    return history.join(table.batch_folders(), "folder", "left_semi").select("host", "received_at", "old_country", "new_country")


LOOKUP_LABEL_HISTORY_SQL = """
WITH received AS (SELECT host, received_at, max(country) AS country FROM lookup_batches
                  WHERE country IS NOT NULL GROUP BY host, received_at),
labels AS (SELECT host, received_at, max(country) OVER (PARTITION BY host ORDER BY received_at) AS new_country FROM received),
steps AS (SELECT host, received_at, lag(new_country) OVER (PARTITION BY host ORDER BY received_at) AS old_country, new_country
          FROM labels)
SELECT host, received_at, old_country, new_country FROM steps WHERE old_country IS DISTINCT FROM new_country
"""


def merge_daily_host_counts(log: DataFrame, store_path: str) -> DataFrame:
    """Merge each UTC arrival day's per-host request counts into running
    totals stored at ``store_path``, day by day. Returns the stored totals.

    A batch is named by its day and its last line_id. Lines of a day that arrive after
    it was merged have greater line_ids and make up a further batch of that day. A
    day's slice is a range predicate on ingested_at, which the Parquet scan uses to
    skip row groups of other days.
    """
    table = MergedTable(log.sparkSession, store_path, "host string, requests bigint")
    merged: dict[str, int] = {}
    for name in table.batch_ids():
        day, last = name.removeprefix("day-").rsplit("-line-", 1)
        merged[day] = max(merged.get(day, -1), int(last))
    days = log.groupBy(utc_date(F.col("ingested_at")).alias("day")).agg(F.max("line_id").alias("last")).orderBy("day")
    for day, last in days.collect():
        before = merged.get(str(day))
        if before is not None and before >= last:
            continue
        start = datetime.datetime.combine(day, datetime.time(), tzinfo=datetime.timezone.utc)
        end = start + datetime.timedelta(days=1)
        rows = log.where((F.col("ingested_at") >= F.lit(start)) & (F.col("ingested_at") < F.lit(end)))
        if before is not None:
            rows = rows.where(F.col("line_id") > before)
        table.apply(f"day-{day}-line-{last}", request_hosts(rows).groupBy("host").agg(F.count(F.lit(1)).alias("requests")))
    return table.current()


def merge_word_batches(text: DataFrame, store_path: str, batches: int = 6) -> DataFrame:
    """Merge word counts of the lines behind the last one merged before, in
    ``batches`` consecutive line_id ranges, into word totals stored at
    ``store_path``. Returns the stored totals.

    Each range is a pair of line_id bounds, which the Parquet scan uses to
    skip row groups outside it.
    """
    table = MergedTable(text.sparkSession, store_path, "word string, occurrences bigint")
    merged = max((int(name.removeprefix("lines-to-")) for name in table.batch_ids()), default=None)
    new = text if merged is None else text.where(F.col("line_id") > merged)
    low, high = new.agg(F.min("line_id"), F.max("line_id")).first()
    if low is None:
        return table.current()
    step = -(-(high + 1 - low) // batches)
    for start in range(low, high + 1, step):
        last = min(start + step - 1, high)
        counts = tokenize(new.where(F.col("line_id").between(start, last)), "text").groupBy("word").agg(
            F.count(F.lit(1)).alias("occurrences"))
        table.apply(f"lines-to-{last}", counts)
    return table.current()


def refresh_country_days(log: DataFrame, lookup: DataFrame, report_path: str,
                         days: list | None = None) -> None:
    """Recompute the per-country daily report for ``days`` (every day present
    in the input when None) and make those days' rows replace the stored ones
    at ``report_path``; other days are untouched.

    Nothing is overwritten: one job writes this run's days below
    ``attempts/attempt=<run>/day=<day>/``, then rows (day, run) are appended to
    ``manifest/``. Readers take each day's latest run, so a day refreshed to
    no requests reads as empty and re-running a day gives the same table.
    """
    spark = log.sparkSession
    daily = requests_per_country_day(log, lookup)
    if days is not None:
        daily = daily.where(F.col("day").isin(list(days)))
    root = report_path.rstrip("/")
    manifest = read_stored(spark, f"{root}/manifest", MANIFEST_SCHEMA)
    latest = manifest.agg(F.max("attempt")).first()[0] if manifest is not None else None
    run = f"r{int(latest[1:21]) + 1 if latest else 1:020d}{uuid.uuid4().hex[:8]}"
    (daily.select("country", "requests", "day").write.partitionBy("day")
     .parquet(f"{root}/attempts/attempt={run}"))
    written = spark.read.schema(DAY_SCHEMA).parquet(f"{root}/attempts/attempt={run}")
    refreshed = days if days is not None else _batch_ids(written, "day")
    (spark.createDataFrame([(d, run) for d in refreshed], MANIFEST_SCHEMA)
     .coalesce(1).write.mode("append").parquet(f"{root}/manifest"))


def read_country_days(spark, report_path: str) -> DataFrame:
    """The stored per-country daily report: each day from its latest run."""
    root = report_path.rstrip("/")
    latest = (spark.read.schema(MANIFEST_SCHEMA).parquet(f"{root}/manifest")
              .groupBy("day").agg(F.max("attempt").alias("attempt")))
    rows = spark.read.schema(f"attempt string, {DAY_SCHEMA}").parquet(
        f"{root}/attempts")
    return rows.join(latest, ["day", "attempt"]).select("country", "day", "requests")
