"""Running totals over streams, updated after every micro-batch.

Each micro-batch's own counts are merged into a stored totals table (see
``loglens.sources.versioned``) under the micro-batch id, so a batch replayed
after a restart is recognised and not added twice. Log rows go through the
exactly-once ``LogAppender`` first, so a repeated delivery counts once even
when its copies arrive in different micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loglens.operators.logs import request_hosts
from loglens.operators.lookup import unique_lookup
from loglens.operators.text import tokenize
from loglens.sources.versioned import MergedTable
from loglens.streaming.ingest import LogAppender


class _CountMerger:
    def __init__(self, totals_path: str, schema: str, count_batch):
        self.totals_path, self.schema, self.count_batch = totals_path, schema, count_batch

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        counts = self.count_batch(batch, batch_id)
        table = MergedTable(batch.sparkSession, self.totals_path, self.schema)
        table.apply(f"micro-batch-{batch_id}", counts)


def _start(stream: DataFrame, handler, checkpoint_path: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def start_country_counts(log_stream: DataFrame, lookup: DataFrame, seen_path: str, totals_path: str,
                         checkpoint_path: str, available_now: bool = True) -> StreamingQuery:
    """Keep requests per country label (as in the batch report) at ``totals_path``.

    ``seen_path`` stores the delivered rows once per line_id; ``lookup`` is a
    static table read at every micro-batch, so lookup updates apply from the
    next batch on.
    """
    appender = LogAppender(seen_path)

    def count_batch(batch: DataFrame, batch_id: int) -> DataFrame:
        fresh = appender.append(batch, batch_id)
        per_host = request_hosts(fresh).groupBy("host").agg(F.count(F.lit(1)).alias("n"))
        return (per_host.join(unique_lookup(lookup), "host")
                .groupBy("country").agg(F.sum("n").cast("bigint").alias("requests")))

    handler = _CountMerger(totals_path, "country string, requests bigint", count_batch)
    return _start(log_stream, handler, checkpoint_path, available_now)


def start_word_counts(text_stream: DataFrame, totals_path: str, checkpoint_path: str,
                      available_now: bool = True) -> StreamingQuery:
    """Keep word totals (as in the batch word count) at ``totals_path``."""

    def count_batch(batch: DataFrame, batch_id: int) -> DataFrame:
        return tokenize(batch, "text").groupBy("word").agg(F.count(F.lit(1)).alias("occurrences"))

    handler = _CountMerger(totals_path, "word string, occurrences bigint", count_batch)
    return _start(text_stream, handler, checkpoint_path, available_now)


def read_totals(spark, totals_path: str, schema: str) -> DataFrame:
    """The latest stored totals."""
    return MergedTable(spark, totals_path, schema).current()
