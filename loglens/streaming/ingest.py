"""Exactly-once ingestion of a log stream into a stored table.

Each micro-batch is deduplicated on line_id and anti-joined with the rows that
earlier batches stored in the same blocks of ``BLOCK_LINES`` line_ids. Blocks are
folders, so a batch with one old repeat reads that line's block and its own, not
all between them, and no state grows with the number of ids seen.

Layout under the table path: ``rows/batch=N/attempt=A/block=B/`` holds one attempt's
rows, and ``commits/`` gets one appended (batch, attempt) row once those rows
are complete. Readers see only committed attempts, one per batch, so a
micro-batch replayed after a restart neither repeats rows nor needs to
delete anything an earlier attempt left behind.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loglens.sources.tables import read_stored

LOG_COLUMNS = ["line_id", "log_file", "ingested_at", "line"]
LOG_SCHEMA = "line_id bigint, log_file string, ingested_at timestamp, line string"
COMMIT_SCHEMA = "batch bigint, attempt string"
BLOCK_LINES = 1_000_000


class LogAppender:
    """``foreachBatch`` handler appending new log rows to ``table_path``."""

    def __init__(self, table_path: str):
        self.table_path = table_path.rstrip("/")

    def _commits(self, spark) -> DataFrame | None:
        return read_stored(spark, f"{self.table_path}/commits", COMMIT_SCHEMA)

    def stored(self, spark) -> DataFrame | None:
        """Stored rows of committed attempts (one attempt per batch), with
        their batch and block number; None before anything is committed."""
        commits = self._commits(spark)
        if commits is None:
            return None
        chosen = commits.groupBy("batch").agg(F.min("attempt").alias("attempt"))
        rows = spark.read.schema(f"{LOG_SCHEMA}, batch bigint, attempt string, block bigint").parquet(f"{self.table_path}/rows")
        return rows.join(chosen, ["batch", "attempt"]).select("batch", "block", *LOG_COLUMNS)

    def new_rows(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Rows of ``batch``, with their block, whose line_id is not stored by an earlier batch."""
        block = F.floor(F.col("line_id") / BLOCK_LINES).alias("block")
        rows = batch.select(*LOG_COLUMNS, block).dropDuplicates(["line_id"])
        stored = self.stored(batch.sparkSession)
        if stored is None:
            return rows
        blocks = [row["block"] for row in batch.select(block).distinct().collect()]
        earlier = stored.where((F.col("batch") < batch_id) & F.col("block").isin(blocks))
        return rows.join(earlier.select("line_id"), "line_id", "left_anti")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.append(batch, batch_id)

    def append(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Store the new rows of ``batch`` as batch ``batch_id`` (unless that
        batch is already committed) and return them as stored."""
        spark = batch.sparkSession
        commits = self._commits(spark)
        if commits is None or commits.where(F.col("batch") == batch_id).isEmpty():
            attempt = f"a{uuid.uuid4().hex}"
            batch = batch.persist()
            try:
                (self.new_rows(batch, batch_id).repartitionByRange("line_id")
                 .write.partitionBy("block").parquet(f"{self.table_path}/rows/batch={batch_id}/attempt={attempt}"))
            finally:
                batch.unpersist()
            (spark.createDataFrame([(batch_id, attempt)], COMMIT_SCHEMA)
             .coalesce(1).write.mode("append").parquet(f"{self.table_path}/commits"))
        return self.stored(spark).where(F.col("batch") == batch_id).select(*LOG_COLUMNS)

    def table(self, spark) -> DataFrame | None:
        """The stored log: one row per line_id."""
        stored = self.stored(spark)
        return stored.select(*LOG_COLUMNS) if stored is not None else None


def start_log_ingest(stream: DataFrame, table_path: str, checkpoint_path: str,
                     available_now: bool = True) -> StreamingQuery:
    """Start appending the log rows of ``stream`` to ``table_path``.

    Progress lives in ``checkpoint_path``: a restarted query resumes after the
    last committed micro-batch. With ``available_now`` it processes what has
    arrived and stops; otherwise it keeps running.
    """
    writer = (stream.writeStream.foreachBatch(LogAppender(table_path))
              .option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
