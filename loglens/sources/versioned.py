"""A stored table of one or more values per key that grows batch by batch.

Layout under ``path``:

* ``data/<attempt>/``: the totals of one batch alone (Parquet), each attempt in a
  new folder; nothing is ever overwritten or deleted.
* ``commits/``: one appended row per batch (version, batch_id, folder), written
  only after that folder is complete.

Applying a batch costs as much as the batch, whatever the table holds. A read
merges the folders of all committed batches. After ``COMPACT_AFTER`` batches the
merged table is written once more and committed, and reads start from there. A
batch whose id is already committed is skipped, so running it again changes
nothing. One writer at a time is assumed.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.sources.tables import read_stored

COMMIT_SCHEMA = "version bigint, batch_id string, folder string, compacted boolean"
COMPACT_AFTER = 50


class MergedTable:
    """A key and value columns (in this order in ``schema``); values of one key
    are merged by ``merge``, an aggregate that may be applied in any grouping, or
    one for each value column by name. Rows without any value are not stored."""

    def __init__(self, spark: SparkSession, path: str, schema: str,
                 merge: Callable[[str], Column] | dict[str, Callable[[str], Column]] = F.sum):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema
        self.key, *values = (column.split()[0] for column in schema.split(","))
        self.merges = merge if isinstance(merge, dict) else dict.fromkeys(values, merge)

    def _merged(self, rows: DataFrame) -> DataFrame:
        return (rows.select(self.key, *self.merges).where(reduce(or_, [F.col(value).isNotNull() for value in self.merges]))
                .groupBy(self.key).agg(*[merge(value).alias(value) for value, merge in self.merges.items()]))

    def _commits(self) -> DataFrame:
        found = read_stored(self.spark, f"{self.path}/commits", COMMIT_SCHEMA)
        return found if found is not None else self.spark.createDataFrame([], COMMIT_SCHEMA)

    def _store(self, rows: DataFrame, version: int, batch_id: str | None, beside: Callable[[str], None] | None = None) -> None:
        folder = f"v{version:09d}-{uuid.uuid4().hex}"
        self._merged(rows).write.parquet(f"{self.path}/data/{folder}")
        if beside:
            beside(folder)
        (self.spark.createDataFrame([(version, batch_id, folder, batch_id is None)], COMMIT_SCHEMA)
         .coalesce(1).write.mode("append").parquet(f"{self.path}/commits"))

    def _live_folders(self) -> list[str]:
        """Folders since the last compaction, itself included."""
        commits = self._commits()
        start = commits.where("compacted").agg(F.coalesce(F.max("version"), F.lit(0))).first()[0]
        return [row["folder"] for row in commits.where(F.col("version") >= start).select("folder").collect()]

    def current(self) -> DataFrame:
        """One row per key over all committed batches."""
        folders = [f"{self.path}/data/{folder}" for folder in self._live_folders()]
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self._merged(self.spark.read.schema(self.schema).parquet(*folders))

    def batch_folders(self) -> DataFrame:
        """(folder,) of every committed batch."""
        return self._commits().where("NOT compacted").select("folder")

    def batch_ids(self) -> list[str]:
        """The names of all committed batches."""
        return [row["batch_id"] for row in self._commits().where("NOT compacted").select("batch_id").collect()]

    def apply(self, batch_id: str, rows: DataFrame, beside: Callable[[str], None] | None = None) -> bool:
        """Merge ``rows`` in as batch ``batch_id``; False, doing nothing, if that
        batch was applied before. ``beside`` may store more under the batch's folder
        name; it runs before the commit, so ``batch_folders`` tells what counts."""
        found = self._commits().agg(F.coalesce(F.max("version"), F.lit(0)), F.count_if(F.col("batch_id") == batch_id)).first()
        if found[1]:
            return False
        self._store(rows, found[0] + 1, batch_id, beside)
        if len(self._live_folders()) > COMPACT_AFTER:
            self._store(self.current(), found[0] + 2, None)
        return True
