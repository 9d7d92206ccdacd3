"""Exact search for the rows with the highest inner product with each query.

A vector is a set of weighted terms, one for each entry that isn't zero, and the rows
are kept as postings: the rows of each term with their weights. Rows are dealt to
shards, and every query visits each shard. There, its terms are ordered by the most
that any row can gain from them. As long as the terms that gain least cannot together lift a
row over the score of the best rows found, they are not essential: only
postings of the other terms are traversed. The terms left are then looked up one
by one, greatest gain first, for the rows that can still compete. The best rows of
all shards are merged at last. Ties go to the smaller id.

Vectors that are NULL or hold a NULL or non-finite entry take no part, nor do rows
without an id. Rows that repeat an id count once, with the smallest of its vectors. Vectors
may differ in length: entries that one of them lacks count as zero. Tables
without vectors or queries give no rows. Scores beyond a long stop the job.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.session import materialize

SCALE = 1024
BEST = 10
SHARD_ROWS = 262_144
FIRST_ROWS = 512


def whole_weights(vector: Column, scale: int = SCALE) -> Column:
    """Each entry times ``scale``, rounded down; NULL for a vector with a NULL, NaN or infinite one."""
    usable = ~F.exists(vector, lambda e: e.isNull() | F.isnan(e) | (F.abs(e) == float("inf")))
    return F.when(usable, F.transform(vector, lambda e: F.floor(e.cast("double") * scale)))


class Postings:
    """The rows of one shard by term. Rows are numbered in the order given. A term that
    most rows have lists the weight of every row instead, zeros included."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray, weights: np.ndarray):
        self.ids = ids
        rows = np.repeat(np.arange(len(ids)), lengths)
        terms = np.arange(len(weights)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        kept = np.flatnonzero(weights)
        kept = kept[np.argsort(terms[kept], kind="stable")]
        edges = np.searchsorted(terms[kept], np.arange(int(lengths.max(initial=0)) + 1))
        self.rows, self.weights = [], []
        for places in (kept[a:b] for a, b in zip(edges, edges[1:])):
            listed, listed_weights = rows[places], weights[places]
            if 2 * len(places) > len(ids):
                every = np.zeros(len(ids), np.int64)
                every[listed] = listed_weights
                listed, listed_weights = None, every
            self.rows.append(listed)
            self.weights.append(listed_weights)
        self.least = np.array([w.min(initial=0) for w in self.weights], np.int64)
        self.most = np.array([w.max(initial=0) for w in self.weights], np.int64)

    def looked_up(self, term: int, rows: np.ndarray) -> np.ndarray:
        """The term's weight in each of ``rows``."""
        listed, weights = self.rows[term], self.weights[term]
        if listed is None:
            return weights[rows]
        place = np.minimum(np.searchsorted(listed, rows), len(listed) - 1)
        return np.where(listed[place] == rows, weights[place], 0)

    def best(self, query_id: int, query: np.ndarray, count: int, first_rows: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``count`` rows with the highest scores, best first.
        ``first_rows`` rows are scored in full at once, for a score to compete with."""
        terms = np.array([t for t in np.flatnonzero(query[:len(self.rows)]) if len(self.weights[t])], np.int64)
        weights = query[terms]
        if float(np.abs(weights).astype(float) @ np.maximum(self.most, -self.least)[terms].astype(float)) >= 2.0 ** 63:
            raise OverflowError("a score does not fit a 64-bit number")
        gains = np.maximum(weights * self.most[terms], weights * self.least[terms])
        order = np.argsort(-gains, kind="stable")
        terms, weights, gains = terms[order], weights[order], gains[order]
        later = np.append(np.cumsum(gains[::-1])[::-1], 0)  # most to gain from each term on

        first = np.flatnonzero(self.ids[:first_rows] != query_id)
        scores = np.zeros(len(first), np.int64)
        for term, weight in zip(terms, weights):
            scores += weight * self.looked_up(term, first)
        beaten = np.partition(scores, -count)[-count] if len(first) >= count else None

        essential = len(terms) if beaten is None or beaten <= 0 else int(np.argmax(later < beaten))
        gained = np.zeros(len(self.ids), np.int64)
        for term, weight in zip(terms[:essential], weights[:essential]):
            listed = self.rows[term]
            if listed is None:
                gained += weight * self.weights[term]
            else:
                gained[listed] += weight * self.weights[term]
        rows = np.flatnonzero(self.ids != query_id) if beaten is None else np.flatnonzero(
            (gained + later[essential] >= beaten) & (self.ids != query_id))
        scores = gained[rows]
        for k in range(essential, len(terms)):
            scores = scores + weights[k] * self.looked_up(terms[k], rows)
            competing = scores + later[k + 1] >= beaten
            rows, scores = rows[competing], scores[competing]
        chosen = np.lexsort((self.ids[rows], -scores))[:count]
        return self.ids[rows[chosen]], scores[chosen]


def flat(vectors: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The lengths of the vectors, and all their entries in order."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64), vectors.flatten().to_numpy(zero_copy_only=False)


def shard_results(dealt: DataFrame, count: int, first_rows: int) -> DataFrame:
    """(query_id, vec_id, score): the best rows of each shard for each query.
    ``dealt`` has one shard in a partition, its rows first and then the queries."""

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, postings = [], None
        for batch in batches:
            asks = batch["is_query"].to_numpy(zero_copy_only=False)
            rows = int(len(asks) - asks.sum())
            if rows:
                held.append(batch.slice(0, rows))
            if rows == len(asks):
                continue
            if postings is None:
                if not held:
                    return
                table = pa.Table.from_batches(held)
                postings, held = Postings(table["vec_id"].to_numpy(), *flat(table["vector"])), []
            queries = batch.slice(rows)
            ids, (lengths, weights) = queries["vec_id"].to_numpy(), flat(queries["vector"])
            found = [postings.best(i, q, count, first_rows) for i, q in zip(ids, np.split(weights, np.cumsum(lengths)[:-1]))]
            yield pa.record_batch({"query_id": np.repeat(ids, [len(rows) for rows, _ in found]),
                                   "vec_id": np.concatenate([rows for rows, _ in found]),
                                   "score": np.concatenate([scores for _, scores in found])})

    return dealt.select("vec_id", "is_query", "vector").mapInArrow(searched, "query_id bigint, vec_id bigint, score bigint")


def nearest(vectors: DataFrame, is_query: Column, count: int = BEST, scale: int = SCALE,
            shard_rows: int = SHARD_ROWS, first_rows: int = FIRST_ROWS) -> DataFrame:
    """For each of ``vectors`` (vec_id, embedding) that ``is_query`` selects by its
    vec_id, the ``count`` other rows with the highest inner product: query_id, rank
    (from 1), vec_id, score. Entries are rounded by ``whole_weights`` first."""
    rows = materialize(vectors.select("vec_id", whole_weights(F.col("embedding"), scale).alias("vector"))
                       .where("vec_id IS NOT NULL AND vector IS NOT NULL").groupBy("vec_id").agg(F.min("vector").alias("vector")),
                       "search-vectors")
    shards = max(vectors.sparkSession.sparkContext.defaultParallelism, -(-rows.count() // shard_rows))
    dealt = rows.select("vec_id", "vector", F.lit(False).alias("is_query"),
                        F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int").alias("shard")).union(
        rows.where(is_query).select("vec_id", "vector", F.lit(True), F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))))
    found = shard_results(dealt.repartitionById(shards, "shard").sortWithinPartitions("is_query", "vec_id"), count, first_rows)
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")))
    return ranked.where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
