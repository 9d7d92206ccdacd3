"""Near-duplicate documents by 64-bit SimHash fingerprints.

Every pair of fingerprints within the allowed bit distance is found exactly.
With a distance of r, the 64 bits are cut into r + 2 blocks: r changed bits leave
at least two blocks unchanged, so near fingerprints meet in the bucket of some
pair of equal blocks. Inside a bucket, tiles of fingerprints are compared with
numpy by exclusive-or and bit counts, and tiles whose population counts differ
by more than r never meet. Equal fingerprints are merged before the search, and
a tile comparison returns a spanning set of links, not all pairs, so large
groups of copies stay cheap.

A text with fewer words than a shingle has one shingle of all its words; a NULL,
empty or blank text has fingerprint zero and links like any other. Rows that
repeat a doc_id are one document. A NULL doc_id never names a component.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.llm.components import components
from loglens.session import materialize

SHINGLE_WORDS = 3
RADIUS = 3
SEED = 42
BITS = 64
TILE_ROWS = 2048
CHUNK = 65_536


def fingerprint(text: str | None, size: int = SHINGLE_WORDS) -> int:
    """Bit k is set if it is set in over half of the XXH64 hashes of the text's
    shingles (lower-cased words joined by spaces, repeats included)."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[k:] for k in range(size)))) if len(words) >= size else [b" ".join(words)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), "<u8")
    ones = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), CHUNK):
        octets = hashes[start:start + CHUNK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint_column(text: Column, size: int = SHINGLE_WORDS) -> Column:
    """The fingerprint as a signed 64-bit number with the same bits."""

    @F.arrow_udf("bigint")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint(t.as_py(), size) for t in texts], np.uint64).view(np.int64))

    return fingerprints(text)


def block_masks(radius: int) -> list[int]:
    """For each pair of blocks, a signed mask of their bits."""
    edges = [BITS * k // (radius + 2) for k in range(radius + 3)]
    blocks = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    masks = [a | b for a, b in combinations(blocks, 2)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def tiles(prints: DataFrame, radius: int, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Each fingerprint once per bucket, or once per pair of tiles in buckets
    over ``tile_rows``: (table, shared, low, high, ones, print).

    A tile of a large bucket holds fingerprints of one population count and one
    hash class; only tiles within ``radius`` of each other in that count are paired.
    """
    buckets = prints.select("print", F.bit_count("print").alias("ones"), F.explode(F.array(*[
        F.struct(F.lit(k).alias("table"), F.col("print").bitwiseAND(F.lit(mask)).alias("shared"))
        for k, mask in enumerate(block_masks(radius))])).alias("bucket")).select("print", "ones", "bucket.*")
    large = materialize(buckets.groupBy("table", "shared").count().where(F.col("count") > tile_rows)
                        .select("table", "shared", F.ceil(F.col("count") / tile_rows).alias("classes")), "large-buckets")
    tile = F.col("ones") * F.col("classes") + F.pmod(F.xxhash64("print"), F.col("classes"))
    near = F.sequence((F.col("ones") - radius) * F.col("classes"), (F.col("ones") + radius + 1) * F.col("classes") - 1)
    meetings = F.transform(near, lambda other: F.struct(F.least(other, tile).alias("low"), F.greatest(other, tile).alias("high")))
    alone = F.array(F.struct(F.lit(0).cast("bigint").alias("low"), F.lit(0).cast("bigint").alias("high")))
    return (buckets.join(large, ["table", "shared"], "left")
            .select("table", "shared", "ones", "print",
                    F.explode(F.when(F.col("classes").isNull(), alone).otherwise(meetings)).alias("tile"))
            .select("table", "shared", "tile.low", "tile.high", "ones", "print"))


def merged(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``labels`` (each row's smallest known row) after linking a[i] with b[i]."""
    while (labels[a] != labels[b]).any():
        low = np.minimum(labels[a], labels[b])
        np.minimum.at(labels, labels[a], low)
        np.minimum.at(labels, labels[b], low)
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels


def near_rows(group: np.ndarray, prints: np.ndarray, radius: int) -> np.ndarray:
    """For rows sorted by group and population count, the smallest row each row
    is linked with, directly or through others of its group."""
    ones = np.bitwise_count(prints).astype(np.int16)
    labels, left, step, waiting = np.arange(len(prints)), np.arange(len(prints)), 1, []
    while len(left):
        left = left[left + step < len(prints)]
        right = left + step
        left = left[(group[left] == group[right]) & (ones[right] - ones[left] <= radius)]
        near = left[np.bitwise_count(prints[left] ^ prints[left + step]) <= radius]
        waiting.append((near, near + step))
        if sum(len(x) for x, _ in waiting) > 1_000_000 or not len(left):
            labels = merged(labels, *(np.concatenate(x) for x in zip(*waiting)))
            waiting = []
        step += 1
    return labels


def tile_links(sorted_tiles: DataFrame, radius: int) -> DataFrame:
    """(a, b): links that connect all near fingerprints of each tile pair. Reads
    each partition as a stream and holds little more than one tile pair."""

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def compare(rows: pa.Table) -> pa.RecordBatch:
            keys = [rows[name].to_numpy() for name in ("table", "shared", "low", "high")]
            changed = np.any([k[1:] != k[:-1] for k in keys], axis=0)
            group = np.concatenate([[0], np.cumsum(changed)])
            prints = rows["print"].to_numpy()
            labels = near_rows(group, prints.view(np.uint64), radius)
            linked = np.flatnonzero(labels != np.arange(len(labels)))
            return pa.record_batch({"a": prints[linked], "b": prints[labels[linked]]})

        held = None
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = pa.Table.from_batches([batch])
            held = rows if held is None else pa.concat_tables([held, rows])
            last = held.slice(held.num_rows - 1).select(["table", "shared", "low", "high"]).to_pylist()[0]
            same = np.all([held[name].to_numpy() == value for name, value in last.items()], axis=0)
            whole = held.num_rows - int(same.sum())
            if whole:
                yield compare(held.slice(0, whole))
                held = held.slice(whole)
        if held is not None:
            yield compare(held)

    return sorted_tiles.mapInArrow(links, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, size: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """(doc_id, fingerprint as 16 hex digits, component_id) for every document;
    component_id is the smallest doc_id reachable over links."""
    prints = materialize(docs.select("doc_id", fingerprint_column(F.col("text"), size).alias("print")), "fingerprints")
    distinct = materialize(prints.groupBy("print").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    keys = ["table", "shared", "low", "high"]
    paired = tiles(distinct.select("print"), radius).repartition(*keys).sortWithinPartitions(*keys, "ones", "print")
    found = components(tile_links(paired, radius))
    members = found.union(found.select("root", "root").distinct()).toDF("print", "root")
    members = materialize(members.join(distinct, "print"), "linked-fingerprints")
    firsts = members.groupBy("root").agg(F.min("first").alias("component_id"))
    linked = members.join(materialize(firsts, "component-ids"), "root").select("print", "component_id")
    classes = distinct.join(linked, "print", "left").select(
        "print", F.coalesce("component_id", "first").alias("component_id"))
    return prints.join(materialize(classes, "fingerprint-classes"), "print").select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def keep_one_per_group(docs: DataFrame, size: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``docs`` without documents that have a near duplicate of smaller doc_id."""
    dropped = near_duplicates(docs, size, radius).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(materialize(dropped, "near-duplicates"), "doc_id", "left_anti").select(docs.columns)
