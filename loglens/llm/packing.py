"""Packing tokenized documents into as few fixed-length sequences as possible.

Each document is encoded whole and closed by an end token. Documents over the
sequence length are cut into full pieces, the remainder standing first; all other
documents stay whole. Full pieces are sequences of their own. The rest is packed
best-fit decreasing, each task on its own share of the pieces, and a lower bound
from dual feasible functions tells how many sequences that share needs at least.
A share that meets its bound is certified and keeps its sequences, apart from the
emptiest one. Shares with a gap give up their sequences with
more than 1 / ``CLOSE`` free, and ``DONORS`` times as many that hold the most pieces, since
small pieces fill what large ones leave. These pieces are dealt anew over fewer tasks
and packed again, until one task holds what is left or a round settles under a tenth of it.

NULL and empty texts are a single end token. Repeated rows are packed once each,
and an empty table gives an empty result.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache, reduce
from itertools import count

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.session import materialize

SEQUENCE_TOKENS = 1024
END_TOKEN = 2
SHARE_PIECES = 40_000
CLOSE = 128
DONORS = 2
VOCABULARY = "byte_bpe_50k.tiktoken"
# Strings that the tokenizer takes out of a text before it splits the rest, with their ids.
ADDED_TOKENS = {"<|endoftext|>": 50256}

# How the vocabulary splits text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=2)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("bytes", pat_str=SPLIT, special_tokens=ADDED_TOKENS,
                             mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})


def read_vocabulary(folder: str | None = None) -> bytes:
    """The rank file, read once where the job is planned and sent with its tasks.
    The folder defaults to the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        return file.read()


def token_pieces(docs: DataFrame, ranks: bytes, length: int = SEQUENCE_TOKENS, end: int = END_TOKEN) -> DataFrame:
    """(doc_id, piece, start, length, ids) with ids as little-endian 32-bit numbers."""
    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                        ("ids", pa.binary())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks)
        for batch in batches:
            for part in range(0, batch.num_rows, 1000):
                rows = []
                for doc_id, text in zip(*(c.slice(part, 1000) for c in (batch["doc_id"], batch["text"]))):
                    ids = np.append(np.array(array("I", encoding.encode(text.as_py() or "", allowed_special="all")), "<u4"), np.uint32(end))
                    first = len(ids) % length or length
                    edges = [0, *range(first, len(ids) + 1, length)]
                    rows += [(doc_id.as_py(), k, a, b - a, ids[a:b].astype("<u4").tobytes())
                             for k, (a, b) in enumerate(zip(edges, edges[1:]))]
                yield pa.record_batch([pa.array(c, kind) for c, kind in zip(zip(*rows), schema.types)], schema=schema)

    return docs.select("doc_id", "text").mapInArrow(
        cut, "doc_id bigint, piece int, start bigint, length bigint, ids binary")


def fewest_bins(sizes: np.ndarray, capacity: int) -> int:
    """A lower bound on the bins that ``sizes`` need. For each k up to half the
    capacity, sizes over capacity - k count as a whole bin, those under k as
    nothing and the others as they are; the largest total is the bound."""
    counts = np.bincount(sizes, minlength=capacity + 1)
    number, volume = np.cumsum(counts), np.cumsum(counts * np.arange(capacity + 1))
    k = np.arange(1, capacity // 2 + 1)
    whole = number[-1] - number[capacity - k]
    middle = volume[capacity - k] - volume[k - 1]
    return int(max(-(-volume[-1] // capacity), *(whole + -(-middle // capacity)), 0))


def best_fit(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The bin of each size: largest first, each into the fullest bin with room.
    Bins are kept by room left; an integer's bits say which amounts occur."""
    bins, used = np.empty(len(sizes), np.int64), 0
    rooms: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_rooms = 0
    for at in np.argsort(-sizes, kind="stable"):
        size = int(sizes[at])
        fitting = open_rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            chosen = rooms[room].pop()
            if not rooms[room]:
                open_rooms ^= 1 << room
        else:
            room, chosen, used = capacity, used, used + 1
        bins[at] = chosen
        rooms[room - size].append(chosen)
        open_rooms |= 1 << (room - size)
    return bins


def packed_share(sizes: np.ndarray, capacity: int, last: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(bin, offset in the bin, settled) for each size of one share."""
    bins = best_fit(sizes, capacity)
    fill = np.bincount(bins, sizes).astype(np.int64)
    order = np.argsort(bins, kind="stable")
    before = np.cumsum(sizes[order]) - sizes[order]
    offsets = np.empty(len(sizes), np.int64)
    offsets[order] = before - (np.cumsum(fill) - fill)[bins[order]]
    if len(fill) <= fewest_bins(sizes, capacity):
        settled = np.arange(len(fill)) != np.argmin(fill)
    else:
        settled = fill >= capacity - capacity // CLOSE
        small_pieces = np.argsort(-np.bincount(bins), kind="stable")
        settled[small_pieces[:DONORS * int((~settled).sum())]] = False
    return bins, offsets, settled[bins] | last


def packed(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, share: int = SHARE_PIECES) -> DataFrame:
    """``pieces`` (with a column length, at most ``capacity``) plus sequence_id and
    offset. ``share`` bounds the pieces that one task packs at a time."""
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    schema += ", sequence_id bigint, offset bigint, settled boolean"

    def round_of(number: int, last: bool):
        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            rows = [b for b in batches if b.num_rows]
            if rows:
                table = pa.Table.from_batches(rows)
                bins, offsets, settled = packed_share(table["length"].to_numpy(), capacity, last)
                first = (number << 56) + (TaskContext.get().partitionId() << 32)
                for name, values in (("sequence_id", bins + first), ("offset", offsets), ("settled", settled)):
                    table = table.append_column(name, pa.array(values))
                yield from table.to_batches()
        return pack

    whole = F.col("length") == capacity
    done = [pieces.where(whole).select("*", F.monotonically_increasing_id().alias("sequence_id"),
                                       F.lit(0).cast("bigint").alias("offset"))]
    waiting, before = pieces.where(~whole), None
    for number in count(1):
        left = waiting.count()
        if not left:
            break
        tasks = -(-left // share)
        last = tasks == 1 or (before is not None and left > 0.9 * before)
        dealt = waiting.repartition(tasks, F.xxhash64(*pieces.columns, F.lit(number)))
        result = materialize(dealt.mapInArrow(round_of(number, last), schema), "packed")
        done.append(result.where("settled").drop("settled"))
        waiting, before = result.where("NOT settled").select(pieces.columns), left
    return reduce(DataFrame.union, done)


def packed_documents(docs: DataFrame, ranks: bytes | None = None) -> DataFrame:
    """Where each piece of each document stands: doc_id, piece, start, length,
    a checksum of its ids, sequence_id and offset."""
    pieces = token_pieces(docs, ranks or read_vocabulary()).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packed(materialize(pieces, "token-pieces"))
