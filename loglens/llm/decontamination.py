"""Benchmark passages inside training documents, found by spaced seeds.

A fixed mask keeps some positions of a window of words and ignores the others,
so a window still hashes alike after a word at an ignored position was replaced.
Windows of the benchmark and of the documents are joined on these hashes. Around
every hit the two texts are laid side by side, and the stretch with the best
balance of equal words against replaced ones decides: it counts as a leak if it
holds at least ``LEAST_EQUAL`` equal words, so that substitutions are tolerated and
phrases that merely begin alike are not. A shorter item must stand there whole, and one
of fewer than ``LEAST_IN_TEXT`` words, which running text contains by chance, must make
up a whole line. Every window counts, however many items contain it: a document that
holds an instruction common to many items is reported for each of them, with the number
of equal words.

Words are compared in lower case without ASCII punctuation. The benchmark is
taken in blocks of bounded size, each sent to the tasks that read the documents;
documents never leave their partition. NULL texts and texts without a word
match nothing; repeated documents are reported once per row.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.session import materialize

MASKS = ["110110101011", "101101110101", "111010011011", "110101011101"]
SPAN = 12
LEAST_EQUAL = 13
LEAST_IN_TEXT = 6
REPLACED_COST = 3
BLOCK_BYTES = 16_000_000
FLUSH_LEAKS = 100_000
SLOTS = 1 << 22

_PLAIN = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in range(256)).lower()
_FACTORS = np.random.default_rng(5).integers(1 << 62, size=SPAN, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def word_codes(text: str | None) -> np.ndarray:
    """A 32-bit checksum of each word."""
    words = (text or "").encode().translate(_PLAIN).split()
    return np.fromiter(map(zlib.crc32, words), np.uint64, len(words))


def seeds(codes: np.ndarray, mask: str) -> np.ndarray:
    """The hash of every window as long as ``mask``, at the positions that it keeps."""
    n = max(0, len(codes) - len(mask) + 1)
    total = np.zeros(n, np.uint64)
    for k, kept in enumerate(mask):
        if kept == "1":
            total += codes[k:k + n] * _FACTORS[k]
    return total ^ (total >> np.uint64(31))


class Passages:
    """Benchmark items with their seeds, sorted per mask for lookups. Items with the
    same words are compared once."""

    def __init__(self, items: list[tuple[int, str]]):
        alike: dict[bytes, list[int]] = {}
        for item_id, text in items:
            alike.setdefault(word_codes(text).tobytes(), []).append(item_id)
        self.ids = list(alike.values())
        self.codes = [np.frombuffer(codes, np.uint64) for codes in alike]
        self.lines = {codes.tobytes(): item for item, codes in enumerate(self.codes) if 0 < len(codes) < LEAST_IN_TEXT}
        lengths = np.array([len(codes) for codes in self.codes], int)
        short = [(length, "1" * length) for length in range(LEAST_IN_TEXT, SPAN) if (lengths == length).any()]
        self.index = []
        for length, mask in [(None, mask) for mask in MASKS] + short:
            chosen = np.flatnonzero(lengths >= SPAN if length is None else lengths == length)
            hashes = [seeds(self.codes[k], mask) for k in chosen]
            item = np.repeat(chosen, [len(h) for h in hashes])
            place = np.concatenate([np.arange(len(h)) for h in hashes] or [np.array([], int)])
            hashes = np.concatenate(hashes or [np.array([], np.uint64)])
            order = np.argsort(hashes, kind="stable")
            hashes, item, place = hashes[order], item[order], place[order]
            taken = np.zeros(SLOTS, bool)
            taken[hashes % np.uint64(SLOTS)] = True
            self.index.append((mask, taken, hashes, item, place))

    def alignments(self, codes: np.ndarray) -> set[tuple[int, int]]:
        """(item, shift) pairs for which some seed agrees; word i of the item
        then lies beside word i + shift of the document."""
        found: set[tuple[int, int]] = set()
        for mask, taken, hashes, item, place in self.index:
            own = seeds(codes, mask)
            at = np.flatnonzero(taken[own % np.uint64(SLOTS)])
            low, high = (np.searchsorted(hashes, own[at], side) for side in ("left", "right"))
            for start, a, b in zip(at, low, high):
                found.update(zip(item[a:b].tolist(), (start - place[a:b]).tolist()))
        return found

    def overlap(self, codes: np.ndarray, item: int, shift: int) -> tuple[int, int]:
        """(equal words, first word in the document) of the best stretch."""
        first, last = max(0, shift), min(len(codes), shift + len(self.codes[item]))
        equal = codes[first:last] == self.codes[item][first - shift:last - shift]
        balance = np.concatenate([[0], np.cumsum(np.where(equal, 1, -REPLACED_COST))])
        end = int(np.argmax(balance - np.minimum.accumulate(balance)))
        start = int(np.argmin(balance[:end + 1]))
        return int(equal[start:end].sum()), first + start

    def whole_lines(self, text: str) -> Iterator[tuple[int, int, int]]:
        """(item, words, first word) of each line that is a very short item."""
        first = 0
        for line in text.split("\n"):
            codes = word_codes(line)
            if (item := self.lines.get(codes.tobytes())) is not None:
                yield item, len(codes), first
            first += len(codes)

    def leaks(self, text: str | None) -> list[tuple[int, int, int]]:
        """(item_id, equal words, first word) of each item found in the text."""
        codes = word_codes(text)
        best: dict[int, tuple[int, int]] = {}
        for item, shift in self.alignments(codes):
            equal, first = self.overlap(codes, item, shift)
            if equal >= min(LEAST_EQUAL, len(self.codes[item])):
                best[item] = max(best.get(item, (0, 0)), (equal, first))
        if self.lines:
            best.update((item, (equal, first)) for item, equal, first in self.whole_lines(text or ""))
        return [(item_id, equal, first) for item, (equal, first) in sorted(best.items()) for item_id in self.ids[item]]


def _leaks_of(docs: DataFrame, items: list[tuple[int, str]]) -> DataFrame:
    """Leaks of one block of the benchmark: doc_id and an array of items."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passages = Passages(items)
        rows: list[tuple[int, list[dict[str, int]]]] = []
        waiting = 0

        def found_rows() -> pa.RecordBatch:
            out = pa.record_batch([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)], names=["doc_id", "items"])
            rows.clear()
            return out

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                if found := passages.leaks(text.as_py()):
                    rows.append((doc_id.as_py(), [dict(zip(("item_id", "n_equal", "first_word"), x)) for x in found]))
                    waiting += len(found)
                if waiting > FLUSH_LEAKS:
                    yield found_rows()
                    waiting = 0
        yield found_rows()

    kinds = [pa.int64(), pa.list_(pa.struct([("item_id", pa.int64()), ("n_equal", pa.int64()), ("first_word", pa.int64())]))]
    return docs.select("doc_id", "text").mapInArrow(
        search, "doc_id bigint, items array<struct<item_id: bigint, n_equal: bigint, first_word: bigint>>")


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """(doc_id, items) for each document holding a benchmark passage, one row per
    document and block; items lists item_id, equal words and first word."""
    usable = benchmark.where("text IS NOT NULL").select("item_id", "text").distinct()
    size = usable.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + 2 * size // block_bytes
    found = []
    for k in range(blocks):
        block = usable.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k) if blocks > 1 else usable
        found.append(_leaks_of(docs, [tuple(row) for row in block.toLocalIterator()]))
    return reduce(DataFrame.union, found)


def contaminated_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item found in it: doc_id, item_id,
    n_equal (words in common) and first_word (where the passage starts)."""
    return benchmark_leaks(docs, benchmark).select("doc_id", F.explode("items").alias("item")).select("doc_id", "item.*")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that hold a benchmark passage."""
    leaks = materialize(benchmark_leaks(docs, benchmark).select("doc_id").distinct(), "benchmark-leaks")
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)
