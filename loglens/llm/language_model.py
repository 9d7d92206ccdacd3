"""Log-probabilities of whole texts: context-tree weighting, and a word baseline.

The model predicts a text byte by byte, each byte as eight binary decisions. For
every decision it knows the counts after the preceding zero to ``DEPTH`` bytes. Each
node of this context tree has a Krichevsky-Trofimov estimate, and context-tree
weighting mixes the estimates of all depths, by how well a node alone explains its
data against the nodes below it. Every context of the training texts has its node.
The byte 0xFF, which UTF-8 never uses, stands before and after each text.

The tree is a table that grows with the corpus and is never in one place. The texts
are dealt into chunks, and each chunk lists its distinct byte sequences once. Their
counts are summed over all chunks and weighed in parts: contexts that share their last
two bytes meet in one task, and only the sums for single preceding bytes, at most
65,280 rows, pass through the driver. Texts are scored by looking up the resulting
log-probability of each sequence. Up to ``BROADCAST_SEQUENCES`` of them (64 MB) travel to
the tasks that read the texts; more are joined to the chunks that hold them.

The baseline scores words by their smoothed frequency. At most ``FREQUENT`` of the most
frequent words travel to the tasks that read the texts; only the rest is joined, so no
common word gathers its occurrences in one task.

NULL texts are empty. Repeated rows are scored once each. Without training texts all
counts are zero: every byte then has probability 1/256, and the baseline is the
logarithm of 1.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.session import materialize

FREQUENT = 1 << 16
ADDED = 0.1
EDGE = 0xFF
DEPTH = 5
SHARED = 2
FLUSH_WORDS = 1_000_000
FLUSH_BYTES = 2_000_000
FLUSH_SEQUENCES = 1_000_000
BATCH_ROWS = 100_000
CHUNK_BYTES = 32_000_000
PART_SEQUENCES = 1_000_000
BROADCAST_SEQUENCES = 4_000_000


def encoded(text: str | None) -> bytes:
    """The bytes of a text with ``DEPTH`` edge bytes before and one after."""
    return bytes([EDGE] * DEPTH) + (text or "").encode() + bytes([EDGE])


def grams(texts: list[bytes]) -> np.ndarray:
    """``DEPTH`` preceding bytes and the byte itself as one number, for each byte of
    encoded texts, one text after another."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    out = np.zeros(len(data) - DEPTH, np.int64)
    for k in range(DEPTH + 1):
        out <<= 8
        out |= data[k:len(data) - DEPTH + k]
    starts = np.cumsum([len(text) for text in texts])[:-1] - DEPTH
    inside = np.ones(len(out), bool)
    inside[(starts[:, None] + np.arange(DEPTH)).ravel()] = False
    return out[inside]


def summed(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """(distinct keys, their place for each key, sum of each of ``values`` per distinct key)."""
    distinct, place = np.unique(keys, return_inverse=True)
    return distinct, place, *(np.bincount(place, v, len(distinct)) for v in values)


def chunked_texts(docs: DataFrame) -> DataFrame:
    """Texts in chunks, with what they consist of, from doc_id, row, text and held_out.

    Each row holds one of: a text (chunk, row, doc_id, text); a byte sequence of a
    chunk with its count in training texts (chunk, gram, n); a partial count of a
    training word (word, n). A chunk is named after the row of its first text.
    """
    schema = pa.schema([("chunk", pa.int64()), ("row", pa.int64()), ("doc_id", pa.int64()), ("text", pa.string()),
                        ("word", pa.binary()), ("gram", pa.int64()), ("n", pa.int64())])

    def rows(size: int, **columns: pa.Array) -> pa.RecordBatch:
        return pa.record_batch([columns.get(field.name, pa.nulls(size, field.type)) for field in schema], schema=schema)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: Counter[bytes] = Counter()
        waiting: dict[bool, list[bytes]] = {False: [], True: []}
        counted: list[tuple[np.ndarray, np.ndarray]] = []
        chunk, size, uncounted = None, 0, 0

        def word_counts() -> pa.RecordBatch:
            out = rows(len(words), word=pa.array(list(words), pa.binary()), n=pa.array(list(words.values()), pa.int64()))
            words.clear()
            return out

        def count_waiting() -> None:
            for held_out, found in waiting.items():
                if found:
                    keys, n = np.unique(grams(found), return_counts=True)
                    counted.append((keys, n * (not held_out)))
                    found.clear()
            if sum(len(keys) for keys, _ in counted) > FLUSH_SEQUENCES:
                merge_counted()

        def merge_counted() -> None:
            keys, _, n = summed(*map(np.concatenate, zip(*counted)))
            counted[:] = [(keys, n.astype(np.int64))]

        def chunk_counts() -> Iterator[pa.RecordBatch]:
            count_waiting()
            merge_counted()
            keys, n = counted.pop()
            for k in range(0, len(keys), BATCH_ROWS):
                part = keys[k:k + BATCH_ROWS]
                yield rows(len(part), chunk=pa.array(np.full(len(part), chunk)), gram=pa.array(part),
                           n=pa.array(n[k:k + BATCH_ROWS]))

        def texts(batch: pa.RecordBatch) -> pa.RecordBatch:
            return rows(len(batch), chunk=pa.array(np.full(len(batch), chunk, np.int64)), row=batch["row"],
                        doc_id=batch["doc_id"], text=batch["text"].cast(pa.string()))

        for batch in batches:
            first = 0
            for at, (row, text, held_out) in enumerate(zip(batch["row"], batch["text"], batch["held_out"])):
                text, held_out = text.as_py() or "", held_out.as_py()
                chunk = row.as_py() if chunk is None else chunk
                if not held_out:
                    words.update(text.encode().lower().split())
                waiting[held_out].append(encoded(text))
                size += len(waiting[held_out][-1])
                uncounted += len(waiting[held_out][-1])
                if len(words) > FLUSH_WORDS:
                    yield word_counts()
                if uncounted > FLUSH_BYTES:
                    count_waiting()
                    uncounted = 0
                if size > CHUNK_BYTES:
                    yield texts(batch.slice(first, at + 1 - first))
                    yield from chunk_counts()
                    first, chunk, size, uncounted = at + 1, None, 0, 0
            if first < len(batch):
                yield texts(batch.slice(first))
        if chunk is not None:
            yield from chunk_counts()
        yield word_counts()

    return docs.select("doc_id", "row", "text", "held_out").mapInArrow(
        split, "chunk bigint, row bigint, doc_id bigint, text string, word binary, gram bigint, n bigint")


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function from 0.5 on, by Stirling's series at x + 7."""
    z = x + 7
    series = (z - 0.5) * np.log(z) - z + 0.5 * math.log(2 * math.pi) + 1 / (12 * z) - 1 / (360 * z**3) + 1 / (1260 * z**5)
    return series - sum(np.log(x + k) for k in range(7))


def alone(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Krichevsky-Trofimov log-probability of a sequence with these counts."""
    out, some = np.zeros(zeros.shape), zeros + ones > 0
    a, b = zeros[some], ones[some]
    out[some] = log_gamma(a + 0.5) + log_gamma(b + 0.5) - log_gamma(a + b + 1) - math.log(math.pi)
    return out


def weighted(zeros: np.ndarray, ones: np.ndarray, below: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(log-probability, weight of the node's own estimate) of nodes, from the summed
    log-probabilities of the nodes ``below`` them."""
    own = alone(zeros, ones)
    mixed = np.logaddexp(own, below) - math.log(2)
    return mixed, np.exp(own - math.log(2) - mixed)


def estimate(zeros: np.ndarray, ones: np.ndarray, otherwise: np.ndarray | float) -> np.ndarray:
    """Probability of a one; ``otherwise`` where nothing was seen."""
    return np.where(zeros + ones > 0, (ones + 0.5) / (zeros + ones + 1), otherwise)


def decision_levels(gram: np.ndarray, n: np.ndarray, bit: int) -> list[tuple[np.ndarray, ...]]:
    """The nodes that decide one bit of the byte, from contexts of ``DEPTH`` bytes to
    ``SHARED`` bytes: per depth (keys, place of each longer node, zeros, ones,
    log-probability, weight). A key is the context followed by the bits before."""
    value = (gram >> (7 - bit)) & 1
    keys, zeros, ones, below = gram >> (8 - bit), n * (1 - value), n * value, None
    levels = []
    for depth in range(DEPTH, SHARED - 1, -1):
        keys = keys & ((1 << (8 * depth + bit)) - 1)
        if below is None:
            keys, place, zeros, ones = summed(keys, zeros, ones)
            below, weight = alone(zeros, ones), np.ones(len(keys))
        else:
            keys, place, zeros, ones, below = summed(keys, zeros, ones, below)
            below, weight = weighted(zeros, ones, below)
        levels.append((keys, place, zeros, ones, below, weight))
    return levels


def short_context(keys: np.ndarray, bit: int) -> tuple[np.ndarray, np.ndarray]:
    """(last preceding byte, number of the binary node from 1 to 255) of keys."""
    return (keys >> bit) & 255, (1 << bit) | (keys & ((1 << bit) - 1))


def short_context_sums(gram: np.ndarray, n: np.ndarray) -> list[np.ndarray]:
    """[last preceding byte, node, zeros, ones, log-probability] of the longest shared contexts."""
    found = []
    for bit in range(8):
        keys, _, zeros, ones, below, _ = decision_levels(gram, n, bit)[-1]
        found.append((*short_context(keys, bit), zeros, ones, below))
    return [np.concatenate(column) for column in zip(*found)]


def short_context_mix(byte: np.ndarray, node: np.ndarray, zeros: np.ndarray, ones: np.ndarray,
                      below: np.ndarray) -> np.ndarray:
    """What contexts of no and one byte add to each decision, by [.., last byte, node]:
    their weighted estimate, the weight left to longer contexts, and the estimate
    after one byte."""
    table = np.zeros((3, 256, 256))
    np.add.at(table, (slice(None), byte, node), np.stack([zeros, ones, below]))
    zeros, ones, below = table
    after_one, weight = weighted(zeros, ones, below)
    _, first = weighted(zeros.sum(axis=0), ones.sum(axis=0), after_one.sum(axis=0))
    without = estimate(zeros.sum(axis=0), ones.sum(axis=0), 0.5)
    own = estimate(zeros, ones, without)
    return np.stack([first * without + (1 - first) * weight * own, (1 - first) * (1 - weight), own])


def log_probabilities(gram: np.ndarray, n: np.ndarray, mix: np.ndarray) -> np.ndarray:
    """log10 probability of the last byte of each sequence after the others. All
    sequences that share ``SHARED`` preceding bytes have to be given together."""
    out = np.zeros(len(gram))
    for bit in range(8):
        levels = decision_levels(gram, n, bit)
        sure, left, own = mix[(slice(None), *short_context(levels[-1][0], bit))]
        for depth in range(len(levels) - 1, -1, -1):
            _, place, zeros, ones, _, weight = levels[depth]
            own = estimate(zeros, ones, own)
            sure, left = sure + left * weight * own, left * (1 - weight)
            sure, left, own = sure[place], left[place], own[place]
        one = np.clip(sure, 1e-9, 1 - 1e-9)
        out += np.log10(np.where((gram >> (7 - bit)) & 1, one, 1 - one))
    return out


def sequence_scores(counts: DataFrame) -> DataFrame:
    """(gram, log) for every byte sequence in (gram, n), one row each."""
    parts = 1 + counts.count() // PART_SEQUENCES
    together = counts.repartition(parts, F.shiftright("gram", 8).bitwiseAND(F.lit((1 << 8 * SHARED) - 1)))

    def whole(batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
        given = [(batch["gram"].to_numpy(), batch["n"].to_numpy()) for batch in batches]
        gram, n = map(np.concatenate, zip(*given)) if given else (np.array([], np.int64),) * 2
        return gram, n

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(short_context_sums(*whole(batches)), names=["byte", "node", "zeros", "ones", "below"])

    short = (together.mapInArrow(sums, "byte bigint, node bigint, zeros double, ones double, below double")
             .groupBy("byte", "node").agg(*[F.sum(name).alias(name) for name in ("zeros", "ones", "below")])).toArrow()
    mix = counts.sparkSession.sparkContext.broadcast(short_context_mix(*(column.to_numpy() for column in short.columns)))

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gram, n = whole(batches)
        yield pa.record_batch([gram, log_probabilities(gram, n, mix.value)], names=["gram", "log"])

    return together.mapInArrow(scores, "gram bigint, log double")


def chunk_scores(sequences: DataFrame, logs: DataFrame) -> DataFrame:
    """The log-probabilities (gram, log) of the sequences of each chunk (chunk, gram),
    as rows (of_chunk, grams, logs) of arrays in binary form, sorted by sequence."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []

        def packed() -> pa.RecordBatch:
            chunk, gram, log = (np.concatenate([batch[k].to_numpy() for batch in waiting]) for k in range(3))
            waiting.clear()
            order = np.lexsort((gram, chunk))
            chunk, gram, log = chunk[order], gram[order], log[order]
            starts = np.flatnonzero(np.append(True, chunk[1:] != chunk[:-1]))
            ends = np.append(starts[1:], len(chunk))
            return pa.record_batch([pa.array(chunk[starts]), *(
                pa.array([column[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary()) for column in (gram, log))],
                names=["of_chunk", "grams", "logs"])

        for batch in batches:
            if len(batch):
                waiting.append(batch)
            if sum(map(len, waiting)) > FLUSH_SEQUENCES:
                yield packed()
        if waiting:
            yield packed()

    return sequences.join(logs, "gram").select("chunk", "gram", "log").mapInArrow(
        pack, "of_chunk bigint, grams binary, logs binary")


def slots(sequence: np.ndarray, bits: int) -> np.ndarray:
    """A hash of ``bits`` bits of each sequence."""
    return ((sequence.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - bits)).view(np.int64)


def lookup_table(sequence: np.ndarray, log: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(sequences, their log-probabilities, first place of each hash), in the order of their hashes."""
    bits = max(1, len(sequence).bit_length())
    slot = slots(sequence, bits)
    order = np.argsort(slot, kind="stable")
    first = np.searchsorted(slot[order], np.arange(1 << bits)).astype(np.int32)
    return sequence[order], log[order], first


def looked_up(wanted: np.ndarray, sequence: np.ndarray, log: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The log-probability of each wanted sequence, all of which the table holds."""
    place = first[slots(wanted, len(first).bit_length() - 1)]
    missed = np.flatnonzero(sequence[place] != wanted)
    while len(missed):
        place[missed] += 1
        missed = missed[sequence[place[missed]] != wanted[missed]]
    return log[place]


def frequent_words(words: DataFrame) -> DataFrame:
    """The words (word, n) above the lowest power of two that at most ``FREQUENT`` reach."""
    power = F.floor(F.log2("n"))
    least, reached = 64, 0
    for row in sorted(words.groupBy(power.alias("power")).count().collect(), reverse=True):
        reached += row["count"]
        if reached > FREQUENT:
            break
        least = row["power"]
    return words.where(power >= least)


def is_held_out(doc_id: Column) -> Column:
    """One document in ten, by a checksum of its id, is never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 10 == 0, F.lit(False))


def text_scores(docs: DataFrame) -> DataFrame:
    """doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score and
    bits_per_byte, the code length under the byte model (a text's end counts as a byte)."""
    spark = docs.sparkSession
    numbered = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), "text",
                           is_held_out(F.col("doc_id")).alias("held_out"))
    parts = materialize(chunked_texts(numbered).where("row IS NULL"), "text-parts")
    words = materialize(parts.where("word IS NOT NULL").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    n_words, n_distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    ends = docs.where(~is_held_out(F.col("doc_id"))).count()
    tokens, distinct = n_words + ends, n_distinct + (1 if ends else 0)
    frequent = spark.sparkContext.broadcast(
        {bytes(row["word"]): math.log10(row["n"] + ADDED) for row in frequent_words(words).collect()})
    counts = materialize(parts.where("gram IS NOT NULL").groupBy("gram").agg(F.sum("n").alias("n")), "sequence-counts")
    logs = materialize(sequence_scores(counts), "sequence-scores")

    def score(texts: pa.Table, table: tuple[np.ndarray, np.ndarray, np.ndarray]) -> pa.Table:
        known = frequent.value
        columns: tuple[list, ...] = ([], [], [], [], [])
        waiting: list[bytes] = []
        scores = [np.array([], float)]

        def score_waiting() -> None:
            if waiting:
                starts = np.cumsum([0] + [len(text) - DEPTH for text in waiting[:-1]])
                scores.append(np.add.reduceat(looked_up(grams(waiting), *table), starts))
                waiting.clear()

        uncounted = 0
        for text in texts["text"]:
            text = text.as_py() or ""
            split = text.encode().lower().split()
            found = list(map(known.get, split))
            rare = [word for word, value in zip(split, found) if value is None]
            waiting.append(encoded(text))
            uncounted += len(waiting[-1])
            values = (len(split), len(split) - len(rare), sum(filter(None, found)), rare,
                      len(waiting[-1]) - DEPTH)
            for column, value in zip(columns, values):
                column.append(value)
            if uncounted > FLUSH_BYTES:
                score_waiting()
                uncounted = 0
        score_waiting()
        kinds = (pa.int64(), pa.int64(), pa.float64(), pa.list_(pa.binary()), pa.int64())
        return pa.table([texts["doc_id"], texts["row"], *map(pa.array, columns, kinds), pa.array(np.concatenate(scores))], names=[
            "doc_id", "row", "n_words", "n_frequent", "log_frequent", "rare", "n_bytes", "score"])

    columns = ("doc_id bigint, row bigint, n_words bigint, n_frequent bigint, log_frequent double, rare array<binary>, "
               "n_bytes bigint, score double")
    if logs.count() <= BROADCAST_SEQUENCES:
        table = logs.toArrow()
        model = spark.sparkContext.broadcast(lookup_table(table["gram"].to_numpy(), table["log"].to_numpy()))

        def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from score(pa.Table.from_batches([batch]), model.value).to_batches()

        scored = numbered.select("doc_id", "row", "text").mapInArrow(score_batches, columns)
    else:
        def score_chunk(texts: pa.Table, listed: pa.Table) -> pa.Table:
            sequence, log = (np.frombuffer(b"".join(listed[name].to_pylist()), kind)
                             for name, kind in (("grams", np.int64), ("logs", float)))
            return score(texts, lookup_table(sequence, log))

        chunks = materialize(chunked_texts(numbered).where("word IS NULL"), "text-chunks")
        listed = chunk_scores(chunks.where("gram IS NOT NULL").select("chunk", "gram"), logs)
        texts = chunks.where("row IS NOT NULL").select("chunk", "row", "doc_id", "text")
        scored = texts.groupBy("chunk").cogroup(listed.groupBy("of_chunk")).applyInArrow(score_chunk, columns)
    scored = materialize(scored, "text-scores")
    rare = (scored.select("row", F.explode("rare").alias("word")).join(words, "word").groupBy("row")
            .agg(F.count("*").alias("n_rare"), F.sum(F.log10(F.col("n") + ADDED) - math.log10(ADDED)).alias("log_rare")))
    unseen = (F.col("n_words") - F.col("n_frequent")) * math.log10(ADDED)
    end = math.log10(ends + ADDED) - math.log10(tokens + ADDED * (distinct + 1))
    logs = F.col("log_frequent") + unseen + F.coalesce("log_rare", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), (F.col("n_words") + 1).alias("n_tokens"),
        (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0)) + (1 if ends else 0)).alias("n_known"),
        F.lit(tokens).cast("bigint").alias("train_tokens"),
        (logs - F.col("n_words") * math.log10(tokens + ADDED * (distinct + 1)) + end).alias("base_score"), "score",
        (F.col("score") * -math.log2(10) / F.col("n_bytes")).alias("bits_per_byte"))
