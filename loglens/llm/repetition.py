"""Stretches of text that repeat with a fixed period, such as looped output or
boilerplate pasted over and over.

A run is a stretch of consecutive words with smallest period p (words p apart are
equal) that holds at least ``LEAST_REPEATS`` periods and ``LEAST_WORDS`` words and that
no neighbouring word extends. Each word of a run therefore stands in it at least
``LEAST_REPEATS`` times. So a word found less often in a segment cannot be part of
a run there and splits the segment; the pieces are counted anew until nothing
splits any more. Only the segments left are scanned for equal words at each lag.

Words are runs of characters other than ASCII white space; case matters. A NULL,
empty or blank text has no runs. Every row is judged by itself, so repeated rows
give repeated results, and of other columns only ``doc_id`` is kept.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST_REPEATS = 4
LEAST_WORDS = 6

RESULT = "struct<runs:array<struct<start:bigint,length:bigint,period:bigint>>,collapsed:string>"
RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def repetitive_segments(words: np.ndarray) -> list[tuple[int, int]]:
    """(start, end) of the longest stretches in which every word occurs at least
    ``LEAST_REPEATS`` times; ``words`` holds a number for each word."""
    place, segment, found = np.arange(len(words)), np.zeros(len(words), np.int64), []
    while len(place):
        _, kinds, counts = np.unique(segment * len(words) + words[place], return_inverse=True, return_counts=True)
        frequent = counts[kinds] >= LEAST_REPEATS
        whole = np.bincount(segment, ~frequent)[segment] == 0
        edges = np.flatnonzero(np.diff(segment[whole], prepend=-1, append=-1))
        found += [(int(place[whole][a]), int(place[whole][b - 1]) + 1) for a, b in zip(edges, edges[1:])]
        place = place[frequent & ~whole]
        segment = np.cumsum(np.diff(place, prepend=-2) != 1) - 1
        if len(place):
            long_enough = np.bincount(segment)[segment] >= LEAST_WORDS
            place, segment = place[long_enough], segment[long_enough]
    return sorted(s for s in found if s[1] - s[0] >= LEAST_WORDS)


def equal_words(a: np.ndarray, b: np.ndarray) -> int:
    """How many words at the start of ``a`` equal those of ``b``."""
    at, step, size = 0, 64, min(len(a), len(b))
    while at < size:
        differ = a[at:min(at + step, size)] != b[at:min(at + step, size)]
        first = int(differ.argmax())
        if differ[first]:
            return at + first
        at, step = at + len(differ), 2 * step
    return size


def segment_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs.

    A run of period p has equal words p apart over more than
    ``LEAST_REPEATS - 1`` periods, so it shows at every p-th word: a lag p needs
    len(words) / p comparisons, and only hits are followed word by word. A run
    also repeats at the multiples of its period; there it is known already.
    """
    size, found, known = len(words), [], defaultdict(list)
    for lag in range(1, size // LEAST_REPEATS + 1):
        sampled = words[::lag]
        same = sampled[1:] == sampled[:-1]
        hits = same[:len(same) - LEAST_REPEATS + 2].copy()
        for k in range(1, LEAST_REPEATS - 1):
            hits &= same[k:k + len(hits)]
        starts = np.flatnonzero(hits) * lag
        for start, end, period in known.pop(lag, []):
            starts = starts[(starts < start) | (starts >= end - lag)]
            if LEAST_REPEATS * (lag + period) <= end - start:
                known[lag + period].append((start, end, period))
        while len(starts):
            at = int(starts[0])
            end = at + equal_words(words[at:], words[at + lag:]) + lag
            start = at - equal_words(words[:at][::-1], words[:at + lag][::-1])
            if end - start >= max(LEAST_WORDS, LEAST_REPEATS * lag):
                found.append((start, end - start, lag))
                if 2 * LEAST_REPEATS * lag <= end - start:
                    known[2 * lag].append((start, end, lag))
            starts = starts[starts >= max(end - lag, at + 1)]
    return found


def text_runs(text: str | None) -> tuple[list[tuple[int, int, int]], str]:
    """The runs of a text by start and period, and the text with only the first
    period of every run, its words joined by single spaces."""
    words = (text or "").encode().split()
    if len(words) < LEAST_WORDS:
        return [], b" ".join(words).decode()
    numbers = {word: k for k, word in enumerate(set(words))}
    ids = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
    runs = sorted(((start + a, length, period) for a, b in repetitive_segments(ids)
                   for start, length, period in segment_runs(ids[a:b])), key=lambda r: (r[0], r[2]))
    if runs:
        repeated = np.zeros(len(words) + 1, np.int64)
        for start, length, period in runs:
            repeated[start + period] += 1
            repeated[start + length] -= 1
        words = [words[k] for k in np.flatnonzero(np.cumsum(repeated[:-1]) == 0)]
    return runs, b" ".join(words).decode()


def runs_column(text: Column) -> Column:
    """A struct of ``runs`` (start, length, period) and the ``collapsed`` text."""

    @F.arrow_udf(RESULT)
    def runs_of(texts: pa.Array) -> pa.Array:
        found = [text_runs(text.as_py()) for text in texts]
        runs = pa.array([[{"start": s, "length": n, "period": p} for s, n, p in runs] for runs, _ in found], RUNS)
        return pa.StructArray.from_arrays([runs, pa.array([text for _, text in found], pa.string())], names=["runs", "collapsed"])

    return runs_of.asNondeterministic()(text)


def periodic_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, runs, collapsed) for every document: its runs, and its text with only
    the first period of each."""
    return docs.select("doc_id", runs_column(F.col("text")).alias("_found")).select("doc_id", "_found.*")


def run_digests(found: DataFrame) -> DataFrame:
    """``periodic_runs`` in figures: the number of runs, the longest one (the first
    of equally long ones; NULLs without any), and SHA-256 digests of the list of
    runs and of the collapsed text."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("shorter"))))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return found.select("doc_id", F.size("runs").cast("bigint").alias("n_runs"), longest.alias("_longest"),
                        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")).select(
        "doc_id", "n_runs", (-F.col("_longest.before")).alias("start"), "_longest.length",
        (-F.col("_longest.shorter")).alias("period"),
        F.floor(1000 * F.col("_longest.length") / -F.col("_longest.shorter")).alias("exponent_milli"),
        "runs_sha256", "collapsed_sha256")
