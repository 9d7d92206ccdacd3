"""Plain statistics of a whole text, as one struct column.

Words are runs of characters other than ASCII white space. A NULL text counts
as an empty one, and every statistic of an empty text is zero.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
UPPER_CASE = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
DIGITS = b"0123456789"
PUNCTUATION = b"!\"'(),-./:;?[]_{}~"
WINDOW = 8

FIELDS = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words",
          "n_distinct_words", "n_upper", "n_digits", "n_punctuation"]


def repeated_words(words: list[bytes]) -> int:
    """Words inside ``WINDOW``-word windows that occur twice or more.

    Windows get exact numbers by doubling: equal pairs of words share a number,
    then equal pairs of pairs, then equal pairs of those.
    """
    if len(words) <= WINDOW:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    span = 1
    while span < WINDOW:
        pairs = ids[:-span] * (int(ids.max()) + 1) + ids[span:]
        ids = np.unique(pairs, return_inverse=True)[1]
        span *= 2
    repeated = np.bincount(ids)[ids] > 1
    covered = np.zeros(len(words), bool)
    for k in range(WINDOW):
        covered[k:k + len(repeated)] |= repeated
    return int(covered.sum())


def measure(text: str | None) -> tuple[int, ...]:
    """The statistics named in ``FIELDS``."""
    if not text:
        return (0,) * len(FIELDS)
    data = text.encode()
    words = data.split()
    lines = Counter(line for line in data.split(b"\n") if line.strip())
    return (
        len(words),
        len(text) - sum(map(text.count, WHITE_SPACE)),
        sum(map(text.count, SYMBOLS)),
        lines.total(),
        lines.total() - len(lines),
        repeated_words(words),
        len(set(words)),
        len(data) - len(data.translate(None, UPPER_CASE)),
        len(data) - len(data.translate(None, DIGITS)),
        len(data) - len(data.translate(None, PUNCTUATION)),
    )


def text_statistics(text: Column) -> Column:
    """A struct of ``FIELDS`` (long) for each text. It is declared nondeterministic so
    that a filter on it is not moved below it, which would measure each text twice."""

    @F.arrow_udf("struct<" + ",".join(f"{name}:bigint" for name in FIELDS) + ">")
    def statistics(texts: pa.Array) -> pa.Array:
        rows = [measure(text.as_py()) for text in texts]
        columns = np.array(rows, np.int64).reshape(-1, len(FIELDS)).T
        return pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(c)) for c in columns], names=FIELDS)

    return statistics.asNondeterministic()(text)
