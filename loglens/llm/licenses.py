"""Licence notices inside texts, found by their rarest words.

Each notice is a template: a label and the words that must stand next to each
other. A first pass counts in how many documents each template word occurs. The
rarest words of every template then form a positional index: a document is
searched for those words only, each occurrence says where its template would have
to start, and only starts on which all rare words of a template agree are checked
word by word. Everything happens inside the row, so no text is shuffled.

Words are runs of ASCII letters, ASCII digits and non-ASCII characters; only A-Z
are lower-cased. A NULL text is empty and has no notice. Repeated rows are scanned
once each.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
RARE_WORDS = 2

# The notices that every report counts.
BASE = [
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
]

# Further notices, by the phrase that each licence asks to be kept.
FURTHER = [
    ("agpl-3", "gnu affero general public license"),
    ("apache-2", "spdx license identifier apache 2 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("cc-by", "creative commons attribution"),
    ("cc0", "creative commons zero"),
    ("gpl-2", "gnu general public license version 2"),
    ("gpl-3", "gnu general public license version 3"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose"),
    ("lgpl", "gnu lesser general public license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy"),
    ("mit", "spdx license identifier mit"),
    ("mpl-2", "mozilla public license version 2 0"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
]

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_column(text: Column) -> Column:
    """The text's words in order."""
    return F.regexp_extract_all(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), F.lit(WORD), F.lit(0))


def word_weights(texts: DataFrame, vocabulary: list[str]) -> dict[str, float]:
    """Inverse document frequency of each vocabulary word over rows of ``words``."""
    known = F.array_intersect("words", F.array(*map(F.lit, vocabulary)))
    found = {row["word"]: row["count"] for row in
             texts.select(F.explode(known).alias("word")).groupBy("word").count().collect()}
    total = texts.count()
    return {word: math.log((total + 1) / (found.get(word, 0) + 1)) for word in vocabulary}


def rare_places(phrase: str, weights: dict[str, float]) -> list[tuple[str, int]]:
    """The phrase's words of highest weight, each with its place in the phrase."""
    words = phrase.split()
    rarest = sorted(set(words), key=lambda word: (-weights[word], word))[:RARE_WORDS]
    return [(word, words.index(word)) for word in rarest]


def _starts(phrase: str, rare: list[tuple[str, int]]) -> Column:
    """Where the phrase begins: starts on which its rare words agree, checked whole."""
    def implied(word: str, place: int) -> Column:
        return F.transform(F.filter("rare", lambda hit: hit.word == word), lambda hit: hit.at - place)

    agreed = reduce(F.array_intersect, [implied(word, place) for word, place in rare])
    wanted = F.array(*map(F.lit, phrase.split()))
    return F.filter(agreed, lambda at: (at >= 0) & (F.slice("words", F.greatest(at, F.lit(0)) + 1, len(phrase.split())) == wanted))


def license_notices(docs: DataFrame) -> DataFrame:
    """Per document: number of words, places of the base notices (count, first and
    last), their labels, all labels, and a score. The score is 1 with a confirmed
    notice, else half the share of a template's rare words that occur."""
    texts = docs.select("doc_id", words_column(F.col("text")).alias("words"))
    templates = BASE + FURTHER
    weights = word_weights(texts, sorted({word for _, phrase in templates for word in phrase.split()}))
    rare = [rare_places(phrase, weights) for _, phrase in templates]
    indexed = sorted({word for words in rare for word, _ in words})
    hits = F.filter(F.transform("words", lambda word, at: F.when(word.isin(indexed), F.struct(word.alias("word"), at.alias("at")))),
                    lambda hit: hit.isNotNull())
    found = texts.withColumn("rare", hits).select(
        "doc_id", F.size("words").cast("bigint").alias("n_words"), F.transform("rare", lambda hit: hit.word).alias("rare"),
        F.array(*[_starts(phrase, places) for (_, phrase), places in zip(templates, rare)]).alias("starts"))

    def labels(last: int) -> Column:
        named = F.array(*[F.when(F.size(F.col("starts")[k]) > 0, label) for k, (label, _) in enumerate(templates[:last])])
        return F.array_join(F.array_sort(F.array_distinct(F.array_compact(named))), ",")

    base = F.flatten(F.slice("starts", 1, len(BASE)))
    present = F.greatest(*[sum((F.array_contains("rare", word).cast("double") for word, _ in places), F.lit(0.0)) / len(places)
                           for places in rare])
    return found.select(
        "doc_id", "n_words", F.size(base).cast("bigint").alias("n_base"),
        F.array_min(base).cast("bigint").alias("first_word"), F.array_max(base).cast("bigint").alias("last_word"),
        labels(len(BASE)).alias("base_labels"), labels(len(templates)).alias("labels"),
        F.when(F.exists("starts", lambda s: F.size(s) > 0), 1.0).otherwise(0.5 * present).alias("score"))
