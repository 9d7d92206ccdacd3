"""Word statistics of the free-text corpus (text_lines: line_id, source, text)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions.text import nonempty_word_array, word_array
from loglens.operators.text import tokenize
from loglens.session import materialize
from loglens.plans.reports import WORDS_SQL


def words_per_source(text: DataFrame) -> DataFrame:
    """Occurrences per (source, word)."""
    return (tokenize(text, "text", ["source"])
            .groupBy("source", "word").agg(F.count(F.lit(1)).alias("occurrences")))


WORDS_PER_SOURCE_SQL = f"""
WITH {WORDS_SQL}
SELECT source, word, count(*)::BIGINT AS occurrences FROM words GROUP BY source, word
"""


def bigram_counts(text: DataFrame) -> DataFrame:
    """Occurrences of adjacent word pairs within a line ('' words removed first)."""
    words = text.select(nonempty_word_array(F.col("text")).alias("w"))
    n = F.size("w")
    pairs = F.zip_with(F.slice("w", 1, F.greatest(n - 1, F.lit(0))),
                       F.slice("w", 2, F.greatest(n - 1, F.lit(0))),
                       lambda a, b: F.struct(a.alias("first_word"), b.alias("second_word")))
    return (words.select(F.explode(pairs).alias("p"))
            .groupBy("p.first_word", "p.second_word").agg(F.count(F.lit(1)).alias("occurrences")))


BIGRAM_COUNTS_SQL = r"""
WITH words AS (
  SELECT list_filter(
           list_transform(
             list_filter(regexp_split_to_array(text, '[ \t\n\r\f]+'), lambda t: t <> ''),
             lambda t: regexp_replace(t, '[^A-Za-z0-9_]', '', 'g')),
           lambda w: w <> '') AS w
  FROM text_lines WHERE text IS NOT NULL
),
pairs AS (
  SELECT unnest(list_transform(range(1, len(w)), lambda i: {'a': w[i], 'b': w[i + 1]})) AS p
  FROM words WHERE len(w) >= 2
)
SELECT p.a AS first_word, p.b AS second_word, count(*)::BIGINT AS occurrences FROM pairs GROUP BY 1, 2
"""


def word_document_frequency(text: DataFrame) -> DataFrame:
    """Per word: distinct sources and lines it occurs in, and its occurrences.

    A line_id is one row, so the row itself tells its distinct words: each word of
    a line counts as an occurrence, and each distinct one also as a line. Counted
    per (word, source) and then per word, so no distinct aggregate has to hold a
    frequent word's rows.
    """
    words = text.select("source", word_array(F.col("text")).alias("w"))
    counted = F.concat(
        F.transform("w", lambda w: F.struct(w.alias("word"), F.lit(1).alias("n"), F.lit(0).alias("line"))),
        F.transform(F.array_distinct("w"), lambda w: F.struct(w.alias("word"), F.lit(0).alias("n"), F.lit(1).alias("line"))))
    per_source = (words.select("source", F.explode(counted).alias("c")).groupBy("c.word", "source")
                  .agg(F.sum("c.line").alias("lines"), F.sum("c.n").alias("n")))
    return per_source.groupBy("word").agg(
        F.count(F.lit(1)).alias("sources"), F.sum("lines").cast("bigint").alias("lines"),
        F.sum("n").cast("bigint").alias("occurrences"))


WORD_DOCUMENT_FREQUENCY_SQL = f"""
WITH {WORDS_SQL}
SELECT word, count(DISTINCT source)::BIGINT AS sources, count(DISTINCT line_id)::BIGINT AS lines,
       count(*)::BIGINT AS occurrences
FROM words GROUP BY word
"""


def tfidf_top_words_per_source(text: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest tf-idf words of each source ('' excluded).

    tf = the word's share of the source's non-'' occurrences; idf =
    ln(S / df) with S the number of sources having a non-'' word and df the
    number of sources containing the word. Ranked by score descending, then
    word; the rank filter lets Spark cut each source to ``k`` rows before the
    final window. The per-(source, word) counts feed three branches, so they
    are written once to the shared checkpoint folder (an eager job).
    """
    counts = materialize(tokenize(text, "text", ["source"]).where(F.col("word") != "")
                         .groupBy("source", "word").agg(F.count(F.lit(1)).alias("n")), "source-word-counts")
    per_source = counts.groupBy("source").agg(F.sum("n").alias("total"))
    doc_freq = materialize(counts.groupBy("word").agg(F.count(F.lit(1)).alias("df")), "word-sources")
    sources = per_source.agg(F.count(F.lit(1)).cast("double")).scalar()
    scored = (counts.join(per_source, "source").join(doc_freq, "word")
              .select("source", "word",
                      ((F.col("n") / F.col("total")) * F.log(sources / F.col("df"))).alias("score")))
    ranking = Window.partitionBy("source").orderBy(F.col("score").desc(), F.col("word").asc())
    return (scored.withColumn("rank", F.row_number().over(ranking))
            .where(F.col("rank") <= k)
            .select("source", F.col("rank").cast("int"), "word", "score"))


TFIDF_TOP_WORDS_PER_SOURCE_SQL = f"""
WITH {WORDS_SQL},
counts AS (SELECT source, word, count(*) AS n FROM words WHERE word <> '' GROUP BY 1, 2),
totals AS (SELECT source, sum(n) AS total FROM counts GROUP BY source),
dfs AS (SELECT word, count(*) AS df FROM counts GROUP BY word),
s AS (SELECT count(*) AS s FROM totals),
scored AS (
  SELECT c.source, c.word, (c.n::DOUBLE / t.total) * ln(s.s::DOUBLE / d.df) AS score
  FROM counts c JOIN totals t USING (source) JOIN dfs d USING (word), s
)
SELECT source, rank::INTEGER AS rank, word, score FROM (
  SELECT *, row_number() OVER (PARTITION BY source ORDER BY score DESC, word) AS rank FROM scored
) WHERE rank <= 10
"""
