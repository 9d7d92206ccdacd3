"""Ranked phrase search over a stored positional index of the free text.

The index has two tables: ``sources`` with the number of words of each source, and
``postings``, which lists for each word and source where it stands. Postings are
partitioned by a hash of the word, so a search reads only the folders that its words
fall in, and the lists are cut at every ``LIST_WORDS`` words of the source, so no row
grows with the text. Words are compared in lower case without punctuation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.functions.text import nonempty_word_array
from loglens.session import materialize

FOLDERS = 64
LIST_WORDS = 100_000
BLOCK_LINES = 100_000
PHRASES = ["water", "of the", "it is", "the the"]


def _folder(word: str) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(FOLDERS)).cast("int")


def numbered_words(text: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """(source, line_id, position, word): the words of each source, numbered from 0 by
    line_id and place in the line. Words are summed by block of line_ids first, so a
    very long source is not put in order by one task."""
    lines = materialize(text.select(
        "source", "line_id", F.floor(F.col("line_id") / block_lines).alias("block"),
        F.transform(nonempty_word_array(F.col("text")), F.lower).alias("words")).where(F.size("words") > 0), "lines-of-words")
    earlier = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = materialize(lines.groupBy("source", "block").agg(F.sum(F.size("words")).alias("n")).select(
        F.col("source").alias("_source"), F.col("block").alias("_block"),
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("blocks_before")), "word-blocks")
    within = Window.partitionBy("source", "block").orderBy("line_id").rowsBetween(Window.unboundedPreceding, -1)
    placed = (lines.withColumn("before", F.coalesce(F.sum(F.size("words")).over(within), F.lit(0)))
              .join(blocks, F.col("source").eqNullSafe(F.col("_source")) & (F.col("block") == F.col("_block"))))
    return placed.select("source", "line_id", (F.col("blocks_before") + F.col("before")).alias("start"),
                         F.posexplode("words").alias("place", "word")).select(
        "source", "line_id", (F.col("start") + F.col("place")).alias("position"), "word")


def store_index(text: DataFrame, path: str) -> None:
    """Index ``text`` (source, line_id, text) in new folders below ``path``."""
    root = path.rstrip("/")
    words = materialize(numbered_words(text), "numbered-words")
    postings = words.groupBy("word", "source", F.floor(F.col("position") / LIST_WORDS).alias("part")).agg(
        F.collect_list(F.struct("position", "line_id")).alias("places"))
    postings.withColumn("folder", _folder("word")).repartition("folder", "word").write.partitionBy("folder").parquet(f"{root}/postings")
    words.groupBy("source").agg(F.count(F.lit(1)).alias("words")).write.parquet(f"{root}/sources")


def search_phrases(spark: SparkSession, path: str, phrases: list[str]) -> DataFrame:
    """The sources that contain each of ``phrases``, from the index at ``path`` alone: phrase,
    source, occurrences (they may overlap), first_line_id (where the first one begins) and
    score, a BM25 weight of the phrase in the source."""
    root = path.rstrip("/")
    asked = (spark.createDataFrame([(phrase,) for phrase in dict.fromkeys(phrases)], "phrase string")
             .withColumn("words", F.transform(nonempty_word_array(F.col("phrase")), F.lower)))
    terms = asked.select("phrase", F.size("words").alias("size"), F.posexplode("words").alias("place", "word")).withColumn("folder", _folder("word"))
    folders = [row[0] for row in terms.select("folder").distinct().collect()]
    postings = spark.read.parquet(f"{root}/postings").where(F.col("folder").isin(folders))
    # A phrase begins wherever all of its words stand at their distance from that place.
    starts = (postings.join(terms.drop("folder"), "word").select("phrase", "size", "source", "place", F.explode("places").alias("at"))
              .groupBy("phrase", "size", "source", (F.col("at.position") - F.col("place")).alias("start"))
              .agg(F.count(F.lit(1)).alias("n"), F.min("at.line_id").alias("line_id")).where(F.col("n") == F.col("size")))
    found = materialize(starts.groupBy("phrase", "source").agg(
        F.count(F.lit(1)).alias("occurrences"), F.min_by("line_id", "start").alias("first_line_id")), "phrases-found")
    sources = spark.read.parquet(f"{root}/sources").select(F.col("source").alias("_source"), "words")
    all_sources, mean_words = sources.agg(F.count(F.lit(1)), F.avg("words")).first()
    holding = found.groupBy("phrase").agg(F.count(F.lit(1)).alias("holding"))
    rarity = F.log(1 + (all_sources - F.col("holding") + 0.5) / (F.col("holding") + 0.5))
    weight = 2.2 * F.col("occurrences") / (F.col("occurrences") + 0.3 + 0.9 * F.col("words") / F.lit(mean_words))
    return (found.join(holding, "phrase").join(sources, F.col("source").eqNullSafe(F.col("_source")))
            .select("phrase", "source", "occurrences", "first_line_id", (rarity * weight).alias("score")))

