"""The jobs over a folder of Parquet tables, each taking (spark, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm import (decontamination, language_model, licenses, packing, quality_classifier, quality_rules,
                         repetition, secrets, simhash, topk_search, url_filter, whitening)
from loglens.sources.tables import read_table


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score between 0 and 1 for every document, learned from labels."""
    return quality_classifier.quality_scores(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in every document."""
    return licenses.license_notices(read_table(spark, folder, "documents"))


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document under a byte model and a word baseline."""
    return language_model.text_scores(read_table(spark, folder, "documents"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document."""
    return secrets.document_secrets(read_table(spark, folder, "documents"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark passage, with the items found."""
    return decontamination.contaminated_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    return quality_rules.document_quality(read_table(spark, folder, "documents"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where the pieces of every document stand in training sequences."""
    return packing.packed_documents(read_table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates that every document belongs to."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the URL of every page is accepted."""
    return url_filter.judged_urls(read_table(spark, folder, "pages"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding along the sixteen whitened directions of greatest variance."""
    return whitening.whitened_vectors(read_table(spark, folder, "embeddings"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten embeddings closest to every hundredth one."""
    return topk_search.nearest(read_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def periodic_runs(spark: SparkSession, folder: str) -> DataFrame:
    """The periodic runs of every document, in figures."""
    return repetition.run_digests(repetition.periodic_runs(read_table(spark, folder, "documents")))
