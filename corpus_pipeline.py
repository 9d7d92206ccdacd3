"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, folder of tables) and returns a DataFrame; its
rows are written as Parquet and read again as the next stage's documents. All
stages but the last return the columns of the documents they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loglens.llm import decontamination, packing, quality_rules, secrets, simhash
from loglens.session import materialize
from loglens.sources.tables import read_table


def quality_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents far outside what is usual for their language and source."""
    return quality_rules.keep_good_documents(docs)


def deduplication_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.keep_one_per_group(docs)


def decontamination_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return decontamination.drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def secrets_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials in the texts."""
    return secrets.redact_secrets(docs)


def packing_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize the documents and place their pieces in training sequences."""
    return packing.packed_documents(docs)


STAGES = [
    ("quality_rules", quality_stage),
    ("near_duplicates", deduplication_stage),
    ("decontamination", decontamination_stage),
    ("secrets", secrets_stage),
    ("packing", packing_stage),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), f"stage-{name}")
    return docs
