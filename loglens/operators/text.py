"""Word tokenization of free-text rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions.text import TOKEN_SEPARATORS, word_of_token


def tokenize(df: DataFrame, column: str = "text", keep: list[str] | None = None) -> DataFrame:
    """One row per token of ``column`` with its word, plus the ``keep`` columns.

    NULL, empty and white-space-only texts give no rows; a token occurring
    twice gives two rows; '' words (all-punctuation tokens) are kept.
    """
    keep = list(keep or [])
    tokens = (df.select(*keep, F.explode(F.split(F.col(column), TOKEN_SEPARATORS)).alias("_token"))
              .where(F.col("_token") != ""))
    return tokens.select(*keep, word_of_token(F.col("_token")).alias("word"))
