"""Expressions over a raw ``user_id,message`` line."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def message_fields(line: Column) -> Column:
    """Comma-separated fields of a line after all trailing commas are removed.

    A message line is kept only when this has exactly two elements, so
    ``7,hi,,`` is kept while ``7,``, ``7,a,b`` and ``7,,x`` are not. NULL for a
    NULL line; ``['']`` for an empty one.
    """
    return F.split(F.regexp_replace(line, r",+\z", ""), ",")
