"""Templates of the log lines that don't parse: their fixed pieces, with the rest left open."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.operators.logs import malformed_log_lines
from loglens.plans.traffic import PARSED_LOG_SQL
from loglens.session import materialize

LEAST_LINES = 3
#: A fixed piece stands in at least one of this many malformed lines.
ONE_LINE_IN = 50
OPEN = "<*>"


def malformed_line_templates(log: DataFrame, least_lines: int = LEAST_LINES, one_line_in: int = ONE_LINE_IN) -> DataFrame:
    """(template, lines, first_line_id) of the malformed lines.

    A line is cut at every space. A piece is fixed if enough lines of as many pieces have
    the same one in the same place; any other reads ``<*>``. NULL lines have the template NULL.
    Pieces are counted before anything is joined, and few can be frequent, so a piece
    that most lines share gathers in no task.
    """
    bad = materialize(malformed_log_lines(log).select("line_id", "line"), "malformed-lines")
    total = bad.count()
    pieces = bad.where("line IS NOT NULL").select("line_id", F.split("line", " ").alias("pieces")).select(
        "line_id", F.size("pieces").alias("size"), F.posexplode("pieces").alias("place", "piece"))
    fixed = pieces.groupBy("size", "place", "piece").agg(F.count(F.lit(1)).alias("n")).where(
        (F.col("n") >= least_lines) & (F.col("n") * one_line_in >= total)).drop("n").withColumn("fixed", F.lit(True))
    text = F.when(F.col("fixed"), F.col("piece")).otherwise(OPEN)
    by_line = (pieces.join(materialize(fixed, "fixed-pieces"), ["size", "place", "piece"], "left").groupBy("line_id")
               .agg(F.array_sort(F.collect_list(F.struct("place", text.alias("text")))).alias("parts")))
    templates = by_line.select("line_id", F.array_join("parts.text", " ").alias("template")).union(
        bad.where("line IS NULL").select("line_id", F.lit(None).cast("string")))
    return templates.groupBy("template").agg(F.count(F.lit(1)).alias("lines"), F.min("line_id").alias("first_line_id"))


MALFORMED_LINE_TEMPLATES_SQL = f"""
WITH {PARSED_LOG_SQL},
bad AS (SELECT DISTINCT line_id, line FROM access_log WHERE line_id NOT IN (SELECT line_id FROM parsed_log)),
split AS (SELECT line_id, string_split(line, ' ') AS parts FROM bad WHERE line IS NOT NULL),
pieces AS (SELECT line_id, len(parts) AS size, unnest(range(1, len(parts) + 1)) AS place, unnest(parts) AS piece FROM split),
fixed AS (SELECT size, place, piece, true AS fixed FROM pieces GROUP BY ALL
          HAVING count(*) >= 3 AND 50 * count(*) >= (SELECT count(*) FROM bad)),
lines AS (SELECT line_id, string_agg(CASE WHEN fixed THEN piece ELSE '<*>' END, ' ' ORDER BY place) AS template
          FROM pieces LEFT JOIN fixed USING (size, place, piece) GROUP BY line_id
          UNION ALL SELECT line_id, NULL FROM bad WHERE line IS NULL)
SELECT template, count(*)::BIGINT AS lines, min(line_id) AS first_line_id FROM lines GROUP BY template
"""
