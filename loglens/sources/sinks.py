"""Tab-separated text export.

Values are written verbatim: no header, quoting or escaping, NULL as ''. The
CSV writer is not used because it trims, quotes and escapes values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.operators.ordering import cluster_by_group
from loglens.session import materialize


def tab_joined(df: DataFrame, columns: list[str] | None = None) -> Column:
    """One text value per row: the columns cast to text, NULL as '', joined by tabs."""
    names = columns or df.columns
    return F.concat_ws("\t", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in names])


def write_report(df: DataFrame, path: str, columns: list[str] | None = None,
                 single_file: bool = False) -> None:
    """Write ``df`` as tab-separated lines to a new folder; fails if it exists.

    Rows keep the order of ``df`` within each file. ``single_file`` gathers the
    rows into one task and file, which is only sensible for small reports.
    """
    out = df.select(tab_joined(df, columns).alias("value"))
    if single_file:
        out = out.coalesce(1)
    out.write.mode("errorifexists").text(path)


GROUP_FOLDER_COLUMN = "label"
FOLDER_CHARS = 200
NO_FOLDER = "-"


def group_folder_name(group: Column) -> Column:
    """Folder value for a group label: 'x' plus the hex of its UTF-8 bytes
    ('n' for NULL). Any label, including '' and labels with commas, slashes or
    non-ASCII letters, maps to a distinct folder and back."""
    return F.coalesce(F.concat(F.lit("x"), F.hex(F.encode(group, "UTF-8"))), F.lit("n"))


def group_label_of(folder: Column) -> Column:
    """Inverse of ``group_folder_name``."""
    return F.when(folder != "n", F.decode(F.unhex(folder.substr(F.lit(2), F.length(folder))), "UTF-8"))


def write_grouped_report(df: DataFrame, group: str, columns: list[str], order: list[Column],
                         path: str) -> None:
    """Write ``columns`` as tab-separated lines, one folder per value of
    ``group`` (``label=<encoded>``), rows in ``order`` inside each folder. Names
    over ``FOLDER_CHARS`` go on in folders below (``label_1=...``), as file systems
    limit the length of each.

    The rows are range-sorted by (folder, order), so a large group is written
    by several consecutive tasks, each file in order; fails if ``path`` exists.
    They are stored first, since a range sort reads its input twice.
    """
    rows = materialize(df.withColumn("_folder", group_folder_name(F.col(group))), "grouped-report")
    longest = rows.agg(F.max(F.length("_folder"))).first()[0] or 1
    levels = {GROUP_FOLDER_COLUMN + (f"_{k}" if k else ""): F.substring("_folder", 1 + k * FOLDER_CHARS, FOLDER_CHARS)
              for k in range(-(-longest // FOLDER_CHARS))}
    out = rows.withColumns({"_line": tab_joined(df, columns)} | {
        name: F.when(part != "", part).otherwise(NO_FOLDER) for name, part in levels.items()})
    (out.orderBy(*levels, *order).select(*levels, "_line")
     .write.mode("errorifexists").partitionBy(*levels).text(path))


def read_grouped_report(spark, path: str, group: str) -> DataFrame:
    """Lines of a grouped report with the group label restored: (group, line)."""
    parts = F.regexp_extract_all(F.col("_metadata.file_path"), F.lit(rf"/{GROUP_FOLDER_COLUMN}(?:_[0-9]+)?=([^/]+)"), F.lit(1))
    lines = (spark.read.option("basePath", path).option("lineSep", "\n").text(path)
             .select(F.array_join(F.array_remove(parts, NO_FOLDER), "").alias("_folder"), F.col("value").alias("line")))
    return lines.select(group_label_of(F.col("_folder")).alias(group), "line")


def write_clustered_report(df: DataFrame, group: str, item: str, count: str, n: int, path: str) -> None:
    """Write ``group TAB item TAB count`` lines as ``n`` files (part numbers
    0..n-1), each group wholly in one file, each file in group-then-count
    order. A whole group is written by one task, by design of the layout."""
    laid_out = cluster_by_group(df.select(group, item, count), group, item, count, n)
    laid_out.select(tab_joined(laid_out, [group, item, count]).alias("value")).write.mode(
        "errorifexists").text(path)


def read_clustered_report(spark, path: str, group: str, item: str, count: str) -> DataFrame:
    """Rows of a clustered report with the number of the file holding each.
    The item is everything between the first and the last tab."""
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.regexp_extract(F.col("_metadata.file_name"), r"^part-0*([0-9]+)", 1).cast("int").alias("file"),
        F.col("value").alias("line"))
    first = F.substring_index(F.col("line"), "\t", 1)
    last = F.substring_index(F.col("line"), "\t", -1)
    middle = F.col("line").substr(F.length(first) + 2, F.length("line") - F.length(first) - F.length(last) - 2)
    return lines.select("file", first.alias(group), middle.alias(item), last.cast("bigint").alias(count))
