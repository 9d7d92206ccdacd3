"""Command line: run one report or job and write it as tab-separated text.

    python -m loglens REPORT OUTPUT --log PATH --lookup PATH
    python -m loglens REPORT OUTPUT --tables FOLDER

REPORT is matched without regard to letter case, underscores or hyphens, so
``RequestsPerCountry``, ``requests-per-country`` and ``requests_per_country``
are the same. The five reports read raw inputs: log and message files as
lines, lookup and user files as ``key,value`` lines. With ``--tables`` any job
of ``loglens.jobs`` reads a folder of Parquet tables instead. The output
folder must not exist; the job fails rather than overwrite it.
"""

from __future__ import annotations

import argparse
import re
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens import jobs
from loglens.plans import reports, stores
from loglens.session import build_session, scratch_folder
from loglens.sources.files import read_key_value, read_lines
from loglens.sources.sinks import write_report

# Other names the five reports answer to.
ALIASES = {
    "requestcountpercountry": "requests_per_country",
    "countryurlcount": "urls_per_country",
    "accesslog": "requests_per_host",
}


def normalize(name: str) -> str:
    return re.sub(r"[^a-z0-9]", "", name.lower())


def job_names() -> dict[str, str]:
    names = {normalize(n): n for n in dir(jobs) if not n.startswith("_") and callable(getattr(jobs, n))
             and getattr(getattr(jobs, n), "__module__", "") == jobs.__name__}
    names.update(ALIASES)
    return names


def raw_log(spark: SparkSession, path: str) -> DataFrame:
    """Log lines of text files as log rows; every line is its own delivery."""
    return (spark.read.text(path)
            .select(F.monotonically_increasing_id().alias("line_id"),
                    F.col("_metadata.file_path").alias("log_file"),
                    F.lit(None).cast("timestamp").alias("ingested_at"),
                    F.col("value").alias("line")))


def raw_report(spark: SparkSession, name: str, args) -> DataFrame | None:
    """One of the five reports over raw text inputs; None for the URL report, which is
    written here, followed by the log lines it can't read."""
    if name in ("requests_per_country", "urls_per_country"):
        log = raw_log(spark, args.log)
        lookup = read_key_value(spark, args.lookup).select(F.col("key").alias("host"),
                                                            F.col("value").alias("country"))
        if name == "urls_per_country":
            stored = scratch_folder(spark, "url-counts")
            stores.store_url_counts(log, stored)
            write_report(reports.urls_per_country(stores.read_url_counts(spark, stored), lookup), args.output)
            rejected = args.quarantine or args.output.rstrip("/") + "-quarantine"
            write_report(stores.read_url_rejects(spark, stored).select("line_id", "line"), rejected)
            return None
        return reports.requests_per_country(log, lookup)
    if name == "requests_per_host":
        return reports.requests_per_host(raw_log(spark, args.log))
    if name == "user_messages":
        users = read_key_value(spark, args.users).select(F.col("key").alias("user_id"),
                                                          F.col("value").alias("name"))
        lines = read_lines(spark, args.messages).select(F.monotonically_increasing_id().alias("line_id"), "line")
        return reports.user_messages(users, lines)
    if name == "word_count":
        return reports.word_count(read_lines(spark, args.text).select(F.col("line").alias("text")))
    raise SystemExit(f"{name} needs --tables")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="loglens", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("report")
    parser.add_argument("output")
    parser.add_argument("--tables", help="folder of Parquet tables")
    parser.add_argument("--log", help="access log text file(s) or folder")
    parser.add_argument("--lookup", help="host,country text file(s)")
    parser.add_argument("--users", help="user_id,name text file(s)")
    parser.add_argument("--messages", help="user_id,message text file(s)")
    parser.add_argument("--text", help="free text file(s)")
    parser.add_argument("--quarantine", help="where the URL report writes malformed log lines (default: OUTPUT-quarantine)")
    parser.add_argument("--master", help="Spark master, e.g. local[*]")
    parser.add_argument("--cluster", action="store_true",
                        help="use the large-cluster sizing of loglens.session.CLUSTER_CONF")
    args = parser.parse_args(argv)

    name = job_names().get(normalize(args.report))
    if name is None:
        parser.error(f"unknown report {args.report!r}")
    spark = build_session(args.master, cluster=args.cluster)
    if args.tables:
        result = getattr(jobs, name)(spark, args.tables)
    else:
        result = raw_report(spark, name, args)
    if result is not None:
        write_report(result, args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
