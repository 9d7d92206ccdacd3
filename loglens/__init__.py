"""loglens: batch and streaming analytics over web access logs, a host-to-country
lookup, user records with raw message lines, and free text, written as plain
Spark DataFrame jobs.

Layout:

- ``loglens.functions``: column expressions (log-line parsing, message parsing,
  word extraction, UTC calendar arithmetic).
- ``loglens.sources``: table and text-file loading, tab-separated export.
- ``loglens.operators``: reusable DataFrame-to-DataFrame operators (parsing,
  lookup joins, grouped counts, ordering, unions, sessions).
- ``loglens.plans``: the reports and analyses built from the operators.
- ``loglens.streaming``: Structured Streaming versions of the counting jobs.
- ``loglens.jobs``: every job as ``job(spark, folder)`` over a folder of tables.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "jobs"]
