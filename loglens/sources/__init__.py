"""Inputs (Parquet tables, text and key/value files) and text outputs."""

from loglens.sources.files import read_key_value, read_lines, split_key_value
from loglens.sources.sinks import read_grouped_report, tab_joined, write_grouped_report, write_report
from loglens.sources import tables

__all__ = ["read_key_value", "read_lines", "split_key_value", "tab_joined", "write_report",
           "write_grouped_report", "read_grouped_report", "tables"]
