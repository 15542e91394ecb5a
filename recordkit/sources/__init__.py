"""Readers and writers: tables, line files, whole files and delimited text output."""
from recordkit.sources.sinks import delimited_lines, sink_delimited
from recordkit.sources.tables import read_table, table_path

__all__ = [
    "delimited_lines",
    "read_table",
    "sink_delimited",
    "table_path",
]
