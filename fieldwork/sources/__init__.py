"""Readers: stored tables, text lines, whole files, delimited text, CSV, JSON, JDBC."""

from fieldwork.sources.tables import read_table
from fieldwork.sources.text import read_lines, read_whole_files
from fieldwork.sources.delimited import (
    bind_by_position,
    bind_schema,
    drop_first_line_copies,
    drop_header_rows,
    read_csv,
    read_delimited,
    read_json,
    split_fields,
)

__all__ = [
    "read_table", "read_lines", "read_whole_files", "bind_by_position", "bind_schema",
    "drop_first_line_copies", "drop_header_rows", "read_csv", "read_delimited",
    "read_json", "split_fields",
]
