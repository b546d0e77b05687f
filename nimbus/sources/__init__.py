"""Readers for the input tables and files, and writers for results."""

from nimbus.sources.tables import TABLE_SCHEMAS, read_table
from nimbus.sources.files import (
    read_attribute_csv,
    read_wide_csv_lines,
    read_zone_anchor_file,
)
from nimbus.sources.sinks import write_result

__all__ = [
    "TABLE_SCHEMAS",
    "read_attribute_csv",
    "read_table",
    "read_wide_csv_lines",
    "read_zone_anchor_file",
    "write_result",
]
