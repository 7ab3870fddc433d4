"""Readers for raw line files and tables; writers for text folders and catalog tables."""

from ledgerloom.sources.files import (
    fixed_width_fields,
    read_delimited,
    read_fixed_width,
    read_lenient,
    read_lines,
    read_quoted,
    read_text_files,
    split_lines,
)
from ledgerloom.sources.sinks import (
    read_delimited_folder,
    write_delimited,
    write_partitioned,
    write_quoted,
    write_text_files,
)
from ledgerloom.sources.tables import (
    load_external_table,
    load_table,
    overwrite_table,
    scan_table,
)

__all__ = [
    "fixed_width_fields", "load_external_table", "load_table", "overwrite_table",
    "read_delimited", "read_delimited_folder", "read_fixed_width", "read_lines",
    "read_lenient", "read_quoted", "read_text_files", "scan_table", "split_lines", "write_delimited",
    "write_partitioned", "write_quoted", "write_text_files",
]
