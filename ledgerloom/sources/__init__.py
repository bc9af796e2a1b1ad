"""Typed readers for the ledger and shop tables, batch and streaming."""

from ledgerloom.sources.tables import (
    add_column,
    apply_defaults,
    read_table,
    read_tables,
    stream_table,
    table_folders,
    table_path,
)

__all__ = ["add_column", "apply_defaults", "read_table", "read_tables", "stream_table", "table_folders", "table_path"]
