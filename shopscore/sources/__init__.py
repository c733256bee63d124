"""Readers with declared schemas, writers and table maintenance."""

from shopscore.sources.tables import SCHEMAS, read_table, table_path

__all__ = ["SCHEMAS", "read_table", "table_path"]
