"""Declared schemas, readers and writers."""

from tessera.sources.tables import SCHEMAS, conform_table, read_csv, read_table

__all__ = ["SCHEMAS", "conform_table", "read_csv", "read_table"]
