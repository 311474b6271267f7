"""Typed readers for the input tables and raw text sources."""

from opslens.sources.tables import SCHEMAS, read_table, stream_table

__all__ = ["SCHEMAS", "read_table", "stream_table"]
