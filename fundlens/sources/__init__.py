"""Readers and writers: Parquet tables, CSV exports, plain-text folders, models."""

from fundlens.sources.tables import read_table, table_path
from fundlens.sources.sinks import write_parquet

__all__ = ["read_table", "table_path", "write_parquet"]
