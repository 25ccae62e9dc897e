"""Readers and writers: declared schemas, Parquet and CSV tables, JSON lines."""

from tessera.sources.schemas import SCHEMAS
from tessera.sources.tables import read_csv, read_table, write_csv, write_json_lines, write_parquet

__all__ = ["SCHEMAS", "read_csv", "read_table", "write_csv", "write_json_lines", "write_parquet"]
