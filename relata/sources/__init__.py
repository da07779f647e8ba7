"""Reading and writing stored tables."""

from relata.sources.tables import path_exists, read_back, read_table, table_path, write_table

__all__ = ["path_exists", "read_back", "read_table", "table_path", "write_table"]
