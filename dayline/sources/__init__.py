"""Reading input tables and raw files; writing result tables."""

from dayline.sources.tables import read_table, write_table

__all__ = ["read_table", "write_table"]
