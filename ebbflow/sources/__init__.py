"""Table readers with declared schemas, and file sources."""

from ebbflow.sources.tables import SCHEMAS, read_table, stream_table

__all__ = ["SCHEMAS", "read_table", "stream_table"]
