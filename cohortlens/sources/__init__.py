"""Table schemas, readers and writers."""

from cohortlens.sources.schemas import SCHEMAS
from cohortlens.sources.tables import Tables, build_or_reuse, discard, read_latest, read_table, store, write_table

__all__ = ["SCHEMAS", "Tables", "read_table", "write_table", "build_or_reuse", "read_latest", "store", "discard"]
