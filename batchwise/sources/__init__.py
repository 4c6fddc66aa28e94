"""Readers and writers: declared schemas, table scans, file sinks and JDBC."""

from batchwise.sources.schemas import SCHEMAS
from batchwise.sources.tables import read_table

__all__ = ["SCHEMAS", "read_table"]
