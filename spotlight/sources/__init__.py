"""Readers with declared schemas and the table sinks the jobs write to."""

from spotlight.sources.tables import SCHEMAS, read_table

__all__ = ["SCHEMAS", "read_table"]
