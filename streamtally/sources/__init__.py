"""Readers for the landed inputs: topic messages, broker messages, statuses,
device files and lookup files, as batch tables or as streams."""

from streamtally.sources.tables import (
    SCHEMAS,
    read_table,
    read_table_stream,
)

__all__ = ["SCHEMAS", "read_table", "read_table_stream"]
