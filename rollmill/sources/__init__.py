"""Raw inputs: table schemas, table readers and the partitioned sensor lake."""

from rollmill.sources.raw import RAW_SCHEMAS, read_raw, read_tables

__all__ = ["RAW_SCHEMAS", "read_raw", "read_tables"]
