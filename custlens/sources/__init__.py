"""Reading raw extracts and writing layered outputs."""

from custlens.sources.raw import (
    RAW_COLUMNS,
    TABLE_NAMES,
    raw_path,
    raw_schema,
    read_raw_csv,
    read_raw_table,
    read_raw_tables,
    write_raw_csv,
)
from custlens.sources.lake import publish_table, read_layer_table, write_snapshot

__all__ = [
    "RAW_COLUMNS",
    "TABLE_NAMES",
    "publish_table",
    "raw_path",
    "raw_schema",
    "read_layer_table",
    "read_raw_csv",
    "read_raw_table",
    "read_raw_tables",
    "write_raw_csv",
    "write_snapshot",
]
