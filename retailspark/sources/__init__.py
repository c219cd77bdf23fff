"""Declared input schemas and checked table loading."""

from retailspark.sources.tables import (
    SCHEMAS,
    TABLE_NAMES,
    Tables,
    load_table,
    load_tables,
    read_checked,
)

__all__ = ["SCHEMAS", "TABLE_NAMES", "Tables", "load_table", "load_tables", "read_checked"]
