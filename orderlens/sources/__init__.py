"""Sources and sinks: declared schemas, table readers, registration, CSV reports."""

from orderlens.sources.schemas import ALL_TABLES, RAW_TABLES
from orderlens.sources.tables import (
    MissingInputError,
    conform,
    load_raw_tables,
    read_csv,
    read_table,
    read_tables,
    register_tables,
    write_csv_report,
)

__all__ = [
    "ALL_TABLES",
    "RAW_TABLES",
    "MissingInputError",
    "conform",
    "load_raw_tables",
    "read_csv",
    "read_table",
    "read_tables",
    "register_tables",
    "write_csv_report",
]
