"""Writers: Parquet, CSV and JSON records; typed table inserts, bulk loads and exports."""

from lakegate.sinks.tables import BadLoadError, copy_into, create_typed_table, table_insert, unload, validate_load
from lakegate.sinks.writers import csv_sink, json_records_sink, parquet_sink, report_sink

__all__ = [
    "BadLoadError",
    "copy_into",
    "create_typed_table",
    "csv_sink",
    "json_records_sink",
    "parquet_sink",
    "report_sink",
    "table_insert",
    "unload",
    "validate_load",
]
