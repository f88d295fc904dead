"""Readers: file scans, catalog tables, crawls, schema merging and object inventories."""

from lakegate.sources.catalog import (
    catalog_drift,
    catalog_scan,
    catalog_snapshot,
    combine_schemas,
    crawl_table,
    external_query,
    safe_identifier,
)
from lakegate.sources.files import csv_infer_scan, csv_scan, parquet_scan, read_table
from lakegate.sources.inventory import file_inventory

__all__ = [
    "catalog_drift",
    "catalog_scan",
    "catalog_snapshot",
    "combine_schemas",
    "crawl_table",
    "csv_infer_scan",
    "csv_scan",
    "external_query",
    "file_inventory",
    "parquet_scan",
    "read_table",
    "safe_identifier",
]
