"""lakegate: lake ETL, data-quality and event-processing jobs written as Spark DataFrame programs.

Subpackages
-----------
sources    readers: CSV/Parquet scans, catalog tables, crawls, schema merging, file inventories
sinks      writers: Parquet, CSV, JSON records, typed table inserts, bulk loads, exports
functions  Column-expression helpers (JSON typing, text-to-number parsing, key decoding, time)
operators  DataFrame-to-DataFrame operators: transforms, quality rules, events, logs, history
streaming  Structured Streaming jobs: incremental loads, topic and queue processing, audits
plans      end-to-end jobs that read named tables and chain the operators
"""

__version__ = "0.1.0"
