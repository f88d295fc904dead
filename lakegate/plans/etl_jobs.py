"""Batch lake ETL jobs: bronze to silver, remapping, cleansing, samples and warehouse tables."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakegate.functions.text import parse_decimal_text, parse_integer_text
from lakegate.operators import transforms as P
from lakegate.session import run_folder
from lakegate.sinks import tables as K
from lakegate.sinks.writers import csv_sink, json_records_sink, parquet_sink
from lakegate.sources import catalog as S
from lakegate.sources.files import read_table

# ---------------------------------------------------------------------------------------------
# Bronze to silver
# ---------------------------------------------------------------------------------------------


def bronze_to_silver_reload(spark: SparkSession, database: str, table: str, silver: str) -> DataFrame:
    """Reload every landed file through the catalog table and overwrite the silver Parquet copy.

    Replacing ``silver`` is this job's purpose: earlier runs' files there are removed.
    """
    spark.catalog.refreshTable(f"{S.safe_identifier(database)}.{S.safe_identifier(table)}")
    df = S.catalog_scan(spark, database, table)
    parquet_sink(df, silver, mode="overwrite")
    return spark.read.parquet(silver)


# ---------------------------------------------------------------------------------------------
# Remapping
# ---------------------------------------------------------------------------------------------

TIMESTAMP_TEXT = r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}Z?)?$"


def parse_text_as(text: Column, target_type: str) -> Column:
    """Convert landed text to ``target_type``; anything that is not a plain value gives null.

    Integers and decimals allow surrounding spaces but no exponent, separators or NaN;
    timestamps accept ``yyyy-mm-dd`` optionally followed by ``T`` or a space, ``HH:mm:ss``
    and a trailing ``Z`` (all UTC). Other types use ``try_cast``.
    """
    t = target_type.lower()
    if t in ("tinyint", "smallint", "int", "integer", "bigint"):
        return parse_integer_text(text, "int" if t == "integer" else t)
    if t.startswith("decimal") or t in ("double", "float"):
        return parse_decimal_text(text, t)
    if t == "timestamp":
        plain = F.regexp_replace(F.regexp_replace(text, "T", " "), "Z$", "")
        return F.when(text.rlike(TIMESTAMP_TEXT), plain.try_cast("timestamp"))
    if t == "string":
        return text
    return text.try_cast(t)


def apply_text_mapping(df: DataFrame, mapping: Sequence[tuple[str, str, str, str]]) -> DataFrame:
    """Like :func:`lakegate.operators.transforms.apply_mapping`, parsing text sources strictly."""
    cols = []
    for src, src_type, dst, dst_type in mapping:
        c = F.col(f"`{src}`")
        cols.append((parse_text_as(c, dst_type) if src_type.lower() == "string" else c.try_cast(dst_type)).alias(dst))
    return df.select(*cols)


def mapping_schema(mapping: Sequence[tuple[str, str, str, str]]) -> T.StructType:
    """The Spark schema of a mapping's target columns (used to read exported files back)."""
    return T.StructType([T.StructField(dst, T._parse_datatype_string(dst_type)) for _s, _st, dst, dst_type in mapping])


def remap_pipeline(
    spark: SparkSession,
    database: str,
    table: str,
    mapping: Sequence[tuple[str, str, str, str]],
    target: str,
) -> DataFrame:
    """Catalog table to renamed and retyped CSV part files; returns the files read back."""
    df = apply_text_mapping(S.catalog_scan(spark, database, table), mapping)
    csv_sink(df, target)
    return (
        spark.read.schema(mapping_schema(mapping))
        .option("header", True)
        .option("escape", '"')
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("emptyValue", None)
        .csv(target)
    )


SALES_MAPPING = [
    ("id", "string", "sale_id", "bigint"),
    ("customerid", "string", "customer_id", "bigint"),
    ("category", "string", "category", "string"),
    ("quantity", "string", "quantity", "int"),
    ("amount", "string", "amount", "decimal(18,2)"),
    ("sale_ts", "string", "sold_at", "timestamp"),
]


# ---------------------------------------------------------------------------------------------
# Cleanse and count; first rows as JSON
# ---------------------------------------------------------------------------------------------


def cleanse_count_pipeline(raw: DataFrame, staging: str, gold: str, key: str = "id", category: str = "category") -> DataFrame:
    """Drop null keys, trim spaces from text, stage as Parquet, then count per category into gold."""
    spark = raw.sparkSession
    cleaned = P.trim_all(P.drop_null_keys(raw, [key]))
    parquet_sink(cleaned, staging, mode="errorifexists")
    counts = P.count_by(spark.read.parquet(staging), category)
    parquet_sink(counts, gold, mode="errorifexists")
    return spark.read.parquet(gold)


def sales_cleanse_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed sales cleaned into staging (null ids dropped, spaces trimmed), counted per category into gold."""
    root = run_folder(spark, "sales_cleanse_count")
    return cleanse_count_pipeline(read_table(spark, tables_dir, "bronze_sales"), f"{root}/staging", f"{root}/gold")


JSON_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def sample_pipeline(df: DataFrame, order_by: Sequence[Column], silver: str, gold: str, n: int = 10) -> DataFrame:
    """First ``n`` rows in ``order_by`` order, carried through silver to gold as JSON arrays.

    Stage one writes silver (nulls kept) and hands its path to stage two, which reads it as
    JSON and writes gold. The sample is bounded by ``n``, so the array is built in one task.
    """
    spark = df.sparkSession
    schema = df.schema
    sample = P.head_rows(df, n, order_by)
    ordered = sample.select(F.monotonically_increasing_id().alias("__seq"), "*")
    json_records_sink(
        ordered.select(*_json_columns(schema), "__seq"), silver, order_by=["__seq"], as_array=True, columns=list(df.columns)
    )
    silver_rows = _read_json_array(spark, silver, schema)
    json_records_sink(silver_rows.select(*_json_columns(schema)), gold, as_array=True)
    return _read_json_array(spark, gold, schema)


def _json_columns(schema: T.StructType) -> list[Column]:
    """Columns as written to JSON: timestamps with microseconds and offset, others unchanged."""
    return [
        F.date_format(f.name, JSON_TIMESTAMP).alias(f.name) if isinstance(f.dataType, T.TimestampType) else F.col(f.name)
        for f in schema.fields
    ]


def _read_json_array(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).option("multiLine", True).option("timestampFormat", JSON_TIMESTAMP).json(path)


def sales_sample_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First ten landed sales rows (by landing time, file, then every column, nulls first)."""
    sales = read_table(spark, tables_dir, "bronze_sales")
    first = ["landed_at", "source_file"]
    order = [F.col(c).asc_nulls_first() for c in first + [c for c in sales.columns if c not in first]]
    root = run_folder(spark, "sales_sample_json")
    return sample_pipeline(sales, order, f"{root}/silver", f"{root}/gold", 10)


# ---------------------------------------------------------------------------------------------
# Warehouse tables
# ---------------------------------------------------------------------------------------------

USERS_COLUMNS = [("id", "INT"), ("name", "VARCHAR(100)"), ("email", "VARCHAR(255)")]


def users_from_customers(customers: DataFrame) -> DataFrame:
    """Customer rows in the users layout: integer id (spaces allowed, else null), name, email."""
    return customers.select(
        parse_integer_text(F.col("customerid"), "int").alias("id"),
        F.col("customername").alias("name"),
        F.col("email").alias("email"),
    )


def create_users_table(spark: SparkSession, name: str | None = None, location: str | None = None) -> str:
    """Create a typed ``users`` table (length limits enforced on insert); returns its name."""
    table = name or f"users_{uuid.uuid4().hex[:10]}"
    K.create_typed_table(spark, table, USERS_COLUMNS, location=location)
    return table


def build_users_table(spark: SparkSession, customers: DataFrame, location: str) -> str:
    """Create a users table at ``location`` and append the customers once; returns its name."""
    table = create_users_table(spark, location=location)
    K.table_insert(users_from_customers(customers), table)
    return table


def table_insert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create the users table and append every landed customer once; return the table."""
    root = run_folder(spark, "table_insert")
    return spark.table(build_users_table(spark, read_table(spark, tables_dir, "bronze_customers"), f"{root}/users"))


def export_single_csv(spark: SparkSession, sql: str, folder: str, file_prefix: str) -> str:
    """Export a query as exactly one CSV file named ``<file_prefix><run id>.csv`` in ``folder``.

    Spark writes the folder (replacing an earlier export) as one part file, which is then
    renamed. Returns the file path.
    """
    K.unload(spark, sql, folder, overwrite=True, parallel=False)
    jvm = spark._jvm
    conf = spark._jsc.hadoopConfiguration()
    base = jvm.org.apache.hadoop.fs.Path(folder)
    fs = base.getFileSystem(conf)
    target = None
    for status in fs.listStatus(base):
        name = status.getPath().getName()
        if name.startswith("part-") and name.endswith(".csv"):
            target = jvm.org.apache.hadoop.fs.Path(base, f"{file_prefix}{uuid.uuid4().hex[:8]}.csv")
            fs.rename(status.getPath(), target)
    if target is None:
        raise RuntimeError(f"export to {folder} produced no file")
    return target.toString()


# ---------------------------------------------------------------------------------------------
# Views and crawls
# ---------------------------------------------------------------------------------------------

# Column grants on the landed customer table: principal -> columns ("*" for all).
CUSTOMER_GRANTS: Mapping[str, Sequence[str] | str] = {
    "analyst": ["customerid", "country"],
    "steward": "*",
}


def restricted_view(spark: SparkSession, tables_dir: str, principal: str = "analyst") -> DataFrame:
    """The landed customers as the given principal may see them, registered as a view."""
    df = read_table(spark, tables_dir, "bronze_customers")
    return P.restricted_view(df, CUSTOMER_GRANTS, principal, view_name=f"bronze_customers_{principal}")


def crawl_landing(spark: SparkSession, root: str, folders: Sequence[str], database: str, prefix: str = "bronze_") -> DataFrame:
    """Crawl each landing folder into ``<prefix><folder>`` and snapshot the catalog."""
    for folder in folders:
        S.crawl_table(spark, f"{root.rstrip('/')}/{folder}", database, f"{prefix}{folder}")
    return S.catalog_snapshot(spark, database)


def typed_crawl_landing(spark: SparkSession, root: str, folders: Sequence[str], database: str, prefix: str = "bronze_") -> DataFrame:
    """Register CSV folders under ``root`` as typed catalog tables and report their columns.

    Types follow from all values, so mapping jobs can read numbers and times as such.
    """
    names = [S.crawl_table(spark, f"{root.rstrip('/')}/{folder}", database, f"{prefix}{folder}", typed=True) for folder in folders]
    return reduce(DataFrame.union, [S.column_report(spark, name) for name in names])


def bronze_to_silver_pipeline(
    spark: SparkSession,
    landing: str,
    database: str,
    table: str,
    silver: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
):
    """Catalog a landing folder, then convert every file not yet converted to Snappy Parquet.

    The crawl registers (or re-registers) ``database.table`` with the landed schema; the
    incremental load reads new files with that schema and commits progress in ``checkpoint``.
    Returns the started query; the caller waits for it or stops it.
    """
    from lakegate.streaming.ingest import incremental_ingest

    name = S.crawl_table(spark, landing, database, table)
    schema = spark.table(name).schema
    return incremental_ingest(spark, landing, schema, silver, checkpoint, max_files_per_trigger=max_files_per_trigger)
