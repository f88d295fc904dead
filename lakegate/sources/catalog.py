"""Catalog tables over lake folders: crawling, drift between crawls, schema merging, in-place SQL.

The session catalog holds only metadata (schemas and partition values); table rows stay in the
files and are read by executors.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakegate.sources.files import csv_infer_scan, quoted

SNAPSHOT_SCHEMA = "object_type STRING, table_name STRING, name STRING, type STRING"


def safe_identifier(name: str) -> str:
    """Catalog-safe name: hyphens and other punctuation become underscores, lower case."""
    return re.sub(r"[^0-9A-Za-z_]", "_", name).lower()


def catalog_scan(spark: SparkSession, database: str, table: str) -> DataFrame:
    """Read a catalog table by name."""
    return spark.table(f"{quoted(safe_identifier(database))}.{quoted(safe_identifier(table))}")


def column_report(spark: SparkSession, table: str) -> DataFrame:
    """Every column of a catalog table with its position, type and number of non-null values."""
    df, name = spark.table(table), table.split(".")[-1]
    counts = df.agg(*[F.count(quoted(c)).alias(str(n)) for n, c in enumerate(df.columns)])
    facts = [
        F.struct(
            F.lit(name).alias("table_name"),
            F.lit(field.name).alias("column_name"),
            F.lit(n + 1).alias("position"),
            F.lit(field.dataType.simpleString().upper()).alias("data_type"),
            F.col(str(n)).alias("filled"),
        )
        for n, field in enumerate(df.schema)
    ]
    return counts.select(F.inline(F.array(*facts)))


def crawl_table(
    spark: SparkSession,
    path: str,
    database: str,
    table: str,
    fmt: str = "csv",
    options: dict[str, str] | None = None,
    typed: bool = False,
) -> str:
    """Infer a folder's schema and partitions and register it as an external catalog table.

    CSV columns are registered as text (every value as landed), or with ``typed`` as the types
    that all their values have (:func:`~lakegate.sources.files.text_types`), which takes one pass
    over the files. Partition folders
    (``key=value``) become text partition columns, and the partition list is refreshed from the
    folder. An existing table of the same name is re-registered with the new schema; its files
    are never touched. Returns the qualified table name.
    """
    db = safe_identifier(database)
    name = f"{db}.{safe_identifier(table)}"
    opts = {"header": "true", "escape": '"', "multiLine": "true"} if fmt == "csv" else {}
    opts.update(options or {})
    # Schema probes read only the first line (single-line mode); the table keeps ``opts``.
    probe_opts = {**opts, "multiLine": "false"} if fmt == "csv" else opts
    probe = spark.read.format(fmt).options(**probe_opts).load(path)
    partition_cols = _partition_columns(probe)
    source = csv_infer_scan(spark, path) if typed and fmt == "csv" else probe
    types = {field.name: field.dataType.simpleString() for field in source.schema}
    types = {c: "string" if c in partition_cols else types.get(c, "string") for c in probe.columns}
    fields = [f"{quoted(c)} {kind}" for c, kind in types.items()]
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(db)}")
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    option_sql = ", ".join(f"'{k}' '{v}'" for k, v in opts.items())
    ddl = (
        f"CREATE TABLE {name} ({', '.join(fields)}) USING {fmt}"
        + (f" OPTIONS ({option_sql})" if option_sql else "")
        + (f" PARTITIONED BY ({', '.join(quoted(c) for c in partition_cols)})" if partition_cols else "")
        + f" LOCATION '{path}'"
    )
    spark.sql(ddl)
    if partition_cols:
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    return name


def _partition_columns(probe: DataFrame) -> list[str]:
    """Partition columns of a probe read: its columns named by ``key=value`` folders.

    The probe's file index already holds the listing, so this reads no data.
    """
    files = probe.inputFiles()
    keys = set(re.findall(r"/([^/=]+)=[^/]*(?=/)", files[0])) if files else set()
    return [c for c in probe.columns if c in keys]


def catalog_snapshot(spark: SparkSession, database: str) -> DataFrame:
    """Tables, columns and partitions of a catalog database as ``object_type, table_name, name, type``.

    The metadata is materialised, so a later crawl does not change an earlier snapshot.
    """
    db = safe_identifier(database)
    rows: list[tuple] = []
    if spark.catalog.databaseExists(db):
        for tbl in spark.catalog.listTables(db):
            if tbl.isTemporary:
                continue
            rows.append(("table", tbl.name, None, None))
            partition_cols = []
            for col in spark.catalog.listColumns(f"{db}.{tbl.name}"):
                rows.append(("column", tbl.name, col.name, col.dataType))
                if col.isPartition:
                    partition_cols.append(col.name)
            if partition_cols:
                for part in spark.sql(f"SHOW PARTITIONS {quoted(db)}.{quoted(tbl.name)}").collect():
                    rows.append(("partition", tbl.name, part[0], None))
    return spark.createDataFrame(rows, SNAPSHOT_SCHEMA)


def catalog_drift(before: DataFrame, after: DataFrame) -> DataFrame:
    """Changes between two catalog snapshots: ``object_type, table_name, name, change``.

    ``created`` objects exist only after, ``deleted`` only before, and ``updated`` columns changed
    type. Deletions are reported, never applied.
    """
    b = before.alias("b")
    a = after.alias("a")
    keys = ["object_type", "table_name", "name"]
    cond = [F.col(f"b.{k}").eqNullSafe(F.col(f"a.{k}")) for k in keys]
    joined = b.join(a, cond[0] & cond[1] & cond[2], "full_outer")
    change = (
        F.when(F.col("b.object_type").isNull(), F.lit("created"))
        .when(F.col("a.object_type").isNull(), F.lit("deleted"))
        .when(~F.col("b.type").eqNullSafe(F.col("a.type")), F.lit("updated"))
    )
    return joined.select(
        *[F.coalesce(F.col(f"a.{k}"), F.col(f"b.{k}")).alias(k) for k in keys],
        change.alias("change"),
    ).where(F.col("change").isNotNull())


_NUMERIC_RANK = {
    "tinyint": 1,
    "smallint": 2,
    "int": 3,
    "bigint": 4,
    "float": 6,
    "double": 7,
}


def _widen(name: str, left: T.DataType, right: T.DataType) -> T.DataType:
    if left == right:
        return left
    ls, rs = left.simpleString(), right.simpleString()
    if ls in _NUMERIC_RANK and rs in _NUMERIC_RANK:
        # A double holds whole numbers of 53 bits and a float of 24: no type holds every bigint
        # and every fraction.
        if "bigint" in (ls, rs) and {ls, rs} & {"float", "double"}:
            raise ValueError(f"column {name!r} would lose digits of its bigint values as {rs if ls == 'bigint' else ls}")
        if {ls, rs} == {"float", "int"}:
            return T.DoubleType()
        return left if _NUMERIC_RANK[ls] >= _NUMERIC_RANK[rs] else right
    if isinstance(left, T.DecimalType) and rs in _NUMERIC_RANK or isinstance(right, T.DecimalType) and ls in _NUMERIC_RANK:
        dec = left if isinstance(left, T.DecimalType) else right
        other = rs if dec is left else ls
        if _NUMERIC_RANK[other] >= 6:
            return T.DoubleType()
        digits = {1: 3, 2: 5, 3: 10, 4: 20}[_NUMERIC_RANK[other]]
        precision = min(38, max(dec.precision - dec.scale, digits) + dec.scale)
        return T.DecimalType(precision, dec.scale)
    if isinstance(left, T.DecimalType) and isinstance(right, T.DecimalType):
        scale = max(left.scale, right.scale)
        ints = max(left.precision - left.scale, right.precision - right.scale)
        return T.DecimalType(min(38, ints + scale), scale)
    raise ValueError(f"column {name!r} has incompatible types {ls} and {rs}")


def combine_schemas(frames: Sequence[DataFrame]) -> DataFrame:
    """One table over frames with compatible schemas, matching columns by name.

    Columns a frame lacks are null for its rows; numbers widen (``int`` to ``bigint``, integers
    to decimals or doubles). Any other type conflict, such as text against a number, raises
    before a job starts. Column order: the first frame's columns, then new ones in order seen.
    """
    if not frames:
        raise ValueError("no frames to combine")
    order: list[str] = []
    types: dict[str, T.DataType] = {}
    for frame in frames:
        for field in frame.schema.fields:
            if field.name not in types:
                order.append(field.name)
                types[field.name] = field.dataType
            else:
                types[field.name] = _widen(field.name, types[field.name], field.dataType)
    aligned = [
        f.select(*[F.col(c).cast(types[c]).alias(c) if c in f.columns else F.lit(None).cast(types[c]).alias(c) for c in order])
        for f in frames
    ]
    result = aligned[0]
    for frame in aligned[1:]:
        result = result.unionByName(frame)
    return result


def external_query(
    spark: SparkSession,
    table: str,
    location: str,
    sql: str,
    fmt: str = "parquet",
) -> DataFrame:
    """Define an external table over ``location`` (no data copied) and run ``sql`` against it."""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {quoted(safe_identifier(table))} USING {fmt} LOCATION '{location}'"
    )
    return spark.sql(sql)
