"""Typed warehouse tables: create, insert, bulk load with all-or-nothing validation, export."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakegate.functions.text import parse_integer_text
from lakegate.sinks.writers import csv_sink
from lakegate.session import run_folder


class BadLoadError(ValueError):
    """A bulk load found rows that do not convert to the target table's types."""


def create_typed_table(spark: SparkSession, table: str, columns: Sequence[tuple[str, str]], location: str | None = None,
                       partition_by: Sequence[tuple[str, str]] = ()) -> None:
    """``CREATE TABLE IF NOT EXISTS`` a Parquet table with declared types (``VARCHAR(n)`` enforced)."""
    cols = list(columns) + list(partition_by)
    ddl = f"CREATE TABLE IF NOT EXISTS {table} ({', '.join(f'`{n}` {t}' for n, t in cols)}) USING parquet"
    if partition_by:
        ddl += f" PARTITIONED BY ({', '.join(f'`{n}`' for n, _ in partition_by)})"
    if location:
        ddl += f" LOCATION '{location}'"
    spark.sql(ddl)


def table_insert(df: DataFrame, table: str) -> None:
    """Append ``df`` to an existing table by position. Text over a ``VARCHAR(n)`` limit fails the insert."""
    df.write.insertInto(table, overwrite=False)


def _target_columns(spark: SparkSession, table: str) -> list[tuple[str, str, int | None]]:
    """(name, base type, char limit) of a table's data columns, in order."""
    out = []
    for col in spark.catalog.listColumns(table):
        if col.isPartition:
            continue
        m = re.match(r"(?:var)?char\((\d+)\)", col.dataType)
        out.append((col.name, "string" if m else col.dataType, int(m.group(1)) if m else None))
    return out


def validate_load(spark: SparkSession, raw: DataFrame, table: str) -> DataFrame:
    """Check text rows against a typed table, by column position.

    ``raw`` holds text columns in the target's order plus ``_corrupt_record`` and ``file``.
    Returns ``raw`` converted to the target types with a ``bad_reason`` column (null when the
    row converts): an empty field is null; integers allow surrounding spaces; text over a
    ``VARCHAR(n)`` limit is bad; a row with the wrong number of fields is bad.
    """
    targets = _target_columns(spark, table)
    reasons = [F.when(F.col("_corrupt_record").isNotNull(), F.lit("wrong number of fields"))]
    converted = []
    for (name, dtype, limit), src in zip(targets, raw.columns):
        text = F.col(f"`{src}`")
        if dtype in ("int", "bigint", "smallint", "tinyint"):
            value = parse_integer_text(text, dtype)
            reasons.append(F.when(text.isNotNull() & value.isNull(), F.lit(f"{name}: not an integer")))
        elif dtype == "string":
            value = text
            if limit is not None:
                reasons.append(F.when(F.char_length(text) > limit, F.lit(f"{name}: longer than {limit}")))
        else:
            value = text.try_cast(dtype)
            reasons.append(F.when(text.isNotNull() & value.isNull(), F.lit(f"{name}: not {dtype}")))
        converted.append(value.alias(name))
    extra = [F.col(c) for c in ("__rid", "__lines") if c in raw.columns]
    return raw.select(*converted, F.col("file"), *extra, F.coalesce(*reasons).alias("bad_reason"))


def read_load_files(spark: SparkSession, paths: str | Sequence[str], n_columns: int) -> DataFrame:
    """Read CSV load files as text by column position, with the source file's path and malformed rows."""
    fields = [T.StructField(f"c{i}", T.StringType()) for i in range(n_columns)]
    schema = T.StructType(fields + [T.StructField("_corrupt_record", T.StringType())])
    reader = (
        spark.read.schema(schema)
        .option("header", True)
        .option("enforceSchema", True)
        .option("escape", '"')
        .option("multiLine", True)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", "_corrupt_record")
        .option("recursiveFileLookup", True)
    )
    df = reader.csv(paths if isinstance(paths, str) else list(paths))
    # Multi-line CSV files are never split, so ids ascend within a file. A record takes one line
    # more for each newline that its quoted fields hold.
    text = F.coalesce("_corrupt_record", F.concat_ws("", *(f"c{i}" for i in range(n_columns))))
    lines = F.length(text) - F.length(F.replace(text, F.lit("\n"))) + 1
    return df.select("*", F.col("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("__rid"), lines.alias("__lines"))


def copy_into(spark: SparkSession, table: str, paths: str | Sequence[str]) -> int:
    """Bulk-load CSV files (header skipped, columns by position) into ``table``, all or nothing.

    The files are validated first; if any row of any file is bad, nothing is inserted and
    :class:`BadLoadError` names a failing file with the line on which its first bad record starts
    (the header is line 1; blank lines, which the reader skips, are not counted). The files are
    read twice (check, then insert) rather than cached. Every failing file is written to a folder
    of rejects, which the error names beside the first of them. Returns the rows added.
    """
    n = len(_target_columns(spark, table))
    checked = validate_load(spark, read_load_files(spark, paths, n), table)
    is_bad = F.col("bad_reason").isNotNull()
    total, bad_total = checked.agg(F.count(F.lit(1)), F.count_if(is_bad)).first()
    if bad_total:
        first = checked.where(is_bad).groupBy("file").agg(
            F.count("*").alias("bad_rows"), F.min_by("bad_reason", "__rid").alias("reason"), F.min("__rid").alias("first_bad")
        )
        before = F.sum(F.when(F.col("__rid") < F.col("first_bad"), F.col("__lines")).otherwise(0))
        bad = checked.select("file", "__rid", "__lines").join(first, "file").groupBy("file", "bad_rows", "reason").agg((before + 2).alias("line"))
        rejects = run_folder(spark, "load-rejects")
        bad.write.parquet(rejects)
        listed = spark.read.parquet(rejects)
        r = listed.orderBy("file").first()
        detail = f"{r['file']} line {r['line']}: {r['reason']} ({r['bad_rows']} bad row(s))"
        raise BadLoadError(f"load into {table} rejected: {detail}; all {listed.count()} failing file(s) are listed in {rejects}")
    table_insert(checked.drop("file", "bad_reason", "__rid", "__lines"), table)
    return int(total)


def unload(spark: SparkSession, sql: str, path: str, overwrite: bool = True, parallel: bool = False) -> None:
    """Export a query's result as CSV with a header; one file unless ``parallel``."""
    df = spark.sql(sql)
    if not parallel:
        df = df.coalesce(1)
    csv_sink(df, path, mode="overwrite" if overwrite else "errorifexists")
