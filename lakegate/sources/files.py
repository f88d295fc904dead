"""File scans. CSV is read as text by default; Parquet keeps its own schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


# Types that a column of landed text can get, in the order tried, and the form of their values.
TEXT_TYPES = {
    "bigint": r"[+-]?[0-9]+",
    "double": r"[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|Infinity)|NaN",
    "date": r"[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "timestamp": r"[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z?)?",
}


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _paths(paths: str | Sequence[str]) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def csv_scan(
    spark: SparkSession,
    paths: str | Sequence[str],
    sep: str = ",",
    quote: str = '"',
    header: bool = True,
    recurse: bool = True,
    multiline: bool = True,
    schema: StructType | str | None = None,
) -> DataFrame:
    """Read every CSV file under ``paths`` with all fields as text.

    Quotes are escaped by doubling (RFC 4180) and quoted fields may span lines, so text holding
    commas, quotes or newlines round-trips. Leading and trailing spaces are kept. ``recurse``
    descends into sub-folders, which turns off partition discovery.
    """
    reader = (
        spark.read.option("sep", sep)
        .option("quote", quote)
        .option("escape", quote)
        .option("header", header)
        .option("multiLine", multiline)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("inferSchema", False)
    )
    if recurse:
        reader = reader.option("recursiveFileLookup", True)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(_paths(paths))


def text_types(df: DataFrame) -> dict[str, str]:
    """The narrowest of TEXT_TYPES that all values of each text column have, else ``string``.

    Null and empty fields fit every type; a column of nothing else is ``string``. Spaces around a
    number make it text. One aggregation tests every column for every type.
    """
    tests = []
    for n, name in enumerate(df.columns):
        value = F.nullif(F.col(quoted(name)), F.lit(""))
        fits = lambda kind, form, value=value: F.when(value.isNotNull(), value.rlike(rf"\A({form})\z") & value.try_cast(kind).isNotNull())
        tests += [F.bool_and(fits(kind, form)).alias(f"{n} {kind}") for kind, form in TEXT_TYPES.items()]
    held = df.agg(*tests).first() if tests else {}
    return {name: next((kind for kind in TEXT_TYPES if held[f"{n} {kind}"]), "string") for n, name in enumerate(df.columns)}


def csv_infer_scan(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Read every CSV file under ``path`` with the types its values have (one extra pass over the files)."""
    types = text_types(csv_scan(spark, path))
    return csv_scan(spark, path, schema=", ".join(f"{quoted(name)} {kind}" for name, kind in types.items()))


def parquet_scan(spark: SparkSession, paths: str | Sequence[str], recurse: bool = False) -> DataFrame:
    """Read a Parquet prefix. Partition folders are discovered unless ``recurse`` is set."""
    reader = spark.read
    if recurse:
        reader = reader.option("recursiveFileLookup", True)
    return reader.parquet(*_paths(paths))
