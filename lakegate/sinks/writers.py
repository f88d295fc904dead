"""File writers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def parquet_sink(
    df: DataFrame,
    path: str,
    mode: str = "append",
    partition_by: Sequence[str] = (),
    compression: str = "snappy",
) -> None:
    """Write Snappy Parquet, adding to (``append``) or replacing (``overwrite``) the target.

    With ``partition_by`` and the session's dynamic partition-overwrite mode, an overwrite
    replaces only the partitions present in ``df``.
    """
    writer = df.write.mode(mode).option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def csv_sink(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: Sequence[str] = ()) -> None:
    """Write CSV part files with a header, keeping leading and trailing spaces.

    Empty strings are written quoted so they stay distinguishable from nulls in the file,
    though Spark's reader returns both as null by default.
    """
    writer = (
        df.write.mode(mode)
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def report_sink(df: DataFrame, path: str) -> None:
    """Append a small report as one CSV file with a header (one file per run).

    Only for bounded results such as quality reports: all rows go through one task.
    """
    csv_sink(df.coalesce(1), path, mode="append")


def json_records_sink(
    df: DataFrame,
    path: str,
    order_by: Sequence[str] = (),
    as_array: bool = True,
    mode: str = "errorifexists",
    columns: Sequence[str] | None = None,
) -> None:
    """Write rows as JSON, keeping null fields.

    ``as_array`` writes one file holding a JSON array of objects in ``order_by`` order. The
    array is built in one task, so use it only for bounded samples (for example after a limit).
    Otherwise rows are written as JSON lines in parallel.
    """
    if not as_array:
        df.select(*(columns or df.columns)).write.mode(mode).option("ignoreNullFields", False).json(path)
        return
    fields = list(columns) if columns is not None else df.columns
    key_cols = [F.col(c) for c in order_by]
    record = F.struct(*[F.col(c) for c in fields])
    rows = df.select(F.struct(*key_cols, F.monotonically_increasing_id()).alias("__k"), record.alias("__r"))
    ordered = F.transform(F.array_sort(F.collect_list(F.struct("__k", "__r"))), lambda x: x["__r"])
    text = rows.agg(F.to_json(ordered, {"ignoreNullFields": "false"}).alias("value"))
    text.coalesce(1).write.mode(mode).text(path)
