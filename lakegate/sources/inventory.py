"""Stored files of a folder tree, and their inventory."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

READ_BYTES = 16 << 20
HIDDEN = re.compile(r"\.|_(?!.*=)|.*\._COPYING_$", re.DOTALL)
FILE_COLUMNS = pa.schema({"path": pa.string(), "modificationTime": pa.timestamp("us", "UTC"), "length": pa.int64()})


def stored_files(spark: SparkSession, root: str) -> DataFrame:
    """Files under ``root`` as ``path, modificationTime, length, content``, without empty files and
    hidden names (starting with ``_`` or ``.``).

    These are the rows of Spark's ``binaryFile`` source. That source lists every file in the driver
    and opens about 32 small files per task, so millions of small objects cost more in planning
    than in reading. A folder given as a ``file:`` URI, which all machines mount, is therefore
    listed as a stream of names by one task and read by ``spark.sql.shuffle.partitions`` tasks,
    however many files it has. Other stores are read through ``binaryFile``. ``content`` is only
    read where it is used.
    """
    folder = "/" + root.removeprefix("file:").strip("/")
    if not root.startswith("file:") or not os.path.isdir(folder):
        return spark.read.format("binaryFile").option("recursiveFileLookup", True).load(root)

    def names(batches):
        for _ in batches:
            folders, found = [folder], []
            while folders:
                with os.scandir(folders.pop()) as entries:
                    for entry in entries:
                        if HIDDEN.match(entry.name):
                            continue
                        if entry.is_dir():
                            folders.append(entry.path)
                            continue
                        found.append(f"file:{entry.path}")
                        if len(found) == 10_000:
                            yield pa.RecordBatch.from_pydict({"path": pa.array(found, pa.string())})
                            found = []
            yield pa.RecordBatch.from_pydict({"path": pa.array(found, pa.string())})

    def facts(batches):
        for batch in batches:
            rows = []
            for path in batch["path"].to_pylist():
                try:
                    stat = os.stat(path.removeprefix("file:"))
                except FileNotFoundError:  # removed since it was listed
                    continue
                if stat.st_size:
                    rows.append((path, stat.st_mtime_ns // 1_000_000 * 1000, stat.st_size))
            columns = zip(*rows) if rows else ([], [], [])
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, FILE_COLUMNS)], schema=FILE_COLUMNS)

    @F.arrow_udf(T.BinaryType())
    def content(paths: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in paths:
            held, size = [], 0
            for path in batch.to_pylist():
                with open(path.removeprefix("file:"), "rb") as file:
                    held.append(file.read())
                size += len(held[-1])
                if size >= READ_BYTES:  # large files do not pile up
                    yield pa.array(held, pa.binary())
                    held, size = [], 0
            if held:
                yield pa.array(held, pa.binary())

    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    listed = spark.range(0, 1, 1, 1).mapInArrow(names, "path string").repartition(tasks, "path")
    return listed.mapInArrow(facts, "path string, modificationTime timestamp, length bigint").withColumn("content", content("path"))


def file_inventory(spark: SparkSession, root: str, with_md5: bool = True) -> DataFrame:
    """One row per stored file under ``root``: ``name, size, modified, md5``.

    Lists what :func:`stored_files` does. The MD5 needs the bytes, so it is optional; without it
    only file metadata is read.
    """
    df = stored_files(spark, root)
    cols = [
        F.element_at(F.split("path", "/"), -1).alias("name"),
        F.col("length").cast("bigint").alias("size"),
        F.col("modificationTime").alias("modified"),
    ]
    if with_md5:
        cols.append(F.md5("content").alias("md5"))
    else:
        cols.append(F.lit(None).cast("string").alias("md5"))
    return df.select(*cols)
