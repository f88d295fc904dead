"""Token-id files: documents in ascending id order, as compressed and checksummed blocks.

A file is a Parquet table with one row per block: its ``part`` and ``block`` number, the ids and
token counts of its documents, and the ids themselves as one range-coded payload that can be
decoded and checked on its own. Parts ascend with the documents' ids, so a document's place in the
whole corpus follows from the token counts before it.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakegate.llm.id_coder import decode_block, encode_block
from lakegate.llm.tokens import word_ids

END_ID = 1
BLOCK_IDS = 1 << 20


def write_ids(documents: DataFrame, tokenizer: str, path: str) -> None:
    """Encode whole texts, end each document with id 1, and write blocks of about a million ids.

    Needs doc_id and text; other columns are ignored. A null text counts as empty; null ids come
    first; repeated rows are written as often as they occur. A block holds whole documents.
    """

    def blocks(batches):
        words, part, number = word_ids(tokenizer), TaskContext.get().partitionId(), 0
        end = np.array([END_ID], "<u4").tobytes()
        doc_ids, texts, size = [], [], 0

        def block():
            payload = encode_block(np.frombuffer(b"".join(texts), "<i4"))
            columns = {"part": [part], "block": [number], "doc_ids": [doc_ids], "lengths": [[len(t) // 4 for t in texts]], "n_ids": [size // 4], "payload": [payload]}
            return pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(columns.values(), kinds, strict=True)], names=list(columns))

        kinds = [pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64(), pa.binary()]
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist(), strict=True):
                ids = words.encode(text or b"") + end
                doc_ids.append(doc_id)
                texts.append(ids)
                size += len(ids)
                if size >= 4 * BLOCK_IDS:
                    yield block()
                    doc_ids, texts, size, number = [], [], 0, number + 1
        if texts:
            yield block()

    # Texts are dealt by range before they are encoded, so that only plain columns are sampled.
    order = [F.col("doc_id").asc_nulls_first(), F.col("spread")]
    ordered = documents.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("spread")).repartitionByRange(*order).sortWithinPartitions(*order)
    schema = "part int, block int, doc_ids array<long>, lengths array<long>, n_ids long, payload binary"
    ordered.select("doc_id", "text").mapInArrow(blocks, schema).write.option("compression", "uncompressed").parquet(path)


def read_ids(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and ids_crc32 of every document.

    Every block is decoded and checked; a damaged one raises an error.
    """
    files = spark.read.parquet(path)

    def documents(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                try:
                    ids = decode_block(batch["payload"][row].as_py())
                except ValueError as error:
                    raise ValueError(f"part {batch['part'][row]}, block {batch['block'][row]}: {error}") from error
                lengths = np.array(batch["lengths"][row].as_py(), np.int64)
                ends = np.cumsum(lengths)
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(ends - lengths, ends, strict=True)]
                n = len(lengths)
                columns = [np.full(n, batch["part"][row].as_py(), np.int32), np.full(n, batch["block"][row].as_py(), np.int32)]
                arrays = [*map(pa.array, columns), batch["doc_ids"][row].values, pa.array(ends - lengths), pa.array(lengths), pa.array(sums, pa.int64())]
                yield pa.RecordBatch.from_arrays(arrays, names=["part", "block", "doc_id", "within", "n_tokens", "ids_crc32"])

    # Parts are as many as the tasks that wrote them; blocks are summed within their part.
    parts = files.groupBy("part").agg(F.sum("n_ids").alias("ids"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("part_start"))
    earlier = Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("part", "block", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)).alias("block_start")).join(parts, "part")
    decoded = files.select("part", "block", "doc_ids", "lengths", "payload").mapInArrow(
        documents, "part int, block int, doc_id long, within long, n_tokens long, ids_crc32 long"
    )
    start = F.col("part_start") + F.col("block_start") + F.col("within")
    return decoded.join(starts, ["part", "block"]).select("doc_id", start.alias("start"), "n_tokens", "ids_crc32")
