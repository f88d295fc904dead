"""Packing tokenised documents into training sequences by vector best fit.

A sequence offers several capacities at once: tokens, documents, and attention cost (the sum of
squared lengths). Pieces go in by falling size, each to the open sequence that fits it best under
every capacity. Spark deals the pieces into groups of bounded size that are packed side by side.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakegate.llm.tokens import word_ids
from lakegate.session import run_folder

END_ID = 1


@dataclass(frozen=True)
class Capacity:
    """What one sequence holds, and how candidates are ranked.

    ``rule`` "norm" takes the sequence with the smallest remaining capacity after placing; "dot"
    the one whose remaining capacities point most in the direction of what the piece needs. Both
    compare capacities as shares of a sequence's own, times ``weights``.
    """

    tokens: int = 4096
    documents: int = 4096
    attention: int = 4096 * 4096
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)
    rule: str = "norm"

    def limits(self) -> np.ndarray:
        return np.array([self.tokens, self.documents, self.attention], np.float64)


def best_fit(lengths: np.ndarray, capacity: Capacity) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece; no piece may be longer than a sequence."""
    needs = np.stack([lengths, np.ones(len(lengths)), lengths.astype(np.float64) ** 2], axis=1)
    scale, order = np.array(capacity.weights) / capacity.limits(), np.argsort(-lengths, kind="stable")
    if (needs > capacity.limits()).any():
        raise ValueError("a piece exceeds a sequence's capacity")
    left, numbers = np.empty((len(lengths), 3)), np.empty(len(lengths), np.int64)
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    opened = closed = 0
    shortest = lengths.min() if len(lengths) else 0
    for piece in order:
        need = needs[piece]
        fits = np.flatnonzero((left[:opened] >= need).all(axis=1))
        if len(fits):
            rest = left[fits]
            rank = -(rest * scale) @ (need * scale) if capacity.rule == "dot" else (((rest - need) * scale) ** 2).sum(axis=1)
            slot = fits[rank.argmin()]
        else:
            slot, left[opened], numbers[opened] = opened, capacity.limits(), opened + closed
            opened += 1
        sequence[piece], offset[piece] = numbers[slot], capacity.tokens - left[slot, 0]
        left[slot] -= need
        if left[slot, 0] < shortest:  # nothing fits any more: the last open sequence takes its place
            opened, closed = opened - 1, closed + 1
            left[slot], numbers[slot] = left[opened], numbers[opened]
    return sequence, offset


def cut_documents(documents: DataFrame, tokenizer: str, most: int) -> DataFrame:
    """Encode every text, add the end id, and cut documents longer than ``most`` tokens.

    Returns doc_id, piece, start, length, ids_crc32 (of the ids as little-endian 32-bit integers)
    and ``deal``, a number that spreads the pieces evenly.
    """

    def cut(batches):
        words, task, count = word_ids(tokenizer), TaskContext.get().partitionId(), 0
        end = np.array([END_ID], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist(), strict=True):
                ids = words.encode(text or b"") + end
                for piece, at in enumerate(range(0, len(ids), 4 * most)):
                    part = ids[at : at + 4 * most]
                    count += 1
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part), (task * 7919 + count) * 2654435761 % (1 << 32)))
            if rows:
                kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64()]
                columns = [pa.array(values, kind) for values, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "piece", "start", "length", "ids_crc32", "deal"])

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, deal long"
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, schema)


def pack_documents(documents: DataFrame, tokenizer: str, capacity: Capacity = Capacity(), group_pieces: int = 4096) -> DataFrame:
    """Pack all documents into as few sequences as best fit reaches.

    Needs doc_id and text; other columns are ignored. Returns one row per piece: doc_id, piece,
    start, length, ids_crc32, sequence_id, offset. A null or empty text is its end id alone;
    repeated rows and null ids are packed like any other row; an empty table gives no rows. Only
    documents longer than a sequence are cut. Each group of about ``group_pieces`` pieces leaves at
    most a few sequences with room, so packing in parallel costs about one sequence in a thousand.
    """
    spark = documents.sparkSession
    folder = run_folder(spark, "pack-pieces")
    cut_documents(documents, tokenizer, capacity.tokens).write.parquet(folder)
    pieces = spark.read.parquet(folder)
    groups = max(1, round(pieces.count() / group_pieces))

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        sequence, offset = best_fit(group["length"].to_numpy(), capacity)
        return group.drop(columns=["deal", "part"]).assign(sequence_id=group["part"].astype("int64") * (1 << 32) + sequence, offset=offset)

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    return pieces.withColumn("part", (F.col("deal") % groups).cast("int")).groupBy("part").applyInPandas(pack, schema)
