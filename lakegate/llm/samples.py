"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_crc(column: str = "doc_id") -> Column:
    """crc32 of an id written as text; a null id counts as empty text."""
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary"))


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, usable: Column, most: int) -> DataFrame:
    """Up to ``most`` labelled documents (doc_id, text, label), picked by a hash of their id.

    ``usable`` selects the labels that may be learnt from. Null ids and labels are left out, and an
    id that repeats counts once, in either table: with its highest label and its first text in
    byte order. Only the picked ids are broadcast.
    """
    picked = (
        labels.where(usable & F.col("doc_id").isNotNull() & F.col(label).isNotNull())
        .groupBy("doc_id")
        .agg(F.max(label).cast("double").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(most)
    )
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.join(F.broadcast(picked), "doc_id").groupBy("doc_id", "label").agg(F.min("text").alias("text")).select("doc_id", "text", "label")


def free_name(frame: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of the table has it in any case."""
    taken = {column.lower() for column in frame.columns}
    while name.lower() in taken:
        name += "_"
    return name
