"""Corpus pipeline: from raw documents to packed training sequences.

Each stage takes (spark, documents, folder of the tables) and returns a DataFrame; the pipeline
writes it as Parquet and reads it again as the next stage's documents. Filtering stages keep the
columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegate.llm.jobs import KEEP_QUALITY, REJECT_TOXIC, learnable, word_tokenizer
from lakegate.llm.packing import pack_documents
from lakegate.llm.quality import fit_quality, with_quality
from lakegate.llm.samples import free_name
from lakegate.llm.simhash import drop_near_duplicates
from lakegate.llm.toxicity import fit_toxicity, with_toxicity
from lakegate.session import run_folder
from lakegate.sources.files import read_table


def keep_quality(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    machine = fit_quality(documents, read_table(spark, tables_dir, "labels"), learnable())
    score = free_name(documents, "score")
    return with_quality(documents, machine, score).where(F.col(score) >= KEEP_QUALITY).select(*documents.columns)


def drop_toxic(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject."""
    model = fit_toxicity(documents, read_table(spark, tables_dir, "labels"), learnable())
    score = free_name(documents, "score")
    return with_toxicity(documents, model, score).where(F.col(score) < REJECT_TOXIC).select(*documents.columns)


def drop_copies(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(documents, shingle=4, distance=4)


def pack(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """The pieces of training sequences that hold all remaining documents."""
    return pack_documents(documents, word_tokenizer())


STAGES = [("quality", keep_quality), ("toxicity", drop_toxic), ("near-duplicates", drop_copies), ("packing", pack)]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the last one's result."""
    documents = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        folder = run_folder(spark, f"corpus-{name}")
        stage(spark, documents, tables_dir).write.parquet(folder)
        documents = spark.read.parquet(folder)
    return documents
