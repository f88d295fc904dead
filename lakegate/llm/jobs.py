"""Jobs over the corpus tables: each reads whole tables from a folder and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegate.llm import bpe, id_files, language_model, mixing, neighbours, packing, quality, resampling, simhash, top_k, toxicity
from lakegate.llm.blocks import finite_vector
from lakegate.llm.samples import text_crc
from lakegate.session import run_folder
from lakegate.sources.files import read_table

KEEP_QUALITY = 0.3  # documents that score less are rejected
REJECT_TOXIC = 0.5  # documents that score this or more are rejected


def word_tokenizer() -> str:
    """The word-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def learnable() -> Column:
    """Four of five documents may be learnt from; the fifth measures the classifiers."""
    return text_crc() % 5 != 0


def _every(rows: DataFrame, step: int) -> DataFrame:
    return rows.where(F.col("id") % step == 0)


def best_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 embeddings with the highest integer inner product for every fiftieth embedding."""
    vectors = read_table(spark, tables_dir, "embeddings").where(finite_vector(F.col("embedding")))
    weights = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("long"))
    rows = vectors.select(F.col("vec_id").alias("id"), weights.alias("vector"))
    return top_k.exact_top_k(_every(rows, 50), rows, 5)


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 nearest embeddings found for every hundredth embedding."""
    rows = read_table(spark, tables_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return neighbours.nearest_neighbours(_every(rows, 100), rows, 10)


def text_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """log10 probability of every document; one document in seven is held out of the model."""
    fold = text_crc() % 7
    return language_model.score_texts(read_table(spark, tables_dir, "documents"), fold == 2, fold == 3)


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents' token ids as compressed files, and read every document's place and digest back."""
    folder = run_folder(spark, "token-ids")
    id_files.write_ids(read_table(spark, tables_dir, "documents"), word_tokenizer(), folder)
    return id_files.read_ids(spark, folder)


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode every document, with digests of the ids and of the decoded text."""
    return bpe.round_trip_digests(read_table(spark, tables_dir, "documents"), word_tokenizer())


def duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, tables_dir, "documents"), shingle=4, distance=4)


def training_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into training sequences of at most 4096 tokens."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"), word_tokenizer())


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, and whether it was held out of learning."""
    documents, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    scored = toxicity.with_toxicity(documents.select("doc_id", "text"), toxicity.fit_toxicity(documents, labels, learnable()))
    return scored.select("doc_id", (~learnable()).alias("held_out"), "score", (F.col("score") >= REJECT_TOXIC).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, and whether it was held out of learning."""
    documents, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    scored = quality.with_quality(documents.select("doc_id", "text"), quality.fit_quality(documents, labels, learnable()))
    return scored.select("doc_id", (~learnable()).alias("held_out"), "score", (F.col("score") >= KEEP_QUALITY).cast("int").alias("predicted"))


def likeness_draw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and the rank of the tenth drawn by it."""
    return resampling.resample(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"), percent=10)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix takes in which the sources weigh 5, 2, 1, 5, 2, 1 and so on."""
    weigh = lambda names: [(5, 2, 1)[n % 3] for n in range(len(names))]
    pieces = mixing.mix_sources(read_table(spark, tables_dir, "documents"), weigh)
    return pieces.groupBy("row", "doc_id", "size", "source_size", "target").agg(F.sum("length").alias("taken")).drop("row")
