"""Importance resampling: draw the documents that look most like a target collection.

Runs of words are hashed to buckets. A bucket gains what the target's share of it exceeds the
corpus's share by, on a logarithmic scale; a document weighs the gains of all its runs. Noise drawn
from its id then turns "highest scores" into a sample without replacement in proportion to the
weights' exponentials. Exact counting jobs bisect for the lowest score that is drawn.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakegate.llm.ranges import with_sum_before
from lakegate.session import run_folder

# Digits, letters and all bytes of characters beyond ASCII make words; everything else parts them.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
CUTS = 16  # parts into which one counting job divides the interval: four halvings
LAST_ID = (1 << 63) - 1


def run_buckets(text: bytes | None, longest: int, buckets: int) -> tuple[np.ndarray, int]:
    """Buckets of all runs of 1 to ``longest`` words of a text, and the number of its words."""
    words = (text or b"").translate(WORD_BYTES).split()
    runs: Iterator[bytes] = iter(words)
    for length in range(2, min(longest, len(words)) + 1):
        runs = chain(runs, map(b" ".join, zip(*(words[k:] for k in range(length)), strict=False)))
    return np.fromiter(map(crc32, runs), np.int64) % buckets, len(words)


def bucket_counts(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many runs of all whole texts fall into each bucket."""

    def count(batches):
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch["text"].cast(pa.binary()):
                np.add(counts, np.bincount(run_buckets(text.as_py(), longest, buckets)[0], minlength=buckets), out=counts)
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(counts[held])], names=["bucket", "runs"])

    rows = texts.select("text").mapInArrow(count, "bucket long, runs long").groupBy("bucket").agg(F.sum("runs").alias("runs")).toArrow()
    totals = np.zeros(buckets, np.int64)
    totals[rows["bucket"].to_numpy()] = rows["runs"].to_numpy()
    return totals


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of the target's share over the corpus's, one count added to each bucket."""
    buckets, all_corpus, all_target = len(corpus), int(corpus.sum()), int(target.sum())
    ratios = ((t + 1) * (all_corpus + buckets) / ((s + 1) * (all_target + buckets)) for s, t in zip(corpus.tolist(), target.tolist(), strict=True))
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64)


def cutoff(rows: DataFrame, key: Column, keep: int) -> tuple[int, int]:
    """The smallest value of ``key`` that ``keep`` rows or more do not exceed, and how many rows are below it.

    ``key`` is a non-null integer, and there are at least ``keep`` rows, one at least. Every job
    counts all rows up to each of several values.
    """
    (low, high), below = rows.agg(F.min(key), F.max(key)).first(), 0
    while low < high:
        points = sorted({low + (high - low) * n // CUTS for n in range(CUTS)})
        counts = rows.agg(*(F.count_if(key <= F.lit(point)) for point in points)).first()
        enough = next((n for n, count in enumerate(counts) if count >= keep), None)
        if enough is not None:
            high = points[enough]
        if enough != 0:
            last = len(points) - 1 if enough is None else enough - 1
            low, below = points[last] + 1, counts[last]
    return low, below


def resample(
    documents: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, longest: int = 1, buckets: int = 10_000, seed: int = 2024
) -> DataFrame:
    """Weigh every document by its likeness to the ``target`` texts, and draw the best ``percent``.

    Returns doc_id, n_features (its runs of 1 to ``longest`` words), weight, score and rank: 1, 2, 3
    ... in the order drawn, null where a document is not drawn. Only documents of ``least_words``
    words or more count and can be drawn. Equal scores go to the smaller doc_id.

    Needs doc_id and text in ``documents`` and text in ``target``; other columns are ignored. A null
    text has no words and weighs 0. Repeated rows count, weigh and are drawn one by one; a null
    doc_id comes after all others. An empty table gives no rows, and an empty target is one in which
    all buckets are as common.
    """
    spark, folder = documents.sparkSession, run_folder(documents.sparkSession, "resample")
    gains = bucket_gains(bucket_counts(documents, longest, buckets), bucket_counts(target, longest, buckets))

    def weigh(batches):
        for batch in batches:
            found = [run_buckets(text.as_py(), longest, buckets) for text in batch["text"].cast(pa.binary())]
            columns = [[len(runs) for runs, _ in found], [words for _, words in found], [int(gains[runs].sum()) for runs, _ in found]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *(pa.array(c, pa.int64()) for c in columns)], names=["doc_id", "n_features", "words", "weight"])

    weighed = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(weigh, "doc_id long, n_features long, words long, weight long")
    drawn_from = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(drawn_from, 256), 1, 8), 16, 10).cast("long")
    noise = F.floor(-1000 * F.ln(-F.ln((drawn + 0.5) / F.lit(4294967296.0))))
    weighed.withColumns({"score": F.col("weight") + noise, "row": F.monotonically_increasing_id()}).write.parquet(folder)
    scored = spark.read.parquet(folder)

    long_enough = F.col("words") >= least_words
    keep = scored.where(long_enough).count() * percent // 100
    columns = ["doc_id", "n_features", "weight", "score"]
    if not keep:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    # Best first: by score, then id, then row, which parts rows that repeat an id and its score.
    tied, best, chosen = scored.where(long_enough), F.lit(False), keep
    order = [-F.col("score"), F.coalesce("doc_id", F.lit(LAST_ID)), F.col("row")]
    same = long_enough
    for key in order:
        value, below = cutoff(tied, key, chosen)
        best, same = best | (same & (key < F.lit(value))), same & (key == F.lit(value))
        tied, chosen = scored.where(same), chosen - below
    best = best | same
    ranked = with_sum_before(scored.where(best).withColumn("one", F.lit(1).cast("long")), order, "one")
    rest = scored.where(~best).select(*columns, F.lit(None).cast("long").alias("rank"))
    return rest.union(ranked.select(*columns, (F.col("before") + 1).alias("rank")))
