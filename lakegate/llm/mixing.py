"""Mixing sources to target weights by a low-discrepancy schedule.

Every source's documents are shuffled into one stream of words, cut into blocks of equal size. The
mix is a schedule of slots: the points of a van der Corput sequence fall on the sources in
proportion to their targets, so each source comes up at even distances from the beginning to the
end, and its n-th slot takes its n-th block.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegate.llm.ranges import with_sum_before
from lakegate.session import run_folder


def target_sizes(sizes: Sequence[int], weights: Sequence[float], share: float, most_repeats: int) -> list[float]:
    """Words each source should give: ``share`` of all words, divided by weight.

    No source gives more than ``most_repeats`` times its size; what it cannot give goes to the
    others by weight, until none is above its limit.
    """
    targets, left, open_sources = [0.0] * len(sizes), share * sum(sizes), set(range(len(sizes)))
    while open_sources:
        unit = left / sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if unit * weights[s] > most_repeats * sizes[s]}
        for s in full or open_sources:
            targets[s] = float(most_repeats * sizes[s]) if full else unit * weights[s]
        left -= sum(targets[s] for s in full)
        open_sources = open_sources - full if full else set()
    return targets


def schedule(spark: SparkSession, blocks: Sequence[int]) -> DataFrame:
    """Slots of the mix: slot, source_no and block, with ``blocks[s]`` slots for source s.

    Slots are in the order of the mix; their numbers may leave gaps.
    """
    ends = np.cumsum(np.array(blocks, np.int64))
    bits = max(1, (int(ends[-1]) - 1).bit_length())

    def points(batches):
        for batch in batches:
            slot = batch["id"].to_numpy()
            point, rest = np.zeros_like(slot), slot
            for _ in range(bits):  # the slot's number, mirrored at the binary point
                point, rest = (point << 1) | (rest & 1), rest >> 1
            held = point < ends[-1]
            columns = [slot[held], np.searchsorted(ends, point[held], side="right"), np.ones(held.sum(), np.int64)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["slot", "source_no", "one"])

    slots = spark.range(1 << bits).mapInArrow(points, "slot long, source_no long, one long")
    ranked = with_sum_before(slots, [F.col("source_no"), F.col("slot")], "one", within="source_no")
    return ranked.select("slot", "source_no", F.col("before").alias("block"))


def mix_sources(
    documents: DataFrame, weigh: Callable[[list[str | None]], Sequence[float]], share: float = 1.0, most_repeats: int = 3, block_words: int = 1024
) -> DataFrame:
    """The pieces of documents that make up the mix, and one empty piece for each document left out.

    ``weigh`` gets the names of the sources, by code point with null last, and returns their
    positive weights. Together they give ``share`` of all words, see :func:`target_sizes`. A stream
    that ends before its source's target starts again, so no document is taken more than
    ``most_repeats`` times.

    Returns slot (place in the mix, null for documents left out), row (a number of the document's
    own), doc_id, source, size, source_size, target, start and length (words of the document that
    the slot takes). Words are parted by white space; a null text has none. Repeated rows are
    documents of their own, and null is a source like any other. Equal tables give equal mixes. The
    names and sizes of the sources, not of their documents, come to the driver.
    """
    spark = documents.sparkSession

    @F.arrow_udf("long")
    def count_words(texts: pa.Array) -> pa.Array:
        return pa.array([len((text.as_py() or b"").split()) for text in texts.cast(pa.binary())], pa.int64())

    folder = run_folder(spark, "mix-sizes")
    sized = documents.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), count_words("text").alias("size"), F.xxhash64("text").alias("content"))
    sized.withColumn("row", F.monotonically_increasing_id()).write.parquet(folder)
    sized = spark.read.parquet(folder)

    sources = sorted(sized.groupBy("source").agg(F.sum("size").alias("size")).collect(), key=lambda s: (s.source is None, s.source or ""))
    names, sizes = [s.source for s in sources], [s["size"] for s in sources]
    targets = target_sizes(sizes, weigh(names), share, most_repeats) if names else []
    words = [min(round(target), most_repeats * size) for target, size in zip(targets, sizes, strict=True)]
    facts = [(n, *fact) for n, fact in enumerate(zip(names, sizes, targets, words, strict=True))]
    table = spark.createDataFrame(facts, "source_no long, name string, source_size long, target double, words long")
    known = sized.join(F.broadcast(table), sized["source"].eqNullSafe(table["name"])).drop("name")

    # A stream is shuffled by hashes; the row's number parts only rows that are equal.
    order = [F.col("source_no"), F.xxhash64(F.lit(7), "doc_id"), F.col("doc_id"), F.col("content"), F.col("row")]
    streams = with_sum_before(known, order, "size", within="source_no")
    columns = ["row", "doc_id", "source", "size", "source_size", "target"]
    taken = (F.col("size") > 0) & (F.col("before") < F.col("words"))
    left_out = streams.where(~taken).select(F.lit(None).cast("long").alias("slot"), *columns, F.lit(0).cast("long").alias("start"), F.lit(0).cast("long").alias("length"))
    if not sum(words):
        return left_out

    again = F.explode(F.sequence(F.col("before"), F.col("words") - 1, F.col("source_size")))  # where each of its turns begins
    turns = streams.where(taken).withColumn("begin", again).withColumn("end", F.least(F.col("begin") + F.col("size"), "words"))
    block = F.explode(F.sequence(F.expr(f"begin div {block_words}"), F.expr(f"(end - 1) div {block_words}")))
    pieces = turns.withColumn("block", block)
    first, last = F.greatest("begin", F.col("block") * block_words), F.least("end", (F.col("block") + 1) * block_words)
    slots = schedule(spark, [-(-n // block_words) for n in words])
    mixed = pieces.join(slots, ["source_no", "block"]).select("slot", *columns, (first - F.col("begin")).alias("start"), (last - first).alias("length"))
    return mixed.union(left_out)
