"""Near-duplicate groups by SimHash.

A fingerprint holds one majority bit per bit of the shingles' hashes. Fingerprints are cut into
blocks so that any two within the distance agree on some combination of blocks (pigeonhole);
fingerprints meet where a combination agrees, and their Hamming distance decides. Equal
fingerprints are one node, and every meeting place emits only the links that connect its nodes, so
a large group of copies never turns into all its pairs.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from lakegate.llm.samples import free_name
from lakegate.session import run_folder

SEED, BITS = 42, 64
TEXTS_AT_ONCE = 500
FEW = 8  # nodes at one meeting place that are compared pair by pair
ONES = np.uint64(0x0101010101010101)
LAST_ID = (1 << 63) - 1


def fingerprints(texts: list[bytes | None], shingle: int) -> np.ndarray:
    """SimHash of each text as a signed 64-bit integer; zero where it has no words."""
    hashes, sizes = [], np.zeros(len(texts), np.int64)
    for n, text in enumerate(texts):
        words = text.lower().split() if text else []
        if words:
            parts = map(b" ".join, zip(*(words[k:] for k in range(shingle)), strict=False)) if len(words) >= shingle else [b" ".join(words)]
            own = np.fromiter(map(xxh64_intdigest, parts, repeat(SEED)), np.uint64)
            sizes[n] = len(own)
            hashes.append(own)
    out = np.zeros(len(texts), np.uint64)
    if hashes:
        held = np.flatnonzero(sizes)
        every, ends = np.concatenate(hashes), np.cumsum(sizes[held])
        starts = ends - sizes[held]
        # Eight counters of one byte each are summed in one word; 255 rows at most fit in them.
        chunks = np.concatenate([np.arange(a, b, 255) for a, b in zip(starts, ends, strict=True)])
        first = np.searchsorted(chunks, starts)
        fingerprint = np.zeros(len(held), np.uint64)
        for bit in range(8):
            counts = np.add.reduceat((every >> np.uint64(bit)) & ONES, chunks).view(np.uint8).reshape(-1, 8)
            votes = np.add.reduceat(counts.astype(np.int64), first, axis=0)
            for byte in range(8):
                majority = 2 * votes[:, byte] > sizes[held]
                fingerprint |= majority.astype(np.uint64) << np.uint64(8 * byte + bit)
        out[held] = fingerprint
    return out.view(np.int64)


def with_fingerprints(documents: DataFrame, shingle: int = 4, column: str = "simhash") -> DataFrame:
    """The documents with their fingerprints in ``column``."""

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        parts = [fingerprints(texts[n : n + TEXTS_AT_ONCE].cast(pa.binary()).to_pylist(), shingle) for n in range(0, len(texts), TEXTS_AT_ONCE)]
        return pa.array(np.concatenate([*parts, np.empty(0, np.int64)]))

    return documents.withColumn(column, simhash("text"))


def block_masks(distance: int, shared: int) -> list[int]:
    """Masks of every combination of ``shared`` blocks out of ``distance + shared``: at most
    ``distance`` blocks of a close pair differ, so one combination agrees."""
    edges = np.linspace(0, BITS, distance + shared + 1).astype(int)
    blocks = [((1 << int(b)) - 1) ^ ((1 << int(a)) - 1) for a, b in zip(edges, edges[1:], strict=False)]
    return [sum(chosen) for chosen in combinations(blocks, shared)]


def connect(nodes: np.ndarray, distance: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links within the distance that connect all nodes that are connected, one less than nodes at most."""
    links, left = [], nodes
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            node = reached.pop()
            near = np.bitwise_count(left ^ node) <= distance
            if near.any():
                links.append((np.full(near.sum(), node), left[near]))
                reached.extend(left[near])
                left = left[~near]
    return links


def close_links(nodes: DataFrame, distance: int, shared: int = 2) -> DataFrame:
    """Links (a, b) between distinct ``simhash`` values that connect every pair within the distance.

    ``shared`` is the number of blocks that must agree at a meeting place: more blocks make more
    and smaller meeting places, which suits larger tables.
    """
    masks = [mask - (1 << 64) if mask >> 63 else mask for mask in block_masks(distance, shared)]
    places = F.array(*(F.struct(F.lit(n).alias("mask"), F.col("simhash").bitwiseAND(F.lit(mask)).alias("key")) for n, mask in enumerate(masks)))
    met = nodes.select("simhash", F.explode(places).alias("place")).select("place.mask", "place.key", "simhash")

    def link(batches):
        kept = [np.empty(0, np.int64)] * 3
        for batch in [*batches, None]:
            # The last meeting place of a batch may go on in the next one.
            fresh = [batch[c].to_numpy().astype(np.int64) for c in ("mask", "key", "simhash")] if batch is not None else [np.empty(0, np.int64)] * 3
            mask, key, value = (np.concatenate(pair) for pair in zip(kept, fresh, strict=True))
            starts = np.flatnonzero(np.r_[True, (mask[1:] != mask[:-1]) | (key[1:] != key[:-1])]) if len(mask) else np.empty(0, np.int64)
            done = len(mask) if batch is None else (starts[-1] if len(starts) else 0)
            kept = [mask[done:], key[done:], value[done:]]
            starts = starts[starts < done]
            sizes = np.diff(np.r_[starts, done])
            links = [x for a, n in zip(starts[sizes > FEW], sizes[sizes > FEW], strict=True) for x in connect(value[a : a + n], distance)]
            few, place = value[:done], np.repeat(np.arange(len(starts)), sizes)
            small = np.repeat(sizes <= FEW, sizes)
            for step in range(1, min(FEW, done)):
                near = small[step:] & (place[step:] == place[:-step]) & (np.bitwise_count(few[step:] ^ few[:-step]) <= distance)
                links.append((few[step:][near], few[:-step][near]))
            if links:
                a, b = (np.concatenate(x) for x in zip(*links, strict=True))
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    return met.repartition("mask", "key").sortWithinPartitions("mask", "key").mapInArrow(link, "a long, b long").distinct()


def component_roots(links: DataFrame) -> DataFrame:
    """Smallest node that each linked node reaches: (node, root).

    Alternates two steps until nothing changes: every node hands the larger of its neighbours to
    its smallest one, then the smaller ones. Stars remain, with the smallest node in the middle.
    Each round is written to the shared folder, so a lost executor repeats one round at most.
    """
    spark = links.sparkSession

    def written(frame: DataFrame) -> DataFrame:
        folder = run_folder(spark, "components")
        frame.write.parquet(folder)
        return spark.read.parquet(folder)

    edges = written(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v").distinct())
    state = None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min(F.least("u", "v")).alias("m"))
        larger = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = written(smaller.union(least.select("u", F.col("m").alias("v"))).distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        state = now


def _groups(hashed: DataFrame, distance: int) -> DataFrame:
    """Per distinct fingerprint: simhash, component_id, and kept (the fingerprint of that document)."""
    nodes = hashed.groupBy("simhash").agg(F.min("doc_id").alias("first_id"))
    roots = component_roots(close_links(nodes.select("simhash"), distance))
    rooted = nodes.join(roots, nodes["simhash"] == roots["node"], "left").select("simhash", "first_id", F.coalesce("root", "simhash").alias("root"))
    best = F.min(F.struct(F.coalesce("first_id", F.lit(LAST_ID)).alias("id"), F.col("simhash").alias("kept"), F.col("first_id").alias("component_id")))
    return rooted.join(rooted.groupBy("root").agg(best.alias("best")), "root").select("simhash", "best.component_id", "best.kept")


def _hashed(documents: DataFrame, shingle: int, *columns: str) -> DataFrame:
    """Fingerprints are computed once and written to the shared folder."""
    spark = documents.sparkSession
    folder = run_folder(spark, "simhash")
    with_fingerprints(documents.select(*columns), shingle).drop(*({"text"} - {*columns[2:]})).write.parquet(folder)
    return spark.read.parquet(folder)


def near_duplicates(documents: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """doc_id, fingerprint (16 hexadecimal digits) and component_id for every document.

    ``component_id`` is the smallest doc_id that links reach, the document's own included; links
    join fingerprints that differ in at most ``distance`` bits. Needs doc_id and text; other
    columns are ignored. Null, empty and blank texts have fingerprint zero and link like any other;
    repeated rows stay; a null doc_id never names a component unless nothing else is in it.
    """
    hashed = _hashed(documents, shingle, "doc_id", "text")
    digits = F.lpad(F.lower(F.hex("simhash")), 16, "0")
    return hashed.join(_groups(hashed, distance), "simhash").select("doc_id", digits.alias("fingerprint"), "component_id")


def drop_near_duplicates(documents: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest doc_id, all columns.

    Groups and odd rows are those of :func:`near_duplicates`; of rows that repeat a doc_id and a
    fingerprint one stays.
    """
    columns = documents.columns
    spark, folder = documents.sparkSession, run_folder(documents.sparkSession, "simhash")
    own_print = free_name(documents, "simhash")
    with_fingerprints(documents, shingle, own_print).write.parquet(folder)
    hashed = spark.read.parquet(folder)
    kept = _groups(hashed.select("doc_id", F.col(own_print).alias("simhash")), distance).where("simhash = kept").select("simhash", F.col("component_id").alias("kept_id"))
    own = (hashed[own_print] == kept["simhash"]) & hashed["doc_id"].eqNullSafe(kept["kept_id"])
    return hashed.join(kept, own, "left_semi").dropDuplicates([own_print, "doc_id"]).select(*columns)
