"""Approximate nearest neighbours along several shifted Hilbert curves.

Each curve projects the vectors to a few random directions, shifts them, and orders them by their
position on a Hilbert curve. Spark partitions every ordering into key ranges; a query looks at its
own range and the ranges beside it on every curve. The found rows are reranked by their true
distance, and the curves' lists merge.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakegate.llm.blocks import compare_blocks, finite_vector, matrix, widest

DIRECTIONS, BITS = 8, 6


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Position of each point (unsigned grid coordinates below 2**bits) on the Hilbert curve.

    Works from the highest bit down: where a coordinate's bit is set, the lower bits of the first
    coordinate are inverted, otherwise they are exchanged between the two; a Gray decoding follows.
    """
    x = np.ascontiguousarray(points.T, np.int64)
    for bit in range(bits - 1, 0, -1):
        lower = (1 << bit) - 1
        for axis in range(len(x)):
            is_set = (x[axis] >> bit) & 1 == 1
            swapped = np.where(is_set, 0, (x[0] ^ x[axis]) & lower)
            x[0] ^= np.where(is_set, lower, swapped)
            x[axis] ^= swapped
    x = np.bitwise_xor.accumulate(x, axis=0)
    parity = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        parity ^= np.where((x[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    x ^= parity
    keys = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            keys = (keys << 1) | ((axis >> bit) & 1)
    return keys


@dataclass
class Curve:
    """One ordering: directions to project on, the grid's corner and cell size, and range bounds."""

    directions: np.ndarray
    corner: np.ndarray
    cell: np.ndarray
    bounds: np.ndarray

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        grid = np.clip((vectors @ self.directions - self.corner) / self.cell, 0, (1 << BITS) - 1)
        return hilbert_keys(grid.astype(np.int64), BITS)

    def ranges(self, vectors: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, self.keys(vectors), side="right")


def fit_curves(sample: np.ndarray, curves: int, ranges: int, least: int, seed: int = 7) -> list[Curve]:
    """Curves whose grids and up to ``ranges`` key ranges fit a sample of the vectors.

    Every range holds at least ``least`` sampled vectors, unless the whole sample has fewer.
    """
    rng, fitted = np.random.default_rng(seed), []
    for _ in range(curves):
        directions = rng.normal(size=(sample.shape[1], DIRECTIONS)) / np.sqrt(max(1, sample.shape[1]))
        spread = sample @ directions
        low, high = spread.min(axis=0), spread.max(axis=0)
        width = np.maximum(high - low, 1e-12)
        # The grid is twice as wide as the data, which lie at a random place in it: the shift.
        curve = Curve(directions, low - rng.random(DIRECTIONS) * width, 2 * width / (1 << BITS), np.empty(0, np.int64))
        keys = np.sort(curve.keys(sample))
        bounds, start = [], 0
        for bound in np.unique(keys[(np.arange(1, ranges) * len(keys)) // ranges]):
            end = np.searchsorted(keys, bound)
            if end - start >= least and len(keys) - end >= least:
                bounds.append(bound)
                start = end
        curve.bounds = np.array(bounds, np.int64)
        fitted.append(curve)
    return fitted


def nearest_neighbours(queries: DataFrame, rows: DataFrame, k: int = 10, curves: int = 10, ranges: int = 16, sample_rows: int = 4096) -> DataFrame:
    """The k nearest rows found for each query by Euclidean distance, never the query's own id.

    Both frames hold ``id`` and ``vector``; other columns are ignored. Returns query_id, rank (from
    1), vec_id, score (the distance of the original vectors in double precision), ties to the
    smaller id. Rows without an id, and vectors that are null, all zero, or hold null or non-finite
    components take no part. A shorter vector counts as padded with zeros; an id that repeats
    counts once, at its nearest. Empty tables give no rows.

    Grids and range bounds are fitted on ``sample_rows`` rows; every row is indexed. A query sees
    three of ``ranges`` key ranges on each of ``curves`` curves, so recall holds as tables grow and
    work grows with queries times rows; more ranges are faster and find less. Small tables have
    fewer ranges, each with more than k ids, so a table of a few ids is searched whole.
    """
    usable = F.col("id").isNotNull() & finite_vector(F.col("vector")) & F.exists("vector", lambda x: x != 0)
    side = lambda frame: frame.where(usable).select(F.col("id").cast("long"), F.col("vector").cast("array<double>"))
    queries, rows = side(queries), side(rows)
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(sample_rows).toArrow()
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    one_per_id = np.unique(sample["id"].to_numpy(), return_index=True)[1]
    fitted = fit_curves(matrix(sample["vector"], width, np.float64)[one_per_id], curves, ranges, k + 1) if sample.num_rows else []

    def place(reach: int):
        def placed(batches):
            for batch in batches:
                vectors = matrix(batch["vector"], width, np.float64)
                for number, curve in enumerate(fitted):
                    own = curve.ranges(vectors)
                    for step in range(-reach, reach + 1):
                        seen = np.flatnonzero((own + step >= 0) & (own + step <= len(curve.bounds)))
                        part = batch.take(pa.array(seen))
                        cells = [pa.array(np.full(len(seen), number, np.int32)), pa.array((own[seen] + step).astype(np.int32))]
                        yield pa.RecordBatch.from_arrays([*cells, part["id"], part["vector"]], names=["curve", "key_range", "id", "vector"])

        return placed

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        out = []
        if left.num_rows and right.num_rows:
            right = right.sort_by("id")
            width = widest(left["vector"], right["vector"])
            ids, points = right["id"].to_numpy(), matrix(right["vector"], width, np.float64)
            squares = (points**2).sum(axis=1)
            starts = np.flatnonzero(np.r_[True, ids[1:] != ids[:-1]])
            last = min(k, len(starts)) - 1
            asked = matrix(left["vector"], width, np.float64)
            for query, vector in zip(left["id"].to_numpy(), asked, strict=True):
                # A fast estimate keeps every row that can be among the k nearest ids; those are measured.
                estimate = squares - 2 * (points @ vector)
                estimate[ids == query] = np.inf
                slack = 1e-9 * (squares.max() + vector @ vector)
                nearest = estimate if len(starts) == len(ids) else np.minimum.reduceat(estimate, starts)
                near = np.flatnonzero((estimate <= np.partition(nearest, last)[last] + slack) & (ids != query))
                distance = np.sqrt(((points[near] - vector) ** 2).sum(axis=1))
                order = np.lexsort((ids[near], distance))
                # Each id's nearest row comes first in this order; its other rows take no place.
                best = order[np.sort(np.unique(ids[near][order], return_index=True)[1])[:k]]
                out.append((np.full(len(best), query), ids[near][best], distance[best]))
        query_ids, vec_ids, scores = [np.concatenate(x) for x in zip(*out, strict=True)] if out else [np.empty(0)] * 3
        return pa.table({"query_id": query_ids.astype(np.int64), "vec_id": vec_ids.astype(np.int64), "score": scores.astype(np.float64)})

    layout = "curve int, key_range int, id long, vector array<double>"
    found = compare_blocks(
        queries.mapInArrow(place(1), layout), rows.mapInArrow(place(0), layout), ["curve", "key_range"], compare, "query_id long, vec_id long, score double"
    )
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (
        found.groupBy("query_id", "vec_id")
        .agg(F.min("score").alias("score"))
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
