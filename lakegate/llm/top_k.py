"""Exact top-k search by integer inner product.

Exhaustive term-at-a-time accumulation: a block of rows is turned into one posting list per
component; each query walks its non-zero components and adds weight times posting into a dense
array with one score per row of the block. A partition selection keeps the k best of each block,
and Spark merges the blocks' lists.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakegate.llm.blocks import compare_blocks, matrix, widest

QUERIES_AT_ONCE = 16
NO_SCORE = np.iinfo(np.int64).min


def _postings(weights: np.ndarray) -> list[tuple[object, np.ndarray]]:
    """Per component: the rows that hold it and their weights; long lists stay dense columns."""
    lists = []
    for column in np.ascontiguousarray(weights.T):
        held = np.flatnonzero(column)
        lists.append((slice(None), column) if 4 * len(held) > len(column) else (held, column[held]))
    return lists


def _accumulate(queries: np.ndarray, postings: list, n_rows: int) -> np.ndarray:
    scores = np.zeros((len(queries), n_rows), np.int64)
    for component, (rows, weights) in enumerate(postings):
        if len(weights):
            for query in np.flatnonzero(queries[:, component]):
                scores[query, rows] += queries[query, component] * weights
    return scores


def _best(scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores; among equals, the first positions."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        above = np.flatnonzero(scores > least)
        kept = np.concatenate([above, np.flatnonzero(scores == least)[: k - len(above)]])
    else:
        kept = np.arange(len(scores))
    return kept[scores[kept] != NO_SCORE]


def _merge_repeats(ids: np.ndarray, scores: np.ndarray, axis: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows that repeat an id count as one row with their best score. ids are sorted."""
    starts = np.flatnonzero(np.r_[True, ids[1:] != ids[:-1]])
    return (ids, scores) if len(starts) == len(ids) else (ids[starts], np.maximum.reduceat(scores, starts, axis=axis))


def exact_top_k(queries: DataFrame, rows: DataFrame, k: int = 5) -> DataFrame:
    """The k rows with the highest inner product for each query, never the query's own id.

    Both frames hold ``id`` (long) and ``vector`` (array of long); other columns are ignored.
    Returns query_id, rank (from 1), vec_id, score; ties go to the smaller id. Rows without an id
    or a vector take no part; a shorter vector counts as padded with zeros; an id that repeats
    counts once, with its best score. Fewer than k candidates give fewer rows, and an empty table
    gives none. Scores are exact within 64 bits.
    """

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        out: list[tuple[np.ndarray, ...]] = []
        if left.num_rows and right.num_rows:
            left, right = left.sort_by("id"), right.sort_by("id")
            width = widest(left["vector"], right["vector"])
            query_ids, ids = left["id"].to_numpy(), right["id"].to_numpy()
            weights = matrix(left["vector"], width, np.int64)
            postings = _postings(matrix(right["vector"], width, np.int64))
            unique = np.unique(query_ids)
            for first in range(0, len(unique), QUERIES_AT_ONCE):
                low, high = np.searchsorted(query_ids, unique[first]), np.searchsorted(query_ids, unique[first : first + QUERIES_AT_ONCE][-1], "right")
                found_ids, scores = _merge_repeats(ids, _accumulate(weights[low:high], postings, len(ids)), axis=1)
                asked, scores = _merge_repeats(query_ids[low:high], scores, axis=0)
                for query, line in zip(asked, scores, strict=True):
                    own = np.searchsorted(found_ids, query)
                    if own < len(found_ids) and found_ids[own] == query:
                        line[own] = NO_SCORE
                    best = _best(line, k)
                    out.append((np.full(len(best), query), found_ids[best], line[best]))
        columns = [np.concatenate(x).astype(np.int64) for x in zip(*out, strict=True)] if out else [np.empty(0, np.int64)] * 3
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))

    usable = F.col("id").isNotNull() & F.col("vector").isNotNull()
    side = lambda frame: frame.where(usable).select(F.lit(0).alias("cell"), F.col("id").cast("long"), "vector")
    partial = compare_blocks(side(queries), side(rows), ["cell"], compare, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return partial.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
