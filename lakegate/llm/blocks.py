"""All-against-all comparison of a query set and a table, dealt into blocks of bounded size.

Both searches of this package compare every query of a cell with every row of that cell. A cell
can hold any number of either, so each side is dealt into blocks by a hash of its id, and every
pair of blocks is one group: no task ever holds more than one block of each side, however large
or uneven the cells are.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def finite_vector(vector: Column) -> Column:
    """True where a vector is there and holds neither null nor non-finite components."""
    sound = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return F.coalesce(F.forall(vector.cast("array<double>"), lambda x: F.coalesce(sound(x), F.lit(False))), F.lit(False))


def compare_blocks(
    queries: DataFrame,
    rows: DataFrame,
    cell: Sequence[str],
    compare: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    query_rows: int = 2048,
    block_rows: int = 8192,
) -> DataFrame:
    """Apply ``compare(query block, row block)`` to every pair of blocks that share a cell.

    ``queries`` and ``rows`` hold the ``cell`` columns, ``id`` and ``vector``. The number of cells
    must be bounded (a few hundred), since their sizes are broadcast.
    """
    sizes = (
        rows.groupBy(*cell)
        .agg(F.ceil(F.count("*") / block_rows).cast("int").alias("row_blocks"))
        .join(queries.groupBy(*cell).agg(F.ceil(F.count("*") / query_rows).cast("int").alias("query_blocks")), list(cell))
    )

    def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
        return side.join(F.broadcast(sizes), list(cell)).select(
            *cell,
            F.col("id").alias("id"),  # a new name of its own: both sides may come from one table
            F.col("vector").alias("vector"),
            F.pmod(F.xxhash64("id"), F.col(f"{own}_blocks")).cast("int").alias(f"{own}_block"),
            F.explode(F.sequence(F.lit(0), F.col(f"{other}_blocks") - 1)).alias(f"{other}_block"),
        )

    keys = [*cell, "query_block", "row_block"]
    left = dealt(queries, "query", "row").groupBy(*keys)
    right = dealt(rows, "row", "query").groupBy(*keys)
    return left.cogroup(right).applyInArrow(compare, schema)


def matrix(vectors: pa.ChunkedArray, width: int, dtype: type) -> np.ndarray:
    """Rows of a list column as a dense matrix; short rows are padded with zeros."""
    column = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    lengths = pc.list_value_length(column).to_numpy(zero_copy_only=False).astype(np.int64)
    values = column.flatten().to_numpy(zero_copy_only=False)
    out = np.zeros((len(lengths), width), dtype)
    at = np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    out[np.repeat(np.arange(len(lengths)), lengths), at] = values
    return out


def widest(*vectors: pa.ChunkedArray) -> int:
    return max((pc.max(pc.list_value_length(v)).as_py() or 0 for v in vectors), default=0)
