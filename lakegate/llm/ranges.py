"""Running numbers over a whole table, by sorted key ranges.

Rows are range-partitioned and sorted, and numbered inside their range; the sum of all ranges before
it, one small row per range, then gives each row its number in the whole table. No task sees more
than its own range, and keys that end in a row number leave no range with a hot key.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakegate.session import run_folder


def with_sum_before(rows: DataFrame, order: Sequence[Column], size: str, within: str | None = None) -> DataFrame:
    """The rows with ``before``: the sum of the column ``size`` over all rows ahead of each.

    ``size`` holds non-negative integers. ``within`` names a column of long numbers that ``order``
    starts with; sums then begin anew for each of its values. The sorted rows are written to the
    shared folder once, so that the ranges are the same for all that follows.
    """
    spark, folder = rows.sparkSession, run_folder(rows.sparkSession, "ranges")
    group = F.lit(0).cast("long") if within is None else F.col(within)
    sorted_rows = rows.withColumn("range_group", group).repartitionByRange(*order).sortWithinPartitions(*order)

    def number(batches):
        part, group, total = TaskContext.get().partitionId(), None, 0
        for batch in batches:
            sums = []
            for own, step in zip(batch["range_group"].to_pylist(), batch[size].to_pylist(), strict=True):
                if own != group:
                    group, total = own, 0
                sums.append(total)
                total += step
            columns = [*batch.columns, pa.array([part] * batch.num_rows, pa.int32()), pa.array(sums, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, "range_part", "range_sum"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in sorted_rows.schema)
    sorted_rows.mapInArrow(number, f"{fields}, range_part int, range_sum long").write.parquet(folder)
    written = spark.read.parquet(folder)
    ahead = Window.partitionBy("range_group").orderBy("range_part").rowsBetween(Window.unboundedPreceding, -1)
    ranges = written.groupBy("range_group", "range_part").agg(F.sum(size).alias("range_size"))
    starts = ranges.select("range_group", "range_part", F.coalesce(F.sum("range_size").over(ahead), F.lit(0)).alias("range_start"))
    # One row per range and one more where a group begins, whatever the number of rows.
    return (
        written.join(F.broadcast(starts), ["range_group", "range_part"])
        .withColumn("before", F.col("range_start") + F.col("range_sum"))
        .drop("range_group", "range_part", "range_sum", "range_start")
    )
