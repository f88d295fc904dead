"""Joins along time between tables that share no key.

Rows of both sides go onto one timeline, which is cut into ranges of about equal size. Within a
range the next mark is carried backwards from row to row; a range without a later mark takes the
first one of the ranges after it. No task holds more than one range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def range_number(value: Column, bounds: Sequence[int]) -> Column:
    """How many of the ascending ``bounds`` do not exceed ``value``, found by halving."""

    def among(low: int, high: int) -> Column:
        if low == high:
            return F.lit(low)
        middle = (low + high) // 2
        return F.when(value < F.lit(bounds[middle]), among(low, middle)).otherwise(among(middle + 1, high))

    return among(0, len(bounds))


def with_following(
    rows: DataFrame, time: str, marks: DataFrame, mark_time: str, carry: Sequence[str] = (), ranges: int | None = None
) -> DataFrame:
    """Add to each row the earliest mark at or after its time: columns ``mark_time`` and ``carry``.

    They are null where no mark follows or the row has no time. Marks without a time are ignored; of
    several marks at one instant the smallest by ``carry`` counts. ``rows`` must not have columns of
    these names. ``ranges`` is the number of pieces of the timeline, by default that of shuffle
    partitions. Only instants are put in order, so any number of rows may share one.
    """
    ranges = ranges or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    said = marks.where(F.col(mark_time).isNotNull()).select(
        F.unix_micros(mark_time).alias("__at"), F.struct(mark_time, *carry).alias("__mark")
    )
    asked = rows.where(F.col(time).isNotNull()).select(F.unix_micros(time).alias("__at"), F.lit(None).cast(said.schema["__mark"].dataType).alias("__mark"))
    both = asked.union(said)
    found = both.agg(F.percentile_approx("__at", [n / ranges for n in range(1, ranges)] or [0.5], F.lit(10_000))).first()[0]
    cut = both.groupBy("__at").agg(F.min("__mark").alias("__mark")).withColumn("__range", range_number(F.col("__at"), sorted(set(found or []))))

    latest_first = Window.partitionBy("__range").orderBy(F.desc("__at")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    later_ranges = Window.orderBy(F.desc("__range")).rowsBetween(Window.unboundedPreceding, -1)
    # One row per range, whatever the number of rows.
    heads = cut.groupBy("__range").agg(F.min_by("__mark", F.when(F.col("__mark").isNotNull(), F.col("__at"))).alias("__head"))
    heads = heads.select("__range", F.last("__head", ignorenulls=True).over(later_ranges).alias("__later"))
    answers = cut.withColumn("__next", F.last("__mark", ignorenulls=True).over(latest_first)).join(F.broadcast(heads), "__range")
    answers = answers.select("__at", F.coalesce("__next", "__later").alias("__next"))
    joined = rows.withColumn("__time", F.unix_micros(time)).join(answers, F.col("__time") == F.col("__at"), "left")
    return joined.select(*[F.col(f"`{c}`") for c in rows.columns], *[F.col("__next")[c].alias(c) for c in (mark_time, *carry)])
