"""Continuous API rate-breach audit over a log stream."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from lakegate.operators.logs import PLAN_RATES, access_log_table, breaches_from_counts
from lakegate.streaming.runtime import start_with_state_partitions

BUCKETS = 64  # groups of (key, second) that share one call into Python
BUCKET_COUNTS = "api_key STRING, second LONG, key_requests LONG, route_requests LONG"
OPEN_SECONDS = "api_key ARRAY<STRING>, second ARRAY<LONG>, key_requests ARRAY<LONG>, route_requests ARRAY<LONG>"


def bucket_counts(requests: DataFrame, lateness_minutes: int, route_method: str, route_path: str, buckets: int = BUCKETS) -> DataFrame:
    """On-time requests per key and second, each second emitted once.

    The watermark follows ``ingested_at``, which the log service stamps, so a client or gateway
    clock that runs ahead cannot close the seconds of others. It trails by the lateness bound, so
    lines may be read out of order by as much. A second closes when the watermark has passed its
    end by the lateness bound. On-time copies of a line come within that bound of each other, and
    the later ones are dropped before counting. State holds two counts per key and open second, dealt
    into ``buckets`` by both, so a busy key spreads over all of them; a bucket's part is read and
    written whole, so choose more buckets for more keys.
    """
    on_time = F.col("ingested_at") <= F.col("request_time") + F.make_interval(mins=F.lit(lateness_minutes))
    second = F.unix_seconds("request_time")
    # The filter depends on ingested_at, which keeps it above the watermark: lines without a key
    # or a request time must move the watermark too.
    once = (
        requests.withWatermark("ingested_at", f"{lateness_minutes * 60 + 1} seconds")
        .withColumn("api_key", F.when(on_time, F.col("api_key")))
        .where(F.col("api_key").isNotNull())
        .dropDuplicatesWithinWatermark(["log_id"])
    )
    keyed = once.select(
        F.pmod(F.xxhash64("api_key", second), F.lit(buckets)).alias("bucket"),
        "api_key",
        second.alias("second"),
        "ingested_at",
        F.lit(1).cast("long").alias("key_requests"),
        F.coalesce((F.col("http_method") == route_method) & (F.col("resource_path") == route_path), F.lit(False)).cast("long").alias("route_requests"),
    )
    columns = ["api_key", "second", "key_requests", "route_requests"]

    def closes(second):
        return (second + 1 + lateness_minutes * 60) * 1000

    def count(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        watermark = state.getCurrentWatermarkMs()
        parts = [batch.loc[closes(batch["second"]) >= watermark, columns] for batch in batches]
        if state.exists:
            parts.append(pd.DataFrame(dict(zip(columns, state.get))))
        parts = [part for part in parts if len(part)]
        if not parts:
            return
        totals = pd.concat(parts).groupby(columns[:2], as_index=False).sum()
        done = closes(totals["second"]) < watermark
        still_open = totals[~done]
        if len(still_open):
            state.update(tuple(still_open[c].tolist() for c in columns))
            state.setTimeoutTimestamp(closes(int(still_open["second"].min())))
        elif state.exists:
            state.remove()
        if done.any():
            yield totals[done]

    counts = keyed.groupBy("bucket").applyInPandasWithState(count, BUCKET_COUNTS, OPEN_SECONDS, "append", GroupStateTimeout.EventTimeTimeout)
    return counts.select("api_key", F.timestamp_seconds("second").alias("bucket_start"), "key_requests", "route_requests")


def rate_breach_stream(
    logs: DataFrame,
    keys: DataFrame,
    sink: str,
    checkpoint: str,
    lateness_minutes: int = 10,
    rates: Mapping[str, int] = PLAN_RATES,
    route_method: str = "POST",
    route_path: str = "/orders",
    route_plan: str = "premium",
    route_rate: int = 50,
    available_now: bool = True,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Audit one-second rate breaches from a log stream read in ingestion order.

    Requests ingested more than ``lateness_minutes`` after their request time are late and
    ignored. A bucket is emitted once no on-time request can still reach it, and never revised
    (:func:`bucket_counts`). Each emitted batch of buckets is joined to the key table and written
    to its own ``batch_id`` partition (idempotent replays).
    """
    requests = access_log_table(logs, dedupe=False, keep=["ingested_at"])
    counts = bucket_counts(requests, lateness_minutes, route_method, route_path)
    route = f"{route_method} {route_path}"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        breaches = breaches_from_counts(batch, keys, rates, route, route_plan, route_rate)
        (
            breaches.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(sink)
        )

    writer = counts.writeStream.outputMode("append").foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return start_with_state_partitions(logs.sparkSession, state_partitions, writer.start)
