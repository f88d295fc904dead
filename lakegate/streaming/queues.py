"""Queue streams: archiving bodies once per retention horizon and processing with dead letters."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from lakegate.operators.events import process_messages
from lakegate.streaming.runtime import start_with_state_partitions

ARCHIVE_OUTPUT = "message_id STRING, object_name STRING, body STRING, archived_at TIMESTAMP"
BUCKETS = 64  # groups of message ids that share one call into Python


class _OncePerHorizon(StatefulProcessor):
    """Keeps, per message id of a bucket, when its last archived copy was received.

    An entry goes once no copy has been read for the length of the horizon; one timer per bucket
    looks for such entries, at most once per horizon.
    """

    def __init__(self, horizon_seconds: int):
        self.horizon = horizon_seconds

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.archived = handle.getMapState("archived", "message_id STRING", "received LONG, read_ms LONG")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        copies = pd.concat(list(rows), ignore_index=True).sort_values("recv_us", kind="stable", ignore_index=True)
        last: dict[str, int | None] = {}
        kept = []
        for n, (message, received) in enumerate(zip(copies["message_id"], copies["recv_us"])):
            if message not in last:
                last[message] = self.archived.getValue((message,))[0] if self.archived.containsKey((message,)) else None
            if last[message] is None or received - last[message] > self.horizon * 1_000_000:
                last[message] = int(received)
                kept.append(n)
        now = timerValues.getCurrentProcessingTimeInMs()
        for message, received in last.items():
            self.archived.updateValue((message,), (received, now))
        if next(self.handle.listTimers(), None) is None:
            self.handle.registerTimer(now + self.horizon * 1000)
        if kept:
            out = copies.iloc[kept]
            names = "message_" + out["message_id"] + ".json"
            yield pd.DataFrame({"message_id": out["message_id"], "object_name": names, "body": out["body"], "archived_at": out["received_at"]})

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        now = timerValues.getCurrentProcessingTimeInMs()
        entries = [(message, read) for message, (_, read) in self.archived.iterator()]
        unseen = [message for message, read in entries if read <= now - self.horizon * 1000]
        for message in unseen:
            self.archived.removeKey(message)
        if len(unseen) < len(entries):
            self.handle.registerTimer(now + self.horizon * 1000)
        return iter(())


def archive_messages(stream: DataFrame, horizon_seconds: int = 86_400, buckets: int = BUCKETS) -> DataFrame:
    """Copies to archive: the first copy of each id, and a later copy only when received more
    than ``horizon_seconds`` after the last archived copy of that id.

    ``object_name`` is ``message_<id>.json`` and ``body`` is the received text unchanged. Ids are
    dealt into ``buckets``; of a bucket's state only the entries of received ids are read and
    written. The watermark follows the time of reading, never the message's own time, so a message
    is archived however late it is read. The stream has to run with the RocksDB state store.
    """
    bucket = F.pmod(F.xxhash64("message_id"), F.lit(buckets)).alias("bucket")
    read = stream.withColumn("read_at", F.current_timestamp()).withWatermark("read_at", "0 seconds")
    prepared = read.select(bucket, "message_id", "body", "received_at", F.unix_micros("received_at").alias("recv_us"), "read_at")
    return prepared.groupBy("bucket").transformWithStateInPandas(
        _OncePerHorizon(horizon_seconds), ARCHIVE_OUTPUT, "Append", "EventTime"
    )


def deliver_outcomes(
    stream: DataFrame,
    transform: Callable[[Column], Column],
    ok_path: str,
    dead_path: str,
    checkpoint: str,
    key: str = "message_id",
    available_now: bool = True,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Process each message once and send successes and failures to separate sinks.

    Redeliveries of an id are dropped by streaming de-duplication on the id. Each batch
    overwrites only its own ``batch_id`` partition in both sinks, so a batch replayed after a
    crash replaces its earlier output instead of duplicating it.
    """
    unique = stream.dropDuplicates([key])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        results = process_messages(batch, transform, key=key).withColumn("batch_id", F.lit(batch_id).cast("bigint")).persist()
        try:
            for status, path in (("success", ok_path), ("failure", dead_path)):
                (
                    results.where(F.col("status") == status)
                    .write.mode("overwrite")
                    .option("partitionOverwriteMode", "dynamic")
                    .partitionBy("batch_id")
                    .parquet(path)
                )
        finally:
            results.unpersist()

    writer = unique.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return start_with_state_partitions(stream.sparkSession, state_partitions, writer.start)
