"""Partitioned-log (topic) streams: archiving, producer-retry removal and windowed counts.

Input frames have the topic source's columns: ``key, value, topic, partition, offset,
timestamp, timestampType``. Order within a topic partition is the only order a topic gives,
so the stateful operators keep their state per topic partition and walk each micro-batch's
records in offset order.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from lakegate.functions.json import json_number
from lakegate.streaming.runtime import start_with_state_partitions

def archive_topics(stream: DataFrame, topics: Sequence[str], path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Land records of ``topics`` as Parquet partitioned by topic and UTC date of ``timestamp``.

    Key, value and timestamp are copied unchanged. The file sink commits each batch once per
    checkpointed offset range, so a restart neither skips nor repeats an offset.
    """
    chosen = stream.where(F.col("topic").isin(list(topics))).select(
        "topic", "partition", "offset", "key", "value", "timestamp", F.to_date("timestamp").alias("date")
    )
    writer = (
        chosen.writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .partitionBy("topic", "date")
        .outputMode("append")
    )
    return (writer.trigger(availableNow=True) if available_now else writer).start()


# ---------------------------------------------------------------------------------------------
# Producer retries
# ---------------------------------------------------------------------------------------------

RETRY_STATE = "max_ts LONG, fingerprints ARRAY<STRING>, fingerprint_ts ARRAY<LONG>"
RECORD_SCHEMA = "topic STRING, partition INT, offset BIGINT, key BINARY, value BINARY, timestamp TIMESTAMP"


def _fingerprint() -> F.Column:
    """SHA-256 of key, value and timestamp; null key or value are distinct from empty bytes."""
    return F.sha2(
        F.to_json(
            F.struct(
                F.base64("key").alias("k"),
                F.base64("value").alias("v"),
                F.unix_micros("timestamp").alias("t"),
            )
        ),
        256,
    )


def drop_retries(stream: DataFrame, horizon_seconds: int = 3600) -> DataFrame:
    """Drop producer retries, keeping the first copy of each record.

    A record is a retry when a lower offset of its partition had the same key, value and
    timestamp, and that timestamp is within ``horizon_seconds`` of the largest timestamp seen
    before it in the partition. State per partition: the running maximum timestamp and the
    fingerprints still inside the horizon (older ones can never match again).
    """
    horizon = horizon_seconds * 1_000_000
    prepared = stream.select(
        "topic", "partition", "offset", "key", "value", "timestamp",
        F.unix_micros("timestamp").alias("ts_us"), _fingerprint().alias("fp"),
    )

    def step(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        pdf = pd.concat(list(batches), ignore_index=True).sort_values("offset", kind="stable")
        if state.exists:
            max_ts, fps, fp_ts = state.get
            seen = dict(zip(fps, fp_ts))
        else:
            max_ts, seen = None, {}
        keep = []
        for fp, ts in zip(pdf["fp"], pdf["ts_us"]):
            retry = fp in seen and max_ts is not None and max_ts - ts <= horizon
            keep.append(not retry)
            if fp not in seen:
                seen[fp] = ts
            max_ts = ts if max_ts is None else max(max_ts, ts)
        floor = max_ts - horizon
        seen = {fp: ts for fp, ts in seen.items() if ts >= floor}
        state.update((int(max_ts), list(seen.keys()), [int(v) for v in seen.values()]))
        out = pdf.loc[keep, ["topic", "partition", "offset", "key", "value", "timestamp"]]
        yield out

    return prepared.groupBy("topic", "partition").applyInPandasWithState(
        step, RECORD_SCHEMA, RETRY_STATE, "append", GroupStateTimeout.NoTimeout
    )


# ---------------------------------------------------------------------------------------------
# Windowed counts with per-partition lateness
# ---------------------------------------------------------------------------------------------

PARTIAL_STATE = "max_ts LONG, window_start ARRAY<LONG>, window_records ARRAY<LONG>, window_amount ARRAY<DOUBLE>"
PARTIAL_OUTPUT = "topic STRING, partition INT, window_start LONG, records LONG, amount DOUBLE, progress LONG"
COMBINE_STATE = (
    "partitions ARRAY<INT>, partition_progress ARRAY<LONG>, "
    "window_start ARRAY<LONG>, window_records ARRAY<LONG>, window_amount ARRAY<DOUBLE>"
)
WINDOW_OUTPUT = "topic STRING, window_start TIMESTAMP, records BIGINT, amount DOUBLE"


def windowed_partials(stream: DataFrame, lateness_seconds: int = 3600, window_seconds: int = 3600) -> DataFrame:
    """First hop of :func:`windowed_counts_pipeline`, keyed by topic partition.

    Records are checked for lateness in offset order (late: more than ``lateness_seconds``
    before the largest timestamp of a lower offset in the partition) and on-time ones are
    counted into partial windows. A partial is released once the partition has moved past the
    window end by the lateness bound, so no later record of the partition can change it.
    Every batch also reports the partition's ``progress`` (a row without ``window_start``).
    Amounts come from values that parse as JSON objects with a numeric ``amount``.
    """
    lateness = lateness_seconds * 1_000_000
    width = window_seconds * 1_000_000
    value = F.try_parse_json(F.col("value").cast("string"))
    prepared = stream.select(
        "topic",
        "partition",
        "offset",
        F.unix_micros("timestamp").alias("ts_us"),
        F.coalesce(json_number(value, "$.amount"), F.lit(0.0)).alias("amount"),
    )

    def per_partition(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        pdf = pd.concat(list(batches), ignore_index=True).sort_values("offset", kind="stable")
        if state.exists:
            max_ts, wstart, wrec, wamt = state.get
            windows = {s: [r, a] for s, r, a in zip(wstart, wrec, wamt)}
        else:
            max_ts, windows = None, {}
        for ts, amount in zip(pdf["ts_us"], pdf["amount"]):
            ts = int(ts)
            if max_ts is None or ts >= max_ts - lateness:
                acc = windows.setdefault(ts - ts % width, [0, 0.0])
                acc[0] += 1
                acc[1] += float(amount)
            max_ts = ts if max_ts is None else max(max_ts, ts)
        done = sorted(s for s in windows if s + width <= max_ts - lateness)
        rows = [(key[0], int(key[1]), s, windows[s][0], windows[s][1], max_ts) for s in done]
        rows.append((key[0], int(key[1]), None, 0, 0.0, max_ts))
        for s in done:
            del windows[s]
        keep = sorted(windows)
        state.update((max_ts, keep, [int(windows[s][0]) for s in keep], [float(windows[s][1]) for s in keep]))
        yield pd.DataFrame(rows, columns=["topic", "partition", "window_start", "records", "amount", "progress"])

    return prepared.groupBy("topic", "partition").applyInPandasWithState(
        per_partition, PARTIAL_OUTPUT, PARTIAL_STATE, "append", GroupStateTimeout.NoTimeout
    )


def combine_windows(partials: DataFrame, lateness_seconds: int = 3600, window_seconds: int = 3600) -> DataFrame:
    """Second hop of :func:`windowed_counts_pipeline`, keyed by topic.

    Sums partial windows and emits a window once, never revised, when every partition seen
    has moved past its end by the lateness bound. Its input is a few rows per partition and
    batch, so one task per topic is cheap.
    """
    lateness = lateness_seconds * 1_000_000
    width = window_seconds * 1_000_000

    def per_topic(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        pdf = pd.concat(list(batches), ignore_index=True)
        if state.exists:
            parts, prog, wstart, wrec, wamt = state.get
            progress = dict(zip(parts, prog))
            windows = {s: [r, a] for s, r, a in zip(wstart, wrec, wamt)}
        else:
            progress, windows = {}, {}
        for part, start, records, amount, prog in zip(pdf["partition"], pdf["window_start"], pdf["records"], pdf["amount"], pdf["progress"]):
            part = int(part)
            progress[part] = max(progress.get(part, int(prog)), int(prog))
            if not pd.isna(start):
                acc = windows.setdefault(int(start), [0, 0.0])
                acc[0] += int(records)
                acc[1] += float(amount)
        closed_before = min(progress.values()) - lateness
        done = sorted(s for s in windows if s + width <= closed_before)
        rows = [(key[0], pd.Timestamp(s, unit="us", tz="UTC"), windows[s][0], windows[s][1]) for s in done]
        for s in done:
            del windows[s]
        keep = sorted(windows)
        state.update(
            (
                list(progress.keys()),
                [int(v) for v in progress.values()],
                keep,
                [int(windows[s][0]) for s in keep],
                [float(windows[s][1]) for s in keep],
            )
        )
        yield pd.DataFrame(rows, columns=["topic", "window_start", "records", "amount"])

    return partials.groupBy("topic").applyInPandasWithState(per_topic, WINDOW_OUTPUT, COMBINE_STATE, "append", GroupStateTimeout.NoTimeout)


def windowed_counts_pipeline(
    stream: DataFrame,
    work_dir: str,
    sink: str,
    lateness_seconds: int = 3600,
    window_seconds: int = 3600,
    available_now: bool = True,
    state_partitions: int | None = None,
) -> list[StreamingQuery]:
    """Hourly on-time record counts and amounts per topic, as two exactly-once hops.

    Hop one (:func:`windowed_partials`) writes partial windows and partition progress to
    ``work_dir/partials``; hop two (:func:`combine_windows`) streams those files and appends
    each final window to ``sink``. With ``available_now`` hop two starts after hop one has
    drained its input. ``state_partitions`` sizes the state of both hops when they first
    start. Returns the started queries.
    """
    spark = stream.sparkSession
    partials_path = f"{work_dir}/partials"
    first = append_to_parquet(
        windowed_partials(stream, lateness_seconds, window_seconds),
        partials_path,
        f"{work_dir}/_checkpoints/partials",
        available_now,
        state_partitions=state_partitions,
    )
    if available_now:
        first.awaitTermination()
    partials = spark.readStream.schema(PARTIAL_OUTPUT).parquet(partials_path)
    second = append_to_parquet(
        combine_windows(partials, lateness_seconds, window_seconds),
        sink,
        f"{work_dir}/_checkpoints/windows",
        available_now,
        state_partitions=state_partitions,
    )
    return [first, second]


def append_to_parquet(
    df: DataFrame,
    path: str,
    checkpoint: str,
    available_now: bool = True,
    partition_by: Sequence[str] = (),
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start an append-only Parquet file sink (exactly once per checkpointed batch).

    ``state_partitions`` sizes the state of a stateful ``df`` when the query first starts.
    """
    writer = df.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint).outputMode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return start_with_state_partitions(df.sparkSession, state_partitions, writer.start)
