"""Starting streaming queries with a chosen state store and number of state partitions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
CHANGELOG = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def start_with_state_partitions(
    spark: SparkSession, state_partitions: int | None, start: Callable[[], StreamingQuery]
) -> StreamingQuery:
    """Run ``start`` with the RocksDB state store and ``state_partitions`` shuffle partitions.

    A stateful query fixes both when it first starts and keeps them in the checkpoint, so this
    only affects new queries; restarts keep what is recorded. RocksDB holds state on the executors'
    disks, so it can outgrow their memory, and a batch uploads only its changes. ``None`` leaves the session's number of partitions alone.
    """
    chosen = {STATE_STORE: ROCKSDB, CHANGELOG: "true"}
    if state_partitions is not None:
        chosen[SHUFFLE_PARTITIONS] = str(state_partitions)
    before = {key: spark.conf.get(key, None) for key in chosen}
    for key, value in chosen.items():
        spark.conf.set(key, value)
    try:
        return start()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
