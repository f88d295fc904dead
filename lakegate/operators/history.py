"""Keyed change logs and versioned object inventories, answered as DataFrame queries.

These operators return rows or action lists; they never delete or move data.

Current state per key uses ``max_by`` in an aggregation rather than ``row_number`` over a
window: the aggregation combines map-side, so a key with a huge history is reduced before the
shuffle. Where order within a key is the point (previous image, successor version), the key's
history is cut into order-preserving ranges (:func:`previous_within`), so a hot key spreads over
many tasks; the newest-N rule uses a ``row_number`` filter that Spark limits map-side.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakegate.functions.time import age_days, as_of_literal, utc_instant


def latest_state(
    changes: DataFrame,
    keys: Sequence[str],
    seq: str = "seq",
    op: str = "op",
    remove_value: str = "REMOVE",
) -> DataFrame:
    """The current row per key: the change with the largest ``seq`` decides; keys whose last
    change is a removal are left out. Copies of one change (same ``seq``) are harmless."""
    others = [c for c in changes.columns if c not in keys]
    latest = changes.groupBy(*keys).agg(F.max_by(F.struct(*others), F.col(seq)).alias("__last"))
    return latest.select(*keys, "__last.*").where(F.col(op) != remove_value).drop(op)


def state_as_of(
    changes: DataFrame,
    keys: Sequence[str],
    at: str | datetime,
    ts: str = "ts",
    seq: str = "seq",
    op: str = "op",
) -> DataFrame:
    """The table as it stood at ``at`` (inclusive): changes up to then, reduced by :func:`latest_state`."""
    return latest_state(changes.where(F.col(ts) <= as_of_literal(at)), keys, seq, op)


def restore_plan(
    changes: DataFrame,
    keys: Sequence[str],
    attributes: Sequence[str],
    at: str | datetime,
    ts: str = "ts",
    seq: str = "seq",
    op: str = "op",
    remove_value: str = "REMOVE",
) -> DataFrame:
    """The writes and deletes that turn the current table back into the one at ``at`` (inclusive).

    Returns the keys, ``action`` and ``attributes``: PUT carries the past values of an item that is
    gone or has others now, DELETE names an item that did not exist then. Nulls are equal to each
    other, and so are NaNs. One aggregation over the changes finds both states of every key.
    """
    image = F.struct(F.when(F.col(op) != remove_value, F.struct(*attributes)).alias("item"))
    past = F.col(ts) <= as_of_literal(at)
    states = changes.groupBy(*keys).agg(
        F.max_by(image, F.col(seq))["item"].alias("__now"),
        F.max_by(image, F.when(past, F.col(seq)))["item"].alias("__then"),
    )
    action = F.when(F.col("__then").isNotNull(), F.lit("PUT")).otherwise(F.lit("DELETE"))
    changed = states.where(~F.col("__then").eqNullSafe(F.col("__now")))
    return changed.select(*keys, action.alias("action"), *[F.col("__then")[a].alias(a) for a in attributes])


def previous_within(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    carry: Sequence[str],
    bucket_col: str,
    buckets: int = 256,
    descending: bool = False,
) -> DataFrame:
    """Add ``__prev``: the ``carry`` columns of the previous row of the same key in ``order``
    (the next row when ``descending``), or null for the first.

    ``lag`` over a window partitioned by the key would put a key holding a large share of
    all rows in one task. Instead the ordering column ``bucket_col`` (numeric or timestamp,
    monotone in ``order``) is cut into ``buckets`` equal ranges: rows are ordered within
    (key, range), and the first row of each range takes the last row of the key's previous
    non-empty range, found from one summary row per (key, range).
    """
    value = F.col(bucket_col).cast("double") if not isinstance(df.schema[bucket_col].dataType, T.TimestampType) \
        else F.unix_micros(F.col(bucket_col)).cast("double")
    bounds = df.agg(F.min(value).alias("__lo"), F.max(value).alias("__hi"))
    span = (F.col("__hi") - F.col("__lo")) / F.lit(buckets) + F.lit(1.0)
    ranged = df.crossJoin(F.broadcast(bounds)).withColumn("__r", F.floor((value - F.col("__lo")) / span).cast("int")).drop("__lo", "__hi")
    sort = [F.desc(c) if descending else F.asc(c) for c in order]
    w = Window.partitionBy(*keys, "__r").orderBy(*sort)
    row = F.struct(*[F.col(c) for c in carry])
    inner = ranged.withColumn("__prev", F.lag(row).over(w)).withColumn("__first", F.row_number().over(w) == 1)
    pick = F.min_by if descending else F.max_by
    last = ranged.groupBy(*keys, "__r").agg(pick(row, F.struct(*[F.col(c) for c in order])).alias("__last"))
    wr = Window.partitionBy(*keys).orderBy(F.desc("__r") if descending else F.asc("__r"))
    carried = last.select(*[F.col(k).alias(f"__ck{i}") for i, k in enumerate(keys)], F.col("__r").alias("__cr"),
                          F.lag("__last").over(wr).alias("__carry"))
    cond = F.col("__r") == F.col("__cr")
    for i, k in enumerate(keys):
        cond = cond & F.col(k).eqNullSafe(F.col(f"__ck{i}"))
    joined = inner.join(carried, cond, "left")
    return joined.withColumn("__prev", F.when(F.col("__first"), F.col("__carry")).otherwise(F.col("__prev"))).drop(
        "__r", "__first", "__cr", "__carry", *[f"__ck{i}" for i in range(len(keys))]
    )


def change_feed(
    changes: DataFrame,
    keys: Sequence[str],
    attributes: Sequence[str],
    seq: str = "seq",
    op: str = "op",
    remove_value: str = "REMOVE",
    view: str = "NEW_AND_OLD_IMAGES",
) -> DataFrame:
    """One record per distinct change with the new and/or old image of ``attributes``.

    The new image is the change's own attributes (null for a removal); the old image is the
    previous change of the same key in ``seq`` order (null when none or when that was a
    removal). ``view`` is ``KEYS_ONLY``, ``NEW_IMAGE``, ``OLD_IMAGE`` or ``NEW_AND_OLD_IMAGES``.
    """
    distinct = changes.dropDuplicates([seq])
    removed = F.col(op) == remove_value
    imaged = distinct.withColumn("__new", F.when(~removed, F.struct(*[F.col(a) for a in attributes])))
    with_prev = previous_within(imaged, keys, [seq], ["__new"], seq)
    with_images = with_prev.select(
        *keys,
        seq,
        *[c for c in distinct.columns if c not in set(keys) | {seq} | set(attributes) | {op}],
        F.col(op).alias("event_name"),
        "__new",
        F.col("__prev.__new").alias("__old"),
    )
    cols = [c for c in with_images.columns if c not in ("__new", "__old")]
    new_cols = [F.col(f"__new.{a}").alias(f"new_{a}") for a in attributes]
    old_cols = [F.col(f"__old.{a}").alias(f"old_{a}") for a in attributes]
    if view == "KEYS_ONLY":
        return with_images.select(*cols)
    if view == "NEW_IMAGE":
        return with_images.select(*cols, *new_cols)
    if view == "OLD_IMAGE":
        return with_images.select(*cols, *old_cols)
    return with_images.select(*cols, *new_cols, *old_cols)


def replay_feed(feed: DataFrame, keys: Sequence[str], attributes: Sequence[str], seq: str = "seq") -> DataFrame:
    """Replay a change feed: the last new image per key, leaving out keys last removed."""
    last = feed.groupBy(*keys).agg(F.max_by(F.struct("event_name", *[f"new_{a}" for a in attributes], seq), F.col(seq)).alias("l"))
    return last.where(F.col("l.event_name") != "REMOVE").select(
        *keys, F.col(f"l.{seq}").alias(seq), *[F.col(f"l.new_{a}").alias(a) for a in attributes]
    )


def index_projection(
    items: DataFrame,
    table_keys: Sequence[str],
    index_keys: Sequence[str],
    projection: str | Sequence[str] = "ALL",
) -> DataFrame:
    """A secondary index over current items: rows with every index key present, carrying the
    index keys, the table keys and the projected attributes (``KEYS_ONLY``, ``ALL`` or a list
    for ``INCLUDE``)."""
    present = F.lit(True)
    for k in index_keys:
        present = present & F.col(k).isNotNull()
    keys = list(dict.fromkeys([*index_keys, *table_keys]))
    if projection == "ALL":
        extra = [c for c in items.columns if c not in keys]
    elif projection == "KEYS_ONLY":
        extra = []
    else:
        extra = [c for c in projection if c not in keys]
    return items.where(present).select(*keys, *extra)


def write_index(index: DataFrame, path: str, index_keys: Sequence[str], partitions: int | None = None) -> None:
    """Store an index range-partitioned and sorted by its keys.

    Range partitioning on all index keys splits a hot partition key across files by its sort
    key, and each file is sorted, so key lookups read few row groups.
    """
    n = partitions or index.sparkSession.sparkContext.defaultParallelism
    (
        index.repartitionByRange(n, *index_keys)
        .sortWithinPartitions(*index_keys)
        .write.mode("errorifexists")
        .parquet(path)
    )


def unexpired(items: DataFrame, as_of: str | datetime, ttl: str = "ttl") -> DataFrame:
    """Items whose own expiry (epoch seconds) has not passed; a null expiry never expires."""
    cutoff = int(utc_instant(as_of).timestamp())
    return items.where(F.col(ttl).isNull() | (F.col(ttl) >= F.lit(cutoff)))


# ---------------------------------------------------------------------------------------------
# Object inventories
# ---------------------------------------------------------------------------------------------

# Target storage tier by minimum age in days, oldest first; younger objects stay STANDARD.
TIER_BY_AGE = [(365, "DEEP_ARCHIVE"), (90, "STANDARD_IA"), (30, "INTELLIGENT_TIERING")]
# Tiers from warmest to coldest.
TIER_ORDER = ["STANDARD", "INTELLIGENT_TIERING", "STANDARD_IA", "DEEP_ARCHIVE"]


def lifecycle_plan(
    inventory: DataFrame,
    as_of: str | datetime,
    tiers: Sequence[tuple[int, str]] = TIER_BY_AGE,
    expire_after_days: int = 3650,
    tier_order: Sequence[str] = TIER_ORDER,
) -> DataFrame:
    """Target tier or expiry for each current version by age.

    ``action`` is ``expire`` at or past ``expire_after_days``, ``transition`` when the target
    tier is colder than the current class, else ``none``.
    """
    age = age_days(F.col("last_modified"), as_of)
    current = inventory.where(F.col("is_latest") & ~F.col("is_delete_marker")).withColumn("age_days", age)
    target = F.when(F.col("age_days") >= expire_after_days, F.lit(None).cast("string"))
    for days, tier in tiers:
        target = target.when(F.col("age_days") >= days, F.lit(tier))
    target = target.otherwise(F.lit(tier_order[0]))
    rank = F.create_map(*[x for i, t in enumerate(tier_order) for x in (F.lit(t), F.lit(i))])
    action = (
        F.when(F.col("age_days") >= expire_after_days, F.lit("expire"))
        .when(F.coalesce(rank[F.col("target_class")] > rank[F.col("storage_class")], F.lit(False)), F.lit("transition"))
        .otherwise(F.lit("none"))
    )
    planned = current.withColumn("target_class", target)
    return planned.select("bucket", "object_key", "version_id", "age_days", "storage_class", "target_class", action.alias("action"))


def noncurrent_versions(inventory: DataFrame, as_of: str | datetime, days: int = 90) -> DataFrame:
    """Versions superseded at least ``days`` ago; a version becomes noncurrent when its
    successor (by ``last_modified``, then ``version_id``) arrives."""
    nxt = previous_within(
        inventory.select("bucket", "object_key", "version_id", "last_modified"),
        ["bucket", "object_key"],
        ["last_modified", "version_id"],
        ["last_modified"],
        "last_modified",
        descending=True,
    )
    since = nxt.select("bucket", "object_key", "version_id", F.col("__prev.last_modified").alias("noncurrent_since"))
    return (
        since.where(F.col("noncurrent_since").isNotNull())
        .withColumn("days_noncurrent", age_days(F.col("noncurrent_since"), as_of))
        .where(F.col("days_noncurrent") >= days)
    )


def keep_last_tagged(
    inventory: DataFrame,
    as_of: str | datetime,
    keep: int = 10,
    tag_prefix: str = "v",
    untagged_after_seconds: int = 86_400,
) -> DataFrame:
    """Versions to expire under two prioritised rules.

    Rule 1: among versions with a tag starting with ``tag_prefix``, all but the newest
    ``keep`` per object expire (newest by ``last_modified``, ties to the larger version id).
    Rule 2: versions without tags, older than ``untagged_after_seconds``, expire. A version
    matched by rule 1 is not considered by rule 2.
    """
    tagged = F.coalesce(F.exists("tags", lambda t: t.startswith(tag_prefix)), F.lit(False))
    untagged = F.col("tags").isNull() | (F.size("tags") == 0)
    cutoff = as_of_literal(as_of) - F.make_interval(secs=F.lit(untagged_after_seconds))
    # The newest ``keep`` per object: a row_number filter that Spark limits map-side before
    # the shuffle, so a hot object's versions are never gathered; the rest expire.
    w = Window.partitionBy("bucket", "object_key").orderBy(F.desc("last_modified"), F.desc("version_id"))
    tagged_rows = inventory.where(tagged).select("bucket", "object_key", "version_id", "last_modified")
    newest = tagged_rows.withColumn("__rank", F.row_number().over(w)).where(F.col("__rank") <= keep)
    rule1 = tagged_rows.join(newest.select("bucket", "object_key", "version_id"), ["bucket", "object_key", "version_id"], "left_anti").select(
        "bucket", "object_key", "version_id", F.lit(1).alias("rule")
    )
    rule2 = inventory.where(~tagged & untagged & (F.col("last_modified") < cutoff)).select(
        "bucket", "object_key", "version_id", F.lit(2).alias("rule")
    )
    return rule1.unionByName(rule2)


def replication_backlog(
    source: DataFrame,
    replica: DataFrame,
    as_of: str | datetime,
    target_minutes: int = 15,
    prefix: str | None = None,
) -> DataFrame:
    """Source versions missing from the replica, flagged ``overdue`` when older than the target."""
    if prefix:
        source = source.where(F.col("object_key").startswith(prefix))
    missing = source.join(replica.select("bucket", "object_key", "version_id"), ["bucket", "object_key", "version_id"], "left_anti")
    cutoff = as_of_literal(as_of) - F.make_interval(mins=F.lit(target_minutes))
    return missing.select("bucket", "object_key", "version_id", "last_modified", (F.col("last_modified") < cutoff).alias("overdue"))


# Lower bounds (days) of the storage-analysis age bands; the last band is open.
AGE_BAND_STARTS = [0, 15, 30, 45, 60, 75, 90, 120, 150, 180, 365, 730]


def age_band(age: Column, starts: Sequence[int] = AGE_BAND_STARTS) -> Column:
    """Band label ``lo-hi`` (inclusive) for an age in days, ``lo+`` for the last band."""
    out = None
    for lo, hi in zip(starts, list(starts[1:]) + [None]):
        label = f"{lo}+" if hi is None else f"{lo}-{hi - 1}"
        cond = age >= lo if hi is None else (age >= lo) & (age < hi)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out


def storage_summary(inventory: DataFrame, prefix: str, as_of: str | datetime) -> DataFrame:
    """Versions and bytes per storage class and age band under ``prefix``."""
    scoped = inventory.where(F.col("object_key").startswith(prefix) & ~F.col("is_delete_marker"))
    return scoped.groupBy(
        "storage_class", age_band(age_days(F.col("last_modified"), as_of)).alias("age_band")
    ).agg(F.count(F.lit(1)).alias("objects"), F.coalesce(F.sum("size"), F.lit(0)).cast("bigint").alias("bytes"))


def top_level_prefix(key: Column) -> Column:
    """The key up to and including its first ``/``, or the whole key when it has none."""
    pos = F.instr(key, "/")
    return F.when(pos > 0, F.substring(key, F.lit(1), pos)).otherwise(key)


def storage_growth(inventory: DataFrame) -> DataFrame:
    """Versions and bytes added per bucket, top-level prefix and month of ``last_modified``."""
    scoped = inventory.where(~F.col("is_delete_marker"))
    return scoped.groupBy(
        "bucket",
        top_level_prefix(F.col("object_key")).alias("prefix"),
        F.trunc(F.to_date("last_modified"), "month").alias("month"),
    ).agg(F.count(F.lit(1)).alias("versions"), F.coalesce(F.sum("size"), F.lit(0)).cast("bigint").alias("bytes"))
