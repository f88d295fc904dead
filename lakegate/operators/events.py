"""Object notifications, bus events, queue messages and order payloads.

Every operator is stateless and works on batch and streaming frames alike. Lookups per
record (object metadata, object bodies) are joins; event
patterns become column predicates over VARIANT-parsed JSON, so presence and JSON type are
checked, not just values.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakegate.functions.json import bind, json_kind, json_string, parse_json_object
from lakegate.functions.text import decode_object_key
from lakegate.sources.inventory import stored_files

# ---------------------------------------------------------------------------------------------
# Object-store notifications
# ---------------------------------------------------------------------------------------------

# Fields of a notification record that jobs read; a record can have others.
RECORD_SCHEMA = """eventName STRING, eventTime STRING,
    s3 STRUCT<bucket: STRUCT<name: STRING>, object: STRUCT<key: STRING, size: BIGINT, eTag: STRING, sequencer: STRING>>"""


def flatten_notifications(df: DataFrame, body: str = "body", keep: Sequence[str] = ("message_id",)) -> DataFrame:
    """One row per record of each notification body.

    Columns: ``keep``, ``record_index`` (0-based), ``event_name``, ``event_time``, ``bucket``,
    ``raw_key`` (as in the record, URL-encoded), ``object_key`` (decoded: ``+`` to space,
    then ``%XX`` as UTF-8) and ``record``, a VARIANT with every field that the notification gave.
    Bodies that are not JSON as a whole, test events without ``Records`` and empty ``Records`` give
    no rows.
    """
    records = bind(parse_json_object(F.col(body)), lambda v: F.try_variant_get(v, F.lit("$.Records"), "array<variant>"))
    exploded = df.select(*keep, F.posexplode(records).alias("record_index", "record"))
    text = lambda path: F.try_variant_get("record", F.lit(path), "string")
    return exploded.select(
        *keep,
        F.col("record_index").cast("int").alias("record_index"),
        text("$.eventName").alias("event_name"),
        text("$.eventTime").alias("event_time"),
        text("$.s3.bucket.name").alias("bucket"),
        text("$.s3.object.key").alias("raw_key"),
        decode_object_key(text("$.s3.object.key")).alias("object_key"),
        "record",
    )


def event_name_matches(name: Column, pattern: str) -> Column:
    """Event-name match: a trailing ``*`` matches any name starting with what precedes it."""
    if pattern.endswith("*"):
        return name.startswith(pattern[:-1])
    return name == pattern


@dataclass(frozen=True)
class ObjectRoute:
    """A notification target: event-name patterns plus optional key prefix and suffix."""

    target: str
    events: Sequence[str]
    prefix: str | None = None
    suffix: str | None = None

    def predicate(self, event_name: Column, key: Column) -> Column:
        cond = None
        for p in self.events:
            c = event_name_matches(event_name, p)
            cond = c if cond is None else cond | c
        if self.prefix:
            cond = cond & key.startswith(self.prefix)
        if self.suffix:
            cond = cond & key.endswith(self.suffix)
        return F.coalesce(cond, F.lit(False))


def route_object_events(records: DataFrame, routes: Sequence[ObjectRoute]) -> DataFrame:
    """One row per record and matching route (a record may match several or none)."""
    matches = F.array_compact(
        F.array(*[F.when(r.predicate(F.col("event_name"), F.col("object_key")), F.lit(r.target)) for r in routes])
    )
    return records.select("*", F.explode(matches).alias("route"))


def latest_metadata(metadata: DataFrame, keys: Sequence[str] = ("bucket", "object_key"), ts: str = "fetched_at") -> DataFrame:
    """The most recently fetched metadata map per object (aggregated, so no key is gathered)."""
    return metadata.groupBy(*keys).agg(F.max_by("metadata", F.col(ts)).alias("metadata"))


def enrich_metadata(records: DataFrame, metadata: DataFrame) -> DataFrame:
    """Attach ``attributes``: ``bucket_name`` and ``object_key`` (the encoded key as in the
    record) overwritten by metadata entries of the same name, plus all other metadata entries.

    The lookup is a left join on bucket and decoded key, so events whose lookup fails keep
    the two base attributes.
    """
    meta = latest_metadata(metadata).withColumnRenamed("bucket", "__mb").withColumnRenamed("object_key", "__mk")
    joined = records.join(
        meta, (records["bucket"] == meta["__mb"]) & (records["object_key"] == meta["__mk"]), "left"
    ).drop("__mb", "__mk")
    md = F.coalesce(F.col("metadata"), F.create_map().cast("map<string,string>"))
    base = F.create_map(F.lit("bucket_name"), F.col("bucket"), F.lit("object_key"), F.col("raw_key"))
    kept = F.map_filter(base, lambda k, v: ~F.array_contains(F.map_keys(md), k))
    return joined.withColumn("attributes", F.map_concat(kept, md)).drop("metadata")


def wrap_envelopes(df: DataFrame, record: Column, attributes: Column) -> DataFrame:
    """A published message: ``Message`` (the record as JSON text) and ``MessageAttributes``
    (each value typed ``String``)."""
    typed = F.transform_values(attributes, lambda k, v: F.struct(F.lit("String").alias("Type"), v.alias("Value")))
    return df.withColumn("Message", F.to_json(record)).withColumn("MessageAttributes", typed)


def filter_subscriptions(df: DataFrame, policies: Mapping[str, Mapping[str, Sequence[str]]]) -> DataFrame:
    """Deliver each message to every subscription whose attribute allow-lists it meets.

    ``policies`` maps a subscription name to ``{attribute: [allowed values]}``; adds
    ``subscription`` and drops messages no subscription accepts.
    """
    attrs = F.col("MessageAttributes")
    matches = []
    for name, policy in policies.items():
        cond = F.lit(True)
        for attr, allowed in policy.items():
            cond = cond & F.coalesce(F.try_element_at(attrs, F.lit(attr))["Value"].isin(list(allowed)), F.lit(False))
        matches.append(F.when(cond, F.lit(name)))
    return df.select("*", F.explode(F.array_compact(F.array(*matches))).alias("subscription"))


def unwrap_envelopes(df: DataFrame, message: str = "Message", message_schema: T.StructType | str | None = None) -> DataFrame:
    """Parse a delivered message: ``attributes`` (plain values) and the parsed ``body``."""
    out = df.withColumn("attributes", F.transform_values(F.col("MessageAttributes"), lambda k, v: v["Value"]))
    if message_schema is not None:
        out = out.withColumn("body", F.from_json(F.col(message), message_schema))
    return out


# ---------------------------------------------------------------------------------------------
# Bus events and patterns
# ---------------------------------------------------------------------------------------------


def _leaf_predicate(kind: Column, text: Column, allowed: Sequence[Any], number: Column | None) -> Column:
    cond = F.lit(False)
    for value in allowed:
        if isinstance(value, Mapping) and "prefix" in value:
            cond = cond | ((kind == "string") & text.startswith(value["prefix"]))
        elif isinstance(value, str):
            cond = cond | ((kind == "string") & (text == value))
        elif isinstance(value, bool):
            cond = cond | ((kind == "boolean") & (text == F.lit(str(value).lower())))
        elif isinstance(value, (int, float)) and number is not None:
            cond = cond | (kind.isin("integer", "number") & (number == F.lit(float(value))))
        elif value is None:
            cond = cond | (kind == "null")
    return F.coalesce(cond, F.lit(False))


def json_pattern(v: Column, pattern: Mapping[str, Any], path: str = "$") -> Column:
    """Match a VARIANT against a nested pattern: every field must be present and equal one of
    its listed values (exactly, or by ``{"prefix": ...}``), with the JSON type checked."""
    cond = F.lit(True)
    for key, expected in pattern.items():
        sub = f"{path}.{key}" if key.isidentifier() else f"{path}['{key}']"
        if isinstance(expected, Mapping):
            cond = cond & json_pattern(v, expected, sub)
        else:
            kind = json_kind(v, sub)
            text = F.try_variant_get(v, F.lit(sub), "string")
            number = F.try_variant_get(v, F.lit(sub), "double")
            cond = cond & _leaf_predicate(kind, text, expected, number)
    return cond


DETAIL_VARIANT = "detail_v"


def with_detail_variant(df: DataFrame, detail: str = "detail") -> DataFrame:
    """Add ``detail_v``: the ``detail`` text parsed once as a VARIANT object (null otherwise)."""
    return df if DETAIL_VARIANT in df.columns else df.withColumn(DETAIL_VARIANT, parse_json_object(F.col(detail)))


def _envelope_matches(col: Column, allowed: Sequence[Any]) -> Column:
    """Envelope fields are text columns: plain comparisons, which reach the file scan."""
    cond = col.isin([value for value in allowed if isinstance(value, str)])
    for value in allowed:
        if isinstance(value, Mapping) and "prefix" in value:
            cond = cond | col.startswith(value["prefix"])
    return cond


def _pattern_matcher(pattern: Mapping[str, Any]):
    """A one-argument function matching a VARIANT against ``pattern`` (for :func:`bind`)."""

    def match(v: Column) -> Column:
        return json_pattern(v, pattern)

    return match


def bus_event_pattern(
    pattern: Mapping[str, Any],
    columns: Mapping[str, str] | None = None,
) -> Column:
    """Predicate for a bus-event pattern over a table with one column per envelope field and
    the parsed detail in ``detail_v`` (see :func:`with_detail_variant`). ``columns`` maps
    pattern names to column names (``detail-type`` to ``detail_type`` by default)."""
    columns = {"detail-type": "detail_type", **(columns or {})}
    cond = F.lit(True)
    for key, expected in pattern.items():
        if key == "detail":
            cond = cond & F.coalesce(bind(F.col(DETAIL_VARIANT), _pattern_matcher(expected)), F.lit(False))
            continue
        cond = cond & _envelope_matches(F.col(columns.get(key, key)), expected)
    return cond


def match_events(df: DataFrame, pattern: Mapping[str, Any], columns: Mapping[str, str] | None = None) -> DataFrame:
    """Events matching ``pattern`` (see :func:`bus_event_pattern`), with ``detail_v`` added."""
    return with_detail_variant(df).where(bus_event_pattern(pattern, columns))


@dataclass(frozen=True)
class Target:
    """A rule target. A constant ``input`` replaces the event payload."""

    name: str
    input: Mapping[str, str] | None = None


@dataclass(frozen=True)
class EventRule:
    name: str
    pattern: Mapping[str, Any]
    targets: Sequence[Target] = field(default_factory=tuple)


def dispatch_events(df: DataFrame, rules: Sequence[EventRule], columns: Mapping[str, str] | None = None) -> DataFrame:
    """One row per event, matching rule and target, with ``rule``, ``target`` and ``input``
    (the target's constant input as a string map, or the event's detail text under ``detail``)."""
    df = with_detail_variant(df)
    entries = []
    for rule in rules:
        cond = bus_event_pattern(rule.pattern, columns)
        for t in rule.targets:
            if t.input is not None:
                payload = F.create_map(*[x for k, v in t.input.items() for x in (F.lit(k), F.lit(v))])
            else:
                payload = F.create_map(F.lit("detail"), F.col("detail"))
            entries.append(F.when(cond, F.struct(F.lit(rule.name).alias("rule"), F.lit(t.name).alias("target"), payload.alias("input"))))
    return df.select("*", F.inline(F.array_compact(F.array(*entries))))


def parse_event_time(text: Column) -> Column:
    """ISO-8601 instant text (``2026-03-01T00:00:00Z``) as a timestamp; null when malformed."""
    return text.try_cast("timestamp")


# ---------------------------------------------------------------------------------------------
# Queue messages
# ---------------------------------------------------------------------------------------------


def admit_messages(
    df: DataFrame,
    max_bytes: int = 2048,
    retention_seconds: int = 86_400,
    delay_seconds: int = 5,
) -> DataFrame:
    """Label each message ``oversized``, ``expired``, ``delayed`` or ``ready`` (first match wins).

    Oversized: UTF-8 body longer than ``max_bytes``. Expired: received more than
    ``retention_seconds`` after sending. Delayed: received less than ``delay_seconds`` after
    sending. Late rows are labelled, never dropped.
    """
    wait = F.unix_micros("received_at") - F.unix_micros("sent_at")
    label = (
        F.when(F.octet_length("body") > max_bytes, F.lit("oversized"))
        .when(wait > F.lit(retention_seconds * 1_000_000), F.lit("expired"))
        .when(wait < F.lit(delay_seconds * 1_000_000), F.lit("delayed"))
        .otherwise(F.lit("ready"))
    )
    return df.withColumn("label", label)


def unprocessed_messages(failed: DataFrame, received: DataFrame) -> DataFrame:
    """Failed messages that no delivery ever processed: one row per message, ready to be sent again.

    ``failed`` is the dead-letter table and ``received`` the deliveries; a delivery is a message_id
    with its receive_count. One that was received and is not in ``failed`` succeeded. Returns
    message_id, queue, failures, last_failed_at, last_error and body, the latter ones from the
    failed delivery with the largest receive_count.
    """
    key = ["message_id", "receive_count"]
    letter = F.struct("failed_at", "queue", "error", "original_body")
    letters = failed.select(*key, letter.alias("letter"))
    # Only ids of the received messages are needed, not their bodies.
    seen = received.select(*key, F.lit(None).cast(letters.schema["letter"].dataType).alias("letter"))
    deliveries = letters.union(seen).groupBy(*key).agg(F.max("letter").alias("letter"))
    failure = F.col("letter").isNotNull()
    messages = deliveries.groupBy("message_id").agg(
        F.count_if(failure).alias("failures"),
        F.count_if(~failure).alias("successes"),
        F.max_by("letter", F.when(failure, F.col("receive_count"))).alias("last"),
    )
    return messages.where((F.col("failures") > 0) & (F.col("successes") == 0)).select(
        "message_id",
        "last.queue",
        "failures",
        F.col("last.failed_at").alias("last_failed_at"),
        F.col("last.error").alias("last_error"),
        F.col("last.original_body").alias("body"),
    )


def process_messages(df: DataFrame, transform, body: str = "body", key: str = "message_id") -> DataFrame:
    """Apply a Column ``transform`` to each body: ``status`` success with ``result``, or
    failure with ``error`` and the ``original_body``.

    A transform returns the result, or a pair of result and error text; a message fails where
    there is an error text, or no result for a present body. Use ``try_*`` functions, so that a
    bad row never aborts the batch.
    """
    outcome = transform(F.col(body))
    result, error = outcome if isinstance(outcome, tuple) else (outcome, F.lit(None).cast("string"))
    failed = error.isNotNull() | (F.col(body).isNotNull() & result.isNull())
    return df.select(
        F.col(key),
        F.when(failed, F.lit("failure")).otherwise(F.lit("success")).alias("status"),
        F.when(~failed, result).alias("result"),
        F.when(failed, F.coalesce(error, F.lit("transform produced no result"))).alias("error"),
        F.when(failed, F.col(body)).alias("original_body"),
    )


def reverse_text(body: Column) -> Column:
    """The example message transform: the body reversed by Unicode code point."""
    return F.reverse(body)


# ---------------------------------------------------------------------------------------------
# Order payloads
# ---------------------------------------------------------------------------------------------


def _field_checks(e: Column, name: str, kind_ok: Column, min_check: Column | None, prefix: str) -> list[Column]:
    kind = json_kind(e, f"$.{name}")
    checks = [
        F.when(kind == "missing", F.lit(f"{prefix}_missing")),
        F.when((kind != "missing") & ~kind_ok, F.lit(f"{prefix}_type")),
    ]
    if min_check is not None:
        checks.append(F.when((kind != "missing") & kind_ok & min_check, F.lit(f"{prefix}_min")))
    return checks


def order_violations(v: Column, items: Column) -> Column:
    """Sorted, distinct violation codes of a parsed order body (an empty array when valid).

    ``v`` is the body parsed as a VARIANT object (null when the text is not a JSON object) and
    ``items`` its ``items`` field as ``array<variant>``; pass columns, so the text is parsed
    once per row. Payload rules: required ``items`` array of objects with a string ``productId``,
    an integer ``quantity`` of at least 1 and a number ``price`` of at least 0; a required
    number ``totalAmount`` of at least 0; an optional ``shippingAddress`` object whose present
    ``street``, ``city``, ``state`` and ``zipCode`` are strings. JSON null counts as present
    with the wrong type; numbers written as text are wrong types.
    """
    # The extracted array answers "is it an array" without merging the schemas of its items.
    items_present = F.try_variant_get(v, F.lit("$.items"), "variant").isNotNull()
    items_kind = F.when(items.isNotNull(), F.lit("array")).when(items_present, F.lit("other")).otherwise(F.lit("missing"))

    def element_codes(e: Column) -> Column:
        is_obj = json_kind(e) == "object"
        qty_kind = json_kind(e, "$.quantity")
        price_kind = json_kind(e, "$.price")
        qty = F.try_variant_get(e, F.lit("$.quantity"), "double")
        price = F.try_variant_get(e, F.lit("$.price"), "double")
        codes = [
            *_field_checks(e, "productId", json_kind(e, "$.productId") == "string", None, "productId"),
            *_field_checks(e, "quantity", (qty_kind == "integer") | ((qty_kind == "number") & (qty == F.floor(qty))), qty < 1, "quantity"),
            *_field_checks(e, "price", price_kind.isin("integer", "number"), price < 0, "price"),
        ]
        return F.when(is_obj, F.array_compact(F.array(*codes))).otherwise(F.array(F.lit("item_type")))

    total_kind = json_kind(v, "$.totalAmount")
    total = F.try_variant_get(v, F.lit("$.totalAmount"), "double")
    ship_kind = json_kind(v, "$.shippingAddress")
    address_bad = F.lit(False)
    for name in ("street", "city", "state", "zipCode"):
        k = json_kind(v, f"$.shippingAddress.{name}")
        address_bad = address_bad | ((k != "missing") & (k != "string"))
    top = F.array(
        F.when(items_kind == "missing", F.lit("items_missing")),
        F.when((items_kind != "missing") & (items_kind != "array"), F.lit("items_type")),
        *_field_checks(v, "totalAmount", total_kind.isin("integer", "number"), total < 0, "totalAmount"),
        F.when((ship_kind != "missing") & (ship_kind != "object"), F.lit("shippingAddress_type")),
        F.when((ship_kind == "object") & address_bad, F.lit("address_field_type")),
    )
    per_item = F.when(items.isNotNull(), F.flatten(F.transform(items, element_codes))).otherwise(F.array().cast("array<string>"))
    all_codes = F.array_sort(F.array_distinct(F.concat(F.array_compact(top), per_item)))
    return F.when(v.isNull(), F.array(F.lit("invalid_json"))).otherwise(all_codes)


def validate_payloads(df: DataFrame, body: str = "body") -> DataFrame:
    """Adds ``violations`` (sorted codes joined by commas) and ``valid`` (no violation)."""
    codes = bind(
        parse_json_object(F.col(body)),
        lambda v: order_violations(v, F.try_variant_get(v, F.lit("$.items"), "array<variant>")),
    )
    return df.withColumn("__codes", codes).select(
        *df.columns,
        F.concat_ws(",", F.col("__codes")).alias("violations"),
        (F.size("__codes") == 0).alias("valid"),
    )


def order_lines(orders: DataFrame, body: str = "body", keep: Sequence[str] = ("request_id", "received_at", "api_key")) -> DataFrame:
    """One row per item of each (valid) order: ``line_no`` (0-based), ``product_id``,
    ``quantity``, ``price`` and the order's ``total_amount``."""
    v = F.try_parse_json(F.col(body))
    parsed = orders.select(
        *keep,
        F.try_variant_get(v, F.lit("$.items"), "array<variant>").alias("__items"),
        F.try_variant_get(v, F.lit("$.totalAmount"), "double").alias("total_amount"),
    )
    exploded = parsed.select(*keep, "total_amount", F.posexplode("__items").alias("line_no", "__e"))
    e = F.col("__e")
    return exploded.select(
        *keep[:1],
        F.col("line_no").cast("int").alias("line_no"),
        *keep[1:],
        json_string(e, "$.productId").alias("product_id"),
        F.try_variant_get(e, F.lit("$.quantity"), "bigint").alias("quantity"),
        F.try_variant_get(e, F.lit("$.price"), "double").alias("price"),
        "total_amount",
    )


# ---------------------------------------------------------------------------------------------
# Object fetches
# ---------------------------------------------------------------------------------------------


def fetch_objects(requests: DataFrame, objects: DataFrame, suffix: str = " works!!!") -> DataFrame:
    """Answer object requests from a store scan.

    ``requests`` has ``bucket`` and an encoded ``object``; ``objects`` has ``bucket``,
    ``object_key`` and ``content`` (bytes). The key is decoded (``+`` to space, then ``%XX``);
    ``result`` is the object's UTF-8 text plus ``suffix``, else ``error`` names key and bucket.
    """
    decoded = requests.withColumn("object_key", decode_object_key(F.col("object")))
    # Keep only requested objects before the join, so unrequested bodies never move.
    wanted = decoded.select(F.col("bucket").alias("__b"), F.col("object_key").alias("__k")).distinct()
    store = objects.select(F.col("bucket").alias("__b"), F.col("object_key").alias("__k"), "content").join(
        wanted, ["__b", "__k"], "left_semi"
    )
    joined = decoded.join(store, (F.col("bucket") == F.col("__b")) & (F.col("object_key") == F.col("__k")), "left")
    found = F.col("__k").isNotNull()
    return joined.select(
        *[c for c in decoded.columns],
        F.when(found, F.concat(F.col("content").cast("string"), F.lit(suffix))).alias("result"),
        F.when(
            ~found,
            F.format_string("Error getting object %s from bucket %s.", F.col("object_key"), F.col("bucket")),
        ).alias("error"),
    )


def store_scan(spark, root: str, bucket: str) -> DataFrame:
    """Objects under ``root`` as ``bucket, object_key, content`` (keys relative to ``root``)."""
    files = stored_files(spark, root)
    local = root.startswith("file:") or "://" not in root
    base = root[len("file:"):] if root.startswith("file:") else root
    prefix = base.rstrip("/") + "/"
    path = F.regexp_replace(F.col("path"), r"^file:", "") if local else F.col("path")
    key = F.when(path.startswith(prefix), F.substring(path, len(prefix) + 1, 1 << 30))
    return files.select(F.lit(bucket).alias("bucket"), key.alias("object_key"), "content")


def empty_objects(requests: DataFrame, objects: DataFrame, root: str, bucket: str) -> DataFrame:
    """Requested objects that exist without content, in the columns of :func:`store_scan`.

    Spark's file scans skip empty files, so requested keys that ``objects`` lacks are looked up in
    the store, by the tasks that hold them.
    """
    keys = requests.where(F.col("bucket") == bucket).select(decode_object_key(F.col("object")).alias("object_key")).distinct()
    unknown = keys.where(F.col("object_key").isNotNull()).join(objects.where(F.col("bucket") == bucket).select("object_key"), "object_key", "left_anti")
    base = re.sub(r"^file:/+", "/", root).rstrip("/")

    def look_up(batches):
        files, folder = pyarrow.fs.FileSystem.from_uri(base)
        for batch in batches:
            asked = [key for key in batch["object_key"].to_pylist() if key and ".." not in key.split("/")]
            found = files.get_file_info([f"{folder}/{key}" for key in asked])
            empty = [key for key, info in zip(asked, found) if info.is_file and info.size == 0]
            yield pa.RecordBatch.from_pydict({"object_key": pa.array(empty, pa.string())})

    return unknown.mapInArrow(look_up, "object_key string").select(F.lit(bucket).alias("bucket"), "object_key", F.lit(b"").alias("content"))


def dead_letter_summary(failures: DataFrame) -> DataFrame:
    """Failures per queue, UTC hour and exact error text.

    A failure is one delivery (``message_id`` and ``receive_count``); rows written again after a
    restart count once. Counting removes copies first, so an outage's hour is not gathered.
    """
    return (
        failures.dropDuplicates(["message_id", "receive_count"])
        .groupBy("queue", F.date_trunc("hour", "failed_at").alias("hour_start"), "error")
        .agg(
            F.count(F.lit(1)).alias("failures"),
            F.count_distinct("message_id").alias("messages"),
            F.max("failed_at").alias("last_failed_at"),
        )
    )
