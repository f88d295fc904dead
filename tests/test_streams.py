"""Streaming jobs on small made-up inputs that arrive file by file."""

import json
import os
import time

from pyspark.sql import functions as F

from lakegate.plans.event_jobs import fanout_stream, queued_uploads
from lakegate.sinks.tables import create_typed_table
from lakegate.streaming.audit import rate_breach_stream
from lakegate.streaming.ingest import auto_copy
from lakegate.streaming.queues import archive_messages
from lakegate.streaming.topics import append_to_parquet

LOGS = "log_id long, log_group string, log_stream string, ts timestamp, ingested_at timestamp, message string"


def land(df, folder, n):
    """Write one file that the file source takes after those landed before it."""
    df.coalesce(1).write.parquet(f"{folder}/step={n}")
    for name in os.listdir(f"{folder}/step={n}"):
        os.utime(f"{folder}/step={n}/{name}", (1_700_000_000 + n * 10,) * 2)


def gateway_lines(spark, lines):
    """Made-up gateway log lines from (log_id, ingested_at, requestTime, key)."""
    rows = [(i, "/gateway/a", "s", at, json.dumps({"requestTime": asked, "apiKey": key, "httpMethod": "GET", "resourcePath": "/x"})) for i, at, asked, key in lines]
    df = spark.createDataFrame(rows, "log_id long, log_group string, log_stream string, at string, message string")
    at = F.to_timestamp("at")
    return df.select("log_id", "log_group", "log_stream", at.alias("ts"), at.alias("ingested_at"), "message")


def test_a_clock_far_ahead_hides_no_breach(spark, scratch):
    landing = f"{scratch}/logs"
    burst = [(n, "2024-05-01 10:01:00", "01/May/2024:10:00:59 +0000", "k") for n in range(10, 40)]
    land(gateway_lines(spark, [(1, "2024-05-01 10:00:00", "01/Jan/2031:00:00:00 +0000", "k")]), landing, 0)
    land(gateway_lines(spark, burst[:20]), landing, 1)
    land(gateway_lines(spark, burst[15:]), landing, 2)  # five lines are delivered again
    land(gateway_lines(spark, [(99, "2024-05-01 11:00:00", "01/May/2024:11:00:00 +0000", None)]), landing, 3)
    logs = spark.readStream.schema(LOGS).option("maxFilesPerTrigger", 1).parquet(landing)
    keys = spark.createDataFrame([("k", "basic")], "api_key string, plan string")
    rate_breach_stream(logs, keys, f"{scratch}/breaches", f"{scratch}/checkpoint", state_partitions=2).awaitTermination()
    found = spark.read.parquet(f"{scratch}/breaches").select("api_key", F.col("bucket_start").cast("string"), "requests", "rate_limit")
    assert [tuple(r) for r in found.collect()] == [("k", "2024-05-01 10:00:59", 30, 25)]


def test_auto_copy_tells_files_of_one_name_apart(spark, scratch):
    # Made-up load files: both are called a.csv, and one has a non-integer id.
    for folder, rows in (("north", "1,Ann\n2,Bo\n"), ("south", "3,Cy\nN/A,Di\n")):
        os.makedirs(f"{scratch}/landing/{folder}")
        with open(f"{scratch}/landing/{folder}/a.csv", "w") as fh:
            fh.write("id,name\n" + rows)
    table = f"people_{os.path.basename(scratch).replace('-', '_')}"
    create_typed_table(spark, table, [("id", "BIGINT"), ("name", "VARCHAR(100)")], location=f"{scratch}/table", partition_by=[("load_id", "BIGINT")])
    auto_copy(spark, table, f"{scratch}/landing/*", 2, f"{scratch}/checkpoint", f"{scratch}/rejects").awaitTermination()
    assert sorted((r.id, r.name) for r in spark.table(table).collect()) == [(1, "Ann"), (2, "Bo")]
    assert [r.file.endswith("/south/a.csv") for r in spark.read.parquet(f"{scratch}/rejects").collect()] == [True]


def test_fanout_stream_publishes_whole_records_once(spark, scratch):
    # Made-up notifications whose records hold a field that no job knows.
    body = lambda key: '{"Records":[{"eventName":"ObjectCreated:Put","awsRegion":{"x":[1,2.5]},"s3":{"bucket":{"name":"b"},"object":{"key":"%s","size":7}}}]}' % key
    meta = spark.createDataFrame([("b", f"k {n}", {"filter-by": "this-filter-value", "owner": "o"}) for n in range(4)], "bucket string, object_key string, metadata map<string,string>")
    meta = meta.withColumn("fetched_at", F.current_timestamp())
    for run in range(2):
        rows = [(f"m{n}", body(f"k+{n}")) for n in (2 * run, 2 * run + 1)]
        land(spark.createDataFrame(rows, "message_id string, body string"), f"{scratch}/notes", run)
        notes = spark.readStream.schema("message_id string, body string").parquet(f"{scratch}/notes")
        for _ in range(2):  # a restart without new files delivers nothing
            fanout_stream(notes, meta, f"{scratch}/queue", f"{scratch}/checkpoint").awaitTermination()
    queue = spark.read.parquet(f"{scratch}/queue")
    assert sorted(r.message_id for r in queue.collect()) == ["m0", "m1", "m2", "m3"]
    assert all(json.loads(r.Message) == json.loads(body(f"k+{r.message_id[1]}"))["Records"][0] for r in queue.collect())
    assert {(r.object_key, r.size, r.event_time, r.owner) for r in queued_uploads(queue).collect()} == {(f"k+{n}", 7, None, "o") for n in range(4)}


def test_archive_state_expires_by_the_time_of_reading(spark, scratch):
    # Made-up messages; the horizon is one second, so entries of the first run are swept in the last.
    def run(n, rows):
        df = spark.createDataFrame(rows, "message_id string, body string, received_at string")
        land(df.withColumn("received_at", F.to_timestamp("received_at")), f"{scratch}/queue", n)
        stream = spark.readStream.schema("message_id string, body string, received_at timestamp").parquet(f"{scratch}/queue")
        append_to_parquet(archive_messages(stream, horizon_seconds=1, buckets=2), f"{scratch}/archive", f"{scratch}/checkpoint", state_partitions=2).awaitTermination()
        return sorted((r.message_id, r.body) for r in spark.read.parquet(f"{scratch}/archive").collect())

    at = "2026-03-01 00:00:0"
    assert run(0, [("a", "", at + "1"), ("a", "again", at + "2"), ("b", "x", at + "1")]) == [("a", ""), ("b", "x")]
    assert run(1, [("a", "soon", at + "1.5"), ("a", "later", at + "4")]) == [("a", ""), ("a", "later"), ("b", "x")]
    time.sleep(1.5)
    run(2, [("c", "y", at + "5")])
    held = spark.read.format("statestore").option("stateVarName", "archived").load(f"{scratch}/checkpoint")
    assert {r[0] for r in held.select("user_map_key.message_id" if "user_map_key" in held.columns else F.explode(F.map_keys("map_value"))["message_id"]).collect()} == {"c"}
