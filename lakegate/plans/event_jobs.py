"""Event-driven jobs: upload triggers, bus rules, notification fan-out, queue and order reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakegate.functions.json import json_string
from lakegate.functions.text import parse_integer_text
from lakegate.functions.time import as_of_literal, whole_seconds_between
from lakegate.operators import events as E
from lakegate.operators.timeline import with_following
from lakegate.session import run_folder
from lakegate.sinks.writers import parquet_sink
from lakegate.sources.files import read_table
from lakegate.streaming.topics import append_to_parquet

LANDING_BUCKET = "lake-landing-4f2a"


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.flatten_notifications(read_table(spark, tables_dir, "object_notifications"))


def publish(requests: DataFrame, topic: str) -> DataFrame:
    """Write requests to a new folder of their topic, from which subscribers start the work or send
    the message, and return what was written."""
    spark, folder = requests.sparkSession, run_folder(requests.sparkSession, topic)
    parquet_sink(requests, folder)
    return spark.read.schema(requests.schema).parquet(folder)


def customer_upload_crawl_trigger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One crawl request per object created under the customer landing prefix."""
    r = _records(spark, tables_dir)
    hits = r.where(
        (F.col("bucket") == LANDING_BUCKET)
        & F.col("event_name").startswith("ObjectCreated:")
        & F.col("object_key").startswith("bronze/customers/")
    )
    requests = hits.select(
        "message_id", "record_index", "bucket", "object_key", "event_name", F.lit("bronze-customers-crawler").alias("crawler_name")
    )
    return publish(requests, "crawl-requests")


# Notification targets of the lake bucket: (target, event patterns, key prefix, key suffix).
OBJECT_ROUTES = [
    E.ObjectRoute("topic", ["ObjectCreated:*"], prefix="uploads/", suffix=".csv"),
    E.ObjectRoute("queue", ["ObjectRemoved:*"]),
    E.ObjectRoute("function", ["ObjectCreated:Put"], prefix="processing/"),
]


def route_object_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every object-store event record with each notification target whose name, prefix and suffix rules match."""
    routed = E.route_object_events(_records(spark, tables_dir), OBJECT_ROUTES)
    return routed.select("message_id", "record_index", "event_name", "bucket", "object_key", "route")


# The upload subscriber accepts messages whose ``filter-by`` attribute has this value.
FANOUT_POLICIES = {"uploads-subscriber": {"filter-by": ["this-filter-value"]}}


def fanout_messages(notifications: DataFrame, metadata: DataFrame, policies=FANOUT_POLICIES) -> DataFrame:
    """Upload notifications, as a table or a stream, to the messages that subscribers get.

    Records are flattened, enriched with the latest object metadata (a left join), published whole
    as JSON text with String-typed attributes, and filtered per subscription. Returns message_id,
    record_index, Message, MessageAttributes and subscription.
    """
    records = E.flatten_notifications(notifications).where(F.col("event_name").startswith("ObjectCreated:"))
    enriched = E.enrich_metadata(records, metadata)
    published = E.wrap_envelopes(enriched.select("message_id", "record_index", "record", "attributes"), F.col("record"), F.col("attributes"))
    return E.filter_subscriptions(published.select("message_id", "record_index", "Message", "MessageAttributes"), policies)


def fanout_pipeline(notifications: DataFrame, metadata: DataFrame, policies=FANOUT_POLICIES) -> DataFrame:
    """The subscriber messages of :func:`fanout_messages`, unwrapped."""
    unwrapped = E.unwrap_envelopes(fanout_messages(notifications, metadata, policies), message_schema=E.RECORD_SCHEMA)
    attrs = F.col("attributes")
    return unwrapped.select(
        "message_id",
        "record_index",
        F.col("body.s3.bucket.name").alias("bucket"),
        F.try_url_decode(F.col("body.s3.object.key")).alias("object_key"),
        F.col("body.eventName").alias("event_name"),
        F.try_element_at(attrs, F.lit("bucket_name")).alias("attr_bucket_name"),
        F.try_element_at(attrs, F.lit("object_key")).alias("attr_object_key"),
        F.try_element_at(attrs, F.lit("owner")).alias("owner"),
        F.size(attrs).cast("int").alias("attribute_count"),
    )


def fanout_stream(notifications: DataFrame, metadata: DataFrame, queue: str, checkpoint: str, policies=FANOUT_POLICIES) -> StreamingQuery:
    """Deliver the messages of a notification stream to the folder ``queue``, each record once.

    ``metadata`` is a fixed table, read again for every batch. The file sink's log and the
    checkpoint make a restart continue after the last whole batch, without delivering it again.
    """
    return append_to_parquet(fanout_messages(notifications, metadata, policies), queue, checkpoint)


def queued_uploads(messages: DataFrame) -> DataFrame:
    """The upload that each message of a subscriber's queue tells of."""
    unwrapped = E.unwrap_envelopes(messages, message_schema=E.RECORD_SCHEMA)
    stored = F.col("body.s3.object")
    return unwrapped.select(
        "message_id",
        "record_index",
        F.col("body.s3.bucket.name").alias("bucket"),
        stored["key"].alias("object_key"),
        F.col("body.eventName").alias("event_name"),
        E.parse_event_time(F.col("body.eventTime")).alias("event_time"),
        stored["size"].alias("size"),
        stored["eTag"].alias("etag"),
        stored["sequencer"].alias("sequencer"),
        F.try_element_at("attributes", F.lit("owner")).alias("owner"),
    )


def upload_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Object-created records turned into enriched messages, filtered for the upload subscriber and unwrapped."""
    return fanout_pipeline(read_table(spark, tables_dir, "object_notifications"), read_table(spark, tables_dir, "object_metadata"))


def _bus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events as delivered. Filter first, then drop second deliveries with :func:`_once`, so that
    filters reach the file scan and only matching events are shuffled."""
    return read_table(spark, tables_dir, "bus_events")


def _once(events: DataFrame) -> DataFrame:
    return events.dropDuplicates(["id"])


SALES_UPLOAD_PATTERN = {
    "source": ["svc.objects", "custom.ops"],
    "detail-type": ["Object Created"],
    "detail": {"object": {"key": [{"prefix": "bronze/sales/"}]}},
}


def sales_upload_workflow_trigger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One sales-workflow run per matching upload event, carrying the object key."""
    hits = _once(E.match_events(_bus(spark, tables_dir), SALES_UPLOAD_PATTERN))
    v = F.col(E.DETAIL_VARIANT)
    requests = hits.select(
        F.col("id").alias("event_id"),
        E.parse_event_time(F.col("time")).alias("event_time"),
        F.try_variant_get(v, F.lit("$.bucket.name"), "string").alias("bucket"),
        json_string(v, "$.object.key").alias("object_key"),
        F.lit("sales-workflow").alias("workflow_name"),
    )
    return publish(requests, "workflow-requests")


CRAWL_SUCCESS_RULE = E.EventRule(
    name="customer-crawl-succeeded",
    pattern={
        "source": ["svc.catalog", "custom.ops"],
        "detail-type": ["Crawler State Change"],
        "detail": {"state": ["Succeeded"], "crawlerName": ["bronze-customers-crawler"]},
    },
    targets=[
        E.Target(
            "start-customer-processing",
            {"job_name": "customer-processing", "catalog_table": "bronze_customers", "target": "silver/customers/"},
        )
    ],
)


def crawl_success_dispatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job-start requests for successful customer crawls, with the rule's constant arguments."""
    matching = _once(E.match_events(_bus(spark, tables_dir), CRAWL_SUCCESS_RULE.pattern))
    dispatched = E.dispatch_events(matching, [CRAWL_SUCCESS_RULE])
    v = F.col(E.DETAIL_VARIANT)
    requests = dispatched.select(
        F.col("id").alias("event_id"),
        E.parse_event_time(F.col("time")).alias("event_time"),
        json_string(v, "$.crawlerName").alias("crawler_name"),
        F.col("input")["job_name"].alias("job_name"),
        F.col("input")["catalog_table"].alias("catalog_table"),
        F.col("input")["target"].alias("target"),
    )
    return publish(requests, "job-requests")


JOB_FINAL_STATE_PATTERN = {
    "source": ["svc.jobs"],
    "detail-type": ["Job State Change"],
    "detail": {"jobName": ["customer-processing"], "state": ["SUCCEEDED", "FAILED", "TIMEOUT"]},
}


def final_job_states(events: DataFrame) -> DataFrame:
    """Final-state events of the customer processing job, once each."""
    hits = _once(E.match_events(events, JOB_FINAL_STATE_PATTERN))
    v = F.col(E.DETAIL_VARIANT)
    return hits.select(
        F.col("id").alias("event_id"),
        E.parse_event_time(F.col("time")).alias("event_time"),
        json_string(v, "$.jobName").alias("job_name"),
        json_string(v, "$.jobRunId").alias("job_run_id"),
        json_string(v, "$.state").alias("state"),
        json_string(v, "$.severity").alias("severity"),
        json_string(v, "$.message").alias("message"),
    )


def job_state_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final states of the customer processing job, as notification-topic messages."""
    return publish(final_job_states(_bus(spark, tables_dir)), "job-alerts")


CUSTOMER_UPLOAD_PATTERN = {
    "source": ["svc.objects"],
    "detail-type": ["Object Created"],
    "detail": {"bucket": {"name": [LANDING_BUCKET]}, "object": {"key": [{"prefix": "bronze/customers/"}]}},
}


def landing_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long every uploaded customer file waited for a crawl and then for the processing job.

    Events share no key: the next successful crawl serves all uploads before it, and the next
    successful job end all crawls before it. What has not happened yet is null.
    """
    bus, when = _bus(spark, tables_dir), E.parse_event_time(F.col("time"))
    succeeded = {**JOB_FINAL_STATE_PATTERN, "detail": {**JOB_FINAL_STATE_PATTERN["detail"], "state": ["SUCCEEDED"]}}
    ends = E.match_events(bus, succeeded).select(when.alias("processed_at"))
    crawls = E.match_events(bus, CRAWL_SUCCESS_RULE.pattern).select(when.alias("crawled_at"))
    uploads = _once(E.match_events(bus, CUSTOMER_UPLOAD_PATTERN)).select(
        F.col("id").alias("event_id"), json_string(F.col(E.DETAIL_VARIANT), "$.object.key").alias("object_key"), when.alias("uploaded_at")
    )
    served = with_following(crawls, "crawled_at", ends, "processed_at")
    waited = with_following(uploads.where(F.col("uploaded_at").isNotNull()), "uploaded_at", served, "crawled_at", carry=["processed_at"])
    return waited.withColumn("wait_seconds", F.floor((F.unix_micros("processed_at") - F.unix_micros("uploaded_at")) / 1_000_000))


# Precedence of job states reported at the same instant: final states beat RUNNING, which
# beats STARTING.
FINAL_JOB_STATES = ["SUCCEEDED", "FAILED", "TIMEOUT", "STOPPED"]


def job_run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per job run: first and last event, final state and duration.

    The latest event is chosen with ``max_by`` over (time, state precedence, id), an
    aggregation that combines map-side, so a run with many events is never gathered.
    """
    bus = E.with_detail_variant(_once(_bus(spark, tables_dir).where(F.col("detail_type") == "Job State Change")))
    v = F.col(E.DETAIL_VARIANT)
    events = bus.select(
        "id",
        E.parse_event_time(F.col("time")).alias("t"),
        json_string(v, "$.jobRunId").alias("run"),
        json_string(v, "$.jobName").alias("job_name"),
        json_string(v, "$.state").alias("state"),
    ).where(F.col("run").isNotNull())
    state = F.col("state")
    precedence = F.when(state.isin(FINAL_JOB_STATES), 2).when(state == "RUNNING", 1).when(state == "STARTING", 0).otherwise(-1)
    order = F.struct(F.col("t"), precedence, F.col("id"))
    summary = events.groupBy("run").agg(
        F.max_by(F.struct("job_name", "state"), order).alias("last"),
        F.count(F.lit(1)).alias("events"),
        F.min("t").alias("first_event_time"),
        F.max("t").alias("last_event_time"),
    )
    return summary.select(
        F.col("run").alias("job_run_id"),
        F.col("last.job_name").alias("job_name"),
        "events",
        "first_event_time",
        "last_event_time",
        F.col("last.state").alias("final_state"),
        (F.unix_seconds("last_event_time") - F.unix_seconds("first_event_time")).alias("duration_seconds"),
    )


CRAWL_COUNTERS = [
    ("tablesCreated", "tables_created"),
    ("tablesUpdated", "tables_updated"),
    ("tablesDeleted", "tables_deleted"),
    ("partitionsCreated", "partitions_created"),
    ("partitionsUpdated", "partitions_updated"),
    ("partitionsDeleted", "partitions_deleted"),
]


def crawl_change_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily crawl outcomes and catalog changes per crawler."""
    bus = E.with_detail_variant(_once(_bus(spark, tables_dir).where(F.col("detail_type") == "Crawler State Change")))
    v = F.col(E.DETAIL_VARIANT)
    state = json_string(v, "$.state")
    counters = [
        F.sum(F.coalesce(parse_integer_text(F.try_variant_get(v, F.lit(f"$.{src}"), "string")), F.lit(0))).cast("bigint").alias(dst)
        for src, dst in CRAWL_COUNTERS
    ]
    return bus.groupBy(
        json_string(v, "$.crawlerName").alias("crawler_name"),
        F.to_date(E.parse_event_time(F.col("time"))).alias("day"),
    ).agg(
        F.count_if(state == "Started").alias("started"),
        F.count_if(state == "Succeeded").alias("succeeded"),
        F.count_if(state == "Failed").alias("failed"),
        *counters,
    )


# ---------------------------------------------------------------------------------------------
# Reminders
# ---------------------------------------------------------------------------------------------

# Daily task per weekday, Monday first, used by the daily-tasks reminder.
WEEKDAY_TASKS = {
    "Monday": "Count the stock and order what runs low",
    "Tuesday": "Wash blankets and bowls",
    "Wednesday": "Check all collars and name tags",
    "Thursday": "Call owners about next week's visits",
    "Friday": "Update the feeding plans",
    "Saturday": "Walk the overnight guests",
    "Sunday": "Water the plants and lock the yard",
}

# Reminder templates in the order they are tried: (name, audience, subject).
REMINDER_TEMPLATES = [
    ("come_to_work", "employees", "Work Schedule Reminder"),
    ("daily_tasks", "employees", "Daily Tasks Reminder"),
    ("pickup", "clients", "Pickup Reminder"),
]

# Default recipient lists (example addresses, not real people): (email, first name, pet name).
DEFAULT_EMPLOYEES = [
    ("alex.rivera@example.com", "Alex", None),
    ("sam.okafor@example.com", "Sam", None),
    ("jo.lindqvist@example.com", "Jo", None),
]
DEFAULT_CLIENTS = [
    ("kim.tanaka@example.org", "Kim", "Biscuit"),
    ("lee.moreau@example.org", "Lee", "Pepper"),
]


def reminder_notifications_for(
    triggers: DataFrame,
    employees: Sequence[tuple[str, str, str | None]] = DEFAULT_EMPLOYEES,
    clients: Sequence[tuple[str, str, str | None]] = DEFAULT_CLIENTS,
) -> DataFrame:
    """Render reminders for scheduled triggers (``event_id, trigger, event_time``).

    The first template whose name occurs in the trigger is used and rendered for each member
    of its audience; a trigger without a template yields one ``no_template`` row. The
    recipient list is a parameter of known size, so it is broadcast.
    """
    spark = triggers.sparkSession
    people = [("employees", *p) for p in employees] + [("clients", *p) for p in clients]
    recipients = spark.createDataFrame(people, "audience STRING, recipient_email STRING, first_name STRING, pet_name STRING")
    trig = F.col("trigger")
    template = None
    for name, _aud, _subj in REMINDER_TEMPLATES:
        cond = trig.contains(name)
        template = F.when(cond, F.lit(name)) if template is None else template.when(cond, F.lit(name))
    audience = F.create_map(*[x for name, aud, _ in REMINDER_TEMPLATES for x in (F.lit(name), F.lit(aud))])
    subject = F.create_map(*[x for name, _, subj in REMINDER_TEMPLATES for x in (F.lit(name), F.lit(subj))])
    tasks = F.create_map(*[x for day, task in WEEKDAY_TASKS.items() for x in (F.lit(day), F.lit(task))])
    staged = triggers.select(
        "event_id",
        "trigger",
        template.alias("template"),
        F.date_format("event_time", "EEEE").alias("weekday"),
    ).withColumn("audience", audience[F.col("template")])
    joined = staged.join(F.broadcast(recipients), "audience", "left")
    body = (
        F.when(F.col("template") == "come_to_work", F.format_string("Hi %s, your shift is today (%s).", F.col("first_name"), F.col("weekday")))
        .when(F.col("template") == "daily_tasks", F.format_string("Hi %s, on the list for %s: %s.", F.col("first_name"), F.col("weekday"), tasks[F.col("weekday")]))
        .when(F.col("template") == "pickup", F.format_string("Hi %s, you can collect %s today.", F.col("first_name"), F.col("pet_name")))
    )
    return joined.select(
        "event_id",
        "trigger",
        "template",
        "recipient_email",
        subject[F.col("template")].alias("subject"),
        "weekday",
        F.when(F.col("template").isNull(), F.lit("no_template")).otherwise(F.lit("rendered")).alias("status"),
        body.alias("body"),
    )


def reminder_notifications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rendered reminders for every scheduled trigger on the bus, or a no-template row."""
    triggers = _once(_bus(spark, tables_dir).where(F.col("detail_type") == "Scheduled Event")).select(
        F.col("id").alias("event_id"),
        F.try_element_at(F.col("resources"), F.lit(1)).alias("trigger"),
        E.parse_event_time(F.col("time")).alias("event_time"),
    )
    return reminder_notifications_for(triggers)


# ---------------------------------------------------------------------------------------------
# Orders and queues
# ---------------------------------------------------------------------------------------------


def order_payload_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order request with its sorted violation codes against the order payload rules."""
    return E.validate_payloads(read_table(spark, tables_dir, "order_requests")).select("request_id", "valid", "violations")


def _valid_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.validate_payloads(read_table(spark, tables_dir, "order_requests")).where("valid")


def order_item_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One line per item of every valid order request, ready for sales tables."""
    return E.order_lines(_valid_orders(spark, tables_dir))


def order_product_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, units and revenue per product and day of valid order requests."""
    lines = E.order_lines(_valid_orders(spark, tables_dir))
    return lines.groupBy("product_id", F.to_date("received_at").alias("day")).agg(
        F.count_distinct("request_id").alias("orders"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum(F.col("quantity") * F.col("price")).alias("revenue"),
    )


def admit_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each received queue message labelled oversized, expired, delayed or ready under the queue settings."""
    labelled = E.admit_messages(read_table(spark, tables_dir, "queue_messages"))
    return labelled.select("message_id", "receive_count", "received_at", "label")


def dead_letter_redrive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed queue messages that no delivery ever processed, ready to be sent again."""
    return E.unprocessed_messages(read_table(spark, tables_dir, "dead_letters"), read_table(spark, tables_dir, "queue_messages"))


def queue_delivery_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly messages, deliveries, redeliveries and first-delivery lag per queue."""
    deliveries = read_table(spark, tables_dir, "queue_messages").dropDuplicates(["message_id", "receive_count"])
    lag = F.when(F.col("receive_count") == 1, whole_seconds_between(F.col("sent_at"), F.col("received_at")))
    return deliveries.groupBy("queue", F.date_trunc("hour", "sent_at").alias("hour_start")).agg(
        F.count_distinct("message_id").alias("messages"),
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct(F.when(F.col("receive_count") > 1, F.col("message_id"))).alias("redelivered"),
        F.avg(lag).alias("avg_lag_seconds"),
        F.max(lag).alias("max_lag_seconds"),
    )


# Reference SQL (DuckDB, tables registered as views, session time zone UTC).
_RECORDS_SQL = """
WITH n AS (
  SELECT message_id, body, unnest(range(CAST(json_array_length(body, '$.Records') AS BIGINT))) AS i
  FROM object_notifications
  WHERE json_valid(body) AND json_type(body, '$.Records') = 'ARRAY'
), r AS (
  SELECT message_id, CAST(i AS INTEGER) AS record_index,
         json_extract_string(body, '$.Records[' || i || '].eventName') AS event_name,
         json_extract_string(body, '$.Records[' || i || '].s3.bucket.name') AS bucket,
         url_decode(replace(json_extract_string(body, '$.Records[' || i || '].s3.object.key'), '+', ' ')) AS object_key
  FROM n
)
"""

CUSTOMER_UPLOAD_CRAWL_TRIGGER_SQL = _RECORDS_SQL + """
SELECT message_id, record_index, bucket, object_key, event_name, 'bronze-customers-crawler' AS crawler_name
FROM r WHERE bucket = 'lake-landing-4f2a' AND starts_with(event_name, 'ObjectCreated:')
  AND starts_with(object_key, 'bronze/customers/')
"""

ROUTE_OBJECT_EVENTS_SQL = _RECORDS_SQL + """
SELECT message_id, record_index, event_name, bucket, object_key, 'topic' AS route FROM r
WHERE starts_with(event_name, 'ObjectCreated:') AND starts_with(object_key, 'uploads/') AND ends_with(object_key, '.csv')
UNION ALL
SELECT message_id, record_index, event_name, bucket, object_key, 'queue' FROM r WHERE starts_with(event_name, 'ObjectRemoved:')
UNION ALL
SELECT message_id, record_index, event_name, bucket, object_key, 'function' FROM r
WHERE event_name = 'ObjectCreated:Put' AND starts_with(object_key, 'processing/')
"""

_BUS_SQL = "WITH b AS (SELECT DISTINCT ON (id) * FROM bus_events ORDER BY id)\n"

SALES_UPLOAD_WORKFLOW_TRIGGER_SQL = _BUS_SQL + """
SELECT id AS event_id, CAST(time AS TIMESTAMPTZ) AS event_time, detail->>'$.bucket.name' AS bucket,
       detail->>'$.object.key' AS object_key, 'sales-workflow' AS workflow_name
FROM b WHERE source IN ('svc.objects', 'custom.ops') AND detail_type = 'Object Created'
  AND json_valid(detail) AND json_type(detail, '$.object.key') = 'VARCHAR'
  AND starts_with(detail->>'$.object.key', 'bronze/sales/')
"""

CRAWL_SUCCESS_DISPATCH_SQL = _BUS_SQL + """
SELECT id AS event_id, CAST(time AS TIMESTAMPTZ) AS event_time, detail->>'$.crawlerName' AS crawler_name,
       'customer-processing' AS job_name, 'bronze_customers' AS catalog_table, 'silver/customers/' AS target
FROM b WHERE source IN ('svc.catalog', 'custom.ops') AND detail_type = 'Crawler State Change' AND json_valid(detail)
  AND json_type(detail, '$.state') = 'VARCHAR' AND detail->>'$.state' = 'Succeeded'
  AND json_type(detail, '$.crawlerName') = 'VARCHAR' AND detail->>'$.crawlerName' = 'bronze-customers-crawler'
"""

JOB_STATE_ALERTS_SQL = _BUS_SQL + """
SELECT id AS event_id, CAST(time AS TIMESTAMPTZ) AS event_time, detail->>'$.jobName' AS job_name,
       detail->>'$.jobRunId' AS job_run_id, detail->>'$.state' AS state, detail->>'$.severity' AS severity,
       detail->>'$.message' AS message
FROM b WHERE source = 'svc.jobs' AND detail_type = 'Job State Change' AND json_valid(detail)
  AND json_type(detail, '$.jobName') = 'VARCHAR' AND detail->>'$.jobName' = 'customer-processing'
  AND json_type(detail, '$.state') = 'VARCHAR' AND detail->>'$.state' IN ('SUCCEEDED', 'FAILED', 'TIMEOUT')
"""

LANDING_FRESHNESS_SQL = f"""
WITH crawls AS ({CRAWL_SUCCESS_DISPATCH_SQL}), ends AS ({JOB_STATE_ALERTS_SQL}), uploads AS (
  SELECT DISTINCT ON (id) id AS event_id, detail->>'$.object.key' AS object_key, CAST(time AS TIMESTAMPTZ) AS uploaded_at
  FROM bus_events WHERE source = 'svc.objects' AND detail_type = 'Object Created' AND json_valid(detail)
    AND json_type(detail, '$.bucket.name') = 'VARCHAR' AND detail->>'$.bucket.name' = 'lake-landing-4f2a'
    AND json_type(detail, '$.object.key') = 'VARCHAR' AND starts_with(detail->>'$.object.key', 'bronze/customers/')
), crawled AS (
  SELECT *, (SELECT min(event_time) FROM crawls WHERE event_time >= uploaded_at) AS crawled_at FROM uploads
), processed AS (
  SELECT *, (SELECT min(event_time) FROM ends WHERE state = 'SUCCEEDED' AND event_time >= crawled_at) AS processed_at FROM crawled
)
SELECT *, CAST(floor((epoch_us(processed_at) - epoch_us(uploaded_at)) / 1000000) AS BIGINT) AS wait_seconds FROM processed
"""

JOB_RUN_SUMMARY_SQL = _BUS_SQL + """, e AS (
  SELECT id, CAST(time AS TIMESTAMPTZ) AS t, detail->>'$.jobRunId' AS run, detail->>'$.jobName' AS job_name,
         detail->>'$.state' AS state,
         CASE WHEN detail->>'$.state' IN ('SUCCEEDED','FAILED','TIMEOUT','STOPPED') THEN 2
              WHEN detail->>'$.state' = 'RUNNING' THEN 1 WHEN detail->>'$.state' = 'STARTING' THEN 0 ELSE -1 END AS p
  FROM b WHERE detail_type = 'Job State Change' AND json_valid(detail) AND json_type(detail, '$.jobRunId') = 'VARCHAR'
)
SELECT run AS job_run_id, arg_max(job_name, (t, p, id)) AS job_name, count(*) AS events,
       min(t) AS first_event_time, max(t) AS last_event_time, arg_max(state, (t, p, id)) AS final_state,
       CAST(epoch(max(t)) - epoch(min(t)) AS BIGINT) AS duration_seconds
FROM e GROUP BY run
"""

CRAWL_CHANGE_SUMMARY_SQL = _BUS_SQL + """, e AS (
  SELECT CASE WHEN json_type(detail, '$.crawlerName') = 'VARCHAR' THEN detail->>'$.crawlerName' END AS crawler_name,
         CAST(CAST(time AS TIMESTAMPTZ) AS DATE) AS day,
         CASE WHEN json_type(detail, '$.state') = 'VARCHAR' THEN detail->>'$.state' END AS state, detail
  FROM b WHERE detail_type = 'Crawler State Change' AND json_valid(detail) AND json_type(detail) = 'OBJECT'
)
SELECT crawler_name, day,
  count(*) FILTER (WHERE state = 'Started') AS started,
  count(*) FILTER (WHERE state = 'Succeeded') AS succeeded,
  count(*) FILTER (WHERE state = 'Failed') AS failed,
  CAST(sum(coalesce(CASE WHEN regexp_matches(detail->>'$.tablesCreated', '^ *[+-]?[0-9]+ *$') THEN TRY_CAST(trim(detail->>'$.tablesCreated') AS BIGINT) END, 0)) AS BIGINT) AS tables_created,
  CAST(sum(coalesce(CASE WHEN regexp_matches(detail->>'$.tablesUpdated', '^ *[+-]?[0-9]+ *$') THEN TRY_CAST(trim(detail->>'$.tablesUpdated') AS BIGINT) END, 0)) AS BIGINT) AS tables_updated,
  CAST(sum(coalesce(CASE WHEN regexp_matches(detail->>'$.tablesDeleted', '^ *[+-]?[0-9]+ *$') THEN TRY_CAST(trim(detail->>'$.tablesDeleted') AS BIGINT) END, 0)) AS BIGINT) AS tables_deleted,
  CAST(sum(coalesce(CASE WHEN regexp_matches(detail->>'$.partitionsCreated', '^ *[+-]?[0-9]+ *$') THEN TRY_CAST(trim(detail->>'$.partitionsCreated') AS BIGINT) END, 0)) AS BIGINT) AS partitions_created,
  CAST(sum(coalesce(CASE WHEN regexp_matches(detail->>'$.partitionsUpdated', '^ *[+-]?[0-9]+ *$') THEN TRY_CAST(trim(detail->>'$.partitionsUpdated') AS BIGINT) END, 0)) AS BIGINT) AS partitions_updated,
  CAST(sum(coalesce(CASE WHEN regexp_matches(detail->>'$.partitionsDeleted', '^ *[+-]?[0-9]+ *$') THEN TRY_CAST(trim(detail->>'$.partitionsDeleted') AS BIGINT) END, 0)) AS BIGINT) AS partitions_deleted
FROM e GROUP BY ALL
"""

DEAD_LETTER_REDRIVE_SQL = """
WITH f AS (SELECT DISTINCT ON (message_id, receive_count) * FROM dead_letters),
done AS (SELECT message_id, receive_count FROM queue_messages EXCEPT SELECT message_id, receive_count FROM dead_letters)
SELECT message_id, arg_max(queue, receive_count) AS queue, count(*) AS failures, arg_max(failed_at, receive_count) AS last_failed_at,
       arg_max(struct_pack(e := error), receive_count).e AS last_error, arg_max(original_body, receive_count) AS body
FROM f WHERE message_id NOT IN (SELECT message_id FROM done) GROUP BY message_id
"""

ADMIT_MESSAGES_SQL = """
SELECT message_id, receive_count, received_at,
  CASE WHEN octet_length(encode(body)) > 2048 THEN 'oversized'
       WHEN epoch_us(received_at) - epoch_us(sent_at) > 86400000000 THEN 'expired'
       WHEN epoch_us(received_at) - epoch_us(sent_at) < 5000000 THEN 'delayed'
       ELSE 'ready' END AS label
FROM queue_messages
"""

QUEUE_DELIVERY_STATS_SQL = """
WITH d AS (SELECT DISTINCT ON (message_id, receive_count) * FROM queue_messages ORDER BY message_id, receive_count)
SELECT queue, date_trunc('hour', sent_at) AS hour_start, count(DISTINCT message_id) AS messages, count(*) AS deliveries,
       count(DISTINCT CASE WHEN receive_count > 1 THEN message_id END) AS redelivered,
       avg(CASE WHEN receive_count = 1 THEN (epoch_us(received_at) - epoch_us(sent_at)) / 1e6 END) AS avg_lag_seconds,
       max(CASE WHEN receive_count = 1 THEN (epoch_us(received_at) - epoch_us(sent_at)) / 1e6 END) AS max_lag_seconds
FROM d GROUP BY ALL
"""


# ---------------------------------------------------------------------------------------------
# Topic retention
# ---------------------------------------------------------------------------------------------

TOPIC_RETENTION_SECONDS = 7 * 86_400
TOPIC_AS_OF = "2026-06-01T00:00:00Z"


def topic_retention_report(records: DataFrame, as_of: str, retention_seconds: int) -> DataFrame:
    """Per topic partition: records kept and expired under a time retention, and the first
    offset still readable (null when everything expired)."""
    cutoff = as_of_literal(as_of) - F.make_interval(secs=F.lit(retention_seconds))
    kept = F.col("timestamp") >= cutoff
    return records.groupBy("topic", "partition").agg(
        F.count_if(kept).alias("kept"),
        F.count_if(~kept).alias("expired"),
        F.min(F.when(kept, F.col("offset"))).alias("first_kept_offset"),
    )


def topic_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: records kept and expired under the 7-day retention, and the first readable offset."""
    return topic_retention_report(read_table(spark, tables_dir, "topic_records"), TOPIC_AS_OF, TOPIC_RETENTION_SECONDS)


TOPIC_RETENTION_SQL = """
SELECT topic, partition,
       count(*) FILTER (WHERE timestamp >= TIMESTAMPTZ '2026-05-25 00:00:00+00') AS kept,
       count(*) FILTER (WHERE timestamp < TIMESTAMPTZ '2026-05-25 00:00:00+00') AS expired,
       min("offset") FILTER (WHERE timestamp >= TIMESTAMPTZ '2026-05-25 00:00:00+00') AS first_kept_offset
FROM topic_records GROUP BY ALL
"""


def dead_letter_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failures of the queue processor per queue, hour and error text, to find outages and bad senders."""
    return E.dead_letter_summary(read_table(spark, tables_dir, "dead_letters"))


DEAD_LETTER_SUMMARY_SQL = """
SELECT queue, date_trunc('hour', failed_at) AS hour_start, error, count(*) AS failures,
       count(DISTINCT message_id) AS messages, max(failed_at) AS last_failed_at
FROM (SELECT DISTINCT message_id, receive_count, queue, failed_at, error FROM dead_letters)
GROUP BY ALL
"""
