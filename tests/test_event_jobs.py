import pytest
from pyspark.sql import functions as F

from lakegate.operators import events as E
from lakegate.plans import event_jobs as EJ
from tests.oracle import assert_same


@pytest.fixture(params=["tables", "odd_tables"])
def any_tables(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(
    "job, sql",
    [
        (EJ.customer_upload_crawl_trigger, EJ.CUSTOMER_UPLOAD_CRAWL_TRIGGER_SQL),
        (EJ.route_object_events, EJ.ROUTE_OBJECT_EVENTS_SQL),
        (EJ.sales_upload_workflow_trigger, EJ.SALES_UPLOAD_WORKFLOW_TRIGGER_SQL),
        (EJ.crawl_success_dispatch, EJ.CRAWL_SUCCESS_DISPATCH_SQL),
        (EJ.job_state_alerts, EJ.JOB_STATE_ALERTS_SQL),
        (EJ.landing_freshness, EJ.LANDING_FRESHNESS_SQL),
        (EJ.dead_letter_redrive, EJ.DEAD_LETTER_REDRIVE_SQL),
        (EJ.job_run_summary, EJ.JOB_RUN_SUMMARY_SQL),
        (EJ.crawl_change_summary, EJ.CRAWL_CHANGE_SUMMARY_SQL),
        (EJ.admit_messages, EJ.ADMIT_MESSAGES_SQL),
        (EJ.queue_delivery_stats, EJ.QUEUE_DELIVERY_STATS_SQL),
        (EJ.topic_retention, EJ.TOPIC_RETENTION_SQL),
    ],
)
def test_matches_reference_sql(spark, any_tables, job, sql):
    assert_same(job(spark, any_tables), any_tables, sql)


def _violations(spark, bodies):
    df = spark.createDataFrame([(str(i), b) for i, b in enumerate(bodies)], "request_id string, body string")
    return [r["violations"] for r in E.validate_payloads(df).orderBy(F.col("request_id").cast("int")).collect()]


def test_order_payload_cases(spark):
    # Made-up order bodies covering each violation code.
    bodies = [
        '{"items":[{"productId":"P-1","quantity":2,"price":1.5}],"totalAmount":3}',
        None,
        "[1,2]",
        '{"items":[{"productId":"P-1","quantity":2,"price":1.5}',
        '{"totalAmount":1}',
        '{"items":{},"totalAmount":1}',
        '{"items":[1, {"productId":7,"quantity":"2","price":-1}],"totalAmount":"3"}',
        '{"items":[{"quantity":0}],"totalAmount":-1}',
        '{"items":[{"productId":null,"quantity":null,"price":null}],"totalAmount":null}',
        '{"items":[],"totalAmount":0,"shippingAddress":{"street":"x","zipCode":12345},"extra":true}',
        '{"items":[],"totalAmount":0,"shippingAddress":"nowhere"}',
        '{"items":[{"productId":"P","quantity":1.5,"price":0}],"totalAmount":0}',
    ]
    assert _violations(spark, bodies) == [
        "",
        "invalid_json",
        "invalid_json",
        "invalid_json",
        "items_missing",
        "items_type",
        "item_type,price_min,productId_type,quantity_type,totalAmount_type",
        "price_missing,productId_missing,quantity_min,totalAmount_min",
        "price_type,productId_type,quantity_type,totalAmount_type",
        "address_field_type",
        "shippingAddress_type",
        "quantity_type",
    ]


def test_order_lines_and_daily(spark, tables):
    lines = EJ.order_item_lines(spark, tables)
    assert lines.where("product_id IS NULL OR quantity < 1 OR price < 0").count() == 0
    daily = EJ.order_product_daily(spark, tables)
    by_lines = lines.groupBy("product_id", F.to_date("received_at").alias("day")).agg(F.sum("quantity").alias("u"))
    joined = daily.join(by_lines, ["product_id", "day"], "full")
    assert joined.where("units IS NULL OR u IS NULL OR units <> u").count() == 0


def test_fanout_recorded_cases(spark):
    # Made-up upload notifications: one allowed by the filter, one rejected, one without metadata.
    def body(key):
        return ('{"Records":[{"eventName":"ObjectCreated:Put","s3":{"bucket":{"name":"b1"},"object":{"key":"%s"}}}]}' % key)

    notes = spark.createDataFrame(
        [("m1", body("in/a+file.csv")), ("m2", body("in/other.csv")), ("m3", body("in/none.csv"))],
        "message_id string, body string",
    ).withColumn("received_at", F.current_timestamp())
    meta = spark.createDataFrame(
        [
            ("b1", "in/a file.csv", {"filter-by": "this-filter-value", "owner": "o1"}, "t", "2026-01-01 00:00:00"),
            ("b1", "in/other.csv", {"filter-by": "something-else"}, "t", "2026-01-01 00:00:00"),
        ],
        "bucket string, object_key string, metadata map<string,string>, content_type string, fetched_at string",
    ).withColumn("fetched_at", F.col("fetched_at").cast("timestamp"))
    rows = EJ.fanout_pipeline(notes, meta).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r["message_id"], r["object_key"], r["attr_object_key"], r["attr_bucket_name"], r["owner"]) == (
        "m1", "in/a file.csv", "in/a+file.csv", "b1", "o1")
    assert r["attribute_count"] == 4


def test_job_pattern_presence_and_type(spark):
    # Made-up bus events: state as a number, a missing state, STOPPED, and a match.
    rows = [
        ("1", "svc.jobs", "Job State Change", '{"jobName":"customer-processing","state":1}'),
        ("2", "svc.jobs", "Job State Change", '{"jobName":"customer-processing"}'),
        ("3", "svc.jobs", "Job State Change", '{"jobName":"customer-processing","state":"STOPPED"}'),
        ("4", "svc.jobs", "Job State Change", '{"jobName":"customer-processing","state":"FAILED"}'),
        ("5", "custom.ops", "Job State Change", '{"jobName":"customer-processing","state":"FAILED"}'),
    ]
    df = spark.createDataFrame(rows, "id string, source string, detail_type string, detail string")
    hits = [r["id"] for r in E.match_events(df, EJ.JOB_FINAL_STATE_PATTERN).collect()]
    assert hits == ["4"]


def test_reminders(spark):
    # Made-up scheduled triggers, one per template and one unknown.
    rows = [
        ("e1", "rule/come_to_work_reminder", "2026-03-02 08:00:00"),
        ("e2", "rule/daily_tasks_reminder", "2026-03-04 08:00:00"),
        ("e3", "rule/pickup_reminder", "2026-03-05 08:00:00"),
        ("e4", "rule/weekly_report_digest", "2026-03-06 08:00:00"),
    ]
    trig = spark.createDataFrame(rows, "event_id string, trigger string, event_time string").withColumn(
        "event_time", F.col("event_time").cast("timestamp"))
    out = EJ.reminder_notifications_for(trig).collect()
    by = {}
    for r in out:
        by.setdefault(r["event_id"], []).append(r)
    assert len(by["e1"]) == len(EJ.DEFAULT_EMPLOYEES) and by["e1"][0]["subject"] == "Work Schedule Reminder"
    assert by["e1"][0]["weekday"] == "Monday"
    assert all("Check all collars" in r["body"] for r in by["e2"])
    assert len(by["e3"]) == len(EJ.DEFAULT_CLIENTS) and all(r["template"] == "pickup" for r in by["e3"])
    assert [(r["status"], r["template"], r["recipient_email"]) for r in by["e4"]] == [("no_template", None, None)]


def test_process_messages_reverses(spark):
    df = spark.createDataFrame([("1", '{"eventType":"x"}'), ("2", "")], "message_id string, body string")
    rows = {r["message_id"]: r for r in E.process_messages(df, E.reverse_text).collect()}
    assert rows["1"]["status"] == "success" and rows["1"]["result"] == '}"x":"epyTtneve"{'
    assert rows["2"]["result"] == ""


def test_unwrap_undoes_wrap(spark, tables):
    records = E.flatten_notifications(spark.read.parquet(f"{tables}/object_notifications.parquet"))
    attrs = F.create_map(F.lit("bucket_name"), F.col("bucket"), F.lit("object_key"), F.col("raw_key"))
    record = F.struct(F.col("event_name").alias("eventName"), F.col("bucket").alias("bucket"), F.col("raw_key").alias("key"))
    wrapped = E.wrap_envelopes(records, record, attrs)
    back = E.unwrap_envelopes(wrapped, message_schema="eventName STRING, bucket STRING, key STRING")
    diff = back.where(
        ~F.col("body.eventName").eqNullSafe(F.col("event_name"))
        | ~F.col("body.bucket").eqNullSafe(F.col("bucket"))
        | ~F.col("body.key").eqNullSafe(F.col("raw_key"))
        | ~F.col("attributes")["object_key"].eqNullSafe(F.col("raw_key"))
    )
    assert records.count() > 0 and diff.count() == 0


@pytest.mark.parametrize("job", [EJ.order_payload_validation, EJ.upload_fanout, EJ.job_run_summary, EJ.queue_delivery_stats])
def test_plans_have_no_python_evaluation(spark, tables, job):
    plan = job(spark, tables)._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_tasks_of_a_store_scan_do_not_grow_with_its_objects(spark, tmp_path):
    for i in range(1000):
        (tmp_path / f"{i}.txt").write_text(f"text {i}")
    held = E.store_scan(spark, f"file:{tmp_path}", "b")
    assert held.rdd.getNumPartitions() <= int(spark.conf.get("spark.sql.shuffle.partitions"))
    requests = spark.createDataFrame([("b", f"{i}.txt") for i in range(1001)], "bucket string, object string")
    answers = {r.object_key: r.result for r in E.fetch_objects(requests, held, "!").collect()}
    assert answers == {f"{i}.txt": f"text {i}!" if i < 1000 else None for i in range(1001)}
