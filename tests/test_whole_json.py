"""Text after a JSON value, whole numbers in exponent form, and filters that reach the scan."""

import pytest
from pyspark.sql import functions as F

from lakegate.operators import events as E
from lakegate.operators import logs as L
from lakegate.operators import quality as Q
from lakegate.plans import api_jobs, event_jobs, quality_jobs
from lakegate.sources.files import read_table
from tests.oracle import assert_same

# Made-up bodies: each is an object followed by something else.
TRAILING = ['{"items":[],"totalAmount":1} trailing', '{"items":[],"totalAmount":1}}', '{"items":[],"totalAmount":1},{}', '{"items":[],"totalAmount":1}]']


def test_orders_with_trailing_text_are_invalid(spark):
    rows = [(t,) for t in [*TRAILING, ' {"items":[{"productId":"p","quantity":1e1,"price":2}],"totalAmount":1} ']]
    found = E.validate_payloads(spark.createDataFrame(rows, "body string")).select("violations").collect()
    assert [r.violations for r in found] == ["invalid_json"] * 4 + [""]


def test_logs_and_notifications_with_trailing_text_give_no_rows(spark):
    logs = spark.createDataFrame([(n, "/gateway/x", t) for n, t in enumerate([*TRAILING, '{"status":"200"}', None])], "log_id long, log_group string, message string")
    assert [(r.log_id, r.status) for r in L.access_log_table(logs).collect()] == [(4, 200)]
    record = '{"Records":[{"eventName":"ObjectCreated:Put","s3":{"bucket":{"name":"b"},"object":{"key":"a+b","size":3}}}]}'
    bodies = spark.createDataFrame([("1", record), ("2", record + " x"), ("3", record + "}"), ("4", None)], "message_id string, body string")
    assert [(r.message_id, r.object_key, r.record.toPython()["s3"]["object"]["key"]) for r in E.flatten_notifications(bodies).collect()] == [("1", "a b", "a+b")]


def test_bus_filters_reach_the_scan_and_messages_are_parsed_once(spark, tables):
    plan = event_jobs.final_job_states(read_table(spark, tables, "bus_events"))._jdf.queryExecution().executedPlan().toString()
    pushed = next(line for line in plan.splitlines() if "PushedFilters" in line)
    assert "source" in pushed and "detail_type" in pushed
    plan = api_jobs.api_error_rates(spark, tables)._jdf.queryExecution().executedPlan().toString()
    assert "RoundRobin" not in plan and plan.count("parseJson") + plan.count("try_parse_json") <= 1


def test_failed_transforms_carry_their_own_error(spark):
    frame = spark.createDataFrame([("1", "5"), ("2", "x")], "message_id string, body string")
    number = lambda body: (body.try_cast("int").cast("string"), F.when(body.try_cast("int").isNull(), F.concat(F.lit("no number: "), body)))
    rows = {r.message_id: r for r in E.process_messages(frame, number).collect()}
    assert (rows["1"].status, rows["1"].result, rows["1"].error) == ("success", "5", None)
    assert (rows["2"].status, rows["2"].error, rows["2"].original_body) == ("failure", "no number: x", "x")


def test_sql_rules_in_any_case_and_inside_composites(spark):
    frame = spark.range(3).toDF("n")
    rule = Q.CustomSql(sql="SELECT count(*) FROM PRIMARY WHERE 'primary' = 'primary' AND primary.n > 0", cond=Q.eq(2))
    outcomes = Q.evaluate(frame, [rule, Q.Composite(rules=[rule, Q.RowCount(cond=Q.eq(3))])]).outcomes.collect()
    assert [r.outcome for r in outcomes] == ["Passed", "Passed"]
    with pytest.raises(ValueError):
        Q.evaluate(frame, [Q.Composite(rules=[rule])], group_by=["n"])


def test_only_decimal_text_is_a_number(spark):
    texts = ["5d", "5f", "0x1p3", "NaN", "-1", "5", " 1.5e2 ", ".5"]
    frame = spark.createDataFrame([(t,) for t in texts], "t string")
    flags = [r[0] for r in frame.select(Q.reads_non_negative(F.col("t"), frame.schema["t"].dataType)).collect()]
    assert [bool(f) for f in flags] == [False] * 5 + [True] * 3


def test_reports_match_sql(spark, tables, odd_tables):
    for folder in (tables, odd_tables):
        assert_same(event_jobs.dead_letter_summary(spark, folder), folder, event_jobs.DEAD_LETTER_SUMMARY_SQL)
        assert_same(quality_jobs.quality_results_trend(spark, folder), folder, quality_jobs.QUALITY_RESULTS_TREND_SQL)
    requests = api_jobs.access_log_normalize(spark, tables).where("api_key IS NOT NULL AND latency_ms IS NOT NULL AND request_time IS NOT NULL")
    assert api_jobs.api_latency_by_key(spark, tables).agg(F.sum("n")).first()[0] == requests.count()
    assert read_table(spark, tables, "api_keys").count() > 0
