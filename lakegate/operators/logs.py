"""Gateway access logs, job and function logs.

``access_log_table`` turns the three gateway layouts into one typed request table; the API
reports aggregate it. Deduplication of redelivered log lines happens once, on ``log_id``,
after parsing and filtering, and every report pre-aggregates per key before joining to the
(small) key table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakegate.functions.json import parse_json_object
from lakegate.functions.time import as_of_literal, whole_seconds_between

GATEWAY_PREFIX = "/gateway/"
REQUEST_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"

ACCESS_LOG_COLUMNS = [
    "log_id",
    "log_group",
    "request_id",
    "request_time",
    "http_method",
    "resource_path",
    "status",
    "ip",
    "response_length",
    "latency_ms",
    "api_key",
]


def _get(v: Column, field: str, as_type: str = "string") -> Column:
    return F.try_variant_get(v, F.lit(f"$.{field}"), as_type)


def access_log_table(
    logs: DataFrame,
    group_prefix: str = GATEWAY_PREFIX,
    dedupe: bool = True,
    keep: Sequence[str] = (),
) -> DataFrame:
    """One typed row per gateway request log line.

    Keeps groups starting with ``group_prefix`` whose message is a JSON object. ``status`` is
    read whether written as text or number; ``response_length`` treats ``-`` and other
    non-numbers as null; ``ip`` falls back to ``sourceIp``; a JSON-null ``apiKey`` is null.
    With ``dedupe``, redelivered copies (same ``log_id``) collapse to one row. ``keep`` names
    raw columns to carry along (for example ``ingested_at``).
    """

    def fields(v: Column) -> Column:
        return F.struct(
            _get(v, "requestId").alias("request_id"),
            F.try_to_timestamp(_get(v, "requestTime"), F.lit(REQUEST_TIME_FORMAT)).alias("request_time"),
            _get(v, "httpMethod").alias("http_method"),
            _get(v, "resourcePath").alias("resource_path"),
            _get(v, "status", "int").alias("status"),
            F.coalesce(_get(v, "ip"), _get(v, "sourceIp")).alias("ip"),
            _get(v, "responseLength", "bigint").alias("response_length"),
            _get(v, "responseLatency", "bigint").alias("latency_ms"),
            _get(v, "apiKey").alias("api_key"),
        )

    # A generator over the parsed message: it is parsed once, and lines that are no object vanish.
    parsed = F.filter(F.array(parse_json_object(F.col("message"))), lambda v: v.isNotNull())
    gateway = logs.where(F.col("log_group").startswith(group_prefix))
    out = gateway.select("log_id", "log_group", *keep, F.inline(F.transform(parsed, fields)))
    out = out.select(*[c for c in out.columns if c not in keep], *keep)
    return out.dropDuplicates(["log_id"]) if dedupe else out


# ---------------------------------------------------------------------------------------------
# Request reports
# ---------------------------------------------------------------------------------------------


def error_rates(requests: DataFrame) -> DataFrame:
    """Hourly requests, 4xx and 5xx counts and the 5xx rate per log group and resource path."""
    status = F.col("status")
    return (
        requests.where(F.col("request_time").isNotNull() & status.isNotNull())
        .groupBy("log_group", "resource_path", F.date_trunc("hour", "request_time").alias("hour_start"))
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count_if(status.between(400, 499)).alias("client_errors"),
            F.count_if(status.between(500, 599)).alias("server_errors"),
        )
        .withColumn("error_rate", F.col("server_errors") / F.col("requests"))
    )


def latency_quantiles(requests: DataFrame, accuracy: int = 10_000, by: str = "resource_path") -> DataFrame:
    """Approximate p50, p95 and p99 latency per day and value of ``by``.

    ``percentile_approx`` returns values that occur in the group, with rank error at most
    ``n / accuracy``; its sketch merges map-side, so a hot path never gathers its rows.
    """
    q = F.percentile_approx("latency_ms", [0.5, 0.95, 0.99], accuracy)
    return (
        requests.where(F.col("latency_ms").isNotNull() & F.col("request_time").isNotNull())
        .groupBy(by, F.to_date("request_time").alias("day"))
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select(
            by,
            "day",
            "n",
            F.col("q")[0].cast("bigint").alias("p50"),
            F.col("q")[1].cast("bigint").alias("p95"),
            F.col("q")[2].cast("bigint").alias("p99"),
        )
    )


def distinct_clients(requests: DataFrame) -> DataFrame:
    """Requests and distinct client addresses per key and day.

    The count is exact: a sketch cannot keep a small group (a handful of addresses) within a
    relative error bound. Spark plans it as two aggregations, first on (key, day, address)
    with map-side combining, so no group's addresses are gathered in one task.
    """
    return (
        requests.where(F.col("api_key").isNotNull() & F.col("ip").isNotNull() & F.col("request_time").isNotNull())
        .groupBy("api_key", F.to_date("request_time").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count_distinct("ip").cast("double").alias("distinct_ips"),
        )
    )


def top_keys_daily(requests: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` keys with most requests per day; ties go to the smaller key (code-point order).

    Counts are aggregated first, so the ranking window sees one row per key and day, and
    Spark's window group limit keeps only the top ``k`` per day before the final sort.
    """
    counts = (
        requests.where(F.col("api_key").isNotNull() & F.col("request_time").isNotNull())
        .groupBy(F.to_date("request_time").alias("day"), "api_key")
        .agg(F.count(F.lit(1)).alias("requests"))
    )
    w = Window.partitionBy("day").orderBy(F.desc("requests"), F.asc("api_key"))
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("day", F.col("rank").cast("int").alias("rank"), "api_key", "requests")
    )


def unknown_key_requests(requests: DataFrame, keys: DataFrame) -> DataFrame:
    """Keys that are not registered, or registered but disabled, with their request counts."""
    per_key = (
        requests.where(F.col("api_key").isNotNull())
        .groupBy("api_key")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.min("request_time").alias("first_seen"),
            F.max("request_time").alias("last_seen"),
        )
    )
    registered = keys.select("api_key", "enabled", F.lit(True).alias("registered"))
    joined = per_key.join(registered, "api_key", "left")
    reason = F.when(F.col("registered").isNull(), F.lit("unknown")).when(~F.col("enabled"), F.lit("disabled"))
    return joined.select("api_key", reason.alias("reason"), "requests", "first_seen", "last_seen").where(
        F.col("reason").isNotNull()
    )


# Monthly request quota per usage plan.
PLAN_QUOTAS = {"basic": 1_000, "premium": 10_000}
# Requests per second allowed per usage plan.
PLAN_RATES = {"basic": 25, "premium": 100}


def _plan_value(plan: Column, table: Mapping[str, int]) -> Column:
    out = None
    for name, value in table.items():
        out = (F.when(plan == name, F.lit(value)) if out is None else out.when(plan == name, F.lit(value)))
    return out.cast("bigint")


def quota_usage(requests: DataFrame, keys: DataFrame, quotas: Mapping[str, int] = PLAN_QUOTAS) -> DataFrame:
    """Requests per key and calendar month against the key's plan quota, with the overage."""
    monthly = (
        requests.where(F.col("api_key").isNotNull() & F.col("request_time").isNotNull())
        .groupBy("api_key", F.trunc(F.to_date("request_time"), "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("requests"))
    )
    joined = monthly.join(keys.select("api_key", "plan"), "api_key", "left")
    quota = _plan_value(F.col("plan"), quotas)
    return joined.select(
        "api_key",
        "month",
        "plan",
        "requests",
        quota.alias("quota"),
        F.when(quota.isNotNull(), F.greatest(F.col("requests") - quota, F.lit(0))).cast("bigint").alias("overage"),
    )


def rate_breaches(
    requests: DataFrame,
    keys: DataFrame,
    rates: Mapping[str, int] = PLAN_RATES,
    route_method: str = "POST",
    route_path: str = "/orders",
    route_plan: str = "premium",
    route_rate: int = 50,
    bucket: str = "1 second",
) -> DataFrame:
    """Time buckets in which a key exceeded its plan rate, or a premium key exceeded the
    throttle of its route.

    One aggregation counts both levels per key and bucket; the plan table is joined to the
    aggregated counts, not to the raw requests.
    """
    route = f"{route_method} {route_path}"
    on_route = (F.col("http_method") == route_method) & (F.col("resource_path") == route_path)
    counts = (
        requests.where(F.col("api_key").isNotNull() & F.col("request_time").isNotNull())
        .groupBy("api_key", F.window("request_time", bucket).start.alias("bucket_start"))
        .agg(F.count(F.lit(1)).alias("key_requests"), F.count_if(on_route).alias("route_requests"))
    )
    return breaches_from_counts(counts, keys, rates, route, route_plan, route_rate)


def breaches_from_counts(
    counts: DataFrame,
    keys: DataFrame,
    rates: Mapping[str, int],
    route: str,
    route_plan: str,
    route_rate: int,
) -> DataFrame:
    """Breach rows from per-bucket ``key_requests`` and ``route_requests`` counts."""
    joined = counts.join(keys.select("api_key", "plan"), "api_key")
    rate = _plan_value(F.col("plan"), rates)
    key_level = F.when(
        rate.isNotNull() & (F.col("key_requests") > rate),
        F.struct(F.lit(None).cast("string").alias("route"), F.col("key_requests").alias("requests"), rate.alias("rate_limit")),
    )
    route_level = F.when(
        (F.col("plan") == route_plan) & (F.col("route_requests") > route_rate),
        F.struct(F.lit(route).alias("route"), F.col("route_requests").alias("requests"), F.lit(route_rate).cast("bigint").alias("rate_limit")),
    )
    return joined.select("api_key", "bucket_start", F.inline(F.array_compact(F.array(key_level, route_level)))).select(
        "api_key", "bucket_start", "route", F.col("requests").cast("bigint").alias("requests"), "rate_limit"
    )


# ---------------------------------------------------------------------------------------------
# Raw log lines
# ---------------------------------------------------------------------------------------------


def late_arrivals(logs: DataFrame, late_after_seconds: float = 300.0) -> DataFrame:
    """Per log group and day of event time: rows, rows ingested over the limit late, worst delay."""
    delay = whole_seconds_between(F.col("ts"), F.col("ingested_at"))
    return (
        logs.dropDuplicates(["log_id"])
        .select("log_group", F.to_date("ts").alias("day"), delay.alias("delay"))
        .groupBy("log_group", "day")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("delay") > late_after_seconds).alias("late"),
            F.max("delay").alias("max_delay_seconds"),
        )
    )


def retention_days(log_group: Column, rules: Sequence[tuple[str, int]], default_days: int) -> Column:
    """Retention per group: the first ``(prefix, days)`` rule whose prefix matches, else the default."""
    out = None
    for prefix, days in rules:
        cond = log_group.startswith(prefix)
        out = F.when(cond, F.lit(days)) if out is None else out.when(cond, F.lit(days))
    return (out.otherwise(F.lit(default_days)) if out is not None else F.lit(default_days)).cast("int")


def expire_rows(df: DataFrame, ts_col: str, as_of: str | datetime, retention: Column) -> DataFrame:
    """Mark rows kept when ``ts >= as_of - retention days``; adds ``kept``."""
    cutoff = as_of_literal(as_of) - F.make_interval(days=retention)
    return df.withColumn("kept", F.col(ts_col) >= cutoff)


def retention_report(marked: DataFrame) -> DataFrame:
    """Per log group: retention, rows kept and expired, and the oldest kept event time."""
    return marked.groupBy("log_group", "retention_days").agg(
        F.count_if("kept").alias("kept"),
        F.count_if(~F.col("kept")).alias("expired"),
        F.min(F.when(F.col("kept"), F.col("ts"))).alias("oldest_kept"),
    )


JOB_LINE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2},\d{3} (\S+)"
FUNCTION_LINE = r"^\[([^\]]*)\]\t"


def search_logs(
    logs: DataFrame,
    start: str | datetime,
    end: str | datetime,
    job_prefixes: Sequence[str],
    function_groups: Sequence[str],
    level: str | None = None,
    text: str | None = None,
    run_id: str | None = None,
    limit: int | None = 100,
) -> DataFrame:
    """Job and function log lines in ``[start, end)`` with level, run id and request id.

    Job lines read ``<date> <time>,<ms> LEVEL [jr_<run>] text``; function lines read
    ``[LEVEL]\\t<time>\\t<request id>\\ttext``. Filters on level, substring and run id are
    optional. With ``limit`` only the newest lines are returned (ties: larger ``log_id``).
    """
    is_job = None
    for p in job_prefixes:
        c = F.col("log_group").startswith(p)
        is_job = c if is_job is None else is_job | c
    is_fn = F.col("log_group").isin(list(function_groups))
    msg = F.col("message")
    scoped = logs.where(
        (is_job | is_fn) & (F.col("ts") >= as_of_literal(start)) & (F.col("ts") < as_of_literal(end))
    )
    parsed = scoped.select(
        "log_id",
        "log_group",
        "ts",
        F.when(is_job, F.nullif(F.regexp_extract(msg, JOB_LINE, 1), F.lit("")))
        .when(is_fn, F.nullif(F.regexp_extract(msg, FUNCTION_LINE, 1), F.lit("")))
        .alias("level"),
        F.when(is_job, F.nullif(F.regexp_extract(msg, JOB_LINE + r" \[(jr_[^\]]*)\]", 2), F.lit(""))).alias("run_id"),
        F.when(is_fn & msg.rlike(FUNCTION_LINE), F.try_element_at(F.split(msg, "\t"), F.lit(3))).alias("request_id"),
        "message",
    )
    if level is not None:
        parsed = parsed.where(F.col("level") == level)
    if text is not None:
        parsed = parsed.where(msg.contains(text))
    if run_id is not None:
        parsed = parsed.where((F.col("run_id") == run_id) | (F.col("request_id") == run_id))
    parsed = parsed.dropDuplicates(["log_id"])
    if limit is not None:
        parsed = parsed.orderBy(F.desc("ts"), F.desc("log_id")).limit(limit)
    return parsed
