"""Gateway, job and function log reports over the ``log_events`` and ``api_keys`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegate.operators import logs as L
from lakegate.session import run_folder
from lakegate.sinks.writers import parquet_sink
from lakegate.sources.files import read_table

AS_OF = "2026-06-01T00:00:00Z"


def _requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.access_log_table(read_table(spark, tables_dir, "log_events"))


def access_log_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three gateway access-log layouts as one typed request table."""
    return _requests(spark, tables_dir)


def api_error_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly requests, 4xx and 5xx counts and the 5xx rate per log group and resource path."""
    return L.error_rates(_requests(spark, tables_dir))


def api_latency_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate p50, p95 and p99 latency per resource path and day (values that occur in the group)."""
    return L.latency_quantiles(_requests(spark, tables_dir))


def api_latency_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate p50, p95 and p99 latency per API key and day, to see which clients suffer slow responses."""
    return L.latency_quantiles(_requests(spark, tables_dir).where(F.col("api_key").isNotNull()), by="api_key")


def api_distinct_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests and distinct client addresses per API key and day."""
    return L.distinct_clients(_requests(spark, tables_dir))


def api_top_keys_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten busiest API keys of each day, ranked without gaps (ties to the smaller key)."""
    return L.top_keys_daily(_requests(spark, tables_dir))


def unknown_key_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests made with keys that are not registered or are disabled, with first and last sighting."""
    return L.unknown_key_requests(_requests(spark, tables_dir), read_table(spark, tables_dir, "api_keys"))


def api_quota_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per key and calendar month against the key's plan quota, with the overage."""
    return L.quota_usage(_requests(spark, tables_dir), read_table(spark, tables_dir, "api_keys"))


def api_rate_breaches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-second buckets in which a key, or a premium key on its throttled route, exceeded its rate."""
    return L.rate_breaches(_requests(spark, tables_dir), read_table(spark, tables_dir, "api_keys"))


def late_log_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per log group and day: lines, lines ingested more than five minutes late, and the worst delay."""
    return L.late_arrivals(read_table(spark, tables_dir, "log_events"))


# Log retention: (group prefix, days); other groups keep 30 days.
LOG_RETENTION_RULES = [("/functions/", 1)]
LOG_RETENTION_DEFAULT_DAYS = 30


def log_retention(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply per-group retention as of the report instant; write the kept rows as the retained
    log table and report kept and expired rows per group."""
    logs = read_table(spark, tables_dir, "log_events").dropDuplicates(["log_id"])
    days = L.retention_days(F.col("log_group"), LOG_RETENTION_RULES, LOG_RETENTION_DEFAULT_DAYS)
    marked = L.expire_rows(logs.withColumn("retention_days", days), "ts", AS_OF, F.col("retention_days"))
    target = out_dir or f"{run_folder(spark, 'log_retention')}/retained_logs"
    parquet_sink(marked.where("kept").drop("kept", "retention_days"), target, mode="errorifexists", partition_by=["log_group"])
    return L.retention_report(marked)


def job_log_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest 100 error lines of the customer processing job and the queue function in April 2026."""
    return L.search_logs(
        read_table(spark, tables_dir, "log_events"),
        start="2026-04-01T00:00:00Z",
        end="2026-05-01T00:00:00Z",
        job_prefixes=["/jobs/customer-processing/"],
        function_groups=["/functions/queue-processor"],
        level="ERROR",
        limit=100,
    )


# Reference SQL (DuckDB, tables registered as views, session time zone UTC).
ACCESS_LOG_NORMALIZE_SQL = """
SELECT DISTINCT ON (log_id)
  log_id, log_group,
  message->>'$.requestId' AS request_id,
  try_strptime(message->>'$.requestTime', '%d/%b/%Y:%H:%M:%S %z') AS request_time,
  message->>'$.httpMethod' AS http_method,
  message->>'$.resourcePath' AS resource_path,
  TRY_CAST(message->>'$.status' AS INTEGER) AS status,
  coalesce(message->>'$.ip', message->>'$.sourceIp') AS ip,
  TRY_CAST(message->>'$.responseLength' AS BIGINT) AS response_length,
  TRY_CAST(message->>'$.responseLatency' AS BIGINT) AS latency_ms,
  message->>'$.apiKey' AS api_key
FROM log_events
WHERE starts_with(log_group, '/gateway/') AND json_valid(message) AND json_type(message) = 'OBJECT'
ORDER BY log_id
"""

API_ERROR_RATES_SQL = f"""
WITH r AS ({ACCESS_LOG_NORMALIZE_SQL})
SELECT log_group, resource_path, date_trunc('hour', request_time) AS hour_start,
       count(*) AS requests,
       count(*) FILTER (WHERE status BETWEEN 400 AND 499) AS client_errors,
       count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS server_errors,
       (count(*) FILTER (WHERE status BETWEEN 500 AND 599)) / count(*) AS error_rate
FROM r WHERE request_time IS NOT NULL AND status IS NOT NULL
GROUP BY ALL
"""

API_TOP_KEYS_DAILY_SQL = f"""
WITH r AS ({ACCESS_LOG_NORMALIZE_SQL}),
c AS (SELECT CAST(request_time AS DATE) AS day, api_key, count(*) AS requests
      FROM r WHERE api_key IS NOT NULL AND request_time IS NOT NULL GROUP BY ALL)
SELECT day, CAST(rank AS INTEGER) AS rank, api_key, requests FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY requests DESC, api_key) AS rank FROM c
) WHERE rank <= 10
"""

UNKNOWN_KEY_REQUESTS_SQL = f"""
WITH r AS ({ACCESS_LOG_NORMALIZE_SQL})
SELECT r.api_key, CASE WHEN k.api_key IS NULL THEN 'unknown' ELSE 'disabled' END AS reason,
       count(*) AS requests, min(request_time) AS first_seen, max(request_time) AS last_seen
FROM r LEFT JOIN api_keys k ON k.api_key = r.api_key
WHERE r.api_key IS NOT NULL AND (k.api_key IS NULL OR NOT k.enabled)
GROUP BY r.api_key, k.api_key
"""

API_QUOTA_USAGE_SQL = f"""
WITH r AS ({ACCESS_LOG_NORMALIZE_SQL}),
m AS (SELECT api_key, CAST(date_trunc('month', request_time) AS DATE) AS month, count(*) AS requests
      FROM r WHERE api_key IS NOT NULL AND request_time IS NOT NULL GROUP BY ALL)
SELECT m.api_key, m.month, k.plan, m.requests,
       CASE k.plan WHEN 'basic' THEN 1000 WHEN 'premium' THEN 10000 END AS quota,
       CASE WHEN k.plan IN ('basic', 'premium')
            THEN greatest(m.requests - CASE k.plan WHEN 'basic' THEN 1000 ELSE 10000 END, 0) END AS overage
FROM m LEFT JOIN api_keys k ON k.api_key = m.api_key
"""

API_RATE_BREACHES_SQL = f"""
WITH r AS ({ACCESS_LOG_NORMALIZE_SQL}),
b AS (SELECT api_key, date_trunc('second', request_time) AS bucket_start, count(*) AS n,
             count(*) FILTER (WHERE http_method = 'POST' AND resource_path = '/orders') AS rn
      FROM r WHERE api_key IS NOT NULL AND request_time IS NOT NULL GROUP BY ALL),
j AS (SELECT b.*, k.plan, CASE k.plan WHEN 'basic' THEN 25 WHEN 'premium' THEN 100 END AS rate
      FROM b JOIN api_keys k ON k.api_key = b.api_key)
SELECT api_key, bucket_start, CAST(NULL AS VARCHAR) AS route, n AS requests, rate AS rate_limit
FROM j WHERE rate IS NOT NULL AND n > rate
UNION ALL
SELECT api_key, bucket_start, 'POST /orders', rn, 50 FROM j WHERE plan = 'premium' AND rn > 50
"""

LATE_LOG_ARRIVALS_SQL = """
WITH d AS (SELECT DISTINCT ON (log_id) * FROM log_events ORDER BY log_id)
SELECT log_group, CAST(ts AS DATE) AS day, count(*) AS rows,
       count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(ts) > 300000000) AS late,
       max((epoch_us(ingested_at) - epoch_us(ts)) / 1e6) AS max_delay_seconds
FROM d GROUP BY ALL
"""

LOG_RETENTION_SQL = """
WITH d AS (SELECT DISTINCT ON (log_id) * FROM log_events ORDER BY log_id),
m AS (SELECT log_group, ts, CASE WHEN starts_with(log_group, '/functions/') THEN 1 ELSE 30 END AS retention_days FROM d),
k AS (SELECT *, ts >= TIMESTAMPTZ '2026-06-01 00:00:00+00' - to_days(retention_days) AS kept FROM m)
SELECT log_group, retention_days, count(*) FILTER (WHERE kept) AS kept, count(*) FILTER (WHERE NOT kept) AS expired,
       min(ts) FILTER (WHERE kept) AS oldest_kept
FROM k GROUP BY ALL
"""

JOB_LOG_SEARCH_SQL = r"""
WITH d AS (SELECT DISTINCT ON (log_id) * FROM log_events ORDER BY log_id),
s AS (
  SELECT log_id, log_group, ts,
    CASE WHEN starts_with(log_group, '/jobs/customer-processing/')
           THEN nullif(regexp_extract(message, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2},\d{3} (\S+)', 1), '')
         ELSE nullif(regexp_extract(message, '^\[([^\]]*)\]\t', 1), '') END AS level,
    CASE WHEN starts_with(log_group, '/jobs/customer-processing/')
           THEN nullif(regexp_extract(message, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2},\d{3} (\S+) \[(jr_[^\]]*)\]', 2), '') END AS run_id,
    CASE WHEN log_group = '/functions/queue-processor' AND regexp_matches(message, '^\[([^\]]*)\]\t')
           THEN split_part(message, chr(9), 3) END AS request_id,
    message
  FROM d
  WHERE (starts_with(log_group, '/jobs/customer-processing/') OR log_group = '/functions/queue-processor')
    AND ts >= TIMESTAMPTZ '2026-04-01 00:00:00+00' AND ts < TIMESTAMPTZ '2026-05-01 00:00:00+00'
)
SELECT * FROM s WHERE level = 'ERROR' ORDER BY ts DESC, log_id DESC LIMIT 100
"""
