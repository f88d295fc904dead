import pytest
from pyspark.sql import functions as F

from lakegate.plans import api_jobs as A
from tests.oracle import assert_same


@pytest.fixture(params=["tables", "odd_tables"])
def any_tables(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(
    "job, sql",
    [
        (A.access_log_normalize, A.ACCESS_LOG_NORMALIZE_SQL),
        (A.api_error_rates, A.API_ERROR_RATES_SQL),
        (A.api_top_keys_daily, A.API_TOP_KEYS_DAILY_SQL),
        (A.unknown_key_requests, A.UNKNOWN_KEY_REQUESTS_SQL),
        (A.api_quota_usage, A.API_QUOTA_USAGE_SQL),
        (A.api_rate_breaches, A.API_RATE_BREACHES_SQL),
        (A.late_log_arrivals, A.LATE_LOG_ARRIVALS_SQL),
        (A.log_retention, A.LOG_RETENTION_SQL),
        (A.job_log_search, A.JOB_LOG_SEARCH_SQL),
    ],
)
def test_matches_reference_sql(spark, any_tables, job, sql):
    assert_same(job(spark, any_tables), any_tables, sql)


def test_latency_quantiles_rank_error(spark, tables):
    req = A.access_log_normalize(spark, tables).where("latency_ms IS NOT NULL AND request_time IS NOT NULL")
    exact = req.groupBy("resource_path", F.to_date("request_time").alias("day")).agg(
        F.sort_array(F.collect_list("latency_ms")).alias("vals")
    )
    approx = A.api_latency_quantiles(spark, tables)
    for r in approx.join(exact, ["resource_path", "day"], "full").collect():
        vals, n = r["vals"], r["n"]
        assert n == len(vals)
        for q, v in ((0.5, r["p50"]), (0.95, r["p95"]), (0.99, r["p99"])):
            lo = vals.index(v)
            hi = len(vals) - 1 - vals[::-1].index(v)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_distinct_clients_within_five_percent(spark, tables):
    req = A.access_log_normalize(spark, tables).where("api_key IS NOT NULL AND ip IS NOT NULL AND request_time IS NOT NULL")
    exact = req.groupBy("api_key", F.to_date("request_time").alias("day")).agg(
        F.count("*").alias("n"), F.count_distinct("ip").alias("d")
    )
    approx = A.api_distinct_clients(spark, tables)
    rows = approx.join(exact, ["api_key", "day"], "full").collect()
    assert rows
    for r in rows:
        assert r["requests"] == r["n"]
        assert abs(r["distinct_ips"] - r["d"]) <= 0.05 * r["d"]
