import pytest

from lakegate.operators import history as H
from lakegate.plans import history_jobs as HJ
from tests.oracle import assert_same


@pytest.fixture(params=["tables", "odd_tables"])
def any_tables(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(
    "job, sql",
    [
        (HJ.item_latest_state, HJ.ITEM_LATEST_STATE_SQL),
        (HJ.item_state_as_of, HJ.ITEM_STATE_AS_OF_SQL),
        (HJ.item_restore_plan, HJ.ITEM_RESTORE_PLAN_SQL),
        (HJ.item_change_feed, HJ.ITEM_CHANGE_FEED_SQL),
        (HJ.item_index_projection, HJ.ITEM_INDEX_PROJECTION_SQL),
        (HJ.item_local_index, HJ.ITEM_LOCAL_INDEX_SQL),
        (HJ.expire_items, HJ.EXPIRE_ITEMS_SQL),
        (HJ.lifecycle_plan, HJ.LIFECYCLE_PLAN_SQL),
        (HJ.noncurrent_versions, HJ.NONCURRENT_VERSIONS_SQL),
        (HJ.keep_last_tagged, HJ.KEEP_LAST_TAGGED_SQL),
        (HJ.replication_backlog, HJ.REPLICATION_BACKLOG_SQL),
        (HJ.storage_class_summary, HJ.STORAGE_CLASS_SUMMARY_SQL),
        (HJ.storage_growth_monthly, HJ.STORAGE_GROWTH_MONTHLY_SQL),
        (HJ.replication_coverage_daily, HJ.REPLICATION_COVERAGE_DAILY_SQL),
    ],
)
def test_matches_reference_sql(spark, any_tables, job, sql):
    assert_same(job(spark, any_tables), any_tables, sql)


def test_replaying_the_feed_gives_latest_state(spark, any_tables):
    feed = HJ.item_change_feed(spark, any_tables)
    replayed = H.replay_feed(feed, HJ.ITEM_KEYS, HJ.ITEM_ATTRIBUTES)
    latest = HJ.item_latest_state(spark, any_tables).select("pk", "sk", "seq", "status", "amount")
    assert sorted(map(tuple, replayed.select("pk", "sk", "seq", "status", "amount").collect()), key=repr) == sorted(
        map(tuple, latest.collect()), key=repr
    )


def test_result_does_not_depend_on_partitioning(spark, tables):
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        a = sorted(map(tuple, HJ.item_latest_state(spark, tables).collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    b = sorted(map(tuple, HJ.item_latest_state(spark, tables).collect()), key=repr)
    assert a == b


def test_age_band_labels():
    labels = []
    starts = H.AGE_BAND_STARTS
    for lo, hi in zip(starts, starts[1:] + [None]):
        labels.append(f"{lo}+" if hi is None else f"{lo}-{hi - 1}")
    assert labels == ["0-14", "15-29", "30-44", "45-59", "60-74", "75-89", "90-119", "120-149", "150-179",
                      "180-364", "365-729", "730+"]


def test_previous_within_matches_lag_on_a_hot_key(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    # Made-up change log: one hot key with most rows, a few cold keys, gaps in the order.
    rows = [("hot", i * 7, f"s{i}") for i in range(500)] + [(f"k{j}", j * 1000 + 3, f"c{j}") for j in range(20)]
    rows += [("k1", 999_999, "late")]
    df = spark.createDataFrame(rows, "k string, seq long, v string")
    got = H.previous_within(df, ["k"], ["seq"], ["v"], "seq", buckets=4).select("k", "seq", F.col("__prev.v").alias("p"))
    want = df.select("k", "seq", F.lag("v").over(Window.partitionBy("k").orderBy("seq")).alias("p"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    nxt = H.previous_within(df, ["k"], ["seq"], ["v"], "seq", buckets=4, descending=True).select(
        "k", "seq", F.col("__prev.v").alias("p"))
    want_next = df.select("k", "seq", F.lead("v").over(Window.partitionBy("k").orderBy("seq")).alias("p"))
    assert sorted(map(tuple, nxt.collect())) == sorted(map(tuple, want_next.collect()))
