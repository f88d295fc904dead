"""Item-table and object-inventory jobs over ``item_changes`` and ``object_versions``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegate.functions.time import as_of_literal
from lakegate.operators import history as H
from lakegate.session import run_folder
from lakegate.sources.files import read_table

ITEM_KEYS = ["pk", "sk"]
ITEM_ATTRIBUTES = ["status", "amount"]
ITEM_COLUMNS = ["pk", "sk", "seq", "ts", "status", "amount", "lsi1_sk", "gsi1_pk", "gsi1_sk", "ttl"]
INVENTORY_AS_OF = "2026-06-01T00:00:00Z"


def _changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "item_changes")


def item_latest_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current item per partition and sort key; items last removed are left out."""
    return H.latest_state(_changes(spark, tables_dir), ITEM_KEYS).select(*ITEM_COLUMNS)


def item_state_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The item table as it stood at 2026-04-15T00:00:00Z, inclusive."""
    return H.state_as_of(_changes(spark, tables_dir), ITEM_KEYS, "2026-04-15T00:00:00Z").select(*ITEM_COLUMNS)


def item_restore_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The writes and deletes that bring the item table back to its state at 2026-04-15T00:00:00Z."""
    attributes = [c for c in ITEM_COLUMNS if c not in (*ITEM_KEYS, "seq", "ts")]
    return H.restore_plan(_changes(spark, tables_dir), ITEM_KEYS, attributes, "2026-04-15T00:00:00Z")


def item_change_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct change with its new image and the previous change's image (old image)."""
    feed = H.change_feed(_changes(spark, tables_dir), ITEM_KEYS, ITEM_ATTRIBUTES)
    return feed.select("pk", "sk", "seq", "ts", "event_name", "new_status", "new_amount", "old_status", "old_amount")


def item_index_projection(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Global index gsi1 over current items (projection ALL), stored range-partitioned and
    sorted by its keys, and read back."""
    items = H.latest_state(_changes(spark, tables_dir), ITEM_KEYS)
    index = H.index_projection(items, ITEM_KEYS, ["gsi1_pk", "gsi1_sk"], "ALL").select(
        "gsi1_pk", "gsi1_sk", "pk", "sk", "status", "amount", "lsi1_sk", "ttl"
    )
    path = out_dir or f"{run_folder(spark, 'item_index_gsi1')}/gsi1"
    H.write_index(index, path, ["gsi1_pk", "gsi1_sk"])
    return spark.read.parquet(path)


def item_local_index(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Local index lsi1 (same partition key, sort key lsi1_sk, projecting status and amount)."""
    items = H.latest_state(_changes(spark, tables_dir), ITEM_KEYS)
    index = H.index_projection(items, ITEM_KEYS, ["pk", "lsi1_sk"], ["status", "amount"]).select(
        "pk", "lsi1_sk", "sk", "status", "amount"
    )
    path = out_dir or f"{run_folder(spark, 'item_index_lsi1')}/lsi1"
    H.write_index(index, path, ["pk", "lsi1_sk"])
    return spark.read.parquet(path)


def expire_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current items whose own expiry (epoch seconds) has not passed as of 2026-05-01."""
    items = H.latest_state(_changes(spark, tables_dir), ITEM_KEYS)
    return H.unexpired(items, "2026-05-01T00:00:00Z").select("pk", "sk", "seq", "ttl")


def _primary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "object_versions").where(F.col("site") == "primary")


def lifecycle_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Target tier or expiry for every current object version by age under the lifecycle rule."""
    return H.lifecycle_plan(_primary(spark, tables_dir), INVENTORY_AS_OF)


def noncurrent_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Superseded versions that stopped being current at least 90 days ago."""
    return H.noncurrent_versions(_primary(spark, tables_dir), INVENTORY_AS_OF, days=90)


def keep_last_tagged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions to expire: all but the newest ten v-tagged per object, then untagged ones older than a day."""
    versions = _primary(spark, tables_dir).where(~F.col("is_delete_marker"))
    return H.keep_last_tagged(versions, INVENTORY_AS_OF)


def replication_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Primary versions missing at the replica, flagged when past the 15-minute target."""
    inventory = read_table(spark, tables_dir, "object_versions")
    source = inventory.where((F.col("site") == "primary") & ~F.col("is_delete_marker"))
    replica = inventory.where(F.col("site") == "replica")
    return H.replication_backlog(source, replica, INVENTORY_AS_OF)


def storage_class_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions and bytes under logs/ per storage class and age band."""
    return H.storage_summary(_primary(spark, tables_dir), "logs/", INVENTORY_AS_OF)


def storage_growth_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions and bytes added per bucket, top-level prefix and month."""
    return H.storage_growth(_primary(spark, tables_dir))


# Reference SQL (DuckDB, tables registered as views, session time zone UTC).
ITEM_LATEST_STATE_SQL = """
SELECT pk, sk, seq, ts, status, amount, lsi1_sk, gsi1_pk, gsi1_sk, ttl FROM (
  SELECT *, row_number() OVER (PARTITION BY pk, sk ORDER BY seq DESC) AS rn FROM item_changes
) WHERE rn = 1 AND op <> 'REMOVE'
"""

ITEM_STATE_AS_OF_SQL = """
SELECT pk, sk, seq, ts, status, amount, lsi1_sk, gsi1_pk, gsi1_sk, ttl FROM (
  SELECT *, row_number() OVER (PARTITION BY pk, sk ORDER BY seq DESC) AS rn FROM item_changes
  WHERE ts <= TIMESTAMPTZ '2026-04-15 00:00:00+00'
) WHERE rn = 1 AND op <> 'REMOVE'
"""

ITEM_RESTORE_PLAN_SQL = f"""
WITH past AS ({ITEM_STATE_AS_OF_SQL}), now AS ({ITEM_LATEST_STATE_SQL})
SELECT coalesce(p.pk, n.pk) AS pk, coalesce(p.sk, n.sk) AS sk, CASE WHEN p.pk IS NULL THEN 'DELETE' ELSE 'PUT' END AS action,
       p.status, p.amount, p.lsi1_sk, p.gsi1_pk, p.gsi1_sk, p.ttl
FROM past p FULL JOIN now n ON p.pk = n.pk AND p.sk = n.sk
WHERE p.pk IS NULL OR n.pk IS NULL
   OR p.status IS DISTINCT FROM n.status OR p.amount IS DISTINCT FROM n.amount OR p.lsi1_sk IS DISTINCT FROM n.lsi1_sk
   OR p.gsi1_pk IS DISTINCT FROM n.gsi1_pk OR p.gsi1_sk IS DISTINCT FROM n.gsi1_sk OR p.ttl IS DISTINCT FROM n.ttl
"""

ITEM_CHANGE_FEED_SQL = """
WITH d AS (SELECT DISTINCT ON (seq) * FROM item_changes ORDER BY seq),
i AS (SELECT *, CASE WHEN op <> 'REMOVE' THEN status END AS ns, CASE WHEN op <> 'REMOVE' THEN amount END AS na FROM d)
SELECT pk, sk, seq, ts, op AS event_name, ns AS new_status, na AS new_amount,
       lag(ns) OVER w AS old_status, lag(na) OVER w AS old_amount
FROM i WINDOW w AS (PARTITION BY pk, sk ORDER BY seq)
"""

ITEM_INDEX_PROJECTION_SQL = f"""
SELECT gsi1_pk, gsi1_sk, pk, sk, status, amount, lsi1_sk, ttl FROM ({ITEM_LATEST_STATE_SQL})
WHERE gsi1_pk IS NOT NULL AND gsi1_sk IS NOT NULL
"""

ITEM_LOCAL_INDEX_SQL = f"""
SELECT pk, lsi1_sk, sk, status, amount FROM ({ITEM_LATEST_STATE_SQL}) WHERE lsi1_sk IS NOT NULL
"""

EXPIRE_ITEMS_SQL = f"""
SELECT pk, sk, seq, ttl FROM ({ITEM_LATEST_STATE_SQL}) WHERE ttl IS NULL OR ttl >= 1777593600
"""

LIFECYCLE_PLAN_SQL = """
WITH c AS (
  SELECT bucket, object_key, version_id, storage_class,
         CAST(floor((epoch_us(TIMESTAMPTZ '2026-06-01 00:00:00+00') - epoch_us(last_modified)) / 86400000000) AS INTEGER) AS age_days
  FROM object_versions WHERE site = 'primary' AND is_latest AND NOT is_delete_marker
), t AS (
  SELECT *, CASE WHEN age_days >= 3650 THEN NULL WHEN age_days >= 365 THEN 'DEEP_ARCHIVE'
                 WHEN age_days >= 90 THEN 'STANDARD_IA' WHEN age_days >= 30 THEN 'INTELLIGENT_TIERING'
                 ELSE 'STANDARD' END AS target_class
  FROM c
)
SELECT bucket, object_key, version_id, age_days, storage_class, target_class,
  CASE WHEN age_days >= 3650 THEN 'expire'
       WHEN list_position(['STANDARD','INTELLIGENT_TIERING','STANDARD_IA','DEEP_ARCHIVE'], target_class)
          > list_position(['STANDARD','INTELLIGENT_TIERING','STANDARD_IA','DEEP_ARCHIVE'], storage_class) THEN 'transition'
       ELSE 'none' END AS action
FROM t
"""

NONCURRENT_VERSIONS_SQL = """
WITH s AS (
  SELECT bucket, object_key, version_id,
         lead(last_modified) OVER (PARTITION BY bucket, object_key ORDER BY last_modified, version_id) AS noncurrent_since
  FROM object_versions WHERE site = 'primary'
)
SELECT *, CAST(floor((epoch_us(TIMESTAMPTZ '2026-06-01 00:00:00+00') - epoch_us(noncurrent_since)) / 86400000000) AS INTEGER) AS days_noncurrent
FROM s WHERE noncurrent_since IS NOT NULL
  AND floor((epoch_us(TIMESTAMPTZ '2026-06-01 00:00:00+00') - epoch_us(noncurrent_since)) / 86400000000) >= 90
"""

KEEP_LAST_TAGGED_SQL = """
WITH v AS (
  SELECT *, coalesce(len(list_filter(tags, lambda t: starts_with(t, 'v'))) > 0, false) AS tagged
  FROM object_versions WHERE site = 'primary' AND NOT is_delete_marker
)
SELECT bucket, object_key, version_id, 1 AS rule FROM (
  SELECT *, row_number() OVER (PARTITION BY bucket, object_key ORDER BY last_modified DESC, version_id DESC) AS rn
  FROM v WHERE tagged
) WHERE rn > 10
UNION ALL
SELECT bucket, object_key, version_id, 2 FROM v
WHERE NOT tagged AND coalesce(len(tags), 0) = 0 AND last_modified < TIMESTAMPTZ '2026-05-31 00:00:00+00'
"""

REPLICATION_BACKLOG_SQL = """
SELECT p.bucket, p.object_key, p.version_id, p.last_modified,
       p.last_modified < TIMESTAMPTZ '2026-05-31 23:45:00+00' AS overdue
FROM object_versions p
WHERE p.site = 'primary' AND NOT p.is_delete_marker
  AND NOT EXISTS (SELECT 1 FROM object_versions r WHERE r.site = 'replica' AND r.bucket = p.bucket
                  AND r.object_key = p.object_key AND r.version_id = p.version_id)
"""

STORAGE_CLASS_SUMMARY_SQL = """
WITH a AS (
  SELECT storage_class, size,
         floor((epoch_us(TIMESTAMPTZ '2026-06-01 00:00:00+00') - epoch_us(last_modified)) / 86400000000) AS age
  FROM object_versions WHERE site = 'primary' AND NOT is_delete_marker AND starts_with(object_key, 'logs/')
)
SELECT storage_class,
  CASE WHEN age < 15 THEN '0-14' WHEN age < 30 THEN '15-29' WHEN age < 45 THEN '30-44' WHEN age < 60 THEN '45-59'
       WHEN age < 75 THEN '60-74' WHEN age < 90 THEN '75-89' WHEN age < 120 THEN '90-119' WHEN age < 150 THEN '120-149'
       WHEN age < 180 THEN '150-179' WHEN age < 365 THEN '180-364' WHEN age < 730 THEN '365-729' ELSE '730+' END AS age_band,
  count(*) AS objects, CAST(coalesce(sum(size), 0) AS BIGINT) AS bytes
FROM a GROUP BY ALL
"""

STORAGE_GROWTH_MONTHLY_SQL = """
SELECT bucket,
       CASE WHEN strpos(object_key, '/') > 0 THEN substr(object_key, 1, strpos(object_key, '/')) ELSE object_key END AS prefix,
       CAST(date_trunc('month', last_modified) AS DATE) AS month,
       count(*) AS versions, CAST(coalesce(sum(size), 0) AS BIGINT) AS bytes
FROM object_versions WHERE site = 'primary' AND NOT is_delete_marker
GROUP BY ALL
"""


def replication_coverage_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per bucket and UTC day of ``last_modified``: primary versions, how many reached the
    replica, how many are missing, how many of those are past the 15-minute target, and the
    bytes still to copy."""
    inventory = read_table(spark, tables_dir, "object_versions")
    source = inventory.where((F.col("site") == "primary") & ~F.col("is_delete_marker"))
    replica = inventory.where(F.col("site") == "replica").select("bucket", "object_key", "version_id").distinct()
    cutoff = as_of_literal(INVENTORY_AS_OF) - F.make_interval(mins=F.lit(15))
    marked = source.join(replica.withColumn("__copied", F.lit(True)), ["bucket", "object_key", "version_id"], "left")
    missing = F.col("__copied").isNull()
    return marked.groupBy("bucket", F.to_date("last_modified").alias("day")).agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_if(~missing).alias("replicated"),
        F.count_if(missing).alias("missing"),
        F.count_if(missing & (F.col("last_modified") < cutoff)).alias("overdue"),
        F.coalesce(F.sum(F.when(missing, F.col("size"))), F.lit(0)).cast("bigint").alias("missing_bytes"),
    )


REPLICATION_COVERAGE_DAILY_SQL = """
WITH p AS (SELECT * FROM object_versions WHERE site = 'primary' AND NOT is_delete_marker),
r AS (SELECT DISTINCT bucket, object_key, version_id FROM object_versions WHERE site = 'replica'),
m AS (SELECT p.*, r.version_id IS NULL AS missing FROM p LEFT JOIN r USING (bucket, object_key, version_id))
SELECT bucket, CAST(last_modified AS DATE) AS day, count(*) AS versions, count_if(NOT missing) AS replicated,
       count_if(missing) AS missing,
       count_if(missing AND last_modified < TIMESTAMPTZ '2026-05-31 23:45:00+00') AS overdue,
       CAST(coalesce(sum(CASE WHEN missing THEN size END), 0) AS BIGINT) AS missing_bytes
FROM m GROUP BY ALL
"""
