"""Quality jobs over the landed customer and sales tables.

The flagship job, :func:`quality_split_pipeline`, checks landed customers against five rules,
publishes one outcome per rule, quarantines failing rows and publishes passing rows as gold.
The evaluated frame is persisted once and feeds all three writes.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakegate.operators import quality as Q
from lakegate.operators.transforms import route
from lakegate.plans.etl_jobs import parse_text_as
from lakegate.session import run_folder
from lakegate.sinks.writers import parquet_sink, report_sink
from lakegate.sources.catalog import combine_schemas
from lakegate.sources.files import csv_scan, parquet_scan, read_table

CUSTOMER_COLUMNS = ["customerid", "customername", "email", "country", "signup_date", "source_file", "landed_at"]


def customer_rules() -> list[Q.Rule]:
    """The customer ruleset: enough rows, a primary key, name and email lengths, and every
    customer present in sales."""
    return [
        Q.RowCount(cond=Q.gt(45)),
        Q.IsPrimaryKey(keys=["customerid"], name="primary_key"),
        Q.ColumnLength(column="customername", cond=Q.gt(20), name="name_length"),
        Q.ColumnLength(column="email", cond=Q.between(18, 26), name="email_length"),
        Q.ReferentialIntegrity(keys=["customerid"], source="sales", source_keys=["customerid"], name="in_sales"),
    ]


def quality_split_pipeline(
    primary: DataFrame,
    rules: Sequence[Q.Rule],
    sources: Mapping[str, DataFrame],
    out_root: str,
    context: str = "customer-data-quality",
    run_id: str | None = None,
) -> dict[str, str]:
    """Evaluate ``rules`` on ``primary``; write outcomes, quarantine and gold under ``out_root``.

    Raises before any job when a rule names an unknown source, and before each write when the
    frame to write does not have the expected number of columns. Returns the written paths.
    """
    Q.check_sources(rules, sources)
    run_id = run_id or uuid.uuid4().hex
    paths = {
        "results": f"{out_root}/quality_results",
        "quarantine": f"{out_root}/quarantine",
        "gold": f"{out_root}/gold",
    }
    ev = Q.evaluate(primary, rules, sources)
    ev.prepared.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        outcomes = ev.outcomes
        Q.require_column_count(outcomes, Q.eq(4))
        Q.publish_results(outcomes, paths["results"], context, run_id)

        verdicts = Q.row_verdicts(ev).select(*ev.base_columns, "rules_failed", "quality_result")
        expected = Q.eq(len(ev.base_columns) + 2)
        groups = route(verdicts, {"quarantine": F.col("quality_result") == Q.FAILED}, default="gold")
        for name in ("quarantine", "gold"):
            Q.require_column_count(groups[name], expected)
            parquet_sink(groups[name], paths[name], mode="errorifexists")
    finally:
        ev.prepared.unpersist()
    return paths


def customer_quality_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold and quarantined customers, read back from the written folders."""
    customers = read_table(spark, tables_dir, "bronze_customers").select(*CUSTOMER_COLUMNS)
    sales = read_table(spark, tables_dir, "bronze_sales")
    paths = quality_split_pipeline(customers, customer_rules(), {"sales": sales}, run_folder(spark, "customer_quality_split"))
    return spark.read.parquet(paths["gold"]).unionByName(spark.read.parquet(paths["quarantine"]))


def customer_sales(customers: DataFrame, sales: DataFrame) -> DataFrame:
    """Every customer with the number of sales, their revenue, and the first and last sale.

    Customers are one row per customerid. Sales rows that are equal in every column are one sale
    landed twice. Sales are summed per customer before the join, so no task gathers a busy one's.
    """
    once = sales.dropDuplicates().where(F.col("customerid").isNotNull())
    sold_at = parse_text_as(F.col("sale_ts"), "timestamp")
    totals = once.groupBy("customerid").agg(
        F.count(F.lit(1)).alias("sales"),
        F.sum(parse_text_as(F.col("amount"), "decimal(18,2)")).alias("revenue"),
        F.min(sold_at).alias("first_sold_at"),
        F.max(sold_at).alias("last_sold_at"),
    )
    return customers.select("customerid", "customername", "country").join(totals, "customerid", "left").withColumns(
        {"sales": F.coalesce("sales", F.lit(0)), "revenue": F.coalesce("revenue", F.lit(0)).cast("decimal(28,2)")}
    )


def customer_sales_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The gold customer table: customers that passed the quality check, with their sales."""
    root = run_folder(spark, "customer_sales_gold")
    customers = read_table(spark, tables_dir, "bronze_customers").select(*CUSTOMER_COLUMNS)
    sales = read_table(spark, tables_dir, "bronze_sales")
    paths = quality_split_pipeline(customers, customer_rules(), {"sales": sales}, f"{root}/quality")
    parquet_sink(customer_sales(spark.read.parquet(paths["gold"]), sales), f"{root}/gold/customers")
    return spark.read.parquet(f"{root}/gold/customers")


# Reference result of the customer split, for DuckDB with the tables registered as views.
CUSTOMER_QUALITY_SPLIT_SQL = """
WITH dup AS (
  SELECT customerid FROM bronze_customers WHERE customerid IS NOT NULL
  GROUP BY customerid HAVING count(*) > 1
), sold AS (
  SELECT DISTINCT customerid FROM bronze_sales WHERE customerid IS NOT NULL
), flags AS (
  SELECT c.*,
         c.customerid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dup d WHERE d.customerid = c.customerid) AS pk,
         coalesce(length(c.customername), 0) > 20 AS nl,
         coalesce(length(c.email), 0) > 18 AND coalesce(length(c.email), 0) < 26 AS el,
         EXISTS (SELECT 1 FROM sold s WHERE s.customerid = c.customerid) AS ins
  FROM bronze_customers c
)
SELECT customerid, customername, email, country, signup_date, source_file, landed_at,
       concat_ws(',', CASE WHEN NOT pk THEN 'primary_key' END, CASE WHEN NOT nl THEN 'name_length' END,
                      CASE WHEN NOT el THEN 'email_length' END, CASE WHEN NOT ins THEN 'in_sales' END) AS rules_failed,
       CASE WHEN pk AND nl AND el AND ins THEN 'Passed' ELSE 'Failed' END AS quality_result
FROM flags
"""


CUSTOMER_SALES_GOLD_SQL = f"""
WITH c AS ({CUSTOMER_QUALITY_SPLIT_SQL}), s AS (
  SELECT customerid, CASE WHEN regexp_matches(amount, '^ *[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+) *$')
                          THEN TRY_CAST(trim(amount, ' ') AS DECIMAL(18,2)) END AS amount,
         CASE WHEN regexp_matches(sale_ts, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([T ][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}Z?)?$')
              THEN TRY_CAST(replace(replace(sale_ts, 'T', ' '), 'Z', '') || CASE WHEN length(sale_ts) = 10 THEN ' 00:00:00+00' ELSE '+00' END AS TIMESTAMPTZ) END AS sold_at
  FROM (SELECT DISTINCT * FROM bronze_sales)
)
SELECT c.customerid, any_value(c.customername) AS customername, any_value(c.country) AS country, count(s.customerid) AS sales,
       coalesce(sum(s.amount), 0) AS revenue, min(s.sold_at) AS first_sold_at, max(s.sold_at) AS last_sold_at
FROM c LEFT JOIN s USING (customerid) WHERE c.quality_result = 'Passed' GROUP BY c.customerid
"""


# ---------------------------------------------------------------------------------------------
# Single-rule queries
# ---------------------------------------------------------------------------------------------


def rule_column_exists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column-presence rules on the landed customers."""
    df = read_table(spark, tables_dir, "bronze_customers")
    rules = [Q.ColumnExists(column=c) for c in ("customerid", "email", "phone")]
    return Q.rule_outcomes(df, rules)


def rule_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-null fractions of customer columns against thresholds."""
    df = read_table(spark, tables_dir, "bronze_customers")
    rules = [
        Q.Completeness(column="email", cond=Q.between(0.4, 0.8)),
        Q.Completeness(column="country", cond=Q.gt(0.9)),
        Q.Completeness(column="signup_date", cond=Q.ge(0.99)),
    ]
    return Q.rule_outcomes(df, rules)


RULE_COMPLETENESS_SQL = """
WITH m AS (
  SELECT CASE WHEN count(*) = 0 THEN 1.0 ELSE count(email) / count(*) END AS email,
         CASE WHEN count(*) = 0 THEN 1.0 ELSE count(country) / count(*) END AS country,
         CASE WHEN count(*) = 0 THEN 1.0 ELSE count(signup_date) / count(*) END AS signup_date
  FROM bronze_customers
)
SELECT 'Completeness "email" between 0.4 and 0.8' AS rule,
       CASE WHEN email > 0.4 AND email < 0.8 THEN 'Passed' ELSE 'Failed' END AS outcome, email AS metric FROM m
UNION ALL
SELECT 'Completeness "country" > 0.9', CASE WHEN country > 0.9 THEN 'Passed' ELSE 'Failed' END, country FROM m
UNION ALL
SELECT 'Completeness "signup_date" >= 0.99', CASE WHEN signup_date >= 0.99 THEN 'Passed' ELSE 'Failed' END, signup_date FROM m
"""


def rule_custom_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A scalar SQL rule over the landed customers."""
    df = read_table(spark, tables_dir, "bronze_customers")
    rule = Q.CustomSql(sql="SELECT COUNT(*) FROM primary WHERE email IS NULL", cond=Q.eq(0))
    return Q.rule_outcomes(df, [rule])


RULE_CUSTOM_SQL_SQL = """
SELECT 'CustomSql "SELECT COUNT(*) FROM primary WHERE email IS NULL" = 0' AS rule,
       CASE WHEN n = 0 THEN 'Passed' ELSE 'Failed' END AS outcome, CAST(n AS DOUBLE) AS metric
FROM (SELECT count(*) AS n FROM bronze_customers WHERE email IS NULL)
"""


def rule_composite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``IsComplete customerid AND ColumnLength email between 18 and 26``, by COLUMN and by ROW."""
    df = read_table(spark, tables_dir, "bronze_customers")

    def parts() -> list[Q.Rule]:
        return [Q.IsComplete(column="customerid"), Q.ColumnLength(column="email", cond=Q.between(18, 26))]

    rules = [
        Q.Composite(op="AND", rules=parts(), method="COLUMN", name="COLUMN"),
        Q.Composite(op="AND", rules=parts(), method="ROW", name="ROW"),
    ]
    ev = Q.evaluate(df, rules)
    methods = F.create_map(*[x for r in rules for x in (F.lit(r.text), F.lit(r.name))])
    return ev.outcomes.select(methods[F.col("rule")].alias("method"), "outcome", "metric")


RULE_COMPOSITE_SQL = """
WITH r AS (
  SELECT customerid IS NOT NULL AS a,
         coalesce(length(email), 0) > 18 AND coalesce(length(email), 0) < 26 AS b
  FROM bronze_customers
), v AS (
  SELECT coalesce(bool_and(a), true) AS all_a, coalesce(bool_and(b), true) AS all_b,
         CASE WHEN count(*) = 0 THEN 1.0 ELSE count_if(a AND b) / count(*) END AS row_metric
  FROM r
)
SELECT 'COLUMN' AS method, CASE WHEN all_a AND all_b THEN 'Passed' ELSE 'Failed' END AS outcome,
       CAST(NULL AS DOUBLE) AS metric FROM v
UNION ALL
SELECT 'ROW', CASE WHEN row_metric = 1.0 THEN 'Passed' ELSE 'Failed' END, row_metric FROM v
"""


# ---------------------------------------------------------------------------------------------
# Profiles and recommendations
# ---------------------------------------------------------------------------------------------


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact statistics of every text column of the landed customers."""
    df = read_table(spark, tables_dir, "bronze_customers")
    text_cols = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    return Q.profile(df, text_cols).drop("is_text")


COLUMN_PROFILE_SQL = """
WITH cells AS (
  SELECT name AS column_name, value
  FROM bronze_customers
  UNPIVOT INCLUDE NULLS (value FOR name IN (customerid, customername, email, country, signup_date, source_file))
)
SELECT column_name, count(*) AS rows, count(*) - count(value) AS nulls, count(DISTINCT value) AS distinct_values,
       min(value) AS min_value, max(value) AS max_value,
       CAST(min(length(value)) AS INTEGER) AS min_length, CAST(max(length(value)) AS INTEGER) AS max_length
FROM cells GROUP BY column_name
"""


def column_profile_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics of every column of the largest table, with approximate distinct counts."""
    df = read_table(spark, tables_dir, "log_events")
    prof = Q.profile(df, approximate=True, rsd=0.01)
    return prof.select(
        "column_name",
        "rows",
        "nulls",
        F.col("distinct_values").cast("double").alias("distinct_estimate"),
        F.when(F.col("is_text"), F.col("min_length")).alias("min_length"),
        F.when(F.col("is_text"), F.col("max_length")).alias("max_length"),
    )


def recommend_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A ruleset the landed customers satisfy, as ``column_name, rule``."""
    df = read_table(spark, tables_dir, "bronze_customers")
    return Q.rules_frame(spark, Q.recommend_rules(df))


def recommend_and_store(
    df: DataFrame,
    ruleset_path: str,
    ruleset_name: str = "customer-data-quality-ruleset",
) -> list[Q.Rule]:
    """Recommend rules from ``df`` and store them as ``column_name, rule`` under the ruleset name."""
    rules = Q.recommend_rules(df)
    (
        Q.rules_frame(df.sparkSession, rules)
        .withColumn("ruleset", F.lit(ruleset_name))
        .coalesce(1)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("ruleset")
        .parquet(ruleset_path)
    )
    return rules


def recheck_ruleset(
    df: DataFrame,
    rules: Sequence[Q.Rule],
    results_path: str,
    ruleset_name: str = "customer-data-quality-ruleset",
    run_id: str | None = None,
) -> DataFrame:
    """Evaluate a stored ruleset on later rows; publish and return ``rule, outcome, metric``."""
    spark = df.sparkSession
    rows = Q.rule_outcomes(df, rules).collect()  # one row per rule
    result = spark.createDataFrame(rows, Q.OUTCOME_SCHEMA)
    Q.publish_results(result, results_path, ruleset_name, run_id or uuid.uuid4().hex)
    return result.select("rule", "outcome", "metric")


CUSTOMER_RULESET = "customer-data-quality-ruleset"


def stored_customer_rules() -> list[Q.Rule]:
    """What every landed customer file has to meet; column names match in any case."""
    exist = [Q.ColumnExists(column=c) for c in ("CUSTOMERID", "CUSTOMERNAME", "EMAIL")]
    return [Q.ColumnCount(cond=Q.gt(0)), *exist, Q.IsComplete(column="CUSTOMERID"), Q.IsUnique(keys=["CUSTOMERID"]), Q.IsComplete(column="EMAIL")]


def landed_customers(spark: SparkSession, parquet_folder: str, csv_folder: str) -> DataFrame:
    """Customers landed as Parquet and as CSV, as one table; empty text is null in both."""
    older, newer = parquet_scan(spark, parquet_folder), csv_scan(spark, csv_folder)
    both = combine_schemas([older, newer])
    return both.select(*[F.nullif(F.col(c), F.lit("")).alias(c) for c in both.columns])


def evaluate_stored_ruleset(df: DataFrame, rulesets: str, name: str, results_path: str, run_id: str | None = None) -> DataFrame:
    """Load the ruleset called ``name``, evaluate it on ``df``, and publish and return the outcomes."""
    return recheck_ruleset(df, Q.load_ruleset(df.sparkSession, rulesets, name), results_path, name, run_id)


# ---------------------------------------------------------------------------------------------
# Verification with severities
# ---------------------------------------------------------------------------------------------

# Categories a sale may carry (exact text).
SALES_CATEGORIES = ["Electronics", "Home", "Garden", "Toys", "Books", "Grocery", "Apparel", "Sports"]


def sales_checks() -> list[Q.Check]:
    """The warning-level sales check: unique ids, complete and known categories, non-negative amounts."""
    return [
        Q.Check(
            name="sales check",
            level="Warning",
            constraints=[
                Q.IsUnique(keys=["id"], name="is_unique(id)"),
                Q.IsComplete(column="category", name="is_complete(category)"),
                Q.IsNonNegative(column="amount", name="is_non_negative(amount)"),
                Q.IsContainedIn(column="category", values=SALES_CATEGORIES, name="is_contained_in(category)"),
            ],
        )
    ]


def verification_pipeline(df: DataFrame, checks: Sequence[Q.Check], report_path: str) -> tuple[DataFrame, str]:
    """Run ``checks``, append the report as one CSV file, and return it with ``Pass``/``Fail``."""
    spark = df.sparkSession
    report = Q.check_report(df, checks)
    rows = report.collect()  # one row per constraint
    small = spark.createDataFrame(rows, report.schema)
    report_sink(small, report_path)
    return small, Q.quality_gate(small)


def sales_verification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sales check report (one row per constraint); `verification_pipeline` also returns Pass or Fail."""
    sales = read_table(spark, tables_dir, "bronze_sales")
    report, _verdict = verification_pipeline(sales, sales_checks(), f"{run_folder(spark, 'sales_verification')}/validation")
    return report


SALES_VERIFICATION_REPORT_SQL = """
WITH s AS (SELECT * FROM bronze_sales),
c AS (
  SELECT
    (SELECT count(*) = 0 FROM (SELECT id FROM s WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS uniq,
    (SELECT count(*) = 0 FROM s WHERE category IS NULL) AS complete,
    (SELECT count(*) = 0 FROM s WHERE amount IS NOT NULL
        AND NOT coalesce(try_cast(amount AS DOUBLE) >= 0 AND NOT isnan(try_cast(amount AS DOUBLE)), false)) AS nonneg,
    (SELECT count(*) = 0 FROM s WHERE category IS NOT NULL
        AND category NOT IN ('Electronics','Home','Garden','Toys','Books','Grocery','Apparel','Sports')) AS contained
)
SELECT 'sales check' AS "check", 'Warning' AS check_level,
       CASE WHEN uniq AND complete AND nonneg AND contained THEN 'Success' ELSE 'Warning' END AS check_status,
       x.constraint_name AS "constraint",
       CASE WHEN x.ok THEN 'Success' ELSE 'Failure' END AS constraint_status
FROM c, LATERAL (VALUES ('is_unique(id)', uniq), ('is_complete(category)', complete),
                        ('is_non_negative(amount)', nonneg), ('is_contained_in(category)', contained)) AS x(constraint_name, ok)
"""


# ---------------------------------------------------------------------------------------------
# Metric history
# ---------------------------------------------------------------------------------------------


def run_metrics(df: DataFrame, run_col: str, key: str, text_columns: Sequence[str]) -> DataFrame:
    """Quality metrics per run (one grouped aggregation), as ``run, metric, value`` rows.

    Metrics: rows; completeness of each column; the share of rows whose ``key`` is unique
    within the run; the mean length of each text column.
    """
    per_key = df.groupBy(run_col, key).agg(F.count(F.lit(1)).alias("__n"))
    unique_share = per_key.groupBy(run_col).agg(
        (F.sum(F.when(F.col(key).isNotNull() & (F.col("__n") == 1), 1).otherwise(0)) / F.sum("__n")).alias(f"uniqueness_{key}")
    )
    aggs = [F.count(F.lit(1)).cast("double").alias("rows")]
    for c in text_columns:
        aggs.append((F.count(c) / F.count(F.lit(1))).alias(f"completeness_{c}"))
        aggs.append(F.avg(F.char_length(c)).alias(f"mean_length_{c}"))
    wide = df.groupBy(run_col).agg(*aggs).join(unique_share, run_col)
    metric_cols = [c for c in wide.columns if c != run_col]
    return wide.select(
        F.col(run_col).alias("run"),
        F.explode(F.array(*[F.struct(F.lit(c).alias("metric"), F.col(c).cast("double").alias("value")) for c in metric_cols])).alias("m"),
    ).select("run", "m.metric", "m.value")


def flag_anomalies(metrics: DataFrame, history: int = 7, min_history: int = 3, k: float = 3.0) -> DataFrame:
    """Compare each run's metric with the ``history`` runs before it.

    The usual range is mean plus or minus ``k`` standard deviations of the earlier runs,
    widened to at least their min and max. A run is flagged once ``min_history`` earlier runs
    exist. The window is per metric over runs, which are few (one row per run per metric).
    """
    w = Window.partitionBy("metric").orderBy("run").rowsBetween(-history, -1)
    mean = F.avg("value").over(w)
    sd = F.coalesce(F.stddev_samp("value").over(w), F.lit(0.0))
    lo = F.least(mean - F.lit(k) * sd, F.min("value").over(w))
    hi = F.greatest(mean + F.lit(k) * sd, F.max("value").over(w))
    n = F.count("value").over(w)
    return metrics.select(
        "run",
        "metric",
        "value",
        n.alias("history_runs"),
        lo.alias("expected_low"),
        hi.alias("expected_high"),
        ((n >= min_history) & ((F.col("value") < lo) | (F.col("value") > hi))).alias("anomaly"),
    )


def quality_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily landing batches of customers as quality runs, each metric checked against the
    range learnt from the earlier runs."""
    df = read_table(spark, tables_dir, "bronze_customers").withColumn("landed_date", F.to_date("landed_at"))
    text_cols = ["customerid", "customername", "email", "country", "signup_date"]
    return flag_anomalies(run_metrics(df, "landed_date", "customerid", text_cols))


# ---------------------------------------------------------------------------------------------
# Quality per landing batch
# ---------------------------------------------------------------------------------------------


def customer_quality_by_landing_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customer ruleset evaluated on each day's landed batch, all days in one pass.

    One row per UTC landing day and rule with the metric and outcome; uniqueness is judged
    within the day's batch, integrity against all sales.
    """
    customers = read_table(spark, tables_dir, "bronze_customers").withColumn("landed_date", F.to_date("landed_at"))
    sales = read_table(spark, tables_dir, "bronze_sales")
    ev = Q.evaluate(customers, customer_rules(), {"sales": sales}, group_by=["landed_date"])
    return ev.outcomes.select("landed_date", "rule", "outcome", "metric")


CUSTOMER_QUALITY_BY_LANDING_DAY_SQL = """
WITH c AS (SELECT *, CAST(landed_at AS DATE) AS landed_date FROM bronze_customers),
dup AS (SELECT landed_date, customerid FROM c WHERE customerid IS NOT NULL GROUP BY ALL HAVING count(*) > 1),
sold AS (SELECT DISTINCT customerid FROM bronze_sales WHERE customerid IS NOT NULL),
f AS (
  SELECT c.landed_date,
         c.customerid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dup d WHERE d.landed_date = c.landed_date AND d.customerid = c.customerid) AS pk,
         coalesce(length(c.customername), 0) > 20 AS nl,
         coalesce(length(c.email), 0) > 18 AND coalesce(length(c.email), 0) < 26 AS el,
         EXISTS (SELECT 1 FROM sold s WHERE s.customerid = c.customerid) AS ins
  FROM c
), m AS (
  SELECT landed_date, CAST(count(*) AS DOUBLE) AS n, count_if(pk) / count(*) AS pk, count_if(nl) / count(*) AS nl,
         count_if(el) / count(*) AS el, count_if(ins) / count(*) AS ins
  FROM f GROUP BY landed_date
)
SELECT landed_date, 'RowCount > 45' AS rule, CASE WHEN n > 45 THEN 'Passed' ELSE 'Failed' END AS outcome, n AS metric FROM m
UNION ALL SELECT landed_date, 'IsPrimaryKey "customerid"', CASE WHEN pk = 1 THEN 'Passed' ELSE 'Failed' END, pk FROM m
UNION ALL SELECT landed_date, 'ColumnLength "customername" > 20', CASE WHEN nl = 1 THEN 'Passed' ELSE 'Failed' END, nl FROM m
UNION ALL SELECT landed_date, 'ColumnLength "email" between 18 and 26', CASE WHEN el = 1 THEN 'Passed' ELSE 'Failed' END, el FROM m
UNION ALL SELECT landed_date, 'ReferentialIntegrity "customerid" "sales.customerid" = 1.0', CASE WHEN ins = 1 THEN 'Passed' ELSE 'Failed' END, ins FROM m
"""


def quality_results_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pass rate of each quality rule per day across all published runs, beside its previous rate."""
    return Q.results_trend(read_table(spark, tables_dir, "quality_results"))


QUALITY_RESULTS_TREND_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY context, run_id, rule ORDER BY evaluated_at DESC, outcome DESC) AS n
  FROM quality_results
), daily AS (
  SELECT context, rule, CAST(evaluated_at AS DATE) AS day, count(*) AS runs,
         count(*) FILTER (WHERE outcome = 'Passed') AS passed
  FROM ranked WHERE n = 1 GROUP BY ALL
)
SELECT *, passed / runs AS pass_rate, lag(passed / runs) OVER (PARTITION BY context, rule ORDER BY day) AS previous_pass_rate
FROM daily
"""
