import pytest
from pyspark.sql import functions as F

from lakegate.operators import quality as Q
from lakegate.plans import quality_jobs as QJ
from tests.oracle import assert_same


@pytest.fixture(params=["tables", "odd_tables"])
def any_tables(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(
    "job, sql, columns",
    [
        (QJ.customer_quality_split, QJ.CUSTOMER_QUALITY_SPLIT_SQL, None),
        (QJ.customer_sales_gold, QJ.CUSTOMER_SALES_GOLD_SQL, None),
        (QJ.rule_completeness, QJ.RULE_COMPLETENESS_SQL, ["rule", "outcome", "metric"]),
        (QJ.rule_custom_sql, QJ.RULE_CUSTOM_SQL_SQL, ["rule", "outcome", "metric"]),
        (QJ.rule_composite, QJ.RULE_COMPOSITE_SQL, None),
        (QJ.column_profile, QJ.COLUMN_PROFILE_SQL, None),
        (QJ.customer_quality_by_landing_day, QJ.CUSTOMER_QUALITY_BY_LANDING_DAY_SQL, None),
        (QJ.sales_verification_report, QJ.SALES_VERIFICATION_REPORT_SQL,
         ["check", "check_level", "check_status", "constraint", "constraint_status"]),
    ],
)
def test_matches_reference_sql(spark, any_tables, job, sql, columns):
    assert_same(job(spark, any_tables), any_tables, sql, columns)


def test_split_is_whole_and_quarantine_not_empty(spark, tables):
    out = QJ.customer_quality_split(spark, tables)
    total = spark.read.parquet(f"{tables}/bronze_customers.parquet").count()
    counts = {r["quality_result"]: r["count"] for r in out.groupBy("quality_result").count().collect()}
    assert sum(counts.values()) == total
    assert counts.get("Failed", 0) > 0 and counts.get("Passed", 0) > 0


def test_unknown_source_raises_before_any_job(spark, tables):
    df = spark.read.parquet(f"{tables}/bronze_customers.parquet")
    rule = Q.ReferentialIntegrity(keys=["customerid"], source="SALES", source_keys=["customerid"])
    with pytest.raises(ValueError, match="unknown source"):
        QJ.quality_split_pipeline(df, [rule], {"salesIntegrity": df}, "/nonexistent/never-written")


def test_column_exists(spark, tables):
    rows = {r["rule"]: r for r in QJ.rule_column_exists(spark, tables).collect()}
    assert rows['ColumnExists "customerid"']["outcome"] == "Passed"
    assert rows['ColumnExists "phone"']["outcome"] == "Failed"
    assert rows['ColumnExists "phone"']["metric"] == 0.0
    assert "phone" in rows['ColumnExists "phone"']["failure_reason"]


def test_row_verdicts_cover_each_rule_cell(spark):
    # Made-up rows: a repeated key, a null key, short and long names.
    df = spark.createDataFrame(
        [("1", "abc"), ("1", "abcdef"), (None, "abcdefgh"), ("2", None), ("3", "abcd")],
        "k string, name string",
    )
    rules = [
        Q.IsPrimaryKey(keys=["k"], name="pk"),
        Q.IsUnique(keys=["k"], name="uniq"),
        Q.ColumnLength(column="name", cond=Q.gt(3), name="len"),
        Q.RowCount(cond=Q.gt(1)),
    ]
    out = {(r["k"], r["name"]): r for r in Q.row_outcomes(df, rules).collect()}
    assert out[("1", "abc")]["rules_failed"] == "pk,uniq,len"
    assert out[(None, "abcdefgh")]["rules_failed"] == "pk"
    assert out[("2", None)]["rules_failed"] == "len"
    assert out[("3", "abcd")]["quality_result"] == "Passed"
    assert "RowCount > 1" in out[("3", "abcd")]["rules_skipped"]
    metrics = {r["rule"]: r["metric"] for r in Q.rule_outcomes(df, rules).collect()}
    assert metrics['IsPrimaryKey "k"'] == pytest.approx(2 / 5)
    assert metrics['IsUnique "k"'] == pytest.approx(2 / 4)


def test_empty_table_ratios_are_one(spark):
    df = spark.createDataFrame([], "k string")
    rows = Q.rule_outcomes(df, [Q.IsComplete(column="k"), Q.RowCount(cond=Q.gt(0))]).collect()
    by = {r["rule"]: r for r in rows}
    assert by['IsComplete "k"']["metric"] == 1.0
    assert by["RowCount > 0"]["outcome"] == "Failed"


def test_missing_column_fails_with_reason(spark):
    df = spark.createDataFrame([("a",)], "x string")
    row = Q.rule_outcomes(df, [Q.Completeness(column="nope", cond=Q.gt(0.5))]).first()
    assert row["outcome"] == "Failed" and row["metric"] is None and "nope" in row["failure_reason"]


def test_recommended_rules_pass_on_their_own_table(spark, any_tables):
    df = spark.read.parquet(f"{any_tables}/bronze_customers.parquet")
    rules = Q.recommend_rules(df)
    assert rules
    outcomes = Q.rule_outcomes(df, rules).collect()
    assert all(r["outcome"] == "Passed" for r in outcomes), [r for r in outcomes if r["outcome"] != "Passed"]


def test_profile_approx_within_five_percent(spark, tables):
    approx = {r["column_name"]: r for r in QJ.column_profile_approx(spark, tables).collect()}
    logs = spark.read.parquet(f"{tables}/log_events.parquet")
    for c in logs.columns:
        exact = logs.select(F.count_distinct(c)).first()[0]
        assert abs(approx[c]["distinct_estimate"] - exact) <= 0.05 * exact


def test_adding_a_simple_rule_adds_no_scan(spark, tables):
    df = spark.read.parquet(f"{tables}/bronze_customers.parquet")
    one = Q.rule_outcomes(df, [Q.IsComplete(column="email")])
    two = Q.rule_outcomes(df, [Q.IsComplete(column="email"), Q.ColumnLength(column="email", cond=Q.gt(3))])
    def plan(d):
        return d._jdf.queryExecution().executedPlan().toString()

    assert plan(one).count("FileScan") == plan(two).count("FileScan") == 1


@pytest.mark.parametrize("job", [QJ.rule_completeness, QJ.column_profile, QJ.recommend_rules, QJ.rule_composite])
def test_quality_plans_have_no_python_evaluation(spark, tables, job):
    plan = job(spark, tables)._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_flagship_evaluation_plan_has_no_python(spark, tables):
    customers = spark.read.parquet(f"{tables}/bronze_customers.parquet")
    sales = spark.read.parquet(f"{tables}/bronze_sales.parquet")
    ev = Q.evaluate(customers, QJ.customer_rules(), {"sales": sales})
    for df in (Q.row_verdicts(ev), ev.outcomes):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_rulesets_are_kept_by_name(spark, scratch):
    every = [
        *QJ.customer_rules(), *QJ.stored_customer_rules(), Q.CustomSql(sql="SELECT 1", cond=Q.ge(1)), Q.IsNonNegative(column="n"),
        Q.IsContainedIn(column="n", values=["a", 'b"']), Q.Completeness(column="n", cond=Q.between(0.1, 0.9, inclusive=True)),
        Q.Composite(op="OR", method="ROW", rules=[Q.IsComplete(column="n"), Q.ColumnLength(column="n", cond=Q.le(3))]),
    ]
    Q.store_ruleset(spark, f"{scratch}/rules", "every", every[:3])
    Q.store_ruleset(spark, f"{scratch}/rules", "007", every[:1])
    Q.store_ruleset(spark, f"{scratch}/rules", "every", every)
    loaded = Q.load_ruleset(spark.newSession(), f"{scratch}/rules", "every")
    assert [(type(r), r.text, r.label) for r in loaded] == [(type(r), r.text, r.label) for r in every]
    assert loaded == every and Q.load_ruleset(spark, f"{scratch}/rules", "007") == every[:1]
    with pytest.raises(ValueError, match="unknown ruleset 'other'; known: .*007.*every"):
        Q.load_ruleset(spark, f"{scratch}/rules", "other")
