import os

import pytest
from pyspark.sql import functions as F

from lakegate.plans import etl_jobs as EJ
from lakegate.sinks import tables as K
from lakegate.sinks.writers import csv_sink
from lakegate.sources import catalog as S
from tests.oracle import assert_same


@pytest.fixture(params=["tables", "odd_tables"])
def any_tables(request):
    return request.getfixturevalue(request.param)


CLEANSE_COUNT_SQL = "SELECT trim(category, ' ') AS category, count(*) AS cnt FROM bronze_sales WHERE id IS NOT NULL GROUP BY 1"

USERS_SQL = """
SELECT CASE WHEN regexp_matches(customerid, '^ *[+-]?[0-9]+ *$') THEN TRY_CAST(trim(customerid) AS INTEGER) END AS id,
       customername AS name, email FROM bronze_customers
"""

SAMPLE_SQL = """
SELECT * FROM bronze_sales
ORDER BY landed_at NULLS FIRST, source_file NULLS FIRST, id NULLS FIRST, customerid NULLS FIRST, category NULLS FIRST,
         product NULLS FIRST, quantity NULLS FIRST, amount NULLS FIRST, sale_ts NULLS FIRST
LIMIT 10
"""


def test_cleanse_count(spark, any_tables):
    assert_same(EJ.sales_cleanse_count(spark, any_tables), any_tables, CLEANSE_COUNT_SQL)


def test_table_insert(spark, any_tables):
    assert_same(EJ.table_insert(spark, any_tables), any_tables, USERS_SQL)


def test_sample_json(spark, any_tables):
    assert_same(EJ.sales_sample_json(spark, any_tables), any_tables, SAMPLE_SQL)


def test_restricted_view(spark, tables):
    view = EJ.restricted_view(spark, tables, "analyst")
    assert view.columns == ["customerid", "country"]
    assert view.count() == spark.read.parquet(f"{tables}/bronze_customers.parquet").count()
    assert spark.table("bronze_customers_analyst").columns == ["customerid", "country"]
    assert len(EJ.restricted_view(spark, tables, "steward").columns) == 7
    with pytest.raises(PermissionError):
        EJ.restricted_view(spark, tables, "intern")


def test_text_mapping_is_strict(spark):
    # Made-up landed text, including values that must become null.
    rows = [(" 12 ", "1.50", "2026-03-01T10:00:00Z", "x"), ("12a4", "1,2", "2026-03-01 10:00:00", " y\t"),
            ("", "NaN", "2026-03-01", None), ("99999999999999999999", " -3 ", "03/01/2026", "")]
    df = spark.createDataFrame(rows, "id string, amount string, ts string, cat string")
    out = EJ.apply_text_mapping(df, [("id", "string", "sale_id", "bigint"), ("amount", "string", "amount", "decimal(18,2)"),
                                     ("ts", "string", "sold_at", "timestamp"), ("cat", "string", "category", "string")]).collect()
    assert [r.sale_id for r in out] == [12, None, None, None]
    assert [None if r.amount is None else float(r.amount) for r in out] == [1.5, None, None, -3.0]
    assert [r.sold_at is not None for r in out] == [True, True, True, False]
    assert out[1].category == " y\t"


def test_combine_schemas_widens_and_rejects(spark):
    a = spark.createDataFrame([("1", 2)], "id string, quantity int")
    b = spark.createDataFrame([("2", 3, "p")], "id string, quantity bigint, product string")
    out = S.combine_schemas([a, b])
    assert out.columns == ["id", "quantity", "product"]
    assert dict(out.dtypes)["quantity"] == "bigint"
    assert sorted(map(tuple, out.collect())) == [("1", 2, None), ("2", 3, "p")]
    c = spark.createDataFrame([(1,)], "id int")
    with pytest.raises(ValueError, match="incompatible"):
        S.combine_schemas([a, c])


def test_copy_into_all_or_nothing(spark, scratch):
    good = f"{scratch}/good"
    bad = f"{scratch}/bad"
    import os

    os.makedirs(good)
    os.makedirs(bad)
    # Made-up load files: one clean file, one with a non-integer id.
    with open(f"{good}/a.csv", "w") as fh:
        fh.write('customerid,customername,email\n 1 ,Ann,a@example.com\n,"Bo, Jr.",\n')
    with open(f"{bad}/a.csv", "w") as fh:
        fh.write("customerid,customername,email\n2,Cy,c@example.com\n")
    with open(f"{bad}/b.csv", "w") as fh:
        fh.write('customerid,customername,email\n3,"Ed\nand\nFlo",e@example.com\nN/A,Di,d@example.com\n')
    table = EJ.create_users_table(spark, location=f"{scratch}/users")
    assert K.copy_into(spark, table, good) == 2
    with pytest.raises(K.BadLoadError, match="b.csv line 5"):
        K.copy_into(spark, table, bad)
    rows = sorted(spark.table(table).collect(), key=lambda r: (r.id is None, r.id))
    assert [(r.id, r.name, r.email) for r in rows] == [(1, "Ann", "a@example.com"), (None, "Bo, Jr.", None)]


def test_rejected_load_names_the_line_within_its_own_file(spark, scratch):
    import os

    # Made-up load files of one name: the second has a non-integer id on its second line.
    for folder, rows in (("1", "1,Ann,\n2,Bo,\n3,Cy,\n" * 9), ("2", "N/A,Di,\n")):
        os.makedirs(f"{scratch}/load/{folder}")
        with open(f"{scratch}/load/{folder}/a.csv", "w") as fh:
            fh.write("customerid,customername,email\n" + rows)
    table = EJ.create_users_table(spark, location=f"{scratch}/users")
    with pytest.raises(K.BadLoadError, match="/2/a.csv line 2:"):
        K.copy_into(spark, table, f"{scratch}/load")


def test_csv_scan_round_trips_quotes_and_newlines(spark, scratch):
    from lakegate.sinks.writers import csv_sink
    from lakegate.sources.files import csv_scan

    # Made-up text with separators, quotes, newlines and padding.
    df = spark.createDataFrame([("a,b", 'say "hi"', "line1\nline2", "  padded  ")], "w string, x string, y string, z string")
    csv_sink(df, f"{scratch}/docs/nested")
    back = csv_scan(spark, f"{scratch}/docs").collect()
    assert [tuple(r) for r in back] == [("a,b", 'say "hi"', "line1\nline2", "  padded  ")]


def test_typed_crawl_registers_inferred_types(spark, scratch):
    spark.createDataFrame([(1, 2.5, "a", "x"), (2, 3.0, None, "y")], "n int, v double, t string, day string").write.partitionBy("day").option("header", True).csv(
        f"{scratch}/typed"
    )
    name = S.crawl_table(spark, f"{scratch}/typed", "typed_lake", "readings", typed=True)
    assert dict(spark.table(name).dtypes) == {"n": "bigint", "v": "double", "t": "string", "day": "string"}
    assert sorted(tuple(r) for r in spark.table(name).select("n", "v", "day").collect()) == [(1, 2.5, "x"), (2, 3.0, "y")]


def test_types_follow_from_all_values(spark, scratch):
    # Made-up columns: each name says which type its values should get.
    columns = {
        "bigint": ["+5", "-9223372036854775808", "", None],
        "double": ["1", "-.5e-3", "NaN", "Infinity"],
        "double_wide": ["9223372036854775808", "1", None, None],
        "date": ["2024-02-29", None, "", "0999-12-31"],
        "string_date": ["2023-02-29", "2023-02-28", None, None],
        "timestamp": ["2024-02-29", "2024-02-29T23:59:59.123456789Z", "2024-01-01 00:00:00", None],
        "string_hour": ["2024-02-29T24:00:00", None, None, None],
        "string_spaces": ["1", " 2", "3", "4"],
        "string_line": ["1\n", "2", None, None],
        "string_word": ["1d", "2", "3", "4"],
        "string_empty": [None, "", None, ""],
    }
    df = spark.createDataFrame(list(zip(*columns.values())), ", ".join(f"`{c}` string" for c in columns))
    csv_sink(df.repartition(3), f"{scratch}/landed/odd")
    report = EJ.typed_crawl_landing(spark, f"{scratch}/landed", ["odd"], f"types_{os.path.basename(scratch).replace('-', '_')}").collect()
    assert [(r.table_name, r.column_name, r.position) for r in report] == [("bronze_odd", c, n + 1) for n, c in enumerate(columns)]
    assert [r.data_type for r in report] == [c.split("_")[0].upper() for c in columns]
    assert [r.filled for r in report] == [sum(bool(v) for v in values) for values in columns.values()]


def test_whole_numbers_never_lose_digits(spark):
    whole, real = spark.createDataFrame([(2**53 + 1,)], "n bigint"), spark.createDataFrame([(0.5,)], "n double")
    with pytest.raises(ValueError, match="lose digits"):
        S.combine_schemas([whole, real])
