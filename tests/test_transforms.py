from pyspark.sql import functions as F

from lakegate.operators import transforms as P


def test_route_groups_overlap_and_default(spark):
    # Made-up names: one matches both groups, one matches none, one has a null value.
    df = spark.createDataFrame([("alpha",), ("alps",), ("beta",), (None,)], "name string")
    groups = P.route(df, {"a": P.starts_with_pattern(F.col("name"), "al"), "b": F.col("name").endswith("s")})
    assert sorted(r.name for r in groups["a"].collect()) == ["alpha", "alps"]
    assert [r.name for r in groups["b"].collect()] == ["alps"]
    assert sorted((r.name or "") for r in groups["default"].collect()) == ["", "beta"]


def test_start_anchored_pattern_is_case_sensitive(spark):
    df = spark.createDataFrame([("failed x",), ("Failed",), ("not failed",)], "s string")
    kept = P.filter_rows(df, P.starts_with_pattern(F.col("s"), "failed"))
    assert [r.s for r in kept.collect()] == ["failed x"]
    dropped = P.filter_rows(df, ~P.starts_with_pattern(F.col("s"), "failed"))
    assert sorted(r.s for r in dropped.collect()) == ["Failed", "not failed"]


def test_trim_keeps_tabs_and_drop_null_keys_keeps_spaces(spark):
    df = spark.createDataFrame([(" 1 ", "  a\t"), (None, "b"), ("   ", " c ")], "id string, v string")
    out = P.trim_all(P.drop_null_keys(df, ["id"])).collect()
    assert sorted((r.id, r.v) for r in out) == [("", "c"), ("1", "a\t")]


def test_count_by_keeps_null_group_and_falls_back(spark):
    df = spark.createDataFrame([("x",), (None,), ("x",), ("",)], "c string")
    counts = {r.c: r.cnt for r in P.count_by(df, "c").collect()}
    assert counts == {"x": 2, None: 1, "": 1}
    assert P.count_by(df, "missing").first().cnt == 4


def test_head_rows_and_mapping(spark):
    df = spark.createDataFrame([(3, "c"), (1, "a"), (2, "b")], "n int, s string")
    assert [r.n for r in P.head_rows(df, 2, ["n"]).collect()] == [1, 2]
    mapped = P.apply_mapping(df, [("s", "string", "label", "string"), ("n", "int", "n_big", "bigint")])
    assert mapped.columns == ["label", "n_big"] and dict(mapped.dtypes)["n_big"] == "bigint"


def test_restricted_view_rejects_unknown_principal(spark):
    import pytest

    df = spark.createDataFrame([(1, "x")], "a int, b string")
    assert P.restricted_view(df, {"p": ["b"]}, "p").columns == ["b"]
    with pytest.raises(PermissionError):
        P.restricted_view(df, {"p": ["b"]}, "q")
