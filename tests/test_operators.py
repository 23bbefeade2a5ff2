"""Generic operators and column functions, on small made-up frames with odd rows."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from civicledger.functions import columns as fn
from civicledger.operators import aggregates, columns, joins, reshape, rows


def test_merged_join_matches_null_keys_and_merges_them(spark):
    left = spark.createDataFrame([(1, None, 10), (2, 5, 20)], "a int, b int, x int")
    right = spark.createDataFrame([(1, None, 100), (3, 7, 300)], "a int, b int, x int")
    out = sorted(joins.merged_join(left, right, ["a", "b"]).collect(), key=lambda r: r.a)
    assert [tuple(r) for r in out] == [(1, None, 10, 100), (2, 5, 20, None), (3, 7, None, 300)]
    assert joins.merged_join(left, right, ["a", "b"]).columns == ["a", "b", "x_x", "x_y"]


def test_merged_join_with_mapped_keys_keeps_left_names(spark):
    left = spark.createDataFrame([(1, "a")], "k int, v string")
    right = spark.createDataFrame([(1, "b")], "key int, w string")
    out = joins.merged_join(left, right, {"k": "key"})
    assert out.columns == ["k", "v", "w"] and tuple(out.first()) == (1, "a", "b")


def test_natural_left_join_repeats_rows_for_repeated_keys(spark):
    left = spark.createDataFrame([(1, "x"), (2, "y")], "id int, l string")
    right = spark.createDataFrame([(1, "p"), (1, "q")], "id int, r string")
    out = joins.natural_left_join(left, right)
    assert out.count() == 3


def test_with_subtotals_tells_null_from_total(spark):
    df = spark.createDataFrame([("s", "A", 1), ("s", None, 2), ("s", "A", 3)], "svc string, fund string, v int")
    got = {(r.fund, r.v) for r in aggregates.with_subtotals(df, ["svc"], "fund", ["v"]).collect()}
    assert got == {("A", 4), (None, 2), ("Total", 6)}


def test_filtered_totals_are_zero_without_rows(spark):
    df = spark.createDataFrame([(1, Decimal("2.50"))], "k int, amt decimal(18,2)")
    r = aggregates.filtered_totals(df, {"hit": (F.col("k") == 1, "amt"),
                                        "miss": (F.col("k") == 9, "amt")}).first()
    assert r.hit == Decimal("2.50") and r.miss == 0


def test_group_sum_numeric_excludes_ids(spark):
    df = spark.createDataFrame([("a", 1001, 2.0, 3), ("a", 1001, None, 4)], "k string, agency_id int, x double, y int")
    out = aggregates.group_sum_numeric(df, ["k"], exclude=["agency_id"]).first()
    assert out.asDict() == {"k": "a", "x": 2.0, "y": 7}


def test_pivot_measures_names_measure_first(spark):
    df = spark.createDataFrame([("p", "General Fund", 1, 10), ("p", "Other Funds", 2, 20)],
                               "k string, cls string, a int, b int")
    out = reshape.pivot_measures(df, ["k"], "cls", ["General Fund", "Other Funds", "None Here"],
                                 {"a": F.sum("a"), "b": F.sum("b")},
                                 name=lambda m, v: f"{m}_{v.lower().replace(' ', '_')}", fill=0)
    assert out.columns == ["k", "a_general_fund", "a_other_funds", "a_none_here",
                           "b_general_fund", "b_other_funds", "b_none_here"]
    assert tuple(out.first()) == ("p", 1, 2, 0, 10, 20, 0)


def test_complete_grid_adds_missing_funds(spark):
    df = spark.createDataFrame([("385a", "General Fund", 5)], "svc string, fund string, v int")
    out = {(r.fund, r.v) for r in reshape.complete_grid(
        df, ["svc"], "fund", ["General Fund", "Other Funds"], {"v": 0}).collect()}
    assert out == {("General Fund", 5), ("Other Funds", 0)}


def test_unpivot_prefix_keeps_nulls(spark):
    df = spark.createDataFrame([("p", 1, None)], "k string, fy_2022 int, fy_2023 int")
    out = reshape.unpivot_prefix(df, ["k"], "fy_", "year", "value").collect()
    assert {(r.year, r.value) for r in out} == {("fy_2022", 1), ("fy_2023", None)}


def test_column_selection_helpers(spark):
    df = spark.createDataFrame([(1, 2, 3, 4)], "`Agency ID` int, `SI.NAME` int, sc_x int, Total_Pos int")
    assert columns.select_range(df, "SI.NAME", "sc_x").columns == ["SI.NAME", "sc_x"]
    assert columns.select_by_affix(df, prefixes=["SC"], keep=False).columns == ["Agency ID", "SI.NAME", "Total_Pos"]
    assert columns.select_by_affix(df, suffixes=["_pos"]).columns == ["Total_Pos"]
    assert columns.relocate(df, "sc_x", before="Agency ID").columns[0] == "sc_x"
    assert columns.drop_range(df, "Agency ID", "SI.NAME").columns == ["sc_x", "Total_Pos"]
    with pytest.raises(ValueError):
        columns.rename_positional(df, ["a"])


def test_normalize_headers_folds_aliases_and_blanks(spark):
    df = spark.createDataFrame([(1, 2, 3, 4)], "`Job  Number` int, `SI ID NAME` int, `...3` int, ` ` int")
    out = columns.normalize_headers(df, {"si_id_name": "si_name"})
    assert out.columns == ["job_number", "si_name", "col_3", "col_4"]
    clash = spark.createDataFrame([(1, 2)], "`JOB NUMBER` int, `job_number` int")
    with pytest.raises(ValueError):
        columns.normalize_headers(clash)


def test_transform_columns_skips_keys(spark):
    df = spark.createDataFrame([("a,b", "c,d", 1)], "k string, v string, n int")
    out = columns.transform_columns(df, fn.strip_commas, types=["string"], skip=["k"]).first()
    assert tuple(out) == ("a,b", "cd", 1)


def test_row_filters_keep_missing_text(spark):
    df = spark.createDataFrame([("Copyright",), (None,), ("Visits",), ("x [No Longer Reported]",)], "m string")
    kept = rows.exclude_pattern(df, "m", "(Copy)|(MOSS)")
    assert {r.m for r in kept.collect()} == {None, "Visits", "x [No Longer Reported]"}
    kept = rows.exclude_literal(kept, "m", "[No Longer Reported]")
    assert {r.m for r in kept.collect()} == {None, "Visits"}


def test_any_all_filters_and_sort(spark):
    df = spark.createDataFrame([(0, 0), (0, 2), (1, 3), (None, 1)], "a int, b int")
    assert rows.filter_any_nonzero(df, ["a", "b"]).count() == 3
    assert rows.filter_all_positive(df, ["a", "b"]).count() == 1
    assert [r.a for r in rows.sort_nulls_last(df, ["a"]).collect()][-1] is None


def test_union_many_fills_absent_columns(spark):
    a = spark.createDataFrame([(1,)], "x int")
    b = spark.createDataFrame([(2, "y")], "x int, y string")
    assert {tuple(r) for r in rows.union_many([a, None, b]).collect()} == {(1, None), (2, "y")}


def test_column_functions(spark):
    df = spark.createDataFrame(
        [("1,200", "FY 2021", "Service 385: Maternal: Care", Decimal("-0.40"), 385, "Legal Aid Clinic")],
        "t string, p string, s string, amt decimal(18,2), pid bigint, act string")
    r = df.select(
        fn.to_number(fn.strip_commas("t")).alias("n"), fn.to_number(F.lit("95%")).alias("pct"),
        fn.to_number(F.lit("12\n")).alias("nl"), fn.period_year("p").alias("y"),
        fn.period_year(F.lit("FY20x")).alias("bad"), fn.extract_service_digits("s").alias("sid"),
        fn.strip_service_prefix("s").alias("name"), fn.strip_through_last_colon("s").alias("tail"),
        fn.format_amount("amt").alias("fmt"), fn.format_amount(F.lit(Decimal("1234567.5"))).alias("big"),
        fn.service_id("pid", "act").alias("svc"),
        fn.service_id("pid", F.lit("legal aid clinic")).alias("lower"),
        fn.service_id("pid", F.lit(None).cast("string")).alias("nul"),
    ).first()
    assert r.n == 1200.0 and r.pct is None and r.nl is None
    assert r.y == 2021 and r.bad is None and r.sid == "385"
    assert r.name == " Care" and r.tail == " Care"
    assert r.fmt == "0" and r.big == "1,234,568"
    assert (r.svc, r.lower, r.nul) == ("385b", "385", "385")


def test_strict_mean_is_null_with_any_missing(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", None), ("b", 2.0), ("b", 4.0)], "k string, v double")
    got = {r.k: r.m for r in df.groupBy("k").agg(fn.strict_mean("v").alias("m")).collect()}
    assert got == {"a": None, "b": 3.0}
