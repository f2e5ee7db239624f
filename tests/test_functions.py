"""Column functions and row operators on small invented rows."""

import datetime as dt
import math

from pyspark.sql import functions as F

from starhouse.functions import region_code, sas_days_to_date, to_float, to_int, trim_spaces, utc_date, utc_midnight
from starhouse.operators.joins import anti_join_orphans, semi_join_conform
from starhouse.operators.transforms import cleanse, dedup_rows, preview_rows, project, trim_strings


def test_to_int_truncates_and_nulls(spark):
    df = spark.createDataFrame([(2.7,), (-2.7,), (float("nan"),), (3e10,), (None,)], "x double")
    assert [r[0] for r in df.select(to_int("x")).collect()] == [2, -2, None, None, None]


def test_to_int_on_text_is_null_not_error(spark):
    df = spark.createDataFrame([("2.7",), ("x",), ("12",)], "x string")
    assert [r[0] for r in df.select(to_int("x")).collect()] == [None, None, 12]


def test_to_float_bad_text(spark):
    df = spark.createDataFrame([("x",), ("1.5",)], "x string")
    assert [r[0] for r in df.select(to_float("x")).collect()] == [None, 1.5]


def test_region_code_is_positional(spark):
    df = spark.createDataFrame([("US-CA",), ("US-U-A",), ("US",), (None,)], "x string")
    assert [r[0] for r in df.select(region_code("x")).collect()] == ["CA", "U-", "", None]


def test_sas_days(spark):
    df = spark.createDataFrame([(20545.9,), (3653.0,), (-1.0,), (float("nan"),), (3e10,)], "x double")
    got = [r[0] for r in df.select(sas_days_to_date("x")).collect()]
    assert got == [dt.date(2016, 4, 1), dt.date(1970, 1, 1), dt.date(1959, 12, 31), None, None]


def test_trim_spaces_only(spark):
    df = spark.createDataFrame([(" \ta\t ",), (" b ",), ("   ",)], "x string")
    assert [r[0] for r in df.select(trim_spaces("x")).collect()] == ["\ta\t", " b", ""]


def test_utc_helpers_ignore_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([(dt.date(2016, 1, 1),)], "d date")
        row = df.select(F.unix_seconds(utc_midnight("d")).alias("s"), utc_date(utc_midnight("d")).alias("back")).first()
        assert row.s == 1451606400 and row.back == dt.date(2016, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_dedup_groups_nan_and_null(spark):
    df = spark.createDataFrame([(float("nan"),), (float("nan"),), (None,), (None,), (0.0,), (-0.0,)], "x double")
    vals = [r[0] for r in dedup_rows(df).collect()]
    assert len(vals) == 3
    assert sum(1 for v in vals if v is not None and math.isnan(v)) == 1 and vals.count(None) == 1


def test_trim_strings_only_touches_strings(spark):
    df = spark.createDataFrame([(" a ", 1, " b")], "s string, n int, `Odd Name` string")
    assert trim_strings(df).first() == ("a", 1, "b")


def test_cleanse_is_idempotent(spark):
    df = spark.createDataFrame([(" a", 1), ("a ", 1), ("b", 2), ("b", 2), (None, None)], "s string, n int")
    once = cleanse(df)
    twice = cleanse(once)
    assert sorted(once.collect(), key=str) == sorted(twice.collect(), key=str)
    assert once.count() == 3


def test_project_expressions_and_star(spark):
    df = spark.createDataFrame([(1.9, "x")], "a double, b string")
    assert project(df, []).columns == ["a", "b"]
    assert project(df, ["*"]).columns == ["a", "b"]
    out = project(df, ["b", "a AS a1", "CAST(a AS INT) AS a2", "concat(b, b) AS bb"])
    assert out.first() == ("x", 1.9, 1, "xx")


def test_anti_join_keeps_null(spark):
    left = spark.createDataFrame([(1,), (2,), (None,)], "k int")
    right = spark.createDataFrame([(1,), (None,)], "k int")
    got = sorted(anti_join_orphans(left, "k", right, "k").collect(), key=str)
    assert [r[0] for r in got] == [2, None]


def test_semi_and_anti_split_input_exactly(spark):
    from starhouse.operators.joins import anti_join_rows

    fact = spark.createDataFrame([(i % 7 if i % 5 else None, i) for i in range(100)], "k int, v int")
    dim = spark.createDataFrame([(1,), (1,), (3,), (5,), (None,)], "k int")
    kept = semi_join_conform(fact, "k", dim, "k")
    dropped = anti_join_rows(fact, "k", dim, "k")
    assert kept.count() + dropped.count() == fact.count()
    assert kept.unionByName(dropped).exceptAll(fact).count() == 0


def test_preview_orders_nulls_first(spark):
    df = spark.createDataFrame([(3, "c"), (None, "z"), (1, "a"), (2, "b")], "k int, s string")
    assert [r.k for r in preview_rows(df, 2, order_by=["k"]).collect()] == [None, 1]
