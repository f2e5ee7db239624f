"""Table builds, audits and partition loads on small invented sources."""

import datetime as dt
import os
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from starhouse.operators.integrity import CheckFailed, check_foreign_keys, check_keys_unique, check_row_counts, raise_on_failure
from starhouse.plans.build import build_table, build_warehouse, read_table, validate_warehouse
from starhouse.plans.model import (
    ARRIVAL_RECORDS, ARRIVALS, AUDIT_KEYS, CITY_DEMOGRAPHICS, CITY_TEMPERATURES, COUNTRY_LOOKUP,
    MODE_LOOKUP, PORT_LOOKUP, STATE_LOOKUP, VISA_LOOKUP, AIRPORT_DIRECTORY, landing_layout,
)
from starhouse.spec import ForeignKey, Output, TableSpec

LANDED = dt.datetime(2016, 1, 5, 4, 0)


def record(cicid, port="NYC", addr="NY", res=101.0, cit=101.0, visa=2.0, arr=20454.0, dep=20460.0, landed=LANDED, **kw):
    row = dict.fromkeys(ARRIVAL_RECORDS.fieldNames())
    row.update(cicid=cicid, i94yr=2016.0, i94mon=1.0, i94cit=cit, i94res=res, i94port=port, arrdate=arr, i94addr=addr,
               depdate=dep, i94bir=30.5, i94visa=visa, biryear=1985.0, gender="F", admnum=1e9 + cicid,
               visatype="B2", landed_at=landed)
    row.update(kw)
    return tuple(row[c] for c in ARRIVAL_RECORDS.fieldNames())


@pytest.fixture()
def landing(spark, scratch):
    """Invented landing files: every source as Parquet."""
    root = os.path.join(scratch, "landing")
    recs = [
        record(1.0), record(1.0),                       # exact copy
        record(2.0, addr=" NY ", gender=" M"),           # padded key
        record(3.0, addr="XX"),                         # unknown state
        record(4.0, addr=None),                         # NULL state
        record(5.0, res=999.0),                         # unknown residence
        record(6.0, cit=float("nan")),                  # NaN citizenship
        record(7.0, port=None, visa=7.0),               # NULL port, unknown visa
        record(8.0, dep=3e10, visatype="F1"),           # departure out of range
        record(9.0, port="007", arr=20545.9),           # numeric-looking port
    ]
    tables = {
        "arrival_records": (recs, ARRIVAL_RECORDS),
        "state_lookup": ([("NY", "NEW YORK "), ("99", "ALL OTHER"), (" NY", "NEW YORK")], STATE_LOOKUP),
        "country_lookup": ([(101, "ALPHA, NORTH "), (102, "BETA")], COUNTRY_LOOKUP),
        "visa_lookup": ([(1, "Business"), (2, " Pleasure"), (3, "Student")], VISA_LOOKUP),
        "mode_lookup": ([(1, "Air "), (2, "Sea")], MODE_LOOKUP),
        "port_lookup": ([("NYC", "NEW YORK, NY"), ("007", "SOMEWHERE #1")], PORT_LOOKUP),
        "airport_directory": ([("K1", "small_airport", " A ", 10.0, "NA", "US", "US-NY", "X", None, None, None, "1, 2"),
                               ("K2", "heliport", "B", None, "NA", "us", "US-NY", "Y", None, None, None, "1, 2")],
                              AIRPORT_DIRECTORY),
        "city_demographics": ([("Town", "New York", 30.0, 1, 2, 3, None, 1, 2.5, "NY", "Group", 3)] * 2, CITY_DEMOGRAPHICS),
        "city_temperatures": ([("2000-01-01", 1.5, 0.1, "Town ", "United States", "1N", "2W"),
                               ("2000-01-01", 2.5, 0.1, "Far", "Elsewhere", "1N", "2W")], CITY_TEMPERATURES),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{root}/{name}.parquet")
    return root


def test_audit_reports_orphans_and_nulls(spark, landing, scratch):
    layout = landing_layout(landing, os.path.join(scratch, "wh"))
    build_warehouse(spark, layout)
    report = {(r.check_name, r.table_name, r.subject): (r.observed, r.passed) for r in validate_warehouse(spark, layout).collect()}
    assert report[("row_count", "arrivals", None)] == (5, True)
    assert report[("foreign_key", "arrivals", "visa_category->visa.code")] == (1, False)
    assert report[("foreign_key", "arrivals", "port_of_entry->ports.code")] == (1, False)
    assert report[("foreign_key", "arrivals", "state->demographics.State_Code")] == (0, True)
    with pytest.raises(CheckFailed):
        validate_warehouse(spark, layout, fail_on_error=True)


def test_duplicate_dimension_keys_do_not_change_audit(spark):
    fact = spark.createDataFrame([(1,), (2,), (None,)], "k int")
    dim1 = spark.createDataFrame([(1,)], "code int")
    dim2 = spark.createDataFrame([(1,), (1,), (1,)], "code int")
    keys = [ForeignKey("k", "d", "code")]
    a = check_foreign_keys(fact, keys, {"d": dim1}).first()
    b = check_foreign_keys(fact, keys, {"d": dim2}).first()
    assert a == b and a.orphan_keys == 2 and a.has_null_key and not a.passed


def test_empty_table_fails_row_count(spark):
    empty = spark.createDataFrame([], "x int")
    rows = {r.table_name: (r.row_count, r.passed) for r in check_row_counts({"e": empty, "f": spark.range(2)}).collect()}
    assert rows == {"e": (0, False), "f": (2, True)}
    with pytest.raises(CheckFailed):
        raise_on_failure(check_row_counts({"e": empty}))


def test_keys_unique(spark):
    dims = {"a": (spark.createDataFrame([("x",), ("x",), (None,), ("y",)], "k string"), "k")}
    r = check_keys_unique(dims).first()
    assert (r.row_count, r.distinct_keys, r.null_keys, r.duplicate_keys, r.passed) == (4, 2, 1, 1, False)


def test_second_build_gives_same_tables(spark, landing, scratch):
    layout = landing_layout(landing, os.path.join(scratch, "wh"))
    first = sorted(build_warehouse(spark, layout).collect())
    fact1 = sorted(read_table(spark, layout, "arrivals").collect(), key=str)
    second = sorted(build_warehouse(spark, layout).collect())
    assert first == second
    assert fact1 == sorted(read_table(spark, layout, "arrivals").collect(), key=str)


def test_user_defined_table(spark, landing, scratch):
    spec = TableSpec("busy_ports", "dimension", "arrival_records", select=["i94port AS code", "i94yr"],
                     steps=[lambda df: df.where(F.col("code").isNotNull())], schema=None, partition_by=["i94yr"],
                     outputs=[Output("text", ";"), Output("parquet")])
    layout = landing_layout(landing, os.path.join(scratch, "wh"))
    assert sorted(r.code for r in build_table(spark, spec, layout).collect()) == ["007", "NYC"]
    assert sorted(read_table(spark, layout, "busy_ports.parquet").collect()) == sorted(read_table(spark, layout, "busy_ports").collect())


def test_build_with_an_empty_table_is_held_back(spark, landing, scratch):
    layout = landing_layout(landing, os.path.join(scratch, "wh"))
    assert all(r.released for r in build_warehouse(spark, layout, keep_if_empty=True).collect())
    spark.createDataFrame([], ARRIVAL_RECORDS).write.mode("overwrite").parquet(f"{landing}/arrival_records.parquet")
    held = build_warehouse(spark, layout, keep_if_empty=True).collect()
    assert not any(r.released for r in held) and {r.row_count for r in held if r.table_name == "arrivals"} == {0}
    assert read_table(spark, layout, "arrivals").count() == 5
