"""Readers and writers: round trips through real files."""

import os
from starhouse.sources.readers import read_source, scan_csv_inferred
from starhouse.spec import Output, Source


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write(text)


def test_single_quoted_csv(spark, scratch):
    path = os.path.join(scratch, "ports.csv")
    _write(path, "'code','city_name'\n'BBB','O''TWO TOWN, ZZ'\n'007',' PADDED '\n")
    src = Source("csv", None, {"sep": ",", "quote": "'"})
    from pyspark.sql.types import StringType, StructField, StructType

    schema = StructType([StructField("code", StringType()), StructField("city_name", StringType())])
    rows = sorted(read_source(spark, path, Source("csv", schema, src.options)).collect())
    assert rows == [("007", " PADDED "), ("BBB", "O'TWO TOWN, ZZ")]


def test_text_split_keeps_rest_of_line(spark, scratch):
    from starhouse.plans.model import COUNTRIES_TEXT

    path = os.path.join(scratch, "countries.csv")
    _write(path, "1,ALPHA, NORTH\ncountry_code,country_name\n4\nx,BAD CODE\n")
    rows = sorted(read_source(spark, path, Source("text_split", COUNTRIES_TEXT, {"sep": ","})).collect(), key=str)
    assert rows == sorted([(1, "ALPHA, NORTH"), (4, None), (None, "BAD CODE")], key=str)


def test_inferred_scan_keeps_padding(spark, scratch):
    path = os.path.join(scratch, "visa.csv")
    _write(path, "code,visa\n1, Business \n2,Pleasure\n")
    df = scan_csv_inferred(spark, path)
    assert dict(df.dtypes) == {"code": "int", "visa": "string"}
    assert sorted(df.collect()) == [(1, " Business "), (2, "Pleasure")]


def test_unknown_formats_are_errors():
    import pytest

    for kind in (Source, Output):
        with pytest.raises(ValueError):
            kind("orc")
