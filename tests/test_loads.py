"""Partition-level loads and streams reach the same tables as full
rebuilds."""

import datetime as dt
import os

from starhouse.plans import jobs
from starhouse.plans.build import build_table
from starhouse.plans.model import DIMENSIONS
from starhouse.streaming.loads import latest_rows


def same_rows(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _layout(spark, data_dir, scratch):
    layout = jobs.landing_layout(os.path.join(data_dir, "sf0.001"), os.path.join(scratch, "wh"))
    for n in ("states", "countries"):
        build_table(spark, DIMENSIONS[n], layout)
    return layout


def _landing_files(spark, data_dir, scratch):
    raw = spark.read.parquet(os.path.join(data_dir, "sf0.001", "arrival_records.parquet"))
    src = os.path.join(scratch, "landing")
    raw.repartitionByRange(4, "landed_at").write.parquet(src)
    return raw, src


def test_latest_records_are_exchanged_once(spark, data_dir):
    raw = spark.read.parquet(os.path.join(data_dir, "sf0.001", "arrival_records.parquet"))
    plan = latest_rows(raw)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "Join" not in plan


def test_latest_records_of_odd_ids(spark):
    nan = float("nan")
    rows = [(1.0, 1, "a"), (1.0, 2, "b"), (1.0, 2, "b"), (1.0, 2, None), (nan, 1, "c"), (nan, 3, "d"), (None, 4, "e"), (0.0, 1, "f"), (-0.0, 2, "g"), (5.0, None, "h")]
    raw = spark.createDataFrame(rows, "cicid double, at long, v string").selectExpr("cicid", "timestamp_seconds(at) AS landed_at", "v")
    assert sorted(r.v or "" for r in latest_rows(raw).collect()) == ["", "b", "d", "g"]
