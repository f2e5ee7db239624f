"""Corrections, compaction and presence on small invented records."""

import datetime as dt
import itertools
import os

import pytest
from pyspark.sql import functions as F
from starhouse.plans.model import ARRIVALS, COUNTRIES, STATES
from starhouse.plans.presence import visitors_present_by_state_day
from starhouse.plans.records import latest_record_per_cicid
from tests.test_build import record

DAYS = [dt.datetime(2016, 1, d, tzinfo=dt.timezone.utc) for d in range(1, 7)]


@pytest.fixture(scope="module")
def dims(spark):
    return {
        "states": spark.createDataFrame([("NY", "NEW YORK"), ("CA", "CALIFORNIA")], STATES),
        "countries": spark.createDataFrame([(101, "ALPHA")], COUNTRIES),
    }


def landings():
    """Records by day of landing."""
    return [
        [record(1.0), record(2.0), record(3.0), record(4.0), record(5.0), record(6.0, port="BOS"), record(7.2, port="SEA"), record(7.7, port="SEA")],
        [record(1.0, port="LAX", landed=DAYS[1])],                                                  # moves to another partition
        [record(2.0, addr="XX", landed=DAYS[2]), record(3.0, landed=DAYS[2]), record(3.0, visa=1.0, landed=DAYS[2])],  # withdrawn; two at once
        [record(2.0, addr="CA", landed=DAYS[3]), record(6.0, addr="XX", landed=DAYS[3])],           # comes back; leaves its partition empty
        [record(3.0, landed=DAYS[4]), record(4.0, landed=DAYS[4], matflag="M")],                    # one of two; nothing that the fact shows
        [record(7.2, port="SEA", addr="CA", landed=DAYS[5])],                                       # another record looked the same
    ]


def arrivals(spark, ports, first=0):
    rows = [dict.fromkeys(ARRIVALS.fieldNames()) | {"cic_id": first + i, "port_of_entry": p, "year": 2016, "month": 1} for i, p in enumerate(ports)]
    return spark.createDataFrame([tuple(r.values()) for r in rows], ARRIVALS)


def test_visitors_present(spark):
    day = lambda m, d: dt.date(2016, m, d)
    stays = [
        ("NY", day(1, 30), day(2, 2)), ("NY", day(2, 1), None), ("NY", day(2, 1), day(2, 1)), ("NY", None, day(2, 2)),
        ("NY", dt.date(2015, 12, 1), day(1, 31)), ("CA", day(2, 2), dt.date(2017, 5, 1)), ("CA", dt.date(2017, 1, 1), None), ("TX", None, None),
    ]
    df = spark.createDataFrame(stays, "state string, arrival_date date, departure_date date")
    first, last = day(1, 30), day(2, 3)
    got = {(r.state, r.day): (r.present, r.open_stays) for r in visitors_present_by_state_day(df, first, last).collect()}
    want = {}
    for state in ("NY", "CA", "TX"):
        for at in (first + dt.timedelta(i) for i in range(5)):
            here = [(a, b) for s, a, b in stays if s == state and a and a <= at]
            want[state, at] = (sum(b is not None and at < b for _, b in here), sum(b is None for _, b in here))
    assert got == want


def test_repairs_equal_brute_force(spark):
    from starhouse.plans.repairs import suggest_code_repairs
    from starhouse.spec import ForeignKey

    members = ["NY", "NV", "CA", "99", "Long", "é", ""]
    values = ["ny", " CA\t", "NX", "9", "lon g", "e", "", None, "zzz", "x" * 300, "NY", "A", "AC", "Lonng", "ca"]
    df = spark.createDataFrame([(v,) for v in values + ["ny"]], "state string")
    dim = spark.createDataFrame([(m,) for m in members] * 2, "code string")

    def edits(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            row = [i] + [0] * len(b) if not (old := row) else [i, *old[1:]]
            for j, y in enumerate(b, 1):
                row[j] = min(old[j] + 1, row[j - 1] + 1, old[j - 1] + (x != y))
        return row[-1]

    want = {}
    for v in set(values) - set(members) - {None}:
        near = sorted((edits(v.strip().lower(), m.lower()), m) for m in members)
        best = [m for e, m in near if e == near[0][0]] if near[0][0] < 2 else []
        want[v] = (near[0][0] if best else None, len(best), best[0] if len(best) == 1 else None)
    got = suggest_code_repairs(df, [ForeignKey("state", "d", "code")], {"d": dim}).collect()
    assert {r.unknown_value: (r.edits, r.candidates, r.suggestion) for r in got} == want
    assert {r.unknown_value: r.records for r in got}["ny"] == 2
