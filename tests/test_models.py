"""Acceptance of the approximate reports, forecasts and scores against
exact brute-force computations over the sf0.01 tables."""

import math

from pyspark.sql import functions as F

from starhouse.plans import jobs


def test_heavy_hitters_cover_one_percent(spark, sf001):
    from starhouse.functions import trim_spaces

    raw = jobs.raw_records(spark, jobs.layout_for(spark, sf001)).where(F.col("i94port").isNotNull())
    exact = {r[0]: r[1] for r in raw.groupBy(trim_spaces("i94port")).count().collect()}
    n = sum(exact.values())
    got = {r.port_of_entry: r.est_records for r in jobs.approx_heavy_hitter_ports(spark, sf001).collect()}
    assert {p for p, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[p] >= 0.005 * n and abs(c - exact[p]) <= 0.001 * n for p, c in got.items())


def test_distinct_travellers_within_five_percent(spark, sf001):
    from starhouse.functions import to_bigint, to_int, trim_spaces

    raw = jobs.raw_records(spark, jobs.layout_for(spark, sf001))
    exact = raw.groupBy(
        trim_spaces("i94port").alias("port_of_entry"), to_int("i94yr").alias("year"), to_int("i94mon").alias("month")
    ).agg(F.count_distinct(to_bigint("admnum")).alias("exact"))
    got = jobs.approx_distinct_travellers_by_port_month(spark, sf001)
    cond = [got[c].eqNullSafe(exact[c]) for c in ("port_of_entry", "year", "month")]
    joined = got.join(exact, cond[0] & cond[1] & cond[2], "full").collect()
    assert len(joined) == got.count() == exact.count()
    assert all(abs(r.travellers - r.exact) <= 0.05 * r.exact for r in joined)


def test_stay_quantiles_within_tolerance(spark, sf001):
    layout = jobs.layout_for(spark, sf001)
    fact = jobs.fact(spark, layout)
    trips = fact.where(F.col("departure_date") >= F.col("arrival_date")).select(
        "visa_category", F.datediff("departure_date", "arrival_date").alias("s")
    )
    stays = {}
    for r in trips.collect():
        stays.setdefault(r.visa_category, []).append(r.s)
    for r in jobs.approx_stay_quantiles_by_visa(spark, sf001).collect():
        s = sorted(stays[r.visa_category])
        assert r.trips == len(s)
        for q, est in ((0.5, r.p50_days), (0.9, r.p90_days), (0.99, r.p99_days)):
            exact = s[max(0, math.ceil(q * len(s)) - 1)]
            assert abs(est - exact) <= max(0.1 * exact, 1.0)


def test_forecast_beats_naive(spark, sf001):
    fact = jobs.fact(spark, jobs.layout_for(spark, sf001))
    fc = jobs.forecast_port_daily_arrivals(spark, sf001).collect()
    assert len(fc) == 305 and all(r.forecast >= 0 for r in fc)
    ports = sorted({r.port_of_entry for r in fc})
    actual = {
        (r.port_of_entry, r.arrival_date): r.n
        for r in fact.where(F.col("port_of_entry").isin(ports)).groupBy("port_of_entry", "arrival_date").agg(F.count("*").alias("n")).collect()
    }
    october = {
        r.port_of_entry: r.n / 31.0
        for r in fact.where(F.col("port_of_entry").isin(ports) & (F.month("arrival_date") == 10) & (F.year("arrival_date") == 2016))
        .groupBy("port_of_entry").agg(F.count("*").alias("n")).collect()
    }
    err = sum(abs(r.forecast - actual.get((r.port_of_entry, r.arrival_date), 0)) for r in fc)
    naive = sum(abs(october.get(r.port_of_entry, 0.0) - actual.get((r.port_of_entry, r.arrival_date), 0)) for r in fc)
    assert err <= 1.1 * naive


def test_departure_scores_rank_and_calibrate(spark, sf001):
    from starhouse.plans.learning import predict_departure_recorded

    fact = jobs.fact(spark, jobs.layout_for(spark, sf001))
    scored = predict_departure_recorded(fact, keep=["departure_date"])
    rows = scored.select("p_departure", F.col("departure_date").isNotNull().alias("y")).collect()
    assert len(rows) == fact.where(F.col("month").between(10, 12)).count()
    assert all(0.0 <= r.p_departure <= 1.0 for r in rows)
    pos = sorted(r.p_departure for r in rows if r.y)
    neg = sorted(r.p_departure for r in rows if not r.y)
    import bisect

    wins = sum(bisect.bisect_left(neg, p) + 0.5 * (bisect.bisect_right(neg, p) - bisect.bisect_left(neg, p)) for p in pos)
    auc = wins / (len(pos) * len(neg))
    mean_p = sum(r.p_departure for r in rows) / len(rows)
    rate = len(pos) / len(rows)
    assert auc >= 0.58, auc
    assert abs(mean_p - rate) <= 0.03
