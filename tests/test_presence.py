"""Days in the country, nearest cities and protected counts on small invented rows."""

import datetime as dt
import math
import os
import random

from starhouse.plans.climate import airport_climate
from starhouse.plans.presence import person_days_present
from starhouse.plans.research import publish_research_counts

FIRST, LAST = dt.date(2016, 1, 1), dt.date(2016, 12, 31)
STAYS = "person_id double, cicid double, arrival_date date, departure_date date"


def _days_by_hand(stays):
    found = {}
    for person, cicid, arrival, departure in stays:
        days, opened = found.setdefault(person, (set(), set()))
        if arrival and departure:
            days.update(d for i in range((departure - arrival).days) if FIRST <= (d := arrival + dt.timedelta(i)) <= LAST)
        elif arrival:
            opened.add(cicid)
    out = {}
    for person, (days, opened) in found.items():
        longest = run = 0
        for i in range(366):
            run = run + 1 if FIRST + dt.timedelta(i) in days else 0
            longest = max(longest, run)
        out[person] = (len(days), longest, len(opened))
    return out


def test_days_present_equal_counting_by_hand(spark):
    draw = random.Random(5)
    day = lambda: dt.date(2015, 12, 1) + dt.timedelta(draw.randrange(430))
    stays = []
    for i in range(400):
        arrival = day()
        departure = draw.choice([None, arrival, arrival + dt.timedelta(draw.randrange(40)), arrival - dt.timedelta(3), day()])
        stays.append((float(i % 60), float(i % 350), draw.choice([arrival, arrival, arrival, None]), departure))
    stays += [
        (100.0, 900.0, dt.date(2016, 3, 1), dt.date(2016, 3, 4)), (100.0, 901.0, dt.date(2016, 3, 4), dt.date(2016, 3, 6)),  # one run
        (101.0, 902.0, dt.date(1960, 1, 1), dt.date(9999, 1, 1)), (102.0, 903.0, None, None),
        (103.0, 904.0, dt.date(2017, 2, 1), None), (103.0, 904.0, dt.date(2017, 2, 2), None),
    ]
    got = {r.person_id: tuple(r)[1:] for r in person_days_present(spark.createDataFrame(stays, STAYS), FIRST, LAST).collect()}
    assert got == _days_by_hand(stays)
    assert got[100.0] == (5, 5, 0) and got[101.0] == (366, 366, 0) and got[102.0] == (0, 0, 0) and got[103.0] == (0, 0, 1)
    assert person_days_present(spark.createDataFrame([], STAYS), FIRST, LAST).isEmpty()


def _km(lat1, lon1, lat2, lon2):
    a, b, c, d = map(math.radians, (lat1, lon1, lat2, lon2))
    return 6371 * 2 * math.asin(math.sqrt(math.sin((c - a) / 2) ** 2 + math.cos(a) * math.cos(c) * math.sin((d - b) / 2) ** 2))


def _profiles(spark, cities):
    rows = [(n, lat, lon, *[float(i + m) for m in range(12)]) for i, (n, lat, lon) in enumerate(cities)]
    return spark.createDataFrame(rows, "City string, Latitude string, Longitude string, " + ", ".join(f"m{m} double" for m in range(1, 13)))


def test_nearest_city_equals_comparing_all(spark):
    draw = random.Random(9)
    places = [(draw.uniform(-90, 90), draw.uniform(-180, 180)) for _ in range(60)]
    places += [(40 + draw.random() / 20, -70 + draw.random() / 20) for _ in range(40)]
    places = [(round(a, 2), round(b, 2)) for a, b in places]
    text = lambda v, signs: f"{abs(v)}{signs[v < 0]}"
    cities = _profiles(spark, [(f"c{i:03}", text(a, "NS"), text(b, "EW")) for i, (a, b) in enumerate(places)])
    sites = [(draw.uniform(-90, 90), draw.uniform(-180, 180)) for _ in range(200)] + [(40.02, -69.98), (89.99, 10.0), (-17.0, 179.99), (-17.0, -179.99)]
    airports = spark.createDataFrame([(f"a{i}", f"{b:.6f}, {a:.6f}") for i, (a, b) in enumerate(sites)], "ident string, coordinates string")
    got = airport_climate(airports, cities).collect()
    assert len(got) == len(sites)
    for r in got:
        lon, lat = map(float, r.coordinates.split(","))
        distance, city = min((_km(lat, lon, *p), f"c{i:03}") for i, p in enumerate(places))
        assert math.isclose(r.distance_km, distance, rel_tol=1e-9, abs_tol=1e-6) and (r.City == city or places[int(r.City[1:])] == places[int(city[1:])])
        assert r.warmest_month - r.coldest_month == 11


def test_odd_positions(spark):
    airports = [("a", "-70, 40"), ("a", "-70, 40"), ("b", "200, 40"), ("c", "x"), ("d", None), (None, "-70, 40"), ("e", "-70, 40, 3")]
    airports = spark.createDataFrame(airports, "ident string, coordinates string")
    cities = _profiles(spark, [("twin", "41.0N", "71.0W"), ("other", "41.0N", "71.0W"), ("near", "40N", "unknown"), ("off", "95.0N", "70.0W")])
    got = {(r.ident, r.coordinates): r.City for r in airport_climate(airports, cities).collect()}
    assert got == {("a", "-70, 40"): "other", ("b", "200, 40"): None, ("c", "x"): None, ("d", None): None, (None, "-70, 40"): "other", ("e", "-70, 40, 3"): None}
    assert airport_climate(airports, cities.limit(0)).where("City is null").count() == 6
