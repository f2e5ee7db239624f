"""Temperature reports over the temperature dimension.

A city is a distinct ``(City, Latitude, Longitude)``: two cities may share
a name in one country and stay apart by position. Readings carry ``dt`` as
a timestamp at midnight UTC; calendar fields are taken in UTC so the
session time zone cannot move a reading into another month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starhouse.functions import utc_date

CITY = ["City", "Latitude", "Longitude"]


def _readings(temp: DataFrame) -> DataFrame:
    d = utc_date("dt")
    return temp.where(F.col("dt").isNotNull()).withColumns(
        {"day": d, "year": F.year(d), "month": F.month(d)}
    )


def city_annual_temperature(temp: DataFrame) -> DataFrame:
    """Annual mean temperature and uncertainty per city and year."""
    return _readings(temp).groupBy(*CITY, "year").agg(
        F.count("AverageTemperature").alias("readings"),
        F.avg("AverageTemperature").alias("avg_temperature"),
        F.avg("AverageTemperatureUncertainty").alias("avg_uncertainty"),
    )


def city_monthly_climatology(temp: DataFrame, first_year: int = 1981, last_year: int = 2012) -> DataFrame:
    """Mean, minimum and maximum per city and calendar month over a span of
    years, with the number of readings."""
    r = _readings(temp).where(F.col("AverageTemperature").isNotNull() & F.col("year").between(first_year, last_year))
    return r.groupBy(*CITY, "month").agg(
        F.count(F.lit(1)).alias("years"),
        F.avg("AverageTemperature").alias("mean_temperature"),
        F.min("AverageTemperature").alias("min_temperature"),
        F.max("AverageTemperature").alias("max_temperature"),
    )


def city_temperature_anomaly(temp: DataFrame, first_year: int = 1951, last_year: int = 1980) -> DataFrame:
    """Each reading minus its city's mean for the same calendar month over
    the base period. The baseline has one row per city and month, so the
    join multiplies nothing."""
    r = _readings(temp).where(F.col("AverageTemperature").isNotNull())
    base = (
        r.where(F.col("year").between(first_year, last_year))
        .groupBy(*CITY, "month")
        .agg(F.avg("AverageTemperature").alias("baseline"))
    )
    out = r.join(base, CITY + ["month"], "inner")
    return out.select(
        *CITY,
        F.col("day").alias("dt"),
        "AverageTemperature",
        "baseline",
        (F.col("AverageTemperature") - F.col("baseline")).alias("anomaly"),
    )


def temperature_trend_by_city(
    temp: DataFrame, first_year: int = 1900, last_year: int = 2012, min_years: int = 20
) -> DataFrame:
    """Least-squares warming trend per city in degrees per decade, over the
    years with a reading in all twelve months."""
    r = _readings(temp).where(F.col("AverageTemperature").isNotNull() & F.col("year").between(first_year, last_year))
    annual = (
        r.groupBy(*CITY, "year")
        .agg(F.count_distinct("month").alias("months"), F.avg("AverageTemperature").alias("annual_mean"))
        .where(F.col("months") == 12)
    )
    return (
        annual.groupBy(*CITY)
        .agg(
            F.count(F.lit(1)).alias("complete_years"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            (F.regr_slope("annual_mean", F.col("year").cast("double")) * F.lit(10.0)).alias("trend_per_decade"),
        )
        .where(F.col("complete_years") >= min_years)
    )


def port_city(city_name: F.Column) -> F.Column:
    """A port's city: its label up to the first comma, trimmed."""
    return F.trim(F.substring_index(city_name, ",", 1))


def port_arrival_month_climate(
    fact: DataFrame, ports: DataFrame, temp: DataFrame, first_year: int = 1981, last_year: int = 2012
) -> DataFrame:
    """Arrivals per port and month beside the typical temperature of the
    port's city in that calendar month.

    Ports match temperature cities by name ignoring case. Readings are
    reduced to ``(city, month)`` sums and counts before they meet the
    ports, and the fact to ``(port, month)`` counts, so every join runs over
    small aggregates. The mean is pooled over all readings of all matched
    cities.
    """
    arrivals = (
        fact.where(F.col("port_of_entry").isNotNull() & F.col("month").isNotNull())
        .groupBy("port_of_entry", "month")
        .agg(F.count(F.lit(1)).alias("arrivals"))
    )
    port_names = ports.select(F.col("code").alias("port_of_entry"), F.lower(port_city(F.col("city_name"))).alias("city_key")).distinct()
    cities = temp.select(*CITY, F.lower(F.col("City")).alias("city_key")).distinct()
    matched = port_names.join(cities, "city_key").select("port_of_entry", *CITY).distinct()
    matched_count = matched.groupBy("port_of_entry").agg(F.count(F.lit(1)).alias("matched_cities"))
    r = _readings(temp).where(F.col("AverageTemperature").isNotNull() & F.col("year").between(first_year, last_year))
    city_month = r.groupBy(*CITY, "month").agg(
        F.sum("AverageTemperature").alias("t_sum"), F.count(F.lit(1)).alias("t_n")
    )
    port_month = (
        matched.join(city_month, CITY)
        .groupBy("port_of_entry", "month")
        .agg(F.sum("t_sum").alias("t_sum"), F.sum("t_n").alias("t_n"))
    )
    out = arrivals.join(matched_count, "port_of_entry", "left").join(port_month, ["port_of_entry", "month"], "left")
    return out.select(
        "port_of_entry",
        "month",
        "arrivals",
        F.coalesce("matched_cities", F.lit(0)).cast("bigint").alias("matched_cities"),
        F.try_divide(F.col("t_sum"), F.col("t_n").cast("double")).alias("avg_temperature"),
    )


def monthly_profiles(temp: DataFrame, first_year: int = 1981, last_year: int = 2012) -> DataFrame:
    """One row per city with complete twelve-month mean profile
    ``m1..m12`` over a span of years."""
    clim = city_monthly_climatology(temp, first_year, last_year)
    wide = clim.groupBy(*CITY).agg(
        *[F.max(F.when(F.col("month") == m, F.col("mean_temperature"))).alias(f"m{m}") for m in range(1, 13)]
    )
    return wide.dropna(subset=[f"m{m}" for m in range(1, 13)])


EARTH_RADIUS_KM = 6371.0
# Edges of the nested cubes that hold the globe (radius 1): 4, 2, 1, ... about 3 km.
CUBE_LEVELS = 14


def decimal_position(coordinates: Column) -> tuple[Column, Column]:
    """Latitude and longitude of a text such as ``-71.23, 42.59``, longitude
    first; both NULL if it can't be read or lies outside the globe."""
    number = r"([+-]?[0-9]*\.?[0-9]+)"
    part = lambda i: F.regexp_extract(coordinates, rf"^\s*{number}\s*,\s*{number}\s*$", i).try_cast("double")
    valid = (F.abs(part(1)) <= 180) & (F.abs(part(2)) <= 90)
    return F.when(valid, part(2)), F.when(valid, part(1))


def compass_degrees(text: Column, positive: str, negative: str, limit: int) -> Column:
    """Degrees of a text such as ``42.59N``; NULL if it can't be read."""
    number = F.regexp_extract(text, rf"^\s*([0-9]*\.?[0-9]+)[{positive}{negative}]\s*$", 1).try_cast("double")
    return F.when(number <= limit, F.when(F.rtrim(text).endswith(negative), -number).otherwise(number))


def _cube(latitude: Column, longitude: Column, level: Column) -> Column:
    """The cube of a level that holds a place on the globe."""
    lat, lon = F.radians(latitude), F.radians(longitude)
    axes = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    return F.array(*[F.floor((a + 1) * F.pow(F.lit(2.0), level - 2)).cast("int") for a in axes])


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), 2)
    h = half(lat1, lat2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half(lon1, lon2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def airport_climate(airports: DataFrame, profiles: DataFrame) -> DataFrame:
    """The nearest city with a whole year of typical temperatures for every
    ``(ident, coordinates)`` of ``airports``, its distance, and the means of its
    coldest and warmest month. ``profiles`` are those of :func:`monthly_profiles`.

    Places are points on a globe in nested cubes, each half as wide as those of
    the level above. The smallest cube around an airport that also holds a city
    shows that some city is nearer than twice the cube's width, so the nearest
    one lies in the cube of the level above or in a neighbour of that. Only the
    cities in there are compared, at any distance and also across the date line.
    Of equally near cities the smallest name, latitude and longitude win.
    Airports without a readable position keep NULLs, and cities without one
    don't take part.
    """
    months = [F.col(f"m{m}") for m in range(1, 13)]
    cities = profiles.select(
        *CITY, F.least(*months).alias("coldest_month"), F.greatest(*months).alias("warmest_month"),
        compass_degrees(F.col("Latitude"), "N", "S", 90).alias("lat"), compass_degrees(F.col("Longitude"), "E", "W", 180).alias("lon"),
    ).where("lat is not null and lon is not null")
    levels = F.explode(F.sequence(F.lit(0), F.lit(CUBE_LEVELS - 1)))
    placed = cities.withColumn("city_level", levels).withColumn("city_cube", _cube(F.col("lat"), F.col("lon"), F.col("city_level")))

    lat, lon = decimal_position(F.col("coordinates"))
    sites = airports.select("ident", "coordinates").distinct().withColumns({"site_lat": lat, "site_lon": lon})
    around = sites.where("site_lat is not null").withColumn("level", levels)
    around = around.withColumn("cube", _cube(F.col("site_lat"), F.col("site_lon"), F.col("level")))
    inhabited = placed.select(F.col("city_level").alias("level"), F.col("city_cube").alias("cube")).distinct()
    finest = around.join(inhabited, ["level", "cube"]).groupBy("ident", "coordinates", "site_lat", "site_lon").agg(
        F.greatest(F.max("level") - 1, F.lit(0)).alias("level")
    )
    cube = _cube(F.col("site_lat"), F.col("site_lon"), F.col("level"))
    for axis in range(3):
        step = F.explode(F.array(*[F.lit(i) for i in (-1, 0, 1)]))
        finest = finest.withColumn(f"step{axis}", step)
    near = finest.withColumn("cube", F.array(*[cube[i] + F.col(f"step{i}") for i in range(3)]))
    near = near.join(placed, (F.col("level") == F.col("city_level")) & (F.col("cube") == F.col("city_cube")))
    distance = great_circle_km(F.col("site_lat"), F.col("site_lon"), F.col("lat"), F.col("lon"))
    nearest = near.groupBy(F.col("ident").alias("near_ident"), F.col("coordinates").alias("near_coordinates")).agg(
        F.min(F.struct(distance.alias("distance_km"), *CITY, "coldest_month", "warmest_month")).alias("city")
    )
    same = F.col("ident").eqNullSafe(F.col("near_ident")) & (F.col("coordinates") == F.col("near_coordinates"))
    return sites.join(nearest, same, "left").select(
        "ident", "coordinates", *[F.col(f"city.{c}") for c in (*CITY, "distance_km", "coldest_month", "warmest_month")]
    )
