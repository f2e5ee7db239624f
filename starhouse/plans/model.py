"""The worked model: a warehouse of traveller arrivals.

One fact (``arrivals``, partitioned by port, year and month) and eight
dimensions. Each table is a :class:`~starhouse.spec.TableSpec`; where the
sources live is decided by a :class:`~starhouse.spec.Layout`:

* :func:`landing_layout` reads every source from Parquet landing files
  (``<root>/<source>.parquet``), with the landed column names mapped to the
  logical source names;
* :func:`delimited_layout` reads the lookups as delimited text files (the
  classic layout: quoted CSV, ``;``-delimited demographics, unquoted
  countries) and the raw arrival records as Parquet.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from starhouse.functions import parse_date, region_code, sas_days_to_date, to_float, to_int, utc_midnight
from starhouse.operators.transforms import filter_equals
from starhouse.spec import PARQUET, ForeignKey, Layout, Output, Source, TableSpec


def schema(*fields: tuple[str, DataType]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


S, I, L, D, F32, DT, TS = StringType(), IntegerType(), LongType(), DoubleType(), FloatType(), DateType(), TimestampType()

# ---------------------------------------------------------------- sources
# Raw arrival records as delivered: SAS-style doubles for every number.
ARRIVAL_RECORDS = schema(
    ("cicid", D), ("i94yr", D), ("i94mon", D), ("i94cit", D), ("i94res", D), ("i94port", S),
    ("arrdate", D), ("i94mode", D), ("i94addr", S), ("depdate", D), ("i94bir", D), ("i94visa", D),
    ("dtadfile", S), ("visapost", S), ("occup", S), ("entdepa", S), ("entdepd", S), ("matflag", S),
    ("biryear", D), ("dtaddto", S), ("gender", S), ("airline", S), ("admnum", D), ("fltno", S),
    ("visatype", S), ("landed_at", TS),
)

# Travel documents shown when an admission number was issued.
TRAVEL_DOCUMENTS = schema(("document_id", L), ("admnum", D), ("doc_kind", S), ("issued_by", D), ("doc_number", S))

# Landed lookups (already split into fields, text as read).
PORT_LOOKUP = schema(("code", S), ("city_name", S))
COUNTRY_LOOKUP = schema(("country_code", L), ("country_name", S))
STATE_LOOKUP = schema(("state_code", S), ("state_name", S))
MODE_LOOKUP = schema(("code", L), ("mode_name", S))
VISA_LOOKUP = schema(("code", L), ("visa", S))
AIRPORT_DIRECTORY = schema(
    ("ident", S), ("type", S), ("name", S), ("elevation_ft", D), ("continent", S), ("iso_country", S),
    ("iso_region", S), ("municipality", S), ("gps_code", S), ("iata_code", S), ("local_code", S),
    ("coordinates", S),
)
CITY_DEMOGRAPHICS = schema(
    ("city", S), ("state", S), ("median_age", D), ("male_population", I), ("female_population", I),
    ("total_population", I), ("number_of_veterans", I), ("foreign_born", I), ("average_household_size", D),
    ("state_code", S), ("race", S), ("race_count", I),
)
CITY_TEMPERATURES = schema(
    ("dt", S), ("AverageTemperature", D), ("AverageTemperatureUncertainty", D), ("City", S), ("Country", S),
    ("Latitude", S), ("Longitude", S),
)

# Declared schema of every landed source, by source name.
LANDING_SCHEMAS: dict[str, StructType] = {
    "airport_directory": AIRPORT_DIRECTORY,
    "port_lookup": PORT_LOOKUP,
    "country_lookup": COUNTRY_LOOKUP,
    "city_demographics": CITY_DEMOGRAPHICS,
    "mode_lookup": MODE_LOOKUP,
    "state_lookup": STATE_LOOKUP,
    "city_temperatures": CITY_TEMPERATURES,
    "visa_lookup": VISA_LOOKUP,
    "arrival_records": ARRIVAL_RECORDS,
}

# Headers of the ';'-delimited demographics file, in file order.
DEMOGRAPHICS_HEADERS = [
    "City", "State", "Median Age", "Male Population", "Female Population", "Total Population",
    "Number of Veterans", "Foreign-born", "Average Household Size", "State Code", "Race", "Count",
]
DEMOGRAPHICS_CSV = StructType(
    [StructField(h, f.dataType, True) for h, f in zip(DEMOGRAPHICS_HEADERS, CITY_DEMOGRAPHICS.fields)]
)
COUNTRIES_TEXT = schema(("country_code", I), ("country_name", S))
MODES_CSV = schema(("code", I), ("mode_name", S))
VISA_CSV = schema(("code", I), ("visa", S))

# ---------------------------------------------------------------- targets
ARRIVALS = schema(
    ("cic_id", I), ("arrival_date", DT), ("visa_category", I), ("visatype", S), ("origin_country", I),
    ("cit_country", I), ("state", S), ("age", I), ("birth_year", I), ("gender", S), ("departure_date", DT),
    ("port_of_entry", S), ("year", I), ("month", I),
)
AIRPORT_CODES = schema(
    ("ident", S), ("type", S), ("name", S), ("elevation_ft", F32), ("iso_country", S), ("iso_region", S),
    ("municipality", S),
)
PORTS = schema(("code", S), ("city_name", S))
COUNTRIES = schema(("country_code", I), ("country_name", S))
DEMOGRAPHICS = schema(
    ("City", S), ("State", S), ("Median_Age", D), ("Male_Population", I), ("Female_Population", I),
    ("Total_Population", I), ("Number_of_Veterans", I), ("Foreign_born", I), ("Average_Household_Size", D),
    ("State_Code", S), ("Race", S), ("Count", I),
)
MODES = schema(("code", I), ("mode_name", S))
STATES = schema(("state_code", S), ("state_name", S))
TEMPERATURE = schema(
    ("dt", TS), ("AverageTemperature", D), ("AverageTemperatureUncertainty", D), ("City", S), ("Country", S),
    ("Latitude", S), ("Longitude", S),
)
VISA = schema(("code", I), ("visa", S))

CARRIER_DAYS = schema(
    ("airline", S), ("arrival_date", DT), ("port_of_entry", S), ("passengers", L), ("flights", L), ("year", I), ("month", I),
)

FACT_PARTITIONS = ("port_of_entry", "year", "month")


# ------------------------------------------------------ table-specific steps
def us_airports(df: DataFrame) -> DataFrame:
    """US rows only, float elevation, two-character region."""
    return filter_equals(df, "iso_country", "US").withColumns(
        {"elevation_ft": to_float("elevation_ft"), "iso_region": region_code("iso_region")}
    )


def integer_code(column: str):
    def step(df: DataFrame) -> DataFrame:
        return df.withColumn(column, to_int(column))

    step.__name__ = f"integer_{column}"
    return step


def us_temperatures(df: DataFrame) -> DataFrame:
    """United States readings only; ``dt`` as a timestamp at midnight UTC."""
    return filter_equals(df, "Country", "United States").withColumn(
        "dt", utc_midnight(parse_date("dt", "yyyy-MM-dd"))
    )


def arrival_values() -> list[Column]:
    """The fact's columns, in order, from those of a raw record."""
    return [
        to_int("cicid").alias("cic_id"),
        sas_days_to_date("arrdate").alias("arrival_date"),
        to_int("i94visa").alias("visa_category"),
        F.col("visatype"),
        to_int("i94res").alias("origin_country"),
        to_int("i94cit").alias("cit_country"),
        F.col("i94addr").alias("state"),
        to_int("i94bir").alias("age"),
        to_int("biryear").alias("birth_year"),
        F.col("gender"),
        sas_days_to_date("depdate").alias("departure_date"),
        F.col("i94port").alias("port_of_entry"),
        to_int("i94yr").alias("year"),
        to_int("i94mon").alias("month"),
    ]


def typed_arrivals(df: DataFrame) -> DataFrame:
    """Numbers to 32-bit integers by truncation, SAS day numbers to dates,
    in the fact's column order."""
    return df.select(*arrival_values())


def air_passengers(df: DataFrame) -> DataFrame:
    """Passengers and flights per carrier, port and day, of arrivals by air
    (mode 1). Copies and re-sent versions of a record are one passenger."""
    named = lambda c: F.when(F.col(c) != "", F.col(c))
    day = sas_days_to_date("arrdate").alias("arrival_date")
    flown = df.where((to_int("i94mode") == 1) & named("airline").isNotNull())
    return flown.groupBy("airline", named("i94port").alias("port_of_entry"), day).agg(
        F.count_distinct("cicid").alias("passengers"), F.count_distinct(named("fltno")).alias("flights")
    ).withColumns({"year": F.year("arrival_date"), "month": F.month("arrival_date")})


# Columns of the raw records the fact reads (the rest are pruned at the scan).
ARRIVAL_COLUMNS = [
    "cicid", "i94yr", "i94mon", "arrdate", "i94visa", "visatype", "i94res", "i94cit", "i94port", "i94addr",
    "depdate", "i94bir", "biryear", "gender",
]

# Keys the fact build filters on, and keys the audit checks afterwards.
CONFORM_KEYS = (
    ForeignKey("state", "states", "state_code"),
    ForeignKey("origin_country", "countries", "country_code"),
    ForeignKey("cit_country", "countries", "country_code"),
)
AUDIT_KEYS = (
    ForeignKey("visa_category", "visa", "code"),
    ForeignKey("origin_country", "countries", "country_code"),
    ForeignKey("cit_country", "countries", "country_code"),
    ForeignKey("port_of_entry", "ports", "code"),
    ForeignKey("state", "demographics", "State_Code"),
)

DIMENSIONS: dict[str, TableSpec] = {
    "airport_codes": TableSpec(
        "airport_codes", "dimension", "airport_directory",
        select=["ident", "type", "name", "elevation_ft", "iso_country", "iso_region", "municipality"],
        steps=[us_airports], schema=AIRPORT_CODES,
    ),
    "ports": TableSpec("ports", "dimension", "port_lookup", select=["code", "city_name"], schema=PORTS),
    "countries": TableSpec(
        "countries", "dimension", "country_lookup", select=["country_code", "country_name"],
        steps=[integer_code("country_code")], schema=COUNTRIES,
    ),
    "demographics": TableSpec(
        "demographics", "dimension", "city_demographics",
        select=[f"`{h}` AS {n}" for h, n in zip(DEMOGRAPHICS_HEADERS, DEMOGRAPHICS.fieldNames())],
        schema=DEMOGRAPHICS,
    ),
    "modes": TableSpec(
        "modes", "dimension", "mode_lookup", select=["code", "mode_name"], steps=[integer_code("code")],
        schema=MODES,
    ),
    "states": TableSpec("states", "dimension", "state_lookup", select=["state_code", "state_name"], schema=STATES),
    "temperature": TableSpec(
        "temperature", "dimension", "city_temperatures",
        select=["dt", "AverageTemperature", "AverageTemperatureUncertainty", "City", "Country", "Latitude",
                "Longitude"],
        steps=[us_temperatures], schema=TEMPERATURE,
    ),
    "visa": TableSpec(
        "visa", "dimension", "visa_lookup", select=["code", "visa"], steps=[integer_code("code")], schema=VISA,
    ),
}

FACT = TableSpec(
    "arrivals", "fact", "arrival_records", select=ARRIVAL_COLUMNS, steps=[typed_arrivals],
    conform=CONFORM_KEYS, audit=AUDIT_KEYS, partition_by=FACT_PARTITIONS, schema=ARRIVALS,
)

TABLES: dict[str, TableSpec] = {**DIMENSIONS, "arrivals": FACT}

# A second fact, beside the nine tables of the warehouse.
AIR_TRAFFIC = TableSpec(
    "carrier_days", "fact", "arrival_records", select=["cicid", "i94mode", "airline", "i94port", "arrdate", "fltno"],
    steps=[air_passengers], audit=[ForeignKey("port_of_entry", "ports", "code")], partition_by=("year", "month"), schema=CARRIER_DAYS,
    dedup=False,
)
DIMENSION_ORDER = list(DIMENSIONS)

# Natural key of each lookup dimension.
DIMENSION_KEYS = {
    "airport_codes": "ident", "ports": "code", "countries": "country_code", "modes": "code",
    "states": "state_code", "visa": "code",
}


# ---------------------------------------------------------------- layouts
def landing_sources(root: str) -> dict[str, tuple[str, Source]]:
    """Every source as a Parquet file ``<root>/<name>.parquet`` with its
    declared schema; demographics columns are renamed to the source
    headers."""
    root = root.rstrip("/")
    out = {}
    for name, sch in LANDING_SCHEMAS.items():
        rename = {}
        if name == "city_demographics":
            rename = dict(zip(CITY_DEMOGRAPHICS.fieldNames(), DEMOGRAPHICS_HEADERS))
        out[name] = (f"{root}/{name}.parquet", Source("parquet", sch, rename=rename))
    return out


def landing_layout(root: str, warehouse: str) -> Layout:
    return Layout(landing_sources(root), warehouse)


# Reader settings of each delimited lookup file.
DELIMITED_SOURCES: dict[str, Source] = {
    "airport_directory": Source("csv", AIRPORT_DIRECTORY, {"sep": ",", "quote": '"', "escape": '"'}),
    "port_lookup": Source("csv", PORT_LOOKUP, {"sep": ",", "quote": "'", "escape": "'"}),
    "country_lookup": Source("text_split", COUNTRIES_TEXT, {"sep": ","}),
    "city_demographics": Source("csv", DEMOGRAPHICS_CSV, {"sep": ";", "quote": '"', "escape": '"'}),
    "mode_lookup": Source("csv", MODES_CSV, {"sep": ",", "quote": "'", "escape": "'"}),
    "state_lookup": Source("csv", STATE_LOOKUP, {"sep": ",", "quote": '"', "escape": '"'}),
    "city_temperatures": Source("csv", CITY_TEMPERATURES, {"sep": ",", "quote": '"', "escape": '"'}),
    "visa_lookup": Source("csv", VISA_CSV, {"sep": ",", "quote": '"', "escape": '"'}),
}


def delimited_layout(lookup_root: str, records_path: str, warehouse: str) -> Layout:
    """Lookups as delimited files ``<lookup_root>/<name>.csv`` (files or
    directories of part files), raw records as Parquet at ``records_path``."""
    lookup_root = lookup_root.rstrip("/")
    sources = {n: (f"{lookup_root}/{n}.csv", s) for n, s in DELIMITED_SOURCES.items()}
    sources["arrival_records"] = (records_path, Source("parquet", ARRIVAL_RECORDS))
    return Layout(sources, warehouse)


def with_text_copies(specs: Mapping[str, TableSpec]) -> dict[str, TableSpec]:
    """The same tables, published as delimited text as well, with the
    delimiter of their source."""
    sep = lambda spec: DELIMITED_SOURCES[spec.source_name].options["sep"] if spec.source_name in DELIMITED_SOURCES else ","
    return {name: replace(spec, outputs=(PARQUET, Output("text", sep(spec)))) for name, spec in specs.items()}
