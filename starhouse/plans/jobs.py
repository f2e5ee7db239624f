"""Runnable jobs over a landing folder.

Each job takes a session and the folder holding the landed sources
(``<root>/<source>.parquet``) and returns a DataFrame. Jobs that publish
tables write them under a new folder beneath the session's checkpoint root
(see :func:`starhouse.session.run_dir`) and return what they published,
read back from storage. Reporting jobs compute the fact and dimensions as
one lazy plan, exactly as the builds would publish them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.plans import marts
from starhouse.plans.build import build_table, build_warehouse as _build_warehouse, read_table, table_rows
from starhouse.plans.build import refresh_dimensions as _refresh_dimensions
from starhouse.plans.build import validate_warehouse as _validate_warehouse
from starhouse.plans.fact import FACT_COLUMNS, rejected_rows, stage_counts
from starhouse.plans.model import DIMENSIONS, FACT, TABLES, landing_layout
from starhouse.session import run_dir
from starhouse.sources.readers import read_source
from starhouse.spec import Layout


def layout_for(spark: SparkSession, root: str, label: str = "warehouse") -> Layout:
    """Landing sources under ``root``; a new warehouse folder for this run."""
    return landing_layout(root, run_dir(spark, label))


def dims(spark: SparkSession, layout: Layout, *names: str) -> dict[str, DataFrame]:
    """Dimensions as lazy plans, row for row what their builds publish."""
    return {n: table_rows(spark, DIMENSIONS[n], layout) for n in names}


def fact(spark: SparkSession, layout: Layout) -> DataFrame:
    """The arrivals fact as a lazy plan, conformed against the states and
    countries dimensions as their builds define them."""
    return table_rows(spark, FACT, layout, dims(spark, layout, "states", "countries"))


def raw_records(spark: SparkSession, layout: Layout) -> DataFrame:
    path, source = layout.source("arrival_records")
    return read_source(spark, path, source)


def _ctx(spark: SparkSession, root: str):
    layout = layout_for(spark, root)
    return layout, fact(spark, layout)


# ------------------------------------------------------------ builds
def build_fact_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Publish states and countries, then the fact conformed against them
    (partitioned by port, year, month); returns the fact read back."""
    return build_fact_arrivals_into(spark, layout_for(spark, root))


def build_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Full refresh of all nine tables plus the published audit report."""
    return _build_warehouse(spark, layout_for(spark, root)).drop("released")


def refresh_dimensions(spark: SparkSession, root: str) -> DataFrame:
    return _refresh_dimensions(spark, layout_for(spark, root))


def _built(spark: SparkSession, root: str) -> Layout:
    layout = layout_for(spark, root)
    _build_warehouse(spark, layout, validate=False)
    return layout


def validate_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Build the warehouse, then audit the published tables."""
    return _validate_warehouse(spark, _built(spark, root))


def check_row_counts(spark: SparkSession, root: str) -> DataFrame:
    from starhouse.operators.integrity import check_row_counts as rows

    layout = _built(spark, root)
    return rows({n: read_table(spark, layout, n) for n in TABLES})


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    from starhouse.operators.integrity import check_foreign_keys as fks

    layout = layout_for(spark, root)
    d = dims(spark, layout, "visa", "countries", "ports", "demographics", "states")
    return fks(fact(spark, layout), FACT.audit, d)


def orphan_key_report(spark: SparkSession, root: str) -> DataFrame:
    from starhouse.operators.integrity import orphan_values

    layout = layout_for(spark, root)
    d = dims(spark, layout, "visa", "countries", "ports", "demographics", "states")
    return orphan_values(fact(spark, layout), FACT.audit, d)


def check_dimension_keys_unique(spark: SparkSession, root: str) -> DataFrame:
    from starhouse.operators.integrity import check_keys_unique
    from starhouse.plans.model import DIMENSION_KEYS

    layout = layout_for(spark, root)
    d = dims(spark, layout, *DIMENSION_KEYS)
    return check_keys_unique({n: (d[n], k) for n, k in DIMENSION_KEYS.items()})


def reconcile_fact_stages(spark: SparkSession, root: str) -> DataFrame:
    from starhouse.plans.fact import typed_records

    layout = layout_for(spark, root)
    return stage_counts(typed_records(spark, layout), dims(spark, layout, "states", "countries"))


def quarantine_rejected_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Publish states, countries and the fact, then the rejected typed
    records as the ``arrivals_rejected`` table beside the fact."""
    from starhouse.plans.fact import typed_records
    from starhouse.sources.releases import publish, read_published

    layout = layout_for(spark, root)
    build_table(spark, DIMENSIONS["states"], layout)
    build_table(spark, DIMENSIONS["countries"], layout)
    build_table(spark, FACT, layout)
    published = {n: read_table(spark, layout, n) for n in ("states", "countries")}
    rejected = rejected_rows(typed_records(spark, layout), published)
    target = layout.target("arrivals_rejected")
    publish(rejected, target)
    return read_published(spark, target)


def preview_rows(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    from starhouse.operators.transforms import preview_rows as preview

    _, f = _ctx(spark, root)
    return preview(f, n, order_by=["cic_id", "arrival_date"])


# ------------------------------------------------------------ dashboard marts
def arrivals_by_state_visa_month(spark: SparkSession, root: str) -> DataFrame:
    layout, f = _ctx(spark, root)
    d = dims(spark, layout, "states", "visa")
    return marts.arrivals_by_state_visa_month(f, d["states"], d["visa"])


def arrivals_by_port_month(spark: SparkSession, root: str) -> DataFrame:
    layout, f = _ctx(spark, root)
    return marts.arrivals_by_port_month(f, dims(spark, layout, "ports")["ports"])


def top_ports_by_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return marts.top_ports_by_arrivals(_ctx(spark, root)[1])


def arrivals_by_residence_country(spark: SparkSession, root: str) -> DataFrame:
    layout, f = _ctx(spark, root)
    return marts.arrivals_by_residence_country(f, dims(spark, layout, "countries")["countries"])


def citizenship_residence_matrix(spark: SparkSession, root: str) -> DataFrame:
    return marts.citizenship_residence_matrix(_ctx(spark, root)[1])


def arrivals_by_citizenship_gender_month(spark: SparkSession, root: str) -> DataFrame:
    layout, f = _ctx(spark, root)
    return marts.arrivals_by_citizenship_gender_month(f, dims(spark, layout, "countries")["countries"])


def arrivals_by_age_band_gender(spark: SparkSession, root: str) -> DataFrame:
    return marts.arrivals_by_age_band_gender(_ctx(spark, root)[1])


def stay_length_by_visa(spark: SparkSession, root: str) -> DataFrame:
    return marts.stay_length_by_visa(_ctx(spark, root)[1])


def approx_stay_quantiles_by_visa(spark: SparkSession, root: str) -> DataFrame:
    return marts.approx_stay_quantiles_by_visa(_ctx(spark, root)[1])


def open_stays_by_port(spark: SparkSession, root: str) -> DataFrame:
    return marts.open_stays_by_port(_ctx(spark, root)[1])


def visa_category_mix_by_port(spark: SparkSession, root: str) -> DataFrame:
    return marts.visa_category_mix_by_port(_ctx(spark, root)[1])


def daily_port_arrivals_rolling_7d(spark: SparkSession, root: str) -> DataFrame:
    return marts.daily_port_arrivals_rolling_7d(_ctx(spark, root)[1])


def monthly_state_arrivals_change(spark: SparkSession, root: str) -> DataFrame:
    return marts.monthly_state_arrivals_change(_ctx(spark, root)[1])


def port_rank_within_state(spark: SparkSession, root: str) -> DataFrame:
    return marts.port_rank_within_state(_ctx(spark, root)[1])


def age_birth_year_mismatch(spark: SparkSession, root: str) -> DataFrame:
    return marts.age_birth_year_mismatch(_ctx(spark, root)[1])


def departure_before_arrival_check(spark: SparkSession, root: str) -> DataFrame:
    return marts.departure_before_arrival_check(_ctx(spark, root)[1])


def sample_arrivals_by_state(spark: SparkSession, root: str) -> DataFrame:
    return marts.sample_arrivals_by_state(_ctx(spark, root)[1], 0.01, 42)


def unused_dimension_members(spark: SparkSession, root: str) -> DataFrame:
    layout, f = _ctx(spark, root)
    d = dims(spark, layout, "states", "countries", "visa", "ports")
    return marts.unused_dimension_members(
        f,
        {
            "states": (d["states"], "state_code", ["state"]),
            "countries": (d["countries"], "country_code", ["origin_country", "cit_country"]),
            "visa": (d["visa"], "code", ["visa_category"]),
            "ports": (d["ports"], "code", ["port_of_entry"]),
        },
    )


def refresh_dashboard_mart(spark: SparkSession, root: str) -> DataFrame:
    """Build the tables that the dashboard reads, then publish its mart from
    them, fully replacing it: readers see the old mart or the new one."""
    from starhouse.sources.releases import publish, read_published

    layout = layout_for(spark, root)
    build_table(spark, DIMENSIONS["visa"], layout)
    build_fact_arrivals_into(spark, layout)
    mart = marts.arrivals_by_state_visa_month(*[read_table(spark, layout, n) for n in ("arrivals", "states", "visa")])
    publish(mart, layout.target("dashboard_state_visa_month"))
    return read_published(spark, layout.target("dashboard_state_visa_month"))


def fact_partition_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Rows per published fact partition. Only the partition columns are
    read, so the scan touches file metadata and directory names."""
    published = build_fact_arrivals(spark, root)
    return published.groupBy("port_of_entry", "year", "month").agg(F.count(F.lit(1)).alias("rows"))


def export_fact_delimited(spark: SparkSession, root: str) -> DataFrame:
    """Export the fact as partitioned delimited text and read the export
    back. The rows come straight from the build plan (conformed against the
    published dimensions), so the export costs one partitioned write."""
    from starhouse.sources.releases import publish, read_published
    from starhouse.spec import Output

    layout = layout_for(spark, root)
    build_table(spark, DIMENSIONS["states"], layout)
    build_table(spark, DIMENSIONS["countries"], layout)
    target = layout.target("arrivals.text")
    publish(table_rows(spark, FACT, layout), target, FACT.partition_by, Output("text"))
    return read_published(spark, target)


def build_fact_arrivals_into(spark: SparkSession, layout: Layout) -> DataFrame:
    build_table(spark, DIMENSIONS["states"], layout)
    build_table(spark, DIMENSIONS["countries"], layout)
    return build_table(spark, FACT, layout)


# ------------------------------------------------------------ demographics
def state_population_summary(spark: SparkSession, root: str) -> DataFrame:
    from starhouse.plans.demographics import state_population_summary as summary

    layout = layout_for(spark, root)
    return summary(dims(spark, layout, "demographics")["demographics"])


def race_composition_by_state(spark: SparkSession, root: str) -> DataFrame:
    from starhouse.plans.demographics import race_composition_by_state as races

    layout = layout_for(spark, root)
    return races(dims(spark, layout, "demographics")["demographics"])


def arrivals_per_resident_by_state(spark: SparkSession, root: str) -> DataFrame:
    from starhouse.plans.demographics import state_population_summary as summary

    layout, f = _ctx(spark, root)
    return marts.arrivals_per_resident_by_state(f, summary(dims(spark, layout, "demographics")["demographics"]))


# ------------------------------------------------------------ climate
def _temperature(spark: SparkSession, root: str) -> DataFrame:
    return dims(spark, layout_for(spark, root), "temperature")["temperature"]


def city_annual_temperature(spark: SparkSession, root: str) -> DataFrame:
    from starhouse.plans import climate

    return climate.city_annual_temperature(_temperature(spark, root))


def city_monthly_climatology(spark: SparkSession, root: str) -> DataFrame:
    from starhouse.plans import climate

    return climate.city_monthly_climatology(_temperature(spark, root))


def city_temperature_anomaly(spark: SparkSession, root: str) -> DataFrame:
    from starhouse.plans import climate

    return climate.city_temperature_anomaly(_temperature(spark, root))


def temperature_trend_by_city(spark: SparkSession, root: str) -> DataFrame:
    from starhouse.plans import climate

    return climate.temperature_trend_by_city(_temperature(spark, root))


def port_arrival_month_climate(spark: SparkSession, root: str) -> DataFrame:
    from starhouse.plans import climate

    layout, f = _ctx(spark, root)
    d = dims(spark, layout, "ports", "temperature")
    return climate.port_arrival_month_climate(f, d["ports"], d["temperature"])


# ------------------------------------------------------------ airports and ports
def us_airports_by_region(spark: SparkSession, root: str) -> DataFrame:
    from starhouse.plans.lookups import us_airports_by_region as by_region

    return by_region(dims(spark, layout_for(spark, root), "airport_codes")["airport_codes"])


def port_city_parse(spark: SparkSession, root: str) -> DataFrame:
    from starhouse.plans.lookups import port_city_parse as parse

    d = dims(spark, layout_for(spark, root), "ports", "states")
    return parse(d["ports"], d["states"])


def build_port_profile(spark: SparkSession, root: str) -> DataFrame:
    """Publish, for planners, each port's arrivals beside its city's people
    and airports."""
    from starhouse.plans.lookups import port_profile
    from starhouse.sources.releases import publish, read_published

    layout, f = _ctx(spark, root)
    d = dims(spark, layout, "ports", "states", "demographics", "airport_codes")
    publish(port_profile(f, *d.values()), layout.target("port_profile"))
    return read_published(spark, layout.target("port_profile"))


def airport_climate(spark: SparkSession, root: str) -> DataFrame:
    """Typical temperatures at every US airport, from the nearest city."""
    from starhouse.operators.transforms import filter_equals, trim_strings
    from starhouse.plans import climate

    path, source = layout_for(spark, root).source("airport_directory")
    airports = filter_equals(trim_strings(read_source(spark, path, source)), "iso_country", "US")
    return climate.airport_climate(airports, climate.monthly_profiles(_temperature(spark, root)))


# ------------------------------------------------------------ raw records
def _raw(spark: SparkSession, root: str) -> DataFrame:
    return raw_records(spark, layout_for(spark, root))


def arrivals_by_mode(spark: SparkSession, root: str) -> DataFrame:
    from starhouse.plans import records

    layout = layout_for(spark, root)
    return records.arrivals_by_mode(raw_records(spark, layout), dims(spark, layout, "modes")["modes"])


def overstays_by_visatype(spark: SparkSession, root: str) -> DataFrame:
    from starhouse.plans import records

    return records.overstays_by_visatype(_raw(spark, root))


def top_airlines_per_port(spark: SparkSession, root: str) -> DataFrame:
    from starhouse.plans import records

    return records.top_airlines_per_port(_raw(spark, root))


def record_version_history(spark: SparkSession, root: str) -> DataFrame:
    from starhouse.plans import records

    return records.record_version_history(_raw(spark, root))


def landing_batch_summary(spark: SparkSession, root: str) -> DataFrame:
    from starhouse.plans import records

    return records.landing_batch_summary(_raw(spark, root))


def late_records_by_landing_day(spark: SparkSession, root: str) -> DataFrame:
    from starhouse.plans import records

    return records.late_records_by_landing_day(_raw(spark, root))


def latest_record_per_cicid(spark: SparkSession, root: str) -> DataFrame:
    from starhouse.plans import records

    return records.latest_record_per_cicid(_raw(spark, root))


def approx_distinct_travellers_by_port_month(spark: SparkSession, root: str) -> DataFrame:
    from starhouse.plans import records

    return records.approx_distinct_travellers_by_port_month(_raw(spark, root))


def approx_heavy_hitter_ports(spark: SparkSession, root: str) -> DataFrame:
    from starhouse.plans import records

    return records.heavy_hitter_ports(_raw(spark, root), 0.01)


# ------------------------------------------------------------ travellers
def traveller_visit_history(spark: SparkSession, root: str) -> DataFrame:
    from starhouse.plans import travellers

    return travellers.traveller_visit_history(_raw(spark, root))


def traveller_return_gaps(spark: SparkSession, root: str) -> DataFrame:
    from starhouse.plans import travellers

    return travellers.traveller_return_gaps(_raw(spark, root))


def repeat_visitor_share_by_country(spark: SparkSession, root: str) -> DataFrame:
    from starhouse.plans import travellers

    layout = layout_for(spark, root)
    return travellers.repeat_visitor_share_by_country(raw_records(spark, layout), dims(spark, layout, "countries")["countries"])


def link_traveller_records(spark: SparkSession, root: str) -> DataFrame:
    from starhouse.plans import travellers
    from starhouse.plans.model import TRAVEL_DOCUMENTS
    from starhouse.spec import Source

    documents = read_source(spark, f"{root.rstrip('/')}/travel_documents.parquet", Source("parquet", TRAVEL_DOCUMENTS))
    return travellers.link_traveller_records(_raw(spark, root), documents)


# ------------------------------------------------------------ source profiling
def _landed(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    from starhouse.plans.model import LANDING_SCHEMAS

    # Profiles describe the files as landed, so they are read with the
    # schema stored in the files rather than the declared one.
    layout = layout_for(spark, root)
    return {n: spark.read.parquet(layout.source(n)[0]) for n in LANDING_SCHEMAS}


def check_source_schema(spark: SparkSession, root: str) -> DataFrame:
    from starhouse.plans.model import LANDING_SCHEMAS
    from starhouse.plans.profiling import schema_drift

    actual = {n: df.schema for n, df in _landed(spark, root).items()}
    return schema_drift(spark, LANDING_SCHEMAS, actual)


def column_null_profile(spark: SparkSession, root: str) -> DataFrame:
    from starhouse.plans.profiling import column_profile

    return column_profile(_landed(spark, root))


def duplicate_rows_report(spark: SparkSession, root: str) -> DataFrame:
    from starhouse.plans.profiling import duplicate_rows

    return duplicate_rows(_landed(spark, root))


# ------------------------------------------------------------ partition loads
def incremental_fact_load(spark: SparkSession, root: str) -> DataFrame:
    """Fact from the records landed before July 2016, then the later
    landing batches merged in landing order (a month of batches per merge)."""
    from datetime import datetime, timezone

    from starhouse.plans.fact import replay_landings

    layout = layout_for(spark, root)
    build_table(spark, DIMENSIONS["states"], layout)
    build_table(spark, DIMENSIONS["countries"], layout)
    start = datetime(2016, 7, 1, tzinfo=timezone.utc)
    return replay_landings(spark, layout, start, unit="month")


def backfill_fact_month(spark: SparkSession, root: str, year: int = 2016, month: int = 7) -> DataFrame:
    """Publish the fact, then rebuild the partitions of one file month from
    the raw records; returns that month's rows."""
    from starhouse.plans.fact import backfill_month

    layout = layout_for(spark, root)
    build_fact_arrivals_into(spark, layout)
    return backfill_month(spark, layout, year, month)


def _published_dims(spark: SparkSession, layout: Layout) -> dict[str, DataFrame]:
    return {n: build_table(spark, DIMENSIONS[n], layout) for n in ("states", "countries")}


def apply_record_corrections(spark: SparkSession, root: str) -> DataFrame:
    """The corrected fact of what landed before July 2016, then the later
    landings applied in order, those of a quarter together."""
    from datetime import datetime, timezone

    from starhouse.plans.corrections import replay_corrections

    layout = layout_for(spark, root)
    start = datetime(2016, 7, 1, tzinfo=timezone.utc)
    return replay_corrections(
        spark, layout.target("arrivals_corrected"), raw_records(spark, layout), _published_dims(spark, layout), start, unit="quarter"
    )


def compact_fact_partitions(spark: SparkSession, root: str) -> DataFrame:
    """Load the fact in landing order, a quarter at a time, then merge the
    small files that the loads leave; returns rows and files per partition
    afterwards."""
    from starhouse.plans.compaction import compact_partitions, partition_files
    from starhouse.plans.fact import replay_landings

    layout = layout_for(spark, root)
    replay_landings(spark, layout, "2016-05-01 00:00:00+00:00", unit="quarter", dims=_published_dims(spark, layout))
    compact_partitions(spark, layout.target("arrivals"))
    return partition_files(spark, layout.target("arrivals"))


def visitors_present_by_state_day(spark: SparkSession, root: str) -> DataFrame:
    """Visitors per destination state on each day of 2016, of each record its
    newest version."""
    from datetime import date

    from starhouse.plans.fact import newest_stays
    from starhouse.plans.presence import visitors_present_by_state_day as present

    layout = layout_for(spark, root)
    stays = newest_stays(raw_records(spark, layout), dims(spark, layout, "states", "countries"))
    return present(stays, date(2016, 1, 1), date(2016, 12, 31))


def person_days_in_country(spark: SparkSession, root: str) -> DataFrame:
    """Days of 2016 that each person spent in the country, under whatever
    admission numbers, by the newest version of each record."""
    from datetime import date

    from starhouse.functions import sas_days_to_date
    from starhouse.plans.presence import person_days_present
    from starhouse.plans.records import newest_landings

    days = newest_landings(_raw(spark, root)).select("cicid", sas_days_to_date("arrdate").alias("arrival_date"), sas_days_to_date("depdate").alias("departure_date"))
    persons = link_traveller_records(spark, root).select("cicid", "person_id")
    return person_days_present(persons.join(days.distinct(), "cicid", "left"), date(2016, 1, 1), date(2016, 12, 31))


def publish_research_counts(spark: SparkSession, root: str) -> DataFrame:
    """Publish arrival counts in which every cell holds ten travellers or more,
    by the newest version of each record."""
    from starhouse.plans import research
    from starhouse.plans.records import latest_record_per_cicid as latest
    from starhouse.sources.releases import publish, read_published

    layout = layout_for(spark, root)
    records = research.countable_records(latest(raw_records(spark, layout)), dims(spark, layout, "states", "countries"))
    publish(records, layout.target("research_records"))
    research.publish_research_counts(read_published(spark, layout.target("research_records")), layout.target("research_counts"))
    return read_published(spark, layout.target("research_counts"))


def build_fact_carrier_days(spark: SparkSession, root: str) -> DataFrame:
    """Publish the ports and, from its definition, the fact of air traffic per
    carrier, port and day, with their audit."""
    from starhouse.plans.model import AIR_TRAFFIC

    layout = layout_for(spark, root)
    _build_warehouse(spark, layout, {"ports": DIMENSIONS["ports"], AIR_TRAFFIC.name: AIR_TRAFFIC})
    return read_table(spark, layout, AIR_TRAFFIC.name)


def build_travel_documents(spark: SparkSession, root: str) -> DataFrame:
    """A table of one's own: a source that the model doesn't know and a
    definition are enough. Documents of known issuers, by kind."""
    from starhouse.plans.model import TRAVEL_DOCUMENTS
    from starhouse.spec import ForeignKey, Source, TableSpec

    layout = layout_for(spark, root)
    documents = (f"{root.rstrip('/')}/travel_documents.parquet", Source("parquet", TRAVEL_DOCUMENTS))
    layout = Layout({**layout.sources, "travel_documents": documents}, layout.warehouse)
    spec = TableSpec(
        "documents", "dimension", "travel_documents",
        select=["document_id", "try_cast(admnum AS bigint) AS admnum", "try_cast(issued_by AS int) AS issued_by", "doc_number", "doc_kind"],
        steps=[lambda df: df.where("doc_number <> ''")], conform=[ForeignKey("issued_by", "countries", "country_code")], partition_by=["doc_kind"],
    )
    build_table(spark, DIMENSIONS["countries"], layout)
    return build_table(spark, spec, layout)


def publish_warehouse_by_format(spark: SparkSession, root: str) -> DataFrame:
    """Publish all nine tables as Parquet and as delimited text, and count
    rows, NULLs and empty strings in the files of each."""
    from functools import reduce

    from starhouse.plans.model import with_text_copies
    from starhouse.plans.profiling import field_counts

    layout, specs = layout_for(spark, root), with_text_copies(TABLES)
    _build_warehouse(spark, layout, specs, validate=False)
    counts = [
        field_counts(read_table(spark, layout, name if output is spec.outputs[0] else f"{name}.{output.format}")).select(
            F.lit(name).alias("table_name"), F.lit(output.format).alias("output_format"), "*"
        )
        for name, spec in specs.items() for output in spec.outputs
    ]
    return reduce(DataFrame.unionByName, counts)


def audit_fact_by_landing_day(spark: SparkSession, root: str) -> DataFrame:
    """What an audit of the fact finds after each day's landings, from the
    summaries of what every day has added."""
    from starhouse.functions import utc_date
    from starhouse.plans.audit_log import audit_after_each_load, load_summary
    from starhouse.plans.fact import first_landings
    from starhouse.sources.releases import publish, read_published

    layout = layout_for(spark, root)
    raw, d = raw_records(spark, layout), dims(spark, layout, "states", "countries", "visa", "ports", "demographics")
    target = layout.target("arrivals_daily_audit")
    publish(load_summary(first_landings(raw, d).withColumnRenamed("landed_day", "load"), FACT.audit, "load"), target)
    report = audit_after_each_load(read_published(spark, target), raw.select(utc_date("landed_at").alias("load")), FACT.audit, d, FACT.name)
    return report.select(F.col("load").alias("landed_day"), "check_name", "subject", "observed", "passed")


def suggest_code_repairs(spark: SparkSession, root: str) -> DataFrame:
    """The likely meaning of every unknown code in the typed records."""
    from starhouse.plans.fact import typed_records
    from starhouse.plans.model import AUDIT_KEYS, CONFORM_KEYS
    from starhouse.plans.repairs import suggest_code_repairs as suggest

    layout = layout_for(spark, root)
    keys = list({k.column: k for k in (*AUDIT_KEYS, *CONFORM_KEYS)}.values())  # states, not demographics, know all states
    return suggest(typed_records(spark, layout), keys, dims(spark, layout, "states", "countries", "ports", "visa"))


# ------------------------------------------------------------ analyst access and models
def query_warehouse_sql(spark: SparkSession, root: str) -> DataFrame:
    """Register the fact and dimensions as views and run a parameterised
    statement: arrivals per state name for July 2016."""
    from starhouse.plans.sql_access import STATE_ARRIVALS_FOR_MONTH, register_views, run_sql

    layout, f = _ctx(spark, root)
    register_views({"arrivals": f, **dims(spark, layout, "states", "countries", "visa", "ports")})
    return run_sql(spark, STATE_ARRIVALS_FOR_MONTH, {"year": 2016, "month": 7})


def forecast_port_daily_arrivals(spark: SparkSession, root: str) -> DataFrame:
    from starhouse.plans.learning import forecast_port_daily_arrivals as forecast

    return forecast(_ctx(spark, root)[1])


def predict_departure_recorded(spark: SparkSession, root: str) -> DataFrame:
    """The fact is saved first, since fitting and scoring read it several times."""
    from starhouse.plans.learning import predict_departure_recorded as predict
    from starhouse.sources.releases import publish, read_published

    layout, f = _ctx(spark, root)
    publish(f, layout.target("departure_features"))
    return predict(read_published(spark, layout.target("departure_features")))


def cluster_cities_by_climate(spark: SparkSession, root: str) -> DataFrame:
    from starhouse.plans.climate import monthly_profiles
    from starhouse.plans.learning import cluster_cities_by_climate as cluster

    return cluster(monthly_profiles(_temperature(spark, root)))
