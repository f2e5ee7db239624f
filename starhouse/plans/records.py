"""Reports over the raw arrival records, before any conformance.

Raw records repeat: exact copies, and re-sent versions of a record with a
later landing time. Reports that count records first collapse exact copies,
told apart by 128 bits of hashes: tasks hold and exchange these and the few
columns that a report reads, never whole rows. Where deliveries count, the
number of copies is kept.
Counts always aggregate partially on each task before the shuffle, so
a record id, port or batch holding a large share of the rows does not
land whole on one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starhouse.functions import parse_date, row_hashes, sas_days_to_date, to_bigint, to_int, trim_spaces, utc_date

LATE_AFTER_DAYS = 7


def distinct_with_copies(raw: DataFrame, *columns: str | Column) -> DataFrame:
    """``columns`` of each distinct row (by all columns of ``raw``, NULLs
    equal, NaNs equal) with ``__copies``, the number of rows equal to it."""
    rows = raw.select(*columns, *row_hashes(raw.columns))
    return rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("__copies")).drop("hash1", "hash2")


def distinct_records(raw: DataFrame, *columns: str | Column) -> DataFrame:
    """``columns`` of each distinct row of ``raw``."""
    return distinct_with_copies(raw, *columns).drop("__copies")


def arrival_day(raw_arrdate: str = "arrdate") -> F.Column:
    return sas_days_to_date(raw_arrdate)


def arrivals_by_mode(raw: DataFrame, modes: DataFrame) -> DataFrame:
    """Distinct raw records per travel mode and file month, with the mode
    label (the smallest label of the code when several exist)."""
    grouped = (
        distinct_records(raw, to_int("i94mode").alias("mode"), to_int("i94yr").alias("year"), to_int("i94mon").alias("month"))
        .groupBy("mode", "year", "month")
        .agg(F.count(F.lit(1)).alias("records"))
    )
    labels = modes.groupBy(F.col("code").alias("__code")).agg(F.min("mode_name").alias("mode_name"))
    out = grouped.join(labels, grouped.mode == labels.__code, "left")
    return out.select("mode", "mode_name", "year", "month", "records")


def overstays_by_visatype(raw: DataFrame) -> DataFrame:
    """Records whose departure falls after their admitted-until day, per
    visa class and file month (``D/S`` and unparsable limits count as no
    limit)."""
    dep = sas_days_to_date("depdate")
    limit = parse_date("dtaddto", "MMddyyyy")
    d = distinct_records(
        raw,
        trim_spaces("visatype").alias("visatype"),
        to_int("i94yr").alias("year"),
        to_int("i94mon").alias("month"),
        dep.alias("dep"),
        limit.alias("lim"),
    )
    return d.groupBy("visatype", "year", "month").agg(
        F.count(F.lit(1)).alias("records"),
        F.count("lim").alias("with_limit"),
        F.count_if(F.col("dep").isNotNull() & F.col("lim").isNotNull()).alias("departed"),
        F.count_if(F.col("dep") > F.col("lim")).alias("overstays"),
    )


def top_airlines_per_port(raw: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` carriers with most distinct records per port (ties by
    carrier code). Ranking runs over one row per (port, carrier)."""
    known = raw.where(F.col("i94port").isNotNull() & F.col("airline").isNotNull())
    d = distinct_records(known, trim_spaces("i94port").alias("port_of_entry"), trim_spaces("airline").alias("airline"))
    counts = d.groupBy("port_of_entry", "airline").agg(F.count(F.lit(1)).alias("records"))
    w = Window.partitionBy("port_of_entry").orderBy(F.col("records").desc(), F.col("airline").asc())
    ranked = counts.withColumn("airline_rank", F.row_number().over(w).cast("int")).where(F.col("airline_rank") <= n)
    return ranked.select("port_of_entry", "airline_rank", "airline", "records")


def record_version_history(raw: DataFrame) -> DataFrame:
    """Per record id delivered in two or more versions: versions,
    deliveries, first and last landing, and whether the departure
    changed (NULL counts as a value)."""
    versions = distinct_with_copies(raw, "cicid", "landed_at", "depdate")
    per_id = versions.groupBy("cicid").agg(
        F.count(F.lit(1)).alias("versions"),
        F.sum("__copies").cast("bigint").alias("deliveries"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"),
        F.count_distinct("depdate").alias("__dep_values"),
        F.max(F.col("depdate").isNull().cast("int")).alias("__dep_null"),
    )
    return per_id.where(F.col("versions") >= 2).select(
        "cicid",
        "versions",
        "deliveries",
        "first_landed",
        "last_landed",
        ((F.col("__dep_values") + F.col("__dep_null")) > 1).alias("departure_changed"),
    )


def landing_batch_summary(raw: DataFrame) -> DataFrame:
    """Per landing batch (one ``landed_at`` value): rows, distinct rows,
    distinct record ids, late rows and the arrival-day range."""
    versions = distinct_with_copies(raw, "cicid", "landed_at", "arrdate")
    arr = arrival_day()
    late = F.datediff(utc_date("landed_at"), arr) > LATE_AFTER_DAYS
    return versions.groupBy("landed_at").agg(
        F.sum("__copies").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_distinct("cicid").alias("distinct_cicid"),
        F.coalesce(F.sum(F.when(late, F.col("__copies"))), F.lit(0)).cast("bigint").alias("late_rows"),
        F.min(arr).alias("min_arrival"),
        F.max(arr).alias("max_arrival"),
    )


def late_records_by_landing_day(raw: DataFrame) -> DataFrame:
    """Distinct records that landed more than seven days after arrival, by
    landing day and arrival month, with the longest delay."""
    d = distinct_records(raw, utc_date("landed_at").alias("landed_day"), arrival_day().alias("arr"))
    d = d.withColumn("delay", F.datediff("landed_day", "arr")).where(F.col("delay") > LATE_AFTER_DAYS)
    return d.groupBy("landed_day", F.year("arr").alias("arrival_year"), F.month("arr").alias("arrival_month")).agg(
        F.count(F.lit(1)).alias("late_records"), F.max("delay").cast("int").alias("max_delay_days")
    )


def by_newest_landing(raw: DataFrame, part: Column | None = None) -> DataFrame:
    """Rows of the greatest landing time per record id, with ``__part``, which
    is equal for equal ids: ``part``, or a hash of the id.

    Rows are exchanged once, by that number: the ranking and whatever groups by
    it afterwards find them in place. A task sorts the rows of its ids and can
    spill them, so an id with very many rows is slow but fits.
    """
    placed = raw.where("cicid is not null and landed_at is not null").withColumn("__part", F.hash("cicid") if part is None else part).repartition("__part")
    newest = Window.partitionBy("__part", "cicid").orderBy(F.col("landed_at").desc())
    return placed.withColumn("__rank", F.rank().over(newest)).where("__rank = 1").drop("__rank")


def newest_landings(raw: DataFrame) -> DataFrame:
    """Per record id, all rows with the greatest landing time, copies too."""
    return by_newest_landing(raw).drop("__part")


def latest_record_per_cicid(raw: DataFrame) -> DataFrame:
    """Per record id, the distinct rows with the greatest landing time."""
    return by_newest_landing(raw).dropDuplicates().drop("__part")


def traveller_sketches(raw: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """One HyperLogLog sketch of admission numbers per port and file month.

    Sketches are mergeable (``hll_union_agg``), so a periodic load can
    union the sketch of a new batch into the stored one instead of
    rescanning history. Small groups are counted exactly (the sketch keeps
    a list of hashed values until it fills up); large ones within about
    ``1.04 / sqrt(2 ** lg_config_k)`` relative standard error.
    """
    return raw.groupBy(
        trim_spaces("i94port").alias("port_of_entry"), to_int("i94yr").alias("year"), to_int("i94mon").alias("month")
    ).agg(F.hll_sketch_agg(to_bigint("admnum"), lg_config_k).alias("sketch"))


def approx_distinct_travellers_by_port_month(raw: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct travellers (admission numbers) per port and
    file month; every group present gets a row, 0 when it has no valid
    admission number."""
    return traveller_sketches(raw, lg_config_k).select(
        "port_of_entry", "year", "month", F.hll_sketch_estimate("sketch").cast("bigint").alias("travellers")
    )


def heavy_hitter_ports(raw: DataFrame, threshold: float = 0.01) -> DataFrame:
    """Ports holding at least ``threshold`` of all records with a port.

    One pass over the records: per-task partial counts per port are merged
    in a single shuffle, so the counts are exact and only one row per port
    and task crosses the network."""
    counts = raw.where(F.col("i94port").isNotNull()).groupBy(trim_spaces("i94port").alias("port_of_entry")).agg(
        F.count(F.lit(1)).alias("est_records")
    )
    total = counts.agg(F.sum("est_records")).scalar()
    return counts.where(F.col("est_records") >= F.lit(threshold) * total).select("port_of_entry", "est_records")
