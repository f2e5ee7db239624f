"""Reporting marts over the arrivals fact and its dimensions.

Every function takes DataFrames and returns a lazy DataFrame. The pattern
throughout: aggregate the fact first (partial aggregation on each task, one
shuffle of partial counts), then attach labels from small dimensions, so a
join never runs over fact rows when it can run over groups. Lookups that
may hold several labels per code are reduced to one label per code (the
smallest in binary order) before they are joined, so labels never multiply
counts; the flagship is the exception, by definition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starhouse.functions import share


def _n() -> F.Column:
    return F.count(F.lit(1))


def label_per_code(dim: DataFrame, code: str, label: str, code_alias: str | None = None) -> DataFrame:
    """One row per code with its smallest label, so a join cannot multiply."""
    return dim.groupBy(F.col(code).alias(code_alias or code)).agg(F.min(label).alias(label))


# ------------------------------------------------------------ dashboard
def arrivals_by_state_visa_month(fact: DataFrame, states: DataFrame, visa: DataFrame) -> DataFrame:
    """Valid arrivals per destination state name, visa label, year and month.

    Each fact row pairs with every states row of its code (inner) and every
    visa row of its category (left, NULL label when none). Counts are first
    taken per (state, visa_category, year, month), so the label joins run
    over groups; a repeated dimension code still repeats the group's count.
    """
    grouped = fact.groupBy("state", "visa_category", "year", "month").agg(_n().alias("arrivals"))
    st = states.select("state_code", "state_name")
    vi = visa.select("code", "visa")
    joined = grouped.join(st, grouped.state == st.state_code, "inner").join(vi, grouped.visa_category == vi.code, "left")
    return joined.groupBy("state_name", "visa", "year", "month").agg(F.sum("arrivals").cast("bigint").alias("arrivals"))


def arrivals_by_port_month(fact: DataFrame, ports: DataFrame) -> DataFrame:
    """Monthly traffic per port with its city label; ports missing from the
    ports dimension keep a NULL label."""
    grouped = fact.groupBy("port_of_entry", "year", "month").agg(_n().alias("arrivals"))
    labels = label_per_code(ports, "code", "city_name", "port_code")
    out = grouped.join(labels, grouped.port_of_entry == labels.port_code, "left")
    return out.select("port_of_entry", "city_name", "year", "month", "arrivals")


def top_ports_by_arrivals(fact: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` busiest ports; share is over all fact rows, NULL ports
    included. The ranking runs over one row per port."""
    per_port = _with_grand_total(fact.groupBy("port_of_entry").agg(_n().alias("arrivals")), "arrivals")
    order = [F.col("arrivals").desc(), F.col("port_of_entry").asc()]
    top = per_port.where(F.col("port_of_entry").isNotNull()).orderBy(*order).limit(n)
    rank = F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank")
    return top.select(rank, "port_of_entry", "arrivals", share("arrivals", "__total").alias("share"))


def _with_grand_total(grouped: DataFrame, count_col: str) -> DataFrame:
    """Adds the sum over all groups, from the groups themselves (one row per
    port or country), so the fact is read once."""
    return grouped.withColumn("__total", F.sum(count_col).over(Window.partitionBy()))


def arrivals_by_residence_country(fact: DataFrame, countries: DataFrame) -> DataFrame:
    """Arrivals per country of residence, its name and share of all
    arrivals."""
    grouped = _with_grand_total(fact.groupBy("origin_country").agg(_n().alias("arrivals")), "arrivals")
    names = label_per_code(countries, "country_code", "country_name")
    out = grouped.join(names, grouped.origin_country == names.country_code, "left")
    return out.select("origin_country", "country_name", "arrivals", share("arrivals", "__total").alias("share"))


def citizenship_residence_matrix(fact: DataFrame) -> DataFrame:
    """Arrivals per (citizenship, residence) pair; same_country flags
    travellers living in their own country."""
    return fact.groupBy("cit_country", "origin_country").agg(_n().alias("arrivals")).select(
        "cit_country", "origin_country", (F.col("cit_country") == F.col("origin_country")).alias("same_country"), "arrivals"
    )


def arrivals_by_citizenship_gender_month(fact: DataFrame, countries: DataFrame) -> DataFrame:
    """Arrivals per citizenship country, gender and month, with the
    country's name."""
    grouped = fact.groupBy("cit_country", "gender", "year", "month").agg(_n().alias("arrivals"))
    names = label_per_code(countries, "country_code", "country_name")
    out = grouped.join(names, grouped.cit_country == names.country_code, "left")
    return out.select("cit_country", "country_name", "gender", "year", "month", "arrivals")


def age_band(age: F.Column) -> F.Column:
    """Lower bound of the ten-year band (0, 10, ..., 90); 100 for 100 and
    over; NULL for negative or missing ages."""
    return F.when(age.isNull() | (age < 0), F.lit(None).cast("int")).when(age >= 100, F.lit(100)).otherwise(
        (F.floor(age / 10) * 10).cast("int")
    )


def arrivals_by_age_band_gender(fact: DataFrame) -> DataFrame:
    return fact.groupBy(age_band(F.col("age")).alias("age_band"), "gender").agg(_n().alias("arrivals"))


def _trips(fact: DataFrame) -> DataFrame:
    stay = F.datediff("departure_date", "arrival_date")
    return fact.where(
        F.col("arrival_date").isNotNull() & F.col("departure_date").isNotNull() & (F.col("departure_date") >= F.col("arrival_date"))
    ).withColumn("stay", stay)


def stay_length_by_visa(fact: DataFrame) -> DataFrame:
    """Completed stays (departure on or after arrival) per visa category."""
    return _trips(fact).groupBy("visa_category").agg(
        _n().alias("trips"),
        F.avg("stay").alias("avg_stay_days"),
        F.min("stay").cast("int").alias("min_stay_days"),
        F.max("stay").cast("int").alias("max_stay_days"),
    )


def approx_stay_quantiles_by_visa(fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of completed stays per
    visa category, from a mergeable quantile sketch per group (rank error
    about ``1 / accuracy``)."""
    q = F.percentile_approx("stay", [0.5, 0.9, 0.99], accuracy)
    return (
        _trips(fact)
        .groupBy("visa_category")
        .agg(_n().alias("trips"), q.alias("q"))
        .select(
            "visa_category",
            "trips",
            F.col("q")[0].cast("double").alias("p50_days"),
            F.col("q")[1].cast("double").alias("p90_days"),
            F.col("q")[2].cast("double").alias("p99_days"),
        )
    )


def open_stays_by_port(fact: DataFrame) -> DataFrame:
    """Arrivals without a recorded departure per port and month."""
    return (
        fact.groupBy("port_of_entry", "year", "month")
        .agg(_n().alias("arrivals"), F.count_if(F.col("departure_date").isNull()).alias("open_stays"))
        .select("port_of_entry", "year", "month", "arrivals", "open_stays", share("open_stays", "arrivals").alias("open_share"))
    )


def visa_category_mix_by_port(fact: DataFrame, categories=(1, 2, 3)) -> DataFrame:
    """One column per visa category per port, by conditional counting in a
    single aggregation (no value discovery pass, unlike ``pivot``)."""
    v = F.col("visa_category")
    aggs = [F.count_if(v == c).alias(f"visa_{c}") for c in categories]
    aggs.append(F.count_if(v.isNull() | ~v.isin(*categories)).alias("visa_other"))
    out = fact.groupBy("port_of_entry").agg(*aggs)
    total = sum((F.col(f"visa_{c}") for c in categories), F.col("visa_other"))
    return out.withColumn("total", total)


def daily_port_arrivals_rolling_7d(fact: DataFrame) -> DataFrame:
    """Daily arrivals per port with the trailing seven-day total (days
    without arrivals count zero). The window runs over one row per port
    and day, ordered by day number, with a range frame of six days."""
    daily = (
        fact.where(F.col("port_of_entry").isNotNull() & F.col("arrival_date").isNotNull())
        .groupBy("port_of_entry", "arrival_date")
        .agg(_n().alias("arrivals"))
    )
    w = Window.partitionBy("port_of_entry").orderBy(F.unix_date("arrival_date")).rangeBetween(-6, 0)
    return daily.withColumn("arrivals_7d", F.sum("arrivals").over(w).cast("bigint"))


def monthly_state_arrivals_change(fact: DataFrame) -> DataFrame:
    """Month-over-month change per state: each month's count beside that of
    the calendar month before, if the state has one."""
    number = F.col("year") * 12 + F.col("month")
    month_before = Window.partitionBy("state").orderBy(number).rangeBetween(-1, -1)
    monthly = fact.where(F.col("year").isNotNull() & F.col("month").isNotNull()).groupBy("state", "year", "month").agg(_n().alias("arrivals"))
    change = F.lit(100.0) * (F.col("arrivals") - F.col("prev_arrivals")) / F.col("prev_arrivals")
    return monthly.withColumn("prev_arrivals", F.sum("arrivals").over(month_before)).withColumn("change_pct", change)


def port_rank_within_state(fact: DataFrame) -> DataFrame:
    """Ports per destination state ranked by arrivals (ties share a rank,
    the next rank is skipped), with each port's share of the state."""
    grouped = fact.where(F.col("port_of_entry").isNotNull()).groupBy("state", "port_of_entry").agg(_n().alias("arrivals"))
    by_state = Window.partitionBy("state")
    return grouped.select(
        "state",
        "port_of_entry",
        "arrivals",
        F.rank().over(by_state.orderBy(F.col("arrivals").desc())).cast("int").alias("port_rank"),
        share("arrivals", F.sum("arrivals").over(by_state)).alias("state_share"),
    )


def age_birth_year_mismatch(fact: DataFrame) -> DataFrame:
    """Fact rows whose age disagrees with year minus birth year by more
    than one year."""
    diff = F.col("year") - F.col("birth_year") - F.col("age")
    return fact.where(
        F.col("age").isNotNull() & F.col("birth_year").isNotNull() & F.col("year").isNotNull() & (F.abs(diff) > 1)
    ).withColumn("difference", diff.cast("int"))


def departure_before_arrival_check(fact: DataFrame) -> DataFrame:
    """Fact rows whose departure date is before their arrival date."""
    return fact.where(
        F.col("arrival_date").isNotNull() & F.col("departure_date").isNotNull() & (F.col("departure_date") < F.col("arrival_date"))
    ).withColumn("days_early", F.datediff("arrival_date", "departure_date").cast("int"))


def sample_rows(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Bernoulli sample: each row is kept with probability ``fraction``,
    decided by a 64-bit hash of the seed and the row's values, so the same
    rows and seed give the same sample however the data is partitioned."""
    h = F.xxhash64(F.lit(seed), *[F.col(f"`{c}`") for c in df.columns])
    u = (h.bitwiseAND(F.lit((1 << 53) - 1))).cast("double") / F.lit(float(1 << 53))
    return df.where(u < F.lit(fraction))


def sample_arrivals_by_state(fact: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """One-percent sample of the fact; the draw is independent per row, so
    each state is sampled at the same rate."""
    return sample_rows(fact, fraction, seed)


def arrivals_per_resident_by_state(fact: DataFrame, population: DataFrame) -> DataFrame:
    """Arrivals per state against its resident population per thousand."""
    per_state = fact.groupBy("state").agg(_n().alias("arrivals"))
    pop = population.select(F.col("State_Code").alias("__sc"), F.col("total_population"))
    out = per_state.join(pop, per_state.state == pop.__sc, "left")
    return out.select(
        "state",
        "arrivals",
        F.col("total_population").cast("bigint"),
        F.try_divide(F.lit(1000.0) * F.col("arrivals"), F.col("total_population").cast("double")).alias("arrivals_per_1000"),
    )


def unused_dimension_members(fact: DataFrame, dims: dict[str, tuple[DataFrame, str, list[str]]]) -> DataFrame:
    """Dimension key values no fact row references. ``dims`` maps a
    dimension name to ``(table, key column, fact columns referring to it)``.
    The fact is scanned once: its key columns are stacked into
    ``(dim_table, value)`` pairs and made distinct."""
    pairs = [F.struct(F.lit(name).alias("dim_table"), F.col(c).cast("string").alias("value")) for name, (_, _, cols) in dims.items() for c in cols]
    used = fact.select(F.explode(F.array(*pairs)).alias("p")).select("p.dim_table", "p.value").distinct()
    members = None
    for name, (df, key, _) in dims.items():
        m = df.select(F.lit(name).alias("dim_table"), F.col(key).cast("string").alias("member")).distinct()
        members = m if members is None else members.unionByName(m)
    cond = (members.dim_table == used.dim_table) & (members.member == used.value)
    return members.join(used, cond, "left_anti")
