"""Who is in the country when, from arrival and departure days."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def visitors_present_by_state_day(stays: DataFrame, first: date, last: date) -> DataFrame:
    """``(state, day, present, open_stays)`` for every state among the stays
    and every day from ``first`` to ``last``.

    A stay is present from its arrival day to the day before its departure. One
    without a departure counts as open from its arrival on, and one without an
    arrival, or whose departure isn't after it, counts nowhere. Stays are never
    expanded into days: an arrival adds one and a departure takes it away again,
    and the sum of both up to a day is who is there.
    """
    start, end = F.lit(first), F.lit(last + timedelta(days=1))
    day = lambda c: F.greatest(F.least(c, end), start)  # days outside count at the border
    arrival, departure = F.col("arrival_date"), F.col("departure_date")
    there = F.coalesce(departure > arrival, F.lit(False)).cast("int")
    opened = (arrival.isNotNull() & departure.isNull()).cast("int")
    change = lambda at, present, open_stays: F.struct(at.alias("day"), present.alias("present"), open_stays.alias("open_stays"))
    changes = F.array(change(F.coalesce(day(arrival), start), there, opened), change(F.coalesce(day(departure), start), -there, F.lit(0)))
    daily = stays.select("state", F.explode(changes).alias("c")).groupBy("state", "c.day").agg(
        F.sum("c.present").alias("present"), F.sum("c.open_stays").alias("open_stays")
    )
    # At most one entry a day from here on.
    by_day = daily.groupBy("state").agg(F.map_from_entries(F.collect_list(F.struct("day", F.struct("present", "open_stays")))).alias("by_day"))
    days = by_day.select("state", "by_day", F.explode(F.sequence(start, F.lit(last))).alias("day"))
    so_far = Window.partitionBy("state").orderBy("day")
    total = lambda c: F.sum(F.coalesce(F.try_element_at("by_day", F.col("day"))[c], F.lit(0))).over(so_far).alias(c)
    return days.select("state", "day", total("present"), total("open_stays"))


def person_days_present(stays: DataFrame, first: date, last: date) -> DataFrame:
    """``(person_id, days_present, longest_run, open_stays)`` from stays given
    as ``(person_id, cicid, arrival_date, departure_date)``.

    A person is present from the arrival day of a stay to the day before its
    departure; days that several stays cover count once, and only those from
    ``first`` to ``last`` count. A stay that begins on the day another one ends
    continues its run. Stays without a departure add no days; their record ids
    are counted. Every person has a row, also one without any day.

    Stays are first summed to changes per person and day, so however many stays
    a person has, no more rows than days come together in a window.
    """
    start, end = F.lit(first), F.lit(last + timedelta(days=1))
    day = lambda c: F.greatest(F.least(c, end), start)  # days outside count at the border
    arrival, departure = F.col("arrival_date"), F.col("departure_date")
    there = F.coalesce(departure > arrival, F.lit(False))
    opened = F.when(arrival.isNotNull() & departure.isNull(), F.col("cicid"))
    change = lambda at, by, open_id: F.struct(F.when(there, day(at)).otherwise(start).alias("day"), by.alias("by"), open_id.alias("open_id"))
    changes = F.array(change(arrival, there.cast("int"), opened), change(departure, -there.cast("int"), F.lit(None).cast("double")))
    daily = stays.select("person_id", F.explode(changes).alias("c")).groupBy("person_id", "c.day").agg(
        F.sum("c.by").alias("by"), F.count_distinct("c.open_id").alias("open_stays")
    )
    days = Window.partitionBy("person_id").orderBy("day")
    spans = daily.select("person_id", "open_stays", "day", F.lead("day").over(days).alias("until"), F.sum("by").over(days).alias("present"))
    runs = spans.withColumn("run", F.count_if(F.col("present") == 0).over(days))
    length = F.when(F.col("present") > 0, F.datediff("until", "day")).otherwise(0)
    per_run = runs.groupBy("person_id", "run").agg(F.sum(length).alias("days"), F.sum("open_stays").alias("open_stays"))
    return per_run.groupBy("person_id").agg(
        F.sum("days").alias("days_present"), F.max("days").alias("longest_run"), F.sum("open_stays").alias("open_stays")
    )
