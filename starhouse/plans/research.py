"""Counts for readers outside, in which nobody can be singled out."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.functions import to_bigint
from starhouse.operators.joins import semi_join_conform
from starhouse.operators.transforms import trim_strings
from starhouse.plans.model import FACT, arrival_values
from starhouse.sources.releases import extended, read_runs, release, write_run

CELL = ["origin_country", "state", "year", "month", "visa_category", "gender"]
# What each level withholds besides what the levels before it do.
WITHHELD = [[], ["gender"], ["visa_category"], ["year", "month"], ["state"]]


def countable_records(records: DataFrame, dims: Mapping[str, DataFrame]) -> DataFrame:
    """Typed records with a known state and countries and a valid admission
    number, reduced to their cell, record id and traveller."""
    df = trim_strings(records).select(F.col("cicid"), to_bigint("admnum").alias("traveller"), *arrival_values())
    for key in FACT.conform:
        df = semi_join_conform(df, key.column, dims[key.dim_table], key.dim_column)
    return df.where("traveller is not null").select("cicid", "traveller", *CELL).distinct()


def publish_research_counts(records: DataFrame, path: str, at_least: int = 10) -> None:
    """Publish at ``path`` how many records and travellers each cell holds, for
    cells of ``at_least`` travellers.

    The records of smaller cells go on to the next level, which tells less about
    them and so has larger cells; what is too small even at the last level is not
    published. NULL is a value like any other. Every level reads ``records``
    anew, so save them if they are costly. Readers see the counts of all levels at
    once, in place of the old ones.
    """
    spark, kept, rest, table = records.sparkSession, CELL, records, None
    for level, withheld in enumerate(WITHHELD, 1):
        kept = [c for c in kept if c not in withheld]
        cells = rest.groupBy(*kept).agg(F.count_distinct("cicid").alias("arrivals"), F.count_distinct("traveller").alias("travellers"))
        told = [F.col(c) if c in kept else F.lit(None).cast(records.schema[c].dataType).alias(c) for c in CELL]
        run = write_run(cells.where(F.col("travellers") >= at_least).select(F.lit(level).alias("level"), *told, "arrivals", "travellers"), path)
        table = extended(table, run) if table else run
        done = read_runs(spark, run).select(*[F.col(c).alias(f"done_{c}") for c in kept])
        rest = rest.join(done, reduce(and_, [F.col(c).eqNullSafe(F.col(f"done_{c}")) for c in kept]), "left_anti")
    release(spark, [table])
