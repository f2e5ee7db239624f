"""Audits of a growing fact that read only what each load has added.

A load leaves a summary: how many rows it added, and which values they hold in
the fact's key columns. Summaries of all loads together say what an audit of the
whole fact would find after any of them, since rows are only added: the row count
is a running sum, and an orphan value counts from the load that first brings it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starhouse.operators.integrity import stacked_keys, without_member
from starhouse.sources.releases import RUN, SEPARATOR, Run, append, partition_key, published, read_published, read_runs
from starhouse.spec import ForeignKey


def load_summary(added: DataFrame, keys: Sequence[ForeignKey], *load: str) -> DataFrame:
    """``(load columns, fact_column, value, rows)`` of fact rows by the load
    that has added them."""
    return stacked_keys(added, keys, *load).groupBy(*load, "fact_column", "value").agg(F.count(F.lit(1)).alias("rows"))


def audit_after_each_load(
    summary: DataFrame, loads: DataFrame, keys: Sequence[ForeignKey], dims: Mapping[str, DataFrame], fact_table: str
) -> DataFrame:
    """``(load, check_name, table_name, subject, observed, passed)``: what an
    audit of the fact reports after each of ``loads`` (one column, ``load``), in
    their order. A load without a summary has added nothing and repeats the
    numbers before it."""
    first = keys[0].column
    rows = summary.where(F.col("fact_column") == first).groupBy("load").agg(F.sum("rows").alias("change")).withColumn("subject", F.lit(None).cast("string"))
    # From here on one row per value, then one per load and key.
    since = summary.groupBy("fact_column", "value").agg(F.min("load").alias("load"))
    subject = F.coalesce(*[F.when((F.col("fact_column") == k.column) & (F.col("dim_table") == k.dim_table), F.lit(k.subject)) for k in keys])
    orphans = without_member(since, keys, dims).groupBy("load", subject.alias("subject")).agg(F.count(F.lit(1)).alias("change"))
    subjects = F.explode(F.array(F.lit(None).cast("string"), *[F.lit(k.subject) for k in keys])).alias("subject")
    listed = loads.distinct().select("load", subjects, F.lit(0).cast("long").alias("change"))
    changes = reduce(DataFrame.unionByName, [listed, rows, orphans]).groupBy("load", "subject").agg(F.sum("change").alias("change"))
    observed = F.sum("change").over(Window.partitionBy("subject").orderBy("load"))
    counted = F.col("subject").isNull()
    return changes.withColumn("observed", observed).select(
        "load", F.when(counted, "row_count").otherwise("foreign_key").alias("check_name"), F.lit(fact_table).alias("table_name"), "subject",
        "observed", F.when(counted, F.col("observed") > 0).otherwise(F.col("observed") == 0).alias("passed"),
    )


def audit_new_files(
    spark: SparkSession, fact_path: str, keys: Sequence[ForeignKey], dims: Mapping[str, DataFrame]
) -> DataFrame:
    """Audit a published fact, reading only the runs that have joined it since
    the last audit; returns ``(check_name, table_name, subject, observed,
    passed)``, equal to an audit of the whole fact.

    Summaries are kept by run and partition in the table ``<fact>_audit``, so
    partitions that a backfill or compaction has replaced no longer count.
    Auditing an unchanged fact again reads no fact rows and writes nothing.
    """
    log_path, fact = f"{fact_path}_audit", published(spark, fact_path)
    known = {r.run for r in read_published(spark, log_path).select("run").distinct().collect()} if published(spark, log_path) else set()
    new = tuple(Run(r.name) for r in fact.runs if r.name not in known)
    if new:
        added = read_runs(spark, replace(fact, runs=new), F.col(RUN).alias("run"), partition_key(fact.partition_by).alias("part"))
        append(load_summary(added, keys, "run", "part"), log_path)
    replaced = [r.name + SEPARATOR + part for r in fact.runs for part in r.replaced]
    live = read_published(spark, log_path).where(F.col("run").isin([r.name for r in fact.runs]))
    live = live.where(~F.concat_ws(SEPARATOR, "run", "part").isin(replaced)) if replaced else live
    now = spark.range(1).select(F.lit("now").alias("load"))
    return audit_after_each_load(live.withColumn("load", F.lit("now")), now, keys, dims, fact.name).drop("load")
