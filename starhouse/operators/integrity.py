"""Data-quality checks returned as DataFrames.

Foreign keys are audited, not enforced. A NULL fact value never equals a
dimension value, so it counts as one orphan value (unlike a SQL foreign key,
which ignores NULL); ``has_null_key`` says when that happened.

All keys of a fact are checked in one scan: the key columns are stacked
into ``(fact_column, value)`` pairs, made distinct (partial aggregation
first, so the shuffle carries at most one row per value and task), and
anti-joined against the stacked dimension keys.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.functions import as_text
from starhouse.operators.transforms import quoted
from starhouse.spec import ForeignKey


class CheckFailed(RuntimeError):
    """Raised when a report has failing rows and the caller asked to fail."""


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def check_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``(table_name, row_count, passed)``: one row per table, passed when it
    has at least one row (duplicates count)."""
    frames = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), F.col("row_count"), (F.col("row_count") > 0).alias("passed")
        )
        for name, df in tables.items()
    ]
    return _union(frames)


def stacked_keys(fact: DataFrame, keys: Sequence[ForeignKey], *more: str) -> DataFrame:
    """``(fact_column, value)`` and ``more`` columns: one row per key of each
    fact row."""
    pairs = F.explode(
        F.array(*[F.struct(F.lit(k.column).alias("fact_column"), as_text(quoted(k.column)).alias("value")) for k in keys])
    ).alias("p")
    return fact.select(pairs, *more).select("p.fact_column", "p.value", *more)


def _stacked_dim_keys(keys: Sequence[ForeignKey], dims: Mapping[str, DataFrame]) -> DataFrame:
    frames = []
    for k in keys:
        frames.append(
            dims[k.dim_table]
            .select(as_text(quoted(k.dim_column)).alias("dim_value"))
            .where(F.col("dim_value").isNotNull())
            .distinct()
            .select(F.lit(k.column).alias("dim_fact_column"), F.lit(k.dim_table).alias("dim_dim_table"), "dim_value")
        )
    return _union(frames)


def _key_table(spark_df: DataFrame, fact_table: str, keys: Sequence[ForeignKey]) -> DataFrame:
    spark = spark_df.sparkSession
    return spark.createDataFrame(
        [(fact_table, k.column, k.dim_table, k.dim_column, i) for i, k in enumerate(keys)],
        "fact_table string, fact_column string, dim_table string, dim_column string, key_order int",
    )


def without_member(values: DataFrame, keys: Sequence[ForeignKey], dims: Mapping[str, DataFrame]) -> DataFrame:
    """Those of ``values`` (``fact_column``, ``value`` and any more columns)
    that no dimension of their key has, with ``dim_table``. NULL is in none.
    Values are compared as text, which is exact for integers and strings."""
    key_dims = values.sparkSession.createDataFrame([(k.column, k.dim_table) for k in keys], "fact_column string, dim_table string")
    same = (
        (F.col("fact_column") == F.col("dim_fact_column"))
        & (F.col("dim_table") == F.col("dim_dim_table"))
        & (F.col("value") == F.col("dim_value"))
    )
    return values.join(F.broadcast(key_dims), "fact_column").join(_stacked_dim_keys(keys, dims), same, "left_anti")


def orphan_values(fact: DataFrame, keys: Sequence[ForeignKey], dims: Mapping[str, DataFrame]) -> DataFrame:
    """``(fact_column, dim_table, orphan_value, fact_rows)``: every fact value
    of each key with no equal dimension value, NULL included, with the number
    of fact rows holding it."""
    counted = stacked_keys(fact, keys).groupBy("fact_column", "value").agg(F.count(F.lit(1)).alias("fact_rows"))
    return without_member(counted, keys, dims).select("fact_column", "dim_table", F.col("value").alias("orphan_value"), "fact_rows")


def check_foreign_keys(
    fact: DataFrame, keys: Sequence[ForeignKey], dims: Mapping[str, DataFrame], fact_table: str = "arrivals"
) -> DataFrame:
    """``(fact_table, fact_column, dim_table, dim_column, orphan_keys,
    has_null_key, passed)``: one row per declared key. Repeated dimension
    values never change the result."""
    orphans = orphan_values(fact, keys, dims)
    per_key = orphans.groupBy("fact_column", "dim_table").agg(
        F.count(F.lit(1)).alias("orphan_keys"), F.bool_or(F.col("orphan_value").isNull()).alias("has_null_key")
    )
    listed = _key_table(fact, fact_table, keys)
    out = listed.join(per_key, ["fact_column", "dim_table"], "left")
    return out.orderBy("key_order").select(
        "fact_table",
        "fact_column",
        "dim_table",
        "dim_column",
        F.coalesce("orphan_keys", F.lit(0)).cast("bigint").alias("orphan_keys"),
        F.coalesce("has_null_key", F.lit(False)).alias("has_null_key"),
        (F.coalesce("orphan_keys", F.lit(0)) == 0).alias("passed"),
    )


def foreign_key_report(
    fact: DataFrame, fact_table: str, keys: Sequence[ForeignKey], dims: Mapping[str, DataFrame]
) -> DataFrame:
    """``(check_name, table_name, subject, observed, passed)``: one row for
    each declared key of the fact."""
    subject = F.create_map(*[F.lit(x) for k in keys for x in (f"{k.column}|{k.dim_table}", k.subject)])
    return check_foreign_keys(fact, keys, dims, fact_table).select(
        F.lit("foreign_key").alias("check_name"),
        F.col("fact_table").alias("table_name"),
        subject[F.concat_ws("|", "fact_column", "dim_table")].alias("subject"),
        F.col("orphan_keys").alias("observed"),
        "passed",
    )


def raise_on_failure(report: DataFrame, what: str = "checks") -> DataFrame:
    """Fail when any row of ``report`` has ``passed = false``; returns the
    report otherwise. This is an action on a small report."""
    failed = report.where(~F.col("passed")).collect()
    if failed:
        raise CheckFailed(f"{len(failed)} {what} failed: {[r.asDict() for r in failed]}")
    return report


def check_keys_unique(dims: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """``(table_name, key_column, row_count, distinct_keys, null_keys,
    duplicate_keys, passed)`` per dimension: passed when every key value is
    held by exactly one row and no key is NULL."""
    frames = []
    for name, (df, key) in dims.items():
        per_key = df.groupBy(quoted(key).alias("k")).agg(F.count(F.lit(1)).alias("n"))
        frames.append(
            per_key.agg(
                F.sum("n").alias("row_count"),
                F.count("k").alias("distinct_keys"),
                F.coalesce(F.sum(F.when(F.col("k").isNull(), F.col("n"))), F.lit(0)).alias("null_keys"),
                F.count_if(F.col("k").isNotNull() & (F.col("n") > 1)).alias("duplicate_keys"),
            ).select(
                F.lit(name).alias("table_name"),
                F.lit(key).alias("key_column"),
                F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count"),
                F.col("distinct_keys").cast("bigint"),
                F.col("null_keys").cast("bigint"),
                F.col("duplicate_keys").cast("bigint"),
                ((F.col("duplicate_keys") == 0) & (F.col("null_keys") == 0)).alias("passed"),
            )
        )
    return _union(frames)
