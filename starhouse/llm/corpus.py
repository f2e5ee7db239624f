"""Shared steps of the corpus operators: picking columns, samples, scratch
tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starhouse.session import run_dir

# As Spark holds a broadcast table, some 100 MB in each executor at most.
BROADCAST_BYTES = 32_000_000


def column(name: str) -> Column:
    """A column by its exact name, dots and spaces included."""
    return F.col("`" + name.replace("`", "``") + "`")


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as a table in the shared checkpoint folder and read it
    back: later steps start there, whatever executors are lost."""
    path = run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small(table: DataFrame) -> DataFrame:
    """A saved table for a join: broadcast if its values have at most
    ``BROADCAST_BYTES``, else joined by shuffle."""
    sizes = {"string": F.octet_length, "binary": F.octet_length, "array": lambda c: F.size(c) * 8}
    widths = [F.coalesce(sizes.get(f.dataType.typeName(), lambda c: F.lit(8))(column(f.name)), F.lit(0)) for f in table.schema]
    size = table.agg(F.sum(sum(widths, F.lit(0)))).first()[0] or 0
    return F.broadcast(table) if size <= BROADCAST_BYTES else table


def judged(docs: DataFrame, judge, condition: str) -> DataFrame:
    """The rows of ``docs`` for which ``condition`` holds on the result of
    ``judge``, an operator that decides row by row. Each row travels with its
    verdict, in place of its id, so nothing is joined."""
    whole = F.struct(*[column(c).alias(f"c{i}") for i, c in enumerate(docs.columns)])
    verdicts = judge(docs.select(whole.alias("doc_id"), "text")).where(condition)
    return verdicts.select(*[F.col(f"doc_id.c{i}").alias(c) for i, c in enumerate(docs.columns)])


def hash_sample(df: DataFrame, keys: list[Column], rows: int) -> DataFrame:
    """About ``rows`` rows of ``df``, all of them if it has fewer: those
    whose keys hash below a threshold, so the same rows each time."""
    total = df.count()
    if total <= rows:
        return df
    return df.where(F.pmod(F.xxhash64(*keys, F.lit(17)), F.lit(1 << 30)) < F.lit(int((1 << 30) * rows / total)))
