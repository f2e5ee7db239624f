"""Key joins between facts and dimensions.

All joins are single-column equi-joins with plain ``=``, so NULL never
matches. Only the key column of a dimension is shipped. Whether it is
broadcast is left to Spark, which compares its size in bytes with
``spark.sql.autoBroadcastJoinThreshold``, again at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.operators.transforms import quoted


def dimension_keys(dim: DataFrame, dim_column: str, alias: str = "__key") -> DataFrame:
    """The non-NULL key values of a dimension column, one column named
    ``alias``; repeated keys are harmless for semi and anti joins."""
    return dim.select(quoted(dim_column).alias(alias)).where(F.col(alias).isNotNull())


def semi_join_conform(fact: DataFrame, column: str, dim: DataFrame, dim_column: str) -> DataFrame:
    """Fact rows whose ``column`` equals some ``dim_column`` value. Adds no
    columns and never multiplies rows, even when dimension keys repeat."""
    keys = dimension_keys(dim, dim_column)
    return fact.join(keys, quoted(column) == F.col("__key"), "left_semi")


def semi_join_multi_role(fact: DataFrame, columns: list[str], dim: DataFrame, dim_column: str) -> DataFrame:
    """Check several fact columns (for example residence and citizenship)
    against one dimension; a row is kept only when every column matches."""
    keys = dimension_keys(dim, dim_column)
    out = fact
    for i, c in enumerate(columns):
        role = keys.select(F.col("__key").alias(f"__key{i}"))
        out = out.join(role, quoted(c) == F.col(f"__key{i}"), "left_semi")
    return out


def anti_join_rows(fact: DataFrame, column: str, dim: DataFrame, dim_column: str) -> DataFrame:
    """Fact rows whose ``column`` equals no ``dim_column`` value; a NULL
    fact value is always kept."""
    keys = dimension_keys(dim, dim_column)
    return fact.join(keys, quoted(column) == F.col("__key"), "left_anti")


def anti_join_orphans(fact: DataFrame, column: str, dim: DataFrame, dim_column: str) -> DataFrame:
    """Distinct fact values missing from the dimension, NULL included."""
    values = fact.select(quoted(column)).distinct()
    return anti_join_rows(values, column, dim, dim_column)
