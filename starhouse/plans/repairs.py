"""Suggestions for codes that no dimension knows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starhouse.functions import as_text
from starhouse.operators.integrity import orphan_values
from starhouse.operators.transforms import quoted
from starhouse.spec import ForeignKey


def comparable(text: Column) -> Column:
    """Lower case, without white space of any kind at the ends."""
    return F.lower(F.regexp_replace(text, r"(?U)^\s+|\s+$", ""))


def shortened(text: Column) -> Column:
    """The text, and the text without each one of its characters. Two texts
    that are one edit apart always share an entry."""
    without = F.transform(F.sequence(F.lit(1), F.length(text)), lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))
    return F.when(text == "", F.array(text)).otherwise(F.array_distinct(F.concat(F.array(text), without)))


def suggest_code_repairs(fact: DataFrame, keys: Sequence[ForeignKey], dims: Mapping[str, DataFrame]) -> DataFrame:
    """``(fact_column, unknown_value, records, edits, candidates, suggestion)``
    for every value of the key columns that its dimension doesn't have.

    Values are compared without case and outer white space. ``edits`` is 0 or 1,
    the fewest characters to insert, delete or replace that lead to a member, or
    NULL if there is none so near. ``candidates`` counts the members reached that
    way, and ``suggestion`` is the member if there is only one. Values and members
    meet through their shortened forms, so no value is compared with all members.
    """
    unknown = orphan_values(fact, keys, dims).where("orphan_value is not null")
    unknown = unknown.select("fact_column", F.col("orphan_value").alias("unknown_value"), F.col("fact_rows").alias("records"))
    members = reduce(DataFrame.unionByName, [
        dims[k.dim_table].select(F.lit(k.column).alias("column"), as_text(quoted(k.dim_column)).alias("member")).where("member is not null").distinct()
        for k in keys
    ])
    members = members.withColumn("text", comparable(F.col("member")))
    longest = members.agg(F.max(F.length("text"))).first()[0] or 0
    # No edit makes up for two characters more.
    near = unknown.withColumn("value", comparable(F.col("unknown_value"))).where(F.length("value") <= longest + 1)
    near = near.select("fact_column", "unknown_value", "value", F.explode(shortened(F.col("value"))).alias("short"))
    near = near.join(
        members.select("column", "member", "text", F.explode(shortened(F.col("text"))).alias("member_short")),
        (F.col("fact_column") == F.col("column")) & (F.col("short") == F.col("member_short")),
    )
    near = near.select("fact_column", "unknown_value", "member", F.levenshtein("value", "text", 1).alias("edits")).where("edits >= 0")
    counted = near.groupBy("fact_column", "unknown_value", "edits").agg(
        F.count_distinct("member").alias("candidates"), F.min("member").alias("member")
    )
    best = counted.groupBy(F.col("fact_column").alias("column"), F.col("unknown_value").alias("value")).agg(
        F.min(F.struct("edits", "candidates", "member")).alias("best")
    )
    found = unknown.join(best, (F.col("fact_column") == F.col("column")) & (F.col("unknown_value") == F.col("value")), "left")
    return found.select(
        "fact_column", "unknown_value", "records", F.col("best.edits").alias("edits"),
        F.coalesce("best.candidates", F.lit(0)).cast("long").alias("candidates"),
        F.when(F.col("best.candidates") == 1, F.col("best.member")).alias("suggestion"),
    )
