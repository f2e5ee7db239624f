"""Row and column shaping: projection, renaming, cleansing, deduplication,
counting and previews. All are ``DataFrame -> DataFrame`` (or a lazy
aggregate) so they chain with ``df.transform``."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from starhouse.functions import trim_spaces


def quoted(name: str) -> Column:
    """Column by exact name, even with spaces, dots or hyphens."""
    return F.col("`" + name.replace("`", "``") + "`")


def project(df: DataFrame, items: Sequence[str | Column] = ()) -> DataFrame:
    """Keep, reorder or compute columns.

    An empty list or ``["*"]`` keeps every column. A string that names a
    column of ``df`` selects it; any other string is a Spark SQL expression
    (``"cicid AS cic_id"``, ``"date_add(a, b) AS d"``), so calls with several
    arguments work. The same source column may appear more than once.
    """
    items = list(items)
    if not items or items == ["*"]:
        return df.select("*")
    present = set(df.columns)
    cols = []
    for item in items:
        if isinstance(item, Column):
            cols.append(item)
        elif item in present:
            cols.append(quoted(item))
        else:
            cols.append(F.expr(item))
    return df.select(*cols)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename headers such as ``Median Age`` to ``Median_Age``; case kept."""
    return df.withColumnsRenamed(dict(mapping))


def underscore_names(names: Sequence[str]) -> dict[str, str]:
    """Mapping from headers with spaces or hyphens to underscore names."""
    return {n: n.replace(" ", "_").replace("-", "_") for n in names if (" " in n or "-" in n)}


def derive_columns(df: DataFrame, mapping: Mapping[str, Column]) -> DataFrame:
    """Replace or append columns in one projection."""
    return df.withColumns(dict(mapping))


def drop_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    return df.drop(*names)


def filter_equals(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose ``column`` equals ``value`` exactly (case-sensitive);
    NULL never matches."""
    return df.where(quoted(column) == F.lit(value))


def trim_strings(df: DataFrame) -> DataFrame:
    """Strip spaces from both ends of every string column (spaces only; an
    empty string stays an empty string)."""
    mapping = {f.name: trim_spaces(quoted(f.name)) for f in df.schema.fields if isinstance(f.dataType, StringType)}
    return df.withColumns(mapping) if mapping else df


def dedup_rows(df: DataFrame) -> DataFrame:
    """Remove rows equal in every column (NULLs equal, NaNs equal).

    Partial aggregation collapses copies before the shuffle; rows are hashed
    on all columns, so a hot value in one column does not skew the shuffle.
    """
    return df.dropDuplicates()


def cleanse(df: DataFrame) -> DataFrame:
    """Standard cleanse of every table: trim strings, then drop duplicate
    rows."""
    return df.transform(trim_strings).transform(dedup_rows)


def distinct_keys(df: DataFrame, column: str) -> DataFrame:
    return df.select(quoted(column)).distinct()


def count_rows(df: DataFrame) -> DataFrame:
    """One-row DataFrame ``(row_count)``; duplicates count."""
    return df.agg(F.count(F.lit(1)).alias("row_count"))


def preview_rows(df: DataFrame, n: int = 5, order_by: Sequence[str] | None = None) -> DataFrame:
    """A few rows for a quick look. With ``order_by`` the rows are the first
    ``n`` in that ascending order with NULLs first (then the remaining
    columns in schema order, so the choice is repeatable); without it they
    are arbitrary. The sort is a top-k, not a full sort."""
    if order_by is None:
        return df.limit(n)
    keys = list(order_by) + [c for c in df.columns if c not in order_by]
    return df.orderBy(*[quoted(c).asc_nulls_first() for c in keys]).limit(n)
