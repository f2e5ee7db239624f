"""Column functions, all built from Spark SQL expressions (no Python UDFs).

Every function takes and returns a :class:`~pyspark.sql.Column`, so the work
stays inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day zero of SAS date numbers.
SAS_EPOCH = date(1960, 1, 1)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Strip U+0020 spaces from both ends; tabs, non-breaking spaces and
    empty strings are kept as they are."""
    return F.trim(_col(c))


def to_int(c: Column | str) -> Column:
    """32-bit integer by truncation toward zero; NULL for NULL, NaN, text
    that is not a number, and values outside the 32-bit range."""
    return _col(c).try_cast("int")


def to_bigint(c: Column | str) -> Column:
    """64-bit integer by truncation toward zero; NULL for NULL, NaN and
    values outside the 64-bit range."""
    return _col(c).try_cast("bigint")


def to_float(c: Column | str) -> Column:
    """32-bit float; NULL when the value is absent or not a number."""
    return _col(c).try_cast("float")


def region_code(c: Column | str) -> Column:
    """Characters 4 and 5 (1-based) of an ISO region such as ``US-CA``.

    Positional: ``US-U-A`` gives ``U-`` and ``US`` gives an empty string.
    """
    return F.substring(_col(c), 4, 2)


def parse_date(c: Column | str, pattern: str) -> Column:
    """Date parsed with a datetime pattern; NULL when it does not parse."""
    return F.try_to_date(_col(c), pattern)


def sas_days_to_date(c: Column | str) -> Column:
    """1960-01-01 plus a day number truncated toward zero; NULL for NULL,
    NaN and day numbers outside the 32-bit range."""
    return F.date_add(F.lit(SAS_EPOCH), to_int(c))


def utc_midnight(d: Column | str) -> Column:
    """Timestamp at midnight UTC of a date, independent of the session time
    zone."""
    return F.timestamp_seconds(F.unix_date(_col(d)).cast("bigint") * F.lit(86400))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, independent of the session time
    zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / F.lit(86400)).cast("int"))


def as_text(c: Column | str) -> Column:
    """Value rendered as a string; integers in plain decimal."""
    return _col(c).cast("string")


def row_hashes(names: Sequence[str]) -> list[Column]:
    """Two 64-bit hashes of the named columns together, ``hash1`` and
    ``hash2``, which tell rows apart as their values do (NULLs equal, NaNs
    equal)."""
    columns = [F.col("`" + n.replace("`", "``") + "`") for n in names]
    # A hash skips NULLs, so where they are is hashed as well.
    missing = F.concat(*[F.isnull(c).cast("int").cast("string") for c in columns])
    return [F.xxhash64(missing, *columns).alias("hash1"), F.xxhash64(F.lit(1), *reversed(columns), missing).alias("hash2")]


def share(part: Column | str, whole: Column | str) -> Column:
    """``part / whole`` as a double; NULL when ``whole`` is 0 or NULL."""
    return F.try_divide(_col(part).cast("double"), _col(whole).cast("double"))
