"""Immutable table definitions.

A :class:`TableSpec` says where a table comes from, how its rows are shaped
and where and how it is published. The builder in
:mod:`starhouse.plans.build` interprets specs; specs know nothing about
Spark sessions or paths of a particular deployment: source and target
locations are bound at build time through :class:`Layout`.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

Step = Callable[[DataFrame], DataFrame]

FORMATS_IN = ("csv", "parquet", "text_split")
FORMATS_OUT = ("parquet", "text")


@dataclass(frozen=True)
class Source:
    """How a source is read.

    ``format`` is ``csv``, ``parquet`` or ``text_split`` (lines split at the
    first ``len(schema) - 1`` delimiters, so the last column keeps the rest
    of the line). ``schema`` is the declared source schema; ``None`` asks for
    inference (CSV only). ``rename`` maps physical column names to the
    logical source names the table spec expects.
    """

    format: str
    schema: StructType | None = None
    options: Mapping[str, str] = field(default_factory=dict)
    rename: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.format not in FORMATS_IN:
            raise ValueError(f"unknown source format {self.format!r}; expected one of {FORMATS_IN}")
        if self.format == "text_split" and self.schema is None:
            raise ValueError("text_split sources need a declared schema")


@dataclass(frozen=True)
class Output:
    """How a table is published: ``parquet``, or ``text``, delimited by
    ``sep`` with a header."""

    format: str
    sep: str = ","

    def __post_init__(self) -> None:
        if self.format not in FORMATS_OUT:
            raise ValueError(f"unknown output format {self.format!r}; expected one of {FORMATS_OUT}")


PARQUET = Output("parquet")


@dataclass(frozen=True)
class ForeignKey:
    """One fact column that refers to one dimension column."""

    column: str
    dim_table: str
    dim_column: str

    @property
    def subject(self) -> str:
        return f"{self.column}->{self.dim_table}.{self.dim_column}"


@dataclass(frozen=True)
class TableSpec:
    """A warehouse table.

    Build order: read, ``select`` (names, SQL expressions or Columns; empty
    keeps all), trim strings, ``steps`` (filters and derived columns),
    ``conform`` (semi joins against published dimensions), deduplicate whole
    rows, write. A step may change what a row stands for, by grouping for
    example. ``audit`` keys are only checked after the load; they may differ
    from the ``conform`` keys.

    ``schema`` picks and orders the published columns; without one there are
    those that the steps leave. The table is published under its name in the
    first of ``outputs``, and under ``<name>.<format>`` in each further one.
    """

    name: str
    kind: str
    source_name: str
    select: Sequence[str | Column] = ()
    steps: Sequence[Step] = ()
    conform: Sequence[ForeignKey] = ()
    audit: Sequence[ForeignKey] = ()
    partition_by: Sequence[str] = ()
    schema: StructType | None = None
    trim: bool = True
    dedup: bool = True
    outputs: Sequence[Output] = (PARQUET,)

    def __post_init__(self) -> None:
        if self.kind not in ("dimension", "fact"):
            raise ValueError(f"kind must be 'dimension' or 'fact', not {self.kind!r}")
        if not self.outputs or len({o.format for o in self.outputs}) < len(self.outputs):
            raise ValueError(f"{self.name} needs one or more outputs of different formats")
        if self.schema is not None:
            names = [f.name for f in self.schema.fields]
            missing = [c for c in self.partition_by if c not in names]
            if missing:
                raise ValueError(f"partition columns {missing} are not in the schema of {self.name}")

    @property
    def columns(self) -> list[str]:
        """Published column order: data columns, then partition columns."""
        if self.schema is None:
            raise ValueError(f"{self.name} has no declared schema")
        names = [f.name for f in self.schema.fields]
        return [c for c in names if c not in self.partition_by] + list(self.partition_by)


@dataclass(frozen=True)
class Layout:
    """Binds logical names to locations.

    ``sources`` maps a source name to ``(path, Source)``; tables are
    published under ``warehouse`` as ``<warehouse>/<table name>``, where
    :func:`starhouse.sources.releases.read_published` finds them.
    """

    sources: Mapping[str, tuple[str, Source]]
    warehouse: str

    def target(self, table: str) -> str:
        return f"{self.warehouse.rstrip('/')}/{table}"

    def source(self, name: str) -> tuple[str, Source]:
        if name not in self.sources:
            raise KeyError(f"no source named {name!r} in this layout")
        return self.sources[name]
