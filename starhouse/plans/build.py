"""One builder for every table, and the warehouse runs built on it.

Build order per table: read, project, trim strings, table steps, conform
against published dimensions, deduplicate whole rows, write, read back.
Dimensions are written before the facts that conform against them, and a fact
always reads the dimensions *as written*, so it never depends on an unwritten
plan. Readers see none of a warehouse build until all of it is released.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.operators.integrity import check_row_counts, foreign_key_report, raise_on_failure
from starhouse.operators.joins import semi_join_conform
from starhouse.operators.transforms import dedup_rows, project, quoted, trim_strings
from starhouse.sources.readers import read_source
from starhouse.sources.releases import Table, read_published, read_runs, release, write_run
from starhouse.spec import Layout, TableSpec


def shaped(spark: SparkSession, spec: TableSpec, layout: Layout) -> DataFrame:
    """Source rows after projection, trimming and the table's own steps;
    before conformance and deduplication."""
    path, source = layout.source(spec.source_name)
    df = read_source(spark, path, source)
    df = project(df, spec.select)
    if spec.trim:
        df = trim_strings(df)
    for step in spec.steps:
        df = step(df)
    return df


def conformed(df: DataFrame, spec: TableSpec, dims: Mapping[str, DataFrame]) -> DataFrame:
    """Rows whose conform keys all exist in their dimensions."""
    for key in spec.conform:
        df = semi_join_conform(df, key.column, dims[key.dim_table], key.dim_column)
    return df


def table_rows(
    spark: SparkSession, spec: TableSpec, layout: Layout, dims: Mapping[str, DataFrame] | None = None
) -> DataFrame:
    """The rows ``spec`` publishes, as a lazy plan (nothing is written).

    ``dims`` gives the dimensions to conform against; by default the
    published ones are read from the layout's warehouse.
    """
    df = shaped(spark, spec, layout)
    if spec.conform:
        if dims is None:
            dims = {k.dim_table: read_table(spark, layout, k.dim_table) for k in spec.conform}
        df = conformed(df, spec, dims)
    if spec.dedup:
        df = dedup_rows(df)
    if spec.schema is not None:
        df = df.select(*[quoted(c) for c in spec.columns])
    return df


def read_table(spark: SparkSession, layout: Layout, name: str, written: Mapping[str, Table] | None = None) -> DataFrame:
    """A table by name: as just ``written`` by a build that isn't released
    yet, else as published."""
    if written and name in written:
        return read_runs(spark, written[name])
    return read_published(spark, layout.target(name))


def write_table(spark: SparkSession, spec: TableSpec, layout: Layout, written: Mapping[str, Table] | None = None) -> dict[str, Table]:
    """Build one table and write it in each of its output formats, by
    published name; a release makes them visible. It conforms against the
    dimensions in ``written``, else against published ones."""
    if layout.source(spec.source_name)[0].rstrip("/") == layout.target(spec.name).rstrip("/"):
        raise ValueError(f"{spec.name}: the target is also the source")
    dims = {k.dim_table: read_table(spark, layout, k.dim_table, written) for k in spec.conform}
    first, *others = spec.outputs
    tables = {spec.name: write_run(table_rows(spark, spec, layout, dims), layout.target(spec.name), spec.partition_by, first)}
    for output in others:
        name = f"{spec.name}.{output.format}"
        tables[name] = write_run(read_runs(spark, tables[spec.name]), layout.target(name), spec.partition_by, output)
    return tables


def build_table(spark: SparkSession, spec: TableSpec, layout: Layout) -> DataFrame:
    """Build and publish one table, fully replacing it; returns the
    published table read back."""
    release(spark, list(write_table(spark, spec, layout).values()))
    return read_table(spark, layout, spec.name)


def table_counts(
    spark: SparkSession, layout: Layout, specs: Mapping[str, TableSpec], written: Mapping[str, Table] | None = None
) -> DataFrame:
    """``(table_name, kind, row_count)`` of tables, read back."""
    frames = [
        read_table(spark, layout, name, written)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("table_name"), F.lit(spec.kind).alias("kind"), "row_count")
        for name, spec in specs.items()
    ]
    return reduce(lambda a, b: a.unionByName(b), frames)


def validate_warehouse(
    spark: SparkSession,
    layout: Layout,
    specs: Mapping[str, TableSpec] | None = None,
    fail_on_error: bool = False,
    written: Mapping[str, Table] | None = None,
) -> DataFrame:
    """Audit tables: a non-empty check for every table and a referential
    check for each audit key of each fact, as one report ``(check_name,
    table_name, subject, observed, passed)``. With ``fail_on_error`` a failing
    check raises :class:`~starhouse.operators.integrity.CheckFailed`."""
    from starhouse.plans.model import TABLES

    specs = specs or TABLES
    tables = {name: read_table(spark, layout, name, written) for name in specs}
    reports = [check_row_counts(tables).select(
        F.lit("row_count").alias("check_name"), "table_name", F.lit(None).cast("string").alias("subject"),
        F.col("row_count").alias("observed"), "passed")]
    for name, spec in specs.items():
        if spec.kind == "fact" and spec.audit:
            reports.append(foreign_key_report(tables[name], name, spec.audit, tables))
    report = reduce(lambda a, b: a.unionByName(b), reports)
    if fail_on_error:
        raise_on_failure(report, "warehouse checks")
    return report


def build_warehouse(
    spark: SparkSession,
    layout: Layout,
    specs: Mapping[str, TableSpec] | None = None,
    validate: bool = True,
    fail_on_error: bool = False,
    keep_if_empty: bool = False,
) -> DataFrame:
    """Full refresh: every dimension, then every fact (reading the dimensions
    just written), then the audit, published as the table ``_validation``
    beside the others. Returns ``(table_name, kind, row_count, released)``
    as counted in storage.

    All tables are released at once, at the end, so readers never see two
    builds mixed, and a build that stops leaves them the last one; run it
    again to finish. With ``keep_if_empty`` they also keep the last build when
    a table of the new one has no rows, as after a failed delivery; failed
    foreign-key checks don't hold a build back. ``fail_on_error`` raises on any
    failed check, before the release."""
    from starhouse.plans.model import TABLES

    specs = dict(specs or TABLES)
    order = [n for n, s in specs.items() if s.kind == "dimension"] + [n for n, s in specs.items() if s.kind == "fact"]
    written: dict[str, Table] = {}
    for name in order:
        written |= write_table(spark, specs[name], layout, written)
    released = True
    if validate:
        target = layout.target("_validation")
        written["_validation"] = write_run(validate_warehouse(spark, layout, specs, written=written).coalesce(1), target)
        report = read_runs(spark, written["_validation"])
        if fail_on_error:
            raise_on_failure(report, "warehouse checks")
        released = not keep_if_empty or report.where("check_name = 'row_count' and not passed").isEmpty()
    if released:
        release(spark, list(written.values()))
    counts = table_counts(spark, layout, {n: specs[n] for n in order}, written)
    return counts.withColumn("released", F.lit(released))


def refresh_dimensions(
    spark: SparkSession, layout: Layout, specs: Mapping[str, TableSpec] | None = None
) -> DataFrame:
    """Rebuild every dimension without reading or touching the facts, and
    release them together; returns ``(table_name, row_count, passed)`` read back
    from storage."""
    from starhouse.plans.model import TABLES

    dims = {n: s for n, s in (specs or TABLES).items() if s.kind == "dimension"}
    written: dict[str, Table] = {}
    for spec in dims.values():
        written |= write_table(spark, spec, layout)
    release(spark, list(written.values()))
    return table_counts(spark, layout, dims).select("table_name", "row_count", (F.col("row_count") > 0).alias("passed"))
