"""Merging the small files that frequent loads leave in a partitioned table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starhouse.operators.transforms import quoted
from starhouse.sources.releases import RUN, Run, Table, extended, partition_key, published, read_runs, release, write_run

ROWS_PER_FILE = 1_000_000


def about_file(field: str, name: str) -> Column:
    """What Spark knows of the file that a row comes from."""
    return F.col(f"_metadata.{field}").alias(name)


def data_files(spark: SparkSession, table: Table) -> DataFrame:
    """Every data file that the table reads: its run, partition and number of
    rows. Only partition values and file footers are looked at."""
    files = read_runs(spark, table, F.col(RUN), about_file("file_path", "__file"))
    return files.groupBy(*map(quoted, table.partition_by), RUN, "__file").agg(F.count(F.lit(1)).alias("rows"))


def partition_files(spark: SparkSession, path: str) -> DataFrame:
    """``(partition columns, row_count, file_count)`` for every partition of a
    published table that has rows."""
    table = published(spark, path)
    return data_files(spark, table).groupBy(*map(quoted, table.partition_by)).agg(
        F.sum("rows").alias("row_count"), F.count(F.lit(1)).alias("file_count")
    )


def compact_partitions(spark: SparkSession, path: str, rows_per_file: int = ROWS_PER_FILE) -> int:
    """Give every partition of a published table the fewest files that hold at
    most ``rows_per_file`` rows each; returns how many partitions were rewritten.

    Partitions that are so already keep their files. The others are written
    anew and released together, so readers always find each row once and a run
    that stops can be repeated. A row's place among the rows of its partition
    follows from its file and its position there, so rows are dealt to files of
    equal size without a sort, however large the partition is.
    """
    table = published(spark, path)
    key = partition_key(table.partition_by)
    files = data_files(spark, table).select(key.alias("__key"), RUN, "__file", "rows").persist()
    whole = Window.partitionBy("__key")
    before = whole.orderBy("__file").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select(
        "*", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("__before"),
        (F.count(F.lit(1)).over(whole) > F.ceil(F.sum("rows").over(whole) / rows_per_file)).alias("scattered"),
    ).persist()
    try:
        scattered = [r["__key"] for r in placed.where("scattered").select("__key").distinct().collect()]
        if not scattered:
            return 0
        still_used = {r[RUN] for r in placed.where("not scattered").select(RUN).distinct().collect()}
        rows = read_runs(spark, table, about_file("file_path", "__file"), about_file("row_index", "__row")).where(key.isin(scattered))
        rows = rows.join(placed.select("__file", "__before"), "__file")
        new_file = F.floor((F.col("__before") + F.col("__row")) / rows_per_file)
        rows = rows.withColumn("__new", new_file).repartition(*map(quoted, table.partition_by), "__new")
        run = write_run(rows.select(*map(quoted, table.schema.fieldNames())), path, table.partition_by, table.output, rows_per_file)
        kept = Table(path, table.schema, table.partition_by, table.output, tuple(Run(r.name, r.replaced) for r in table.runs if r.name in still_used))
        release(spark, [extended(kept, run, scattered)], [table])
        return len(scattered)
    finally:
        files.unpersist()
        placed.unpersist()
