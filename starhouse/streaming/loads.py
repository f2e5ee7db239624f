"""Stream jobs over landing files of raw arrival records.

* :func:`start_fact_stream` conforms each micro-batch and merges it into the
  partitioned fact (only rows that it doesn't hold are added), so the fact
  equals a full rebuild once all records are consumed, whatever the batch
  boundaries or restarts.
* :func:`start_latest_record_stream` appends the latest version of each
  record id in a micro-batch; :func:`read_latest` gives the latest of all.
* :func:`start_port_day_count_stream` keeps running counts of distinct
  records per port and arrival day in Spark's state store (no watermark,
  so late records still update their day) and republishes the counts after
  every micro-batch.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starhouse.functions import row_hashes, sas_days_to_date, trim_spaces
from starhouse.plans.fact import merge_landing_batch
from starhouse.plans.model import ARRIVAL_RECORDS
from starhouse.plans.records import latest_record_per_cicid as latest_rows
from starhouse.sources.releases import append, publish, read_published

# Most rows in a file of latest records.
ROWS_PER_FILE = 2_000_000


def record_stream(spark: SparkSession, source_dir: str, files_per_trigger: int = 1) -> DataFrame:
    """Raw records as a stream of Parquet landing files, read with the
    declared schema, ``files_per_trigger`` files per micro-batch."""
    return (
        spark.readStream.schema(ARRIVAL_RECORDS)
        .option("maxFilesPerTrigger", str(files_per_trigger))
        .parquet(source_dir)
    )


def start_fact_stream(
    spark: SparkSession,
    source_dir: str,
    checkpoint_dir: str,
    fact_path: str,
    dims: Mapping[str, DataFrame],
    files_per_trigger: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Continuously conform landing records into the partitioned fact.

    ``dims`` are the published states and countries. Each micro-batch is
    typed, conformed and deduplicated; rows that the fact doesn't hold are
    appended, so a batch that is replayed after a failure adds nothing twice.
    """
    def merge(batch: DataFrame, epoch_id: int) -> None:
        merge_landing_batch(spark, fact_path, batch, dims)

    writer = record_stream(spark, source_dir, files_per_trigger).writeStream.foreachBatch(merge).option(
        "checkpointLocation", checkpoint_dir
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_latest_record_stream(
    spark: SparkSession,
    source_dir: str,
    checkpoint_dir: str,
    table_path: str,
    files_per_trigger: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Append to ``table_path``, for each record id of a micro-batch, the rows
    of its latest landing there. Read the table with :func:`read_latest`: a
    later landing then replaces an earlier one whatever order the files came
    in, and rows of a replayed batch count once. :func:`compact_latest` writes
    a table without the replaced versions."""
    def merge(batch: DataFrame, epoch_id: int) -> None:
        append(latest_rows(batch), table_path, rows_per_file=ROWS_PER_FILE)

    writer = record_stream(spark, source_dir, files_per_trigger).writeStream.foreachBatch(merge).option(
        "checkpointLocation", checkpoint_dir
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_latest(spark: SparkSession, table_path: str) -> DataFrame:
    """The rows of the latest landing of each record id."""
    return latest_rows(read_published(spark, table_path))


def compact_latest(spark: SparkSession, table_path: str, new_path: str) -> None:
    """Write the latest versions alone to a new table."""
    publish(read_latest(spark, table_path), new_path)


def port_day_counts(records: DataFrame) -> DataFrame:
    """Distinct records per port and arrival day (works on a batch or a
    stream). Records are told apart by 128 bits of hashes, which is all that a
    stream has to remember of them."""
    keyed = records.select(
        trim_spaces("i94port").alias("port_of_entry"),
        sas_days_to_date("arrdate").alias("arrival_date"),
        *row_hashes(records.columns),
    )
    return keyed.dropDuplicates().groupBy("port_of_entry", "arrival_date").agg(F.count(F.lit(1)).alias("arrivals"))


def start_port_day_count_stream(
    spark: SparkSession,
    source_dir: str,
    checkpoint_dir: str,
    counts_path: str,
    files_per_trigger: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Running distinct-record counts per port and arrival day.

    Deduplication and counting are stateful stream operators; their state
    lives in the checkpoint, so a restart resumes the counts. After every
    micro-batch the whole count table (one row per port and day, so its
    size does not grow with the number of records) replaces the published
    one, see :func:`starhouse.sources.releases.read_published`.
    """

    def publish_counts(batch: DataFrame, epoch_id: int) -> None:
        publish(batch, counts_path)

    writer = (
        port_day_counts(record_stream(spark, source_dir, files_per_trigger))
        .writeStream.outputMode("complete")
        .foreachBatch(publish_counts)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
