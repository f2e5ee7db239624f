"""File writers, one for each output format.

They write to a folder of its own for each run; which runs readers see is
decided by :mod:`starhouse.sources.releases`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from starhouse.spec import PARQUET, Output

# Delimited text that holds any value: fields are quoted when they hold the
# delimiter, a quote or a line break, quotes are doubled, padding is kept. A
# NULL is an empty unquoted field and an empty string a quoted one. Times are
# in UTC, whose offset is whole in every year.
TEXT_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}
# A text file whose fields hold line breaks is read as a whole by one task.
TEXT_FILE_ROWS = 1_000_000


def write_files(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), output: Output = PARQUET, rows_per_file: int | None = None
) -> None:
    """Write ``df`` to the folder ``path``, replacing what it holds.

    Rows are rebalanced on the partition columns first: each task then writes
    few folders, and adaptive execution splits a busy partition (one port can
    hold a large share of the fact) instead of giving it one task. With
    ``rows_per_file``, rows stay in the tasks that they are dealt to, and a file
    takes no more of them.
    """
    rows = df if rows_per_file else df.hint("rebalance", *partition_by)
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if output.format == "parquet":
        writer.option("maxRecordsPerFile", rows_per_file or 0).parquet(path)
    else:
        writer.options(sep=output.sep, maxRecordsPerFile=rows_per_file or TEXT_FILE_ROWS, **TEXT_OPTIONS).csv(path)
