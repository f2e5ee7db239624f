"""Source readers.

Declared schemas are the default: inference costs an extra pass over the
data and turns codes such as ``007`` into ``7``. CSV reading keeps padding
(Spark's CSV reader does not trim unless asked), so cleansing sees the
values as they were delivered.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starhouse.sources.writers import TEXT_OPTIONS
from starhouse.spec import Output, Source

# Reader defaults for delimited text: keep every space, and read an
# unquoted empty field as NULL but a quoted empty field ("") as an empty
# string. The parser gives NULL for an unquoted empty field by itself; the
# NULL marker is set to a character that never occurs in text so that an
# empty string is not turned into NULL as well.
NEVER_IN_TEXT = "\u0000"
CSV_DEFAULTS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": NEVER_IN_TEXT,
    "mode": "PERMISSIVE",
}


def _csv_options(options: dict[str, str]) -> dict[str, str]:
    opts = dict(CSV_DEFAULTS)
    opts.update({k: str(v) for k, v in options.items()})
    # A quote character without an escape mangles doubled quotes inside a
    # quoted value; doubling is the usual escape, so default to it.
    if "quote" in opts and "escape" not in opts:
        opts["escape"] = opts["quote"]
    return opts


def read_source(spark: SparkSession, path: str, source: Source) -> DataFrame:
    """Read ``path`` as declared by ``source`` and apply its renames."""
    if source.format == "parquet":
        reader = spark.read
        if source.schema is not None:
            reader = reader.schema(source.schema)
        df = reader.options(**source.options).parquet(path)
    elif source.format == "csv":
        reader = spark.read.options(**_csv_options(dict(source.options)))
        if source.schema is not None:
            reader = reader.schema(source.schema)
        else:
            reader = reader.option("inferSchema", "true")
        df = reader.csv(path)
    elif source.format == "text_split":
        df = _read_text_split(spark, path, source)
    else:
        raise ValueError(f"unknown source format {source.format!r}")
    if source.rename:
        df = df.withColumnsRenamed(dict(source.rename))
    return df


def _read_text_split(spark: SparkSession, path: str, source: Source) -> DataFrame:
    """Lines split at the first ``n - 1`` delimiters; the last column takes
    the rest of the line, delimiters included. A line equal to the header
    (the column names joined by the delimiter) is skipped wherever it
    appears, so files may be read in any order."""
    schema: StructType = source.schema
    sep = source.options.get("sep", ",")
    names = [f.name for f in schema.fields]
    header = sep.join(names)
    lines = spark.read.text(path)
    if str(source.options.get("header", "true")).lower() == "true":
        lines = lines.where(F.col("value") != F.lit(header))
    parts = F.split(F.col("value"), re.escape(sep), len(names))
    cols = []
    for i, field in enumerate(schema.fields):
        raw = F.get(parts, i)
        cols.append((raw if field.dataType.typeName() == "string" else raw.try_cast(field.dataType)).alias(field.name))
    return lines.select(*cols)


def scan_csv_inferred(spark: SparkSession, path: str, sep: str = ",", **options: str) -> DataFrame:
    """Read delimited text with a header row and inferred column types, for
    sources that have no declared schema. Values keep their padding."""
    return read_source(spark, path, Source("csv", None, {"sep": sep, **options}))


def read_files(spark: SparkSession, paths: list[str], schema: StructType, output: Output, base: str) -> DataFrame:
    """Read back what :func:`starhouse.sources.writers.write_files` has written
    to folders beneath ``base``, whose partition folders become columns. The
    declared schema keeps text such as ``007`` intact, in partition values too,
    and lets an empty table be read."""
    reader = spark.read.schema(schema).option("basePath", base)
    if output.format == "parquet":
        return reader.parquet(*paths)
    return reader.options(**TEXT_OPTIONS, sep=output.sep, multiLine="true", nullValue=NEVER_IN_TEXT).csv(paths)
