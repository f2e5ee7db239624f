"""Count the tokens of each document in flat token files.

Such files are nothing but ids, with an end-of-document id after each
document and no index. They are read in blocks of equal size, each by a task
of its own. A block only reports where its separators are; a prefix scan
over the blocks of a file then tells how many documents came before a block
and where the one that it begins in has started.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starhouse.llm.corpus import saved

BLOCK_IDS = 4 << 20


def token_files(spark: SparkSession, folder: str, suffix: str = ".tokens") -> DataFrame:
    """``(file, bytes)`` of the token files in a folder."""
    where, root = fs.FileSystem.from_uri(folder)
    found = [(f.base_name, f.size) for f in where.get_file_info(fs.FileSelector(root)) if f.base_name.endswith(suffix)]
    return spark.createDataFrame(found, "file string, bytes long")


def document_token_counts(
    spark: SparkSession, folder: str, end_id: int, id_bytes: int = 2, suffix: str = ".tokens", block_ids: int = BLOCK_IDS
) -> DataFrame:
    """``(file, document, start, n_tokens, complete)`` for each document of
    the token files in ``folder``: its number in the file, where it starts,
    and its tokens without the end id.

    Ids are little-endian unsigned integers of ``id_bytes``. Two separators
    in a row are a document of no tokens. Ids after the last separator are a
    document that isn't ``complete``. An empty file or folder has none.
    """
    kind = f"<u{id_bytes}"

    def scan(frames):
        for frame in frames:
            for file, block, ids in frame.itertuples(index=False):
                where, root = fs.FileSystem.from_uri(folder)
                begin = block * block_ids
                with where.open_input_file(f"{root}/{file}") as f:
                    data = np.frombuffer(f.read_at(min(block_ids, ids - begin) * id_bytes, begin * id_bytes), kind)
                yield pd.DataFrame({"file": [file], "block": [block], "ids": [ids], "ends": [np.flatnonzero(data == end_id) + begin]})

    files = token_files(spark, folder, suffix).select("file", F.floor(F.col("bytes") / id_bytes).alias("ids")).where("ids > 0")
    blocks = files.select("file", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("ids") - 1) / block_ids))).alias("block"), "ids")
    tasks = max(1, int(blocks.count()))
    found = saved(blocks.repartition(min(tasks, 10_000), "file", "block").mapInPandas(scan, "file string, block long, ids long, ends array<long>"), "separators")
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    last = F.try_element_at("ends", F.lit(-1))
    carried = found.select(
        "*",
        F.coalesce(F.max(last).over(earlier), F.lit(-1)).alias("last_end"),
        F.coalesce(F.sum(F.size("ends")).over(earlier), F.lit(0)).alias("documents"),
        (F.col("block") == F.floor((F.col("ids") - 1) / block_ids)).alias("closes"),
    )
    # The end of the file closes what follows the last separator.
    open_end = F.when(F.col("closes") & (F.coalesce(last, "last_end") < F.col("ids") - 1), F.array("ids"))
    ends = carried.withColumn("ends", F.concat("ends", F.coalesce(open_end, F.array().cast("array<long>"))))
    starts = F.concat(F.array("last_end"), "ends")
    rows = ends.select("file", "documents", "ids", starts.alias("starts"), F.posexplode("ends").alias("at", "end"))
    start = F.element_at("starts", F.col("at") + 1) + 1
    return rows.select(
        "file", (F.col("documents") + F.col("at")).alias("document"), start.alias("start"),
        (F.col("end") - start).alias("n_tokens"), (F.col("end") < F.col("ids")).alias("complete"),
    )
