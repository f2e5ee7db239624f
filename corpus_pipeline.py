"""A training corpus from raw documents, in stages.

Each stage takes the session, the documents that the stages before it kept
and the folder of tables, and returns the documents that it keeps (the last
one their token ids). Run all of them with :func:`run`, which writes every
stage's result as Parquet, so a later stage never repeats an earlier one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.llm.corpus import judged, saved, small
from starhouse.llm.decontamination import contaminated_documents
from starhouse.llm.jaccard_join import similar_documents
from starhouse.llm.piece_codec import encoded_documents
from starhouse.llm.quality import quality_rules
from starhouse.llm.queries import PIECE_MODEL, table, tokenizer_path
from starhouse.llm.toxicity import toxic_documents


def row_key(doc_id: Column, text_key: Column) -> Column:
    """Names a row by its text's hash and its id, if it has one: ids may be
    missing, or shared by different texts."""
    return F.concat_ws(" ", text_key.cast("string"), doc_id.cast("string"))


def keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with row keys in place of ids."""
    return docs.withColumn("doc_id", row_key(F.col("doc_id"), F.xxhash64("text")))


def matched(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """A semi or anti join of ``docs`` with saved row keys."""
    return docs.join(small(keys), row_key(F.col("doc_id"), F.xxhash64("text")) == F.col("matched_key"), how)


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` but for the rows whose keys are the ``doc_id`` of ``rejected``."""
    return matched(docs, saved(rejected.select(F.col("doc_id").alias("matched_key")).distinct(), "rejected"), "left_anti")


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Texts that are too short or repeat too much go."""
    return judged(docs, quality_rules, "kept")


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Texts go that are toxic by a model of the labelled ones among them."""
    return judged(docs, lambda rows: toxic_documents(rows, docs, table(spark, folder, "labels")), "predicted = 0")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of each group stays: the one with the smallest id, or one
    without an id if the group has no other. Of a repeated row one stays."""
    name = F.struct(F.col("doc_id").isNull().alias("no_id"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("text_key"))
    key = row_key(F.col("doc_id.id"), F.col("doc_id.text_key"))
    rows = similar_documents(docs.withColumn("doc_id", name)).select(key.alias("doc_id"), (F.col("doc_id") == F.col("component_id")).alias("first"))
    rows = saved(rows, "near-duplicates")
    kept = without(docs, rows.where("not first"))
    repeated = rows.where("first").groupBy("doc_id").count().where("count > 1").select(F.col("doc_id").alias("matched_key"))
    repeated = saved(repeated, "repeated")
    if repeated.isEmpty():
        return kept
    once = keyed(matched(kept, repeated, "left_semi").withColumn("kept_id", F.col("doc_id"))).dropDuplicates(["doc_id"])
    return matched(kept, repeated, "left_anti").unionByName(once.withColumn("doc_id", F.col("kept_id")).drop("kept_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Texts with a passage of a benchmark item go."""
    return without(docs, contaminated_documents(keyed(docs), table(spark, folder, "benchmark")).where("n_hit > 0"))


def encode_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of each text."""
    return encoded_documents(docs, tokenizer_path(PIECE_MODEL)).select("doc_id", "ids")


STAGES = [
    ("quality rules", drop_low_quality),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``: the kept documents' token ids."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), "corpus-" + name.replace(" ", "-"))
    return docs
