"""The corpus operators over a folder of tables.

Each function takes a session and the folder that holds ``documents``,
``labels``, ``benchmark``, ``pages`` and ``embeddings`` as Parquet, applies an operator with
production parameters to the whole table, and reduces bulky results (token
ids, texts, payloads) to sizes and digests. Tokenizer files are looked for in
the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.llm.byte_codec import byte_encoded_documents
from starhouse.llm.decontamination import contaminated_documents
from starhouse.llm.infill import infilled_documents, restored_documents
from starhouse.llm.jaccard_join import similar_documents
from starhouse.llm.language_id import identified_languages
from starhouse.llm.piece_codec import encoded_documents
from starhouse.llm.quality import quality_rules
from starhouse.llm.sharding import add_shard, balanced_tree, sharded_documents
from starhouse.llm.token_archive import archived_documents
from starhouse.llm.toxicity import toxic_documents
from starhouse.llm.warc import archived_pages
from starhouse.llm.whitening import whitened_vectors

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_50k.tiktoken"


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold(folds: int) -> Column:
    """A document's fold, from a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")), F.lit(0)) % folds


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold ten consecutive words of a benchmark item."""
    found = contaminated_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; the labels of fold 1 of 3 are held out."""
    docs, held_out = table(spark, folder, "documents"), fold(3) == 1
    scored = toxic_documents(docs, docs.where(~held_out), table(spark, folder, "labels").where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted", "offending")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with 90 % of their three-word shingles in common."""
    return similar_documents(table(spark, folder, "documents"), width=3, threshold=0.9)


def shard_placement(spark: SparkSession, folder: str) -> DataFrame:
    """Documents in 16 equal shards, and where they go when one joins."""
    tree = balanced_tree(2, 2, 4)
    placed = sharded_documents(table(spark, folder, "documents"), tree, add_shard(tree))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def piece_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's SentencePiece ids and of their decoding."""
    encoded = encoded_documents(table(spark, folder, "documents"), tokenizer_path(PIECE_MODEL))
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_decisions(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of every document and whether it is kept."""
    return quality_rules(table(spark, folder, "documents"))


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; fold 2 of 4 is held out."""
    docs, held_out = table(spark, folder, "documents"), fold(4) == 2
    return identified_languages(docs, docs.where(~held_out)).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def token_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of each document's ids in a token archive."""
    archived = archived_documents(table(spark, folder, "documents"), tokenizer_path(WORD_TOKENIZER), end_id=1)
    return archived.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """What a WARC archive of all pages says about each of them."""
    page = lambda c: F.regexp_extract(c, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
    return archived_pages(table(spark, folder, "pages")).select(
        page("record_id").alias("page_id"), "payload_bytes", F.expr("substring(payload_digest, 6)").alias("payload_digest"),
        "record_type", page("refers_to").alias("refers_to"),
    )


def infilling(spark: SparkSession, folder: str) -> DataFrame:
    """Cuts and form of every document after the fill-in-middle transformation,
    with digests of the result and of the text rebuilt from it."""
    rebuilt = restored_documents(infilled_documents(table(spark, folder, "documents")))
    return rebuilt.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", F.col("text_sha256").alias("restored_sha256")
    )


def whitened_components(spark: SparkSession, folder: str) -> DataFrame:
    """The eight leading whitened components of every embedding, one a row."""
    rows = whitened_vectors(table(spark, folder, "embeddings"), components=8)
    rows = rows.select("*", F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "value"))
    return rows.select(
        "vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", F.col("value.whitened").alias("whitened"),
        F.col("value.explained").alias("explained"), "identity_error",
    )


def byte_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's byte-level ids and of their decoding."""
    encoded = byte_encoded_documents(table(spark, folder, "documents"), tokenizer_path(BYTE_RANKS))
    return encoded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
