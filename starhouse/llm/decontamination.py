"""Find benchmark passages in documents, with built-in functions only.

Every run of ``window`` words of a benchmark item is a set that has to be
contained in a document in full. At full containment a set's necessary
prefix, in an order by rarity, is its single rarest word. So documents are
joined with the windows on that word alone, and a match is kept if the
window fits into the document around it (length and position bounds) and
the words there are exactly the window's.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starhouse.llm.corpus import column, saved

# Everything in ASCII but digits and lower-case letters separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Rows of the benchmark's tables that are broadcast at a time (about 200
# bytes each); a larger benchmark is taken in several blocks.
BLOCK_ROWS = 200_000


def words_of(text: Column) -> Column:
    """The words of a text, A-Z lower-cased; none for NULL."""
    lowered = F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))
    return F.array_remove(F.split(F.coalesce(lowered, F.lit("")), SEPARATORS), "")


def _blocks(df: DataFrame, key: str) -> list[DataFrame]:
    """``df`` (a saved table) in parts that are small enough to broadcast."""
    parts = max(1, -(-df.count() // BLOCK_ROWS))
    return [F.broadcast(df.where(F.pmod(F.xxhash64(key), F.lit(parts)) == i)) for i in range(parts)]


def _windows(benchmark: DataFrame, window: int) -> DataFrame:
    """``(words, items)``: each distinct window with the items that have it."""
    last = F.greatest(F.size("words") - window, F.lit(0))
    cut = F.transform(F.sequence(F.lit(0), last), lambda i: F.slice("words", i + 1, window))
    rows = benchmark.select("item_id", words_of(F.col("text")).alias("words")).where(F.size("words") > 0)
    return rows.select("item_id", F.explode(cut).alias("words")).groupBy("words").agg(F.collect_set("item_id").alias("items"))


def _keyed(documents: DataFrame, windows: DataFrame) -> DataFrame:
    """Windows with their rarest word in ``documents`` and its position."""
    places = windows.select("words", "items", F.posexplode("words").alias("at", "word")).withColumn("key", F.xxhash64("word"))
    vocabulary = saved(places.select("key").distinct(), "benchmark-words")
    found = documents.select(F.explode(words_of(F.col("text"))).alias("word")).select(F.xxhash64("word").alias("key"))
    counts = reduce(DataFrame.unionByName, [found.join(part, "key").groupBy("key").count() for part in _blocks(vocabulary, "key")])
    rarest = F.min_by(F.struct("key", "at"), F.struct(F.coalesce("count", F.lit(0)), F.col("key"), F.col("at")))
    keyed = places.join(counts, "key", "left").groupBy("words").agg(rarest.alias("rarest"), F.first("items").alias("items"))
    return keyed.select("rarest.key", F.col("rarest.at").alias("at"), F.col("words").alias("window"), "items")


def contaminated_documents(
    documents: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
    window: int = 10,
) -> DataFrame:
    """Which documents hold ``window`` consecutive words of a benchmark item
    (all words of a shorter item). Returns for each row of ``documents``:
    ``doc_id``, ``n_words``, ``n_hit`` (words inside any occurrence) and
    ``items`` (ids of the items found, sorted as strings).

    A NULL text has no words; items without words match nothing. Repeated
    rows each give a row. An item without an id marks words but isn't
    named. Items that share an id count as one. Other columns are ignored.
    """
    docs = documents.select(column(id_column).alias("doc_id"), column(text_column).alias("text"))
    items = benchmark.select(column(item_column).alias("item_id"), column(item_text_column).alias("text"))
    windows = saved(_windows(items, window), "benchmark-windows")
    keyed = saved(_keyed(docs, windows), "benchmark-keys")

    # An empty word closes each document and matches an empty window, so a
    # document without a match has a row as well.
    words = docs.select("doc_id", F.xxhash64("text").alias("text_key"), words_of(F.col("text")).alias("words"))
    placed = words.select(
        "doc_id", "text_key", "words", F.size("words").alias("n_words"), F.posexplode(F.array_append("words", "")).alias("pos", "word")
    ).withColumn("word_key", F.xxhash64("word"))
    close = keyed.limit(0).unionByName(
        docs.sparkSession.range(1).select(
            F.xxhash64(F.lit("")).alias("key"), F.lit(0).alias("at"),
            F.array().cast("array<string>").alias("window"), F.array().cast(keyed.schema["items"].dataType).alias("items"),
        )
    )
    begin, length = F.col("pos") - F.col("at"), F.size("window")
    inside = (begin >= 0) & (begin + length <= F.col("n_words"))
    same = F.when(inside, F.slice("words", begin + 1, length) == F.col("window"))
    parts = _blocks(keyed, "key")
    parts[0] = F.broadcast(parts[0].unionByName(close))
    hits = reduce(DataFrame.unionByName, [
        placed.join(part, (F.col("word_key") == F.col("key")) & same).select(
            "doc_id", "text_key", "n_words", "items", begin.alias("begin"), (begin + length).alias("end"), (length == 0).alias("closes")
        )
        for part in parts
    ])
    found = hits.groupBy("doc_id", "text_key", "n_words").agg(
        F.array_sort(F.collect_set(F.when(~F.col("closes"), F.struct("begin", "end")))).alias("spans"),
        F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"),
        F.count_if("closes").alias("rows"),
    )
    covered = F.aggregate(
        "spans",
        F.struct(F.lit(0).alias("hit"), F.lit(0).alias("upto")),
        lambda sofar, span: F.struct(
            (sofar["hit"] + F.greatest(span["end"] - F.greatest(span["begin"], sofar["upto"]), F.lit(0))).alias("hit"),
            F.greatest(sofar["upto"], span["end"]).alias("upto"),
        ),
        lambda sofar: sofar["hit"],
    )
    return found.select(
        "doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        covered.cast("long").alias("n_hit"),
        F.array_sort(F.transform("items", lambda i: i.cast("string"))).alias("items"),
        F.explode(F.sequence(F.lit(1), F.col("rows").cast("int"))).alias("copy"),
    ).drop("copy")
