"""Place documents in shards by a hierarchical weighted hash tree, with
built-in functions only.

Regions hold racks, and racks hold shards. A document descends level by
level: each child draws a number from the document's id and its own name,
scaled by its weight, and the lowest draw wins. A child is chosen in
proportion to its weight, and when a weight changes, documents move only
into or out of that child's subtree. A shard that joins in a region of its
own takes documents into itself, and no others move.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starhouse.llm.corpus import column


@dataclass(frozen=True)
class Shard:
    """A leaf of the tree; its region and rack weigh what their shards do."""

    number: int
    region: str
    rack: str
    weight: float = 1.0


def balanced_tree(regions: int, racks: int, shards: int) -> list[Shard]:
    """Equal shards: so many regions, racks in each and shards in each rack."""
    return [
        Shard((g * racks + r) * shards + s, f"region{g}", f"rack{r}") for g in range(regions) for r in range(racks) for s in range(shards)
    ]


def add_shard(tree: list[Shard], weight: float = 1.0) -> list[Shard]:
    """The tree with one more shard, in a new region of its own."""
    number = max((s.number for s in tree), default=-1) + 1
    return [*tree, Shard(number, f"added{number}", "rack0", weight)]


def _lowest_draw(key: Column, children: dict[tuple[str, ...], tuple[float, Column]]) -> Column:
    """What belongs to the child with the lowest draw. The draws are
    exponential, with the child's weight as their rate."""
    if len(children) == 1:
        return next(iter(children.values()))[1]
    draws = []
    for i, (name, (weight, _)) in enumerate(children.items()):
        share = (F.shiftrightunsigned(F.xxhash64(key, F.lit("/".join(name))), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
        draws.append(F.struct((-F.log(share) / F.lit(float(weight))).alias("draw"), F.lit(i).alias("child")))
    winner = F.array_min(F.array(*draws))["child"]
    inner = list(enumerate(below for _, below in children.values()))
    return reduce(lambda chosen, x: chosen.when(winner == x[0], x[1]), inner[1:], F.when(winner == 0, inner[0][1]))


def shard_of(key: Column, tree: list[Shard]) -> Column:
    """The number of the shard that ``key`` belongs to."""

    def descend(shards: list[Shard], path: tuple[str, ...]) -> Column:
        if len(path) == 3:
            return F.lit(shards[0].number)
        below = defaultdict(list)
        for s in shards:
            below[(*path, (s.region, s.rack, str(s.number))[len(path)])].append(s)
        return _lowest_draw(key, {name: (sum(s.weight for s in part), descend(part, name)) for name, part in below.items()})

    return descend([s for s in tree if s.weight > 0], ())


def sharded_documents(
    documents: DataFrame, tree: list[Shard], grown: list[Shard], id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Each document's shard in ``tree``, its place there (``slot``, 0 and up
    without gaps) and its shard in ``grown``, another state of the tree.

    Returns ``(doc_id, size, text_crc32, shard, slot, grown_shard)`` for
    each row; ``size`` is the text's UTF-8 bytes plus one. A NULL text
    counts as empty; rows without an id share one shard, repeated rows have
    slots of their own. Other columns are ignored.

    Slots are numbered in two steps: within blocks of a shard, chosen by a
    hash of id and text, and then by adding what the blocks before hold, so
    no task sees a whole shard.
    """
    text = F.coalesce(column(text_column), F.lit(""))
    key = F.coalesce(column(id_column).cast("string"), F.lit(""))
    # A few times as many blocks as tasks, and a million rows in each at most.
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = max(4 * parts, documents.count() // 1_000_000)
    placed = documents.select(
        column(id_column).alias("doc_id"),
        (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        shard_of(key, tree).cast("int").alias("shard"),
        shard_of(key, grown).cast("int").alias("grown_shard"),
        F.pmod(F.xxhash64(column(id_column), F.crc32(text), F.lit("block")), F.lit(blocks)).cast("int").alias("block"),
    )
    totals = placed.groupBy("shard", "block").agg(F.count(F.lit(1)).alias("rows"))
    before = totals.selectExpr(
        "shard as s", "block as b", "sum(rows) over (partition by shard order by block rows between unbounded preceding and 1 preceding) as before"
    )
    numbered = placed.selectExpr("*", "row_number() over (partition by block, shard order by doc_id, text_crc32, size) as place")
    joined = numbered.join(before, (F.col("shard") == F.col("s")) & (F.col("block") == F.col("b")))
    slot = (F.coalesce("before", F.lit(0)) + F.col("place") - 1).cast("long")
    return joined.select("doc_id", "size", "text_crc32", "shard", slot.alias("slot"), "grown_shard")
