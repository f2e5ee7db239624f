"""Exact similarity join of documents on word shingles.

Two documents are linked when the Jaccard similarity of their shingle sets
reaches a threshold. The join finds all links through prefixes:

* Equal sets are one *node*; copies never meet each other in a join.
* All shingles have one order, the rare ones first. A linked partner lacks so
  few of a set's tokens that the two share some of its first ones, its
  prefix; only prefixes are indexed.
* Tokens of the rare class are keys on their own. Rarity is counted exactly,
  level by level: a level is a range of token hashes, and a node takes part
  only in the levels that its prefix reaches. A token that no other node has
  is no key at all, so most texts without a partner have no keys. Such tokens
  are sorted out first, by a compact exchange of 32 bits of each.
* Shingles that recur in many documents (boiler-plate passages, large groups
  of near copies) come last, as the frequent classes. A prefix that reaches
  them is extended by one token for each class it touches; two linked nodes
  then share two tokens of one class, and such pairs are the keys.
* Nodes that share a key are candidates. The smallest node of a key is its
  centre, and all nodes of its keys are the centre's family. So two candidates
  are in one family at least, while chains of candidates are never followed.
  Every pair inside a family is verified on the full sets, in the first of the
  families that both are in; families are cut into blocks, and each pair of
  blocks is one task's work.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starhouse.llm.batches import ASCII_LOWER, ASCII_SPACE, mix, span_hashes, text_blocks, word_spans
from starhouse.llm.corpus import column, saved, small
from starhouse.operators.components import connected_components

# The frequent classes: shingles counted in at least so many documents, and no
# more than so many of them (12 bytes each in every task).
FREQUENT_DOCUMENTS = 48
FREQUENT_TOKENS = 1_000_000
# Tokens that a task counts at a time.
COUNTED_TOKENS = 1_000_000
# Nodes of a family, and shingles in them, that are compared in one task at a
# time (a block has more only if a single text has).
BLOCK_NODES = 1000
BLOCK_SHINGLES = 2_000_000
# Token hashes are exchanged in so many groups (a power of two), and the shared
# ones are marked in a table of at most so many bits.
TOKEN_GROUPS = 1024
SHARED_BITS = 1 << 28
# Width of a level, as a multiple of the share of tokens that a prefix takes.
LEVEL_PREFIXES = 2.5


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text as sorted 64-bit hashes, and the
    index of each text's first one. A text of fewer words than ``width`` has
    its whole sequence as one shingle, a text without words none."""
    data = ASCII_LOWER[data]
    starts, ends, first = word_spans(data, offsets, ASCII_SPACE)
    words, counts = span_hashes(data, starts, ends), np.diff(first)
    sizes = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    begin = np.concatenate([[0], np.cumsum(sizes)])
    at = np.arange(begin[-1]) - np.repeat(begin[:-1] - first[:-1], sizes)
    left = np.repeat(first[1:], sizes) - at
    padded, tokens = np.append(words, np.zeros(width, np.uint64)), np.zeros(len(at), np.uint64)
    for k in range(width):
        tokens = mix(tokens * np.uint64(0x9E3779B97F4A7C15) + np.where(left > k, padded[at + k], np.uint64(k + 1)))
    for a, b in zip(begin[:-1], begin[1:]):
        tokens[a:b].sort()
    keep = np.ones(len(tokens), bool)
    keep[1:] = tokens[1:] != tokens[:-1]
    keep[begin[:-1][sizes > 0]] = True
    return tokens[keep], np.concatenate([[0], np.cumsum(keep)])[begin]


def _classes(size: int) -> int:
    """How many frequent classes a set of this size tells apart: a power of
    two, so the classes of a larger set are parts of a smaller one's."""
    return 1 << max(0, (size // 8).bit_length() - 1)


def _pair_keys(tokens: np.ndarray, size: int, missing: int) -> np.ndarray:
    """Keys of the pairs within each class of a prefix of ``tokens``, the
    frequent ones of a set of ``size`` in their order. The prefix ends where
    a partner that lacks ``missing`` of its tokens must share a pair, also
    by the finer classes of a partner of up to twice the size."""
    spread = mix(tokens + np.uint64(7))
    fine = spread & np.uint64(_classes(2 * size) - 1)
    opened = np.zeros(len(tokens), np.int64)
    opened[np.unique(fine, return_index=True)[1]] = 1
    length = int(np.searchsorted(np.cumsum(1 - opened), missing + 1)) + 1
    spread = spread[:length]
    spread = spread[np.lexsort((spread, spread & np.uint64(_classes(size) - 1)))]
    own, keys = spread & np.uint64(_classes(size) - 1), []
    for apart in range(1, len(own)):
        same = own[apart:] == own[:-apart]
        if not same.any():
            break
        keys.append(mix(spread[:-apart][same] * np.uint64(3) + mix(spread[apart:][same])))
    return np.concatenate(keys) if keys else np.zeros(0, np.uint64)


def prefix(tokens: np.ndarray, rank: np.ndarray, threshold: float) -> tuple[np.ndarray, int, int, np.ndarray]:
    """What one set, sorted, is indexed by: its rare tokens up to the end of
    the level in which its prefix ends; how many of them are in earlier
    levels; how many of the last level the prefix may leave out, the most
    frequent ones; and the keys of its pairs of frequent tokens. ``rank`` is
    the place of each token among the frequent ones, -1 for rare ones."""
    rare = tokens[rank < 0]
    missing = len(tokens) - int(np.ceil(threshold * len(tokens) - 1e-9))
    if len(rare) <= missing:
        frequent = np.flatnonzero(rank >= 0)
        frequent = tokens[frequent[np.argsort(rank[frequent])]]
        return rare, len(rare), 0, _pair_keys(frequent, len(tokens), missing - len(rare))
    width = int(min(1.0, LEVEL_PREFIXES * (1 - threshold) + 1e-3) * 2**64)
    level = int(rare[missing]) // width
    begin, end = np.searchsorted(rare, np.array([level * width, min((level + 1) * width, 2**64 - 1)], np.uint64))
    end = len(rare) if (level + 1) * width >= 2**64 else int(end)
    return rare[:end], int(begin), end - missing - 1, np.zeros(0, np.uint64)


def _frequent_tokens(docs: DataFrame, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingles of the frequent classes, sorted, and the place of each in the
    order from the least to the most frequent. Each task counts a block of
    documents at a time and reports what occurs three times or more in it."""

    def often(tokens):
        tokens, counts = np.unique(np.concatenate(tokens), return_counts=True)
        found = counts >= 3
        return pa.record_batch([pa.array(tokens[found].view(np.int64)), pa.array(counts[found])], ["token", "n"])

    def count(batches):
        held = []
        for batch in batches:
            for _, _, data, offsets in text_blocks(batch.column(0)):
                held.append(shingle_sets(data, offsets, width)[0])
                if sum(map(len, held)) >= COUNTED_TOKENS:
                    yield often(held)
                    held = []
        if held:
            yield often(held)

    counted = docs.select("text").mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
    top = counted.where(F.col("n") >= FREQUENT_DOCUMENTS).orderBy(F.desc("n"), "token").limit(FREQUENT_TOKENS)
    found = top.toPandas()
    tokens = found["token"].to_numpy(np.int64).view(np.uint64)
    rank = np.arange(len(tokens), dtype=np.int32)[::-1]
    order = np.argsort(tokens)
    return tokens[order], rank[order]


def _ranks(tokens: np.ndarray, frequent: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """Places of tokens among the frequent ones, -1 for all others."""
    if not len(frequent):
        return np.full(len(tokens), -1, np.int32)
    at = np.minimum(np.searchsorted(frequent, tokens), len(frequent) - 1)
    return np.where(frequent[at] == tokens, rank[at], np.int32(-1))


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    ends = np.concatenate([[0], np.cumsum([len(x) for x in arrays])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(arrays).view(np.int64)))


def _nodes(docs: DataFrame, width: int, threshold: float) -> DataFrame:
    """``(doc_id, text_key, n_shingles, node, tokens, sure, spare, pairs)``
    for each document; the last four are its :func:`prefix`."""
    shared = docs.sparkSession.sparkContext.broadcast(_frequent_tokens(docs, width))

    def index(batches):
        for batch in batches:
            for row, end, data, offsets in text_blocks(batch.column(2)):
                tokens, first = shingle_sets(data, offsets, width)
                rank = _ranks(tokens, *shared.value)
                sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(tokens))])
                sizes = np.diff(first)
                nodes = mix(sums[first[1:]] - sums[first[:-1]] + sizes.astype(np.uint64))
                rare, sure, spare, pairs = zip(*[prefix(tokens[a:b], rank[a:b], threshold) for a, b in zip(first[:-1], first[1:])])
                yield pa.record_batch(
                    [
                        batch.column(0)[row:end],
                        batch.column(1)[row:end],
                        pa.array(sizes),
                        pa.array(nodes.view(np.int64)),
                        _lists(rare),
                        pa.array(sure, pa.int32()),
                        pa.array(spare, pa.int32()),
                        _lists(pairs),
                    ],
                    ["doc_id", "text_key", "n_shingles", "node", "tokens", "sure", "spare", "pairs"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    columns = "text_key long, n_shingles long, node long, tokens array<long>, sure int, spare int, pairs array<long>"
    return keyed.mapInArrow(index, f"doc_id {kind}, {columns}")


def _shared_tokens(nodes: DataFrame) -> np.ndarray:
    """A table of bits, packed, in which :func:`_marked` finds every token
    that two or more rows of ``nodes`` have, and few others."""
    total = nodes.agg(F.sum("n_shingles")).first()[0] or 0
    bits = min(max(1 << int(total).bit_length(), 8 * TOKEN_GROUPS), SHARED_BITS) // TOKEN_GROUPS

    def dealt(held):
        tokens = np.concatenate(held)
        group = (tokens & np.uint64(TOKEN_GROUPS - 1)).astype(np.int32)
        order = np.argsort(group, kind="stable")
        rest = (tokens[order] // np.uint64(TOKEN_GROUPS)).astype(np.uint32)
        ends = np.searchsorted(group[order], np.arange(TOKEN_GROUPS + 1))
        parts = [(g, rest[a:b].tobytes()) for g, (a, b) in enumerate(zip(ends[:-1], ends[1:])) if b > a]
        groups, hashes = zip(*parts) if parts else ((), ())
        return pa.record_batch([pa.array(groups, pa.int32()), pa.array(hashes, pa.binary())], ["group", "hashes"])

    def deal(batches):
        held = []
        for batch in batches:
            held.append(batch.column(0).flatten().to_numpy(zero_copy_only=False).view(np.uint64))
            if sum(map(len, held)) >= COUNTED_TOKENS:
                yield dealt(held)
                held = []
        if held:
            yield dealt(held)

    def mark(part: pd.DataFrame) -> pd.DataFrame:
        hashes = np.sort(np.concatenate([np.frombuffer(x, np.uint32) for x in part["hashes"]]))
        marks = np.zeros(bits, bool)
        marks[hashes[1:][hashes[1:] == hashes[:-1]] % np.uint32(bits)] = True
        return pd.DataFrame({"group": part["group"].iloc[:1], "marks": [np.packbits(marks).tobytes()]})

    marked = nodes.select("tokens").mapInArrow(deal, "group int, hashes binary").groupBy("group").applyInPandas(mark, "group int, marks binary")
    table = np.zeros((TOKEN_GROUPS, bits // 8), np.uint8)
    for row in marked.toLocalIterator():
        table[row.group] = np.frombuffer(row.marks, np.uint8)
    return table


def _marked(tokens: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Whether each token is marked in a table of :func:`_shared_tokens`."""
    group, rest = tokens & np.uint64(TOKEN_GROUPS - 1), (tokens // np.uint64(TOKEN_GROUPS)).astype(np.uint32)
    at = rest % np.uint32(8 * table.shape[1])
    return (table[group, at >> np.uint32(3)] >> (np.uint32(7) - (at & np.uint32(7))).astype(np.uint8)) & np.uint8(1) > 0


def _shared_prefixes(nodes: DataFrame) -> DataFrame:
    """``(node, tokens, sure, spare, pairs)`` of ``nodes``, with hardly any
    tokens that only one row has."""
    shared = nodes.sparkSession.sparkContext.broadcast(_shared_tokens(nodes))

    def keep(batches):
        for batch in batches:
            lists = batch.column(1)
            tokens = lists.flatten().to_numpy(zero_copy_only=False)
            first = np.concatenate([[0], np.cumsum(np.diff(lists.offsets.to_numpy()))])
            found = _marked(tokens.view(np.uint64), shared.value)
            kept = np.concatenate([[0], np.cumsum(found)])
            sure = kept[first[:-1] + batch.column(2).to_numpy()] - kept[first[:-1]]
            left = pa.ListArray.from_arrays(pa.array(kept[first].astype(np.int32)), pa.array(tokens[found]))
            yield pa.record_batch([batch.column(0), left, pa.array(sure.astype(np.int32)), *batch.columns[3:]], batch.schema.names)

    columns = "node long, tokens array<long>, sure int, spare int, pairs array<long>"
    return nodes.select("node", "tokens", "sure", "spare", "pairs").mapInArrow(keep, columns)


def _keys(nodes: DataFrame) -> DataFrame:
    """``(node, key)``: the tokens and pairs of tokens in each node's prefix,
    without tokens that no other node has."""
    prefixes = _shared_prefixes(nodes).where("size(tokens) > 0 or size(pairs) > 0")
    sets = prefixes.groupBy("node").agg(F.first(F.struct("tokens", "sure", "spare", "pairs")).alias("prefix")).select("node", "prefix.*")
    tokens = sets.select("node", "sure", "spare", F.posexplode("tokens").alias("place", "key"))
    tokens = tokens.select("node", "key", F.when(F.col("place") >= F.col("sure"), F.col("spare")).otherwise(-1).alias("spare"))
    counts = tokens.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    level = Window.partitionBy("node", "spare").orderBy(F.desc("n"), "key")
    single = tokens.join(counts, "key").withColumn("place", F.row_number().over(level)).where("place > spare")
    return single.select("node", "key").unionByName(sets.select("node", F.explode("pairs").alias("key")))


def _families(nodes: DataFrame) -> DataFrame:
    """``(node, family)``: for each key that nodes share, all of them are in
    the family of the smallest one."""
    keys = saved(_keys(nodes), "prefix-keys")
    shared = keys.groupBy("key").agg(F.min("node").alias("family"), F.max("node").alias("high")).where("family < high").select("key", "family")
    return keys.join(small(saved(shared, "shared-keys")), "key").select("node", "family").distinct()


def _compare(width: int, threshold: float):
    """A function that verifies all pairs of one block, or between two, but
    for those that an earlier family has as well."""
    percent = round(threshold * 100, 6)

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("node")
        second = (group["block"] != group["left"]).to_numpy()
        sets = [np.frombuffer(x, np.uint64) for x in group["tokens"]]
        sizes = np.array([len(s) for s in sets])
        tokens, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
        _, ids, counts = np.unique(tokens, return_inverse=True, return_counts=True)
        order = np.flatnonzero(counts[ids] > 1)
        order = order[np.argsort(ids[order], kind="stable")]
        _, ids = np.unique(ids[order], return_inverse=True)
        owner, common = owner[order], np.zeros((len(sets), len(sets)), np.float32)
        for at in range(0, int(ids[-1]) + 1 if len(ids) else 0, 4096):
            part = slice(*np.searchsorted(ids, [at, at + 4096]))
            has = np.zeros((len(sets), 4096), np.float32)
            has[owner[part], ids[part] - at] = 1
            common += has @ has.T
        union = sizes[:, None] + sizes[None, :] - common.astype(np.float64)
        linked = common.astype(np.float64) * 100 >= percent * union
        if second.any():  # pairs inside either block are compared elsewhere
            linked &= second[:, None] != second[None, :]
        np.fill_diagonal(linked, False)
        families = np.concatenate(group["families"].to_list())
        member = np.repeat(np.arange(len(sets)), [len(f) for f in group["families"]])
        for earlier in np.unique(families[families < group["family"].iloc[0]]):
            both = member[families == earlier]
            linked[np.ix_(both, both)] = False
        links = linked @ group["copies"].to_numpy(np.float64)
        np.fill_diagonal(linked, True)
        low = np.arange(len(sets))
        while True:
            new = np.array([low[row].min() for row in linked])
            new = new[new]
            if (new == low).all():
                break
            low = new
        node = group["node"].to_numpy()
        out = pd.DataFrame({"node": node, "other": node[low], "links": links.astype(np.int64)})
        return out[out["links"] > 0]

    return compare


def _links(docs: DataFrame, nodes: DataFrame, width: int, threshold: float) -> DataFrame:
    """``(node, other, links)``: verified links that hold each group
    together, and how many documents with other texts each node links to
    within one comparison."""
    families = saved(_families(nodes), "families")
    owners = nodes.groupBy("node").agg(
        F.min(F.struct("doc_id", "text_key")).alias("one"), F.count(F.lit(1)).alias("copies"), F.max("n_shingles").alias("size")
    )
    owners = owners.join(families, "node")
    parts = F.greatest(F.count(F.lit(1)) / BLOCK_NODES, F.sum("size") / BLOCK_SHINGLES)
    members = owners.join(owners.groupBy("family").agg(F.ceil(parts).alias("blocks")), "family")
    # A node's families in order, each with its number of blocks.
    members = members.groupBy("node", "copies", F.col("one.doc_id").alias("owner_id"), F.col("one.text_key").alias("text_key")).agg(
        F.sort_array(F.collect_list(F.struct("family", "blocks"))).alias("places")
    )
    members = members.select("node", "copies", "owner_id", "text_key", F.col("places.family").alias("families"), F.col("places.blocks").alias("blocks"))
    members = small(saved(members, "family-members"))
    texts = docs.withColumn("text_key", F.xxhash64("text")).join(members, "text_key").where(F.col("doc_id").eqNullSafe(F.col("owner_id")))

    def sets(batches):
        for batch in batches:
            for row, end, data, offsets in text_blocks(batch.column(0)):
                tokens, first = shingle_sets(data, offsets, width)
                raw = pa.array([tokens[a:b].tobytes() for a, b in zip(first[:-1], first[1:])], pa.binary())
                yield pa.record_batch([*(c[row:end] for c in batch.columns[1:]), raw], [*batch.schema.names[1:], "tokens"])

    full = texts.select("text", "node", "copies", "families", "blocks").mapInArrow(
        sets, "node long, copies long, families array<long>, blocks array<long>, tokens binary"
    )
    full = full.select("node", "copies", "families", "tokens", F.inline(F.arrays_zip(F.col("families").alias("family"), F.col("blocks").alias("blocks"))))
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    dealt = full.withColumn("block", block).withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks").cast("int") - 1)))
    dealt = dealt.withColumn("left", F.least("block", "with")).withColumn("right", F.greatest("block", "with"))
    return dealt.groupBy("family", "left", "right").applyInPandas(_compare(width, threshold), "node long, other long, links long")


def similar_documents(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Groups of documents whose sets of ``width``-word shingles reach a
    Jaccard similarity of ``threshold``, directly or through others.

    Words are runs of characters other than ASCII white space, with A-Z
    lower-cased. Returns a row for each row of ``documents``: ``doc_id``,
    ``n_shingles`` (size of its set), ``component_id`` (smallest id of its
    group, its own if it has no link) and ``n_links`` (rows it is linked
    with). A NULL or wordless text has an empty set and no links. Repeated
    rows are linked with each other; a NULL id takes part in links but never
    names a group unless the group has no other. Other columns are ignored.
    An empty table has no rows in the result, and texts of any length are
    taken whole. The threshold must be over 0.5.
    """
    if not 0.5 < threshold <= 1:
        raise ValueError(f"threshold {threshold} is not over 0.5 and up to 1")
    docs = documents.select(column(id_column).alias("doc_id"), column(text_column).alias("text"))
    nodes = saved(_nodes(docs, width, threshold), "shingle-nodes")
    links = saved(_links(docs, nodes.where("n_shingles > 0"), width, threshold), "links")
    groups = connected_components(links.select("node", "other"))
    sets = nodes.where("n_shingles > 0").groupBy("node").agg(F.min("doc_id").alias("low"), F.count(F.lit(1)).alias("copies"))
    counts = links.groupBy("node").agg(F.sum("links").alias("others"))
    sets = sets.join(groups, "node", "left").join(counts, "node", "left").withColumn("component", F.coalesce("component", "node"))
    lowest = sets.groupBy("component").agg(F.min("low").alias("component_id"))
    named = sets.join(lowest, "component").select(
        "node", "component_id", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links")
    )
    return nodes.join(named, "node", "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
        F.when(F.col("n_shingles") > 0, F.col("n_links")).otherwise(0).alias("n_links"),
    )
