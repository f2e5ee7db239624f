"""Identify languages with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of the byte n-grams that are typical for
it. The filters are stored side by side: one table of integers for each 64
languages, in which bit ``l`` of an entry belongs to the ``l``-th of them. The
AND of an n-gram's entries is the bitmask of all languages that contain it. A text's n-grams are
counted per language, the counts are corrected for the false positives that
each filter's fill leads to, and the language with the highest share wins.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.llm.batches import count_between, text_blocks
from starhouse.llm.corpus import column, hash_sample

NGRAM = 4
TABLE_BITS = 18
HASHES = (0x9E3779B1, 0x85EBCA77)
TABLE_LANGUAGES = 64

# ASCII letters in lower case, bytes of other characters as they are, and a
# space for everything else.
_FOLD = np.full(256, 0x20, np.uint8)
_FOLD[0x80:] = np.arange(0x80, 0x100)
_FOLD[0x61:0x7B] = _FOLD[0x41:0x5B] = np.arange(0x61, 0x7B)


def _ngrams(data: np.ndarray) -> np.ndarray:
    """The n-gram that begins at each byte, as a 32-bit integer."""
    folded = _FOLD[data].astype(np.uint32)
    grams = folded.copy()
    for k in range(1, NGRAM):
        grams[:-k] |= folded[k:] << np.uint32(8 * k)
    return grams


def _padded(texts: pa.Array) -> pa.Array:
    """Texts between two spaces on each side, so short ones have n-grams."""
    texts = pc.fill_null(texts, "")
    return pc.binary_join_element_wise("  ", texts, "  ", "")


@dataclass
class LanguageFilters:
    languages: list[str]
    tables: list[np.ndarray]
    false_rates: np.ndarray

    def masks(self, grams: np.ndarray, table: np.ndarray) -> np.ndarray:
        """For each n-gram the bitmask of the languages that contain it."""
        found = None
        for h in HASHES:
            entry = table[(grams * np.uint32(h)) >> np.uint32(32 - TABLE_BITS)]
            found = entry if found is None else found & entry
        return found

    def shares(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """For each text (row) and language the share of the text's n-grams
        that the language contains, without false positives."""
        grams = _ngrams(data)
        ends = np.maximum(offsets[1:] - NGRAM + 1, offsets[:-1])
        bounds = np.stack([offsets[:-1], ends], 1).ravel()
        total = np.maximum(ends - offsets[:-1], 1)
        shares = np.empty((len(total), len(self.languages)))
        for l, rate in enumerate(self.false_rates):
            if l % TABLE_LANGUAGES == 0:
                masks = self.masks(grams, self.tables[l // TABLE_LANGUAGES])
            hits = count_between((masks >> masks.dtype.type(l % TABLE_LANGUAGES)) & masks.dtype.type(1), bounds)[::2]
            shares[:, l] = np.clip((hits / total - rate) / (1 - rate), 0, 1)
        return shares


def fit_filters(rows: pd.DataFrame, typical: float = 0.25) -> LanguageFilters:
    """Filters from ``text`` and ``lang``. A language contains the n-grams
    it uses at ``typical`` times the rate, at least, of the language that
    uses them most; those seen once are left out."""
    languages = sorted(rows["lang"].unique())
    grams, counts, owner = [], [], []
    for l, lang in enumerate(languages):
        data = np.frombuffer("  ".join(rows.loc[rows["lang"] == lang, "text"]).encode(), np.uint8)
        g, n = np.unique(_ngrams(data), return_counts=True)
        grams.append(g[n > 1])
        counts.append(n[n > 1] / max(len(data), 1))
        owner.append(np.full((n > 1).sum(), l))
    grams, counts, owner = map(np.concatenate, (grams, counts, owner)) if languages else (np.zeros(0, np.uint32), np.zeros(0), np.zeros(0, int))
    _, same = np.unique(grams, return_inverse=True)
    most = np.zeros(same.max() + 1 if len(same) else 0)
    np.maximum.at(most, same, counts)
    keep = counts >= typical * most[same]
    grams, owner, tables, fill = grams[keep], owner[keep], [], []
    for begin in range(0, len(languages), TABLE_LANGUAGES):
        count = min(len(languages) - begin, TABLE_LANGUAGES)
        kind = next(t for t in (np.uint8, np.uint16, np.uint32, np.uint64) if np.iinfo(t).bits >= count)
        mine, table = (owner >= begin) & (owner < begin + count), np.zeros(1 << TABLE_BITS, kind)
        for h in HASHES:
            at = (grams[mine] * np.uint32(h)) >> np.uint32(32 - TABLE_BITS)
            np.bitwise_or.at(table, at, np.left_shift(kind(1), (owner[mine] - begin).astype(kind)))
        tables.append(table)
        fill += [((table >> kind(l)) & kind(1)).mean() for l in range(count)]
    return LanguageFilters(languages, tables, np.array(fill) ** len(HASHES))


def has_letter(data: bytes) -> bool:
    return any(c.isalpha() for c in data.decode("utf-8", "replace"))


def identified_languages(
    documents: DataFrame, examples: DataFrame, id_column: str = "doc_id", text_column: str = "text",
    language_column: str = "lang", sample_rows: int = 6000,
) -> DataFrame:
    """The language of every text in ``documents``, learned from about
    ``sample_rows`` of the ``examples`` that have a language and a text.

    Returns ``(doc_id, lang_pred, score)`` for each row. ``score`` is the
    winner's part of all languages' shares. A text that is NULL or has no
    letter gets ``und`` and 0; so does every text if there is nothing to
    learn from. Where no language contains any of a text's n-grams, the
    first language is given with score 0. Repeated rows each have a row;
    other columns are ignored.
    """
    usable = examples.select(column(id_column).alias("id"), column(text_column).alias("text"), column(language_column).alias("lang"))
    usable = usable.where("lang is not null and text is not null")
    rows = hash_sample(usable, [F.col("id")], sample_rows).select("text", "lang").toPandas()
    shared = documents.sparkSession.sparkContext.broadcast(fit_filters(rows))

    def identify(batches):
        filters = shared.value
        names = np.array([*filters.languages, "und"], object)
        for batch in batches:
            for row, end, data, offsets in text_blocks(_padded(batch.column(1))):
                if filters.languages:
                    shares = filters.shares(data, offsets)
                    best = shares.argmax(1)
                    score = shares.max(1) / np.maximum(shares.sum(1), 1e-12)
                else:
                    best, score = np.zeros(end - row, int), np.zeros(end - row)
                letters = count_between((_FOLD[data] > 0x20) & (data < 0x80), offsets)
                for i in np.flatnonzero(letters == 0):
                    if not has_letter(data[offsets[i] : offsets[i + 1]].tobytes()):
                        best[i], score[i] = len(names) - 1, 0.0
                yield pa.record_batch(
                    [batch.column(0)[row:end], pa.array(names[best], pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"]
                )

    docs = documents.select(column(id_column).alias("doc_id"), column(text_column).alias("text"))
    return docs.mapInArrow(identify, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double")
