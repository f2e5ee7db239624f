"""Quality rules on repetition within a text, from a suffix array of words.

The suffixes of all texts in a block are sorted together by prefix
doubling, where only suffixes that still have an equal partner in their own
text are sorted again. Neighbours in that order share the longest common
prefixes, which are the maximal repeated substrings. Those of ``MIN_REPEAT``
words or more are laid over the text; the share of words they cover and the
longest of them are limited.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starhouse.llm.batches import ASCII_SPACE, count_between, span_hashes, text_blocks, word_spans
from starhouse.llm.corpus import column

MIN_REPEAT = 8
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
LINE_BREAK = np.arange(256) == 0x0A
CONTINUES = (np.arange(256) & 0xC0) == 0x80  # later bytes of a character


def repeated_lengths(words: np.ndarray, first: np.ndarray, shortest: int = MIN_REPEAT) -> np.ndarray:
    """For each word, how many words from there on occur elsewhere in its
    text as well; 0 if fewer than ``shortest``. ``words`` are hashes and
    ``first`` the bounds of the texts."""
    n = len(words)
    longest = np.zeros(n, np.int64)
    if not n:
        return longest
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    end = first[1:][text]
    # Ranks by one word within the text: the place of the first equal suffix.
    order = np.lexsort((words, text))
    head = np.ones(n, bool)
    head[1:] = (words[order[1:]] != words[order[:-1]]) | (text[order[1:]] != text[order[:-1]])
    place = np.maximum.accumulate(np.where(head, np.arange(n), 0))
    rank = np.empty(n, np.int64)
    rank[order] = place
    ranks, step = [rank], 1
    alone = head & np.append(head[1:], True)
    active = order[~alone]
    kept = None
    while len(active):
        if step >= shortest and kept is None:
            kept = active
        rank = ranks[-1].copy()
        after = active + step
        follows = np.where(after < end[active], ranks[-1][np.minimum(after, n - 1)] + 1, 0)
        order = np.lexsort((follows, ranks[-1][active]))
        active, follows = active[order], follows[order]
        group = ranks[-1][active]
        new_group = np.ones(len(active), bool)
        new_group[1:] = group[1:] != group[:-1]
        head = new_group.copy()
        head[1:] |= follows[1:] != follows[:-1]
        at = np.arange(len(active))
        rank[active] = group + np.maximum.accumulate(np.where(head, at, 0)) - np.maximum.accumulate(np.where(new_group, at, 0))
        ranks.append(rank)
        active = active[~(head & np.append(head[1:], True))]
        step *= 2
    if kept is None:
        return longest
    suffixes = kept[np.argsort(ranks[-1][kept], kind="stable")]
    a, b, common = suffixes[:-1], suffixes[1:], np.zeros(len(suffixes) - 1, np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        x, y = a + common, b + common
        inside = (x < end[a]) & (y < end[b])
        equal = inside & (ranks[level][np.minimum(x, n - 1)] == ranks[level][np.minimum(y, n - 1)])
        common += equal * (1 << level)
    common[text[a] != text[b]] = 0
    np.maximum.at(longest, a, common)
    np.maximum.at(longest, b, common)
    longest[longest < shortest] = 0
    return longest


def _measure(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    starts, ends, first = word_spans(data, offsets, ASCII_SPACE)
    lengths = repeated_lengths(span_hashes(data, starts, ends), first)
    begins = np.flatnonzero(lengths)
    edges = np.bincount(begins, minlength=len(starts) + 1) - np.bincount(begins + lengths[begins], minlength=len(starts) + 1)
    longest = np.zeros(len(offsets) - 1, np.int64)
    np.maximum.at(longest, np.searchsorted(first, begins, "right") - 1, lengths[begins])
    # Lines with a word, and those of them that are new in their text.
    line_start, line_end, first_line = word_spans(data, offsets, LINE_BREAK)
    worded = np.searchsorted(starts, line_end) > np.searchsorted(starts, line_start)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(first_line))[worded]
    lines = span_hashes(data, line_start[worded], line_end[worded])
    order = np.lexsort((lines, owner))
    again = (lines[order[1:]] == lines[order[:-1]]) & (owner[order[1:]] == owner[order[:-1]])
    return {
        "n_words": np.diff(first),
        "word_chars": count_between(~ASCII_SPACE[data] & ~CONTINUES[data], offsets),
        "n_symbols": count_between(SYMBOLS[data], offsets),
        "n_dup_lines": np.bincount(owner[order[1:]][again], minlength=len(offsets) - 1),
        "n_repeat_words": count_between(np.cumsum(edges)[:-1] > 0, first),
        "longest_repeat": longest,
    }


def quality_rules(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    min_words: int = 20,
    max_repeated: float = 0.25,
    max_longest: int = 50,
) -> DataFrame:
    """Measure every text and decide whether to keep it.

    Words are runs of characters other than ASCII white space. Returns for
    each row ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols`` (of
    ``#*$%&|<>``), ``n_dup_lines`` (lines with a word that equal an earlier
    line), ``n_repeat_words`` (words covered by substrings of eight words or
    more that occur twice), ``longest_repeat``, ``base_failed`` (fewer than
    ``min_words`` words, or over 30 % of them repeated) and ``kept``: not
    failed, at most ``max_repeated`` of the words covered, and no repeat of over
    ``max_longest`` words.

    A NULL or empty text has no words and isn't kept. Texts of any length are
    measured whole, repeated rows each have a row, an empty table gives none,
    and other columns are ignored.
    """

    def measure(batches):
        for batch in batches:
            for row, end, data, offsets in text_blocks(batch.column(1)):
                found = _measure(data, offsets)
                words, repeats = found["n_words"], found["n_repeat_words"]
                failed = (words < min_words) | (100 * repeats > 30 * words)
                kept = ~failed & (repeats <= max_repeated * words) & (found["longest_repeat"] <= max_longest)
                columns = [batch.column(0)[row:end], *map(pa.array, found.values()), pa.array(failed), pa.array(kept)]
                yield pa.record_batch(columns, ["doc_id", *found, "base_failed", "kept"])

    docs = documents.select(column(id_column).alias("doc_id"), column(text_column).alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(
        measure,
        f"doc_id {kind}, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
        " longest_repeat long, base_failed boolean, kept boolean",
    )
