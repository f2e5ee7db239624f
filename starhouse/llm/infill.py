"""Fill-in-middle transformation: a text's middle moves behind its suffix, so
that a model that reads from left to right learns to fill gaps.

A text is a piece table: descriptors ``(buffer, begin, end)`` over buffers that
never change, one with the text and one with the sentinels. Cutting splits a
descriptor, an arrangement permutes them, the inverse permutation restores the
text, and hashes run over what the descriptors show. Text is copied only once,
when the result is written.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starhouse.llm.batches import ASCII_SPACE, text_blocks, word_spans
from starhouse.llm.corpus import column

SENTINELS = b"<P><S><M>"
PREFIX, SUFFIX, MIDDLE = (0, 3), (3, 6), (6, 9)

# Sentinels of each form in their order, each before the part that it announces
# (0 the prefix, 1 the middle, 2 the suffix). In "spm" the middle continues the prefix.
ARRANGEMENTS = {
    "psm": ((PREFIX, 0), (SUFFIX, 2), (MIDDLE, 1)),
    "spm": ((SUFFIX, 2), (PREFIX, 0), (MIDDLE, 1)),
}

Descriptor = tuple[memoryview, int, int]


def split(pieces: list[Descriptor], at: int) -> list[Descriptor]:
    """The same content with a border after ``at`` bytes."""
    out = []
    for buffer, begin, end in pieces:
        if 0 <= at <= end - begin:
            out += [(buffer, begin, begin + at), (buffer, begin + at, end)]
        else:
            out.append((buffer, begin, end))
        at = at - (end - begin) if at > end - begin else -1
    return out


def arranged(parts: list[Descriptor], form: str) -> list[Descriptor]:
    """Prefix, middle and suffix behind their sentinels, in the form's order."""
    sentinels = memoryview(SENTINELS)
    return [piece for (begin, end), part in ARRANGEMENTS[form] for piece in ((sentinels, begin, end), parts[part])]


def restored(output: memoryview, form: str) -> list[Descriptor]:
    """The original text as descriptors over an arranged one. Each sentinel
    occurs once, since texts that hold one are never arranged."""
    if form == "plain":
        return [(output, 0, len(output))]
    whole = output.tobytes()
    borders = [whole.index(SENTINELS[begin:end]) for (begin, end), _ in ARRANGEMENTS[form]] + [len(output)]
    parts = {part: (output, at + 3, end) for (_, part), at, end in zip(ARRANGEMENTS[form], borders, borders[1:])}
    return [parts[i] for i in range(3)]


def shown(pieces: list[Descriptor]) -> Iterator[memoryview]:
    return (buffer[begin:end] for buffer, begin, end in pieces)


def digest(pieces: list[Descriptor]) -> str:
    """SHA-256 of the content, piece by piece."""
    sha = hashlib.sha256()
    for view in shown(pieces):
        sha.update(view)
    return sha.hexdigest()


def strings(rows: list[list[Descriptor]]) -> pa.Array:
    return pa.array([b"".join(shown(pieces)) for pieces in rows], pa.binary()).cast(pa.string())


def holds_sentinel(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Which texts of a block contain a sentinel."""
    kinds = np.frombuffer(SENTINELS, np.uint8)[1::3]
    at = np.flatnonzero((data[:-2] == ord("<")) & np.isin(data[1:-1], kinds) & (data[2:] == ord(">")))
    row = np.searchsorted(offsets, at, "right") - 1
    found = np.zeros(len(offsets) - 1, bool)
    found[row[at + 3 <= offsets[row + 1]]] = True
    return found


def draws(doc_id: Column, seed: int) -> list[Column]:
    """Four numbers below 2**32 that depend on the seed and the id alone."""
    sha = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(sha, 1 + 8 * i, 8), 16, 10).cast("long").alias(f"draw{i}") for i in range(4)]


def infilled_documents(
    documents: DataFrame,
    seed: int = 42,
    infill_percent: int = 50,
    suffix_first_percent: int = 80,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """``(doc_id, n, form, prefix_chars, middle_chars, output, output_sha256)``
    for each row.

    A text is cut between two of its ``n`` units, a word with the white space
    before it (white space at the end is a unit of its own). ``infill_percent``
    of the ids are arranged, ``suffix_first_percent`` of these as ``spm``, the
    others as ``psm``; the rest stay ``plain``. So do empty texts and texts that
    hold a sentinel, whose form could not be undone.

    A NULL text counts as empty. Rows without an id share their draws, as do
    repeated ids. Texts of any length are taken whole, an empty table gives no
    rows, and other columns are ignored."""

    def arrange(batches):
        for batch in batches:
            for row, end, data, offsets in text_blocks(batch.column(1)):
                _, ends, first = word_spans(data, offsets, ASCII_SPACE)
                words, filled = np.diff(first), np.diff(offsets) > 0
                units = words + (filled & ASCII_SPACE[np.append(data, 0)[offsets[1:] - 1]])
                a, b, share, order = (batch.column(i).slice(row, end - row).to_numpy() for i in range(2, 6))

                def border(k):
                    at = np.append(ends, 0)[np.minimum(first[:-1] + k - 1, len(ends))]
                    return np.where(k == 0, offsets[:-1], np.where(k <= words, at, offsets[1:]))

                cuts = np.sort([a % (units + 1), b % (units + 1)], axis=0)
                left, right = border(cuts[0]), border(cuts[1])
                plain = ~filled | holds_sentinel(data, offsets) | (share % 100 >= infill_percent)
                forms = np.where(plain, "plain", np.where(order % 100 < suffix_first_percent, "spm", "psm"))
                chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
                text, rows = memoryview(data), []
                for i, form in enumerate(forms.tolist()):
                    begin = int(offsets[i])
                    pieces = [(text, begin, int(offsets[i + 1]))]
                    if form != "plain":
                        head, tail = split(pieces, int(left[i]) - begin)
                        pieces = arranged([head, *split([tail], int(right[i] - left[i]))], form)
                    rows.append(pieces)
                yield pa.record_batch(
                    [
                        batch.column(0).slice(row, end - row), pa.array(units, pa.int64()), pa.array(forms, pa.string()),
                        pa.array(chars[left] - chars[offsets[:-1]], pa.int64(), mask=plain), pa.array(chars[right] - chars[left], pa.int64(), mask=plain),
                        strings(rows), pa.array(map(digest, rows), pa.string()),
                    ],
                    ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output", "output_sha256"],
                )

    docs = documents.select(column(id_column).alias("doc_id"), column(text_column).alias("text"))
    docs = docs.select("doc_id", "text", *draws(F.col("doc_id"), seed))
    return docs.mapInArrow(
        arrange,
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n long, form string, prefix_chars long, middle_chars long, output string, output_sha256 string",
    )


def restored_documents(infilled: DataFrame) -> DataFrame:
    """``infilled`` (see :func:`infilled_documents`) with the original ``text``
    in place of ``output``, rebuilt from ``form`` and ``output`` alone, and its
    ``text_sha256``. A NULL output gives an empty text; every row stays."""
    kept = [c for c in infilled.columns if c not in ("form", "output")]

    def restore(batches):
        for batch in batches:
            for row, end, data, offsets in text_blocks(batch.column(1)):
                part, text = batch.slice(row, end - row), memoryview(data)
                rows = [restored(text[a:b], form) for form, a, b in zip(part.column(0).to_pylist(), offsets.tolist(), offsets[1:].tolist())]
                yield pa.record_batch(
                    [part.column(0), *part.columns[2:], strings(rows), pa.array(map(digest, rows), pa.string())], ["form", *kept, "text", "text_sha256"]
                )

    rows = infilled.select("form", "output", *[column(c) for c in kept])
    return rows.mapInArrow(restore, rows.drop("output").schema.add("text", "string").add("text_sha256", "string"))
