"""Token ids of whole text columns from the ``tokenizers`` library."""

from __future__ import annotations

import codecs
import os
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from tokenizers import Tokenizer

from starhouse.llm.batches import SegmentCache, text_blocks, word_spans

BLOCK_BYTES = 2 << 20

_SPACE = np.isin(np.arange(256), [0x0A, 0x20])
_LETTER = np.array([chr(b).isalpha() and b < 0x80 for b in range(256)])
# ASCII marks but the apostrophe of contractions.
_MARK = np.array([0x20 < b < 0x7F and not chr(b).isalnum() and chr(b) != "'" for b in range(256)])
# Letters from U+00C0 to U+017F, two bytes each, that are one letter in lower case too.
_LATIN = np.array([chr(c).isalpha() and chr(c).lower().isalpha() for c in range(0xC0, 0x180)])
# Byte-level tokenizers show each byte as a printable character: itself if it
# is one in Latin-1, else the next one from U+0100 on.
_HIDDEN = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_CHARACTERS = "".join(chr(0x100 + _HIDDEN.index(b) if b in _HIDDEN else b) for b in range(256))


def _cut_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut words of letters with marks after them between the two, and write
    their letters in lower case. Returns the bytes and the starts and ends of all
    pieces; other words stay whole and as they are."""
    letter, mark = _LETTER[data], _MARK[data]
    lead = np.flatnonzero((data >= 0xC3) & (data <= 0xC5))
    code = ((data[lead].astype(np.int64) - 0xC3) << 6) + data[lead + 1] - 0x80
    lead, code = lead[_LATIN[code]], code[_LATIN[code]]
    letter[lead] = letter[lead + 1] = True
    other = ~(letter | mark | _SPACE[data])
    other[1:] |= letter[1:] & mark[:-1]
    other[starts] = ~letter[starts]
    whole = np.zeros(len(starts) + 1, bool)
    whole[np.searchsorted(starts, np.flatnonzero(other), "right")] = True
    upper = np.concatenate([np.flatnonzero((data >= 0x41) & (data <= 0x5A)), lead[code < 0x1F] + 1])
    lower = data.copy()
    lower[upper[~whole[np.searchsorted(starts, upper, "right")]]] += 32
    cuts = np.flatnonzero(mark[1:] & letter[:-1]) + 1
    cuts = cuts[~whole[np.searchsorted(starts, cuts, "right")]]
    return lower, *(np.sort(np.concatenate([x, cuts]), kind="stable") for x in (starts, ends))


class WordTokenizer:
    """Encodes as a tokenizer file does, without special tokens around a
    text. The tokenizer has to treat words between spaces or line breaks one by
    one and to drop those (byte-pair encoding with word ends), so words that recur
    are encoded once."""

    def __init__(self, file: str, ordinary_specials: bool = False):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core
        self.tokenizer = Tokenizer.from_file(file)
        # The names of special tokens in a text are then ordinary text.
        self.tokenizer.encode_special_tokens = ordinary_specials
        self.pieces = SegmentCache(lambda piece: next(self._encoded([piece])), 600_000)
        # Whether the file folds case, parts marks from letters and shows bytes as the usual characters to its model.
        self.direct = True
        probes = ["Aa", "straße", "ÉTÉ", "ñandú", "Übergrößenträger", "Œuvres", "End.", "a##"]
        self.direct = all(np.array_equal(ids, self._ids(w)) for w, ids in zip(probes, self.encode(probes)))
        self.pieces.clear()

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _encoded(self, pieces: Iterable[str]) -> Iterator[bytes]:
        """The ids of words or parts of words; plain letters go straight to the model's merges."""
        merged = self.tokenizer.model.tokenize
        for piece in pieces:
            if self.direct and piece.isalpha():
                lower = piece.lower()
                if lower.isascii() or lower.isalpha() and max(lower) < "\u0250":
                    shown = codecs.charmap_decode(lower.encode(), "strict", _BYTE_CHARACTERS)[0]
                    yield array("I", [t.id for t in merged(shown)]).tobytes()
                    continue
            yield array("I", self._ids(piece)).tobytes()

    def encode_column(self, texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """Encode a text column in runs of whole texts: ``(first row, end row,
        ids, offsets)``. A missing text has no ids."""
        for row, end, data, offsets in text_blocks(texts, BLOCK_BYTES):
            starts, ends, _ = word_spans(data, offsets, _SPACE)
            if self.direct:
                data, starts, ends = _cut_words(data, starts, ends)
            # The pieces without the spaces between them are a text column of their own.
            bounds = np.concatenate([[0], np.cumsum(ends - starts)])
            column = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(bounds), pa.py_buffer(data[~_SPACE[data]]))
            pieces = column.dictionary_encode()
            names = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
            self.pieces.fill(set(names), self._encoded)
            known = [self.pieces[name] for name in names]
            sizes = np.fromiter(map(len, known), np.int64, len(known)) // 4
            which = pieces.indices.to_numpy()
            counts = sizes[which]
            at = np.concatenate([[0], np.cumsum(counts)])
            places = np.repeat((np.cumsum(sizes) - sizes)[which] - at[:-1], counts) + np.arange(at[-1])
            yield row, end, np.frombuffer(b"".join(known), np.uint32)[places], at[np.searchsorted(starts, offsets)]

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of each text; none for a missing one."""
        runs = self.encode_column(pa.array(texts, pa.large_string()))
        return [ids[a:b] for _, _, ids, offsets in runs for a, b in zip(offsets[:-1], offsets[1:])]


_tokenizers: dict[tuple[str, bool], WordTokenizer] = {}


def worker_tokenizer(name: str, ordinary_specials: bool = False) -> WordTokenizer:
    """The tokenizer of a file that Spark has sent to this worker."""
    key = name, ordinary_specials
    if key not in _tokenizers:
        _tokenizers[key] = WordTokenizer(SparkFiles.get(name), ordinary_specials)
    return _tokenizers[key]
