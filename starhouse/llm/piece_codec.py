"""SentencePiece BPE encoding and decoding of text columns.

In byte-pair encoding every prefix of a text has one encoding, so it has one
last token. That token is found from left to right: an automaton reports all
pieces that end at a character, and the right one is the piece that is
compatible with the last token of the prefix before it, that is, the two
stay apart when encoded together. The table of last tokens then gives the
ids from the end backwards, in time linear in the text.

Pieces never go on after a space that follows a word, so a text is encoded
word by word and results for recurring words are reused.
"""

from __future__ import annotations

import codecs
import re
from functools import lru_cache
from heapq import heapify, heappop, heappush

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame

from starhouse.llm.batches import SegmentCache
from starhouse.llm.corpus import column

SPACE = "▁"
_RUNS = re.compile(" ( *[^ ]+| *)")
codecs.register_error("each_byte", lambda e: ("�" * (e.end - e.start), e.end))


class PieceCodec:
    """Encodes and decodes as the sentencepiece library does with the same
    model: a BPE model with byte fallback, without text normalisation."""

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(model.vocab_size())
        self.bytes = {model.id_to_piece(i): i for i in ids if model.is_byte(i)}
        special = {i for i in ids if model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i)}
        self.pieces = [model.id_to_piece(i) for i in ids]
        self.ids = {p: i for i, p in enumerate(self.pieces) if i not in special}
        # Merges are made in the order of these ranks; single characters exist from the start.
        order = sorted(self.ids.values(), key=lambda i: (-model.get_score(i), i))
        self.rank = dict.fromkeys(ids, -1) | {i: r for r, i in enumerate(order) if len(self.pieces[i]) > 1}
        self.automaton = ahocorasick.Automaton()
        for piece, i in self.ids.items():
            if len(piece) == 1 or SPACE * 2 not in piece:
                self.automaton.add_word(piece, (i, len(piece)))
        self.automaton.make_automaton()
        self.raw = [p.replace(SPACE, " ").encode() for p in self.pieces]
        for i in special:
            self.raw[i] = bytes([int(self.pieces[i][3:5], 16)]) if model.is_byte(i) else b" \xe2\x81\x87 " if model.is_unknown(i) else b""
        self.packed = [np.int32(i).tobytes() for i in ids]
        self.pairs: dict[int, bool] = {}
        self.halves = lru_cache(None)(self._halves)
        self.words = SegmentCache(lambda run: self._word(SPACE + run.replace(" ", SPACE)), 250_000)
        self.parts = SegmentCache(self._word, 50_000)
        # Characters that no piece has after a letter: a word can be cut before them.
        self.apart = set(self.ids) - {b for p in self.ids for a, b in zip(p, p[1:]) if a.isalpha()}

    def _merge(self, text: str, parts: int = 1) -> list[str]:
        """Merge neighbours in rank order, of equal merges the left one
        first, until ``parts`` are left."""
        found, left = list(text), len(text)
        before, after = list(range(-1, left - 1)), list(range(1, left + 1))
        waiting = [(self.rank[self.ids[a + b]], at, a + b) for at, (a, b) in enumerate(zip(found, found[1:])) if a + b in self.ids]
        heapify(waiting)
        while waiting and left > parts:
            _, at, joined = heappop(waiting)
            right = after[at]
            if not found[at] or right == len(found) or found[at] + found[right] != joined:
                continue  # one of the two has been merged since
            found[at], found[right], after[at], left = joined, "", after[right], left - 1
            if after[at] < len(found):
                before[after[at]] = at
            for a, b in ((before[at], at), (at, after[at])):
                if a >= 0 and b < len(found) and found[a] + found[b] in self.ids:
                    heappush(waiting, (self.rank[self.ids[found[a] + found[b]]], a, found[a] + found[b]))
        return [part for part in found if part]

    def _halves(self, i: int) -> tuple[int, int]:
        """The two tokens whose merge makes token ``i``."""
        left, right = self._merge(self.pieces[i], 2)
        return self.ids[left], self.ids[right]

    def compatible(self, left: int, right: int) -> bool:
        """Whether two tokens stay as they are when they meet. Their merges
        are undone from the last one back; at no time may the tokens then at
        the border have merged before the merge that is undone next."""
        a, b, limit, apart = left, right, len(self.pieces), True
        while True:
            joined = self.ids.get(self.pieces[a] + self.pieces[b])
            if joined is not None and self.rank[joined] < limit:
                apart = False
                break
            if self.rank[a] < 0 and self.rank[b] < 0:
                break
            if self.rank[a] > self.rank[b]:
                limit, a = self.rank[a], self.halves(a)[1]
            else:  # of equal merges the left one is made first
                limit, b = self.rank[b] + 1, self.halves(b)[0]
        if len(self.pairs) > 500_000:
            self.pairs.clear()
        self.pairs[left * len(self.pieces) + right] = apart
        return apart

    def _word(self, run: str) -> bytes:
        """Packed ids of a run; of its parts if it can be cut at its end or
        at line breaks, since the parts recur more often."""
        if "\n" in run and "\n" not in self.ids:
            head, *lines = run.split("\n")
            found = [self._word(head)] if head else []
            for line in lines:
                found += [self.packed[self.bytes["<0x0A>"]], self.parts[line] if line else b""]
            return b"".join(found)
        end = len(run)
        while end > 1 and run[end - 2].isalpha() and run[end - 1] in self.apart:
            end -= 1
        if end < len(run):
            before = self._word(run[:end]) if run[0] != SPACE or run[1] == SPACE else self.words[run[1:end]]
            return before + b"".join(map(self.parts.__getitem__, run[end:]))
        return b"".join([self.packed[i] for i in self._run(run)])

    def _run(self, run: str) -> list[int]:
        """Ids of spaces and the word after them."""
        if run.startswith(SPACE * 2):  # pieces of spaces only don't follow the rank order
            return [i for p in self._merge(run) for i in ([self.ids[p]] if p in self.ids else self._fallback(p))]
        last, size, pairs, width = [-1] * (len(run) + 1), [1] * (len(run) + 1), self.pairs, len(self.pieces)
        for end, (token, length) in self.automaton.iter(run):
            if last[end + 1] < 0:
                before = last[end + 1 - length]
                apart = before < 0 or pairs.get(before * width + token)
                if apart or apart is None and self.compatible(before, token):
                    last[end + 1], size[end + 1] = token, length
        ids, end = [], len(run)
        while end:
            if last[end] < 0:  # no piece has this character
                ids += self._fallback(run[end - 1])[::-1]
            else:
                ids.append(last[end])
            end -= size[end]
        ids.reverse()
        return ids

    def _fallback(self, char: str) -> list[int]:
        return [self.bytes[f"<0x{b:02X}>"] for b in char.encode()]

    def encode(self, text: str) -> np.ndarray:
        if not text:
            return np.zeros(0, np.int32)
        text = text.replace(SPACE, " ")
        runs = _RUNS.findall(" " + text) if "  " in text or text[0] == " " else text.split(" ")
        return np.frombuffer(b"".join(map(self.words.__getitem__, runs)), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        text = b"".join(map(self.raw.__getitem__, ids.tolist())).decode("utf-8", "each_byte")
        return text[1:] if text[:1] == " " and len(ids) and self.pieces[ids[0]].startswith(SPACE) else text


    def forget(self) -> None:
        """Free the results kept for recurring words."""
        for cache in (self.words, self.parts):
            cache.clear()
            cache.old = {}


_codecs: dict[str, PieceCodec] = {}


def worker_codec(name: str) -> PieceCodec:
    """The codec for a model file that Spark has sent to this worker."""
    if name not in _codecs:
        _codecs[name] = PieceCodec(SparkFiles.get(name))
    return _codecs[name]


def encoded_documents(documents: DataFrame, model_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(doc_id, ids, decoded)`` for each row: the text's token ids without
    begin or end ids, and the text that they decode to. A NULL text counts
    as empty and has no ids. Repeated rows each have a row; other columns
    are ignored. Spark ships the model file to the executors."""
    documents.sparkSession.sparkContext.addFile(model_file)
    name = model_file.rsplit("/", 1)[-1]

    def encode(batches):
        codec = worker_codec(name)
        for batch in batches:
            for row in range(0, len(batch), 500):
                part = batch.slice(row, 500)
                ids = [codec.encode(t or "") for t in part.column(1).to_pylist()]
                ends = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
                yield pa.record_batch([part.column(0), lists, pa.array([codec.decode(x) for x in ids], pa.string())], ["doc_id", "ids", "decoded"])
        codec.forget()  # the worker lives on for other tasks

    docs = documents.select(column(id_column).alias("doc_id"), column(text_column).alias("text"))
    return docs.mapInArrow(encode, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids array<int>, decoded string")
