"""Byte-level BPE encoding and decoding of text columns with tiktoken.

Tokens come from a local file of ranks. A long text is first cut where the
split pattern must end a match anyway, so the library never scans more than
a part of it at once and the ids stay those of the whole text. Ids are decoded
to raw bytes: a token may end within a character, so a slice of the ids need
not be valid text.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame

from starhouse.llm.corpus import column

# How a text falls into words before bytes are merged within each of them.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# A match that has come to a letter or digit never goes on with one of these.
_SAFE = re.compile(r"(?<=[^\W_])(?=[ \t\r\n.,;:!?、。，；：！？])")
# White space as the pattern's \s knows it, in runs that the library's matcher may not have the stack for.
_LONG_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


class ByteCodec:
    """Encodes and decodes as tiktoken does with the same ranks and pattern,
    special tokens being ordinary text."""

    def __init__(self, rank_file: str, pattern: str = SPLIT_PATTERN, part_chars: int = 50_000):
        with open(rank_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        self.one_match = tiktoken.Encoding("one match", pat_str=r"(?s:.+)", mergeable_ranks=ranks, special_tokens={})
        self.part_chars = part_chars

    def parts(self, text: str) -> Iterator[str]:
        """The text in parts of about ``part_chars`` characters; a stretch
        without a safe boundary stays whole."""
        begin = 0
        while len(text) - begin > self.part_chars and (cut := _SAFE.search(text, begin + self.part_chars)):
            yield text[begin : cut.start()]
            begin = cut.start()
        yield text[begin:]

    def encode(self, text: str) -> np.ndarray:
        if len(text) <= min(self.part_chars, 10_000):
            return self.encoding.encode_to_numpy(text, disallowed_special=())
        found, begin = [], 0
        for run in _LONG_SPACE.finditer(text):
            end = run.end() - (run.end() < len(text))  # the last space belongs to the word after it
            found += [self.encoding.encode_to_numpy(part, disallowed_special=()) for part in self.parts(text[begin : run.start()])]
            found.append(self.one_match.encode_to_numpy(text[run.start() : end], disallowed_special=()))
            begin = end
        return np.concatenate([*found, *[self.encoding.encode_to_numpy(part, disallowed_special=()) for part in self.parts(text[begin:])]])

    def decode(self, ids: np.ndarray) -> bytes:
        return self.encoding.decode_bytes(ids.tolist())


_codecs: dict[str, ByteCodec] = {}


def worker_codec(name: str) -> ByteCodec:
    """The codec for a rank file that Spark has sent to this worker."""
    if name not in _codecs:
        _codecs[name] = ByteCodec(SparkFiles.get(name))
    return _codecs[name]


def byte_encoded_documents(documents: DataFrame, rank_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(doc_id, ids, decoded)`` for each row: the text's token ids as
    little-endian unsigned 32-bit integers, and the bytes that they decode to.

    A NULL text counts as empty; an empty text has no ids. Texts of any length
    are encoded whole. Repeated rows and rows without an id each have a row, an
    empty table gives none, and other columns are ignored. Spark ships the rank
    file to the executors."""
    documents.sparkSession.sparkContext.addFile(rank_file)
    name = rank_file.rsplit("/", 1)[-1]

    def encode(batches):
        codec = worker_codec(name)
        for batch in batches:
            for row in range(0, len(batch), 200):
                part = batch.slice(row, 200)
                ids = [codec.encode(text or "") for text in part.column(1).to_pylist()]
                packed = pa.array([x.astype("<u4").tobytes() for x in ids], pa.binary())
                yield pa.record_batch([part.column(0), packed, pa.array(map(codec.decode, ids), pa.binary())], ["doc_id", "ids", "decoded"])

    docs = documents.select(column(id_column).alias("doc_id"), column(text_column).alias("text"))
    return docs.mapInArrow(encode, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids binary, decoded binary")
