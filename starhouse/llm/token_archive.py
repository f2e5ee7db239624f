"""Token files with a shared compression dictionary and an index.

Each document's ids are compressed on their own, so one can be read without
the others. What short documents have in common is in a Zstandard dictionary
trained on serialized ids, which all files of an archive share.

A file is ``STOK``, the dictionary's 32-byte SHA-256, the compressed
documents, an index (an Arrow stream of ``doc_id, offset, size, n_tokens``),
the index's size as 8 bytes, and ``STOK`` again. The dictionary lies beside
the files as ``<hash>.dict``. Ids are little-endian, 2 bytes each if the
vocabulary allows, else 4.
"""

from __future__ import annotations

import hashlib
import struct
import uuid

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.llm.corpus import column, hash_sample, saved
from starhouse.llm.word_tokens import WordTokenizer, worker_tokenizer
from starhouse.session import run_dir

MAGIC = b"STOK"
DICTIONARY_BYTES = 64 << 10
LEVEL = 3


def train_dictionary(samples: list[bytes]) -> bytes:
    """A dictionary for ``samples``; empty if they are too few or short."""
    if sum(map(len, samples)) < 8 * DICTIONARY_BYTES:
        return b""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b""


def _file(path: str):
    where, name = fs.FileSystem.from_uri(path)
    return where, name


def _zstd(dictionary: bytes) -> dict:
    return {"dict_data": zstandard.ZstdCompressionDict(dictionary)} if dictionary else {}


def write_archive(
    documents: DataFrame, tokenizer_file: str, folder: str, end_id: int, id_column: str = "doc_id", text_column: str = "text",
    sample_rows: int = 2000,
) -> DataFrame:
    """Encode all texts and write them to ``folder`` in ascending order of
    ids, each with ``end_id`` after it. The dictionary is trained on about
    ``sample_rows`` texts.

    Returns the manifest, one row for each file in order: ``(part, path,
    documents, tokens)``. Only files in it belong to the archive; an attempt
    that was lost can leave others behind. A NULL or empty text has just the
    end id. Rows without an id come first, and rows that share an id are
    ordered by text. Other columns are ignored.
    """
    spark = documents.sparkSession
    spark.sparkContext.addFile(tokenizer_file)
    name = tokenizer_file.rsplit("/", 1)[-1]
    docs = documents.select(column(id_column).alias("doc_id"), column(text_column).alias("text"))
    local = WordTokenizer(tokenizer_file)
    kind = "<u2" if max(local.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4"
    sample = hash_sample(docs, [F.col("doc_id")], sample_rows).select("text").toPandas()["text"].tolist()
    dictionary = train_dictionary([x.astype(kind).tobytes() for x in local.encode(sample) if len(x)])
    digest = hashlib.sha256(dictionary).digest()
    where, root = _file(folder)
    where.create_dir(root, recursive=True)
    with where.open_output_stream(f"{root}/{digest.hex()}.dict") as out:
        out.write(dictionary)

    def write(batches):
        tokenizer, part = worker_tokenizer(name), TaskContext.get().partitionId()
        compressor = zstandard.ZstdCompressor(level=LEVEL, **_zstd(dictionary))
        path, index, at, tokens = f"{folder}/part-{part:06d}-{uuid.uuid4().hex[:8]}.stok", [], 36, 0
        where, target = _file(path)
        out = None
        for batch in batches:
            for row, end, ids, offsets in tokenizer.encode_column(batch.column(1)):
                ids = np.insert(ids.astype(kind), offsets[1:], end_id)
                counts = np.diff(offsets) + 1
                ends = np.cumsum(counts)
                packed = [compressor.compress(ids[a:b]) for a, b in zip(ends - counts, ends)]
                sizes = np.array([len(x) for x in packed], np.int64)
                if out is None:
                    out = where.open_output_stream(target)
                    out.write(MAGIC + digest)
                out.write(b"".join(packed))
                columns = [batch.column(0).slice(row, end - row), pa.array(at + np.cumsum(sizes) - sizes), pa.array(sizes), pa.array(counts, pa.int64())]
                index.append(pa.record_batch(columns, ["doc_id", "offset", "size", "n_tokens"]))
                at, tokens = at + int(sizes.sum()), tokens + int(ends[-1])
        if out is not None:
            table = pa.BufferOutputStream()
            with pa.ipc.new_stream(table, index[0].schema) as stream:
                for x in index:
                    stream.write_batch(x)
            footer = table.getvalue()
            out.write(footer)
            out.write(struct.pack("<Q", len(footer)) + kind[1:].encode() + MAGIC)
            out.close()
            yield pa.RecordBatch.from_pylist([{"part": part, "path": path, "documents": sum(map(len, index)), "tokens": tokens}])

    ordered = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return saved(ordered.mapInArrow(write, "part long, path string, documents long, tokens long"), "token-manifest")


class ArchiveFile:
    """One token file; reads the index and then single documents."""

    def __init__(self, path: str):
        where, name = _file(path)
        self.file = where.open_input_file(name)
        end = self.file.size()
        size, kind, magic = struct.unpack("<Q2s4s", self.file.read_at(14, end - 14))
        head = self.file.read_at(36, 0)
        if magic != MAGIC or head[:4] != MAGIC:
            raise ValueError(f"{path} is no complete token file")
        self.kind = "<" + kind.decode()
        self.index = pa.ipc.open_stream(self.file.read_at(size, end - 14 - size)).read_all()
        with where.open_input_stream(f"{name.rsplit('/', 1)[0]}/{head[4:].hex()}.dict") as f:
            dictionary = f.read()
        if hashlib.sha256(dictionary).digest() != head[4:]:
            raise ValueError(f"the dictionary of {path} has changed")
        self.decompressor = zstandard.ZstdDecompressor(**_zstd(dictionary))

    def unpack(self, data: bytes) -> np.ndarray:
        return np.frombuffer(self.decompressor.decompress(data), self.kind).astype("<u4")

    def document(self, row: int) -> np.ndarray:
        """The ids of the file's document number ``row``."""
        offset, size = (self.index[c][row].as_py() for c in ("offset", "size"))
        return self.unpack(self.file.read_at(size, offset))


def read_archive(manifest: DataFrame, id_type: str = "bigint") -> DataFrame:
    """All documents of an archive: ``(doc_id, start, n_tokens, ids)``, where
    ``start`` counts the ids of all documents before it and ``ids`` holds
    little-endian unsigned 32-bit integers."""

    def read(frames):
        for frame in frames:
            for path, start in zip(frame["path"], frame["start"]):
                archive = ArchiveFile(path)
                for batch in archive.index.to_batches():
                    offset, size, counts = (batch.column(i).to_numpy() for i in (1, 2, 3))
                    data = archive.file.read_at(int(size.sum()), int(offset[0]))
                    ids = [archive.unpack(data[a : a + n]).tobytes() for a, n in zip(offset - offset[0], size)]
                    starts = start + np.cumsum(counts) - counts
                    start += counts.sum()
                    yield pd.DataFrame({"doc_id": batch.column(0).to_pandas(types_mapper=pd.ArrowDtype), "start": starts, "n_tokens": counts, "ids": ids})

    files = manifest.selectExpr("path", "coalesce(sum(tokens) over (order by part rows between unbounded preceding and 1 preceding), 0) as start")
    spread = files.repartition(max(1, manifest.count()), "path")
    return spread.mapInPandas(read, f"doc_id {id_type}, start long, n_tokens long, ids binary")


def archived_documents(documents: DataFrame, tokenizer_file: str, end_id: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Write ``documents`` to a new archive in the shared checkpoint folder
    and read it back."""
    folder = run_dir(documents.sparkSession, "token-archive")
    manifest = write_archive(documents, tokenizer_file, folder, end_id, id_column, text_column)
    return read_archive(manifest, documents.select(column(id_column)).schema[0].dataType.simpleString())
