"""Byte-level encoding, fill-in-middle and whitening on small invented rows.
All texts and vectors here are made up for the tests."""

import hashlib
import random
import re

import numpy as np
import pytest

from starhouse.llm import queries
from starhouse.llm.byte_codec import SPLIT_PATTERN, ByteCodec, byte_encoded_documents
from starhouse.llm.infill import infilled_documents, restored_documents
from starhouse.llm.queries import BYTE_RANKS, tokenizer_path
from starhouse.llm.whitening import whitened_vectors

TEXTS = [
    "one two  three\n", "", None, "   ", "é 𝄞\t日本 語。x", "a <P> b", "a <S", "<<M>", "word", " lead", "trail \n ", "it's don't 12.5\x00\x1c!",
    "same text here now", "same text here now", "<P", "S>", "long " * 30_000, "x" * 70_000,
]


def sha(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


@pytest.fixture(scope="module")
def docs(spark):
    """With columns whose names the operators use inside, a repeated id and one that is missing."""
    rows = [(i if i < 15 else 3, t, "k", 7) for i, t in enumerate(TEXTS)] + [(None, "no id", "k", 7)]
    rows += [(100 + i, "some words to cut in parts %d" % i, "k", 7) for i in range(200)]
    return spark.createDataFrame(rows, "doc_id long, text string, form string, n int")


def expected_infill(doc_id, text):
    text = text or ""
    units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    h = sha(f"42:{'' if doc_id is None else doc_id}".encode())
    h1, h2, h3, h4 = (int(h[8 * i : 8 * i + 8], 16) for i in range(4))
    n = len(units)
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 50:
        return n, "plain", None, None, text
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h4 % 100 < 80:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_infilled_documents_equal_brute_force(docs):
    done = infilled_documents(docs)
    got = sorted(map(str, done.select("doc_id", "n", "form", "prefix_chars", "middle_chars", "output", "output_sha256").collect()))
    want = []
    for r in docs.collect():
        found = expected_infill(r.doc_id, r.text)
        want.append((r.doc_id, *found, sha(found[-1].encode())))
    fields = ("doc_id", "n", "form", "prefix_chars", "middle_chars", "output", "output_sha256")
    assert got == sorted("Row(" + ", ".join(f"{k}={v!r}" for k, v in zip(fields, row)) + ")" for row in want)
    assert {"plain", "spm", "psm"} == {row[2] for row in want}


def test_infilled_documents_are_restored(docs):
    got = restored_documents(infilled_documents(docs, infill_percent=100, suffix_first_percent=50)).collect()
    assert sorted(r.text for r in got) == sorted(r.text or "" for r in docs.collect())
    assert all(r.text_sha256 == sha(r.text.encode()) for r in got)


def test_byte_ids_equal_library(docs):
    codec = ByteCodec(tokenizer_path(BYTE_RANKS), part_chars=40)
    library, r = codec.encoding, random.Random(2)
    parts = ["  ", " ", "a", "The", "\n", "'s", "'", "é", "𝄞", "12", "_", "!!", "日本", "。", ", ", "\x1c", "　", "é", "x" * 30]
    for _ in range(2000):
        text = "".join(r.choice(parts) for _ in range(r.randrange(80)))
        ids = codec.encode(text)
        assert ids.tolist() == library.encode_ordinary(text) and codec.decode(ids) == text.encode()
        assert sum(map(len, codec.parts(text))) == len(text)
    assert library._pat_str == SPLIT_PATTERN
    got = byte_encoded_documents(docs, tokenizer_path(BYTE_RANKS)).collect()
    assert len(got) == docs.count()
    texts = {(i if i < 15 else 3, t or "") for i, t in enumerate(TEXTS)}
    assert texts <= {(x.doc_id, bytes(x.decoded).decode()) for x in got}
    for x in got:
        assert np.frombuffer(x.ids, "<u4").tolist() == library.encode_ordinary(bytes(x.decoded).decode())


def test_white_space_beyond_the_matcher():
    codec = ByteCodec(tokenizer_path(BYTE_RANKS))
    space = " \n" * 10_000
    assert codec.encode(f"a{space} b{space}").tolist() == codec.encoding.encode_ordinary(f"a{space} b{space}")
    text = "a" + " " * 3_000_000 + "b"
    assert codec.decode(codec.encode(text)) == text.encode()


def check_whitened(rows, vectors, count):
    """Against NumPy's own decomposition of the covariance."""
    x = np.floor(1024 * np.array(vectors, float)) + 100_000
    apart = x - x.mean(0)
    variances = np.linalg.eigvalsh(apart.T @ apart / len(x))[::-1]
    got = np.array([r.whitened for r in rows])
    assert got.shape == (len(x), count)
    assert np.abs(got.T @ got / len(x) - np.eye(count)).max() < 1e-9 and all(r.identity_error < 1e-9 for r in rows)
    assert np.allclose(rows[0].explained, variances[:count] / variances.sum(), rtol=1e-10)
    whole = [[int(e) for e in row] for row in x]
    sums = [sum(c) for c in zip(*whole)]
    assert [r.deviation for r in rows] == [sum((len(x) * e - s) ** 2 for e, s in zip(row, sums)) for row in whole]
    if np.all(np.diff(variances[: count + 1]) < -1e-6 * variances[0]):
        axes = np.linalg.eigh(apart.T @ apart)[1][:, ::-1][:, :count]
        want = apart @ axes / np.sqrt(variances[:count])
        assert np.allclose(np.abs(got), np.abs(want), atol=1e-8)


@pytest.mark.parametrize("case", ["even", "steep", "equal", "flat", "few"])
def test_whitened_vectors(spark, case):
    r = np.random.default_rng(4)
    if case == "equal":  # every direction has the same variance
        data, count = np.vstack([np.eye(12), -np.eye(12)]), 8
    elif case == "flat":  # three directions at most
        data, count = np.outer(np.arange(40) % 7, np.eye(12)[0]) + np.outer(np.arange(40) % 5, np.eye(12)[3]) + np.outer(np.arange(40) % 3, np.eye(12)[5]), 3
    elif case == "few":
        data, count = r.normal(size=(50, 3)), 3
    else:
        data, count = r.normal(size=(500, 40)) * (0.7 ** np.arange(40) if case == "steep" else 1), 8
    rows = [(i, v.tolist(), "x", 1) for i, v in enumerate(data)]
    odd = [(1000, None, "x", 1), (1001, [], "x", 1), (1002, [1.0, None], "x", 1), (1003, [float("nan")] * data.shape[1], "x", 1), (1004, [float("inf")] * data.shape[1], "x", 1), (1005, [1.0], "x", 1)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, entries string, n int")
    got = whitened_vectors(df).orderBy("vec_id").collect()
    assert [x.vec_id for x in got] == list(range(len(data)))
    check_whitened(got, data, count)


def test_tables_without_variance_or_rows(spark, docs):
    df = spark.createDataFrame([(1, [0.5, 1.0]), (1, [0.5, 1.0])], "vec_id long, embedding array<float>")
    assert [(r.deviation, r.whitened) for r in whitened_vectors(df).collect()] == [(0, [])] * 2
    assert whitened_vectors(df.limit(0)).count() == 0
    assert restored_documents(infilled_documents(docs.limit(0))).count() == 0
    assert byte_encoded_documents(docs.limit(0), tokenizer_path(BYTE_RANKS)).count() == 0


def test_queries_give_digests(spark, docs, scratch):
    docs.write.parquet(f"{scratch}/documents.parquet")
    for r in queries.byte_encoding(spark, scratch).where("doc_id = 8").collect():
        assert (r.n_tokens, r.decoded_sha256) == (1, sha(b"word"))
    for r in queries.infilling(spark, scratch).where("doc_id >= 100").collect():
        text = "some words to cut in parts %d" % (r.doc_id - 100)
        assert r.restored_sha256 == sha(text.encode()) and r.output_sha256 == sha(expected_infill(r.doc_id, text)[-1].encode())
    spark.createDataFrame([(i, [i % 3.0, i % 4.0]) for i in range(30)], "vec_id long, embedding array<float>").write.parquet(f"{scratch}/embeddings.parquet")
    got = queries.whitened_components(spark, scratch).collect()
    assert sorted((r.vec_id, r.component) for r in got) == [(i, c) for i in range(30) for c in (1, 2)]
