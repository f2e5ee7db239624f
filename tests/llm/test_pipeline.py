"""Filtering stages on repeated rows, missing ids and shared ids. All texts
here are made up for the tests."""

import random

import sentencepiece

import corpus_pipeline
from starhouse.llm import corpus
from starhouse.llm.queries import PIECE_MODEL, tokenizer_path

SCHEMA = "doc_id long, text string"


def _text(name, n=40):
    return " ".join(f"{name}{i}" for i in range(n))


def _rows(df):
    return sorted((r.doc_id is None, r.doc_id or 0, r.text) for r in df.collect())


def _expected(*rows):
    return sorted((i is None, i or 0, text) for i, text in rows)


def test_one_row_of_each_group_stays(spark):
    a, b, c, d, e = map(_text, "abcde")
    rows = [(1, a), (1, a), (2, a), (None, a), (None, b), (None, b), (3, c), (3, d), (4, d), (5, e), (None, e + " more")]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, SCHEMA), "")
    assert _rows(kept) == _expected((1, a), (None, b), (3, c), (3, d), (5, e))


def test_rejected_rows_match_by_id_and_text(spark, scratch):
    good, leak = _text("g"), _text("x")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = spark.createDataFrame([(1, good), (1, leak), (None, leak), (None, good), (2, "short"), (None, "short")], SCHEMA)
    kept = corpus_pipeline.drop_benchmark_leaks(spark, corpus_pipeline.drop_low_quality(spark, docs, scratch), scratch)
    assert _rows(kept) == _expected((1, good), (None, good))


def test_all_stages(spark, scratch, monkeypatch):
    """Toxic texts, copies, leaks and short texts go, and rows keep columns
    with any names until they are encoded."""
    r, rows, toxic = random.Random(3), [], []
    for i in range(200):
        text = ". ".join(" ".join(f"{r.choice('abcdefgh')}{r.randrange(300)}" for _ in range(12)) for _ in range(3))
        toxic.append(int(i % 4 == 0))
        rows.append((i, text + ". you grumblefoot here" * toxic[-1], "x", 0.5, "c"))
    leak = _text("leak")
    rows += [(200, rows[1][1], "x", None, "c"), (201, leak, "x", 0.5, "c"), (202, "short", "x", 0.5, None), (203, None, "x", 0.5, "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string, predicted double, `c 0.1` string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([*enumerate(toxic)], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    kept = corpus_pipeline.drop_toxic(spark, docs, scratch)
    assert kept.columns == docs.columns
    assert {x.doc_id for x in docs.collect()} - {x.doc_id for x in kept.collect()} == {i for i in range(200) if toxic[i]}
    library = sentencepiece.SentencePieceProcessor(model_file=tokenizer_path(PIECE_MODEL))
    want = {i: library.encode(text) for i, text, *_ in rows[:200] if not toxic[i]}
    assert {x.doc_id: x.ids for x in corpus_pipeline.run(spark, scratch).collect()} == want
    monkeypatch.setattr(corpus, "BROADCAST_BYTES", 0)  # as with very many rejected rows
    assert {x.doc_id: x.ids for x in corpus_pipeline.run(spark, scratch).collect()} == want
