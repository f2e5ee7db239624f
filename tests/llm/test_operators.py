"""Corpus operators on small invented rows, against brute force, exact round
trips and held-out labels. All texts here are made up for the tests."""

import itertools
import os
import random
import re
import time

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from starhouse.llm.decontamination import contaminated_documents
from starhouse.llm.jaccard_join import similar_documents
from starhouse.llm.language_id import identified_languages
from starhouse.llm.piece_codec import PieceCodec
from starhouse.llm.quality import quality_rules
from starhouse.llm.queries import PIECE_MODEL, WORD_TOKENIZER, tokenizer_path
from starhouse.llm.sharding import add_shard, balanced_tree, sharded_documents
from starhouse.llm.token_archive import archived_documents
from starhouse.llm.token_counts import document_token_counts
from starhouse.llm.toxicity import toxic_documents
from starhouse.llm.warc import archived_pages
from starhouse.llm.word_tokens import WordTokenizer

PASSAGE = [f"w{i}" for i in range(40)]


def rows(n=60, seed=3):
    """Copies, near copies, a shared passage, an empty, a missing and a
    repeated row."""
    r = random.Random(seed)
    base = [f"x{r.randrange(900)}" for _ in range(80)]
    out = []
    for i in range(n):
        words = list(base) if i % 3 == 0 else [f"y{r.randrange(900)}" for _ in range(60)] + PASSAGE * (i % 2)
        for _ in range(i % 5):
            words[r.randrange(len(words))] = f"z{i}"
        out.append((i, " ".join(words)))
    return [*out, (n, ""), (n + 1, None), (n + 2, "One two"), (n + 2, "One two"), (None, "Ä b c d.\nÄ b c d.")]


@pytest.fixture(scope="module")
def docs(spark):
    """With columns whose names the operators use inside."""
    return spark.createDataFrame([(a, b, 1, "k") for a, b in rows()], "doc_id long, text string, node int, key string")


@pytest.mark.parametrize("width,threshold", [(3, 0.9), (5, 0.8)])
def test_similar_documents_equal_brute_force(docs, width, threshold):
    sets = []
    for _, text in rows():
        w = (text or "").lower().split()
        sets.append({tuple(w[k : k + width]) for k in range(max(1, len(w) - width + 1))} if w else set())
    group = list(range(len(sets)))
    for a, b in itertools.combinations(range(len(sets)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= round(100 * threshold) * len(sets[a] | sets[b]):
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = [new if g == old else g for g in group]
    ids = [i for i, _ in rows()]
    expected = sorted((str(ids[i]), len(sets[i]), str(ids[g])) for i, g in enumerate(group))
    got = similar_documents(docs, width=width, threshold=threshold).collect()
    assert sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in got) == expected


def test_contaminated_documents(spark, docs):
    items = spark.createDataFrame([(7, " ".join(PASSAGE[5:17])), (8, "one TWO"), (9, None), (10, "...")], "item_id long, text string")
    got = {str(r.doc_id): (r.n_words, r.n_hit, r["items"]) for r in contaminated_documents(docs, items).collect()}
    assert got["62"] == (2, 2, ["8"]) and got["60"] == got["61"] == (0, 0, [])
    for i, text in rows()[:60]:
        words = text.split()
        hit = {k + j for k in range(len(words)) for s in range(3) if words[k : k + 10] == PASSAGE[5 + s : 15 + s] for j in range(10)}
        assert got[str(i)] == (len(words), len(hit), ["7"] if hit else [])


def test_shards(docs):
    tree = balanced_tree(2, 2, 4)
    got = sharded_documents(docs, tree, add_shard(tree)).collect()
    assert len(got) == len(rows()) and all(r.grown_shard in (r["shard"], 16) for r in got)
    for s in range(16):
        slots = sorted(r.slot for r in got if r["shard"] == s)
        assert slots == list(range(len(slots)))


def test_quality_rules(docs):
    got = {str(r.doc_id): r for r in quality_rules(docs).collect()}
    assert got["None"].n_dup_lines == 1 and got["None"].word_chars == 10 and got["None"].base_failed
    assert got["61"].n_words == 0 and not got["61"].kept and got["0"].kept


def test_repeated_words(spark):
    part = " ".join(PASSAGE[:12])
    r = quality_rules(spark.createDataFrame([(1, f"{part} a b c {part} " + " ".join(f"u{i}" for i in range(90)))], "doc_id long, text string")).first()
    assert (r.n_repeat_words, r.longest_repeat, r.kept) == (24, 12, True)


def test_pieces_equal_library():
    model, library = tokenizer_path(PIECE_MODEL), sentencepiece.SentencePieceProcessor(model_file=tokenizer_path(PIECE_MODEL))
    codec, r = PieceCodec(model), random.Random(1)
    parts = ["  ", " ", "a", "the", "\n", "▁", "é", "𝄞", "ing", "<s>", "12", "\t", "!!!", "日本", "\x00", "    ", "I"]
    for _ in range(3000):
        text = "".join(r.choice(parts) for _ in range(r.randrange(12)))
        ids = library.encode(text)
        assert codec.encode(text).tolist() == ids and codec.decode(np.array(ids, np.int32)) == library.decode(ids)


def test_pieces_of_long_texts_without_spaces():
    model, library = tokenizer_path(PIECE_MODEL), sentencepiece.SentencePieceProcessor(model_file=tokenizer_path(PIECE_MODEL))
    codec = PieceCodec(model)
    apart = next(c for c in sorted(codec.apart) if c.isalpha())
    for text in ("word\n" * 3000 + "end", "\n" * 5000, "  a" + "\n\nb" * 2000, "a" + apart * 3000, "  a" + apart * 300):
        assert codec.encode(text).tolist() == library.encode(text)


def test_long_runs_of_spaces():
    model, library = tokenizer_path(PIECE_MODEL), sentencepiece.SentencePieceProcessor(model_file=tokenizer_path(PIECE_MODEL))
    codec, begin = PieceCodec(model), time.process_time()
    for text in (" " * 100_001, " " * 30_000 + "words;" * 5000):
        assert codec.encode(text).tolist() == library.encode(text)
    assert time.process_time() - begin < 60  # merging by repeated scans takes hours


def test_token_archive_round_trip(docs):
    tokenizer = Tokenizer.from_file(tokenizer_path(WORD_TOKENIZER))
    got = archived_documents(docs, tokenizer_path(WORD_TOKENIZER), end_id=1).orderBy("start").collect()
    start = 0
    for r, (i, text) in zip(got, sorted(rows(), key=lambda x: (x[0] is not None, x[0] or 0))):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert (r.doc_id, r.start, np.frombuffer(r.ids, "<u4").tolist()) == (i, start, ids)
        start += len(ids)


def test_words_are_encoded_once_whatever_their_case_and_marks():
    file = tokenizer_path(WORD_TOKENIZER)
    tokenizer, library = WordTokenizer(file), Tokenizer.from_file(file)
    texts = ["Tree, tree. TREE,\nÉté été ÉTÉ.", None, "", "don't (tree) a1 x—. İ, <|endoftext|> Σς\ttree"]
    assert [x.tolist() for x in tokenizer.encode(texts)] == [library.encode(t or "", add_special_tokens=False).ids for t in texts]
    tokenizer.pieces.clear()
    tokenizer.encode(texts[:1])
    assert set(tokenizer.pieces) == {"tree", "été", ",", "."}


def test_token_counts_across_blocks(spark, scratch):
    ids = np.array([5, 5, 0, 0, 5, 5, 5, 5, 5, 5, 5, 0, 5, 5], "<u2")  # 0 ends a document
    ids.tofile(os.path.join(scratch, "a.tokens"))
    got = document_token_counts(spark, scratch, end_id=0, block_ids=3).orderBy("document").collect()
    assert [(r.document, r.start, r.n_tokens, r.complete) for r in got] == [(0, 0, 2, True), (1, 3, 0, True), (2, 4, 7, True), (3, 12, 2, False)]


def test_languages_and_toxicity(spark):
    r = random.Random(5)
    words = {"aa": ["lorem", "ipsum", "dolor", "amet"], "bb": ["kvist", "bjork", "skog", "fjell"]}
    data = []
    for i in range(300):
        lang, toxic = ("aa", "bb")[i % 2], int(i % 3 == 0)
        text = ". ".join(" ".join(r.choice(words[lang]) for _ in range(6)) for _ in range(3)) + ". you grumblefoot here." * toxic
        data.append((i, text, lang, toxic))
    df = spark.createDataFrame(data, "doc_id long, text string, lang string, toxic int")
    odd = spark.createDataFrame([(900, None), (901, "12 !"), (902, "")], "doc_id long, text string")
    test = df.where("doc_id >= 200").select("doc_id", "text").unionByName(odd)
    train = df.where("doc_id < 200")
    found = {x.doc_id: x for x in identified_languages(test, train).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang, _ in data[200:]) and {found[i].lang_pred for i in (900, 901, 902)} == {"und"}
    scored = {x.doc_id: x for x in toxic_documents(test, train, train).collect()}
    assert all(scored[i].predicted == toxic for i, _, _, toxic in data[200:]) and scored[900].score == 0
    i, text, _, _ = data[201]
    assert [re.sub(r"\s+", " ", text[o.begin : o.end]).strip() for o in scored[i].offending] == ["you grumblefoot here"]


def test_warc_round_trip(spark):
    pages = spark.createDataFrame([(1, "http://a", "same é"), (2, "b\nc", "same é"), (3, None, None), (4, "d", "")], "page_id long, url string, html string")
    got = {r.record_id: r for r in archived_pages(pages).collect()}
    assert (got["<urn:page:1>"].record_type, got["<urn:page:1>"].refers_to, got["<urn:page:1>"].payload_bytes) == ("revisit", "<urn:page:2>", 7)
    assert got["<urn:page:3>"].refers_to == "<urn:page:4>" and got["<urn:page:2>"].target_uri == "b%0Ac"


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert similar_documents(none).count() == quality_rules(none).count() == 0
    assert archived_documents(none, tokenizer_path(WORD_TOKENIZER), end_id=1).count() == 0
