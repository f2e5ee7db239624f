"""Operators beyond the sizes that their tables have room for, and quality
measures against brute force. All texts here are made up for the tests."""

import random
import re

import numpy as np
import pytest

from starhouse.llm import jaccard_join
from starhouse.llm.jaccard_join import prefix, similar_documents
from starhouse.llm.language_id import identified_languages
from starhouse.llm.quality import quality_rules


def test_more_than_64_languages(spark):
    r = random.Random(6)
    words = {f"l{i:02}": ["".join(r.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(7)) for _ in range(12)] for i in range(70)}
    rows = [(i, " ".join(r.choice(w) for _ in range(40)), lang) for i, (lang, w) in enumerate([*words.items()] * 8)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {x.doc_id: x.lang_pred for x in identified_languages(df.where("doc_id >= 490"), df.where("doc_id < 490")).collect()}
    assert got == {i: lang for i, _, lang in rows if i >= 490}


def measures(text):
    """Words, code points in them, symbols, repeated lines and words in
    eight-word windows that occur twice; and whether a text is kept."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = {}
    for i in range(len(words) - 7):
        windows.setdefault(tuple(words[i : i + 8]), []).append(i)
    hit = {i + j for at in windows.values() if len(at) > 1 for i in at for j in range(8)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    longest = 0
    for i in range(len(words)):
        for j in range(i):
            n = 0
            while i + n < len(words) and words[i + n] == words[j + n]:
                n += 1
            longest = max(longest, n)
    failed = len(words) < 20 or 100 * len(hit) > 30 * len(words)
    kept = not failed and len(hit) <= 0.25 * len(words) and longest <= 50
    return len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(hit), failed, kept


def test_quality_equals_brute_force(spark):
    r, texts = random.Random(8), ["", " \n", "a b", "#*$% & " * 30]
    for i in range(120):
        words = [r.choice(["é", "b#", "c", "𝄞d", "e$f", "g", "h"]) + str(r.randrange(9 if i % 2 else 900)) for _ in range(r.randrange(10, 220))]
        for _ in range(i % 4):
            at, n = r.randrange(len(words)), r.randrange(5, 60)
            words[at:at] = words[:n]
        texts.append("".join(w + r.choice([" ", "  ", "\n", "\t"]) for w in words) + ("\nsame line\nsame line\n \n" if i % 3 else ""))
    df = spark.createDataFrame([*enumerate(texts), (len(texts), None)], "doc_id long, text string")
    got = {x.doc_id: (x.n_words, x.word_chars, x.n_symbols, x.n_dup_lines, x.n_repeat_words, x.base_failed, x.kept) for x in quality_rules(df).collect()}
    assert got == {i: measures(t or "") for i, t in enumerate([*texts, None])}
    assert {True, False} == {k[-1] for k in got.values() if not k[-2]}


@pytest.mark.parametrize("threshold", [0.9, 0.8, 0.6])
def test_linked_sets_share_a_key(threshold):
    """Whatever tokens are frequent, and wherever two sets differ."""
    r = np.random.default_rng(4)
    for trial in range(1500):
        size = int(r.integers(2, 400 if trial % 3 else 30))
        tokens = r.integers(0, 2**64 - 1, 2 * size, np.uint64, endpoint=True)
        frequent = r.random(2 * size) < r.choice([0, 0.5, 0.95, 1])
        rank = dict(zip(tokens.tolist(), np.where(frequent, r.permutation(2 * size), -1).tolist()))
        common = int(r.integers(np.ceil(threshold * size), size + 1))
        other = int(r.integers(common, max(common, int(common / threshold - size + common)) + 1))
        if common < threshold * (size + other - common):
            continue
        sets = np.sort(tokens[:size]), np.sort(np.concatenate([tokens[size - common : size], tokens[size : size + other - common]]))
        (a, sure_a, spare_a, pairs_a), (b, sure_b, spare_b, pairs_b) = (
            prefix(s, np.array([rank[t] for t in s.tolist()]), threshold) for s in sets
        )
        shared = np.intersect1d(a, b)

        def singles(rare, sure, spare):  # only shared tokens are found in both sets; the last in order may go
            late = [t for t in rare[sure:].tolist() if t in shared]
            return {*rare[:sure].tolist(), *late[: max(0, len(late) - spare)]}

        assert singles(a, sure_a, spare_a) & singles(b, sure_b, spare_b) or np.intersect1d(pairs_a, pairs_b).size


def test_large_group_of_near_copies(spark, monkeypatch):
    """All shingles are frequent, and the family is compared in blocks."""
    monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", 3000)
    r, texts = random.Random(2), []
    base = [[f"{name}{i}" for i in range(90)] for name in "ab"]
    for i in range(160):
        words = list(base[i % 2])
        words[r.randrange(90)] = f"z{i}"
        texts.append(" ".join(words))
    got = similar_documents(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string"))
    sets = [{tuple(w[k : k + 5]) for k in range(86)} for w in map(str.split, texts)]
    links = [sum(len(a & b) >= 0.8 * len(a | b) for b in sets) - 1 for a in sets]
    assert {x.doc_id: (x.component_id, x.n_links) for x in got.collect()} == {i: (i % 2, n) for i, n in enumerate(links)}


def test_chains_of_candidates_are_not_compared_as_one_family(spark):
    # Made-up texts: each shares three words with the one before it and three with the next.
    texts = [" ".join(f"w{i + k // 3}x{k % 3}" for k in range(6)) for i in range(60)]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    nodes = jaccard_join._nodes(docs, 1, 0.55)
    sizes = [r["count"] for r in jaccard_join._families(nodes).groupBy("family").count().collect()]
    assert len(sizes) > 10 and max(sizes) <= 3


def test_tokens_that_texts_share_are_all_marked(spark):
    docs = spark.createDataFrame([(i, f"a{i} b{i // 2} c{i} d{i} e{i}") for i in range(2000)], "doc_id long, text string")
    nodes = jaccard_join._nodes(docs, 1, 0.6)
    table = jaccard_join._shared_tokens(nodes)
    tokens, counts = np.unique([t for r in nodes.collect() for t in r.tokens], return_counts=True)
    marked = jaccard_join._marked(tokens.view(np.uint64), table)
    assert marked[counts > 1].all() and (counts > 1).sum() == 1000
    assert marked[counts == 1].mean() < 0.2
