"""Score texts for toxicity and point out the offending sentences.

Labels exist for whole documents only, so this is multiple-instance
learning: a sentence is toxic with a probability given by a logistic model
of its words and stems, and a document is toxic unless all of its sentences are
harmless (noisy-or). The model is fitted so that the documents' combined
probabilities agree with their labels; the sentence scores come with it.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.llm.corpus import column, hash_sample

_SENTENCE = re.compile(r"[^.!?\n]+")
_WORD = re.compile(r"[^\W\d_]+")
# Words that share so many first letters share a feature, besides their own.
STEM = 4
# Labels of either kind that are taken to be wrong.
WRONG_LABELS = 0.01


def features(text: str) -> set[str]:
    """The words of a lower-cased text and their stems."""
    words = set(_WORD.findall(text))
    return words | {w[:STEM] + "*" for w in words}


@dataclass
class SentenceModel:
    weights: dict[str, float]
    bias: float

    def spans(self, text: str) -> list[tuple[int, int, float]]:
        """Begin, end and toxicity of the sentences that hold a word of the
        model; all others are harmless."""
        lowered = text.lower()
        if self.weights.keys().isdisjoint(features(lowered)):
            return []
        if len(lowered) != len(text):  # keep positions: few characters grow in lower case
            lowered = "".join(c if len(c.lower()) != 1 else c.lower() for c in text)
        found = []
        for m in _SENTENCE.finditer(lowered):
            known = self.weights.keys() & features(m[0])
            if known:
                logit = self.bias + sum(self.weights[w] for w in sorted(known))
                found.append((m.start(), m.end(), float(1 / (1 + np.exp(-logit)))))
        return found


def noisy_or(probabilities) -> float:
    return float(1 - np.prod(1 - np.asarray(list(probabilities), float)))


def fit_sentences(texts: list[str], labels: np.ndarray, min_documents: int = 5, rounds: int = 600) -> SentenceModel:
    """Fit the sentence model to document labels. Words enter it if they
    occur in ``min_documents`` texts and their presence goes with the label
    beyond chance (chi-square over 30)."""
    total, toxic = len(texts), float(labels.sum())
    seen, seen_toxic = Counter(), Counter()
    for text, label in zip(texts, labels):
        found = features(text.lower())
        seen.update(found)
        if label:
            seen_toxic.update(found)
    words = []
    for word, n in seen.items():
        if min_documents <= n < total and 0 < toxic < total:
            a = seen_toxic[word]
            chi = total * (a * (total - toxic - n + a) - (n - a) * (toxic - a)) ** 2 / (toxic * (total - toxic) * n * (total - n))
            if chi > 30:
                words.append(word)
    del seen, seen_toxic
    if not words:
        return SentenceModel({}, 0.0)
    ids = {w: i for i, w in enumerate(sorted(words))}
    rows, cols, owner = [], [], []
    for doc, text in enumerate(texts):
        for sentence in _SENTENCE.findall(text.lower()):
            if known := features(sentence) & ids.keys():
                rows += [len(owner)] * len(known)
                cols += [ids[w] for w in known]
                owner.append(doc)
    rows, cols, owner = map(np.array, (rows, cols, owner))
    weights, moment, scale = np.zeros(len(ids) + 1), 0.0, 0.0
    for step in range(1, rounds + 1):
        p = 1 / (1 + np.exp(-(weights[-1] + np.bincount(rows, weights[cols], len(owner)))))
        p = np.clip(p, 1e-9, 1 - 1e-9)
        harmless = np.exp(np.bincount(owner, np.log1p(-p), total))
        q = WRONG_LABELS + (1 - 2 * WRONG_LABELS) * (1 - harmless)
        slope = (q - labels) / (q * (1 - q)) * (1 - 2 * WRONG_LABELS) * harmless
        by_sentence = slope[owner] * p
        gradient = np.append(np.bincount(cols, by_sentence[rows], len(ids)), by_sentence.sum()) / total + 1e-5 * weights
        moment, scale = 0.9 * moment + 0.1 * gradient, 0.99 * scale + 0.01 * gradient**2
        weights = weights - 0.1 * (moment / (1 - 0.9**step)) / (np.sqrt(scale / (1 - 0.99**step)) + 1e-8)
    return SentenceModel({w: float(weights[i]) for w, i in ids.items()}, float(weights[-1]))


def toxic_documents(
    documents: DataFrame, examples: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
    label_column: str = "toxic", sample_rows: int = 5000, threshold: float = 0.7,
) -> DataFrame:
    """The toxicity of every text in ``documents``, learned from about
    ``sample_rows`` of the ``labels`` whose documents are in ``examples``.

    Returns ``(doc_id, score, predicted, offending)`` for each row:
    ``score`` between 0 and 1, ``predicted`` 1 from ``threshold`` on, and
    ``offending`` the sentences that are more likely toxic than not, as
    character positions ``begin`` and ``end`` with their own ``score``.
    A NULL or empty text scores 0. Labels that are NULL are ignored, and an
    id or text with several labels counts as toxic if one of them is. Without
    labels of both kinds every score is 0. Repeated rows each have a row;
    other columns are ignored.
    """
    known = labels.select(column(id_column).alias("id"), column(label_column).cast("int").alias("label")).dropna()
    known = hash_sample(known.groupBy("id").agg(F.max("label").alias("label")), [F.col("id")], sample_rows)
    texts = examples.select(column(id_column).alias("id"), column(text_column).alias("text")).where("text is not null")
    rows = texts.join(F.broadcast(known), "id").select("text", "label").toPandas().groupby("text")["label"].max()
    shared = documents.sparkSession.sparkContext.broadcast(fit_sentences(rows.index.tolist(), rows.to_numpy(float)))

    sentences = pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))

    def score(batches):
        for batch in batches:
            spans = [shared.value.spans(t) if t else [] for t in batch.column(1).to_pylist()]
            scores = np.array([noisy_or(s[2] for s in found) for found in spans], float)
            offending = [[{"begin": b, "end": e, "score": p} for b, e, p in found if p > 0.5] for found in spans]
            yield pa.record_batch(
                [batch.column(0), pa.array(scores), pa.array((scores >= threshold).astype(np.int32)), pa.array(offending, sentences)],
                ["doc_id", "score", "predicted", "offending"],
            )

    docs = documents.select(column(id_column).alias("doc_id"), column(text_column).alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(score, f"doc_id {kind}, score double, predicted int, offending array<struct<begin:int,end:int,score:double>>")
