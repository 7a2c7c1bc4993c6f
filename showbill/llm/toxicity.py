"""Toxicity scores by multiple-instance learning over sentences.

Only whole documents carry labels.  A document is taken as a bag of sentences
that is toxic if at least one sentence is: each sentence has a probability
from a linear model of its words, and the document's is their noisy-or.  The
gradient of the document labels trains the sentence model, which afterwards
also says where the offending sentences are.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showbill.llm.linear import sigmoid
from showbill.llm.samples import fitting_sample

BITS = 18
#: Bytes of the word beginnings that count beside whole words.
STEMS = (4, 5)
#: A word may carry weight if it is in so many toxic documents of the sample, in this share of them,
#: and so many times as often in them as in others.
LEAST_DOCUMENTS, LEAST_SHARE, LEAST_LIFT = 3, 0.01, 3

SENTENCE = re.compile(r"[^.!?\n]+")
# Lower-cases A-Z, ends sentences at . ! ? and line breaks, and blanks other ASCII punctuation.
WORDS = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 97 <= c <= 122 or 48 <= c <= 57 else 10 if c in b".!?\n" else 32
    for c in range(256)
)


class ToxicityModel(NamedTuple):
    """Non-negative word weights by hash, and the score of a sentence without any."""

    weights: np.ndarray
    base: float


def bag(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashed words and word beginnings of a text, and the index of each one's sentence.

    Beginnings let the model know a word by its stem, whatever its ending.
    """
    sentences = [s.split() for s in (text or "").encode("utf-8", "replace").translate(WORDS).split(b"\n")]
    sentences = [s for s in sentences if s]
    words = list(chain.from_iterable(sentences))
    keys = np.fromiter(chain(map(crc32, words), *([crc32(w[:n], n) for w in words] for n in STEMS)), np.int64)
    owner = np.repeat(np.arange(len(sentences)), [len(s) for s in sentences])
    return (keys & ((1 << BITS) - 1)).astype(np.int32), np.tile(owner.astype(np.int32), 1 + len(STEMS))


def fit(texts: list[str | None], labels: list[int], steps: int = 300) -> ToxicityModel:
    """Train on document labels.  Without documents, or with one class only, every score is near that class."""
    toxic = np.array(labels, dtype=float)
    weights, base = np.zeros(1 << BITS), -7.0
    if not len(toxic) or toxic.min() == toxic.max():
        return ToxicityModel(weights, 7.0 if len(toxic) and toxic.min() else -20.0)
    seen = np.zeros((2, 1 << BITS))
    for text, label in zip(texts, labels, strict=True):
        seen[label, np.unique(bag(text)[0])] += 1
    shares = seen / [[len(toxic) - toxic.sum()], [toxic.sum()]]
    known = (seen[1] >= LEAST_DOCUMENTS) & (shares[1] >= np.maximum(LEAST_SHARE, LEAST_LIFT * shares[0]))
    words, sentences, ends = [], [], [0]
    for text in texts:
        own, at = bag(text)
        words.append(own[known[own]])
        sentences.append(at[known[own]] + ends[-1])
        ends.append(ends[-1] + (int(at.max()) + 1 if len(at) else 0))
    word, sentence = np.concatenate(words), np.concatenate(sentences)
    document = np.repeat(np.arange(len(texts)), np.diff(ends))
    share = np.where(toxic == 1, 0.5 / toxic.sum(), 0.5 / (1 - toxic).sum())
    for step in range(1, steps + 1):
        p = sigmoid(base + np.bincount(sentence, weights[word], minlength=len(document)))
        clean = np.exp(np.bincount(document, np.log1p(-np.minimum(p, 1 - 1e-12)), minlength=len(texts)))
        pull = np.where(toxic == 1, clean / np.maximum(1 - clean, 1e-9), -1.0) * share
        slope = p * pull[document]
        up = np.bincount(word, slope[sentence], minlength=len(weights))
        # One scale for all words: those that explain many documents grow first and leave little to chance finds.
        weights = np.maximum(0, weights + up / (np.abs(up).max() + 1e-6) / step**0.5)
        base = min(-3.0, base + np.clip(slope.sum() / (np.abs(slope).sum() + 1e-9), -1, 1) * 0.2 / step**0.5)
    return ToxicityModel(weights.astype(np.float32), float(base))


def sentence_scores(model: ToxicityModel, text: str | None) -> np.ndarray:
    words, sentences = bag(text)
    if not len(words):
        return np.zeros(0)
    return sigmoid(model.base + np.bincount(sentences, model.weights[words]))


def score(model: ToxicityModel, text: str | None) -> float:
    """Noisy-or of the sentence scores; 0 for a text without words.

    Sentences without any weighted word add nothing, however many there are,
    unless the model holds every sentence for toxic.
    """
    p = sentence_scores(model, text)
    p = p[(p > sigmoid(model.base) * (1 + 1e-9)) | (model.base > 0)]
    return float(1 - np.exp(np.log1p(-np.minimum(p, 1 - 1e-12)).sum()))


def offending_sentences(model: ToxicityModel, text: str | None, threshold: float = 0.5) -> list[str]:
    """The sentences that score at least ``threshold``, in text order."""
    worded = [s for s in SENTENCE.findall(text or "") if len(bag(s)[0])]
    return [s.strip() for s, p in zip(worded, sentence_scores(model, text), strict=True) if p >= threshold]


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on a bounded sample of ``docs`` (doc_id, text) that ``labels`` (doc_id, toxic) covers."""
    known = labels.where(F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    rows = fitting_sample(docs.select("doc_id", "text"), known).select("text", "toxic").collect()
    return fit([r.text for r in rows], [r.toxic for r in rows])


def toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> Column:
    """Column with the toxicity (0 to 1) of each whole text; null and wordless texts get 0."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([score(shared.value, t) for t in texts], dtype=float)

    return scores(docs[text])


def toxic_spans(docs: DataFrame, model: ToxicityModel, text: str = "text") -> Column:
    """Column with the offending sentences of each text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("array<string>")
    def spans(texts: pd.Series) -> pd.Series:
        return pd.Series([offending_sentences(shared.value, t) for t in texts], dtype=object)

    return spans(docs[text])
