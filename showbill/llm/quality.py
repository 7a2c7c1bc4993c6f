"""Document quality by co-training two classifiers.

One classifier sees only the text (what its words look like), the other only
the page's metadata (language, source, length).  Starting from the labelled
documents, each round lets either classifier label the unlabelled documents it
is surest about, and the other one learns from them.  In the end each view is
calibrated on labelled documents kept apart, and the two calibrated opinions
are combined into one probability.  What either view sees of a document is
computed once and stored; the rounds read only that.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from showbill.llm.linear import Sparse, fit_logistic, sigmoid
from showbill.operators.reuse import materialize

BITS = 16
VIEWS = ("text", "page")
ROUNDS = 4
#: Share of the unlabelled documents that a view may label in the first round, more in each later one, and how sure it must be.
SHARE, SURE = 0.1, 0.95
#: Most labelled documents to fit on, and most of those that the views label in a round.
LABELLED_ROWS, POOL_ROWS = 4_000, 3_000
#: Documents with more different features are scored like all others but not fitted on.
FITTED_FEATURES = 4_096

# Letters become a or A and digits 0; punctuation and white space stay.
SHAPE = bytes(97 if 97 <= c <= 122 or c >= 128 else 65 if 65 <= c <= 90 else 48 if 48 <= c <= 57 else c for c in range(256))


def text_view(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashed words, word outlines and repetitions of a text, as square roots of their shares."""
    raw = (text or "").encode("utf-8", "replace")
    words, shapes = raw.lower().split(), raw.translate(SHAPE).split()
    keys = [crc32(w) for w in words]
    keys += [crc32(s[:1] + s[-3:], 1) for s in shapes]
    keys += [1 if a == b else 2 for a, b in zip(words, words[1:], strict=False)]
    found, counts = np.unique(np.array(keys, dtype=np.int64) & ((1 << BITS) - 1), return_counts=True)
    return found, np.sqrt(counts / max(len(words), 1))


def page_view(lang: str | None, source: str | None, n_chars: int | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashed language, source and length class of a page; missing values are classes of their own."""
    length = None if n_chars is None or n_chars != n_chars else int(n_chars).bit_length()
    keys = [f"lang {lang}", f"source {source}", f"length {length}"]
    return np.array([crc32(k.encode("utf-8", "replace")) & ((1 << BITS) - 1) for k in keys]), np.ones(3)


class QualityModel(NamedTuple):
    """Weights of both views, the slope and intercept that calibrate each, and the log odds of a good document."""

    text: np.ndarray
    page: np.ndarray
    scale: list[tuple[float, float]]
    prior: float


def raw_scores(weights: np.ndarray, rows: Iterable[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    return np.array([weights[-1] + float(weights[f] @ v) for f, v in rows], dtype=float)


FEATURES = "doc_id long, size int, words binary, shares binary, page binary"


def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What the views see of each document: hashes of words with their shares, and hashes of the page's metadata."""
    for batch in batches:
        texts, *page = (column.to_pylist() for column in batch.columns[1:])
        seen = [text_view(t) for t in texts]
        columns = [
            batch.column(0),
            pa.array([len(words) for words, _ in seen], pa.int32()),
            pa.array([words.astype("<u2").tobytes() for words, _ in seen], pa.binary()),
            pa.array([shares.astype("<f4").tobytes() for _, shares in seen], pa.binary()),
            pa.array([page_view(*p)[0].astype("<u2").tobytes() for p in zip(*page, strict=True)], pa.binary()),
        ]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "size", "words", "shares", "page"])


def views_of(words: bytes, shares: bytes, page: bytes) -> list[tuple[np.ndarray, np.ndarray]]:
    found = np.frombuffer(page, "<u2").astype(np.int64)
    return [(np.frombuffer(words, "<u2").astype(np.int64), np.frombuffer(shares, "<f4")), (found, np.ones(len(found)))]


def ranks(seen: DataFrame, weights: list[np.ndarray]) -> DataFrame:
    """(doc_id, text, page): log odds that either view gives each document; a hash of the id tells equal ones apart."""
    shared = seen.sparkSession.sparkContext.broadcast(weights)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [views_of(*row) for row in zip(*(column.to_pylist() for column in batch.columns[1:]), strict=True)]
            scores = [pa.array(raw_scores(w, [views[k] for views in found])) for k, w in enumerate(shared.value)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *scores], ["doc_id", *VIEWS])

    part = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / (1 << 20) * 1e-4
    scored = seen.select("doc_id", "words", "shares", "page").mapInArrow(score, "doc_id long, text double, page double")
    return scored.select("doc_id", *[(F.round(view, 4) + part).alias(view) for view in VIEWS])


def surest(ranked: DataFrame, good: float, share: float) -> DataFrame:
    """(doc_id, by_text, by_page): labels that each view gives to the documents it is surest about, up to its share of all for each label."""
    sure = float(np.log(SURE / (1 - SURE)))
    odds = {(view, label): F.when(side >= sure, side) for view in VIEWS for label, side in ((1, F.col(view)), (0, -F.col(view)))}
    # The lowest of so many percentiles that is within the share.
    steps = [k / 200 for k in range(200)]
    total, *found = ranked.agg(F.count(F.lit(1)), *[F.struct(F.count(o), F.percentile_approx(o, steps, F.lit(10_000))) for o in odds.values()]).first()
    given = {}
    for (view, label), (count, cuts) in zip(odds, found, strict=True):
        most = int(share * total * (good if label else 1 - good)) + 1
        cut = cuts[min(199, int(np.ceil(max(0.0, 1 - most / count) * 200)))] if count else None
        given[view, label] = odds[view, label] >= F.lit(cut).cast("double")
    labels = ranked.select("doc_id", *[F.when(given[v, 1], 1).when(given[v, 0], 0).alias(f"by_{v}") for v in VIEWS])
    return labels.where("by_text is not null or by_page is not null")


def fitting_rows(seen: DataFrame, keys: DataFrame, most: int, seed: int) -> list[Row]:
    """Features and labels of at most ``most`` of the ``keys``, in the order of a hash of their id; of rows that repeat an id one."""
    order = F.xxhash64("doc_id", F.lit(seed))
    chosen = F.broadcast(keys.orderBy(order, "doc_id").limit(most))
    rows = seen.where(F.col("size") <= FITTED_FEATURES).join(chosen, "doc_id").withColumn("order", order).collect()
    unique = {r.doc_id: r for r in sorted(rows, key=lambda r: (r.words, r.shares, r.page))}
    return sorted(unique.values(), key=lambda r: (r.order, r.doc_id))


def fit_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Co-train on ``docs``: in each round both views score all unlabelled documents.

    ``docs`` has doc_id, text, lang, source and n_chars, ``labels`` doc_id and
    quality (1 good, 0 poor).  The views are fitted on bounded samples of the
    labelled documents and of those that a round labels.  The model does not
    depend on how ``docs`` is partitioned.
    """
    columns = [F.col("doc_id").cast("long"), "text", "lang", "source", F.col("n_chars").cast("long")]
    seen = materialize(docs.select(*columns).mapInArrow(features, FEATURES))
    known = materialize(labels.where(F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.min("quality").alias("quality")))
    rows = fitting_rows(seen, known, LABELLED_ROWS, 0)
    quality = np.array([r.quality for r in rows], dtype=float)
    good = (quality.sum() + 1) / (len(rows) + 2)
    prior = float(np.log(good / (1 - good)))
    weights = [np.zeros((1 << BITS) + 1) for _ in VIEWS]
    if not rows or quality.min() == quality.max():
        return QualityModel(*weights, [(0.0, prior)] * 2, prior)
    labelled = [list(view) for view in zip(*(views_of(r.words, r.shares, r.page) for r in rows), strict=True)]
    held = np.arange(len(rows)) % 5 == 0  # rows are in the order of a hash
    more: list[Row] = []
    for turn in range(ROUNDS + 1):
        new = [views_of(r.words, r.shares, r.page) for r in more]
        # Each view learns what the other one says.
        for k, teacher in enumerate(("by_page", "by_text")):
            taught = np.append(np.where(held, -1, quality), [-1.0 if r[teacher] is None else r[teacher] for r in more])
            found = Sparse.of(labelled[k] + [views[k] for views in new])
            weights[k] = fit_logistic(found, np.maximum(taught, 0), (taught >= 0) * 1.0, weights[k], steps=40 if turn else 120)
        if turn < ROUNDS:
            ranked = materialize(ranks(seen, weights).join(known, "doc_id", "left_anti").dropDuplicates(["doc_id"]))
            more = fitting_rows(seen, surest(ranked, good, SHARE * (turn + 1)), POOL_ROWS, turn + 1)
    scale = []
    judge = held if 0 < quality[held].mean() < 1 else np.full(len(rows), True)
    for view, own in zip(labelled, weights, strict=True):
        scores = raw_scores(own, view)[judge]
        pairs = Sparse(len(scores), np.arange(len(scores)), np.zeros(len(scores), np.int64), scores)
        slope, level = fit_logistic(pairs, quality[judge], np.ones(len(scores)), np.array([0.5, 0.0]), 300, 1e-3)
        scale.append((float(max(slope, 0)), float(level)))
    return QualityModel(*weights, scale, prior)


def quality(docs: DataFrame, model: QualityModel) -> Column:
    """Struct column (quality, text_quality, page_quality) of probabilities that a document is good.

    Every row gets values: null or empty texts are judged as texts without
    words, missing metadata as a class of its own.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("quality double, text_quality double, page_quality double")
    def scores(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        model = shared.value
        for texts, langs, sources, lengths in batches:
            odds = []
            for weights, (slope, level), rows in (
                (model.text, model.scale[0], map(text_view, texts)),
                (model.page, model.scale[1], map(page_view, langs, sources, lengths)),
            ):
                odds.append(slope * raw_scores(weights, rows) + level)
            combined = odds[0] + odds[1] - model.prior
            yield pd.DataFrame(
                {"quality": sigmoid(combined), "text_quality": sigmoid(odds[0]), "page_quality": sigmoid(odds[1])}
            )

    return scores(docs["text"], docs["lang"], docs["source"], docs["n_chars"])
