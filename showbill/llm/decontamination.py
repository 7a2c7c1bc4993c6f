"""Benchmark passages in training documents, found with an FM-index per shard of text.

Each task indexes the words of its documents, searches the index for every
window of consecutive benchmark words, and merges the places found into spans
to remove.  No document leaves its task, and there is no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showbill.llm.fm_index import LIMIT, FMIndex, ranges
from showbill.operators.reuse import materialize

WINDOW_WORDS = 13
#: Benchmark text that one pass searches for; more takes further passes.
PASS_BYTES = 2 * 1024 * 1024
#: Words of text that one index covers; a longer document is indexed in overlapping pieces.
SHARD_WORDS = 1 << 20

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
# Lower-cases A-Z and blanks all other ASCII characters but letters and digits.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 97 <= c <= 122 or 48 <= c <= 57 else 32 for c in range(256))
LOWER = str.maketrans({c: c + 32 for c in range(65, 91)})


def words(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(LETTERS).split()


class Codes(dict):
    """Word numbers from 1; unknown words are 0."""

    def __missing__(self, word: bytes) -> int:
        return 0


class Phrases:
    """Distinct windows of benchmark items, as word codes, with the items that hold each."""

    def __init__(self, items: list[tuple[str | None, str | None]]):
        self.codes = Codes()
        windows, owners = [np.zeros((0, WINDOW_WORDS), np.int32)], [np.zeros(0, np.int32)]
        for k, (_, text) in enumerate(items):
            own = np.array([self.codes.setdefault(w, len(self.codes) + 1) for w in words((text or "").encode("utf-8", "replace"))], np.int32)
            if len(own):
                own = np.append(own, np.zeros(max(WINDOW_WORDS - len(own), 0), np.int32))
                windows.append(np.unique(np.lib.stride_tricks.sliding_window_view(own, WINDOW_WORDS), axis=0))
                owners.append(np.full(len(windows[-1]), k, np.int32))
        self.windows, which = np.unique(np.concatenate(windows), axis=0, return_inverse=True)
        self.lengths = (self.windows > 0).sum(axis=1)
        # The items of window k are owners[first[k]:first[k + 1]].
        order = np.argsort(which.ravel(), kind="stable")
        self.owners, self.first = np.concatenate(owners)[order], np.searchsorted(which.ravel()[order], np.arange(len(self.windows) + 1))
        self.names = [item for item, _ in items]

    def items_of(self, windows: np.ndarray) -> set[str]:
        """Items that hold any of the windows; those without an id are not listed."""
        held = {k for w in windows for k in self.owners[self.first[w] : self.first[w + 1]].tolist()}
        return {self.names[k] for k in held} - {None}

    def occurrences(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Position in ``codes`` and window number of every occurrence."""
        index = FMIndex(codes)
        low, high = index.search(self.windows, self.lengths)
        counts = np.maximum(high - low, 0)
        return index.locate(np.repeat(low, counts) + ranges(counts)), np.repeat(np.arange(len(counts)), counts)


def covered(starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """Union of intervals, as ordered intervals that do not touch."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(zip(starts.tolist(), ends.tolist(), strict=True)):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def shards(codes: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Documents joined with borders between them: (codes, start of each piece, its document and offset).

    A document beyond a shard's size is cut into pieces that overlap by a
    window less one word, so that no occurrence is lost.
    """
    pieces, size = [], 0
    for doc, own in enumerate(codes):
        for offset in range(0, max(len(own) - WINDOW_WORDS + 1, 1), SHARD_WORDS):
            piece = own[offset : offset + SHARD_WORDS + WINDOW_WORDS - 1]
            if pieces and size + len(piece) > SHARD_WORDS:
                yield joined(pieces)
                pieces, size = [], 0
            pieces.append((doc, offset, piece))
            size += len(piece) + 1
    if pieces:
        yield joined(pieces)


def joined(pieces: list[tuple[int, int, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    border = np.zeros(1, np.int32)
    codes = np.concatenate(list(chain.from_iterable((p, border) for _, _, p in pieces)))
    sizes = np.array([len(p) + 1 for _, _, p in pieces])
    return codes, np.cumsum(sizes) - sizes, np.array([(doc, offset) for doc, offset, _ in pieces])


assert SHARD_WORDS + WINDOW_WORDS < LIMIT


def find_in(phrases: Phrases, texts: list[bytes | None]) -> tuple[list[int], list[list[tuple[int, int]]], list[list[str]]]:
    """Number of words, covered word intervals and item ids of each text."""
    codes = []
    for text in texts:
        own = words(text)
        codes.append(np.fromiter(map(phrases.codes.__getitem__, own), np.int32, len(own)))
    spans: dict[int, list[np.ndarray]] = {}
    items: dict[int, set[str]] = {}
    for shard, starts, sources in shards(codes) if len(phrases.lengths) else ():
        position, window = phrases.occurrences(shard)
        piece = np.searchsorted(starts, position, side="right") - 1
        order = np.argsort(piece, kind="stable")
        for some in np.split(order, np.flatnonzero(np.diff(piece[order])) + 1) if len(order) else ():
            doc, offset = sources[piece[some[0]]].tolist()
            begin = position[some] - starts[piece[some[0]]] + offset
            spans.setdefault(doc, []).append(np.stack([begin, begin + phrases.lengths[window[some]]]))
            items.setdefault(doc, set()).update(phrases.items_of(np.unique(window[some])))
    merged = [covered(*np.concatenate(spans[d], axis=1)) if d in spans else [] for d in range(len(texts))]
    return [len(c) for c in codes], merged, [sorted(items.get(d, ())) for d in range(len(texts))]


def phrase_passes(benchmark: DataFrame, limit: int = PASS_BYTES) -> Iterator[Phrases]:
    """Benchmark windows in portions of bounded size; at least one portion."""
    items, size = [], 0
    for row in benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string")).toLocalIterator():
        items.append(tuple(row))
        size += len(row[1] or "")
        if size > limit:
            yield Phrases(items)
            items, size = [], 0
    if items or size == 0:
        yield Phrases(items)


SPANS = "array<struct<start:int,end:int>>"


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``n_words``, ``hit_words`` (word intervals) and ``hit_items`` in place of columns of these names.

    A benchmark item (item_id, text) is searched for by all its windows of 13
    words, or as a whole if it is shorter; items without words never occur.
    Intervals are merged, in order, and count words from 0.  Null texts have no
    words.  Items of null id cause hits but are not listed.
    """
    kept = [c for c in docs.columns if c not in ("n_words", "hit_words", "hit_items")]
    out = docs.select(*kept, F.lit(0).cast("long").alias("n_words"), F.array().cast(SPANS).alias("hit_words"), F.array().cast("array<string>").alias("hit_items"))
    schema, at = out.schema, kept.index(text)
    for k, phrases in enumerate(phrase_passes(benchmark)):
        if k:  # a pass ends before the next one begins, so that tasks hold the phrases of one
            out = materialize(out)
        out = out.mapInArrow(search_with(docs.sparkSession.sparkContext.broadcast(phrases), at), schema)
    return out


def search_with(shared, at: int):
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, spans, items = find_in(shared.value, batch.column(at).cast(pa.binary()).to_pylist())
            for k, (s, i) in enumerate(zip(batch.column(-2).to_pylist(), batch.column(-1).to_pylist(), strict=True)):
                if s:  # of an earlier pass
                    both = np.array([*spans[k], *((x["start"], x["end"]) for x in s)])
                    spans[k], items[k] = covered(both[:, 0], both[:, 1]), sorted({*items[k], *i})
            spans = [[{"start": a, "end": b} for a, b in own] for own in spans]
            new = [pa.array(sizes, pa.int64()), pa.array(spans, batch.schema.types[-2]), pa.array(items, pa.list_(pa.string()))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-3], *new], batch.schema.names)

    return found


def hit_count(spans: Column) -> Column:
    """Words that the intervals cover."""
    return F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + (s["end"] - s["start"]))


def contaminated(hits: Column, n_words: Column) -> Column:
    """Whether benchmark passages make up a twentieth of a document or more."""
    return (hits > 0) & (20 * hits >= n_words)


def uncontaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without those that benchmark passages make up a twentieth of; whatever its columns are called, they stay."""
    numbered = docs.toDF(*[f"_{k}" for k in range(len(docs.columns))])
    found = benchmark_hits(numbered, benchmark, f"_{docs.columns.index(text)}")
    kept = found.where(~contaminated(hit_count(F.col("hit_words")), F.col("n_words")))
    return kept.select(*numbered.columns).toDF(*docs.columns)


def without_spans(text: str | None, spans: list[tuple[int, int]]) -> str | None:
    """The text without the words of the intervals and what lies between them."""
    if not text or not spans:
        return text
    places = [m.span() for m in WORD.finditer(text.translate(LOWER))]
    cuts = [(places[a][0], places[b - 1][1]) for a, b in spans]
    return "".join(text[a:b] for a, b in zip([0, *(b for _, b in cuts)], [*(a for a, _ in cuts), len(text)], strict=True))
