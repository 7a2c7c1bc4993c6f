"""Byte-level BPE by speculation: guess tokens greedily, verify, repair.

A word's greedy longest matches are its BPE tokens exactly if no adjacent pair
would have been merged across its border before the two tokens were complete.
That test runs on whole arrays of pairs at once.  Only words that fail it go
through the merges one by one.
"""

from __future__ import annotations

import hashlib
import heapq
import json
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How the byte-level scheme splits text before merging.
PATTERN = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: Words whose tokens a worker remembers, and characters it encodes at once.
REMEMBERED, AT_ONCE = 1_000_000, 1 << 20


def byte_letters() -> dict[str, int]:
    """The letters that vocabulary files write for the 256 bytes: printable ones themselves, the rest from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + k): b for k, b in enumerate(others)}


class Vocabulary(NamedTuple):
    """Tokens by id; how each came about: merge number (-1: a byte), left part, right part; merges as sorted keys."""

    token: list[bytes]
    ids: dict[bytes, int]
    longest: int
    born: np.ndarray
    left: np.ndarray
    right: np.ndarray
    keys: np.ndarray
    order: np.ndarray
    merges: dict[tuple[int, int], tuple[int, int]]
    special: dict[str, int]


def read_vocabulary(text: str) -> Vocabulary:
    """Vocabulary of a byte-level BPE file in the JSON format of the tokenizers library."""
    file, letters = json.loads(text), byte_letters()
    raw = {word: bytes(letters[c] for c in word) for word in file["model"]["vocab"]}
    ids = {raw[word]: i for word, i in file["model"]["vocab"].items()}
    special = {t["content"]: t["id"] for t in file["added_tokens"]}
    size = max([*ids.values(), *special.values()]) + 1
    token = [b""] * size
    for word, i in [*ids.items(), *((s.encode(), i) for s, i in special.items())]:
        token[i] = word
    born, left, right = np.full(size, -1), np.zeros(size, np.int64), np.zeros(size, np.int64)
    merges = {}
    for number, pair in enumerate(file["model"]["merges"]):
        a, b = (bytes(letters[c] for c in part) for part in (pair.split(" ") if isinstance(pair, str) else pair))
        made = ids[a + b]
        merges[ids[a], ids[b]] = number, made
        if born[made] < 0:
            born[made], left[made], right[made] = number, ids[a], ids[b]
    keys = np.array([a * size + b for a, b in merges], dtype=np.int64)
    by_key = np.argsort(keys)
    order = np.array([number for number, _ in merges.values()], dtype=np.int64)[by_key]
    return Vocabulary(token, ids, max(map(len, ids)), born, left, right, keys[by_key], order, merges, special)


def compatible(v: Vocabulary, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether BPE leaves each pair of tokens ``a``, ``b`` apart.

    Walks back in time: of the two parts that touch at the border, the younger
    one is taken apart, and a merge of the touching parts breaks the pair if it
    comes before either of them was merged away from the border.  Of equal
    merges the left one goes first.
    """
    never = len(v.keys) + 1
    a, b, good = a.copy(), b.copy(), np.ones(len(a), bool)
    a_until, b_until = np.full(len(a), never), np.full(len(a), never)
    live = np.arange(len(a))
    while len(live):
        x, y = a[live], b[live]
        key = x * len(v.token) + y
        at = np.minimum(np.searchsorted(v.keys, key), len(v.keys) - 1)
        merged = np.where(v.keys[at] == key, v.order[at], never)
        broken = (merged < a_until[live]) & (merged <= b_until[live]) & (merged < never)
        good[live[broken]] = False
        split_left = v.born[x] > v.born[y]
        done = broken | ((v.born[x] < 0) & (v.born[y] < 0))
        go_left, go_right = live[split_left & ~done], live[~split_left & ~done]
        a_until[go_left], a[go_left] = v.born[a[go_left]], v.right[a[go_left]]
        b_until[go_right], b[go_right] = v.born[b[go_right]], v.left[b[go_right]]
        live = live[~done]
    return good


def longest_matches(v: Vocabulary, word: bytes) -> list[int]:
    """Tokens of a word when each takes as many bytes as a token can."""
    found, at, ids = [], 0, v.ids
    while at < len(word):
        end = min(len(word), at + v.longest)
        while (token := ids.get(word[at:end])) is None:
            end -= 1
        found.append(token)
        at = end
    return found


def merged_exactly(v: Vocabulary, word: bytes) -> list[int]:
    """Tokens of a word by its merges, earliest first and from the left."""
    parts: list[int] = [v.ids[word[i : i + 1]] for i in range(len(word))]
    after, before = [*range(1, len(parts)), -1], [*range(-1, len(parts) - 1)]
    queue = [(*m, i, parts[i], parts[i + 1]) for i in range(len(parts) - 1) if (m := v.merges.get((parts[i], parts[i + 1])))]
    queue = [(number, i, made, a, b) for number, made, i, a, b in queue]
    heapq.heapify(queue)
    while queue:
        _, i, made, a, b = heapq.heappop(queue)
        j = after[i]
        if parts[i] != a or j < 0 or parts[j] != b:
            continue
        parts[i], parts[j], after[i] = made, -1, after[j]
        if after[i] >= 0:
            before[after[i]] = i
        for k in (before[i], i):
            if k >= 0 and after[k] >= 0 and (m := v.merges.get((parts[k], parts[after[k]]))):
                heapq.heappush(queue, (m[0], k, m[1], parts[k], parts[after[k]]))
    return [p for p in parts if p >= 0]


def encode_words(v: Vocabulary, words: list[bytes]) -> list[list[int]]:
    """Tokens of each word: guessed, verified pair by pair, and merged exactly where a pair fails."""
    guesses = [longest_matches(v, w) for w in words]
    sizes = np.fromiter(map(len, guesses), np.int64, len(guesses))
    flat = np.fromiter((t for g in guesses for t in g), np.int64, int(sizes.sum()))
    owner = np.repeat(np.arange(len(words)), sizes)
    inside = np.flatnonzero(owner[:-1] == owner[1:])
    pairs, which = np.unique(flat[inside] * len(v.token) + flat[inside + 1], return_inverse=True)
    wrong = ~compatible(v, pairs // len(v.token), pairs % len(v.token))[which]
    for k in np.unique(owner[inside[wrong]]).tolist():
        guesses[k] = merged_exactly(v, words[k])
    return guesses


class Encoder:
    """Encodes texts to little-endian 32-bit ids and remembers the words it has met."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.known: dict[str, bytes] = {}
        self.special = {s: np.array([i], "<u4").tobytes() for s, i in vocabulary.special.items()}
        self.cut = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")")

    def words(self, text: str) -> list[str]:
        """Words to merge, with the vocabulary's special tokens as words of their own."""
        if not any(s in text for s in self.special):
            return PATTERN.findall(text)
        return [w for part in self.cut.split(text) for w in ([part] if part in self.special else PATTERN.findall(part))]

    def encode(self, texts: list[str]) -> list[bytes]:
        split = [self.words(t) for t in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = list({w for words in split for w in words if w not in self.known and w not in self.special})
        tokens = encode_words(self.vocabulary, [w.encode() for w in new]) if new else []
        self.known.update(zip(new, (np.array(t, "<u4").tobytes() for t in tokens), strict=True))
        self.known.update(self.special)
        return [b"".join(map(self.known.__getitem__, words)) for words in split]

    def decode(self, ids: bytes) -> str:
        return b"".join(map(self.vocabulary.token.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def worker_encoder(vocabulary: str) -> Encoder:
    """One encoder for all tasks of a Python worker, so later tasks know the words of earlier ones."""
    return Encoder(read_vocabulary(vocabulary))


def runs(texts: list[str]) -> Iterator[list[str]]:
    """Consecutive texts of about AT_ONCE characters together; a longer text comes alone."""
    run: list[str] = []
    size = 0
    for text in texts:
        if run and size + len(text) > AT_ONCE:
            yield run
            run, size = [], 0
        run.append(text)
        size += len(text)
    if run:
        yield run


def encode_and_decode(docs: DataFrame, vocabulary_file: str, with_ids: bool = True, text: str = "text", key: str = "doc_id") -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256, ids, decoded) of every row's whole text.

    ``vocabulary_file`` is a byte-level BPE file that the driver reads.  Null
    counts as an empty text, which has no ids.  The hashes are of the ids as
    little-endian 32-bit numbers and of the decoded text in UTF-8; ``ids`` and
    ``decoded`` are null unless ``with_ids``.
    """
    with open(vocabulary_file, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "ids", "decoded"]

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(shared.value)
        for batch in batches:
            at = 0
            for texts in runs([t or "" for t in batch.column(1).to_pylist()]):
                ids = encoder.encode(texts)
                decoded = [encoder.decode(i) for i in ids]
                columns = [
                    batch.column(0).slice(at, len(texts)),
                    pa.array([len(i) // 4 for i in ids], pa.int64()),
                    pa.array([hashlib.sha256(i).hexdigest() for i in ids]),
                    pa.array([hashlib.sha256(t.encode()).hexdigest() for t in decoded]),
                    pa.array([np.frombuffer(i, "<i4") for i in ids] if with_ids else [None] * len(ids), pa.list_(pa.int32())),
                    pa.array(decoded if with_ids else [None] * len(ids), pa.string()),
                ]
                at += len(texts)
                yield pa.RecordBatch.from_arrays(columns, names)

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string, ids array<int>, decoded string"
    return docs.select(F.col(key).cast("long"), text).mapInArrow(encoded, schema)
