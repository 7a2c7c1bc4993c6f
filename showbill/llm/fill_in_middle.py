"""Fill-in-the-middle: texts cut in three and rearranged, so that a model learns to write what is missing.

Texts stay UTF-8 bytes.  A sparse index lists only the characters that take
more than one byte, with the bytes they take besides; cuts in characters turn
into cuts in bytes, and back, by a search in it.  Between those characters,
and in pure ASCII texts everywhere, the two differ by a constant.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Of 100 texts so many are rearranged, and of 100 rearranged ones so many begin with the suffix.
REARRANGED, SUFFIX_FIRST = 50, 80
SEED = 42

BLANK = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
# Bytes that a character takes besides its first, by that first byte.
EXCESS = np.array([0] * 0xC0 + [1] * 0x20 + [2] * 0x10 + [3] * 0x10, np.int64)


class Characters:
    """Characters and bytes of a text, told apart by its multibyte characters alone."""

    def __init__(self, raw: np.ndarray):
        self.starts = np.flatnonzero(raw >= 0xC0)
        self.excess = np.concatenate([[0], np.cumsum(EXCESS[raw[self.starts]])])  # before each of them, and in all
        self.places = self.starts - self.excess[:-1]  # the same positions in characters
        self.size = len(raw) - int(self.excess[-1])

    def from_bytes(self, cuts: np.ndarray) -> np.ndarray:
        """Characters before each byte position that lies between characters."""
        return cuts - self.excess[np.searchsorted(self.starts, cuts)]

    def to_bytes(self, cuts: np.ndarray) -> np.ndarray:
        """Bytes before each character position."""
        return cuts + self.excess[np.searchsorted(self.places, cuts)]


def word_ends(raw: np.ndarray) -> np.ndarray:
    """Byte positions where units end: words with the white space before them, and white space after the last word."""
    blank = np.append(BLANK[raw], True)
    ends = np.flatnonzero(~blank[:-1] & blank[1:]) + 1
    return np.append(ends, len(raw)) if len(raw) and blank[-2] else ends


class Draw(NamedTuple):
    """Numbers that decide about a text: two cuts, whether it is rearranged, and how."""

    cut: int
    other: int
    whether: int
    how: int

    @classmethod
    def of(cls, key: int | None, seed: int) -> Draw:
        digits = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()
        return cls(*(int(digits[k : k + 8], 16) for k in range(0, 32, 8)))


class Parts(NamedTuple):
    """Units of a text, its form, where its prefix and middle end in bytes, and their lengths in characters."""

    units: int
    form: str
    cuts: tuple[int, int] | None
    chars: tuple[int, int] | None


def parts_of(text: bytes, draw: Draw, by_character: bool = False) -> Parts:
    raw = np.frombuffer(text, np.uint8)
    characters = None
    if by_character:
        characters = Characters(raw)
        units = characters.size
    else:
        ends = word_ends(raw)
        units = len(ends)
    marked = any(mark.encode() in text for mark in (PREFIX, SUFFIX, MIDDLE))
    if not text or marked or draw.whether % 100 >= REARRANGED:
        return Parts(units, "plain", None, None)
    places = np.sort(np.array([draw.cut % (units + 1), draw.other % (units + 1)]))
    characters = characters or Characters(raw)
    cuts = characters.to_bytes(places) if by_character else np.append(0, ends)[places]
    before, both = characters.from_bytes(cuts).tolist()
    return Parts(units, "spm" if draw.how % 100 < SUFFIX_FIRST else "psm", tuple(cuts.tolist()), (before, both - before))


def arranged(text: bytes, parts: Parts) -> bytes:
    if parts.cuts is None:
        return text
    a, b = parts.cuts
    prefix, middle, suffix = PREFIX.encode() + text[:a], MIDDLE.encode() + text[a:b], SUFFIX.encode() + text[b:]
    return suffix + prefix + middle if parts.form == "spm" else prefix + suffix + middle


def fill_in_middle(docs: DataFrame, by_character: bool = False, seed: int = SEED, text: str = "text", key: str = "doc_id") -> DataFrame:
    """(doc_id, n, form, prefix_chars, middle_chars, output) of every row.

    Cuts lie between words, or between any characters.  ``form`` is psm or spm
    by the order of prefix, suffix and middle in ``output``, else plain, which
    is the text itself: half of the texts, empty ones, and those that contain
    a marker.  A text's cuts and form depend on ``seed`` and doc_id alone, so
    copies with other ids are cut elsewhere.  Null texts count as empty, and a
    null doc_id as one of no digits.  ``n`` counts the words or characters.
    """
    names = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"]

    def rearranged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or b"" for t in batch.column(1).cast(pa.binary()).to_pylist()]
            parts = [parts_of(t, Draw.of(k, seed), by_character) for k, t in zip(batch.column(0).to_pylist(), texts, strict=True)]
            columns = [
                batch.column(0),
                pa.array([p.units for p in parts], pa.int64()),
                pa.array([p.form for p in parts]),
                *(pa.array([p.chars and p.chars[k] for p in parts], pa.int64()) for k in (0, 1)),
                pa.array([arranged(t, p) for t, p in zip(texts, parts, strict=True)], pa.binary()).view(pa.string()),
            ]
            yield pa.RecordBatch.from_arrays(columns, names)

    schema = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"
    return docs.select(F.col(key).cast("long"), text).mapInArrow(rearranged, schema)


def restored(output: Column, form: Column) -> Column:
    """The text that was rearranged, from the result and its form alone."""

    def between(text: Column, first: str, second: str) -> tuple[Column, Column, Column]:
        """What stands after a marker at the start, after the next ``first``, and after the next ``second``."""
        size = len(PREFIX)
        a = F.instr(text, first)
        b = F.locate(second, F.substring(text, a + size, F.length(text))) + a + size - 1
        rest = F.length(text)
        return F.substring(text, F.lit(size + 1), a - size - 1), F.substring(text, a + size, b - a - size), F.substring(text, b + size, rest)

    prefix, suffix, middle = between(output, SUFFIX, MIDDLE)
    late, early, inner = between(output, PREFIX, MIDDLE)
    return F.when(form == "psm", F.concat(prefix, middle, suffix)).when(form == "spm", F.concat(early, inner, late)).otherwise(output)
