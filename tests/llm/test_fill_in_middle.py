"""Fill-in-the-middle against a version that cuts strings by characters, and back again."""

from __future__ import annotations

import random
import re
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from showbill.llm import fill_in_middle

DOCS = "doc_id long, text string, form string"


def by_strings(key, text, by_character):
    """Everything by slices of a Python string."""
    text = text or ""
    pattern = "(?s:.)" if by_character else "[\x20\x09-\x0d]*[^\x20\x09-\x0d]+|[\x20\x09-\x0d]+"
    units = re.findall(pattern, text)
    n, digits = len(units), sha256(f"42:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digits[k : k + 8], 16) for k in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
    if h[3] % 100 < 80:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("by_character", [False, True])
def test_cuts_equal_those_of_strings_and_can_be_undone(spark, by_character):
    pick = random.Random(4)
    pieces = ["a", "word", " ", "  ", "\n", "\x1c", "\xa0", "é", "日本", "😀", "<", ">", "S>", "<P", "P>", "\x00", "́"]
    texts = ["".join(pick.choices(pieces, k=pick.randint(0, 30))) for _ in range(1_500)]
    texts += [None, "", " ", "x", "a <M> b", "long é text " * 20_000, "ascii only " * 20_000, "same", "same"]
    rows = [*enumerate(texts), (None, "no key"), (7, "a repeated key"), (-5, "a negative key")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], DOCS)
    made = fill_in_middle.fill_in_middle(docs, by_character)
    found = made.withColumn("again", fill_in_middle.restored(F.col("output"), F.col("form"))).collect()
    assert len(found) == len(rows) and {r.form for r in found} == {"plain", "spm", "psm"}
    for (key, text), r in zip(rows, found, strict=True):
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == by_strings(key, text, by_character)
        assert r.again == (text or "")


def test_positions_in_characters_and_bytes():
    text = "aé日b😀 c" * 3 + "é"
    index = fill_in_middle.Characters(np.frombuffer(text.encode(), np.uint8))
    chars = np.arange(len(text) + 1)
    sizes = np.array([len(text[:k].encode()) for k in chars])
    assert index.size == len(text)
    assert (index.to_bytes(chars) == sizes).all() and (index.from_bytes(sizes) == chars).all()
    assert len(index.starts) == 10


def test_no_rows(spark):
    assert fill_in_middle.fill_in_middle(spark.createDataFrame([], DOCS)).count() == 0
