"""Phrase mining against a count of every phrase in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from showbill.llm import collocations

TEXTS = "lang string, text string"


def brute_force(rows, least, top):
    found, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang, text = lang or "und", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", text):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang] += len(words)
            found[lang].update(tuple(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    out = []
    for lang, f in found.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        scored = []
        for p, a in frequent.items():
            inside = lambda q: any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1))
            if not any(len(q) > len(p) and b >= a and inside(q) for q, b in frequent.items()):
                score, k = min((1000 * a * total[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(out)


def made_up_rows(seed):
    pick = random.Random(seed)
    parts = ["a", "B", "c", "d", "é", "a b c", "x y z w v", "d.", "c,", "a\n", "\t", "\x1c", " "]
    rows = [(pick.choice(["en", "en", None, "de"]), " ".join(pick.choices(parts, k=pick.randint(0, 60)))) for _ in range(60)]
    return [*rows, ("en", None), ("fr", ""), ("en", " . "), rows[0], rows[0], ("en", "a b " * 3_000)]


@pytest.mark.parametrize("small", [False, True])
def test_phrases_equal_brute_force(spark, monkeypatch, small):
    """Also when texts, vocabulary and phrases take many portions."""
    if small:
        for name, value in {"VOCABULARY": 5, "PHRASES": 40, "SLICE": 20, "STRETCH": 64, "BLOCK": 16, "COUNTED": 3}.items():
            monkeypatch.setattr(collocations, name, value)
    rows = made_up_rows(int(small))
    found = collocations.collocations(spark.createDataFrame(rows, TEXTS), 4, 40)
    assert found.columns == "lang rank phrase a l r n score".split()
    assert sorted(map(tuple, found.collect())) == brute_force(rows, 4, 40)


def test_no_texts_give_no_phrases(spark):
    assert collocations.collocations(spark.createDataFrame([], TEXTS)).count() == 0
    assert collocations.collocations(spark.createDataFrame([("en", "one two"), (None, None)], TEXTS)).count() == 0


def test_scores_beyond_64_bits_are_exact(spark):
    phrases = spark.createDataFrame([("en", ["a", "b"], 10**12 + 7)], "lang string, words array<string>, a long")
    words = spark.createDataFrame([("en", b"a", 10**12 + 9), ("en", b"b", 10**12 + 11)], "lang string, word binary, n long")
    totals = spark.createDataFrame([("en", 10**15 + 3)], "lang string, total long")
    row = collocations.ranked(phrases, words, totals, 5).first()
    assert row.score == 1000 * (10**12 + 7) * (10**15 + 3) // ((10**12 + 9) * (10**12 + 11))


def test_tries_hold_all_phrases_and_no_others():
    pick = np.random.default_rng(3)
    whole = {tuple(row[: pick.integers(2, 6)]) for row in pick.integers(1, 30, (3_000, 5)).tolist()}
    known = {p[:k] for p in whole for k in range(2, len(p) + 1)}
    trie = collocations.Trie(np.array([[*p, *[0] * (5 - len(p))] for p in sorted(known)], np.int32))
    codes = np.append(pick.integers(0, 40, 20_000), np.zeros(4)).astype("<i4")
    for length, (at, state) in enumerate(trie.walk(codes), 2):
        places = [i for i in range(20_000) if tuple(codes[i : i + length].tolist()) in known]
        assert at.tolist() == places
        assert trie.phrases[trie.row[state], :length].tolist() == [codes[i : i + length].tolist() for i in places]
