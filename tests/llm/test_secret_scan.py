"""Secret scans on made-up credentials, names and texts."""

from __future__ import annotations

import hashlib
import importlib
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from showbill.llm import queries, secret_scan


@pytest.fixture(scope="module")
def ratios():
    return secret_scan.fit()


def test_models_judge_strings_they_have_not_seen(ratios):
    strings = secret_scan.random_strings(3_000, seed=5)
    assert sum(secret_scan.looks_random(ratios, s) for s in strings) >= 0.99 * len(strings)
    others = [dir(importlib.import_module(m)) for m in ("pyspark.sql.functions", "pyspark.sql.dataframe", "numpy", "pandas", "doctest")]
    names = [n for own in others for n in own if len(n) >= secret_scan.RUN]
    assert len(names) > 50 and sum(secret_scan.looks_random(ratios, n) for n in names) <= 0.01 * len(names)
    ordinary = ["Kraftfahrzeughaftpflichtversicherung", "anticonstitutionnellement", "=" * 60, "abcdefghijklmnopqrstuvwxyz", "2023-08-15T10-30-00", "-" * 99_999]
    assert not any(secret_scan.looks_random(ratios, n) for n in ordinary)


def test_models_learn_from_given_samples():
    """Made-up labels under which strings of x and y are secrets."""
    samples = [("xyxxyyxyxyyx" * 3, 1), ("aabbabab" * 3, 0)]
    own = secret_scan.fit(samples)
    assert secret_scan.looks_random(own, "xxyxyyxy" * 3) and not secret_scan.looks_random(own, "abbaabab" * 3)


def known_forms(text):
    """Known forms by their plain definitions, one match after the other."""
    value = r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))"""
    found = [("assign", m) for m in re.finditer(value, text, re.ASCII) if len(m[2]) >= 12]
    found += [("access", m) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    found += [("hex", m) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return sorted(((k, *m.span()) for k, m in found), key=lambda f: (f[1], ["assign", "access", "hex"].index(f[0])))


def test_known_forms_equal_their_definitions(ratios):
    """Texts put together at random from pieces of made-up credentials."""
    pick = random.Random(8)
    pieces = ["Token", "api_KEY", "apikey", "=", ": ", '"', "'", " ", "AKIA", "AKIAAB12", "0123456789abcdef", "deadbeef", "é", "x", "secret", "A1B2C3D4E5F6", "\n", "ſecret"]
    for _ in range(3_000):
        text = "".join(pick.choices(pieces, k=pick.randint(0, 14)))
        found = secret_scan.find(ratios, text)
        assert [f for f in found if f[0] != "random"] == known_forms(text)


def test_findings_in_texts(spark, ratios):
    """Made-up keys; positions count characters, not bytes."""
    key = "q7ZpX2vLr9TkW4mNc8Bd"
    texts = [f"é {key} and some_ordinary_identifier_name", f'token = "{key}"', None, "", "word " * 50_000, f"ö{key}", f"a {'0123456789abcdef' * 2}."]
    docs = spark.createDataFrame(list(enumerate([*texts, texts[1]])), "doc_id long, text string").withColumn("found", F.lit("x"))
    scanned = docs.select("doc_id", "text", secret_scan.secrets(docs, ratios).alias("spans"))
    rows = scanned.select("*", secret_scan.listed(F.col("spans")).alias("list"), secret_scan.without_secrets(F.col("text"), F.col("spans")).alias("clean"))
    found = {r.doc_id: (r.list, r.clean) for r in rows.collect()}
    assert found[0] == ("random:2:22", "é [secret] and some_ordinary_identifier_name")
    assert found[1] == found[7] == ("assign:0:29", '[secret]"')
    assert found[2] == ("", None) and found[3] == ("", "") and found[4] == ("", texts[4]) and found[5] == ("", texts[5])
    assert found[6] == ("hex:2:34", "a [secret].")
    assert docs.limit(0).select(secret_scan.secrets(docs, ratios)).count() == 0


def test_counts_over_the_documents(spark, small_dir):
    texts = {r.doc_id: r.text or "" for r in queries.table(spark, small_dir, "documents").collect()}
    rows = queries.text_secrets(spark, small_dir).collect()
    assert len(rows) == len(texts) and sum(r.n_hex for r in rows) > 0
    for r in rows:
        known = known_forms(texts[r.doc_id])
        counts = Counter(k for k, *_ in known)
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(counts[k] for k in ("assign", "access", "hex"))
        assert r.base_sha256 == hashlib.sha256(",".join(f"{k}:{a}:{b}" for k, a, b in known).encode()).hexdigest()
