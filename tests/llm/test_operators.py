"""Training-data operators on small rows, against brute force, libraries and planted cases."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from showbill.llm import (
    bpe,
    decontamination,
    html_text,
    licences,
    quality,
    quality_rules,
    queries,
    sharding,
    simhash,
    toxicity,
    url_filter,
)
from showbill.llm.samples import fitting_sample
from showbill.operators.components import components
from showbill.operators.reuse import materialize
from showbill.plans.reviews import labelled_urls

DOCS = "doc_id long, text string, lang string, source string, n_chars long, shard string"


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Null, empty, blank, repeated and very long texts, a repeated row, and a column named like a result."""
    texts = [None, "", " \n\t ", "one", "same text here", "same text here", "word " * 30_000, "é" * 50_000, "a\x00b ! ?"]
    rows = [(k, t, None if k % 2 else "en", None, None if t is None else len(t), "x") for k, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[4]], DOCS)


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_bpe_equals_the_tokenizers_library(spark, odd_docs):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(queries.vocabulary_file())
    encoder = bpe.Encoder(bpe.read_vocabulary(open(queries.vocabulary_file(), encoding="utf-8").read()))
    parts = ["a", "aa", "the", "ing", " ", "  ", "\n", "\x1c", "\xa0", "1", "½", "!!", "é", "日本", "😀", "<|endoftext|>", "'s", "́"]
    pick = random.Random(5)
    texts = ["".join(pick.choices(parts, k=pick.randint(0, 40))) for _ in range(2000)] + ["a" * n for n in range(40)]
    wanted = library.encode_batch(texts, add_special_tokens=False)
    found = encoder.encode(texts)
    assert [np.frombuffer(f, "<u4").tolist() for f in found] == [w.ids for w in wanted]
    assert [encoder.decode(f) for f in found] == [library.decode(w.ids, skip_special_tokens=False) for w in wanted]
    rows = by_id(bpe.encode_and_decode(odd_docs, queries.vocabulary_file()))
    assert rows[0].n_tokens == 0 and rows[0].ids_sha256 == hashlib.sha256(b"").hexdigest()
    assert all(rows[r.doc_id].decoded == (r.text or "") for r in odd_docs.collect())


def brute_hits(items, text):
    """Number of words, hit words and items by comparing every place with every window."""
    cut = lambda t: re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    words, hit, found = cut(text), set(), set()
    for item, body in items:
        own = cut(body)
        for k in range(max(len(own) - 13, 0) + 1 if own else 0):
            window = own[k : k + 13]
            for at in range(len(words) - len(window) + 1):
                if words[at : at + len(window)] == window:
                    hit |= set(range(at, at + len(window)))
                    found.add(item)
    return len(words), len(hit), sorted(found)


def test_benchmark_search_equals_brute_force():
    pick = random.Random(1)
    for _ in range(60):
        items = [(str(k), " ".join(pick.choices("abc", k=pick.choice([0, 1, 3, 13, 14, 20])))) for k in range(4)]
        texts = [" ".join(pick.choices("abcz", k=pick.randint(0, 50))) for _ in range(6)] + [f"z {items[3][1]} Z. {items[2][1]}"]
        sizes, spans, who = decontamination.find_in(decontamination.Phrases(items), [t.encode() for t in texts])
        found = [(n, sum(b - a for a, b in s), w) for n, s, w in zip(sizes, spans, who, strict=True)]
        assert found == [brute_hits(items, t) for t in texts]


def test_benchmark_search_in_pieces_and_passes(spark, odd_docs, monkeypatch):
    passage = " ".join(f"w{k}" for k in range(20))
    text = "start " * 40 + passage + " end" * 40
    phrases = decontamination.Phrases([("7", passage)])
    monkeypatch.setattr(decontamination, "SHARD_WORDS", 16)
    assert decontamination.find_in(phrases, [text.encode(), None]) == ([100, 0], [[(40, 60)], []], [["7"], []])
    items = spark.createDataFrame([(1, "same text"), (2, "text here"), (3, None), (None, "one")], "item_id long, text string")
    passes = list(decontamination.phrase_passes(items, limit=4))
    assert sum(len(p.lengths) for p in passes) == 3 and len(passes) > 1
    monkeypatch.setattr(decontamination, "phrase_passes", lambda _: passes)
    rows = by_id(decontamination.benchmark_hits(odd_docs, items))
    assert rows[4].hit_items == ["1", "2"] and [tuple(s) for s in rows[4].hit_words] == [(0, 3)]
    assert rows[3].hit_items == [] and len(rows[3].hit_words) == 1 and rows[0].n_words == 0
    assert decontamination.without_spans("Say: Same text, then.", [(1, 3)]) == "Say: , then."


def test_masks_cover_every_pair_of_bits():
    masks = simhash.covering_masks()
    assert all(any(not m >> a & 1 and not m >> b & 1 for m in masks) for a in range(64) for b in range(64))


def test_near_links_equal_brute_force(spark, odd_docs):
    pick = random.Random(2)
    prints = {pick.getrandbits(64) for _ in range(40)}
    for p in list(prints):
        for _ in range(4):  # chains of near fingerprints
            p ^= 1 << pick.randrange(64) | 1 << pick.randrange(64)
            prints.add(p)
    prints = sorted(prints)
    group = list(range(len(prints)))
    for a in range(len(prints)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= 2 and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    table = spark.createDataFrame([(k, simhash.signed(p)) for k, p in enumerate(prints)], "first long, fingerprint long")
    found = {r.node: r.component for r in components(simhash.near_links(table), materialize).collect()}
    assert [found.get(k, k) for k in range(len(prints))] == group
    rows = by_id(simhash.near_duplicates(odd_docs))
    assert rows[0].fingerprint == 0 and rows[0].component_id == rows[1].component_id == rows[2].component_id == 0
    assert rows[5].component_id == 4
    kept = simhash.one_of_each(odd_docs)
    groups = sorted(0 if r.doc_id < 3 else 4 if r.doc_id == 5 else r.doc_id for r in kept.collect())
    assert groups == [0, 3, 4, 6, 7, 8] and kept.columns == odd_docs.columns


def test_components_of_a_long_path(spark):
    path = spark.createDataFrame([(k, k + 1) for k in range(50)] + [(100, 101), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in components(path, materialize).collect()}
    assert found == {k: 0 for k in range(1, 51)} | {101: 100}


def test_cuts_are_the_best_possible():
    pick = random.Random(3)
    for _ in range(200):
        sizes = [pick.randint(1, 9) for _ in range(pick.randint(1, 8))]
        totals = [sum(sizes[a:b]) for cuts in [sharding.minimax_cuts(sizes, 3)] for a, b in zip(cuts, [*cuts[1:], len(sizes)], strict=True)]
        n = len(sizes)
        best = min(max(sum(sizes[:a]), sum(sizes[a:b]), sum(sizes[b:])) for a in range(n + 1) for b in range(a, n + 1))
        assert len(totals) <= 3 and max(totals) == best


def test_shards_keep_copies_together_and_number_rows(spark, odd_docs, tmp_path):
    others = odd_docs.withColumn("text", F.repeat(F.lit("ab "), F.col("doc_id").cast("int")))
    rows = sharding.shard_documents(odd_docs.union(others.withColumn("doc_id", F.col("doc_id") + 100)), 3)
    found = rows.collect()
    for shard in {r.shard for r in found}:
        own = sorted(r.slot for r in found if r.shard == shard)
        assert own == list(range(len(own)))
    assert len({r.shard for r in found if r.text == "same text here"}) == 1
    assert len(found) == 2 * odd_docs.count()
    assert sharding.shard_documents(odd_docs.limit(0)).count() == 0
    sharding.write_shards(rows, str(tmp_path / "shards"))
    assert spark.read.parquet(str(tmp_path / "shards")).count() == len(found)


def test_rule_counts_equal_brute_force(spark, odd_docs):
    pick = random.Random(4)
    texts = ["".join(pick.choices(["a", "b", " ", " ", "\n", "#", "\x0b", "é"], k=pick.randint(0, 80))) for _ in range(150)]
    rows = by_id(quality_rules.text_counts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    for k, text in enumerate(texts):
        words = re.findall("[^\x20\x09-\x0d]+", text)
        places: dict = {}
        for at in range(len(words) - 2):
            places.setdefault(tuple(words[at : at + 3]), []).append(at)
        repeated = {at + n for p in places.values() if len(p) > 1 for at in p for n in range(3)}
        lines = [x for x in text.split("\n") if re.search("[^\x20\x09-\x0d]", x)]
        r = rows[k]
        found = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
        assert found == (len(words), sum(map(len, words)), text.count("#"), len(lines) - len(set(lines)), len(repeated))
    judged = by_id(quality_rules.judged(odd_docs))
    assert judged[0].base_failed and judged[6].base_failed and not judged[0].kept
    assert quality_rules.judged(odd_docs.limit(0)).count() == 0


def test_votes_of_unreliable_rules_count_less():
    """A made-up corpus in which rule c votes at random while a and b follow the truth."""
    pick = random.Random(6)
    patterns = []
    for _ in range(600):
        good = pick.random() < 0.8
        patterns.append(({"a": int(good), "b": int(good) if pick.random() < 0.5 else None, "c": pick.randint(0, 1)}, 1))
    trust = quality_rules.estimate_trust(patterns, ["a", "b", "c"])
    assert trust.weight("a", 0) < trust.weight("c", 0) - 1
    assert trust.log_odds({"a": 1, "b": 1, "c": 0}) > 0 > trust.log_odds({"a": 0, "b": 0, "c": 1})


def test_document_quality_equals_bayes_over_single_documents(spark):
    """Made-up texts in small letters, capitals or with marks; the same estimate, taken document by document."""
    pick, texts = random.Random(12), []
    for _ in range(160):
        style = pick.choice(["{}", "{}", "{} the {} and of", "#{}!", "{}" * 4])
        words = [style.format(*["".join(pick.choices("abcdefgh", k=5))] * 4) for _ in range(pick.randint(40, 130))]
        text = " ".join(words) + "\nsame line" * pick.choice([0, 1, 8])
        texts.append(text.upper() if pick.random() < 0.3 else text)
    judged = quality_rules.judged(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    names = list(quality_rules.rules())
    rows = judged.select("base_failed", "quality", "kept", *[v.alias(n) for n, v in quality_rules.rules().items()]).collect()
    votes = np.array([[np.nan if r[n] is None else r[n] for n in names] for r in rows], dtype=float)
    fits = np.array([not r.base_failed for r in rows])
    share, on_good, on_poor = 0.8, np.full(len(names), 0.99), np.full(len(names), 0.2)

    def posterior():
        good = share * np.nanprod(np.where(votes == 1, on_good, np.where(votes == 0, 1 - on_good, np.nan)), axis=1)
        poor = (1 - share) * np.nanprod(np.where(votes == 0, on_poor, np.where(votes == 1, 1 - on_poor, np.nan)), axis=1)
        return good / (good + poor)

    for _ in range(50):
        p = posterior()[fits, None]
        cast, yes = ~np.isnan(votes[fits]), votes[fits] == 1
        share = (8 + p.sum()) / (10 + len(p))
        on_good = np.minimum((9.9 + (p * yes).sum(0)) / (10 + (p * cast).sum(0)), 0.9999)
        on_poor = np.clip((2 + ((1 - p) * (cast & ~yes)).sum(0)) / (10 + ((1 - p) * cast).sum(0)), 0.001, 0.999)
    assert 20 < fits.sum() < len(rows)
    assert np.allclose([r.quality for r in rows], posterior(), atol=1e-6)
    assert {r.kept for r in rows if not r.base_failed} == {True, False}


def test_licences_equal_a_scan_of_all_words(spark):
    """Random mixtures of notices, whole and damaged, against a search of every place without windows or bands."""
    templates = {"first": "one two three four five six seven", "second": "three four five nine ten two", "third": "ten ten one"}
    pick = random.Random(3)
    texts = []
    for _ in range(400):
        words: list[str] = []
        for _ in range(pick.randint(0, 5)):
            part = pick.choice(list(templates.values())).split()
            if pick.random() < 0.4:
                part[pick.randrange(len(part))] = pick.choice(["one", "ten", "other"])
            words += part + pick.choices(["other", "two", "four"], k=pick.choice([0, 1, 12]))
        texts.append(" ".join(words))

    def scanned(text: str) -> set[str]:
        words, names = text.split(), set()
        for name, template in templates.items():
            t = template.split()
            parts = [tuple(t[k : k + 3]) for k in range(len(t) - 2)]
            seen = [(at - parts.index(part), part) for at in range(len(words) - 2) if (part := tuple(words[at : at + 3])) in parts]
            groups: list[list] = []
            for shift, part in sorted(seen):
                if not groups or shift - groups[-1][-1][0] > licences.SLACK:
                    groups.append([])
                groups[-1].append((shift, part))
            names |= {name for g in groups if len({part for _, part in g}) >= licences.CONTAINED * len(parts)}
        return names

    found = licences.find_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), templates).collect()
    wanted = {(k, name) for k, text in enumerate(texts) for name in scanned(text)}
    assert len(wanted) > 300 and {(r.doc_id, r.licence) for r in found} == wanted


def test_licences_are_found_anywhere_in_a_text(spark, odd_docs):
    filler = [f"word{k}" for k in range(40)]
    rows, planted = [], {}
    for name, template in licences.TEMPLATES.items():
        for shift in range(6):
            planted[len(rows)] = name
            rows.append((len(rows), " ".join([*filler[:shift], template.upper() + "!", *filler[shift:]])))
    found = licences.find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.licence) for r in found} >= set(planted.items())
    assert all(r.licence == planted[r.doc_id] for r in found)
    assert licences.find_licences(odd_docs).count() == 0
    assert licences.collision_probability(1 / 3) > 0.99


def test_licences_by_name_and_version(spark):
    notices = {
        "Licensed under CC BY 4.0": "CC-BY-4.0",
        "Licensed under CC BY-NC-SA 3.0": "CC-BY-NC-SA-3.0",
        "Licensed under the GNU General Public License, version 2": "GPL-2.0",
        "under the GNU Lesser General Public License as published by the Free Software Foundation, either version 3": "LGPL-3.0",
        "subject to the terms of the Mozilla Public License, v. 2.0.": "MPL-2.0",
        "Licensed under the ISC License": "ISC",
        "To the public domain by CC0 1.0": "CC0-1.0",
    }
    rows = [(k, f"Some words before. {notice} and some after") for k, notice in enumerate(notices)]
    found = licences.find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.licence) for r in found) == list(enumerate(notices.values()))


def test_notices_of_one_shingle_are_all_found(spark):
    docs = spark.range(4_000).selectExpr("id as doc_id", "concat('a', id, ' b', id, ' all rights reserved c', id, ' d', id) as text")
    assert licences.find_licences(docs, {"All rights reserved": "All rights reserved"}).count() == 4_000


def test_toxicity_finds_sentences_from_document_labels(spark, odd_docs):
    """Made-up texts; the word zorg stands for an insult."""
    pick = random.Random(7)
    plain = lambda: ". ".join(" ".join(f"w{pick.randint(0, 50)}" for _ in range(8)) for _ in range(6))
    texts = [(plain() + (". you zorgling here. " if k % 4 == 0 else ". ") + plain(), int(k % 4 == 0)) for k in range(240)]
    model = toxicity.fit(*map(list, zip(*texts[:160], strict=True)))
    assert all((toxicity.score(model, t) >= 0.5) == bool(y) for t, y in texts[160:])
    assert toxicity.offending_sentences(model, texts[200][0]) == ["you zorgling here"]
    scores = odd_docs.select("doc_id", toxicity.toxicity(odd_docs, model).alias("s"), toxicity.toxic_spans(odd_docs, model).alias("t"))
    assert all(0 <= r.s < 0.5 and r.t == [] for r in scores.collect())
    assert toxicity.score(toxicity.fit([], []), "x") < 0.5 < toxicity.score(toxicity.fit(["x"], [1]), "x")


def test_held_out_accuracy_of_the_learned_filters(spark, mid_dir):
    labels = spark.read.parquet(f"{mid_dir}/labels.parquet")
    toxic = queries.document_toxicity(spark, mid_dir).where("held_out").join(labels, "doc_id").collect()
    assert sum(r.predicted == r.toxic for r in toxic) >= 0.9 * len(toxic)
    docs, held_out = spark.read.parquet(f"{mid_dir}/documents.parquet"), F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    model = quality.fit_quality(docs, labels.where(~held_out))
    good = docs.select("doc_id", quality.quality(docs, model)["quality"].alias("p")).join(labels.where(held_out), "doc_id").collect()
    assert sum((r.p >= 0.5) == r.quality for r in good) >= 0.95 * len(good)


def test_fitting_sample_passes_over_long_texts_and_repeats(spark):
    texts = ["x" * 50_000] * 3 + [None, "", "short"] + ["some words"] * 400
    docs = spark.createDataFrame([(k % 300, t) for k, t in enumerate(texts)], "doc_id long, text string")
    keys = spark.range(2, 500).select(F.col("id").alias("doc_id"), F.lit(1).alias("toxic"))
    rows = fitting_sample(docs, keys, max_bytes=1_000).collect()
    assert len(rows) == len({r.doc_id for r in rows}) and sum(len(r.text or "") for r in rows) <= 1_000
    assert 90 <= len(rows) and all(r.toxic == 1 and r.doc_id > 2 for r in rows)
    assert len(fitting_sample(docs, keys, max_rows=9).collect()) <= 9


def test_quality_of_odd_rows_and_labels(spark, odd_docs):
    labels = spark.createDataFrame([(3, 1), (4, 1), (4, None), (99, 0)], "doc_id long, quality int")
    for known in (labels, labels.limit(0)):
        model = quality.fit_quality(odd_docs, known)
        rows = odd_docs.select(quality.quality(odd_docs, model).alias("q")).select("q.*").collect()
        assert len(rows) == 10 and all(0 <= r.quality <= 1 for r in rows)


def test_quality_learns_from_all_unlabelled_documents(spark, monkeypatch):
    """A few telling documents of a new source are found among many that tell nothing."""
    monkeypatch.setattr(quality, "POOL_ROWS", 20)
    monkeypatch.setattr(quality, "ROUNDS", 1)
    texts = {"good": "calm river stone", "poor": "zap zap zap", "both": "calm zap river zap stone"}
    kinds = [("good", "a"), ("poor", "a")] * 50 + [("both", "b")] * 600 + [("poor", "new")] * 10
    rows = [(k, texts[kind], "en", source, 20, "x") for k, (kind, source) in enumerate(kinds)]
    labels = spark.createDataFrame([(k, 1 - k % 2) for k in range(100)], "doc_id long, quality int")
    model = quality.fit_quality(spark.createDataFrame(rows, DOCS), labels)
    assert model.page[quality.page_view("en", "new", 20)[0][1]] < 0


@pytest.fixture(scope="module")
def url_labels(spark, data_root):
    return labelled_urls(spark.read.parquet(f"{data_root}/sf0.1/url_reviews.parquet")).cache()


@pytest.fixture(scope="module")
def url_model(url_labels):
    return url_filter.fit_url_classifier(url_labels.where("not held_out"))


def test_url_classifier_on_sites_it_has_not_seen(url_labels, url_model):
    rows = url_filter.judge_urls(url_labels.where("held_out"), url_model, rules=()).collect()
    blocked = {kind: [r.url_verdict.verdict == "block" for r in rows if r.unwanted == kind] for kind in (True, False)}
    right = sum(blocked[True]) + len(blocked[False]) - sum(blocked[False])
    assert len(rows) > 3_000 and right >= 0.8 * len(rows)
    # Some sites have pages of both kinds, and some names tell nothing.
    assert sum(blocked[False]) <= 0.15 * len(blocked[False]) and sum(blocked[True]) >= 0.7 * len(blocked[True])


def test_ordinary_names_that_hold_unwanted_words_are_allowed(spark, url_model):
    names = "trackandfieldnews.com spamhaus.org essex.ac.uk pillsbury.com racetrack-history.org middlesex.gov librarything.com".split()
    pages = spark.createDataFrame([(f"https://{n}/",) for n in names], "url string")
    assert {r.url_verdict.verdict for r in url_filter.judge_urls(pages, url_model, rules=()).collect()} == {"allow"}


def test_url_classifier_of_odd_labels(spark):
    """Made-up labels: none at all, one site with very many pages, and rows without a URL or label."""
    many = spark.range(3_000).selectExpr("concat('http://www.big.example/', id) AS url", "id % 2 = 0 AS unwanted")
    odd = spark.createDataFrame([(None, True), ("no address", True), ("http://a.example/", None), ("http://b.example/" + "x" * 5_000, True)], "url string, unwanted boolean")
    assert url_filter.fitting_urls(many.union(odd)).count() == url_filter.URLS_OF_A_SITE
    for labels in (many.limit(0), odd):
        verdicts = url_filter.judge_urls(many.limit(5), url_filter.fit_url_classifier(labels)).select("url_verdict.verdict").collect()
        assert [v[0] for v in verdicts] == ["allow"] * 5


def test_urls_follow_the_longest_rule_else_the_classifier(spark, url_model):
    urls = {
        "https://A.Example.NET/en/1?x": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "http://example.net/de/1#en": ("example.net", "/de/1", "net/", "block"),
        "http://sub.example.com/de/": ("sub.example.com", "/de/", "example.com/de/", "block"),
        "ftp://x.org/fr/a": ("x.org", "/fr/a", "org/fr/", "allow"),
        "http://notexample.com/de/": ("notexample.com", "/de/", None, "allow"),
        "http://library.org?a://b.net/": ("library.org", "", None, "allow"),
        "http://online-casino-bets.com/x": ("online-casino-bets.com", "/x", None, "block"),
        "no address": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u, "x") for u in urls], "url string, host string")
    rows = url_filter.judge_urls(pages, url_model).collect()
    assert {r.url: tuple(r.url_verdict)[:4] for r in rows} == urls


PAGE = """<html><head><title>T</title><style>p{}</style></head><body class="has-sidebar"><header><a href=/>Home</a></header>
<nav><ul><li>Menu one<li>Menu two</ul></nav><div class="cookie-notice">We use cookies</div><![odd[ x ]]>
%s
<div id="comments"><p>First comment of a reader, which is quite long and still no part of the article.</p></div>
<form><label>Name</label></form><footer><p>&copy; footer</p></footer><script>var a="</p>";</script></body></html>"""


def test_main_text_of_marked_and_plain_pages(spark):
    long = "A long paragraph &amp; more   text, " + "with many words in it " * 6
    clean = " ".join(long.replace("&amp;", "&").split())
    body = f"<h1>Title</h1><p><b>{long}<br>\n<p>Short.</p><div class='ad'>Buy now</div><ul><li>One<li>Two</ul><p>End."
    assert html_text.main_text(PAGE % f"<article>{body}</article>") == "\n\n".join(["Title", clean, "Short.", "One", "Two", "End."])
    plain = html_text.main_text(PAGE % f"<div>Tiny</div><div>x</div><div>y</div><div><p>{long}</p><p>{long}</p></div>")
    assert plain == f"y\n\n{clean}\n\n{clean}"
    assert [html_text.main_text(p) for p in (None, "", "<p>Only this", "<script>x")] == ["", "", "Only this", ""]
    pages = spark.createDataFrame([(1, None), (2, "<p>Hi &lt; you</p>" * 2)], "page_id long, html string")
    assert {r.page_id: r.main_text for r in html_text.with_main_text(pages).collect()} == {1: "", 2: "Hi < you\n\nHi < you"}


def test_text_lengths_decide_where_articles_are_only_teasers():
    body = [f"Paragraph {k} of the story, " + "with many words in it " * 6 for k in range(3)]
    teasers = "".join(f"<article><a href=/{k}>Teaser {k}</a></article>" for k in range(4))
    page = PAGE % (teasers + "".join(f"<div>{b}</div>" for b in body) + teasers)
    assert html_text.main_text(page) == "\n\n".join(b.strip() for b in body)


def test_long_clean_texts_are_not_toxic():
    clean, toxic = "The river is calm. We walk home.", "The river is calm. You awful fool."
    model = toxicity.fit([clean, toxic] * 20, [0, 1] * 20)
    assert toxicity.score(model, toxic) > 0.5
    assert toxicity.score(model, "The river is calm. " * 100_000) < 0.01


@pytest.mark.parametrize("tag", ["form", "div class='right-sidebar'", "div class='with-form'><form", "div id=page-comments"])
@pytest.mark.parametrize("article", ["article", "div"])
def test_parts_around_the_main_text_are_kept(tag, article):
    long = "A long paragraph, " + "with many words in it " * 6
    items = "<ul><li>One<li><a href=/2>Two</a><li>Three<li>Four</ul>"
    page = f"<nav>Menu</nav><{tag}><{article}><p>{long}</p>{items}<p>{long}</p></{article}><div class=ad>Buy</div>"
    assert html_text.main_text(page).split("\n\n") == [long.strip(), "One", "Two", "Three", "Four", long.strip()]


def test_long_comments_are_not_the_main_text():
    story, reply = "A paragraph of the story. " * 8, "<p>" + "A reader's remark. " * 40 + "</p>"
    for tag in ("div", "article"):
        page = f"<form><{tag}>{story}</{tag}><div id=comments><article class=comment>{reply}</article>{reply}</div></form>"
        assert html_text.main_text(page) == story.strip()


def test_pipeline_keeps_clean_documents_once(spark, small_dir):
    import corpus_pipeline

    docs = queries.table(spark, small_dir, "documents")
    rows = corpus_pipeline.run(spark, small_dir).collect()
    ids = [r.doc_id for r in rows]
    assert 0.5 * docs.count() < len(ids) == len(set(ids)) < docs.count()
    assert all(r.decoded and len(r.ids) == r.n_tokens for r in rows)
    assert os.path.exists(queries.vocabulary_file())


def test_quality_model_does_not_depend_on_partitions(spark, mid_dir):
    docs, labels = (queries.table(spark, mid_dir, name) for name in ("documents", "labels"))
    one, many = (quality.fit_quality(docs.repartition(n), labels) for n in (4, 40))
    assert (one.text == many.text).all() and (one.page == many.page).all() and one.scale == many.scale


def test_no_document_is_lost_for_its_id(spark):
    texts = ["one text about rivers and boats", "another text on quite different things", "a third one that nobody has seen before"]
    rows = [(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[0] + " again and again"), (7, texts[2]), (8, texts[2])]
    kept = simhash.one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r.text for r in kept) == sorted({t for _, t in rows})


def test_columns_named_like_results_stay(spark):
    rows = [(k, f"text {k} " * k, "mine", "mine", "mine", "mine") for k in range(1, 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, size string, group string, start string, n_words string")
    sharded = sharding.shard_documents(docs, 2)
    assert sharded.columns == [*docs.columns, "shard", "slot"] and {tuple(r)[2:6] for r in sharded.collect()} == {("mine",) * 4}
    items = spark.createDataFrame([(1, "text 3 text 3 text 3")], "item_id long, text string")
    kept = decontamination.uncontaminated(docs, items)
    assert kept.columns == docs.columns and sorted(tuple(r) for r in kept.collect()) == [r for r in rows if r[0] != 3]


def test_each_notice_is_judged_where_it_stands(spark):
    """Made-up notices; the second licence lends its version to none before it."""
    gpl = "under the GNU General Public License, version 2"
    texts = {
        f"Distributed {gpl}. The logo is under the Acme License, version 3.": [("GPL-2.0", 2)],
        f"Distributed {gpl}." + " Then come other words." * 9 + f" Here again {gpl}.": [("GPL-2.0", 2), ("GPL-2.0", 48)],
        "GNU General words. Public License words. License version words. version 3": [],
    }
    found = licences.find_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    for k, (text, wanted) in enumerate(texts.items()):
        own = sorted((r.licence, r.first_word) for r in found if r.doc_id == k)
        assert [name for name, _ in own] == [name for name, _ in wanted], text
        assert all(abs(a - b) <= 3 for (_, a), (_, b) in zip(own, wanted, strict=True))


def test_articles_stay_whole_whatever_their_parts_are_called():
    long = "A long paragraph, " + "with many words in it " * 6
    parts = [
        "<h2 id='search-algorithms'>Search algorithms</h2>",
        "<h2 class='comments'>Sharing data</h2>",
        f"<section id='related-work'><p>Earlier work. {long}</p></section>",
        "<p>We look for <span class='search-term'>gold</span> here.</p>",
        "<pre>x = 1 <span class='hljs-comment'># one</span></pre>",
    ]
    kept = ["Search algorithms", "Sharing data", f"Earlier work. {long.strip()}", "We look for gold here.", "x = 1 # one"]
    gone = "<div class='ad-slot'>Buy</div><div id='reader-comments'><p>So true!</p></div><ul class='share'><li>Post it</ul>"
    page = PAGE % f"<article><p>{long}</p>{''.join(parts)}{gone}<p>{long}</p></article>"
    assert html_text.main_text(page).split("\n\n") == [long.strip(), *kept, long.strip()]
    plain = PAGE % f"<div><h1>Title</h1><p>By Someone</p><p>May 5</p><p>{long}</p><p>{long}</p><p>{long}</p><p>Goodbye.</p><p>The end.</p></div>"
    assert html_text.main_text(plain).split("\n\n") == ["Title", "By Someone", "May 5", *[long.strip()] * 3, "Goodbye.", "The end."]


def test_no_documents_give_no_rows(spark, odd_docs):
    none, labels = odd_docs.limit(0), spark.createDataFrame([], "doc_id long, quality int, toxic int")
    items = spark.createDataFrame([], "item_id long, text string")
    assert none.select(quality.quality(none, quality.fit_quality(none, labels))).count() == 0
    assert none.select(toxicity.toxicity(none, toxicity.fit_toxicity(none, labels))).count() == 0
    assert [simhash.one_of_each(none).count(), decontamination.uncontaminated(none, items).count(), licences.find_licences(none).count()] == [0, 0, 0]
    assert decontamination.uncontaminated(odd_docs, items).count() == odd_docs.count()
    assert bpe.encode_and_decode(none, queries.vocabulary_file()).count() == 0
