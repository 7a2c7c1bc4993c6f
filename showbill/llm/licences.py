"""Licence notices in documents, found with MinHash over text windows, in DataFrame functions only.

Overlapping windows of words, with three shingles each, are compared with licence templates by MinHash:
a window becomes a candidate if the smallest of its shingle hashes equals a
template's under at least one of many hash orders.  Candidates are then
verified by their exact shingles: a licence is reported where most of its
template's shingles stand together, and all that name its version or variant.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Words in a shingle, shingles in a window, and words in a window; windows start so many shingles apart.
SHINGLE, SHINGLES = 3, 3
WINDOW = SHINGLES + SHINGLE - 1
#: Hash orders, each a band of one row.
BANDS = 64
#: Share of a template's shingles that a document must hold.
CONTAINED = 0.8
#: Words that may be missing or added between two parts of a notice.
SLACK = 2
#: Shingles with these words tell versions and variants apart; a document must hold all of them.
TELLING = r"\b(v?[0-9]+|gnu|sa|nc|nd|sharealike|noncommercial|noderivatives)\b"

# Notices by which texts and files name their licence.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "Apache-2.0 notice": "you may not use this file except in compliance with the License. You may obtain a copy of the License at",
    "MIT": "Released under the MIT License",
    "MIT notice": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    "GPL-3.0": "licensed under the GNU General Public License, version 3",
    "GPL notice": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License",
    "BSD notice": "Redistribution and use in source and binary forms, with or without modification, are permitted",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0",
    "CC-BY-4.0": "licensed under a Creative Commons Attribution 4.0 International License",
    "All rights reserved": "All rights reserved",
}
# Names by which notices call a licence, whatever words stand around them.
NAMES = {
    "Apache-2.0": ["Apache License 2.0", "Apache 2.0 License", "Apache License v2.0"],
    "Apache-1.1": ["Apache Software License, Version 1.1"],
    "MIT": ["under the MIT License", "under the terms of the MIT License", "SPDX-License-Identifier: MIT"],
    "ISC": ["under the ISC License", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License"],
    "CC0-1.0": ["CC0 1.0", "Creative Commons Zero v1.0 Universal"],
    "Unlicense": ["This is free and unencumbered software released into the public domain"],
    "EPL-1.0": ["Eclipse Public License v1.0", "Eclipse Public License 1.0", "Eclipse Public License, version 1.0"],
    "EPL-2.0": ["Eclipse Public License v2.0", "Eclipse Public License 2.0", "Eclipse Public License, version 2.0"],
}
for _v in ("1.1", "2.0"):
    NAMES[f"MPL-{_v}"] = [f"Mozilla Public License{how}{_v}" for how in (" ", " version ", " v. ", " v")]
for _name, _title, _versions in (
    ("GPL", "GNU General Public License", ("2", "3")),
    ("LGPL", "GNU Lesser General Public License", ("2.1", "3")),
    ("AGPL", "GNU Affero General Public License", ("3",)),
):
    for _v in _versions:
        full = f"{_name}-{_v if '.' in _v else _v + '.0'}"
        by_foundation = f"{_title} as published by the Free Software Foundation, either version {_v}"
        NAMES[full] = [f"{_title}{how}{_v}" for how in (" ", " version ", " v")] + [by_foundation, by_foundation.replace("either ", "")]
for _kind, _title in {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}.items():
    for _v in ("2.0", "2.5", "3.0", "4.0"):
        NAMES[f"CC-{_kind}-{_v}"] = [f"CC {_kind} {_v}", f"Creative Commons {_title} {_v}"]


def collision_probability(similarity: float, bands: int = BANDS) -> float:
    """Chance that two windows of this shingle similarity agree in at least one band."""
    return 1 - (1 - similarity) ** bands


def words_of(text: Column) -> Column:
    """Lower-case words; ASCII punctuation and white space separate them."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x00-/:-`{-\x7F]+"), "")


def windows(rows: DataFrame, stride: int) -> DataFrame:
    """One row for each window of the array column ``words``: start, hashes of its shingles, and the words around it.

    Hashes of shingles that reach past a text's end are null.
    """
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - (SHINGLE - 1), F.lit(1)), F.lit(stride))

    def cut(at: Column) -> Column:
        words = [F.get("words", at + (k - 1)) for k in range(WINDOW)]
        hashes = [
            F.when(words[k + SHINGLE - 1].isNotNull(), F.xxhash64(*words[k : k + SHINGLE])).alias(f"h{k}")
            for k in range(SHINGLES)
        ]
        first = F.greatest(at - (SHINGLES - 1), F.lit(1))
        return F.struct(first.alias("start"), F.slice("words", first, at - first + WINDOW + SHINGLES - 1).alias("near"), *hashes)

    others = [c for c in rows.columns if c != "words"]
    return rows.select(*others, F.explode(F.transform(starts, cut)).alias("w")).select(*others, "w.*")


def bands() -> Column:
    """One row for each hash order: its number and a window's smallest shingle hash under it."""
    hashes = F.array_compact(F.array(*[F.col(f"h{k}") for k in range(SHINGLES)]))

    def smallest(band: Column) -> Column:
        return F.struct(band.alias("band"), F.array_min(F.transform(hashes, lambda h: F.xxhash64(h, band))).alias("smallest"))

    return F.explode(F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), smallest)).alias("b")


def shingles(words: Column) -> Column:
    """Runs of SHINGLE words of an array, as texts."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - (SHINGLE - 1), F.lit(1)))
    return F.transform(starts, lambda at: F.array_join(F.slice(words, at, SHINGLE), " "))


def runs(rows: DataFrame, keys: list[str], at: str, end: str, gap: int) -> DataFrame:
    """``rows`` with ``run``: those of the same ``keys`` share one as long as ``at`` is at most ``gap`` beyond every earlier ``end``."""
    in_order = Window.partitionBy(*keys).orderBy(at, end)
    reached = F.max(end).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    return rows.withColumn("run", F.coalesce(F.col(at) - reached > gap, F.lit(True)).cast("int")).withColumn("run", F.sum("run").over(in_order))


def find_licences(docs: DataFrame, templates: dict[str, str] | None = None, text: str = "text", key: str = "doc_id") -> DataFrame:
    """(doc_id, licence, containment, first_word, last_word) for each licence notice that a document holds.

    ``containment`` is the share of the template's shingles found together and
    in order, at least 0.8; the word positions, from 0, say where.  Documents without a
    notice, null texts among them, give no row.  Templates need at least three
    words and are a short list that the plan carries.
    """
    session: SparkSession = docs.sparkSession
    named = list((TEMPLATES if templates is None else templates).items())
    if templates is None:
        named += [(licence, name) for licence, names in NAMES.items() for name in names]
    listed = session.createDataFrame([(k, *row) for k, row in enumerate(named)], "template int, licence string, text string")
    listed = listed.select("template", "licence", words_of(F.col("text")).alias("words")).where(F.size("words") >= SHINGLE)
    known = windows(listed, 1)
    hashes = sorted({h for row in known.select("h0", "h1", "h2").collect() for h in row if h is not None})
    table = known.select("template", bands()).select("template", "b.*").distinct()
    parts = listed.select("template", "licence", F.array_distinct(shingles(F.col("words"))).alias("parts"))
    parts = parts.withColumn("telling", F.filter("parts", lambda part: part.rlike(TELLING)))

    cut = windows(docs.select(F.col(key).alias("doc_id"), words_of(F.col(text)).alias("words")), SHINGLES)
    # Windows that share no shingle with any template cannot meet one in a band.
    company = F.lit(False)
    for k in range(SHINGLES):
        company = company | F.coalesce(F.col(f"h{k}").isin(hashes), F.lit(False))
    met = cut.where(company).select("doc_id", "start", "near", bands()).select("doc_id", "start", "near", "b.*")
    met = met.join(F.broadcast(table), ["band", "smallest"]).select("doc_id", "start", "near", "template").distinct()
    # In a notice, shingles keep about the distance to the text's start that they have to the template's.
    near = F.transform(shingles(F.col("near")), lambda part, k: F.struct(part.alias("part"), (F.col("start") + k - 1).cast("int").alias("place")))
    each = met.select("doc_id", "template", F.explode(near).alias("s")).select("doc_id", "template", "s.*").distinct()
    each = each.join(F.broadcast(parts), "template").withColumn("shift", F.col("place") - F.array_position("parts", F.col("part"))).where(F.array_contains("parts", F.col("part")))
    notice = ["doc_id", "licence", "template", F.size("parts").alias("n"), "telling"]
    found = runs(each, ["doc_id", "template"], "shift", "shift", SLACK).groupBy(*notice, "run").agg(
        F.collect_set("part").alias("found"), F.min("place").alias("first_word"), (F.max("place") + SHINGLE - 1).alias("last_word")
    )
    found = found.where(F.size(F.array_except("telling", "found")) == 0)
    found = found.withColumn("containment", F.size("found") / F.col("n")).where(F.col("containment") >= CONTAINED)
    # Of several wordings of one licence at one place the best contained counts, then the longest.
    best = F.max(F.struct("containment", "n", "first_word", "last_word")).alias("best")
    placed = runs(found.drop("run"), ["doc_id", "licence"], "first_word", "last_word", 0)
    return placed.groupBy("doc_id", "licence", "run").agg(best).select("doc_id", "licence", "best.containment", "best.first_word", "best.last_word")
