"""Generic selector and path extraction on the shared web pages table."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from showbill.operators import html as H
from showbill.operators.extract import select_elements, text_at_path


def _pages(spark, data_root):
    return spark.read.parquet(os.path.join(data_root, "sf0.001", "pages.parquet")).select("page_id", "html")


def test_link_targets_match_plain_python(spark, data_root):
    pages = _pages(spark, data_root)
    got = sorted(tuple(r) for r in select_elements(pages, ["page_id"], [("li", None), ("a", None)], attr="href").collect())
    expected = []
    for row in pages.collect():
        for pos, value in enumerate(H.element_values(row.html or "", [("li", None), ("a", None)], "href")):
            expected.append((row.page_id, pos, value))
    assert got == sorted(expected)


def test_headlines_and_paths_never_fail(spark, data_root):
    pages = _pages(spark, data_root)
    n_pages = pages.count()
    heads = select_elements(pages, ["page_id"], [("article", None), ("h1", None)])
    assert heads.where(F.col("value").isNull()).count() == 0
    ads = select_elements(pages, ["page_id"], [("div", "ad")])
    assert ads.select("page_id").distinct().count() == pages.where(F.col("html").contains('class="ad"')).count() > 0
    titles = text_at_path(pages, ["page_id"], "/html/head/title")
    assert titles.count() == n_pages
