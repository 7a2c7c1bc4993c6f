"""Properties: the parser never fails, and results do not depend on partitioning."""

from __future__ import annotations

import os

from hypothesis import given, settings
from hypothesis import strategies as st

from showbill.operators import html as H
from showbill.plans.listings import ListingBuild, union_listings_df
from showbill.sources.tables import Inputs

TAGS = ["div", "p", "span", "article", "h1", "h2", "h3", "a", "script", "b", "br", "time"]
CLASSES = ["show-details", "headline", "list-view-item card event-status-live", "", "x y", "wpem-event-title"]

fragment = st.one_of(
    st.text(max_size=20),
    st.builds(lambda t, c: f'<{t} class="{c}">', st.sampled_from(TAGS), st.sampled_from(CLASSES)),
    st.builds(lambda t: f"</{t}>", st.sampled_from(TAGS)),
    st.sampled_from(["&amp;", "&#x2603;", "<!-- c -->", "<![CDATA[x]]>", "</p>", '<a href="/t">', "<", ">", "&"]),
)


@settings(max_examples=300, deadline=None)
@given(st.lists(fragment, max_size=40), st.sampled_from([*H.LAYOUTS, "legacy_grid"]))
def test_parser_never_raises(parts, layout):
    page = "".join(parts)
    cards = H.extract_cards(layout, page)
    assert cards is None or all(c["card_pos"] == i for i, c in enumerate(cards))
    H.ticket_price(page)


def test_union_does_not_depend_on_partitioning(spark, data_root):
    folder = os.path.join(data_root, "odd")
    results = []
    for partitions in ("1", "7"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        try:
            rows = union_listings_df(ListingBuild(Inputs(spark, folder))).collect()
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "4")
        results.append(sorted(map(repr, rows)))
    assert results[0] == results[1]
