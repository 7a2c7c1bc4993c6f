"""Card extraction on hand-written pages with decoys and broken markup."""

from __future__ import annotations

import random
import tracemalloc

import pyarrow as pa

from showbill.operators import html as H

NINE_THIRTY_CARD = (
    '<article class="list-view-item card event-status-live">'
    '<h3 class="h1 event-name headliners"><a href="/e">{name}</a></h3>{openers}'
    '<span class="dates">{date}</span> <span class="doors">Doors 7</span>{cost}</article>'
)


def _930(name, date="Fri 03 Feb", openers="", cost='<span class="price-range">$20.00</span>'):
    return NINE_THIRTY_CARD.format(name=name, date=date, openers=openers, cost=cost)


def test_nine_thirty_cards_in_order_with_decoys():
    page = (
        "<html><head><script>var t = '</p><b>';</script></head><body>"
        + _930("Featured")
        + _930("Low Orbit", openers='<h2 class="supports">Golden Pilot</h2>')
        + '<article class="list-view-item card event-status-live extra">'
        '<h3 class="h1 event-name headliners">Decoy</h3></article>'
        + _930("Paper &amp; Twine", cost="")
        + "</body></html>"
    )
    cards = H.extract_cards("nine_thirty", page)
    assert [c["name"] for c in cards] == ["Featured", "Low Orbit", "Paper & Twine"]
    assert [c["card_pos"] for c in cards] == [0, 1, 2]
    assert cards[1]["openers"] == "Golden Pilot"
    assert cards[2]["openers"] is None and cards[2]["cost"] is None
    assert cards[1]["cost"] == "$20.00"


def test_black_cat_single_class_matches_extra_classes_and_strips_text():
    page = (
        '<div class="show-details"><h1 class="headline"> PAPER &amp; TWINE </h1>'
        '<h2 class="support">Low Orbit</h2><h2 class="date">Tuesday February 7</h2>'
        '<p class="show-text">$20 Adv / $25 DOS / Doors at 7:30</p></div>'
        '<div class="show-details featured"><h1 class="headline">\n Second </h1></div>'
    )
    cards = H.extract_cards("black_cat", page)
    assert [c["name"] for c in cards] == ["PAPER & TWINE", "Second"]
    assert cards[0]["show_text"] == "$20 Adv / $25 DOS / Doors at 7:30"
    assert cards[1]["show_text"] is None and cards[1]["date"] is None


def test_cats_cradle_cost_span_needs_empty_or_absent_class():
    card = (
        '<div class="col-12 eventWrapper rhpSingleEvent py-4 px-0">'
        '<h2 class="font1by25 font1By5remMD marginBottom3PX lineHeight12 font1By75RemSM font1By5RemXS mt-md-0 mb-md-2">A</h2>'
        '<div class="mb-0 eventMonth singleEventDate text-uppercase">Fri, Oct 28</div>'
        '<div class="col-12 d-inline-block eventsColor eventCost pt-md-0 mt-md-0 mb-md-2">{span}</div>'
        '<div class="d-inline-block eventVenue"><a class="venueLink" href="/r">Back Room</a></div></div>'
    )
    page = (
        card.format(span='<span class="">$20 adv / $25 day of</span>')
        + card.format(span="<span>$15</span>")
        + card.format(span='<span class="x">$99</span>')
    )
    cards = H.extract_cards("cats_cradle", page)
    assert [c["cost"] for c in cards] == ["$20 adv / $25 day of", "$15", None]
    assert all(c["location"] == "Back Room" for c in cards)


def test_songbyrd_cards_only_inside_listing_scope():
    card = (
        '<div class="wpem-event-box-col wpem-col wpem-col-12 wpem-col-md-6 wpem-col-lg-4">'
        '<div class="wpem-event-title"><h3>{name}</h3></div><div class="wpem-from-date">Fri\n03\nFeb</div>'
        '<div class="wpem-event-ticket-type"><a href="{href}">Tickets</a><a href="/second">x</a></div></div>'
    )
    page = (
        '<aside>' + card.format(name="Gift Cards", href="/gift") + "</aside>"
        '<div id="event-listing-view">' + card.format(name="Low Orbit – Live", href="https://tix.dice.example/e/1") + "</div>"
    )
    cards = H.extract_cards("songbyrd", page)
    assert len(cards) == 1
    assert cards[0]["name"] == "Low Orbit – Live"
    assert cards[0]["ticket_url"] == "https://tix.dice.example/e/1"
    assert cards[0]["doors"] is None


def test_unclosed_tags_close_at_parent_end():
    page = (
        '<article class="wfea-venue__event status-live city-washington region-dc country-us event__available">'
        '<h2 class="wfea-venue__title wfea-header__title entry-title">Low <b>Orbit</h2>'
        '<time class="eaw-time published">Fri Feb 3</time>'
        '<div class="wfea-venue__door-time door-time">Doors: 8<br>pm</div></article>'
    )
    cards = H.extract_cards("dc9", page)
    assert cards[0]["name"] == "Low Orbit"
    assert cards[0]["doors"] == "Doors: 8pm"
    assert cards[0]["date"] == "Fri Feb 3"


def test_unknown_layout_and_empty_markup():
    assert H.extract_cards("legacy_grid", "<html></html>") is None
    assert H.extract_cards("dc9", "") == []
    assert H.extract_cards("songbyrd", "<div>no scope</div>") == []


def test_ticket_price_path():
    page = (
        '<html><body><div id="root"><div><div><div>h</div><div><div>'
        "<div>When</div><div><div>a</div><div>b</div><div><div><div><span> $40.50 </span>"
        "</div></div></div></div></div></div></div></div></div></body></html>"
    )
    assert H.ticket_price(page) == "$40.50"
    assert H.ticket_price("<html><body><div>no price</div></body></html>") is None
    # A second top-level div does not shift the indexed first step.
    assert H.ticket_price(page.replace("<body>", "<body><p>x</p>")) == "$40.50"


def test_class_matching_rules():
    assert H.class_matches("a b c", "b")
    assert H.class_matches("a  b", "a b")
    assert not H.class_matches("a b c", "a b")
    assert H.class_matches(None, "")
    assert H.class_matches("", "")
    assert not H.class_matches("x", "")


def test_unknown_marked_sections_lose_nothing():
    cards = "<![odd[ x ]]>".join(['<div class="show-details"><h1 class="headline">A</h1></div>'] * 3)
    assert len(H.extract_cards("black_cat", cards)) == 3


def test_no_markup_stops_the_parser():
    pick = random.Random(9)
    parts = ["<", ">", "<!", "<![", "[", "]", "]]>", "--", "<!--", "<?", "</", "p", " ", "=", '"', "'", "&", "#", "x", ";", "<script>", "CDATA", "DOCTYPE"]
    for _ in range(20_000):
        H.parse("".join(pick.choices(parts, k=pick.randint(1, 14))))


def _peak_memory(n_pages: int) -> int:
    """Most bytes that Python objects take while one batch of so many pages is parsed."""
    page = "".join(_930(f"Act {i}") for i in range(20))
    batch = pa.RecordBatch.from_pydict({"layout": ["nine_thirty"] * n_pages, "is_ticket": [False] * n_pages, "html": [page] * n_pages})
    tracemalloc.start()
    try:
        assert sum(out.num_rows for out in H.page_cards_batches([batch])) == n_pages
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_memory_does_not_grow_with_the_pages_of_a_batch():
    _peak_memory(1)  # imports
    assert _peak_memory(400) < 1.5 * _peak_memory(100)


def test_every_page_of_a_large_batch_keeps_its_place():
    names = [f"Act {i}" for i in range(2 * H.PAGES_AT_ONCE + 1)]
    batch = pa.RecordBatch.from_pydict({"key": names, "layout": ["nine_thirty"] * len(names), "is_ticket": [False] * len(names), "html": [_930(name) for name in names]})
    rows = pa.Table.from_batches(H.page_cards_batches([batch])).to_pylist()
    assert [row["key"] for row in rows] == names
    assert [[card["name"] for card in row["cards"]] for row in rows] == [[name] for name in names]
