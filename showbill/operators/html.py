"""HTML document model and card extraction, run inside Spark's Python workers.

This is the one piece of the listing pipeline that Spark's built-in functions
cannot express: venue pages are real-world HTML (entities, unclosed tags,
``</p>`` inside scripts) and the built-in XPath functions reject it.  The code
here is deliberately small and depends only on the standard library, so it
can be shipped to executors by value with the function that calls it.

Tree building follows the forgiving rules of browser-free scrapers:

* an end tag closes the nearest open element with the same name, closing any
  unclosed elements inside it; an end tag with no open match is ignored;
* void elements (``br``, ``img``, ``meta`` ...) never take children;
* ``script`` and ``style`` bodies are raw text and never part of element text;
* comments are dropped; entities are decoded in text and attribute values.

Element text is every descendant text node joined with no separator.
"""

from __future__ import annotations

from html.parser import HTMLParser

VOID_TAGS = frozenset(
    "area base br col embed hr img input keygen link meta param source track wbr "
    "basefont bgsound command frame image isindex nextid spacer".split()
)
RAW_TEXT_TAGS = frozenset(("script", "style"))


class Node:
    """One element: tag name, attributes and ordered children (nodes or text)."""

    # No link to the parent: without cycles a page's tree is freed as soon as its cards are read.
    __slots__ = ("tag", "attrs", "children")

    def __init__(self, tag: str, attrs: dict):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []

    def text(self) -> str:
        """All descendant text, joined without separators."""
        out: list[str] = []
        stack = [self]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                out.append(node)
            elif node.tag not in RAW_TEXT_TAGS:
                stack.extend(reversed(node.children))
        return "".join(out)

    def descendants(self):
        """Descendant elements in document (pre-)order."""
        stack = list(reversed([c for c in self.children if isinstance(c, Node)]))
        while stack:
            node = stack.pop()
            yield node
            stack.extend(reversed([c for c in node.children if isinstance(c, Node)]))


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#document", {})
        self.stack = [self.root]

    def parse_marked_section(self, i, report=1):
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:  # browsers read an unknown kind of section as a comment
            return self.parse_bogus_comment(i)

    def _element(self, tag, attrs):
        values: dict = {}
        for key, value in attrs:
            values[key] = "" if value is None else value
        node = Node(tag, values)
        self.stack[-1].children.append(node)
        return node

    def handle_starttag(self, tag, attrs):
        node = self._element(tag, attrs)
        if tag not in VOID_TAGS:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        self._element(tag, attrs)

    def handle_endtag(self, tag):
        for depth in range(len(self.stack) - 1, 0, -1):
            if self.stack[depth].tag == tag:
                del self.stack[depth:]
                return

    def handle_data(self, data):
        current = self.stack[-1]
        if current.tag in RAW_TEXT_TAGS:
            return
        children = current.children
        if children and isinstance(children[-1], str):
            children[-1] += data
        else:
            children.append(data)


def parse(html: str) -> Node:
    """Parse whole markup into a :class:`Node` tree, however broken it is."""
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.root


def class_matches(value: str | None, wanted: str | None) -> bool:
    """Class selector semantics of the scraped sites.

    ``None`` matches anything.  A single class name matches when it is one of
    the element's classes.  A string with spaces must equal the element's
    whole (whitespace-normalised) class list, in order.  The empty string
    matches an element with an empty or absent class attribute.
    """
    if wanted is None:
        return True
    if value is None:
        return wanted == ""
    tokens = value.split()
    return wanted in tokens or " ".join(tokens) == wanted


def find_all(node: Node, tag: str, cls: str | None = None):
    """Descendants named ``tag`` whose class matches ``cls``, in document order."""
    return [d for d in node.descendants() if d.tag == tag and class_matches(d.attrs.get("class"), cls)]


def find(node: Node, tag: str, cls: str | None = None) -> Node | None:
    """First descendant named ``tag`` whose class matches ``cls``."""
    for d in node.descendants():
        if d.tag == tag and class_matches(d.attrs.get("class"), cls):
            return d
    return None


def find_by_id(node: Node, element_id: str) -> Node | None:
    for d in node.descendants():
        if d.attrs.get("id") == element_id:
            return d
    return None


def select_chain(node: Node, steps) -> Node | None:
    """Follow ``(tag, class)`` steps, each the first match inside the previous one."""
    current = node
    for tag, cls in steps:
        current = find(current, tag, cls)
        if current is None:
            return None
    return current


def xpath_first(root: Node, path: str) -> Node | None:
    """First element, in document order, at an absolute child-step path.

    Supports the subset ``/a/b[2]/c``: each step names a child element and an
    optional 1-based position among same-named children.
    """
    contexts = [root]
    for raw in path.strip("/").split("/"):
        if "[" in raw:
            tag, index = raw[:-1].split("[")
            position = int(index)
        else:
            tag, position = raw, None
        matched = []
        for ctx in contexts:
            same = [c for c in ctx.children if isinstance(c, Node) and c.tag == tag]
            if position is None:
                matched.extend(same)
            elif len(same) >= position:
                matched.append(same[position - 1])
        contexts = matched
        if not contexts:
            return None
    return contexts[0]


# Card and field selectors of the five supported page layouts, as the venue
# sites publish them: (tag, class) per step; a class with spaces must match
# the element's whole class list.  "scope" limits cards to the element with
# that id.  Fields marked "attr" read that attribute instead of text.
LAYOUTS = {
    "nine_thirty": {
        "card": ("article", "list-view-item card event-status-live"),
        "fields": {
            "name": [("h3", "h1 event-name headliners")],
            "openers": [("h2", "supports")],
            "date": [("span", "dates")],
            "doors": [("span", "doors")],
            "cost": [("span", "price-range")],
        },
    },
    "cats_cradle": {
        "card": ("div", "col-12 eventWrapper rhpSingleEvent py-4 px-0"),
        "fields": {
            "name": [("h2", "font1by25 font1By5remMD marginBottom3PX lineHeight12 font1By75RemSM font1By5RemXS mt-md-0 mb-md-2")],
            "date": [("div", "mb-0 eventMonth singleEventDate text-uppercase")],
            "cost": [
                ("div", "col-12 d-inline-block eventsColor eventCost pt-md-0 mt-md-0 mb-md-2"),
                ("span", ""),
            ],
            "location": [("div", "d-inline-block eventVenue"), ("a", "venueLink")],
        },
    },
    "black_cat": {
        "card": ("div", "show-details"),
        "fields": {
            "name": [("h1", "headline")],
            "openers": [("h2", "support")],
            "date": [("h2", "date")],
            "show_text": [("p", "show-text")],
        },
    },
    "dc9": {
        "card": (
            "article",
            "wfea-venue__event status-live city-washington region-dc country-us event__available",
        ),
        "fields": {
            "name": [("h2", "wfea-venue__title wfea-header__title entry-title")],
            "openers": [("div", "wfea-venue__excerpt excerpt")],
            "date": [("time", "eaw-time published")],
            "doors": [("div", "wfea-venue__door-time door-time")],
            "cost": [("div", "wfea-venue__prices price")],
        },
    },
    "songbyrd": {
        "scope": "event-listing-view",
        "card": ("div", "wpem-event-box-col wpem-col wpem-col-12 wpem-col-md-6 wpem-col-lg-4"),
        "fields": {
            "name": [("div", "wpem-event-title")],
            "openers": [("div", "wpem-event-supporting-acts")],
            "date": [("div", "wpem-from-date")],
            "doors": [("span", "wpem-event-date-time-text")],
            "ticket_url": [("div", "wpem-event-ticket-type"), ("a", None)],
        },
        "attrs": {"ticket_url": "href"},
    },
}

# Absolute element path of the price on ticket pages linked from songbyrd cards.
TICKET_PRICE_PATH = "/html/body/div[1]/div/div/div[2]/div[1]/div[2]/div[3]/div/div/span"

CARD_FIELDS = ("name", "openers", "date", "doors", "cost", "location", "show_text", "ticket_url")


def extract_cards(layout: str, html: str) -> list[dict] | None:
    """All cards of one listing page, in document order.

    Returns ``None`` for an unsupported layout.  Each card is a dict of
    :data:`CARD_FIELDS` (``None`` where the element is missing; text fields
    are stripped) plus ``card_pos``, the 0-based position among matched cards.
    """
    if layout not in LAYOUTS:
        return None
    return cards_of(layout, parse(html))


def cards_of(layout: str, root: Node) -> list[dict]:
    """The cards of an already parsed page (empty for an unsupported layout)."""
    spec = LAYOUTS.get(layout)
    if spec is None:
        return []
    scope_id = spec.get("scope")
    if scope_id is not None:
        root = find_by_id(root, scope_id)
        if root is None:
            return []
    attrs = spec.get("attrs", {})
    cards = []
    for pos, card in enumerate(find_all(root, *spec["card"])):
        row = dict.fromkeys(CARD_FIELDS)
        row["card_pos"] = pos
        for name, steps in spec["fields"].items():
            element = select_chain(card, steps)
            if element is None:
                continue
            if name in attrs:
                row[name] = element.attrs.get(attrs[name])
            else:
                row[name] = element.text().strip()
        cards.append(row)
    return cards


def ticket_price(html: str) -> str | None:
    """Stripped text at :data:`TICKET_PRICE_PATH`, or ``None`` when absent."""
    return price_of(parse(html))


def price_of(root: Node) -> str | None:
    """Ticket price of an already parsed page."""
    element = xpath_first(root, TICKET_PRICE_PATH)
    return None if element is None else element.text().strip()


#: Pages whose results are held before they go back to Spark.
PAGES_AT_ONCE = 32


def few_pages(batches):
    """The batches in pieces of a few pages: a batch may hold thousands, whose cards take far more room than they do."""
    for batch in batches:
        for start in range(0, batch.num_rows, PAGES_AT_ONCE):
            yield batch.slice(start, PAGES_AT_ONCE)


def markup(batch):
    """Each page's markup, decoded only when its turn comes."""
    return (html.as_py() for html in batch.column("html"))


def with_values(batch, names, values):
    """The batch with new columns in place of its markup."""
    import pyarrow as pa

    kept = [name for name in batch.schema.names if name != "html"]
    columns = [batch.column(name) for name in kept]
    return pa.RecordBatch.from_arrays([*columns, *values], [*kept, *names])


def page_cards_batches(batches):
    """``mapInArrow`` body: crawled pages in, one row per page out.

    Input columns: any keys, among them layout and is_ticket, and html.
    Output: the same keys without html, plus n_cards and cards (the layout's
    cards in document order; NULL when the page has no layout) and price (the
    ticket-page price text when ``is_ticket``, else NULL).  One pass serves
    listing pages and ticket pages alike, so the markup is read and parsed once.
    """
    import pyarrow as pa

    card = pa.struct([pa.field("card_pos", pa.int32())] + [pa.field(name, pa.string()) for name in CARD_FIELDS])
    for batch in few_pages(batches):
        all_cards, prices = [], []
        for layout, is_ticket, html in zip(batch.column("layout").to_pylist(), batch.column("is_ticket").to_pylist(), markup(batch)):
            root = parse(html)
            all_cards.append(cards_of(layout, root) if layout is not None else None)
            prices.append(price_of(root) if is_ticket else None)
        counts = pa.array([None if cards is None else len(cards) for cards in all_cards], pa.int32())
        values = [counts, pa.array(all_cards, pa.list_(card)), pa.array(prices, pa.string())]
        yield with_values(batch, ["n_cards", "cards", "price"], values)


def ticket_price_batches(batches):
    """``mapInArrow`` body: ticket pages (keys and html) to their price."""
    import pyarrow as pa

    for batch in few_pages(batches):
        prices = [ticket_price(html) for html in markup(batch)]
        yield with_values(batch, ["price"], [pa.array(prices, pa.string())])


def element_values(html: str, steps, attr: str | None = None) -> list:
    """Values of every element matched by a selector chain, in document order.

    The first step matches all its elements in the document; each later step
    takes the first match inside the previous element.  The value is the
    element's stripped text, or attribute ``attr`` (``None`` when absent).
    Elements whose chain breaks give no value.
    """
    root = parse(html)
    first_tag, first_cls = steps[0]
    values = []
    for element in find_all(root, first_tag, first_cls):
        target = select_chain(element, steps[1:])
        if target is None:
            continue
        values.append(target.attrs.get(attr) if attr else target.text().strip())
    return values


def element_rows_batches(key_cols, steps, attr=None):
    """Build a ``mapInArrow`` body emitting (keys..., pos, value) per matched element."""

    def run(batches):
        import pyarrow as pa

        for batch in few_pages(batches):
            data = batch.select(key_cols).to_pydict()
            out = {k: [] for k in key_cols}
            out["pos"], out["value"] = [], []
            for i, html in enumerate(markup(batch)):
                for pos, value in enumerate(element_values(html or "", steps, attr)):
                    for k in key_cols:
                        out[k].append(data[k][i])
                    out["pos"].append(pos)
                    out["value"].append(value)
            fields = [batch.schema.field(k) for k in key_cols]
            schema = pa.schema(fields + [pa.field("pos", pa.int32()), pa.field("value", pa.string())])
            yield pa.RecordBatch.from_pydict(out, schema=schema)

    return run


def path_text_batches(key_cols, path):
    """Build a ``mapInArrow`` body emitting (keys..., value): text at ``path`` per page."""

    def run(batches):
        import pyarrow as pa

        for batch in few_pages(batches):
            data = batch.select(key_cols).to_pydict()
            values = []
            for html in markup(batch):
                element = xpath_first(parse(html or ""), path)
                values.append(None if element is None else element.text().strip())
            fields = [batch.schema.field(k) for k in key_cols]
            schema = pa.schema(fields + [pa.field("value", pa.string())])
            yield pa.RecordBatch.from_pydict({**{k: data[k] for k in key_cols}, "value": values}, schema=schema)

    return run
