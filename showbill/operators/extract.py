"""Spark side of card extraction: one Python pass per page, the rest in the JVM.

``parse_listing_pages`` sends only the page keys, layout and markup through a
single Arrow-batched ``mapInArrow`` stage and gets back one row per page with
an array of raw card structs.  Everything after that (required-field checks,
name cleaning, the black_cat show-text carry, price splitting, ranks within a
page) is a higher-order-function projection over that array, so it needs no
shuffle and stays inside generated code.

Catalyst cannot push filters or column pruning through ``mapInArrow``, so the
callers select and filter pages before handing them over.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from showbill.functions import text as tx
from showbill.operators import html as html_module

# The extractor runs in executors' Python workers; ship its module by value so
# workers need nothing installed beyond PySpark and PyArrow.
cloudpickle.register_pickle_by_value(html_module)

CARD = T.StructType(
    [T.StructField("card_pos", T.IntegerType())]
    + [T.StructField(name, T.StringType()) for name in html_module.CARD_FIELDS]
)

PAGE_CARDS = T.StructType(
    [
        T.StructField("snapshot_id", T.LongType()),
        T.StructField("venue_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("layout", T.StringType()),
        T.StructField("venue_order", T.IntegerType()),
        T.StructField("is_ticket", T.BooleanType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("n_cards", T.IntegerType()),
        T.StructField("cards", T.ArrayType(CARD)),
        T.StructField("price", T.StringType()),
    ]
)

TICKET_PRICES = T.StructType(
    [
        T.StructField("snapshot_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("price", T.StringType()),
    ]
)

# Fields each layout needs; a card missing one is reported, not listed.
REQUIRED_FIELDS = {
    "nine_thirty": ("name", "date", "doors"),
    "cats_cradle": ("name", "date", "location"),
    "black_cat": ("name",),
    "dc9": ("name", "date", "doors"),
    "songbyrd": ("name", "date", "ticket_url"),
}

# nine_thirty pages lead with a featured card that is not a show.
LEADING_CARDS_SKIPPED = {"nine_thirty": 1}


def parse_listing_pages(pages: DataFrame) -> DataFrame:
    """Extract raw cards of routed listing pages (and prices of ticket pages).

    Input: snapshot_id, venue_id, url, layout, venue_order, is_ticket,
    fetched_at and html.  Returns the keys plus n_cards (cards matched by the
    layout's card selector), cards (array of :data:`CARD` in document order;
    NULL for pages without a layout) and price (ticket pages only).
    """
    slim = pages.select(*[name for name in PAGE_CARDS.names if name not in ("n_cards", "cards", "price")], "html")
    return slim.mapInArrow(html_module.page_cards_batches, PAGE_CARDS)


def ticket_prices(pages: DataFrame) -> DataFrame:
    """Price text at the fixed element path of each ticket page (snapshot_id, url, fetched_at, html)."""
    slim = pages.select("snapshot_id", "url", "fetched_at", "html")
    return slim.mapInArrow(html_module.ticket_price_batches, TICKET_PRICES)


def _errors(card: Column, layout: Column) -> Column:
    branches = None
    for lay, fields in REQUIRED_FIELDS.items():
        missing = F.array_compact(
            F.array(*[F.when(card[f].isNull(), F.lit(f"missing:{f}")) for f in fields])
        )
        branches = (F.when if branches is None else branches.when)(layout == lay, missing)
    return branches.otherwise(F.array().cast("array<string>"))


def _carried_show_text(cards: Column, card: Column, index: Column) -> Column:
    earlier = F.filter(F.slice(cards, 1, index), lambda c: c["show_text"].isNotNull())
    return F.coalesce(card["show_text"], F.try_element_at(earlier, F.lit(-1))["show_text"])


def _clean_name(raw: Column, layout: Column, fix: tx.Corrections) -> Column:
    return (
        F.when(layout == "dc9", tx.clean_name(raw, *tx.DC9_NAME_PHRASES, fix=fix))
        .when(layout == "black_cat", tx.title_case(raw))
        .when(layout == "songbyrd", tx.title_case(tx.cut_at_separator(raw)))
        .otherwise(raw)
    )


def card_rows(parsed: DataFrame, layout_col: str = "layout", fix: tx.Corrections = tx.AS_PUBLISHED) -> DataFrame:
    """Add ``rows``: every counted card of the page with cleaned listing fields.

    Each element holds card_pos, raw_name, the listing columns (name, openers,
    date, doors, cost, location), ticket_url, show_text (the card's own) and
    errors (one ``missing:<field>`` per absent required field).  The leading
    nine_thirty card is not counted.  ``cost`` of songbyrd cards is filled
    later from ticket pages.  ``fix`` selects opt-in corrections of the
    cleaning rules (see :class:`showbill.functions.text.Corrections`).
    """
    layout = F.col(layout_col)

    def derive(card: Column, index: Column) -> Column:
        is_black_cat = layout == "black_cat"
        show_text = card["show_text"] if fix.skip_show_text_carry else _carried_show_text(F.col("cards"), card, index)
        split = tx.split_doors_cost(F.when(is_black_cat, show_text))
        return F.struct(
            card["card_pos"].alias("card_pos"),
            card["name"].alias("raw_name"),
            _clean_name(card["name"], layout, fix).alias("name"),
            F.when(layout == "dc9", tx.clean_name(card["openers"], *tx.DC9_OPENER_PHRASES, fix=fix))
            .otherwise(card["openers"])
            .alias("openers"),
            card["date"].alias("date"),
            F.when(is_black_cat, split["doors"]).otherwise(card["doors"]).alias("doors"),
            F.when(is_black_cat, split["cost"]).otherwise(card["cost"]).alias("cost"),
            card["location"].alias("location"),
            card["ticket_url"].alias("ticket_url"),
            card["show_text"].alias("show_text"),
            _errors(card, layout).alias("errors"),
        )

    skipped = F.coalesce(
        *[F.when(layout == lay, F.lit(n)) for lay, n in LEADING_CARDS_SKIPPED.items()], F.lit(0)
    )
    rows = F.filter(F.transform("cards", derive), lambda r: r["card_pos"] >= skipped)
    return parsed.withColumn("rows", rows)


def select_elements(pages: DataFrame, key_cols: list[str], steps, attr: str | None = None) -> DataFrame:
    """One row per element a selector chain matches on each page.

    ``steps`` is a list of ``(tag, class)`` pairs (class ``None`` for any);
    the first step matches every such element of the page, each later step the
    first match inside the previous one.  Output: ``key_cols``, ``pos``
    (0-based among the page's values) and ``value`` (stripped text, or the
    attribute ``attr``).  Pages come in with ``html`` and the key columns.
    """
    slim = pages.select(*key_cols, "html")
    fields = [f for f in slim.schema.fields if f.name in key_cols]
    schema = T.StructType(fields + [T.StructField("pos", T.IntegerType()), T.StructField("value", T.StringType())])
    return slim.mapInArrow(html_module.element_rows_batches(key_cols, list(steps), attr), schema)


def text_at_path(pages: DataFrame, key_cols: list[str], path: str) -> DataFrame:
    """Per page, the stripped text of the first element at an absolute path
    such as ``/html/body/div[1]/span`` (NULL when nothing matches)."""
    slim = pages.select(*key_cols, "html")
    fields = [f for f in slim.schema.fields if f.name in key_cols]
    schema = T.StructType(fields + [T.StructField("value", T.StringType())])
    return slim.mapInArrow(html_module.path_text_batches(key_cols, path), schema)
