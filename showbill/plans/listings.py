"""Listings built from landed venue pages: extraction, union, rejects, index.

Every listing query starts from :class:`ListingBuild`, which parses the valid
fetches of each routed listing page (and, when songbyrd prices are wanted, of
each linked ticket page) where one scan of the landed pages reads them, keeps
the latest version and materialises one row per page holding the page's cards
or ticket price.  Queries then project that table; none of them reads
or parses a page twice.

Column meanings (shared by all listing queries):

* ``card_pos`` — 0-based position of the card among the cards the layout's
  card selector matches on the page, in document order;
* ``name`` — the act name, cleaned the way the layout needs (dc9 phrase and
  punctuation cleaning, black_cat title case, songbyrd separator cut plus
  title case; nine_thirty and cats_cradle names are kept as written);
* ``cost`` — the price text (black_cat: split from the show text; songbyrd:
  read from the linked ticket page when the link is a ``dice`` ticket page).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showbill.functions import text as tx
from showbill.operators.extract import card_rows, parse_listing_pages, ticket_prices
from showbill.operators.index import explode_indexed
from showbill.operators.reuse import materialize
from showbill.session import small_batches
from showbill.sources import pages as pg
from showbill.sources.tables import Inputs

METRO_LAYOUTS = ("dc9", "nine_thirty", "black_cat", "songbyrd")
ALL_LAYOUTS = pg.SUPPORTED_LAYOUTS
LISTING_COLUMNS = ["name", "openers", "date", "doors", "cost", "location"]
PAGE_KEYS = ["snapshot_id", "venue_id"]
PARSED_KEYS = ["snapshot_id", "venue_id", "url", "layout", "venue_order", "is_ticket"]


def parse_pages_to_rows(routed: DataFrame, fix: tx.Corrections = tx.AS_PUBLISHED) -> DataFrame:
    """Parse routed listing pages into one row per page with its card ``rows``."""
    return card_rows(parse_listing_pages(routed), fix=fix).drop("cards")


class ListingBuild:
    """Parsed listing pages of the given layouts, materialised once."""

    def __init__(
        self,
        inputs: Inputs,
        layouts=ALL_LAYOUTS,
        parsed_pages: DataFrame | None = None,
        prices: DataFrame | None = None,
        fix: tx.Corrections = tx.AS_PUBLISHED,
        with_cost: bool = True,
    ):
        """``parsed_pages`` and ``prices`` let a caller that already parsed the
        pages (for example a streaming job) supply them instead of landed pages;
        ``fix`` selects opt-in corrections of the cleaning rules.  Without
        ``with_cost`` ticket pages are not read and songbyrd costs stay NULL."""
        self.inputs = inputs
        self.layouts = tuple(layouts)
        self.fix = fix
        self.with_cost = with_cost
        self._parsed_pages = parsed_pages
        self._prices = prices

    @cached_property
    def parsed(self) -> DataFrame:
        """Every kept listing page (with ``rows``) and, for songbyrd, ticket page
        (with ``price``), parsed in one pass over one scan and materialised."""
        with_tickets = self.with_cost and "songbyrd" in self.layouts
        routed = pg.crawl_pages(self.inputs.site_pages, self.inputs.venues, self.layouts, with_tickets)
        newest = pg.newest_versions(parse_listing_pages(routed), PARSED_KEYS)
        with small_batches(self.inputs.spark):
            return materialize(card_rows(newest, fix=self.fix).drop("cards"))

    @cached_property
    def pages(self) -> DataFrame:
        """One row per kept listing page: keys, n_cards and ``rows`` (see card_rows)."""
        if self._parsed_pages is not None:
            return self._parsed_pages.where(F.col("layout").isin(*self.layouts))
        return self.parsed.where(F.col("layout").isNotNull()).drop("is_ticket", "price")

    @cached_property
    def ticket_prices(self) -> DataFrame:
        """Price text of every kept ticket page (one small row per page)."""
        if self._prices is not None:
            return self._prices
        if self._parsed_pages is not None:
            return latest_ticket_prices(self.inputs)
        return self.parsed.where(F.col("is_ticket")).select("snapshot_id", "url", "price")

    def kept_pages(self, layouts=None, where=None) -> DataFrame:
        """Pages with ``kept``: the rows that pass their layout's required fields.

        ``where`` optionally narrows kept rows further (a function of the row
        struct returning a boolean Column), before any index is assigned.
        """
        pages = self.pages
        if layouts is not None:
            pages = pages.where(F.col("layout").isin(*layouts))

        def keep(r):
            ok = F.size(r["errors"]) == 0
            return ok & where(r) if where is not None else ok

        return pages.withColumn("kept", F.filter("rows", keep))

    def listings(self, layouts=None, index: str | None = None, where=None) -> DataFrame:
        """One row per kept card.

        ``index`` adds ``row_index``: ``"page"`` ranks rows within their page,
        ``"snapshot"`` numbers them densely within the snapshot by
        venue_order, venue_id and card_pos.
        """
        kept = self.kept_pages(layouts, where)
        keep_cols = ["snapshot_id", "venue_id", "url", "layout", "venue_order", "fetched_at"]
        if index is None:
            rows = kept.select(*keep_cols, F.explode("kept").alias("_row")).select(*keep_cols, "_row.*")
        elif index == "page":
            rows = explode_indexed(kept, "kept", PAGE_KEYS, keep_cols)
        else:
            rows = explode_indexed(
                kept, "kept", PAGE_KEYS, keep_cols, ["snapshot_id"], ["venue_order", "venue_id"]
            )
        wanted = self.layouts if layouts is None else layouts
        if not (self.with_cost and "songbyrd" in wanted):
            return rows
        others = rows.where(F.col("layout") != "songbyrd")
        return others.unionByName(self._with_ticket_cost(rows.where(F.col("layout") == "songbyrd")))

    def _with_ticket_cost(self, rows: DataFrame) -> DataFrame:
        """Fill songbyrd cost from the linked ticket page of the same snapshot.

        Rows without a ``dice`` link get a join key no ticket page can have
        (it starts with a NUL character and names the row itself), so they
        spread evenly over the shuffle instead of meeting on a NULL key.
        """
        prices = self.ticket_prices.select(
            F.col("snapshot_id").alias("_t_snapshot"), F.col("url").alias("_t_url"), "price"
        )
        unmatched = F.concat_ws("/", F.lit("\u0000"), "snapshot_id", "venue_id", "card_pos")
        keyed = rows.withColumn("_t_key", F.when(F.col("ticket_url").contains("dice"), F.col("ticket_url")).otherwise(unmatched))
        joined = keyed.join(
            prices,
            (F.col("snapshot_id") == F.col("_t_snapshot")) & (F.col("_t_key") == F.col("_t_url")),
            "left",
        )
        return joined.withColumn("cost", F.col("price")).drop("_t_snapshot", "_t_url", "_t_key", "price")

    def rejects(self) -> DataFrame:
        """Counted cards lacking a required field, with every reason."""
        bad = self.pages.select(
            "snapshot_id", "venue_id", "layout", F.explode(F.filter("rows", lambda r: F.size(r["errors"]) > 0)).alias("r")
        )
        return bad.select("snapshot_id", "venue_id", "r.card_pos", "layout", "r.errors")


def latest_ticket_prices(inputs: Inputs) -> DataFrame:
    """Price text of the latest version of every ticket page."""
    newest = pg.newest_versions(ticket_prices(pg.ticket_pages(inputs.site_pages)), ["snapshot_id", "url"])
    return newest.select("snapshot_id", "url", "price")


def _build(spark: SparkSession, data_dir: str, layouts=ALL_LAYOUTS, with_cost: bool = True) -> ListingBuild:
    return ListingBuild(Inputs(spark, data_dir), layouts, with_cost=with_cost)


def _extract(spark: SparkSession, data_dir: str, layout: str, columns: list[str]) -> DataFrame:
    rows = _build(spark, data_dir, (layout,)).listings()
    return rows.select("snapshot_id", "venue_id", "card_pos", *columns)


def scan_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept version and fetch count of every landed (snapshot_id, url)."""
    return pg.scan_pages(Inputs(spark, data_dir).site_pages)


def fetch_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetches that cannot be used, with a reason and whether the page recovered."""
    return pg.fetch_rejects(Inputs(spark, data_dir).site_pages)


def route_venues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept pages tied to their venue and layout by exact URL."""
    inputs = Inputs(spark, data_dir)
    # A page is kept when it has any valid fetch; which version wins does not
    # matter here, so only the page keys (never the markup) are shuffled.
    kept = inputs.site_pages.where(pg.is_valid_fetch()).select("snapshot_id", "url").distinct()
    routed = pg.route_venues(kept, inputs.venues)
    return routed.select("snapshot_id", "url", "venue_id", "venue", "layout", "venue_order")


def ticket_page_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price text read at the fixed element path of every kept ticket page."""
    return latest_ticket_prices(Inputs(spark, data_dir))


def explode_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of cards each kept listing page yields under its layout's selector."""
    pages = _build(spark, data_dir, with_cost=False).pages
    return pages.select("snapshot_id", "venue_id", "layout", F.col("n_cards").alias("cards"))


def extract_930(spark: SparkSession, data_dir: str) -> DataFrame:
    """nine_thirty cards after the featured first card, raw texts."""
    return _extract(spark, data_dir, "nine_thirty", ["name", "openers", "date", "doors", "cost"])


def extract_cats_cradle(spark: SparkSession, data_dir: str) -> DataFrame:
    """cats_cradle cards with room (location) and raw price text."""
    return _extract(spark, data_dir, "cats_cradle", ["name", "date", "cost", "location"])


def extract_black_cat(spark: SparkSession, data_dir: str) -> DataFrame:
    """black_cat cards: title-cased names, cost and doors split from show text."""
    return _extract(spark, data_dir, "black_cat", ["name", "openers", "date", "doors", "cost"])


def extract_dc9(spark: SparkSession, data_dir: str) -> DataFrame:
    """dc9 cards with cleaned act and opener names."""
    return _extract(spark, data_dir, "dc9", ["name", "openers", "date", "doors", "cost"])


def extract_songbyrd(spark: SparkSession, data_dir: str) -> DataFrame:
    """songbyrd cards in the listing scope, cost from linked ticket pages."""
    return _extract(spark, data_dir, "songbyrd", ["name", "openers", "date", "doors", "cost", "ticket_url"])


def union_listings_df(build: ListingBuild) -> DataFrame:
    rows = build.listings()
    return rows.select("snapshot_id", "venue_id", "card_pos", "layout", "venue_order", *LISTING_COLUMNS)


def union_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All five layouts' listings in one table, aligned by column name."""
    return union_listings_df(_build(spark, data_dir))


def listing_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cards that lack a required field, with one reason per missing field."""
    return _build(spark, data_dir, with_cost=False).rejects()


def act_names_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw headline text next to the layout's cleaned act name."""
    rows = _build(spark, data_dir, with_cost=False).listings()
    return rows.select("snapshot_id", "venue_id", "card_pos", "layout", "raw_name", "name")


def index_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense 0-based position of each listing within its snapshot."""
    rows = _build(spark, data_dir, with_cost=False).listings(index="snapshot")
    return rows.select("snapshot_id", "venue_id", "card_pos", "row_index")


def doors_cost_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """black_cat cards with their own show text split into cost and doors."""
    pages = _build(spark, data_dir, ("black_cat",)).pages
    rows = pages.select("snapshot_id", "venue_id", F.explode("rows").alias("r")).where(
        F.col("r.show_text").isNotNull()
    )
    split = tx.split_doors_cost(F.col("r.show_text"))
    return rows.select(
        "snapshot_id", "venue_id", "r.card_pos", "r.show_text", split["cost"].alias("cost"), split["doors"].alias("doors")
    )


def show_prices_parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listing's price text parsed into a number (NULL when it does not parse)."""
    rows = _build(spark, data_dir).listings()
    return rows.select("snapshot_id", "venue_id", "card_pos", "cost", tx.clean_cost("cost").alias("clean_cost"))


def show_dates_parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metro listings' date text as a 2023 calendar date and the page's weekday label."""
    rows = _build(spark, data_dir, METRO_LAYOUTS).listings()
    return rows.select(
        "snapshot_id",
        "venue_id",
        "card_pos",
        "layout",
        "date",
        tx.clean_date("date", "layout").alias("clean_date"),
        tx.weekday_label("date", "layout").alias("weekday"),
    )


def drop_sold_out_df(build: ListingBuild) -> DataFrame:
    """cats_cradle listings with price text, renumbered within their page."""
    return build.listings(("cats_cradle",), index="page", where=lambda r: r["cost"].isNotNull())


def drop_sold_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """cats_cradle listings without price text (sold out) removed and renumbered."""
    rows = drop_sold_out_df(_build(spark, data_dir, ("cats_cradle",)))
    return rows.select("snapshot_id", "venue_id", "card_pos", "row_index", "name", "cost")


def cradle_price_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advance and day-of price tokens, and the numeric advance price."""
    rows = drop_sold_out_df(_build(spark, data_dir, ("cats_cradle",)))
    advanced = tx.advance_cost("cost")
    return rows.select(
        "snapshot_id",
        "venue_id",
        "card_pos",
        "cost",
        advanced.alias("advanced_cost"),
        tx.dayof_cost("cost").alias("dayof_cost"),
        tx.dollars_to_number(advanced).alias("advanced_num"),
    )


def latest_snapshot_shows_df(build: ListingBuild) -> DataFrame:
    newest = build.pages.groupBy("venue_id").agg(F.max("snapshot_id").alias("snapshot_id"))
    rows = build.listings()
    return rows.join(newest, ["venue_id", "snapshot_id"]).select(
        "snapshot_id", "venue_id", "card_pos", "layout", "name", "date", "cost"
    )


def latest_snapshot_shows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each venue's current schedule: listings of its newest snapshot with a listing page."""
    return latest_snapshot_shows_df(_build(spark, data_dir))
