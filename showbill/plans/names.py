"""Names of acts: near-equal spellings, and names inside the openers texts of other acts' shows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from showbill.functions import text as tx
from showbill.operators.reuse import materialize
from showbill.plans.calendars import dated_rows
from showbill.plans.events import is_music
from showbill.plans.listings import ListingBuild
from showbill.sources.tables import Inputs

#: Most single-character edits between two spellings, and how many characters of the longer one each edit needs.
EDITS, EACH = 2, 5
#: Characters from which shortened forms are made; of longer names the beginning decides who is compared.
HEAD = 40


def shortened(texts: Column) -> Column:
    """The texts of an array and all that lack one more of their characters."""

    def without_one(text: Column) -> Column:
        places = F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1)))
        return F.transform(places, lambda k: F.concat(F.substring(text, F.lit(1), k - 1), F.substring(text, k + 1, F.length(text))))

    return F.array_distinct(F.concat(texts, F.flatten(F.transform(texts, without_one))))


def near_spellings(names: DataFrame) -> DataFrame:
    """Pairs of near-equal names: name_a, name_b, distance, rows_a, rows_b.

    ``names`` has each name_key once, with its ``rows``.  Names that two edits
    turn into each other have a form in common that lacks at most two
    characters of either, so only names that share such a form are compared.
    """
    length = F.length("name_key")
    # The shorter name may lack as many characters as there are edits.
    forms = F.array(F.left("name_key", F.lit(HEAD)))
    forms = F.when(length < EACH - 1, F.array().cast("array<string>")).when(length < EDITS * (EACH - 1), shortened(forms)).otherwise(shortened(shortened(forms)))
    filed = materialize(names.select("name_key", "rows", F.explode(F.transform(forms, lambda f: F.xxhash64(f))).alias("form")))
    a = filed.select("form", F.col("name_key").alias("name_a"), F.col("rows").alias("rows_a"))
    b = filed.select("form", F.col("name_key").alias("name_b"), F.col("rows").alias("rows_b"))
    pairs = a.join(b, (a["form"] == b["form"]) & (F.col("name_a") < F.col("name_b"))).drop("form").distinct()
    near = pairs.withColumn("distance", F.levenshtein("name_a", "name_b", EDITS))
    longer = F.greatest(F.length("name_a"), F.length("name_b"))
    return near.where((F.col("distance") >= 0) & (F.col("distance") * EACH <= longer)).select("name_a", "name_b", "distance", "rows_a", "rows_b")


def act_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names on venue pages and in the ticketing catalog that may be one act spelt differently."""
    inputs = Inputs(spark, data_dir)
    listed = ListingBuild(inputs, with_cost=False).listings().select(tx.name_key("name").alias("name_key"))
    catalog = inputs.event_catalog.where(is_music()).select(tx.name_key("event.name"))
    return near_spellings(listed.union(catalog).where("name_key is not null").groupBy("name_key").agg(F.count("*").alias("rows")))


LETTERS = r"\p{L}\p{Nd}"


def names_in_texts(acts: DataFrame, texts: DataFrame) -> DataFrame:
    """(text, opener) for each of the different ``texts`` and each name_key of ``acts`` that stands in it on its own.

    A name can only stand where all its words do, so it is looked for in the
    texts that hold its rarest one.
    """
    words = lambda column: F.explode(F.array_distinct(F.regexp_extract_all(column, F.lit(rf"[{LETTERS}]+|[^\s{LETTERS}]"), 0))).alias("word")
    held = materialize(texts.select("text", words("text")))
    counts = held.groupBy("word").agg(F.count("*").alias("texts"))
    rarest = acts.select("name_key", words("name_key")).join(counts, "word").groupBy("name_key").agg(F.min(F.struct("texts", "word")).alias("w"))
    tried = held.join(rarest.select("name_key", "w.word"), "word").where(F.contains("text", "name_key"))
    quoted = F.concat(F.lit(r"\Q"), F.replace("name_key", F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))
    alone = F.concat(F.lit(f"(?<![{LETTERS}])"), quoted, F.lit(f"(?![{LETTERS}])"))
    return tried.where(F.regexp_like("text", alone)).select("text", F.col("name_key").alias("opener"))


def shared_bills(rows: DataFrame) -> DataFrame:
    """Headliners and their openers, and how much oftener than chance they meet.

    ``rows`` are dated listings with name, openers, layout, venue_id and
    show_date; those of cats_cradle list no openers.
    """
    show = ["venue_id", "name_key", "show_date"]
    rows = materialize(rows.select("layout", "venue_id", "show_date", tx.name_key("name").alias("name_key"), F.lower("openers").alias("text")).where("name_key is not null").distinct())
    shows = materialize(rows.where("layout != 'cats_cradle' and show_date is not null").select(*show, "text"))
    found = names_in_texts(rows.select("name_key").distinct(), shows.select("text").where("text is not null").distinct())
    bills = materialize(shows.join(found, "text").where("opener != name_key").select(*show, "opener").distinct())
    all_shows = shows.select(*show).distinct()
    total = all_shows.count()
    headliners = all_shows.groupBy("name_key").agg(F.count("*").alias("headliner_shows"))
    openers = bills.groupBy("opener").agg(F.count("*").alias("opener_shows"))
    pairs = bills.groupBy("name_key", "opener").agg(F.count("*").alias("shows")).join(headliners, "name_key").join(openers, "opener")
    lift = F.col("shows") * F.lit(float(total)) / (F.col("headliner_shows") * F.col("opener_shows"))
    return pairs.select(F.col("name_key").alias("headliner"), "opener", "shows", "headliner_shows", "opener_shows", lift.alias("lift"))


def opening_acts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who opens for whom, and whether oftener than chance."""
    return shared_bills(dated_rows(ListingBuild(Inputs(spark, data_dir), with_cost=False)))
