"""Scalar cleaning rules, checked against hand-derived vectors."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from showbill.functions import text as tx

NAME_PHRASES = ("DC9 Residency", "(FINAL SHOW)")
OPENER_PHRASES = ("✰ ✰ ✰ More info", "More info")

# (function, input, expected)
STRING_CASES = [
    (tx.strip_text, "\n Low Orbit ", "Low Orbit"),
    (tx.strip_text, "\u00a0Low Orbit\u2003", "Low Orbit"),
    (lambda c: tx.clean_name(c, "DC9 Residency"), "Low Orbit: Farewell Tour", "Low Orbit"),
    (lambda c: tx.clean_name(c, "DC9 Residency"), "Low Orbit : Tour", "Low Orbit "),
    (lambda c: tx.clean_name(c, "DC9 Residency"), "DC9 Residency: Low Orbit", ": Low Orbit"),
    (lambda c: tx.clean_name(c, "(FINAL SHOW)"), "Low Orbit (FINAL SHOW)", "Low Orbit FINAL SHOW"),
    (lambda c: tx.clean_name(c, "More info"), "Café Noir ✰ ✰ ✰ More info", "Caf Noir"),
    (lambda c: tx.clean_name(c, "More info"), None, None),
    (lambda c: tx.clean_name(c, *OPENER_PHRASES), "with Zoë Mirror ✰ ✰ ✰ More info", "with Zo Mirror"),
    (tx.cut_at_separator, "Low Orbit | Tour: 2023", "Low Orbit "),
    (tx.cut_at_separator, "Jay-Low – Live", "Jay-Low "),
    (tx.cut_at_separator, ":Tour", ""),
    (tx.title_case, "o'BRIEN up/down 2nd", "O'Brien Up/Down 2Nd"),
    (tx.title_case, "IT'S ÉLAN", "It'S Élan"),
    (tx.title_case, "PAPER & TWINE", "Paper & Twine"),
    (tx.title_case, "漢ab ÆON", "漢ab Æon"),
    (tx.title_case, "HAWAIʻI 日本abc", "Hawaiʻi 日本abc"),
    (tx.title_case, "", ""),
    (tx.advance_cost, "$20 adv / $25 day of", "$20"),
    (tx.dayof_cost, "$20 adv / $25 day of", "$25"),
    (tx.advance_cost, "Adv: $20, Day of: $25", ":"),
    (tx.dayof_cost, "Adv: $20, Day of: $25", "$25"),
    (tx.advance_cost, "$20-$25", "$20"),
    (tx.dayof_cost, "$20-$25", "$20"),
    (tx.advance_cost, "$1,000", "$1"),
    (tx.dayof_cost, "$1,000", "000"),
    (tx.advance_cost, "/$20", "/$20"),
    (tx.advance_cost, "Free", None),
    (tx.dayof_cost, "$20 /", None),
    (tx.dayof_cost, None, None),
    (tx.date_month, "Fri, Oct 28", " Oct"),
    (tx.date_day, "Fri, Oct 28", "Fri"),
]

DOUBLE_CASES = [
    (tx.clean_cost, "$25.50", 25.5),
    (tx.clean_cost, "$20 - $25", 20.0),
    (tx.clean_cost, "$20-$25", None),
    (tx.clean_cost, "From $15", None),
    (tx.clean_cost, "From\n$15", 15.0),
    (tx.clean_cost, "Free", None),
    (tx.clean_cost, "20d", None),
    (tx.clean_cost, "nan", None),
    (tx.clean_cost, "inf", None),
    (tx.clean_cost, "$1,015", None),
    (tx.clean_cost, None, None),
    (tx.dollars_to_number, "$20", 20.0),
    (tx.dollars_to_number, ":", None),
]

# (layout, date text, expected date, expected weekday)
DATE_CASES = [
    ("nine_thirty", "Fri 03 Feb", dt.date(2023, 2, 3), "Fri"),
    ("nine_thirty", "Fri 3 Feb", None, "Fri"),
    ("nine_thirty", "Tue 07 Feb", dt.date(2023, 2, 7), "Tue"),
    ("black_cat", "Tuesday February 7", dt.date(2023, 2, 7), "Tu"),
    ("black_cat", None, None, None),
    ("dc9", "Fri FEB 3", dt.date(2023, 2, 3), "Fri"),
    ("dc9", "Tue, Feb 7", dt.date(2023, 2, 7), "Tue,"),
    ("dc9", "Wed Feb 29", None, "Wed"),
    ("dc9", "Fri Feb 3 2023", None, None),
    ("songbyrd", "Fri\n03\nFeb", dt.date(2023, 2, 3), "Fri"),
    ("songbyrd", "Fri 03 Feb", None, None),
]

GENRE_CASES = [
    (["indie rock"], "indie", True, False),
    (["Indie rock"], "indie", False, False),
    (["baltimore club"], "alt", True, True),
    (["dream", "pop"], "dream pop", True, False),
    ([], "indie", False, False),
    (None, "indie", False, False),
    (["indie rock", "nc indie"], "indie", True, False),
    (["nc indie"], "indie", True, True),
]


def _eval(spark, fn, value, dtype=T.StringType()):
    df = spark.createDataFrame([(value,)], T.StructType([T.StructField("x", dtype)]))
    return df.select(fn(F.col("x")).alias("y")).first()["y"]


@pytest.mark.parametrize("fn,value,expected", STRING_CASES)
def test_string_rules(spark, fn, value, expected):
    assert _eval(spark, fn, value) == expected


@pytest.mark.parametrize("fn,value,expected", DOUBLE_CASES)
def test_number_rules(spark, fn, value, expected):
    assert _eval(spark, fn, value) == expected


@pytest.mark.parametrize("layout,value,expected_date,expected_day", DATE_CASES)
def test_dates_and_weekdays(spark, layout, value, expected_date, expected_day):
    df = spark.createDataFrame([(layout, value)], "layout string, d string")
    row = df.select(
        tx.clean_date("d", "layout").alias("date"), tx.weekday_label("d", "layout").alias("day")
    ).first()
    assert row["date"] == expected_date
    assert row["day"] == expected_day


@pytest.mark.parametrize("genres,term,expected,expected_strict", GENRE_CASES)
def test_genre_flags(spark, genres, term, expected, expected_strict):
    df = spark.createDataFrame([(genres,)], "g array<string>")
    row = df.select(tx.has_genre("g", term).alias("a"), tx.has_genre_strict("g", term).alias("b")).first()
    assert row["a"] is expected
    assert row["b"] is expected_strict


@pytest.mark.parametrize(
    "value,cost,doors",
    [
        ("Doors at 8", None, "Doors at 8"),
        ("$15 / Doors at 8", "$15 ", " Doors at 8"),
        ("$20 Adv / $25 DOS / Doors at 7:30", "$20 Adv ", " Doors at 7:30"),
        ("a/b/c/d", None, None),
        ("a/", "a", ""),
    ],
)
def test_split_doors_cost(spark, value, cost, doors):
    row = _eval(spark, tx.split_doors_cost, value)
    assert (row["cost"], row["doors"]) == (cost, doors)


def test_name_cleaners_never_raise(spark):
    odd = ["", " ", ":", "::", "\n", "–", "|", "✰", "é" * 50, "a:b:c", "\t:\t", None]
    df = spark.createDataFrame([(v,) for v in odd], "x string")
    out = df.select(
        tx.clean_name("x", *NAME_PHRASES),
        tx.cut_at_separator("x"),
        tx.title_case("x"),
        tx.clean_cost("x"),
        tx.advance_cost("x"),
        tx.dayof_cost("x"),
        tx.clean_date("x", F.lit("dc9")),
        tx.weekday_label("x", F.lit("songbyrd")),
    ).collect()
    assert len(out) == len(odd)


CORRECTED = tx.Corrections(
    three_letter_weekdays=True,
    first_number_price=True,
    phrases_first=True,
    keep_letters=True,
    first_currency_amount=True,
)


@pytest.mark.parametrize(
    "fn,value,expected",
    [
        (lambda c: tx.clean_cost(c, CORRECTED), "From $15", 15.0),
        (lambda c: tx.clean_cost(c, CORRECTED), "$20-$25", 20.0),
        (lambda c: tx.clean_cost(c, CORRECTED), "$1,015", 1015.0),
        (lambda c: tx.clean_cost(c, CORRECTED), "Free", None),
        (lambda c: tx.clean_name(c, "(FINAL SHOW)", fix=CORRECTED), "Café Noir (FINAL SHOW)", "Café Noir"),
        (lambda c: tx.advance_cost(c, CORRECTED), "Adv: $20, Day of: $25", "$20"),
        (lambda c: tx.dayof_cost(c, CORRECTED), "Adv: $20, Day of: $25", "$25"),
        (lambda c: tx.dayof_cost(c, CORRECTED), "$43", "$43"),
        (lambda c: tx.weekday_label(c, F.lit("black_cat"), CORRECTED), "Tuesday February 7", "Tue"),
    ],
)
def test_opt_in_corrections(spark, fn, value, expected):
    assert _eval(spark, fn, value) == expected
