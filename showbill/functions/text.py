"""Column functions that clean scraped listing text.

Every function here maps Columns to a Column built from Spark's built-in
expressions, so it runs inside whole-stage code generation with no Python in
the row path.  The rules reproduce how the venue scrapers have always cleaned
their fields, quirks included (for example ``From $15`` has no price and the
black_cat weekday label has two letters); where the historical rule crashed or
produced a text sentinel, the result here is NULL.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number with optional sign, fraction and exponent, allowing
# surrounding Unicode white space.  NaN, infinities and digit separators are
# not numbers here.
_DECIMAL = r"(?U)^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*$"

# Phrases removed from act names and opener lines of dc9-layout pages.
DC9_NAME_PHRASES = ("DC9 Residency", "(FINAL SHOW)")
DC9_OPENER_PHRASES = ("✰ ✰ ✰ More info", "More info")

# Genre terms that flag a show as interesting.
GENRE_TERMS = ("indie", "alt", "alternative")

# Year given to page dates, which carry none.
SHOW_YEAR = 2023


@dataclass(frozen=True)
class Corrections:
    """Opt-in fixes of the historical cleaning rules; all off by default.

    * ``three_letter_weekdays`` — black_cat weekday labels get three letters
      (``Tue``), so the "not on Tuesday" filter applies to them too;
    * ``first_number_price`` — the listing price is the first number anywhere
      in the price text (``From $15`` is 15, ``$20-$25`` is 20, ``$1,015`` is
      1015) instead of the first word only;
    * ``plain_related_slice`` — up to five related artists instead of five or
      none;
    * ``skip_show_text_carry`` — a black_cat card without its own show text
      gets no cost or doors instead of the previous card's;
    * ``phrases_first`` — dc9 phrases are removed before punctuation, so
      ``(FINAL SHOW)`` is removed; ``keep_letters`` keeps accented letters;
    * ``strip_before_match`` — names are stripped of surrounding white space
      before the artist lookup, so a cut name's trailing space does not
      prevent a match;
    * ``first_currency_amount`` — the cats_cradle advance price is the first
      ``$`` amount of the text and the day-of price the second (the first
      when there is only one).
    """

    three_letter_weekdays: bool = False
    first_number_price: bool = False
    plain_related_slice: bool = False
    skip_show_text_carry: bool = False
    phrases_first: bool = False
    keep_letters: bool = False
    strip_before_match: bool = False
    first_currency_amount: bool = False


AS_PUBLISHED = Corrections()

# A first number, allowing thousands separators and a fraction.
_FIRST_NUMBER = r"(\d{1,3}(?:,\d{3})+(?:\.\d+)?|\d+(?:\.\d+)?)"
# A first dollar amount, as written.
_FIRST_AMOUNT = r"\$\s*\d+(?:,\d{3})*(?:\.\d+)?"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(x) -> Column:
    """Remove Unicode white space from both ends (``trim`` keeps newlines)."""
    return F.regexp_replace(_col(x), r"(?U)^\s+|\s+$", "")


def parse_decimal(x) -> Column:
    """Parse text as a decimal number; NULL when it is not one."""
    number = F.regexp_extract(_col(x), _DECIMAL, 1)
    return F.when(number != "", number.try_cast("double"))


def clean_name(x, *phrases: str, fix: Corrections = AS_PUBLISHED) -> Column:
    """Clean an act line.

    Deletes every character other than ASCII letters, digits, white space and
    ``:``; then deletes each phrase in turn; then trailing spaces and tabs;
    then cuts at the first ``:`` unless it is the first character.  With
    ``fix.phrases_first`` the phrases go first; with ``fix.keep_letters`` all
    letters (not only ASCII) are kept.
    """
    allowed = r"(?U)[^\p{L}\d\s:]" if fix.keep_letters else r"(?U)[^a-zA-Z\d\s:]"
    kept = _col(x)
    if fix.phrases_first:
        for phrase in phrases:
            kept = F.replace(kept, F.lit(phrase), F.lit(""))
    kept = F.regexp_replace(kept, allowed, "")
    if not fix.phrases_first:
        for phrase in phrases:
            kept = F.replace(kept, F.lit(phrase), F.lit(""))
    trimmed = F.regexp_replace(kept, r"[ \t]+$", "")
    return F.regexp_replace(trimmed, r"(?s)^([^:]+):.*", "$1")


def cut_at_separator(x) -> Column:
    """Keep what precedes the first ``:``, ``|`` or en dash, untrimmed."""
    return F.regexp_extract(_col(x), r"^[^:|–]*", 0)


def title_case(x) -> Column:
    """Capitalise every run of letters of any script and lower-case the rest of it.

    Digits and punctuation end a run, so ``2nd`` becomes ``2Nd`` and
    ``o'BRIEN`` becomes ``O'Brien``; ``initcap`` only splits on spaces.
    """
    runs = F.regexp_extract_all(_col(x), F.lit(r"\p{L}+|\P{L}+"), 0)
    return F.array_join(
        F.transform(runs, lambda w: F.concat(F.upper(F.left(w, F.lit(1))), F.lower(F.substring(w, 2, 1 << 30)))),
        "",
    )


def split_doors_cost(x) -> Column:
    """Split show text on ``/`` into ``struct<cost, doors>``.

    One part is doors only; two or three parts give the first as cost and the
    last as doors; four or more give neither.  Parts keep their spaces.
    """
    text = _col(x)
    parts = F.size(F.split(text, "/"))
    cost = F.when(parts.isin(2, 3), F.substring_index(text, "/", 1))
    doors = F.when(parts <= 3, F.substring_index(text, "/", -1))
    return F.struct(cost.alias("cost"), doors.alias("doors"))


def clean_cost(x, fix: Corrections = AS_PUBLISHED) -> Column:
    """Price of a listing: drop ``$`` and ``From``, parse the first word.

    With ``fix.first_number_price`` the first number anywhere is the price.
    """
    if fix.first_number_price:
        number = F.regexp_extract(_col(x), _FIRST_NUMBER, 1)
        return F.when(number != "", F.replace(number, F.lit(","), F.lit("")).try_cast("double"))
    token = F.substring_index(F.replace(F.replace(_col(x), F.lit("$"), F.lit("")), F.lit("From"), F.lit("")), " ", 1)
    return parse_decimal(token)


def _price_cut(text: Column) -> Column:
    slash = F.instr(text, "/")
    comma = F.instr(text, ",")
    return F.when(slash > 1, slash).when(comma > 1, comma)


def advance_cost(x, fix: Corrections = AS_PUBLISHED) -> Column:
    """Advance price token: first run without letters, ``-`` or white space
    in the text before the first ``/`` (else ``,``) that is not leading."""
    text = _col(x)
    if fix.first_currency_amount:
        return F.nullif(F.regexp_extract(text, _FIRST_AMOUNT, 0), F.lit(""))
    cut = _price_cut(text)
    head = F.coalesce(F.left(text, cut - 1), text)
    return F.nullif(F.regexp_extract(head, r"(?U)[^a-zA-Z\s-]+", 0), F.lit(""))


def dayof_cost(x, fix: Corrections = AS_PUBLISHED) -> Column:
    """Day-of price token: as :func:`advance_cost` on the text after the cut,
    also excluding ``:``."""
    text = _col(x)
    if fix.first_currency_amount:
        amounts = F.regexp_extract_all(text, F.lit(_FIRST_AMOUNT), 0)
        return F.coalesce(F.get(amounts, 1), F.get(amounts, 0))
    cut = _price_cut(text)
    tail = F.coalesce(F.substring(text, cut + 1, 1 << 30), text)
    return F.nullif(F.regexp_extract(tail, r"(?U)[^a-zA-Z:\s-]+", 0), F.lit(""))


def dollars_to_number(x) -> Column:
    """Drop ``$`` and parse the rest as a decimal number."""
    return parse_decimal(F.replace(_col(x), F.lit("$"), F.lit("")))


def date_month(x) -> Column:
    """Characters 5 to 8 of a cats_cradle date text, untrimmed."""
    return F.substring(_col(x), 5, 4)


def date_day(x) -> Column:
    """First three characters of a cats_cradle date text (a weekday)."""
    return F.left(_col(x), F.lit(3))


def _exact_parts(text: Column, sep: str, n: int) -> Column:
    parts = F.split(text, sep)
    return F.when(F.size(parts) == n, parts)


def _to_date(month: Column, day: Column, month_pattern: str, year: int) -> Column:
    text = F.concat(F.lit(f"{year}-"), month, F.lit("-"), day)
    return F.try_to_date(text, f"yyyy-{month_pattern}-d")


def clean_date(x, layout, year: int = SHOW_YEAR) -> Column:
    """Calendar date of a page date text, by layout; NULL when malformed.

    nine_thirty: spaces removed, day is characters 4-5 and month the last
    three.  black_cat: ``weekday month-name day``.  dc9: ``weekday mon day``.
    songbyrd: ``weekday``, ``day`` and ``mon`` on three lines.
    """
    text, lay = _col(x), _col(layout)
    packed = F.replace(text, F.lit(" "), F.lit(""))
    words = _exact_parts(text, " ", 3)
    lines = _exact_parts(text, "\n", 3)
    return (
        F.when(lay == "nine_thirty", _to_date(F.right(packed, F.lit(3)), F.substring(packed, 4, 2), "MMM", year))
        .when(lay == "black_cat", _to_date(F.get(words, 1), F.get(words, 2), "MMMM", year))
        .when(lay == "dc9", _to_date(F.get(words, 1), F.get(words, 2), "MMM", year))
        .when(lay == "songbyrd", _to_date(F.get(lines, 2), F.get(lines, 1), "MMM", year))
    )


MONTHS = "january february march april may june july august september october november december".split()


def dated_near(x, fetched_at, year: int | None = None) -> Column:
    """Calendar date of any page date text, in the year that brings it nearest to the fetch.

    The text gives the day (first number of one or two digits), the month (an
    English name or its first three letters) and perhaps the year.  Of equally
    near dates the later one counts.  ``year`` fixes the year of all texts
    without one.
    """
    text, fetched = _col(x), F.to_date(_col(fetched_at))
    names = "|".join([*MONTHS, *(m[:3] for m in MONTHS)])
    month = F.lower(F.left(F.regexp_extract(text, rf"(?i)(?<!\p{{L}})({names})(?!\p{{L}})", 1), F.lit(3)))
    number = F.floor((F.instr(F.lit("".join(m[:3] for m in MONTHS)), month) + 2) / 3)
    day = F.regexp_extract(text, r"(?<!\d)(\d{1,2})(?!\d)", 1)
    written = F.regexp_extract(text, r"(?<!\d)(\d{4})(?!\d)", 1)

    def in_year(value: Column) -> Column:
        date = F.try_to_date(F.concat_ws("-", F.lpad(value.cast("string"), 4, "0"), number.cast("string"), day), "yyyy-M-d")
        return F.when((month != "") & (day != ""), date)

    years = [F.lit(year)] if year else [F.year(fetched) + k for k in (-1, 0, 1)]
    near = F.array_compact(
        F.array(*[F.when(in_year(y).isNotNull(), F.struct(F.abs(F.datediff(in_year(y), fetched)), -F.unix_date(in_year(y)), in_year(y).alias("date"))) for y in years])
    )
    return F.when(written != "", in_year(written)).otherwise(F.array_min(near)["date"])


def weekday_label(x, layout, fix: Corrections = AS_PUBLISHED) -> Column:
    """Weekday as the page writes it, by layout (not the calendar weekday).

    black_cat labels have two letters unless ``fix.three_letter_weekdays``.
    """
    text, lay = _col(x), _col(layout)
    packed = F.replace(text, F.lit(" "), F.lit(""))
    words = _exact_parts(text, " ", 3)
    lines = _exact_parts(text, "\n", 3)
    return (
        F.when(lay == "nine_thirty", F.left(packed, F.lit(3)))
        .when(lay == "black_cat", F.left(F.get(words, 0), F.lit(3 if fix.three_letter_weekdays else 2)))
        .when(lay == "dc9", F.get(words, 0))
        .when(lay == "songbyrd", F.get(lines, 0))
    )


def has_genre(genres, term: str) -> Column:
    """Case-sensitive substring test on the space-joined genre list."""
    return F.coalesce(F.contains(F.array_join(_col(genres), " "), F.lit(term)), F.lit(False))


def has_genre_strict(genres, term: str) -> Column:
    """As :func:`has_genre`, but false when the first occurrence starts the text."""
    return F.coalesce(F.instr(F.array_join(_col(genres), " "), term) > 1, F.lit(False))


def name_key(x) -> Column:
    """Lower-cased name with surrounding white space removed; NULL if empty."""
    key = F.lower(strip_text(x))
    return F.when(key != "", key)
