"""Near spellings and openers against comparisons of every name with every other."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

from showbill.plans import names

DAY = dt.date(2023, 3, 1)


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def changed(pick: random.Random, name: str) -> str:
    """A made-up misspelling."""
    for _ in range(pick.randint(0, 3)):
        at = pick.randint(0, len(name))
        name = name[:at] + pick.choice(["", "a", "é", " ", "😀"]) + name[at + pick.randint(0, 1) :]
    return name


def test_near_spellings_equal_brute_force(spark):
    pick = random.Random(1)
    stems = ["abba", "café wolf", "low orbit", "glass", "the velvet harbors", "eight888", "x" * 39 + "yz", "the very long name of an act that goes on and on forever"]
    known = sorted({changed(pick, pick.choice(stems)) or "a" for _ in range(200)})
    table = spark.createDataFrame([(n, k) for k, n in enumerate(known)], "name_key string, rows long")
    found = {(r.name_a, r.name_b): (r.distance, r.rows_a, r.rows_b) for r in names.near_spellings(table).collect()}
    wanted = {}
    for i, a in enumerate(known):
        for j, b in enumerate(known[i + 1 :], i + 1):
            if abs(len(a) - len(b)) <= 2 and 5 * (d := edits(a, b)) <= max(len(a), len(b)) and d <= 2:
                wanted[a, b] = (d, i, j)
    assert found == wanted and len(found) > 100


def stands_alone(name: str, text: str) -> bool:
    letter = lambda c: c.isalpha() or c.isdecimal()
    places = [k for k in range(len(text)) if text.startswith(name, k)]
    return any(not (k and letter(text[k - 1])) and not letter(text[k + len(name) :][:1] or " ") for k in places)


def test_bills_equal_brute_force(spark):
    """Made-up names, some inside others, some without letters or with signs that patterns use."""
    pick = random.Random(2)
    acts = ["Wolf", "wolf pack", "Pack", "!!!", "a.b", "ab", "É", "The", "the the", "x\\Ey", "7"]
    rows = []
    for _ in range(400):
        text = pick.choice([", ", " ", "", " / "]).join(pick.choices([*acts, "s", "(", "WOLF"], k=pick.randint(0, 5)))
        layout = pick.choice(["dc9", "dc9", "cats_cradle"])
        day = pick.choice([DAY, DAY + dt.timedelta(1), None])
        rows.append((layout, pick.randint(1, 3), day, pick.choice([*acts, None, " "]), pick.choice([text, None])))
    table = spark.createDataFrame([*rows, *rows[:50]], "layout string, venue_id long, show_date date, name string, openers string")
    found = {(r.headliner, r.opener): tuple(r)[2:5] for r in names.shared_bills(table).collect()}
    lifts = {(r.headliner, r.opener): r.lift for r in names.shared_bills(table).collect()}

    keys = {n.strip().lower() for _, _, _, n, _ in rows if n and n.strip()}
    shows = defaultdict(set)
    for layout, venue, day, name, text in rows:
        if layout != "cats_cradle" and day and name and name.strip():
            own = name.strip().lower()
            shows[venue, own, day] |= {k for k in keys if text and k != own and stands_alone(k, text.lower())}
    wanted = {}
    for (_, own, _), openers in shows.items():
        for k in openers:
            together = sum(k in o for (_, n, _), o in shows.items() if n == own)
            wanted[own, k] = (together, sum(n == own for _, n, _ in shows), sum(k in o for o in shows.values()))
    assert found == wanted and len(found) > 40
    assert all(abs(lifts[p] - s * len(shows) / (h * o)) < 1e-9 for p, (s, h, o) in wanted.items())
