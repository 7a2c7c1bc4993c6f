"""Secrets in texts: known forms of credentials by pattern, unknown ones by how random they look.

Two character models tell random strings from ordinary identifiers.  Each
knows how likely a character is after the two before it, one learnt from
random strings, the other from names.  A long run of letters, digits and signs
counts as a secret if the first model explains it much better.
"""

from __future__ import annotations

import builtins
import importlib
import random
import re
import string
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds of findings in the order in which those with one start are listed.
KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile("AKIA[A-Z0-9]{14,}")
HEX = re.compile("[0-9a-f]{16,}")
#: Least characters of an assigned value and of a run that the models judge.
ASSIGNED, RUN = 12, 20
# No letter or digit of any script may touch a run.
WORD = re.compile(rf"(?<![^\W_])[A-Za-z0-9+/_=-]{{{RUN},}}(?![^\W_])")

#: Characters that the models tell apart; all others count as one more.
SYMBOLS = string.ascii_letters + string.digits + "+/_=-."
NUMBER = np.full(256, len(SYMBOLS), np.int64)
NUMBER[np.frombuffer(SYMBOLS.encode(), np.uint8)] = np.arange(len(SYMBOLS))
SIZE = len(SYMBOLS) + 1
#: Least log-likelihood ratio of a secret for each of its characters.
LEAST = 1.2

# Modules whose public names are samples of ordinary identifiers.
NAMED = """argparse ast asyncio calendar codecs collections concurrent.futures configparser csv datetime decimal difflib dis
email.message errno fractions functools gettext html.entities http.client http.cookiejar imaplib inspect ipaddress json locale
logging.handlers mimetypes multiprocessing opcode os pathlib pickle platform plistlib random select shutil signal smtplib socket
sqlite3 ssl stat statistics string subprocess sysconfig tarfile tempfile threading tokenize traceback types typing unittest.mock
urllib.request uuid warnings wave xml.dom.minidom xml.sax.handler zipfile""".split()


def random_strings(n: int = 4_000, seed: int = 1) -> list[str]:
    """Samples of secrets: strings drawn at random from the alphabets that keys use."""
    draw = random.Random(seed)
    alphabets = [string.ascii_letters + string.digits, string.ascii_letters + string.digits + "+/", "0123456789abcdef"]
    alphabets += [string.ascii_uppercase + string.digits, string.ascii_lowercase + string.digits, string.ascii_letters + string.digits + "_-"]
    return ["".join(draw.choices(alphabets[k % len(alphabets)], k=draw.randint(20, 64))) for k in range(n)]


def ordinary_names() -> list[str]:
    """Samples of ordinary identifiers: names of Python's library alone and joined to paths, dates, alphabets, and rulers of one sign."""
    names = set(dir(builtins))
    for module in map(importlib.import_module, NAMED):
        for name, value in vars(module).items():
            names.update([name, *(dir(value) if isinstance(value, type) else value if isinstance(value, dict) else ())])
    names = sorted(n for n in names if isinstance(n, str) and len(n) > 2 and n.isascii())
    draw = random.Random(2)
    joined = [draw.choice("/_-.+=").join(draw.choices(names, k=4)) for _ in range(len(names))]
    dates = [f"20{k % 40:02}-{k % 12 + 1:02}-{k % 28 + 1:02}T{k % 24:02}-{k % 60:02}-00" for k in range(300)]
    rows = [row * 20 for row in (string.ascii_lowercase, string.ascii_uppercase, string.digits, string.digits[::-1])]
    return names + [n.lower() for n in names] + joined + dates + rows + [c * 200 for c in SYMBOLS]


def transitions(samples: list[str]) -> np.ndarray:
    """Log probability of each symbol after the two before it; rare contexts lean on the last symbol alone."""
    counts = np.zeros((SIZE,) * 3)
    for sample in samples:
        s = NUMBER[np.frombuffer(sample.encode(), np.uint8)]
        np.add.at(counts, (s[:-2], s[1:-1], s[2:]), 1)
    pairs = counts.sum(axis=0) + 0.5
    single = pairs / pairs.sum(axis=1, keepdims=True)
    return np.log((counts + 5 * single) / (counts.sum(axis=2, keepdims=True) + 5))


def fit(samples: list[tuple[str, int]] | None = None) -> np.ndarray:
    """Log-likelihood ratios by three symbols in a row, from labelled samples (1: secret).

    Without samples the model learns from :func:`random_strings` and
    :func:`ordinary_names`.
    """
    if samples is None:
        samples = [(s, 1) for s in random_strings()] + [(s, 0) for s in ordinary_names()]
    secret, ordinary = ([s for s, label in samples if label == kind] for kind in (1, 0))
    return (transitions(secret) - transitions(ordinary)).astype(np.float32)


def looks_random(ratios: np.ndarray, run: str) -> bool:
    """Whether the model of random strings explains a run of characters clearly better."""
    s = NUMBER[np.frombuffer(run.encode("ascii", "replace"), np.uint8)]
    return bool(ratios[s[:-2], s[1:-1], s[2:]].sum(dtype=np.float64) >= LEAST * len(run))


def find(ratios: np.ndarray, text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all findings, in order; a random run inside another finding is none of its own."""
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= ASSIGNED]
    found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    found.sort(key=lambda f: f[1])
    starts, reach = [f[1] for f in found], list(accumulate((f[2] for f in found), max))
    runs = []
    for m in WORD.finditer(text):
        before = int(np.searchsorted(starts, m.start(), side="right"))
        if not (before and reach[before - 1] >= m.end()) and looks_random(ratios, m[0]):
            runs.append(("random", *m.span()))
    return sorted(found + runs, key=lambda f: (f[1], KINDS.index(f[0])))


def secrets(docs: DataFrame, ratios: np.ndarray | None = None, text: str = "text") -> Column:
    """Array column of (kind, start, end) in each whole text, by code points, ends exclusive.

    ``assign`` is a value given to a name like password or token, ``access``
    an access key id, ``hex`` a long hexadecimal number and ``random`` any
    other run that looks random.  Null and empty texts have none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(fit() if ratios is None else ratios)

    @F.pandas_udf("array<struct<kind:string,start:long,end:long>>")
    def spans(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            found = (find(shared.value, t) if t else [] for t in texts)
            yield pd.Series([[dict(zip(("kind", "start", "end"), f, strict=True)) for f in own] for own in found], dtype=object)

    return spans(docs[text])


def listed(spans: Column) -> Column:
    """kind:start:end of each finding, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def without_secrets(text: Column, spans: Column, instead: str = "[secret]") -> Column:
    """The text with each finding, or run of overlapping ones, replaced."""

    def cut(state: Column, span: Column) -> Column:
        keep = F.substring(text, state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)).cast("int"))
        new = span["start"] >= state["at"]
        out = F.when(new, F.concat(state["out"], keep, F.lit(instead))).otherwise(state["out"])
        return F.struct(out.alias("out"), F.greatest(state["at"], span["end"].cast("int")).alias("at"))

    begin = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))
    return F.aggregate(spans, begin, cut, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))
