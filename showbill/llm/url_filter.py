"""URL filter: hand-written rules first, a character n-gram classifier for the rest.

The classifier is a logistic regression on hashed n-grams of a URL's host and
path, fitted on a table of labelled URLs.  Some of the labelled sites only set
its threshold, so that few ordinary sites that it doesn't know are blocked.
"""

from __future__ import annotations

import string
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from showbill.llm.linear import Sparse, fit_logistic, sigmoid

BITS = 16
SIZES = (3, 4, 5)
#: Most labelled URLs the classifier is fitted on, most of one site, and the most characters of one.
LABELLED_URLS = 8_000
URLS_OF_A_SITE = 4
LONGEST_URL = 2_000
#: The share of ordinary URLs, on sites kept back from fitting, that may be blocked.
WRONGLY_BLOCKED = 0.05


class Rule(NamedTuple):
    """Verdict for a host with all its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = (
    Rule("block", "net"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)

def host_of(url: Column) -> Column:
    """What follows the first ://, up to / ? # or the end, with A-Z in lower case; empty without ://."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    """What follows the host, up to ? # or the end; empty without ://."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """Struct (name, verdict) of the longest rule that fits, else null."""
    found = F.lit(None).cast("struct<name:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.name)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


DIGITS = str.maketrans("123456789", "000000000")


def grams(host: str, path: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashed character n-grams of host and path, each kind weighted by its length; all digits count as 0."""
    keys, values = [], []
    for seed, part in enumerate((f"^{host}$", f"^{path}$")):
        raw = part.translate(DIGITS).encode("utf-8", "replace")
        own = {crc32(raw[i : i + n], seed) & ((1 << BITS) - 1) for n in SIZES for i in range(len(raw) - n + 1)}
        keys += sorted(own)
        values += [1 / max(len(own), 1) ** 0.5] * len(own)
    return np.array(keys, dtype=np.int64), np.array(values)


class UrlModel(NamedTuple):
    """Weights of the n-grams, and the probability from which a URL is blocked."""

    weights: np.ndarray
    threshold: float

    def unwanted(self, hosts, paths) -> np.ndarray:
        """Probability of each URL that it is unwanted."""
        return sigmoid(Sparse.of([grams(h, p) for h, p in zip(hosts, paths, strict=True)]).scores(self.weights))


def fitting_urls(labelled: DataFrame) -> DataFrame:
    """The labelled URLs to fit on: (site, host, path, unwanted), in the order of a hash and within the bounds above."""
    host = host_of(F.col("url"))
    parts = labelled.where((F.length("url") <= LONGEST_URL) & F.col("unwanted").isNotNull() & (host != ""))
    parts = parts.select(F.regexp_replace(host, r"^www\.", "").alias("site"), host.alias("host"), path_of(F.col("url")).alias("path"), "unwanted")
    order = [F.xxhash64("site", "path"), "site", "path", "host", "unwanted"]
    place = F.row_number().over(Window.partitionBy("site").orderBy(*order))
    few = parts.distinct().withColumn("place", place).where(F.col("place") <= URLS_OF_A_SITE).drop("place")
    return few.orderBy(*order).limit(LABELLED_URLS)


def fit_url_classifier(labelled: DataFrame) -> UrlModel:
    """Model from labelled URLs: columns ``url`` and ``unwanted`` (boolean).

    A quarter of the sites set the threshold, the others the weights.  Without
    labelled URLs every URL is allowed.
    """
    urls = fitting_urls(labelled).toPandas()
    target = urls["unwanted"].to_numpy(dtype=float)
    kept_back = np.array([crc32(site.encode()) % 4 == 0 for site in urls["site"]], dtype=bool)
    learnt = urls[~kept_back]
    rows = Sparse.of([grams(h, p) for h, p in zip(learnt["host"], learnt["path"], strict=True)])
    start = np.zeros((1 << BITS) + 1)
    start[-1] = -1.0
    weights = fit_logistic(rows, target[~kept_back], np.ones(len(learnt)), start)
    ordinary = urls[kept_back & (target == 0)]
    scores = UrlModel(weights, 0.5).unwanted(ordinary["host"], ordinary["path"])
    return UrlModel(weights, max(0.5, float(np.quantile(scores, 1 - WRONGLY_BLOCKED))) if len(scores) else 0.5)


def judge_urls(pages: DataFrame, model: UrlModel, url: str = "url", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``pages`` with one more column ``url_verdict``: struct (host, path, rule, verdict, score).

    ``score`` is the classifier's probability that the URL is unwanted; it
    decides where no rule fits, also for null URLs and those without a host.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def unwanted(hosts: pd.Series, paths: pd.Series) -> pd.Series:
        return pd.Series(shared.value.unwanted(hosts, paths), dtype=float)

    host, path = host_of(pages[url]), path_of(pages[url])
    rule, score = matching_rule(host, path, rules), unwanted(host, path)
    verdict = F.coalesce(rule["verdict"], F.when(score > model.threshold, "block").otherwise("allow"))
    columns = {"host": host, "path": path, "rule": rule["name"], "verdict": verdict, "score": score}
    return pages.withColumn("url_verdict", F.struct(*[c.alias(k) for k, c in columns.items()]))
