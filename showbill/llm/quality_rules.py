"""Quality rules as weak supervision, in DataFrame functions only.

Each rule votes that a document is good or poor, or abstains.  How far a rule
can be trusted is not set by hand: expectation-maximisation estimates every
rule's accuracy from how the votes agree over the whole corpus.  A document is
kept by the probability that it is good, given all votes, instead of having to
pass every rule.
"""

from __future__ import annotations

from math import exp, log
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showbill.operators.reuse import materialize

#: Windows of this many words count as repeated when a text has them twice.
WINDOW = 3
LEAST_WORDS = 50

# Frequent short words of English, German, French and Spanish prose.
COMMON_WORDS = """the of and to in is that it for was as with be by on are this der die das und ist nicht ein eine zu den
von mit im auf le la les et est un une des du dans en que qui pour el los las y de se por con para""".split()


def text_counts(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row of counts for each row of ``docs``; null texts have no words and no lines.

    ``n_words`` separated by ASCII white space, ``word_chars`` in them,
    ``n_symbols``, ``n_dup_lines`` equal to an earlier line, ``n_repeat_words``
    in repeated windows, ``n_upper`` capitals, ``n_marks`` of exclamation or
    question and ``n_common`` different frequent words.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    split = docs.select(F.col(key).alias("doc_id"), body.alias("body")).withColumn(
        "words", F.array_remove(F.split("body", r"[\x20\x09-\x0D]+"), "")
    )
    words = F.col("words")
    lines = F.filter(F.split("body", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    windows = F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - (WINDOW - 1), F.lit(0))),
        lambda word, at: F.struct(F.xxhash64(word, *[F.get(words, at + k) for k in range(1, WINDOW)]).alias("hash"), at.alias("at")),
    )
    counted = split.select(
        "doc_id",
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        F.regexp_count("body", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count("body", F.lit(r"[A-Z]")).cast("long").alias("n_upper"),
        F.regexp_count("body", F.lit(r"[!?]")).cast("long").alias("n_marks"),
        F.size(F.array_intersect(F.transform(words, F.lower), F.array(*map(F.lit, COMMON_WORDS)))).alias("n_common"),
        lines.alias("lines"),
        F.sort_array(windows).alias("windows"),
    )
    window = F.col("windows")
    # In hash order equal windows are neighbours.
    repeated = F.filter(
        window,
        lambda w, at: F.coalesce(w["hash"] == F.get(window, at + 1)["hash"], F.lit(False))
        | F.coalesce((at > 0) & (w["hash"] == F.get(window, F.greatest(at - 1, F.lit(0)))["hash"]), F.lit(False)),
    )
    at = F.col("at")
    return (
        counted.withColumn("at", F.sort_array(F.transform(repeated, lambda w: w["at"])))
        .withColumn("n_dup_lines", (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"))
        .withColumn(
            "n_repeat_words",
            F.aggregate(
                # A repeated window adds its words up to the next one's start.
                F.transform(at, lambda a, k: F.least(F.lit(WINDOW), F.coalesce(F.get(at, k + 1) - a, F.lit(WINDOW)))),
                F.lit(0).cast("long"),
                lambda total, own: total + own,
            ),
        )
        .drop("lines", "windows", "at")
    )


def by_share(count: str, total: str, good: float, poor: float) -> Column:
    """Vote 1 for a share of up to ``good``, 0 for one beyond ``poor``, and none between or without a total."""
    share = F.col(count) / F.nullif(F.col(total), F.lit(0))
    return F.when(share <= good, 1).when(share > poor, 0)


def rules() -> dict[str, Column]:
    """Votes on the counts of a document: 1 good, 0 poor, null abstains."""
    length = F.col("word_chars") / F.nullif(F.col("n_words"), F.lit(0))
    return {
        "word_count": F.when(F.col("n_words") < LEAST_WORDS, 0).when(F.col("n_words") >= 2 * LEAST_WORDS, 1),
        "word_length": F.when(length.between(3, 9), 1).when((length < 2.5) | (length > 12), 0),
        "symbols": by_share("n_symbols", "n_words", 0.05, 0.2),
        "repeated_words": by_share("n_repeat_words", "n_words", 0.2, 0.4),
        "repeated_lines": F.when(F.col("n_dup_lines") > 5, 0).when(F.col("n_dup_lines") == 0, 1),
        "capitals": by_share("n_upper", "word_chars", 0.15, 0.4),
        "marks": by_share("n_marks", "n_words", 0.1, 0.3),
        "common_words": F.when(F.col("n_common") >= 3, 1).when((F.col("n_common") == 0) & (F.col("n_words") >= LEAST_WORDS), 0),
    }


class Trust(NamedTuple):
    """Share of good documents, and how often each rule is right on good and on poor ones when it votes."""

    good: float
    right: dict[str, tuple[float, float]]

    def log_odds(self, votes: dict[str, int | None]) -> float:
        return log(self.good / (1 - self.good)) + sum(self.weight(rule, v) for rule, v in votes.items() if v is not None)

    def weight(self, rule: str, vote: int) -> float:
        """What a vote adds to the log odds of a good document."""
        on_good, on_poor = self.right[rule]
        return log(on_good / (1 - on_poor)) if vote else log((1 - on_good) / on_poor)


def estimate_trust(patterns: list[tuple[dict[str, int | None], int]], names: list[str], steps: int = 50) -> Trust:
    """Expectation-maximisation over vote patterns and their counts.

    A poor document usually breaks only one or two rules.  So the start, which
    also counts as ten documents of each class, takes every rule to be right
    on nearly all good documents and on a few of the poor ones.  That gives a
    rule that never votes, and an empty corpus, defined values too.
    """
    on_good, on_poor, known = 0.99, 0.2, 10.0
    trust = Trust(0.8, dict.fromkeys(names, (on_good, on_poor)))
    for _ in range(steps):
        good, total = 0.8 * known, known
        right = {n: [on_good * known, known, on_poor * known, known] for n in names}
        for votes, count in patterns:
            p = 1 / (1 + exp(-max(-500.0, min(500.0, trust.log_odds(votes)))))
            good, total = good + count * p, total + count
            for name, vote in votes.items():
                if vote is not None:
                    seen = right[name]
                    seen[0] += count * p * vote
                    seen[1] += count * p
                    seen[2] += count * (1 - p) * (1 - vote)
                    seen[3] += count * (1 - p)
        trust = Trust(good / total, {n: (min(a / b, 0.9999), min(max(c / d, 0.001), 0.999)) for n, (a, b, c, d) in right.items()})
    return trust


def judged(docs: DataFrame, text: str = "text", key: str = "doc_id", threshold: float = 0.5) -> DataFrame:
    """The counts of every row with ``quality``, its probability to be good, ``base_failed`` and ``kept``.

    Texts of fewer than 50 words, or with over half of their words in repeated
    windows, fail outright.  The rules' accuracies come from all others, which
    are kept from ``threshold`` on.
    """
    votes = rules()
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    counts = materialize(text_counts(docs, text, key).withColumn("base_failed", failed))
    # At most 3 to the power of the number of rules patterns, at every corpus size.
    open_cases = counts.where("not base_failed").select(*[v.alias(n) for n, v in votes.items()])
    found = open_cases.groupBy(*votes).count().collect()
    trust = estimate_trust([({n: r[n] for n in votes}, r["count"]) for r in found], list(votes))
    odds = F.lit(trust.log_odds({}))
    for name, vote in votes.items():
        odds = odds + F.when(vote == 1, trust.weight(name, 1)).when(vote == 0, trust.weight(name, 0)).otherwise(0.0)
    scored = counts.withColumn("quality", 1 / (1 + F.exp(-odds)))
    return scored.withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= threshold))
