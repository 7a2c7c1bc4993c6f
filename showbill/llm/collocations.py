"""Collocations: phrases that occur far more often than their parts suggest.

Words that occur often enough become numbers, and every text an array of them.
A phrase can only be frequent if all its parts are.  So pairs of such words are
listed first, then phrases whose beginning and end are frequent, one word more
each time.  Candidates stand in double-array tries, which are broadcast.  Tasks
move all positions of their texts through a trie at once, one word a step, and
count the states they reach.  The sums over all tasks are the frequencies that
phrases are scored by.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from showbill.operators.reuse import materialize

#: Words of the longest phrase.
LONGEST = 5
#: Words that tasks know in one pass, and phrases in one trie.  More take further passes.
VOCABULARY, PHRASES = 1_000_000, 1_000_000
#: Different words that a task counts before it hands them on, positions it handles at once, and bytes it splits at once.
COUNTED, STRETCH, SLICE = 500_000, 1 << 21, 1 << 20
#: Neighbouring states whose counts travel together.
BLOCK = 4096

# A-Z become a-z, signs that end a piece line feeds, and tabs blanks.
SIGNS = bytes(c + 32 if 65 <= c <= 90 else 10 if c in b".,;:!?\n\x0b\x0c\r" else 32 if c == 9 else c for c in range(256))
GAP = re.compile(rb"[ \n]")
KEY = "ab long, cd long, e int"


def slices(text: bytes) -> Iterator[bytes]:
    """The text with :data:`SIGNS` applied, in slices of bounded size that end between words."""
    text, at = text.translate(SIGNS), 0
    while at < len(text):
        gap = GAP.search(text, at + SLICE)
        end = gap.start() if gap else len(text)
        yield text[at:end]
        at = end


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, word, n) of a task's texts; a word may come several times."""
    found: dict[str, Counter] = defaultdict(Counter)

    def rows() -> Iterator[pa.RecordBatch]:
        for lang, words in found.items():
            columns = [pa.array([lang] * len(words)), pa.array(words, pa.binary()), pa.array(words.values(), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "word", "n"])
        found.clear()

    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            for part in slices(text):
                found[lang].update(part.split())
            if len(found[lang]) > COUNTED:
                yield from rows()
    yield from rows()


def numbers(text: bytes, codes: dict[bytes, int]) -> np.ndarray:
    """Codes of the words of a text; 0 stands for other words, between pieces, and at the end."""
    # A full stop is no word, so it marks where a piece ends.
    split = (part.replace(b"\n", b" . ").split() for part in slices(text))
    return np.concatenate([*(np.fromiter(map(codes.get, words, repeat(0)), "<i4", len(words)) for words in split), np.zeros(1, "<i4")])


def with_company(codes: np.ndarray) -> np.ndarray:
    """Only words that stand beside another known one, with one 0 after each run of them."""
    beside = (codes[:-1] > 0) & (codes[1:] > 0)
    kept = np.append(beside, False) | np.append(False, beside)
    return np.where(kept, codes, 0)[kept | np.append(False, kept[:-1])]


def encode_with(shared, last: bool):
    """Fills in the codes of one portion of the vocabulary; the last one drops texts and words without company."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, texts, before = (column.to_pylist() for column in batch.columns)
            found = []
            for lang, text, old in zip(langs, texts, before, strict=True):
                codes = numbers(text, shared.value.get(lang, {}))
                codes = codes if old is None else codes + np.frombuffer(old, "<i4")
                found.append((with_company(codes) if last else codes).tobytes())
            kept = pa.nulls(len(batch), pa.binary()) if last else batch.column(1)
            yield pa.RecordBatch.from_arrays([batch.column(0), kept, pa.array(found, pa.binary())], ["lang", "text", "codes"])

    return encode


def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Codes of many texts in a row.  The last LONGEST - 1 of an array begin the next one or are 0."""
    for batch in batches:
        codes = np.frombuffer(b"".join([*batch.column(0).to_pylist(), bytes(4 * (LONGEST - 1))]), "<i4")
        for at in range(0, len(codes) - LONGEST + 1, STRETCH):
            yield codes[at : at + STRETCH + LONGEST - 1]


def keys(codes: np.ndarray, at: np.ndarray, length: int) -> list[np.ndarray]:
    """Phrases of ``length`` words at the positions ``at``, as the columns of :data:`KEY`: two words, two words, one word."""
    words = [codes[at + k].astype(np.int64) if k < length else np.zeros(len(at), np.int64) for k in range(LONGEST)]
    return [words[0] << 32 | words[1], words[2] << 32 | words[3], words[4].astype(np.int32)]


def counted(columns: list[np.ndarray], counts: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in (*columns, counts.astype(np.int64))], ["ab", "cd", "e", "n"])


def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of neighbouring known words with their number in each stretch."""
    for codes in stretches(batches):
        first, second = codes[: 1 - LONGEST], codes[1 : len(codes) - LONGEST + 2]
        pairs, counts = np.unique(keys(codes, np.flatnonzero((first > 0) & (second > 0)), 2)[0], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts.astype(np.int64))], ["ab", "n"])


class Trie:
    """Phrases of word codes as a double array.

    A state is a slot.  The slot of a single word is its code; from a state s
    the word c leads to slot base[s] + c, if check there says s.
    """

    def __init__(self, phrases: np.ndarray):
        """``phrases`` has one row each, filled up with zeros; all beginnings of two words and more are among them."""
        self.top = int(phrases.max(initial=0))
        self.base, self.check = np.zeros(self.top + 1, np.int32), np.full(self.top + 1, -1, np.int32)
        self.phrases, self.slot = phrases, np.zeros(len(phrases), np.int64)
        lengths, slots = (phrases > 0).sum(axis=1), {}
        for length in range(2, LONGEST + 1):
            rows = np.flatnonzero(lengths == length)
            before = phrases[rows, 0] if length == 2 else [slots[p.tobytes()] for p in phrases[rows, : length - 1]]
            self.place(rows, np.array(before, np.int64), phrases[rows, length - 1].astype(np.int64))
            slots = {p.tobytes(): s for p, s in zip(phrases[rows, :length], self.slot[rows].tolist(), strict=True)}
        self.row = np.zeros(len(self.check), np.int32)
        self.row[self.slot] = np.arange(len(phrases))

    def grow(self, size: int) -> None:
        """Makes room for ``size`` slots at least."""
        if size > len(self.base):
            self.base = np.append(self.base, np.zeros(size, np.int32))
            self.check = np.append(self.check, np.full(size, -1, np.int32))

    def settle(self, rows: np.ndarray, parents: np.ndarray, words: np.ndarray, slots: np.ndarray) -> None:
        self.base[parents], self.check[slots], self.slot[rows] = slots - words, parents, slots

    def place(self, rows: np.ndarray, parents: np.ndarray, words: np.ndarray) -> None:
        """Finds slots for phrases that lengthen the states ``parents`` by one word.

        All words that may follow one state move into the first gaps that fit
        them together, large families first; single ones take what is free.
        """
        order = np.argsort(parents, kind="stable")
        families = np.split(order, np.flatnonzero(np.diff(parents[order])) + 1) if len(order) else []
        start, kind = self.top + 1, 0
        for family in sorted((f for f in families if len(f) > 1), key=len, reverse=True):
            if len(family).bit_length() != kind:  # smaller families look for gaps from the beginning
                start, kind = self.top + 1, len(family).bit_length()
            spread, at_once = words[family] - words[family].min(), 4096 // len(family) + 1
            while True:
                self.grow(start + at_once + self.top)
                free = (self.check[(start + np.arange(at_once))[:, None] + spread] < 0).all(axis=1)
                start += int(free.argmax()) if free.any() else at_once
                if free.any():
                    break
            self.settle(rows[family], parents[family], words[family], start + spread)
        single = np.array([f[0] for f in families if len(f) == 1], np.int64)
        self.grow(self.top + 1 + int((self.check >= 0).sum()) + len(single))
        free = self.top + 1 + np.flatnonzero(self.check[self.top + 1 :] < 0)[: len(single)]
        self.settle(rows[single], parents[single], words[single], free)

    def walk(self, codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For phrases of two words, three words and so on: where they begin, and the states they reach."""
        at = np.flatnonzero((codes[: 1 - LONGEST] > 0) & (codes[: 1 - LONGEST] <= self.top))
        state = codes[at]
        for step in range(1, LONGEST):
            after = self.base[state].astype(np.int64) + codes[at + step]
            after[(after < 0) | (after >= len(self.check))] = 0
            reached = self.check[after] == state
            at, state = at[reached], after[reached]
            yield at, state


def portion_of(ab: np.ndarray, portions: int) -> np.ndarray:
    """The trie that holds the phrases which begin with these two words."""
    return ((ab >> 32) * 31 + (ab & 0xFFFFFFFF)) % portions


def lengthen_with(shared, length: int, portion: int, portions: int):
    """Counts phrases of ``length`` words whose first and last words but one are frequent phrases.

    The trie holds the phrases of its portion; those of others count as frequent.
    """

    def lengthen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for codes in stretches(batches):
            padded = np.append(codes, np.zeros(LONGEST - 1, "<i4"))
            own = np.zeros(len(codes), bool)
            own[next(islice(shared.value.walk(padded), length - 3, None))[0]] = True
            other = portion_of(keys(padded, np.arange(len(codes)), 2)[0], portions) != portion
            last = padded[length - 2 : len(codes) + length - 2] > 0
            at = np.flatnonzero(own[: 1 - LONGEST] & ((own | other & last)[1 : len(codes) - LONGEST + 2]))
            yield counted(keys(codes, at, length), np.ones(len(at)))

    return lengthen


def lengthened(length: int):
    """The job that finds phrases of ``length`` words."""

    def job(coded: DataFrame, shared, portion: int, portions: int) -> DataFrame:
        found = coded.mapInArrow(lengthen_with(shared, length, portion, portions), f"{KEY}, n long")
        return found.groupBy("ab", "cd", "e").agg(F.sum("n").alias("n"))

    return job


def exactly_counted(coded: DataFrame, shared, portion: int, portions: int) -> DataFrame:
    """The job that counts the phrases of a trie: each task its own texts, then block by block of states."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(-(-len(shared.value.check) // BLOCK) * BLOCK, np.int64)
        for codes in stretches(batches):
            for _, state in shared.value.walk(codes):
                found += np.bincount(state, minlength=len(found))
        blocks = found.reshape(-1, BLOCK)
        used = np.flatnonzero(blocks.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array([blocks[k].tobytes() for k in used], pa.binary())], ["block", "counts"])

    def add_up(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BLOCK, np.int64)
        for batch in batches:
            for counts in batch.column("counts").to_pylist():
                total += np.frombuffer(counts, np.int64)
        states = np.flatnonzero(total)
        phrases = shared.value.phrases[shared.value.row[key[0].as_py() * BLOCK + states]]
        yield counted(keys(phrases.ravel(), np.arange(len(states)) * LONGEST, LONGEST), total[states])

    return coded.mapInArrow(count, "block long, counts binary").groupBy("block").applyInArrow(add_up, f"{KEY}, n long")


def tries(phrases: DataFrame) -> Iterator[tuple[int, int, Trie]]:
    """(portion, portions, trie) of stored phrases, at most about :data:`PHRASES` in a trie."""
    portions = -(-phrases.count() // PHRASES)
    for portion in range(portions):
        pair = F.shiftright("ab", 32) * 31 + F.col("ab").bitwiseAND(0xFFFFFFFF)
        rows = phrases.where(pair % portions == portion).select("ab", "cd", "e").toArrow()
        ab, cd, e = (rows.column(k).to_numpy() for k in range(3))
        words = [ab >> 32, ab & 0xFFFFFFFF, cd >> 32, cd & 0xFFFFFFFF, e]
        yield portion, portions, Trie(np.stack(words, axis=1).astype(np.int32))


def over_tries(coded: DataFrame, phrases: DataFrame, least: int, job) -> DataFrame:
    """Phrases that ``job`` finds often enough with each trie in turn; one trie is broadcast at a time."""
    found = phrases.limit(0)
    for portion, portions, trie in tries(phrases):
        shared = coded.sparkSession.sparkContext.broadcast(trie)
        found = found.union(materialize(job(coded, shared, portion, portions).where(F.col("n") >= least)))
        shared.unpersist()
    return found


def code_texts(texts: DataFrame, words: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Texts as codes, and (code, lang, word) of the stored ``words``, commoner ones first."""
    session, coded = texts.sparkSession, texts.withColumn("codes", F.lit(None).cast("binary"))
    portions = max(1, -(-words.count() // VOCABULARY))
    listed, size = session.createDataFrame([], "code int, lang string, word binary"), 0
    for portion in range(portions):
        own = words.where(F.pmod(F.xxhash64("lang", "word"), F.lit(portions)) == portion)
        rows = sorted(((r.lang, bytes(r.word), r.n) for r in own.collect()), key=lambda r: (-r[2], r))
        codes: dict[str, dict[bytes, int]] = defaultdict(dict)
        for size, (lang, word, _) in enumerate(rows, size + 1):
            codes[lang][word] = size
        if rows:
            columns = pa.table({"code": pa.array(range(size - len(rows) + 1, size + 1), pa.int32()), "lang": [r[0] for r in rows], "word": [r[1] for r in rows]})
            listed = listed.union(materialize(session.createDataFrame(columns)))
        shared = session.sparkContext.broadcast(dict(codes))
        coded = materialize(coded.mapInArrow(encode_with(shared, portion == portions - 1), "lang string, text binary, codes binary"))
        shared.unpersist()
    return coded.select("codes"), listed


def spelt(phrases: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """(lang, words, a) of coded phrases."""
    low = lambda pair: F.col(pair).bitwiseAND(0xFFFFFFFF)
    codes = F.array(*[c.cast("int") for c in (F.shiftright("ab", 32), low("ab"), F.shiftright("cd", 32), low("cd"), F.col("e"))])
    each = phrases.select("ab", "cd", "e", "n", F.posexplode(codes).alias("at", "code")).where("code > 0")
    words = F.sort_array(F.collect_list(F.struct("at", F.col("word").cast("string").alias("word"))))
    return each.join(vocabulary, "code").groupBy("ab", "cd", "e", "lang").agg(words["word"].alias("words"), F.first("n").alias("a")).select("lang", "words", "a")


def joined(words: Column) -> Column:
    return F.array_join(words, " ")


def collocations(docs: DataFrame, least: int = 100, top: int = 2000, text: str = "text", lang: str = "lang") -> DataFrame:
    """The ``top`` phrases of each language: (lang, rank, phrase, a, l, r, n, score).

    Phrases have two to five words, ``a`` occurrences (``least`` or more) and
    cross no punctuation mark or line end.  ``n`` counts the words of the
    language.  Cut in two, the parts occur ``l`` and ``r`` times, and the score
    is 1000 * a * n / (l * r), rounded down; of all cuts the lowest score
    counts.  Phrases that only occur inside a longer one are left out.  Ties go
    to the commoner phrase, then to the first by its bytes.

    Null and empty texts have no words; a null language is ``und``.  Repeated
    rows count each time.
    """
    texts = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.col(text).cast("binary").alias("text")).where(F.octet_length("text") > 0)
    counts = texts.mapInArrow(count_words, "lang string, word binary, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    counts = materialize(counts)
    words = materialize(counts.where(F.col("n") >= least))
    coded, vocabulary = code_texts(texts, words)

    pairs = coded.mapInArrow(count_pairs, "ab long, n long").groupBy("ab").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    candidates = materialize(pairs.select("ab", F.lit(0).cast("long").alias("cd"), F.lit(0).alias("e"), "n"))
    for length in range(3, LONGEST + 1):
        candidates = candidates.union(over_tries(coded, candidates, least, lengthened(length)))
    phrases = materialize(spelt(over_tries(coded, candidates, least, exactly_counted), vocabulary))
    return ranked(phrases, words, counts.groupBy("lang").agg(F.sum("n").alias("total")), top)


def ranked(phrases: DataFrame, words: DataFrame, totals: DataFrame, top: int) -> DataFrame:
    """The best phrases by their worst cut.  ``totals`` has one row for each language."""
    known = phrases.select("lang", joined(F.col("words")).alias("part"), F.col("a").alias("f"))
    known = known.union(words.select("lang", F.col("word").cast("string"), "n"))
    size = F.size("words")
    cuts = phrases.select("lang", "words", "a", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.withColumns({"left": joined(F.slice("words", F.lit(1), F.col("k"))), "right": joined(F.slice("words", F.col("k") + 1, size - F.col("k")))})
    cuts = cuts.join(known.select("lang", F.col("part").alias("left"), F.col("f").alias("l")), ["lang", "left"])
    cuts = cuts.join(known.select("lang", F.col("part").alias("right"), F.col("f").alias("r")), ["lang", "right"])
    cuts = cuts.join(F.broadcast(totals), "lang")
    # Products outgrow 64 bits; decimals of whole numbers are exact.
    score = F.expr("(cast(1000 * a as decimal(19,0)) * cast(total as decimal(18,0))) div (cast(l as decimal(19,0)) * cast(r as decimal(18,0)))")
    scored = cuts.groupBy("lang", joined(F.col("words")).alias("phrase"), "a", "total").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    # Whatever holds a phrase and is as common also holds one that is a word longer and as common.
    inner = F.explode(F.array(joined(F.slice("words", F.lit(1), size - 1)), joined(F.slice("words", F.lit(2), size - 1))))
    around = phrases.where(size > 2).select("lang", inner.alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("most"))
    scored = scored.join(around, ["lang", "phrase"], "left").where("most is null or most < a")

    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return best.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", F.col("total").alias("n"), F.col("cut.score").cast("long").alias("score"))
