"""SimHash near-duplicates with covering locality-sensitive hashing.

Every text gets a 64-bit fingerprint of its word shingles.  Fingerprints that
differ in at most ``RADIUS`` bits belong together.  To find them all without
comparing everything, each fingerprint is filed under a few bit masks built so
that any two within the radius agree on all bits of at least one mask.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from showbill.operators.components import components
from showbill.operators.reuse import materialize

BITS = 64
#: Two fingerprints link when they differ in this many bits at most.
RADIUS = 2
SHINGLE_WORDS = 3
SEED = 42


def covering_masks(radius: int = RADIUS, bits: int = BITS) -> list[int]:
    """2^(radius+1) - 1 masks such that any ``radius`` bit positions lie outside at least one of them.

    Each position gets a non-zero vector of radius+1 bits, and the mask of a
    vector v holds the positions whose vector has an odd inner product with
    v.  For any ``radius`` positions some v is orthogonal to all their vectors.
    """
    vectors = range(1, 2 ** (radius + 1))
    code = [vectors[i % len(vectors)] for i in range(bits)]
    return [sum(1 << i for i in range(bits) if (code[i] & v).bit_count() % 2) for v in vectors]


def signed(number: int) -> int:
    """The 64-bit pattern of ``number`` as a signed long."""
    return number - (1 << 64) if number >= 1 << 63 else number


def fingerprint(text: bytes | None) -> int:
    """Signed SimHash of a UTF-8 text: a bit is 1 if over half of the shingle hashes have it.

    A-Z count as a-z and words end at ASCII white space.  Fewer words than a
    shingle make one shingle; a text without words has fingerprint 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    last = ends[SHINGLE_WORDS - 1 :].tolist() or [len(joined)]
    first = [0, *(ends + 1).tolist()][: len(last)]
    hashes = np.fromiter((xxh64_intdigest(joined[a:b], SEED) for a, b in zip(first, last, strict=True)), np.uint64, len(last))
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 65_536):
        some = hashes[at : at + 65_536].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(some, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """(doc_id, fingerprint as a signed long) of every row."""

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t) for t in batch.column(1).cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], ["doc_id", "fingerprint"])

    return docs.select(F.col(key).cast("long"), text).mapInArrow(prints, "doc_id long, fingerprint long")


def near_links(prints: DataFrame) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within :data:`RADIUS` = 2 bits of each other.

    ``prints`` has one row per fingerprint with its ``first`` document.  In
    every mask's table only fingerprints with company go on.  There, two lie
    within 2 bits exactly if one point is at most 1 bit from both, so each one
    is listed at itself and at every point one of the unmasked bits away.  At
    most 65 fingerprints can meet at a point, however large a group of near
    copies is, and all who meet are linked to the first of them.
    """
    masks = covering_masks()
    tables = F.explode(F.array(*[F.struct(F.lit(k).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(signed(m))).alias("bits")) for k, m in enumerate(masks)]))
    filed = prints.select("first", "fingerprint", tables.alias("t")).select("first", "fingerprint", "t.mask", "t.bits")
    company = filed.groupBy("mask", "bits").agg(F.min("first").alias("low"), F.max("first").alias("high")).where("low < high")
    free = F.array(*[F.array(*[F.lit(signed(1 << i)) for i in range(BITS) if not m >> i & 1]) for m in masks])
    met = filed.join(company.select("mask", "bits"), ["mask", "bits"])
    flips = F.explode(F.concat(F.array(F.lit(0).cast("long")), F.get(free, F.col("mask"))))
    points = met.select("first", "fingerprint", flips.alias("flip")).select("first", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("point"))
    meetings = points.groupBy("point").agg(F.collect_set("first").alias("who")).where(F.size("who") > 1)
    return meetings.select(F.array_min("who").alias("a"), F.explode("who").alias("b")).where("a != b").distinct()


def near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row of ``docs``.

    ``component_id`` is the smallest doc_id that a document reaches over links
    between near fingerprints, itself included.  Texts without words, null
    ones too, share fingerprint 0 and link like any other.
    """
    rows = materialize(fingerprints(docs, text, key))
    prints = materialize(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    groups = components(near_links(prints), materialize).withColumnRenamed("node", "first")
    named = prints.join(groups, "first", "left").select("fingerprint", F.coalesce("component", "first").alias("component_id"))
    return rows.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def as_hex(fingerprint: Column) -> Column:
    """16 lower-case hex digits of a signed long."""
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))


def one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each near-duplicate group.

    Rows are told apart by all their columns, so a missing doc_id or one that
    different texts share loses nothing.  Of equal rows one stays.
    """
    row = F.xxhash64(*docs.columns, *[F.col(c).isNull() for c in docs.columns])
    rows = docs.withColumn("_row", row)
    first = near_duplicates(rows, key="_row").where("doc_id = component_id").select(F.col("doc_id").alias("_row")).distinct()
    return rows.join(first, "_row", "left_semi").dropDuplicates(["_row"]).drop("_row")
