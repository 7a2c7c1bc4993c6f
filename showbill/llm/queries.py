"""The operators applied to the corpus tables: functions of (spark, data_dir).

``data_dir`` holds ``documents``, ``labels``, ``pages``, ``benchmark`` and
``url_reviews``.  Every query reads its whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showbill.llm import (
    bpe,
    collocations,
    decontamination,
    fill_in_middle,
    html_text,
    licences,
    quality,
    quality_rules,
    secret_scan,
    sharding,
    simhash,
    toxicity,
    url_filter,
)
from showbill.operators.reuse import materialize
from showbill.plans.reviews import labelled_urls


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def vocabulary_file() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each document is good, from its text, its page's metadata, and both."""
    docs = table(spark, data_dir, "documents")
    model = quality.fit_quality(docs, table(spark, data_dir, "labels"))
    scored = docs.select("doc_id", quality.quality(docs, model).alias("q"))
    return scored.select("doc_id", "q.*").withColumn("good", F.col("quality") >= 0.5)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats benchmark items, which ones, and where."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    found = decontamination.benchmark_hits(docs, table(spark, data_dir, "benchmark"))
    hits = decontamination.hit_count(F.col("hit_words"))
    return found.select(
        "doc_id",
        "n_words",
        hits.alias("n_hit"),
        F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"),
        decontamination.contaminated(hits, F.col("n_words")).alias("contaminated"),
        "hit_words",
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of BPE tokens of each document, with hashes of the ids and of the text decoded from them."""
    docs = table(spark, data_dir, "documents")
    return bpe.encode_and_decode(docs, vocabulary_file(), with_ids=False).drop("ids", "decoded")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of each document and the first document of its near-duplicate group."""
    found = simhash.near_duplicates(table(spark, data_dir, "documents"))
    return found.withColumn("fingerprint", simhash.as_hex(F.col("fingerprint")))


def rule_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts that quality rules look at, and the verdict of their weighted votes."""
    columns = "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept quality".split()
    return quality_rules.judged(table(spark, data_dir, "documents")).select(*columns)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to allow or block each page's URL, by rule or by a classifier learnt from moderators' reviews."""
    model = url_filter.fit_url_classifier(labelled_urls(table(spark, data_dir, "url_reviews")))
    return url_filter.judge_urls(table(spark, data_dir, "pages"), model).select("page_id", "url_verdict.*")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of each document; shards have near-equal bytes and copies stay together."""
    text = F.col("text")
    rows = table(spark, data_dir, "documents").select(
        "doc_id",
        sharding.text_size(text).alias("size"),
        F.crc32(F.coalesce(text, F.lit(""))).alias("text_crc32"),
        sharding.text_group(text).alias("group"),
    )
    placed = sharding.assign_shards(materialize(rows))
    grown = F.lit(None).cast("int").alias("grown_shard")
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", grown)


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices that documents hold."""
    return licences.find_licences(table(spark, data_dir, "documents"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document, learnt without the fifth of the documents that is held out."""
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 5 == 0).alias("held_out")
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    model = toxicity.fit_toxicity(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out, toxicity.toxicity(docs, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of each page."""
    pages = html_text.with_main_text(table(spark, data_dir, "pages"))
    return pages.select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))


def text_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in each document: how many of each known form, and where all findings stand."""
    docs = table(spark, data_dir, "documents")
    found = docs.select("doc_id", secret_scan.secrets(docs).alias("found"))
    of_kind = lambda kind: F.filter("found", lambda f: f["kind"] == kind)
    counts = [F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in ("assign", "access", "hex")]
    known = secret_scan.listed(F.filter("found", lambda f: f["kind"] != "random"))
    return found.select("doc_id", *counts, F.sha2(known, 256).alias("base_sha256"), secret_scan.listed(F.col("found")).alias("spans"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language that occur most beyond what their parts suggest."""
    return collocations.collocations(table(spark, data_dir, "documents"))


def rearranged_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each document is cut for fill-in-the-middle training, with hashes of the result and of the text put together again."""
    made = fill_in_middle.fill_in_middle(table(spark, data_dir, "documents"))
    again = fill_in_middle.restored(F.col("output"), F.col("form"))
    hashes = {"output_sha256": F.sha2("output", 256), "restored_sha256": F.sha2(again, 256)}
    return made.withColumns(hashes).drop("output")
