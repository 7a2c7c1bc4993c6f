"""Training corpus from raw documents: toxic, poor, repeated and benchmark texts go, the rest is tokenised.

Run it with ``run(spark, data_dir)``, or stage by stage over stored tables.
Each stage is a function of (spark, docs, data_dir) and keeps the columns of
its input; the last returns tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from showbill.llm import bpe, decontamination, quality, simhash, toxicity
from showbill.llm.queries import table, vocabulary_file
from showbill.operators.reuse import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose toxicity is below one half."""
    model = toxicity.fit_toxicity(docs, table(spark, data_dir, "labels"))
    return docs.where(toxicity.toxicity(docs, model) < 0.5)


def drop_poor(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are more likely good than poor."""
    model = quality.fit_quality(docs, table(spark, data_dir, "labels"))
    return docs.where(quality.quality(docs, model)["quality"] >= 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.one_of_each(docs)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that do not consist of benchmark passages to a twentieth or more."""
    return decontamination.uncontaminated(docs, table(spark, data_dir, "benchmark"))


def tokenise(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, with the text decoded from them."""
    return bpe.encode_and_decode(docs, vocabulary_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_texts),
    ("tokens", tokenise),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``."""
    docs = table(spark, data_dir, "documents")
    for k, (_, stage) in enumerate(STAGES):
        # A stage reads its input several times, so what the one before it kept is stored.
        docs = stage(spark, materialize(docs) if k else docs, data_dir)
    return docs
