"""From raw documents to a tokenised training corpus.

``STAGES`` names the steps in order. Each is a function of (spark, docs, folder) that returns a DataFrame; ``run``
writes every result as Parquet and reads it back as the next step's ``docs``. Every step takes an empty table, and all
but the last keep the columns of their input, whatever else it holds.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partner_ledger.llm import byte_bpe, language_id, mixing, secrets, simhash
from partner_ledger.llm.components import scratch_folder


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with at least one letter, with ``lang`` as predicted.

    Null texts have none. Where no document has a language to learn from, ``lang`` stays as it is and nothing else goes.
    """
    return language_id.relabel(docs.where(F.col("text").rlike(r"\p{L}")), language_id.fit(docs))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates; rows stored twice are such a group. Null texts count as empty."""
    return simhash.drop_near_duplicates(docs)


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with secrets replaced by their kind. Null texts stay null; repeated rows are treated alike."""
    return secrets.redact(docs)


def evenly_mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or left out so that all sources have equal shares, in random order.

    A null source is one of its own. Repeated rows are repeated equally often.
    """
    return mixing.mix(docs)


def tokenised(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document's ``doc_id``, ``ids`` and ``n_tokens``; all other columns go.

    ``ids`` are little-endian unsigned 32-bit integers. A null text has no tokens; every row is kept.
    """
    return byte_bpe.encode(docs).withColumn("n_tokens", (F.length("ids") / 4).cast("long"))


STAGES = [
    ("language", known_language),
    ("near_duplicates", without_near_duplicates),
    ("secrets", without_secrets),
    ("mix", evenly_mixed),
    ("tokens", tokenised),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents. Each stage's result stays in the session's shared folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = f"{scratch_folder(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
