"""Ready-to-run corpus jobs: each reads tables in a folder and returns one result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from partner_ledger.llm import byte_bpe, infill, language_id, line_dedup, mixing, neighbours, ranked_search, secrets, \
    simhash, spotsigs, suffix_array, suffix_tree, toxicity


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are near-duplicates of each other, chains included?"""
    return simhash.near_duplicates(documents(spark, folder))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """How many tokens has each document, and does decoding give its bytes back?"""
    return byte_bpe.round_trip(documents(spark, folder))


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """In which language is each document, judged by its text alone?"""
    return language_id.held_out_predictions(documents(spark, folder))


def even_mix(spark: SparkSession, folder: str) -> DataFrame:
    """A shuffled corpus of about the same size in which all sources have equal shares."""
    return mixing.mix(documents(spark, folder))


def found_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where do documents hold passwords, keys or tokens?"""
    return secrets.secret_report(documents(spark, folder))


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without long byte strings that also stand elsewhere?"""
    return suffix_array.without_repeated_strings(documents(spark, folder), digest=True)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages that an earlier document has?"""
    return suffix_tree.without_repeated_passages(documents(spark, folder), digest=True)


def edited_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """How much of a document's fingerprint survives an edit, and how much does an unrelated document share?"""
    return spotsigs.edit_report(documents(spark, folder))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely is each document to be labelled toxic, judged by its text alone?"""
    return toxicity.held_out_scores(documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Which ten vectors are nearest to each hundredth one?"""
    vectors = neighbours.usable(spark.read.parquet(f"{folder}/embeddings.parquet"))
    return neighbours.nearest(vectors, vectors.where("vec_id % 100 = 0"))


def gap_texts(spark: SparkSession, folder: str) -> DataFrame:
    """How is each document rearranged to train filling gaps, and can its text be rebuilt?"""
    return infill.infill_report(documents(spark, folder))


def shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without lines that several documents share?"""
    return line_dedup.shared_line_report(documents(spark, folder))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents match each benchmark item best?"""
    return ranked_search.search(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
