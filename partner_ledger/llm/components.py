"""Connected components of a graph that is never held in one place."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partner_ledger.session import checkpoint_dir


def scratch_folder(spark: SparkSession) -> str:
    """The folder for checkpoints that the session names. On a single machine that names none, a new temporary one."""
    folder = checkpoint_dir(spark)
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        folder = tempfile.mkdtemp(prefix="corpus-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def kept(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and read it back from the shared folder, where it survives the loss of executors."""
    scratch_folder(df.sparkSession)
    return df.checkpoint()


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of ``links`` (columns ``a``, ``b`` of one orderable type).

    Returns ``node``, ``component`` for every node that a link names. Rounds of two steps (Kiveris et al., 2014,
    "Connected components in MapReduce and beyond") hang each node's larger neighbours, then its smaller ones, below
    the smallest node around it, until only stars are left; the number of rounds grows with the logarithm of the
    longest chain. Links are aggregated by node before each shuffle, so a node with very many links is no burden.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before = kept(edges), None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        root = large.groupBy("a").agg(F.min("b").alias("root"))
        small = large.join(root, "a").select(F.when(F.col("b") == F.col("root"), F.col("a")).otherwise(F.col("b"))
                                             .alias("a"), F.col("root").alias("b")).distinct()
        edges = kept(small)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())
