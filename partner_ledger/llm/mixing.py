"""Mixing sources to target weights by Poisson replication.

A source's repetition rate is its target share of all characters over its present share. Each document is repeated a
Poisson-distributed number of times with that rate as its mean. The number is drawn by inverting the distribution at a
hash of the document, so it is the same in every run. All copies are then shuffled globally.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partner_ledger.llm.components import kept

STEP_RATE = 8.0
STEP_TERMS = 48
BROADCAST_SOURCES = 10_000


def uniform(*parts: Column) -> Column:
    """A number from 0 to below 1 that depends only on the parts' values."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / F.lit(float(1 << 53))


def source_rates(docs: DataFrame, weights: dict[str | None, float] | None = None, source: str = "source",
                 text: str = "text") -> DataFrame:
    """``source`` and its mean repetition ``rate``, for a corpus of about the same number of characters as ``docs``.

    ``weights`` gives each source's target weight, 0 for those it doesn't name; by default all sources weigh the same.
    A null source is a source of its own. Sources without any character keep their documents as they are, rate 1.
    """
    sizes = docs.select(F.col(source).alias("source"), F.coalesce(F.length(text), F.lit(0)).alias("chars")).groupBy(
        "source").agg(F.sum("chars").alias("chars"))
    if weights is None:
        weight = F.lit(1.0)
    else:
        weight = F.lit(0.0)
        for name, value in weights.items():
            weight = F.when(F.col("source").eqNullSafe(F.lit(name)), F.lit(float(value))).otherwise(weight)
    sizes = sizes.withColumn("weight", F.when(F.col("chars") > 0, weight).otherwise(0.0))
    whole = sizes.agg(F.sum("chars").alias("all_chars"), F.sum("weight").alias("all_weight"))
    rate = F.when(F.col("chars") == 0, 1.0).otherwise(
        F.try_divide(F.col("weight") * F.col("all_chars"), F.col("all_weight") * F.col("chars")))
    return sizes.crossJoin(whole).select("source", F.coalesce(rate, F.lit(0.0)).alias("rate"))


def poisson_steps(rate: Column) -> Column:
    """``steps`` and ``reached``: the rate is the sum of ``steps`` equal rates of at most ``STEP_RATE``, and
    ``reached[k]`` is the probability of k or fewer repetitions at such a rate, until that can't be told from 1."""
    steps = F.greatest(F.ceil(rate / STEP_RATE), F.lit(1))
    each = rate / steps
    begin = F.struct(F.exp(-each).alias("term"), F.array(F.exp(-each)).alias("reached"))
    reached = F.aggregate(
        F.sequence(F.lit(1), F.lit(STEP_TERMS)), begin,
        lambda done, k: F.struct((done["term"] * each / k).alias("term"), F.concat(
            done["reached"], F.array(F.element_at(done["reached"], -1) + done["term"] * each / k)).alias("reached")),
        lambda done: done["reached"])
    return F.struct(steps.alias("steps"), reached.alias("reached"))


def mix(docs: DataFrame, weights: dict[str | None, float] | None = None, source: str = "source", text: str = "text",
        doc_id: str = "doc_id", seed: int = 0) -> DataFrame:
    """The rows of ``docs``, each repeated or left out so that sources reach their target weights, in random order.

    All columns are kept. Equal rows are repeated equally often. Null texts count as empty; empty ``docs`` give none.
    """
    plans = kept(source_rates(docs, weights, source, text).select(
        F.col("source").alias("source_of_plan"), poisson_steps(F.col("rate")).alias("plan")))
    if plans.count() <= BROADCAST_SOURCES:
        plans = F.broadcast(plans)
    rows = docs.select(F.struct("*").alias("row"), F.col(source).alias("source_of_row"),
                       F.xxhash64(F.lit(seed), doc_id, text).alias("draw"))
    planned = rows.join(plans, rows["source_of_row"].eqNullSafe(plans["source_of_plan"]))

    def drawn(step: Column) -> Column:
        return F.size(F.filter("plan.reached", lambda reached: reached <= uniform(F.col("draw"), step)))

    copies = F.aggregate(F.sequence(F.lit(1), F.col("plan.steps")), F.lit(0), lambda n, step: n + drawn(step))
    repeated = planned.select("row", "draw", F.posexplode(F.array_repeat(F.lit(0), copies)).alias("copy", "unused"))
    placed = repeated.select("row", F.xxhash64(F.lit("place"), "draw", "copy").alias("place"))
    return placed.repartition("place").sortWithinPartitions("place").select("row.*")
