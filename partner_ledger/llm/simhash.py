"""SimHash near-duplicates by vantage-point trees.

A document's fingerprint has a bit set where over half of its shingles' hashes have it. Fingerprints that differ in
few bits are linked. To find all links without comparing all pairs, a vantage-point tree splits the fingerprints by
their Hamming distance from chosen points. By the triangle inequality only fingerprints within ``radius`` of a split
can have links across it, so those alone are copied to the other side, and every leaf finds its links by itself.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from partner_ledger.llm.components import connected_components, kept
from partner_ledger.llm.texts import encoded, narrowed

SHINGLE_WORDS = 3
RADIUS = 2
SEED = 42
SHARD_ROWS = 20_000
SAMPLE_ROWS = 100_000
LEAF = 512
READ_BYTES = 1 << 20


def word_runs(text: bytes, overlap: int) -> Iterator[list[bytes]]:
    """A text's words in order, in lists of bounded size; each list begins with the last ``overlap`` of the one before."""
    words: list[bytes] = []
    for start in range(0, len(text), READ_BYTES):
        stretch = text[start:start + READ_BYTES]
        fresh = stretch.split()
        if words and not text[start - 1:start].isspace() and not stretch[:1].isspace():
            fresh[:1] = [words.pop() + fresh[0]]
        words += fresh
        if len(words) > overlap + 1 and start + READ_BYTES < len(text):
            yield words[:-1]
            words = words[-overlap - 1:]
    yield words


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text; zero if it has no words."""
    total, ones = 0, np.zeros(64, np.int64)
    for words in word_runs(text.lower(), shingle_words - 1):
        if not words or total and len(words) < shingle_words:
            continue
        joined = b" ".join(words)
        starts = np.cumsum([0, *map(len, words)]) + np.arange(len(words) + 1)
        width = min(shingle_words, len(words))
        cuts = map(slice, starts[:-width].tolist(), (starts[width:] - 1).tolist())
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(joined.__getitem__, cuts), repeat(SEED)), np.uint64)
        total += len(hashes)
        for some in np.array_split(hashes, len(hashes) // READ_BYTES + 1):
            ones += np.unpackbits(some.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, text: str = "text", doc_id: str = "doc_id",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``print`` (the fingerprint's bits as a long) of every row."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t, shingle_words) for t in encoded(batch["text"])], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(prints.view(np.int64))], ["doc_id", "print"])

    rows = narrowed(docs, doc_id=doc_id, text=text)
    return rows.mapInArrow(hashed, T.StructType([rows.schema["doc_id"], T.StructField("print", T.LongType())]))


@dataclass
class Split:
    """A node of the tree: nearer fingerprints (distance ``reach`` at most) go left, the others right."""

    point: np.uint64
    reach: int
    left: Split | int
    right: Split | int


def _halves(prints: np.ndarray, point: np.uint64, reach: int, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Who goes left, and who goes right; those just inside the split go both ways."""
    away = np.bitwise_count(prints ^ point)
    return away <= reach, away > reach - radius


def _best_split(prints: np.ndarray, radius: int) -> tuple[np.uint64, int] | None:
    """Of a few points, the one whose median split copies least; None if no split makes both sides clearly smaller."""
    best, least = None, 0.9 * len(prints)
    for point in prints[::max(1, len(prints) // 8)][:8]:
        reach = int(np.median(np.bitwise_count(prints[::max(1, len(prints) // 4096)] ^ point)))
        for at in (reach - 1, reach):
            larger = max(side.sum() for side in _halves(prints, point, at, radius))
            if larger < least:
                best, least = (point, at), larger
    return best


def plan_shards(sample: np.ndarray, shards: int, radius: int) -> Split | int:
    """The upper part of the tree, fitted to a sample, with about ``shards`` numbered leaves."""
    count = 0

    def grow(prints: np.ndarray, wanted: int) -> Split | int:
        nonlocal count
        split = _best_split(prints, radius) if wanted > 1 and len(prints) >= 32 else None
        if split is None:
            count += 1
            return count - 1
        left, right = _halves(prints, *split, radius)
        return Split(*split, grow(prints[left], wanted // 2), grow(prints[right], wanted - wanted // 2))

    return grow(sample, shards)


def route(prints: np.ndarray, node: Split | int, radius: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each leaf's number with the fingerprints that belong or are copied there."""
    if isinstance(node, int):
        yield node, prints
    elif len(prints):
        left, right = _halves(prints, node.point, node.reach, radius)
        yield from route(prints[left], node.left, radius)
        yield from route(prints[right], node.right, radius)


def _stars(prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same fingerprints as all pairs within ``radius`` do: each to the first of its group."""
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= radius
    linked = np.flatnonzero(near.sum(axis=1) > 1)
    near, group = near[np.ix_(linked, linked)], np.arange(len(linked))
    while len(linked):
        lower = np.where(near, group, len(linked)).min(axis=1)
        lower = lower[lower]
        if (lower == group).all():
            break
        group = lower
    ends = np.flatnonzero(group != np.arange(len(group)))
    return prints[linked[ends]], prints[linked[group[ends]]]


def local_links(prints: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links among distinct fingerprints that fit in memory, by the same tree down to leaves that are compared whole."""
    split = _best_split(prints, radius) if len(prints) > LEAF else None
    if split is not None:
        for side in _halves(prints, *split, radius):
            yield from local_links(prints[side], radius)
    elif len(prints) <= LEAF:
        yield _stars(prints, radius)
    else:
        blocks = np.array_split(prints, math.ceil(2 * len(prints) / LEAF))
        for i, block in enumerate(blocks):
            for other in blocks[i + 1:]:
                yield _stars(np.concatenate([block, other]), radius)


def links(prints: DataFrame, radius: int = RADIUS, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints (distinct, column ``print``) within ``radius`` bits.

    The tree's upper part is fitted to about ``SAMPLE_ROWS`` fingerprints; all of them are then searched.
    """
    rows = prints.count()
    every = max(1, rows // SAMPLE_ROWS)
    drawn = prints.where(F.pmod(F.xxhash64("print"), F.lit(every)) == 0).select("print").collect()
    sample = np.sort(np.array([row[0] for row in drawn], np.int64)).view(np.uint64)
    tree = plan_shards(np.random.default_rng(SEED).permutation(sample), math.ceil(rows / shard_rows), radius)

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, some in route(batch["print"].to_numpy().view(np.uint64), tree, radius):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(some), shard)), pa.array(some.view(np.int64))], ["shard", "print"])

    def linked(shard: pa.Table) -> pa.Table:
        found = [*local_links(shard["print"].to_numpy().view(np.uint64), radius)]
        a, b = (np.concatenate(side) if side else np.empty(0, np.uint64) for side in zip(*found, strict=True))
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    return prints.select("print").mapInArrow(dealt, "shard long, print long").groupBy("shard").applyInArrow(
        linked, "a long, b long")


def near_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", shingle_words: int = SHINGLE_WORDS,
                    radius: int = RADIUS, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``fingerprint`` (hexadecimal) and ``component_id``.

    ``component_id`` is the smallest doc_id among all documents that a chain of links reaches. Null and empty texts have
    fingerprint zero and are linked like any other; rows with equal texts always share a component. A component whose
    ids are all null has a null id.
    """
    prints = kept(fingerprints(docs, text, doc_id, shingle_words))
    distinct = kept(prints.groupBy("print").agg(F.min("doc_id").alias("first_id")))
    groups = connected_components(links(distinct, radius, shard_rows))
    grouped = distinct.join(groups, distinct["print"] == groups["node"], "left").select(
        "print", "first_id", F.coalesce("component", "print").alias("component"))
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(smallest, "component").select("print", "component_id")
    return prints.join(named, "print").select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` without near-duplicates: of each component, one row with the smallest doc_id stays.

    Where several rows have that id, the one whose text has the smallest hash stays.
    """
    row_key, same = "print_of_row", "id_of_row"
    keyed = docs.select(F.struct("*").alias("row"), F.col(doc_id).alias(same), F.xxhash64(text).alias(row_key))
    groups = near_duplicates(keyed.select(F.struct(same, row_key).alias("doc_id"), F.col(f"row.{text}").alias("text")))
    chosen = groups.select(F.col("component_id.*")).distinct()
    joined = keyed.join(chosen, keyed[same].eqNullSafe(chosen[same]) & (keyed[row_key] == chosen[row_key]), "left_semi")
    return joined.dropDuplicates([same, row_key]).select("row.*")
