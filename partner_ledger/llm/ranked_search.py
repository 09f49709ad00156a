"""The documents that match each query best, found without random access to any document's score.

Every task turns its documents into lists, one for each term that the queries use, with the strongest matches first. The
lists are read in step from their beginnings (Fagin et al., 2003, "Optimal aggregation algorithms for middleware"). What
has been read of a document is the lower end of its score. What the last entries read still allow it in the lists where
it wasn't met yet gives the upper end. Reading goes on until every document that can be among the best has one exact
score. A task's best documents so far spare it reading on for worse ones; all tasks' best are merged at the end.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from partner_ledger.llm.texts import encoded, narrowed

# Letters, digits and everything outside ASCII belong to terms; A-Z count as a-z.
FOLD = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()
SEPARATOR = re.compile(rb"[^0-9A-Za-z\x80-\xff]")
PIECE_BYTES = 1 << 20
BLOCK_TERMS = 1_000_000
BLOCK_MATCHES = 2_000_000
FIRST_READ = 256
MERGE_PARTS = 256
UNIT = 1_000_000_000


def term_counts(text: bytes) -> Counter:
    """How often each term occurs in the whole text, which is split piece by piece."""
    counts, begin = Counter(), 0
    while begin < len(text):
        cut = SEPARATOR.search(text, begin + PIECE_BYTES)
        end = cut.start() if cut else len(text)
        counts.update(text[begin:end].translate(FOLD).split())
        begin = end
    return counts


@dataclass
class Queries:
    """Queries with their ids and term numbers, and how often each one repeats each of its terms."""

    ids: list
    terms: dict[bytes, int]
    wanted: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, rows: list[tuple[object, Counter]]) -> Queries:
        terms = {term: number for number, term in enumerate(sorted({term for _, counts in rows for term in counts}))}
        return cls([item for item, _ in rows], terms, [
            (np.array([terms[term] for term in counts], np.int64), np.array([*counts.values()], np.int64))
            for _, counts in rows])


def query_blocks(items: DataFrame) -> Iterator[Queries]:
    """The queries in blocks of about ``BLOCK_TERMS`` terms, so that no task holds more than one block of them."""
    rows, size = [], 0
    for item, text in items.toLocalIterator():
        rows.append((item, term_counts((text or "").encode())))
        size += len(rows[-1][1])
        if size >= BLOCK_TERMS:
            yield Queries.of(rows)
            rows, size = [], 0
    yield Queries.of(rows)


def matches(texts: list[bytes], terms: dict[bytes, int]) -> tuple[np.ndarray, ...]:
    """The number of terms of each text; then text, term and count of each query term that a text holds."""
    lengths, sizes, found, times = [], [], [], []
    for text in texts:
        counts = term_counts(text)
        held = counts.keys() & terms.keys()
        lengths.append(counts.total())
        sizes.append(len(held))
        found += [terms[term] for term in held]
        times += [counts[term] for term in held]
    return (np.array(lengths, np.int64), np.repeat(np.arange(len(texts)), sizes), np.array(found, np.int64),
            np.array(times, np.int64))


@dataclass
class Statistics:
    """Documents with a term, all their terms, and for each query term the documents that hold it."""

    documents: int
    length: int
    held: np.ndarray

    def weights(self) -> np.ndarray:
        return np.array([math.floor(1000 * math.log((2 * self.documents + 2) / (2 * int(held) + 1)))
                         for held in self.held], np.int64)

    def strengths(self, times: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """What a term that occurs so often adds to the score of a text with so many terms, before its weight."""
        damping = 75 + 25 * lengths * self.documents // max(self.length, 1)
        return UNIT * times // (1000 * times + 12 * damping)


def statistics(rows: DataFrame, terms: dict[bytes, int]) -> Statistics:
    """Counts over all documents. Each task adds up its own; the driver gets one number for each query term."""
    shared, size = rows.sparkSession.sparkContext.broadcast(terms), len(terms)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(size + 2, np.int64)
        for batch in batches:
            lengths, _, found, _ = matches(encoded(batch["text"]), shared.value)
            totals += np.bincount(found, minlength=size + 2)
            totals[size:] += np.count_nonzero(lengths), lengths.sum()
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], ["term", "n"])

    totals = np.zeros(size + 2, np.int64)
    for term, n in rows.mapInArrow(counted, "term long, n long").groupBy("term").agg(F.sum("n")).collect():
        totals[term] = n
    return Statistics(int(totals[size]), int(totals[size + 1]), totals[:size])


def best_matches(lists: list[tuple[np.ndarray, np.ndarray, int]], size: int, top: int,
                 floor: int) -> tuple[np.ndarray, np.ndarray]:
    """Every text that can be among the ``top`` best and reaches ``floor``, ties included, with its exact score.

    Each list holds texts (numbers below ``size``), their strengths in falling order, and the weight of a strength.
    """
    low, done, depth = np.zeros(size, np.int64), 0, FIRST_READ
    while True:
        room, unmet = np.zeros(size, np.int64), 0
        for texts, strengths, weight in lists:
            low[texts[done:depth]] += strengths[done:depth] * weight
            if depth < len(texts):
                last = strengths[depth - 1] * weight
                room[texts[:depth]] -= last
                unmet += last
        room += unmet
        reach = max(floor, 1, int(np.partition(low, -top)[-top]) if size >= top else 1)
        able = np.flatnonzero(low + room >= reach)
        if not room[able].any():
            return able, low[able]
        done, depth = depth, depth * 4


class Best:
    """The best documents of each query among those that one task has met so far."""

    def __init__(self, queries: Queries, counts: Statistics, top: int):
        self.queries, self.counts, self.top, self.weights = queries, counts, top, counts.weights()
        self.found = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries.ids]

    def add(self, ids: np.ndarray, lengths: np.ndarray, texts: np.ndarray, terms: np.ndarray, times: np.ndarray) -> None:
        """Take in documents with these ids and lengths, and the terms that they hold."""
        strengths = self.counts.strengths(times, lengths[texts])
        order = np.lexsort((-strengths, terms))
        texts, strengths = texts[order], strengths[order]
        starts = np.searchsorted(terms[order], np.arange(len(self.weights) + 1))
        for query, (numbers, repeats) in enumerate(self.queries.wanted):
            lists = [(texts[starts[term]:starts[term + 1]], strengths[starts[term]:starts[term + 1]], weight)
                     for term, weight in zip(numbers, repeats * self.weights[numbers], strict=True)
                     if weight and starts[term] < starts[term + 1]]
            old_ids, old_scores = self.found[query]
            able, scores = best_matches(lists, len(ids), self.top, old_scores[-1] if len(old_ids) == self.top else 0)
            all_ids, scores = np.concatenate([old_ids, ids[able]]), np.concatenate([old_scores, scores])
            first = np.lexsort((all_ids, -scores))[:self.top]
            self.found[query] = all_ids[first], scores[first]


def ranked(rows: DataFrame, queries: Queries, top: int, item_type) -> DataFrame:
    """The ``top`` best documents for each query of one block."""
    shared = rows.sparkSession.sparkContext.broadcast((queries, statistics(rows, queries.terms)))
    arrow_type = to_arrow_type(item_type)

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, counts = shared.value
        best, parts, texts, size = Best(asked, counts, top), [], 0, 0
        for batch in batches:
            batch = batch.filter(batch["doc_id"].is_valid())
            lengths, text, term, times = matches(encoded(batch["text"]), asked.terms)
            parts.append((batch["doc_id"].to_numpy(), lengths, text + texts, term, times))
            texts, size = texts + len(lengths), size + len(term)
            if size >= BLOCK_MATCHES:
                best.add(*map(np.concatenate, zip(*parts, strict=True)))
                parts, texts, size = [], 0, 0
        if parts:
            best.add(*map(np.concatenate, zip(*parts, strict=True)))
        for query, (ids, scores) in enumerate(best.found):
            yield pa.RecordBatch.from_arrays(
                [pa.array([query] * len(ids), pa.int64()), pa.array([asked.ids[query]] * len(ids), arrow_type),
                 pa.array(ids, pa.int64()), pa.array(scores, pa.int64())], ["query", "item_id", "doc_id", "score"])

    found = rows.mapInArrow(searched, f"query long, item_id {item_type.simpleString()}, doc_id long, score long")
    order = [F.col("score").desc(), "doc_id"]
    # Tasks grow in number with the documents, so their finds are thinned out in parts before one task ranks a query.
    part = Window.partitionBy("query", F.pmod(F.xxhash64("doc_id"), F.lit(MERGE_PARTS))).orderBy(*order)
    found = found.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= top)
    found = found.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(*order)))
    return found.where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, items: DataFrame, top: int = 20, text: str = "text", doc_id: str = "doc_id",
           item_text: str = "text", item_id: str = "item_id") -> DataFrame:
    """The ``top`` documents that match each item's text best: ``item_id``, ``rank``, ``doc_id``, ``score``.

    Scores add up rare terms more than common ones, repeats less and less, and long documents less; all arithmetic is in
    whole numbers, so it is the same everywhere. Equal scores rank by id. Documents that share no term with an item are
    not returned; null texts have no terms. Repeated rows are ranked one by one. Documents without an id count in the
    statistics but are not returned. Empty ``docs`` or ``items`` give no rows. Items are processed in blocks, each in one
    pass over all documents.
    """
    rows, asked = narrowed(docs, doc_id=doc_id, text=text), narrowed(items, item_id=item_id, text=item_text)
    results = [ranked(rows, queries, top, asked.schema["item_id"].dataType) for queries in query_blocks(asked)]
    return reduce(DataFrame.unionByName, results)
