"""Windows of consecutive tokens that occur more than once in a corpus, found without comparing every window.

All windows of a text that share their smallest hashed gram form a run. Equal windows have the same smallest gram
wherever they stand, so only runs with that gram (their seed) in common can hold equal windows; a text has far fewer runs
than windows. Runs are sorted by seed and by a hash of all they cover. Runs that cover the same tokens repeat as a whole;
runs that only share a seed are compared window by window. Hashes of 64 bits are always compared in pairs.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from partner_ledger.llm.components import kept
from partner_ledger.llm.texts import encoded, narrowed

BASE = np.uint64(0x9E3779B97F4A7C15)
SEGMENT = 1 << 19
BUCKET_ROWS = 8_000
CROWDED = 40_000
RUN = "key long, id long, seed long, whole long, first long, last long, looped long"

_inverse = np.uint64(pow(int(BASE), -1, 1 << 64))
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mixed(hashes: np.ndarray) -> np.ndarray:
    """The same hashes with every bit depending on all others."""
    hashes = (hashes ^ hashes >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ hashes >> np.uint64(32)


def prefix_sums(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums of codes times powers of a base, and the inverse powers: stretches of codes get their hashes from them."""
    if len(_powers[0]) <= len(codes):
        for i, base in enumerate((BASE, _inverse)):
            steps = np.full(2 * len(codes) + 1, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * _powers[0][:len(codes)], out=sums[1:])
    return sums, _powers[1]


def stretch_hashes(codes: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all stretches of ``length`` codes."""
    sums, inverse = prefix_sums(codes)
    count = max(0, len(codes) - length + 1)
    return mixed((sums[length:length + count] - sums[:count]) * inverse[:count])


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values."""
    count, done = len(values) - width + 1, 1
    while 2 * done <= width:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    return np.minimum(values[:count], values[width - done:width - done + count])


def returning(grams: np.ndarray, least: np.ndarray, width: int) -> np.ndarray:
    """Values that are the least of a window and come again so soon that a run may hold equal windows."""
    reach = np.concatenate([np.zeros(width - 1, np.uint64), least, np.zeros(width - 1, np.uint64)])
    at = np.flatnonzero(~sliding_least(~reach, width) == grams)
    order = np.lexsort((at, grams[at]))
    value, at = grams[at][order], at[order]
    return value[1:][(value[1:] == value[:-1]) & (at[1:] - at[:-1] < 2 * width)]


def runs(codes: np.ndarray, window: int, gram: int, loops: bool) -> Iterator[np.ndarray]:
    """Arrays of five rows: seed, hash of the covered codes, first and last window start of every run, and with
    ``loops`` whether it may hold equal windows itself (else 0)."""
    width = window - gram + 1
    for at in range(0, len(codes) - window + 1, SEGMENT):
        some = codes[at:at + SEGMENT + window - 1]
        grams = stretch_hashes(some, gram)
        least = sliding_least(grams, width)
        first = np.concatenate([[0], np.flatnonzero(least[1:] != least[:-1]) + 1])
        parts = -(-np.diff(first, append=len(least)) // width)  # where a gram keeps returning, runs are cut
        within = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        first = np.repeat(first, parts) + within * width
        last = np.append(first[1:], len(least)) - 1
        sums, inverse = prefix_sums(some)
        whole = mixed((sums[last + window] - sums[first]) * inverse[first] + (last - first).astype(np.uint64))
        looped = np.isin(least[first], returning(grams, least, width)) if loops else np.zeros(len(first), bool)
        yield np.stack([least[first].view(np.int64), whole.view(np.int64), first + at, last + at, looped])


@dataclass(frozen=True)
class Search:
    """What repeats: windows of ``window`` tokens. ``codes`` turns a text into one number a token, ``cut`` takes the bytes
    of some tokens from it. With ``earlier``, only windows that also occur under a smaller id count as repeats.
    ``compare`` gets codes, window starts and their ids, and tells which of these windows repeat."""

    window: int
    gram: int
    earlier: bool
    codes: Callable[[bytes], np.ndarray]
    cut: Callable[[bytes, np.ndarray, np.ndarray], list[bytes]]
    compare: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def _text_runs(texts: DataFrame, search: Search) -> DataFrame:
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, ids = batch["key"].to_numpy(), batch["id"].to_numpy(zero_copy_only=False)
            parts, owners, size = [], [], 0
            for row, text in enumerate(encoded(batch["text"])):
                for part in runs(search.codes(text), search.window, search.gram, not search.earlier):
                    parts.append(part)
                    owners.append(np.full(part.shape[1], row))
                    size += part.shape[1]
                if parts and (size >= SEGMENT or row + 1 == len(batch)):
                    yield _run_batch(keys, ids, np.concatenate(owners), np.concatenate(parts, axis=1))
                    parts, owners, size = [], [], 0
            if parts:
                yield _run_batch(keys, ids, np.concatenate(owners), np.concatenate(parts, axis=1))

    return texts.mapInArrow(found, RUN)


def _run_batch(keys: np.ndarray, ids: np.ndarray, owners: np.ndarray, parts: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x) for x in (keys[owners], ids[owners], *parts)],
                                      ["key", "id", "seed", "whole", "first", "last", "looped"])


def _judged(sorted_runs: DataFrame, earlier: bool) -> DataFrame:
    """Sorted runs that repeat as a whole (``repeats``), and those to be compared window by window (``open``).

    Neighbours are compared within each batch. What lies beyond a batch's ends isn't known, so the runs there stay open,
    which costs a comparison but no repeat.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            seed, whole, ids = (batch[name].to_numpy() for name in ("seed", "whole", "id"))
            other_seed = seed[1:] != seed[:-1]
            first = np.flatnonzero(np.concatenate([[True], other_seed | (whole[1:] != whole[:-1])]))
            sizes = np.diff(first, append=len(seed))
            leads = np.zeros(len(seed), bool)
            leads[first] = True
            alone = np.concatenate([[False], other_seed[first[1:] - 1]]) & np.concatenate(
                [other_seed[first[1:] - 1], [False]])
            repeats = ids > np.repeat(ids[first], sizes) if earlier else np.repeat(sizes > 1, sizes)
            lonely = np.repeat(alone, sizes) & (batch["looped"].to_numpy() == 0)
            unsettled = (~repeats if earlier else leads) & ~lonely
            wanted = pa.array(repeats | unsettled)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(repeats), pa.array(unsettled)],
                                             [*batch.schema.names, "repeats", "open"]).filter(wanted)

    schema = T.StructType([*sorted_runs.schema, T.StructField("repeats", T.BooleanType()),
                           T.StructField("open", T.BooleanType())])
    return sorted_runs.mapInArrow(judge, schema)


def _by_splitters(found: DataFrame) -> DataFrame:
    """Runs in the order of their seeds, dealt by sampled splitters, which may part even runs with the same seed."""
    order = ["seed", "whole", "id", "key", "first"]
    return found.repartitionByRange(*order).sortWithinPartitions(*order)


def _with_tokens(found: DataFrame, texts: DataFrame, search: Search) -> DataFrame:
    """Open runs with the bytes that they cover."""
    grouped = found.groupBy("key", "id").agg(F.collect_list(F.struct("seed", "first", "last")).alias("runs"))
    rows = grouped.join(texts.select("key", "text").dropDuplicates(["key"]), "key")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text in enumerate(encoded(batch["text"])):
                own = pa.RecordBatch.from_struct_array(batch["runs"][row].values)
                first, last = own["first"].to_numpy(), own["last"].to_numpy()
                for at in range(0, len(own), BUCKET_ROWS):
                    some = slice(at, at + BUCKET_ROWS)
                    tokens = search.cut(text, first[some], last[some] + search.window)
                    key, who = (pa.array(np.full(len(tokens), batch[c][row].as_py())) for c in ("key", "id"))
                    yield pa.RecordBatch.from_arrays(
                        [key, who, own["seed"][some], own["first"][some], pa.array(tokens, pa.binary())],
                        ["key", "id", "seed", "first", "tokens"])

    return rows.mapInArrow(cut, "key long, id long, seed long, first long, tokens binary")


def _finer_runs(found: DataFrame, search: Search, gram: int) -> DataFrame:
    """The runs of longer grams within runs whose bytes are at hand."""

    def finer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, who, start, tokens in zip(*(batch[c].to_pylist() for c in ("key", "id", "first", "tokens")),
                                               strict=True):
                for part in runs(search.codes(tokens), search.window, gram, not search.earlier):
                    parts = search.cut(tokens, part[2], part[3] + search.window)
                    part[2:4] += start
                    count = part.shape[1]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(count, key)), pa.array(np.full(count, who)), *map(pa.array, part),
                         pa.array(parts, pa.binary())],
                        ["key", "id", "seed", "whole", "first", "last", "looped", "tokens"])

    return found.mapInArrow(finer, RUN + ", tokens binary")


def _compared(found: DataFrame, search: Search) -> DataFrame:
    """Repeated spans from comparing all windows of runs with equal seeds, many seeds to a bucket."""
    buckets = max(1, math.ceil(found.count() / BUCKET_ROWS))

    def compare(bucket: pa.Table) -> pa.Table:
        codes = [search.codes(tokens) for tokens in bucket["tokens"].to_pylist()]
        sizes = np.array([len(c) for c in codes])
        counts = sizes - search.window + 1
        row = np.repeat(np.arange(len(codes)), counts)
        within = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
        at = np.repeat(np.cumsum(sizes) - sizes, counts) + within
        hit = np.flatnonzero(search.compare(np.concatenate(codes), at, bucket["id"].to_numpy()[row]))
        rows, first = np.unique(row[hit], return_index=True)
        begin = bucket["first"].to_numpy()[rows]
        last = within[hit[np.append(first[1:], len(hit)) - 1]] if len(hit) else within[:0]
        return pa.table({"key": bucket["key"].to_numpy()[rows], "start": begin + within[hit[first]],
                         "end": begin + last + search.window})

    bucketed = found.withColumn("bucket", F.pmod(F.xxhash64("seed"), F.lit(buckets)))
    return bucketed.groupBy("bucket").applyInArrow(compare, "key long, start long, end long")


def repeated_spans(texts: DataFrame, search: Search) -> DataFrame:
    """``key`` and ``spans`` (array of start and end in tokens) of texts (``key``, ``id``, ``text``) with repeats.

    Spans cover exactly the tokens of all repeated windows; they may overlap. Where a seed is so common that its runs would
    crowd one task, they are split again by longer grams, up to whole windows, until every group is small.
    """
    judged = kept(_judged(_by_splitters(_text_runs(texts, search)), search.earlier))

    def settled(found: DataFrame) -> DataFrame:
        return found.select("key", F.col("first").alias("start"), (F.col("last") + search.window).alias("end"))

    spans, gram = [settled(judged.where("repeats"))], search.gram
    left = kept(_with_tokens(judged.where("open"), texts, search))
    while True:
        crowded = kept(left.groupBy("seed").count().where(F.col("count") > CROWDED).select("seed"))
        if crowded.isEmpty():
            spans.append(_compared(left, search))
            break
        spans.append(_compared(left.join(crowded, "seed", "left_anti"), search))
        gram = search.window - (search.window - gram) // 4
        finer = _finer_runs(left.join(crowded, "seed", "left_semi"), search, gram)
        if gram == search.window:  # each run is one window now, so counting tells all
            counts = finer.groupBy("seed", "whole").agg(F.min("id").alias("least"), F.count("*").alias("count"))
            spans.append(settled(finer.join(counts, ["seed", "whole"]).where(
                "id > least" if search.earlier else "count > 1")))
            break
        judged = kept(_judged(_by_splitters(finer), search.earlier))
        spans.append(settled(judged.where("repeats")))
        left = judged.where("open").select("key", "id", "seed", "first", "tokens")
    every = spans[0]
    for more in spans[1:]:
        every = every.unionByName(more)
    return every.groupBy("key").agg(F.collect_list(F.struct("start", "end")).alias("spans"))


def merged(spans: np.ndarray) -> np.ndarray:
    """Overlapping or touching spans (rows of start and end) joined, in order."""
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    reach = np.maximum.accumulate(spans[:, 1])
    first = np.flatnonzero(np.concatenate([[True], spans[1:, 0] > reach[:-1]]))
    return np.column_stack([spans[first, 0], reach[np.append(first[1:], len(spans)) - 1]])


def cleaned(docs: DataFrame, search: Search, text: str, doc_id: str, schema: str,
            clean: Callable[[bytes, np.ndarray], tuple]) -> DataFrame:
    """``doc_id`` and what ``clean`` makes of each text and its merged repeated spans, for every row of ``docs``."""
    rows = narrowed(docs, doc_id=doc_id, text=text)
    rows = rows.select(F.xxhash64("doc_id", "text").alias("key"), "doc_id", "text")
    number = F.col("doc_id").cast("long") if search.earlier else F.lit(0).cast("long")
    least = F.lit(-(1 << 63)).cast("long")
    spans = repeated_spans(rows.select("key", F.coalesce(number, least).alias("id"), "text"), search)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = []
            for row, old in enumerate(encoded(batch["text"])):
                own = batch["spans"][row].values
                found = np.empty((0, 2), np.int64) if own is None else np.column_stack(
                    [own.field("start").to_numpy(), own.field("end").to_numpy()])
                results.append(clean(old, merged(found) if len(found) else found))
            columns = zip(*results, strict=True) if results else ([] for _ in names)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *(pa.array([*c]) for c in columns)], ["doc_id", *names])

    names = [field.split()[0] for field in schema.split(", ")]
    joined = rows.join(spans, "key", "left").select("doc_id", "text", "spans")
    return joined.mapInArrow(apply, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, {schema}")
