"""Removal of lines that many documents share, such as menus, licence texts and cookie notices.

Lines are compared by 128-bit hashes. The hashes that several documents share go into an index in shards: a minimal
perfect hash gives each one a place in compact arrays of fingerprints, document counts and last documents. Documents
probe these arrays; lines are never joined with lines. The most frequent lines are few, so every task holds their index
and finds them on the spot. Only the hashes of all other lines travel to the shards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partner_ledger.llm.components import kept
from partner_ledger.llm.perfect_hash import PerfectHash
from partner_ledger.llm.texts import encoded, narrowed

SHARD_BYTES = 1 << 22
FREQUENT_LINES = 50_000
NO_ID = -(1 << 63)
ARRAYS = {"words": "<u8", "sizes": "<i8", "prints": "<u8", "counts": "<i8", "last": "<i8"}
SHARD_SCHEMA = "shard long, " + ", ".join(f"{name} binary" for name in ARRAYS)


def halves(hashes: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(hashes), "<u8").reshape(-1, 2)


class LineIndex:
    """For each line hash of a set: how many documents hold the line, and the largest id among them."""

    def __init__(self, words: np.ndarray, sizes: np.ndarray, prints: np.ndarray, counts: np.ndarray, last: np.ndarray):
        self.order = PerfectHash(words, sizes.tolist())
        self.prints, self.counts, self.last = prints, counts, last

    @classmethod
    def of(cls, hashes: list[bytes], counts: np.ndarray, last: np.ndarray) -> LineIndex:
        keys = halves(hashes)
        order = PerfectHash.of(keys)
        keys_at = np.empty(len(keys), np.int64)
        keys_at[order.numbers(keys)] = np.arange(len(keys))
        return cls(order.words, np.array(order.sizes, np.int64), keys[keys_at, 1], counts[keys_at], last[keys_at])

    def arrays(self) -> list[bytes]:
        parts = (self.order.words, self.order.sizes, self.prints, self.counts, self.last)
        return [np.asarray(part, kind).tobytes() for part, kind in zip(parts, ARRAYS.values(), strict=True)]

    @classmethod
    def read(cls, arrays: list[bytes]) -> LineIndex:
        return cls(*(np.frombuffer(part, kind) for part, kind in zip(arrays, ARRAYS.values(), strict=True)))

    def find(self, hashes: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Which of the lines are in the index, and the places of those."""
        keys = halves(hashes)
        places = self.order.numbers(keys)
        known = places >= 0
        known[known] = self.prints[places[known]] == keys[known, 1]
        return known, places[known]

    def dropped(self, hashes: list[bytes], doc_ids: np.ndarray, min_documents: int) -> np.ndarray:
        """Whether each line goes: enough documents hold it, and the last of them isn't the line's own."""
        goes, places = self.find(hashes)
        goes[goes] = (self.counts[places] >= min_documents) & (self.last[places] != np.broadcast_to(
            doc_ids, len(hashes))[goes])
        return goes


def line_hashes(text: bytes, min_chars: int) -> tuple[list[bytes], list[bytes | None]]:
    """The lines of a text, and the hash of each one without outer blanks and upper case; None for short ones."""
    def hashed(key: bytes) -> bytes | None:
        long = len(key) >= min_chars and (key.isascii() or len(key.decode()) >= min_chars)
        return xxhash.xxh3_128_digest(key) if long else None

    lines = text.split(b"\n")
    return lines, [hashed(line.strip().lower()) for line in lines]


def held_lines(rows: DataFrame, min_chars: int) -> DataFrame:
    """``doc_id`` and ``line``, once for each long line that a document holds."""
    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = [set(line_hashes(text, min_chars)[1]) - {None} for text in encoded(batch["text"])]
            ids = np.repeat(batch["doc_id"].to_numpy(), [len(lines) for lines in held])
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(
                [line for lines in held for line in lines], pa.binary())], ["doc_id", "line"])

    return rows.mapInArrow(listed, "doc_id long, line binary")


def shard_rows(table: pa.Table) -> pa.Table:
    index = LineIndex.of(table["line"].to_pylist(), table["documents"].to_numpy(), table["last"].to_numpy())
    return pa.table([table["shard"][:1], *(pa.array([part], pa.binary()) for part in index.arrays())],
                    ["shard", *ARRAYS])


def probed(lines: DataFrame, index: DataFrame, min_documents: int) -> DataFrame:
    """The rows of ``lines`` (``shard``, ``doc_id``, ``line``) that go.

    Each shard's arrays come first and its lines stream past them, so memory doesn't grow with the number of lines.
    """
    def looked_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, arrays = None, None
        for batch in batches:
            shards = batch["shard"].to_numpy()
            edges = [0, *(np.flatnonzero(np.diff(shards)) + 1), len(shards)]
            for start, end in zip(edges, edges[1:], strict=False):
                if start == end:
                    continue
                if shards[start] != shard:
                    shard, arrays = shards[start], None
                if batch["words"][start].is_valid:
                    arrays, start = LineIndex.read([batch[name][start].as_py() for name in ARRAYS]), start + 1
                if arrays and start < end:
                    part = batch.slice(start, end - start).select(["doc_id", "line"])
                    yield part.filter(pa.array(arrays.dropped(
                        part["line"].to_pylist(), part["doc_id"].to_numpy(), min_documents)))

    both = lines.unionByName(index, allowMissingColumns=True)
    return both.repartition("shard").sortWithinPartitions("shard", F.col("words").isNull()).mapInArrow(
        looked_up, "doc_id long, line binary")


def drop_shared_lines(docs: DataFrame, min_documents: int = 3, min_chars: int = 20, text: str = "text",
                      doc_id: str = "doc_id") -> DataFrame:
    """Remove long lines that several documents share from all but the document with the largest id.

    Returns ``doc_id``, ``n_lines``, ``n_dropped`` and ``text``, one row for each row of ``docs``. Lines count as equal
    if they differ only in blanks at their ends or in the case of A-Z; those of fewer than ``min_chars`` characters stay.
    Null texts count as empty, one empty line. Rows with equal ids are documents of their own that keep or lose lines
    alike; a null id counts as the smallest. Empty ``docs`` give no rows; other columns are not returned.
    """
    spark = docs.sparkSession
    rows = narrowed(docs, doc_id=doc_id, text=text)
    known = rows.withColumn("doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)))
    lines = held_lines(known, min_chars)
    shared = kept(lines.groupBy("line").agg(F.count("*").alias("documents"), F.max("doc_id").alias("last"))
                  .where("documents > 1"))
    size = rows.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    # No more than FREQUENT_LINES lines can each have more than this share of all.
    frequent = F.col("documents") > shared.agg(F.coalesce(F.sum("documents"), F.lit(0))).first()[0] / FREQUENT_LINES
    top = shared.where(frequent).toArrow()
    common = spark.sparkContext.broadcast(LineIndex.of(
        top["line"].to_pylist(), top["documents"].to_numpy(), top["last"].to_numpy()))

    def rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(~common.value.find(batch["line"].to_pylist())[0]))

    shard = F.pmod(F.xxhash64("line"), F.lit(size // SHARD_BYTES + 1)).alias("shard")
    index = shared.where(~frequent).select(shard, "line", "documents", "last").groupBy("shard").applyInArrow(
        shard_rows, SHARD_SCHEMA)
    gone = probed(lines.mapInArrow(rare, lines.schema).select(shard, "doc_id", "line"), index, min_documents)
    gone = gone.groupBy(F.col("doc_id").alias("known_id")).agg(F.collect_set("line").alias("gone"))

    def cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = []
            for old, own, listed in zip(encoded(batch["text"]), batch["known_id"].to_pylist(),
                                        batch["gone"].to_pylist(), strict=True):
                all_lines, hashes = line_hashes(old, min_chars)
                asked = [line for line in hashes if line]
                drop = set(listed or ()) | {line for line, goes in zip(
                    asked, common.value.dropped(asked, np.int64(own), min_documents), strict=True) if goes}
                left = [line for line, key in zip(all_lines, hashes, strict=True) if key not in drop]
                results.append((len(all_lines), len(all_lines) - len(left), b"\n".join(left)))
            n, dropped, texts = zip(*results, strict=True) if results else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(n, pa.int64()), pa.array(dropped, pa.int64()),
                 pa.array(texts, pa.binary()).cast(pa.string())], ["doc_id", "n_lines", "n_dropped", "text"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    named = rows.withColumn("known_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)))
    return named.join(gone, "known_id", "left").mapInArrow(
        cleaned, f"doc_id {kind}, n_lines long, n_dropped long, text string")


def shared_line_report(docs: DataFrame) -> DataFrame:
    """Per document: its number of lines, how many were removed, and a digest of the others."""
    return drop_shared_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
