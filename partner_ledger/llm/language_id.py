"""Language identification by prediction by partial matching (PPM).

Each language has a tree of byte contexts up to three bytes deep. A byte's probability comes from the longest context
in which it was seen; each shorter context costs an escape, whose probability grows with the number of distinct bytes
that followed the longer one (escape method C). Rare bytes share a symbol in the contexts, and which of them it was costs
bits by its own frequency in the language. The counts are frozen after learning, so the code length of a text is
exactly the sum of its bytes' code lengths. The language that codes a text in the fewest bits is predicted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql import Window

from partner_ledger.llm.texts import encoded, fold_remainder, narrowed, pieces

UNDETERMINED = "und"
DEPTH = 3
SYMBOLS = 48
DOCS_PER_LANGUAGE = 300
LONGEST_LEARNED = 20_000


@dataclass
class ContextTrees:
    """Frozen counts of every language: how often each run of ``DEPTH + 1`` symbols was seen.

    ``symbol`` folds bytes to symbols: letters lose their case, and bytes beyond the most frequent ones share one.
    ``within`` has the bits that tell a byte from the others of its symbol, for each byte (rows) and language (columns).
    """

    languages: list[str]
    symbol: np.ndarray
    grams: list[np.ndarray]
    counts: list[np.ndarray]
    within: np.ndarray
    key: str = field(default_factory=lambda: uuid4().hex)


def _grams(data: np.ndarray, symbol: np.ndarray) -> np.ndarray:
    """For each byte, the number of the symbol run that ends with it."""
    codes = symbol[data]
    runs = codes.copy()
    for back in range(1, DEPTH + 1):
        runs[back:] += codes[:-back] * np.int32(SYMBOLS ** back)
    return runs


def _folded_case() -> np.ndarray:
    fold = np.arange(256)
    fold[ord("A"):ord("Z") + 1] += 32
    return fold


def bits_within(seen: np.ndarray, shared: np.ndarray) -> np.ndarray:
    """Bits that each byte costs once its symbol is known, if the bytes ``shared`` have one symbol and were ``seen`` so
    often in a language. Bytes never seen share an escape, as in the contexts; bytes with a symbol of their own are free.
    """
    counts, bits = seen[shared], np.zeros(256, np.float32)
    if len(shared):
        known, missing = (counts > 0).sum(), (counts == 0).sum()
        escape = known / (counts.sum() + known) if known and missing else 1.0
        whole = counts.sum() + (known if missing else 0)
        bits[shared] = -np.log2(np.where(counts > 0, counts / max(1, whole), escape / max(1, missing)))
    return bits


def fit(docs: DataFrame, learnable: Column | None = None, text: str = "text", lang: str = "lang",
        doc_id: str = "doc_id", docs_per_language: int = DOCS_PER_LANGUAGE) -> ContextTrees:
    """Learn from at most ``docs_per_language`` documents a language, none over ``LONGEST_LEARNED`` characters.

    The documents with the smallest hashes of id and length are taken, so the sample is the same in every run.
    ``learnable`` restricts the rows; those without text or language are never learned from.
    """
    rows = docs.where(learnable) if learnable is not None else docs
    rows = narrowed(rows, doc_id=doc_id, text=text, lang=lang).where(
        F.col("lang").isNotNull() & (F.length("text") <= LONGEST_LEARNED) & (F.col("text") != ""))
    rows = rows.withColumn("draw", F.xxhash64("doc_id", F.length("text")))
    ranked = rows.select("lang", "draw").withColumn(
        "place", F.row_number().over(Window.partitionBy("lang").orderBy("draw")))
    drawn = ranked.where(F.col("place") <= docs_per_language).select("lang", "draw").distinct()
    # At most docs_per_language small rows a language, so the texts needn't be shuffled.
    sample = rows.join(F.broadcast(drawn), ["lang", "draw"]).select("lang", "text").collect()
    by_language: dict[str, list[bytes]] = {}
    for row in sample:
        by_language.setdefault(row.lang, []).append(row.text.encode())
    fold = _folded_case()
    seen_by = {language: np.bincount(fold[np.frombuffer(b"".join(texts), np.uint8)], minlength=256)
               for language, texts in by_language.items()}
    seen = sum(seen_by.values(), np.zeros(256, np.int64))
    symbol = np.full(256, SYMBOLS - 1, np.int32)
    frequent = [byte for byte in np.argsort(-seen, kind="stable")[:SYMBOLS - 1] if seen[byte]]
    symbol[frequent] = np.arange(len(frequent))
    shared = np.flatnonzero((symbol == SYMBOLS - 1) & (fold == np.arange(256)))
    languages = sorted(by_language)
    within = np.array([bits_within(seen_by[language], shared)[fold] for language in languages], np.float32)
    trees = ContextTrees(languages, symbol[fold], [], [], within.reshape(-1, 256).T.copy())
    for language in trees.languages:
        counts = np.zeros(SYMBOLS ** (DEPTH + 1), np.int32)
        for piece in pieces(by_language[language], lead=DEPTH):
            runs = _grams(piece.data, trees.symbol)
            for start, end in zip(piece.starts, piece.ends, strict=True):
                np.add.at(counts, runs[start:end], 1)
        grams = np.flatnonzero(counts)
        trees.grams.append(grams.astype(np.int32))
        trees.counts.append(counts[grams])
    return trees


def code_lengths(grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Bits that each symbol costs after each context of ``DEPTH`` symbols, under one language's counts."""
    dense = np.zeros(SYMBOLS ** (DEPTH + 1), np.float32)
    dense[grams] = counts
    by_depth = [dense]
    for _ in range(DEPTH):
        by_depth.append(by_depth[-1].reshape(SYMBOLS, -1).sum(axis=0))
    probability = np.full(SYMBOLS, 1 / SYMBOLS, np.float32)
    for seen in reversed(by_depth):
        seen = seen.reshape(-1, SYMBOLS)
        shorter = np.tile(probability.reshape(-1, SYMBOLS), (max(1, len(seen) * SYMBOLS // probability.size), 1))
        total, distinct = seen.sum(axis=1, keepdims=True), (seen > 0).sum(axis=1, keepdims=True, dtype=np.float32)
        whole = np.maximum(total + distinct, 1)
        escape = np.where(total > 0, distinct / whole, 1)
        probability = np.where(seen > 0, seen / whole, escape * shorter).astype(np.float32)
    return -np.log2(probability.ravel())


_tables: dict[str, np.ndarray] = {}


def _table(trees: ContextTrees) -> np.ndarray:
    """Code lengths of all languages side by side, expanded once in each Python worker."""
    if trees.key not in _tables:
        _tables.clear()
        table = np.empty((SYMBOLS ** (DEPTH + 1), len(trees.languages)), np.float32)
        for i, (grams, counts) in enumerate(zip(trees.grams, trees.counts, strict=True)):
            table[:, i] = code_lengths(grams, counts)
        _tables[trees.key] = table
    return _tables[trees.key]


def text_bits(texts: list[bytes], trees: ContextTrees) -> np.ndarray:
    """Code length of each whole text (rows) under each language (columns)."""
    table = _table(trees)
    bits = np.zeros((len(texts), len(trees.languages)))
    for piece in pieces(texts, lead=DEPTH):
        costs = table[_grams(piece.data, trees.symbol)] + trees.within[piece.data]
        edges = np.column_stack([piece.starts, piece.ends]).ravel()[:-1]
        np.add.at(bits, piece.rows, np.add.reduceat(costs, edges, axis=0, dtype=np.float64)[::2])
    return bits


def identify(docs: DataFrame, trees: ContextTrees, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``lang_pred`` and ``score``.

    ``score`` is the predicted language's probability if all learned languages are equally likely beforehand. A text
    that is null or has no letter, and every text if no language was learned, gets ``und`` and score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *predictions(batch["text"], shared.value)],
                                             ["doc_id", "lang_pred", "score"])

    rows = narrowed(docs, doc_id=doc_id, text=text)
    schema = T.StructType([rows.schema["doc_id"], T.StructField("lang_pred", T.StringType()),
                           T.StructField("score", T.DoubleType())])
    return rows.mapInArrow(predict, schema)


def predictions(texts: pa.Array, trees: ContextTrees) -> tuple[pa.Array, pa.Array]:
    """Language and score of each text of an Arrow column."""
    lettered = np.array([t is not None and any(map(str.isalpha, t)) for t in texts.to_pylist()], bool)
    names, scores = np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
    if trees.languages and lettered.any():
        bits = text_bits(encoded(texts), trees)[lettered]
        names[lettered] = np.array(trees.languages, object)[bits.argmin(axis=1)]
        scores[lettered] = 1 / np.exp2(np.maximum(bits.min(axis=1, keepdims=True) - bits, -1000)).sum(axis=1)
    return pa.array(names, pa.string()), pa.array(scores)


def relabel(docs: DataFrame, trees: ContextTrees, text: str = "text", lang: str = "lang") -> DataFrame:
    """All rows and columns of ``docs``, with ``lang`` as predicted. Where nothing can be told it stays as it is."""
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    def labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = predictions(batch[text], shared.value)[0]
            columns = dict(zip(batch.schema.names, batch.columns, strict=True))
            columns[lang] = pc.if_else(pc.equal(names, UNDETERMINED), batch[lang], names.cast(batch[lang].type))
            yield pa.RecordBatch.from_arrays([*columns.values()], [*columns])

    return docs.mapInArrow(labelled, docs.schema)


def held_out_predictions(docs: DataFrame, folds: int = 5) -> DataFrame:
    """Predict every document's language after learning from all folds but fold 0; ``held_out`` marks that fold.

    Documents with a null id are never learned from and count as held out.
    """
    trees = fit(docs, fold_remainder(docs["doc_id"], folds) != 0)
    held_out = F.coalesce(fold_remainder(F.col("doc_id"), folds) == 0, F.lit(True))
    return identify(docs, trees).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
