"""Byte-level BPE encoding and decoding with a public tokenizer's ranks.

Texts are split before merging as this pattern would, without running it::

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

Every code point gets a class from an array, refined by its neighbours. A class is a function from the kind of the slice
before a code point to the kind after it. Composing functions is associative, so whole blocks are composed side by side,
then chained, and each code point knows whether it begins a slice. Slices are merged once and cached.
"""

from __future__ import annotations

import base64
import os
import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from partner_ledger.llm.texts import PIECE_BYTES, narrowed

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
CACHED_SLICES = 150_000
BLOCK = 256
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]

# Kinds of slices, which are also the four states. A slice that ended for certain counts as space.
LETTERS, NUMBERS, OTHERS, SPACE = range(4)
# Further classes of code points. A blank before a slice opens it. An apostrophe may open a contraction of one or two
# letters, unless it continues a slice of others; while it is open, the state is NUMBERS.
(SPACE_ON, BLANK_LETTERS, BLANK_NUMBERS, BLANK_OTHERS, APOSTROPHE, FIRST_OF_TWO, LAST_LETTER, BREAK) = range(4, 12)

# For each class: the state after it, and whether a slice begins, given the state LETTERS, NUMBERS, OTHERS or SPACE.
STEPS = {
    LETTERS: ((LETTERS,) * 4, (0, 1, 1, 1)),
    NUMBERS: ((NUMBERS,) * 4, (1, 0, 1, 1)),
    OTHERS: ((OTHERS,) * 4, (1, 1, 0, 1)),
    SPACE: ((SPACE,) * 4, (1, 1, 1, 1)),
    SPACE_ON: ((SPACE,) * 4, (0, 0, 0, 0)),
    BLANK_LETTERS: ((LETTERS,) * 4, (1, 1, 1, 1)),
    BLANK_NUMBERS: ((NUMBERS,) * 4, (1, 1, 1, 1)),
    BLANK_OTHERS: ((OTHERS,) * 4, (1, 1, 1, 1)),
    APOSTROPHE: ((NUMBERS, NUMBERS, OTHERS, NUMBERS), (1, 1, 0, 1)),
    FIRST_OF_TWO: ((LETTERS, NUMBERS, LETTERS, LETTERS), (0, 0, 1, 1)),
    LAST_LETTER: ((LETTERS, SPACE, LETTERS, LETTERS), (0, 0, 1, 1)),
    BREAK: ((SPACE,) * 4, (1, 1, 1, 1)),
}
AFTER = np.array([STEPS[c][0] for c in range(12)], np.uint8)
BEGINS = np.array([STEPS[c][1] for c in range(12)], bool)


def _packed(states: np.ndarray) -> np.ndarray:
    """Functions on the four states (last axis) as one byte each, two bits a state."""
    return (states << np.arange(0, 8, 2, dtype=np.uint8)).sum(axis=-1).astype(np.uint8)


FUNCTION = _packed(AFTER)
_unpacked = (np.arange(256, dtype=np.uint8)[:, None] >> np.arange(0, 8, 2, dtype=np.uint8)) & 3
#: COMPOSED[f * 256 + g] is first f, then g.
COMPOSED = _packed(_unpacked[:, _unpacked].transpose(1, 0, 2)).ravel()


def code_point_kinds() -> np.ndarray:
    """The kind of every code point, by its general category."""
    kinds = np.array([{"L": LETTERS, "N": NUMBERS}.get(unicodedata.category(chr(c))[0], OTHERS)
                      for c in range(sys.maxunicode + 1)], np.uint8)
    kinds[WHITE_SPACE] = SPACE
    return kinds


def classes(points: np.ndarray, breaks: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """Classes of code points; ``breaks`` are the positions of separators between texts, one of them at the end."""
    kind = kinds[points]
    kind[breaks] = SPACE
    before, after = np.roll(kind, 1), np.roll(kind, -1)
    found = kind.copy()
    inner = (kind == SPACE) & (before == SPACE) & (after == SPACE)
    inner[0] = False
    inner[(breaks + 1)[:-1]] = False
    found[inner] = SPACE_ON
    opens = (points == ord(" ")) & (after != SPACE)
    found[opens] = after[opens] + np.uint8(BLANK_LETTERS)
    marks = np.flatnonzero(points[:-2] == ord("'"))
    one, two = points[marks + 1], points[marks + 2]
    single = np.isin(one, [ord(c) for c in "stmd"])
    double = (two == ord("e")) & np.isin(one, [ord("r"), ord("v")]) | (one == ord("l")) & (two == ord("l"))
    found[marks[single | double]] = APOSTROPHE
    found[marks[single] + 1] = LAST_LETTER
    found[marks[double] + 1] = FIRST_OF_TWO
    found[marks[double] + 2] = LAST_LETTER
    found[breaks] = BREAK
    return found


def slice_starts(found: np.ndarray) -> np.ndarray:
    """Positions where a slice begins, by a scan over blocks of classes; separators begin a slice as well."""
    blocks = -(-len(found) // BLOCK)
    padded = np.full(blocks * BLOCK, BREAK, np.uint8)
    padded[:len(found)] = found
    columns = np.ascontiguousarray(padded.reshape(blocks, BLOCK).T)
    whole = FUNCTION[columns[0]]
    for column in columns[1:]:
        whole = COMPOSED[whole.astype(np.uint16) << 8 | FUNCTION[column]]
    entry, state = np.empty(blocks, np.uint8), SPACE
    for block, function in enumerate(whole.tolist()):
        entry[block] = state
        state = function >> 2 * state & 3
    begins, after = BEGINS.ravel(), AFTER.ravel()
    marked = np.empty(columns.shape, bool)
    for i, column in enumerate(columns):
        at = column * np.uint8(4) + entry
        marked[i] = begins[at]
        entry = after[at]
    return np.flatnonzero(marked.T.ravel()[:len(found)])


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one slice: adjacent parts are joined, lowest rank first, leftmost among equals, while any join has a rank."""
    if piece in ranks:
        return [ranks[piece]]
    size = len(piece)
    ends, before = [*range(1, size + 1)], [*range(-1, size - 1)]
    joins = [(ranks[pair], i, i + 2) for i in range(size - 1) if (pair := piece[i:i + 2]) in ranks]
    heapify(joins)
    while joins:
        _, start, end = heappop(joins)
        middle = ends[start]
        if not middle or middle >= size or ends[middle] != end:
            continue
        ends[start], ends[middle] = end, 0
        if end < size:
            before[end] = start
        for left, right in ((start, ends[end] if end < size else 0), (before[start], end)):
            if left >= 0 and right and (joined := piece[left:right]) in ranks:
                heappush(joins, (ranks[joined], left, right))
    ids, start = [], 0
    while start < size:
        ids.append(ranks[piece[start:ends[start]]])
        start = ends[start]
    return ids


class _Slices(dict):
    """Ids of slices seen lately, as little-endian unsigned 32-bit integers.

    When full, it starts anew, but slices that come back before it is full again are taken from the ones ``before``. So
    frequent slices are merged once, and the many that occur only once don't pile up.
    """

    def __init__(self, ranks: dict[bytes, int]) -> None:
        super().__init__()
        self.ranks, self.before = ranks, {}

    def __missing__(self, piece: bytes) -> bytes:
        ids = self.before.get(piece)
        if ids is None:
            ids = np.array(merge(piece, self.ranks), "<u4").tobytes()
        if len(self) >= CACHED_SLICES:
            self.before = dict(self)
            self.clear()
        if len(piece) < 64:
            self[piece] = ids
        return ids


@dataclass
class Tokenizer:
    """Ranks of byte strings, which are their ids, and the same strings end to end for decoding."""

    ranks: dict[bytes, int]
    kinds: np.ndarray

    def __post_init__(self) -> None:
        self._prepare()

    def _prepare(self) -> None:
        self.slices = _Slices(self.ranks)
        strings = [b""] * (max(self.ranks.values(), default=-1) + 1)
        for string, rank in self.ranks.items():
            strings[rank] = string
        self.sizes = np.array([*map(len, strings)], np.int64)
        self.offsets = np.cumsum(self.sizes) - self.sizes
        self.strings = np.frombuffer(b"".join(strings), np.uint8)

    def __getstate__(self) -> tuple:
        return self.ranks, self.kinds

    def __setstate__(self, state: tuple) -> None:
        self.ranks, self.kinds = state
        self._prepare()

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        group, size = [], 0
        for i, text in enumerate(texts):
            group.append(text)
            size += len(text)
            if size >= PIECE_BYTES or i + 1 == len(texts):
                yield from self._encode_group(group)
                group, size = [], 0

    def _encode_group(self, texts: list[str]) -> Iterator[bytes]:
        joined = "\n".join([*texts, ""])
        points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        breaks = np.cumsum([len(text) + 1 for text in texts]) - 1
        starts = slice_starts(classes(points, breaks, self.kinds))
        ends = np.cumsum(1 + (points > 0x7F).astype(np.int8) + (points > 0x7FF) + (points > 0xFFFF), dtype=np.int64)
        firsts = np.searchsorted(starts, breaks)
        starts, joined, first = np.append(0, ends)[starts].tolist(), joined.encode(), 0
        for last in firsts.tolist():
            pieces = map(joined.__getitem__, map(slice, starts[first:last], starts[first + 1:last + 1]))
            yield b"".join(map(self.slices.__getitem__, pieces))
            first = last + 1

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that the ids stand for."""
        parts = []
        for some in np.array_split(ids, len(ids) // PIECE_BYTES + 1):
            sizes = self.sizes[some]
            ends = np.cumsum(sizes)
            from_start = np.repeat(self.offsets[some] - ends + sizes, sizes)
            parts.append(self.strings[from_start + np.arange(len(from_start))].tobytes())
        return b"".join(parts)


def load(folder: str | None = None) -> Tokenizer:
    """Read the ranks from ``folder``, by default the one that the environment variable TOKENIZER_DIR names."""
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS_FILE)
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(string): int(rank) for string, rank in map(bytes.split, lines)}
    return Tokenizer(ranks, code_point_kinds())


def encode(docs: DataFrame, tokenizer: Tokenizer | None = None, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``doc_id`` and ``ids`` (little-endian unsigned 32-bit integers, end to end) of every row; null counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer or load())

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = shared.value.encode([t or "" for t in batch["text"].to_pylist()])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(ids, pa.binary())], ["doc_id", "ids"])

    rows = narrowed(docs, doc_id=doc_id, text=text)
    return rows.mapInArrow(encoded, T.StructType([rows.schema["doc_id"], T.StructField("ids", T.BinaryType())]))


def decode(encodings: DataFrame, tokenizer: Tokenizer | None = None) -> DataFrame:
    """``doc_id``, ``ids`` and the ``decoded`` bytes of every row that ``encode`` returned."""
    shared = encodings.sparkSession.sparkContext.broadcast(tokenizer or load())

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [shared.value.decode(np.frombuffer(ids, "<u4")) for ids in batch["ids"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["ids"], pa.array(texts, pa.binary())],
                                             ["doc_id", "ids", "decoded"])

    return encodings.mapInArrow(decoded, T.StructType([*encodings.schema, T.StructField("decoded", T.BinaryType())]))


def round_trip(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """Per document: how many tokens it has, and digests of its ids and of the bytes that they decode to."""
    tokenizer = load(folder)
    return decode(encode(docs, tokenizer), tokenizer).select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
