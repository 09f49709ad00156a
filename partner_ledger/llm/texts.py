"""Texts as byte arrays: helpers for the operators that scan whole documents inside Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PIECE_BYTES = 1 << 21


@dataclass
class Piece:
    """Consecutive stretches of several texts in one byte array.

    Stretch ``i`` belongs to text ``rows[i]``, holds its bytes from ``at[i]`` on and lies in
    ``data[starts[i]:ends[i]]``. At least ``lead`` bytes stand before each stretch: the bytes that precede it in
    its text, or padding where the text begins.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray
    at: np.ndarray


def encoded(column: pa.Array) -> list[bytes]:
    """The texts of an Arrow column as UTF-8; null counts as empty."""
    return [b"" if value is None else value for value in column.cast(pa.large_binary()).to_pylist()]


def pieces(texts: list[bytes], lead: int = 0, pad: bytes = b"\n", limit: int = PIECE_BYTES) -> Iterator[Piece]:
    """All bytes of all texts in arrays of about ``limit`` bytes, so that memory doesn't grow with a text's length."""
    parts, starts, ends, rows, at, size = [], [], [], [], [], 0

    def full() -> Piece:
        return Piece(np.frombuffer(b"".join(parts), np.uint8), np.array(starts, np.int64), np.array(ends, np.int64),
                     np.array(rows, np.int64), np.array(at, np.int64))

    for row, text in enumerate(texts):
        for start in range(0, len(text), limit):
            before = text[max(0, start - lead):start]
            stretch = text[start:start + limit]
            parts += [pad * (lead - len(before)), before, stretch]
            starts.append(size + lead)
            size += lead + len(stretch)
            ends.append(size)
            rows.append(row)
            at.append(start)
            if size >= limit:
                yield full()
                parts, starts, ends, rows, at, size = [], [], [], [], [], 0
    if rows:
        yield full()


class CharacterIndex:
    """Places of multibyte characters in a UTF-8 text, and how many bytes beyond one each they take.

    It converts places counted in characters and in bytes, one or an array of them.
    """

    def __init__(self, data: np.ndarray):
        self.bytes = np.flatnonzero(data >= 0xC0)
        first = data[self.bytes]
        self.excess = np.concatenate([[0], np.cumsum(1 + (first >= 0xE0) + (first >= 0xF0))])
        self.points = self.bytes - self.excess[:-1]
        self.length = len(data) - int(self.excess[-1])

    def to_byte(self, point: int | np.ndarray) -> int | np.ndarray:
        return point + self.excess[np.searchsorted(self.points, point)]

    def to_point(self, byte: int | np.ndarray) -> int | np.ndarray:
        return byte - self.excess[np.searchsorted(self.bytes, byte)]


def fold_remainder(doc_id: Column, folds: int) -> Column:
    """CRC-32 of the id's text modulo ``folds``, which splits documents into folds; null ids fall in fold null."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def narrowed(docs: DataFrame, **columns: str) -> DataFrame:
    """Only the named columns, under the operators' own names, so that no other column can clash with theirs."""
    return docs.select(*(docs[name].alias(alias) for alias, name in columns.items()))
