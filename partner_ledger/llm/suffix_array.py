"""Removal of repeated byte strings by a suffix array that is dealt to buckets.

Suffixes are dealt by sampled splitters over their leading tokens, in buckets that sort on their own; strings that meet a
bucket's edge are compared again with those beyond it (see ``repeats``). Within a bucket, suffixes are sorted by multikey
quicksort: first by a leading block of bytes, then each range of equals by the next block. Ranges that are still equal
after a whole window are its repeats.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import DataFrame

from partner_ledger.llm.repeats import Search, cleaned, mixed, stretch_hashes

WINDOW_BYTES = 200
GRAM_BYTES = 32
BYTE_CODES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xA24BAED4963EE407))


def equal_ranges(blocks: np.ndarray, suffixes: np.ndarray, window: int, block: int) -> np.ndarray:
    """Which suffixes have their first ``window`` bytes in common with another one.

    ``blocks`` holds a number for the ``block`` bytes from each position on.
    """
    left, group = np.arange(len(suffixes)), np.zeros(len(suffixes), np.int64)
    for depth in range(0, window, block):
        leading = blocks[suffixes[left] + min(depth, window - block)]
        order = np.argsort(leading) if depth == 0 else np.lexsort((leading, group))
        left, group, leading = left[order], group[order], leading[order]
        new = np.concatenate([[True], (group[1:] != group[:-1]) | (leading[1:] != leading[:-1])])
        group = np.cumsum(new)
        shared = ~(new & np.append(new[1:], True))
        left, group = left[shared], group[shared]
        if not len(left):
            break
    repeated = np.zeros(len(suffixes), bool)
    repeated[left] = True
    return repeated


def _codes(text: bytes) -> np.ndarray:
    return BYTE_CODES[np.frombuffer(text, np.uint8)]


def _cut(text: bytes, first: np.ndarray, end: np.ndarray) -> list[bytes]:
    return [text[a:b] for a, b in zip(first.tolist(), end.tolist(), strict=True)]


def _clean(text: bytes, spans: np.ndarray) -> tuple[int, int, int, bytes]:
    edges = [0, *spans.ravel().tolist(), len(text)]
    left = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
    return len(text), len(text) - len(left), len(spans), left


def without_repeated_strings(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", window: int = WINDOW_BYTES,
                             digest: bool = False) -> DataFrame:
    """Each text without the bytes of any ``window``-byte string that also starts elsewhere in the corpus.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and the remaining bytes, ``kept``,
    or their SHA-256, ``kept_sha256``, for every row. Every occurrence goes, the first one too, and overlapping ones
    count. Null texts count as empty; rows that repeat are each other's repeats.
    """
    block = max(1, window // 5)

    def compare(codes: np.ndarray, suffixes: np.ndarray, ids: np.ndarray) -> np.ndarray:
        return equal_ranges(stretch_hashes(codes, block), suffixes, window, block)

    def clean(old: bytes, spans: np.ndarray) -> tuple:
        *counts, left = _clean(old, spans)
        return *counts, hashlib.sha256(left).hexdigest() if digest else left

    search = Search(window, min(GRAM_BYTES, -(-window // 2)), False, _codes, _cut, compare)
    return cleaned(docs, search, text, doc_id, "n_bytes long, n_removed long, n_spans long, "
                   + ("kept_sha256 string" if digest else "kept binary"), clean)
