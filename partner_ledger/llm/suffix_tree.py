"""Removal of repeated passages by suffix trees over words.

Suffixes are grouped by prefixes that all equal passages share; groups that would not fit in memory get longer prefixes
(see ``repeats``). Each group grows its own tree, one level of edges at a time. Inner nodes as deep as a passage are
long are its repeats, and each knows the smallest document below it.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import DataFrame

from partner_ledger.llm.repeats import SEGMENT, Search, cleaned, mixed, prefix_sums, stretch_hashes
from partner_ledger.llm.suffix_array import BYTE_CODES

WINDOW_WORDS = 50
GRAM_WORDS = 8
BLANK = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def word_bounds(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where each word begins and ends in bytes."""
    blank = np.ones(len(text) + 2, bool)
    blank[1:-1] = BLANK[np.frombuffer(text, np.uint8)]
    edges = np.flatnonzero(blank[1:] != blank[:-1])
    return edges[::2], edges[1::2]


def word_codes(text: bytes) -> np.ndarray:
    """A number for each word that depends on all its bytes."""
    starts, ends = word_bounds(text)
    codes, at = np.empty(len(starts), np.uint64), 0
    while at < len(starts):
        stop = max(at + 1, int(np.searchsorted(ends, starts[at] + SEGMENT, "right")))
        begin = starts[at]
        sums, inverse = prefix_sums(BYTE_CODES[np.frombuffer(text[begin:ends[stop - 1]], np.uint8)])
        first, last = starts[at:stop] - begin, ends[at:stop] - begin
        codes[at:stop] = mixed((sums[last] - sums[first]) * inverse[first])
        at = stop
    return codes


def deep_nodes(edges: np.ndarray, suffixes: np.ndarray, depth: int, step: int) -> np.ndarray:
    """The node at ``depth`` words that each suffix runs through, or -1 if no other suffix does.

    ``edges`` labels the ``step`` words from each position on.
    """
    node, inner = np.zeros(len(suffixes), np.int64), np.arange(len(suffixes))
    for level in range(0, depth, step):
        label = edges[suffixes[inner] + min(level, depth - step)]
        order = np.lexsort((label, node[inner]))
        inner, label = inner[order], label[order]
        parent = node[inner]
        child = np.cumsum(np.concatenate([[True], (parent[1:] != parent[:-1]) | (label[1:] != label[:-1])])[:len(inner)])
        shared = np.bincount(child)[child] > 1
        node[:] = -1
        inner = inner[shared]
        node[inner] = child[shared]
    return node


def _cut(text: bytes, first: np.ndarray, end: np.ndarray) -> list[bytes]:
    starts, ends = word_bounds(text)
    return [text[a:b] for a, b in zip(starts[first].tolist(), ends[end - 1].tolist(), strict=True)]


def without_repeated_passages(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", window: int = WINDOW_WORDS,
                              digest: bool = False) -> DataFrame:
    """Each text without the words of any passage of ``window`` words that also starts in a document with a smaller id.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and the remaining words joined by blanks, ``kept``, or their SHA-256,
    ``kept_sha256``, for every row. Words are what blanks and ASCII control spaces separate. Null texts have no words. Ids
    are whole numbers; null is below all others. Repeats under one id are left alone.
    """
    step = max(1, window // 5)

    def compare(codes: np.ndarray, suffixes: np.ndarray, ids: np.ndarray) -> np.ndarray:
        node = deep_nodes(stretch_hashes(codes, step), suffixes, window, step)
        least = np.full(node.max(initial=0) + 2, np.iinfo(np.int64).max)
        np.minimum.at(least, node, ids)
        return (node >= 0) & (ids > least[node])

    def clean(old: bytes, spans: np.ndarray) -> tuple:
        words = old.split()
        edges = [0, *spans.ravel().tolist(), len(words)]
        left = [word for a, b in zip(edges[::2], edges[1::2], strict=True) for word in words[a:b]]
        joined = b" ".join(left)
        return len(words), len(words) - len(left), hashlib.sha256(joined).hexdigest() if digest else joined.decode()

    search = Search(window, min(GRAM_WORDS, -(-window // 2)), True, word_codes, _cut, compare)
    return cleaned(docs, search, text, doc_id, "n_words long, n_removed long, "
                   + ("kept_sha256 string" if digest else "kept string"), clean)
