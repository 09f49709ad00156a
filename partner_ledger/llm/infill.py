"""Fill-in-middle training texts: the middle of a text moves behind its end, so that a model learns to fill gaps.

A text is cut into prefix, middle and suffix at two places drawn from its id. Cuts are drawn in whole words or in
characters, while texts are stored in UTF-8. A sparse index of the characters that take more than one byte converts
between the two: between such characters, places differ by a constant.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partner_ledger.llm.texts import CharacterIndex, encoded, narrowed

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
BLOCK_BYTES = 1 << 20
LETTERS = np.isin(np.arange(256), list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"))


@dataclass(frozen=True)
class Shares:
    """Percentages: texts left plain, and rearranged texts whose suffix comes first."""

    plain: int = 10
    suffix_first: int = 20


def word_starts(data: np.ndarray, begin: int) -> np.ndarray:
    """Where units begin in one block of the text. A unit is a run of the letters A-Z and a-z, or any other character."""
    block = data[max(0, begin - 1):begin + BLOCK_BYTES]
    letter, starts = LETTERS[block], (block & 0xC0) != 0x80
    starts[1:] &= ~(letter[1:] & letter[:-1])
    return np.flatnonzero(starts[1:] if begin else starts) + begin


def word_cuts(data: np.ndarray, draws: tuple[int, int]) -> tuple[int, list[int]]:
    """The number of units, and the bytes at which the drawn ones begin. Only one block is looked at at a time."""
    begins = range(0, len(data), BLOCK_BYTES)
    before = np.cumsum([0, *(len(word_starts(data, begin)) for begin in begins)])
    total, cuts = int(before[-1]), []
    for unit in sorted(draw % (total + 1) for draw in draws):
        block = int(np.searchsorted(before, unit, "right")) - 1
        cuts.append(len(data) if unit == total else int(word_starts(data, begins[block])[unit - before[block]]))
    return total, cuts


def rearranged(text: bytes, key: str, shares: Shares, by_word: bool) -> tuple:
    """``n``, ``form``, ``prefix_chars``, ``middle_chars`` and the new text. ``key`` decides everything that is drawn."""
    digest = hashlib.sha256(key.encode()).hexdigest()
    first, second, plain, order = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    data = np.frombuffer(text, np.uint8)
    index = CharacterIndex(data)
    if by_word:
        units, (start, end) = word_cuts(data, (first, second))
    else:
        units = index.length
        start, end = (int(index.to_byte(draw)) for draw in sorted((first % (units + 1), second % (units + 1))))
    if not text or plain % 100 >= 100 - shares.plain or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return units, PLAIN, None, None, text
    before, middle, after = PREFIX + text[:start], MIDDLE + text[start:end], SUFFIX + text[end:]
    chars, both = (int(index.to_point(cut)) for cut in (start, end))
    if order % 100 < shares.suffix_first:
        return units, SUFFIX_FIRST, chars, both - chars, after + before + middle
    return units, PREFIX_FIRST, chars, both - chars, before + after + middle


def fill_in_middle(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", seed: int = 1,
                   shares: Shares = Shares(), by_word: bool = True) -> DataFrame:
    """Every document with its parts rearranged: ``doc_id``, ``n``, ``form``, ``prefix_chars``, ``middle_chars``, ``output``.

    ``n`` counts the units that cuts are drawn from: words and single other characters, or with ``by_word=False``
    characters. Texts that are empty, or contain a mark themselves, stay plain. Null counts as empty. Rows with equal
    ids and texts, or without an id, are treated alike. Empty ``docs`` give no rows; other columns are not returned.
    """

    def changed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [rearranged(old, f"{seed}:{'' if key is None else key}", shares, by_word)
                    for old, key in zip(encoded(batch["text"]), batch["doc_id"].to_pylist(), strict=True)]
            n, form, prefix, middle, output = zip(*rows, strict=True) if rows else ((),) * 5
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(n, pa.int64()), pa.array(form, pa.string()), pa.array(prefix, pa.int64()),
                 pa.array(middle, pa.int64()), pa.array(output, pa.binary()).cast(pa.string())],
                ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    rows = narrowed(docs, doc_id=doc_id, text=text)
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(changed, f"doc_id {kind}, n long, form string, prefix_chars long, middle_chars long, "
                                    "output string")


def restored(output: Column, form: Column) -> Column:
    """The original text. No part of a rearranged text contains a mark, so the marks alone tell the parts."""
    parts = F.split(output, "<[PSM]>")
    order = {PREFIX_FIRST: (1, 3, 2), SUFFIX_FIRST: (2, 3, 1)}
    text = output
    for name, places in order.items():
        text = F.when(form == name, F.concat(*(F.get(parts, F.lit(place)) for place in places))).otherwise(text)
    return text


def infill_report(docs: DataFrame) -> DataFrame:
    """Per document: how it was cut, and digests of its rearranged text and of the text rebuilt from that."""
    return fill_in_middle(docs).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
