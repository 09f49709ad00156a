"""Shared lines against plain dictionaries, and the perfect hash on its own."""

import collections
import random

import numpy as np
import pytest

from partner_ledger.llm import line_dedup
from partner_ledger.llm.perfect_hash import PerfectHash
from tests.llm.conftest import ODD

BLANKS = " \t\n\v\f\r"


def key_of(line):
    key = line.strip(BLANKS)
    return "".join(c.lower() if c.isascii() else c for c in key)


def plainly(pairs, least=3, chars=20):
    holders = collections.defaultdict(list)
    for row, (doc_id, text) in enumerate(pairs):
        for key in {key_of(line) for line in (text or "").split("\n")}:
            holders[key].append((-1 if doc_id is None else doc_id, row))
    result = []
    for doc_id, text in pairs:
        lines = (text or "").split("\n")
        left = [line for line in lines if len(key := key_of(line)) < chars or len(holders[key]) < least
                or max(holders[key])[0] == (-1 if doc_id is None else doc_id)]
        result.append((doc_id, len(lines), len(lines) - len(left), "\n".join(left)))
    return sorted(map(repr, result))


def made_up(count):
    draw = random.Random(3)
    shared = [f"This line number {i} is shared by some documents" for i in range(40)] + ["é" * 19, "É" * 20, "é" * 20]
    frames = ["{}", " {}\t", "{}\r", "\v{}", "x{}"]

    def line():
        if draw.random() < 0.2:
            return draw.choice(["", " ", "short", f"an own line {draw.random()} of one document"])
        text = draw.choice(shared[:draw.choice([2, 10, 43])])
        return draw.choice(frames).format(draw.choice([text, text, text.upper() if text.isascii() else text]))

    return [(i, "\n".join(line() for _ in range(draw.randrange(12)))) for i in range(count)]


@pytest.mark.parametrize("frequent", [0.01, 50_000])
def test_lines_equal_plain_dictionaries(docs_of, monkeypatch, frequent):
    # With so few frequent lines allowed all lines go to the shards, of which there are many.
    monkeypatch.setattr(line_dedup, "FREQUENT_LINES", frequent)
    monkeypatch.setattr(line_dedup, "SHARD_BYTES", 9000)
    pairs = made_up(200) + [(1000 + i if i else i, text) for i, text in ODD] + [(7, "é" * 20), (7, "é" * 20)]
    rows = line_dedup.drop_shared_lines(docs_of(pairs)).collect()
    assert sorted(repr(tuple(r)) for r in rows) == plainly(pairs)


def test_nothing_shared(docs_of):
    assert line_dedup.shared_line_report(docs_of([])).count() == 0
    row = line_dedup.drop_shared_lines(docs_of([(1, "a line of more than twenty characters\n")])).first()
    assert (row.n_lines, row.n_dropped) == (2, 0)


def test_numbers_are_minimal_and_perfect():
    keys = np.random.default_rng(1).integers(0, 1 << 63, (5000, 2)).astype(np.uint64)
    keys[:2000, 0] = 7
    for count in (0, 1, 64, 5000):
        order = PerfectHash.of(keys[:count])
        again = PerfectHash(order.words, order.sizes)
        assert sorted(again.numbers(keys[:count])) == list(range(count))
        assert again.numbers(keys[::-1]).max(initial=-1) < max(count, 1)
