"""Ranked documents against scores added up in plain Python."""

import collections
import math
import random
import re

import pytest

from partner_ledger.llm import ranked_search
from tests.llm.conftest import ODD


def terms_of(text):
    found = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return ["".join(c.lower() if c.isascii() else c for c in term) for term in found]


def plainly(docs, items, top=20):
    counts = [(doc_id, collections.Counter(terms_of(text))) for doc_id, text in docs]
    n_docs, length = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    held = collections.Counter(term for _, c in counts for term in c)
    result = []
    for item_id, text in items:
        scores = []
        for doc_id, own in counts:
            m = 75 + 25 * own.total() * n_docs // max(length, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[term] + 1)))
                        * (10**9 * own[term] // (1000 * own[term] + 12 * m)) for term in terms_of(text) if own[term])
            if score > 0 and doc_id is not None:
                scores.append((-score, doc_id))
        result += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:top], 1)]
    return sorted(map(repr, result))


def made_up(count, seed, most):
    draw = random.Random(seed)
    words = ["The", "the", "a", "Éa", "éa", "x1", "中文", "don't", *(f"w{i}" for i in range(60))]
    weights = [1 / (i + 1) for i in range(len(words))]
    return [(i, draw.choice([" ", "\n", "-"]).join(draw.choices(words, weights, k=draw.randrange(most))))
            for i in range(count)]


@pytest.mark.parametrize("limits", [(), (3, 50, 40)])
def test_scores_equal_plain_sums(spark, docs_of, monkeypatch, limits):
    # Small limits force short reads, many blocks of documents within a task, and several blocks of queries.
    for name, value in zip(("FIRST_READ", "BLOCK_MATCHES", "BLOCK_TERMS"), limits):
        monkeypatch.setattr(ranked_search, name, value)
    monkeypatch.setattr(ranked_search, "PIECE_BYTES", 100)
    docs = made_up(400, 1, 30) * 2 + [(1000 + i if i else i, text) for i, text in ODD]
    items = [*made_up(12, 2, 40), (20, None), (21, "nowhere"), (None, "w1 w2 w2"), (23, "word")]
    found = ranked_search.search(docs_of(docs).repartition(3), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(repr(tuple(r)) for r in found.collect()) == plainly(docs, items)


def test_nothing_to_search(spark, docs_of):
    items = spark.createDataFrame([(1, "word")], "item_id long, text string")
    assert ranked_search.search(docs_of([]), items).count() == 0
    assert ranked_search.search(docs_of([(1, "word")]), items.limit(0)).count() == 0
