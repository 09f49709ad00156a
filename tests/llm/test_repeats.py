"""Repeated strings and passages against brute force on small made-up texts."""

import hashlib
import random
from collections import Counter

import pytest

from partner_ledger.llm import repeats, suffix_array, suffix_tree
from tests.llm.conftest import ODD


def texts_with_repeats(seed):
    random.seed(seed)
    word = lambda: "".join(random.choices("abcdeé", k=random.randint(1, 7)))
    shared = [" ".join(word() for _ in range(random.randint(20, 120))) for _ in range(4)]
    out = [" ".join([*(word() for _ in range(random.randint(0, 80))), random.choice(shared),
                     *(word() for _ in range(random.randint(0, 80)))]) for _ in range(60)]
    return list(enumerate([*out, out[0], out[1][:-3], "ab " * 400, "ab " * 300, "z" * 900, shared[0][7:]]))


def without_strings(pairs, window):
    data = [(i, (t or "").encode()) for i, t in pairs]
    seen = Counter(b[j:j + window] for _, b in data for j in range(len(b) - window + 1))
    for i, b in data:
        gone = [False] * len(b)
        for j in range(len(b) - window + 1):
            if seen[b[j:j + window]] > 1:
                gone[j:j + window] = [True] * window
        spans = sum(g and not before for g, before in zip(gone, [False, *gone], strict=False))
        yield i, len(b), sum(gone), spans, bytes(c for c, g in zip(b, gone, strict=True) if not g)


def without_passages(pairs, window):
    data = [(i, (t or "").encode().split()) for i, t in pairs]
    first = {}
    for i, words in data:
        for j in range(len(words) - window + 1):
            key = tuple(words[j:j + window])
            first[key] = min(first.get(key, i), i)
    for i, words in data:
        gone = [False] * len(words)
        for j in range(len(words) - window + 1):
            if first[tuple(words[j:j + window])] < i:
                gone[j:j + window] = [True] * window
        yield i, len(words), sum(gone), b" ".join(w for w, g in zip(words, gone, strict=True) if not g).decode()


@pytest.mark.parametrize("crowded", [repeats.CROWDED, 3])
def test_strings_equal_brute_force(docs_of, monkeypatch, crowded):
    monkeypatch.setattr(repeats, "CROWDED", crowded)
    pairs = texts_with_repeats(1)
    found = suffix_array.without_repeated_strings(docs_of(pairs), window=60).collect()
    assert sorted((*r[:4], bytes(r[4])) for r in found) == sorted(without_strings(pairs, 60))


@pytest.mark.parametrize("crowded", [repeats.CROWDED, 3])
def test_passages_equal_brute_force(docs_of, monkeypatch, crowded):
    monkeypatch.setattr(repeats, "CROWDED", crowded)
    pairs = texts_with_repeats(2)
    found = suffix_tree.without_repeated_passages(docs_of(pairs), window=15).collect()
    assert sorted(map(tuple, found)) == sorted(without_passages(pairs, 15))


def test_odd_rows_and_digests(docs_of):
    strings = suffix_array.without_repeated_strings(docs_of(ODD), digest=True).collect()
    assert len(strings) == len(ODD)
    empty = hashlib.sha256(b"").hexdigest()
    assert {r.kept_sha256 for r in strings if r.doc_id in (1, 2, 8)} == {empty}
    passages = suffix_tree.without_repeated_passages(docs_of(ODD)).collect()
    assert len(passages) == len(ODD)
    assert {r.doc_id: r.n_removed for r in passages}[7] == 0  # a document's own repeats stay


def test_empty_table(docs_of):
    assert suffix_array.without_repeated_strings(docs_of([])).count() == 0
    assert suffix_tree.without_repeated_passages(docs_of([])).count() == 0
