"""Rearranged texts against a plain cutter that works on characters."""

import hashlib
import random
import re

from partner_ledger.llm import infill
from tests.llm.conftest import ODD


def plainly(doc_id, text, by_word=True):
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]" if by_word else "(?s:.)", text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    prefix, middle, suffix = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    if h[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def made_up(count):
    draw = random.Random(5)
    parts = ["word", "é", "中", "😀", " ", "\n", "<", "<P", "S>", "Zz", "0", "́", "<M>"]
    weights = [9, 3, 3, 3, 9, 2, 1, 1, 1, 5, 2, 1, 0.1]
    return [(i, "".join(draw.choices(parts, weights, k=draw.randrange(60)))) for i in range(count)]


def test_texts_equal_a_plain_cutter(docs_of):
    pairs = made_up(600) + [(1000 + i if i else i, text) for i, text in ODD]
    for by_word in (True, False):
        rows = infill.fill_in_middle(docs_of(pairs), by_word=by_word).collect()
        assert sorted(repr(tuple(r)) for r in rows) == sorted(repr((i, *plainly(i, t, by_word))) for i, t in pairs)


def test_words_across_blocks(monkeypatch):
    monkeypatch.setattr(infill, "BLOCK_BYTES", 7)
    for doc_id, text in made_up(300):
        got = infill.rearranged(text.encode(), f"1:{doc_id}", infill.Shares(), True)
        assert (*got[:4], got[4].decode()) == plainly(doc_id, text)


def test_rebuilt_texts_are_the_originals(docs_of):
    pairs = made_up(600) + [(2000, None), (2001, ""), (2002, "<P>a<S>")]
    rows = {r.doc_id: r for r in infill.infill_report(docs_of(pairs)).collect()}
    assert {r.form for r in rows.values()} == {"plain", "psm", "spm"}
    for i, text in pairs:
        assert rows[i].restored_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
        assert rows[i].output_sha256 == hashlib.sha256(plainly(i, text)[4].encode()).hexdigest()
    assert infill.infill_report(docs_of([])).count() == 0
