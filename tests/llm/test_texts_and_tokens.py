"""Tokens against the public library, secrets against plain expressions, languages on held-out rows."""

import hashlib
import os
import random
import re
import time

import numpy as np
import tiktoken

from partner_ledger.llm import byte_bpe, language_id, secrets
from tests.llm.conftest import ODD

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def test_tokens_equal_the_public_library():
    ours = byte_bpe.load(os.environ["TOKENIZER_DIR"])
    theirs = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ours.ranks, special_tokens={})
    random.seed(1)
    parts = [*"''stmdrvle  \n\t　\xa0aZé5²!.-€", "'re", "'ll", " '", "中", "😀"]
    texts = ["".join(random.choices(parts, k=random.randint(0, 14))) for _ in range(20_000)] + ["a" * 3000, " \n " * 99]
    for text, ids in zip(texts, ours.encode(texts), strict=True):
        ids = np.frombuffer(ids, "<u4")
        assert ids.tolist() == theirs.encode_ordinary(text)
        assert ours.decode(ids) == text.encode()


def test_tokens_of_odd_rows(docs_of):
    rows = byte_bpe.round_trip(docs_of(ODD)).collect()
    assert len(rows) == len(ODD) and {r.n_tokens for r in rows if r.doc_id in (1, 2)} == {0}
    assert byte_bpe.round_trip(docs_of([])).count() == 0


#: Made-up credentials; none of them opens anything.
SECRET_TEXTS = [
    'password = "hunter2hunter2" and token: abc', "API_KEY='Zx9/Zx9+Zx9=' secret=token : abcdefgh", "AKIA" + "Q7" * 10,
    "é" * 70 + " deadbeef" * 3 + " " + "0af9" * 9 + "\nsecret:\nabcdefgh", "AKIAshort", "f" * 5000, "passwd:" * 900,
    "ghp_" + "a1B2" * 9,
]


def test_secrets_equal_plain_expressions(docs_of):
    plain = {
        "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6),
        "access": ("AKIA([A-Z0-9]+)", 16), "hex": ("([0-9a-f]+)", 24)}
    pairs = list(enumerate(SECRET_TEXTS * 3)) + [(50 + i, t) for i, t in ODD if i]
    found = {r.doc_id: [tuple(s) for s in r.spans if s.kind in plain] for r in secrets.scan(docs_of(pairs)).collect()}
    for i, text in pairs:
        wanted = [(m.start(), n, kind, m.end()) for n, (kind, (rule, least)) in enumerate(plain.items())
                  for m in re.finditer(rule, text or "") if len(m[1]) >= least]
        assert found[i] == [(kind, start, end) for start, _, kind, end in sorted(wanted)]


def test_report_counts_and_digests_the_spans(docs_of):
    docs = docs_of([(1, "é token=abcdefgh " + "0af9" * 7), (2, None), (3, "AKIA" + "Q7" * 10)])
    rows = {r.doc_id: r for r in secrets.secret_report(docs).collect()}
    assert (rows[1].n_assign, rows[1].n_access, rows[1].n_hex) == (1, 0, 1)
    assert rows[1].base_sha256 == hashlib.sha256(b"assign:2:16,hex:17:45").hexdigest()
    assert rows[2].base_sha256 == hashlib.sha256(b"").hexdigest() and rows[2].spans == "" and rows[3].n_access == 1


def test_many_secrets_in_a_long_text_take_linear_time():
    text = b"0123456789abcdef01234567 \xc3\xa9\n" * 400_000
    rules = secrets.compile_rules(secrets.RULES)
    begun = time.monotonic()
    spans = secrets.in_characters(text, secrets.find_spans([text], rules)[0], secrets.RULES)
    assert len(spans) == 400_000 and spans[-1]["end"] == 27 * 399_999 + 24
    assert time.monotonic() - begun < 60


def test_redaction_keeps_everything_else(docs_of):
    docs = docs_of([(1, "café token=abcdefgh, bye"), (2, "clean"), (3, None)])
    rows = {r.doc_id: r for r in secrets.redact(docs).collect()}
    assert rows[1].text == "café [assign], bye" and rows[1].n_chars == len(rows[1].text)
    assert rows[2].text == "clean" and rows[3].text is None and secrets.redact(docs).columns == docs.columns


def test_languages_of_odd_and_made_up_rows(spark):
    random.seed(2)
    syllables = {"aa": ["ba", "lo", "mi", "th"], "bb": ["kr", "üx", "os", "ne"]}
    rows = [(i, " ".join("".join(random.choices(syllables[lang], k=3)) for _ in range(40)), lang)
            for i, lang in enumerate(["aa", "bb"] * 100)] + [(900, None, "aa"), (901, "12 !", "bb"), (None, "balo", None)]
    found = language_id.held_out_predictions(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    found = {r.doc_id: r for r in found.collect()}
    assert all(found[i].lang_pred == lang for i, _, lang in rows[:200])
    assert {found[i].lang_pred for i in (900, 901)} == {"und"} and found[None].held_out
    nothing = spark.createDataFrame([(1, "text", None)], "doc_id long, text string, lang string")
    assert language_id.held_out_predictions(nothing).first().lang_pred == "und"


def test_languages_are_told_apart_by_rare_bytes(spark):
    # Made-up languages: two with few letters of one script, and a large one that uses up the symbols.
    draw = random.Random(8)
    letters = {"one": "\u10d0\u10d1\u10d2\u10d3", "two": "\u10e0\u10e1\u10e2\u10e3",
               "large": "abcdefghijklmnopqrstuvwxyz0123456789.,;:!?()[]{}<>+*/=&%$#"}
    rows = [(i, "".join(draw.choices(letters[lang], k=3000 if lang == "large" else 20)), lang)
            for i, lang in enumerate(["one", "two", "large"] * 40)]
    found = language_id.held_out_predictions(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    wanted = {i: lang for i, _, lang in rows}
    assert all(r.lang_pred == wanted[r.doc_id] for r in found.collect())


def test_bits_within_a_symbol_are_a_whole_code():
    shared = np.array([5, 6, 7, 200])
    for counts in ([3, 1, 0, 0], [3, 1, 2, 9], [0, 0, 0, 0]):
        seen = np.full(256, 4)
        seen[shared] = counts
        bits = language_id.bits_within(seen, shared)
        assert abs(np.exp2(-bits[shared]).sum() - 1) < 1e-6 and bits.sum() == bits[shared].sum()


def test_code_lengths_are_those_of_the_context_tree():
    grams = np.array([0, 1, 1 + language_id.SYMBOLS ** 3])
    bits = language_id.code_lengths(grams, np.array([3, 1, 2]))
    assert np.isclose(bits[0], -np.log2(3 / 6)) and np.isclose(bits[1], -np.log2(1 / 6))


def test_only_slices_seen_lately_are_kept(monkeypatch):
    monkeypatch.setattr(byte_bpe, "CACHED_SLICES", 10)
    ranks = {bytes([i]): i for i in range(256)} | {b"ab": 256}
    merged = []
    monkeypatch.setattr(byte_bpe, "merge", lambda piece, known: merged.append(piece) or [known[piece[:1]]])
    slices = byte_bpe._Slices(ranks)
    for i in range(200):
        assert slices[b"frequent"] == b"f\0\0\0" and slices[b"x%d" % i] == b"x\0\0\0"
        assert len(slices) + len(slices.before) <= 20
    assert merged.count(b"frequent") == 1
