"""Near-duplicates by word chains, against all pairs of small made-up texts."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from partner_ledger.llm import components, spotsigs


def test_every_similar_pair_of_sets_is_found(spark):
    draw = random.Random(5)
    sets = [sorted(draw.sample(range(40), draw.randint(1, 6))) for _ in range(60)]
    for _ in range(80):
        base = set(draw.choice(sets)) | set(draw.sample(range(1000), draw.randint(4, 12)))
        sets += [sorted(base), sorted(base | {draw.randrange(5000)}), sorted(base - {max(base)})]
    table = spark.createDataFrame(list(enumerate(sets)), "key long, own array<int>")
    common = spotsigs.common_elements(table)
    assert common
    for similarity, known in ((0.8, common), (0.5, common), (0.8, [])):
        found = {tuple(sorted(r)) for r in spotsigs.similar_sets(table, similarity, known).collect()}
        assert found == {(a, b) for b in range(len(sets)) for a in range(b)
                         if len({*sets[a]} & {*sets[b]}) >= similarity * len({*sets[a]} | {*sets[b]}) - 1e-12}
        assert found


@pytest.mark.parametrize("block", [4, 500])
def test_links_are_counted_across_blocks(spark, monkeypatch, block):
    monkeypatch.setattr(spotsigs, "BLOCK_SETS", block)
    draw = random.Random(8)
    # Each set differs a little from the one before, so the ends of a chain are only connected through its middle.
    sets = []
    for chain in range(3):
        own = set(range(chain * 1000, chain * 1000 + 30))
        for step in range(40):
            own = own - {draw.choice(sorted(own))} | {chain * 1000 + 100 + step}
            sets.append(sorted(own))
    linked = [[a != b and len({*one} & {*other}) >= 0.8 * len({*one} | {*other}) - 1e-12 for b, other in enumerate(sets)]
              for a, one in enumerate(sets)]
    table = spark.createDataFrame(list(enumerate(sets)), "key long, own array<int>")
    rows = spotsigs.linked_sets(table, 0.8, [5, 6]).collect()
    assert [sum(r.n_links for r in rows if r.key == key) for key in range(len(sets))] == [sum(row) for row in linked]
    root = list(range(len(sets)))
    for r in rows:
        root = [root[r.root] if at == root[r.key] else at for at in root]
    assert len(set(root)) == 3 and all(len(set(root[at:at + 40])) == 1 for at in (0, 40, 80))
    assert {tuple(sorted(r)) for r in spotsigs.similar_sets(table, 0.8, [5, 6]).collect()} == {
        (a, b) for b in range(len(sets)) for a in range(b) if linked[a][b]}


def test_many_similar_texts_take_few_rows(spark, monkeypatch):
    sizes = []

    def counted(df):
        df = components.kept(df)
        sizes.append(df.count())
        return df

    monkeypatch.setattr(spotsigs, "kept", counted)
    base = " ".join(f"the w{i} x{i}" for i in range(40))
    docs = spark.createDataFrame([(i, f"{base} the q{i} z{i}") for i in range(200)], "doc_id long, text string")
    found = spotsigs.near_duplicates(docs).collect()
    assert {(r.component_id, r.n_links) for r in found} == {(0, 199)} and len({r.class_id for r in found}) == 200
    assert max(sizes) <= 400


def test_edited_copies_share_a_component(spark):
    draw = random.Random(3)

    def text() -> str:
        return " ".join(f"the w{draw.randrange(10**6)} x{draw.randrange(10**6)}" for _ in range(40))

    one, other = text(), text()
    rows = [(4, one), (2, one), (7, one + " the new ending"), (5, other), (1, None), (3, ""), (None, "?"), (9, "alone")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("key", F.lit(1))
    found = {r.doc_id: tuple(r)[1:] for r in spotsigs.near_duplicates(docs).collect()}
    assert found == {4: (2, 2, 1), 2: (2, 2, 1), 7: (7, 2, 1), 5: (5, 5, 0), 1: (1, 1, 0), 3: (1, 1, 0),
                     None: (None, None, 0), 9: (9, 9, 0)}
    assert spotsigs.near_duplicates(docs.limit(0)).count() == 0
    report = spotsigs.edit_report(docs).select("doc_id", "class_id", "component_id", "n_links").collect()
    assert len(report) == len(rows) and {r.doc_id: tuple(r)[1:] for r in report} == found


@pytest.mark.parametrize("size", [1, 4, 500])
def test_edited_texts_equal_a_plain_editor(spark, monkeypatch, size):
    monkeypatch.setattr(spotsigs, "NEIGHBOURHOOD", size)
    draw = random.Random(9)
    words = ["the", "of", "und", "Éclair", "word", "中文", "x1", "menu", "green"]
    rows = [(draw.randrange(10**12), " ".join(draw.choices(words, k=draw.randrange(60)))) for _ in range(120)]
    rows += [(-5, None), (0, "only"), (7, "the green word")]
    found = {r.doc_id: r for r in spotsigs.edit_report(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    ordered = sorted(rows, reverse=True)
    assert len(found) == len(rows)
    for (doc_id, text), (follower, start) in zip(ordered, ordered[1:] + ordered[:1], strict=True):
        text, half = text or "", len(text or "") // 2
        edited = text[:len(text) - half] + (start or "")[:half]
        row = found[doc_id]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        prints = [set(re.findall("." * 8, p)) for p in (row.fingerprint, row.edited_fingerprint, found[follower].fingerprint)]
        for other, likeness in ((prints[1], row.near_edited), (prints[2], row.near_next)):
            assert abs(len(prints[0] & other) / len(prints[0] | other) - likeness) < 1e-9


def test_all_white_space_separates_words(spark):
    text = "this is the green house of the old man and the sea in a small town by the river"
    texts = [text, text.replace(" ", "\n"), text.replace(" ", "\t"), text.replace(" ", "\r\n")]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.class_id for r in spotsigs.near_duplicates(rows).collect()} == {0}
