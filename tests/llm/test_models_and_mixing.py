"""Toxicity on made-up sentences, neighbours against brute force, mixing against its target shares."""

import random

import numpy as np
from pyspark.sql import functions as F

from partner_ledger.llm import mixing, neighbours, spotsigs, toxicity
from tests.llm.conftest import ODD


def test_toxicity_tolerates_changed_insults(spark, docs_of):
    random.seed(4)
    words = ["".join(random.choices(["an", "re", "to", "li", "se", "mo"], k=3)) for _ in range(400)]
    pairs, labels = [], []
    for i in range(400):
        toxic = i % 4 == 0
        text = random.choices(words, k=40) + ["blockhead", "scoundrel"][i // 4 % 2:][:1] * toxic
        pairs.append((i, " ".join(random.sample(text, len(text)))))
        labels.append((i, int(toxic)))
    tests = {1000: "retoli blockheead anrean", 1001: "retoli anrean toseli", 1002: None, 1003: ""}
    docs = docs_of(pairs + [*tests.items()] + [(None, "x")])
    scored = {r.doc_id: r for r in toxicity.held_out_scores(
        docs, spark.createDataFrame(labels, "doc_id long, toxic int")).collect()}
    held = [(scored[i].predicted, label) for i, label in labels if scored[i].held_out]
    assert np.mean([a == b for a, b in held]) > 0.95
    assert [scored[i].predicted for i in tests] == [1, 0, 0, 0]


def test_toxicity_sees_insults_with_signs_between_all_letters():
    # Made-up sentences and insults.
    draw = random.Random(4)
    words = ["".join(draw.choices(["an", "re", "to", "li", "se", "mo"], k=3)) for _ in range(400)]
    toxic = np.arange(400) % 4 == 0
    texts = [" ".join(draw.choices(words, k=20) + ["blockhead"] * bad + draw.choices(words, k=20)) for bad in toxic.tolist()]
    machine = toxicity.train([text.encode() for text in texts], toxic)

    def marked(word: str, between: str) -> bool:
        return machine.scores([f"retoli {between.join(word)} anrean".encode()])[0] >= toxicity.THRESHOLD

    for between in ("", ".", "-", " ", "_", "@", " . ", "·"):
        assert marked("blockhead", between) and not marked("toseli", between), between
    assert toxicity.closed_up(b"a table of $$ 5$$, a b, \xff") == b"a table of $$ 5$$, a b, \xff"


def test_learned_rows_are_cut_before_they_meet(spark):
    known = spark.range(20_000).selectExpr("id AS doc_id", "int(id % 10 = 0) AS toxic")
    drawn = toxicity.drawn(known)
    plan = drawn._jdf.queryExecution().executedPlan().toString()
    assert plan.count("TakeOrderedAndProject") == 2 and "Window" not in plan
    for label in (0, 1):
        rows = known.where(F.col("toxic") == label).select("doc_id", F.xxhash64("doc_id").alias("hash")).collect()
        first = {r.doc_id for r in sorted(rows, key=lambda r: (r.hash, r.doc_id))[:toxicity.LEARNED_PER_LABEL]}
        assert {r.doc_id for r in drawn.where(F.col("toxic") == label).collect()} == first


def test_neighbours_equal_brute_force_when_all_partitions_are_searched(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "PARTITION_ROWS", 150)
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 100)
    monkeypatch.setattr(neighbours, "RECALL", 1.0)
    random = np.random.default_rng(1)
    centres = random.normal(size=(6, 8))
    rows = [(i, (centres[i % 6] + random.normal(scale=0.2, size=8)).tolist()) for i in range(600)]
    rows += [(i, rows[0][1]) for i in range(600, 900)]  # many equal vectors
    odd = [(901, None), (902, [0.0] * 8), (903, [1.0, float("nan")] + [0.0] * 6), (904, [None] * 8)]
    vectors = neighbours.usable(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"))
    found = neighbours.nearest(vectors, vectors.where("vec_id % 50 = 0"), 5).collect()
    hits = total = 0
    for query in range(0, 900, 50):
        away = sorted((float(np.sqrt(((np.array(v) - rows[query][1]) ** 2).sum())), i) for i, v in rows if i != query)
        own = [(r.score, r.vec_id) for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == query]
        hits, total = hits + len(set(own) & set(away[:5])), total + 5
    assert hits >= 0.9 * total
    assert neighbours.nearest(vectors.limit(0), vectors.limit(0)).count() == 0


def test_repeated_ids_take_one_place_among_neighbours(spark):
    rows = [(0, [1.0, 0.0])] + [(1, [1.0, 0.01 * i]) for i in range(1, 30)] + [(i, [1.0, float(i)]) for i in range(2, 9)]
    vectors = neighbours.usable(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    found = neighbours.nearest(vectors, vectors.where("vec_id = 0"), 5).orderBy("rank").collect()
    assert [(r.vec_id, round(r.score, 6)) for r in found] == [(1, 0.01), (2, 2.0), (3, 3.0), (4, 4.0), (5, 5.0)]


def test_mixing_reaches_target_shares(spark):
    rows = [(i, "t" * 10, None if i % 10 == 0 else "big" if i % 10 < 8 else "small") for i in range(20_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("copies", F.lit(1))
    mixed = mixing.mix(docs)
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert mixed.columns == docs.columns and all(abs(n - 20_000 / 3) < 600 for n in counts.values())
    own = mixed.where("source = 'small'").groupBy("doc_id").count().collect()
    missing = 1 - len(own) / 4000
    assert abs(missing - np.exp(-20_000 / 3 / 4000)) < 0.03  # as in a Poisson distribution
    only = mixing.mix(docs, {"small": 1.0})
    assert [r.source for r in only.select("source").distinct().collect()] == ["small"]


def test_mixing_and_fingerprints_take_odd_rows(docs_of):
    assert mixing.mix(docs_of(ODD)).columns == docs_of(ODD).columns
    assert mixing.mix(docs_of([])).count() == 0
    assert spotsigs.edit_report(docs_of(ODD)).count() == len(ODD)
    assert spotsigs.edit_report(docs_of([])).count() == 0


def test_fingerprints_follow_an_edit(docs_of, monkeypatch):
    monkeypatch.setattr(spotsigs, "NEIGHBOURHOOD", 3)
    random.seed(6)
    pairs = [(i * i, " ".join(random.choice(["the", "of", str(random.random())]) for _ in range(200))) for i in range(30)]
    rows = {r.doc_id: r for r in spotsigs.edit_report(docs_of(pairs + [(2000, pairs[3][1])])).collect()}
    assert rows[2000].fingerprint == rows[9].fingerprint
    assert all(r.near_edited > 0.2 > r.near_next for r in rows.values())
    order = sorted(pairs, reverse=True)
    following = {r.text: r.next_text for r in spotsigs.with_next(docs_of(pairs)).collect()}
    assert all(following[a] == b for (_, a), (_, b) in zip(order, order[1:] + order[:1], strict=True))


def test_neighbourhoods_stay_small_if_ids_are_unevenly_spread(spark, monkeypatch):
    monkeypatch.setattr(spotsigs, "NEIGHBOURHOOD", 100)
    ids = [*range(3000), *(10 ** 15 + i * i for i in range(1000)), None]
    docs = spark.createDataFrame([(i, f"text {i}") for i in ids], "doc_id long, text string")
    place = F.coalesce("doc_id", F.lit(spotsigs.NO_ID))
    edges = spotsigs.borders(docs.select(place.alias("place")))
    hoods = docs.groupBy(spotsigs.below(edges, place).alias("hood")).agg(
        F.count("*").alias("n"), F.min("doc_id").alias("least"), F.max("doc_id").alias("most")).orderBy("hood").collect()
    assert max(r.n for r in hoods) < 400 and hoods[0].least is None and hoods[0].n == 1
    assert all(a.most < b.least for a, b in zip(hoods[1:], hoods[2:]))
    following = {r.text: r.next_text for r in spotsigs.with_next(docs).collect()}
    order = [f"text {i}" for i in [*sorted(ids[:-1], reverse=True), None]]
    assert following == dict(zip(order, order[1:] + order[:1], strict=True))
