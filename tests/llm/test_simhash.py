"""Fingerprints and groups against a plain computation on small made-up texts."""

import random
import re

import numpy as np
import xxhash

from partner_ledger.llm import simhash
from partner_ledger.llm.components import connected_components
from tests.llm.conftest import ODD


def plain_print(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_groups_equal_brute_force(docs_of, monkeypatch):
    monkeypatch.setattr(simhash, "READ_BYTES", 64)
    random.seed(3)
    pairs = list(ODD[:-2])
    for group in range(40):
        words = [str(random.randint(0, 999)) for _ in range(150)]
        for copy in range(5):
            words[random.randrange(150)] = "Changed"
            pairs.append((100 + 10 * group + copy, " ".join(words)))
    prints = [plain_print(text) for _, text in pairs]
    group = list(range(len(pairs)))
    for _ in pairs:
        group = [min(group[j] for j, other in enumerate(prints) if (other ^ mine).bit_count() <= 2) for mine in prints]
    least = {g: min((i for (i, _), other in zip(pairs, group, strict=True) if other == g and i is not None), default=None)
             for g in group}
    wanted = sorted(((i, f"{p:016x}", least[g]) for (i, _), p, g in zip(pairs, prints, group, strict=True)), key=str)
    found = simhash.near_duplicates(docs_of(pairs), shard_rows=30).collect()
    assert sorted(map(tuple, found), key=str) == wanted
    kept = simhash.drop_near_duplicates(docs_of(pairs))
    assert kept.count() == len(set(group)) and kept.columns == docs_of(pairs).columns


def test_local_links_connect_what_all_pairs_do():
    random.seed(5)
    prints = np.array(random.sample(range(1 << 12), 1500), np.uint64)  # one dense cloud, which no split parts cleanly
    linked = {int(x) for found in simhash.local_links(prints, 2) for side in found for x in side}
    assert linked == {int(p) for p in prints}


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {**dict.fromkeys(range(61), 0), 100: 100, 101: 100}


def test_empty_table(docs_of):
    assert simhash.near_duplicates(docs_of([])).count() == 0
