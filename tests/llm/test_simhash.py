"""Fingerprints bit by bit, and groups against a comparison of all pairs."""

import random
import re

import numpy as np
import pytest
import xxhash

from tickvault.llm import simhash
from tickvault.llm.components import connected_components
from tickvault.llm.simhash import close_signatures, drop_near_duplicates, fingerprint, group_near_duplicates, with_fingerprints


def plain_fingerprint(text, k):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    shingles = [" ".join(words[i : i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def groups_of(pairs, nodes):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in pairs:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    return {n: find(n) for n in nodes}


def test_fingerprints_of_odd_texts():
    rng = random.Random(3)
    parts = ["The", "the", "É", "é", " ", "\n", "\x0b", " ", "a", "b", "c", "日本", "a b c d e", "\x1c"]
    texts = [None, "", " ", "one", "a b c d", "a " * 70_000, *("".join(rng.choices(parts, k=rng.randint(1, 30))) for _ in range(300))]
    for text in texts:
        for k in (1, 4):
            assert fingerprint(text, k) == plain_fingerprint(text, k), repr(text)


@pytest.mark.parametrize("shard_size", [40, 10**9])
def test_groups_match_all_pairs(spark, monkeypatch, shard_size):
    monkeypatch.setattr(simhash, "SHARD_SIZE", shard_size)
    monkeypatch.setattr(simhash, "LEAF_SIZE", 20)
    rng = np.random.default_rng(5)
    base = rng.integers(0, 2**64, 60, np.uint64)
    values = list(base)
    for _ in range(500):  # chains and clusters of values a few bits apart
        value = int(values[rng.integers(len(values))])
        for bit in rng.integers(0, 64, rng.integers(1, 8)):
            value ^= 1 << int(bit)
        values.append(np.uint64(value))
    values = sorted({int(np.uint64(v).view(np.int64)) for v in values})
    table = spark.createDataFrame([(v,) for v in values], "signature long")
    links = [tuple(r) for r in close_signatures(spark, table, 4).collect()]
    close = [(a, b) for a in values for b in values if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 4]
    assert set(groups_of(links, values).items()) == set(groups_of(close, values).items())
    assert all(((a ^ b) & (2**64 - 1)) for a, b in links) and len(links) < 20 * len(values)


def test_components_of_long_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(5, i) for i in range(6, 90)] + [(1, 1), (None, 2), (7, 6)]
    got = connected_components(spark, spark.createDataFrame(links, "a long, b long")).collect()
    groups = {}
    for row in got:
        groups.setdefault(row.component, set()).add(row.node)
    assert sorted(map(sorted, groups.values())) == [list(range(5, 90)), list(range(100, 161))]
    assert connected_components(spark, spark.createDataFrame([], "a long, b long")).collect() == []


def test_documents(spark):
    text = " ".join(f"w{i}" for i in range(400))
    rows = [(9, text), (3, text.upper()), (4, text + " end"), (5, None), (6, ""), (7, "w1 w2"), (8, " ".join(f"v{i}" for i in range(99)))]
    table = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, component_id string")
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in group_near_duplicates(spark, table).collect()}
    assert {i: g[1] for i, g in got.items()} == {9: 3, 3: 3, 4: 3, 5: 5, 6: 5, 7: 7, 8: 8}
    assert got[5][0] == "0" * 16 and got[9][0] == f"{plain_fingerprint(text, 4):016x}"
    assert {r.doc_id for r in drop_near_duplicates(spark, table).collect()} == {3, 5, 7, 8}
    assert group_near_duplicates(spark, table.limit(0)).collect() == []
    assert with_fingerprints(table.limit(0)).collect() == []
