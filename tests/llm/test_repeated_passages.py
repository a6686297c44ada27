"""Repeated passages against a dictionary of all 50-byte strings."""

import random
import time

import numpy as np
import pandas as pd
import pytest

from tickvault.llm import repeated_passages as rp
from tickvault.llm.repeated_passages import KeyLevels, remove_repeated_passages


def expected(rows):
    first = {}
    order = lambda doc_id: 2**63 - 1 if doc_id is None else doc_id
    for doc_id, text in rows:
        data = (text or "").encode()
        for i in range(len(data) - 49):
            first[data[i : i + 50]] = min(order(doc_id), first.get(data[i : i + 50], 2**63))
    out = []
    for doc_id, text in rows:
        data = (text or "").encode()
        gone = [False] * len(data)
        for i in range(len(data) - 49):
            if first[data[i : i + 50]] < order(doc_id):
                gone[i : i + 50] = [True] * 50
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((doc_id is None, doc_id, len(data), spans, bytes(b for b, g in zip(data, gone, strict=True) if not g)))
    return sorted(out)


@pytest.mark.parametrize("batch_bytes,slice_bytes", [(700, 130), (4_000_000, 1_000_000)])
def test_matches_a_dictionary_of_all_strings(spark, monkeypatch, batch_bytes, slice_bytes):
    monkeypatch.setattr(rp, "BATCH_BYTES", batch_bytes)
    monkeypatch.setattr(rp, "SLICE_BYTES", slice_bytes)
    rp._powers.cache_clear()
    rng = random.Random(6)
    word = lambda: "".join(rng.choices("abcdeé ", k=rng.randint(2, 9)))
    text = lambda n: " ".join(word() for _ in range(n))
    shared = [text(n) for n in (8, 12, 30, 60)] + ["ab" * 60, "x" * 49, "y" * 50]
    rows = [(i * 3 - 20, rng.choice([text(5), ""]) + rng.choice(shared)[rng.randint(0, 9) :] + text(rng.randint(0, 20))) for i in range(60)]
    rows += [(500, None), (501, ""), (7, shared[3]), (7, shared[3]), (None, shared[2]), (None, shared[2]), (900, rows[5][1]), (-99, rows[5][1])]
    rng.shuffle(rows)
    table = spark.createDataFrame([(*row, 1) for row in rows], "doc_id long, text string, batch int").repartition(3)
    got = remove_repeated_passages(spark, table).collect()
    assert sorted((r.doc_id is None, r.doc_id, r.n_bytes, len(r.spans), bytes(r.kept)) for r in got) == expected(rows)
    assert remove_repeated_passages(spark, table.limit(0)).collect() == []


def test_like_stretches_with_one_anchor_are_told_apart(spark, monkeypatch):
    """Made-up pairs with equal first 24 bytes, whose stretches agree in 32 bits of a shorter key."""
    monkeypatch.setattr(rp, "BATCH_BYTES", 60)
    ends = ["mpwmreruuzuzpkumhpmdbmyefo", "masitwhtwmlmirrosebihlqxrs", "aaromalwdfzjdobttrjkhdzmmu", "bfilgkjqzksgrqidpsjmwywbyf"]
    ends += ["jluzfrazozmcaiowhwetgpeest", "jnkcebpvfpqdyngpqexswaficd", "igpyohzzbnhckfuxdknjmobyoi", "oizfkvrbtckcdfhykshumitbkz"]
    rows = [(i, "govgyrfyjehmudmypvvhjbyz" + end) for i, end in enumerate(ends)]
    got = remove_repeated_passages(spark, spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, bytes(r.kept).decode()) for r in got} == set(rows)


def test_levels_stay_logarithmic():
    levels, rng, known = KeyLevels(), np.random.default_rng(1), set()
    for _ in range(100):
        keys = np.unique(rng.integers(0, 5_000, 40, np.uint64))
        assert levels.has(keys).tolist() == [int(k) in known for k in keys]
        new = keys[~levels.has(keys)]
        levels.add(new)
        known.update(new.tolist())
    assert len(levels.levels) <= 13 and sum(map(len, levels.levels)) == len(known)


def test_small_batches_do_not_pay_for_all_known_anchors():
    """Two large batches share 500,000 anchors; 1,000 small ones follow."""
    rng = np.random.default_rng(3)
    draw = lambda count: rng.integers(0, 2**64, count, np.uint64)
    shared = draw(500_000)
    batches = [(draw(len(shared)), shared), (draw(len(shared)), shared), *((draw(20), draw(20)) for _ in range(1_000))]
    rows = [(batch, keys.tobytes(), anchors.tobytes()) for batch, (keys, anchors) in enumerate(batches)]
    started = time.process_time()
    found = rp.match_stretches(pd.DataFrame(rows, columns=["batch", "keys", "anchors"]))
    assert time.process_time() - started < 5
    sizes = found[found["kind"] == "partly"].set_index("batch")["keys"].map(len)
    assert sizes.to_dict() == {batch: 8 * len(shared) if batch < 2 else 0 for batch in range(len(batches))}
