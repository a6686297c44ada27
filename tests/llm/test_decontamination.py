"""Benchmark leaks against a comparison of every item with every window of its length."""

import random

from tickvault.llm import decontamination as dc
from tickvault.llm.decontamination import BenchmarkIndex, drop_leaks, find_leaks, shingles_of, similarity, words_of


def every_window(documents, items):
    found = {}
    for doc_id, text in documents:
        words = words_of(text)
        for item_id, item in items:
            own = words_of(item)
            for start in range(max(1, len(words) - len(own) + 1)) if own and words else ():
                alike = similarity(shingles_of(words[start : start + len(own)]), shingles_of(own))
                if alike >= 0.8:
                    found[doc_id, item_id] = max(alike, found.get((doc_id, item_id), 0))
    return found


def test_matches_every_window(spark, monkeypatch):
    monkeypatch.setattr(dc, "BATCH_BYTES", 3_000)
    monkeypatch.setattr(dc, "BYTES_PER_PASS", 1_500)
    rng = random.Random(8)
    text = lambda n: " ".join(rng.choice(["the", "of", "É", "X"]) + str(rng.randint(0, 400)) for _ in range(n))
    items = [(i, text(rng.randint(12, 60))) for i in range(16)] + [(90, None), (91, " "), (92, "Only Three Words"), (93, "same " * 9)]
    documents = [(100, None), (101, ""), (102, "three words"), (103, "only\nthree words"), (104, "same " * 500), (105, text(5000))]
    for i in range(60):
        words = rng.choice(items[:16])[1].split()
        for _ in range(rng.randint(0, 3)):  # edits at the ends keep a passage similar, those inside may not
            where = rng.choice([0, -1, rng.randrange(len(words))])
            words[where : where + 1 or None] = rng.choice([[], ["new"], ["two", "new"]])
        documents.append((i, f"{text(rng.randint(0, 40))} {' '.join(words).upper()} {text(rng.randint(0, 40))}"))
    for i, (_, item) in enumerate(items[:16]):  # halves in the other order, inside a longer text or at its end
        words = item.split()
        half = len(words) // 2
        documents.append((200 + i, " ".join([text(30), *words[half:], *words[:half], text(30 * (i % 2))])))
    swapped = text(60).split()
    items.append((94, " ".join(swapped)))
    documents.append((300, " ".join([text(30), *swapped[30:], *swapped[:30], text(30)])))
    table = spark.createDataFrame([(*d, 1) for d in documents], "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.similarity for r in find_leaks(spark, table, benchmark).collect()}
    truth = every_window(documents, items)
    assert len(truth) > 30 and set(got) <= set(truth) and (300, 94) in truth
    missed = [pair for pair in truth if pair not in got]
    assert not missed, missed
    assert all(abs(got[pair] - alike) < 1e-12 for pair, alike in truth.items())
    kept = {r.doc_id for r in drop_leaks(spark, table, benchmark).collect()}
    assert kept == {d for d, _ in documents} - {d for d, _ in truth}
    assert find_leaks(spark, table.limit(0), benchmark).collect() == find_leaks(spark, table, benchmark.limit(0)).collect() == []


def test_all_items_within_the_radius_are_found():
    rng = random.Random(1)
    index = BenchmarkIndex([(i, " ".join(str(rng.random()) for _ in range(8))) for i in range(50)])
    for number, own in enumerate(index.prints):
        for bits in (0, 10, dc.MAX_BITS):
            changed = own
            for bit in rng.sample(range(64), bits):
                changed ^= 1 << bit
            near = {i for i, other in enumerate(index.prints) if (other ^ changed).bit_count() <= dc.MAX_BITS}
            everything = set(range(len(index.prints)))
            assert number in near and set(index.within_radius(changed, everything)) == near
            assert set(index.within_radius(changed, {number, 0})) == near & {number, 0}


def test_parts_of_the_benchmark_are_bounded_by_their_bytes():
    items = [(1, "abc"), (2, None), (3, "é"), (4, "x" * 20), (5, "ab")]
    assert list(dc._parts(iter(items), 5)) == [items[:3], items[3:4], items[4:]]
    assert list(dc._parts(iter([]), 5)) == []
