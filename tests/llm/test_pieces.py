"""Sampled segmentations: exact round trips, repeatability and the right frequencies."""

import os
import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
import sentencepiece

from tickvault.llm import pieces
from tickvault.llm.pieces import PieceSampler, sample_pieces


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def odd_texts():
    rng = random.Random(9)
    parts = [" ", "  ", "\n", "\t", "the", "Theation", "▁", "▁▁", "<s>", "<0x0A>", "é", "日本", "🙂", "\u0000", "a" * 70, "ß", "."]
    return [None, "", " ", "  ", "x" * 5_000, "▁", *("".join(rng.choices(parts, k=rng.randint(1, 15))) for _ in range(500))]


def test_round_trip_and_repeatability(spark, model_file, monkeypatch):
    texts = odd_texts()
    table = spark.createDataFrame([(i, t, 3) for i, t in enumerate(texts)], "doc_id long, text string, pieces int")
    rows = {r.doc_id: r for r in sample_pieces(spark, table, model_file).collect()}
    decoder = sentencepiece.SentencePieceProcessor(model_file=model_file)
    for i, text in enumerate(texts):
        assert rows[i].lossless and len(rows[i].pieces) == rows[i].n_pieces
        if text and "▁" not in text and "\0" not in text:
            assert decoder.decode(rows[i].pieces) == text
    monkeypatch.setattr(pieces, "PART_CHARACTERS", 60)
    again = sample_pieces(spark, table.repartition(3, "text"), model_file).collect()
    assert {r.doc_id: r.pieces for r in again} == {i: r.pieces for i, r in rows.items()}
    other = sample_pieces(spark, table, model_file, seed=1).collect()
    assert {r.doc_id: r.pieces for r in other} != {i: r.pieces for i, r in rows.items()}
    assert sample_pieces(spark, table.limit(0), model_file).collect() == []


def test_segmentations_come_up_in_proportion_to_their_weights(model_file):
    sampler = PieceSampler(open(model_file, "rb").read())

    def paths(text):
        if not text:
            yield (), 1.0
        for end in range(1, len(text) + 1):
            if text[:end] in sampler.pieces:
                number, weight = sampler.pieces[text[:end]]
                for rest, more in paths(text[end:]):
                    yield (number, *rest), weight * more

    weights = dict(paths(" tion"))
    total = sum(weights.values())
    n = 40_000
    found = Counter(tuple(p.tolist()) for p in sampler.encode(np.arange(n, dtype=np.uint64) * np.uint64(977), ["tion"] * n))
    assert set(found) <= set(weights)
    for path, weight in weights.items():
        share = weight / total
        assert abs(found[path] / n - share) < 5 * (share / n) ** 0.5 + 1e-4


@pytest.mark.parametrize("text", ["a    return", "    x", "end   ", "internationalization" * 6, "日本の東京都" * 20])
def test_pieces_end_at_each_place_as_often_as_all_paths_say(model_file, text):
    sampler = PieceSampler(open(model_file, "rb").read())
    whole = " " + text
    arcs = []
    for start in range(len(whole)):
        for end in range(start + 1, min(start + 17, len(whole) + 1)):
            number, weight = sampler.pieces.get(whole[start:end], (None, pieces.BYTES_WEIGHT if end == start + 1 else 0))
            if weight:
                arcs.append((start, end, number, Fraction(weight)))
    before, behind = Counter({0: Fraction(1)}), Counter({len(whole): Fraction(1)})
    for start, end, _, weight in arcs:
        before[end] += before[start] * weight
    for start, end, _, weight in sorted(arcs, key=lambda arc: -arc[1]):
        behind[start] += behind[end] * weight
    n = 4_000
    found = Counter()
    for row in sampler.encode(np.arange(n, dtype=np.uint64) * np.uint64(977), [text] * n):
        ends = np.cumsum([len(sampler.bytes_of[i]) for i in row.tolist()]).tolist()
        found.update(zip([0, *ends[:-1]], ends, strict=True))
    place = [len(whole[:i].encode()) for i in range(len(whole) + 1)]
    for start, end, number, weight in arcs:
        if number is not None:
            share = float(before[start] * weight * behind[end] / before[len(whole)])
            assert abs(found[place[start], place[end]] / n - share) < 5.5 * (share / n) ** 0.5 + 2e-3, whole[start:end]


def test_very_long_words_keep_their_weights(model_file):
    sampler = PieceSampler(open(model_file, "rb").read())
    texts = ["日本の東京都" * 12_000, " " * 3_000 + "x", "\U0001f642" * 2_000]
    found = sampler.encode(np.arange(3, dtype=np.uint64), texts)
    assert [sampler.decode(row) for row in found] == texts and np.isfinite(sampler.bounds).all()
