"""Weights, scores and ranks against a plain count of all features."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from tickvault.llm import importance
from tickvault.llm.importance import draw_like_target, weigh_texts


def features(text, max_words):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    return words, [" ".join(words[i : i + k]) for k in range(1, max_words + 1) for i in range(len(words) - k + 1)]


def expected(rows, target, buckets, max_words, percent, min_words, seed):
    def counts(texts):
        return Counter(zlib.crc32(f.encode()) % buckets for text in texts for f in features(text, max_words)[1])

    source, wanted = counts(text for _, text in rows), counts(target)
    big_s, big_t = source.total(), wanted.total()
    gain = [
        math.floor(1000 * math.log((wanted[b] + 1) * (big_s + buckets) / ((source[b] + 1) * (big_t + buckets))))
        for b in range(buckets)
    ]
    out = []
    for doc_id, text in rows:
        words, found = features(text, max_words)
        weight = sum(gain[zlib.crc32(f.encode()) % buckets] for f in found)
        h = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
        out.append((doc_id, len(words), len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    eligible = sorted((row for row in out if row[1] >= min_words), key=lambda row: (-row[4], row[0]))
    rank = {row[0]: i + 1 for i, row in enumerate(eligible[: percent * len(eligible) // 100])}
    return sorted((*row, rank.get(row[0])) for row in out)


@pytest.mark.parametrize("max_words", [1, 3])
def test_matches_a_plain_count(spark, max_words):
    rng = random.Random(13)
    words = ["The", "the", "É", "é", "market", "x9", "日本", " ", "don't", "a-b", "PRICE", "🙂"]
    gaps = [" ", "  ", "\n", ", ", "\x00"]
    texts = ["".join(rng.choice(words) + rng.choice(gaps) for _ in range(rng.randint(0, 60))) for _ in range(300)]
    rows = [(i - 50, text) for i, text in enumerate([None, "", "...", "one", "market " * 200_000, *texts])]
    target = [None, "the market price", "Market prices", *texts[:3]]
    table = spark.createDataFrame([(*row, 1) for row in rows], "doc_id long, text string, weight int").repartition(5)
    wanted = spark.createDataFrame([(text,) for text in target], "text string")
    got = draw_like_target(spark, weigh_texts(spark, table, wanted, 97, max_words), percent=30, min_words=5, seed=9)
    assert got.columns == ["doc_id", "n_words", "n_features", "weight", "score", "rank"]
    assert sorted(map(tuple, got.collect())) == expected(rows, target, 97, max_words, 30, 5, 9)


def test_long_texts_are_cut_between_words(monkeypatch):
    monkeypatch.setattr(importance, "PART_CHARACTERS", 7)
    text = "ab cdefghijklmnop  q r,s " * 20 + "end"
    assert [text[a:b] for a, b in importance.word_offsets(text).tolist()] == re.findall("[a-z]+", text)


def test_empty_tables_ids_that_are_missing_and_repeated(spark):
    table = spark.createDataFrame([(None, "a b"), (None, "a b"), (3, "a b"), (3, "a b")], "doc_id long, text string")
    none = table.limit(0)
    assert draw_like_target(spark, weigh_texts(spark, none, table)).collect() == []
    rows = draw_like_target(spark, weigh_texts(spark, table, none), percent=100, min_words=1).collect()
    assert sorted(row["rank"] for row in rows) == [1, 2, 3, 4] and len({(r.doc_id, r.score) for r in rows}) == 2
