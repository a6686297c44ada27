"""Token ids against the tiktoken library's own, and lossless decoding."""

import os
import random

import numpy as np
import pytest
import tiktoken

from tickvault.llm import byte_pairs
from tickvault.llm.byte_pairs import SPLIT_PATTERN, Merges, encode_texts, read_ranks


@pytest.fixture(scope="module", params=["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"])
def rank_file(request):
    return os.path.join(os.environ["TOKENIZER_DIR"], request.param)


def library(ranks):
    return tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def odd_texts():
    rng = random.Random(11)
    parts = ["'s", "'", " ", "  ", "\n", "\t", "the", "Token", "ization", "<|endoftext|>", "é", "日本", "🙂", "\u0000", " ",
             " ", "12", "٣", "!!", "a" * 40, "\r\n", ".", "\U000323b0", "꟎", "͸", "�"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(3000)]
    return [None, "", " ", "x", "".join(rng.choices("abcdefgh", k=30_000)), " " * 5_000, "word " * 20_000, *texts]


def test_matches_the_library_and_decodes(spark, rank_file, monkeypatch):
    monkeypatch.setattr(byte_pairs, "CACHE_CHARACTERS", 100)
    texts = odd_texts()
    encoding = library(read_ranks(rank_file))
    table = spark.createDataFrame([(i, text, b"x") for i, text in enumerate(texts)], "doc_id long, text string, ids binary")
    rows = encode_texts(spark, table, rank_file).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == encoding.encode_ordinary(text), repr(text[:80])
        assert bytes(row.decoded) == text.encode()
    assert encode_texts(spark, table.limit(0), rank_file).collect() == []


def test_merges_follow_the_ranks_one_by_one():
    """A made-up vocabulary with equal chances for overlapping pairs, against a plain search for the next merge."""
    rng = random.Random(5)
    ranks = {bytes([c]): c for c in range(256)}
    for _ in range(300):
        known = [t for t in ranks if set(t) <= set(b"abc")]
        ranks.setdefault(rng.choice(known) + rng.choice(known), len(ranks))
    words = {bytes(rng.choices(b"abc", k=rng.randint(1, 40))) for _ in range(500)}
    got = Merges(ranks).of(list(words))
    for word in words:
        parts = [word[i : i + 1] for i in range(len(word))]
        while word not in ranks:
            rank, at = min((ranks.get(a + b, 10**9), i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)))
            if rank == 10**9:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        want = [ranks[word]] if word in ranks else [ranks[part] for part in parts]
        assert np.frombuffer(got[word], "<u4").tolist() == want
