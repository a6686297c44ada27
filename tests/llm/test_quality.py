"""The byte network: fast and plain forms agree, and held-out accuracy."""

import random

import numpy as np

from tickvault.llm.quality import CHUNK_BYTES, CHUNK_STRIDE, chunks_of, score_quality, train
from tickvault.llm.queries import quality_scores_query
from tickvault.llm.storage import read_corpus

WORDS = "a plain sentence about the weather, the sea and people who live there with their boats. It was".split()
JUNK = "BUY!! NOW!! $$$ ### "  # made up for the test


def prose(words, seed=0):
    return " ".join(random.Random(seed).choices(WORDS, k=words))


def test_chunks_cover_the_whole_text():
    for size in (0, 1, CHUNK_BYTES, CHUNK_BYTES + 1, 5 * CHUNK_STRIDE + 77):
        text = "".join(chr(97 + i % 26) for i in range(size))
        chunks = chunks_of(text)
        rebuilt = b"".join(row[:CHUNK_STRIDE].tobytes() for row in chunks[:-1]) + chunks[-1].tobytes()
        assert rebuilt.rstrip(b"\0") == text.encode() and (size <= CHUNK_BYTES) == (len(chunks) == 1)
    assert len(chunks_of(None)) == 1


def test_junk_anywhere_decides_and_odd_rows_have_a_score(spark):
    good = [prose(50 * n, n) for n in range(1, 60)]
    poor = [prose(40 * n, -n) + JUNK * (5 + n) for n in range(1, 60)]
    network = train(good + poor, [1] * len(good) + [0] * len(poor), 0.5)
    chunks = chunks_of(prose(900))
    assert np.allclose(network.responses(chunks).max(axis=1), network.strongest(chunks), atol=1e-4)
    texts = [prose(3000, 99), prose(3000, 98) + JUNK * 30, None, "", prose(200, 97) * 1000]
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, quality_score string")
    score = {r.doc_id: r.quality_score for r in score_quality(spark, table, network).collect()}
    assert score[1] < 0.5 and score[1] < score[0] and score[1] < score[4] and score[2] == score[3] and 0 <= score[2] <= 1
    assert score_quality(spark, table.limit(0), network).collect() == []


def test_held_out_accuracy(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    truth = read_corpus(spark, folder, "labels").select("doc_id", "quality")
    rows = quality_scores_query(spark, folder).join(truth, "doc_id").where("held_out and quality is not null").collect()
    good = [r.predicted for r in rows if r.quality == 1]
    poor = [r.predicted for r in rows if r.quality == 0]
    assert len(poor) > 100 and np.mean(good) > 0.98 and np.mean(poor) < 0.25
