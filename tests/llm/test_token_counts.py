"""Token counts against the library's own encoding of whole texts."""

import os
import random

import pytest
import sentencepiece

from tickvault.llm import token_counts
from tickvault.llm.token_counts import count_tokens, frequent_words


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def odd_texts():
    rng = random.Random(7)
    parts = [" ", "  ", "   ", "\n", "\t", "the", "The", "ation", "▁", "▁▁", "<s>", "</s>", "<unk>", "<0x0A>",
             "é", "日本", "🙂", "\u0000", " ", "12", "!!", "a" * 70, "ß", "\r\n", "."]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(3000)]
    return [None, "", " ", "  ", "a ", " a", "▁", "x" * 20_000, "word " * 20_000, *texts]


def test_matches_whole_text_encoding(spark, model_file, monkeypatch):
    monkeypatch.setattr(token_counts, "CACHE_WORDS", 100)
    texts = odd_texts()
    encoder = sentencepiece.SentencePieceProcessor(model_file=model_file)
    table = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens int")
    rows = count_tokens(spark, table, model_file, limit=8).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        n = len(encoder.encode(text))
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len(text.encode()), n, n > 8), repr(text[:80])
    assert count_tokens(spark, table.limit(0), model_file).collect() == []


def test_models_that_do_not_add_up_are_refused(model_file):
    from sentencepiece import sentencepiece_model_pb2 as messages

    proto = messages.ModelProto()
    proto.ParseFromString(open(model_file, "rb").read())
    proto.pieces[1000].piece = "of▁the"
    with pytest.raises(ValueError):
        frequent_words(proto.SerializeToString())
