"""Token counts of whole texts under a SentencePiece BPE model, without encoding each text.

No piece of such a model continues after a word into the next space. So a text
falls apart into pre-tokens (a run of spaces and the word behind it) whose token
counts add up to the text's. Two tiers give a pre-token's count:

1. a table of frequent pre-tokens, broadcast once. It holds the words that the
   vocabulary itself has as pieces: the words that were most frequent when the
   vocabulary was made. It has at most one entry for each piece.
2. each worker's cache of the words it has met; only words new to the worker are encoded.

Counting happens where the text is read; no pre-token is ever shuffled.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault.llm.workers import once_per_worker

SPACE = "▁"

#: Words a worker's cache holds before it starts afresh, and the longest word it keeps, in characters.
CACHE_WORDS = 500_000
CACHE_WORD_LENGTH = 64

_PRE_TOKENS = re.compile(f"[ {SPACE}]*[^ {SPACE}]+|[ {SPACE}]+")


def frequent_words(model: bytes) -> dict[str, int]:
    """Token counts of the words that the vocabulary has as pieces of their own.

    Raises a ValueError for a model whose pieces cross from a word into the next one, or that
    changes texts before it encodes them: their token counts do not add up by words."""
    from sentencepiece import sentencepiece_model_pb2 as messages

    proto = messages.ModelProto()
    proto.ParseFromString(model)
    pieces = [p.piece for p in proto.pieces if p.type == p.NORMAL]
    rules = proto.normalizer_spec
    if (
        any(SPACE in p.lstrip(SPACE) for p in pieces)
        or any(p.type == p.USER_DEFINED for p in proto.pieces)
        or rules.precompiled_charsmap
        or rules.remove_extra_whitespaces
        or not rules.add_dummy_prefix
        or proto.trainer_spec.model_type != proto.trainer_spec.BPE
    ):
        raise ValueError("token counts do not add up by words for this model")
    words = [p[1:] for p in pieces if len(p) > 1 and p[0] == SPACE and p[1] != SPACE]
    encoder = sentencepiece.SentencePieceProcessor(model_proto=model)
    return dict(zip(words, map(len, encoder.encode(words)), strict=True))


class WordCounts(dict):
    """Token counts by word (without the space before it); a word that is missing gets encoded."""

    def __init__(self, model: bytes, frequent: dict[str, int]) -> None:
        super().__init__(frequent)
        self.frequent = frequent
        self.encoder = sentencepiece.SentencePieceProcessor(model_proto=model)

    def __missing__(self, word: str) -> int:
        count = len(self.encoder.encode(word)) if word else 1  # a lone space is one piece
        if len(word) <= CACHE_WORD_LENGTH:
            if len(self) >= CACHE_WORDS + len(self.frequent):
                self.clear()
                self.update(self.frequent)
            self[word] = count
        return count

    def of(self, text: str | None) -> int:
        """The number of tokens of a whole text."""
        if not text:
            return 0
        if "  " in text or text[0] == " " or SPACE in text:  # longer runs of spaces are pieces of their own
            return sum(self[token[1:]] for token in _PRE_TOKENS.findall(" " + text))
        return sum(map(self.__getitem__, text.split(" ")))


def count_tokens(spark: SparkSession, documents: DataFrame, model_file: str, limit: int = 4096) -> DataFrame:
    """doc_id, n_bytes (UTF-8), n_tokens and over_limit (more than ``limit`` tokens) of each row.

    Counts are those of the SentencePiece library for the whole text, without begin or end tokens.
    A null or empty text has none. Repeated rows are counted each; other columns are ignored.
    ``model_file`` is read on the driver and broadcast; such files have a few megabytes."""
    with open(model_file, "rb") as file:
        model = file.read()
    shared = spark.sparkContext.broadcast((model, frequent_words(model)))
    key = f"token-counts-{uuid.uuid4().hex}"

    @F.pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counts = once_per_worker(key, lambda: WordCounts(*shared.value))
        for texts in batches:
            yield pd.Series([counts.of(text) for text in texts], dtype="int64")

    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    counted = documents.select("doc_id", n_bytes.alias("n_bytes"), tokens("text").alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
