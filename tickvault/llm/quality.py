"""A text-quality classifier: a small convolutional network over UTF-8 bytes, in numpy.

A text is cut into overlapping chunks that cover all of it. Learned filters slide over
each chunk, and each filter's strongest response there is kept. A hidden layer turns the
responses into the chunk's evidence of poor quality; the worst chunk decides for the text.
So a page that starts well and goes on with junk is found, whatever its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault.llm.workers import forget_kept

CHUNK_BYTES = 512
CHUNK_STRIDE = 448
FILTERS = 16
FILTER_BYTES = 6
HIDDEN = 8

#: Chunks evaluated at a time: their responses fit into a processor's cache.
BLOCK_CHUNKS = 8

EPOCHS = 8
TEXTS_PER_STEP = 16
LEARNING_RATE = 0.01


def chunks_of(text: str | None) -> np.ndarray:
    """The text's bytes as rows of overlapping chunks; the last one is filled up with zeros.

    A null or empty text is one chunk of zeros."""
    data = np.frombuffer((text or "").encode(), np.uint8)
    count = 1 + max(0, -(-(len(data) - CHUNK_BYTES) // CHUNK_STRIDE))
    padded = np.zeros((count - 1) * CHUNK_STRIDE + CHUNK_BYTES, np.uint8)
    padded[: len(data)] = data
    return np.lib.stride_tricks.sliding_window_view(padded, CHUNK_BYTES)[::CHUNK_STRIDE]


@dataclass
class ByteNetwork:
    """Weights of the network. A filter is a table: what each byte at each of its places adds."""

    filters: np.ndarray  # (places, 256, filters)
    hidden: np.ndarray  # (filters + 1, hidden), the last row is the bias
    output: np.ndarray  # (hidden + 1,)
    prior: float = 0.0  # log-odds of good against poor texts

    def responses(self, chunks: np.ndarray) -> np.ndarray:
        """Every filter at every place of each chunk."""
        places = chunks.shape[1] - len(self.filters) + 1
        total = self.filters[0][chunks[:, :places]]
        for at in range(1, len(self.filters)):
            total += self.filters[at][chunks[:, at : at + places]]
        return total

    @cached_property
    def pair_filters(self) -> np.ndarray:
        """The trained filters as tables of byte pairs, which halves the look-ups."""
        pairs = self.filters[0::2, :, None] + self.filters[1::2, None, :]
        return pairs.reshape(len(pairs), 65_536, -1)

    def strongest(self, chunks: np.ndarray) -> np.ndarray:
        """Each trained filter's strongest response in each chunk."""
        pairs = chunks[:, :-1].astype(np.intp) << 8 | chunks[:, 1:]
        places = chunks.shape[1] - len(self.filters) + 1
        total = np.take(self.pair_filters[0], pairs[:, :places], axis=0)
        more = np.empty_like(total)
        for at in range(1, len(self.pair_filters)):
            total += np.take(self.pair_filters[at], pairs[:, 2 * at : 2 * at + places], axis=0, out=more, mode="clip")
        return total.max(axis=1)

    def evidence(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The hidden layer and the evidence of poor quality for pooled responses."""
        hidden = np.maximum(np.maximum(pooled, 0) @ self.hidden[:-1] + self.hidden[-1], 0)
        return hidden, hidden @ self.output[:-1] + self.output[-1]

    def score(self, text: str | None) -> float:
        """The probability that a text is good."""
        chunks = chunks_of(text)
        worst = -np.inf
        for start in range(0, len(chunks), BLOCK_CHUNKS):
            pooled = self.strongest(chunks[start : start + BLOCK_CHUNKS])
            worst = max(worst, float(self.evidence(pooled)[1].max()))
        return float(1 / (1 + np.exp(np.clip(worst - self.prior, -50, 50))))


def train(texts: list[str | None], good: list[int], good_share: float, seed: int = 11) -> ByteNetwork:
    """A network fitted to ``texts`` by gradient steps (Adam) on the logistic loss.

    Both labels weigh the same in training, whatever their numbers; ``good_share``, the share of
    good texts among all labelled ones, then sets the prior."""
    rng = np.random.default_rng(seed)
    network = ByteNetwork(
        rng.normal(0, 0.3, (FILTER_BYTES, 256, FILTERS)).astype(np.float32),
        rng.normal(0, 0.3, (FILTERS + 1, HIDDEN)).astype(np.float32),
        rng.normal(0, 0.3, HIDDEN + 1).astype(np.float32),
    )
    poor = 1.0 - np.asarray(good, float)
    weight = np.where(poor > 0, 0.5 / max(poor.mean(), 1e-9), 0.5 / max(1 - poor.mean(), 1e-9))
    chunks = [chunks_of(text) for text in texts]
    parameters = [network.filters, network.hidden, network.output]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parameters]
    steps = EPOCHS * -(-len(texts) // TEXTS_PER_STEP)
    order: list[int] = []
    for step in range(1, steps + 1):
        if not order:
            order = rng.permutation(len(texts)).tolist()
        batch, order = order[:TEXTS_PER_STEP], order[TEXTS_PER_STEP:]
        gradients = [np.zeros_like(p) for p in parameters]
        for i in batch:
            _add_gradient(network, chunks[i], poor[i], weight[i] / len(batch), gradients)
        rate = LEARNING_RATE * (1 - step / (steps + 1))
        for p, g, (mean, square) in zip(parameters, gradients, moments, strict=True):
            mean += 0.1 * (g - mean)
            square += 0.01 * (g * g - square)
            p -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
    share = min(max(good_share, 0.01), 0.99)
    network.prior = float(np.log(share / (1 - share)))
    return network


def _add_gradient(network: ByteNetwork, chunks: np.ndarray, poor: float, weight: float, gradients: list[np.ndarray]) -> None:
    """Add one text's gradient, which flows through its worst chunk and the filters' strongest places."""
    pooled = np.concatenate(
        [network.responses(chunks[i : i + BLOCK_CHUNKS]).max(axis=1) for i in range(0, len(chunks), BLOCK_CHUNKS)]
    )
    hidden, evidence = network.evidence(pooled)
    worst = int(evidence.argmax())
    error = weight * (1 / (1 + np.exp(-np.clip(evidence[worst], -50, 50))) - poor)
    to_filters, to_hidden, to_output = gradients
    to_output[:-1] += error * hidden[worst]
    to_output[-1] += error
    back = error * network.output[:-1] * (hidden[worst] > 0)
    to_hidden[:-1] += np.outer(np.maximum(pooled[worst], 0), back)
    to_hidden[-1] += back
    back = (network.hidden[:-1] @ back) * (pooled[worst] > 0)
    place = network.responses(chunks[worst : worst + 1])[0].argmax(axis=0)
    for at in range(len(network.filters)):
        to_filters[at, chunks[worst][place + at], np.arange(len(place))] += back


def quality_score(spark: SparkSession, network: ByteNetwork, text: Column) -> Column:
    """The probability that ``text`` is good; a null text scores like an empty one."""
    shared = spark.sparkContext.broadcast(network)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        forget_kept()
        for texts in batches:
            yield pd.Series([shared.value.score(text) for text in texts], dtype="float64")

    return score(text)


def score_quality(spark: SparkSession, documents: DataFrame, network: ByteNetwork) -> DataFrame:
    """All columns of ``documents`` and ``quality_score``; a column of that name is replaced."""
    return documents.withColumn("quality_score", quality_score(spark, network, F.col("text")))


def drop_poor_texts(spark: SparkSession, documents: DataFrame, network: ByteNetwork, threshold: float = 0.5) -> DataFrame:
    """The rows of ``documents`` whose text scores at least ``threshold``, all columns unchanged."""
    return documents.where(quality_score(spark, network, F.col("text")) >= threshold)
