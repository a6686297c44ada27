"""From raw documents to training tokens: poor texts, copies, near copies and benchmark leaks go, the rest is encoded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickvault.llm.decontamination import drop_leaks
from tickvault.llm.exact_dedup import drop_equal_texts
from tickvault.llm.pieces import sample_pieces
from tickvault.llm.quality import drop_poor_texts
from tickvault.llm.queries import quality_network, tokenizer_file
from tickvault.llm.simhash import drop_near_duplicates
from tickvault.llm.storage import materialise, read_corpus, small_batches


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return drop_poor_texts(spark, docs, quality_network(spark, sf_dir))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of all documents with the same text."""
    return drop_equal_texts(spark, docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group with close SimHash fingerprints."""
    return drop_near_duplicates(spark, docs, shingle_words=4, max_bits=4)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    return drop_leaks(spark, docs, read_corpus(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of each remaining document."""
    return sample_pieces(spark, docs, tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("quality classifier", keep_good_texts),
    ("exact dedup", drop_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("SentencePiece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in order; each one's result is written and read again before the next."""
    docs = read_corpus(spark, sf_dir, "documents")
    with small_batches(spark):
        for name, stage in STAGES:
            docs = materialise(spark, stage(spark, docs, sf_dir), name.lower().replace(" ", "-"))
    return docs
