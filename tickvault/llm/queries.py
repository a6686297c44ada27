"""Each corpus operator applied to its whole table of a folder, with production parameters."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault.llm.byte_pairs import encode_texts
from tickvault.llm.decontamination import find_leaks
from tickvault.llm.exact_dedup import group_equal_texts
from tickvault.llm.fill_in_middle import restore_text, rearrange_texts
from tickvault.llm.importance import draw_like_target, weigh_texts
from tickvault.llm.languages import identify_languages, learn_languages
from tickvault.llm.pieces import sample_pieces
from tickvault.llm.quality import ByteNetwork, score_quality, train
from tickvault.llm.repeated_passages import remove_repeated_passages
from tickvault.llm.samples import fold, sample_per_label
from tickvault.llm.simhash import group_near_duplicates
from tickvault.llm.storage import read_corpus
from tickvault.llm.surrogates import replace_personal_data
from tickvault.llm.token_counts import count_tokens
from tickvault.llm.url_filter import ALLOW, BLOCK, UrlRule, filter_urls

URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)

#: Documents of each language, and of each quality label, that a classifier learns from at most.
DOCUMENTS_PER_LANGUAGE = 1_000
DOCUMENTS_PER_QUALITY = 1_000


def tokenizer_file(name: str) -> str:
    """A tokenizer's file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def url_verdicts_query(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each crawled page may be used, by the rule that fits its URL best."""
    return filter_urls(spark, read_corpus(spark, folder, "pages").select("page_id", "url"), URL_RULES)


def equal_texts_query(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, which of all documents with the same text stays."""
    return group_equal_texts(spark, read_corpus(spark, folder, "documents"))


def token_counts_query(spark: SparkSession, folder: str) -> DataFrame:
    """How many tokens each document has, and whether it exceeds a context window."""
    return count_tokens(spark, read_corpus(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))


def near_duplicates_query(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash and its group of near duplicates."""
    return group_near_duplicates(spark, read_corpus(spark, folder, "documents"), shingle_words=4, max_bits=4)


def languages_query(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, learned from the labelled documents outside the held-out quarter."""
    documents = read_corpus(spark, folder, "documents")
    held_out = fold(F.col("doc_id"), 4) == 2
    sample = sample_per_label(documents, documents.where(~held_out), "lang", DOCUMENTS_PER_LANGUAGE)
    found = identify_languages(spark, documents, learn_languages(sample))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", F.size("spans").alias("n_spans"))


def quality_network(spark: SparkSession, folder: str) -> ByteNetwork:
    """A network learned from the labelled documents outside the held-out third."""
    labels = read_corpus(spark, folder, "labels").where("quality is not null").where(fold(F.col("doc_id"), 3) != 1)
    sample = sample_per_label(read_corpus(spark, folder, "documents"), labels, "quality", DOCUMENTS_PER_QUALITY)
    rows = sample.orderBy(F.xxhash64("text", "quality"), "text").collect()
    good_share = labels.agg(F.avg("quality")).first()[0]
    return train([r.text for r in rows], [r.quality for r in rows], 0.5 if good_share is None else good_share)


def quality_scores_query(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is of good quality."""
    scored = score_quality(spark, read_corpus(spark, folder, "documents").select("doc_id", "text"), quality_network(spark, folder))
    return scored.select(
        "doc_id",
        (fold(F.col("doc_id"), 3) == 1).alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= 0.5).cast("int").alias("predicted"),
    )


def benchmark_leaks_query(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents contain which benchmark items."""
    return find_leaks(spark, read_corpus(spark, folder, "documents"), read_corpus(spark, folder, "benchmark"))


def sampled_pieces_query(spark: SparkSession, folder: str) -> DataFrame:
    """A sampled segmentation of each document, with proof that it decodes to the same text."""
    return sample_pieces(spark, read_corpus(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))


def pii_surrogates_query(spark: SparkSession, folder: str, key: bytes | None = None) -> DataFrame:
    """Each document with its personal data replaced.

    Without ``key`` a new one is drawn, so that nobody can link surrogates to originals later."""
    return replace_personal_data(spark, read_corpus(spark, folder, "documents"), key or secrets.token_bytes(32))


def repeated_passages_query(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats passages of earlier ones, and a digest of the rest."""
    found = remove_repeated_passages(spark, read_corpus(spark, folder, "documents"))
    return found.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def byte_pairs_query(spark: SparkSession, folder: str) -> DataFrame:
    """How many byte-level BPE tokens each document has, with digests of the ids and of what they decode to."""
    encoded = encode_texts(spark, read_corpus(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))
    return encoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def fill_in_middle_query(spark: SparkSession, folder: str) -> DataFrame:
    """Each document as a fill-in-the-middle training text, with proof that the original can be rebuilt."""
    done = rearrange_texts(read_corpus(spark, folder, "documents"))
    return done.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restore_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )


def importance_query(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's likeness to the benchmark texts, and the tenth that is drawn for it."""
    documents, target = read_corpus(spark, folder, "documents"), read_corpus(spark, folder, "benchmark")
    drawn = draw_like_target(spark, weigh_texts(spark, documents, target), percent=10, min_words=20, seed=2024)
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
