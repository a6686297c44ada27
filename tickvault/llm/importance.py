"""Importance resampling: draw the documents that look most like a target text collection.

A text's features are its runs of up to ``max_words`` words. An untrained pre-tokeniser splits
the lower-cased text and returns each word with its offsets; a run is the text between the
offsets of its first and its last word. Features are hashed into a fixed number of buckets.
How much more often a bucket occurs in the target than in all documents is its gain, and the
gains of a document's features add up to its weight. Adding random (Gumbel) noise to the
weights and taking the highest scores draws documents in proportion to their likeness.

Texts are split once; the buckets of their features are kept in the shared folder, two bytes for
each. From these, each task sends one count for each bucket, and the gains, one number for each
bucket, go back to all tasks. No feature is ever shuffled.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, pre_tokenizers

from tickvault.llm.storage import materialise
from tickvault.llm.workers import once_per_worker
from tickvault.operators.numbering import number_rows

#: Characters between words: ASCII without letters and digits. All others belong to words.
GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]"

#: Texts are pre-tokenised in parts of about this many characters, cut between words; the splitter is slower on long ones.
PART_CHARACTERS = 5_000

_GAP = re.compile(GAP)
_GAPS = re.compile(GAP + "+")
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def _splitter() -> pre_tokenizers.Split:
    return once_per_worker("word-splitter", lambda: pre_tokenizers.Split(Regex(GAP + "+"), behavior="removed"))


def word_offsets(text: str) -> np.ndarray:
    """The start and end of each word of a lower-cased text."""
    splitter, offsets, start = _splitter(), [np.empty((0, 2), np.int64)], 0
    while start < len(text):
        gap = _GAP.search(text, start + PART_CHARACTERS)
        end = gap.end() if gap else len(text)
        found = splitter.pre_tokenize_str(text[start:end])
        if found:
            offsets.append(np.array([span for _, span in found], np.int64) + start)
        start = end
    return np.concatenate(offsets)


def feature_buckets(text: str | None, buckets: int, max_words: int = 1) -> tuple[np.ndarray, int]:
    """The bucket of each feature of a text, repeats included, and the number of its words."""
    lowered = (text or "").encode().translate(_LOWER).decode()
    offsets = word_offsets(lowered)
    found = []
    for size in range(1, max_words + 1):
        starts, ends = offsets[: len(offsets) - size + 1, 0].tolist(), offsets[size - 1 :, 1].tolist()
        runs = (lowered[a:b] for a, b in zip(starts, ends, strict=True))
        if size > 1:
            runs = (_GAPS.sub(" ", run) for run in runs)
        found.append(np.fromiter((zlib.crc32(run.encode()) for run in runs), np.int64, len(starts)) % buckets)
    return np.concatenate(found), len(offsets)


def _kind(buckets: int) -> str:
    """The narrowest kind of number that holds a bucket."""
    return "<u2" if buckets <= 2**16 else "<u4"


def hash_features(spark: SparkSession, texts: DataFrame, buckets: int, max_words: int = 1) -> DataFrame:
    """doc_id, n_words and found (the packed buckets of all features) of each row of ``texts`` (``doc_id``, ``text``)."""

    @F.pandas_udf("n_words long, found binary")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = (feature_buckets(text, buckets, max_words) for text in batch)
            packed = [(n_words, found.astype(_kind(buckets)).tobytes()) for found, n_words in rows]
            yield pd.DataFrame(packed, columns=["n_words", "found"])

    return materialise(spark, texts.select("doc_id", find("text").alias("done")).select("doc_id", "done.*"), "features")


def count_buckets(hashed: DataFrame, buckets: int) -> DataFrame:
    """bucket and n: how often features fall into each bucket over all rows."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for found in batch["found"]:
                total += np.bincount(np.frombuffer(found, _kind(buckets)), minlength=buckets)
        used = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": used, "n": total[used]})

    return hashed.select("found").mapInPandas(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(documents: DataFrame, target: DataFrame, buckets: int) -> list[int]:
    """For each bucket, 1000 times the logarithm of its share in ``target`` over its share in ``documents``.

    Both are from :func:`hash_features`. Each bucket counts once more than it occurs, so that none has a share of zero."""
    spark = documents.sparkSession
    both = (
        spark.range(buckets)
        .select(F.col("id").cast("int").alias("bucket"))
        .join(count_buckets(documents, buckets).withColumnRenamed("n", "source"), "bucket", "left")
        .join(count_buckets(target, buckets).withColumnRenamed("n", "target"), "bucket", "left")
        .fillna(0)
        .collect()
    )
    source, wanted = sum(row["source"] for row in both), sum(row["target"] for row in both)
    gains = [0] * buckets
    for row in both:
        ratio = (row["target"] + 1) * (source + buckets) / ((row["source"] + 1) * (wanted + buckets))
        gains[row["bucket"]] = int(np.floor(1000 * np.log(ratio)))
    return gains


def weigh_texts(
    spark: SparkSession, documents: DataFrame, target: DataFrame, buckets: int = 10_000, max_words: int = 1
) -> DataFrame:
    """doc_id, n_words, n_features and weight of each row of ``documents`` (``doc_id``, ``text``).

    The weight is the sum of the gains of all features towards the texts of ``target``; a text without
    words, a null one too, has weight 0. Other columns are ignored."""
    hashed = hash_features(spark, documents, buckets, max_words)
    wanted = hash_features(spark, target.select(F.lit(0).alias("doc_id"), "text"), buckets, max_words)
    gains = spark.sparkContext.broadcast(np.array(bucket_gains(hashed, wanted, buckets), np.int64))

    @F.pandas_udf("long")
    def weigh(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([gains.value[np.frombuffer(found, _kind(buckets))].sum() for found in batch], dtype="int64")

    n_features = F.octet_length("found") / np.dtype(_kind(buckets)).itemsize
    return hashed.select("doc_id", "n_words", n_features.cast("long").alias("n_features"), weigh("found").alias("weight"))


def draw_like_target(spark: SparkSession, weighed: DataFrame, percent: int = 10, min_words: int = 20, seed: int = 0) -> DataFrame:
    """``weighed`` (from :func:`weigh_texts`) with each document's score, and its rank if it is drawn.

    The score is the weight plus noise that depends on doc_id and ``seed`` alone. Of the documents with at
    least ``min_words`` words, ``percent`` in a hundred are drawn, rounded down: the highest scores, and of
    equal ones the smallest doc_id first, a missing one last. The others have a null rank."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(2**32)
    noise = F.floor(-1000 * F.ln(-F.ln(share)))
    scored = weighed.withColumn("score", F.col("weight") + noise).withColumn("eligible", F.col("n_words") >= min_words)
    scored = materialise(spark, scored, "scores")
    drawn = scored.where("eligible").count() * percent // 100
    order = [F.col("eligible").desc(), F.col("score").desc(), F.col("doc_id").asc_nulls_last()]
    placed = number_rows(scored, [], order, name="rank")
    return placed.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank"))).drop("eligible")
