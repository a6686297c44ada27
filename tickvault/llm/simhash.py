"""SimHash fingerprints of word shingles, and groups of documents with close fingerprints.

Two fingerprints that differ in at most ``max_bits`` bits agree in at least one of
``max_bits`` + 1 blocks of bits. So each fingerprint goes to one group for each block, by the
block's value, and every close pair meets in a group. That is a fixed number of rows for each
fingerprint at any size of the corpus.

Within a group, close pairs are found with a vantage-point tree. A node splits fingerprints by
their Hamming distance to a vantage point: up to its radius they are inside, else outside. By
the triangle inequality a pair within ``max_bits`` is separated only if the outer one lies
within ``max_bits`` of the boundary, so only those visit the inside too. The result is a
spanning forest of the close pairs: never more links than fingerprints, however many copies lie
close together. Equal fingerprints are folded together before all this.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault.llm.components import connected_components
from tickvault.llm.storage import materialise
from tickvault.llm.workers import forget_kept

HASH_SEED = 42

#: Rows that a task should link at a time; a tree's leaf compares all of its own with each other.
SHARD_SIZE = 200_000
LEAF_SIZE = 1_000

_LOW_BITS = np.uint64(0x0101010101010101)
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """The 64-bit SimHash of a text's word shingles.

    A-Z is lower-cased and words are runs of characters that are not blank. A shingle is
    ``shingle_words`` words joined by spaces, repeats included; a shorter text is one shingle, and
    a text without words has fingerprint 0. A bit is set if more than half of the shingles' XXH64
    values have it."""
    words = (text or "").encode().translate(_LOWER).split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size)), strict=False))
    hashes = np.array([xxhash.xxh64_intdigest(shingle, HASH_SEED) for shingle in shingles], np.uint64)
    counts = np.zeros(64, np.int64)
    for block in range(0, len(hashes), 255):  # a byte holds the count of one bit over up to 255 hashes
        part = hashes[block : block + 255]
        sums = [((part >> np.uint64(bit)) & _LOW_BITS).sum(dtype=np.uint64) for bit in range(8)]
        counts += np.array(sums, np.uint64).view(np.uint8).reshape(8, 8).T.reshape(-1)
    return sum(1 << bit for bit in np.flatnonzero(2 * counts > len(hashes)).tolist())


def with_fingerprints(documents: DataFrame, shingle_words: int = 4) -> DataFrame:
    """doc_id and signature (the fingerprint as a signed long) of each row."""

    @F.pandas_udf("long")
    def signature(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        forget_kept()
        for texts in batches:
            values = np.fromiter((fingerprint(text, shingle_words) for text in texts), np.uint64, len(texts))
            yield pd.Series(values.view(np.int64))

    return documents.select("doc_id", signature("text").alias("signature"))


def bit_blocks(signature: Column, blocks: int) -> Column:
    """The values of ``blocks`` blocks of bits that cover a fingerprint, each beside its block's number."""
    stops = [64 * i // blocks for i in range(blocks + 1)]
    values = [F.shiftrightunsigned(signature, a).bitwiseAND(2 ** (b - a) - 1) for a, b in pairwise(stops)]
    return F.array(*[F.struct(F.lit(i).alias("block"), value.alias("value")) for i, value in enumerate(values)])


class _Forest:
    """Groups of numbered fingerprints, joined a block of pairs at a time."""

    def __init__(self, size: int) -> None:
        self.root = np.arange(size)

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            a, b = self.root[a], self.root[b]
            apart = a != b
            if not apart.any():
                return
            low, high = np.minimum(a, b)[apart], np.maximum(a, b)[apart]
            np.minimum.at(self.root, high, low)
            while True:
                up = self.root[self.root]
                if (up == self.root).all():
                    break
                self.root = up
            a, b = low, high


def link_group(signatures: np.ndarray, members: np.ndarray, forest: _Forest, max_bits: int) -> None:
    """Join all close pairs among the ``members`` (places in ``signatures``) of a group."""
    stack = [(members, members[:0])]
    rng = np.random.default_rng(1)
    while stack:
        own, guests = stack.pop()
        if not len(own) or len(own) + len(guests) < 2:
            continue
        split = False
        if len(own) > LEAF_SIZE:
            centre = signatures[own[rng.integers(len(own))]]
            distance = np.bitwise_count(signatures[own] ^ centre).astype(np.int64)
            radius = int(np.median(distance))
            radius -= radius == distance.max()
            inside = distance <= radius
            split = inside.any() and not inside.all()
        if split:
            away = np.bitwise_count(signatures[guests] ^ centre).astype(np.int64)
            near = own[~inside & (distance <= radius + max_bits)]
            stack.append((own[inside], np.concatenate([near, guests[away <= radius + max_bits]])))
            stack.append((own[~inside], guests[away > radius - max_bits]))
            continue
        others = np.concatenate([own, guests])
        for start in range(0, len(own), 256):
            block = own[start : start + 256]
            rest = others[start:]
            for at in range(0, len(rest), 4_096):
                part = rest[at : at + 4_096]
                close = np.bitwise_count(signatures[block][:, None] ^ signatures[part][None, :]) <= max_bits
                i, j = np.nonzero(close)
                forest.join(block[i], part[j])


def close_signatures(spark: SparkSession, signatures: DataFrame, max_bits: int) -> DataFrame:
    """Links (``a``, ``b``) that connect all ``signature`` values within ``max_bits`` bits of each other.

    Chains of these links connect exactly the values that chains of close pairs connect."""
    blocks = max(2, max_bits + 1)
    shards = math.ceil(signatures.count() * blocks / SHARD_SIZE)

    def link(shard: pd.DataFrame) -> pd.DataFrame:
        values, node = np.unique(shard["signature"].to_numpy(), return_inverse=True)
        group = shard["block"].to_numpy().astype(np.int64) << 56 | shard["value"].to_numpy()
        order = np.argsort(group, kind="stable")
        forest = _Forest(len(values))
        for members in np.split(node[order], np.flatnonzero(np.diff(group[order])) + 1):
            if len(members) > 1:
                link_group(values.view(np.uint64), members, forest, max_bits)
        linked = forest.root != np.arange(len(values))  # each group is linked to its smallest value
        return pd.DataFrame({"a": values[linked], "b": values[forest.root[linked]]})

    dealt = signatures.select("signature", F.explode(bit_blocks(F.col("signature"), blocks)).alias("at"))
    dealt = dealt.select("signature", "at.block", "at.value")
    shard = F.pmod(F.xxhash64("block", "value"), F.lit(max(1, shards))).alias("shard")
    return dealt.groupBy(shard).applyInPandas(link, "a long, b long")


def group_near_duplicates(
    spark: SparkSession, documents: DataFrame, shingle_words: int = 4, max_bits: int = 4
) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id of each row of ``documents`` (``doc_id``, ``text``).

    Documents are linked if their fingerprints differ in at most ``max_bits`` bits; component_id is
    the smallest doc_id that links lead to, the document's own included. Texts without words, null
    ones too, have fingerprint 0 and are linked like any others. Rows without a doc_id get their
    group's component_id (null if the group has no doc_id). Other columns are ignored."""
    rows = materialise(spark, with_fingerprints(documents, shingle_words), "fingerprints")
    lowest = rows.groupBy("signature").agg(F.min("doc_id").alias("lowest"))
    different = materialise(spark, lowest, "signatures")
    members = connected_components(spark, close_signatures(spark, different, max_bits))
    grouped = different.join(members.withColumnRenamed("node", "signature"), "signature", "left")
    grouped = grouped.select("signature", "lowest", F.coalesce("component", "signature").alias("component"))
    smallest = grouped.groupBy("component").agg(F.min("lowest").alias("component_id"))
    named = grouped.join(smallest, "component").select("signature", "component_id")
    return rows.join(named, "signature").select(
        "doc_id", F.lower(F.lpad(F.hex("signature"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``documents`` with one document of each near-duplicate group, the one with the smallest doc_id.

    All columns stay. Rows without a doc_id stay."""
    groups = group_near_duplicates(spark, documents.select("doc_id", "text"), shingle_words, max_bits)
    return documents.join(groups.where("doc_id != component_id").select("doc_id").distinct(), "doc_id", "left_anti")
