"""Groups of documents with equal text, found in an extendible-hash index on shared files.

The index has one entry for each different text, stored in bucket folders. A bucket owns a range of
64-bit keys: the keys that start with its bits. A directory maps the leading bits of a key to its
bucket. As long as a bucket holds more entries than its capacity, the directory doubles (it looks at
one more bit) and the overfull buckets split; slots whose buckets were not overfull keep sharing one.

Texts go to the task that owns their bucket, and equal ones meet there: texts with one key are a
chain whose members are told apart by their bytes. Before that, copies are folded where they are read,
so a text that a third of all documents repeat reaches its owner at most ``FOLDS`` times.

Everything here is DataFrame expressions: no Python runs on the executors.
"""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault.llm.storage import materialise
from tickvault.session import scratch_path

#: Characters that do not count when texts are compared.
BLANKS = " \t\n\x0b\x0c\r"

#: Entries a bucket holds before it splits; leading key bits a directory looks at, at first and at most.
BUCKET_CAPACITY = 100_000
FIRST_DEPTH = 5
LAST_DEPTH = 24

#: Copies of one text that can reach the owner of its bucket.
FOLDS = 64


def without_blanks(text: Column) -> Column:
    """``text`` without its blank characters; null counts as empty."""
    return reduce(lambda kept, blank: F.replace(kept, F.lit(blank), F.lit("")), BLANKS, F.coalesce(text, F.lit("")))


def _slot(key: Column, depth: int) -> Column:
    """The directory slot of a key: its leading ``depth`` bits."""
    return F.shiftrightunsigned(key, 64 - depth).cast("int")


def build_directory(entries: DataFrame, capacity: int = BUCKET_CAPACITY) -> tuple[int, list[int]]:
    """The directory's depth, and for each slot the bucket that owns its keys.

    A bucket is named by the first slot that leads to it. ``entries`` has a ``key`` column. The
    driver sees one count for each slot, which is about one number for each bucket. Entries of a
    single key cannot be split, so the doubling also ends when it no longer helps."""
    depth, before = FIRST_DEPTH, -1
    while True:
        slots = entries.groupBy(_slot(F.col("key"), depth).alias("slot")).count().collect()
        counts = {row["slot"]: row["count"] for row in slots}
        fullest = max(counts.values(), default=0)
        if fullest <= capacity or fullest == before or depth == LAST_DEPTH:
            break
        depth, before = depth + 1, fullest
    buckets = list(range(2**depth))
    for shared in range(depth - FIRST_DEPTH):  # neighbours that fit into one bucket were never split
        width = 2**shared
        for start in range(0, 2**depth, 2 * width):
            both = range(start, start + 2 * width)
            unsplit = buckets[start] == buckets[start + width - 1] and len({buckets[i] for i in both}) == 2
            if unsplit and sum(counts.get(i, 0) for i in both) <= capacity:
                buckets[start : start + 2 * width] = [start] * (2 * width)
    return depth, buckets


def bucket_of(key: Column, depth: int, buckets: list[int]) -> Column:
    """The bucket that the directory names for a key."""
    directory = F.split(F.lit(",".join(map(str, buckets))), ",").cast("array<int>")  # one literal, however long
    return F.element_at(directory, _slot(key, depth) + 1)


def write_index(spark: SparkSession, texts: DataFrame) -> DataFrame:
    """One entry for each different text of ``texts`` (bucket, key, plain, points, doc_id), in one folder for each bucket."""
    # Longest text first, then smallest id, as one decimal: Spark folds decimals in a hash table, structs only by sorting.
    wide = F.lit(Decimal(2**64))
    points = F.when(F.col("doc_id").isNotNull(), F.coalesce("points", F.lit(0))).cast("decimal(12,0)")
    folded = (
        texts.withColumn("fold", F.spark_partition_id() % FOLDS)
        .groupBy("bucket", "key", "plain", "fold")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.max(points).alias("longest"),
            F.max(points * wide - F.col("doc_id").cast("decimal(20,0)")).alias("best"),
        )
    )
    entries = (
        folded.repartition("bucket")
        .groupBy("bucket", "key", "plain")
        .agg(F.sum("copies").alias("group_size"), F.max("longest").alias("longest"), F.max("best").alias("best"))
        .select(
            "bucket",
            "key",
            F.sha2("plain", 256).alias("text_sha256"),
            "group_size",
            (F.col("longest") * wide - F.col("best")).cast("long").alias("keep_id"),
        )
    )
    path = scratch_path(spark, "text-index")
    entries.write.partitionBy("bucket").parquet(path)
    return spark.read.schema(entries.schema).parquet(path)


def group_equal_texts(
    spark: SparkSession, documents: DataFrame, capacity: int = BUCKET_CAPACITY, key_bits: int = 64
) -> DataFrame:
    """One row for each row of ``documents`` (``doc_id``, ``text``), with the row that stays for it.

    Texts are equal if they are identical without blanks (space, tab to carriage return); a null
    text is an empty one. Of equal texts the longest original stays (in code points), and of those
    the one with the smallest doc_id. A row without a doc_id only stays (with a null keep_id) if all
    rows of its group lack one. Rows that repeat a doc_id and its text stay or go together. An empty
    table gives an empty result; other columns are ignored.

    Returns doc_id, keep_id, group_size, kept and text_sha256 (of the text without blanks).
    ``key_bits`` shortens the keys, for tests in which they collide."""
    plain = documents.select("doc_id", F.length("text").alias("points"), without_blanks(F.col("text")).alias("plain"))
    keyed = plain.withColumn("key", F.shiftleft(F.xxhash64("plain"), 64 - key_bits))
    rows = materialise(spark, keyed.select("doc_id", "key", F.sha2("plain", 256).alias("text_sha256")), "text-keys")
    depth, buckets = build_directory(materialise(spark, rows.select("key").distinct(), "different-keys"), capacity)
    bucket = bucket_of(F.col("key"), depth, buckets)
    index = write_index(spark, keyed.withColumn("bucket", bucket))
    return rows.withColumn("bucket", bucket).join(index, ["bucket", "key", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def drop_equal_texts(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """``documents`` without the copies that :func:`group_equal_texts` drops, all columns unchanged.

    Rows without a doc_id stay."""
    dropped = group_equal_texts(spark, documents.select("doc_id", "text")).where("not kept").select("doc_id").distinct()
    return documents.join(dropped, "doc_id", "left_anti")
