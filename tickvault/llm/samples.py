"""Folds and bounded samples of labelled documents for training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def sample_per_label(documents: DataFrame, labelled: DataFrame, label: str, per_label: int) -> DataFrame:
    """``label`` and the whole ``text`` of at most ``per_label`` documents of each label.

    ``labelled`` has doc_id and ``label``. The choice depends on the ids alone, so it is the same on
    every run: the ids with the smallest hashes. Each label's size says which hashes can be among
    them, so the scan itself thins a frequent label to little more than twice the rows it needs.
    Only the chosen ids, a bounded number, are sent to the scan of the texts."""
    known = labelled.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", label)
    sizes = known.groupBy(label).agg(F.count("*").alias("label_size"))
    position = F.xxhash64("doc_id") / F.lit(2.0**64) + 0.5  # evenly spread from 0 to 1
    likely = known.join(sizes, label).where(position * F.col("label_size") <= 2 * per_label + 100)
    order = Window.partitionBy(label).orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = likely.withColumn("place", F.row_number().over(order)).where(F.col("place") <= per_label)
    return documents.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id", label)), "doc_id").select(label, "text")
