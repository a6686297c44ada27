"""Reading corpus tables and keeping intermediate ones in the shared folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tickvault.session import scratch_path

BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def small_batches(spark: SparkSession, size: str = "4m") -> Iterator[None]:
    """While the block runs, texts go to Python workers in batches of about ``size``, unless the session sets a size.

    Spark only counts rows, so each running task holds 10,000 texts in several copies, however long they are."""
    if spark.conf.get(BATCH_BYTES_KEY, None) is not None:
        yield
        return
    spark.conf.set(BATCH_BYTES_KEY, size)
    try:
        yield
    finally:
        spark.conf.unset(BATCH_BYTES_KEY)


def read_corpus(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of ``folder``, with whatever columns it stores."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def materialise(spark: SparkSession, table: DataFrame, purpose: str) -> DataFrame:
    """``table`` written to the cluster's shared checkpoint folder and read back.

    This cuts the lineage: a lost executor costs a re-read, not a recomputation."""
    path = scratch_path(spark, purpose)
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)
