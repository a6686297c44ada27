"""Session settings the warehouse relies on.

All instants are UTC: business dates are UTC midnights and years are UTC years,
so every job pins the session zone before it builds a plan.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC, keep adaptive execution on, and read JSON objects that repeat a key."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Lineage is cut by writing to this folder, never to a machine-local one.
    When the session names none, a folder under the SQL warehouse folder is used.
    """
    configured = spark.sparkContext.getCheckpointDir() or spark.conf.get(CHECKPOINT_KEY, None)
    if not configured:
        # The SQL warehouse folder is shared storage on a cluster; keep checkpoints beside it.
        configured = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir()


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint root for one run's intermediate table."""
    root = checkpoint_root(spark)
    return os.path.join(root, f"{purpose}-{uuid.uuid4().hex}")


def materialise(table: DataFrame, purpose: str) -> DataFrame:
    """``table`` written once to the shared checkpoint folder and read back, which cuts its lineage."""
    spark = table.sparkSession
    path = scratch_path(spark, purpose)
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)
