"""The live feed from end to end: frames become published events, and these are loaded and accounted for."""

from __future__ import annotations

import os
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault.sources.sinks import read_side_output
from tickvault.streaming import ingest


def relay_kline_topic(
    spark: SparkSession,
    frames_path: str,
    topic_path: str,
    warehouse: str,
    checkpoint_location: str,
    symbols: list[str] | None = None,
    clock: Callable[[], datetime] = ingest.wall_clock,
    name: str = "relay",
) -> DataFrame:
    """Publish the landed frames as events, load what was published, and say what became of each asset's events.

    Both halves keep their own checkpoint under ``checkpoint_location``, so a run that stopped in either goes on
    where it was, and its figures cover all runs. published_events = repeated_events (messages beyond the first of
    their seq) + stored_points + skipped_events. Frames and messages that cannot be decoded are quarantined."""
    publishing, loading = (os.path.join(checkpoint_location, half) for half in ("publish", "load"))
    ingest.publish_kline_events(
        spark, frames_path, topic_path, publishing, symbols, name=f"{name}-publish", sink_format="parquet"
    ).awaitTermination()
    messages = os.path.join(topic_path, "events")
    ingest.ingest_event_topic(spark, messages, warehouse, loading, clock, name=name, messages=True).awaitTermination()
    return account_for_events(spark, messages, warehouse, f"stream-{name}-{ingest.stream_id(spark, loading)}-")


def account_for_events(spark: SparkSession, messages_path: str, warehouse: str, loads: str) -> DataFrame:
    """Per asset, the messages published under ``messages_path`` and the points that the loads whose ids begin with ``loads`` stored."""
    messages = spark.read.schema("key string, value string").option("recursiveFileLookup", "true").parquet(messages_path)
    published = ingest.decode_messages(messages).filter(F.col("seq").isNotNull()).groupBy("asset_id").agg(
        F.count(F.lit(1)).alias("published_events"),
        (F.count(F.lit(1)) - F.count_distinct("seq")).alias("repeated_events"),
        F.max("event_time").alias("last_event_time"),
    )
    stored = read_side_output(spark, warehouse, ingest.STORED_POINTS, "asset_id string").filter(F.col("load_id").startswith(loads))
    stored = stored.groupBy("asset_id").agg(F.count(F.lit(1)).alias("stored"))
    points = F.coalesce("stored", F.lit(0))
    return published.join(stored, "asset_id", "left").select(
        "asset_id", "published_events", "repeated_events", points.alias("stored_points"),
        (F.col("published_events") - F.col("repeated_events") - points).alias("skipped_events"), "last_event_time",
    )
