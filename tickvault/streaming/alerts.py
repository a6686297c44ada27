"""Alerts on the live event topic: a series' price has moved by a set share since its last alert.

Each series keeps three numbers between micro-batches: its reference price and the place of its newest
event. Spark stores them with the stream's checkpoint, and the file sink's log takes each alert once, so
a restart or a replayed micro-batch changes nothing.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tickvault.functions.values import payload_number
from tickvault.operators.versions import SERIES_KEY
from tickvault.session import use_utc
from tickvault.streaming.ingest import read_event_topic

# Alerts are raised in Python workers; ship this code with the task so workers need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ALERTS = (
    "event_seq long, asset_id string, data_source_id string, event_time timestamp, "
    "reference_price double, price double, change double"
)
_FOUND = "event_seq long, asset_id string, data_source_id string, micros long, reference_price double, price double"
_STATE = "seq long, micros long, reference double"


def find_alerts(
    events: Iterable[tuple[int, int, float]], state: tuple[int, int, float] | None, threshold: float
) -> tuple[list[tuple[int, int, float, float]], tuple[int, int, float] | None]:
    """The alerts (seq, time, reference, price) of one series' events (seq, time, price) in seq order, and its new state.

    Events that were seen before and late ones are skipped."""
    alerts = []
    for seq, micros, price in events:
        if state is None:
            state = seq, micros, price
            continue
        last_seq, newest, reference = state
        if seq <= last_seq or micros < newest:
            continue
        if abs(price - reference) >= threshold * reference:
            alerts.append((seq, micros, reference, price))
            reference = price
        state = seq, micros, reference
    return alerts, state


def price_alerts(events: DataFrame, threshold: float = 0.005) -> DataFrame:
    """The alerts of a stream of market events, one row each.

    Events without a close above 0 are skipped. The stream must bring each series' events in the order of their seq,
    as a topic keyed by asset does; within a micro-batch any order will do. A task holds three numbers for each
    event that a series has in one micro-batch."""
    priced = events.select(
        *SERIES_KEY, "seq", F.unix_micros("event_time").alias("micros"), payload_number("close").alias("price")
    ).filter("price > 0 AND seq IS NOT NULL AND micros IS NOT NULL")

    def follow(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        batch = pd.concat([part[["seq", "micros", "price"]] for part in parts]).sort_values("seq")
        columns = (batch[c].tolist() for c in ("seq", "micros", "price"))
        alerts, after = find_alerts(zip(*columns, strict=True), state.get if state.exists else None, threshold)
        if after is not None:
            state.update(after)
        found = pd.DataFrame(alerts, columns=["event_seq", "micros", "reference_price", "price"])
        found.insert(1, "asset_id", key[0])
        found.insert(2, "data_source_id", key[1])
        yield found

    alerts = priced.groupBy(*SERIES_KEY).applyInPandasWithState(follow, _FOUND, _STATE, "append", GroupStateTimeout.NoTimeout)
    return alerts.select(
        "event_seq", *SERIES_KEY, F.timestamp_micros("micros").alias("event_time"), "reference_price", "price",
        (F.col("price") / F.col("reference_price") - 1).alias("change"),
    )


def live_price_alerts(
    spark: SparkSession,
    events_path: str,
    alerts_path: str,
    checkpoint_location: str,
    threshold: float = 0.005,
    available_now: bool = True,
    name: str = "alerts",
    source_format: str = "parquet",
    options: dict[str, str] | None = None,
    messages: bool = False,
) -> StreamingQuery:
    """Watch the event topic and write its alerts under ``alerts_path``; :func:`read_alerts` reads them.

    The topic is given as for ``ingest_event_topic``."""
    use_utc(spark)
    events = read_event_topic(spark, events_path, source_format, options, messages)
    writer = price_alerts(events, threshold).writeStream.format("parquet").option("checkpointLocation", checkpoint_location)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.queryName(name).start(alerts_path)


def read_alerts(spark: SparkSession, alerts_path: str) -> DataFrame:
    """The alerts written so far."""
    return spark.read.schema(ALERTS).parquet(alerts_path)
