"""Streaming loads: exchange frames and the decoded market-event topic into the warehouse.

There is no watermark: late events are always accepted, and the warehouse itself
is the only state. Each micro-batch is one load. Its id is made of an id that the
checkpoint folder keeps and the batch number, so streams with other checkpoints never
share one. A replayed micro-batch (after a failure between
the write and the offset commit) excludes its own earlier output when reading
stored history and then takes its place, so it never stores
twice. A micro-batch compares its events with the table of latest versions, not with the history. Events that an earlier batch of the stream has handled are skipped, however the
stream is cut into batches. Within a batch, events are taken in seq order and count as newer than
anything stored.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickvault import schemas
from tickvault.operators import changes, events as E
from tickvault.operators.versions import POINT_KEY
from tickvault.plans.upkeep import latest_and_new_versions, refresh_if_due
from tickvault.session import materialise, use_utc
from tickvault.sources import frames as FR
from tickvault.sources.sinks import one_load, read_side_output, write_side_output
from tickvault.sources.snapshots import path_exists
from tickvault.sources.tables import last_seq, read_stored

STORED_POINTS = "stream_stored_points"
# Instants in published messages keep their microseconds.
MESSAGE_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def wall_clock() -> datetime:
    return datetime.now(timezone.utc)


def stream_id(spark: SparkSession, checkpoint_location: str) -> str:
    """The id of the stream that a checkpoint folder belongs to, drawn when it is first used."""
    path = f"{checkpoint_location.rstrip('/')}/stream-id"
    if not path_exists(spark, f"{path}/_SUCCESS"):
        spark.createDataFrame([(uuid.uuid4().hex,)], "id string").coalesce(1).write.mode("overwrite").text(path)
    return spark.read.text(path).first()[0]


def _kept(rows: DataFrame, purpose: str) -> DataFrame:
    """``rows`` of a micro-batch, dealt by seq to all cores and written once.

    A batch arrives in as few tasks as its files have row groups, however many cores there are."""
    use_utc(rows.sparkSession)  # a stream's own session starts without adaptive execution, which sizes the tasks
    return materialise(rows.repartition("seq"), purpose)


def _not_handled(spark: SparkSession, events: DataFrame, warehouse: str, load_id: str, stream: str) -> DataFrame:
    """The events whose seq no earlier batch of ``stream`` has handled; this batch's are then recorded."""
    name = f"handled_events/{stream}"
    first, last = events.agg(F.min("seq"), F.max("seq")).first()
    handled = read_side_output(spark, warehouse, name, "seq long").filter(F.col("load_id") != load_id)
    if first is not None:
        handled = handled.filter(F.col("seq").between(first, last))
    fresh = events.join(handled.select("seq"), "seq", "left_anti")
    fresh = materialise(fresh, "fresh-events")
    write_side_output(fresh.select("seq"), warehouse, name, load_id)
    return fresh


def describing_events(events: DataFrame, entity: str, described_by: list[str]) -> DataFrame:
    """The events that can change what is stored of an ``entity`` (an id column): only its first one if all
    describe it alike, else all of them.

    Most events just repeat how their asset and source are described, so few have to be put in order."""
    ways = events.groupBy(entity, *described_by).agg(F.min("seq").alias("_first"))
    ways = ways.groupBy(F.col(entity).alias("_entity")).agg(F.min("_first").alias("_first"), F.count(F.lit(1)).alias("_ways"))
    found = events.join(ways, F.col(entity).eqNullSafe(F.col("_entity")))
    return found.filter((F.col("_ways") > 1) | (F.col("seq") == F.col("_first"))).select(*events.columns)


def load_event_batch(
    spark: SparkSession, events: DataFrame, warehouse: str, load_id: str, now: datetime, stream: str | None = None
) -> DataFrame:
    """Change-detect one batch of market events (with a ``seq`` column) and append what changed.

    Events without a seq cannot be told apart or put in order; they go to the quarantine. With
    ``stream``, events that an earlier batch of that stream has handled are skipped. Returns the stored
    point rows with the event's seq."""
    events = _kept(events, "events")
    unordered = events.filter(F.col("seq").isNull()).withColumn("reason", F.lit("missing_seq"))
    write_side_output(unordered, warehouse, "events", load_id)
    events = events.filter(F.col("seq").isNotNull()).dropDuplicates(["seq"])
    if stream is not None:
        events = _not_handled(spark, events, warehouse, load_id, stream)
    else:
        events = materialise(events, "different-events")
    assets, sources = (read_stored(spark, warehouse, name, without=load_id) for name in ("assets", "data_sources"))

    cands = E.canonicalize_events(events, now).select(
        "*",
        F.col("event_seq").alias("load_order"),
        F.lit(load_id).alias("run_id"),
        F.lit(0).alias("page_no"),
        F.col("event_seq").alias("row_no"),
    )
    refresh_if_due(spark, warehouse)
    stored = latest_and_new_versions(spark, warehouse, cands, load_id)
    decisions = changes.changed_points(cands, stored, POINT_KEY, compare_payloads=False)
    seq = {name: last_seq(spark, warehouse, name) for name in ("time_series_data", "assets", "data_sources")}
    new_points = materialise(changes.append_versions(cands, decisions, seq["time_series_data"], load_id), "new-points")
    asset_c = E.stream_asset_candidates(describing_events(events, "asset_id", ["symbol", "provider", "data_source_id"]), now)
    source_c = E.stream_source_candidates(describing_events(events, "data_source_id", ["provider", "event_type"]), now)

    with one_load(spark, warehouse, load_id, load_id.rpartition("-")[0]) as load:
        load.append(new_points, "time_series_data")
        load.append(_stored(asset_c, changes.changed_assets(asset_c, assets), seq["assets"], load_id), "assets")
        load.append(_stored(source_c, changes.changed_sources(source_c, sources), seq["data_sources"], load_id), "data_sources")
    stored_rows = new_points.select(
        F.col("event_seq"), "id", "asset_id", "data_source_id", "business_date", "business_year", "payload",
        "payload_hash", "source_record_key",
    )
    write_side_output(stored_rows, warehouse, STORED_POINTS, load_id)
    return stored_rows


def _stored(candidates: DataFrame, decisions: DataFrame, max_seq: int, load_id: str) -> DataFrame:
    """The candidates judged stored. A candidate's run_id and load_order are its event's seq."""
    kept = candidates.join(
        decisions.filter(F.col("decision") == "stored").select("run_id"), on="run_id", how="left_semi"
    )
    return kept.withColumn("document_id", changes.storage_id(F.lit(load_id), F.col("id"), F.col("run_id"))).withColumn(
        "seq", F.lit(max_seq) + F.col("load_order")
    )


def _start(
    stream: DataFrame,
    handle: Callable[[DataFrame, int], None],
    checkpoint_location: str,
    available_now: bool,
    name: str,
) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint_location).queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def ingest_kline_stream(
    spark: SparkSession,
    frames_path: str,
    warehouse: str,
    checkpoint_location: str,
    symbols: list[str] | None = None,
    clock: Callable[[], datetime] = wall_clock,
    available_now: bool = True,
    name: str = "klines",
) -> StreamingQuery:
    """Decode frames landed under ``frames_path`` as a stream and load every changed point,
    asset and source. Undecodable frames are quarantined with a reason."""
    use_utc(spark)
    frames = spark.readStream.schema(schemas.FRAMES).option("maxFilesPerTrigger", 64).parquet(frames_path)

    stream = stream_id(spark, checkpoint_location)

    def handle(batch: DataFrame, batch_id: int) -> None:
        load_id = f"stream-{name}-{stream}-{batch_id}"
        classified = materialise(FR.classify_frames(_kept(batch, "frames")), "classified")
        rejects = classified.filter(F.col("kind") == "reject").select(
            F.col("seq").alias("frame_seq"), "received_at", "reason", "value"
        )
        write_side_output(rejects, warehouse, "frames", load_id)
        events = FR.decode_events(classified, symbols).withColumnRenamed("frame_seq", "seq")
        load_event_batch(batch.sparkSession, events, warehouse, load_id, clock(), stream)

    return _start(frames, handle, checkpoint_location, available_now, name)


def read_event_topic(
    spark: SparkSession, path: str, source_format: str = "parquet", options: dict[str, str] | None = None, messages: bool = False
) -> DataFrame:
    """The market events of a topic as a stream, from the earliest record.

    With ``source_format='kafka'`` the topic's messages are decoded and
    ``startingOffsets`` defaults to ``earliest``. Files hold event columns, or with
    ``messages`` the key and value of published messages."""
    if source_format == "kafka":
        opts = {"startingOffsets": "earliest", **(options or {})}
        return decode_messages(spark.readStream.format("kafka").options(**opts).load())
    reader = spark.readStream.options(**(options or {})).format(source_format)
    if messages:
        reader = reader.schema("key string, value string").option("recursiveFileLookup", "true")
        return decode_messages(reader.load(path))
    return reader.schema(schemas.MARKET_EVENTS).load(path)


def ingest_event_topic(
    spark: SparkSession,
    events_path: str,
    warehouse: str,
    checkpoint_location: str,
    clock: Callable[[], datetime] = wall_clock,
    available_now: bool = True,
    name: str = "events",
    source_format: str = "parquet",
    options: dict[str, str] | None = None,
    messages: bool = False,
) -> StreamingQuery:
    """Read decoded market events as a stream (see ``read_event_topic``) and load what changed."""
    use_utc(spark)
    stream = read_event_topic(spark, events_path, source_format, options, messages)

    own_id = stream_id(spark, checkpoint_location)

    def handle(batch: DataFrame, batch_id: int) -> None:
        load_event_batch(batch.sparkSession, batch, warehouse, f"stream-{name}-{own_id}-{batch_id}", clock(), own_id)

    return _start(stream, handle, checkpoint_location, available_now, name)


def decode_messages(messages: DataFrame) -> DataFrame:
    """The events in published messages."""
    value = F.from_json(F.col("value").cast("string"), schemas.MARKET_EVENTS, {"timestampFormat": MESSAGE_TIME_FORMAT})
    return messages.select(value.alias("event")).select("event.*")


def event_message(events: DataFrame) -> DataFrame:
    """Events as topic messages: key = asset id, value = the event as one JSON object."""
    return events.select(
        F.col("asset_id").alias("key"),
        F.to_json(
            F.struct("provider", "data_source_id", "asset_id", "symbol", "event_type", "event_time", "received_at", "payload",
                     F.col("frame_seq").alias("seq")),
            {"timestampFormat": MESSAGE_TIME_FORMAT},
        ).alias("value"),
        "frame_seq",
    )


def publish_kline_events(
    spark: SparkSession,
    frames_path: str,
    out_path: str,
    checkpoint_location: str,
    symbols: list[str] | None = None,
    available_now: bool = True,
    name: str = "publish",
    sink_format: str = "json",
    options: dict[str, str] | None = None,
) -> StreamingQuery:
    """Decode frames as a stream and publish each event keyed by asset id.

    Nothing is deduplicated: a frame delivered twice is published twice. Each
    micro-batch writes its own folder (rewritten on replay), and undecodable
    frames go to a quarantine folder beside it. With ``sink_format='kafka'``
    the key and value columns go to the topic named in ``options``."""
    use_utc(spark)
    frames = spark.readStream.schema(schemas.FRAMES).parquet(frames_path)

    def handle(batch: DataFrame, batch_id: int) -> None:
        classified = materialise(FR.classify_frames(_kept(batch, "frames"), drop_copies=False), "classified")
        rejects = classified.filter(F.col("kind") == "reject").select(
            F.col("seq").alias("frame_seq"), "received_at", "reason", "value"
        )
        rejects.write.mode("overwrite").parquet(os.path.join(out_path, "_quarantine", f"batch={batch_id}"))
        messages = event_message(FR.decode_events(classified, symbols))
        if sink_format == "kafka":
            messages.select("key", "value").write.format("kafka").options(**(options or {})).save()
        else:
            messages.write.mode("overwrite").format(sink_format).save(os.path.join(out_path, "events", f"batch={batch_id}"))

    return _start(frames, handle, checkpoint_location, available_now, name)
