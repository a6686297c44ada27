"""Market events to warehouse candidates (the stream form of the loader).

Each event gives one point candidate whose business date is the event time (not
the candle start), fingerprinted in the stream text form, plus the stream's
asset and data-source candidates.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickvault.functions.fingerprint import batch_fingerprint, stream_fingerprint
from tickvault.functions.text import instant_text
from tickvault.functions.values import is_live
from tickvault.operators.versions import drop_copies

STREAM_RUN_ID = "streaming"
STREAM_ATTRIBUTES = ["open", "high", "low", "close", "volume", "isClosed"]


def canonicalize_events(events: DataFrame, now: datetime, seq_column: str = "seq") -> DataFrame:
    """One point candidate per event with stream lineage and the stream-form fingerprint."""
    t = instant_text("event_time")
    return events.select(
        F.col(seq_column).alias("event_seq"),
        F.concat(F.col("asset_id"), F.lit("-"), t).alias("id"),
        "asset_id",
        "data_source_id",
        F.col("event_time").alias("business_date"),
        F.year("event_time").alias("business_year"),
        F.lit(now).cast("timestamp").alias("system_date"),
        "payload",
        F.lit(False).alias("deleted"),
        "provider",
        F.col("data_source_id").alias("dataset"),
        stream_fingerprint("payload").alias("payload_hash"),
        F.concat_ws("/", F.col("provider"), F.col("asset_id"), F.col("event_type"), t).alias("source_record_key"),
        F.lit(STREAM_RUN_ID).alias("ingestion_run_id"),
        F.create_map(F.lit("symbol"), F.col("symbol"), F.lit("eventType"), F.col("event_type")).alias("request_context"),
    )


def stream_asset_candidates(events: DataFrame, now: datetime, seq_column: str = "seq") -> DataFrame:
    """The asset as each event describes it, in the order of the events."""
    return events.select(
        F.col("asset_id").alias("id"),
        F.col("symbol").alias("name"),
        F.concat(F.lit("Streaming asset imported from "), F.col("provider")).alias("description"),
        "symbol",
        F.lit("CRYPTO").alias("asset_type"),
        F.create_map(
            F.lit("provider"), F.col("provider"), F.lit("dataSourceId"), F.col("data_source_id"),
            F.lit("streaming"), F.lit("true"),
        ).alias("attributes"),
        F.lit(False).alias("deleted"),
        F.lit(now).cast("timestamp").alias("system_date"),
        F.col(seq_column).cast("string").alias("run_id"),
        F.lit(0).alias("page_no"),
        F.col(seq_column).alias("load_order"),
    )


def stream_source_candidates(events: DataFrame, now: datetime, seq_column: str = "seq") -> DataFrame:
    """The data source as each event describes it, in the order of the events."""
    return events.select(
        F.col("data_source_id").alias("id"),
        F.col("provider").alias("name"),
        F.concat(F.lit("Streaming market data from "), F.col("provider")).alias("description"),
        "provider",
        F.col("data_source_id").alias("dataset"),
        F.create_map(F.lit("eventType"), F.col("event_type"), F.lit("streaming"), F.lit("true")).alias("request_context"),
        F.array(*[F.lit(a) for a in STREAM_ATTRIBUTES]).alias("attributes"),
        F.lit(False).alias("deleted"),
        F.lit(now).cast("timestamp").alias("system_date"),
        F.col(seq_column).cast("string").alias("run_id"),
        F.lit(0).alias("page_no"),
        F.col(seq_column).alias("load_order"),
    )


def fingerprint_payloads(ts: DataFrame) -> DataFrame:
    """Recompute every live stored payload's fingerprint in its own text form and compare with the stored hash."""
    rows = drop_copies(
        ts.filter(is_live() & F.col("payload").isNotNull()).select("document_id", "provider", "payload", "payload_hash")
    )
    stream = F.col("provider").eqNullSafe(F.lit("Binance"))
    fingerprint = F.when(stream, stream_fingerprint("payload")).otherwise(batch_fingerprint("payload"))
    return rows.select(
        "document_id",
        F.when(stream, F.lit("stream")).otherwise(F.lit("batch")).alias("style"),
        fingerprint.alias("fingerprint"),
        F.when(F.col("payload_hash").isNotNull(), fingerprint == F.col("payload_hash")).alias("matches"),
    )


# Expected-result SQL (DuckDB) for the fingerprint check.
FINGERPRINT_PAYLOADS_SQL = """
WITH rows AS (
  SELECT document_id, provider, payload, payload_hash,
         provider IS NOT DISTINCT FROM 'Binance' AS stream
  FROM (SELECT * FROM time_series_data QUALIFY row_number() OVER (PARTITION BY document_id) = 1)
  WHERE payload IS NOT NULL AND deleted IS DISTINCT FROM true
), printed AS (
  SELECT *, CASE WHEN stream THEN sha256('{' || array_to_string(list_transform(map_entries(payload),
                    lambda e: e.key || '=' || coalesce(e.value, 'null')), ', ') || '}')
            ELSE sha256('{' || array_to_string(list_transform(list_sort(map_entries(payload)),
                    lambda e: '"' || replace(replace(e.key, '\\', '\\\\'), '"', '\\"') || '":' || coalesce(e.value, 'null')), ',') || '}')
            END AS fingerprint
  FROM rows
)
SELECT document_id, CASE WHEN stream THEN 'stream' ELSE 'batch' END AS style, fingerprint,
       CASE WHEN payload_hash IS NOT NULL THEN fingerprint = payload_hash END AS matches
FROM printed
"""

_DUCK_T = (
    "replace(strftime(event_time, '%Y-%m-%dT%H:%M:%S') || '.' || strftime(event_time, '%g') || 'Z', '.000Z', 'Z')"
)

CANONICALIZE_EVENTS_SQL = f"""
SELECT seq AS event_seq, asset_id || '-' || {_DUCK_T} AS id, asset_id, data_source_id,
       event_time AS business_date, CAST(year(event_time) AS INTEGER) AS business_year,
       (SELECT max(received_at) FROM market_events) AS system_date, payload, false AS deleted, provider,
       data_source_id AS dataset,
       sha256('{{' || array_to_string(list_transform(map_entries(payload),
              lambda e: e.key || '=' || coalesce(e.value, 'null')), ', ') || '}}') AS payload_hash,
       provider || '/' || asset_id || '/' || event_type || '/' || {_DUCK_T} AS source_record_key,
       'streaming' AS ingestion_run_id,
       MAP {{'symbol': symbol, 'eventType': event_type}} AS request_context
FROM market_events
QUALIFY row_number() OVER (PARTITION BY seq) = 1
"""
