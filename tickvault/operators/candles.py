"""Daily price bars from the exchange's streamed candles.

The exchange sends a candle many times while it is open. Its state is its newest event, by event time
and then arrival; older updates count nowhere. The states of a day then make up the day's bar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickvault.sources import frames as FR

PRICES = ["open", "high", "low", "close", "volume"]


def candle_states(frames: DataFrame) -> DataFrame:
    """The last known state of each candle (asset_id, candle_interval, start)."""
    events = FR.classify_frames(frames).filter((F.col("kind") == "event") & F.col("_interval").isNotNull() & F.col("_start_ms").isNotNull())
    state = F.struct(*[F.col(f"_{c}").cast("double").alias(c) for c in PRICES], (F.col("_closed") == "true").alias("closed"))
    # The newest update is folded per task before the exchange, so a candle with very many updates is no hot key.
    return events.groupBy(
        F.concat(F.lit(FR.SOURCE_ID + "/"), "_symbol").alias("asset_id"), F.col("_interval").alias("candle_interval"), "_start_ms"
    ).agg(F.max_by(state, F.struct("_event_ms", "seq")).alias("state")).select(
        "asset_id", "candle_interval", F.timestamp_millis("_start_ms").alias("start"), "state.*"
    )


def daily_candles(frames: DataFrame) -> DataFrame:
    """One bar for each asset, candle interval and UTC date of the candles' start, late frames included."""
    return candle_states(frames).groupBy("asset_id", "candle_interval", F.to_date("start").alias("date")).agg(
        F.min_by("open", "start").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "start").alias("close"),
        F.sum("volume").alias("volume"),
        F.count(F.lit(1)).alias("candles"),
        F.count_if("closed").alias("closed_candles"),
    )


# Expected-result SQL (DuckDB) for the daily bars.
DAILY_CANDLES_SQL = f"""
WITH sent AS (
  SELECT event.*, frame.value->>'$.data.k.i' AS candle_interval, CAST(frame.value->>'$.data.k.t' AS BIGINT) AS start
  FROM ({FR.KLINE_EVENTS_SQL}) event
  JOIN (SELECT seq, any_value(CASE WHEN json_valid(value) THEN value END) AS value FROM frames GROUP BY seq) frame ON frame.seq = event.frame_seq
  WHERE json_type(frame.value, '$.data.k.i') = 'VARCHAR' AND json_type(frame.value, '$.data.k.t') IN ('BIGINT', 'UBIGINT')
), candle AS (
  SELECT * FROM sent
  QUALIFY row_number() OVER (PARTITION BY asset_id, candle_interval, start ORDER BY event_time DESC, frame_seq DESC) = 1
)
SELECT asset_id, candle_interval, CAST(make_timestamp(start * 1000) AS DATE) AS date,
       CAST(arg_min(payload['open'], start) AS DOUBLE) AS open, max(CAST(payload['high'] AS DOUBLE)) AS high,
       min(CAST(payload['low'] AS DOUBLE)) AS low, CAST(arg_max(payload['close'], start) AS DOUBLE) AS close,
       sum(CAST(payload['volume'] AS DOUBLE)) AS volume, count(*) AS candles,
       count(*) FILTER (payload['isClosed'] = 'true') AS closed_candles
FROM candle
GROUP BY ALL
"""
