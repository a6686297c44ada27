"""Chart bars of current points, with the display's fallback rules.

A bar field reads the first listed payload key that is present and reads as a
finite number. A numeric literal is its value; SQL NULL and empty or blank text
read 0 and end the search; ``true`` is 1 and ``false`` 0; other quoted text
counts if it is a number and is skipped otherwise. Open, high and low that read
0 count as missing and fall back to close or to the max / min of open and close.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickvault.functions.text import WHITE_SPACE
from tickvault.functions.values import DECIMAL_PATTERN, unquote
from tickvault.operators.versions import SERIES_KEY, current_points


def _stop_value(value: Column) -> Column:
    """The value a present payload literal gives when it ends the search, else null."""
    text = unquote(value)
    number = F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
    return (
        F.when(value.isNull() | text.rlike(rf"\A{WHITE_SPACE}*\z"), F.lit(0.0))
        .when(value == F.lit("true"), F.lit(1.0))
        .when(value == F.lit("false"), F.lit(0.0))
        .when(~F.isnan(number) & (F.abs(number) != F.lit(float("inf"))), number)
    )


def read_bar_value(keys: list[str], values: str = "_values") -> Column:
    """The first of ``keys`` whose literal ends the search (see module doc); 0 when none.

    ``values`` maps each payload key to the value its literal gives when it ends
    the search, or null when it does not (so an absent key and a skipped one look alike)."""
    m = F.col(values)
    return F.coalesce(*[m[k] for k in keys], F.lit(0.0))


def _bars(points: DataFrame) -> DataFrame:
    keep = [c for c in points.columns if c != "payload"]
    valued = points.filter(F.col("payload").isNotNull()).select(
        *keep, F.transform_values("payload", lambda k, v: _stop_value(v)).alias("_values")
    )
    raw = valued.select(
        *keep,
        read_bar_value(["close", "last", "mid", "price", "Close", "Last"]).alias("close"),
        read_bar_value(["open", "first", "Open"]).alias("_open"),
        read_bar_value(["high", "High"]).alias("_high"),
        read_bar_value(["low", "Low"]).alias("_low"),
        read_bar_value(["volume", "Volume", "vol"]).alias("volume"),
    )
    opened = raw.withColumn("open", F.when(F.col("_open") == 0, F.col("close")).otherwise(F.col("_open")))
    return opened.select(
        *keep,
        F.date_format("business_date", "yyyy-MM-dd").alias("date"),
        "open",
        F.when(F.col("_high") == 0, F.greatest("open", "close")).otherwise(F.col("_high")).alias("high"),
        F.when(F.col("_low") == 0, F.least("open", "close")).otherwise(F.col("_low")).alias("low"),
        "close",
        "volume",
    )


BAR_COLUMNS = ["date", "open", "high", "low", "close", "volume"]


def ohlcv_bars(ts: DataFrame) -> DataFrame:
    """One chart bar per current point; points without a payload give none."""
    points = current_points(ts).select("asset_id", "data_source_id", "business_date", "payload")
    return _bars(points).select("asset_id", "data_source_id", "business_date", *BAR_COLUMNS)


def _newest_points(ts: DataFrame, n: int, today: date | None) -> DataFrame:
    if n < 1:
        raise ValueError("n must be >= 1")
    upper = F.date_add(F.current_date(), 1) if today is None else F.lit(today + timedelta(days=1))
    points = current_points(ts).filter(
        (F.col("business_date") >= F.lit("1900-01-01").cast("timestamp"))
        & (F.col("business_date") < upper.cast("timestamp"))
    )
    w = Window.partitionBy(*SERIES_KEY).orderBy(F.col("business_date").desc())
    # row_number <= n becomes a window group limit: each task forwards at most n rows per series.
    return points.withColumn("_newest", F.row_number().over(w)).filter(F.col("_newest") <= n)


def last_n_bars(ts: DataFrame, n: int = 30, today: date | None = None) -> DataFrame:
    """Per series, the n newest current points up to today as bars, oldest first."""
    newest = _newest_points(ts, n, today).select(*SERIES_KEY, "business_date", "payload")
    bars = _bars(newest)
    w = Window.partitionBy(*SERIES_KEY).orderBy("business_date")
    return bars.withColumn("position", F.row_number().over(w).cast("int")).select(
        *SERIES_KEY, "position", *BAR_COLUMNS
    )


def latest_quotes(ts: DataFrame, today: date | None = None) -> DataFrame:
    """Per series, its newest current point up to today as one bar (none when that point has no payload)."""
    newest = _newest_points(ts, 1, today).select(*SERIES_KEY, "business_date", "payload")
    return _bars(newest).select(*SERIES_KEY, "business_date", *BAR_COLUMNS)


# Expected-result SQL (DuckDB) for the bar rules above.
_DUCK_WHITE = "[\\s\u00A0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000\uFEFF]*"


def _duck_stop(v: str) -> str:
    text = f"regexp_replace({v}, '^\"(.*)\"$', '\\1')"
    number = (
        f"CASE WHEN regexp_matches({text}, '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$') "
        f"THEN TRY_CAST({text} AS DOUBLE) END"
    )
    return (
        f"CASE WHEN {v} IS NULL OR regexp_full_match({text}, '{_DUCK_WHITE}') THEN 0.0 WHEN {v} = 'true' THEN 1.0 WHEN {v} = 'false' THEN 0.0 "
        f"WHEN NOT isnan({number}) AND NOT isinf({number}) THEN {number} END"
    )


def _duck_bar(keys: list[str]) -> str:
    parts = [f"CASE WHEN map_contains(payload, '{k}') THEN {_duck_stop(f'payload[{chr(39)}{k}{chr(39)}]')} END" for k in keys]
    return "coalesce(" + ", ".join(parts) + ", 0.0)"


_DUCK_CURRENT = """
SELECT * FROM (
  SELECT * FROM time_series_data
  QUALIFY row_number() OVER (PARTITION BY asset_id, data_source_id, business_date
                             ORDER BY system_date DESC, seq DESC, document_id DESC) = 1
) WHERE deleted IS DISTINCT FROM true
"""

_DUCK_RAW_BARS = f"""
SELECT asset_id, data_source_id, business_date, strftime(business_date, '%Y-%m-%d') AS date,
       {_duck_bar(["close", "last", "mid", "price", "Close", "Last"])} AS close,
       {_duck_bar(["open", "first", "Open"])} AS o,
       {_duck_bar(["high", "High"])} AS h,
       {_duck_bar(["low", "Low"])} AS l,
       {_duck_bar(["volume", "Volume", "vol"])} AS volume
FROM ({{points}})
WHERE payload IS NOT NULL
"""

_DUCK_BARS = """
SELECT asset_id, data_source_id, business_date, date, open,
       CASE WHEN h = 0 THEN greatest(open, close) ELSE h END AS high,
       CASE WHEN l = 0 THEN least(open, close) ELSE l END AS low,
       close, volume
FROM (SELECT *, CASE WHEN o = 0 THEN close ELSE o END AS open FROM ({raw}))
"""

OHLCV_BARS_SQL = _DUCK_BARS.format(raw=_DUCK_RAW_BARS.format(points=_DUCK_CURRENT))

_DUCK_NEWEST = f"""
SELECT * FROM ({_DUCK_CURRENT})
WHERE business_date >= TIMESTAMPTZ '1900-01-01 00:00:00+00' AND business_date < CAST(current_date + INTERVAL 1 DAY AS TIMESTAMPTZ)
QUALIFY row_number() OVER (PARTITION BY asset_id, data_source_id ORDER BY business_date DESC) <= {{n}}
"""

LAST_N_BARS_SQL = f"""
SELECT asset_id, data_source_id,
       CAST(row_number() OVER (PARTITION BY asset_id, data_source_id ORDER BY business_date) AS INTEGER) AS position,
       date, open, high, low, close, volume
FROM ({_DUCK_BARS.format(raw=_DUCK_RAW_BARS.format(points=_DUCK_NEWEST.format(n=30)))})
"""

LATEST_QUOTES_SQL = _DUCK_BARS.format(raw=_DUCK_RAW_BARS.format(points=_DUCK_NEWEST.format(n=1)))
