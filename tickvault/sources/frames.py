"""Exchange kline frames: decode into market events or quarantine with a reason.

A frame is raw socket text. Frames with ``data.k`` are klines; frames without it
(subscription acknowledgements) are control frames and are skipped. The same
code serves batch DataFrames and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickvault.functions.text import parse_document
from tickvault.functions.values import DECIMAL_PATTERN

PROVIDER = "Binance"
SOURCE_ID = "BINANCE/SPOT"
EVENT_TYPE = "kline"
# Kline fields read as prices, and the payload keys they become, in payload order.
PRICE_FIELDS = [("o", "open"), ("h", "high"), ("l", "low"), ("c", "close"), ("v", "volume")]
INTEGER_KINDS = ["BIGINT", "INT", "SMALLINT", "TINYINT"]


def _get(parsed: Column, path: str) -> Column:
    return F.try_variant_get(parsed, path, "variant")


def _price_ok(cell: Column) -> Column:
    kind = F.schema_of_variant(cell)
    text = F.try_variant_get(cell, "$", "string")
    numeric = kind.isin(*INTEGER_KINDS) | kind.startswith("DECIMAL") | kind.isin("DOUBLE", "FLOAT")
    return F.coalesce(numeric | ((kind == "STRING") & text.rlike(DECIMAL_PATTERN)), F.lit(False))


def _price_literal(cell: Column) -> Column:
    """A price as a Java double literal (``27.5``, ``1.0E7``)."""
    return F.try_variant_get(cell, "$", "double").cast("string")


def classify_frames(frames: DataFrame, drop_copies: bool = True) -> DataFrame:
    """Adds ``kind`` (event, control or reject), ``reason`` and the decoded event fields.

    Each frame is parsed once, every field is extracted from that parse in one
    projection, and copies (equal seq) are dropped after it; the de-duplicating
    aggregate keeps later filters from re-inlining the parse into their conditions."""
    parsed_frames = parse_document(frames, "value", "_parsed")
    parsed = F.col("_parsed")
    k = _get(parsed, "$.data.k")
    has_k = k.isNotNull() & ~F.coalesce(F.is_variant_null(k), F.lit(True))
    e_kind = F.schema_of_variant(_get(parsed, "$.data.E"))
    s_kind = F.schema_of_variant(_get(parsed, "$.data.k.s"))
    prices_ok = F.lit(True)
    for field, _ in PRICE_FIELDS:
        prices_ok = prices_ok & _price_ok(_get(parsed, f"$.data.k.{field}"))
    reason = (
        F.when(parsed.isNull(), F.lit("bad_json"))
        .when(~has_k, F.lit(None))
        .when(~F.coalesce(e_kind.isin(*INTEGER_KINDS), F.lit(False)), F.lit("missing_event_time"))
        .when(~F.coalesce(s_kind == "STRING", F.lit(False)), F.lit("missing_symbol"))
        .when(~prices_ok, F.lit("malformed_price"))
    )
    closed = F.coalesce(
        (F.schema_of_variant(_get(parsed, "$.data.k.x")) == "BOOLEAN")
        & F.try_variant_get(parsed, "$.data.k.x", "boolean"),
        F.lit(False),
    )
    extracted = parsed_frames.select(
        "value",
        "received_at",
        "seq",
        reason.alias("reason"),
        F.coalesce(has_k, F.lit(False)).alias("_has_k"),
        F.try_variant_get(parsed, "$.data.k.s", "string").alias("_symbol"),
        F.try_variant_get(parsed, "$.data.E", "bigint").alias("_event_ms"),
        F.when(F.schema_of_variant(_get(parsed, "$.data.k.i")) == "STRING", F.try_variant_get(parsed, "$.data.k.i", "string")).alias("_interval"),
        F.when(F.schema_of_variant(_get(parsed, "$.data.k.t")).isin(*INTEGER_KINDS), F.try_variant_get(parsed, "$.data.k.t", "bigint")).alias("_start_ms"),
        *[_price_literal(_get(parsed, f"$.data.k.{field}")).alias(f"_{key}") for field, key in PRICE_FIELDS],
        F.when(closed, F.lit("true")).otherwise(F.lit("false")).alias("_closed"),
    )
    if drop_copies:
        extracted = extracted.dropDuplicates(["seq"])
    kind = F.when(F.col("reason").isNotNull(), F.lit("reject")).when(F.col("_has_k"), F.lit("event")).otherwise(
        F.lit("control")
    )
    return extracted.withColumn("kind", kind)


def frame_rejects(frames: DataFrame) -> DataFrame:
    """Frames that cannot become events, with one reason each (the decoder's quarantine)."""
    return classify_frames(frames).filter(F.col("kind") == "reject").select(
        F.col("seq").alias("frame_seq"), "received_at", "reason", "value"
    )


def decode_events(classified: DataFrame, symbols: list[str] | None = None) -> DataFrame:
    """Market events of the frames classified as events, filtered by subscription."""
    keys = [F.lit(key) for _, key in PRICE_FIELDS] + [F.lit("isClosed")]
    values = [F.col(f"_{key}") for _, key in PRICE_FIELDS] + [F.col("_closed")]
    events = classified.filter(F.col("kind") == "event").select(
        F.col("seq").alias("frame_seq"),
        F.lit(PROVIDER).alias("provider"),
        F.lit(SOURCE_ID).alias("data_source_id"),
        F.concat(F.lit(SOURCE_ID + "/"), F.col("_symbol")).alias("asset_id"),
        F.col("_symbol").alias("symbol"),
        F.lit(EVENT_TYPE).alias("event_type"),
        F.timestamp_millis(F.col("_event_ms")).alias("event_time"),
        "received_at",
        F.map_from_arrays(F.array(*keys), F.array(*values)).alias("payload"),
    )
    if symbols:
        events = events.filter(F.upper(F.col("symbol")).isin([s.upper() for s in symbols]))
    return events


def kline_events(frames: DataFrame, symbols: list[str] | None = None) -> DataFrame:
    """Decode frames (copies by seq count once) into market events."""
    return decode_events(classify_frames(frames), symbols)


# Expected-result SQL (DuckDB) for the frame quarantine.
def _rejects_sql() -> str:
    numeric = "('BIGINT', 'UBIGINT', 'DOUBLE')"
    decimal = "'^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$'"

    def price_ok(field: str) -> str:
        kind = f"json_type(value, '$.data.k.{field}')"
        text = f"json_extract_string(value, '$.data.k.{field}')"
        return f"coalesce({kind} IN {numeric} OR ({kind} = 'VARCHAR' AND regexp_matches({text}, {decimal})), false)"

    prices = " AND ".join(price_ok(f) for f, _ in PRICE_FIELDS)
    return f"""
WITH f AS (SELECT * FROM frames QUALIFY row_number() OVER (PARTITION BY seq) = 1),
judged AS (
  SELECT seq, received_at, value, CASE
    WHEN NOT json_valid(value) THEN 'bad_json'
    WHEN coalesce(json_type(value, '$.data.k'), 'NULL') = 'NULL' THEN NULL
    WHEN coalesce(json_type(value, '$.data.E') NOT IN ('BIGINT', 'UBIGINT'), true) THEN 'missing_event_time'
    WHEN coalesce(json_type(value, '$.data.k.s') <> 'VARCHAR', true) THEN 'missing_symbol'
    WHEN NOT ({prices}) THEN 'malformed_price'
  END AS reason
  FROM f
)
SELECT seq AS frame_seq, received_at, reason, value FROM judged WHERE reason IS NOT NULL
"""


FRAME_REJECTS_SQL = _rejects_sql()


def _duck_java_double(x: str) -> str:
    """DuckDB SQL printing double ``x`` as Java does: plain inside [1e-3, 1e7), else d.dddE<exp>."""
    a = f"CAST(abs({x}) AS VARCHAR)"
    sign = f"CASE WHEN {x} < 0 THEN '-' ELSE '' END"

    def mantissa(digits: str) -> str:
        return f"substr({digits}, 1, 1) || '.' || coalesce(nullif(substr({digits}, 2), ''), '0')"

    big_digits = f"rtrim(split_part({a}, '.', 1) || split_part({a}, '.', 2), '0')"
    small_frac = f"split_part({a}, '.', 2)"
    small_digits = f"rtrim(ltrim({small_frac}, '0'), '0')"
    small_exp = f"-(len({small_frac}) - len(ltrim({small_frac}, '0')) + 1)"
    e_mant = f"split_part({a}, 'e', 1)"
    return f"""CASE
      WHEN {x} IS NULL THEN NULL
      WHEN {x} = 0 OR (abs({x}) >= 0.001 AND abs({x}) < 10000000) THEN CAST({x} AS VARCHAR)
      WHEN {a} LIKE '%e%' THEN {sign} || CASE WHEN {e_mant} LIKE '%.%' THEN {e_mant} ELSE {e_mant} || '.0' END
           || 'E' || CAST(CAST(split_part({a}, 'e', 2) AS INTEGER) AS VARCHAR)
      WHEN abs({x}) >= 10000000 THEN {sign} || {mantissa(big_digits)} || 'E'
           || CAST(len(split_part({a}, '.', 1)) - 1 AS VARCHAR)
      ELSE {sign} || {mantissa(small_digits)} || 'E' || CAST({small_exp} AS VARCHAR)
    END"""


def _events_sql(drop_copies: bool) -> str:
    def price(field: str) -> str:
        return _duck_java_double(f"TRY_CAST(json_extract_string(value, '$.data.k.{field}') AS DOUBLE)")

    payload = ", ".join(f"'{key}': {price(field)}" for field, key in PRICE_FIELDS)
    closed = (
        "CASE WHEN json_type(value, '$.data.k.x') = 'BOOLEAN' AND CAST(json_extract(value, '$.data.k.x') AS BOOLEAN) "
        "THEN 'true' ELSE 'false' END"
    )
    source = "(SELECT * FROM frames QUALIFY row_number() OVER (PARTITION BY seq) = 1)" if drop_copies else "frames"
    rejects = FRAME_REJECTS_SQL.replace(
        "WITH f AS (SELECT * FROM frames QUALIFY row_number() OVER (PARTITION BY seq) = 1),", f"WITH f AS (SELECT * FROM {source}),"
    ).replace("WHERE reason IS NOT NULL", "WHERE reason IS NULL AND coalesce(json_type(value, '$.data.k'), 'NULL') <> 'NULL'")
    return f"""
SELECT frame_seq, 'Binance' AS provider, 'BINANCE/SPOT' AS data_source_id,
       'BINANCE/SPOT/' || json_extract_string(value, '$.data.k.s') AS asset_id,
       json_extract_string(value, '$.data.k.s') AS symbol, 'kline' AS event_type,
       epoch_ms(CAST(json_extract_string(value, '$.data.E') AS BIGINT)) AS event_time, received_at,
       MAP {{{payload}, 'isClosed': {closed}}} AS payload
FROM ({rejects})
"""


KLINE_EVENTS_SQL = _events_sql(drop_copies=True)

PUBLISHED_EVENTS_SQL = (
    "SELECT frame_seq, asset_id AS message_key, provider, data_source_id, asset_id, symbol, event_type, event_time, "
    f"received_at, payload FROM ({_events_sql(drop_copies=False)})"
)
