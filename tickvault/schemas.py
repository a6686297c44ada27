"""Declared schemas of the warehouse tables and landed inputs.

Jobs read with these schemas instead of inferring one, so a missing column or a
type drift fails loudly at the scan rather than deep inside a job.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STR = StringType()
TS = TimestampType()
STR_MAP = MapType(StringType(), StringType(), True)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


TIME_SERIES_DATA = _schema(
    ("document_id", STR),
    ("id", STR),
    ("asset_id", STR),
    ("data_source_id", STR),
    ("business_date", TS),
    ("system_date", TS),
    ("payload", STR_MAP),
    ("deleted", BooleanType()),
    ("business_year", IntegerType()),
    ("provider", STR),
    ("dataset", STR),
    ("payload_hash", STR),
    ("source_record_key", STR),
    ("ingestion_run_id", STR),
    ("request_context", STR_MAP),
    ("seq", LongType()),
    ("load_id", STR),
)

ASSETS = _schema(
    ("document_id", STR),
    ("id", STR),
    ("name", STR),
    ("description", STR),
    ("symbol", STR),
    ("asset_type", STR),
    ("system_date", TS),
    ("deleted", BooleanType()),
    ("attributes", STR_MAP),
    ("seq", LongType()),
    ("load_id", STR),
)

DATA_SOURCES = _schema(
    ("document_id", STR),
    ("id", STR),
    ("name", STR),
    ("description", STR),
    ("system_date", TS),
    ("deleted", BooleanType()),
    ("provider", STR),
    ("dataset", STR),
    ("request_context", STR_MAP),
    ("attributes", ArrayType(StringType(), True)),
    ("seq", LongType()),
    ("load_id", STR),
)

RESPONSES = _schema(
    ("run_id", STR),
    ("provider_id", STR),
    ("dataset", STR),
    ("symbol", STR),
    ("page_no", IntegerType()),
    ("fetched_at", TS),
    ("body", STR),
)

FRAMES = _schema(
    ("value", STR),
    ("received_at", TS),
    ("seq", LongType()),
)

MARKET_EVENTS = _schema(
    ("provider", STR),
    ("data_source_id", STR),
    ("asset_id", STR),
    ("symbol", STR),
    ("event_type", STR),
    ("event_time", TS),
    ("received_at", TS),
    ("payload", STR_MAP),
    ("seq", LongType()),
)

RUN_LOG = _schema(
    ("run_id", STR),
    ("provider", STR),
    ("asset_id", STR),
    ("status", STR),
    ("requested_at", TS),
    ("started_at", TS),
    ("completed_at", TS),
    ("fetched_records", LongType()),
    ("transformed_records", LongType()),
    ("stored_records", LongType()),
    ("skipped_records", LongType()),
    ("failed_records", LongType()),
    ("message", STR),
    ("error", STR),
    ("system_date", TS),
    ("seq", LongType()),
    ("load_id", STR),
)

DELETE_REQUESTS = _schema(
    ("request_id", STR),
    ("asset_id", STR),
    ("data_source_id", STR),
    ("business_date", TS),
    ("requested_at", TS),
)

YEARLY_SUMMARIES = _schema(
    ("asset_id", STR),
    ("data_source_id", STR),
    ("business_year", IntegerType()),
    ("count", LongType()),
    ("min_close", DoubleType()),
    ("max_close", DoubleType()),
    ("avg_close", DoubleType()),
    ("avg_volume", DoubleType()),
    ("computed_at", TS),
    ("job_name", STR),
)

PRICE_PREDICTIONS = _schema(
    ("asset_id", STR),
    ("data_source_id", STR),
    ("date", STR),
    ("actual_close", DoubleType()),
    ("predicted_close", DoubleType()),
    ("residual", DoubleType()),
    ("model_r2", DoubleType()),
    ("model_rmse", DoubleType()),
    ("computed_at", TS),
    ("job_name", STR),
)

# The newest version of each point, tombstones included.
LATEST_POINTS = StructType([
    TIME_SERIES_DATA[name] for name in (
        "asset_id", "data_source_id", "business_date", "business_year", "document_id", "system_date", "deleted", "payload",
        "payload_hash", "seq",
    )
])

TABLES: dict[str, StructType] = {
    "time_series_data": TIME_SERIES_DATA,
    "assets": ASSETS,
    "data_sources": DATA_SOURCES,
    "responses": RESPONSES,
    "frames": FRAMES,
    "market_events": MARKET_EVENTS,
    "run_log": RUN_LOG,
    "delete_requests": DELETE_REQUESTS,
    "yearly_summaries": YEARLY_SUMMARIES,
    "price_predictions": PRICE_PREDICTIONS,
    "latest_points": LATEST_POINTS,
}
