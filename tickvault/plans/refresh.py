"""Whole loads in order: a new warehouse from what has landed, and the operator's full refresh.

Order matters: responses, then the event stream, then deletions, so a deletion
requested after a re-fetch wins; the analytics then see the refreshed history.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault.operators.versions import SERIES_KEY
from tickvault.plans.analytics_jobs import analytics_run_all
from tickvault.plans.ingest import apply_delete_requests, ingest_responses
from tickvault.sources.tables import read_stored, read_table
from tickvault.streaming.ingest import ingest_event_topic


def daily_refresh(
    spark: SparkSession,
    warehouse: str,
    results: str,
    responses: DataFrame,
    events_path: str,
    delete_requests: DataFrame,
    checkpoint_location: str,
    now: datetime | None = None,
) -> DataFrame:
    """Run every load and both analytics jobs; returns the analytics status rows."""
    now = now or datetime.now(timezone.utc)
    ingest_responses(spark, responses, warehouse, now)
    query = ingest_event_topic(spark, events_path, warehouse, checkpoint_location, clock=lambda: now)
    query.awaitTermination()
    apply_delete_requests(spark, delete_requests, warehouse, now)
    return analytics_run_all(spark, read_table(spark, warehouse, "time_series_data"), results, None, now)


def bootstrap_warehouse(
    spark: SparkSession,
    warehouse: str,
    responses: DataFrame,
    events_path: str,
    checkpoint_location: str,
    now: datetime | None = None,
) -> DataFrame:
    """Fill an empty warehouse with all landed responses, then with the whole event topic, and list its series.

    Raises a ValueError if the warehouse already has points. To repeat a run that broke off, use a new folder."""
    now = now or datetime.now(timezone.utc)
    if not read_stored(spark, warehouse, "time_series_data").isEmpty():
        raise ValueError(f"{warehouse} already has points")
    ingest_responses(spark, responses, warehouse, now)
    ingest_event_topic(spark, events_path, warehouse, checkpoint_location, clock=lambda: now).awaitTermination()
    return read_stored(spark, warehouse, "time_series_data").groupBy(*SERIES_KEY).agg(
        F.count(F.lit(1)).alias("point_versions"),
        F.count_distinct("business_date").alias("business_dates"),
        F.min("business_date").alias("first_business_date"),
        F.max("business_date").alias("last_business_date"),
    )
