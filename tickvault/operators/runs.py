"""Ingestion runs from the append-only run log: one row per state change."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickvault.operators.versions import newest_per

RUN_COLUMNS = [
    "run_id", "provider", "asset_id", "status", "requested_at", "started_at", "completed_at", "fetched_records",
    "transformed_records", "stored_records", "skipped_records", "failed_records", "message", "error",
]


def run_status(run_log: DataFrame, run_id: str | None = None) -> DataFrame:
    """The current state of every run: its latest log row by system_date, then seq."""
    if run_id is not None:
        run_log = run_log.filter(F.col("run_id") == run_id)
    latest = newest_per(
        run_log, ["run_id"], [F.col("system_date").desc_nulls_last(), F.col("seq").desc_nulls_last()]
    )
    return latest.select(
        *RUN_COLUMNS, F.coalesce(F.col("failed_records") > 0, F.lit(False)).alias("has_errors")
    )


def recent_runs(run_log: DataFrame, limit: int = 20) -> DataFrame:
    """The most recently requested runs, newest first; ``limit`` is clamped to 1..100.

    The limit is the feature: a bounded top-k, so each task keeps at most 100 rows."""
    limit = max(1, min(100, int(limit)))
    top = run_status(run_log).orderBy(F.col("requested_at").desc_nulls_last(), F.col("run_id").asc()).limit(limit)
    ranked = top.withColumn(
        "position",
        F.row_number().over(
            Window.orderBy(F.col("requested_at").desc_nulls_last(), F.col("run_id").asc())
        ).cast("int"),
    )
    return ranked.select(
        "position", "run_id", "provider", "asset_id", "status", "requested_at", "completed_at", "stored_records",
        "failed_records",
    )


# Expected-result SQL (DuckDB) for the run reads above.
RUN_STATUS_SQL = """
SELECT run_id, provider, asset_id, status, requested_at, started_at, completed_at, fetched_records,
       transformed_records, stored_records, skipped_records, failed_records, message, error,
       coalesce(failed_records > 0, false) AS has_errors
FROM run_log
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY system_date DESC NULLS LAST, seq DESC NULLS LAST) = 1
"""

RECENT_RUNS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY requested_at DESC NULLS LAST, run_id) AS INTEGER) AS position,
       run_id, provider, asset_id, status, requested_at, completed_at, stored_records, failed_records
FROM ({RUN_STATUS_SQL})
ORDER BY requested_at DESC NULLS LAST, run_id
LIMIT 20
"""
