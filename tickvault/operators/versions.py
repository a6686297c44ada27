"""Resolving the versions of the append-only point table.

A point key is (asset_id, data_source_id, business_date). Every correction,
re-store and deletion is a new row; the latest version of a key is the one with
the greatest system_date, then the greatest seq. Null key parts compare equal.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickvault.functions.values import is_live, utc_instant
from tickvault.operators.numbering import number_by_period, number_rows, with_previous

POINT_KEY = ["asset_id", "data_source_id", "business_date"]
SERIES_KEY = ["asset_id", "data_source_id"]


def newest_first() -> list:
    """Newest version first: greatest system_date, then greatest seq, then document id."""
    return [F.col("system_date").desc_nulls_last(), F.col("seq").desc_nulls_last(), F.col("document_id").desc()]


def drop_copies(df: DataFrame, key: str = "document_id") -> DataFrame:
    """Rows written twice share the storage id and every value; keep one of each."""
    return df.dropDuplicates([key])


def filter_series(df: DataFrame, asset: str | None = None, source: str | None = None) -> DataFrame:
    if asset is not None:
        df = df.filter(F.col("asset_id") == asset)
    if source is not None:
        df = df.filter(F.col("data_source_id") == source)
    return df


def newest_per(df: DataFrame, key: list[str], order=None) -> DataFrame:
    """One row per ``key``: the newest by ``order``. Spark plans this as a top-1
    window group limit, so each map task forwards one row per key and a hot key
    costs no more than a cold one."""
    w = Window.partitionBy(*key).orderBy(*(order or newest_first()))
    return df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def latest_versions(ts: DataFrame) -> DataFrame:
    """The newest stored version of every point key; it may be a tombstone."""
    return newest_per(ts, POINT_KEY).select(
        "asset_id",
        "data_source_id",
        "business_date",
        "document_id",
        "system_date",
        "deleted",
        "payload",
        "payload_hash",
    )


def current_points(ts: DataFrame) -> DataFrame:
    """The current value of every point: its newest version, dropped when that is a tombstone."""
    return (
        newest_per(ts, POINT_KEY)
        .filter(is_live())
        .select(
            "asset_id",
            "data_source_id",
            "business_date",
            "business_year",
            "document_id",
            "system_date",
            "payload",
            "payload_hash",
        )
    )


def last_written(ts: DataFrame, year: int | None = None) -> DataFrame:
    """Per series, the row loaded most recently whatever its business date; tombstones count."""
    if year is not None:
        ts = ts.filter(F.col("business_year") == year)
    return newest_per(ts, SERIES_KEY).select(
        "asset_id", "data_source_id", "document_id", "business_date", "system_date", "deleted", "payload"
    )


def history_order() -> list:
    """History order: business date ascending, then newest load first within a date."""
    return [
        F.col("business_date").asc_nulls_first(),
        F.col("system_date").desc_nulls_last(),
        F.col("seq").desc_nulls_last(),
        F.col("document_id").asc(),
    ]


def _in_history_order(rows: DataFrame) -> DataFrame:
    """``rows`` without copies, with their ``position`` in their series."""
    return number_by_period(rows, SERIES_KEY, F.date_trunc("month", "business_date"), history_order(), "document_id")


def series_history(
    ts: DataFrame, asset: str | None = None, source: str | None = None, year: int | None = None
) -> DataFrame:
    """Every version and tombstone of each series, by business date, newest load first within a date."""
    ts = filter_series(ts, asset, source)
    if year is not None:
        ts = ts.filter(F.col("business_year") == year)
    rows = ts.select("asset_id", "data_source_id", "document_id", "business_date", "system_date", "seq", "deleted", "payload")
    return _in_history_order(rows).select(
        "asset_id", "data_source_id", "position", "document_id", "business_date", "system_date", "deleted", "payload"
    )


def history_range(
    ts: DataFrame,
    start: datetime | None = None,
    end: datetime | None = None,
    asset: str | None = None,
    source: str | None = None,
    year: int | None = None,
) -> DataFrame:
    """Non-tombstone versions with start <= business_date <= end (both ends kept), in history order."""
    ts = filter_series(ts, asset, source)
    if year is not None:
        ts = ts.filter(F.col("business_year") == year)
    if start is not None:
        ts = ts.filter(F.col("business_date") >= utc_instant(start))
    if end is not None:
        ts = ts.filter(F.col("business_date") <= utc_instant(end))
    rows = ts.filter(is_live()).select(
        "asset_id", "data_source_id", "document_id", "business_date", "system_date", "seq", "payload"
    )
    return _in_history_order(rows).select(
        "asset_id", "data_source_id", "position", "document_id", "business_date", "system_date", "payload"
    )


def point_history(
    ts: DataFrame,
    asset: str | None = None,
    source: str | None = None,
    date: datetime | None = None,
) -> DataFrame:
    """All versions of each point key, tombstones included, newest first; version 1 is the latest."""
    ts = filter_series(ts, asset, source)
    if date is not None:
        ts = ts.filter(F.col("business_date") == utc_instant(date))
    rows = drop_copies(ts.select(*POINT_KEY, "document_id", "system_date", "deleted", "payload", "payload_hash"))
    keys = drop_copies(ts.select(*POINT_KEY, "document_id", "system_date", "seq"))
    placed = number_rows(keys, POINT_KEY, newest_first(), name="version").select("document_id", "version")
    return rows.join(placed, "document_id").select(
        "asset_id", "data_source_id", "business_date", "version", "document_id", "system_date", "deleted",
        "payload", "payload_hash",
    )


def collapse_repeats(ts: DataFrame) -> DataFrame:
    """The versions a sequential loader would have kept: A, A, B, A keeps A, B, A."""
    key = ["asset_id", "data_source_id", "business_year", "business_date"]
    content = F.sha2(F.to_json(F.sort_array(F.map_entries("payload"))), 256)  # in place of the payload, which is wide
    rows = drop_copies(
        ts.select(*key, "document_id", "system_date", "seq", "deleted", "payload_hash", content.alias("content"))
    )
    ordered = with_previous(
        rows,
        key,
        [F.col("system_date").asc_nulls_first(), F.col("seq").asc_nulls_first(), F.col("document_id").asc()],
        ["payload_hash", "content"],
    )
    same = F.col("prev_payload_hash").eqNullSafe(F.col("payload_hash")) | (
        F.col("prev_payload_hash").isNull() & F.col("prev_content").eqNullSafe(F.col("content"))
    )
    repeat = F.col("has_prev") & same
    kept = ordered.filter(~repeat)
    return kept.select(
        "document_id", "asset_id", "data_source_id", "business_date", "system_date", "deleted", "payload_hash"
    )


# Expected-result SQL (DuckDB, tables as views under their names) for the reads above.
_DEDUP = "(SELECT * FROM time_series_data QUALIFY row_number() OVER (PARTITION BY document_id) = 1)"
_NEWEST = "ORDER BY system_date DESC NULLS LAST, seq DESC NULLS LAST, document_id DESC"

SCAN_TIME_SERIES_SQL = """
SELECT document_id, id, asset_id, data_source_id, business_date, system_date, payload, deleted,
       business_year, payload_hash, seq
FROM time_series_data
"""

LATEST_VERSIONS_SQL = f"""
SELECT asset_id, data_source_id, business_date, document_id, system_date, deleted, payload, payload_hash
FROM time_series_data
QUALIFY row_number() OVER (PARTITION BY asset_id, data_source_id, business_date {_NEWEST}) = 1
"""

CURRENT_POINTS_SQL = f"""
SELECT asset_id, data_source_id, business_date, business_year, document_id, system_date, payload, payload_hash
FROM (
  SELECT * FROM time_series_data
  QUALIFY row_number() OVER (PARTITION BY asset_id, data_source_id, business_date {_NEWEST}) = 1
)
WHERE deleted IS DISTINCT FROM true
"""

LAST_WRITTEN_SQL = f"""
SELECT asset_id, data_source_id, document_id, business_date, system_date, deleted, payload
FROM time_series_data
QUALIFY row_number() OVER (PARTITION BY asset_id, data_source_id {_NEWEST}) = 1
"""

SERIES_HISTORY_SQL = f"""
SELECT asset_id, data_source_id,
       row_number() OVER (PARTITION BY asset_id, data_source_id
                          ORDER BY business_date ASC NULLS FIRST, system_date DESC NULLS LAST,
                                   seq DESC NULLS LAST, document_id) AS position,
       document_id, business_date, system_date, deleted, payload
FROM {_DEDUP}
"""

HISTORY_RANGE_SQL = f"""
SELECT asset_id, data_source_id,
       row_number() OVER (PARTITION BY asset_id, data_source_id
                          ORDER BY business_date ASC NULLS FIRST, system_date DESC NULLS LAST,
                                   seq DESC NULLS LAST, document_id) AS position,
       document_id, business_date, system_date, payload
FROM {_DEDUP}
WHERE deleted IS DISTINCT FROM true
"""

POINT_HISTORY_SQL = f"""
SELECT asset_id, data_source_id, business_date,
       row_number() OVER (PARTITION BY asset_id, data_source_id, business_date {_NEWEST}) AS version,
       document_id, system_date, deleted, payload, payload_hash
FROM {_DEDUP}
"""

COLLAPSE_REPEATS_SQL = f"""
WITH v AS (
  SELECT *,
         lag(payload_hash) OVER w AS prev_hash,
         lag(payload) OVER w AS prev_payload,
         row_number() OVER w AS n
  FROM {_DEDUP}
  WINDOW w AS (PARTITION BY asset_id, data_source_id, business_year, business_date
               ORDER BY system_date NULLS FIRST, seq NULLS FIRST, document_id)
)
SELECT document_id, asset_id, data_source_id, business_date, system_date, deleted, payload_hash
FROM v
WHERE n = 1 OR NOT (
  prev_hash IS NOT DISTINCT FROM payload_hash
  OR (prev_hash IS NULL AND list_sort(map_entries(prev_payload)) IS NOT DISTINCT FROM list_sort(map_entries(payload)))
)
"""
