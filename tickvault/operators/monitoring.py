"""Checks on what the warehouse holds: missing dates, changed prices, stale sources and past loads."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickvault.functions.values import duckdb_first_number, first_number, is_live
from tickvault.operators.analytics import PRICE_KEYS
from tickvault.operators.catalog import current_catalog
from tickvault.operators.numbering import with_previous
from tickvault.operators.versions import CURRENT_POINTS_SQL, POINT_KEY, SERIES_KEY, current_points, drop_copies, newest_per


def price_gaps(ts: DataFrame) -> DataFrame:
    """The business dates without a current point between each series' first and last one.

    A source's business dates are those whose weekday occurs among its points, so feeds without
    weekend points have no weekend gaps."""
    points = current_points(ts).filter(F.col("data_source_id").isNotNull())
    dates = points.select(*SERIES_KEY, F.to_date("business_date").alias("date")).distinct()
    weekdays = dates.select("data_source_id", F.weekday("date").alias("weekday")).distinct()
    following = F.lead("date").over(Window.partitionBy(*SERIES_KEY).orderBy("date"))
    gaps = dates.withColumn("next", following).filter(F.datediff("next", "date") > 1)
    missing = gaps.select(*SERIES_KEY, F.explode(F.sequence(F.date_add("date", 1), F.date_sub("next", 1))).alias("missing_date"))
    return (
        missing.withColumn("weekday", F.weekday("missing_date"))
        .join(weekdays, ["data_source_id", "weekday"], "left_semi")
        .select(*SERIES_KEY, "missing_date")
    )


def price_revisions(ts: DataFrame) -> DataFrame:
    """The current prices that differ from what was first stored, or changed in between, with both values and times.

    Versions without a price and tombstones are passed over; a point that is deleted now gives no row."""
    current = newest_per(ts, POINT_KEY).filter(is_live()).select("document_id")
    priced = ts.filter(is_live() & F.col("business_year").isNotNull()).select(
        *POINT_KEY, "document_id", "system_date", "seq", first_number(PRICE_KEYS).alias("price")
    )
    versions = drop_copies(priced.dropna(subset=[*SERIES_KEY, "price"]))
    order = [F.col("system_date").asc_nulls_first(), F.col("seq").asc_nulls_first(), F.col("document_id").asc()]
    ordered = with_previous(versions, POINT_KEY, order, ["price"])
    revised = F.col("has_prev") & (F.col("price") != F.col("prev_price"))
    place = F.struct("system_date", "seq", "document_id")
    changed = ordered.groupBy(*POINT_KEY).agg(
        F.min_by("price", place).alias("first_price"),
        F.max_by("price", place).alias("current_price"),
        F.count_if(revised).alias("revisions"),
        F.min("system_date").alias("first_stored_at"),
        F.max(F.when(revised, F.col("system_date"))).alias("last_revised_at"),
        F.max_by("document_id", place).alias("document_id"),
    )
    return changed.filter(F.col("revisions") > 0).join(current, "document_id", "left_semi").select(
        *POINT_KEY, "first_price", "current_price", "revisions", "first_stored_at", "last_revised_at"
    )


def source_freshness(ts: DataFrame, sources: DataFrame) -> DataFrame:
    """The newest business date and load time among each source's current points; null for a listed source without any."""
    newest = (
        current_points(ts)
        .filter(F.col("data_source_id").isNotNull())
        .groupBy("data_source_id")
        .agg(F.max("business_date").alias("newest_business_date"), F.max("system_date").alias("newest_system_date"))
    )
    listed = current_catalog(sources).select(F.col("id").alias("data_source_id"))
    return listed.join(newest, "data_source_id", "full")


def load_history(ts: DataFrame, assets: DataFrame, sources: DataFrame) -> DataFrame:
    """The rows that each load appended to each table, and the time span of the load."""
    tables = {"point_rows": ts, "asset_rows": assets, "source_rows": sources}
    rows = [
        drop_copies(table.select("document_id", "load_id", "system_date")).withColumn("kind", F.lit(kind))
        for kind, table in tables.items()
    ]
    return (
        reduce(DataFrame.unionByName, rows)
        .groupBy("load_id")
        .agg(
            *[F.count_if(F.col("kind") == kind).alias(kind) for kind in tables],
            F.min("system_date").alias("first_system_date"),
            F.max("system_date").alias("last_system_date"),
        )
    )


# Expected-result SQL (DuckDB) for the revised prices.
PRICE_REVISIONS_SQL = f"""
WITH versions AS (
  SELECT asset_id, data_source_id, business_date, document_id, system_date, seq, {duckdb_first_number(PRICE_KEYS)} AS price
  FROM (SELECT * FROM time_series_data QUALIFY row_number() OVER (PARTITION BY document_id) = 1)
  WHERE deleted IS DISTINCT FROM true AND asset_id IS NOT NULL AND data_source_id IS NOT NULL AND business_year IS NOT NULL
), ordered AS (
  SELECT *, price <> lag(price) OVER w AS revised, row_number() OVER w AS n
  FROM versions WHERE price IS NOT NULL
  WINDOW w AS (PARTITION BY asset_id, data_source_id, business_date ORDER BY system_date, seq, document_id)
)
SELECT asset_id, data_source_id, business_date, arg_min(price, n) AS first_price, arg_max(price, n) AS current_price,
       count(*) FILTER (revised) AS revisions, min(system_date) AS first_stored_at,
       max(system_date) FILTER (revised) AS last_revised_at
FROM ordered GROUP BY ALL
HAVING count(*) FILTER (revised) > 0 AND arg_max(document_id, n) IN (SELECT document_id FROM ({CURRENT_POINTS_SQL}))
"""
