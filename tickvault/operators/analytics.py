"""Price observations and yearly price summaries per asset, source and year.

The summaries run over all live stored versions: a value superseded by a later
correction still counts, as does a live value of a date deleted later. The
``current`` variant resolves versions and tombstones first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickvault.functions.values import first_number, is_live, payload_number
from tickvault.operators.versions import current_points, drop_copies

PRICE_KEYS = ["close", "last", "mid", "open"]
SUMMARY_KEY = ["asset_id", "data_source_id", "business_year"]


def _observations(rows: DataFrame) -> DataFrame:
    return (
        rows.select(
            "document_id",
            "asset_id",
            "data_source_id",
            "business_year",
            first_number(PRICE_KEYS).alias("price"),
            payload_number("volume").alias("volume"),
        )
        .filter(
            F.col("asset_id").isNotNull()
            & F.col("data_source_id").isNotNull()
            & F.col("business_year").isNotNull()
            & F.col("price").isNotNull()
        )
    )


def price_observations(ts: DataFrame, asset: str | None = None) -> DataFrame:
    """One price per live stored version: the first number among close, last, mid, open.

    Filters and the projection run before copies are dropped, so the dedup
    exchange carries six narrow columns instead of whole payload rows.
    """
    if asset is not None:
        ts = ts.filter(F.col("asset_id") == asset)
    return drop_copies(_observations(ts.filter(is_live())))


def summarize(observations: DataFrame) -> DataFrame:
    """Count, min, max and mean price and mean non-null volume per asset, source and year.

    The aggregation is partial before the exchange, so a hot asset sends one
    partial row per map task."""
    return observations.groupBy(*SUMMARY_KEY).agg(
        F.count(F.lit(1)).alias("count"),
        F.min("price").alias("min_close"),
        F.max("price").alias("max_close"),
        F.avg("price").alias("avg_close"),
        F.avg("volume").alias("avg_volume"),
    )


def yearly_summaries(ts: DataFrame, asset: str | None = None) -> DataFrame:
    """Yearly price statistics over all live stored versions."""
    return summarize(price_observations(ts, asset))


def yearly_summaries_current(ts: DataFrame, asset: str | None = None) -> DataFrame:
    """Yearly price statistics over current values only: each point key counts at most once."""
    if asset is not None:
        ts = ts.filter(F.col("asset_id") == asset)
    return summarize(_observations(current_points(ts)))


# Expected-result SQL (DuckDB) for the observations and summaries above.
def _observations_sql(source: str) -> str:
    from tickvault.functions.values import duckdb_first_number, duckdb_number

    return f"""
  SELECT document_id, asset_id, data_source_id, business_year,
         {duckdb_first_number(PRICE_KEYS)} AS price,
         {duckdb_number("payload['volume']")} AS volume
  FROM {source}
  WHERE deleted IS DISTINCT FROM true
"""


_OBS = _observations_sql("(SELECT * FROM time_series_data QUALIFY row_number() OVER (PARTITION BY document_id) = 1)")

PRICE_OBSERVATIONS_SQL = f"""
SELECT * FROM ({_OBS})
WHERE asset_id IS NOT NULL AND data_source_id IS NOT NULL AND business_year IS NOT NULL AND price IS NOT NULL
"""

_SUMMARY = """
SELECT asset_id, data_source_id, business_year, count(*) AS count, min(price) AS min_close,
       max(price) AS max_close, avg(price) AS avg_close, avg(volume) AS avg_volume
FROM ({obs})
WHERE asset_id IS NOT NULL AND data_source_id IS NOT NULL AND business_year IS NOT NULL AND price IS NOT NULL
GROUP BY asset_id, data_source_id, business_year
"""

YEARLY_SUMMARIES_SQL = _SUMMARY.format(obs=_OBS)

YEARLY_SUMMARIES_CURRENT_SQL = _SUMMARY.format(
    obs=_observations_sql(
        "(SELECT * FROM time_series_data QUALIFY row_number() OVER (PARTITION BY asset_id, data_source_id, "
        "business_date ORDER BY system_date DESC, seq DESC, document_id DESC) = 1)"
    )
)
