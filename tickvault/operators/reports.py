"""Report tables behind the analytics, catalog and dashboard views."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickvault.functions.text import last_segment
from tickvault.functions.values import finite_or_null, is_finite
from tickvault.operators.bars import last_n_bars
from tickvault.operators.catalog import current_catalog, instrument_catalog
from tickvault.operators.numbering import number_rows
from tickvault.operators.versions import SERIES_KEY

SUMMARY_JOB = "compute_yearly_summaries"
REGRESSION_JOB = "train_price_regression"


def _blank(v) -> bool:
    return v is None or (isinstance(v, str) and v.strip() == "")


def read_summaries(
    summaries: DataFrame,
    asset: str | None = None,
    source: str | None = None,
    year: int | None = None,
    symbol: str | None = None,
) -> DataFrame:
    """Yearly summaries filtered by the given parameters (blanks ignored), numbered in
    asset, source and year order; non-finite numbers read as null."""
    rows = summaries.filter(
        F.col("asset_id").isNotNull() & F.col("data_source_id").isNotNull() & F.col("business_year").isNotNull()
    ).withColumn("symbol", last_segment("asset_id"))
    if not _blank(asset):
        rows = rows.filter(F.col("asset_id") == asset)
    if not _blank(source):
        rows = rows.filter(F.col("data_source_id") == source)
    if not _blank(year):
        rows = rows.filter(F.col("business_year") == int(year))
    if not _blank(symbol):
        rows = rows.filter(F.col("symbol") == symbol)
    numbered = number_rows(rows, [], ["asset_id", "data_source_id", "business_year"])
    return numbered.select(
        "position",
        "asset_id",
        "data_source_id",
        "business_year",
        "symbol",
        "count",
        *[finite_or_null(c).alias(c) for c in ("min_close", "max_close", "avg_close", "avg_volume")],
    )


def read_predictions(
    predictions: DataFrame,
    asset: str | None = None,
    source: str | None = None,
    symbol: str | None = None,
    residual_view: bool = False,
) -> DataFrame:
    """Price predictions filtered by the given parameters, ordered by asset, source and date."""
    rows = predictions.filter(F.col("asset_id").isNotNull() & F.col("date").isNotNull()).withColumn(
        "symbol", last_segment("asset_id")
    )
    if not _blank(asset):
        rows = rows.filter(F.col("asset_id") == asset)
    if not _blank(source):
        rows = rows.filter(F.col("data_source_id") == source)
    if not _blank(symbol):
        rows = rows.filter(F.col("symbol") == symbol)
    nums = ["actual_close", "predicted_close", "residual", "model_r2", "model_rmse"]
    out = rows.select("asset_id", "data_source_id", "symbol", "date", *[finite_or_null(c).alias(c) for c in nums])
    if residual_view:
        out = out.filter(F.col("actual_close").isNotNull())
    return out.orderBy("asset_id", "data_source_id", "date")


def model_scorecard(features: DataFrame, metrics: DataFrame) -> DataFrame:
    """Per display symbol, the first finite R squared and RMSE in date, asset, source order.

    Metrics are per series, so each series enters once with its earliest feature date."""
    first_dates = features.groupBy(*SERIES_KEY).agg(F.min("date").alias("first_date"))
    series = first_dates.join(metrics, on=SERIES_KEY, how="inner").withColumn("symbol", last_segment("asset_id"))
    order = F.struct("first_date", "asset_id", "data_source_id")
    return series.groupBy("symbol").agg(
        F.min_by("r2", F.when(is_finite("r2"), order)).alias("r2"),
        F.min_by("rmse", F.when(is_finite("rmse"), order)).alias("rmse"),
    )


def symbol_universe(assets: DataFrame, summaries: DataFrame, eligible_rows: DataFrame) -> DataFrame:
    """One entry per display symbol from instruments, then summaries, then prediction series."""
    inst = instrument_catalog(assets).select(
        "id",
        "symbol",
        F.concat_ws(" - ", F.col("symbol"), F.coalesce(F.col("data_source"), F.col("class"))).alias("label"),
    )
    from_inst = inst.groupBy("symbol").agg(F.max_by(F.struct("id", "label"), "id").alias("pick")).select(
        "symbol", F.col("pick.id").alias("asset_id"), F.col("pick.label").alias("label"), F.lit(1).alias("priority"),
        F.lit("instruments").alias("origin"),
    )
    summ = summaries.withColumn("symbol", last_segment("asset_id")).withColumn(
        "label", F.concat_ws(" - ", F.col("symbol"), last_segment("data_source_id"))
    )
    from_summ = summ.groupBy("symbol").agg(
        F.min_by(F.struct("asset_id", "label"), F.struct("business_year", "asset_id", "data_source_id")).alias("pick")
    ).select(
        "symbol", F.col("pick.asset_id").alias("asset_id"), F.col("pick.label").alias("label"),
        F.lit(2).alias("priority"), F.lit("summaries").alias("origin"),
    )
    pred = eligible_rows.withColumn("symbol", last_segment("asset_id")).withColumn(
        "label",
        F.when(F.col("data_source_id").isNull(), F.concat(F.col("symbol"), F.lit(" - analytics"))).otherwise(
            F.concat_ws(" - ", F.col("symbol"), last_segment("data_source_id"))
        ),
    )
    from_pred = pred.groupBy("symbol").agg(
        F.min_by(F.struct("asset_id", "label"), F.struct("date", "asset_id", "data_source_id")).alias("pick")
    ).select(
        "symbol", F.col("pick.asset_id").alias("asset_id"), F.col("pick.label").alias("label"),
        F.lit(3).alias("priority"), F.lit("predictions").alias("origin"),
    )
    allrows = from_inst.unionByName(from_summ).unionByName(from_pred).filter(F.col("symbol").isNotNull())
    best = allrows.groupBy("symbol").agg(
        F.min_by(F.struct("asset_id", "label", "origin"), "priority").alias("pick")
    )
    return best.select("symbol", "pick.asset_id", "pick.label", "pick.origin")


def catalog_facets(assets: DataFrame, summaries: DataFrame) -> DataFrame:
    """Distinct instrument classes ascending and distinct summary years newest first, each numbered."""
    classes = instrument_catalog(assets).select(F.col("class").alias("value")).distinct().filter(
        F.col("value").isNotNull()
    )
    classes = number_rows(classes, [], ["value"]).select(
        F.lit("class").alias("facet"), F.col("position").cast("int").alias("position"), "value"
    )
    years = summaries.select(F.col("business_year").alias("y")).distinct().filter(F.col("y").isNotNull())
    years = number_rows(years, [], [F.col("y").desc()]).select(
        F.lit("year").alias("facet"), F.col("position").cast("int").alias("position"), F.col("y").cast("string").alias("value")
    )
    return classes.unionByName(years)


def warehouse_overview(
    assets: DataFrame,
    sources: DataFrame,
    ts: DataFrame,
    summaries: DataFrame,
    eligible_rows: DataFrame,
    asset: str | None = None,
    source: str | None = None,
    n: int = 30,
    today: date | None = None,
) -> DataFrame:
    """One row of dashboard figures. Each figure is a one-row aggregate; they are
    combined by a union and a global aggregate, not by joins.

    ``asset`` and ``source`` name the series whose chart window is counted: by default the first listed ones."""
    listed_sources = current_catalog(sources)
    asset = asset or current_catalog(assets).agg(F.min("id")).first()[0]
    source = source or listed_sources.agg(F.min("id")).first()[0]
    parts = [
        current_catalog(assets).agg(F.count(F.lit(1)).alias("instrument_count")),
        listed_sources.agg(
            F.count(F.lit(1)).alias("source_count"), F.max("system_date").alias("latest_source_sync")
        ),
        summaries.agg(F.count(F.lit(1)).alias("summary_count")),
        eligible_rows.agg(F.count(F.lit(1)).alias("prediction_count")),
    ]
    if asset is not None and source is not None:
        series = ts.filter((F.col("asset_id") == asset) & (F.col("data_source_id") == source))
        parts.append(last_n_bars(series, n, today).agg(F.count(F.lit(1)).alias("window_points")))
    combined = parts[0]
    for p in parts[1:]:
        combined = combined.unionByName(p, allowMissingColumns=True)
    counts = ["instrument_count", "source_count", "window_points", "summary_count", "prediction_count"]
    agg = combined.agg(
        *[F.coalesce(F.max(c), F.lit(0)).cast("long").alias(c) for c in counts if c in combined.columns],
        F.max("latest_source_sync").alias("latest_source_sync"),
    )
    if "window_points" not in agg.columns:
        agg = agg.withColumn("window_points", F.lit(0).cast("long"))
    return agg.select(*counts, "latest_source_sync")


def result_status(summaries: DataFrame, predictions: DataFrame, asset: str | None = None) -> DataFrame:
    """Row count, latest computation time and completed / pending for each result table."""
    def one(df: DataFrame, job: str, table: str) -> DataFrame:
        if asset is not None:
            df = df.filter(F.col("asset_id") == asset)
        return df.agg(F.count(F.lit(1)).alias("row_count"), F.max("computed_at").alias("last_computed_at")).select(
            F.lit(job).alias("job_name"),
            F.lit(table).alias("result_table"),
            "row_count",
            F.when(F.col("row_count") > 0, F.lit("completed")).otherwise(F.lit("pending")).alias("status"),
            "last_computed_at",
        )

    return one(summaries, SUMMARY_JOB, "yearly_summaries").unionByName(
        one(predictions, REGRESSION_JOB, "price_predictions")
    )


# Expected-result SQL (DuckDB) for the report reads above.
def _reports_sql():
    from tickvault.operators.analytics import YEARLY_SUMMARIES_SQL
    from tickvault.operators.catalog import INSTRUMENT_CATALOG_SQL
    from tickvault.operators.regression import ELIGIBLE_SERIES_SQL, REGRESSION_FEATURES_SQL

    seg = "coalesce(list_filter(string_split({c}, '/'), lambda s: s <> '')[-1], {c})"
    read_summaries = f"""
SELECT row_number() OVER (ORDER BY asset_id, data_source_id, business_year) AS position,
       asset_id, data_source_id, business_year, {seg.format(c="asset_id")} AS symbol,
       count, min_close, max_close, avg_close, avg_volume
FROM ({YEARLY_SUMMARIES_SQL})
"""
    facets = f"""
SELECT 'class' AS facet, CAST(row_number() OVER (ORDER BY value) AS INTEGER) AS position, value
FROM (SELECT DISTINCT class AS value FROM ({INSTRUMENT_CATALOG_SQL}) WHERE class IS NOT NULL)
UNION ALL
SELECT 'year' AS facet, CAST(row_number() OVER (ORDER BY y DESC) AS INTEGER) AS position, CAST(y AS VARCHAR) AS value
FROM (SELECT DISTINCT business_year AS y FROM ({YEARLY_SUMMARIES_SQL}))
"""
    universe = f"""
WITH inst AS (
  SELECT symbol, id AS asset_id, symbol || ' - ' || coalesce(data_source, class) AS label, 1 AS priority,
         'instruments' AS origin, row_number() OVER (PARTITION BY symbol ORDER BY id DESC) AS r
  FROM ({INSTRUMENT_CATALOG_SQL})
), summ AS (
  SELECT {seg.format(c="asset_id")} AS symbol, asset_id,
         {seg.format(c="asset_id")} || ' - ' || {seg.format(c="data_source_id")} AS label, 2 AS priority,
         'summaries' AS origin,
         row_number() OVER (PARTITION BY {seg.format(c="asset_id")} ORDER BY business_year, asset_id, data_source_id) AS r
  FROM ({YEARLY_SUMMARIES_SQL})
), pred AS (
  SELECT {seg.format(c="asset_id")} AS symbol, asset_id,
         {seg.format(c="asset_id")} || ' - ' || {seg.format(c="data_source_id")} AS label, 3 AS priority,
         'predictions' AS origin,
         row_number() OVER (PARTITION BY {seg.format(c="asset_id")} ORDER BY date, asset_id, data_source_id) AS r
  FROM ({REGRESSION_FEATURES_SQL})
  WHERE (asset_id, data_source_id) IN (SELECT asset_id, data_source_id FROM ({ELIGIBLE_SERIES_SQL}))
), picks AS (
  SELECT * FROM inst WHERE r = 1 UNION ALL SELECT * FROM summ WHERE r = 1 UNION ALL SELECT * FROM pred WHERE r = 1
)
SELECT symbol, asset_id, label, origin FROM picks WHERE symbol IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY priority) = 1
"""
    return read_summaries, facets, universe


READ_SUMMARIES_SQL, CATALOG_FACETS_SQL, SYMBOL_UNIVERSE_SQL = _reports_sql()


def _overview_sql() -> str:
    from tickvault.operators.analytics import YEARLY_SUMMARIES_SQL
    from tickvault.operators.bars import LAST_N_BARS_SQL
    from tickvault.operators.catalog import CURRENT_ASSET_CATALOG_SQL, CURRENT_SOURCE_CATALOG_SQL
    from tickvault.operators.regression import ELIGIBLE_SERIES_SQL

    return f"""
SELECT (SELECT count(*) FROM ({CURRENT_ASSET_CATALOG_SQL})) AS instrument_count,
       (SELECT count(*) FROM ({CURRENT_SOURCE_CATALOG_SQL})) AS source_count,
       (SELECT count(*) FROM ({LAST_N_BARS_SQL})
        WHERE asset_id = (SELECT min(id) FROM ({CURRENT_ASSET_CATALOG_SQL}))
          AND data_source_id = (SELECT min(id) FROM ({CURRENT_SOURCE_CATALOG_SQL}))) AS window_points,
       (SELECT count(*) FROM ({YEARLY_SUMMARIES_SQL})) AS summary_count,
       (SELECT coalesce(sum(row_count), 0) FROM ({ELIGIBLE_SERIES_SQL})) AS prediction_count,
       (SELECT max(system_date) FROM ({CURRENT_SOURCE_CATALOG_SQL})) AS latest_source_sync
"""


WAREHOUSE_OVERVIEW_SQL = _overview_sql()
