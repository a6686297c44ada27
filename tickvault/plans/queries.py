"""Ready-to-run queries over a warehouse folder.

Each function takes a session and the folder holding the warehouse tables
(``time_series_data``, ``assets``, ``data_sources``, ``responses``, ``frames``,
``market_events``, ``run_log``, ``delete_requests``) and returns a lazy
DataFrame. Parameters have the defaults a whole-warehouse report uses.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault.operators import (
    analytics,
    audit,
    bars,
    candles,
    catalog,
    changes,
    events,
    feeds,
    forecast,
    monitoring,
    reads,
    regression,
    reports,
    returns,
    runs,
    versions,
)
from tickvault.plans import ingest
from tickvault.sources import frames as FR
from tickvault.sources import responses as R
from tickvault.sources.tables import last_seq, read_table, scan_time_series


def _ts(spark: SparkSession, root: str, asset: str | None = None, source: str | None = None) -> DataFrame:
    """The stored points, of one asset or source if named; blank names are ignored."""
    rows = read_table(spark, root, "time_series_data")
    for column, wanted in (("asset_id", asset), ("data_source_id", source)):
        if wanted and wanted.strip():
            rows = rows.filter(F.col(column) == wanted)
    return rows


# Scans and version reads ---------------------------------------------------------------

def scan_time_series_query(spark: SparkSession, root: str) -> DataFrame:
    """Every stored point version with the declared schema, nothing resolved."""
    return scan_time_series(spark, root)


def latest_versions_query(spark: SparkSession, root: str) -> DataFrame:
    return versions.latest_versions(_ts(spark, root))


def current_points_query(spark: SparkSession, root: str) -> DataFrame:
    return versions.current_points(_ts(spark, root))


def last_written_query(spark: SparkSession, root: str, year: int | None = None) -> DataFrame:
    return versions.last_written(_ts(spark, root), year)


def series_range_query(
    spark: SparkSession,
    root: str,
    asset: str | None = None,
    source: str | None = None,
    start: datetime | None = None,
    end: datetime | None = None,
    offset: int = 0,
    limit: int = 20,
) -> DataFrame:
    return reads.series_range(_ts(spark, root), asset, source, start, end, offset, limit)


def payload_attributes_query(
    spark: SparkSession,
    root: str,
    asset: str | None = None,
    source: str | None = None,
    start: datetime | None = None,
    end: datetime | None = None,
    offset: int = 0,
    limit: int = 20,
    include: bool = True,
) -> DataFrame:
    return reads.payload_attributes(_ts(spark, root), asset, source, start, end, offset, limit, include)


def series_history_query(spark: SparkSession, root: str, asset=None, source=None, year=None) -> DataFrame:
    return versions.series_history(_ts(spark, root), asset, source, year)


def history_range_query(
    spark: SparkSession, root: str, start=None, end=None, asset=None, source=None, year=None
) -> DataFrame:
    return versions.history_range(_ts(spark, root), start, end, asset, source, year)


def point_history_query(spark: SparkSession, root: str, asset=None, source=None, date=None) -> DataFrame:
    return versions.point_history(_ts(spark, root), asset, source, date)


def collapse_repeats_query(spark: SparkSession, root: str) -> DataFrame:
    return versions.collapse_repeats(_ts(spark, root))


# Analytics -------------------------------------------------------------------------------

def price_observations_query(spark: SparkSession, root: str, asset: str | None = None) -> DataFrame:
    return analytics.price_observations(_ts(spark, root), asset)


def yearly_summaries_query(spark: SparkSession, root: str, asset: str | None = None) -> DataFrame:
    return analytics.yearly_summaries(_ts(spark, root), asset)


def yearly_summaries_current_query(spark: SparkSession, root: str, asset: str | None = None) -> DataFrame:
    return analytics.yearly_summaries_current(_ts(spark, root), asset)


def regression_features_query(spark: SparkSession, root: str, asset: str | None = None) -> DataFrame:
    return regression.regression_features(_ts(spark, root), asset)


def eligible_series_query(spark: SparkSession, root: str, min_rows: int = regression.MIN_ROWS) -> DataFrame:
    return regression.eligible_series(regression.regression_features(_ts(spark, root)), min_rows)


def split_series_query(spark: SparkSession, root: str, train_share: float = regression.TRAIN_SHARE) -> DataFrame:
    rows = regression.eligible_features(regression.regression_features(_ts(spark, root)))
    return regression.split_series(rows, train_share)


def _positional(spark: SparkSession, root: str):
    feats = regression.regression_features(_ts(spark, root), keep_business_date=True)
    rows = regression.eligible_features(feats)
    return rows, regression.positional_split(rows)


def standardize_features_query(spark: SparkSession, root: str) -> DataFrame:
    rows, split = _positional(spark, root)
    return regression.standardize_features(rows, split)


def fit_ridge_query(spark: SparkSession, root: str) -> DataFrame:
    rows, split = _positional(spark, root)
    return regression.fit_ridge(rows, split)


def _positional_metrics(spark: SparkSession, root: str):
    rows, split = _positional(spark, root)
    labelled = regression.label_rows(rows, split)
    models = regression.fit_labelled(labelled.filter("is_train"), regression.REG_PARAM)
    return rows, regression.evaluate_labelled(labelled.filter("is_test"), models)


def evaluate_models_query(spark: SparkSession, root: str) -> DataFrame:
    return _positional_metrics(spark, root)[1]


def price_predictions_query(spark: SparkSession, root: str, asset: str | None = None) -> DataFrame:
    return regression.price_predictions(regression.regression_features(_ts(spark, root), asset))


def model_scorecard_query(spark: SparkSession, root: str) -> DataFrame:
    rows, metrics = _positional_metrics(spark, root)
    return reports.model_scorecard(rows, metrics)


def read_summaries_query(
    spark: SparkSession, root: str, asset=None, source=None, year=None, symbol=None
) -> DataFrame:
    return reports.read_summaries(analytics.yearly_summaries(_ts(spark, root, asset, source)), asset, source, year, symbol)


def read_predictions_query(
    spark: SparkSession, root: str, asset=None, source=None, symbol=None, residual_view: bool = False
) -> DataFrame:
    preds = regression.price_predictions(regression.regression_features(_ts(spark, root, asset, source)))
    return reports.read_predictions(preds, asset, source, symbol, residual_view)


# Catalog ---------------------------------------------------------------------------------

def latest_live_assets_query(spark: SparkSession, root: str, entity_id: str | None = None) -> DataFrame:
    return catalog.latest_live_entities(read_table(spark, root, "assets"), entity_id)


def latest_live_sources_query(spark: SparkSession, root: str, entity_id: str | None = None) -> DataFrame:
    return catalog.latest_live_entities(read_table(spark, root, "data_sources"), entity_id)


def current_asset_catalog_query(spark: SparkSession, root: str) -> DataFrame:
    return catalog.current_catalog(read_table(spark, root, "assets"))


def current_source_catalog_query(spark: SparkSession, root: str) -> DataFrame:
    return catalog.current_catalog(read_table(spark, root, "data_sources"))


def count_catalog_query(spark: SparkSession, root: str) -> DataFrame:
    return catalog.count_catalog(read_table(spark, root, "assets"), read_table(spark, root, "data_sources"))


def list_catalog_ids_query(
    spark: SparkSession, root: str, table: str = "assets", offset: int = 0, limit: int = 20
) -> DataFrame:
    return catalog.list_catalog_ids(read_table(spark, root, table), offset, limit)


def entity_history_query(spark: SparkSession, root: str, table: str = "assets", entity_id=None) -> DataFrame:
    return catalog.entity_history(read_table(spark, root, table), entity_id)


def assign_symbols_query(spark: SparkSession, root: str) -> DataFrame:
    return catalog.assign_symbols(read_table(spark, root, "assets"), read_table(spark, root, "run_log"))


def normalize_asset_classes_query(spark: SparkSession, root: str) -> DataFrame:
    return catalog.normalize_asset_classes(read_table(spark, root, "assets"))


def instrument_catalog_query(spark: SparkSession, root: str) -> DataFrame:
    return catalog.instrument_catalog(read_table(spark, root, "assets"))


def source_catalog_query(spark: SparkSession, root: str) -> DataFrame:
    return catalog.source_catalog(read_table(spark, root, "data_sources"))


def search_instruments_query(spark: SparkSession, root: str, text: str = "", asset_class: str = "All") -> DataFrame:
    return catalog.search_instruments(read_table(spark, root, "assets"), text, asset_class)


def catalog_facets_query(spark: SparkSession, root: str) -> DataFrame:
    return reports.catalog_facets(read_table(spark, root, "assets"), analytics.yearly_summaries(_ts(spark, root)))


def symbol_universe_query(spark: SparkSession, root: str) -> DataFrame:
    ts = _ts(spark, root)
    eligible = regression.eligible_features(regression.regression_features(ts))
    return reports.symbol_universe(read_table(spark, root, "assets"), analytics.yearly_summaries(ts), eligible)


def warehouse_overview_query(
    spark: SparkSession, root: str, asset=None, source=None, n: int = 30, today: date | None = None
) -> DataFrame:
    ts = _ts(spark, root)
    eligible = regression.eligible_features(regression.regression_features(ts))
    return reports.warehouse_overview(
        read_table(spark, root, "assets"),
        read_table(spark, root, "data_sources"),
        ts,
        analytics.yearly_summaries(ts),
        eligible,
        asset,
        source,
        n,
        today,
    )


# Bars and runs -------------------------------------------------------------------------

def ohlcv_bars_query(spark: SparkSession, root: str) -> DataFrame:
    return bars.ohlcv_bars(_ts(spark, root))


def last_n_bars_query(spark: SparkSession, root: str, n: int = 30, today: date | None = None) -> DataFrame:
    return bars.last_n_bars(_ts(spark, root), n, today)


def latest_quotes_query(spark: SparkSession, root: str, today: date | None = None) -> DataFrame:
    return bars.latest_quotes(_ts(spark, root), today)


def run_status_query(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    return runs.run_status(read_table(spark, root, "run_log"), run_id)


def recent_runs_query(spark: SparkSession, root: str, limit: int = 20) -> DataFrame:
    return runs.recent_runs(read_table(spark, root, "run_log"), limit)


# Feeds and loader decisions ---------------------------------------------------------------

def data_clock(responses: DataFrame) -> datetime:
    """A repeatable run clock for a load of landed responses: just after the last fetch."""
    latest = responses.agg(F.max("fetched_at")).first()[0]
    if latest is None:
        return datetime(1970, 1, 1, tzinfo=timezone.utc)
    if latest.tzinfo is None:
        latest = latest.replace(tzinfo=timezone.utc)
    return latest + timedelta(seconds=1)


def _triaged(spark: SparkSession, root: str) -> DataFrame:
    return R.triage_responses(read_table(spark, root, "responses"))


def triage_responses_query(spark: SparkSession, root: str) -> DataFrame:
    return _triaged(spark, root).select("run_id", "page_no", "provider_id", "accepted", "reason")


def flatten_datatable_query(spark: SparkSession, root: str) -> DataFrame:
    return R.flatten_datatable(_triaged(spark, root))


def flatten_daily_series_query(spark: SparkSession, root: str) -> DataFrame:
    return R.flatten_daily_series(_triaged(spark, root))


def combine_feeds_query(spark: SparkSession, root: str) -> DataFrame:
    return feeds.combine_feeds(_triaged(spark, root))


def normalize_fields_query(spark: SparkSession, root: str) -> DataFrame:
    return feeds.normalize_fields(feeds.combine_feeds(_triaged(spark, root)))


def assign_business_time_query(spark: SparkSession, root: str) -> DataFrame:
    return feeds.assign_business_time(feeds.combine_feeds(_triaged(spark, root)))


def _entity_plan(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    assets, sources = read_table(spark, root, "assets"), read_table(spark, root, "data_sources")
    return ingest.plan_entities(_triaged(spark, root), assets, sources, data_clock(read_table(spark, root, "responses")))


def _point_plan(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return ingest.plan_points(_triaged(spark, root), _ts(spark, root), data_clock(read_table(spark, root, "responses")))


def canonicalize_records_query(spark: SparkSession, root: str) -> DataFrame:
    responses = read_table(spark, root, "responses")
    dated, _ = feeds.canonicalize_records(feeds.combine_feeds(R.triage_responses(responses)), data_clock(responses))
    return dated.select(*feeds.CANDIDATE_COLUMNS)


def derive_assets_query(spark: SparkSession, root: str) -> DataFrame:
    responses = read_table(spark, root, "responses")
    return feeds.derive_assets(feeds.kept_pages(R.triage_responses(responses)), data_clock(responses)).select(
        "run_id", "page_no", "id", "name", "description", "symbol", "asset_type", "attributes", "deleted", "system_date"
    )


def derive_sources_query(spark: SparkSession, root: str) -> DataFrame:
    responses = read_table(spark, root, "responses")
    triaged = R.triage_responses(responses)
    pages = feeds.kept_pages(triaged)
    raw = feeds.raw_records(triaged).join(pages.select(*feeds.PAGE_KEY), on=feeds.PAGE_KEY, how="left_semi")
    return feeds.derive_sources(pages, raw, data_clock(responses))


def classify_assets_query(spark: SparkSession, root: str) -> DataFrame:
    return feeds.classify_assets(_triaged(spark, root))


def changed_points_query(spark: SparkSession, root: str) -> DataFrame:
    return _point_plan(spark, root)["point_decisions"]


def changed_assets_query(spark: SparkSession, root: str) -> DataFrame:
    return _entity_plan(spark, root)["asset_decisions"]


def changed_sources_query(spark: SparkSession, root: str) -> DataFrame:
    return _entity_plan(spark, root)["source_decisions"]


def append_versions_query(spark: SparkSession, root: str) -> DataFrame:
    """The point versions a load of the landed responses would append (nothing is written)."""
    plan = _point_plan(spark, root)
    max_seq = last_seq(spark, root, "time_series_data")
    rows = changes.append_versions(plan["candidates"], plan["point_decisions"], max_seq, "preview")
    return rows.select(
        "run_id", "page_no", "row_no", "document_id", "seq", "id", "asset_id", "data_source_id", "business_date",
        "system_date", "payload", "payload_hash", "deleted",
    )


def fingerprint_payloads_query(spark: SparkSession, root: str) -> DataFrame:
    return events.fingerprint_payloads(_ts(spark, root))


def apply_delete_requests_preview(spark: SparkSession, root: str) -> DataFrame:
    """The tombstones the deletion requests would append (nothing is written)."""
    ok, _ = changes.tombstones(read_table(spark, root, "delete_requests"))
    return ok


# Frames and events ---------------------------------------------------------------------

def kline_events_query(spark: SparkSession, root: str, symbols: list[str] | None = None) -> DataFrame:
    return FR.kline_events(read_table(spark, root, "frames"), symbols)


def frame_rejects_query(spark: SparkSession, root: str) -> DataFrame:
    return FR.frame_rejects(read_table(spark, root, "frames"))


def canonicalize_events_query(spark: SparkSession, root: str) -> DataFrame:
    evts = read_table(spark, root, "market_events")
    latest = evts.agg(F.max("received_at")).first()[0]
    now = latest or datetime(1970, 1, 1)
    return events.canonicalize_events(evts.dropDuplicates(["seq"]), now)


def publish_kline_events_preview(spark: SparkSession, root: str, symbols: list[str] | None = None) -> DataFrame:
    """The messages the event publisher would send for the landed frames (nothing is written).

    Copies are not dropped: a frame delivered twice is published twice."""
    events = FR.decode_events(FR.classify_frames(read_table(spark, root, "frames"), drop_copies=False), symbols)
    return events.select("frame_seq", F.col("asset_id").alias("message_key"), *[c for c in events.columns if c != "frame_seq"])


def ingest_provider_responses_preview(spark: SparkSession, root: str) -> DataFrame:
    """Each run's counts that loading the landed responses would report (nothing is written)."""
    return ingest.run_stats(_point_plan(spark, root) | _entity_plan(spark, root))


def price_gaps_query(spark: SparkSession, root: str) -> DataFrame:
    """Business dates that each series skipped."""
    return monitoring.price_gaps(_ts(spark, root))


def source_freshness_query(spark: SparkSession, root: str) -> DataFrame:
    """How recent each source's points are."""
    return monitoring.source_freshness(_ts(spark, root), read_table(spark, root, "data_sources"))


def load_history_query(spark: SparkSession, root: str) -> DataFrame:
    """What each load appended, and when."""
    return monitoring.load_history(_ts(spark, root), read_table(spark, root, "assets"), read_table(spark, root, "data_sources"))


def price_revisions_query(spark: SparkSession, root: str) -> DataFrame:
    """Current prices that were changed after they were first stored."""
    return monitoring.price_revisions(_ts(spark, root))


def daily_candles_query(spark: SparkSession, root: str) -> DataFrame:
    """Daily bars of the exchange's streamed candles."""
    return candles.daily_candles(read_table(spark, root, "frames"))


def next_close_forecast_query(spark: SparkSession, root: str) -> DataFrame:
    """The next close of each series, forecast from its newest point."""
    return forecast.next_close_forecast(_ts(spark, root))


def return_correlations_query(spark: SparkSession, root: str, min_dates: int = 10) -> DataFrame:
    """How the daily returns of each pair of series move together."""
    return returns.return_correlations(_ts(spark, root), min_dates)


def series_risk_query(spark: SparkSession, root: str) -> DataFrame:
    """Volatility, worst returns and deepest fall of each series."""
    return returns.series_risk(_ts(spark, root))


def technical_indicators_query(spark: SparkSession, root: str) -> DataFrame:
    """Moving average, volatility bands and relative strength of each series over its whole history."""
    return returns.technical_indicators(_ts(spark, root))


def audit_prices_query(spark: SparkSession, root: str, factor: float = 5.0) -> DataFrame:
    """Current points whose prices can't be right, with the reason."""
    return audit.audit_prices(_ts(spark, root), factor)
