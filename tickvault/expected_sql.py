"""Expected-result SQL of the queries whose result SQL can state, keyed by query name.

Each statement is DuckDB SQL over the warehouse tables registered as views
under their names. The tests compare the Spark queries with them.
"""

from __future__ import annotations

from tickvault.operators import (
    analytics,
    audit,
    bars,
    candles,
    catalog,
    changes,
    events,
    feeds,
    monitoring,
    reads,
    regression,
    reports,
    returns,
    runs,
    versions,
)
from tickvault.sources import frames, responses


def expected_sql() -> dict[str, str]:
    return {
        "scan_time_series": versions.SCAN_TIME_SERIES_SQL,
        "latest_versions": versions.LATEST_VERSIONS_SQL,
        "current_points": versions.CURRENT_POINTS_SQL,
        "last_written": versions.LAST_WRITTEN_SQL,
        "series_history": versions.SERIES_HISTORY_SQL,
        "history_range": versions.HISTORY_RANGE_SQL,
        "point_history": versions.POINT_HISTORY_SQL,
        "collapse_repeats": versions.COLLAPSE_REPEATS_SQL,
        "price_observations": analytics.PRICE_OBSERVATIONS_SQL,
        "yearly_summaries": analytics.YEARLY_SUMMARIES_SQL,
        "yearly_summaries_current": analytics.YEARLY_SUMMARIES_CURRENT_SQL,
        "regression_features": regression.REGRESSION_FEATURES_SQL,
        "eligible_series": regression.ELIGIBLE_SERIES_SQL,
        "latest_live_assets": catalog.LATEST_LIVE_ASSETS_SQL,
        "latest_live_sources": catalog.LATEST_LIVE_SOURCES_SQL,
        "current_asset_catalog": catalog.CURRENT_ASSET_CATALOG_SQL,
        "current_source_catalog": catalog.CURRENT_SOURCE_CATALOG_SQL,
        "count_catalog": catalog.COUNT_CATALOG_SQL,
        "list_catalog_ids": catalog.LIST_CATALOG_IDS_SQL,
        "entity_history": catalog.ENTITY_HISTORY_SQL,
        "normalize_asset_classes": catalog.NORMALIZE_ASSET_CLASSES_SQL,
        "instrument_catalog": catalog.INSTRUMENT_CATALOG_SQL,
        "source_catalog": catalog.SOURCE_CATALOG_SQL,
        "search_instruments": catalog.SEARCH_INSTRUMENTS_SQL,
        "assign_symbols": catalog.ASSIGN_SYMBOLS_SQL,
        "run_status": runs.RUN_STATUS_SQL,
        "recent_runs": runs.RECENT_RUNS_SQL,
        "series_range": reads.SERIES_RANGE_SQL,
        "payload_attributes": reads.PAYLOAD_ATTRIBUTES_SQL,
        "ohlcv_bars": bars.OHLCV_BARS_SQL,
        "last_n_bars": bars.LAST_N_BARS_SQL,
        "latest_quotes": bars.LATEST_QUOTES_SQL,
        "fingerprint_payloads": events.FINGERPRINT_PAYLOADS_SQL,
        "standardize_features": regression.STANDARDIZE_FEATURES_SQL,
        "read_summaries": reports.READ_SUMMARIES_SQL,
        "catalog_facets": reports.CATALOG_FACETS_SQL,
        "symbol_universe": reports.SYMBOL_UNIVERSE_SQL,
        "warehouse_overview": reports.WAREHOUSE_OVERVIEW_SQL,
        "canonicalize_events": events.CANONICALIZE_EVENTS_SQL,
        "apply_delete_requests": changes.TOMBSTONES_SQL,
        "triage_responses": responses.TRIAGE_RESPONSES_SQL,
        "classify_assets": feeds.CLASSIFY_ASSETS_SQL,
        "derive_assets": feeds.DERIVE_ASSETS_SQL,
        "derive_sources": feeds.DERIVE_SOURCES_SQL,
        "frame_rejects": frames.FRAME_REJECTS_SQL,
        "kline_events": frames.KLINE_EVENTS_SQL,
        "publish_kline_events": frames.PUBLISHED_EVENTS_SQL,
        "flatten_daily_series": responses.FLATTEN_DAILY_SERIES_SQL,
        "flatten_datatable": responses.FLATTEN_DATATABLE_SQL,
        "combine_feeds": feeds.COMBINE_FEEDS_SQL,
        "normalize_fields": feeds.NORMALIZE_FIELDS_SQL,
        "assign_business_time": feeds.ASSIGN_BUSINESS_TIME_SQL,
        "canonicalize_records": feeds.CANONICALIZE_RECORDS_SQL,
        "changed_points": feeds.CHANGED_POINTS_SQL,
        "append_versions": feeds.APPEND_VERSIONS_SQL,
        "changed_assets": feeds.CHANGED_ASSETS_SQL,
        "changed_sources": feeds.CHANGED_SOURCES_SQL,
        "daily_candles": candles.DAILY_CANDLES_SQL,
        "price_revisions": monitoring.PRICE_REVISIONS_SQL,
        "series_risk": returns.SERIES_RISK_SQL,
        "technical_indicators": returns.TECHNICAL_INDICATORS_SQL,
        "audit_prices": audit.AUDIT_PRICES_SQL,
        "return_correlations": returns.RETURN_CORRELATIONS_SQL,
        "ingest_provider_responses": feeds.INGEST_RUN_STATS_SQL,
    }
