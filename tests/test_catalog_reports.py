"""Catalog display rules, reports and result publishing. Every name and id here is made up for the tests."""

from __future__ import annotations

import os

from tests.builders import point, table, ts
from tickvault.operators import catalog, reports
from tickvault.plans import analytics_jobs
from tickvault.sources.tables import read_table


def asset(doc, id_, name="", desc="d", symbol="", asset_type=None, attrs=None, deleted=False, seq=1, day=1):
    return {"document_id": doc, "id": id_, "name": name, "description": desc, "symbol": symbol,
            "asset_type": asset_type, "system_date": ts(2025, 1, day), "deleted": deleted,
            "attributes": attrs or {}, "seq": seq, "load_id": "t"}


def test_instrument_rows_take_first_non_empty_values(spark):
    assets = table(spark, "assets", [
        asset("1", "QDL/FX/EURUSD", name="", desc="", symbol="", asset_type="",
              attrs={"class": "", "type": "fx spot", "country": "DE", "provider": "P"}),
        asset("2", "ZEA/EQ/ACME/", name=" ", symbol="ACME", asset_type="Common Equity", attrs={"region": "EU"}),
        asset("3", "X/BOND1", asset_type=None, attrs={}),
    ])
    rows = {r["id"]: r for r in catalog.instrument_catalog(assets).collect()}
    assert rows["QDL/FX/EURUSD"]["symbol"] == "EURUSD" and rows["QDL/FX/EURUSD"]["name"] == "EURUSD"
    assert rows["QDL/FX/EURUSD"]["class"] == "Forex" and rows["QDL/FX/EURUSD"]["region"] == "DE"
    assert rows["QDL/FX/EURUSD"]["data_source"] == "P"
    assert rows["ZEA/EQ/ACME/"]["name"] == " " and rows["ZEA/EQ/ACME/"]["class"] == "Stock"
    assert rows["X/BOND1"]["class"] == "Market" and rows["X/BOND1"]["region"] is None
    classes = {r["id"]: (r["raw_class"], r["class"]) for r in catalog.normalize_asset_classes(assets).collect()}
    assert classes["QDL/FX/EURUSD"] == ("fx spot", "Forex")


def test_search_ignores_case_and_filters_class(spark):
    assets = table(spark, "assets", [
        asset("1", "A/ÄPFEL", name="Äpfel AG", symbol="ÄPFEL", asset_type="STOCK"),
        asset("2", "B/BTCUSD", name="Bitcoin", symbol="BTCUSD", asset_type="CRYPTO"),
    ])
    assert [r["id"] for r in catalog.search_instruments(assets, "äpf").collect()] == ["A/ÄPFEL"]
    assert [r["id"] for r in catalog.search_instruments(assets, "ÄPF").collect()] == ["A/ÄPFEL"]
    assert catalog.search_instruments(assets, "").count() == 2
    assert [r["id"] for r in catalog.search_instruments(assets, "", "Crypto").collect()] == ["B/BTCUSD"]


def test_source_rows(spark):
    sources = table(spark, "data_sources", [
        {"document_id": "s1", "id": "QDL/BITFINEX", "name": "", "description": "", "system_date": ts(2025, 1, 1),
         "deleted": None, "provider": "NasdaqDataLink", "dataset": "QDL/BITFINEX",
         "request_context": {"sourceType": None}, "attributes": ["close", "volume"], "seq": 1, "load_id": "t"},
    ])
    row = catalog.source_catalog(sources).first()
    assert (row["provider"], row["name"], row["type"], row["attribute_count"]) == (
        "NasdaqDataLink", "NasdaqDataLink / QDL/BITFINEX", "REST API", 2)


def test_requested_symbols_are_trimmed_and_cut_at_the_last_segment(spark):
    assets = table(spark, "assets", [asset("1", "QDL/BITFINEX/ZRXUSD")])
    runs = table(spark, "run_log", [
        {"run_id": "r", "provider": "nasdaq", "asset_id": "  QDL/BITFINEX/ethusd/ ", "status": "PENDING",
         "requested_at": ts(2025, 1, 1), "system_date": ts(2025, 1, 1), "seq": 1},
        {"run_id": "s", "provider": "nasdaq", "asset_id": " btc usd\t", "status": "PENDING",
         "requested_at": ts(2025, 1, 1), "system_date": ts(2025, 1, 1), "seq": 2},
    ])
    got = {(r["kind"], r["value"]): r["symbol"] for r in catalog.assign_symbols(assets, runs).collect()}
    assert got[("asset_id", "QDL/BITFINEX/ZRXUSD")] == "ZRXUSD"
    assert got[("requested", "  QDL/BITFINEX/ethusd/ ")] == "ethusd"
    assert got[("requested", " btc usd\t")] == "btc usd"


def test_publishing_one_asset_replaces_only_its_rows(spark, workdir):
    results = os.path.join(workdir, "results")
    ts_df = table(spark, "time_series_data", [
        point("X/A", "X", ts(2025, 1, 1), ts(2025, 2, 1), {"close": "1.0"}),
        point("Y/B", "Y", ts(2025, 1, 1), ts(2025, 2, 1), {"close": "2.0"}),
    ])
    analytics_jobs.yearly_summary_run(spark, ts_df, results, now=ts(2025, 3, 1))
    gone = table(spark, "time_series_data", [point("Y/B", "Y", ts(2025, 1, 1), ts(2025, 2, 1), {"close": "2.0"})])
    new_rows = analytics_jobs.yearly_summary_run(spark, gone, results, asset="X/A", now=ts(2025, 3, 2))
    assert new_rows.count() == 0
    left = read_table(spark, results, "yearly_summaries").collect()
    assert [r["asset_id"] for r in left] == ["Y/B"] and left[0]["job_name"] == "compute_yearly_summaries"
    status = {r["job_name"]: r for r in reports.result_status(
        read_table(spark, results, "yearly_summaries"),
        table(spark, "price_predictions", []),
    ).collect()}
    assert status["compute_yearly_summaries"]["status"] == "completed"
    assert status["train_price_regression"]["status"] == "pending"
    assert status["train_price_regression"]["row_count"] == 0


def test_overview_counts_are_zero_not_null(spark):
    empty_assets = table(spark, "assets", [])
    empty_sources = table(spark, "data_sources", [])
    empty_ts = table(spark, "time_series_data", [])
    from tickvault.operators import analytics

    row = reports.warehouse_overview(
        empty_assets, empty_sources, empty_ts, analytics.yearly_summaries(empty_ts), empty_ts.select("asset_id"),
        "X/A", "X",
    ).first()
    assert (row["instrument_count"], row["source_count"], row["window_points"], row["summary_count"],
            row["prediction_count"]) == (0, 0, 0, 0, 0)
    assert row["latest_source_sync"] is None


def test_scorecard_takes_the_earliest_finite_metric_per_symbol(spark):
    feats = spark.createDataFrame(
        [("A/X", "S1", "2025-01-02"), ("B/X", "S2", "2025-01-01"), ("C/Y", "S3", "2025-01-01")],
        "asset_id string, data_source_id string, date string",
    )
    metrics = spark.createDataFrame(
        [("A/X", "S1", 10, 1.0, 0.5), ("B/X", "S2", 10, 2.0, None), ("C/Y", "S3", 10, float("nan"), float("nan"))],
        "asset_id string, data_source_id string, n_test long, rmse double, r2 double",
    )
    got = {r["symbol"]: (r["r2"], r["rmse"]) for r in reports.model_scorecard(feats, metrics).collect()}
    assert got == {"X": (0.5, 2.0), "Y": (None, None)}
