"""Loading responses and deletions into a warehouse folder. All inputs are made up for the tests."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from tests.builders import point, table, ts
from tickvault.operators import changes, runs
from tickvault.plans import ingest
from tickvault.sources.sinks import Load, append_load
from tickvault.sources.tables import read_table

ONE_RECORD = {
    "datatable": {"columns": [{"name": "code"}, {"name": "date"}, {"name": "close"}],
                  "data": [["BTCUSD", "2026-03-02", 101.5]]},
    "meta": {"next_cursor_id": None},
}


def empty_warehouse(spark, root):
    for name in ("time_series_data", "assets", "data_sources", "run_log"):
        append_load(table(spark, name, []), root, name, "base")


def responses(spark, run="run-1", body=ONE_RECORD, fetched=None):
    return table(spark, "responses", [{
        "run_id": run, "provider_id": "nasdaq", "dataset": "stub-btc-dataset", "symbol": " BTCUSD ", "page_no": 0,
        "fetched_at": fetched or ts(2026, 3, 3), "body": json.dumps(body),
    }])


def test_one_record_stores_point_asset_and_source_then_reload_skips(spark, workdir):
    wh = os.path.join(workdir, "wh")
    empty_warehouse(spark, wh)
    first = ingest.ingest_responses(spark, responses(spark), wh, ts(2026, 3, 4)).first()
    assert (first["fetched_records"], first["transformed_records"], first["stored_records"],
            first["skipped_records"], first["failed_records"]) == (1, 1, 3, 0, 0)
    assets = read_table(spark, wh, "assets").collect()
    assert [a["id"] for a in assets] == ["stub-btc-dataset/BTCUSD"]
    second = ingest.ingest_responses(spark, responses(spark, run="run-2"), wh, ts(2026, 3, 5)).first()
    assert (second["stored_records"], second["skipped_records"]) == (0, 3)
    points = read_table(spark, wh, "time_series_data")
    assert points.count() == 1
    log = read_table(spark, wh, "run_log").groupBy("status").count().collect()
    assert {r["status"]: r["count"] for r in log} == {"RUNNING": 2, "COMPLETED": 2}


def test_repeats_within_one_page_store_a_b_a(spark):
    cands = table(spark, "time_series_data", []).limit(0)
    rows = []
    for i, close in enumerate(["1.0", "1.0", "2.0", "1.0"]):
        rows.append((f"r", 0, i, i + 1, "X/Y", "X", 2025, ts(2025, 1, 1), {"close": close}, f"h{close}"))
    cands = spark.createDataFrame(
        rows,
        "run_id string, page_no int, row_no int, load_order long, asset_id string, data_source_id string, "
        "business_year int, business_date timestamp, payload map<string,string>, payload_hash string",
    )
    stored = table(spark, "time_series_data", [])
    got = [r["decision"] for r in changes.changed_points(cands, stored).orderBy("row_no").collect()]
    assert got == ["stored", "skipped", "stored", "stored"]


def test_tombstone_then_empty_payload_is_skipped_and_null_hashes_are_equal(spark):
    stored = table(spark, "time_series_data", [
        point("X/Y", "X", ts(2025, 1, 1), ts(2025, 2, 1), {"close": "1.0"}, hash_="h1"),
        point("X/Y", "X", ts(2025, 1, 1), ts(2025, 2, 2), {}, deleted=True, hash_=None),
    ])
    cands = spark.createDataFrame(
        [("r", 0, 0, 1, "X/Y", "X", 2025, ts(2025, 1, 1), {}, None),
         ("r", 0, 1, 2, "X/Y", "X", 2025, ts(2025, 1, 1), {"close": "1.0"}, "h1")],
        "run_id string, page_no int, row_no int, load_order long, asset_id string, data_source_id string, "
        "business_year int, business_date timestamp, payload map<string,string>, payload_hash string",
    )
    got = [r["decision"] for r in changes.changed_points(cands, stored).orderBy("row_no").collect()]
    assert got == ["skipped", "stored"]


def test_delete_requests_append_tombstones_and_reject_blank_ids(spark, workdir):
    wh = os.path.join(workdir, "wh")
    empty_warehouse(spark, wh)
    reqs = table(spark, "delete_requests", [
        {"request_id": "q1", "asset_id": "X/Y", "data_source_id": "X", "business_date": ts(2025, 1, 1, 0, 0, 0, 120000),
         "requested_at": ts(2025, 2, 1)},
        {"request_id": "q2", "asset_id": "X/Y", "data_source_id": "X", "business_date": ts(2025, 1, 1, 0, 0, 0, 120000),
         "requested_at": ts(2025, 2, 2)},
        {"request_id": "q3", "asset_id": "X/Y", "data_source_id": "  ", "business_date": ts(2025, 1, 1),
         "requested_at": ts(2025, 2, 3)},
    ])
    out = ingest.apply_delete_requests(spark, reqs, wh, ts(2025, 3, 1))
    rows = {r["request_id"]: r for r in out.collect()}
    assert set(rows) == {"q1", "q2"}
    assert rows["q1"]["id"] == "X/Y-X-2025-01-01T00:00:00.120Z-deleted"
    assert rows["q1"]["source_record_key"] == "X/Y/X/2025-01-01T00:00:00.120Z/DELETE"
    assert rows["q1"]["request_context"] == {"operation": "delete-marker"} and rows["q1"]["payload"] == {}
    stored = read_table(spark, wh, "time_series_data")
    assert stored.filter(F.col("deleted")).count() == 2
    quarantined = spark.read.parquet(os.path.join(wh, "quarantine", "delete_requests"))
    assert [r["request_id"] for r in quarantined.collect()] == ["q3"]


def test_first_load_needs_no_tables_and_later_ones_keep_single_files(spark, workdir):
    wh = os.path.join(workdir, "new")
    assert ingest.ingest_responses(spark, responses(spark), wh, ts(2026, 3, 4)).first()["stored_records"] == 3
    assert read_table(spark, wh, "time_series_data").count() == 1
    old = os.path.join(workdir, "old")
    points = [point("X/Y", "X", ts(2025, 1, day), ts(2025, 2, 1), {"close": "1.0"}) for day in (1, 2, 3)]
    table(spark, "time_series_data", points).write.parquet(os.path.join(old, "time_series_data.parquet"))
    ingest.ingest_responses(spark, responses(spark), old, ts(2026, 3, 4))
    assert read_table(spark, old, "time_series_data").count() == 4


def test_loads_with_one_clock_keep_both_and_a_retry_replaces_its_own(spark, workdir):
    wh = os.path.join(workdir, "wh")
    for asset in ("X/A", "X/B"):
        requests = table(spark, "delete_requests", [
            {"request_id": asset, "asset_id": asset, "data_source_id": "X", "business_date": ts(2025, 1, 1), "requested_at": ts(2025, 2, 1)},
            {"request_id": "tab", "asset_id": "\t", "data_source_id": "X", "business_date": ts(2025, 1, 1), "requested_at": ts(2025, 2, 1)},
        ])
        ingest.apply_delete_requests(spark, requests, wh, ts(2025, 3, 1), load_id="retried" if asset == "X/B" else None)
    ingest.apply_delete_requests(spark, requests, wh, ts(2025, 3, 1), load_id="retried")
    assert sorted(r["asset_id"] for r in read_table(spark, wh, "time_series_data").collect()) == ["X/A", "X/B"]


def test_a_load_that_stops_halfway_is_hidden_until_it_is_retried(spark, workdir, monkeypatch):
    wh = os.path.join(workdir, "wh")
    empty_warehouse(spark, wh)

    append = Load.append

    def fail_on_assets(load, rows, name):
        if name == "assets":
            raise OSError("disk full")
        return append(load, rows, name)

    monkeypatch.setattr(Load, "append", fail_on_assets)
    with pytest.raises(OSError, match="disk full"):
        ingest.ingest_responses(spark, responses(spark), wh, ts(2026, 3, 4), load_id="first")
    assert read_table(spark, wh, "time_series_data").count() == 0
    log = read_table(spark, wh, "run_log")
    assert [r.status for r in log.orderBy("seq").collect()] == ["RUNNING", "FAILED"]
    state = runs.run_status(log).first()
    assert (state.status, state.error, state.stored_records) == ("FAILED", "disk full", None)
    monkeypatch.undo()
    assert ingest.ingest_responses(spark, responses(spark), wh, ts(2026, 3, 5), load_id="first").first().stored_records == 3
    assert [read_table(spark, wh, name).count() for name in ("time_series_data", "assets", "data_sources")] == [1, 1, 1]
    assert runs.run_status(read_table(spark, wh, "run_log")).first().status == "COMPLETED"


def test_one_rejected_page_fails_one_job_only(spark, workdir):
    wh = os.path.join(workdir, "wh")

    def page(run, number, body, day=2, more=True, provider="nasdaq"):
        body = body and {"datatable": {"columns": [{"name": "date"}, {"name": "close"}], "data": [[f"2026-03-{day:02d}", 1.5]]},
                         "meta": {"next_cursor_id": "more" if more else None}}
        return {"run_id": run, "provider_id": provider, "dataset": "d", "symbol": f" {run} ", "page_no": number,
                "fetched_at": ts(2026, 3, 3), "body": json.dumps(body) if body else "{"}

    landed = [
        page("broken", 0, True, 2), page("broken", 1, False), page("broken", 2, True, 4),
        page("whole", 0, True, 2), page("whole", 1, True, 3, more=False), page("whole", 2, False),
        page("open", 0, True, 2), page("unknown", 5, True, provider="Other"),
    ]
    jobs = ingest.run_ingestion_jobs(spark, table(spark, "responses", landed), wh, ts(2026, 3, 4))
    got = {r.run_id: (r.provider, r.asset_id, r.status, r.fetched_records, r.stored_records, r.failed_records, r.error) for r in jobs.collect()}
    assert got["broken"] == ("nasdaq", " broken ", "FAILED", 0, 0, 1, "invalid_json")
    assert got["whole"][:4] == ("nasdaq", " whole ", "COMPLETED", 2) and got["whole"][5:] == (0, None)
    assert got["open"][2:4] == ("COMPLETED", 1)
    assert got["unknown"] == ("Other", " unknown ", "FAILED", 0, 0, 1, "unknown_provider")
    stored = {(r.asset_id, r.business_date.day) for r in read_table(spark, wh, "time_series_data").collect()}
    assert stored == {("d/broken", 2), ("d/whole", 2), ("d/whole", 3), ("d/open", 2)}
    log = read_table(spark, wh, "run_log")
    states = [(r.run_id, r.status) for r in log.orderBy("seq").collect() if r.run_id in ("broken", "whole")]
    assert [s for run, s in states if run == "broken"] == ["PENDING", "RUNNING", "FAILED"]
    assert [s for run, s in states if run == "whole"] == ["PENDING", "RUNNING", "COMPLETED"]
    assert log.select("seq").distinct().count() == log.count() == 12


def test_each_response_is_parsed_once(spark, monkeypatch):
    parsed, triage = spark.sparkContext.accumulator(0), ingest.R.triage_responses
    count = F.udf(lambda body: parsed.add(1) or body).asNondeterministic()
    monkeypatch.setattr(ingest.R, "triage_responses", lambda rows: triage(rows).withColumn("body", count("body")))
    assert ingest._triaged(spark, responses(spark)).count() == 1
    assert parsed.value == 1
