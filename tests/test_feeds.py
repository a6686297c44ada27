"""Provider feeds: triage, flattening, normalisation, dating and fingerprints.

Every response body, frame and symbol below is made up for the tests."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from tests.builders import table, ts
from tickvault.functions import fingerprint
from tickvault.functions.text import parse_document
from tickvault.operators import events, feeds
from tickvault.session import use_utc
from tickvault.sources import frames as FR
from tickvault.sources import responses as R

DATATABLE = {
    "datatable": {
        "columns": [{"name": "code"}, {"name": "date"}, {"name": "Last"}, {"name": "volume"}],
        "data": [["ZRXUSD", "2025-01-01", 0.5, 1000], ["ZRXUSD", "2025-01-02", 0.6], ["ZRXUSD", "2025-02-30", 0.7, 5]],
    },
    "meta": {"next_cursor_id": None},
}
DAILY = {"Time Series (Daily)": {"2025-01-02": {"1. open": "10.00", "2. high": "12.50", "4. close": "11.00", "5. volume": "1000"}}}


def response(run, provider, body, page=0, dataset="QDL/BITFINEX", symbol="ZRXUSD", fetched=None):
    return {
        "run_id": run, "provider_id": provider, "dataset": dataset, "symbol": symbol, "page_no": page,
        "fetched_at": fetched or ts(2025, 1, 3, 0, 0, page), "body": body if isinstance(body, str) else json.dumps(body),
    }


def test_hash_vectors(spark):
    df = spark.createDataFrame(
        [({"close": "20.0", "volume": "1000"},), ({"note": '"1"', "close": "20.0", "bid": None, "volume": "1000"},)],
        "payload map<string,string>",
    )
    got = [r[0] for r in df.select(fingerprint.batch_fingerprint("payload")).collect()]
    assert got == [
        "939c639060093f2a4519fbc5216f6b956ba3420424ff5847edce7cb9433a2d9a",
        "7b40ad257853e30421bed0ade8bec825415fde5c4927fb3e2168eefeef7ea0f7",
    ]
    stream = spark.createDataFrame(
        [([("open", "1.0"), ("high", "2.0"), ("low", "0.5"), ("close", "1.5"), ("volume", "10.0"), ("isClosed", "false")],)],
        "e array<struct<key:string,value:string>>",
    ).select(F.map_from_entries("e").alias("payload"))
    assert stream.select(fingerprint.stream_fingerprint("payload")).first()[0] == (
        "a7bd3a5b6fd1af335f719ccd8187f073c2a74f63579e3a3fd24f65c8c3b79a61"
    )


def test_batch_hash_ignores_key_order_but_not_number_form(spark):
    df = spark.createDataFrame(
        [({"a": "10", "b": "1"},), ({"b": "1", "a": "10"},), ({"a": "10.0", "b": "1"},)], "payload map<string,string>"
    )
    h = [r[0] for r in df.select(fingerprint.batch_fingerprint("payload")).collect()]
    assert h[0] == h[1] and h[0] != h[2]


def test_datatable_rows_pair_names_with_values(spark):
    raw = R.flatten_datatable(R.triage_responses(table(spark, "responses", [response("r1", "nasdaq", DATATABLE)])))
    rows = {r["row_no"]: r["record"] for r in raw.collect()}
    assert rows[0] == {"code": '"ZRXUSD"', "date": '"2025-01-01"', "Last": "0.5", "volume": "1000"}
    assert "volume" not in rows[1]
    combined = feeds.combine_feeds(R.triage_responses(table(spark, "responses", [response("r1", "nasdaq", DATATABLE)])))
    dated, undated = feeds.canonicalize_records(combined, ts(2025, 1, 4))
    assert combined.count() == 3 and dated.count() == 2 and undated.count() == 1
    first = dated.filter(F.col("row_no") == 0).first()
    assert first["payload"] == {"last": "0.5", "volume": "1000"}
    assert first["id"] == "QDL/BITFINEX/ZRXUSD-2025-01-01T00:00:00Z"
    assert first["source_record_key"] == "NasdaqDataLink/QDL/BITFINEX/ZRXUSD/2025-01-01"


def test_daily_series_types_fields_and_keeps_missing_as_null(spark):
    raw = R.flatten_daily_series(R.triage_responses(table(spark, "responses", [response("r2", "AlphaVantage", DAILY)])))
    rec = raw.first()["record"]
    assert rec == {"code": '"ZRXUSD"', "date": '"2025-01-02"', "open": "10.0", "high": "12.5", "low": None,
                   "close": "11.0", "volume": "1000"}
    assert raw.select(F.map_keys("record")).first()[0] == ["code", "date", "open", "high", "low", "close", "volume"]


def test_triage_reasons(spark):
    rows = [
        response("a", " nasdaq", DATATABLE),
        response("b", "nasdaq", "   "),
        response("c", "nasdaq", '{"datatable": {"data": [['),
        response("d", "alphavantage", {"Note": "rate limited"}),
        response("e", "alphavantage", {"Error Message": "bad"}),
        response("f", "alphavantage", {"Information": "x"}),
        response("g", "alphavantage", {"Time Series (Daily)": "none"}),
        response("h", "alphavantage", {"Time Series (Daily)": {"2025-01-02": {"5. volume": "1.5"}}}),
        response("i", "ALPHAVANTAGE", DAILY),
    ]
    got = {r["run_id"]: r["reason"] for r in R.triage_responses(table(spark, "responses", rows)).collect()}
    assert got == {
        "a": "unknown_provider", "b": "empty_body", "c": "invalid_json", "d": "note", "e": "error_message",
        "f": "information", "g": "missing_series", "h": "malformed_number", "i": None,
    }


def test_run_ends_at_final_page_and_before_a_rejected_page(spark):
    more = dict(DATATABLE, meta={"next_cursor_id": "abc"})
    rows = [
        response("r", "nasdaq", more, page=0),
        response("r", "nasdaq", DATATABLE, page=1),
        response("r", "nasdaq", DATATABLE, page=2),
        response("s", "nasdaq", more, page=0),
        response("s", "nasdaq", "{oops", page=1),
        response("s", "nasdaq", DATATABLE, page=2),
    ]
    pages = feeds.kept_pages(R.triage_responses(table(spark, "responses", rows)))
    kept = sorted((r["run_id"], r["page_no"]) for r in pages.collect())
    assert kept == [("r", 0), ("r", 1), ("s", 0)]


def test_field_names_normalise_and_later_duplicates_win(spark):
    body = {"datatable": {"columns": [{"name": " Date"}, {"name": "Adj Close"}, {"name": "adj close"}, {"name": "code"}],
                          "data": [["2025-01-01", 1, 2, "X"]]}, "meta": {}}
    triaged = R.triage_responses(table(spark, "responses", [response("r", "nasdaq", body)]))
    combined = feeds.combine_feeds(triaged)
    fields = feeds.normalize_fields(combined).first()["fields"]
    assert fields == {"date": '"2025-01-01"', "adj_close": "2", "code": '"X"'}
    timing = feeds.assign_business_time(combined).first()
    assert timing["business_date"] == ts(2025, 1, 1).replace(tzinfo=None) or timing["raw_date"] == "2025-01-01"
    pages = feeds.kept_pages(triaged)
    raw = feeds.raw_records(triaged)
    attrs = feeds.derive_sources(pages, raw, ts(2025, 1, 4)).first()["attributes"]
    assert attrs == [" Date", "Adj Close", "adj close", "code"]


def test_business_time_is_strict(spark):
    body = {"datatable": {"columns": [{"name": "date"}, {"name": "close"}],
                          "data": [["2026-9-3", 1], ["2026-02-30", 1], ["26/09/2026", 1], [20260903, 1], [None, 1],
                                   ["2026-09-03", 1]]}, "meta": {}}
    combined = feeds.combine_feeds(R.triage_responses(table(spark, "responses", [response("r", "nasdaq", body)])))
    got = {r["row_no"]: r["business_year"] for r in feeds.assign_business_time(combined).collect()}
    assert got == {0: None, 1: None, 2: None, 3: None, 4: None, 5: 2026}


def test_kline_frame_becomes_one_event(spark):
    frame = '{"data":{"E":1735689600120,"k":{"s":"BTCUSDT","o":"1.0","h":"2.0","l":"0.5","c":"1.5","v":"10","x":false}}}'
    frames = table(spark, "frames", [
        {"value": frame, "received_at": ts(2025, 1, 1), "seq": 1},
        {"value": '{"result":null,"id":1}', "received_at": ts(2025, 1, 1), "seq": 2},
        {"value": '{"data":{"E":1,"k":{"s":"X"', "received_at": ts(2025, 1, 1), "seq": 3},
        {"value": '{"data":{"E":1,"k":{"s":"X","o":"abc","h":"1","l":"1","c":"1","v":"1"}}}', "received_at": ts(2025, 1, 1), "seq": 4},
        {"value": '{"data":{"E":"1","k":{"s":"X","o":"1","h":"1","l":"1","c":"1","v":"1"}}}', "received_at": ts(2025, 1, 1), "seq": 5},
        {"value": '{"data":{"E":1,"k":{"s":7,"o":"1","h":"1","l":"1","c":"1","v":"1"}}}', "received_at": ts(2025, 1, 1), "seq": 6},
    ])
    evts = FR.kline_events(frames)
    row = evts.first()
    assert evts.count() == 1
    assert row["payload"] == {"open": "1.0", "high": "2.0", "low": "0.5", "close": "1.5", "volume": "10.0", "isClosed": "false"}
    cand = events.canonicalize_events(evts.withColumnRenamed("frame_seq", "seq"), ts(2025, 1, 2)).first()
    assert cand["id"] == "BINANCE/SPOT/BTCUSDT-2025-01-01T00:00:00.120Z"
    assert cand["payload_hash"] == "a7bd3a5b6fd1af335f719ccd8187f073c2a74f63579e3a3fd24f65c8c3b79a61"
    rejects = {r["frame_seq"]: r["reason"] for r in FR.frame_rejects(frames).collect()}
    assert rejects == {3: "bad_json", 4: "malformed_price", 5: "missing_event_time", 6: "missing_symbol"}
    assert FR.kline_events(frames, ["ethusdt"]).count() == 0
    assert FR.kline_events(frames, ["btcusdt"]).count() == 1


def test_only_one_whole_document_counts_as_json(spark):
    use_utc(spark)
    bodies = ['{"a": 1}', ' {"a": 1}\n', "null", "3", '{"a": 1, "a": 2}', '{"a": 1}{"b": 2}', '{"a": 1} x', '{"a": 1}, 2', '{"a": 1}]', "{", None]
    rows = spark.createDataFrame(list(enumerate(bodies)), "n int, body string")
    got = parse_document(rows, "body", "parsed").orderBy("n").selectExpr("parsed is not null as ok").collect()
    assert [r.ok for r in got] == [True] * 5 + [False] * 6


def test_a_column_without_a_name_is_left_out(spark):
    body = {"datatable": {"columns": [{"name": "a"}, {}, {"name": "b"}], "data": [[1, 2, 3]]}}
    pages = table(spark, "responses", [
        {"run_id": "r", "provider_id": "nasdaq", "dataset": "D", "symbol": "S", "page_no": 0, "body": json.dumps(body)},
    ])
    assert R.flatten_datatable(R.triage_responses(pages)).first().record == {"a": "1", "b": "3"}
