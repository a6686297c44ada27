"""Streaming loads survive restarts and replays and match a one-shot load. Frames are made up for the tests."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from tests.builders import point, table, ts
from tests.test_loader import empty_warehouse, responses
from tickvault.plans.refresh import bootstrap_warehouse
from tickvault.sources.sinks import append_load
from tickvault.sources.tables import read_table
from tickvault.streaming import ingest as streaming
from tickvault.streaming.relay import relay_kline_topic


def frame(seq, symbol, event_ms, close, closed=False):
    body = {"stream": f"{symbol.lower()}@kline_1m", "data": {"e": "kline", "E": event_ms, "s": symbol, "k": {
        "s": symbol, "o": "1.0", "h": "2.0", "l": "0.5", "c": close, "v": "3", "x": closed}}}
    return {"value": json.dumps(body), "received_at": ts(2025, 1, 1), "seq": seq}


FRAMES = [
    frame(1, "AAAUSDT", 1735689600000, "1.5"),
    frame(2, "AAAUSDT", 1735689600000, "1.5"),
    frame(3, "AAAUSDT", 1735689601000, "1.6"),
    frame(4, "BBBUSDT", 1735689600000, "9.0"),
    frame(5, "AAAUSDT", 1704067200000, "1.1"),
    frame(6, "AAAUSDT", 1735689600000, "1.7"),
    {"value": '{"result":null,"id":1}', "received_at": ts(2025, 1, 1), "seq": 7},
    {"value": '{"data":{"E":1,"k":', "received_at": ts(2025, 1, 1), "seq": 8},
    frame(3, "AAAUSDT", 1735689601000, "1.6"),
]


def land(spark, rows, folder):
    table(spark, "frames", rows).coalesce(1).write.mode("append").parquet(folder)


def stored_points(spark, wh):
    return read_table(spark, wh, "time_series_data").filter(F.col("provider") == "Binance")


def run(spark, source, wh, ckpt):
    q = streaming.ingest_kline_stream(spark, source, wh, ckpt, clock=lambda: ts(2025, 2, 1))
    q.awaitTermination()
    assert q.exception() is None


def test_restart_gives_the_one_shot_result(spark, workdir):
    one_shot, restarted = os.path.join(workdir, "a"), os.path.join(workdir, "b")
    empty_warehouse(spark, one_shot)
    empty_warehouse(spark, restarted)
    land(spark, FRAMES, os.path.join(workdir, "src-a"))
    run(spark, os.path.join(workdir, "src-a"), one_shot, os.path.join(workdir, "ck-a"))

    land(spark, FRAMES[:4], os.path.join(workdir, "src-b"))
    run(spark, os.path.join(workdir, "src-b"), restarted, os.path.join(workdir, "ck-b"))
    land(spark, FRAMES[4:], os.path.join(workdir, "src-b"))
    run(spark, os.path.join(workdir, "src-b"), restarted, os.path.join(workdir, "ck-b"))

    def content(wh):
        return sorted((r["id"], r["payload_hash"]) for r in stored_points(spark, wh).collect())

    assert content(one_shot) == content(restarted)
    ids = [r[0] for r in content(one_shot)]
    # seq 1 stored, 2 repeats it, 3 stored once though delivered twice, 4 another asset,
    # 5 a year late, 6 a correction of the first candle update
    assert len(ids) == 5
    assert read_table(spark, one_shot, "assets").count() == 2
    assert read_table(spark, one_shot, "data_sources").count() == 1
    rejects = spark.read.parquet(os.path.join(one_shot, "quarantine", "frames"))
    assert [r["reason"] for r in rejects.collect()] == ["bad_json"]


def test_replayed_batch_does_not_store_twice(spark, workdir):
    wh = os.path.join(workdir, "wh")
    empty_warehouse(spark, wh)
    events = table(spark, "market_events", [
        {"provider": "Binance", "data_source_id": "BINANCE/SPOT", "asset_id": "BINANCE/SPOT/AAAUSDT", "symbol": "AAAUSDT",
         "event_type": "kline", "event_time": ts(2025, 1, 1, 0, 0, 0, 120000), "received_at": ts(2025, 1, 1),
         "payload": {"open": "1.0", "close": "1.5", "isClosed": "false"}, "seq": 11},
    ])
    first = streaming.load_event_batch(spark, events, wh, "stream-t-0", ts(2025, 2, 1)).count()
    again = streaming.load_event_batch(spark, events, wh, "stream-t-0", ts(2025, 2, 2)).count()
    assert first == 1 and again == 1
    assert read_table(spark, wh, "time_series_data").count() == 1
    later = streaming.load_event_batch(spark, events, wh, "stream-t-1", ts(2025, 2, 3)).count()
    assert later == 0


def test_published_messages_load_like_the_frames(spark, workdir):
    source, direct, relayed = (os.path.join(workdir, name) for name in ("src", "direct", "relayed"))
    land(spark, FRAMES, source)
    run(spark, source, direct, os.path.join(workdir, "ck-1"))
    topic = os.path.join(workdir, "topic")
    streaming.publish_kline_events(spark, source, topic, os.path.join(workdir, "ck-2"), sink_format="parquet").awaitTermination()
    query = streaming.ingest_event_topic(
        spark, os.path.join(topic, "events"), relayed, os.path.join(workdir, "ck-3"), clock=lambda: ts(2025, 2, 1), messages=True
    )
    query.awaitTermination()
    content = lambda wh: sorted((r["id"], r["payload_hash"]) for r in stored_points(spark, wh).collect())
    assert content(relayed) == content(direct) and len(content(direct)) == 5


def test_redelivery_in_a_later_batch_stores_nothing_and_other_streams_do_not_interfere(spark, workdir):
    source, wh = os.path.join(workdir, "src"), os.path.join(workdir, "wh")
    for part in ([FRAMES[0]], [frame(9, "AAAUSDT", 1735689600000, "8.0")], [FRAMES[0]]):
        land(spark, part, source)
        run(spark, source, wh, os.path.join(workdir, "ck"))
    assert stored_points(spark, wh).count() == 2
    other = os.path.join(workdir, "other")
    land(spark, [frame(1, "CCCUSDT", 1735689600000, "3.0")], other)
    run(spark, other, wh, os.path.join(workdir, "ck-other"))
    assert stored_points(spark, wh).count() == 3


def event(seq, kind, close="1.5"):
    return {"provider": "Binance", "data_source_id": "BINANCE/SPOT", "asset_id": "BINANCE/SPOT/AAAUSDT", "symbol": "AAAUSDT",
            "event_type": kind, "event_time": ts(2025, 1, seq), "received_at": ts(2025, 1, 1), "payload": {"close": close}, "seq": seq}


def test_batch_boundaries_do_not_change_the_source_versions(spark, workdir):
    events = [event(1, "kline"), event(2, "trade"), event(3, "kline")]
    counts = []
    for name, batches in (("one", [events]), ("three", [[e] for e in events])):
        wh = os.path.join(workdir, name)
        for i, batch in enumerate(batches):
            streaming.load_event_batch(spark, table(spark, "market_events", batch), wh, f"s-{i}", ts(2025, 2, 1))
        counts.append([read_table(spark, wh, t).count() for t in ("time_series_data", "assets", "data_sources")])
    assert counts == [[3, 1, 3]] * 2


def test_events_that_repeat_a_description_are_not_put_in_order(spark):
    """Events are made up for the test; null ids count as one entity."""
    unnamed = [event(seq, "kline") | {"asset_id": None} for seq in (7, 8)]
    events = table(spark, "market_events", [*(event(seq, kind) for seq, kind in ((3, "kline"), (4, "kline"), (5, "trade"))), *unnamed])
    kept = lambda *args: sorted(r.seq for r in streaming.describing_events(events, *args).collect())
    assert kept("asset_id", ["symbol", "provider"]) == [3, 7]
    assert kept("data_source_id", ["provider", "event_type"]) == [3, 4, 5, 7, 8]


def test_an_equal_payload_without_a_stored_hash_is_stored(spark, workdir):
    wh = os.path.join(workdir, "wh")
    e = event(1, "kline")
    old = point(e["asset_id"], e["data_source_id"], e["event_time"], ts(2025, 1, 5), e["payload"], hash_=None)
    append_load(table(spark, "time_series_data", [old]), wh, "time_series_data", "old")
    assert streaming.load_event_batch(spark, table(spark, "market_events", [e]), wh, "s-0", ts(2025, 2, 1)).count() == 1


def test_the_relay_accounts_for_every_event_and_goes_on_after_a_stop(spark, workdir):
    source, topic, wh, ckpt, direct = (os.path.join(workdir, name) for name in ("src", "topic", "wh", "ck", "direct"))
    land(spark, FRAMES[:4], source)
    # The first run stops after publishing.
    streaming.publish_kline_events(spark, source, topic, f"{ckpt}/publish", name="relay-publish", sink_format="parquet").awaitTermination()
    relay_kline_topic(spark, source, topic, wh, ckpt, clock=lambda: ts(2025, 2, 1))
    land(spark, FRAMES[4:], source)
    rows = relay_kline_topic(spark, source, topic, wh, ckpt, clock=lambda: ts(2025, 2, 1)).collect()
    got = {r.asset_id: (r.published_events, r.repeated_events, r.stored_points, r.skipped_events) for r in rows}
    assert got == {"BINANCE/SPOT/AAAUSDT": (6, 1, 4, 1), "BINANCE/SPOT/BBBUSDT": (1, 0, 1, 0)}
    run(spark, source, direct, os.path.join(workdir, "ck-direct"))
    ids = lambda root: sorted((r["id"], r["payload_hash"]) for r in stored_points(spark, root).collect())
    assert ids(wh) == ids(direct)


def test_a_new_warehouse_holds_all_that_has_landed(spark, workdir):
    wh, topic = os.path.join(workdir, "wh"), os.path.join(workdir, "topic")
    table(spark, "market_events", [event(1, "kline"), event(2, "kline"), event(2, "kline")]).write.parquet(topic)
    landed = responses(spark, run="a").unionByName(responses(spark, run="b"))
    rows = bootstrap_warehouse(spark, wh, landed, topic, os.path.join(workdir, "ck"), ts(2026, 3, 4)).collect()
    assert {(r.asset_id, r.point_versions, r.business_dates) for r in rows} == {("stub-btc-dataset/BTCUSD", 1, 1), ("BINANCE/SPOT/AAAUSDT", 2, 2)}
    with pytest.raises(ValueError, match="already has points"):
        bootstrap_warehouse(spark, wh, landed, topic, os.path.join(workdir, "ck2"))


def test_a_batch_from_one_file_is_dealt_to_several_tasks(spark):
    rows = spark.range(60_000).coalesce(1).select(F.col("id").alias("seq"), F.sha2(F.col("id").cast("string"), 512).alias("value"))
    kept = streaming._kept(rows, "events")
    assert kept.select(F.input_file_name()).distinct().count() > 1
    assert kept.agg(F.count("value"), F.count_distinct("seq")).first()[:] == (60_000, 60_000)
