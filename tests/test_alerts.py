"""Price alerts against a plain loop over all events, however the stream is cut."""

import random
from datetime import timedelta

from tests.builders import table, ts
from tickvault.streaming.alerts import live_price_alerts, read_alerts


def every_alert(events, threshold):
    """The rule itself, over all events at once."""
    alerts, newest, reference, seen = [], {}, {}, set()
    for e in sorted(events, key=lambda e: e["seq"]):
        series = e["asset_id"]
        text = (e["payload"] or {}).get("close") or "x"
        price = float(text) if text.replace(".", "").replace("-", "").isdigit() else None
        if e["seq"] in seen or price is None or price <= 0 or e["event_time"] < newest.get(series, e["event_time"]):
            continue
        seen.add(e["seq"])
        newest[series] = e["event_time"]
        before = reference.setdefault(series, price)
        if abs(price - before) >= threshold * before:
            alerts.append((e["seq"], series, before, price))
            reference[series] = price
    return sorted(alerts)


def test_restarts_and_repeated_events_change_no_alert(spark, workdir):
    rng = random.Random(3)
    events = []
    for seq in range(400):  # made-up events: drifting prices, late and unreadable ones among them
        close = rng.choice([f"{100 + seq / 40 + rng.random():.2f}"] * 8 + ["0", '"n/a"', None])
        time = ts(2025, 1, 1) + timedelta(minutes=seq - rng.choice([0, 0, 0, 30]))
        events.append({"seq": seq, "asset_id": rng.choice("AAAB"), "data_source_id": "S", "event_time": time,
                       "payload": rng.choice([{"close": close}] * 20 + [None])})
    topic, out, checkpoint = (f"{workdir}/{name}" for name in ("topic", "alerts", "checkpoint"))
    for start, stop in ((0, 1), (1, 150), (120, 260), (260, 400)):  # the third part repeats events of the second
        part = events[start:stop] + events[start : start + 5]
        table(spark, "market_events", part).write.mode("append").parquet(topic)
        live_price_alerts(spark, topic, out, checkpoint, threshold=0.004).awaitTermination()
    live_price_alerts(spark, topic, out, checkpoint, threshold=0.004).awaitTermination()
    got = read_alerts(spark, out).collect()
    expected = every_alert(events, 0.004)
    assert len(expected) > 20
    assert sorted((r.event_seq, r.asset_id, r.reference_price, r.price) for r in got) == expected
    assert all(abs(r.change - (r.price / r.reference_price - 1)) < 1e-15 for r in got)
