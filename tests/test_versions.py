"""Version resolution and the main reads, on a three-point read dataset and the edge cases of version resolution."""

from __future__ import annotations

import json
import os
import time
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.builders import point, table, ts
from tickvault.functions.values import utc_instant
from tickvault.operators import analytics, catalog, reads, versions
from tickvault.operators.numbering import number_rows

ASSET = "QDL/BITFINEX/ZRXUSD"
SOURCE = "QDL/BITFINEX"


def three_point_series(spark):
    rows = [
        point(ASSET, SOURCE, ts(2025, 1, 1), ts(2025, 1, 1, 1), {"close": "10.0"}),
        point(ASSET, SOURCE, ts(2025, 1, 1), ts(2025, 1, 1, 2), {"close": "11.0"}),
        point(ASSET, SOURCE, ts(2025, 1, 2), ts(2025, 1, 2, 1), {"close": "20.0", "volume": "1000"}),
    ]
    return table(spark, "time_series_data", rows)


def test_main_read_returns_latest_versions_newest_first(spark):
    page = reads.series_range(three_point_series(spark), ASSET, SOURCE, ts(2025, 1, 1), ts(2025, 1, 3))
    rows = page.orderBy("rank").collect()
    assert [r["payload"]["close"] for r in rows] == ["20.0", "11.0"]
    assert not any(r["has_next"] for r in rows)


def test_page_attributes_are_the_page_keys(spark):
    attrs = reads.payload_attributes(three_point_series(spark), ASSET, SOURCE, ts(2025, 1, 1), ts(2025, 1, 3)).collect()
    assert attrs[0]["attributes"] == ["close", "volume"]
    off = reads.payload_attributes(three_point_series(spark), ASSET, SOURCE, include=False).collect()
    assert off[0]["attributes"] is None


def test_full_page_reports_has_next(spark):
    page = reads.series_range(three_point_series(spark), ASSET, SOURCE, limit=1).collect()
    assert len(page) == 1 and page[0]["has_next"]
    two = reads.series_range(three_point_series(spark), ASSET, SOURCE, limit=2).collect()
    assert all(r["has_next"] for r in two)


def test_yearly_summaries_count_all_versions_or_current_only(spark):
    everything = analytics.yearly_summaries(three_point_series(spark)).collect()[0]
    assert (everything["count"], everything["min_close"], everything["max_close"]) == (3, 10.0, 20.0)
    assert abs(everything["avg_close"] - 41 / 3) < 1e-12 and everything["avg_volume"] == 1000.0
    current = analytics.yearly_summaries_current(three_point_series(spark)).collect()[0]
    assert (current["count"], current["min_close"], current["max_close"], current["avg_close"]) == (2, 11.0, 20.0, 15.5)


def test_tombstone_hides_the_point_but_still_counts_its_value(spark):
    rows = [
        point("A/X", "A", ts(2025, 3, 1), ts(2025, 3, 2), {"close": "5.0"}),
        point("A/X", "A", ts(2025, 3, 1), ts(2025, 3, 3), {}, deleted=True),
    ]
    df = table(spark, "time_series_data", rows)
    assert reads.series_range(df).count() == 0
    assert analytics.yearly_summaries(df).collect()[0]["count"] == 1


def test_end_date_is_excluded_by_the_range_and_kept_by_history(spark):
    rows = [point("A/X", "A", ts(2025, 3, 5), ts(2025, 3, 6), {"close": "5.0"})]
    df = table(spark, "time_series_data", rows)
    assert reads.series_range(df, start=ts(2025, 3, 1), end=ts(2025, 3, 5)).count() == 0
    assert versions.history_range(df, ts(2025, 3, 1), ts(2025, 3, 5)).count() == 1


def test_catalog_listing_and_lookup_resolve_deletion_in_opposite_orders(spark):
    assets = table(
        spark,
        "assets",
        [
            {"document_id": "a1", "id": "X/Y", "name": "Y", "description": "d", "symbol": "Y", "asset_type": "CRYPTO",
             "system_date": ts(2025, 1, 1), "deleted": False, "attributes": {}, "seq": 1, "load_id": "t"},
            {"document_id": "a2", "id": "X/Y", "name": "Y", "description": "d", "symbol": "Y", "asset_type": "CRYPTO",
             "system_date": ts(2025, 1, 2), "deleted": True, "attributes": {}, "seq": 2, "load_id": "t"},
            {"document_id": "a3", "id": "X/Z", "name": "Z", "description": "d", "symbol": "Z", "asset_type": None,
             "system_date": ts(2025, 1, 2), "deleted": None, "attributes": {}, "seq": 3, "load_id": "t"},
        ],
    )
    listed = catalog.list_catalog_ids(assets, 0, 10).collect()
    assert [r["id"] for r in listed] == ["X/Z"] and not listed[0]["has_next"]
    lookup = {r["id"]: r["document_id"] for r in catalog.latest_live_entities(assets).collect()}
    assert lookup == {"X/Y": "a1", "X/Z": "a3"}
    two = catalog.list_catalog_ids(assets.filter(F.col("id") == "X/Z"), 0, 2).collect()
    assert not two[0]["has_next"]


def test_sequential_history_keeps_a_b_a_and_revivals(spark):
    a, b = {"close": "1.0"}, {"close": "2.0"}
    rows = [
        point("A/X", "A", ts(2025, 1, 1), ts(2025, 2, 1), a, hash_="ha"),
        point("A/X", "A", ts(2025, 1, 1), ts(2025, 2, 2), a, hash_="ha"),
        point("A/X", "A", ts(2025, 1, 1), ts(2025, 2, 3), b, hash_="hb"),
        point("A/X", "A", ts(2025, 1, 1), ts(2025, 2, 4), a, hash_="ha"),
        point("A/X", "A", ts(2025, 1, 2), ts(2025, 2, 1), a, hash_="ha"),
        point("A/X", "A", ts(2025, 1, 2), ts(2025, 2, 2), {}, deleted=True),
        point("A/X", "A", ts(2025, 1, 2), ts(2025, 2, 3), a, hash_="ha"),
    ]
    df = table(spark, "time_series_data", rows)
    kept = versions.collapse_repeats(df).filter(F.col("business_date") == ts(2025, 1, 1)).orderBy("system_date").collect()
    assert [r["payload_hash"] for r in kept] == ["ha", "hb", "ha"]
    current = {r["business_date"].day: r["payload"]["close"] for r in versions.current_points(df).collect()}
    assert current == {1: "1.0", 2: "1.0"}
    assert versions.collapse_repeats(df).filter(F.col("business_date") == ts(2025, 1, 2)).count() == 3


def test_same_system_date_is_broken_by_seq(spark):
    rows = [
        point("A/X", "A", ts(2025, 1, 1), ts(2025, 2, 1), {"close": "1.0"}, seq=7),
        point("A/X", "A", ts(2025, 1, 1), ts(2025, 2, 1), {"close": "2.0"}, seq=9),
    ]
    latest = versions.latest_versions(table(spark, "time_series_data", rows)).collect()
    assert latest[0]["payload"]["close"] == "2.0"


def test_copies_count_once(spark):
    row = point("A/X", "A", ts(2025, 1, 1), ts(2025, 2, 1), {"close": "3.0"}, doc="same")
    df = table(spark, "time_series_data", [row, dict(row)])
    assert analytics.yearly_summaries(df).collect()[0]["count"] == 1
    assert versions.series_history(df).count() == 1


def test_numbering_splits_a_hot_group_and_matches_a_window(spark):
    hot = spark.range(0, 20000).select(F.lit("hot").alias("g"), (F.col("id") * 7919 % 20000).alias("v"))
    cold = spark.range(0, 300).select(
        F.when(F.col("id") % 5 == 0, F.lit(None)).otherwise((F.col("id") % 13).cast("string")).alias("g"),
        (F.col("id") + 100000).alias("v"),
    )
    df = hot.unionByName(cold)
    numbered = number_rows(df, ["g"], ["v"], partitions=16).alias("n")
    expected = df.withColumn("p", F.row_number().over(Window.partitionBy("g").orderBy("v"))).alias("e")
    joined = numbered.join(expected, (F.col("n.g").eqNullSafe(F.col("e.g"))) & (F.col("n.v") == F.col("e.v")))
    assert joined.count() == df.count()
    assert joined.filter(F.col("n.position") != F.col("e.p")).count() == 0


def test_previous_row_matches_a_lag_window_for_a_hot_group(spark):
    from tickvault.operators.numbering import with_previous

    hot = spark.range(0, 20000).select(F.lit("hot").alias("g"), (F.col("id") * 7919 % 20000).alias("v"))
    cold = spark.range(0, 300).select(
        F.when(F.col("id") % 5 == 0, F.lit(None)).otherwise((F.col("id") % 13).cast("string")).alias("g"),
        (F.col("id") + 100000).alias("v"),
    )
    df = hot.unionByName(cold).withColumn("x", F.col("v") * 2)
    got = with_previous(df, ["g"], ["v"], ["x"], partitions=16).alias("n")
    w = Window.partitionBy("g").orderBy("v")
    expected = df.withColumn("p", F.lag("x").over(w)).withColumn("h", F.row_number().over(w) > 1).alias("e")
    joined = got.join(expected, F.col("n.g").eqNullSafe(F.col("e.g")) & (F.col("n.v") == F.col("e.v")))
    assert joined.count() == df.count()
    assert joined.filter(~F.col("n.prev_x").eqNullSafe(F.col("e.p")) | (F.col("n.has_prev") != F.col("e.h"))).count() == 0


def test_date_arguments_are_read_in_utc(spark, monkeypatch):
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        utc = datetime(2025, 1, 1, tzinfo=timezone.utc)
        zoned = datetime(2025, 1, 1, 5, tzinfo=timezone(timedelta(hours=5)))
        row = spark.range(1).select(*[F.unix_seconds(utc_instant(v)) for v in (date(2025, 1, 1), datetime(2025, 1, 1), utc, zoned)]).first()
        assert set(row) == {int(utc.timestamp())}
    finally:
        monkeypatch.undo()
        time.tzset()


def test_exported_lines_can_be_read_back(spark, workdir):
    rows = [
        point("X/Y", "X", ts(2025, 1, 2), ts(2025, 2, 1, us=5), {"close": "2.5", "note": '"a \\"b\\""', "gone": None}),
        point("X/Y", "X", ts(2025, 1, 1), ts(2025, 2, 1), {"close": "1.0"}),
        point("X/Z", "X", ts(2025, 1, 1), ts(2025, 2, 1), {"close": "9.0"}),
    ]
    path = os.path.join(workdir, "lines")
    reads.export_series_ndjson(table(spark, "time_series_data", rows), "X/Y", "X", path=path)
    lines = [json.loads(row.value) for row in spark.read.text(path).collect()]
    assert sorted(lines, key=lambda line: line["businessDate"], reverse=True) == [
        {"businessDate": "2025-01-02T00:00:00Z", "systemDate": "2025-02-01T00:00:00.000005Z",
         "payload": {"close": 2.5, "note": 'a "b"', "gone": None}},
        {"businessDate": "2025-01-01T00:00:00Z", "systemDate": "2025-02-01T00:00:00.000000Z", "payload": {"close": 1.0}},
    ]
