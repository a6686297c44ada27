"""Snapshots, the table of latest versions and compaction. All rows are made up for the tests."""

from __future__ import annotations

import json
import os

import pytest

from tests.builders import point, table, ts
from tickvault.operators.versions import current_points
from tickvault.plans import upkeep
from tickvault.plans.upkeep import compact_warehouse, latest_and_new_versions, read_current, refresh_current_table
from tickvault.sources.sinks import one_load, publish_results
from tickvault.sources.tables import  read_table

POINTS = "time_series_data"


def load(spark, wh, load_id, *points, stream=None):
    with one_load(spark, wh, load_id, stream) as new:
        new.append(table(spark, POINTS, list(points)), POINTS)


def contents(df):
    return sorted((str(sorted(r.asDict().items(), key=lambda item: item[0])) for r in df.collect()))


def version(day, stored, close="1.0", asset="X/A", **more):
    return point(asset, "X", ts(2025, 1, day), ts(2025, 3, stored), {"close": close}, **more)


def test_two_writers_both_count_and_readers_see_all_or_nothing(spark, workdir):
    wh = os.path.join(workdir, "wh")
    with one_load(spark, wh, "outer") as outer:
        outer.append(table(spark, POINTS, [version(1, 1)]), POINTS)
        load(spark, wh, "inner", version(2, 1))
        assert read_table(spark, wh, POINTS).count() == 1
    assert read_table(spark, wh, POINTS).count() == 2
    with pytest.raises(OSError), one_load(spark, wh, "broken") as broken:
        broken.append(table(spark, POINTS, [version(3, 1)]), POINTS)
        raise OSError("stopped")
    assert read_table(spark, wh, POINTS).count() == 2


def test_refreshing_follows_the_current_points(spark, workdir):
    wh = os.path.join(workdir, "wh")
    load(spark, wh, "a", version(1, 1, doc="a1"), version(2, 1, doc="a2"), version(3, 1, doc="a3"))
    assert {r.change for r in refresh_current_table(spark, wh).collect()} == {"inserted"}
    load(spark, wh, "b", version(1, 2, "2.0", doc="b1"), version(2, 2, doc="b2", deleted=True), version(4, 2, doc="b4"))
    load(spark, wh, "c", version(5, 2, doc="c5"), version(5, 3, doc="c6", deleted=True), version(3, 0 + 1, "9.0", doc="a0", seq=0))
    got = {(r.business_date.day, r.change, r.document_id) for r in refresh_current_table(spark, wh).collect()}
    assert got == {(1, "updated", "b1"), (2, "removed", None), (4, "inserted", "b4")}
    assert contents(read_current(spark, wh)) == contents(current_points(read_table(spark, wh, POINTS)).select(*read_current(spark, wh).columns))
    assert refresh_current_table(spark, wh).collect() == []


def test_a_load_compares_with_its_buckets_and_the_new_loads_only(spark, workdir, monkeypatch):
    monkeypatch.setattr(upkeep, "TARGET_BYTES", 500)  # many buckets
    wh = os.path.join(workdir, "wh")
    load(spark, wh, "a", *[version(1, 1, asset=f"X/{i}") for i in range(40)], version(1, 2, "2.0", asset="X/1", doc="head"))
    refresh_current_table(spark, wh)
    load(spark, wh, "b", version(2, 1, doc="new"))
    load(spark, wh, "again", version(2, 1, doc="own"))
    candidates = table(spark, POINTS, [version(1, 5, asset="X/1")])
    rows = latest_and_new_versions(spark, wh, candidates, "again").collect()
    found = {r.document_id for r in rows}
    assert {"head", "new"} <= found and "own" not in found and len(rows) < 30


def test_undoing_a_bad_period_gives_points_their_earlier_value_back(spark, workdir):
    wh = os.path.join(workdir, "wh")
    good = [version(day, 1, "1.0", hash_="h1") for day in (1, 2, 3, 4)] + [version(5, 1, deleted=True), version(6, 1)]
    bad = [version(1, 10, "9.0"), version(2, 10, deleted=True), version(3, 10, "1.0"), version(4, 10, "9.0"), version(5, 10), version(7, 10)]
    later = [version(4, 20, "2.0"), version(8, 10, deleted=True)]
    load(spark, wh, "all", *good, *bad, *later)
    undo = lambda: upkeep.undo_loads(spark, wh, ts(2025, 3, 5), ts(2025, 3, 15), ts(2025, 4, 1)).collect()
    got = {(r.business_date.day, r.action, r.payload.get("close"), r.payload_hash) for r in undo()}
    assert got == {(1, "restored", "1.0", "h1"), (2, "restored", "1.0", "h1"), (5, "deleted", None, None), (7, "deleted", None, None)}
    now = {r.business_date.day: r.payload["close"] for r in current_points(read_table(spark, wh, POINTS)).collect()}
    assert now == {1: "1.0", 2: "1.0", 3: "1.0", 4: "2.0", 6: "1.0"}
    assert undo() == [] and read_table(spark, wh, POINTS).count() == 18


def test_results_stay_readable_until_the_new_ones_are_complete(spark, workdir):
    root = os.path.join(workdir, "results")
    rows = spark.createDataFrame(
        [("A", "S", 2025, 1, 1.0, 1.0, 1.0, None), ("B", "S", 2025, 1, 2.0, 2.0, 2.0, None)],
        "asset_id string, data_source_id string, business_year int, count long, min_close double, max_close double, "
        "avg_close double, avg_volume double",
    )
    publish_results(rows, root, "yearly_summaries", "job", ts(2025, 1, 1))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        publish_results(rows.selectExpr("* except (count)", "assert_true(1 / 0 > 0) is null as count"), root, "yearly_summaries", "job", ts(2025, 1, 2))
    assert read_table(spark, root, "yearly_summaries").count() == 2
    new = publish_results(rows.filter("asset_id = 'A'"), root, "yearly_summaries", "job", ts(2025, 1, 3), asset="A")
    assert new.count() == 1
    assert {(r.asset_id, r.computed_at.day) for r in read_table(spark, root, "yearly_summaries").collect()} == {("A", 3), ("B", 1)}


def test_the_first_refresh_resolves_the_history_once(spark, workdir, monkeypatch):
    calls = []
    newest_per = upkeep.newest_per
    monkeypatch.setattr(upkeep, "newest_per", lambda *args: calls.append(1) or newest_per(*args))
    load(spark, workdir, "a", version(1, 1), version(1, 2, "2.0"))
    assert [r.change for r in refresh_current_table(spark, workdir).collect()] == ["inserted"] and len(calls) == 1
    load(spark, workdir, "b", version(1, 3, "3.0"))
    assert [r.change for r in refresh_current_table(spark, workdir).collect()] == ["updated"]
    assert [r.payload["close"] for r in read_current(spark, workdir).collect()] == ["3.0"]
