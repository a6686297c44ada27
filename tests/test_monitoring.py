"""Missing dates, stale sources and past loads, on hand-built rows."""

from datetime import date

from pyspark.sql import functions as F

from tests.builders import point, table, ts
from tickvault.operators.audit import audit_prices
from tickvault.operators.monitoring import load_history, price_gaps, source_freshness
from tickvault.operators.numbering import median_per_group
from tickvault.plans import queries
from tickvault.sources.tables import read_table


def test_gaps_follow_the_weekdays_of_the_source(spark):
    stored = ts(2025, 3, 1)
    days = {"X/A": (2, 3, 8, 9), "X/B": (6, 7, 8)}  # 2 January 2025 was a Thursday; no point falls on a weekend
    rows = [point(asset, "X", ts(2025, 1, day), stored, {"close": "1"}) for asset, own in days.items() for day in own]
    rows.append(point("X/A", "X", ts(2025, 1, 8), ts(2025, 3, 2), {}, deleted=True))
    gaps = price_gaps(table(spark, "time_series_data", rows)).collect()
    assert sorted((r.asset_id, r.missing_date) for r in gaps) == [("X/A", date(2025, 1, day)) for day in (6, 7, 8)]


def test_a_listed_source_without_points_is_stalest(spark):
    points = [point("X/A", "X", ts(2025, 1, d), ts(2025, 3, 5 - d), {"close": "1"}) for d in (1, 2)]
    sources = table(spark, "data_sources", [{"document_id": "d", "id": "EMPTY", "system_date": ts(2025, 1, 1), "seq": 1}])
    rows = {r.data_source_id: r for r in source_freshness(table(spark, "time_series_data", points), sources).collect()}
    assert set(rows) == {"X", "EMPTY"} and rows["EMPTY"].newest_business_date is None
    newest = rows["X"].newest_business_date, rows["X"].newest_system_date
    expected = spark.range(1).select(F.lit(ts(2025, 1, 2)), F.lit(ts(2025, 3, 4))).first()
    assert newest == tuple(expected)


def test_load_counts_add_up_to_the_tables(spark, data_dir):
    folder = f"{data_dir}/odd"
    names = ("time_series_data", "assets", "data_sources")
    total = queries.load_history_query(spark, folder).agg(F.sum("point_rows"), F.sum("asset_rows"), F.sum("source_rows")).first()
    assert tuple(total) == tuple(read_table(spark, folder, n).select("document_id").distinct().count() for n in names)


def test_each_issue_of_a_price_is_named(spark):
    payloads = [
        {"close": "100", "volume": "1"}, {"close": "101"}, {"close": "102", "volume": "-1"}, None, {}, {"close": "103", "mid": '"n/a"'},
        {"close": "104", "high": "103", "low": "105"}, {"close": "105", "bid": "2", "ask": "1"}, {"open": "0", "close": "106"}, {"close": "200"},
    ]
    for source in ("X", None):  # points without a source are a series too
        rows = [point("X/A", source, ts(2025, 1, day), ts(2025, 3, 1), payload) for day, payload in enumerate(payloads, 1)]
        found = {(r.business_date.day, r.issue) for r in audit_prices(table(spark, "time_series_data", rows)).collect()}
        assert found == {
            (3, "negative_volume"), (4, "no_payload"), (5, "no_payload"), (6, "unreadable"), (7, "high_below_low"),
            (7, "outside_range"), (8, "crossed_quote"), (9, "not_positive"), (10, "jump"),
        }


def test_medians_of_groups_that_span_partitions(spark):
    values = {"a": [5.0, 1.0, 1.0, 9.0], "b": [3.0], None: [float(i * 7 % 101) for i in range(101)]}
    rows = [(group, value, f"{group}{i}") for group, own in values.items() for i, value in enumerate(own)]
    table_ = spark.createDataFrame(rows, "g string, v double, id string")
    assert {r.g: r.v for r in median_per_group(table_, ["g"], "v", "id").collect()} == {"a": 3.0, "b": 3.0, None: 50.0}
