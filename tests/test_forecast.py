"""Forecasts against a plain per-series fit, and correlations against numpy. All prices are made up for the tests."""

from __future__ import annotations

import math
from datetime import timedelta

import numpy as np
import pytest

from tests.builders import point, table, ts
from tickvault.operators import returns
from tickvault.operators.forecast import next_close_forecast
from tickvault.operators.returns import correlate_blocks, return_correlations

START = ts(2025, 1, 1)


def series(asset, prices, stored=ts(2025, 12, 1), **more):
    return [
        point(asset, "S", START + timedelta(days=day), stored, {"open": repr(p * 0.99), "high": repr(p * 1.1), "low": repr(p * 0.9),
                                                                "close": repr(p), "volume": repr(100.0 + 7 * (day % 5))}, **more)
        for day, p in enumerate(prices)
    ]


def expected_forecast(prices, reg=0.01):
    seconds = [(START + timedelta(days=day)).timestamp() for day in range(len(prices))]
    rows = np.array([[s, p * 0.99, p * 1.1, p * 0.9, 100.0 + 7 * (day % 5)] for day, (s, p) in enumerate(zip(seconds, prices, strict=True))])
    x, y = rows[:-1], np.array(prices[1:])
    n = 7 * len(x) // 10
    mean, sd, sy = x[:n].mean(0), x[:n].std(0), y[:n].std()
    z = (x[:n] - mean) / sd
    w = np.linalg.solve(z.T @ z / n + reg / sy * np.eye(5), z.T @ (y[:n] - y[:n].mean()) / n) / sd
    model = lambda rows: y[:n].mean() + (rows - mean) @ w
    rmse = lambda guess: math.sqrt(np.mean((guess - y[n:]) ** 2))
    return model(rows[-1]), n, len(x) - n, rmse(model(x[n:])), rmse(np.array(prices[:-1])[n:])


def test_forecast_matches_a_plain_fit_and_later_prices_do_not_change_the_model(spark):
    rng = np.random.default_rng(4)
    long, short = (10 + rng.normal(0, 0.3, 25).cumsum()).round(3).tolist(), [5.0, 6.0] * 5
    replaced = series("X/LONG", [99.0] * 3, stored=ts(2025, 11, 1))  # older versions of the first points
    rows = [*series("X/LONG", long), *replaced, *series("X/SHORT", short)]
    (got,) = next_close_forecast(table(spark, "time_series_data", rows)).collect()  # ten points make only nine examples
    assert (got.asset_id, got.as_of.day) == ("X/LONG", 25)
    want = expected_forecast(long)
    assert (got.n_train, got.n_test) == want[1:3] == (16, 8)
    assert [got.forecast_close, got.rmse, got.naive_rmse] == pytest.approx([want[0], *want[3:]], rel=1e-6)
    changed = long[:18] + [p + 3 for p in long[18:-1]] + long[-1:]
    (other,) = next_close_forecast(table(spark, "time_series_data", series("X/LONG", changed))).collect()
    assert other.forecast_close == pytest.approx(got.forecast_close, rel=1e-9) and other.rmse != pytest.approx(got.rmse)


def test_correlations_over_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(returns, "BLOCK_SERIES", 2)
    rng = np.random.default_rng(6)
    prices = {f"X/{i}": (20 + rng.normal(0, 1, 15).cumsum()).round(2).tolist() for i in range(5)}
    prices["X/flat"], prices["X/few"] = [3.0] * 15, [1.0, 2.0, 3.0]
    rows = [row for asset, p in prices.items() for row in series(asset, p)]
    got = {(r.asset_id_a, r.asset_id_b): r for r in return_correlations(table(spark, "time_series_data", rows)).collect()}
    names = sorted(n for n in prices if n != "X/few")
    assert set(got) == {(a, b) for a in names for b in names if a < b}
    for (a, b), row in got.items():
        x, y = (np.diff(prices[n]) / np.array(prices[n][:-1]) for n in (a, b))
        assert row.shared_dates == 14
        assert row.correlation is None if "X/flat" in (a, b) else row.correlation == pytest.approx(np.corrcoef(x, y)[0, 1])


def test_a_series_that_varies_only_elsewhere_has_no_correlation():
    import pandas as pd

    left = pd.DataFrame({"series": 1, "day": range(20), "change": [0.1] * 12 + [5.0] * 8})
    right = pd.DataFrame({"series": 2, "day": range(12), "change": np.linspace(0, 1, 12)})
    row = correlate_blocks(left, right, 10).iloc[0]
    assert row["shared_dates"] == 12 and math.isnan(row["correlation"])
