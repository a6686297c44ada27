"""Daily returns of each series, and how the returns of different series move together.

A series has at most one price for each calendar date, so a window over its dates stays small
however many points it has.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickvault.functions.values import duckdb_first_number, first_number
from tickvault.operators.analytics import PRICE_KEYS
from tickvault.operators.numbering import number_rows
from tickvault.operators.versions import CURRENT_POINTS_SQL, SERIES_KEY, current_points
from tickvault.session import materialise

# Correlations run in Python workers; ship this code with the task so workers need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Prices in a moving average, and changes in the first value of a relative strength index.
AVERAGE_DATES = 20
STRENGTH_CHANGES = 14

#: Series whose returns are multiplied at a time.
BLOCK_SERIES = 200


def daily_prices(ts: DataFrame, positive: bool = False) -> DataFrame:
    """The price of each series on each UTC date: that of its last current point with a (``positive``) price."""
    prices = current_points(ts).select(
        *SERIES_KEY, "business_year", "business_date", first_number(PRICE_KEYS).alias("price")
    ).dropna()
    if positive:
        prices = prices.filter("price > 0")
    return prices.groupBy(*SERIES_KEY, F.to_date("business_date").alias("date")).agg(
        F.max_by("price", "business_date").alias("price")
    )


def daily_returns(prices: DataFrame) -> DataFrame:
    """The relative change of each daily price from the one before it; none after a price of 0."""
    before = F.lag("price").over(Window.partitionBy(*SERIES_KEY).orderBy("date"))
    changed = prices.withColumn("before", before).filter(F.col("before") != 0)
    return changed.select(*SERIES_KEY, "date", (F.col("price") / F.col("before") - 1).alias("change"))


def series_risk(ts: DataFrame) -> DataFrame:
    """How risky each series with a daily return is.

    ``value_at_risk`` is the return that one day in twenty falls to or below, ``expected_shortfall`` the mean of
    these worst returns. ``max_drawdown`` is the deepest fall from an earlier peak, 0 (with null dates) without one."""
    prices = daily_prices(ts, positive=True)
    series = Window.partitionBy(*SERIES_KEY)
    so_far = series.orderBy("date")
    peak = F.max(F.struct("price", (-F.unix_date("date")).alias("day"))).over(so_far)
    changed = prices.withColumn("change", F.col("price") / F.lag("price").over(so_far) - 1).withColumn("peak", peak)
    ranked = changed.withColumn("place", F.row_number().over(series.orderBy(F.col("change").asc_nulls_last()))).withColumn(
        "worst", F.ceil(F.count("change").over(series) / 20)
    )
    fall = F.struct(
        (F.col("price") / F.col("peak.price") - 1).alias("depth"), "date", F.date_from_unix_date(-F.col("peak.day")).alias("peak")
    )
    found = ranked.groupBy(*SERIES_KEY).agg(
        F.count("change").alias("return_count"),
        F.stddev_samp("change").alias("volatility"),
        F.max(F.when(F.col("place") == F.col("worst"), F.col("change"))).alias("value_at_risk"),
        F.avg(F.when(F.col("place") <= F.col("worst"), F.col("change"))).alias("expected_shortfall"),
        F.min(fall).alias("fall"),
    )
    fell = F.col("fall.depth") < 0
    return found.filter("return_count > 0").select(
        *SERIES_KEY, "return_count", "volatility", "value_at_risk", "expected_shortfall", F.col("fall.depth").alias("max_drawdown"),
        F.when(fell, F.col("fall.peak")).alias("peak_date"), F.when(fell, F.col("fall.date")).alias("trough_date"),
    )


def _smoothed(changes: np.ndarray) -> np.ndarray:
    """The mean of the first changes, then each change mixed into the value before it with a fixed weight."""
    first = changes[:STRENGTH_CHANGES].mean()
    return pd.Series([first, *changes[STRENGTH_CHANGES:]]).ewm(alpha=1 / STRENGTH_CHANGES, adjust=False).mean().to_numpy()


def indicators_of_series(days: pd.DataFrame) -> pd.DataFrame:
    """``days`` (one row for each priced date of a series) in order, with the indicators of each date."""
    days = days.sort_values("date", ignore_index=True)
    price = days["price"].to_numpy()
    average, spread, strength = (np.full(len(price), np.nan) for _ in range(3))
    if len(price) >= AVERAGE_DATES:
        windows = np.lib.stride_tricks.sliding_window_view(price, AVERAGE_DATES)
        average[AVERAGE_DATES - 1 :], spread[AVERAGE_DATES - 1 :] = windows.mean(axis=1), windows.std(axis=1)
    if len(price) > STRENGTH_CHANGES:
        change = np.diff(price)
        gain, loss = _smoothed(np.maximum(change, 0)), _smoothed(np.maximum(-change, 0))
        with np.errstate(invalid="ignore"):  # no change at all gives no strength
            strength[STRENGTH_CHANGES:] = 100 * gain / (gain + loss)
    return days.assign(moving_average=average, lower_band=average - 2 * spread, upper_band=average + 2 * spread, rsi=strength)


def technical_indicators(ts: DataFrame) -> DataFrame:
    """Moving average, volatility bands and relative strength index of each series on each date with a price above 0.

    The average and the bands (two standard deviations away) cover 20 priced dates, the index is Wilder's over 14
    changes; each is null until there are as many. A task holds one price for each date of a series."""
    return daily_prices(ts, positive=True).groupBy(*SERIES_KEY).applyInPandas(
        indicators_of_series,
        "asset_id string, data_source_id string, date date, price double, moving_average double, lower_band double, "
        "upper_band double, rsi double",
    )


def _matrix(block: pd.DataFrame, dates: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The series of a block, which dates each has, and its returns on them less their mean (0 elsewhere)."""
    series, column = np.unique(block["series"], return_inverse=True)
    row = np.searchsorted(dates, block["day"])
    has, change = np.zeros((len(dates), len(series))), np.zeros((len(dates), len(series)))
    has[row, column], change[row, column] = 1, block["change"]
    return series, has, (change - change.sum(axis=0) / has.sum(axis=0)) * has


def correlate_blocks(left: pd.DataFrame, right: pd.DataFrame, min_dates: int) -> pd.DataFrame:
    """The correlation of each series of one block with each later one of another, or the same, block."""
    dates = np.union1d(left["day"], right["day"])
    (a, has_a, x), (b, has_b, y) = _matrix(left, dates), _matrix(right, dates)
    shared = has_a.T @ has_b
    wanted = (shared >= min_dates) & (a[:, None] < b[None, :])
    n = np.maximum(shared, 1)
    sum_x, sum_y = x.T @ has_b, has_a.T @ y
    vary_x, vary_y = (x * x).T @ has_b - sum_x**2 / n, has_a.T @ (y * y) - sum_y**2 / n
    together = x.T @ y - sum_x * sum_y / n
    with np.errstate(all="ignore"):
        found = np.clip(together / np.sqrt(vary_x * vary_y), -1, 1)
    # Where rounding could matter, look at the two series' shared returns themselves.
    close = wanted & ((vary_x <= 1e-6 * ((x * x).T @ has_b)) | (vary_y <= 1e-6 * (has_a.T @ (y * y))))
    for i, j in zip(*np.nonzero(close), strict=True):
        on = (has_a[:, i] * has_b[:, j]).astype(bool)
        p, q = x[on, i], y[on, j]
        found[i, j] = np.nan if np.ptp(p) == 0 or np.ptp(q) == 0 else np.corrcoef(p, q)[0, 1]
    i, j = np.nonzero(wanted)
    return pd.DataFrame({"a": a[i], "b": b[j], "shared_dates": shared[i, j].astype(np.int64), "correlation": found[i, j]})


def return_correlations(ts: DataFrame, min_dates: int = 10) -> DataFrame:
    """The Pearson correlation of the daily returns of each pair of series with at least ``min_dates`` common dates.

    The series are numbered in order and dealt to blocks; each pair of blocks is one product of matrices with a
    row for each date. So a date that all series share is no hot key, and a task holds two blocks, whatever the
    number of series. The correlation is null if either series does not vary on the common dates."""
    returns = materialise(daily_returns(daily_prices(ts)), "returns")
    series = materialise(number_rows(returns.select(*SERIES_KEY).distinct(), [], SERIES_KEY, name="series"), "series")
    blocks = series.count() // BLOCK_SERIES + 1
    numbered = returns.join(series, SERIES_KEY).select("series", F.unix_date("date").alias("day"), "change")
    block = (F.col("series") / BLOCK_SERIES).cast("int")
    every = F.sequence(F.lit(0), F.lit(blocks - 1))
    dealt = numbered.withColumn("block", block).withColumn("other", F.explode(every))
    left = dealt.filter("block <= other").select(F.col("block").alias("i"), F.col("other").alias("j"), "series", "day", "change")
    # New names for all columns, as Spark would confuse the two sides otherwise.
    right = dealt.filter("other <= block").toDF("series_b", "day_b", "change_b", "j_b", "i_b")

    def correlate(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        return correlate_blocks(a, b.rename(columns=lambda name: name.removesuffix("_b")), min_dates)

    pairs = left.groupBy("i", "j").cogroup(right.groupBy("i_b", "j_b")).applyInPandas(
        correlate, "a long, b long, shared_dates long, correlation double"
    )
    named = [series.select(F.col("series").alias(s), *[F.col(c).alias(f"{c}_{s}") for c in SERIES_KEY]) for s in ("a", "b")]
    return pairs.join(named[0], "a").join(named[1], "b").select(
        "asset_id_a", "data_source_id_a", "asset_id_b", "data_source_id_b", "shared_dates",
        F.when(~F.isnan("correlation"), F.col("correlation")).alias("correlation"),
    )


# Expected-result SQL (DuckDB) for the correlations, the risk report and the indicators.
_DAILY_SQL = f"""
  SELECT asset_id, data_source_id, CAST(business_date AS DATE) AS date, arg_max(price, business_date) AS price
  FROM (
    SELECT asset_id, data_source_id, business_date, {duckdb_first_number(PRICE_KEYS)} AS price
    FROM ({CURRENT_POINTS_SQL}) WHERE asset_id IS NOT NULL AND data_source_id IS NOT NULL AND business_year IS NOT NULL
  )
  WHERE price {{wanted}} GROUP BY ALL
"""

RETURN_CORRELATIONS_SQL = f"""
WITH daily AS ({_DAILY_SQL.format(wanted="IS NOT NULL")}),
changes AS (
  SELECT asset_id, data_source_id, date,
         price / lag(price) OVER (PARTITION BY asset_id, data_source_id ORDER BY date) - 1 AS change,
         lag(price) OVER (PARTITION BY asset_id, data_source_id ORDER BY date) AS before
  FROM daily
), returns AS (SELECT * FROM changes WHERE before <> 0)
SELECT a.asset_id AS asset_id_a, a.data_source_id AS data_source_id_a, b.asset_id AS asset_id_b,
       b.data_source_id AS data_source_id_b, count(*) AS shared_dates,
       CASE WHEN min(a.change) < max(a.change) AND min(b.change) < max(b.change) THEN corr(a.change, b.change) END AS correlation
FROM returns a JOIN returns b ON a.date = b.date AND (a.asset_id, a.data_source_id) < (b.asset_id, b.data_source_id)
GROUP BY ALL HAVING count(*) >= 10
"""

SERIES_RISK_SQL = f"""
WITH daily AS ({_DAILY_SQL.format(wanted="> 0")}),
changes AS (
  SELECT *, price / lag(price) OVER w - 1 AS change, max(price) OVER w AS peak, price / max(price) OVER w - 1 AS depth
  FROM daily WINDOW w AS (PARTITION BY asset_id, data_source_id ORDER BY date)
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY asset_id, data_source_id ORDER BY change NULLS LAST) AS place,
         ceil(count(change) OVER (PARTITION BY asset_id, data_source_id) / 20) AS worst
  FROM changes
), report AS (
  SELECT asset_id, data_source_id, count(change) AS return_count, stddev_samp(change) AS volatility,
         max(change) FILTER (place = worst) AS value_at_risk, avg(change) FILTER (place <= worst) AS expected_shortfall,
         min(depth) AS max_drawdown
  FROM ranked GROUP BY ALL HAVING count(change) > 0
), trough AS (
  SELECT c.asset_id, c.data_source_id, min(c.date) AS trough_date, arg_min(c.peak, c.date) AS peak
  FROM changes c JOIN report r USING (asset_id, data_source_id) WHERE c.depth = r.max_drawdown AND c.depth < 0 GROUP BY ALL
)
SELECT r.*, (SELECT min(date) FROM daily d WHERE d.asset_id = t.asset_id AND d.data_source_id = t.data_source_id
             AND d.price = t.peak) AS peak_date, t.trough_date
FROM report r LEFT JOIN trough t USING (asset_id, data_source_id)
"""

TECHNICAL_INDICATORS_SQL = f"""
WITH RECURSIVE daily AS ({_DAILY_SQL.format(wanted="> 0")}),
changes AS (
  SELECT *, row_number() OVER w AS n, greatest(price - lag(price) OVER w, 0) AS gain, greatest(lag(price) OVER w - price, 0) AS loss
  FROM daily WINDOW w AS (PARTITION BY asset_id, data_source_id ORDER BY date)
), smooth AS (
  SELECT asset_id, data_source_id, CAST(15 AS BIGINT) AS n, avg(gain) AS g, avg(loss) AS l
  FROM changes WHERE n BETWEEN 2 AND 15 GROUP BY ALL HAVING count(*) = 14
  UNION ALL
  SELECT c.asset_id, c.data_source_id, c.n, (13 * s.g + c.gain) / 14, (13 * s.l + c.loss) / 14
  FROM smooth s JOIN changes c ON c.asset_id = s.asset_id AND c.data_source_id = s.data_source_id AND c.n = s.n + 1
), bands AS (
  SELECT *, avg(price) OVER w AS mean, stddev_pop(price) OVER w AS deviation
  FROM changes WINDOW w AS (PARTITION BY asset_id, data_source_id ORDER BY date ROWS 19 PRECEDING)
)
SELECT b.asset_id, b.data_source_id, b.date, b.price, CASE WHEN b.n >= 20 THEN mean END AS moving_average,
       CASE WHEN b.n >= 20 THEN mean - 2 * deviation END AS lower_band,
       CASE WHEN b.n >= 20 THEN mean + 2 * deviation END AS upper_band,
       CASE WHEN s.g + s.l > 0 THEN 100 * s.g / (s.g + s.l) END AS rsi
FROM bands b LEFT JOIN smooth s ON s.asset_id = b.asset_id AND s.data_source_id = b.data_source_id AND s.n = b.n
"""
