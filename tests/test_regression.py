"""The per-series ridge model against MLlib, and the eligibility and split rules."""

from __future__ import annotations

import math
import random

from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from tests.builders import point, table, ts
from tickvault.operators import analytics, bars, regression


def series(asset, n, seed, constant=False):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        close = 50.0 if constant else round(100 + i * 0.7 + rng.uniform(-3, 3), 4)
        payload = {"close": str(close), "open": str(round(close + rng.uniform(-1, 1), 4)),
                   "high": str(round(close + rng.uniform(0, 2), 4)), "low": str(round(close - rng.uniform(0, 2), 4)),
                   "volume": str(rng.randint(1, 5000))}
        rows.append(point(asset, "SRC", ts(2024, 1, 1 + i % 28, i // 28), ts(2024, 3, 1), payload))
    return rows


def test_ridge_matches_mllib(spark):
    ts_df = table(spark, "time_series_data", series("SRC/A", 60, 1) + series("SRC/B", 45, 2))
    feats = regression.regression_features(ts_df)
    split = regression.split_series(regression.eligible_features(feats))
    models = {r["asset_id"]: r for r in regression.fit_ridge(feats, split).collect()}
    for asset in ("SRC/A", "SRC/B"):
        train = feats.join(split.filter("is_train").select("document_id"), "document_id").filter(F.col("asset_id") == asset)
        assembled = VectorAssembler(inputCols=regression.FEATURES, outputCol="f").transform(train)
        scaler = StandardScaler(inputCol="f", outputCol="z", withMean=True, withStd=True).fit(assembled)
        lr = LinearRegression(featuresCol="z", labelCol="actual_close", regParam=0.01, elasticNetParam=0.0,
                              maxIter=50, tol=1e-12).fit(scaler.transform(assembled))
        row = train.first()
        x = [row[f] for f in regression.FEATURES]
        probe = spark.createDataFrame([tuple(x)], ",".join(f"{f} double" for f in regression.FEATURES))
        expected = lr.transform(scaler.transform(VectorAssembler(inputCols=regression.FEATURES, outputCol="f").transform(probe))).first()["prediction"]
        m = models[asset]
        got = m["intercept"] + sum(m[f"coef_{f}"] * v for f, v in zip(regression.FEATURES, x))
        assert abs(got - expected) < 1e-6 * max(1.0, abs(expected))


def test_constant_label_predicts_the_constant_with_null_r2(spark):
    ts_df = table(spark, "time_series_data", series("SRC/C", 20, 3, constant=True))
    preds = regression.price_predictions(regression.regression_features(ts_df)).collect()
    assert len(preds) == 20
    assert all(abs(p["predicted_close"] - 50.0) < 1e-9 and p["model_r2"] is None for p in preds)


def test_nine_rows_are_not_enough_and_ten_are(spark):
    ts_df = table(spark, "time_series_data", series("SRC/D", 9, 4) + series("SRC/E", 10, 5))
    preds = regression.price_predictions(regression.regression_features(ts_df))
    counts = {r["asset_id"]: r["count"] for r in preds.groupBy("asset_id").count().collect()}
    assert counts == {"SRC/E": 10}
    none = regression.price_predictions(regression.regression_features(table(spark, "time_series_data", series("SRC/F", 3, 6))))
    assert none.count() == 0 and "predicted_close" in none.columns


def test_split_is_repeatable_and_falls_back_for_tiny_series(spark):
    ts_df = table(spark, "time_series_data", series("SRC/G", 200, 7) + series("SRC/H", 10, 8))
    rows = regression.eligible_features(regression.regression_features(ts_df))
    a = {r["document_id"]: (r["is_train"], r["is_test"]) for r in regression.split_series(rows).collect()}
    b = {r["document_id"]: (r["is_train"], r["is_test"]) for r in regression.split_series(rows.repartition(7)).collect()}
    assert a == b
    assert all(tr != te or (tr and te) for tr, te in a.values())


def test_stand_in_split_and_metrics(spark):
    ts_df = table(spark, "time_series_data", series("SRC/I", 30, 9))
    rows = regression.eligible_features(regression.regression_features(ts_df, keep_business_date=True))
    split = regression.positional_split(rows)
    assert split.filter("is_test").count() == 9
    metrics = regression.evaluate_models(rows, split, regression.fit_ridge(rows, split)).first()
    assert metrics["n_test"] == 9 and metrics["rmse"] >= 0 and metrics["r2"] is not None and not math.isnan(metrics["r2"])


def test_fallback_rules_differ_between_jobs_and_bars(spark):
    ts_df = table(spark, "time_series_data", [
        point("P/Q", "P", ts(2025, 5, 1), ts(2025, 5, 2), {"open": "5"}),
        point("P/Q", "P", ts(2025, 5, 2), ts(2025, 5, 3), {"close": None, "last": "7"}),
    ])
    prices = sorted(r["price"] for r in analytics.price_observations(ts_df).collect())
    assert prices == [5.0, 7.0]
    assert [r["actual_close"] for r in regression.regression_features(ts_df).collect()] == [7.0]
    got = {r["business_date"].day: r for r in bars.ohlcv_bars(ts_df).collect()}
    assert (got[1]["close"], got[1]["high"], got[1]["low"], got[1]["open"]) == (0.0, 5.0, 0.0, 5.0)
    assert got[2]["close"] == 0.0


def test_bar_windows_count_rows_not_days(spark):
    rows = [point("W/K", "W", ts(2025, 1, 1 + 7 * i) if i < 4 else ts(2025, 2, 1 + 7 * (i - 4)), ts(2025, 6, 1),
                  {"close": str(i)}) for i in range(8)]
    rows += [point("W/K", "W", ts(2025, 4, 1), ts(2025, 6, 1), {"close": "8"}),
             point("W/K", "W", ts(2025, 4, 8), ts(2025, 6, 1), {"close": "9"})]
    df = table(spark, "time_series_data", rows)
    from datetime import date

    got = bars.last_n_bars(df, 7, date(2025, 12, 31)).orderBy("position").collect()
    assert [r["close"] for r in got] == [3.0, 4.0, 5.0, 6.0, 7.0, 8.0, 9.0]
    quote = bars.latest_quotes(df, date(2025, 4, 7)).collect()
    assert quote[0]["close"] == 8.0


def test_metrics_of_a_known_model(spark):
    """The model predicts the open plus one; the labels are 12, 14 and 19 for opens of 10, 14 and 18."""
    day = lambda n, open_, close: point("SRC/J", "SRC", ts(2025, 1, n), ts(2025, 2, 1), {"open": str(open_), "close": str(close)}, doc=f"m{n}")
    rows = regression.regression_features(table(spark, "time_series_data", [day(1, 10, 12), day(2, 14, 14), day(3, 18, 19), day(4, 1, 99)]))
    split = spark.createDataFrame(
        [(f"m{n}", "SRC/J", "SRC", n == 4, n < 4) for n in range(1, 5)],
        "document_id string, asset_id string, data_source_id string, is_train boolean, is_test boolean",
    )
    coefs = {f"coef_{f}": 1.0 if f == "open" else 0.0 for f in regression.FEATURES}
    models = spark.createDataFrame([("SRC/J", "SRC", 1, 1.0, *coefs.values())], regression.MODEL_SCHEMA)
    got = regression.evaluate_models(rows, split, models).first()
    # Errors are 1, -1 and 0; the labels vary by 26 / 3 around their mean of 15.
    assert got["n_test"] == 3
    assert math.isclose(got["rmse"], math.sqrt(2 / 3)) and math.isclose(got["r2"], 1 - 2 / 26)
    scored = regression.predict(rows, models).orderBy("document_id").collect()
    assert [r["predicted_close"] for r in scored] == [11.0, 15.0, 19.0, 2.0]
