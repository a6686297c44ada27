"""One L2-regularised linear price model per asset and source, fitted for all series at once.

Features are the business instant in seconds and the same day's open, high, low
and volume; the label is the day's price. It is a fit, not a forecast.

Instead of a loop of MLlib fits, one grouped aggregation computes each series'
means, population variances and covariances on its training rows (partial
aggregation keeps a hot series cheap), and a vectorised 5x5 solve per series
runs in ``mapInPandas`` over that one-row-per-series table. For standardised
features z_j = (x_j - m_j) / s_j the ridge solution solves

    (Z'Z/n + (reg / s_y) I) w = Z'(y - mean(y)) / n,

which equals standardising and fitting with ``LinearRegression(regParam=reg,
elasticNetParam=0)``; constant features get coefficient 0 and a constant label
gives all-zero coefficients.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from tickvault.functions.values import first_number, is_live, payload_number
from tickvault.operators.numbering import number_rows
from tickvault.operators.versions import SERIES_KEY, drop_copies

# The per-series solver runs in Python workers; ship its code with the task so
# workers need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FEATURES = ["seconds", "open", "high", "low", "volume"]
LABEL = "actual_close"
MIN_ROWS = 10
REG_PARAM = 0.01
TRAIN_SHARE = 0.7
SEED = 42

FEATURE_COLUMNS = [
    "document_id", "asset_id", "data_source_id", "date", "seconds", "actual_close", "open", "high", "low", "volume",
]


def regression_features(ts: DataFrame, asset: str | None = None, keep_business_date: bool = False) -> DataFrame:
    """Five features and one label per live stored version; rows missing any of them are dropped."""
    if asset is not None:
        ts = ts.filter(F.col("asset_id") == asset)
    rows = ts.filter(is_live()).select(
        "document_id",
        "asset_id",
        "data_source_id",
        "business_date",
        F.date_format("business_date", "yyyy-MM-dd").alias("date"),
        F.unix_seconds("business_date").cast("double").alias("seconds"),
        first_number(["close", "last", "mid", "open"]).alias("actual_close"),
        first_number(["open", "close", "last", "mid"]).alias("open"),
        first_number(["high", "close", "last", "mid"]).alias("high"),
        first_number(["low", "close", "last", "mid"]).alias("low"),
        F.coalesce(payload_number("volume"), F.lit(0.0)).alias("volume"),
    )
    required = ["asset_id", "data_source_id", "date", "seconds", "actual_close", "open", "high", "low"]
    cond = None
    for c in required:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    rows = drop_copies(rows.filter(cond))
    return rows if keep_business_date else rows.select(*FEATURE_COLUMNS)


def eligible_series(features: DataFrame, min_rows: int = MIN_ROWS) -> DataFrame:
    """Asset and source pairs with at least ``min_rows`` feature rows."""
    return (
        features.groupBy(*SERIES_KEY)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .filter(F.col("row_count") >= min_rows)
    )


def eligible_features(features: DataFrame, min_rows: int = MIN_ROWS) -> DataFrame:
    """The feature rows of eligible series. The series table has one row per series;
    adaptive execution broadcasts it when small and otherwise joins by shuffle,
    splitting a hot series' partition."""
    keys = eligible_series(features, min_rows).select(*SERIES_KEY)
    return features.join(keys, on=SERIES_KEY, how="left_semi")


def _with_fallback(assigned: DataFrame, min_rows: int = 0) -> DataFrame:
    """Series with fewer than 2 train rows or no test row use all rows for both; those with fewer than ``min_rows`` go."""
    counts = assigned.groupBy(*SERIES_KEY).agg(
        F.count_if(F.col("_train")).alias("_n_train"), F.count_if(~F.col("_train")).alias("_n_test")
    )
    fallback = (F.col("_n_train") < 2) | (F.col("_n_test") < 1)
    return (
        assigned.join(counts.filter(F.col("_n_train") + F.col("_n_test") >= min_rows), on=SERIES_KEY, how="inner")
        .withColumn("is_train", F.col("_train") | fallback)
        .withColumn("is_test", ~F.col("_train") | fallback)
        .drop("_train", "_n_train", "_n_test")
    )


def _in_training(train_share: float, seed: int) -> Column:
    """Whether a row is for training, by its document id and the seed alone."""
    return F.pmod(F.xxhash64("document_id", F.lit(seed)), F.lit(1_000_000)) / 1_000_000.0 < train_share


def split_series(features: DataFrame, train_share: float = TRAIN_SHARE, seed: int = SEED) -> DataFrame:
    """A repeatable ~70/30 split: each row's side depends only on its document id and the seed."""
    assigned = features.select(*SERIES_KEY, "document_id").withColumn("_train", _in_training(train_share, seed))
    return _with_fallback(assigned).select("document_id", "asset_id", "data_source_id", "is_train", "is_test")


def positional_split(features_with_date: DataFrame) -> DataFrame:
    """A deterministic split for comparisons: rows numbered by business date, then
    document id, within each series; numbers ending in 0, 3 or 7 are test rows."""
    numbered = number_rows(
        features_with_date.select(*SERIES_KEY, "document_id", "business_date"),
        SERIES_KEY,
        [F.col("business_date").asc_nulls_first(), F.col("document_id").asc()],
        name="_n",
    )
    assigned = numbered.withColumn("_train", ~(F.col("_n") % 10).isin(0, 3, 7))
    return _with_fallback(assigned).select("document_id", "asset_id", "data_source_id", "is_train", "is_test")


def standardize_features(features: DataFrame, split: DataFrame) -> DataFrame:
    """z = (x - train mean) / train sample deviation per series and feature; 0 when that is 0 or undefined."""
    rows = features.join(split.select("document_id", "is_train"), on="document_id", how="inner")
    stats = (
        rows.filter("is_train")
        .groupBy(*SERIES_KEY)
        .agg(
            *[F.avg(f).alias(f"_m_{f}") for f in FEATURES],
            *[F.stddev_samp(f).alias(f"_s_{f}") for f in FEATURES],
        )
    )
    out = rows.join(stats, on=SERIES_KEY, how="left")
    zs = []
    for f in FEATURES:
        sd = F.col(f"_s_{f}")
        zs.append(
            F.when(sd.isNull() | (sd == 0) | F.isnan(sd), F.lit(0.0))
            .otherwise((F.col(f) - F.col(f"_m_{f}")) / sd)
            .alias(f"z_{f}")
        )
    return out.select("document_id", "asset_id", "data_source_id", "is_train", *zs)


MODEL_SCHEMA = StructType(
    [
        StructField("asset_id", StringType()),
        StructField("data_source_id", StringType()),
        StructField("n_train", LongType()),
        StructField("intercept", DoubleType()),
        *[StructField(f"coef_{f}", DoubleType()) for f in FEATURES],
    ]
)

_PAIRS = list(combinations_with_replacement(range(len(FEATURES)), 2))


def _solve_models(batches: Iterator[pd.DataFrame], reg: float) -> Iterator[pd.DataFrame]:
    """Solve the standardised ridge system for every series in a batch of moment rows."""
    k = len(FEATURES)
    for m in batches:
        n_series = len(m)
        out = pd.DataFrame(
            {
                "asset_id": m["asset_id"],
                "data_source_id": m["data_source_id"],
                "n_train": m["n"].astype("int64"),
            }
        )
        means = np.column_stack([m[f"m_{f}"].to_numpy(float) for f in FEATURES])
        cov = np.zeros((n_series, k, k))
        for i, j in _PAIRS:
            v = m[f"c_{i}_{j}"].to_numpy(float)
            cov[:, i, j] = v
            cov[:, j, i] = v
        cxy = np.column_stack([m[f"cy_{i}"].to_numpy(float) for i in range(k)])
        var_y = m["v_y"].to_numpy(float)
        mean_y = m["m_y"].to_numpy(float)
        coefs = np.zeros((n_series, k))
        for r in range(n_series):
            sd = np.sqrt(np.clip(np.diag(cov[r]), 0.0, None))
            sy = np.sqrt(max(var_y[r], 0.0))
            active = sd > 0
            if sy == 0 or not active.any():
                continue
            idx = np.flatnonzero(active)
            s = sd[idx]
            corr = cov[r][np.ix_(idx, idx)] / np.outer(s, s)
            rhs = cxy[r][idx] / s
            w = np.linalg.solve(corr + (reg / sy) * np.eye(len(idx)), rhs)
            coefs[r, idx] = w / s
        out["intercept"] = mean_y - (coefs * means).sum(axis=1)
        for i, f in enumerate(FEATURES):
            out[f"coef_{f}"] = coefs[:, i]
        yield out


def fit_labelled(train: DataFrame, reg: float) -> DataFrame:
    moments = train.groupBy(*SERIES_KEY).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(LABEL).alias("m_y"),
        F.var_pop(LABEL).alias("v_y"),
        *[F.avg(f).alias(f"m_{f}") for f in FEATURES],
        *[F.covar_pop(FEATURES[i], FEATURES[j]).alias(f"c_{i}_{j}") for i, j in _PAIRS],
        *[F.covar_pop(FEATURES[i], LABEL).alias(f"cy_{i}") for i in range(len(FEATURES))],
    )
    return moments.mapInPandas(lambda it: _solve_models(it, reg), MODEL_SCHEMA)


def evaluate_labelled(test: DataFrame, models: DataFrame) -> DataFrame:
    scored = predict(test, models).withColumn("_e2", F.pow(F.col(LABEL) - F.col("predicted_close"), 2))
    agg = scored.groupBy(*SERIES_KEY).agg(
        F.count(F.lit(1)).alias("n_test"),
        F.avg("_e2").alias("_mse"),
        F.var_pop(LABEL).alias("_var"),
    )
    return agg.select(
        *SERIES_KEY,
        "n_test",
        F.sqrt("_mse").alias("rmse"),
        F.when(F.col("_var") > 0, 1.0 - F.col("_mse") / F.col("_var")).alias("r2"),
    )


def label_rows(features: DataFrame, split: DataFrame) -> DataFrame:
    """Feature rows with their split flags, written once to the checkpoint folder so the
    fit, the evaluation and the scoring all read the same narrow table."""
    return features.join(split.select("document_id", "is_train", "is_test"), on="document_id", how="inner").checkpoint()


def fit_ridge(features: DataFrame, split: DataFrame, reg: float = REG_PARAM) -> DataFrame:
    """One ridge model with an intercept per series, fitted on its train rows."""
    return fit_labelled(label_rows(features, split).filter("is_train"), reg)


def predict(rows: DataFrame, models: DataFrame) -> DataFrame:
    """Apply each series' model to its rows as a dot product."""
    pred = F.col("intercept")
    for f in FEATURES:
        pred = pred + F.col(f"coef_{f}") * F.col(f)
    return rows.join(models, on=SERIES_KEY, how="inner").withColumn("predicted_close", pred)


def evaluate_models(features: DataFrame, split: DataFrame, models: DataFrame) -> DataFrame:
    """RMSE and R squared of each series model on its test rows; R squared is null for a constant label."""
    return evaluate_labelled(label_rows(features, split).filter("is_test"), models)


def price_predictions(
    features: DataFrame, split: DataFrame | None = None, min_rows: int = MIN_ROWS, reg: float = REG_PARAM
) -> DataFrame:
    """Score every feature row of each eligible series with its model and attach the test metrics.

    Without ``split`` the rows are split as in ``split_series``; the series' counts then decide on
    eligibility and fallback in one join."""
    if split is None:
        labelled = _with_fallback(features.withColumn("_train", _in_training(TRAIN_SHARE, SEED)), min_rows).checkpoint()
    else:
        labelled = label_rows(eligible_features(features, min_rows), split)
    models = fit_labelled(labelled.filter("is_train"), reg)
    metrics = evaluate_labelled(labelled.filter("is_test"), models)
    scored = predict(labelled, models.join(metrics, on=SERIES_KEY))
    return scored.select(
        "document_id",
        "asset_id",
        "data_source_id",
        "date",
        LABEL,
        "predicted_close",
        (F.col(LABEL) - F.col("predicted_close")).alias("residual"),
        F.col("r2").alias("model_r2"),
        F.col("rmse").alias("model_rmse"),
    )


# Expected-result SQL (DuckDB) for the feature rows and eligible series.
def _features_sql() -> str:
    from tickvault.functions.values import duckdb_first_number, duckdb_number

    return f"""
SELECT * FROM (
  SELECT document_id, asset_id, data_source_id, strftime(business_date, '%Y-%m-%d') AS date,
         CAST(floor(epoch(business_date)) AS DOUBLE) AS seconds,
         {duckdb_first_number(["close", "last", "mid", "open"])} AS actual_close,
         {duckdb_first_number(["open", "close", "last", "mid"])} AS open,
         {duckdb_first_number(["high", "close", "last", "mid"])} AS high,
         {duckdb_first_number(["low", "close", "last", "mid"])} AS low,
         coalesce({duckdb_number("payload['volume']")}, 0.0) AS volume
  FROM (SELECT * FROM time_series_data QUALIFY row_number() OVER (PARTITION BY document_id) = 1)
  WHERE deleted IS DISTINCT FROM true
)
WHERE asset_id IS NOT NULL AND data_source_id IS NOT NULL AND date IS NOT NULL AND seconds IS NOT NULL
  AND actual_close IS NOT NULL AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL
"""


REGRESSION_FEATURES_SQL = _features_sql()

ELIGIBLE_SERIES_SQL = f"""
SELECT asset_id, data_source_id, count(*) AS row_count FROM ({REGRESSION_FEATURES_SQL})
GROUP BY asset_id, data_source_id HAVING count(*) >= {MIN_ROWS}
"""

_POSITIONAL_SPLIT_SQL = f"""
WITH eligible AS (
  SELECT f.*, t.business_date FROM ({REGRESSION_FEATURES_SQL}) f
  JOIN (SELECT document_id, business_date FROM time_series_data QUALIFY row_number() OVER (PARTITION BY document_id) = 1) t
    USING (document_id)
  WHERE (asset_id, data_source_id) IN (SELECT asset_id, data_source_id FROM ({ELIGIBLE_SERIES_SQL}))
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY asset_id, data_source_id ORDER BY business_date, document_id) AS n
  FROM eligible
), assigned AS (
  SELECT *, (n % 10) NOT IN (0, 3, 7) AS train FROM numbered
), counted AS (
  SELECT *, count(*) FILTER (WHERE train) OVER s AS n_train, count(*) FILTER (WHERE NOT train) OVER s AS n_test
  FROM assigned WINDOW s AS (PARTITION BY asset_id, data_source_id)
)
SELECT *, train OR n_train < 2 OR n_test < 1 AS is_train, NOT train OR n_train < 2 OR n_test < 1 AS is_test FROM counted
"""

STANDARDIZE_FEATURES_SQL = f"""
WITH s AS ({_POSITIONAL_SPLIT_SQL}),
stats AS (
  SELECT asset_id, data_source_id,
         {", ".join(f"avg({f}) AS m_{f}, stddev_samp({f}) AS s_{f}" for f in FEATURES)}
  FROM s WHERE is_train GROUP BY asset_id, data_source_id
)
SELECT document_id, asset_id, data_source_id, is_train,
       {", ".join(f"CASE WHEN s_{f} IS NULL OR s_{f} = 0 OR isnan(s_{f}) THEN 0.0 ELSE ({f} - m_{f}) / s_{f} END AS z_{f}" for f in FEATURES)}
FROM s JOIN stats USING (asset_id, data_source_id)
"""
