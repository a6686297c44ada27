"""Forecasts of each series' next price, from a model that only saw earlier dates.

An example is a point with the price of the point behind it as its label. The oldest examples train
the model, the newer ones test it: no test example, and nothing stored later, can change the model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickvault.operators.numbering import number_rows
from tickvault.operators.regression import FEATURES, LABEL, MIN_ROWS, REG_PARAM, fit_labelled, predict, regression_features
from tickvault.operators.versions import POINT_KEY, SERIES_KEY, newest_per
from tickvault.session import materialise


def next_close_examples(ts: DataFrame, min_examples: int = MIN_ROWS) -> DataFrame:
    """The current points of each series with enough of them, and how far each is from the newest (``age``, from 1).

    ``actual_close`` is the price of the next point, null for the newest; ``own_close`` the point's own.
    ``is_train`` marks the oldest seven tenths of the examples, rounded down."""
    features = regression_features(newest_per(ts, POINT_KEY), keep_business_date=True)
    rows = features.select(*SERIES_KEY, "business_date", *FEATURES, F.col(LABEL).alias("own_close"))
    aged = materialise(number_rows(rows, SERIES_KEY, [F.col("business_date").desc()], name="age"), "aged-features")
    # The next point is found by its number, so that a series with very many points is spread over all tasks.
    following = aged.select(*SERIES_KEY, (F.col("age") + 1).alias("age"), F.col("own_close").alias(LABEL))
    sizes = aged.groupBy(*SERIES_KEY).agg((F.max("age") - 1).alias("examples")).filter(F.col("examples") >= min_examples)
    oldest = F.col("examples") + 1 - F.floor(F.col("examples") * 7 / 10)
    return (
        aged.join(following, [*SERIES_KEY, "age"], "left")
        .join(sizes, SERIES_KEY)
        .withColumn("is_train", F.col("age") > oldest)
        .drop("examples")
    )


def next_close_forecast(ts: DataFrame, min_examples: int = MIN_ROWS, reg: float = REG_PARAM) -> DataFrame:
    """One forecast for each series: the price behind its newest point, with the model's error on the test examples.

    ``naive_rmse`` is the error of taking each point's own price for the next one."""
    rows = materialise(next_close_examples(ts, min_examples), "examples")
    models = materialise(fit_labelled(rows.filter("is_train"), reg), "models")
    scored = predict(rows.filter("not is_train"), models)

    def rmse(forecast: str):
        return F.sqrt(F.avg(F.when(F.col("age") > 1, F.pow(F.col(forecast) - F.col(LABEL), 2))))

    newest = F.col("age") == 1
    return scored.groupBy(*SERIES_KEY).agg(
        F.max(F.when(newest, F.col("business_date"))).alias("as_of"),
        F.max(F.when(newest, F.col("predicted_close"))).alias("forecast_close"),
        F.max("n_train").alias("n_train"),
        F.count_if(~newest).alias("n_test"),
        rmse("predicted_close").alias("rmse"),
        rmse("own_close").alias("naive_rmse"),
    )
