"""The two analytics jobs and their combined run.

``yearly_summary_run`` publishes yearly price statistics and
``price_regression_run`` publishes per-row price predictions, each stamped with
the run clock and the job name. With an asset id only that asset's rows of the
result table are replaced; without one the whole table is.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault.operators import analytics, regression
from tickvault.operators.reports import REGRESSION_JOB, SUMMARY_JOB
from tickvault.session import use_utc
from tickvault.sources.sinks import publish_results


def yearly_summary_run(
    spark: SparkSession, ts: DataFrame, results: str, asset: str | None = None, now: datetime | None = None
) -> DataFrame:
    """Compute and publish the yearly summaries; returns the new rows."""
    use_utc(spark)
    now = now or datetime.now(timezone.utc)
    rows = analytics.yearly_summaries(ts, asset)
    return publish_results(rows, results, "yearly_summaries", SUMMARY_JOB, now, asset)


def price_regression_run(
    spark: SparkSession, ts: DataFrame, results: str, asset: str | None = None, now: datetime | None = None
) -> DataFrame:
    """Fit, score and publish the price predictions; returns the new rows (empty but typed when no series qualifies)."""
    use_utc(spark)
    now = now or datetime.now(timezone.utc)
    preds = regression.price_predictions(regression.regression_features(ts, asset)).drop("document_id")
    return publish_results(preds, results, "price_predictions", REGRESSION_JOB, now, asset)


def analytics_run_all(
    spark: SparkSession, ts: DataFrame, results: str, asset: str | None = None, now: datetime | None = None
) -> DataFrame:
    """Run the summaries, then the regression, and report each job's rows of this run."""
    now = now or datetime.now(timezone.utc)
    summaries = yearly_summary_run(spark, ts, results, asset, now)
    predictions = price_regression_run(spark, ts, results, asset, now)

    def status(df: DataFrame, job: str, table: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("row_count"), F.max("computed_at").alias("last_computed_at")).select(
            F.lit(job).alias("job_name"),
            F.lit(table).alias("result_table"),
            F.lit("completed").alias("status"),
            "row_count",
            "last_computed_at",
        )

    return status(summaries, SUMMARY_JOB, "yearly_summaries").unionByName(
        status(predictions, REGRESSION_JOB, "price_predictions")
    )
