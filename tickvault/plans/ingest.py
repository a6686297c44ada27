"""Batch loads into the warehouse: landed provider responses and deletion requests.

A load reads the stored history it needs, decides what to store, and appends it to each table
in a folder of its own. All of them start to count together.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timedelta, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault.operators import changes, feeds
from tickvault.operators.numbering import number_rows
from tickvault.session import checkpoint_root, materialise, use_utc
from tickvault.sources import responses as R
from tickvault.sources.sinks import Load, append_load, one_load, write_side_output
from tickvault.sources.tables import last_seq, read_stored, read_table

COUNTERS = ["fetched_records", "transformed_records", "stored_records", "skipped_records", "failed_records"]


def new_load_id(kind: str) -> str:
    """An id that no other load has."""
    return f"{kind}-{uuid.uuid4().hex}"


def plan_entities(
    triaged: DataFrame, stored_assets: DataFrame, stored_sources: DataFrame, now: datetime
) -> dict[str, DataFrame]:
    """The kept pages of triaged responses, and what they change in the asset and source catalogs."""
    pages = materialise(feeds.kept_pages(triaged), "pages")
    page_order = number_rows(
        pages.select(*feeds.PAGE_KEY, "run_started_at"), [], ["run_started_at", "run_id", "page_no"], name="load_order"
    ).select(*feeds.PAGE_KEY, "load_order")
    raw_kept = feeds.raw_records(triaged).join(pages.select(*feeds.PAGE_KEY), on=feeds.PAGE_KEY, how="left_semi")
    asset_candidates = materialise(feeds.derive_assets(pages, now).join(page_order, on=feeds.PAGE_KEY), "assets")
    source_candidates = materialise(feeds.derive_sources(pages, raw_kept, now).join(page_order, on=feeds.PAGE_KEY), "sources")
    return {
        "pages": pages,
        "asset_candidates": asset_candidates,
        "source_candidates": source_candidates,
        "asset_decisions": changes.changed_assets(asset_candidates, stored_assets),
        "source_decisions": changes.changed_sources(source_candidates, stored_sources),
    }


def plan_points(triaged: DataFrame, stored_points: DataFrame, now: datetime) -> dict[str, DataFrame]:
    """The points of triaged responses, and which of them change the stored series."""
    combined = feeds.combine_feeds(triaged)
    dated, undated = feeds.canonicalize_records(combined, now)
    return {
        "combined": combined,
        "candidates": dated,
        "undated": undated,
        "point_decisions": changes.changed_points(dated, stored_points),
    }


def _runs(pages: DataFrame) -> DataFrame:
    return pages.groupBy("run_id").agg(
        F.first("provider").alias("provider"), F.first("run_dataset").alias("dataset"), F.first("run_symbol").alias("symbol")
    )


def run_stats(plan: dict[str, DataFrame]) -> DataFrame:
    """Per run with a kept page: fetched, transformed, stored, skipped and failed counts.

    Stored and skipped count point decisions plus one asset and one source decision per page."""
    pages = plan["pages"]
    runs = _runs(pages)
    fetched = plan["combined"].groupBy("run_id").agg(F.count(F.lit(1)).alias("fetched_records"))
    transformed = plan["candidates"].groupBy("run_id").agg(F.count(F.lit(1)).alias("transformed_records"))
    decisions = (
        plan["point_decisions"].select("run_id", "decision")
        .unionByName(plan["asset_decisions"].select("run_id", "decision"))
        .unionByName(plan["source_decisions"].select("run_id", "decision"))
    )
    decided = decisions.groupBy("run_id").agg(
        F.count_if(F.col("decision") == "stored").alias("stored_records"),
        F.count_if(F.col("decision") == "skipped").alias("skipped_records"),
    )
    out = runs.join(fetched, "run_id", "left").join(transformed, "run_id", "left").join(decided, "run_id", "left")
    counts = ["fetched_records", "transformed_records", "stored_records", "skipped_records"]
    return out.select(
        "run_id", "provider", "dataset", "symbol",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts],
        F.lit(0).cast("long").alias("failed_records"),
        F.lit(False).alias("has_errors"),
    )


def ingest_responses(
    spark: SparkSession, responses: DataFrame, warehouse: str, now: datetime | None = None, load_id: str | None = None
) -> DataFrame:
    """Load landed responses into the warehouse at ``warehouse`` and return each run's counts.

    Rejected responses and undated records go to the quarantine with a reason.
    Stored points, changed assets and changed sources are appended under one
    load id and appear together. The run log has each run as RUNNING from the start, then as
    COMPLETED, or as FAILED with the error, which is raised. To retry a load that failed, pass
    the same ``load_id``: it then replaces what the first attempt had written."""
    triaged = _triaged(spark, responses)
    runs = _runs(feeds.kept_pages(triaged)).select("run_id", "provider", F.col("symbol").alias("asset_id"))
    runs = runs.withColumn("error", F.lit(None).cast("string"))
    return _logged_load(spark, triaged, runs, ["RUNNING"], warehouse, now, load_id)[0]


def run_ingestion_jobs(
    spark: SparkSession, responses: DataFrame, warehouse: str, now: datetime | None = None, load_id: str | None = None
) -> DataFrame:
    """Run every landed fetch as a job of its own, all in one load, and report how each ended.

    A job whose page is rejected is FAILED with the reason: it reads no later page, while its earlier
    pages stay loaded and all other jobs go on. The run log has each job as PENDING, RUNNING, and
    COMPLETED or FAILED. An error in writing fails all jobs and is raised; to retry, pass the same ``load_id``."""
    triaged = _triaged(spark, responses)
    jobs = feeds.fetch_outcomes(triaged)
    ended = _logged_load(spark, triaged, jobs, ["PENDING", "RUNNING"], warehouse, now, load_id)[1]
    return ended.select("run_id", "provider", "asset_id", "status", *COUNTERS, "error")


def _triaged(spark: SparkSession, responses: DataFrame) -> DataFrame:
    use_utc(spark)
    checkpoint_root(spark)
    return R.triage_responses(responses).checkpoint()


def _logged_load(
    spark: SparkSession, triaged: DataFrame, runs: DataFrame, states: list[str], warehouse: str, now: datetime | None,
    load_id: str | None,
) -> tuple[DataFrame, DataFrame]:
    """Load triaged responses while the run log follows ``runs`` (run_id, provider, asset_id, error) through ``states``.

    A run with an error fails on its own. Returns the counts of all runs with a kept page, and how ``runs`` ended."""
    now = now or datetime.now(timezone.utc)
    load_id = load_id or new_load_id("batch")
    done = now + timedelta(microseconds=1)
    first = last_seq(spark, warehouse, "run_log")
    runs = number_rows(runs, [], ["run_id"], name="_n").checkpoint()
    order = F.lit(first) + F.col("_n") * (len(states) + 1)  # each run's states follow each other

    def log_rows(rows: DataFrame, state: int, ended: datetime | None) -> DataFrame:
        begun = F.when(F.col("status") != "PENDING", F.lit(now)).cast("timestamp")
        return rows.select(
            "run_id", "provider", "asset_id", "status", F.lit(now).cast("timestamp").alias("requested_at"),
            begun.alias("started_at"), F.lit(ended).cast("timestamp").alias("completed_at"), *COUNTERS,
            F.concat(F.lit("Ingestion job "), F.lower("status")).alias("message"), "error",
            F.lit(ended or now).cast("timestamp").alias("system_date"), (order - len(states) + state).alias("seq"),
        )

    def in_state(status: str, error: str | None = None) -> DataFrame:
        plain = runs.drop("error").select("*", *[F.lit(None).cast("long").alias(c) for c in COUNTERS])
        return plain.withColumn("status", F.lit(status)).withColumn("error", F.lit(error).cast("string"))

    started = [log_rows(in_state(status), i, None) for i, status in enumerate(states)]
    append_load(reduce(DataFrame.unionByName, started), warehouse, "run_log", f"{load_id}-started")
    try:
        with one_load(spark, warehouse, load_id) as load:
            stats = _append_responses(load, triaged, now)
            failed = F.col("error").isNotNull()
            counts = [F.when(failed, int(c == "failed_records")).otherwise(F.col(c)).cast("long").alias(c) for c in COUNTERS]
            status = F.when(failed, "FAILED").otherwise("COMPLETED").alias("status")
            counted = runs.join(stats.select("run_id", *COUNTERS), "run_id", "left")
            ended = counted.select("run_id", "provider", "asset_id", "error", "_n", status, *counts).checkpoint()
            load.append(log_rows(ended, len(states), done), "run_log")
    except Exception as error:
        append_load(log_rows(in_state("FAILED", str(error)), len(states), done), warehouse, "run_log", f"{load_id}-ended")
        raise
    return stats, ended


def _append_responses(load: Load, triaged: DataFrame, now: datetime) -> DataFrame:
    """Append what triaged responses change, and return each run's counts."""
    spark, warehouse, load_id = load.spark, load.root, load.load_id
    points, assets, sources = (
        read_stored(spark, warehouse, name, without=load_id) for name in ("time_series_data", "assets", "data_sources")
    )
    plan = plan_points(triaged, points, now) | plan_entities(triaged, assets, sources, now)
    for name in ("point_decisions", "asset_decisions", "source_decisions"):  # each is used for the rows and the counts
        plan[name] = materialise(plan[name], name)
    seq = {name: last_seq(spark, warehouse, name) for name in ("time_series_data", "assets", "data_sources")}
    stats = run_stats(plan).checkpoint()

    write_side_output(triaged.filter(~F.col("accepted")).drop("accepted"), warehouse, "responses", load_id)
    write_side_output(plan["undated"], warehouse, "undated_records", load_id)
    new_points = changes.append_versions(plan["candidates"], plan["point_decisions"], seq["time_series_data"], load_id)
    load.append(new_points, "time_series_data")
    load.append(_stored_entities(plan["asset_candidates"], plan["asset_decisions"], seq["assets"], load_id), "assets")
    load.append(_stored_entities(plan["source_candidates"], plan["source_decisions"], seq["data_sources"], load_id), "data_sources")
    return stats


def _stored_entities(candidates: DataFrame, decisions: DataFrame, max_seq: int, load_id: str) -> DataFrame:
    stored = candidates.join(
        decisions.filter(F.col("decision") == "stored").select("run_id", "page_no"), on=["run_id", "page_no"],
        how="left_semi",
    )
    return stored.withColumn(
        "document_id", changes.storage_id(F.lit(load_id), F.col("run_id"), F.col("page_no"))
    ).withColumn("seq", F.lit(max_seq) + F.col("load_order"))


def apply_delete_requests(
    spark: SparkSession, requests: DataFrame, warehouse: str, now: datetime | None = None, load_id: str | None = None
) -> DataFrame:
    """Append one tombstone per valid deletion request; quarantine the rest. Returns the tombstones.

    To retry a load that failed, pass the same ``load_id``."""
    use_utc(spark)
    checkpoint_root(spark)
    now = now or datetime.now(timezone.utc)
    load_id = load_id or new_load_id("delete")
    ok, rejected = changes.tombstones(requests, now)
    numbered = number_rows(ok, [], ["request_id"], name="_n")
    max_seq = last_seq(spark, warehouse, "time_series_data")
    rows = numbered.select(
        "*",
        changes.storage_id(F.lit(load_id), F.col("request_id")).alias("document_id"),
        F.lit(now).cast("timestamp").alias("system_date"),
        (F.lit(max_seq) + F.col("_n")).alias("seq"),
    ).drop("_n").checkpoint()
    write_side_output(rejected, warehouse, "delete_requests", load_id)
    append_load(rows, warehouse, "time_series_data", load_id)
    return rows.select(*[c for c in ok.columns])


def copy_table(spark: SparkSession, source_root: str, table: str, warehouse: str, load_id: str = "base") -> None:
    """Copy a table into a warehouse as one load, keeping its stored load ids."""
    with one_load(spark, warehouse, load_id) as load:
        load.append(read_table(spark, source_root, table), table, keep_load_ids=True)
