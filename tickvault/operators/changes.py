"""Change detection for a load, as set operations instead of a per-record loop.

A sequential loader compares each record with the latest version of its key,
where earlier records of the same load count as newer than anything stored.
The same decisions come from one window per key over "stored head, then this
load's candidates in load order": a candidate repeats its predecessor exactly
when the loop would have skipped it, because a skipped candidate equals the
head before it (so A, A, B, A stores A, B, A).

Only the stored history of keys that occur in the load is read: the stored
table is semi-joined with the load's keys, which adaptive execution broadcasts
when the load is small and shuffles otherwise.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickvault.functions.text import instant_text, trim_white
from tickvault.functions.values import is_live
from tickvault.operators.numbering import with_previous
from tickvault.operators.versions import newest_per
from tickvault.session import materialise

POINT_LOAD_KEY = ["asset_id", "data_source_id", "business_year", "business_date"]


def content_key(*columns: Column) -> Column:
    """A digest that is equal exactly for equal contents, so that comparing rows carries no wide columns."""
    return F.sha2(F.to_json(F.struct(*[c.alias(f"c{i}") for i, c in enumerate(columns)])), 256)


def _sorted_map(c: str) -> Column:
    return F.sort_array(F.map_entries(F.col(c)))


def prune_history(stored: DataFrame, candidates: DataFrame) -> DataFrame:
    """The stored rows that can be the head of a candidate's key, by the load's business dates.

    The bounds (two scalars) reach the Parquet scan, so row groups of other dates are skipped
    before the semi-join."""
    bounds = candidates.agg(F.min("business_date").alias("lo"), F.max("business_date").alias("hi")).first()
    if bounds["lo"] is None:
        return stored.limit(0)
    return stored.filter(F.col("business_date").between(F.lit(bounds["lo"]), F.lit(bounds["hi"])))


def changed_points(
    candidates: DataFrame, stored: DataFrame, key: list[str] = POINT_LOAD_KEY, compare_payloads: bool = True
) -> DataFrame:
    """Per candidate point: stored, or skipped when the latest version of its key (stored rows,
    tombstones included, then earlier candidates) has the same hash.

    With ``compare_payloads`` it is also skipped when that version has no hash but an equal payload."""
    content = content_key(_sorted_map("payload")) if compare_payloads else F.lit(None).cast("string")
    cands = materialise(
        candidates.select(
            *key, "payload_hash", content.alias("content"), F.lit(1).alias("_origin"),
            F.col("load_order").cast("long").alias("_order"), "run_id", "page_no", "row_no",
        ),
        "candidates",
    )
    history = prune_history(stored, cands).join(cands.select(*key).distinct(), on=key, how="left_semi")
    head = newest_per(history, key).select(
        *key, "payload_hash", content.alias("content"), F.lit(0).alias("_origin"), F.lit(0).cast("long").alias("_order"),
        F.lit(None).cast("string").alias("run_id"), F.lit(None).cast("int").alias("page_no"),
        F.lit(None).cast("int").alias("row_no"),
    )
    ordered = with_previous(head.unionByName(cands), key, ["_origin", "_order"], ["payload_hash", "content"])
    repeat = F.col("has_prev") & F.col("prev_payload_hash").eqNullSafe(F.col("payload_hash"))
    if compare_payloads:
        repeat |= F.col("has_prev") & F.col("prev_payload_hash").isNull() & F.col("prev_content").eqNullSafe(F.col("content"))
    decided = ordered.filter(F.col("_origin") == 1).withColumn(
        "decision", F.when(repeat, F.lit("skipped")).otherwise(F.lit("stored"))
    )
    return decided.select("run_id", "page_no", "row_no", "decision")


def _entity_decisions(candidates: DataFrame, stored: DataFrame, compare: list[Column]) -> DataFrame:
    """Per candidate: stored, or skipped when its content equals that of the version before it."""
    ids = candidates.select("id").distinct()
    live = stored.join(ids, on="id", how="left_semi").filter(is_live())
    head = newest_per(live, ["id"], [F.col("system_date").desc_nulls_last(), F.col("seq").desc_nulls_last()])
    content = content_key(*compare).alias("content")
    head = head.select(
        "id", content, F.lit(0).alias("_origin"), F.lit(0).cast("long").alias("_order"),
        F.lit(None).cast("string").alias("run_id"), F.lit(None).cast("int").alias("page_no"),
    )
    cands = candidates.select(
        "id", content, F.lit(1).alias("_origin"), F.col("load_order").cast("long").alias("_order"), "run_id", "page_no"
    )
    ordered = with_previous(head.unionByName(cands), ["id"], ["_origin", "_order"], ["content"])
    repeat = F.col("has_prev") & F.col("prev_content").eqNullSafe(F.col("content"))
    decision = F.when(repeat, F.lit("skipped")).otherwise(F.lit("stored")).alias("decision")
    return ordered.filter(F.col("_origin") == 1).select("run_id", "page_no", decision)


def changed_assets(candidates: DataFrame, stored: DataFrame) -> DataFrame:
    """Per asset candidate: stored when new or when name, description, symbol, type or attributes
    differ from the latest live version (stored, or stored earlier in this load)."""
    compare = [F.col(c) for c in ("name", "description", "symbol", "asset_type")] + [_sorted_map("attributes")]
    return _entity_decisions(candidates, stored, compare)


def changed_sources(candidates: DataFrame, stored: DataFrame) -> DataFrame:
    """Per data-source candidate: stored when new or when name, description, provider, dataset,
    request context or attribute set differ from the latest live version."""
    compare = [F.col(c) for c in ("name", "description", "provider", "dataset")]
    compare += [_sorted_map("request_context"), F.array_sort(F.array_distinct(F.col("attributes")))]
    return _entity_decisions(candidates, stored, compare)


def storage_id(*parts: Column) -> Column:
    """A new 24-hex-digit storage id derived from the load and the row, so retries repeat it."""
    return F.substring(F.sha2(F.concat_ws("|", *[p.cast("string") for p in parts]), 256), 1, 24)


def append_versions(candidates: DataFrame, decisions: DataFrame, max_seq: int, load_id: str) -> DataFrame:
    """The candidates judged stored, with fresh storage ids and seq values above every stored seq."""
    stored = candidates.join(
        decisions.filter(F.col("decision") == "stored").select("run_id", "page_no", "row_no"),
        on=["run_id", "page_no", "row_no"],
        how="left_semi",
    )
    return stored.withColumn("document_id", storage_id(F.lit(load_id), F.col("run_id"), F.col("page_no"), F.col("row_no"))).withColumn(
        "seq", F.lit(max_seq) + F.col("load_order")
    )


def blank(c: str) -> Column:
    """Null, empty or only white space."""
    return F.col(c).isNull() | (trim_white(c) == "")


def tombstones(requests: DataFrame, now: datetime | None = None) -> tuple[DataFrame, DataFrame]:
    """(one tombstone per valid deletion request, rejected requests with a reason).

    A request with a null or blank asset or source id is rejected; every other
    request gives a tombstone, whether or not the key exists or is already deleted."""
    bad = blank("asset_id") | blank("data_source_id")
    t = instant_text("business_date")
    ok = requests.filter(~bad).select(
        "request_id",
        F.concat_ws("-", F.col("asset_id"), F.col("data_source_id"), t, F.lit("deleted")).alias("id"),
        "asset_id",
        "data_source_id",
        "business_date",
        F.year("business_date").alias("business_year"),
        F.lit(True).alias("deleted"),
        F.create_map().cast("map<string,string>").alias("payload"),
        F.lit(None).cast("string").alias("payload_hash"),
        F.lit(None).cast("string").alias("provider"),
        F.lit(None).cast("string").alias("dataset"),
        F.lit(None).cast("string").alias("ingestion_run_id"),
        F.concat_ws("/", F.col("asset_id"), F.col("data_source_id"), t, F.lit("DELETE")).alias("source_record_key"),
        F.create_map(F.lit("operation"), F.lit("delete-marker")).alias("request_context"),
    )
    rejected = requests.filter(bad).withColumn(
        "reason", F.when(blank("asset_id"), F.lit("missing_asset_id")).otherwise(F.lit("missing_data_source_id"))
    )
    return ok, rejected


# Expected-result SQL (DuckDB) for the tombstones of the deletion requests.
_DUCK_T = (
    "replace(strftime(business_date, '%Y-%m-%dT%H:%M:%S') || '.' || strftime(business_date, '%g') || 'Z', '.000Z', 'Z')"
)

TOMBSTONES_SQL = f"""
SELECT request_id, asset_id || '-' || data_source_id || '-' || {_DUCK_T} || '-deleted' AS id, asset_id,
       data_source_id, business_date, CAST(year(business_date) AS INTEGER) AS business_year, true AS deleted,
       CAST(MAP() AS MAP(VARCHAR, VARCHAR)) AS payload, CAST(NULL AS VARCHAR) AS payload_hash,
       CAST(NULL AS VARCHAR) AS provider, CAST(NULL AS VARCHAR) AS dataset, CAST(NULL AS VARCHAR) AS ingestion_run_id,
       asset_id || '/' || data_source_id || '/' || {_DUCK_T} || '/DELETE' AS source_record_key,
       MAP {{'operation': 'delete-marker'}} AS request_context
FROM delete_requests
WHERE asset_id IS NOT NULL AND trim(asset_id) <> '' AND data_source_id IS NOT NULL AND trim(data_source_id) <> ''
"""
