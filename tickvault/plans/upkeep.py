"""Upkeep of a warehouse: a table of every point's latest version, fewer and larger files, and undoing bad loads.

The table of latest versions is cut into buckets by series and month, so that a load finds the
latest versions of its own points without reading the history, and a refresh rewrites only the
buckets with new versions. A bucket holds one version for each point key, tombstones included.

All jobs write new files first and then switch to them in one step. One that breaks off changes
nothing and can simply be run again.
"""

from __future__ import annotations

import math
import uuid
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault import schemas
from tickvault.functions.values import is_live, utc_instant
from tickvault.operators.changes import storage_id
from tickvault.operators.numbering import number_rows
from tickvault.operators.versions import POINT_KEY, newest_per
from tickvault.session import materialise, use_utc
from tickvault.sources.sinks import SORT_KEYS, one_load, write_part
from tickvault.sources.snapshots import Part, Tables, change_tables, describe_part, ensure_snapshots, read_snapshot, replaced_by, settled
from tickvault.sources.tables import last_seq, read_parts, read_stored

POINTS, LATEST = "time_series_data", "latest_points"

#: The size that files and buckets should have.
TARGET_BYTES = 256 * 2**20

#: Loads whose points may be missing from the table of latest versions before a stream refreshes it.
FRESH_LOADS = 20


def _bucket(buckets: int) -> Column:
    """The bucket of a point: a hot series is spread over its months, and a load of new points touches few buckets."""
    month = F.date_trunc("month", "business_date")
    return F.pmod(F.xxhash64("asset_id", "data_source_id", month), F.lit(buckets)).cast("int")


def _fresh(tables: Tables) -> list[Part]:
    """The parts whose versions are not in the table of latest versions yet."""
    return [part for part in tables.get(POINTS, []) if not part.get("merged")]


def _require(tables: Tables, table: str, parts: list[Part]) -> None:
    if not {part["path"] for part in parts} <= {part["path"] for part in tables.get(table, [])}:
        raise RuntimeError(f"another job has changed the files of {table}; run this one again")


def latest_and_new_versions(spark: SparkSession, warehouse: str, candidates: DataFrame, load_id: str) -> DataFrame:
    """Versions among which the latest one of each candidate's key is: all that a load has to compare with.

    Read are the candidates' buckets, and what was loaded since the last refresh; without a table of latest
    versions, the whole history. Left out is what an earlier attempt of ``load_id`` appended."""
    tables = read_snapshot(spark, warehouse)[1] or {}
    columns = schemas.LATEST_POINTS.names
    latest = tables.get(LATEST)
    if not latest:
        return read_stored(spark, warehouse, POINTS, without=load_id).select(*columns)
    touched = {row[0] for row in candidates.select(_bucket(latest[0]["buckets"])).distinct().collect()}
    new = [part for part in _fresh(tables) if not replaced_by(part, load_id)]
    known = read_parts(spark, warehouse, LATEST, [part for part in latest if part["bucket"] in touched])
    return known.unionByName(read_parts(spark, warehouse, POINTS, new).select(*columns))


def refresh_current_table(spark: SparkSession, warehouse: str) -> DataFrame:
    """Bring the table of latest versions up to date and return what changed in :func:`read_current`.

    One row for each point key whose current row changed: ``inserted``, ``updated`` (another document_id) or
    ``removed`` (with nulls for the new row). The last batch of a stream waits for the next refresh if it
    could still be replayed; what a refresh has taken in, a later one does not read again."""
    use_utc(spark)
    ensure_snapshots(spark, warehouse)
    tables = read_snapshot(spark, warehouse)[1]
    latest = tables.get(LATEST, [])
    taken = [part for part in settled(tables.get(POINTS, [])) if not part.get("merged")]
    buckets = latest[0]["buckets"] if latest else math.ceil(sum(part["bytes"] for part in taken) / TARGET_BYTES) or 1
    columns = schemas.LATEST_POINTS.names
    new = newest_per(read_parts(spark, warehouse, POINTS, taken).select(*columns), POINT_KEY)
    new = materialise(new.withColumn("bucket", _bucket(buckets)), "new-versions")
    touched = sorted(row["bucket"] for row in new.select("bucket").distinct().collect())
    old_parts = [part for part in latest if part["bucket"] in touched]
    before = read_parts(spark, warehouse, LATEST, old_parts)

    path = f"{LATEST}/refresh-{uuid.uuid4().hex[:12]}"
    merged = new  # of each point key one version already
    if old_parts:
        merged = newest_per(before.unionByName(new.select(*columns)), POINT_KEY).withColumn("bucket", _bucket(buckets))
    merged.repartition("bucket").sortWithinPartitions("bucket", *POINT_KEY).write.partitionBy("bucket").parquet(
        f"{warehouse.rstrip('/')}/{path}"
    )
    new_parts = [describe_part(spark, warehouse, f"{path}/bucket={b}", bucket=b, buckets=buckets) for b in touched]

    def switch(tables: Tables) -> Tables:
        _require(tables, LATEST, old_parts)
        old, done = {part["path"] for part in old_parts}, {part["path"] for part in taken}
        kept = [part for part in tables.get(LATEST, []) if part["path"] not in old]
        if {part["bucket"] for part in kept} & set(touched):
            raise RuntimeError("another refresh has ended first; run this one again")
        tables[LATEST] = kept + new_parts
        tables[POINTS] = [part | {"merged": True} if part["path"] in done else part for part in tables.get(POINTS, [])]
        return tables

    change_tables(spark, warehouse, switch)
    return _changes(before, read_parts(spark, warehouse, LATEST, new_parts))


def _changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """The point keys whose live row differs between two tables of latest versions."""
    old = before.filter(is_live()).select(*[F.col(c).alias(f"old_{c}") for c in (*POINT_KEY, "document_id")])
    new = after.filter(is_live()).select(*POINT_KEY, "document_id", "system_date", "payload", "payload_hash")
    same_key = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"old_{c}")) for c in POINT_KEY])
    both = new.join(old, same_key, "full").filter(~F.col("document_id").eqNullSafe(F.col("old_document_id")))
    removed = F.col("document_id").isNull()
    change = F.when(removed, "removed").when(F.col("old_document_id").isNull(), "inserted").otherwise("updated")
    keys = [F.when(removed, F.col(f"old_{c}")).otherwise(F.col(c)).alias(c) for c in POINT_KEY]
    return both.select(*keys, change.alias("change"), "document_id", "system_date", "payload", "payload_hash")


def read_current(spark: SparkSession, warehouse: str) -> DataFrame:
    """The published table of current points, one row for each key, as of the last refresh."""
    return read_stored(spark, warehouse, LATEST).filter(is_live()).drop("deleted", "seq")


def refresh_if_due(spark: SparkSession, warehouse: str) -> None:
    """Refresh the table of latest versions if there is none or more than ``FRESH_LOADS`` loads are not in it."""
    tables = read_snapshot(spark, warehouse)[1] or {}
    if not tables.get(LATEST) or len(_fresh(tables)) > FRESH_LOADS:
        refresh_current_table(spark, warehouse)


def _compact(spark: SparkSession, warehouse: str, table: str, parts: list[Part], target_bytes: int) -> None:
    """Write the rows of ``parts`` into as few files of about ``target_bytes`` as hold them, if that is fewer."""
    count = max(1, math.ceil(sum(part["bytes"] for part in parts) / target_bytes))
    if count >= sum(part["files"] for part in parts):
        return
    rows = read_parts(spark, warehouse, table, parts)
    rows = rows.repartitionByRange(count, *SORT_KEYS.get(table, ["id"])) if count > 1 else rows.coalesce(1)
    whole = write_part(spark, warehouse, table, rows, "compacted", merged=bool(parts[0].get("merged")))

    def switch(tables: Tables) -> Tables:
        _require(tables, table, parts)
        old = {part["path"] for part in parts}
        tables[table] = [*(part for part in tables[table] if part["path"] not in old), whole]
        return tables

    change_tables(spark, warehouse, switch)


def compact_warehouse(spark: SparkSession, warehouse: str, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Merge the small files of the stored tables into larger ones, and report what each table holds.

    Rows stay as they are, copies and load ids included. Only files much smaller than ``target_bytes`` are
    rewritten, so the cost follows what was loaded since the last run. The last batch of each stream waits for the
    next run, as it may be replayed. Replaced files stay on disk for readers that began earlier."""
    use_utc(spark)
    ensure_snapshots(spark, warehouse)
    stored = (POINTS, "assets", "data_sources")
    before = read_snapshot(spark, warehouse)[1]
    for table in stored:
        small = [part for part in settled(before.get(table, [])) if part["bytes"] < part["files"] * target_bytes / 4]
        for merged in (True, False):  # apart, so that a refresh never has to read old versions again
            parts = [part for part in small if bool(part.get("merged")) is merged]
            if parts:
                _compact(spark, warehouse, table, parts, target_bytes)
    after = read_snapshot(spark, warehouse)[1]

    def report(table: str) -> DataFrame:
        files = [F.lit(sum(part["files"] for part in tables.get(table, []))).cast("long") for tables in (before, after)]
        return read_stored(spark, warehouse, table).agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct("document_id").alias("document_count"),
            F.max("system_date").alias("last_system_date"),
        ).select(F.lit(table).alias("table_name"), "*", files[0].alias("files_before"), files[1].alias("files_after"))

    return reduce(DataFrame.unionByName, map(report, stored))


def undo_loads(
    spark: SparkSession, warehouse: str, stored_from: datetime, stored_to: datetime, now: datetime | None = None
) -> DataFrame:
    """Give the points that were last stored from ``stored_from`` to before ``stored_to`` their earlier value back.

    No version is removed: each point whose value changes gets a new version with the latest payload from before
    that time (``restored``), or a tombstone if it was deleted or missing then (``deleted``). Points stored again
    later keep their value. Returns the new versions; a second run appends none."""
    use_utc(spark)
    now = now or datetime.now(timezone.utc)
    versions = read_stored(spark, warehouse, POINTS)
    stored = F.col("system_date")
    undone = newest_per(versions, POINT_KEY).filter((stored >= utc_instant(stored_from)) & (stored < utc_instant(stored_to)))
    before = newest_per(versions.filter(stored < utc_instant(stored_from)), POINT_KEY).filter(is_live())
    before = before.select(*[F.col(c).alias(f"old_{c}") for c in before.columns])
    same_key = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"old_{c}")) for c in POINT_KEY])
    restored = F.col("old_document_id").isNotNull()
    payloads = [F.array_sort(F.map_entries(c)) for c in ("payload", "old_payload")]
    unchanged = F.when(restored, is_live() & payloads[0].eqNullSafe(payloads[1])).otherwise(~is_live())
    changed = undone.join(before, same_key, "left").filter(~unchanged)
    kept = {c: F.when(restored, F.col(f"old_{c}")) for c in ("provider", "dataset", "payload_hash", "ingestion_run_id")}
    load_id = f"undo-{uuid.uuid4().hex}"
    rows = changed.select(
        *POINT_KEY, "business_year", "id", "source_record_key", *[column.alias(c) for c, column in kept.items()],
        F.when(restored, F.col("old_payload")).otherwise(F.create_map().cast("map<string,string>")).alias("payload"),
        (~restored).alias("deleted"),
        F.lit(now).cast("timestamp").alias("system_date"),
        F.create_map(F.lit("operation"), F.lit("undo-load")).alias("request_context"),
        storage_id(F.lit(load_id), F.col("document_id")).alias("document_id"),
    )
    numbered = number_rows(rows, [], ["document_id"], name="_n")
    numbered = numbered.withColumn("seq", F.lit(last_seq(spark, warehouse, POINTS)) + F.col("_n"))
    with one_load(spark, warehouse, load_id) as load:
        written = load.append(numbered, POINTS)
    action = F.when(F.col("deleted"), "deleted").otherwise("restored")
    return written.select(*POINT_KEY, action.alias("action"), "payload", "payload_hash")
