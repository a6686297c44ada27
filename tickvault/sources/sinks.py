"""Writing to the warehouse.

A load (a batch ingestion, a deletion batch or one stream micro-batch) writes a folder of its own
for each table, ``{table}/load-{id}-{attempt}/``, and then makes them count together with one new
snapshot. ``load_id`` stays an ordinary column rather than a partition column, because
loads are many and small (one per micro-batch) and a partition per load would
scatter the table over tiny files. A load never touches another load's folder; one that runs
again takes the place of its first attempt, so a replay cannot store twice.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault import schemas
from tickvault.sources.snapshots import Part, Tables, change_tables, describe_part, ensure_snapshots, path_exists, replaced_by
from tickvault.sources.tables import read_parts, read_stored

#: Rows are sorted by these within each file, so that Parquet statistics let key lookups skip row groups.
SORT_KEYS = {"time_series_data": ["asset_id", "data_source_id", "business_date"]}


def write_part(spark: SparkSession, root: str, table: str, rows: DataFrame, name: str, **more: object) -> Part:
    """Write ``rows`` as a new part of ``table`` that no snapshot lists yet."""
    path = f"{table}/{name}-{uuid.uuid4().hex[:12]}"
    rows = rows.select(*schemas.TABLES[table].names)
    if table in SORT_KEYS:
        rows = rows.sortWithinPartitions(*SORT_KEYS[table])
    rows.write.parquet(f"{root.rstrip('/')}/{path}")
    part = describe_part(spark, root, path, **more)
    if "seq" in rows.columns:
        part["last_seq"] = read_parts(spark, root, table, [part]).agg(F.max("seq")).first()[0] or 0
    return part


class Load:
    """What one load writes; nobody reads it before :func:`one_load` ends."""

    def __init__(self, spark: SparkSession, root: str, load_id: str, stream: str | None = None) -> None:
        self.spark, self.root, self.load_id, self.stream = spark, root, load_id, stream
        self.added: dict[str, Part] = {}
        self.replaced: set[str] = set()

    def append(self, rows: DataFrame, table: str, keep_load_ids: bool = False) -> DataFrame:
        """Write ``rows`` for ``table``, under this load's id unless they keep their own; returns them as written."""
        if "load_id" in schemas.TABLES[table].names and not keep_load_ids:
            rows = rows.withColumn("load_id", F.lit(self.load_id))
        more = {"stream": self.stream} if self.stream else {}
        part = write_part(self.spark, self.root, table, rows, f"load-{self.load_id}", load=self.load_id, **more)
        self.added[table] = part
        return read_parts(self.spark, self.root, table, [part])

    def replace(self, rows: DataFrame, table: str) -> DataFrame:
        """Write ``rows`` as the whole new content of ``table``; returns them as written."""
        self.replaced.add(table)
        return self.append(rows, table)

    def applied(self, tables: Tables) -> Tables:
        """``tables`` with what this load wrote."""
        for table, part in self.added.items():
            kept = [] if table in self.replaced else [p for p in tables.get(table, []) if not replaced_by(p, self.load_id)]
            tables[table] = [*kept, part]
        return tables


@contextmanager
def one_load(spark: SparkSession, root: str, load_id: str, stream: str | None = None) -> Iterator[Load]:
    """A load whose tables all start to count when the block ends, or never if it raises.

    Running it again under the same id takes the place of what it appended before. ``stream`` names the
    stream that a micro-batch belongs to."""
    ensure_snapshots(spark, root)
    load = Load(spark, root, load_id, stream)
    yield load
    change_tables(spark, root, load.applied)


def append_load(rows: DataFrame, root: str, table: str, load_id: str) -> None:
    """Append ``rows`` to one table as load ``load_id``."""
    with one_load(rows.sparkSession, root, load_id) as load:
        load.append(rows, table)


def write_side_output(df: DataFrame, root: str, name: str, load_id: str) -> None:
    """Quarantine and side outputs: one folder per load under ``{root}/quarantine/{name}``."""
    df.write.mode("overwrite").parquet(os.path.join(root, "quarantine", name, f"load_id={load_id}"))


def read_side_output(spark: SparkSession, root: str, name: str, schema: str) -> DataFrame:
    """All loads of a side output with their ``load_id``; empty if there are none yet."""
    path = os.path.join(root, "quarantine", name)
    schema = f"{schema}, load_id string"
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def publish_results(
    df: DataFrame, root: str, table: str, job_name: str, computed_at: datetime, asset: str | None = None
) -> DataFrame:
    """Stamp ``computed_at`` and ``job_name`` and publish to result table ``table``.

    Without an asset the table is replaced. With an asset only that asset's rows are, and the other
    assets' rows are copied. Readers keep the old table until the new one is complete. Returns the new rows."""
    spark = df.sparkSession
    stamped = df.withColumn("computed_at", F.lit(computed_at).cast("timestamp")).withColumn("job_name", F.lit(job_name))
    with one_load(spark, root, f"{job_name}-{uuid.uuid4().hex[:12]}") as load:
        if asset is None:
            return load.replace(stamped, table)
        others = read_stored(spark, root, table).filter(~F.col("asset_id").eqNullSafe(F.lit(asset)))
        written = load.replace(others.unionByName(stamped.select(*others.columns)), table)
    return written.filter(F.col("asset_id") == asset)
