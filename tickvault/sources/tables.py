"""Readers of warehouse tables and landed inputs.

The warehouse's newest snapshot says which folders make up a table. A folder without snapshots,
such as landed inputs, holds a table as ``{name}.parquet`` (one file), ``{name}/`` (a folder), or
both. All are read with the declared schema, so Parquet column pruning and filter pushdown apply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault import schemas
from tickvault.session import use_utc
from tickvault.sources.snapshots import Part, path_exists, read_snapshot, replaced_by


def read_parts(spark: SparkSession, root: str, name: str, parts: list[Part]) -> DataFrame:
    """The rows of table ``name`` in some of its parts; none gives an empty table."""
    use_utc(spark)
    if not parts:
        return spark.createDataFrame([], schemas.TABLES[name])
    paths = [f"{root.rstrip('/')}/{part['path']}" for part in parts]
    return spark.read.schema(schemas.TABLES[name]).option("recursiveFileLookup", "true").parquet(*paths)


def _parts(spark: SparkSession, root: str, name: str, without: str | None = None) -> list[Part]:
    _, tables = read_snapshot(spark, root)
    if tables is None:
        return [{"path": path} for path in (f"{name}.parquet", name) if path_exists(spark, f"{root.rstrip('/')}/{path}")]
    return [part for part in tables.get(name, []) if not replaced_by(part, without)]


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table with its declared schema; extra stored columns are ignored.

    What a load appends counts once all of its tables are written. A table that does not exist raises an error,
    unless the folder is a warehouse: there, a table that no load has written yet is empty."""
    parts = _parts(spark, root, name)
    if not parts and read_snapshot(spark, root)[1] is None:
        parts = [{"path": f"{name}.parquet"}]
    return read_parts(spark, root, name, parts)


def read_stored(spark: SparkSession, root: str, name: str, without: str | None = None) -> DataFrame:
    """Read a warehouse table; one that no load has written yet is empty.

    ``without`` leaves out what an earlier attempt of that load appended and a new one will replace."""
    return read_parts(spark, root, name, _parts(spark, root, name, without))


def last_seq(spark: SparkSession, root: str, name: str) -> int:
    """The greatest seq of a warehouse table, 0 if it has none.

    Loads note theirs, so only parts that no load has written are read."""
    parts = _parts(spark, root, name)
    unknown = [part for part in parts if "last_seq" not in part]
    found = read_parts(spark, root, name, unknown).agg(F.max("seq")).first()[0] if unknown else 0
    return max([found or 0, *(part["last_seq"] for part in parts if "last_seq" in part)])


def scan_time_series(spark: SparkSession, root: str) -> DataFrame:
    """Every stored point version, exactly as stored: nothing resolved or deduplicated."""
    return read_table(spark, root, "time_series_data").select(
        "document_id",
        "id",
        "asset_id",
        "data_source_id",
        "business_date",
        "system_date",
        "payload",
        "deleted",
        "business_year",
        "payload_hash",
        "seq",
    )
