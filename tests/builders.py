"""Small hand-built tables for tests. Every value here is made up for the tests."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from tickvault import schemas


def ts(y, m, d, hh=0, mm=0, ss=0, us=0) -> datetime:
    return datetime(y, m, d, hh, mm, ss, us, tzinfo=timezone.utc)


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    schema = schemas.TABLES[name]
    names = [f.name for f in schema.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


_counter = [0]


def point(asset, source, day, system, payload, deleted=False, seq=None, doc=None, hash_=None, **extra) -> dict:
    _counter[0] += 1
    n = _counter[0]
    return {
        "document_id": doc or f"doc{n:06d}",
        "id": f"{asset}-{day.isoformat()}",
        "asset_id": asset,
        "data_source_id": source,
        "business_date": day,
        "system_date": system,
        "payload": payload,
        "deleted": deleted,
        "business_year": day.year if day else None,
        "payload_hash": hash_,
        "seq": seq if seq is not None else n,
        "load_id": "test",
        **extra,
    }
