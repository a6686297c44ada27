"""Payload fingerprints: lower-case hex SHA-256 of a payload's text form.

Two text forms exist. Batch loads hash compact JSON with keys sorted by code
point and stored literals as values (SQL NULL prints ``null``), so key order does
not matter but ``10`` and ``10.0`` differ. The stream hashes ``{key=value, ...}``
in the payload's stored key order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickvault.functions.values import as_column


def _json_key(key: Column) -> Column:
    """``key`` as a JSON string; only keys with characters to escape go through the JSON writer."""
    written = F.to_json(F.array(key))
    escaped = written.substr(F.lit(2), F.length(written) - 2)
    return F.when(key.rlike(r'[\x00-\x1F"\\]'), escaped).otherwise(F.concat(F.lit('"'), key, F.lit('"')))


def batch_text(payload: Column | str) -> Column:
    """``{"k1":v1,"k2":v2}`` with keys in code-point order and values as stored literals."""
    entries = F.array_sort(F.map_entries(as_column(payload)))
    parts = F.transform(
        entries,
        lambda e: F.concat(_json_key(e["key"]), F.lit(":"), F.coalesce(e["value"], F.lit("null"))),
    )
    return F.concat(F.lit("{"), F.array_join(parts, ","), F.lit("}"))


def stream_text(payload: Column | str) -> Column:
    """``{k1=v1, k2=v2}`` in the payload's stored key order."""
    parts = F.transform(
        F.map_entries(as_column(payload)),
        lambda e: F.concat(e["key"], F.lit("="), F.coalesce(e["value"], F.lit("null"))),
    )
    return F.concat(F.lit("{"), F.array_join(parts, ", "), F.lit("}"))


def batch_fingerprint(payload: Column | str) -> Column:
    return F.sha2(batch_text(payload), 256)


def stream_fingerprint(payload: Column | str) -> Column:
    return F.sha2(stream_text(payload), 256)
