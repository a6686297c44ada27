"""Reading typed values out of payload maps.

Payload values are stored as JSON literals (``20.0``, ``1000``, ``true``,
``"text"`` with its quotes) or SQL NULL for a key that is present with a null
value. These helpers read them with built-in expressions only, so they stay
inside whole-stage code generation.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# A whole number: optional sign and digits.
WHOLE_PATTERN = r"^[+-]?[0-9]+$"


def as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def unquote(c: Column | str) -> Column:
    """The literal with one pair of surrounding double quotes removed, if it has them."""
    return F.regexp_replace(as_column(c), r'^"(.*)"$', "$1")


def literal_number(c: Column | str) -> Column:
    """A payload literal read as a double when it is a decimal number, else null."""
    text = unquote(c)
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def payload_number(key: str, payload: str = "payload") -> Column:
    """The payload value under ``key`` read as a double; absent, SQL NULL or non-numeric give null."""
    return literal_number(F.col(payload).getItem(key))


def first_number(keys: list[str], payload: str = "payload") -> Column:
    """The first of ``keys`` whose payload value reads as a number."""
    return F.coalesce(*[payload_number(k, payload) for k in keys])


def is_live(deleted: str = "deleted") -> Column:
    """True for a live version: ``deleted`` is false or null."""
    return ~F.col(deleted).eqNullSafe(F.lit(True))


def finite_or_null(c: Column | str) -> Column:
    """The value when it is a finite double; NaN and infinities become null."""
    c = as_column(c)
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def is_finite(c: Column | str) -> Column:
    c = as_column(c)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def first_non_empty(*cols: Column) -> Column:
    """The first value that is neither null nor the empty string (white space counts as a value)."""
    return F.coalesce(*[F.nullif(c, F.lit("")) for c in cols])


def duckdb_number(literal_sql: str) -> str:
    """DuckDB SQL reading a payload literal as a double by the same rule as ``literal_number``."""
    text = f"regexp_replace({literal_sql}, '^\"(.*)\"$', '\\1')"
    return (
        f"CASE WHEN regexp_matches({text}, '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$') "
        f"THEN CAST({text} AS DOUBLE) END"
    )


def duckdb_first_number(keys: list[str], payload: str = "payload") -> str:
    return "coalesce(" + ", ".join(duckdb_number(f"{payload}['{k}']") for k in keys) + ")"


def utc_instant(value: date) -> Column:
    """A date argument as an instant: a date, or a time without a zone, is read in UTC."""
    if not isinstance(value, datetime):
        value = datetime(value.year, value.month, value.day)
    return F.lit(value if value.tzinfo else value.replace(tzinfo=timezone.utc))
