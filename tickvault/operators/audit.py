"""Current points whose prices can't be right, found before charts, summaries and models use them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickvault.functions.values import duckdb_first_number, duckdb_number, payload_number
from tickvault.operators.analytics import PRICE_KEYS
from tickvault.operators.numbering import median_per_group, with_previous
from tickvault.operators.versions import CURRENT_POINTS_SQL, POINT_KEY, SERIES_KEY, current_points
from tickvault.session import materialise

PRICES = ["open", "high", "low", "close", "last", "mid", "bid", "ask"]
#: Prices that must lie between the low and the high.
INSIDE = ["open", "close", "last"]


def _any(conditions: list[Column]) -> Column:
    """True if one of the conditions holds; those on a missing value do not."""
    return reduce(Column.__or__, [F.coalesce(c, F.lit(False)) for c in conditions])


def _own_issues() -> Column:
    """The issues that a point shows by itself, from its ``payload`` and the ``value`` read for each key."""
    value = {k: F.col(f"value.{k}") for k in [*PRICES, "volume"]}
    issues = {
        "no_payload": [F.col("payload").isNull(), F.size("payload") == 0],
        "unreadable": [F.col("payload")[k].isNotNull() & v.isNull() for k, v in value.items()],
        "not_positive": [value[k] <= 0 for k in PRICES],
        "negative_volume": [value["volume"] < 0],
        "high_below_low": [value["high"] < value["low"]],
        "outside_range": [c for k in INSIDE for c in (value[k] > value["high"], value[k] < value["low"])],
        "crossed_quote": [value["bid"] > value["ask"]],
    }
    return F.array_compact(F.array(*[F.when(_any(found), F.lit(issue)) for issue, found in issues.items()]))


def audit_prices(ts: DataFrame, factor: float = 5.0) -> DataFrame:
    """One row for each current point and issue.

    A point ``jump``s if its price moved from the one before it by more than ``factor`` times the median move of its
    series. Points without a price are passed over for this, and so is a move from a price of 0. A series is spread
    over tasks by date, and its moves by size, so one that holds a large part of all points is no single task."""
    read = current_points(ts).select(
        *POINT_KEY, "document_id", "payload", F.struct(*[payload_number(k).alias(k) for k in [*PRICES, "volume"]]).alias("value")
    )
    price = F.coalesce(*[F.col(f"value.{k}") for k in PRICE_KEYS])
    checked = materialise(read.select(*POINT_KEY, "document_id", _own_issues().alias("issues"), price.alias("price")), "prices")
    own = checked.select(*POINT_KEY, F.explode("issues").alias("issue"), "document_id")

    priced = checked.filter("price IS NOT NULL").drop("issues")
    moves = materialise(
        with_previous(priced, SERIES_KEY, ["business_date", "document_id"], ["price"])
        .filter("has_prev AND prev_price != 0")
        .select(*POINT_KEY, "document_id", F.abs(F.col("price") / F.col("prev_price") - 1).alias("move")),
        "moves",
    )
    usual = median_per_group(moves, SERIES_KEY, "move", "document_id").toDF(*[f"of_{c}" for c in SERIES_KEY], "usual")
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in SERIES_KEY])
    jumps = moves.join(usual, same).filter(F.col("move") > factor * F.col("usual"))
    return own.unionByName(jumps.select(*POINT_KEY, F.lit("jump").alias("issue"), "document_id"))


# Expected-result SQL (DuckDB) for the audit.
_NUMBERS = ", ".join(f"""{duckdb_number(f"payload['{k}']")} AS "{k}_" """ for k in [*PRICES, "volume"])
_UNREADABLE = " OR ".join(f"""(payload['{k}'] IS NOT NULL AND "{k}_" IS NULL)""" for k in [*PRICES, "volume"])

AUDIT_PRICES_SQL = f"""
WITH points AS (SELECT *, {_NUMBERS}, {duckdb_first_number(PRICE_KEYS)} AS price FROM ({CURRENT_POINTS_SQL})),
moves AS (
  SELECT *, abs(price / nullif(lag(price) OVER (PARTITION BY asset_id, data_source_id ORDER BY business_date), 0) - 1) AS move
  FROM points WHERE price IS NOT NULL
), found AS (
  SELECT *, 'no_payload' AS issue FROM points WHERE payload IS NULL OR cardinality(payload) = 0
  UNION ALL SELECT *, 'unreadable' FROM points WHERE {_UNREADABLE}
  UNION ALL SELECT *, 'not_positive' FROM points WHERE least(open_, high_, low_, close_, last_, mid_, bid_, ask_) <= 0
  UNION ALL SELECT *, 'negative_volume' FROM points WHERE volume_ < 0
  UNION ALL SELECT *, 'high_below_low' FROM points WHERE high_ < low_
  UNION ALL SELECT *, 'outside_range' FROM points WHERE greatest(open_, close_, last_) > high_ OR least(open_, close_, last_) < low_
  UNION ALL SELECT *, 'crossed_quote' FROM points WHERE bid_ > ask_
  UNION ALL SELECT * EXCLUDE (move, usual), 'jump'
  FROM (SELECT *, median(move) OVER (PARTITION BY asset_id, data_source_id) AS usual FROM moves) WHERE move > 5 * usual
)
SELECT asset_id, data_source_id, business_date, issue, document_id FROM found
"""
