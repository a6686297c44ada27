"""The main read: current points of each series in a half-open date range, paged newest first."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickvault.functions.fingerprint import batch_text
from tickvault.functions.text import instant_text
from tickvault.functions.values import utc_instant
from tickvault.operators.numbering import number_rows
from tickvault.operators.versions import SERIES_KEY, current_points, filter_series


def _in_range(ts: DataFrame, start: date | None, end: date | None) -> DataFrame:
    """Rows with start <= business_date < end."""
    if start is not None:
        ts = ts.filter(F.col("business_date") >= utc_instant(start))
    if end is not None:
        ts = ts.filter(F.col("business_date") < utc_instant(end))
    return ts


def _page(
    ts: DataFrame,
    asset: str | None,
    source: str | None,
    start: date | None,
    end: date | None,
    offset: int,
    limit: int,
) -> DataFrame:
    if offset < 0 or limit < 1:
        raise ValueError("offset must be >= 0 and limit >= 1")
    points = current_points(_in_range(filter_series(ts, asset, source), start, end))
    w = Window.partitionBy(*SERIES_KEY).orderBy(F.col("business_date").desc())
    # rank <= offset + limit becomes a window group limit, so a long series costs one page per task.
    ranked = points.withColumn("rank", F.row_number().over(w).cast("long"))
    return ranked.filter((F.col("rank") > offset) & (F.col("rank") <= offset + limit))


def series_range(
    ts: DataFrame,
    asset: str | None = None,
    source: str | None = None,
    start: date | None = None,
    end: date | None = None,
    offset: int = 0,
    limit: int = 20,
) -> DataFrame:
    """Ranks offset+1 .. offset+limit of each series' current points in [start, end), newest first.

    ``has_next`` is true on every row of a series whose page is full, even when no further row exists."""
    page = _page(ts, asset, source, start, end, offset, limit)
    size = F.count(F.lit(1)).over(Window.partitionBy(*SERIES_KEY))
    return page.select(
        *SERIES_KEY, "rank", "business_date", "system_date", "payload", (size == limit).alias("has_next")
    )


def payload_attributes(
    ts: DataFrame,
    asset: str | None = None,
    source: str | None = None,
    start: date | None = None,
    end: date | None = None,
    offset: int = 0,
    limit: int = 20,
    include: bool = True,
) -> DataFrame:
    """Per series, the sorted distinct payload keys of the rows on its returned page only."""
    page = _page(ts, asset, source, start, end, offset, limit)
    keys = page.select(*SERIES_KEY, F.explode_outer(F.map_keys("payload")).alias("k"))
    attrs = keys.groupBy(*SERIES_KEY).agg(F.array_sort(F.collect_set("k")).alias("attributes"))
    if not include:
        attrs = attrs.withColumn("attributes", F.lit(None).cast("array<string>"))
    return attrs


def export_series_ndjson(
    ts: DataFrame,
    asset: str,
    source: str,
    start: date | None = None,
    end: date | None = None,
    path: str | None = None,
    fetch_size: int = 100,
) -> DataFrame:
    """The whole current range of one series, newest first, written as JSON lines to ``path``.

    ``fetch_size`` is how many lines a reader pulls at a time; it never caps the export."""
    if fetch_size < 1:
        raise ValueError("fetch_size must be >= 1")
    points = current_points(_in_range(filter_series(ts, asset, source), start, end)).select(
        "business_date", "system_date", "payload"
    )
    numbered = number_rows(points, [], [F.col("business_date").desc()]).select(
        "position", "business_date", "system_date", "payload"
    )
    if path is not None:
        line = F.concat(
            F.lit('{"businessDate":"'),
            instant_text("business_date"),
            F.lit('","systemDate":"'),
            F.date_format("system_date", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"),
            F.lit('","payload":'),
            F.coalesce(batch_text("payload"), F.lit("null")),
            F.lit("}"),
        )
        numbered.orderBy("position").select(line.alias("value")).write.mode("errorifexists").text(path)
    return numbered


# Expected-result SQL (DuckDB) for the default page (no filters, offset 0, limit 20).
_CURRENT = """
SELECT * FROM (
  SELECT * FROM time_series_data
  QUALIFY row_number() OVER (PARTITION BY asset_id, data_source_id, business_date
                             ORDER BY system_date DESC, seq DESC, document_id DESC) = 1
) WHERE deleted IS DISTINCT FROM true
"""

_PAGE = f"""
SELECT *, row_number() OVER (PARTITION BY asset_id, data_source_id ORDER BY business_date DESC) AS rank
FROM ({_CURRENT})
QUALIFY rank <= 20
"""

SERIES_RANGE_SQL = f"""
SELECT asset_id, data_source_id, rank, business_date, system_date, payload,
       count(*) OVER (PARTITION BY asset_id, data_source_id) = 20 AS has_next
FROM ({_PAGE})
"""

PAYLOAD_ATTRIBUTES_SQL = f"""
SELECT asset_id, data_source_id,
       list_sort(list_distinct(flatten(list(coalesce(map_keys(payload), []))))) AS attributes
FROM ({_PAGE})
GROUP BY asset_id, data_source_id
"""
