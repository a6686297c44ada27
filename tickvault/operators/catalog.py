"""Asset and data-source catalogs over their append-only version tables.

Two resolution orders exist on purpose. A listing takes each id's latest
version and then drops it if deleted, so a deleted id disappears. A lookup by id
drops deleted versions first and then takes the latest, so it returns the older
live version of a deleted id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickvault.functions.text import display_asset_class, last_segment, requested_symbol
from tickvault.functions.values import first_non_empty, is_live
from tickvault.operators.numbering import number_rows
from tickvault.operators.versions import drop_copies, newest_first, newest_per

ASSET_COLUMNS = ["id", "document_id", "name", "description", "symbol", "asset_type", "system_date", "attributes"]
SOURCE_COLUMNS = [
    "id", "document_id", "name", "description", "provider", "dataset", "request_context", "attributes", "system_date",
]


def _columns(table: DataFrame) -> list[str]:
    return ASSET_COLUMNS if "asset_type" in table.columns else SOURCE_COLUMNS


def latest_live_entities(table: DataFrame, entity_id: str | None = None) -> DataFrame:
    """Per id, the newest version that is not deleted (deleted versions are dropped first)."""
    if entity_id is not None:
        table = table.filter(F.col("id") == entity_id)
    return newest_per(table.filter(is_live()), ["id"]).select(*_columns(table))


def current_catalog(table: DataFrame) -> DataFrame:
    """The listed ids: each id whose newest version is live, with that version's values."""
    return newest_per(table, ["id"]).filter(is_live()).select(*_columns(table))


def count_catalog(assets: DataFrame, sources: DataFrame) -> DataFrame:
    """Number of listed assets and listed data sources; 0 when none."""
    a = current_catalog(assets).agg(F.count(F.lit(1)).alias("id_count")).select(F.lit("assets").alias("catalog"), "id_count")
    s = current_catalog(sources).agg(F.count(F.lit(1)).alias("id_count")).select(
        F.lit("data_sources").alias("catalog"), "id_count"
    )
    return a.unionByName(s)


def list_catalog_ids(table: DataFrame, offset: int = 0, limit: int = 20) -> DataFrame:
    """One page of listed ids in ascending code-point order, with the total and whether more follow."""
    if offset < 0 or limit < 1:
        raise ValueError("offset must be >= 0 and limit >= 1")
    ids = current_catalog(table).select("id")
    total = ids.agg(F.count(F.lit(1)).alias("total"))
    page = number_rows(ids, [], ["id"])
    page = page.filter((F.col("position") > offset) & (F.col("position") <= offset + limit))
    return (
        page.join(F.broadcast(total), how="inner", on=F.lit(True))
        .select(
            "position",
            "id",
            "total",
            (F.lit(offset + limit) < F.col("total")).alias("has_next"),
        )
    )


def entity_history(table: DataFrame, entity_id: str | None = None) -> DataFrame:
    """The live versions of each id, newest first."""
    if entity_id is not None:
        table = table.filter(F.col("id") == entity_id)
    rows = drop_copies(table.filter(is_live()).select("id", "document_id", "name", "description", "system_date", "seq"))
    return number_rows(rows, ["id"], newest_first()).select(
        "id", "position", "document_id", "name", "description", "system_date"
    )


def assign_symbols(assets: DataFrame, run_log: DataFrame) -> DataFrame:
    """Display symbols of asset ids and cleaned symbols of requested ingestions."""
    ids = assets.select(F.col("id").alias("value")).distinct().select(
        F.lit("asset_id").alias("kind"), "value", last_segment("value").alias("symbol")
    )
    requested = run_log.select(F.col("asset_id").alias("value")).distinct().select(
        F.lit("requested").alias("kind"), "value", requested_symbol("value").alias("symbol")
    )
    return ids.unionByName(requested)


def _raw_class() -> F.Column:
    return F.coalesce(
        first_non_empty(F.col("asset_type"), F.col("attributes")["class"], F.col("attributes")["type"]),
        F.lit("Market"),
    )


def normalize_asset_classes(assets: DataFrame) -> DataFrame:
    """Each listed asset's class text mapped to its display class."""
    return current_catalog(assets).select(
        "id", _raw_class().alias("raw_class"), display_asset_class(_raw_class()).alias("class")
    )


def instrument_catalog(assets: DataFrame) -> DataFrame:
    """One display row per listed asset: symbol, name, class, region and source."""
    cat = current_catalog(assets)
    symbol = first_non_empty(F.col("symbol"), last_segment("id"))
    attrs = F.col("attributes")
    return cat.select(
        "id",
        symbol.alias("symbol"),
        first_non_empty(F.col("name"), F.col("description"), symbol).alias("name"),
        display_asset_class(_raw_class()).alias("class"),
        first_non_empty(attrs["region"], attrs["country"]).alias("region"),
        first_non_empty(attrs["dataSourceId"], attrs["provider"]).alias("data_source"),
        "description",
        "system_date",
    )


def source_catalog(sources: DataFrame) -> DataFrame:
    """One display row per listed data source: provider, name, type, last sync and attribute count."""
    cat = current_catalog(sources)
    joined = F.concat_ws(
        " / ",
        F.filter(F.array(F.col("provider"), F.col("dataset")), lambda x: x.isNotNull() & (x != F.lit(""))),
    )
    return cat.select(
        "id",
        first_non_empty(F.col("provider"), F.col("name"), last_segment("id")).alias("provider"),
        first_non_empty(F.col("name"), joined, F.col("id")).alias("name"),
        F.coalesce(
            first_non_empty(F.col("description"), F.col("request_context")["sourceType"]), F.lit("REST API")
        ).alias("type"),
        "dataset",
        F.col("system_date").alias("last_sync"),
        F.when(F.col("attributes").isNull(), F.lit(0)).otherwise(F.size("attributes")).cast("int").alias(
            "attribute_count"
        ),
    )


def search_instruments(assets: DataFrame, text: str = "", asset_class: str = "All") -> DataFrame:
    """Listed instruments whose symbol, name or id contains ``text`` (case ignored), optionally of one class."""
    needle = F.lower(F.lit(text))
    hit = F.lit(False)
    for c in ("symbol", "name", "id"):
        hit = hit | F.coalesce(F.lower(F.col(c)).contains(needle), F.lit(False))
    rows = instrument_catalog(assets).filter(hit)
    if asset_class != "All":
        rows = rows.filter(F.col("class") == asset_class)
    return rows.select("id", "symbol", "name", "class")


# Expected-result SQL (DuckDB) for the catalog reads above.
_ENTITY_NEWEST = "ORDER BY system_date DESC NULLS LAST, seq DESC NULLS LAST, document_id DESC"
_ASSET_COLS = "id, document_id, name, description, symbol, asset_type, system_date, attributes"
_SOURCE_COLS = "id, document_id, name, description, provider, dataset, request_context, attributes, system_date"


def _latest_live_sql(table: str, cols: str) -> str:
    return f"""
SELECT {cols} FROM {table}
WHERE deleted IS DISTINCT FROM true
QUALIFY row_number() OVER (PARTITION BY id {_ENTITY_NEWEST}) = 1
"""


def _current_sql(table: str, cols: str) -> str:
    return f"""
SELECT {cols} FROM (
  SELECT * FROM {table} QUALIFY row_number() OVER (PARTITION BY id {_ENTITY_NEWEST}) = 1
) WHERE deleted IS DISTINCT FROM true
"""


LATEST_LIVE_ASSETS_SQL = _latest_live_sql("assets", _ASSET_COLS)
LATEST_LIVE_SOURCES_SQL = _latest_live_sql("data_sources", _SOURCE_COLS)
CURRENT_ASSET_CATALOG_SQL = _current_sql("assets", _ASSET_COLS)
CURRENT_SOURCE_CATALOG_SQL = _current_sql("data_sources", _SOURCE_COLS)

COUNT_CATALOG_SQL = f"""
SELECT 'assets' AS catalog, count(*) AS id_count FROM ({CURRENT_ASSET_CATALOG_SQL})
UNION ALL
SELECT 'data_sources' AS catalog, count(*) AS id_count FROM ({CURRENT_SOURCE_CATALOG_SQL})
"""

LIST_CATALOG_IDS_SQL = f"""
WITH ids AS (SELECT id FROM ({CURRENT_ASSET_CATALOG_SQL})),
numbered AS (SELECT row_number() OVER (ORDER BY id) AS position, id, (SELECT count(*) FROM ids) AS total FROM ids)
SELECT position, id, total, (20 < total) AS has_next FROM numbered WHERE position <= 20
"""

ENTITY_HISTORY_SQL = f"""
SELECT id, row_number() OVER (PARTITION BY id {_ENTITY_NEWEST}) AS position,
       document_id, name, description, system_date
FROM (SELECT * FROM assets QUALIFY row_number() OVER (PARTITION BY document_id) = 1)
WHERE deleted IS DISTINCT FROM true
"""

_DUCK_LAST_SEGMENT = "coalesce(list_filter(string_split({c}, '/'), lambda s: s <> '')[-1], {c})"
_DUCK_RAW_CLASS = (
    "coalesce(nullif(asset_type, ''), nullif(attributes['class'], ''), nullif(attributes['type'], ''), 'Market')"
)
_DUCK_CLASS = f"""CASE
  WHEN lower({_DUCK_RAW_CLASS}) LIKE '%crypto%' THEN 'Crypto'
  WHEN lower({_DUCK_RAW_CLASS}) LIKE '%stock%' OR lower({_DUCK_RAW_CLASS}) LIKE '%equity%' THEN 'Stock'
  WHEN lower({_DUCK_RAW_CLASS}) LIKE '%commodity%' THEN 'Commodity'
  WHEN lower({_DUCK_RAW_CLASS}) LIKE '%forex%' OR lower({_DUCK_RAW_CLASS}) LIKE '%fx%' THEN 'Forex'
  WHEN lower({_DUCK_RAW_CLASS}) LIKE '%bond%' THEN 'Bond'
  ELSE {_DUCK_RAW_CLASS} END"""

NORMALIZE_ASSET_CLASSES_SQL = f"""
SELECT id, {_DUCK_RAW_CLASS} AS raw_class, {_DUCK_CLASS} AS class FROM ({CURRENT_ASSET_CATALOG_SQL})
"""

_DUCK_SYMBOL = "coalesce(nullif(symbol, ''), " + _DUCK_LAST_SEGMENT.format(c="id") + ")"

INSTRUMENT_CATALOG_SQL = f"""
SELECT id, {_DUCK_SYMBOL} AS symbol,
       coalesce(nullif(name, ''), nullif(description, ''), {_DUCK_SYMBOL}) AS name,
       {_DUCK_CLASS} AS class,
       coalesce(nullif(attributes['region'], ''), nullif(attributes['country'], '')) AS region,
       coalesce(nullif(attributes['dataSourceId'], ''), nullif(attributes['provider'], '')) AS data_source,
       description, system_date
FROM ({CURRENT_ASSET_CATALOG_SQL})
"""

SOURCE_CATALOG_SQL = f"""
SELECT id,
       coalesce(nullif(provider, ''), nullif(name, ''), {_DUCK_LAST_SEGMENT.format(c="id")}) AS provider,
       coalesce(nullif(name, ''),
                nullif(array_to_string(list_filter([provider, dataset], lambda x: x IS NOT NULL AND x <> ''), ' / '), ''),
                id) AS name,
       coalesce(nullif(description, ''), nullif(request_context['sourceType'], ''), 'REST API') AS type,
       dataset, system_date AS last_sync,
       CAST(coalesce(len(attributes), 0) AS INTEGER) AS attribute_count
FROM ({CURRENT_SOURCE_CATALOG_SQL})
"""

SEARCH_INSTRUMENTS_SQL = f"""
SELECT id, symbol, name, class FROM ({INSTRUMENT_CATALOG_SQL})
"""

ASSIGN_SYMBOLS_SQL = """
SELECT 'asset_id' AS kind, id AS value,
       coalesce(list_filter(string_split(id, '/'), lambda s: s <> '')[-1], id) AS symbol
FROM (SELECT DISTINCT id FROM assets)
UNION ALL
SELECT 'requested' AS kind, value,
       CASE WHEN t LIKE '%/%' THEN coalesce(list_filter(string_split(t, '/'), lambda s: s <> '')[-1], t) ELSE t END AS symbol
FROM (SELECT DISTINCT asset_id AS value,
             regexp_replace(asset_id, '^[\\s\\x{00A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}\\x{FEFF}]+|[\\s\\x{00A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}\\x{FEFF}]+$', '', 'g') AS t
      FROM run_log)
"""
