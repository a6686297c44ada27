"""From raw provider records to warehouse candidates.

A run keeps its pages in page order up to its first page without a next cursor
and ends just before its first rejected page. Raw records are normalised
(field names to key form), dated (strict ``yyyy-MM-dd``) and turned into
candidate points with ids, lineage and a batch fingerprint. Every kept page,
even an empty one, also yields one asset candidate and one data-source
candidate.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickvault.functions.fingerprint import batch_fingerprint
from tickvault.functions.text import classify_asset_type, instant_text, normalize_key, trim_control
from tickvault.functions.values import unquote
from tickvault.operators.numbering import number_rows
from tickvault.sources import responses as R

PAGE_KEY = ["run_id", "page_no"]
ROW_KEY = ["run_id", "page_no", "row_no"]


def kept_pages(triaged: DataFrame) -> DataFrame:
    """The pages each run keeps, with the run's start time and its first page's dataset and symbol.

    Per run: pages up to its first accepted page without a next cursor, and
    before its first rejected page. Page tables are small (one row per page)."""
    pages = R.page_has_next(triaged).select(
        "run_id", "page_no", "provider_id", "dataset", "symbol", "fetched_at", "accepted", "reason", "has_next_page"
    )
    per_run = pages.groupBy("run_id").agg(
        F.min(F.when(F.col("accepted") & ~F.col("has_next_page"), F.col("page_no"))).alias("_last"),
        F.min(F.when(~F.col("accepted"), F.col("page_no"))).alias("_reject"),
        F.min_by(F.struct("fetched_at", "dataset", "symbol"), "page_no").alias("_first"),
    )
    kept = pages.join(per_run, on="run_id", how="inner").filter(
        (F.col("_last").isNull() | (F.col("page_no") <= F.col("_last")))
        & (F.col("_reject").isNull() | (F.col("page_no") < F.col("_reject")))
    )
    return kept.select(
        "run_id",
        "page_no",
        R.provider_name().alias("provider"),
        F.when(R.provider_key() == R.ALPHAVANTAGE, F.lit(R.DAILY_DATASET)).otherwise(F.col("dataset")).alias("dataset"),
        trim_control("symbol").alias("symbol"),
        "fetched_at",
        "has_next_page",
        F.col("_first.fetched_at").alias("run_started_at"),
        F.col("_first.dataset").alias("run_dataset"),
        trim_control(F.col("_first.symbol")).alias("run_symbol"),
    )


def fetch_outcomes(triaged: DataFrame) -> DataFrame:
    """One row for each run: the provider and symbol its first page asked for, and the reason why reading it fails.

    Reading a run ends at its first page that is rejected (it fails) or names no next page; ``error`` is null
    for a run that does not fail, even if its last landed page names a next one."""
    pages = R.page_has_next(triaged)
    ends = ~F.col("accepted") | ~F.col("has_next_page")
    return pages.groupBy("run_id").agg(
        F.min_by("provider_id", "page_no").alias("provider"),
        F.min_by("symbol", "page_no").alias("asset_id"),
        F.min(F.when(ends, F.struct("page_no", "reason")))["reason"].alias("error"),
    )


def raw_records(triaged: DataFrame) -> DataFrame:
    """Raw records of both providers as one bag."""
    return R.flatten_datatable(triaged).unionByName(R.flatten_daily_series(triaged))


def combine_feeds(triaged: DataFrame) -> DataFrame:
    """The raw records of the kept pages, numbered in load order.

    load_order runs from 1 by the run's start, then run_id, page_no and row_no;
    it is a global numbering, so it uses the range-partitioned numbering."""
    pages = kept_pages(triaged).select(*PAGE_KEY, "run_started_at")
    rows = raw_records(triaged).join(pages, on=PAGE_KEY, how="inner")
    numbered = number_rows(rows, [], ["run_started_at", "run_id", "page_no", "row_no"], name="load_order")
    return numbered.select("load_order", "run_id", "page_no", "row_no", "provider", "dataset", "symbol", "record")


def _normalized_entries(record: Column) -> Column:
    return F.transform(
        F.map_entries(record), lambda e: F.struct(normalize_key(e["key"]).alias("key"), e["value"].alias("value"))
    )


def normalized_fields(record: Column) -> Column:
    """The record with keys in key form; when two keys normalise alike the later one wins."""
    return R.keep_last_entries(_normalized_entries(record))


def normalize_fields(raw: DataFrame) -> DataFrame:
    return raw.select(*ROW_KEY, normalized_fields(F.col("record")).alias("fields"))


def _first_date_literal(record: Column) -> Column:
    """The literal of the first non-null field, in column order, whose normalised name is ``date``."""
    dates = F.filter(_normalized_entries(record), lambda e: (e["key"] == "date") & e["value"].isNotNull())
    return F.try_element_at(dates, F.lit(1))["value"]


def _date_from_literal(literal: Column) -> tuple[Column, Column]:
    """(raw_date, business_date): the unquoted text and, when it is strict ``yyyy-MM-dd`` text
    naming a real day, that day at UTC midnight."""
    raw_date = unquote(literal)
    is_text = literal.rlike(r'^".*"$')
    day = F.when(is_text & raw_date.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(raw_date, "yyyy-MM-dd"))
    return raw_date, day.cast("timestamp")


def with_business_time(raw: DataFrame) -> DataFrame:
    """Adds raw_date, business_date and business_year. The date literal is extracted in its own
    projection so the later expressions reuse it instead of re-normalising the record."""
    staged = raw.withColumn("_date_literal", _first_date_literal(F.col("record")))
    raw_date, business_date = _date_from_literal(F.col("_date_literal"))
    dated = staged.withColumn("raw_date", raw_date).withColumn("business_date", business_date)
    return dated.withColumn("business_year", F.year("business_date")).drop("_date_literal")


def assign_business_time(raw: DataFrame) -> DataFrame:
    return with_business_time(raw).select(*ROW_KEY, "raw_date", "business_date", "business_year")


def page_run_id(now: datetime) -> Column:
    """A fresh, repeatable id per page of this load, in UUID text form.

    Derived from the run, the page and the load clock, so a recomputed task
    produces the same id."""
    h = F.sha2(F.concat_ws("|", F.col("run_id"), F.col("page_no").cast("string"), F.lit(now.isoformat())), 256)
    return F.concat_ws(
        "-", h.substr(1, 8), h.substr(9, 4), F.concat(F.lit("4"), h.substr(14, 3)),
        F.concat(F.lit("8"), h.substr(18, 3)), h.substr(21, 12),
    )


def candidate_rows(combined: DataFrame, now: datetime) -> DataFrame:
    """All combined rows with their normalised payload and business time; undated rows have a null date.

    Built in stages (normalised fields and date, then ids and payload, then the
    fingerprint) so each expensive expression is evaluated once per row."""
    staged = with_business_time(combined).withColumn("_fields", normalized_fields(F.col("record")))
    staged = staged.withColumn(
        "payload", F.map_filter(F.col("_fields"), lambda k, v: ~k.isin("date", "code"))
    ).withColumn("_t", instant_text("business_date"))
    asset_id = F.concat_ws("/", F.col("dataset"), F.col("symbol"))
    return staged.select(
        "load_order",
        *ROW_KEY,
        F.concat(asset_id, F.lit("-"), F.col("_t")).alias("id"),
        asset_id.alias("asset_id"),
        F.col("dataset").alias("data_source_id"),
        "business_date",
        "business_year",
        F.lit(now).cast("timestamp").alias("system_date"),
        "payload",
        F.lit(False).alias("deleted"),
        "provider",
        "dataset",
        batch_fingerprint("payload").alias("payload_hash"),
        F.concat_ws("/", F.col("provider"), F.col("dataset"), F.col("symbol"), F.col("raw_date")).alias("source_record_key"),
        page_run_id(now).alias("ingestion_run_id"),
        F.create_map(F.lit("code"), F.col("symbol")).alias("request_context"),
        "raw_date",
    )


CANDIDATE_COLUMNS = [
    "run_id", "page_no", "row_no", "id", "asset_id", "data_source_id", "business_date", "business_year",
    "system_date", "payload", "deleted", "provider", "dataset", "payload_hash", "source_record_key",
    "ingestion_run_id", "request_context",
]


def canonicalize_records(combined: DataFrame, now: datetime) -> tuple[DataFrame, DataFrame]:
    """(candidate points of dated rows, undated rows with a reason)."""
    rows = candidate_rows(combined, now)
    dated = rows.filter(F.col("business_date").isNotNull())
    undated = rows.filter(F.col("business_date").isNull()).select(
        *ROW_KEY, "raw_date",
        F.when(F.col("raw_date").isNull(), F.lit("missing_date")).otherwise(F.lit("invalid_date")).alias("reason"),
    )
    return dated, undated


def derive_assets(pages: DataFrame, now: datetime) -> DataFrame:
    """One asset candidate per kept page, even an empty one."""
    return pages.select(
        *PAGE_KEY,
        F.concat_ws("/", F.col("dataset"), F.col("run_symbol")).alias("id"),
        F.col("run_symbol").alias("name"),
        F.concat(F.lit("Asset imported from "), F.col("provider")).alias("description"),
        F.col("run_symbol").alias("symbol"),
        classify_asset_type(F.col("provider"), F.col("dataset")).alias("asset_type"),
        F.create_map(F.lit("provider"), F.col("provider"), F.lit("dataSourceId"), F.col("dataset")).alias("attributes"),
        F.lit(False).alias("deleted"),
        F.lit(now).cast("timestamp").alias("system_date"),
    )


def derive_sources(pages: DataFrame, raw: DataFrame, now: datetime) -> DataFrame:
    """One data-source candidate per kept page; its attributes are the page's raw column names."""
    keys = raw.select(*PAGE_KEY, F.explode(F.map_keys("record")).alias("k")).groupBy(*PAGE_KEY).agg(
        F.array_sort(F.collect_set("k")).alias("attributes")
    )
    return pages.join(keys, on=PAGE_KEY, how="left").select(
        *PAGE_KEY,
        F.col("dataset").alias("id"),
        F.col("provider").alias("name"),
        F.concat(F.lit("Imported from "), F.col("provider"), F.lit(" API")).alias("description"),
        "provider",
        "dataset",
        F.create_map(F.lit("sourceType"), F.lit("rest-api")).alias("request_context"),
        F.coalesce(F.col("attributes"), F.array().cast("array<string>")).alias("attributes"),
        F.lit(False).alias("deleted"),
        F.lit(now).cast("timestamp").alias("system_date"),
    )


def classify_assets(triaged: DataFrame) -> DataFrame:
    """CRYPTO, STOCK or MARKET for each distinct provider and dataset of the accepted responses."""
    accepted = triaged.filter("accepted").select(
        R.provider_name().alias("provider"),
        F.when(R.provider_key() == R.ALPHAVANTAGE, F.lit(R.DAILY_DATASET)).otherwise(F.col("dataset")).alias("dataset"),
    ).distinct()
    return accepted.select("provider", "dataset", classify_asset_type("provider", "dataset").alias("asset_type"))


# Expected-result SQL (DuckDB) for page keeping, asset classification and asset candidates.
def _feeds_sql() -> tuple[str, str]:
    from tickvault.sources.responses import TRIAGE_RESPONSES_SQL

    trim = "regexp_replace({c}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"
    provider = "CASE lower(provider_id) WHEN 'nasdaq' THEN 'NasdaqDataLink' WHEN 'alphavantage' THEN 'AlphaVantage' END"
    dataset = "CASE WHEN lower(provider_id) = 'alphavantage' THEN 'ALPHAVANTAGE/TIME_SERIES_DAILY' ELSE dataset END"
    asset_type = """CASE
  WHEN coalesce(lower(d) LIKE '%bitfinex%' OR lower(d) LIKE '%crypto%' OR lower(p) LIKE '%crypto%', false) THEN 'CRYPTO'
  WHEN coalesce(lower(p) LIKE '%alpha%' OR lower(d) LIKE '%stock%' OR lower(d) LIKE '%equity%', false) THEN 'STOCK'
  ELSE 'MARKET' END"""
    pages = f"""
WITH t AS ({TRIAGE_RESPONSES_SQL}),
r AS (SELECT * FROM responses QUALIFY row_number() OVER (PARTITION BY run_id, page_no) = 1),
p AS (
  SELECT t.run_id, t.page_no, t.provider_id, t.accepted, r.dataset, r.symbol, r.fetched_at,
         CASE WHEN lower(t.provider_id) = 'nasdaq' AND json_valid(r.body)
              THEN coalesce(json_extract_string(r.body, '$.meta.next_cursor_id') IS NOT NULL
                            AND trim(json_extract_string(r.body, '$.meta.next_cursor_id')) <> '', false)
              ELSE false END AS has_next
  FROM t JOIN r USING (run_id, page_no)
),
runs AS (
  SELECT run_id,
         min(page_no) FILTER (WHERE accepted AND NOT has_next) AS last_page,
         min(page_no) FILTER (WHERE NOT accepted) AS reject_page,
         arg_min(symbol, page_no) AS first_symbol,
         arg_min(fetched_at, page_no) AS run_started_at
  FROM p GROUP BY run_id
),
kept AS (
  SELECT p.*, {trim.format(c="runs.first_symbol")} AS run_symbol, runs.run_started_at FROM p JOIN runs USING (run_id)
  WHERE (last_page IS NULL OR page_no <= last_page) AND (reject_page IS NULL OR page_no < reject_page)
)
"""
    classify = f"""
SELECT p AS provider, d AS dataset, {asset_type} AS asset_type
FROM (SELECT DISTINCT {provider} AS p, {dataset} AS d
      FROM ({TRIAGE_RESPONSES_SQL}) t JOIN (SELECT DISTINCT run_id, page_no, dataset FROM responses) r
      USING (run_id, page_no) WHERE accepted)
"""
    assets = pages + f"""
SELECT run_id, page_no, d || '/' || run_symbol AS id, run_symbol AS name,
       'Asset imported from ' || p AS description, run_symbol AS symbol, {asset_type} AS asset_type,
       MAP {{'provider': p, 'dataSourceId': d}} AS attributes, false AS deleted,
       (SELECT max(fetched_at) FROM responses) + INTERVAL 1 SECOND AS system_date
FROM (SELECT *, {provider} AS p, {dataset} AS d FROM kept)
"""
    names = "list_transform(CAST(json_extract(body, '$.datatable.columns') AS JSON[]), lambda c: json_extract_string(c, '$.name'))"
    longest = (
        "coalesce(list_max(list_transform(CAST(json_extract(body, '$.datatable.data') AS JSON[]), "
        "lambda r: json_array_length(r))), 0)"
    )
    days = "len(json_keys(json_extract(body, '$.\"Time Series (Daily)\"')))"
    sources = pages + f"""
SELECT run_id, page_no, d AS id, p AS name, 'Imported from ' || p || ' API' AS description, p AS provider,
       d AS dataset, MAP {{'sourceType': 'rest-api'}} AS request_context,
       CASE WHEN lower(provider_id) = 'nasdaq'
            THEN coalesce(list_sort(list_distinct({names}[1:least(len({names}), {longest})])), [])
            WHEN {days} > 0 THEN ['close', 'code', 'date', 'high', 'low', 'open', 'volume']
            ELSE [] END AS attributes,
       false AS deleted,
       (SELECT max(fetched_at) FROM responses) + INTERVAL 1 SECOND AS system_date
FROM (SELECT *, {provider} AS p, {dataset} AS d
      FROM (SELECT kept.*, r.body FROM kept JOIN r USING (run_id, page_no)))
"""
    return classify, assets, sources, pages


CLASSIFY_ASSETS_SQL, DERIVE_ASSETS_SQL, DERIVE_SOURCES_SQL, _KEPT_PAGES_SQL = _feeds_sql()


def _combined_sql() -> tuple[str, str, str]:
    from tickvault.sources.responses import FLATTEN_DAILY_SERIES_SQL, FLATTEN_DATATABLE_SQL

    combined = _KEPT_PAGES_SQL + f""",
raw AS (SELECT * FROM ({FLATTEN_DATATABLE_SQL}) UNION ALL SELECT * FROM ({FLATTEN_DAILY_SERIES_SQL})),
combined AS (
  SELECT row_number() OVER (ORDER BY kept.run_started_at, raw.run_id, raw.page_no, raw.row_no) AS load_order,
         raw.run_id, raw.page_no, raw.row_no, raw.provider, raw.dataset, raw.symbol, raw.record
  FROM raw JOIN kept ON raw.run_id = kept.run_id AND raw.page_no = kept.page_no
)
"""
    normalized_entries = (
        "list_transform(map_entries(record), lambda e: {'key': replace(lower(regexp_replace(e.key, "
        "'^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')), ' ', '_'), 'value': e.value})"
    )
    fields = (
        f"map_from_entries(list_filter({normalized_entries}, lambda e, j: NOT list_contains("
        f"list_transform({normalized_entries}, lambda x: x.key)[j + 1:], e.key)))"
    )
    literal = (
        f"list_filter({normalized_entries}, lambda e: e.key = 'date' AND e.value IS NOT NULL)[1].value"
    )
    combine_sql = combined + "SELECT * FROM combined"
    normalize_sql = combined + f"SELECT run_id, page_no, row_no, {fields} AS fields FROM combined"
    raw_date = "regexp_replace(lit, '^\"(.*)\"$', '\\1')"
    time_sql = combined + f"""
SELECT run_id, page_no, row_no, raw_date, business_date, CAST(year(business_date) AS INTEGER) AS business_year
FROM (
  SELECT run_id, page_no, row_no, raw_date,
         CASE WHEN regexp_matches(lit, '^".*"$') AND regexp_matches(raw_date, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')
              THEN CAST(CAST(TRY_STRPTIME(raw_date, '%Y-%m-%d') AS DATE) AS TIMESTAMPTZ) END AS business_date
  FROM (SELECT run_id, page_no, row_no, lit, {raw_date} AS raw_date
        FROM (SELECT *, {literal} AS lit FROM combined))
)
"""
    now = "((SELECT max(fetched_at) FROM responses) + INTERVAL 1 SECOND)"
    iso = (
        f"strftime({now}, '%Y-%m-%dT%H:%M:%S') || CASE WHEN strftime({now}, '%f') = '000000' THEN '' "
        f"ELSE '.' || strftime({now}, '%f') END || '+00:00'"
    )
    h = f"sha256(run_id || '|' || CAST(page_no AS VARCHAR) || '|' || {iso})"
    run_id = (
        f"substr({h}, 1, 8) || '-' || substr({h}, 9, 4) || '-4' || substr({h}, 14, 3) || '-8' || substr({h}, 18, 3)"
        f" || '-' || substr({h}, 21, 12)"
    )
    payload = "map_from_entries(list_filter(map_entries(fields), lambda e: e.key NOT IN ('date', 'code')))"
    batch_hash = (
        "sha256('{' || array_to_string(list_transform(list_sort(map_entries(payload)), lambda e: '\"' || "
        "replace(replace(e.key, '\\', '\\\\'), '\"', '\\\"') || '\":' || coalesce(e.value, 'null')), ',') || '}')"
    )
    canonical_ctes = f"""
, timed AS ({time_sql.split(combined, 1)[1]}),
normal AS ({normalize_sql.split(combined, 1)[1]}),
canonical AS (
SELECT c.run_id, c.page_no, c.row_no,
       c.dataset || '/' || c.symbol || '-' || strftime(t.business_date, '%Y-%m-%dT%H:%M:%SZ') AS id,
       c.dataset || '/' || c.symbol AS asset_id, c.dataset AS data_source_id, t.business_date, t.business_year,
       {now} AS system_date, p.payload, false AS deleted, c.provider, c.dataset, {batch_hash} AS payload_hash,
       c.provider || '/' || c.dataset || '/' || c.symbol || '/' || t.raw_date AS source_record_key,
       {run_id.replace("run_id", "c.run_id").replace("page_no", "c.page_no")} AS ingestion_run_id,
       MAP {{'code': c.symbol}} AS request_context
FROM combined c
JOIN timed t ON t.run_id = c.run_id AND t.page_no = c.page_no AND t.row_no = c.row_no
JOIN (SELECT run_id, page_no, row_no, {payload} AS payload FROM normal) p
  ON p.run_id = c.run_id AND p.page_no = c.page_no AND p.row_no = c.row_no
WHERE t.business_date IS NOT NULL
)
"""
    canonical_sql = combined + canonical_ctes + "SELECT * FROM canonical"
    same = (
        "(prev_hash IS NOT DISTINCT FROM payload_hash OR (prev_hash IS NULL AND "
        "list_sort(map_entries(prev_payload)) IS NOT DISTINCT FROM list_sort(map_entries(payload))))"
    )
    decided = f"""
, candidates AS (
  SELECT k.*, c.load_order FROM canonical k
  JOIN combined c ON c.run_id = k.run_id AND c.page_no = k.page_no AND c.row_no = k.row_no
),
heads AS (
  SELECT asset_id, data_source_id, business_year, business_date, payload, payload_hash,
         0 AS origin, CAST(0 AS BIGINT) AS ord, CAST(NULL AS VARCHAR) AS run_id, CAST(NULL AS INTEGER) AS page_no,
         CAST(NULL AS INTEGER) AS row_no
  FROM time_series_data
  WHERE (asset_id, data_source_id, business_year, business_date) IN
        (SELECT asset_id, data_source_id, business_year, business_date FROM candidates)
  QUALIFY row_number() OVER (PARTITION BY asset_id, data_source_id, business_year, business_date
                             ORDER BY system_date DESC, seq DESC, document_id DESC) = 1
),
stacked AS (
  SELECT * FROM heads
  UNION ALL
  SELECT asset_id, data_source_id, business_year, business_date, payload, payload_hash, 1, load_order,
         run_id, page_no, row_no FROM candidates
),
ordered AS (
  SELECT *, lag(payload_hash) OVER w AS prev_hash, lag(payload) OVER w AS prev_payload,
         row_number() OVER w > 1 AS has_prev
  FROM stacked
  WINDOW w AS (PARTITION BY asset_id, data_source_id, business_year, business_date ORDER BY origin, ord)
),
decisions AS (
  SELECT run_id, page_no, row_no, CASE WHEN has_prev AND {same} THEN 'skipped' ELSE 'stored' END AS decision
  FROM ordered WHERE origin = 1
)
"""
    changed_sql = combined + canonical_ctes + decided + "SELECT * FROM decisions"
    append_sql = combined + canonical_ctes + decided + """
SELECT k.run_id, k.page_no, k.row_no,
       substr(sha256('preview|' || k.run_id || '|' || CAST(k.page_no AS VARCHAR) || '|' || CAST(k.row_no AS VARCHAR)), 1, 24)
         AS document_id,
       (SELECT coalesce(max(seq), 0) FROM time_series_data) + k.load_order AS seq,
       k.id, k.asset_id, k.data_source_id, k.business_date, k.system_date, k.payload, k.payload_hash, k.deleted
FROM candidates k JOIN decisions d ON d.run_id = k.run_id AND d.page_no = k.page_no AND d.row_no = k.row_no
WHERE d.decision = 'stored'
"""
    return combine_sql, normalize_sql, time_sql, canonical_sql, changed_sql, append_sql


(
    COMBINE_FEEDS_SQL,
    NORMALIZE_FIELDS_SQL,
    ASSIGN_BUSINESS_TIME_SQL,
    CANONICALIZE_RECORDS_SQL,
    CHANGED_POINTS_SQL,
    APPEND_VERSIONS_SQL,
) = _combined_sql()


def _entity_changes_sql() -> tuple[str, str]:
    order = _KEPT_PAGES_SQL + (
        "SELECT run_id, page_no, row_number() OVER (ORDER BY run_started_at, run_id, page_no) AS load_order FROM kept"
    )

    def changes_sql(candidates: str, table: str, compare: dict[str, str]) -> str:
        cols = ", ".join(f"{expr} AS {name}" for name, expr in compare.items())
        same = " AND ".join(f"lag({name}) OVER w IS NOT DISTINCT FROM {name}" for name in compare)
        return f"""
WITH c AS (SELECT d.*, o.load_order FROM ({candidates}) d JOIN ({order}) o USING (run_id, page_no)),
heads AS (
  SELECT id, {cols}, 0 AS origin, CAST(0 AS BIGINT) AS ord, CAST(NULL AS VARCHAR) AS run_id,
         CAST(NULL AS INTEGER) AS page_no
  FROM {table}
  WHERE deleted IS DISTINCT FROM true AND id IN (SELECT id FROM c)
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY system_date DESC NULLS LAST, seq DESC NULLS LAST) = 1
),
stacked AS (SELECT * FROM heads UNION ALL SELECT id, {cols}, 1, load_order, run_id, page_no FROM c)
SELECT run_id, page_no, decision FROM (
  SELECT *, CASE WHEN row_number() OVER w > 1 AND {same} THEN 'skipped' ELSE 'stored' END AS decision
  FROM stacked WINDOW w AS (PARTITION BY id ORDER BY origin, ord)
) WHERE origin = 1
"""

    assets = changes_sql(DERIVE_ASSETS_SQL, "assets", {
        "name": "name", "description": "description", "symbol": "symbol", "asset_type": "asset_type",
        "attributes": "list_sort(map_entries(attributes))",
    })
    sources = changes_sql(DERIVE_SOURCES_SQL, "data_sources", {
        "name": "name", "description": "description", "provider": "provider", "dataset": "dataset",
        "request_context": "list_sort(map_entries(request_context))", "attributes": "list_sort(list_distinct(attributes))",
    })
    return assets, sources


CHANGED_ASSETS_SQL, CHANGED_SOURCES_SQL = _entity_changes_sql()


def _run_stats_sql() -> str:
    provider = "CASE lower(pid) WHEN 'nasdaq' THEN 'NasdaqDataLink' WHEN 'alphavantage' THEN 'AlphaVantage' END"
    runs = _KEPT_PAGES_SQL + """
SELECT run_id, arg_min(provider_id, page_no) AS pid, arg_min(dataset, page_no) AS dataset,
       arg_min(run_symbol, page_no) AS symbol
FROM kept GROUP BY run_id
"""
    return f"""
WITH runs AS ({runs}),
fetched AS (SELECT run_id, count(*) AS n FROM ({COMBINE_FEEDS_SQL}) GROUP BY run_id),
transformed AS (SELECT run_id, count(*) AS n FROM ({CANONICALIZE_RECORDS_SQL}) GROUP BY run_id),
decided AS (
  SELECT run_id, decision FROM ({CHANGED_POINTS_SQL})
  UNION ALL SELECT run_id, decision FROM ({CHANGED_ASSETS_SQL})
  UNION ALL SELECT run_id, decision FROM ({CHANGED_SOURCES_SQL})
),
counts AS (
  SELECT run_id, count(*) FILTER (WHERE decision = 'stored') AS stored,
         count(*) FILTER (WHERE decision = 'skipped') AS skipped
  FROM decided GROUP BY run_id
)
SELECT r.run_id, {provider} AS provider, r.dataset, r.symbol,
       coalesce(f.n, 0) AS fetched_records, coalesce(t.n, 0) AS transformed_records,
       coalesce(c.stored, 0) AS stored_records, coalesce(c.skipped, 0) AS skipped_records,
       CAST(0 AS BIGINT) AS failed_records, false AS has_errors
FROM runs r
LEFT JOIN fetched f USING (run_id) LEFT JOIN transformed t USING (run_id) LEFT JOIN counts c USING (run_id)
"""


INGEST_RUN_STATS_SQL = _run_stats_sql()
