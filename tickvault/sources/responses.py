"""Landed provider responses: triage, then one raw record per data row.

A landed response is one page of a fetch run: ``run_id, provider_id, dataset,
symbol, page_no, fetched_at, body``. Two body shapes are read:

* datatable pages: ``datatable.columns[].name``, ``datatable.data[]`` rows and
  ``meta.next_cursor_id``;
* daily-series responses: ``Time Series (Daily)`` keyed by date, with fields
  ``1. open`` to ``5. volume`` as text; always a single page.

Raw record values are JSON literals: text keeps its quotes, integers print as
written, other numbers as a Java double prints (``0.5``, ``20.0``, ``1.0E7``),
JSON null is a present SQL NULL and nested values are their JSON text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickvault.functions.text import json_string, parse_document, trim_control, trim_white
from tickvault.functions.values import DECIMAL_PATTERN, WHOLE_PATTERN

NASDAQ = "nasdaq"
ALPHAVANTAGE = "alphavantage"
NASDAQ_PROVIDER = "NasdaqDataLink"
ALPHAVANTAGE_PROVIDER = "AlphaVantage"
DAILY_DATASET = "ALPHAVANTAGE/TIME_SERIES_DAILY"
SERIES_FIELD = "Time Series (Daily)"
# Daily-series field names and the record keys they become, in record order.
DAILY_FIELDS = [("1. open", "open"), ("2. high", "high"), ("3. low", "low"), ("4. close", "close"), ("5. volume", "volume")]

RAW_COLUMNS = [
    "run_id", "page_no", "row_no", "provider", "dataset", "symbol", "fetched_at", "has_next_page", "record",
]


def provider_key() -> Column:
    """The requested provider id, case ignored but not trimmed."""
    return F.lower(F.col("provider_id"))


def provider_name() -> Column:
    return F.when(provider_key() == NASDAQ, F.lit(NASDAQ_PROVIDER)).when(
        provider_key() == ALPHAVANTAGE, F.lit(ALPHAVANTAGE_PROVIDER)
    )


def distinct_pages(responses: DataFrame) -> DataFrame:
    """A response row repeated verbatim counts once."""
    return responses.dropDuplicates(["run_id", "page_no"])


def _daily_series() -> Column:
    schema = f"struct<`{SERIES_FIELD}`: map<string, map<string,string>>>"
    return F.from_json(F.col("body"), schema)[SERIES_FIELD]


def triage_responses(responses: DataFrame) -> DataFrame:
    """Accept or reject each page with the first matching reason.

    Reasons in order: unknown_provider, empty_body, invalid_json; for daily
    series also error_message, note, information, missing_series and
    malformed_number (a present open, high, low or close that is not a decimal
    number, or a present volume that is not a whole number).
    """
    pages = parse_document(distinct_pages(responses), "body", "_parsed")
    parsed = F.col("_parsed")
    keys = F.coalesce(F.json_object_keys(F.col("body")), F.array().cast("array<string>"))
    series_type = F.schema_of_variant(F.try_variant_get(parsed, f'$["{SERIES_FIELD}"]', "variant"))
    series = _daily_series()
    days = F.map_values(series)

    def any_bad(field: str, pattern: str) -> Column:
        return F.exists(days, lambda d: d[field].isNotNull() & ~d[field].rlike(pattern))

    malformed = any_bad("1. open", DECIMAL_PATTERN)
    for field in ("2. high", "3. low", "4. close"):
        malformed = malformed | any_bad(field, DECIMAL_PATTERN)
    malformed = malformed | any_bad("5. volume", WHOLE_PATTERN)

    daily = provider_key() == ALPHAVANTAGE
    reason = (
        F.when(~provider_key().isin(NASDAQ, ALPHAVANTAGE), F.lit("unknown_provider"))
        .when(trim_white("body") == "", F.lit("empty_body"))
        .when(parsed.isNull(), F.lit("invalid_json"))
        .when(daily & F.array_contains(keys, "Error Message"), F.lit("error_message"))
        .when(daily & F.array_contains(keys, "Note"), F.lit("note"))
        .when(daily & F.array_contains(keys, "Information"), F.lit("information"))
        .when(daily & ~F.coalesce(series_type.startswith("OBJECT"), F.lit(False)), F.lit("missing_series"))
        .when(daily & F.coalesce(malformed, F.lit(False)), F.lit("malformed_number"))
    )
    return pages.withColumn("reason", reason).drop("_parsed").withColumn("accepted", F.col("reason").isNull())


def accepted_pages(triaged: DataFrame, provider: str) -> DataFrame:
    return triaged.filter(F.col("accepted") & (provider_key() == provider))


def _literal(text: Column, cell: Column) -> Column:
    """A JSON cell as its stored literal: ``text`` is the cell parsed as a string (numbers already in
    Java form, nested values as JSON, JSON null as SQL NULL); a JSON string gets its quotes back."""
    as_json = F.to_json(cell)
    return F.when(text.isNull(), F.lit(None).cast("string")).when(as_json.startswith('"'), as_json).otherwise(text)


def _cursor_has_next() -> Column:
    cursor = F.get_json_object(F.col("body"), "$.meta.next_cursor_id")
    return F.coalesce(cursor.isNotNull() & (trim_white(cursor) != ""), F.lit(False))


def page_has_next(triaged: DataFrame) -> DataFrame:
    """Per page, whether it names a next page: a non-blank cursor for datatables, never for daily series."""
    return triaged.withColumn(
        "has_next_page", F.when(provider_key() == NASDAQ, _cursor_has_next()).otherwise(F.lit(False))
    )


def flatten_datatable(triaged: DataFrame) -> DataFrame:
    """One raw record per datatable row, pairing column names with row values up to the shorter length.

    A repeated column name keeps its later value; the values of a column without a name are left out."""
    as_text = "struct<datatable: struct<columns: array<struct<name: string>>, data: array<array<string>>>>"
    as_variant = "struct<datatable: struct<data: array<array<variant>>>>"
    pages = accepted_pages(triaged, NASDAQ).select(
        "run_id", "page_no", "dataset", "symbol", "fetched_at",
        _cursor_has_next().alias("has_next_page"),
        F.from_json("body", as_text)["datatable"].alias("dt"),
        F.from_json("body", as_variant)["datatable"]["data"].alias("cells_v"),
    )
    rows = pages.select(
        "run_id", "page_no", "dataset", "symbol", "fetched_at", "has_next_page",
        F.transform(F.col("dt.columns"), lambda c: c["name"]).alias("names"),
        F.posexplode(F.arrays_zip(F.col("dt.data").alias("t"), F.col("cells_v").alias("v"))).alias("row_no", "row"),
    )
    n = F.least(F.size("names"), F.size("row.t"))
    cells = F.arrays_zip(F.slice(F.col("row.t"), 1, n).alias("t"), F.slice(F.col("row.v"), 1, n).alias("v"))
    entries = F.arrays_zip(
        F.slice(F.col("names"), 1, n).alias("key"),
        F.transform(cells, lambda c: _literal(c["t"], c["v"])).alias("value"),
    )
    return rows.select(
        "run_id",
        "page_no",
        F.col("row_no").cast("int").alias("row_no"),
        F.lit(NASDAQ_PROVIDER).alias("provider"),
        "dataset",
        trim_control("symbol").alias("symbol"),
        "fetched_at",
        "has_next_page",
        keep_last_entries(F.filter(entries, lambda e: e["key"].isNotNull())).alias("record"),
    )


def keep_last_entries(entries: Column) -> Column:
    """A map from (key, value) entries where a repeated key keeps its later value.

    Keys are nearly always distinct already; only rows with a repeated key pay for the pairwise check."""
    distinct = F.size(F.array_distinct(F.transform(entries, lambda e: e["key"]))) == F.size(entries)
    kept = F.filter(
        entries,
        lambda e, i: ~F.exists(
            F.slice(entries, i + 2, F.greatest(F.size(entries) - i - 1, F.lit(0))),
            lambda later: later["key"] == e["key"],
        ),
    )
    return F.when(distinct, F.map_from_entries(entries)).otherwise(F.map_from_entries(kept))


def flatten_daily_series(triaged: DataFrame) -> DataFrame:
    """One raw record per date of a daily series, with typed open, high, low, close and volume."""
    pages = accepted_pages(triaged, ALPHAVANTAGE).select(
        "run_id", "page_no", "symbol", "fetched_at", _daily_series().alias("series")
    )
    rows = pages.select(
        "run_id", "page_no", "symbol", "fetched_at",
        F.posexplode(F.map_entries("series")).alias("row_no", "day"),
    )
    symbol = trim_control("symbol")
    fields = F.col("day.value")
    keys = [F.lit("code"), F.lit("date")] + [F.lit(k) for _, k in DAILY_FIELDS]
    values = [json_string(symbol), json_string(F.col("day.key"))]
    for src, key in DAILY_FIELDS:
        raw = fields[src]
        if key == "volume":
            values.append(raw.try_cast("bigint").cast("string"))
        else:
            values.append(raw.try_cast("double").cast("string"))
    return rows.select(
        "run_id",
        "page_no",
        F.col("row_no").cast("int").alias("row_no"),
        F.lit(ALPHAVANTAGE_PROVIDER).alias("provider"),
        F.lit(DAILY_DATASET).alias("dataset"),
        symbol.alias("symbol"),
        "fetched_at",
        F.lit(False).alias("has_next_page"),
        F.map_from_arrays(F.array(*keys), F.array(*values)).alias("record"),
    )


# Expected-result SQL (DuckDB) for the triage above.
def _triage_sql() -> str:
    series = """json_extract(body, '$."Time Series (Daily)"')"""
    decimal = "'^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$'"
    whole = "'^[+-]?[0-9]+$'"

    def bad(field: str, pattern: str) -> str:
        value = f"""json_extract_string(day, '$."{field}"')"""
        return f"({value} IS NOT NULL AND NOT regexp_matches({value}, {pattern}))"

    checks = " OR ".join(
        [bad(f, decimal) for f in ("1. open", "2. high", "3. low", "4. close")] + [bad("5. volume", whole)]
    )
    return f"""
WITH pages AS (SELECT * FROM responses QUALIFY row_number() OVER (PARTITION BY run_id, page_no) = 1),
judged AS (
  SELECT run_id, page_no, provider_id, CASE
    WHEN lower(provider_id) NOT IN ('nasdaq', 'alphavantage') THEN 'unknown_provider'
    WHEN trim(body) = '' THEN 'empty_body'
    WHEN NOT json_valid(body) THEN 'invalid_json'
    WHEN lower(provider_id) = 'alphavantage' AND json_type(body) = 'OBJECT'
         AND list_contains(json_keys(body), 'Error Message') THEN 'error_message'
    WHEN lower(provider_id) = 'alphavantage' AND json_type(body) = 'OBJECT'
         AND list_contains(json_keys(body), 'Note') THEN 'note'
    WHEN lower(provider_id) = 'alphavantage' AND json_type(body) = 'OBJECT'
         AND list_contains(json_keys(body), 'Information') THEN 'information'
    WHEN lower(provider_id) = 'alphavantage'
         AND json_type({series}) IS DISTINCT FROM 'OBJECT' THEN 'missing_series'
    WHEN lower(provider_id) = 'alphavantage'
         AND coalesce(list_bool_or(list_transform(map_values(TRY_CAST({series} AS MAP(VARCHAR, JSON))),
                                                  lambda day: {checks})), false)
         THEN 'malformed_number'
  END AS reason
  FROM pages
)
SELECT run_id, page_no, provider_id, reason IS NULL AS accepted, reason FROM judged
"""


TRIAGE_RESPONSES_SQL = _triage_sql()


def _daily_sql() -> str:
    from tickvault.sources.frames import _duck_java_double

    trim = "regexp_replace(symbol, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"

    def number(field: str) -> str:
        return _duck_java_double(f"""TRY_CAST(json_extract_string(day, '$."{field}"') AS DOUBLE)""")

    volume = """CAST(TRY_CAST(json_extract_string(day, '$."5. volume"') AS BIGINT) AS VARCHAR)"""
    return f"""
WITH t AS ({TRIAGE_RESPONSES_SQL}),
r AS (SELECT * FROM responses QUALIFY row_number() OVER (PARTITION BY run_id, page_no) = 1),
pages AS (
  SELECT r.run_id, r.page_no, {trim} AS sym, r.fetched_at,
         TRY_CAST(json_extract(r.body, '$."Time Series (Daily)"') AS MAP(VARCHAR, JSON)) AS m
  FROM r JOIN t USING (run_id, page_no)
  WHERE t.accepted AND lower(r.provider_id) = 'alphavantage'
),
days AS (
  SELECT run_id, page_no, sym, fetched_at, unnest(map_keys(m)) AS d, unnest(map_values(m)) AS day,
         unnest(range(len(map_keys(m)))) AS i
  FROM pages
)
SELECT run_id, page_no, CAST(i AS INTEGER) AS row_no, 'AlphaVantage' AS provider,
       'ALPHAVANTAGE/TIME_SERIES_DAILY' AS dataset, sym AS symbol, fetched_at, false AS has_next_page,
       MAP {{'code': '"' || sym || '"', 'date': '"' || d || '"', 'open': {number("1. open")},
             'high': {number("2. high")}, 'low': {number("3. low")}, 'close': {number("4. close")},
             'volume': {volume}}} AS record
FROM days
"""


FLATTEN_DAILY_SERIES_SQL = _daily_sql()


def _datatable_sql() -> str:
    from tickvault.sources.frames import _duck_java_double

    trim = "regexp_replace(r.symbol, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"
    literal = f"""CASE json_type(c)
        WHEN 'NULL' THEN NULL
        WHEN 'DOUBLE' THEN {_duck_java_double("CAST(c AS DOUBLE)")}
        ELSE CAST(c AS VARCHAR) END"""
    return f"""
WITH t AS ({TRIAGE_RESPONSES_SQL}),
r AS (SELECT * FROM responses QUALIFY row_number() OVER (PARTITION BY run_id, page_no) = 1),
pages AS (
  SELECT r.run_id, r.page_no, r.dataset, {trim} AS sym, r.fetched_at,
         coalesce(json_extract_string(r.body, '$.meta.next_cursor_id') IS NOT NULL
                  AND trim(json_extract_string(r.body, '$.meta.next_cursor_id')) <> '', false) AS has_next_page,
         list_transform(CAST(json_extract(r.body, '$.datatable.columns') AS JSON[]),
                        lambda x: json_extract_string(x, '$.name')) AS names,
         CAST(json_extract(r.body, '$.datatable.data') AS JSON[]) AS data
  FROM r JOIN t USING (run_id, page_no)
  WHERE t.accepted AND lower(r.provider_id) = 'nasdaq'
),
rows AS (
  SELECT run_id, page_no, dataset, sym, fetched_at, has_next_page, names,
         unnest(data) AS row, unnest(range(len(data))) AS i
  FROM pages
),
cells AS (
  SELECT *, list_transform(CAST(row AS JSON[]), lambda c: {literal}) AS vals FROM rows
),
paired AS (
  SELECT *, least(len(names), len(vals)) AS n FROM cells
)
SELECT run_id, page_no, CAST(i AS INTEGER) AS row_no, 'NasdaqDataLink' AS provider, dataset, sym AS symbol,
       fetched_at, has_next_page,
       map_from_entries(list_filter(
           list_transform(range(1, n + 1), lambda k: {{'key': names[k], 'value': vals[k]}}),
           lambda e, j: NOT list_contains(names[j + 1:n], e.key))) AS record
FROM paired
"""


FLATTEN_DATATABLE_SQL = _datatable_sql()
