"""Text rules shared by the feeds, catalog and display jobs, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickvault.functions.values import as_column

# Characters up to U+0020 (space and control characters), trimmed from field names.
CONTROL_OR_SPACE = r"[\x00-\x20]"
# White space trimmed from typed symbols: ASCII white space plus the Unicode space separators.
WHITE_SPACE = r"[\s\u00A0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000\uFEFF]"


def trim_control(c: Column | str) -> Column:
    """Strip leading and trailing characters up to U+0020 (``trim`` alone leaves tabs)."""
    return F.regexp_replace(as_column(c), rf"^{CONTROL_OR_SPACE}+|{CONTROL_OR_SPACE}+$", "")


def trim_white(c: Column | str) -> Column:
    """Strip surrounding white space, Unicode spaces included."""
    return F.regexp_replace(as_column(c), rf"^{WHITE_SPACE}+|{WHITE_SPACE}+$", "")


def normalize_key(c: Column | str) -> Column:
    """A raw field name in warehouse key form: trimmed, lower case, spaces as underscores."""
    return F.replace(F.lower(trim_control(c)), F.lit(" "), F.lit("_"))


def last_segment(c: Column | str) -> Column:
    """The last non-empty ``/`` segment of an id, else the id itself."""
    c = as_column(c)
    parts = F.filter(F.split(c, "/"), lambda s: s != F.lit(""))
    return F.coalesce(F.try_element_at(parts, F.lit(-1)), c)


def requested_symbol(c: Column | str) -> Column:
    """A typed ingestion symbol: trimmed, then its last non-empty ``/`` segment when it has one."""
    t = trim_white(c)
    return F.when(t.contains("/"), last_segment(t)).otherwise(t)


def json_string(c: Column | str) -> Column:
    """Text as a JSON string literal, quoted and escaped; null stays null."""
    c = as_column(c)
    return F.when(c.isNotNull(), F.regexp_extract(F.to_json(F.struct(c.alias("v"))), r'^\{"v":(.*)\}$', 1))


def instant_text(ts: Column | str) -> Column:
    """An instant as ``2025-01-01T00:00:00Z``, with ``.SSS`` before ``Z`` when the milliseconds are not zero."""
    text = F.date_format(as_column(ts), "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")
    return F.regexp_replace(text, r"\.000Z$", "Z")


def classify_asset_type(provider: Column | str, dataset: Column | str) -> Column:
    """CRYPTO, STOCK or MARKET from the provider and dataset names, case ignored."""
    p = F.lower(as_column(provider))
    d = F.lower(as_column(dataset))
    crypto = d.contains("bitfinex") | d.contains("crypto") | p.contains("crypto")
    stock = p.contains("alpha") | d.contains("stock") | d.contains("equity")
    return (
        F.when(F.coalesce(crypto, F.lit(False)), F.lit("CRYPTO"))
        .when(F.coalesce(stock, F.lit(False)), F.lit("STOCK"))
        .otherwise(F.lit("MARKET"))
    )


# Display classes: the first substring rule that matches the lower-cased class text wins.
ASSET_CLASS_RULES = [
    (("crypto",), "Crypto"),
    (("stock", "equity"), "Stock"),
    (("commodity",), "Commodity"),
    (("forex", "fx"), "Forex"),
    (("bond",), "Bond"),
]


def display_asset_class(raw_class: Column | str) -> Column:
    """Map class text to Crypto, Stock, Commodity, Forex or Bond, else keep the text."""
    raw = as_column(raw_class)
    low = F.lower(raw)
    expr = None
    for needles, label in ASSET_CLASS_RULES:
        cond = None
        for n in needles:
            cond = low.contains(n) if cond is None else (cond | low.contains(n))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(raw)


def parse_document(rows: DataFrame, text: str, name: str) -> DataFrame:
    """Adds ``name``: the one JSON document that column ``text`` consists of, or null for any other text.

    Spark's parser ignores what follows the first document. So the text is parsed as an array's first
    element, with its own hash as the second: anything behind the document displaces or hides the hash."""
    own_hash = F.xxhash64(text)
    pair = F.try_parse_json(F.concat(F.lit("["), F.col(text), F.lit(","), own_hash.cast("string"), F.lit("]")))
    whole = F.try_variant_get("_pair", "$[1]", "bigint") == own_hash
    document = F.when(whole, F.try_variant_get("_pair", "$[0]", "variant"))
    return rows.withColumn("_pair", pair).withColumn(name, document).drop("_pair")
