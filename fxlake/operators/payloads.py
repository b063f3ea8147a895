"""From landed payload text to flat quote rows.

A payload is one JSON object with header fields (``source`` or ``base``,
``timestamp``) and ``quotes: {date: {pair: rate}}``.  Parsing, both flattens
and all cleaning are narrow transformations: no shuffle happens before the
revision choice in :mod:`fxlake.operators.revisions`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import VariantType

from fxlake.functions import (filter_once, json_kind, parse_api_timestamp, strict_date, strict_parse_json,
                              variant_map, variant_number, variant_text)

DEFAULT_BASE = "USD"
# Payload fields holding {date: {pair: rate}}; ingest also accepts "rates", which
# staging ignores unless it is added here.
QUOTE_FIELDS = ("quotes",)


def select_payload(payloads: DataFrame, text_col: str = "raw_data", value_col: str = "value") -> Column:
    """The payload document: an already parsed VARIANT ``value`` column when the
    input has one and it is set, else the strictly parsed text."""
    parsed = strict_parse_json(F.col(text_col))
    if value_col in payloads.columns and isinstance(payloads.schema[value_col].dataType, VariantType):
        return F.coalesce(F.col(value_col), parsed)
    return parsed


def parse_payloads(payloads: DataFrame, text_col: str = "raw_data") -> DataFrame:
    """Add ``doc`` (the payload as VARIANT, NULL when unparsable) and
    ``parse_state``: 'null', 'not_json', 'not_object' or 'object'."""
    has_value = "value" in payloads.columns and isinstance(payloads.schema["value"].dataType, VariantType)
    text_object = F.col(text_col).rlike(r"^\s*\{")
    with_doc = payloads.withColumn("doc", select_payload(payloads, text_col))
    if has_value:
        given = F.col("value").isNotNull()
        with_doc = with_doc.withColumn("doc_kind", json_kind(F.col("value")))
        is_object = F.when(given, F.col("doc_kind") == "object").otherwise(text_object)
        missing = F.col(text_col).isNull() & ~given
    else:
        is_object = text_object
        missing = F.col(text_col).isNull()
    staged = with_doc.withColumn(
        "parse_state",
        F.when(missing, F.lit("null"))
        .when(F.col("doc").isNull(), F.lit("not_json"))
        .when(~is_object, F.lit("not_object"))
        .otherwise(F.lit("object")))
    return staged.drop("doc_kind") if has_value else staged


def extract_header(parsed: DataFrame, default_base: str | None = None,
                   quote_fields: tuple[str, ...] = QUOTE_FIELDS) -> DataFrame:
    """Header fields of object payloads, read as text: ``base_currency`` (upper
    of ``source``, else of ``base``), ``api_timestamp`` and its epoch-aware
    ``api_ts``, plus ``quotes`` (VARIANT): the first of ``quote_fields`` that is
    an object with entries, else the last of them.  Header ``end_date`` and ``privacy`` are not carried."""
    objects = filter_once(parsed, F.col("parse_state") == "object")
    doc = F.col("doc")
    base = F.upper(F.coalesce(variant_text(doc, "$.source"), variant_text(doc, "$.base")))
    *earlier, last = quote_fields
    quotes = [F.when(F.size(variant_map(doc, f"$.{name}")) > 0, F.try_variant_get(doc, f"$.{name}", "variant"))
              for name in earlier] + [F.try_variant_get(doc, f"$.{last}", "variant")]
    fields = objects.select(
        "payload_id", "landed_at", "doc",
        (base if default_base is None else F.coalesce(base, F.lit(default_base))).alias("base_currency"),
        variant_text(doc, "$.timestamp").alias("api_timestamp"),
        F.coalesce(*quotes).alias("quotes"),
    )
    return fields.select("payload_id", "landed_at", "doc", "base_currency", "api_timestamp",
                         parse_api_timestamp(F.col("api_timestamp")).alias("api_ts"), "quotes")


def payload_headers(payloads: DataFrame, quote_fields: tuple[str, ...] = QUOTE_FIELDS) -> DataFrame:
    """Objects only, with header fields and ``quotes`` (VARIANT, NULL when missing).

    Keeps ``payload_id``, ``landed_at`` and ``doc``; repeats stay.
    """
    return extract_header(parse_payloads(payloads), quote_fields=quote_fields)


def payload_documents(payloads: DataFrame) -> DataFrame:
    """One row per payload that is exactly one JSON object, with its header fields.

    Columns: payload_id, landed_at, base_currency, api_timestamp, api_ts, quote_dates.
    """
    entries = variant_map(F.col("quotes"))
    return payload_headers(payloads).select(
        "payload_id", "landed_at", "base_currency", "api_timestamp", "api_ts",
        F.when(entries.isNotNull(), F.size(entries)).cast("int").alias("quote_dates"),
    )


def _object_entries(df: DataFrame, column: str, key: str, value: str) -> DataFrame:
    """One row per entry of the JSON object in ``column`` (a VARIANT), as
    (``key``, ``value``) columns added to the row.  Arrays, scalars and NULL
    give no rows.  ``variant_explode`` runs as a generator: no join happens.
    """
    spark = df.sparkSession
    left = df.alias("o")
    exploded = left.lateralJoin(spark.tvf.variant_explode(F.col(f"o.{column}").outer()).alias("e"))
    keep = [F.col(f"o.{c}") for c in df.columns if c != column]
    return (exploded.where(F.col("e.key").isNotNull())
            .select(*keep, F.col("e.key").alias(key), F.col("e.value").alias(value)))


def flatten_dates(headers: DataFrame) -> DataFrame:
    """One row per entry of ``quotes``: ``date_key`` and ``date_value``.  A
    missing, empty, scalar or array ``quotes`` gives no rows."""
    return _object_entries(headers.drop("doc") if "doc" in headers.columns else headers,
                           "quotes", "date_key", "date_value")


def flatten_quotes(dates: DataFrame) -> DataFrame:
    """One row per pair inside each object-valued date entry: ``quote_key`` and
    ``quote_value``; other date values give no rows.  The date key is typed
    once per date entry (``end_date``, see :func:`cast_quotes`)."""
    dated = dates.withColumn("end_date", strict_date(F.col("date_key")))
    return _object_entries(dated, "date_value", "quote_key", "quote_value")


def cast_quotes(quotes: DataFrame) -> DataFrame:
    """Typed ``end_date`` (strict yyyy-MM-dd, else NULL) and ``rate`` (a JSON
    number or plain numeric text, else NULL)."""
    out = quotes if "end_date" in quotes.columns else quotes.withColumn("end_date", strict_date(F.col("date_key")))
    return out.withColumn("rate", variant_number(F.col("quote_value")))


def normalize_pairs(quotes: DataFrame, default_base: str = DEFAULT_BASE) -> DataFrame:
    """``base_currency`` defaulted to ``default_base`` when NULL (an empty base
    stays empty) and ``target_currency``: the uppercased pair key with one
    leading base code removed."""
    code = F.coalesce(F.col("base_currency"), F.lit(default_base))
    key = F.upper(F.col("quote_key"))
    with_base = quotes.withColumn("base_currency", code)
    base = F.col("base_currency")
    target = F.when(key.startswith(base), F.substring(key, F.length(base) + 1, 1 << 20)).otherwise(key)
    return with_base.withColumn("target_currency", target)


QUOTE_COLUMNS = ["payload_id", "landed_at", "date_key", "quote_key", "end_date", "base_currency",
                 "target_currency", "rate", "api_ts"]


def flatten_headers(headers: DataFrame, default_base: str = DEFAULT_BASE) -> DataFrame:
    """Quote rows of parsed payload headers: both flattens, typing and pair
    normalization, keeping the raw ``quote_value``."""
    base = headers.select("payload_id", "landed_at", "base_currency", "api_ts", "quotes")
    pairs = normalize_pairs(flatten_quotes(flatten_dates(base)), default_base)
    return cast_quotes(pairs).select(*QUOTE_COLUMNS, "quote_value")


def quote_rows(payloads: DataFrame, default_base: str = DEFAULT_BASE, keep_value: bool = False,
               quote_fields: tuple[str, ...] = QUOTE_FIELDS) -> DataFrame:
    """One row per (date, pair) entry of every payload, with typed date, base, target and rate.

    A NULL base defaults to ``default_base``; one leading base code is removed
    from the uppercased pair key.  ``keep_value`` keeps the raw VARIANT value.
    """
    flat = flatten_headers(payload_headers(payloads, quote_fields), default_base)
    return flat if keep_value else flat.drop("quote_value")


WELL_FORMED_COLUMNS = ["payload_id", "landed_at", "end_date", "base_currency", "target_currency", "rate", "api_ts"]


def drop_malformed(quotes: DataFrame) -> DataFrame:
    """Quotes with a valid date and a usable rate (all columns kept)."""
    return filter_once(quotes, F.col("end_date").isNotNull() & F.col("rate").isNotNull())


def well_formed(quotes: DataFrame) -> DataFrame:
    """Quotes with a valid date and a usable rate; runs before the revision choice
    so a broken newer revision never hides an older good rate."""
    return drop_malformed(quotes).select(*WELL_FORMED_COLUMNS)


def well_formed_quotes(payloads: DataFrame, default_base: str = DEFAULT_BASE,
                       quote_fields: tuple[str, ...] = QUOTE_FIELDS) -> DataFrame:
    return well_formed(quote_rows(payloads, default_base, quote_fields=quote_fields))


def quarantine_bad_quotes(payloads: DataFrame, default_base: str = DEFAULT_BASE) -> DataFrame:
    """Every flattened quote that staging drops, with 'bad_date' or 'bad_rate'."""
    quotes = quote_rows(payloads, default_base, keep_value=True)
    return (filter_once(quotes, F.col("end_date").isNull() | F.col("rate").isNull())
            .select(
                "payload_id", "date_key", "quote_key", "base_currency",
                F.to_json("quote_value").alias("raw_value"),
                F.when(F.col("end_date").isNull(), F.lit("bad_date")).otherwise(F.lit("bad_rate")).alias("reason"),
            ))


def unparsable_payloads(payloads: DataFrame) -> DataFrame:
    """Payload rows that yield no quote rows, with the first matching reason:
    null, not_json, not_object, no_quotes, empty_quotes."""
    parsed = parse_payloads(payloads)
    quotes = variant_map(F.col("doc"), "$.quotes")
    yields_rows = F.exists(
        F.map_values(quotes),
        lambda dv: F.coalesce(F.size(variant_map(dv)), F.lit(0)) > 0,
    )
    reason = (F.when(F.col("parse_state") != "object", F.col("parse_state"))
              .when(quotes.isNull(), F.lit("no_quotes"))
              .when(~yields_rows, F.lit("empty_quotes")))
    return filter_once(parsed.select("payload_id", "landed_at", reason.alias("reason")),
                       F.col("reason").isNotNull())
