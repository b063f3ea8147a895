"""Ingest requests: validation, normalization and month-aligned chunk plans.

Everything here is row-local.  The chunk plan of a request is built as an
array with higher-order functions and exploded once, so planning needs no
shuffle and no per-row Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxlake.functions import split_codes, strip_space

# Defaults applied to a request that leaves a field out.
DEFAULT_CURRENCIES = ("USD", "EUR", "INR")
DEFAULT_MAX_DAYS = 365

# An ISO calendar date, optionally followed by 'T' or a space and a time of day.
_DATE_TEXT = (r"^([0-9]{4}-[0-9]{2}-[0-9]{2})"
              r"(?:[T ](?:[01][0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9](?:\.[0-9]+)?)?"
              r"(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)?)?$")


def _request_date(text: Column, today: Column) -> tuple[Column, Column]:
    """(date, is_valid) for a request date text."""
    t = strip_space(text)
    means_today = t.isNull() | (t == "") | (F.upper(t) == "TODAY")
    parsed = F.when(t.rlike(_DATE_TEXT), F.try_to_date(F.regexp_extract(t, _DATE_TEXT, 1), "yyyy-MM-dd"))
    value = F.when(means_today, today).otherwise(parsed)
    return value, value.isNotNull()


def normalize_requests(requests: DataFrame) -> DataFrame:
    """Validate and normalize requests.

    Dates: blank, NULL or 'today' (any case) is the UTC date of
    ``submitted_at``; otherwise an ISO date with an optional time part, which
    is dropped.  Reversed bounds are swapped.  Currencies default to
    USD, EUR, INR.  ``max_days`` defaults to 365 and must be an integer >= 1.
    Invalid rows keep ``valid`` false and the first bad field as ``reason``.
    """
    today = F.to_date("submitted_at")
    start, start_ok = _request_date(F.col("start_date"), today)
    end, end_ok = _request_date(F.col("end_date"), today)
    md_text = strip_space(F.col("max_days"))
    md_int = F.when(md_text.rlike(r"^[+-]?[0-9]+$"), md_text.try_cast("int"))
    md = F.when(md_text.isNull() | (md_text == ""), F.lit(DEFAULT_MAX_DAYS)).otherwise(md_int)
    md_ok = md.isNotNull() & (md >= 1)
    cur_text = strip_space(F.col("currencies"))
    currencies = (F.when(cur_text.isNull() | (cur_text == ""),
                         F.array(*[F.lit(c) for c in DEFAULT_CURRENCIES]))
                  .otherwise(split_codes(F.col("currencies"))))
    reason = (F.when(~start_ok, F.lit("start_date"))
              .when(~end_ok, F.lit("end_date"))
              .when(~md_ok, F.lit("max_days")))
    staged = requests.select(
        "request_id", start.alias("_s"), end.alias("_e"), currencies.alias("currencies"),
        md.alias("_m"), reason.alias("reason"),
    )
    valid = F.col("reason").isNull()
    return staged.select(
        "request_id",
        F.when(valid, F.least("_s", "_e")).alias("start_date"),
        F.when(valid, F.greatest("_s", "_e")).alias("end_date"),
        "currencies",
        F.when(valid, F.col("_m")).cast("int").alias("max_days"),
        valid.alias("valid"),
        "reason",
    )


def chunk_plan(start: Column, end: Column, max_days: Column) -> Column:
    """ARRAY<STRUCT<chunk_start, chunk_end>> tiling [start, end] with chunks
    inside one calendar month and at most ``max_days`` long; the day count
    restarts every month."""
    months = F.sequence(F.trunc(start, "MM"), F.trunc(end, "MM"), F.expr("INTERVAL 1 MONTH"))

    def month_chunks(m: Column) -> Column:
        lo = F.greatest(start, m)
        hi = F.least(end, F.last_day(m))
        days = F.least(max_days, F.datediff(hi, lo) + 1)  # a chunk never leaves the month
        return F.transform(
            F.sequence(F.lit(0), F.datediff(hi, lo), days),
            lambda off: F.struct(
                F.date_add(lo, off).alias("chunk_start"),
                F.least(hi, F.date_add(lo, off + days - 1)).alias("chunk_end"),
            ),
        )

    return F.flatten(F.transform(months, month_chunks))


def month_chunks(normalized: DataFrame) -> DataFrame:
    """One row per chunk of every valid request, numbered from 1 in date order."""
    valid = normalized.where("valid")
    plan = valid.select("request_id", "currencies",
                        F.posexplode(chunk_plan(F.col("start_date"), F.col("end_date"), F.col("max_days")))
                        .alias("pos", "c"))
    return plan.select(
        "request_id", (F.col("pos") + 1).cast("int").alias("chunk_no"),
        F.col("c.chunk_start").alias("chunk_start"), F.col("c.chunk_end").alias("chunk_end"),
        "currencies",
    )


def planned_chunk_counts(normalized: DataFrame) -> DataFrame:
    """Number of planned chunks per request (0 for an invalid request)."""
    plan = chunk_plan(F.col("start_date"), F.col("end_date"), F.col("max_days"))
    return normalized.select(
        "request_id", "valid",
        F.when(F.col("valid"), F.size(plan)).otherwise(F.lit(0)).cast("bigint").alias("planned_chunks"),
    )
