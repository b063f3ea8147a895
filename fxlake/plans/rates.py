"""Jobs over landed payloads: parsing, flattening, revision choice, staging,
marts, checks and payload profiles."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from fxlake.operators import marts, payloads, quality, revisions, staging
from fxlake.session import configure, reuse, work_path
from fxlake.sources import tables
from fxlake.sources.staged import read_staged, write_staged

# As-of date of the marts and reports.
AS_OF = dt.date(2025, 12, 31)


def _payloads(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return tables.rate_payloads_spread(spark, folder)


def _well_formed(spark: SparkSession, folder: str) -> DataFrame:
    return payloads.well_formed_quotes(_payloads(spark, folder))


def _staged(spark: SparkSession, folder: str) -> DataFrame:
    return staging.stage_rates(_well_formed(spark, folder))


def payload_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Landed payload rows that are exactly one JSON object, with the header fields staging reads."""
    return payloads.payload_documents(_payloads(spark, folder))


def quote_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every (date, pair) entry of every payload with typed date, base, target and rate."""
    return payloads.quote_rows(_payloads(spark, folder))


def well_formed_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Quote rows with a valid date and a usable rate, before any revision choice."""
    return _well_formed(spark, folder)


def latest_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """The latest revision of each (base, date, target) rate."""
    return revisions.latest_quotes(_well_formed(spark, folder))


def pivot_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Latest quotes pivoted to one row per (base, date) with EUR, GBP and INR rates."""
    return staging.pivot_rates(revisions.latest_quotes(_well_formed(spark, folder)))


def quarantine_bad_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Write the dropped quotes to a quarantine table and return it."""
    path = work_path(spark, "quarantine_bad_quotes")
    payloads.quarantine_bad_quotes(_payloads(spark, folder)).write.parquet(path)
    return spark.read.parquet(path)


def unparsable_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Write payload rows that yield no quotes to a quarantine table and return it."""
    path = work_path(spark, "unparsable_payloads")
    payloads.unparsable_payloads(_payloads(spark, folder)).write.parquet(path)
    return spark.read.parquet(path)


def stage_full_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the staged table from every landed payload, write it partitioned
    by month (replacing the whole table) and return it."""
    path = work_path(spark, "staged")
    write_staged(_staged(spark, folder), path, replace_all=True)
    return read_staged(spark, path)


def stage_rates_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """``stage_full_rebuild`` that also reads payloads with their quotes in a field
    ``rates``, which the API ingest accepts too."""
    path = work_path(spark, "staged")
    quotes = payloads.well_formed_quotes(_payloads(spark, folder), quote_fields=("quotes", "rates"))
    write_staged(staging.stage_rates(quotes), path, replace_all=True)
    return read_staged(spark, path).drop("loaded_at")


def staged_recent_window(spark: SparkSession, folder: str, as_of=AS_OF, days: int = 30) -> DataFrame:
    """Staged rows in the trailing window before the as-of date (both marts share this filter)."""
    window = marts.trailing_window(_staged(spark, folder), days, as_of)
    return window.drop("loaded_at")


def rate_trend(spark: SparkSession, folder: str, as_of=AS_OF, days: int = 90) -> DataFrame:
    """Trend mart: average EUR, GBP and INR rate per date and base over the trailing 90 days."""
    return marts.rate_trend(_staged(spark, folder), as_of, days)


def rate_summary(spark: SparkSession, folder: str, as_of=AS_OF, days: int = 365) -> DataFrame:
    """Summary mart: per base, observation count and average, lowest and highest rates in the window."""
    return marts.rate_summary(_staged(spark, folder), as_of, days)


def not_null_report(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """The 18 declared not-null checks on the staged table and both marts."""
    staged = reuse(_staged(spark, folder))
    return quality.not_null_report(staged, marts.rate_trend(staged, as_of, 90),
                                   marts.rate_summary(staged, as_of, 365))


def dashboard_datasets(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Chart rows behind the dashboard: EUR and GBP by date, three averages by base."""
    staged = reuse(_staged(spark, folder))
    return marts.dashboard_datasets(marts.rate_trend(staged, as_of, 90), marts.rate_summary(staged, as_of, 365))


def quote_revision_stats(spark: SparkSession, folder: str) -> DataFrame:
    """How much each rate was revised, next to the chosen value."""
    return revisions.quote_revision_stats(_well_formed(spark, folder))


def revision_ties(spark: SparkSession, folder: str) -> DataFrame:
    """Rates whose newest revisions disagree at the top timestamp, so only the tie rule decides."""
    return revisions.revision_ties(_well_formed(spark, folder))


def timestamp_format_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Payload counts per spelling of the API timestamp, with how many are unreadable."""
    from fxlake.operators.profiles import timestamp_format_profile as profile
    return profile(payloads.payload_documents(_payloads(spark, folder)))


def base_currency_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per base: payloads, quotes, well-formed quotes, targets and date span."""
    from fxlake.operators.profiles import base_currency_profile as profile
    headers = reuse(payloads.payload_headers(_payloads(spark, folder)).drop("doc"))
    documents = headers.select("payload_id", "landed_at", "base_currency")
    return profile(documents, payloads.flatten_headers(headers).drop("quote_value"))


def heavy_hitter_bases(spark: SparkSession, folder: str) -> DataFrame:
    """The five bases with the most landed payloads and their share, for sizing partitions."""
    from fxlake.operators.profiles import heavy_hitter_bases as top_bases
    return top_bases(payloads.payload_documents(_payloads(spark, folder)))


def late_landing_report(spark: SparkSession, folder: str) -> DataFrame:
    """Well-formed quotes per base and landing month, and how many landed too late for the lookback."""
    from fxlake.operators.profiles import late_landing_report as report
    return report(_well_formed(spark, folder))


def approx_distinct_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct (base, date, target) rates landed per month."""
    from fxlake.operators.profiles import approx_distinct_quotes as estimate
    return estimate(_well_formed(spark, folder))


def approx_rate_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate 5th, 50th and 95th percentile of each pair's latest rates."""
    from fxlake.operators.profiles import approx_rate_quantiles as estimate
    return estimate(revisions.latest_quotes(_well_formed(spark, folder)))
