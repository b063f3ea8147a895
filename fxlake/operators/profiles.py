"""Profiles of the raw landing zone: timestamp spellings, base coverage, hot
bases, late landings and cheap approximate counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxlake.operators.payloads import DEFAULT_BASE


def timestamp_kind(api_timestamp: str = "api_timestamp", api_ts: str = "api_ts"):
    text = F.col(api_timestamp)
    n = F.length(text)
    digits = text.rlike(r"^[0-9]+$")
    return (F.when(text.isNull(), F.lit("missing"))
            .when(digits & (n <= 11), F.lit("epoch_s"))
            .when(digits & (n <= 14), F.lit("epoch_ms"))
            .when(F.col(api_ts).isNotNull(), F.lit("iso"))
            .otherwise(F.lit("other")))


def timestamp_format_profile(documents: DataFrame) -> DataFrame:
    """Payloads per timestamp spelling and how many of them are unreadable."""
    return (documents
            .groupBy(timestamp_kind().alias("ts_kind"))
            .agg(F.count(F.lit(1)).alias("payloads"),
                 F.count_if(F.col("api_ts").isNull()).alias("unreadable")))


def base_currency_profile(documents: DataFrame, quotes: DataFrame, default_base: str = DEFAULT_BASE) -> DataFrame:
    """Per base of the quote rows: payloads, quotes, well-formed quotes,
    distinct targets and the well-formed date span."""
    docs = (documents
            .groupBy(F.coalesce("base_currency", F.lit(default_base)).alias("base_currency"))
            .agg(F.count(F.lit(1)).alias("payloads")))
    good = F.col("end_date").isNotNull() & F.col("rate").isNotNull()
    q = quotes.groupBy("base_currency").agg(
        F.count(F.lit(1)).alias("quotes"),
        F.count_if(good).alias("well_formed"),
        F.count_distinct(F.when(good, F.col("target_currency"))).alias("targets"),
        F.min(F.when(good, F.col("end_date"))).alias("first_date"),
        F.max(F.when(good, F.col("end_date"))).alias("last_date"),
    )
    return (q.join(docs, "base_currency", "left")
            .select("base_currency", F.coalesce("payloads", F.lit(0)).cast("bigint").alias("payloads"),
                    "quotes", "well_formed", "targets", "first_date", "last_date"))


def heavy_hitter_bases(documents: DataFrame, top: int = 5, default_base: str = DEFAULT_BASE) -> DataFrame:
    """The ``top`` bases by landed payloads and their share of all payloads."""
    counts = (documents
              .groupBy(F.coalesce("base_currency", F.lit(default_base)).alias("base_currency"))
              .agg(F.count(F.lit(1)).alias("payloads")))
    total = counts.select(F.sum("payloads")).scalar()
    ranked = counts.select("base_currency", "payloads", (F.col("payloads") / total).alias("share"))
    # One row per base reaches the ordering: the distinct bases are a small set.
    top_rows = ranked.orderBy(F.desc("payloads"), F.asc("base_currency")).limit(top)
    return top_rows.select(
        F.row_number().over(Window.orderBy(F.desc("payloads"), F.asc("base_currency"))).cast("int").alias("rank_no"),
        "base_currency", "payloads", "share")


def late_landing_report(well_formed: DataFrame, late_after_days: int = 2) -> DataFrame:
    """Per (base, landing month): quotes, quotes landing more than
    ``late_after_days`` after their date, and the greatest lag."""
    lag = F.datediff(F.to_date("landed_at"), F.col("end_date"))
    return (well_formed
            .select("base_currency", F.date_format("landed_at", "yyyy-MM").alias("landed_month"), lag.alias("lag"))
            .groupBy("base_currency", "landed_month")
            .agg(F.count(F.lit(1)).alias("quotes"),
                 F.count_if(F.col("lag") > late_after_days).alias("late_quotes"),
                 F.max("lag").cast("int").alias("max_lag_days")))


def approx_distinct_quotes(well_formed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct (base, date, target) per landing month."""
    key = F.concat_ws("|", "base_currency", F.col("end_date").cast("string"), "target_currency")
    return (well_formed
            .groupBy(F.date_format("landed_at", "yyyy-MM").alias("landed_month"))
            .agg(F.approx_count_distinct(key, rsd).cast("double").alias("approx_distinct")))


def approx_rate_quantiles(latest: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentile of each pair's latest rates."""
    q = F.percentile_approx("rate", [0.05, 0.5, 0.95], accuracy)
    return (latest
            .groupBy("base_currency", "target_currency")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("base_currency", "target_currency", "n",
                    F.col("q")[0].alias("p05"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p95")))
