"""Analytics jobs over the latest quotes and the staged table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from fxlake.operators import analytics as an
from fxlake.operators import booking, conversion, payloads, revisions, staging
from fxlake.plans.rates import AS_OF
from fxlake.session import configure, reuse
from fxlake.sources import tables


def _latest(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return revisions.latest_quotes(payloads.well_formed_quotes(tables.rate_payloads_spread(spark, folder)))


def _staged(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return staging.stage_rates(payloads.well_formed_quotes(tables.rate_payloads_spread(spark, folder)))


def daily_rate_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Change of every latest rate against the previous quoted date of its pair."""
    return an.daily_rate_changes(_latest(spark, folder))


def rate_jump_alerts(spark: SparkSession, folder: str, threshold: float = 0.05) -> DataFrame:
    """Latest rates that are not positive or jump more than the threshold day over day."""
    return an.rate_jump_alerts(an.daily_rate_changes(_latest(spark, folder)), threshold)


def rolling_rate_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Seven-day trailing count, mean, deviation, lowest and highest rate per pair and date."""
    return an.rolling_rate_stats(_latest(spark, folder))


def rate_volatility_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly spread of daily log returns per pair."""
    return an.rate_volatility_monthly(_latest(spark, folder))


def top_movers(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """The ten pairs whose rate moved most over the last 30 days."""
    return an.top_movers(_latest(spark, folder), as_of)


def coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Dates missing from each base's staged series between its first and last date."""
    return an.coverage_gaps(_staged(spark, folder))


def gap_backfill_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of consecutive missing dates per base, as backfill ranges."""
    return an.gap_backfill_requests(_staged(spark, folder))


def filled_daily_rates(spark: SparkSession, folder: str) -> DataFrame:
    """A gap-free daily series per base with the last known rates carried forward."""
    return an.filled_daily_rates(_staged(spark, folder))


def stale_rate_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of three or more consecutive days on which a pair's rate did not change."""
    return an.stale_rate_runs(_latest(spark, folder))


def monthly_rate_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Average rates per base and month, per base, and overall."""
    return an.monthly_rate_rollup(_staged(spark, folder))


def cross_rate_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Quoted cross rates against the rates implied through a common base."""
    return an.cross_rate_consistency(reuse(_latest(spark, folder)))


def currency_reachability(spark: SparkSession, folder: str) -> DataFrame:
    """Per date, which currencies convert into which through quoted pairs, in how few hops."""
    from fxlake.operators.graph import currency_reachability as reach
    return reach(_latest(spark, folder))


def implied_cross_rates(spark: SparkSession, folder: str) -> DataFrame:
    """A chained conversion rate for every connected currency pair and date."""
    from fxlake.operators.graph import implied_cross_rates as chain
    return chain(_latest(spark, folder))


def rate_forecast_next_day(spark: SparkSession, folder: str) -> DataFrame:
    """Next-day rate forecast per pair from its recent daily returns."""
    from fxlake.operators.models import rate_forecast_next_day as forecast
    return forecast(reuse(_latest(spark, folder)))


# Quotes before this date train the anomaly model; later ones are scored.
ANOMALY_TRAIN_END = "2025-07-01"


def rate_anomaly_model(spark: SparkSession, folder: str, train_end: str = ANOMALY_TRAIN_END) -> DataFrame:
    """Quotes scored against each pair's learned daily behaviour, with anomaly reasons."""
    from fxlake.operators.models import fit_return_model, score_anomalies
    latest = reuse(_latest(spark, folder))
    return score_anomalies(latest, fit_return_model(latest, train_end), train_end)


def _converted(spark: SparkSession, folder: str) -> DataFrame:
    return conversion.convert_prices(tables.read_table(spark, folder, "product_prices"), _latest(spark, folder))


def rate_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Every product price in its wanted currency, by the latest rates up to its date."""
    return _converted(spark, folder).select("price_id", "from_currency", "to_currency", "rate", "rate_date", "legs",
                                            "converted")


def conversion_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Every product price as booked when it was recorded next to today's conversion,
    to show which amounts later corrections and backfills would change."""
    configure(spark)
    prices = tables.read_table(spark, folder, "product_prices")
    quotes = reuse(payloads.well_formed_quotes(tables.rate_payloads_spread(spark, folder)))
    return booking.restatements(booking.book_prices(prices, quotes),
                                conversion.convert_prices(prices, revisions.latest_quotes(quotes)))


def consensus_currency_values(spark: SparkSession, folder: str) -> DataFrame:
    """One consistent value per currency and date, fitted to the quotes of all bases."""
    from fxlake.operators.graph import consensus_currency_values as consensus
    return consensus(_latest(spark, folder))


def rate_revision_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every rate's revisions with the period in which each was the known one."""
    configure(spark)
    return revisions.revision_periods(payloads.well_formed_quotes(tables.rate_payloads_spread(spark, folder)))


def catalogue_value_by_currency(spark: SparkSession, folder: str, first: dt.date = dt.date(2023, 1, 31),
                                last: dt.date = dt.date(2025, 12, 31)) -> DataFrame:
    """The product catalogue in US dollars at each month's end, by the currency of the prices."""
    return conversion.catalogue_values(tables.read_table(spark, folder, "product_prices"), _latest(spark, folder),
                                       first, last)


def price_change_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each converted price's change comes from the price and how much from the rate."""
    return conversion.price_change_drivers(_converted(spark, folder))
