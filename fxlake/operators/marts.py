"""Marts over the staged table: trailing window, trend, summary, chart datasets."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxlake.operators.staging import DEFAULT_TARGETS, rate_column


def _as_of(as_of) -> Column:
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, Column):
        return as_of
    return F.lit(as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(str(as_of)))


def trailing_window(staged: DataFrame, days: int, as_of=None) -> DataFrame:
    """Rows with ``end_date >= as_of - days``: inclusive, so days + 1 dates, and
    no upper bound, so later dates stay.

    On a staged table read from disk (partitioned by ``month``), the matching
    month predicate is added too so whole month folders are pruned.
    """
    lower = F.date_sub(_as_of(as_of), days)
    out = staged.where(F.col("end_date") >= lower)
    if "month" in staged.columns:
        out = out.where(F.col("month") >= F.date_format(lower, "yyyy-MM"))
    return out


def rate_trend(staged: DataFrame, as_of=None, days: int = 90,
               targets: Sequence[str] = DEFAULT_TARGETS) -> DataFrame:
    """Average rate per (end_date, base_currency) over the trailing window,
    ordered by date then base."""
    window = trailing_window(staged, days, as_of)
    aggs = [F.avg(rate_column(t)).alias(rate_column(t)) for t in targets]
    return window.groupBy("end_date", "base_currency").agg(*aggs).orderBy("end_date", "base_currency")


def summary_columns(targets: Sequence[str] = DEFAULT_TARGETS) -> list[str]:
    cols = ["base_currency", "observation_count"]
    for t in targets:
        cols += [f"{s}_{rate_column(t)}_30d" for s in ("avg", "min", "max")]
    return cols


def rate_summary(staged: DataFrame, as_of=None, days: int = 365,
                 targets: Sequence[str] = DEFAULT_TARGETS) -> DataFrame:
    """Per base: row count (NULL-rate rows included) and NULL-skipping average,
    lowest and highest of each rate over the trailing window.  Column names end
    in ``_30d`` whatever ``days`` is."""
    window = trailing_window(staged, days, as_of)
    aggs = [F.count(F.lit(1)).alias("observation_count")]
    for t in targets:
        c = rate_column(t)
        aggs += [F.avg(c).alias(f"avg_{c}_30d"), F.min(c).alias(f"min_{c}_30d"), F.max(c).alias(f"max_{c}_30d")]
    return window.groupBy("base_currency").agg(*aggs).orderBy("base_currency")


def chart_series(mart: DataFrame, chart: str, x: Column, measures: dict[str, str]) -> DataFrame:
    """Long chart rows (chart, base_currency, x, series, value) from a mart:
    one row per mart row and measure; NULL values stay as rows."""
    stacked = mart.select(
        F.lit(chart).alias("chart"), "base_currency", x.alias("x"),
        F.explode(F.array(*[F.struct(F.lit(series).alias("series"), F.col(col).cast("double").alias("value"))
                            for series, col in measures.items()])).alias("s"),
    )
    return stacked.select("chart", "base_currency", "x", "s.series", "s.value")


def dashboard_datasets(trend: DataFrame, summary: DataFrame) -> DataFrame:
    """The two dashboard datasets: EUR and GBP by date, and the three averages by base."""
    trend_rows = chart_series(trend, "trend", F.date_format("end_date", "yyyy-MM-dd"),
                              {"EUR": "eur_rate", "GBP": "gbp_rate"})
    summary_rows = chart_series(summary, "summary", F.col("base_currency"),
                                {c: c for c in ("avg_eur_rate_30d", "avg_gbp_rate_30d", "avg_inr_rate_30d")})
    return trend_rows.unionByName(summary_rows)
