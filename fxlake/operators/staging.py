"""The staged daily table: one row per (base_currency, end_date) with a rate
column per target currency.

:func:`stage_rates` fuses the revision choice and the pivot into a single
aggregation on (base_currency, end_date): the winning revision of each target
is a conditional ``max`` over the revision struct.  That is one shuffle, with
map-side partial aggregation, instead of one per step.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxlake.operators.revisions import revision_rank

DEFAULT_TARGETS = ("EUR", "GBP", "INR")
STAGED_KEY = ["base_currency", "end_date"]


def rate_column(target: str) -> str:
    return f"{target.lower()}_rate"


def staged_columns(targets: Sequence[str] = DEFAULT_TARGETS, with_loaded_at: bool = True) -> list[str]:
    cols = ["start_date", "end_date", "base_currency"] + [rate_column(t) for t in targets]
    return cols + (["loaded_at"] if with_loaded_at else [])


def pivot_rates(latest: DataFrame, targets: Sequence[str] = DEFAULT_TARGETS) -> DataFrame:
    """Long latest quotes to one row per (base_currency, end_date); a missing
    target is NULL and a key quoted only in other targets keeps an all-NULL row."""
    aggs = [F.max(F.when(F.col("target_currency") == t, F.col("rate"))).alias(rate_column(t)) for t in targets]
    return latest.groupBy(*STAGED_KEY).agg(*aggs)


def period_columns(wide: DataFrame, loaded_at=None, targets: Sequence[str] = DEFAULT_TARGETS) -> DataFrame:
    """Add ``start_date`` (the day before ``end_date``) and the load time."""
    stamp = F.current_timestamp() if loaded_at is None else F.lit(loaded_at).cast("timestamp")
    return wide.select(
        F.date_sub("end_date", 1).alias("start_date"), "end_date", "base_currency",
        *[rate_column(t) for t in targets], stamp.alias("loaded_at"),
    )


def stage_rates(well_formed: DataFrame, targets: Sequence[str] = DEFAULT_TARGETS, loaded_at=None) -> DataFrame:
    """Staged rows from well-formed quotes: latest revision per target, pivoted.

    Equivalent to ``pivot_rates(latest_quotes(q))`` plus period columns, in one
    aggregation.
    """
    rank = revision_rank()
    aggs = [F.max(F.when(F.col("target_currency") == t, rank)).alias(f"w_{i}") for i, t in enumerate(targets)]
    grouped = well_formed.groupBy(*STAGED_KEY).agg(*aggs)
    wide = grouped.select(*STAGED_KEY, *[F.col(f"w_{i}.rate").alias(rate_column(t)) for i, t in enumerate(targets)])
    return period_columns(wide, loaded_at, targets)
