"""Per-pair models of daily rate behaviour: a next-day forecast and a
return-based anomaly score.

Both learn from daily log returns (see
:func:`fxlake.operators.analytics.log_returns`) with grouped aggregations per
currency pair, so model fitting is one shuffle however long the history.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxlake.operators.analytics import PAIR, log_returns


def _date(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def rate_forecast_next_day(latest: DataFrame, lookback: int = 7, as_of=None) -> DataFrame:
    """Forecast each pair's rate for the day after its last quote.

    The forecast is the last rate grown by the mean of the pair's last
    ``lookback`` daily log returns (a drift random walk); a pair without
    returns keeps its last rate.  With ``as_of`` only quotes up to that date
    are used, which is how the model is back-tested.
    """
    history = latest if as_of is None else latest.where(F.col("end_date") <= F.lit(_date(as_of)))
    last = (history.groupBy(*PAIR).agg(F.max(F.struct("end_date", "rate")).alias("last"))
            .select(*PAIR, F.col("last.end_date").alias("last_date"), F.col("last.rate").alias("last_rate")))
    recent = Window.partitionBy(*PAIR).orderBy(F.col("end_date").desc())
    drift = (log_returns(history)
             .withColumn("k", F.row_number().over(recent))
             .where(F.col("k") <= lookback)
             .groupBy(*PAIR).agg(F.avg("log_return").alias("drift"), F.count(F.lit(1)).alias("returns_used")))
    joined = last.join(drift, PAIR, "left")
    return joined.select(
        *PAIR, "last_date", "last_rate",
        F.date_add("last_date", 1).alias("forecast_date"),
        (F.col("last_rate") * F.exp(F.coalesce("drift", F.lit(0.0)))).alias("forecast_rate"),
        F.coalesce("drift", F.lit(0.0)).alias("drift"),
        F.coalesce("returns_used", F.lit(0)).cast("bigint").alias("returns_used"),
    )


def fit_return_model(latest: DataFrame, train_end) -> DataFrame:
    """Normal daily behaviour per pair from returns dated before ``train_end``:
    count, mean and sample standard deviation of log returns."""
    train = log_returns(latest).where(F.col("end_date") < F.lit(_date(train_end)))
    return train.groupBy(*PAIR).agg(F.count(F.lit(1)).alias("n_train"), F.avg("log_return").alias("mean_return"),
                                    F.stddev_samp("log_return").alias("std_return"))


def score_anomalies(latest: DataFrame, model: DataFrame, score_from, z_threshold: float = 4.0,
                    max_abs_return: float = 0.10, min_train: int = 10) -> DataFrame:
    """Score latest quotes dated ``score_from`` or later.

    Reasons, first match wins: 'non_positive' for a rate <= 0; 'jump' when
    the absolute daily log return exceeds ``max_abs_return``; 'z_score' when
    the return lies more than ``z_threshold`` standard deviations from the
    pair's mean (needs ``min_train`` training returns).  ``reason`` is NULL
    for normal quotes.
    """
    start = F.lit(_date(score_from))
    scored = latest.where(F.col("end_date") >= start).select(*PAIR, "end_date", "rate")
    returns = log_returns(latest).where(F.col("end_date") >= start).select(*PAIR, "end_date", "log_return")
    z = (F.col("log_return") - F.col("mean_return")) / F.col("std_return")
    out = (scored.join(returns, [*PAIR, "end_date"], "left").join(model, PAIR, "left")
           .withColumn("z_score", F.when(F.col("std_return") > 0, z)))
    reason = (F.when(F.col("rate") <= 0, F.lit("non_positive"))
              .when(F.abs("log_return") > max_abs_return, F.lit("jump"))
              .when((F.col("n_train") >= min_train) & (F.abs("z_score") > z_threshold), F.lit("z_score")))
    return out.select(*PAIR, "end_date", "rate", "log_return", "z_score", reason.alias("reason"),
                      reason.isNotNull().alias("is_anomaly"))
