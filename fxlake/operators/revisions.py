"""Revision choice: one quote per (base, date, target).

The same rate arrives in many payloads (daily month-to-date refetches,
backfills).  The latest revision wins: newest API timestamp, a missing
timestamp ranking below every timestamp, then the greater payload id, then
the greater rate.  The choice is a ``max`` over a struct, so Spark combines
partial winners on the map side before the shuffle and a hot key never
gathers its raw rows in one task.  The result depends on no row order,
repeat or partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUOTE_KEY = ["base_currency", "end_date", "target_currency"]


def revision_rank(ts: str = "api_ts", tie: str = "payload_id", value: str = "rate") -> Column:
    """Struct whose maximum is the winning revision."""
    return F.struct(
        F.col(ts).isNotNull().alias("has_ts"),
        F.col(ts).alias("api_ts"),
        F.col(tie).alias("payload_id"),
        F.col(value).alias("rate"),
    )


def latest_per_key(rows: DataFrame, keys, order: Column, carry=()) -> DataFrame:
    """Top-1 row per key: the row whose ``order`` struct is greatest.

    ``order`` is a struct compared field by field (put a NULL-flag field first
    where NULL must rank lowest); ``carry`` names extra columns to return from
    the winning row.  Runs as one aggregation with map-side partial winners.
    """
    keys = list(keys)
    fields = [f.name for f in rows.select(order.alias("o")).schema["o"].dataType.fields]
    won = rows.groupBy(*keys).agg(F.max(F.struct(order.alias("o"), *[F.col(c) for c in carry])).alias("w"))
    return won.select(*keys, *[F.col(f"w.o.{f}").alias(f) for f in fields], *[F.col(f"w.{c}").alias(c) for c in carry])


def latest_quotes(well_formed: DataFrame) -> DataFrame:
    """The winning revision per (base_currency, end_date, target_currency).

    Columns: base_currency, end_date, target_currency, rate, api_ts, payload_id.
    """
    won = latest_per_key(well_formed, QUOTE_KEY, revision_rank())
    return won.select(*QUOTE_KEY, "rate", "api_ts", "payload_id")


def revision_periods(well_formed: DataFrame) -> DataFrame:
    """Every quote that was ever the winning revision of its key, with the period
    in which it was, by the landing times of payloads.

    Columns: base_currency, end_date, target_currency, known_from, known_to (NULL
    while nothing has replaced it), rate, api_ts, payload_id.  A key's periods
    follow each other without gap.
    """
    # One row for each key and landing time that brings a winner of its own.  A key's
    # quotes meet first, so that they are shuffled and sorted once for all steps.
    landed = well_formed.repartition(*QUOTE_KEY).groupBy(*QUOTE_KEY, F.col("landed_at").alias("known_from")).agg(
        F.max(revision_rank()).alias("w"))
    by_landing = Window.partitionBy(*QUOTE_KEY).orderBy("known_from")
    won = (landed.withColumn("w", F.max("w").over(by_landing))
           .withColumn("before", F.lag("w").over(by_landing))
           .where(~F.col("w").eqNullSafe(F.col("before"))))
    return won.select(*QUOTE_KEY, "known_from", F.lead("known_from").over(by_landing).alias("known_to"),
                      "w.rate", "w.api_ts", "w.payload_id")


def quote_revision_stats(well_formed: DataFrame) -> DataFrame:
    """How much each rate was revised, next to the chosen value."""
    stats = well_formed.groupBy(*QUOTE_KEY).agg(
        F.count(F.lit(1)).alias("revisions"),
        F.count_distinct("payload_id").alias("payloads"),
        F.min("rate").alias("min_rate"),
        F.max("rate").alias("max_rate"),
        F.max(revision_rank()).alias("w"),
    )
    return stats.select(
        *QUOTE_KEY, "revisions", "payloads", "min_rate", "max_rate",
        F.when(F.col("min_rate") > 0, F.col("max_rate") / F.col("min_rate") - 1).alias("spread"),
        F.col("w.rate").alias("chosen_rate"),
    )


def revision_ties(well_formed: DataFrame) -> DataFrame:
    """Keys whose newest revisions (greatest api_ts, or all rows when every
    api_ts is NULL) hold two or more distinct rates."""
    distinct_values = well_formed.select(*QUOTE_KEY, "api_ts", "rate").distinct()
    per_ts = distinct_values.groupBy(*QUOTE_KEY, "api_ts").agg(F.count(F.lit(1)).alias("candidates"))
    top = per_ts.groupBy(*QUOTE_KEY).agg(
        F.max(F.struct(F.col("api_ts").isNotNull().alias("has_ts"), F.col("api_ts"),
                       F.col("candidates"))).alias("top"))
    return (top
            .where(F.col("top.candidates") >= 2)
            .select(*QUOTE_KEY, F.col("top.candidates").alias("candidates"),
                    (~F.col("top.has_ts")).alias("null_ts")))
