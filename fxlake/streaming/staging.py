"""Keep the staged table current from a stream of landed payloads.

The batch merge rule, applied once per UTC landing day D in day order, is:
cutoff_D = (greatest staged end_date before D) - 1 day, then restage every
(base, date) on or after cutoff_D from all payloads landed so far and upsert.
Because the greatest staged date before D is the greatest well-formed quote
date landed before D, and cutoffs never decrease, the result of that loop is
exactly: keep each quote landed on day L when ``end_date >= cutoff_L``, take
the latest revision per (base, date, target) among kept quotes, and pivot.

The stream maintains that incrementally in ``foreachBatch``:

* a day log: per landing day its cutoff (fixed the first time the day is
  seen) and its greatest quote date, one folder per batch id;
* the long table of winning kept quotes with their timestamps, partitioned by
  month, updated with the revision ``max`` only in the months a batch touches;
* the staged table, where the keys a batch touched are restaged from the long
  table and upserted month by month.

Months are replaced in one step and every write is idempotent, so a replayed
batch or a restart at any point gives the same final table.  :func:`stage_by_landing_days` computes the same
table in batch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fxlake.operators.incremental import DEFAULT_LOOKBACK_DAYS, EMPTY_TARGET_MARK
from fxlake.operators.payloads import well_formed_quotes
from fxlake.operators.revisions import QUOTE_KEY
from fxlake.operators.staging import DEFAULT_TARGETS, period_columns, rate_column
from fxlake.plans.staged_table import upsert_rows
from fxlake.session import checkpoint_dir, reuse
from fxlake.sources.months import PARTITION, if_exists, read_months, replace_months
from fxlake.streaming.sources import payload_stream

DAY_LOG_SCHEMA = "landed_date DATE, cutoff DATE, day_max DATE, batch_id BIGINT"
LONG_SCHEMA = ("base_currency STRING, end_date DATE, target_currency STRING, rate DOUBLE, api_ts TIMESTAMP, "
               "payload_id STRING, landed_at TIMESTAMP, month STRING")


def _rank():
    """Revision order of kept quotes; among identical revisions the later landing wins."""
    return F.struct(F.col("api_ts").isNotNull().alias("has_ts"), "api_ts", "payload_id", "rate", "landed_at")


def stage_by_landing_days(payloads: DataFrame, lookback_days: int = DEFAULT_LOOKBACK_DAYS,
                          targets=DEFAULT_TARGETS, loaded_at=None) -> DataFrame:
    """Batch form of the streaming result: the staged table after applying the
    merge rule once per landing day, from an empty table."""
    wf = well_formed_quotes(payloads).withColumn("landed_date", F.to_date("landed_at"))
    days = wf.groupBy("landed_date").agg(F.max("end_date").alias("day_max"))
    before = Window.orderBy("landed_date").rowsBetween(Window.unboundedPreceding, -1)
    # One row per landing day: bounded by the calendar, so the window stays small.
    cutoffs = days.select("landed_date", F.date_sub(F.coalesce(F.max("day_max").over(before), F.lit(EMPTY_TARGET_MARK)),
                                                    lookback_days).alias("cutoff"))
    kept = wf.join(cutoffs, "landed_date").where(F.col("end_date") >= F.col("cutoff"))
    return _pivot(kept, targets, loaded_at)


def _pivot(kept: DataFrame, targets, loaded_at) -> DataFrame:
    rank = _rank()
    aggs = [F.max(F.when(F.col("target_currency") == t, rank)).alias(f"w_{i}") for i, t in enumerate(targets)]
    wide = (kept.groupBy("base_currency", "end_date").agg(*aggs)
            .select("base_currency", "end_date",
                    *[F.col(f"w_{i}.rate").alias(rate_column(t)) for i, t in enumerate(targets)]))
    return period_columns(wide, loaded_at, targets)


class StagingBatch:
    """The ``foreachBatch`` function of the staged-table stream."""

    def __init__(self, staged_path: str, state_path: str, lookback_days: int = DEFAULT_LOOKBACK_DAYS,
                 targets=DEFAULT_TARGETS):
        self.staged_path = staged_path
        self.days_path = f"{state_path.rstrip('/')}/days"
        self.long_path = f"{state_path.rstrip('/')}/quotes"
        self.lookback = dt.timedelta(days=lookback_days)
        self.targets = tuple(targets)

    def _prior_days(self, spark: SparkSession, batch_id: int) -> dict:
        log = if_exists(lambda: spark.read.schema(DAY_LOG_SCHEMA).parquet(self.days_path))
        if log is None:
            return {}
        first = log.where(F.col("batch_id") < batch_id).groupBy("landed_date").agg(F.min(F.struct("batch_id", "cutoff")).alias("f"),
                                              F.max("day_max").alias("day_max"))
        return {r["landed_date"]: (r["f"]["cutoff"], r["day_max"]) for r in first.collect()}

    def _read_long(self, spark: SparkSession, months: list[str]) -> DataFrame:
        stored = if_exists(lambda: read_months(spark, self.long_path))
        if stored is None:
            return spark.createDataFrame([], LONG_SCHEMA)
        return stored.where(F.col(PARTITION).isin(months)).drop("version")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        checkpoint_dir(spark)
        wf = reuse(well_formed_quotes(batch).withColumn("landed_date", F.to_date("landed_at"))
                   .withColumn(PARTITION, F.date_format("end_date", "yyyy-MM"))
                   .select(*QUOTE_KEY, "rate", "api_ts", "payload_id", "landed_at", "landed_date", PARTITION))
        # Greatest quote date per (landing day, month): gives each day's high-water
        # mark and, once cutoffs are known, the months this batch touches.
        # One row per (landing day, quote month) of this batch: bounded by the calendar.
        stats = wf.groupBy("landed_date", PARTITION).agg(F.max("end_date").alias("m")).collect()
        if not stats:
            return
        day_max: dict = {}
        for r in stats:
            day_max[r["landed_date"]] = max(day_max.get(r["landed_date"], r["m"]), r["m"])
        prior = self._prior_days(spark, batch_id)
        known_max = {d: m for d, (_, m) in prior.items()}
        log = []
        for day in sorted(day_max):
            if day in prior:
                cutoff = prior[day][0]
            else:
                earlier = [m for d, m in known_max.items() if d < day and m is not None]
                cutoff = (max(earlier) if earlier else EMPTY_TARGET_MARK) - self.lookback
            known_max[day] = max(x for x in (known_max.get(day), day_max[day]) if x is not None)
            log.append((day, cutoff, known_max[day], batch_id))
        (spark.createDataFrame(log, DAY_LOG_SCHEMA).coalesce(1).write.mode("overwrite")
         .parquet(f"{self.days_path}/batch_id={batch_id}"))
        cutoffs = {day: cutoff for day, cutoff, _, _ in log}
        months = sorted({r[PARTITION] for r in stats if r["m"] >= cutoffs[r["landed_date"]]})
        if not months:
            return
        by_day = spark.createDataFrame(list(cutoffs.items()), "landed_date DATE, cutoff DATE")
        kept = (wf.join(by_day, "landed_date").where(F.col("end_date") >= F.col("cutoff"))
                .drop("landed_date", "cutoff"))
        both = self._read_long(spark, months).unionByName(kept)
        folded = (both.groupBy(*QUOTE_KEY).agg(F.max(_rank()).alias("w"))
                  .select(*QUOTE_KEY, "w.rate", "w.api_ts", "w.payload_id", "w.landed_at"))
        replace_months(folded.withColumn(PARTITION, F.date_format("end_date", "yyyy-MM")), self.long_path)
        touched = kept.select("base_currency", "end_date").distinct()
        updates = _pivot(self._read_long(spark, months).join(touched, ["base_currency", "end_date"], "left_semi"),
                         self.targets, None)
        upsert_rows(spark, updates, self.staged_path)


def start_stage_stream(spark: SparkSession, source: str, staged_path: str, state_path: str, checkpoint: str,
                       lookback_days: int = DEFAULT_LOOKBACK_DAYS,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the staged-table stream over arriving payload files; it runs until
    the arrived files are consumed and resumes from ``checkpoint``."""
    return (payload_stream(spark, source, max_files_per_trigger).writeStream
            .option("checkpointLocation", checkpoint)
            .foreachBatch(StagingBatch(staged_path, state_path, lookback_days))
            .trigger(availableNow=True)
            .start())


stream_stage = start_stage_stream

__all__ = ["stage_by_landing_days", "StagingBatch", "start_stage_stream", "stream_stage"]
