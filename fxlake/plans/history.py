"""Jobs that look at the staged table across time: the incremental cutoff, a
snapshot as a rebuild would have produced it earlier, and the end-to-end
refresh from the API call log to the marts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fxlake.operators import incremental as inc
from fxlake.operators import marts, payloads, staging
from fxlake.plans import ingest
from fxlake.plans.rates import AS_OF
from fxlake.plans.staged_table import publish_views
from fxlake.session import configure, work_path
from fxlake.sources import raw, tables
from fxlake.sources.staged import read_staged, write_staged

# Landing time up to which the staged table is taken as already built.
CUTOFF_TARGET_LANDED_BEFORE = "2025-07-01 00:00:00"
# Landing time of the reproduced snapshot.
SNAPSHOT_LANDED_BY = "2025-01-01 00:00:00"


def utc_time(text: str) -> Column:
    """A timestamp literal read in the session zone (UTC)."""
    return F.to_timestamp(F.lit(text))


def staged_from(landed: DataFrame) -> DataFrame:
    return staging.stage_rates(payloads.well_formed_quotes(landed))


def incremental_cutoff(spark: SparkSession, folder: str, target_landed_before: str = CUTOFF_TARGET_LANDED_BEFORE,
                       lookback_days: int = inc.DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    """Restaged rows an incremental run may write, with the staged table as it
    stood when ``target_landed_before`` was reached."""
    configure(spark)
    landed = tables.rate_payloads_spread(spark, folder)
    target = staged_from(landed.where(F.col("landed_at") < utc_time(target_landed_before)))
    cutoff = inc.incremental_cutoff(target, lookback_days)
    recent = inc.incremental_filter(payloads.well_formed_quotes(landed), cutoff)
    return staging.stage_rates(recent).drop("loaded_at")


def staged_snapshot_as_of(spark: SparkSession, folder: str, landed_by: str = SNAPSHOT_LANDED_BY) -> DataFrame:
    """The staged table a full rebuild would have produced from payloads landed by ``landed_by``."""
    configure(spark)
    landed = tables.spread(tables.rate_payloads(spark, folder).where(F.col("landed_at") <= utc_time(landed_by)))
    return staged_from(landed).drop("loaded_at")


def end_to_end_refresh(spark: SparkSession, folder: str, as_of=AS_OF, days: int = 365) -> DataFrame:
    """From the API call log to the marts: land every accepted chunk, read the
    raw folder back, stage it into a month-partitioned table, publish trend and
    summary as views and return the summary."""
    configure(spark)
    root = work_path(spark, "raw")
    ingest.land_accepted(tables.rate_responses(spark, folder), root)
    landed = raw.read_raw(spark, root).select(
        "payload_id", "raw_data", F.lit(None).cast("timestamp").alias("landed_at"))
    staged_path = work_path(spark, "staged")
    write_staged(staged_from(landed), staged_path, replace_all=True)
    publish_views(spark, staged_path, as_of, 90, days)
    return spark.table("rate_summary")


def rate_summary_from_table(spark: SparkSession, staged_path: str, as_of=AS_OF, days: int = 365) -> DataFrame:
    return marts.rate_summary(read_staged(spark, staged_path, keep_month=True), as_of, days)
