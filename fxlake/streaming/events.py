"""Streaming jobs over run notifications."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fxlake.operators.events import run_event_routing
from fxlake.streaming.sinks import read_latest_rows, versioned_batch_writer
from fxlake.streaming.sources import event_stream

HOURLY_KEY = ["window_start", "status_key", "route"]
HOURLY_SCHEMA = "window_start TIMESTAMP, status_key STRING, route STRING, events BIGINT"


def start_event_routing(spark: SparkSession, source: str, output: str, checkpoint: str, project: str,
                        environment: str, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Route every arriving notification and append the rows to a Parquet table.

    The file sink and the checkpoint together write each row exactly once
    across stops and restarts.  Runs until the arrived files are consumed.
    """
    routed = run_event_routing(event_stream(spark, source, max_files_per_trigger), project, environment)
    return (routed.writeStream.format("parquet").outputMode("append")
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start(output))


def hourly_status_counts(routed: DataFrame, lateness: str = "1 day") -> DataFrame:
    """Routed notifications per arrival hour, upper-cased status and route.
    Rows up to ``lateness`` behind the latest arrival still count."""
    return (routed.withWatermark("received_at", lateness)
            .groupBy(F.window("received_at", "1 hour").alias("w"), F.upper("status").alias("status_key"), "route")
            .agg(F.count(F.lit(1)).alias("events"))
            .select(F.col("w.start").alias("window_start"), "status_key", "route", "events"))


def start_hourly_status(spark: SparkSession, source: str, output: str, checkpoint: str, project: str,
                        environment: str, lateness: str = "1 day",
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep hourly counts current: each micro-batch writes the windows it
    changed; :func:`read_hourly_status` reads the newest count per window."""
    routed = run_event_routing(event_stream(spark, source, max_files_per_trigger), project, environment,
                               keep=("received_at",))
    return (hourly_status_counts(routed, lateness).writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint)
            .foreachBatch(versioned_batch_writer(output))
            .trigger(availableNow=True)
            .start())


def read_hourly_status(spark: SparkSession, output: str) -> DataFrame:
    return read_latest_rows(spark, output, HOURLY_KEY, HOURLY_SCHEMA)
