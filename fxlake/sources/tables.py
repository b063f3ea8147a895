"""Input tables of the exchange-rate workload, read from a folder of Parquet files.

Each table is ``<folder>/<name>.parquet``.  Readers only name the table;
callers select the columns they need so the scan reads nothing else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Tables of the workload and their columns.
TABLES = {
    "rate_payloads": ["payload_id", "raw_data", "landed_at"],
    "rate_requests": ["request_id", "start_date", "end_date", "currencies", "max_days", "submitted_at"],
    "rate_responses": ["request_id", "chunk_start", "chunk_end", "currencies", "attempt", "http_status",
                       "body", "is_json", "fetched_at"],
    "run_events": ["event_id", "event", "received_at"],
    "job_polls": ["run_id", "job_name", "poll_no", "state", "error_message", "started_on",
                  "completed_on", "polled_at"],
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table; columns are listed explicitly so the schema is stable."""
    df = spark.read.parquet(table_path(folder, name))
    cols = TABLES.get(name)
    return df.select(*cols) if cols else df


def rate_payloads(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "rate_payloads")


def rate_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "rate_requests")


def rate_responses(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "rate_responses")


def run_events(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "run_events")


def job_polls(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "job_polls")


PAYLOADS_PER_TASK = 5_000


def spread(df: DataFrame, anew: bool = False) -> DataFrame:
    """Deal payloads out so that every core has some and no task has too many.

    Parsing payload JSON is CPU-bound; a small table stored in a few row groups
    would otherwise parse on a few cores.  A payload also becomes many quotes, which
    a task sorts to find the latest ones, so a large split takes much memory.
    Payloads that landed together stay together, as they repeat many quotes.  A
    table with enough splits is left untouched (no shuffle), unless it is to be dealt
    ``anew`` because a join has mixed the payloads.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    tasks = -(-df.count() // PAYLOADS_PER_TASK)
    if not anew and df.rdd.getNumPartitions() >= max(cores, tasks):
        return df
    return df.repartitionByRange(tasks, "landed_at", "payload_id") if tasks > cores else df.repartition(cores)


def rate_payloads_spread(spark: SparkSession, folder: str) -> DataFrame:
    """``rate_payloads`` in enough parts for all cores and for the memory of a task."""
    return spread(rate_payloads(spark, folder))
