"""Operations jobs over run notifications and job status polls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fxlake.operators import events as ev
from fxlake.operators import polls as pl
from fxlake.session import configure
from fxlake.sources import tables

# Job parameters stamped on every routed notification.
PROJECT = "fx"
ENVIRONMENT = "dev"


def _events(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return tables.run_events(spark, folder)


def _polls(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return tables.job_polls(spark, folder)


def unwrap_events(spark: SparkSession, folder: str) -> DataFrame:
    """The message of every run notification, taken out of its envelope when wrapped."""
    return ev.unwrap_events(_events(spark, folder))


def run_event_routing(spark: SparkSession, folder: str, project: str = PROJECT,
                      environment: str = ENVIRONMENT) -> DataFrame:
    """Every run notification normalized, with its route."""
    return ev.run_event_routing(_events(spark, folder), project, environment)


def deduplicated_run_events(spark: SparkSession, folder: str) -> DataFrame:
    """One row per notification id: first delivery and delivery count."""
    return ev.deduplicated_run_events(_events(spark, folder))


def ingest_run_outcomes(spark: SparkSession, folder: str, max_attempts: int = pl.DEFAULT_MAX_ATTEMPTS) -> DataFrame:
    """The decided outcome of every ingest job run, from its status polls."""
    return pl.run_outcomes(_polls(spark, folder), max_attempts)


def open_runs(spark: SparkSession, folder: str, max_attempts: int = pl.DEFAULT_MAX_ATTEMPTS) -> DataFrame:
    """Runs that no poll has decided yet, with their last state."""
    return pl.open_runs(_polls(spark, folder), max_attempts)


def job_run_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Per job: decided runs, successes, failures, success rate and durations."""
    return pl.job_run_durations(pl.run_outcomes(_polls(spark, folder)))


def run_failure_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Failed runs per job and error message, with the latest occurrence."""
    return pl.run_failure_reasons(pl.run_outcomes(_polls(spark, folder)))


def consecutive_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Streaks of two or more consecutive failed runs of a job."""
    return pl.consecutive_failures(pl.run_outcomes(_polls(spark, folder)))


def event_poll_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: decided outcome next to its notifications, and whether they agree."""
    routed = ev.run_event_routing(_events(spark, folder), PROJECT, ENVIRONMENT)
    return pl.event_poll_reconciliation(routed, pl.run_outcomes(_polls(spark, folder)))
