"""Ingest jobs: plan requests into chunks, judge the API call log, land
accepted payloads in the raw zone and report per-request status."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxlake.operators import requests as req
from fxlake.operators import responses as resp
from fxlake.session import configure, work_path
from fxlake.sources import raw, tables

# Root used to show landing locations; trailing slashes are dropped.
EXAMPLE_ROOT = "/landing/raw//"


def _requests(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return tables.rate_requests(spark, folder)


def _responses(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return tables.rate_responses(spark, folder)


def _outcomes(spark: SparkSession, folder: str) -> DataFrame:
    return resp.chunk_outcomes(resp.classify_responses(_responses(spark, folder)))


def normalize_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Validated, normalized ingest requests, with the first bad field of invalid ones."""
    return req.normalize_requests(_requests(spark, folder))


def month_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """The month-aligned chunk plan of every valid request."""
    return req.month_chunks(req.normalize_requests(_requests(spark, folder)))


def classify_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict and reason of every logged API call."""
    return resp.classify_responses(_responses(spark, folder))


def chunk_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Final outcome of every logged chunk after its retries."""
    return _outcomes(spark, folder)


def landing_paths(spark: SparkSession, folder: str, root: str = EXAMPLE_ROOT) -> DataFrame:
    """Landing folder of every accepted chunk."""
    return resp.landing_paths(_outcomes(spark, folder), root)


def ingest_status(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted, skipped and error chunks per request, and whether it passed."""
    return resp.ingest_status(_outcomes(spark, folder))


def retry_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct API calls per attempt number, verdict and reason."""
    return resp.retry_profile(_responses(spark, folder))


def request_chunk_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Planned chunks of each request with whether and how they were fetched."""
    planned = req.month_chunks(req.normalize_requests(_requests(spark, folder)))
    return resp.request_chunk_coverage(planned, _outcomes(spark, folder))


def land_accepted(responses: DataFrame, root: str) -> None:
    """Land the chosen body of every accepted chunk under ``root``, one compact
    JSON object per line, replacing only the chunk folders landed now."""
    classified = resp.classify_responses(responses, keep=("body", "fetched_at"))
    bodies = resp.chosen_bodies(classified).withColumn("raw_data", raw.compact_json("body"))
    raw.land_payloads(bodies, root)


def read_landed_chunks(spark: SparkSession, root: str) -> DataFrame:
    """The raw folder read back, one row per line: year, month, chunk, raw_data."""
    return raw.read_raw(spark, root).select("year", "month", "chunk", "raw_data")


def write_raw(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Land every accepted chunk of the API call log and return the folder read back."""
    root = root or work_path(spark, "raw")
    land_accepted(_responses(spark, folder), root)
    return read_landed_chunks(spark, root)


@dataclass
class IngestRun:
    """Outcome of an ingest run: the per-request report, where it landed, and the
    invalid requests with the first bad field as reason."""
    status: DataFrame
    root: str
    rejected: DataFrame

    def failed_requests(self) -> int:
        return self.status.where(~F.col("ok")).count()


class IngestFailed(RuntimeError):
    pass


def run_ingest(requests: DataFrame, responses: DataFrame, root: str, fail_on_error: bool = True) -> IngestRun:
    """Plan every request, judge every logged chunk, land every accepted chunk,
    then report per-request status.

    Invalid requests are reported with a reason rather than stopping the run;
    no chunk stops another.  With ``fail_on_error`` the run raises after
    landing and reporting when any request is not ok.
    """
    normalized = req.normalize_requests(requests)
    planned = req.planned_chunk_counts(normalized)
    land_accepted(responses, root)
    counts = resp.ingest_status(resp.chunk_outcomes(resp.classify_responses(responses))).drop("ok")
    status = (planned.join(counts, "request_id", "left")
              .select("request_id", "valid", "planned_chunks",
                      *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("accepted", "skipped", "errors")]))
    status = status.withColumn("ok", F.col("valid") & (F.col("errors") == 0) & (F.col("accepted") >= 1))
    run = IngestRun(status, root, normalized.where("NOT valid").select("request_id", "reason"))
    if fail_on_error:
        failed = run.failed_requests()
        if failed:
            raise IngestFailed(f"{failed} request(s) not ok; accepted chunks are landed under {root}")
    return run


def ingest_requests_to_raw(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Run the ingest over all requests and the API call log and return the
    per-request report (the run's pass or fail is the report's ``ok`` column)."""
    root = root or work_path(spark, "raw")
    run = run_ingest(_requests(spark, folder), _responses(spark, folder), root, fail_on_error=False)
    return run.status
