"""API call log: per-call verdicts, per-chunk outcomes, landing locations and
per-request status.

A call is judged as the fetcher validates responses: the first matching rule
wins.  Per-chunk outcomes are a single aggregation whose ``min`` over
(attempt, verdict, ...) picks the deciding attempt, so retries never need a
window or a self-join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxlake.functions import json_is_falsy, strict_parse_json

CHUNK_KEY = ["request_id", "chunk_start", "chunk_end"]
DEFAULT_ATTEMPTS = 3


def with_verdict(responses: DataFrame, body: str = "body", is_json: str = "is_json",
                 http_status: str = "http_status") -> DataFrame:
    """Add ``verdict`` and ``reason`` to every logged call; the body is parsed
    once per row into a separate column."""
    text = F.col(body)
    flag = F.col(is_json)
    step = responses.withColumn(
        "_doc", F.when(flag, F.try_parse_json(text)).when(flag.isNull(), strict_parse_json(text)))
    doc = F.col("_doc")
    parsed = F.when(flag, F.lit(True)).when(flag.isNull(), doc.isNotNull()).otherwise(F.lit(False))
    is_object = doc.isNotNull() & text.rlike(r"^\s*\{")
    success = F.try_variant_get(doc, "$.success", "variant")
    error = F.try_variant_get(doc, "$.error", "variant")
    rates = F.try_variant_get(doc, "$.rates", "variant")
    quotes = F.try_variant_get(doc, "$.quotes", "variant")
    rule = (F.when(~parsed, _verdict("error", "not_json"))
            .when(is_object & F.coalesce(F.to_json(success) == "false", F.lit(False)),
                  _verdict("error", "success_false"))
            .when(is_object & ~json_is_falsy(error), _verdict("error", "error_field"))
            .when(F.col(http_status) >= 400, _verdict("error", "http_status"))
            .when(~is_object, _verdict("skip", "not_object"))
            .when(json_is_falsy(rates) & json_is_falsy(quotes), _verdict("skip", "no_rates"))
            .otherwise(_verdict("accept", None)))
    return (step.withColumn("_v", rule)
            .withColumn("verdict", F.col("_v.verdict"))
            .withColumn("reason", F.col("_v.reason"))
            .drop("_doc", "_v"))


def _verdict(verdict: str, reason):
    return F.struct(F.lit(verdict).alias("verdict"), F.lit(reason).cast("string").alias("reason"))


def classify_responses(responses: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per logged call (repeats kept) with its verdict and reason."""
    return (with_verdict(responses)
            .select("request_id", "chunk_start", "chunk_end", "attempt", "http_status", "verdict", "reason", *keep))


def chunk_decisions(classified: DataFrame, attempts: int = DEFAULT_ATTEMPTS) -> DataFrame:
    """Per chunk: the deciding attempt (first accept or skip) as struct ``d``
    with the attempt's body and fetch time when those columns are present, and
    the highest attempt seen.  Attempts beyond ``attempts`` decide nothing, but
    a chunk logged only by them still has a row."""
    extra = [c for c in ("fetched_at", "body") if c in classified.columns]
    counts = F.col("attempt").between(1, attempts)
    decides = counts & F.col("verdict").isin("accept", "skip")
    first = F.min(F.when(decides, F.struct("attempt", "verdict", *extra))).alias("d")
    highest = F.coalesce(F.max(F.when(counts, F.col("attempt"))), F.least(F.max("attempt"), F.lit(attempts)))
    return classified.groupBy(*CHUNK_KEY).agg(first, highest.alias("max_attempt"))


def chunk_outcomes(classified: DataFrame, attempts: int = DEFAULT_ATTEMPTS) -> DataFrame:
    """One row per logged chunk: outcome 'accept', 'skip' or 'error' and the
    number of attempts used."""
    d = chunk_decisions(classified.select(*CHUNK_KEY, "attempt", "verdict"), attempts)
    return d.select(
        *CHUNK_KEY,
        F.coalesce(F.col("d.verdict"), F.lit("error")).alias("outcome"),
        F.coalesce(F.col("d.attempt"), F.col("max_attempt")).cast("int").alias("attempts_used"),
    )


def landing_columns(root: str):
    """year, month, chunk and path columns of a chunk's landing folder."""
    base = root.rstrip("/")
    year = F.date_format("chunk_start", "yyyy")
    month = F.date_format("chunk_start", "MM")
    chunk = F.concat(F.lit("timeframe_"), F.date_format("chunk_start", "yyyy-MM-dd"), F.lit("_to_"),
                     F.date_format("chunk_end", "yyyy-MM-dd"))
    path = F.concat(F.lit(base + "/year="), year, F.lit("/month="), month, F.lit("/chunk="), chunk)
    return {"year": year, "month": month, "chunk": chunk, "path": path}


def landing_paths(outcomes: DataFrame, root: str) -> DataFrame:
    """The landing folder of every accepted chunk; trailing slashes of the root are removed."""
    cols = landing_columns(root)
    return (outcomes
            .where(F.col("outcome") == "accept")
            .select(*CHUNK_KEY, *[v.alias(k) for k, v in cols.items()]))


def ingest_status(outcomes: DataFrame) -> DataFrame:
    """Per request: accepted, skipped and error chunks; ok when there are no
    errors and at least one accepted chunk."""
    counts = outcomes.groupBy("request_id").agg(
        F.count_if(F.col("outcome") == "accept").alias("accepted"),
        F.count_if(F.col("outcome") == "skip").alias("skipped"),
        F.count_if(F.col("outcome") == "error").alias("errors"),
    )
    return counts.withColumn("ok", (F.col("errors") == 0) & (F.col("accepted") >= 1))


def retry_profile(responses: DataFrame) -> DataFrame:
    """Distinct logged calls per (attempt, verdict, reason)."""
    return (classify_responses(responses.dropDuplicates())
            .groupBy("attempt", "verdict", "reason")
            .agg(F.count(F.lit(1)).alias("calls")))


def request_chunk_coverage(planned: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Planned chunks with whether they were logged and how they ended."""
    logged = outcomes.select(*CHUNK_KEY, "outcome", F.lit(True).alias("logged"))
    return (planned.join(logged, CHUNK_KEY, "left")
            .select("request_id", "chunk_no", "chunk_start", "chunk_end",
                    F.coalesce("logged", F.lit(False)).alias("logged"), "outcome"))


def chosen_bodies(classified: DataFrame, attempts: int = DEFAULT_ATTEMPTS) -> DataFrame:
    """The body to land per chunk folder: each chunk's deciding accepted
    attempt, and among requests landing the same chunk name the one fetched
    last (ties: the greater request_id).

    ``classified`` needs ``body`` and ``fetched_at``.  Returns year, month,
    chunk and body, one row per chunk folder.
    """
    d = chunk_decisions(classified, attempts).where(F.col("d.verdict") == "accept")
    cols = landing_columns("")
    named = d.select(
        cols["year"].alias("year"), cols["month"].alias("month"), cols["chunk"].alias("chunk"),
        F.struct(F.col("d.fetched_at").alias("fetched_at"), F.col("request_id"), F.col("d.body").alias("body"))
        .alias("c"),
    )
    return (named.groupBy("year", "month", "chunk")
            .agg(F.max("c").alias("c"))
            .select("year", "month", "chunk", F.col("c.body").alias("body")))
