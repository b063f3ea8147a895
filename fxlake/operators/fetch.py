"""Parallel API fetch of planned chunks.

Chunks are spread over ``concurrency`` partitions and each partition calls the
transport for one chunk after the other; the number of partitions caps how many
calls run at once.  A call is retried on a transport
exception and on every error class of the response rules, with a fixed delay,
up to ``attempts`` times; accepted and skipped responses are final.  Every
attempt is returned as a row of the API call log, and the last attempt of each
chunk is marked ``final``.

The transport is any callable ``transport(chunk: dict) -> (http_status, body)``.
:func:`http_transport` is the real one; an access key stays inside its closure,
never in a column or a log line.
"""

from __future__ import annotations

import datetime as dt
import json
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from fxlake.session import ship_package

Transport = Callable[[dict], tuple]

LOG_FIELDS = [
    T.StructField("attempt", T.IntegerType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("is_json", T.BooleanType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("final", T.BooleanType()),
]
LOG_TYPES = {"attempt": pa.int32(), "http_status": pa.int32(), "body": pa.string(), "is_json": pa.bool_(),
             "fetched_at": pa.timestamp("us", "UTC"), "final": pa.bool_()}


def _strict_json(body):
    if body is None:
        return False, None

    def no_repeats(pairs):
        keys = [k for k, _ in pairs]
        if len(keys) != len(set(keys)):
            raise ValueError("repeated key")
        return dict(pairs)

    def no_constants(name):
        raise ValueError(name)

    try:
        return True, json.loads(body, object_pairs_hook=no_repeats, parse_constant=no_constants)
    except (ValueError, RecursionError):
        return False, None


def needs_retry(http_status, body) -> bool:
    """True for the error classes of the response rules: not JSON, success
    false, a truthy error field, or HTTP status >= 400."""
    ok, doc = _strict_json(body)
    if not ok:
        return True
    if isinstance(doc, dict):
        if doc.get("success") is False:
            return True
        if doc.get("error"):
            return True
    return http_status is None or int(http_status) >= 400


def http_transport(url: str, access_key: str | None = None, timeout: float = 30.0) -> Transport:
    """GET ``url`` with start_date, end_date, comma-joined currencies and the key."""

    def call(chunk: dict) -> tuple:
        params = {
            "start_date": str(chunk["chunk_start"]),
            "end_date": str(chunk["chunk_end"]),
            "currencies": ",".join(chunk.get("currencies") or []),
        }
        if access_key:
            params["access_key"] = access_key
        request = urllib.request.Request(url + "?" + urllib.parse.urlencode(params), method="GET")
        try:
            with urllib.request.urlopen(request, timeout=timeout) as response:
                return response.status, response.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", errors="replace")

    return call


def call_chunk(chunk: dict, transport: Transport, attempts: int, delay: float) -> Iterator[dict]:
    """Call the API for one chunk until an answer is final, one attempt at a time."""
    for attempt in range(1, attempts + 1):
        fetched_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        try:
            status, body = transport(chunk)
            failed = needs_retry(status, body)
        except Exception:
            status, body, failed = None, None, True
        final = not failed or attempt == attempts
        yield {"attempt": attempt, "http_status": status, "body": body,
               "is_json": _strict_json(body)[0] if body is not None else None, "fetched_at": fetched_at, "final": final}
        if final:
            return
        if delay:
            time.sleep(delay)


def fetch_log(chunks: DataFrame, transport: Transport, attempts: int = 3, delay: float = 1.5,
              concurrency: int | None = None) -> DataFrame:
    """Call the API for every chunk; one output row per attempt.  Each row is handed
    over before the next call, so a task never holds more than one body."""
    ship_package(chunks.sparkSession)
    spread = chunks.repartition(concurrency) if concurrency else chunks
    schema = T.StructType(list(chunks.schema.fields) + LOG_FIELDS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Arrow rows, as a data frame for each row would take longer than the row.
        for batch in batches:
            for place in range(batch.num_rows):
                row = batch.slice(place, 1)
                for call in call_chunk(row.to_pylist()[0], transport, attempts, delay):
                    answer = [pa.array([call[name]], kind) for name, kind in LOG_TYPES.items()]
                    yield pa.RecordBatch.from_arrays(row.columns + answer, names=row.schema.names + list(LOG_TYPES))

    return spread.mapInArrow(run, schema)


def fetch_chunks(chunks: DataFrame, transport: Transport, attempts: int = 3, delay: float = 1.5,
                 concurrency: int | None = None) -> DataFrame:
    """The final attempt per chunk: http_status, body, is_json and attempts used."""
    log = fetch_log(chunks, transport, attempts, delay, concurrency)
    return (log.where("final")
            .withColumnRenamed("attempt", "attempts")
            .drop("final"))
