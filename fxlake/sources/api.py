"""The rate API as a data source of its own, for loading a date range directly::

    register(spark)
    calls = (spark.read.format("rate_api").option("url", "https://api.example.com/timeframe")
             .option("start_date", "2025-01-01").option("end_date", "2025-03-31").load())

Each month chunk of the range is a partition, so calls run in parallel, failed
ones are repeated by chunk, and rows are handed over one by one.
"""

from __future__ import annotations

import calendar
import datetime as dt
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from fxlake.operators.fetch import Transport, call_chunk, http_transport
from fxlake.session import ship_package

CALLS = pa.schema([
    ("chunk_start", pa.date32()), ("chunk_end", pa.date32()), ("currencies", pa.list_(pa.string())),
    ("attempt", pa.int32()), ("http_status", pa.int32()), ("body", pa.string()), ("is_json", pa.bool_()),
    ("fetched_at", pa.timestamp("us", tz="UTC")), ("final", pa.bool_())])


def month_ranges(start: dt.date, end: dt.date, max_days: int) -> Iterator[tuple[dt.date, dt.date]]:
    """Tile an inclusive range with chunks inside one month, of ``max_days`` at most."""
    if max_days < 1:
        raise ValueError("max_days must be at least 1")
    start, end = min(start, end), max(start, end)
    while start <= end:
        month_end = start.replace(day=calendar.monthrange(start.year, start.month)[1])
        stop = min(month_end, end, start + dt.timedelta(min(max_days, 31) - 1))
        yield start, stop
        start = stop + dt.timedelta(1)


class RateApi(DataSource):
    """Options: ``url``; ``start_date`` and ``end_date`` (ISO); ``currencies``, a
    comma list (USD,EUR,INR); ``max_days`` (365) a call; ``attempts`` (3) and
    ``delay`` (1.5 seconds); ``accesskey``, which Spark keeps out of its logs."""

    @classmethod
    def name(cls) -> str:
        return "rate_api"

    def schema(self) -> str:
        return ("chunk_start date, chunk_end date, currencies array<string>, attempt int, http_status int, body string, "
                "is_json boolean, fetched_at timestamp, final boolean")

    def transport(self) -> Transport:
        """What makes a call; override it for another way to reach the API."""
        return http_transport(self.options["url"], self.options.get("accesskey"))

    def reader(self, schema) -> DataSourceReader:
        return RateApiReader(self)


class RateApiReader(DataSourceReader):
    def __init__(self, source: RateApi):
        options = source.options
        self.source = source
        self.range = [dt.date.fromisoformat(options[name].strip()) for name in ("start_date", "end_date")]
        self.currencies = [c.strip().upper() for c in options.get("currencies", "USD,EUR,INR").split(",") if c.strip()]
        self.max_days, self.attempts = int(options.get("max_days", 365)), int(options.get("attempts", 3))
        self.delay = float(options.get("delay", 1.5))

    def partitions(self) -> list[InputPartition]:
        return [InputPartition(chunk) for chunk in month_ranges(*self.range, self.max_days)]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        start, end = partition.value
        chunk = {"chunk_start": start, "chunk_end": end, "currencies": self.currencies}
        for call in call_chunk(chunk, self.source.transport(), self.attempts, self.delay):
            call["fetched_at"] = call["fetched_at"].replace(tzinfo=dt.timezone.utc)
            yield pa.RecordBatch.from_pylist([chunk | call], schema=CALLS)


def register(spark: SparkSession, source: type[RateApi] = RateApi) -> None:
    """Make the format ``rate_api`` known to a session."""
    ship_package(spark)
    spark.dataSource.register(source)
