"""Shared helpers for building small input tables in tests."""

import datetime as dt


def payload_rows(spark, lines, landed_at=dt.datetime(2025, 5, 5)):
    """A rate_payloads-shaped DataFrame from (payload_id, raw_data) pairs."""
    return spark.createDataFrame([(pid, raw, landed_at) for pid, raw in lines],
                                 "payload_id string, raw_data string, landed_at timestamp")


def rows_of(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())
