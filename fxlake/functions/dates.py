"""Date and timestamp parsing with the rules the payloads need."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


_ISO_TIMESTAMP = (r"^\s*[0-9]{4}-[0-9]{2}-[0-9]{2}"
                  r"(?:[T ][0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]+)?)?\s*(?:Z|UTC|[+-][0-9]{2}(?::?[0-9]{2})?)?)?\s*$")


def strict_date(text: Column) -> Column:
    """A ``yyyy-MM-dd`` calendar date; unpadded or impossible dates give NULL."""
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(text, "yyyy-MM-dd"))


def parse_api_timestamp(text: Column) -> Column:
    """Epoch-aware reading of a payload timestamp given as text.

    Up to 11 digits are epoch seconds, 12 to 14 digits epoch milliseconds and
    longer digit strings unreadable.  Any other text must be an ISO-8601 date
    or timestamp with padded fields, read in the session zone (UTC) when it
    carries no zone; a bare time of day gives NULL.
    """
    digits = text.rlike(r"^[0-9]+$")
    n = F.length(text)
    return (F.when(text.isNull(), F.lit(None).cast("timestamp"))
            .when(digits & (n <= 11), F.timestamp_seconds(text.cast("bigint")))
            .when(digits & (n <= 14), F.timestamp_millis(text.cast("bigint")))
            .when(digits, F.lit(None).cast("timestamp"))
            .when(text.rlike(_ISO_TIMESTAMP), F.try_to_timestamp(text)))
