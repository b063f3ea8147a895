"""Reports on small inputs with rows worked out by hand."""

import datetime as dt

import pytest

from fxlake.operators import marts, payloads, profiles, revisions
from tests.helpers import payload_rows

QUOTES = ("payload_id string, landed_at timestamp, end_date date, base_currency string, target_currency string, "
          "rate double, api_ts timestamp")
DAY = dt.date(2025, 5, 1)


def _time(day, hour=0):
    return dt.datetime(2025, 5, day, hour, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def quotes(spark):
    return spark.createDataFrame([
        ("a", _time(2), DAY, "USD", "EUR", 0.8, _time(1)),
        ("b", _time(3), DAY, "USD", "EUR", 1.0, _time(2)),
        ("c", _time(4), DAY, "USD", "EUR", 0.9, _time(2)),
        ("c", _time(4), DAY, "USD", "EUR", 0.9, _time(2)),
        ("a", _time(2), DAY, "EUR", "INR", 90.0, None),
        ("b", _time(9), DAY, "EUR", "INR", 91.0, None),
        ("a", _time(2), DAY, "GBP", "INR", 100.0, _time(1)),
        ("b", _time(2), DAY, "GBP", "INR", 101.0, None),
    ], QUOTES)


def test_revision_ties(quotes):
    rows = revisions.revision_ties(quotes).orderBy("base_currency").collect()
    assert [(r["base_currency"], r["candidates"], r["null_ts"]) for r in rows] == [("EUR", 2, True), ("USD", 2, False)]


def test_revision_stats(quotes):
    [row] = revisions.quote_revision_stats(quotes).filter("base_currency = 'USD'").collect()
    assert (row["revisions"], row["payloads"], row["min_rate"], row["max_rate"], row["chosen_rate"]) == (4, 3, 0.8, 1.0, 0.9)
    assert row["spread"] == pytest.approx(0.25)


def test_late_landings(quotes):
    rows = {r["base_currency"]: tuple(r)[1:] for r in profiles.late_landing_report(quotes).collect()}
    assert rows == {"USD": ("2025-05", 4, 2, 3), "EUR": ("2025-05", 2, 1, 8), "GBP": ("2025-05", 2, 0, 1)}


@pytest.fixture(scope="module")
def landed(spark):
    return payload_rows(spark, [
        ("a", '{"source":"EUR","timestamp":1700000000,"quotes":{"2025-05-01":{"EURINR":90,"EURGBP":"n/a"}}}'),
        ("b", '{"source":"eur","timestamp":"1700000000000","quotes":{"2025-05-03":{"INR":91}}}'),
        ("c", '{"timestamp":"2025-05-01T10:00:00Z","quotes":{"2025-05-02":{"USDEUR":0.9}}}'),
        ("d", '{"source":"AED","timestamp":"soon","quotes":{}}'),
        ("e", '{"source":"GBP"}'), ("f", "not json")])


def test_timestamp_formats(landed):
    profile = profiles.timestamp_format_profile(payloads.payload_documents(landed))
    assert {tuple(r) for r in profile.collect()} == {
        ("epoch_s", 1, 0), ("epoch_ms", 1, 0), ("iso", 1, 0), ("other", 1, 1), ("missing", 1, 1)}


def test_bases_with_most_payloads(landed):
    rows = profiles.heavy_hitter_bases(payloads.payload_documents(landed), top=3).orderBy("rank_no").collect()
    assert [tuple(r) for r in rows] == [(1, "EUR", 2, 0.4), (2, "AED", 1, 0.2), (3, "GBP", 1, 0.2)]


def test_base_profile(landed):
    profile = profiles.base_currency_profile(payloads.payload_documents(landed), payloads.quote_rows(landed))
    assert {tuple(r) for r in profile.collect()} == {
        ("EUR", 2, 3, 2, 1, DAY, dt.date(2025, 5, 3)), ("USD", 1, 1, 1, 1, dt.date(2025, 5, 2), dt.date(2025, 5, 2))}


def test_dashboard_rows(spark):
    trend = spark.createDataFrame([(DAY, "USD", 0.9, None, 80.0)],
                                  "end_date date, base_currency string, eur_rate double, gbp_rate double, inr_rate double")
    summary = spark.createDataFrame([("USD", 0.9, 0.8, 80.0)], "base_currency string, avg_eur_rate_30d double, "
                                    "avg_gbp_rate_30d double, avg_inr_rate_30d double")
    assert {tuple(r) for r in marts.dashboard_datasets(trend, summary).collect()} == {
        ("trend", "USD", "2025-05-01", "EUR", 0.9), ("trend", "USD", "2025-05-01", "GBP", None),
        ("summary", "USD", "USD", "avg_eur_rate_30d", 0.9), ("summary", "USD", "USD", "avg_gbp_rate_30d", 0.8),
        ("summary", "USD", "USD", "avg_inr_rate_30d", 80.0)}
