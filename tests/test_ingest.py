import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fxlake.operators import requests as req
from fxlake.operators import responses as resp
from fxlake.sources import raw

D = dt.date
SUBMITTED = dt.datetime(2025, 5, 4, 10, 0)
REQ_SCHEMA = ("request_id bigint, start_date string, end_date string, currencies string, max_days string, "
              "submitted_at timestamp")


def _requests(spark, rows):
    return spark.createDataFrame([(i, *r, SUBMITTED) for i, r in enumerate(rows)], REQ_SCHEMA)


def test_normalize_requests(spark):
    rows = [(" 2025-01-30\t", "2025-03-02T08:15:00", None, None),
            ("2025-05-03", "2025-05-01", " usd, ,eur", "365"),
            ("", "today", "EUR,EUR,gbp", " 10 "),
            (None, " TODAY", "", ""),
            ("2024-13-01", "2025-01-01", None, None),
            ("2024-01-01", "yesterday", None, None),
            ("2024-01-01", "2024-01-02", None, "0"),
            ("2024-01-01", "2024-01-02", None, "ten"),
            ("01/03/2024", "2024-01-02", None, "-3")]
    got = {r.request_id: r for r in req.normalize_requests(_requests(spark, rows)).collect()}
    assert (got[0].start_date, got[0].end_date, got[0].currencies, got[0].max_days) == \
        (D(2025, 1, 30), D(2025, 3, 2), ["USD", "EUR", "INR"], 365)
    assert (got[1].start_date, got[1].end_date, got[1].currencies) == (D(2025, 5, 1), D(2025, 5, 3), ["USD", "EUR"])
    assert (got[2].start_date, got[2].end_date, got[2].currencies, got[2].max_days) == \
        (D(2025, 5, 4), D(2025, 5, 4), ["EUR", "EUR", "GBP"], 10)
    assert (got[3].start_date, got[3].currencies, got[3].valid) == (D(2025, 5, 4), ["USD", "EUR", "INR"], True)
    assert [(got[i].valid, got[i].reason) for i in range(4, 9)] == [
        (False, "start_date"), (False, "end_date"), (False, "max_days"), (False, "max_days"), (False, "start_date")]
    assert got[4].start_date is None and got[4].max_days is None


def _chunks(spark, start, end, max_days):
    df = spark.createDataFrame([(1, start, end, max_days)], "request_id bigint, s date, e date, m int")
    plan = df.select(F.posexplode(req.chunk_plan(F.col("s"), F.col("e"), F.col("m"))).alias("p", "c"))
    return [(r.c.chunk_start, r.c.chunk_end) for r in plan.orderBy("p").collect()]


def test_month_chunks_worked_cases(spark):
    assert _chunks(spark, D(2025, 1, 30), D(2025, 3, 2), 365) == [
        (D(2025, 1, 30), D(2025, 1, 31)), (D(2025, 2, 1), D(2025, 2, 28)), (D(2025, 3, 1), D(2025, 3, 2))]
    assert _chunks(spark, D(2024, 2, 10), D(2024, 3, 5), 10) == [
        (D(2024, 2, 10), D(2024, 2, 19)), (D(2024, 2, 20), D(2024, 2, 29)), (D(2024, 3, 1), D(2024, 3, 5))]
    assert _chunks(spark, D(2024, 12, 25), D(2025, 1, 12), 10) == [
        (D(2024, 12, 25), D(2024, 12, 31)), (D(2025, 1, 1), D(2025, 1, 10)), (D(2025, 1, 11), D(2025, 1, 12))]


def _python_chunks(start, end, max_days):
    out, cur = [], start
    while cur <= end:
        month_end = (cur.replace(day=28) + dt.timedelta(days=4)).replace(day=1) - dt.timedelta(days=1)
        stop = min(month_end, end, cur + dt.timedelta(days=max_days - 1))
        out.append((cur, stop))
        cur = stop + dt.timedelta(days=1)
    return out


@settings(max_examples=25, deadline=None)
@given(st.dates(D(2020, 1, 1), D(2026, 12, 31)), st.integers(0, 400), st.integers(1, 40))
def test_chunks_tile_the_range_exactly(spark, start, span, max_days):
    end = start + dt.timedelta(days=span)
    got = _chunks(spark, start, end, max_days)
    assert got == _python_chunks(start, end, max_days)
    assert got[0][0] == start and got[-1][1] == end
    assert all((b - a).days < max_days and a.month == b.month for a, b in got)


RESP_SCHEMA = ("request_id bigint, chunk_start date, chunk_end date, currencies array<string>, attempt int, "
               "http_status int, body string, is_json boolean, fetched_at timestamp")
CASES = [
    (200, '{"success":true,"quotes":{"2025-05-01":{"USDEUR":0.9}}}', "accept", None),
    (200, '{"error":{},"rates":{"2025-05-01":{"EUR":0.9}}}', "accept", None),
    (200, '{"success":true,"quotes":{}}', "skip", "no_rates"),
    (200, '[1,2]', "skip", "not_object"),
    (502, 'Bad Gateway', "error", "not_json"),
    (200, '{"success":false,"error":{"code":101}}', "error", "success_false"),
    (429, '{"error":"quota"}', "error", "error_field"),
    (500, '{"quotes":{"2025-05-01":{"USDEUR":0.9}}}', "error", "http_status"),
    (200, '502 Bad Gateway', "error", "not_json"),
    (200, '{"success":true,"error":0,"quotes":{"d":1}}', "accept", None),
]


def _responses(spark, rows):
    return spark.createDataFrame(rows, RESP_SCHEMA)


def test_classify_worked_cases(spark):
    rows = [(i, D(2025, 5, 1), D(2025, 5, 2), ["USD"], 1, status, body, None, dt.datetime(2025, 5, 3))
            for i, (status, body, _, _) in enumerate(CASES)]
    got = {r.request_id: (r.verdict, r.reason) for r in resp.classify_responses(_responses(spark, rows)).collect()}
    assert got == {i: (v, r) for i, (_, _, v, r) in enumerate(CASES)}


def test_is_json_flag_overrides_parsing(spark):
    rows = [(1, D(2025, 5, 1), D(2025, 5, 2), ["USD"], 1, 200, '{"quotes":{"d":1}}', False, None),
            (2, D(2025, 5, 1), D(2025, 5, 2), ["USD"], 1, 200, '{"quotes":{"d":1}}', True, None)]
    got = {r.request_id: r.verdict for r in resp.classify_responses(_responses(spark, rows)).collect()}
    assert got == {1: "error", 2: "accept"}


def _attempts(spark, request_id, case_ids):
    return [(request_id, D(2025, 5, 1), D(2025, 5, 31), ["USD"], n + 1, CASES[c][0], CASES[c][1], None,
             dt.datetime(2025, 6, 1, 0, n)) for n, c in enumerate(case_ids)]


def test_chunk_outcomes_and_status(spark):
    rows = (_attempts(spark, 1, [4, 5, 0]) + _attempts(spark, 2, [2, 0]) + _attempts(spark, 3, [4, 4, 4, 0])
            + _attempts(spark, 3, [4, 4, 4, 0]))
    outcomes = {r.request_id: (r.outcome, r.attempts_used)
                for r in resp.chunk_outcomes(resp.classify_responses(_responses(spark, rows))).collect()}
    assert outcomes == {1: ("accept", 3), 2: ("skip", 1), 3: ("error", 3)}
    status = {r.request_id: r.ok for r in
              resp.ingest_status(resp.chunk_outcomes(resp.classify_responses(_responses(spark, rows)))).collect()}
    assert status == {1: True, 2: False, 3: False}


def test_landing_paths(spark):
    df = spark.createDataFrame([(1, D(2025, 1, 30), D(2025, 1, 31), "accept", 1)],
                               "request_id bigint, chunk_start date, chunk_end date, outcome string, attempts_used int")
    row = resp.landing_paths(df, "/landing/raw//").first()
    assert row.path == "/landing/raw/year=2025/month=01/chunk=timeframe_2025-01-30_to_2025-01-31"
    assert (row.year, row.month) == ("2025", "01")


def test_land_and_read_raw_replaces_only_relanded_chunks(spark, scratch):
    from fxlake.plans.ingest import land_accepted
    first = _attempts(spark, 1, [0]) + [(2, D(2025, 4, 1), D(2025, 4, 2), ["USD"], 1, 200,
                                         '{"source":"EUR","note":"caf\\u00e9","quotes":{"2025-04-01":{"EURGBP":0.8}}}',
                                         None, dt.datetime(2025, 4, 3))]
    root = f"{scratch}/raw"
    land_accepted(_responses(spark, first), root)
    again = [(7, D(2025, 5, 1), D(2025, 5, 31), ["USD"], 1, 200, '{"quotes":{"2025-05-01":{"USDEUR":0.5}}}', None,
              dt.datetime(2025, 7, 1))]
    land_accepted(_responses(spark, again), root)
    rows = {(r.year, r.month, r.chunk): r.raw_data for r in raw.read_raw(spark, root).collect()}
    assert set(rows) == {("2025", "05", "timeframe_2025-05-01_to_2025-05-31"),
                         ("2025", "04", "timeframe_2025-04-01_to_2025-04-02")}
    assert "0.5" in rows[("2025", "05", "timeframe_2025-05-01_to_2025-05-31")]
    assert "café" in rows[("2025", "04", "timeframe_2025-04-01_to_2025-04-02")]
    assert all("\n" not in v for v in rows.values())


def test_an_ingest_run_names_what_it_rejected(spark, scratch):
    from fxlake.plans.ingest import run_ingest

    requests = spark.createDataFrame(
        [("ok", "2025-05-01", "2025-05-02", "USD", None), ("late", "2025-05-01", "soon", "USD", None),
         ("none", "2025-05-01", "2025-05-02", "USD", "0")],
        "request_id string, start_date string, end_date string, currencies string, max_days string").withColumn(
        "submitted_at", F.lit(dt.datetime(2025, 5, 3)))
    responses = spark.createDataFrame(
        [], "request_id string, chunk_start date, chunk_end date, currencies string, attempt int, http_status int, "
            "body string, is_json boolean, fetched_at timestamp")
    run = run_ingest(requests, responses, f"{scratch}/raw", fail_on_error=False)
    assert {tuple(r) for r in run.rejected.collect()} == {("late", "end_date"), ("none", "max_days")}
