import collections
import datetime as dt
import re

import duckdb
from pyspark.sql import functions as F

from fxlake.operators import payloads, profiles, requests as req, revisions
from fxlake.sources import tables


def test_approx_distinct_within_five_percent(spark, data_dir):
    raw = tables.rate_payloads(spark, str(data_dir / "odd"))
    wf = payloads.well_formed_quotes(raw)
    month = F.date_format("landed_at", "yyyy-MM").alias("landed_month")
    exact = {r[0]: r[1] for r in wf.groupBy(month).agg(
        F.count_distinct("base_currency", "end_date", "target_currency")).collect()}
    approx = {r.landed_month: r.approx_distinct for r in profiles.approx_distinct_quotes(wf).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


def test_approx_quantiles_within_rank_bounds(spark, data_dir):
    raw = tables.rate_payloads(spark, str(data_dir / "odd"))
    latest = revisions.latest_quotes(payloads.well_formed_quotes(raw))
    rates = collections.defaultdict(list)
    for r in latest.select("base_currency", "target_currency", "rate").collect():
        rates[(r[0], r[1])].append(r[2])
    for r in profiles.approx_rate_quantiles(latest).collect():
        values = sorted(rates[(r.base_currency, r.target_currency)])
        n = len(values)
        assert r.n == n
        slack = max(1, 0.01 * n)
        for q, v in ((0.05, r.p05), (0.5, r.p50), (0.95, r.p95)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and any(abs(k - q * n) <= slack + 1 for k in ranks)


def _python_normalize(start, end, currencies, max_days, submitted):
    today = submitted.date()

    def parse(text):
        t = None if text is None else text.strip()
        if not t or t.upper() == "TODAY":
            return today
        m = re.fullmatch(r"(\d{4}-\d{2}-\d{2})(?:[T ](?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d(?:\.\d+)?)?"
                         r"(?:Z|[+-]\d{2}(?::?\d{2})?)?)?", t)
        if not m:
            return None
        try:
            return dt.date.fromisoformat(m.group(1))
        except ValueError:
            return None

    s, e = parse(start), parse(end)
    md_text = None if max_days is None else max_days.strip()
    if not md_text:
        md = 365
    elif re.fullmatch(r"[+-]?\d+", md_text):
        md = int(md_text)
    else:
        md = None
    cur = (currencies or "").strip()
    codes = ["USD", "EUR", "INR"] if not cur else [c.strip().upper() for c in currencies.split(",") if c.strip()]
    reason = "start_date" if s is None else "end_date" if e is None else "max_days" if md is None or md < 1 else None
    if reason:
        return (None, None, codes, None, False, reason)
    return (min(s, e), max(s, e), codes, md, True, None)


def test_normalize_requests_matches_python(spark, data_dir):
    folder = str(data_dir / "odd")
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    rows = con.execute(f"select request_id, start_date, end_date, currencies, max_days, submitted_at "
                       f"from '{tables.table_path(folder, 'rate_requests')}'").fetchall()
    expected = {r[0]: _python_normalize(r[1], r[2], r[3], r[4], r[5].astimezone(dt.timezone.utc)) for r in rows}
    got = {r.request_id: (r.start_date, r.end_date, r.currencies, r.max_days, r.valid, r.reason)
           for r in req.normalize_requests(tables.rate_requests(spark, folder)).collect()}
    assert got == expected
