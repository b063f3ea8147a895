import datetime as dt
import json
import re

import duckdb
from pyspark.sql import functions as F

from fxlake.operators import marts, payloads, quality, revisions, staging
from tests.helpers import payload_rows, rows_of

D = dt.date
# Made-up payloads for the test, covering header fallbacks, revisions and bad values.
WORKED = [
    ("p1", '{"source":"USD","timestamp":1746100000,"quotes":{"2025-05-01":{"USDEUR":0.90,"USDGBP":0.75,'
           '"USDINR":84.0},"2025-05-02":{"USDEUR":0.91,"USDGBP":0.76,"USDINR":84.5}}}'),
    ("p2", '{"base":"usd","timestamp":"2025-05-03T00:00:00Z","quotes":{"2025-05-02":{"usdeur":"0.92",'
           '"USDGBP":"n/a"},"2025-05-03":{"USDEUR":0.93,"USDGBP":0.77,"USDINR":85.0}}}'),
    ("p3", '{"quotes":{"2025-05-01":{"USDEUR":0.5},"2025-05-04":{"USDJPY":145.0},"2025-02-30":{"USDEUR":0.8}}}'),
    ("p4", '{"source":"EUR","timestamp":1746100000,"quotes":{"2025-05-01":{"EUREUR":1,"GBP":0.85,'
           '"USDINR":84.0,"EURINR":true}}}'),
    ("p5", '{"base":"USD","rates":{"2025-05-05":{"EUR":0.94}}}'),
    ("p6", '{not json'),
    ("p7", None),
]
EXPECTED = [
    ("EUR", D(2025, 4, 30), D(2025, 5, 1), 1.0, 0.85, None),
    ("USD", D(2025, 4, 30), D(2025, 5, 1), 0.90, 0.75, 84.0),
    ("USD", D(2025, 5, 1), D(2025, 5, 2), 0.92, 0.76, 84.5),
    ("USD", D(2025, 5, 2), D(2025, 5, 3), 0.93, 0.77, 85.0),
    ("USD", D(2025, 5, 3), D(2025, 5, 4), None, None, None),
]
STAGED = ["base_currency", "start_date", "end_date", "eur_rate", "gbp_rate", "inr_rate"]


def _staged(spark, lines=WORKED):
    return staging.stage_rates(payloads.well_formed_quotes(payload_rows(spark, lines)))


def test_worked_staging_case(spark):
    assert rows_of(_staged(spark), *STAGED) == EXPECTED


def test_fused_staging_equals_latest_then_pivot(spark):
    wf = payloads.well_formed_quotes(payload_rows(spark, WORKED))
    pivoted = staging.pivot_rates(revisions.latest_quotes(wf))
    cols = ["base_currency", "end_date", "eur_rate", "gbp_rate", "inr_rate"]
    assert rows_of(pivoted, *cols) == rows_of(_staged(spark), *cols)


def test_unparsable_reasons_and_quarantine_partition(spark):
    extra = WORKED + [("p8", '[1,2]'), ("p9", '{"quotes":{}}'), ("p10", '{"quotes":{"2025-01-01":[1]}}'),
                      ("p11", '502 Bad Gateway'), ("p12", '{"quotes":"x"}')]
    df = payload_rows(spark, extra)
    reasons = dict(rows_of(payloads.unparsable_payloads(df), "payload_id", "reason"))
    assert reasons == {"p5": "no_quotes", "p6": "not_json", "p7": "null", "p8": "not_object",
                       "p9": "empty_quotes", "p10": "empty_quotes", "p11": "not_json", "p12": "no_quotes"}
    quotes = payloads.quote_rows(df)
    bad = payloads.quarantine_bad_quotes(df)
    good = payloads.well_formed_quotes(df)
    assert quotes.count() == bad.count() + good.count()
    assert dict(rows_of(bad.where("payload_id = 'p3'"), "date_key", "reason")) == {"2025-02-30": "bad_date"}
    assert set(rows_of(bad.where("payload_id = 'p4'"), "quote_key", "raw_value")) == {("EURINR", "true")}


def test_documents_header_fields(spark):
    df = payload_rows(spark, WORKED + [("q1", '{"source":"","timestamp":"1700000000123","quotes":{}}'),
                                       ("q2", '{"source":"eur","base":"USD","timestamp":123456789012345}')])
    docs = {r["payload_id"]: r for r in payloads.payload_documents(df).collect()}
    assert set(docs) == {"p1", "p2", "p3", "p4", "p5", "q1", "q2"}
    assert docs["p2"]["base_currency"] == "USD" and docs["p3"]["base_currency"] is None
    assert docs["q1"]["base_currency"] == "" and docs["q2"]["base_currency"] == "EUR"
    assert docs["p1"]["api_ts"] == dt.datetime(2025, 5, 1, 11, 46, 40)
    assert docs["q1"]["api_ts"] == dt.datetime(2023, 11, 14, 22, 13, 20, 123000)
    assert docs["q2"]["api_ts"] is None and docs["q2"]["api_timestamp"] == "123456789012345"
    assert docs["p1"]["quote_dates"] == 2 and docs["p5"]["quote_dates"] is None


def test_latest_ignores_row_order_and_partitioning(spark):
    df = payload_rows(spark, WORKED * 3)
    wf = payloads.well_formed_quotes(df)
    a = rows_of(revisions.latest_quotes(wf), "base_currency", "end_date", "target_currency", "rate")
    b = rows_of(revisions.latest_quotes(wf.repartition(7).orderBy(F.rand(3))),
                "base_currency", "end_date", "target_currency", "rate")
    assert a == b


def test_marts_and_checks_on_worked_case(spark):
    staged = _staged(spark)
    trend = marts.rate_trend(staged, "2025-05-04", 90)
    assert [tuple(r) for r in trend.select("end_date", "base_currency").collect()] == \
        sorted((r[2], r[0]) for r in EXPECTED)
    summary = marts.rate_summary(staged, "2025-05-04", 2).collect()
    assert len(summary) == 1
    s = summary[0]
    assert (s.base_currency, s.observation_count) == ("USD", 3)
    assert (round(s.avg_eur_rate_30d, 9), s.min_eur_rate_30d, s.max_eur_rate_30d) == (0.925, 0.92, 0.93)
    assert (round(s.avg_gbp_rate_30d, 9), s.min_gbp_rate_30d, s.max_gbp_rate_30d) == (0.765, 0.76, 0.77)
    assert (s.avg_inr_rate_30d, s.min_inr_rate_30d, s.max_inr_rate_30d) == (84.75, 84.5, 85.0)
    report = {(r.model, r.column_name): r.failures for r in
              quality.not_null_report(staged, trend, marts.rate_summary(staged, "2025-05-04", 2)).collect()}
    assert len(report) == 18
    assert report[("staging", "eur_rate")] == 1 and report[("staging", "gbp_rate")] == 1
    assert report[("staging", "inr_rate")] == 2 and report[("staging", "end_date")] == 0


def test_trend_averages_repeated_keys(spark):
    staged = _staged(spark)
    extra = staged.where("base_currency = 'USD' AND end_date = '2025-05-01'").withColumn("eur_rate", F.lit(0.80))
    trend = marts.rate_trend(staged.unionByName(extra), "2025-05-04", 90)
    row = trend.where("base_currency = 'USD' AND end_date = '2025-05-01'").first()
    assert abs(row.eur_rate - 0.85) < 1e-12


def test_trailing_window_is_inclusive_without_upper_bound(spark):
    staged = _staged(spark)
    got = rows_of(marts.trailing_window(staged, 1, "2025-05-02"), "base_currency", "end_date")
    assert got == [("EUR", D(2025, 5, 1)), ("USD", D(2025, 5, 1)), ("USD", D(2025, 5, 2)),
                   ("USD", D(2025, 5, 3)), ("USD", D(2025, 5, 4))]


def _brute_staged(folder):
    """Independent Python version of staging: strict json, the same rules."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    rows = con.execute(f"select payload_id, raw_data from '{folder}/rate_payloads.parquet'").fetchall()
    num = re.compile(r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$")

    def hook(pairs):
        keys = [k for k, _ in pairs]
        if len(keys) != len(set(keys)):
            raise ValueError("repeated key")
        return dict(pairs)

    def bad_constant(name):
        raise ValueError(name)

    def text(v):
        if v is None:
            return None
        if isinstance(v, bool):
            return "true" if v else "false"
        return v if isinstance(v, str) else json.dumps(v)

    def ts(t):
        if t is None:
            return None
        if re.fullmatch(r"[0-9]+", t):
            if len(t) <= 11:
                return dt.datetime(1970, 1, 1) + dt.timedelta(seconds=int(t))
            if len(t) <= 14:
                return dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=int(t))
            return None
        try:
            x = dt.datetime.fromisoformat(t.replace("Z", "+00:00"))
            return x.astimezone(dt.timezone.utc).replace(tzinfo=None) if x.tzinfo else x
        except ValueError:
            return None

    best = {}
    for pid, raw in rows:
        if raw is None:
            continue
        try:
            doc = json.loads(raw, object_pairs_hook=hook, parse_constant=bad_constant)
        except ValueError:
            continue
        if not isinstance(doc, dict) or not isinstance(doc.get("quotes"), dict):
            continue
        base = text(doc["source"]) if doc.get("source") is not None else text(doc.get("base"))
        base = "USD" if base is None else base.upper()
        when = ts(text(doc.get("timestamp")))
        for dk, dv in doc["quotes"].items():
            if not isinstance(dv, dict) or not re.fullmatch(r"\d{4}-\d{2}-\d{2}", dk):
                continue
            try:
                end = dt.date.fromisoformat(dk)
            except ValueError:
                continue
            for qk, r in dv.items():
                if isinstance(r, bool) or r is None or isinstance(r, (dict, list)):
                    continue
                if isinstance(r, str):
                    if not num.match(r):
                        continue
                rate = float(r)
                key = qk.upper()
                target = key[len(base):] if key.startswith(base) else key
                rank = (when is not None, when or dt.datetime.min, pid, rate)
                k = (base, end, target)
                if k not in best or rank > best[k]:
                    best[k] = rank
    staged = {}
    for (base, end, target), rank in best.items():
        staged.setdefault((base, end), {})[target] = rank[3]
    return {(b, e, t.get("EUR"), t.get("GBP"), t.get("INR")) for (b, e), t in staged.items()}


def test_staging_matches_brute_force_on_odd_tables(spark, data_dir):
    from fxlake.sources import tables
    folder = str(data_dir / "odd")
    got = set(rows_of(staging.stage_rates(payloads.well_formed_quotes(tables.rate_payloads(spark, folder))),
                      "base_currency", "end_date", "eur_rate", "gbp_rate", "inr_rate"))
    assert got == _brute_staged(folder)


def test_parsed_value_column_is_preferred(spark):
    """The worked case again with the payload already parsed into a VARIANT column."""
    df = payload_rows(spark, WORKED)
    as_value = df.select("payload_id", F.lit(None).cast("string").alias("raw_data"), "landed_at",
                         F.try_parse_json("raw_data").alias("value"))
    staged = staging.stage_rates(payloads.well_formed_quotes(as_value))
    assert rows_of(staged, *STAGED) == EXPECTED
    reasons = dict(rows_of(payloads.unparsable_payloads(as_value), "payload_id", "reason"))
    assert reasons == {"p5": "no_quotes", "p6": "null", "p7": "null"}
