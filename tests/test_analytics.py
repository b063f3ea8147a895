import collections
import datetime as dt
import math
import random
import statistics
import tracemalloc

import pandas as pd
import pyarrow as pa
from fxlake.operators import models

D = dt.date
LATEST = "base_currency string, end_date date, target_currency string, rate double"


def _series(spark, rows):
    return spark.createDataFrame(rows, LATEST)


def _random_rows(seed=7):
    rnd = random.Random(seed)
    rows = []
    for base, target in [("USD", "EUR"), ("USD", "GBP"), ("EUR", "INR")]:
        rate = 1.0
        for day in range(60):
            if rnd.random() < 0.25:
                continue
            if rnd.random() < 0.2:
                rate = rate
            else:
                rate = round(rate * (1 + rnd.uniform(-0.08, 0.08)), 6)
            rows.append((base, D(2025, 1, 1) + dt.timedelta(days=day), target, rate if rnd.random() > 0.05 else 0.0))
    return rows


STAGED = "base_currency string, end_date date, eur_rate double, gbp_rate double, inr_rate double"


def _bfs(edges):
    adj = collections.defaultdict(set)
    for a, b in edges:
        adj[a].add(b)
        adj[b].add(a)
    out = {}
    for s in adj:
        seen, frontier, k = {s}, {s}, 0
        while frontier:
            k += 1
            frontier = {n for x in frontier for n in adj[x]} - seen
            seen |= frontier
            out.update({(s, t): k for t in frontier})
    return out


def test_forecast_beats_a_wide_bound_on_held_out_days(spark):
    rnd = random.Random(11)
    rows = []
    for pair in range(5):
        rate = 1.0 + pair
        for day in range(40):
            rate *= 1.002 * (1 + rnd.uniform(-0.003, 0.003))
            rows.append((f"B{pair}", D(2025, 1, 1) + dt.timedelta(days=day), "EUR", rate))
    df = _series(spark, rows)
    held_out = D(2025, 2, 9)
    fc = {r.base_currency: r for r in models.rate_forecast_next_day(df, as_of=held_out - dt.timedelta(days=1))
          .collect()}
    actual = {b: r for b, d, _, r in rows if d == held_out}
    errors = [abs(fc[b].forecast_rate / actual[b] - 1) for b in actual]
    naive = [abs(fc[b].last_rate / actual[b] - 1) for b in actual]
    assert all(fc[b].forecast_date == held_out for b in actual)
    assert max(errors) < 0.01 and sum(errors) < sum(naive)


def test_anomaly_model_flags_injected_jump(spark):
    rnd = random.Random(5)
    rows, rate = [], 1.0
    for day in range(80):
        rate *= 1 + rnd.uniform(-0.002, 0.002)
        injected = day == 70
        rows.append(("USD", D(2025, 1, 1) + dt.timedelta(days=day), "EUR", rate * (1.03 if injected else 1.0)))
    df = _series(spark, rows)
    split = D(2025, 1, 1) + dt.timedelta(days=60)
    scored = models.score_anomalies(df, models.fit_return_model(df, split), split).collect()
    flagged = {r.end_date for r in scored if r.is_anomaly}
    assert D(2025, 1, 1) + dt.timedelta(days=70) in flagged
    assert len(flagged) <= 2
