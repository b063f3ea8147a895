"""Prices converted as known when recorded, against a search for each price.  All quotes and prices are made up."""

import datetime as dt
import itertools
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F
from fxlake.operators.revisions import latest_quotes, revision_periods

FIRST = dt.date(2025, 3, 1)
START = dt.datetime(2025, 3, 1)
QUOTES = ("base_currency string, end_date date, target_currency string, rate double, api_ts timestamp, payload_id string, "
          "landed_at timestamp")
PRICES = ("price_id long, amount double, currency string, target_currency string, price_date date, recorded_at timestamp")


@pytest.fixture(scope="module")
def quotes():
    rng, rows = random.Random(3), []
    for hour in range(0, 300, 3):
        a, b = rng.sample(["USD", "EUR", "GBP", "INR", "JPY", "AUD"], 2)
        stamp = rng.choice([None, START + dt.timedelta(hours=rng.randrange(300))])
        rows.append((a, FIRST + dt.timedelta(rng.randrange(6)), b, rng.choice([0.5, 2.0, 3.0, 0.0, -1.0, 1.25]), stamp,
                     f"p{rng.randrange(50)}", START + dt.timedelta(hours=hour - hour % 2)))
    return rows + rows[10:20] + [(*row[:6], row[6] + dt.timedelta(1)) for row in rows[20:30]]


def winners(quotes, moment):
    best = {}
    for base, day, target, rate, stamp, payload, landed in quotes:
        if landed <= moment:
            rank = (stamp is not None, stamp or START, payload, rate)
            best[base, day, target] = max(best.get((base, day, target), rank), rank)
    return best


def convert(quotes, source, target, day, moment):
    """Rate, date and legs by trying every chain on every date."""
    best = winners(quotes, moment)
    for back in range((day - FIRST).days + 1) if day >= FIRST else ():
        date = day - dt.timedelta(back)
        legs = {(a, b): r[3] for (a, d, b), r in best.items() if d == date and r[3] > 0}
        legs = {(b, a): 1 / r for (a, b), r in legs.items()} | legs
        others = {c for pair in legs for c in pair} - {source, target}
        for count in range(len(others) + 1):
            chains = [(source, *middle, target) for middle in itertools.permutations(sorted(others), count)]
            chains = [chain for chain in chains if all(leg in legs for leg in itertools.pairwise(chain))]
            if chains:
                rate = 1.0
                for leg in itertools.pairwise(min(chains)):
                    rate *= legs[leg]
                return rate, date, count + 1
    return None, None, None


def test_periods_give_back_the_latest_quotes_of_any_moment(spark, quotes):
    periods = revision_periods(spark.createDataFrame(quotes, QUOTES)).collect()
    for hour in (-1, 0, 17, 100, 101, 250, 999):
        moment = START + dt.timedelta(hours=hour)
        known = {(p.base_currency, p.end_date, p.target_currency): (p.payload_id, p.rate) for p in periods
                 if p.known_from <= moment and (p.known_to is None or p.known_to > moment)}
        assert known == {key: rank[2:] for key, rank in winners(quotes, moment).items()}
    assert all(p.known_to is None or p.known_to > p.known_from for p in periods)
