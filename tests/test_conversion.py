import datetime as dt
import random

import pytest

from fxlake.operators import payloads
from tests.helpers import payload_rows

DAY = dt.date(2025, 3, 1)
NEXT = dt.date(2025, 3, 2)
PRICES = "price_id long, product_id long, amount double, currency string, target_currency string, price_date date"


def test_quotes_in_a_rates_field(spark):
    rows = payload_rows(spark, [
        ("a", '{"source":"USD","rates":{"2025-03-01":{"EUR":0.9}}}'),
        ("b", '{"source":"USD","quotes":{},"rates":{"2025-03-02":{"USDEUR":0.8}}}'),
        ("c", '{"source":"USD","quotes":{"2025-03-03":{"USDEUR":0.7}},"rates":{"2025-03-03":{"EUR":5}}}'),
        ("d", '{"source":"USD","rates":{"EUR":0.9}}')])
    both = payloads.well_formed_quotes(rows, quote_fields=("quotes", "rates"))
    assert sorted(r["rate"] for r in both.collect()) == [0.7, 0.8, 0.9]
    assert [r["rate"] for r in payloads.well_formed_quotes(rows).collect()] == [0.7]
