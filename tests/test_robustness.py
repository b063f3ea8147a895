"""Inputs at the edge of what jobs accept, and stored data that must survive errors."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from fxlake.functions.dates import parse_api_timestamp
from fxlake.operators import requests, responses
from fxlake.plans import staged_table
from fxlake.sources.raw import read_raw, refresh_raw

DAY = dt.date(2025, 3, 1)


def test_a_chunk_logged_only_beyond_the_attempt_limit_has_a_row(spark):
    calls = spark.createDataFrame([(1, DAY, DAY, 4, "accept"), (2, DAY, DAY, 1, "error"), (2, DAY, DAY, 5, "accept")],
                                  "request_id long, chunk_start date, chunk_end date, attempt int, verdict string")
    found = {r.request_id: (r.outcome, r.attempts_used) for r in responses.chunk_outcomes(calls).collect()}
    assert found == {1: ("error", 3), 2: ("error", 1)}


def test_the_longest_possible_chunk_length(spark):
    plan = requests.chunk_plan(F.lit(DAY), F.lit(dt.date(2025, 4, 2)), F.lit(2147483647))
    chunks = spark.range(1).select(F.inline(plan)).collect()
    assert [tuple(c) for c in chunks] == [(DAY, dt.date(2025, 3, 31)), (dt.date(2025, 4, 1), dt.date(2025, 4, 2))]


@pytest.mark.parametrize("text, readable", [("12:30", False), ("2025-5-1", False), ("2025-05-01", True),
                                            ("2025-05-01T10:00:00Z", True), ("2025-05-01 10:00", True)])
def test_only_iso_timestamps_are_read(spark, text, readable):
    value = spark.range(1).select(parse_api_timestamp(F.lit(text)).alias("t")).first().t
    assert (value is not None) == readable


def test_raw_paths_with_spaces_and_signs(spark, scratch):
    root = os.path.join(scratch, "raw zone")
    os.makedirs(root)
    for name in ("day one.json", "a+b%.json"):
        with open(os.path.join(root, name), "w") as file:
            file.write("{}\n")
    assert {r.payload_id for r in read_raw(spark, root).collect()} == {"day one.json", "a+b%.json"}


def test_every_raw_file_is_read_but_writers_own(spark, scratch):
    root = os.path.join(scratch, "raw zone")
    files = ["_late.json", ".kept.json", "year=2025/month=03/chunk=a/_b+c d.json", "_by hand/x/_y.json", "plain.json",
             "_by hand/plain.json"]
    own = ["_SUCCESS", "_temporary/0/part-0", "year=2025/month=03/_committed_12", "part-1._COPYING_", "_by hand/_SUCCESS"]
    for name in files + own:
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w") as file:
            file.write(f'{{"file":"{name}"}}\n\n')
    rows = {r.payload_id: r for r in read_raw(spark, root).collect()}
    assert sorted(rows) == sorted(files)
    assert all(row.raw_data == f'{{"file":"{name}"}}' for name, row in rows.items())
    assert rows[files[2]].chunk == "a" and rows["_late.json"].year is None


def test_refreshed_raw_rows(spark, scratch):
    root = os.path.join(scratch, "raw")
    os.makedirs(root)
    for count, name in enumerate(("first.json", "second.json"), 1):
        with open(os.path.join(root, name), "w") as file:
            file.write(f"{name}\n")
        found = refresh_raw(spark, root).collect()
        assert sorted((r.payload_id, r.raw_data) for r in found) == [(n, n) for n in ("first.json", "second.json")[:count]]


def staged_rows(spark, *rows):
    return spark.createDataFrame(
        [(day, day, base, rate, rate, rate, None) for day, base, rate in rows],
        "start_date date, end_date date, base_currency string, eur_rate double, gbp_rate double, inr_rate double, "
        "loaded_at timestamp")


def test_a_failed_read_keeps_stored_months(spark, scratch, monkeypatch):
    path = os.path.join(scratch, "staged")
    staged_table.upsert_rows(spark, staged_rows(spark, (DAY, "USD", 1.0)), path)

    def broken(*args, **kwargs):
        raise OSError("storage is away")

    with monkeypatch.context() as patch:
        patch.setattr(staged_table, "read_staged", broken)
        with pytest.raises(OSError):
            staged_table.upsert_rows(spark, staged_rows(spark, (DAY, "GBP", 2.0)), path)
    staged_table.upsert_rows(spark, staged_rows(spark, (DAY, "GBP", 2.0)), path)
    assert {r.base_currency for r in staged_table.read_staged(spark, path).collect()} == {"USD", "GBP"}


def test_each_table_has_its_own_cutoff_within_a_run(spark, scratch):
    paths = [os.path.join(scratch, name) for name in ("first", "second")]
    for path, day in zip(paths, (DAY, DAY + dt.timedelta(5)), strict=True):
        staged_table.upsert_rows(spark, staged_rows(spark, (day, "USD", 1.0)), path)
    run = f"test-{os.path.basename(scratch)}"
    first, second = [staged_table.fixed_cutoff(spark, path, 1, run) for path in paths]
    assert second - first == dt.timedelta(5)
    staged_table.upsert_rows(spark, staged_rows(spark, (DAY + dt.timedelta(20), "USD", 1.0)), paths[0])
    assert staged_table.fixed_cutoff(spark, paths[0], 1, run) == first
