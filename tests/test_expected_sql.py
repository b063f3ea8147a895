"""The DataFrame operators against expected-result SQL run in DuckDB over the same tables."""

import datetime as dt
import math

import duckdb
import pytest

from fxlake.operators import events as ev
from fxlake.operators import polls as pl
from fxlake.sources import tables

CASES = {
    "ingest_run_outcomes": (pl.RUN_OUTCOMES_SQL, lambda s, f: pl.run_outcomes(tables.job_polls(s, f))),
    "open_runs": (pl.OPEN_RUNS_SQL, lambda s, f: pl.open_runs(tables.job_polls(s, f))),
    "job_run_durations": (pl.JOB_RUN_DURATIONS_SQL,
                          lambda s, f: pl.job_run_durations(pl.run_outcomes(tables.job_polls(s, f)))),
    "run_failure_reasons": (pl.RUN_FAILURE_REASONS_SQL,
                            lambda s, f: pl.run_failure_reasons(pl.run_outcomes(tables.job_polls(s, f)))),
    "deduplicated_run_events": (ev.DEDUPLICATED_RUN_EVENTS_SQL,
                                lambda s, f: ev.deduplicated_run_events(tables.run_events(s, f))),
}


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return round(v, 9) if not math.isnan(v) else "nan"
    return v


def _duck(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in tables.TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{tables.table_path(folder, name)}'")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, sorted((tuple(_norm(v) for v in r) for r in cur.fetchall()), key=repr)


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_operator_matches_expected_sql(spark, data_dir, name, scale):
    folder = str(data_dir / scale)
    sql, build = CASES[name]
    cols, expected = _duck(folder, sql)
    df = build(spark, folder)
    assert df.columns == cols
    got = sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)
    assert got == expected
