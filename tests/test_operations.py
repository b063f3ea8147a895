import datetime as dt
import json

from fxlake.operators import events as ev
from fxlake.operators import polls as pl

T0 = dt.datetime(2025, 1, 1)


def _events(spark, texts):
    return spark.createDataFrame([(i, t, T0 + dt.timedelta(minutes=i)) for i, t in enumerate(texts)],
                                 "event_id bigint, event string, received_at timestamp")


# Made-up notifications for the test, bare and wrapped in an envelope.
EVENTS = [
    '{"Records":[{"EventSource":"aws:sns","Sns":{"Message":"{\\"GlueJob\\":\\"a\\",\\"Status\\":\\"SUCCEEDED\\"}"}}]}',
    '{"glue_job_name":"b","status":"failed","start_time":"s","end_time":"e"}',
    '{"Records":[{"EventSource":"aws:sns","Sns":{"Message":"oops"}}]}',
    '{"GlueJob":"c","Status":null}',
    '{"Records":[]}',
    'not json {',
    '{"Records":[{"EventSource":"aws:sns","Sns":{"Message":"[1]"}}]}',
    '{"Records":[{"EventSource":"aws:sns","Sns":{}}]}',
    '{"Records":[{"EventSource":"other"}],"Status":"Succeeded","RunId":"r9"}',
]


def test_unwrap_forms(spark):
    got = {r.event_id: (r.form, json.loads(r.message)) for r in ev.unwrap_events(_events(spark, EVENTS)).collect()}
    assert got[0] == ("sns", {"GlueJob": "a", "Status": "SUCCEEDED"})
    assert got[2] == ("sns_raw", {"raw_message": "oops"})
    assert got[4][0] == "direct" and got[5] == ("unreadable", {})
    assert got[6] == ("sns_non_object", {}) and got[7] == ("sns", {})
    assert got[8][0] == "direct"


def test_routing(spark):
    got = {r.event_id: (r.job, r.status, r.route, r.run_id) for r in
           ev.run_event_routing(_events(spark, EVENTS), "fx", "dev").collect()}
    assert got[0] == ("a", "SUCCEEDED", "downstream", None)
    assert got[1] == ("b", "failed", "alert", None)
    assert got[2] == ("N/A", "UNKNOWN", "none", None)
    assert got[3] == ("c", "UNKNOWN", "none", None)
    assert got[8] == ("N/A", "Succeeded", "downstream", "r9")


def test_deduplicated_events(spark):
    df = spark.createDataFrame([(1, "b", T0 + dt.timedelta(minutes=5)), (1, "a", T0), (2, "c", T0)],
                               "event_id bigint, event string, received_at timestamp")
    got = {r.event_id: (r.event, r.first_received_at, r.deliveries) for r in ev.deduplicated_run_events(df).collect()}
    assert got == {1: ("a", T0, 2), 2: ("c", T0, 1)}


POLL_SCHEMA = ("run_id string, job_name string, poll_no bigint, state string, error_message string, "
               "started_on timestamp, completed_on timestamp, polled_at timestamp")


def _polls(spark, runs):
    rows = []
    for run, states in runs.items():
        for n, s in enumerate(states, start=1):
            rows.append((run, "job", n, s, "boom" if s in ("FAILED", "TIMEOUT", "START_FAILED") else None,
                         T0, None, T0 + dt.timedelta(minutes=n)))
    return spark.createDataFrame(rows, POLL_SCHEMA)


def test_poll_outcomes_worked_cases(spark):
    runs = {"a": ["STARTING", "RUNNING", "SUCCEEDED"], "b": ["RUNNING", "TIMEOUT", "SUCCEEDED"],
            "c": ["STARTING", "STARTING", "STARTING"], "d": ["START_FAILED"], "e": ["RUNNING"] * 4,
            "f": ["running", "Succeeded", "SUCCEEDED"]}
    got = {r.run_id: (r.outcome, r.decided_poll, r.error_message) for r in
           pl.run_outcomes(_polls(spark, runs), max_attempts=2).collect()}
    assert got == {"a": ("SUCCEEDED", 3, None), "b": ("FAILED", 2, "boom"), "c": ("FAILED", 3, None),
                   "d": ("FAILED", 1, "boom"), "f": ("SUCCEEDED", 3, None)}
    open_ = {r.run_id: (r.polls, r.last_state) for r in pl.open_runs(_polls(spark, runs), max_attempts=2).collect()}
    assert open_ == {"e": (4, "RUNNING")}


def test_repeated_polls_count_once_with_earliest(spark):
    rows = [("r", "j", 1, "STARTING", None, None, None, T0),
            ("r", "j", 2, "SUCCEEDED", None, None, None, T0 + dt.timedelta(minutes=2)),
            ("r", "j", 2, "SUCCEEDED", None, None, None, T0 + dt.timedelta(minutes=3))]
    polls = spark.createDataFrame(rows, POLL_SCHEMA)
    r = pl.run_outcomes(polls).first()
    assert (r.outcome, r.decided_at) == ("SUCCEEDED", T0 + dt.timedelta(minutes=2))


def test_consecutive_failures_and_reasons(spark):
    schema = ("run_id string, job_name string, outcome string, decided_poll bigint, decided_at timestamp, "
              "started_on timestamp, completed_on timestamp, error_message string")
    seq = ["FAILED", "FAILED", "SUCCEEDED", "FAILED", "FAILED", "FAILED", "SUCCEEDED", "FAILED"]
    rows = [(f"r{i}", "j", s, 1, T0 + dt.timedelta(days=i), T0, T0 + dt.timedelta(seconds=60 * i),
             "x" if s == "FAILED" else None) for i, s in enumerate(seq)]
    outcomes = spark.createDataFrame(rows, schema)
    streaks = sorted((r.first_run_id, r.last_run_id, r.failures) for r in pl.consecutive_failures(outcomes).collect())
    assert streaks == [("r0", "r1", 2), ("r3", "r5", 3)]
    durations = pl.job_run_durations(outcomes).first()
    assert (durations.runs, durations.succeeded, durations.failed) == (8, 2, 6)
    assert durations.max_duration_s == 420.0


def test_streaks_cross_bucket_edges_like_a_brute_force(spark):
    import random
    rnd = random.Random(4)
    schema = ("run_id string, job_name string, outcome string, decided_poll bigint, decided_at timestamp, "
              "started_on timestamp, completed_on timestamp, error_message string")
    rows = [(f"{job}{i:04d}", job, "FAILED" if rnd.random() < (0.85 if (i // 40) % 2 else 0.3) else "SUCCEEDED",
             1, T0 + dt.timedelta(hours=9 * i), None, None, None) for job in "ab" for i in range(300)]
    expected = set()
    for job in "ab":
        streak = []
        for r in sorted((r for r in rows if r[1] == job), key=lambda r: (r[4], r[0])) + [None]:
            if r is not None and r[2] == "FAILED":
                streak.append(r)
                continue
            if len(streak) >= 2:
                expected.add((job, streak[0][0], streak[-1][0], len(streak)))
            streak = []
    outcomes = spark.createDataFrame(rows, schema)
    for bucket in ("day", "month"):
        got = {(r.job_name, r.first_run_id, r.last_run_id, r.failures)
               for r in pl.consecutive_failures(outcomes, bucket=bucket).collect()}
        assert got == expected
