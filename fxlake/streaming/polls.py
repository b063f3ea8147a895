"""Poll-decided run outcomes from a stream of status polls.

Per run the state holds the next poll number to evaluate, the attempts
counted so far and the polls that arrived ahead of their turn.  Polls are
evaluated strictly in poll-number order, so an outcome is emitted once, as
soon as the deciding poll and every earlier poll have arrived; the run's state
is then dropped.  Polls of an already decided run wait for an earlier poll
that never comes and expire with the event-time timeout.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from fxlake.operators.polls import DEFAULT_MAX_ATTEMPTS, FAILURE_STATES, SUCCESS_STATES, WAIT_STATES
from fxlake.session import ship_package
from fxlake.streaming.sources import poll_stream

OUTCOME_SCHEMA = ("run_id STRING, job_name STRING, outcome STRING, decided_poll BIGINT, decided_at TIMESTAMP, "
                  "started_on TIMESTAMP, completed_on TIMESTAMP, error_message STRING")
STATE_SCHEMA = "next_poll BIGINT, attempts BIGINT, pending STRING, decided BOOLEAN, expires_ms BIGINT"
_OUT_COLS = ["run_id", "job_name", "outcome", "decided_poll", "decided_at", "started_on", "completed_on",
             "error_message"]
DAY_MS = 24 * 3600 * 1000


def _ts(value):
    return None if value is None or pd.isna(value) else pd.Timestamp(value).value // 1000


def _ms(days: int | None) -> int | None:
    return None if days is None else days * DAY_MS


def _stamp(micros):
    return None if micros is None else pd.Timestamp(micros, unit="us")


def _decider(max_attempts: int, open_retention_ms: int | None, decided_retention_ms: int | None):
    def set_timeout(state: GroupState, at_ms: int | None) -> None:
        if at_ms is not None:
            state.setTimeoutTimestamp(max(at_ms, state.getCurrentWatermarkMs() + 1))

    def decide(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        run_id = key[0]
        if state.hasTimedOut:
            state.remove()
            return
        if state.exists:
            next_poll, attempts, pending_text, decided, expires_ms = state.get
            pending = {int(k): v for k, v in json.loads(pending_text).items()}
        else:
            next_poll, attempts, pending, decided, expires_ms = 1, 0, {}, False, 0
        latest_ms = 0
        for batch in batches:
            if decided:
                continue
            for row in batch.itertuples(index=False):
                poll_no = int(row.poll_no)
                polled = _ts(row.polled_at)
                latest_ms = max(latest_ms, (polled or 0) // 1000)
                if poll_no < next_poll:
                    continue
                rec = [row.state, row.job_name, None if pd.isna(row.error_message) else row.error_message,
                       _ts(row.started_on), _ts(row.completed_on), polled]
                held = pending.get(poll_no)
                if held is None or (polled is not None and (held[5] is None or polled < held[5])):
                    pending[poll_no] = rec
        base_ms = max(latest_ms, state.getCurrentWatermarkMs())
        if decided:
            state.update((next_poll, attempts, "{}", True, expires_ms))
            set_timeout(state, expires_ms if decided_retention_ms is not None else None)
            return
        while next_poll in pending:
            st, job, err, started, completed, polled = pending.pop(next_poll)
            outcome = None
            if st in SUCCESS_STATES:
                outcome = "SUCCEEDED"
            elif st in FAILURE_STATES:
                outcome = "FAILED"
            elif st not in WAIT_STATES:
                attempts += 1
                if attempts == max_attempts + 1:
                    outcome = "FAILED"
            if outcome is not None:
                # Counters and buffered polls are dropped; a one-row marker keeps
                # a reused run id from being decided twice until it expires.
                expires = None if decided_retention_ms is None else base_ms + decided_retention_ms
                state.update((next_poll, attempts, "{}", True, expires))
                set_timeout(state, expires)
                yield pd.DataFrame([[run_id, job, outcome, next_poll, _stamp(polled), _stamp(started),
                                     _stamp(completed), err if outcome == "FAILED" else None]], columns=_OUT_COLS)
                return
            next_poll += 1
        expires = None if open_retention_ms is None else base_ms + open_retention_ms
        state.update((next_poll, attempts, json.dumps({str(k): v for k, v in pending.items()}), False, expires))
        set_timeout(state, expires)

    return decide


def run_outcome_stream(polls: DataFrame, max_attempts: int = DEFAULT_MAX_ATTEMPTS, lateness: str = "1 day",
                       open_retention_days: int | None = None,
                       decided_retention_days: int | None = None) -> DataFrame:
    """Streaming outcomes, one row per decided run.

    By default state is kept until decided, then shrinks to a marker, which is
    what makes the stream equal the batch outcomes over any history (a poll
    may wait a long time for an earlier poll number).  Setting
    ``open_retention_days`` / ``decided_retention_days`` bounds state instead:
    undecided runs and markers then expire that many days of event time after
    the run's last poll.
    """
    ship_package(polls.sparkSession)
    return (polls.withWatermark("polled_at", lateness)
            .groupBy("run_id")
            .applyInPandasWithState(_decider(max_attempts, _ms(open_retention_days), _ms(decided_retention_days)),
                                    OUTCOME_SCHEMA, STATE_SCHEMA,
                                    "append", GroupStateTimeout.EventTimeTimeout))


def start_run_outcomes(spark: SparkSession, source: str, output: str, checkpoint: str,
                       max_attempts: int = DEFAULT_MAX_ATTEMPTS,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append each run's outcome once to a Parquet table; state and progress
    are checkpointed so a restart emits each outcome exactly once."""
    outcomes = run_outcome_stream(poll_stream(spark, source, max_files_per_trigger), max_attempts)
    return (outcomes.writeStream.format("parquet").outputMode("append")
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start(output))
