"""Ingest job runs decided from their status polls.

Rules: SUCCEEDED decides SUCCEEDED; FAILED, STOPPED, TIMEOUT and START_FAILED
decide FAILED; RUNNING waits without counting; every other state (blank and
other spellings included) counts an attempt, and the poll that makes the
count ``max_attempts + 1`` decides FAILED.  The first deciding poll wins.

Polls are clustered by run once; the repeat collapse, the running attempt
count and the per-run decision then reuse that partitioning, so the whole
decision costs one shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxlake.functions import filter_once

SUCCESS_STATES = ("SUCCEEDED",)
FAILURE_STATES = ("FAILED", "STOPPED", "TIMEOUT", "START_FAILED")
WAIT_STATES = ("RUNNING",)
DEFAULT_MAX_ATTEMPTS = 150

OUTCOME_COLUMNS = ["run_id", "job_name", "outcome", "decided_poll", "decided_at", "started_on",
                   "completed_on", "error_message"]


def distinct_polls(polls: DataFrame) -> DataFrame:
    """One row per (run_id, poll_no): the earliest-logged row, plus the latest
    time the poll was logged."""
    first = F.min(F.struct("polled_at", "state", "job_name", "error_message", "started_on", "completed_on"))
    return (polls.groupBy("run_id", "poll_no")
            .agg(first.alias("p"), F.max("polled_at").alias("last_logged_at"))
            .select("run_id", "poll_no", "p.*", "last_logged_at"))


def decide_polls(polls: DataFrame, max_attempts: int = DEFAULT_MAX_ATTEMPTS) -> DataFrame:
    """Distinct polls with ``decides``: whether the poll decides its run."""
    state = F.col("state")
    terminal = state.isin(*SUCCESS_STATES, *FAILURE_STATES)
    counting = ~terminal & ~state.isin(*WAIT_STATES)
    order = Window.partitionBy("run_id").orderBy("poll_no").rowsBetween(Window.unboundedPreceding, 0)
    attempts = F.sum(counting.cast("int")).over(order)
    return (distinct_polls(polls.repartition("run_id"))
            .withColumn("decides", terminal | (counting & (attempts == max_attempts + 1))))


def run_decisions(polls: DataFrame, max_attempts: int = DEFAULT_MAX_ATTEMPTS) -> DataFrame:
    """Per run: the first deciding poll (struct ``d``, NULL when undecided) and
    the poll statistics of the run."""
    decided = decide_polls(polls, max_attempts)
    first_decider = F.min(F.when(F.col("decides"), F.struct(
        "poll_no", "state", "job_name", "polled_at", "started_on", "completed_on", "error_message")))
    last = F.max(F.struct("poll_no", "state", "job_name"))
    return decided.groupBy("run_id").agg(
        first_decider.alias("d"), last.alias("last"),
        F.count(F.lit(1)).alias("polls"),
        F.min("polled_at").alias("first_polled_at"),
        F.max("last_logged_at").alias("last_polled_at"),
    )


def outcome_rows(decisions: DataFrame) -> DataFrame:
    failed = ~F.col("d.state").isin(*SUCCESS_STATES)
    return (decisions.where(F.col("d").isNotNull())
            .select("run_id", F.col("d.job_name").alias("job_name"),
                    F.when(failed, F.lit("FAILED")).otherwise(F.lit("SUCCEEDED")).alias("outcome"),
                    F.col("d.poll_no").alias("decided_poll"), F.col("d.polled_at").alias("decided_at"),
                    F.col("d.started_on").alias("started_on"), F.col("d.completed_on").alias("completed_on"),
                    F.when(failed, F.col("d.error_message")).alias("error_message")))


def run_outcomes(polls: DataFrame, max_attempts: int = DEFAULT_MAX_ATTEMPTS) -> DataFrame:
    """One row per decided run; undecided runs are absent."""
    return outcome_rows(run_decisions(polls, max_attempts))


def open_runs(polls: DataFrame, max_attempts: int = DEFAULT_MAX_ATTEMPTS) -> DataFrame:
    """Runs no poll has decided yet, with their poll counts and last state."""
    return (run_decisions(polls, max_attempts).where(F.col("d").isNull())
            .select("run_id", F.col("last.job_name").alias("job_name"), F.col("polls").cast("bigint").alias("polls"),
                    F.col("last.poll_no").alias("last_poll"), F.col("last.state").alias("last_state"),
                    "first_polled_at", "last_polled_at"))


def job_run_durations(outcomes: DataFrame) -> DataFrame:
    """Per job: decided runs, successes, failures, success rate and durations in seconds."""
    both = F.col("started_on").isNotNull() & F.col("completed_on").isNotNull()
    seconds = F.when(both, (F.unix_micros("completed_on") - F.unix_micros("started_on")) / 1e6)
    return (outcomes.groupBy("job_name")
            .agg(F.count(F.lit(1)).alias("runs"),
                 F.count_if(F.col("outcome") == "SUCCEEDED").alias("succeeded"),
                 F.count_if(F.col("outcome") == "FAILED").alias("failed"),
                 F.avg(seconds).alias("avg_duration_s"),
                 F.max(seconds).alias("max_duration_s"))
            .select("job_name", "runs", "succeeded", "failed",
                    (F.col("succeeded") / F.col("runs")).alias("success_rate"),
                    "avg_duration_s", "max_duration_s"))


def run_failure_reasons(outcomes: DataFrame) -> DataFrame:
    """Failed runs per (job, error message) with the latest occurrence."""
    return (outcomes.where(F.col("outcome") == "FAILED")
            .groupBy("job_name", "error_message")
            .agg(F.count(F.lit(1)).alias("failures"), F.max("decided_at").alias("last_decided_at")))


def consecutive_failures(outcomes: DataFrame, min_length: int = 2, bucket: str = "month") -> DataFrame:
    """Maximal streaks of consecutive FAILED runs per job, in (decided_at, run_id) order.

    Windows never span a whole job: runs are bucketed by ``bucket`` of
    decided_at, streaks are found inside each (job, bucket), and streaks that
    cross bucket edges are stitched with a window over (job, bucket) rows,
    whose number is bounded by the calendar.
    """
    runs = outcomes.select("job_name", "run_id", "decided_at", (F.col("outcome") == "FAILED").alias("failed"),
                           F.date_trunc(bucket, "decided_at").alias("bucket"))
    in_bucket = Window.partitionBy("job_name", "bucket").orderBy("decided_at", "run_id")
    by_kind = Window.partitionBy("job_name", "bucket", "failed").orderBy("decided_at", "run_id")
    marked = (runs.withColumn("rn", F.row_number().over(in_bucket))
              .withColumn("island", F.col("rn") - F.row_number().over(by_kind))
              .withColumn("size", F.count(F.lit(1)).over(Window.partitionBy("job_name", "bucket"))))
    segments = (marked.where("failed").groupBy("job_name", "bucket", "island")
                .agg(F.min(F.struct("decided_at", "run_id")).alias("first"),
                     F.max(F.struct("decided_at", "run_id")).alias("last"),
                     F.count(F.lit(1)).alias("failures"), F.min("rn").alias("first_rn"),
                     F.max("rn").alias("last_rn"), F.max("size").alias("size"))
                .withColumn("at_start", F.col("first_rn") == 1)
                .withColumn("at_end", F.col("last_rn") == F.col("size")))
    edges = segments.groupBy("job_name", "bucket").agg(
        F.max(F.col("at_start").cast("int")).alias("has_start"),
        F.max(F.col("at_end").cast("int")).alias("has_end"),
        F.max((F.col("at_start") & F.col("at_end")).cast("int")).alias("all_failed"))
    buckets = (runs.select("job_name", "bucket").distinct()
               .join(edges, ["job_name", "bucket"], "left").fillna(0, ["has_start", "has_end", "all_failed"]))
    # A streak crossing an edge continues from the previous bucket's end segment
    # into this bucket's start segment; it runs on only through an all-failed
    # bucket.  Its key is the bucket where it began.
    order = Window.partitionBy("job_name").orderBy("bucket")
    linked = (buckets.withColumn("idx", F.row_number().over(order))
              .withColumn("link", F.coalesce((F.col("has_start") == 1) & (F.lag("has_end").over(order) == 1),
                                             F.lit(False)))
              .withColumn("link_next", F.coalesce(F.lead("link").over(order), F.lit(False)))
              .withColumn("origin", F.max(F.when(~(F.col("link") & (F.col("all_failed") == 1)), F.col("idx")))
                          .over(order.rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("start_key", F.lag("origin").over(order)))
    keyed = (segments.join(linked.select("job_name", "bucket", "link", "link_next", "origin", "start_key"),
                           ["job_name", "bucket"])
             .withColumn("chain_key", F.when(F.col("at_start") & F.col("link"), F.col("start_key"))
                         .when(F.col("at_end") & F.col("link_next"), F.col("origin")))
             .withColumn("group", F.coalesce(F.col("chain_key").cast("string"),
                                             F.concat_ws("/", F.col("bucket").cast("string"),
                                                         F.col("island").cast("string")))))
    streaks = keyed.groupBy("job_name", "group").agg(F.sum("failures").alias("failures"),
                                                     F.min("first").alias("first"), F.max("last").alias("last"))
    return (streaks.where(F.col("failures") >= min_length)
            .select("job_name", F.col("first.run_id").alias("first_run_id"), F.col("last.run_id").alias("last_run_id"),
                    F.col("failures").cast("bigint").alias("failures"), F.col("first.decided_at").alias("streak_start"),
                    F.col("last.decided_at").alias("streak_end")))


def event_poll_reconciliation(routed: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Per run: decided outcome next to its notices, and whether they agree."""
    notices = (filter_once(routed, F.col("run_id").isNotNull())
               .groupBy("run_id")
               .agg(F.count(F.lit(1)).alias("notices"),
                    F.count_if(F.col("route") == "downstream").alias("succeeded_notices"),
                    F.count_if(F.col("route") == "alert").alias("failed_notices")))
    joined = notices.join(outcomes.select("run_id", "outcome"), "run_id", "full_outer")
    n = F.coalesce("notices", F.lit(0))
    agrees = (F.col("outcome").isNotNull() & (n > 0)
              & (((F.col("outcome") == "SUCCEEDED") & (F.col("succeeded_notices") == n))
                 | ((F.col("outcome") == "FAILED") & (F.col("failed_notices") == n))))
    return joined.select("run_id", "outcome", n.cast("bigint").alias("notices"),
                         F.coalesce("succeeded_notices", F.lit(0)).cast("bigint").alias("succeeded_notices"),
                         F.coalesce("failed_notices", F.lit(0)).cast("bigint").alias("failed_notices"),
                         F.coalesce(agrees, F.lit(False)).alias("agrees"))


# Expected-result SQL (DuckDB dialect, tables as views) for the poll-decided outcomes with
# max_attempts = 150, used by the tests to check the DataFrame operators.
_DECIDED_RUNS_CTE = """
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY run_id, poll_no
        ORDER BY polled_at, state NULLS FIRST, job_name NULLS FIRST, error_message NULLS FIRST,
                 started_on NULLS FIRST, completed_on NULLS FIRST) AS rn
    FROM job_polls
), distinct_polls AS (
    SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1
), counted AS (
    SELECT *,
           state IN ('SUCCEEDED', 'FAILED', 'STOPPED', 'TIMEOUT', 'START_FAILED') AS terminal,
           state NOT IN ('SUCCEEDED', 'FAILED', 'STOPPED', 'TIMEOUT', 'START_FAILED', 'RUNNING') AS counting
    FROM distinct_polls
), attempts AS (
    SELECT *, sum(CASE WHEN counting THEN 1 ELSE 0 END) OVER (
        PARTITION BY run_id ORDER BY poll_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS attempts
    FROM counted
), deciders AS (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY poll_no) AS k
    FROM attempts WHERE terminal OR (counting AND attempts = 151)
), outcomes AS (
    SELECT run_id, job_name,
           CASE WHEN state = 'SUCCEEDED' THEN 'SUCCEEDED' ELSE 'FAILED' END AS outcome,
           poll_no AS decided_poll, polled_at AS decided_at, started_on, completed_on,
           CASE WHEN state = 'SUCCEEDED' THEN NULL ELSE error_message END AS error_message
    FROM deciders WHERE k = 1
)
"""

RUN_OUTCOMES_SQL = _DECIDED_RUNS_CTE + "SELECT * FROM outcomes"

OPEN_RUNS_SQL = _DECIDED_RUNS_CTE + """
, last_polls AS (
    SELECT run_id, job_name, poll_no, state,
           row_number() OVER (PARTITION BY run_id ORDER BY poll_no DESC) AS k
    FROM distinct_polls
), spans AS (
    SELECT run_id, count(DISTINCT poll_no) AS polls, min(polled_at) AS first_polled_at,
           max(polled_at) AS last_polled_at
    FROM job_polls GROUP BY run_id
)
SELECT s.run_id, l.job_name, CAST(s.polls AS BIGINT) AS polls, l.poll_no AS last_poll, l.state AS last_state,
       s.first_polled_at, s.last_polled_at
FROM spans s JOIN last_polls l ON l.run_id = s.run_id AND l.k = 1
WHERE s.run_id NOT IN (SELECT run_id FROM outcomes)
"""

JOB_RUN_DURATIONS_SQL = _DECIDED_RUNS_CTE + """
SELECT job_name, CAST(count(*) AS BIGINT) AS runs,
       CAST(count(*) FILTER (WHERE outcome = 'SUCCEEDED') AS BIGINT) AS succeeded,
       CAST(count(*) FILTER (WHERE outcome = 'FAILED') AS BIGINT) AS failed,
       CAST(count(*) FILTER (WHERE outcome = 'SUCCEEDED') AS DOUBLE) / count(*) AS success_rate,
       avg(date_diff('microsecond', started_on, completed_on) / 1e6) AS avg_duration_s,
       max(date_diff('microsecond', started_on, completed_on) / 1e6) AS max_duration_s
FROM outcomes GROUP BY job_name
"""

RUN_FAILURE_REASONS_SQL = _DECIDED_RUNS_CTE + """
SELECT job_name, error_message, CAST(count(*) AS BIGINT) AS failures, max(decided_at) AS last_decided_at
FROM outcomes WHERE outcome = 'FAILED' GROUP BY job_name, error_message
"""
