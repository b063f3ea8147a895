import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from fxlake.operators import events as ev
from fxlake.operators import polls as pl
from fxlake.sources import tables
from fxlake.streaming import events as sev
from fxlake.streaming import polls as spl
from tests.helpers import rows_of


def _two_rounds(spark, df, time_col, scratch, start, groups=6):
    """Land arrivals in time order in two rounds, running the stream after each."""
    source = f"{scratch}/arrivals"
    sliced = df.withColumn("_g", F.ntile(groups).over(Window.orderBy(time_col)))
    for i in range(1, groups + 1):
        sliced.where(F.col("_g") == i).drop("_g").coalesce(1).write.parquet(f"{source}/a={i:03d}")
        if i in (groups // 2, groups):
            start(source).awaitTermination()


def test_event_routing_stream_equals_batch(spark, small, scratch):
    events = tables.run_events(spark, small)
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    _two_rounds(spark, events, "received_at", scratch,
                lambda src: sev.start_event_routing(spark, src, out, ckpt, "fx", "dev", max_files_per_trigger=1))
    cols = ["event_id", "project", "environment", "run_id", "job", "status", "start_time", "end_time", "route"]
    assert rows_of(spark.read.parquet(out), *cols) == rows_of(ev.run_event_routing(events, "fx", "dev"), *cols)


def test_hourly_status_stream_equals_batch_count(spark, small, scratch):
    events = tables.run_events(spark, small)
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    _two_rounds(spark, events, "received_at", scratch,
                lambda src: sev.start_hourly_status(spark, src, out, ckpt, "fx", "dev", max_files_per_trigger=1))
    routed = ev.run_event_routing(events, "fx", "dev", keep=("received_at",))
    batch = (routed.groupBy(F.date_trunc("hour", "received_at").alias("window_start"),
                            F.upper("status").alias("status_key"), "route").count())
    got = rows_of(sev.read_hourly_status(spark, out), "window_start", "status_key", "route", "events")
    assert got == rows_of(batch, "window_start", "status_key", "route", "count")


def test_run_outcome_stream_equals_batch(spark, data_dir, scratch):
    polls = tables.job_polls(spark, str(data_dir / "odd"))
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    _two_rounds(spark, polls, "polled_at", scratch,
                lambda src: spl.start_run_outcomes(spark, src, out, ckpt, max_files_per_trigger=2))
    cols = ["run_id", "job_name", "outcome", "decided_poll", "decided_at", "started_on", "completed_on",
            "error_message"]
    assert rows_of(spark.read.parquet(out), *cols) == rows_of(pl.run_outcomes(polls), *cols)


def test_hourly_status_counts_rows_up_to_a_day_late(spark, scratch):
    t0 = dt.datetime(2025, 1, 1, 10, 0)
    # Made-up notifications for the test; the second file carries late rows.
    event = '{"GlueJob":"a","Status":"%s"}'
    schema = "event_id bigint, event string, received_at timestamp"
    first = spark.createDataFrame([(1, event % "SUCCEEDED", t0 + dt.timedelta(hours=20)),
                                   (2, event % "FAILED", t0 + dt.timedelta(hours=20, minutes=5))], schema)
    late = spark.createDataFrame([(3, event % "SUCCEEDED", t0 + dt.timedelta(hours=1)),
                                  (4, event % "succeeded", t0 + dt.timedelta(hours=1, minutes=30))], schema)
    source, out, ckpt = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ckpt"
    first.coalesce(1).write.parquet(f"{source}/a=1")
    sev.start_hourly_status(spark, source, out, ckpt, "fx", "dev").awaitTermination()
    late.coalesce(1).write.parquet(f"{source}/a=2")
    sev.start_hourly_status(spark, source, out, ckpt, "fx", "dev").awaitTermination()
    got = {(r.window_start, r.status_key): r.events for r in sev.read_hourly_status(spark, out).collect()}
    assert got[(t0 + dt.timedelta(hours=1), "SUCCEEDED")] == 2
    assert got[(t0 + dt.timedelta(hours=20), "SUCCEEDED")] == 1
    assert got[(t0 + dt.timedelta(hours=20), "FAILED")] == 1
