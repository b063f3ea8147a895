"""Run notifications: unwrap notification envelopes, normalize fields and route.

No event, however malformed, fails the job: every lookup is a ``try_`` form
and a JSON null counts as missing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxlake.functions import strict_parse_json, variant_text

ENVELOPE_SOURCE = "aws:sns"
# Message fields read as text, matched case-sensitively; numbers keep their JSON text.
MESSAGE_FIELDS = ("struct<RunId:string,GlueJob:string,glue_job_name:string,Status:string,status:string,"
                  "StartTime:string,start_time:string,EndTime:string,end_time:string>")
# The same fields renamed by position, since the analyzer resolves names case-insensitively.
_FIELD_NAMES = ("struct<run_id:string,job_a:string,job_b:string,status_a:string,status_b:string,"
                "start_a:string,start_b:string,end_a:string,end_b:string>")


def with_message(events: DataFrame, event_col: str = "event") -> DataFrame:
    """Add ``form`` and ``msg`` (the message as VARIANT) to every event.

    Intermediate values are separate columns so each JSON parse is evaluated
    once per row.
    """
    text = F.col(event_col)
    step1 = events.withColumn("_doc", strict_parse_json(text))
    step2 = step1.withColumn("_is_object", F.col("_doc").isNotNull() & text.rlike(r"^\s*\{"))
    records = F.try_variant_get(F.col("_doc"), "$.Records", "array<variant>")
    step3 = step2.withColumn(
        "_enveloped",
        F.col("_is_object") & records.isNotNull() & (F.size(records) > 0)
        & F.coalesce(variant_text(F.col("_doc"), "$.Records[0].EventSource") == ENVELOPE_SOURCE, F.lit(False)))
    step4 = step3.withColumn(
        "_text", F.when(F.col("_enveloped"),
                        F.coalesce(variant_text(F.col("_doc"), "$.Records[0].Sns.Message"), F.lit("{}"))))
    step5 = step4.withColumn("_inner", F.when(F.col("_enveloped"), strict_parse_json(F.col("_text"))))
    inner_object = F.col("_inner").isNotNull() & F.col("_text").rlike(r"^\s*\{")
    empty = F.parse_json(F.lit("{}"))
    raw_message = F.to_variant_object(F.struct(F.col("_text").alias("raw_message")))
    form = (F.when(~F.col("_is_object"), F.lit("unreadable"))
            .when(F.col("_enveloped") & inner_object, F.lit("sns"))
            .when(F.col("_enveloped") & F.col("_inner").isNull(), F.lit("sns_raw"))
            .when(F.col("_enveloped"), F.lit("sns_non_object"))
            .otherwise(F.lit("direct")))
    step6 = step5.withColumn("form", form)
    msg = (F.when(F.col("form") == "sns", F.col("_inner"))
           .when(F.col("form") == "sns_raw", raw_message)
           .when(F.col("form") == "direct", F.col("_doc"))
           .otherwise(empty))
    return step6.withColumn("msg", msg).drop("_doc", "_is_object", "_enveloped", "_text", "_inner")


def unwrap_events(events: DataFrame) -> DataFrame:
    """One row per event: event_id, form and the message as compact JSON text."""
    return with_message(events.select("event_id", "event")).select("event_id", "form", F.to_json("msg").alias("message"))


def route(status: Column) -> Column:
    s = F.upper(status)
    return F.when(s == "SUCCEEDED", F.lit("downstream")).when(s == "FAILED", F.lit("alert")).otherwise(F.lit("none"))


def run_event_routing(events: DataFrame, project: str, environment: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """One normalized row per event (repeats stay) with its route.

    status: Status, else status, else 'UNKNOWN' (case kept); job: GlueJob,
    else glue_job_name, else 'N/A'; times and run id as text.  Project and
    environment are job parameters, never read from the message.
    """
    f = F.col("f")
    fields = (with_message(events.select("event_id", "event", *keep))
              .withColumn("f", F.try_variant_get(F.col("msg"), "$", MESSAGE_FIELDS).cast(_FIELD_NAMES))
              .select(
                  "event_id",
                  F.lit(project).alias("project"),
                  F.lit(environment).alias("environment"),
                  f["run_id"].alias("run_id"),
                  F.coalesce(f["job_a"], f["job_b"], F.lit("N/A")).alias("job"),
                  F.coalesce(f["status_a"], f["status_b"], F.lit("UNKNOWN")).alias("status"),
                  F.coalesce(f["start_a"], f["start_b"]).alias("start_time"),
                  F.coalesce(f["end_a"], f["end_b"]).alias("end_time"),
                  *keep,
              ))
    return fields.select("event_id", "project", "environment", "run_id", "job", "status", "start_time",
                         "end_time", route(F.col("status")).alias("route"), *keep)


normalize_events = run_event_routing


def deduplicated_run_events(events: DataFrame) -> DataFrame:
    """One row per event id: the first delivery's text and time, and the delivery count."""
    first = F.min(F.struct("received_at", "event")).alias("first")
    return (events.groupBy("event_id")
            .agg(first, F.count(F.lit(1)).alias("deliveries"))
            .select("event_id", F.col("first.event").alias("event"),
                    F.col("first.received_at").alias("first_received_at"), "deliveries"))


# Expected-result SQL (DuckDB dialect) for deduplicated deliveries; among deliveries
# sharing the first arrival time the smallest event text is kept, as the operator does.
DEDUPLICATED_RUN_EVENTS_SQL = """
SELECT event_id, first(event ORDER BY received_at, event) AS event, min(received_at) AS first_received_at,
       CAST(count(*) AS BIGINT) AS deliveries
FROM run_events GROUP BY event_id
"""
