"""Jobs that maintain the staged table on disk: full rebuild, incremental
merge, upsert, and the daily transform cycle (refresh, merge, publish, check).

The table is Parquet partitioned by month of end_date.  Writes replace only
the months that hold changed keys, all in one step, and untouched months keep
their files; see :mod:`fxlake.sources.months`.

The daily cycle parses no payload file twice.  Two things are kept from run to
run: which files have been merged, as the progress of a file stream, and the
winning quote of each base, date and target among them.  New quotes compete with
those winners, and recent dates are restaged from them.  That gives the same
rows as staging all payloads anew.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxlake.operators import incremental as inc
from fxlake.operators import payloads, quality, staging
from fxlake.operators.revisions import latest_quotes
from fxlake.session import checkpoint_dir, configure, reuse
from fxlake.sources import tables
from fxlake.sources.months import PARTITION, if_exists, read_months, replace_months, view_name
from fxlake.sources.staged import read_staged, with_month, write_staged
from fxlake.streaming.sources import payload_stream


def rebuild(spark: SparkSession, landed: DataFrame, staged_path: str, loaded_at=None) -> None:
    """Stage every landed payload and replace the whole table."""
    rebuild_from_quotes(spark, payloads.well_formed_quotes(landed), staged_path, loaded_at)


def rebuild_from_quotes(spark: SparkSession, well_formed: DataFrame, staged_path: str, loaded_at=None) -> None:
    """Stage already flattened well-formed quotes and replace the whole table."""
    write_staged(staging.stage_rates(well_formed, loaded_at=loaded_at), staged_path, replace_all=True)


def upsert_rows(spark: SparkSession, updates: DataFrame, staged_path: str) -> list[str]:
    """Upsert staged rows on (base_currency, end_date), rewriting only the
    months that hold updated keys."""
    checkpoint_dir(spark)
    updates = reuse(with_month(updates))
    months = sorted(r[0] for r in updates.select(PARTITION).distinct().collect())
    if not months:
        return []
    target = existing_staged(spark, staged_path).where(F.col(PARTITION).isin(months))
    merged = inc.upsert(target, updates.select(*target.columns))
    return write_staged(merged, staged_path, replace_all=False)


def repair_months(spark: SparkSession, goal: DataFrame, staged_path: str) -> DataFrame:
    """Bring late backfills and corrections into the staged table.

    ``goal`` is the staging of all quotes.  Rows that the table lacks or holds
    with other rates are upserted, which rewrites only their months; nothing is
    deleted.  Returns one row per month: month, rows_before, rows_after, added,
    changed and rewritten.
    """
    keys = ["base_currency", "end_date"]
    rates = [c for c in goal.columns if c.endswith("_rate")]
    stored = existing_staged(spark, staged_path).select(*keys, F.struct(*rates).alias("stored"))
    wanted = goal.select(*keys, F.struct(*[c for c in goal.columns if c not in keys]).alias("wanted"))
    added = F.col("stored").isNull()
    changed = F.col("stored").isNotNull() & F.col("wanted").isNotNull() & ~F.struct(
        *[F.col(f"wanted.{c}") for c in rates]).eqNullSafe(F.col("stored"))
    compared = reuse(with_month(stored.join(wanted, keys, "full")).select(
        *keys, PARTITION, "wanted", F.col("stored").isNotNull().alias("present"), added.alias("added"),
        changed.alias("changed")))
    upsert_rows(spark, compared.filter("added OR changed").select(*keys, "wanted.*"), staged_path)
    return compared.groupBy(PARTITION).agg(
        F.count_if("present").alias("rows_before"), F.count("*").alias("rows_after"),
        F.count_if("added").alias("added"), F.count_if("changed").alias("changed"),
        F.bool_or(F.col("added") | F.col("changed")).alias("rewritten"))


def stored_targets(spark: SparkSession, staged_path: str) -> tuple[str, ...]:
    """The target currencies whose rates the staged table holds, the usual ones
    where there is no table yet."""
    stored = if_exists(lambda: read_months(spark, staged_path))
    names = [] if stored is None else [c for c in stored.columns if c.endswith("_rate")]
    return tuple(c.removesuffix("_rate").upper() for c in names) or staging.DEFAULT_TARGETS


def add_target(spark: SparkSession, well_formed: DataFrame, staged_path: str, target: str) -> bool:
    """Add a target currency to a staged table in use, filled for all stored dates.

    ``well_formed`` are the quotes that the table was staged from.  Rows and other
    rates stay as they are; rows without such a quote get NULL.  The table changes
    in one step, and readers of the other rates notice nothing.  Later merges
    stage the new rate too.  Returns False where the table has the rate already.
    """
    held = stored_targets(spark, staged_path)
    if target in held:
        return False
    rates = staging.stage_rates(well_formed.where(F.col("target_currency") == target), (target,)).select(
        *staging.STAGED_KEY, staging.rate_column(target))
    rows = read_staged(spark, staged_path, held).join(rates, staging.STAGED_KEY, "left")
    write_staged(rows.select(*staging.staged_columns((*held, target))), staged_path, replace_all=True)
    return True


def existing_staged(spark: SparkSession, staged_path: str) -> DataFrame:
    """The staged table with its month column; an empty table when none exists yet."""
    stored = if_exists(lambda: read_staged(spark, staged_path, stored_targets(spark, staged_path), keep_month=True))
    if stored is not None:
        return stored
    cols = staging.staged_columns() + [PARTITION]
    schema = ("start_date DATE, end_date DATE, base_currency STRING, eur_rate DOUBLE, gbp_rate DOUBLE, "
              "inr_rate DOUBLE, loaded_at TIMESTAMP, month STRING")
    return spark.createDataFrame([], schema).select(*cols)


@dataclass
class MergeRun:
    cutoff: dt.date | None
    months: list[str]


def _cutoff_marker(spark: SparkSession, staged_path: str, run_id: str) -> str:
    """Where a run's cutoff for one table is recorded; other tables merged under
    the same run id have their own."""
    table = hashlib.sha256(staged_path.rstrip("/").encode()).hexdigest()[:16]
    return f"{checkpoint_dir(spark).rstrip('/')}/fxlake-merge-runs/{run_id}/{table}"


def fixed_cutoff(spark: SparkSession, staged_path: str, lookback_days: int, run_id: str | None) -> dt.date | None:
    """The merge cutoff, recorded under the run id before anything is written so
    a retried run reuses it even after a partial write moved the high-water mark."""
    marker = _cutoff_marker(spark, staged_path, run_id) if run_id else None
    if marker:
        recorded = if_exists(lambda: spark.read.schema("cutoff STRING").json(marker))
        found = recorded.first() if recorded is not None else None
        if found is not None:
            return dt.date.fromisoformat(found["cutoff"])
    target = if_exists(lambda: read_staged(spark, staged_path))
    cutoff = inc.incremental_cutoff(target, lookback_days)
    if marker and cutoff is not None:
        spark.createDataFrame([(json.dumps({"cutoff": cutoff.isoformat()}),)], "value string") \
            .coalesce(1).write.mode("overwrite").text(marker)
    return cutoff


def merge_increment(spark: SparkSession, landed: DataFrame, staged_path: str,
                    lookback_days: int = inc.DEFAULT_LOOKBACK_DAYS, run_id: str | None = None,
                    loaded_at=None) -> MergeRun:
    """Restage the dates on or after the cutoff from all landed payloads and
    upsert them into the staged table."""
    return merge_quotes(spark, payloads.well_formed_quotes(landed), staged_path, lookback_days, run_id, loaded_at)


def merge_quotes(spark: SparkSession, well_formed: DataFrame, staged_path: str,
                 lookback_days: int = inc.DEFAULT_LOOKBACK_DAYS, run_id: str | None = None,
                 loaded_at=None) -> MergeRun:
    """:func:`merge_increment` over already flattened well-formed quotes."""
    cutoff = fixed_cutoff(spark, staged_path, lookback_days, run_id)
    recent = inc.incremental_filter(well_formed, cutoff)
    updates = staging.stage_rates(recent, stored_targets(spark, staged_path), loaded_at)
    months = upsert_rows(spark, updates, staged_path)
    return MergeRun(cutoff, months)


def fold_quotes(spark: SparkSession, fresh: DataFrame, quotes_path: str) -> list[str]:
    """Let well-formed quotes compete with the stored winners; returns the months
    of the winners' table that were written.  Folding quotes again changes nothing."""
    fresh = reuse(with_month(latest_quotes(fresh)))
    touched = [r[PARTITION] for r in fresh.select(PARTITION).distinct().collect()]
    if not touched:
        return []
    stored = if_exists(lambda: read_months(spark, quotes_path))
    if stored is not None:
        fresh = fresh.unionByName(stored.where(F.col(PARTITION).isin(touched)).drop("version"))
    return replace_months(with_month(latest_quotes(fresh)), quotes_path)


def restage_recent(spark: SparkSession, quotes_path: str, staged_path: str, lookback_days: int,
                   loaded_at=None) -> MergeRun:
    """Upsert the dates from the staged table's latest one minus the lookback."""
    cutoff = inc.incremental_cutoff(if_exists(lambda: read_staged(spark, staged_path)), lookback_days)
    winners = inc.incremental_filter(read_months(spark, quotes_path), cutoff)
    if cutoff is not None:  # whole months before it aren't read
        winners = winners.where(F.col(PARTITION) >= f"{cutoff:%Y-%m}")
    updates = staging.stage_rates(winners, stored_targets(spark, staged_path), loaded_at)
    return MergeRun(cutoff, upsert_rows(spark, updates, staged_path))


def merge_arrivals(spark: SparkSession, payload_table: str, staged_path: str, state_path: str,
                   lookback_days: int = inc.DEFAULT_LOOKBACK_DAYS, loaded_at=None) -> MergeRun:
    """Merge the payload files that arrived since the last run.

    ``payload_table`` is a Parquet folder of payload_id, raw_data and landed_at to
    which files are added; ``state_path`` keeps the progress and the winning
    quotes, and belongs to one staged table.  The first run reads every file.
    A run that stops at any point is made up for by the next one.
    """
    quotes_path, run = f"{state_path.rstrip('/')}/quotes", MergeRun(None, [])

    def merge(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        fold_quotes(session, payloads.well_formed_quotes(tables.spread(batch)), quotes_path)
        if if_exists(lambda: read_months(session, quotes_path)) is not None:
            merged = restage_recent(session, quotes_path, staged_path, lookback_days, loaded_at)
            run.cutoff, run.months = merged.cutoff, merged.months

    (payload_stream(spark, payload_table).writeStream.foreachBatch(merge).trigger(availableNow=True)
     .option("checkpointLocation", f"{state_path.rstrip('/')}/progress").start().awaitTermination())
    return run


@dataclass
class TransformRun:
    merge: MergeRun
    checks: DataFrame


def daily_transform(spark: SparkSession, payload_table: str, staged_path: str, run_date,
                    lookback_days: int = inc.DEFAULT_LOOKBACK_DAYS, trend_days: int = 90, summary_days: int = 30,
                    fail_on_check: bool = True, trend_view: str = "rate_trend",
                    summary_view: str = "rate_summary", state_path: str | None = None) -> TransformRun:
    """The daily cycle: list the landed payloads anew, merge the new ones into the
    staged table, publish trend and summary as views computed when read, then
    run the 18 not-null checks on what was published.

    ``payload_table`` and ``state_path`` are those of :func:`merge_arrivals`; the
    state is kept next to the staged table unless a path is given.
    """
    run_date = run_date if isinstance(run_date, dt.date) else dt.date.fromisoformat(str(run_date))
    configure(spark)
    merge = merge_arrivals(spark, payload_table, staged_path, state_path or f"{staged_path.rstrip('/')}-state",
                           lookback_days)
    publish_views(spark, staged_path, run_date, trend_days, summary_days, trend_view, summary_view)
    staged = read_staged(spark, staged_path)
    checks = quality.not_null_report(staged, spark.table(trend_view), spark.table(summary_view))
    if fail_on_check:
        quality.assert_checks_pass(checks)
    return TransformRun(merge, checks)


def _mart_sql(staged_path: str, as_of, days: int, keys: str, measures: list[str]) -> str:
    """Query text of a mart over the trailing window of the stored table."""
    day = "current_date()" if as_of is None else f"DATE'{as_of}'"
    since = f"date_sub({day}, {days})"
    return (f"SELECT {keys}, {', '.join(measures)} FROM {view_name(staged_path)} "
            f"WHERE end_date >= {since} AND {PARTITION} >= date_format({since}, 'yyyy-MM') "
            f"GROUP BY {keys} ORDER BY {keys}")


def publish_views(spark: SparkSession, staged_path: str, as_of, trend_days: int = 90, summary_days: int = 365,
                  trend_view: str = "rate_trend", summary_view: str = "rate_summary", lasting: bool = False) -> None:
    """Expose both marts as views over the staged table, computed when read, with
    month partitions pruned to the window.

    Each read starts from the table's state at that moment, so it sees later merges.  ``lasting`` views go to the session's catalog, where other
    sessions find them; otherwise they are temporary.
    """
    rates = [staging.rate_column(t) for t in staging.DEFAULT_TARGETS]
    trend = _mart_sql(staged_path, as_of, trend_days, "end_date, base_currency", [f"avg({r}) AS {r}" for r in rates])
    summary = _mart_sql(staged_path, as_of, summary_days, "base_currency", ["count(*) AS observation_count"] + [
        f"{measure}({r}) AS {measure}_{r}_30d" for r in rates for measure in ("avg", "min", "max")])
    kind = "VIEW" if lasting else "TEMPORARY VIEW"
    for name, query in ((trend_view, trend), (summary_view, summary)):
        spark.sql(f"CREATE OR REPLACE {kind} {name} AS {query}")
