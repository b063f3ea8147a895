"""Declared not-null checks on the staged table and the marts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The declared not-null checks per model, in declaration order.
STAGING_CHECKS = ["start_date", "end_date", "base_currency", "eur_rate", "gbp_rate", "inr_rate"]
TREND_CHECKS = ["end_date", "base_currency", "eur_rate", "gbp_rate", "inr_rate"]
SUMMARY_CHECKS = ["base_currency", "observation_count", "avg_eur_rate_30d", "min_eur_rate_30d",
                  "max_eur_rate_30d", "avg_gbp_rate_30d", "avg_inr_rate_30d"]


def null_counts(df: DataFrame, model: str, columns: Sequence[str]) -> DataFrame:
    """One pass over ``df`` counting NULLs per column, as rows
    (model, column_name, failures, passed).  An empty model passes."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("failures"))
                      for c in columns])
    rows = counts.select(F.inline(pairs))
    return rows.select(F.lit(model).alias("model"), "column_name",
                       F.coalesce("failures", F.lit(0)).cast("bigint").alias("failures"),
                       (F.coalesce("failures", F.lit(0)) == 0).alias("passed"))


def not_null_report(staged: DataFrame, trend: DataFrame, summary: DataFrame) -> DataFrame:
    """The 18 declared checks: 6 on staging, 5 on the trend and 7 on the summary."""
    return (null_counts(staged, "staging", STAGING_CHECKS)
            .unionByName(null_counts(trend, "trend", TREND_CHECKS))
            .unionByName(null_counts(summary, "summary", SUMMARY_CHECKS)))


def assert_checks_pass(report: DataFrame) -> None:
    """Fail the run when any check failed (reads only the failing rows); the
    exception carries the full report."""
    failing = [f"{r['model']}.{r['column_name']}={r['failures']}"
               for r in report.where(~F.col("passed")).collect()]
    if failing:
        raise CheckFailed("not-null checks failed: " + ", ".join(failing), report)


class CheckFailed(RuntimeError):
    """A run whose checks failed; ``report`` holds every check's result."""

    def __init__(self, message: str, report: DataFrame):
        super().__init__(message)
        self.report = report
