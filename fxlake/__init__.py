"""fxlake: exchange-rate ingest and transform jobs on Spark.

The library plans and judges API ingest calls, lands raw JSON payloads,
flattens and cleans the nested quotes, keeps the latest revision of every
rate, pivots the daily staged table, merges it incrementally or from a
stream, and serves trend, summary, quality and operations reports.  Every
operator is a ``DataFrame -> DataFrame`` function; jobs that read tables
and write results live in :mod:`fxlake.plans`.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
