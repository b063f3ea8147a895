"""Column expressions shared by the operators.  All are Spark built-ins composed
on the JVM side, so they stay inside whole-stage code generation."""

from fxlake.functions.json import (json_is_falsy, json_kind, strict_parse_json, variant_map,
                                   variant_number, variant_text)
from fxlake.functions.dates import parse_api_timestamp, strict_date

__all__ = [
    "json_is_falsy", "json_kind", "strict_parse_json", "variant_map", "variant_number", "variant_text",
    "parse_api_timestamp", "strict_date",
]


def filter_once(df, condition):
    """Keep the rows where ``condition`` holds, evaluating each computed column once.

    A plain ``where`` on a computed column is pushed below the projection that
    computes it, so Catalyst evaluates the expression twice (in the filter and
    in the projection).  For expensive expressions (a JSON parse, per-quote
    typing) that doubles the work.  Exploding a one-element array instead is a
    generator, which filters are not pushed through.
    """
    from pyspark.sql import functions as F

    return df.withColumn("_keep", F.explode(F.when(condition, F.array(F.lit(True))))).drop("_keep")


__all__.append("filter_once")
