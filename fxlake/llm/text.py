"""Column expressions on document text shared by the corpus operators."""

from __future__ import annotations

import re
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fxlake.session import work_path
from fxlake.sources.tables import read_table

# A word is a run of characters other than space and the controls 9 to 13.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WORD = re.compile(WORD_PATTERN)

_UPPER_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus: one row per document with doc_id, text, lang and source."""
    return read_table(spark, folder, "documents")


def present(text: Column) -> Column:
    """The text, with null read as the empty text."""
    return F.coalesce(text, F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lower-case A to Z only.  Text of single-byte characters takes the much
    faster ``lower``, which does the same there."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def lower_ascii_text(text: str) -> str:
    """``lower_ascii`` for a Python string."""
    return text.lower() if text.isascii() else text.translate(_UPPER_TO_LOWER)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a frame as Parquet in the shared work folder and read it back.  Like
    a checkpoint this cuts lineage, but it takes a fraction of the space and
    later steps read only the columns they need."""
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
