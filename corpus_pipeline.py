"""Prepare a document corpus for training, from raw rows to packed sequences.

Each stage takes the documents that its predecessor kept and is written before
the next one reads it, so a failed run loses one stage at most.  All stages but
the last return rows with the columns of the input.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxlake.llm import exact, jobs, language, mixing, simhash
from fxlake.llm.text import documents
from fxlake.session import work_path


def aside(docs: DataFrame, *names: str) -> DataFrame:
    """Give columns of the documents other names while a stage adds its own."""
    return docs.withColumnsRenamed({name: f"_own_{name}" for name in names})


def restored(docs: DataFrame, columns: list[str], *names: str) -> DataFrame:
    """The documents' columns under their names again, without those of the stage."""
    return docs.drop(*names).withColumnsRenamed({f"_own_{name}": name for name in names}).select(*columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str,
                         wanted: Collection[str] | None = None) -> DataFrame:
    """Drop documents without any letter and, where languages are ``wanted``, those
    predicted to be in another one.  Without labels to learn from no language is
    known, and documents with letters stay."""
    added = ["held_out", "lang_pred", "score"]
    found = jobs.identify_languages(aside(docs, *added))
    known = F.col("lang_pred") != language.UNKNOWN
    kept = found.filter(known | F.col("text").rlike(r"\p{L}"))
    if wanted is not None:
        kept = kept.filter(~known | F.col("lang_pred").isin(*wanted))
    return restored(kept, docs.columns, *added)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that SimHash links."""
    return simhash.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their target weights."""
    added = ["size", "source_size", "target", "copies"]
    mixed = jobs.mix_sources(aside(docs, *added).withColumn("size", jobs.word_count()))
    return restored(mixing.repeat(mixed), docs.columns, *added)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the mixture into training sequences."""
    return jobs.pack_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("exact_copies", drop_exact_copies),
    ("near_copies", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; returns the last one's rows."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES[:-1]:
        path = work_path(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, sf_dir)
