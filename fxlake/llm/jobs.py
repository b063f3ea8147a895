"""Corpus jobs: each applies one operator to a whole table of a folder.

Every job takes ``(spark, folder)`` and returns a DataFrame.  Vocabulary files
are read from ``tokenizer_dir``, by default the folder that the environment
variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fxlake.llm import (benchmarks, chat, exact, hard_negatives, language, manifest, mixing, neighbours, packing,
                        passages, personal_data, simhash, token_counts)
from fxlake.llm.text import WORD_PATTERN, documents, lower_ascii, present
from fxlake.session import reuse
from fxlake.sources.tables import read_table

SEQUENCE_LENGTH = 2048


def vocabulary(name: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, folder: str, tokenizer_dir: str | None = None,
                          limit: int = 4096) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds a
    context of ``limit`` tokens: doc_id, n_bytes, n_tokens, over_limit."""
    docs = documents(spark, folder).select("doc_id", "text")
    counted = token_counts.with_token_counts(docs, vocabulary("piece_bpe_32k.model", tokenizer_dir))
    return counted.select("doc_id", F.octet_length(present(F.col("text"))).cast("long").alias("n_bytes"),
                          "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def packed_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents into training sequences of 2048 tokens: one row per
    piece with its place in the document and in its sequence."""
    return pack_documents(documents(spark, folder), tokenizer_dir)


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``packed_documents`` for a given corpus."""
    pieces = packing.token_pieces(docs, vocabulary("byte_bpe_50k.tiktoken", tokenizer_dir), SEQUENCE_LENGTH)
    return packing.pack(pieces, SEQUENCE_LENGTH)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document: doc_id, held_out, lang_pred, score."""
    return identify_languages(documents(spark, folder)).select("doc_id", "held_out", "lang_pred", "score")


def identify_languages(docs: DataFrame) -> DataFrame:
    """Add held_out, lang_pred and score to a corpus.  A third of the documents,
    by a checksum of doc_id, is held out: their labels are never learned from."""
    docs = docs.withColumn("held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False)))
    known = language.fit(docs.filter(~F.col("held_out")))
    return language.with_language(docs, known)


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents with equal texts and say which one of each group stays."""
    return exact.find_copies(documents(spark, folder))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose SimHash fingerprints of three-word shingles are
    linked by at most two differing bits: doc_id, fingerprint (hexadecimal)
    and component_id."""
    return simhash.group_near_copies(documents(spark, folder)).withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mixture of all sources takes of each document: doc_id,
    size, source_size, target and taken."""
    sized = reuse(documents(spark, folder).select("doc_id", "source", word_count().alias("size")))
    return mix_sources(sized).select("doc_id", "size", "source_size", "target",
                                     (F.col("size") * F.col("copies")).alias("taken"))


def word_count() -> Column:
    return F.regexp_count(present(F.col("text")), F.lit(WORD_PATTERN)).cast("long")


def mix_sources(docs: DataFrame) -> DataFrame:
    """Mix a corpus with columns doc_id, source and size: sources in the order
    of their names, null last, weigh 5, 2 and 1 in turn; none repeats more than
    three times."""
    by_name = Window.orderBy(F.asc_nulls_last("source"))  # over one row for each source
    turn = (F.row_number().over(by_name) - 1) % 3
    weights = docs.select("source").distinct().select(
        "source", F.when(turn == 0, 5.0).when(turn == 1, 2.0).otherwise(1.0).alias("weight"))
    return mixing.mix(docs, weights)


def chat_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation from the point of view of each of its participants."""
    return chat.rotate_perspectives(read_table(spark, folder, "conversations"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages of 35 words or more that occur more than once: doc_id,
    n_words, n_removed and kept_sha256 (of the words left, joined by spaces)."""
    return passages.remove_repeats(documents(spark, folder), window=35).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other embeddings of every fiftieth one, by cosine:
    query_id, rank, vec_id and score."""
    return neighbours.nearest_neighbours(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where documents hold personal data: doc_id, the number of spans that the
    patterns find of each kind, a checksum of those spans, and all spans as
    ``kind:start:stop``, joined by commas in the order of kind and start."""
    found = personal_data.find_personal_data(documents(spark, folder))
    none = F.array().cast("array<struct<kind:string,start:int,stop:int>>")

    def named(kind: str) -> Column:
        return F.transform(kind, lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"),
                                                    s["stop"].alias("stop")))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")

    def _is(kind: str) -> Callable[[Column], Column]:
        return lambda s: s["kind"] == kind

    kinds = personal_data.KINDS
    everything = [F.array_sort(F.concat(none, named(kind), F.filter("added", _is(kind))))
                  for kind in kinds]
    return found.select("doc_id", *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in kinds],
                        F.sha2(joined(F.concat(*map(named, kinds))), 256).alias("base_sha256"),
                        joined(F.concat(*everything)).alias("spans"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold ten consecutive words of a benchmark item: doc_id,
    n_words, n_hit (words inside such passages), n_items, items_sha256 (of the
    items' ids, joined by commas) and contaminated."""
    found = benchmarks.find_items(documents(spark, folder), read_table(spark, folder, "benchmark"))
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda total, s: total + s["stop"] - s["start"])
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.size("hits") > 0).alias("contaminated"))


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Prove each document against one digest of the corpus, and show that a
    changed copy fails: in a third of the documents, by a checksum of doc_id,
    A to Z arrive in lower case.  Returns doc_id, leaf, subroot (of the
    language), root, proof_sha256, folded_root and verified."""
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    changed = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    arrived = F.when(changed, lower_ascii(F.col("text"))).otherwise(F.col("text"))
    rows = documents(spark, folder).select(
        F.col("doc_id").alias("key"), F.col("lang").alias("group"), manifest.row_digest(*columns).alias("digest"),
        manifest.row_digest(*columns[:-1], arrived).alias("received"))
    return manifest.prove_rows(rows).select(
        F.col("key").alias("doc_id"), F.col("digest").alias("leaf"), "subroot", "root",
        F.sha2("proof", 256).alias("proof_sha256"), "folded_root", "verified")


def hard_negative_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings that a model could mistake for an anchor's own label, for each
    hundredth embedding and its five nearest of that label: anchor_id,
    positive_id, rank, negative_id, positive_score and negative_score.

    Components are rounded down to 256ths.  Labels hold mistakes, as those of a
    real collection do: every seventh embedding has the next label."""
    table = read_table(spark, folder, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = table.filter(hard_negatives.usable(F.col("embedding"))).select(
        "vec_id", label.alias("label"), F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("values"))
    return hard_negatives.mine(rows, F.col("vec_id") % 100 == 0)
