"""Language identification with Bloom filters that hold language bitmasks.

Training keeps, for each language, the character n-grams that many of its
documents contain.  All languages share one bit-sliced Bloom filter: a slot
holds a bitmask of languages, and the bitwise AND of an n-gram's slots names
every language that has it.  A text's language is the one with the most
n-grams, after taking off those that chance alone would report.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxlake.llm.text import present
from fxlake.session import reuse, ship_package

UNKNOWN = "und"
LANGUAGES_PER_WORD = 62  # bits of a signed 64-bit slot that are used


@dataclass(frozen=True)
class LanguageFilter:
    """``slots[w]`` holds the languages ``w * 62`` and following; ``density``
    is each language's share of set slots."""

    languages: list[str]
    slots: np.ndarray
    density: np.ndarray
    n: int
    hashes: int


def letters(text: str) -> np.ndarray:
    """Lower-cased code points of a text, each run of other characters than
    letters as one space, with a space at either end; empty without letters."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "replace"), dtype="<u4")
    distinct, where = np.unique(points, return_inverse=True) if len(points) < 4096 else (None, None)
    if distinct is None:
        present_points = np.flatnonzero(np.bincount(points))
        known = np.zeros(int(points.max()) + 1, dtype=bool)
        known[[p for p in present_points if chr(p).isalpha()]] = True
        alpha = known[points]
    else:
        alpha = np.array([chr(p).isalpha() for p in distinct], dtype=bool)[where] if len(points) else np.zeros(0, bool)
    if not alpha.any():
        return np.zeros(0, dtype=np.uint64)
    spaced = np.where(alpha, points, 32).astype(np.uint64)
    keep = np.ones(len(spaced), dtype=bool)
    keep[1:] = alpha[1:] | alpha[:-1]
    return np.concatenate([[32], spaced[keep], [32]]).astype(np.uint64)


def grams(text: str, n: int) -> np.ndarray:
    """A 64-bit hash of every n-gram of a text's letters and word ends."""
    points = letters(text)
    if len(points) < n:
        return np.zeros(0, dtype=np.uint64)
    count = len(points) - n + 1
    mixed = np.zeros(count, dtype=np.uint64)
    for i in range(n):
        mixed = (mixed ^ points[i:i + count]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return mixed


def places(mixed: np.ndarray, slots: int, hashes: int) -> Iterator[np.ndarray]:
    """Slots of each n-gram, one array for each hash function."""
    step = (mixed >> np.uint64(32)) | np.uint64(1)
    for i in range(hashes):
        yield ((mixed + np.uint64(i) * step) % np.uint64(slots)).astype(np.int64)


def fit(docs: DataFrame, text: str = "text", language: str = "lang", *, n: int = 4,
        documents_per_language: int = 5000, least_share: float = 0.005, slots: int = 1 << 20,
        hashes: int = 3) -> LanguageFilter:
    """Learn a filter from labelled documents.

    Uses at most ``documents_per_language`` different texts of each language,
    those with the least hashes; copies count once.  N-grams count that occur
    in ``least_share`` of them, and in a third of the share of the language
    that has them most.
    Only the filter, whose size ``slots`` fixes, comes to the driver.  Rows
    without text or language are left out; with no row left, the filter knows
    no language.
    """
    spark = docs.sparkSession
    ship_package(spark)
    labelled = docs.select(F.col(text).alias("content"), F.col(language).cast("string").alias("language")).filter(
        "content IS NOT NULL AND language IS NOT NULL")
    labelled = labelled.withColumn("place", F.xxhash64("content").bitwiseAND((1 << 62) - 1))
    texts = reuse(labelled.select("language", "place").distinct())
    sizes = {row["language"]: row["count"] for row in texts.groupBy("language").count().collect()}
    if not sizes:
        return LanguageFilter([], np.zeros((1, slots), dtype=np.int64), np.zeros(0), n, hashes)
    languages = sorted(sizes)
    # Only hashes a little beyond the sample's are sorted for the last one in it.
    enough = documents_per_language + 8 * documents_per_language ** 0.5 + 8
    near = F.create_map(*[F.lit(x) for name in languages
                          for x in (name, int(min(1.0, enough / sizes[name]) * (1 << 62)))])
    in_order = Window.partitionBy("language").orderBy("place")
    drawn = reuse(texts.filter(F.col("place") <= near[F.col("language")])
                  .withColumn("rank", F.row_number().over(in_order)).filter(F.col("rank") <= documents_per_language)
                  .groupBy("language").agg(F.max("place").alias("last"), F.count("*").alias("drawn")))
    sample = labelled.join(F.broadcast(drawn), "language").filter("place <= last").dropDuplicates(
        ["language", "place"]).select("content", "language")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, texts in batch.groupby("language")["content"]:
                found, times = np.unique(np.concatenate([np.unique(grams(t, n)) for t in texts]), return_counts=True)
                yield pd.DataFrame({"language": name, "gram": found.view(np.int64), "documents": times})

    frequent = (sample.mapInPandas(count, "language string, gram long, documents long")
                .groupBy("gram", "language").agg(F.sum("documents").alias("documents"))
                .join(F.broadcast(drawn), "language")  # a row for each language
                .withColumn("share", F.col("documents") / F.col("drawn"))
                .filter(F.col("share") >= least_share)
                .groupBy("gram").agg(F.collect_list(F.struct("language", "share")).alias("by"),
                                     F.max("share").alias("most"))
                .select("gram", F.explode("by").alias("by"), "most").filter("by.share * 3 >= most"))
    number = F.create_map(*[F.lit(x) for i, name in enumerate(languages) for x in (name, i)])

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            word, bit = np.divmod(batch["language"].to_numpy(np.int64), LANGUAGES_PER_WORD)
            for slot in places(batch["gram"].to_numpy(np.int64).view(np.uint64), slots, hashes):
                yield pd.DataFrame({"word": word, "slot": slot, "mask": np.int64(1) << bit})

    filled = (frequent.select("gram", number[F.col("by.language")].alias("language"))
              .mapInPandas(place, "word long, slot long, mask long")
              .groupBy("word", "slot").agg(F.bit_or("mask").alias("mask")).toPandas())
    table = np.zeros((-(-len(languages) // LANGUAGES_PER_WORD), slots), dtype=np.int64)
    table[filled["word"], filled["slot"]] = filled["mask"]
    density = np.array([np.count_nonzero(table[i // LANGUAGES_PER_WORD] >> (i % LANGUAGES_PER_WORD) & 1) / slots
                        for i in range(len(languages))])
    return LanguageFilter(languages, table, density, n, hashes)


def decide(text: str, known: LanguageFilter) -> tuple[str, float]:
    """The language of a text and the share of its n-grams that speak for it."""
    mixed = grams(text, known.n)
    if not len(mixed):
        short = letters(text)
        return (known.languages[0], 0.0) if len(short) and known.languages else (UNKNOWN, 0.0)
    if not known.languages:
        return UNKNOWN, 0.0
    masks = np.full((len(known.slots), len(mixed)), -1, dtype=np.int64)
    for slot in places(mixed, known.slots.shape[1], known.hashes):
        masks &= known.slots[:, slot]
    hits = np.array([np.count_nonzero(masks[i // LANGUAGES_PER_WORD] & (1 << i % LANGUAGES_PER_WORD))
                     for i in range(len(known.languages))]) / len(mixed)
    chance = known.density ** known.hashes
    hits = np.clip((hits - chance) / np.maximum(1 - chance, 1e-9), 0, 1)
    best = int(hits.argmax())
    return known.languages[best], float(hits[best])


def with_language(docs: DataFrame, known: LanguageFilter, text: str = "text", prediction: str = "lang_pred",
                  score: str = "score") -> DataFrame:
    """Add the predicted language of each whole text and a score from 0 to 1.

    A text that is null or has no letter is ``und`` with score 0; so is every
    text where the filter knows no language.  Ties go to the language that is
    first by name.  Other columns are kept; those named like the added ones
    are replaced.  The filter that is broadcast has a fixed size.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(known)

    @F.pandas_udf("language string, score double")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([decide(t, shared.value) for t in texts], columns=["language", "score"])

    found: Column = identify(present(F.col(text)))
    names = [c for c in docs.columns if c not in (prediction, score)]
    return docs.select(*names, found.alias("_found")).select(
        *names, F.col("_found.language").alias(prediction), F.col("_found.score").alias(score))
