"""Find personal data with patterns and gradient-boosted candidates.

Strict patterns give the base spans, which always stay.  Loose generators
propose further spans, which may overlap; boosted trees score them by their
format and by the text around them, and those above a calibrated threshold are
added.  The trees learn from the base spans and from made-up examples, written
after words of the corpus: personal data in forms that the patterns miss, and
harmless numbers and notes.  Candidates that nobody has judged teach nothing.

All steps are column expressions and Spark ML on whole texts.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxlake.llm.text import present
from fxlake.session import reuse

KINDS = ("email", "ip", "card", "phone")

# Base patterns.  Possessive quantifiers and looking back keep the time linear
# in the text without changing what is found.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

# Generators of further candidates: addresses written out or with spaces, and
# longer groups of digits.  Candidates are short by nature.
LOOSE = {
    "email": (r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+ ?(?:@|\(at\)|\[at\]) ?[A-Za-z0-9-]{1,63}+"
              r"(?: ?(?:\.|\(dot\)|\[dot\]) ?[A-Za-z0-9-]{1,63}+){1,8}+"),
    "number": r"(?<![A-Za-z0-9])[+(]?[0-9](?:[ ().-]{0,3}+[0-9]){6,18}+(?![A-Za-z0-9])",
}
DATE = r"^(?:(?:19|20)[0-9]{2}[-. ][01][0-9][-. ][0-3][0-9]|[0-3]?[0-9][-. ][01]?[0-9][-. ](?:19|20)[0-9]{2})(?![0-9])"
# What a text must contain for a pattern to be worth trying.
HINTS = {"email": "@|[(\\[]at[)\\]]", "number": "[0-9][ ().-]{0,3}[0-9][ ().-]{0,3}[0-9][ ().-]{0,3}[0-9]"}

CONTEXT = 24  # characters looked at before a candidate
PRECISION = 0.99
SPAN = "array<struct<start:int,stop:int,found:string>>"


def matches(text: Column, pattern: str) -> Column:
    """Leftmost matches, none overlapping, as an array of (start, stop, found)
    in code points.  The text is split into pieces that end with a match, so a
    match's place follows from the lengths of the pieces.  Each piece begins where
    the last one ended, so what follows the last match is read once."""
    pieces = F.regexp_extract_all(text, F.lit(rf"(?s)\G.*?(?:{pattern})"), F.lit(0))

    def add(state: Column, piece: Column) -> Column:
        found = F.regexp_extract(piece, rf"(?:{pattern})\z", 0)
        stop = state["at"] + F.length(piece)
        span = F.struct((stop - F.length(found)).alias("start"), stop.alias("stop"), found.alias("found"))
        return F.struct(stop.alias("at"), F.array_append(state["spans"], span).alias("spans"))

    return F.aggregate(pieces, F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans")), add,
                       lambda state: state["spans"])


def digits_of(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether a card number's check digit is right."""
    values = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.coalesce(d.try_cast("int"), F.lit(0)) * (1 + i % 2))
    return F.aggregate(values, F.lit(0), lambda total, v: total + v - F.when(v > 9, 9).otherwise(0)) % 10 == 0


def valid(kind: str, found: Column) -> Column:
    digits = F.length(digits_of(found))
    if kind == "ip":
        return found.rlike(r"^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$")
    if kind == "card":
        return digits.between(16, 19) & passes_luhn(digits_of(found))
    return digits.between(8, 15) if kind == "phone" else F.lit(True)


def base_spans(text: Column, kind: str) -> Column:
    """Spans of one kind that its pattern and its check accept."""
    worth = {"email": text.contains("@"), "ip": text.rlike(r"[0-9]\.[0-9]"), "card": text.rlike(HINTS["number"]),
             "phone": text.contains("+")}[kind]
    found = F.filter(matches(text, PATTERNS[kind]), lambda s: valid(kind, s["found"]))
    return F.when(worth, found).otherwise(F.array().cast(SPAN))


def features(found: Column, before: Column) -> dict[str, Column]:
    """What the trees see of a candidate: its format and the words before it."""
    digits = digits_of(found)

    def says(words: str) -> Column:
        return F.lower(before).rlike(words)

    return {
        "digits": F.length(digits), "length": F.length(found), "dots": F.regexp_count(found, F.lit(r"\.")),
        "separators": F.regexp_count(found, F.lit("[ -]")), "groups": F.regexp_count(found, F.lit("[0-9]+")),
        "letters": F.regexp_count(found, F.lit("[A-Za-z]")), "plus": found.startswith("+"),
        "brackets": found.contains("("), "at": found.rlike(r"@|[(\[]at[)\]]"), "octets": valid("ip", found),
        "date": found.rlike(DATE),
        "luhn": passes_luhn(digits) & (F.length(digits) >= 13),
        "mail_before": says("mail|contact|write"), "phone_before": says("phone|call|tel|fax|mobile"),
        "card_before": says("card|visa|credit|payment"), "touches": before.rlike("[0-9=:#/_-]$"),
    }


def _kind(found: Column) -> Column:
    """The kind that a candidate's format comes closest to."""
    digits = F.length(digits_of(found))
    return F.when(found.rlike(r"@|[(\[]at[)\]]"), "email").when(valid("ip", found), "ip").when(
        digits >= 16, "card").otherwise("phone")


def _score(rows: DataFrame) -> DataFrame:
    """Add the vector of features to rows with found and before."""
    seen = features(F.coalesce("found", F.lit("")), F.coalesce("before", F.lit("")))
    named = rows.select("*", *[value.cast("double").alias(f"f_{name}") for name, value in seen.items()])
    inputs = [f"f_{name}" for name in seen]
    return VectorAssembler(inputCols=inputs, outputCol="features").transform(named).drop(*inputs)


# Made-up examples; each # becomes a digit.  First what comes before them, then
# their forms.
PERSONAL = {
    "phone": (["call me on ", "phone: ", "tel. ", "my mobile is ", "fax ", "please call ", ""],
              ["###-###-####", "(###) ###-####", "### ### ####", "###.###.####", "0### ######", "0## #### ####", "(0##) ### ## ##"]),
    "email": (["mail ", "write to ", "contact: ", "my e-mail is ", "ask ", ""],
              ["ana.b (at) example (dot) org", "bo## [at] mail [dot] example [dot] com", "c.dee @ example.net",
               "info(at)example(dot)co(dot)uk", "eve# @ post . example . org"]),
}
HARMLESS = {
    "number": (["on ", "since ", "version ", "order ", "id=", "no. ", "total ", "page ", "isbn ", "in ", "about ", ""],
               ["20##-0#-1#", "20##-0#-1# 1#", "20##-0#-1# 1# 2#", "1#.0#.20## - 2#.0#.20##", "#########", "##########", "############", "# ### ###",
                "## ### ###", "#.#######", "978-#-####-####-#", "##.## ##.## ##.##", "####-####", "#### #### ## ##"]),
    "rate": (["buy ", "sold ", "score ", ""], ["# @ #.##", "## @ ###.##", "## @ 1.#.#", "v# @ 2.#"]),
}
MADE_UP = 4000  # examples, at least


def made_up(contexts: DataFrame, rows: int = MADE_UP, seed: int = 0) -> DataFrame:
    """Examples with found, before and label (1 for personal data), half of each and
    ``rows`` at least.  Each text in ``before`` of ``contexts`` stands before some."""
    real = contexts.select(F.coalesce("before", F.lit("")).alias("context")).distinct()
    count = real.count()
    if not count:
        real, count = contexts.sparkSession.range(1).select(F.lit("").alias("context")), 1
    copies = F.sequence(F.lit(1), F.lit(-(-rows // (2 * count))))
    written = real.withColumn("copy", F.explode(copies)).withColumn("id", F.xxhash64("context", "copy"))

    def draw(values: Column, name: str) -> Column:
        return F.element_at(values, (F.pmod(F.xxhash64("id", F.lit(name), F.lit(seed)), F.size(values)) + 1).cast("int"))

    def examples(label: float, groups: dict) -> DataFrame:
        texts = F.array(*[F.struct(F.array(*map(F.lit, before)).alias("before"), F.array(*map(F.lit, forms)).alias("forms"))
                          for before, forms in groups.values()])
        chosen = written.withColumn("group", draw(texts, f"group{label}"))
        digits = F.transform(F.split(draw(F.col("group.forms"), "form"), ""), lambda c, i: F.when(
            c == "#", F.pmod(F.xxhash64("id", i, F.lit(seed)), F.lit(10)).cast("string")).otherwise(c))
        before = F.concat("context", F.lit(" "), draw(F.col("group.before"), "before"))
        return chosen.select(F.array_join(digits, "").alias("found"), F.right(before, F.lit(CONTEXT)).alias("before"),
                             F.lit(label).alias("label"))

    return examples(1.0, PERSONAL).union(examples(0.0, HARMLESS))


def train(base: DataFrame, precision: float = PRECISION) -> tuple[GBTClassificationModel, float]:
    """Fit the trees and calibrate the score from which a candidate is added.

    ``base`` has found and before of the base spans, which all are used.  A third of
    all examples only sets the threshold: the lowest score from which ``precision`` of
    them are personal data.
    """
    drawn = reuse(base.select("found", "before").distinct().orderBy("found", "before"))
    examples = drawn.withColumn("label", F.lit(1.0)).union(made_up(drawn))
    # The trees read the examples many times, so that many small parts would take long.
    learned = reuse(_score(examples.coalesce(drawn.count() // 5_000 + 1)).withColumn(
        "part", F.pmod(F.xxhash64("found"), F.lit(3))))
    model = GBTClassifier(maxDepth=4, maxIter=10, seed=1).fit(learned.filter("part > 0"))
    steps = model.transform(learned.filter("part = 0")).groupBy(
        F.floor(vector_to_array("probability")[1] * 100).alias("step")).agg(
        F.sum("label").alias("right"), F.count("*").alias("all")).orderBy(F.desc("step")).collect()
    right = total = 0
    threshold = 1.0
    for step in steps:  # at most one for each hundredth
        right, total = right + step["right"], total + step["all"]
        if right < precision * total:
            break
        threshold = step["step"] / 100
    return model, max(threshold, 0.5)


def _overlap(a: Column, b: Column) -> Column:
    return (a["start"] < b["stop"]) & (b["start"] < a["stop"])


def find_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Spans of personal data in every whole text.

    Returns key, one array of (start, stop) for each kind with the base spans,
    and ``added``, an array of (kind, start, stop) that overlaps none of them;
    positions are in code points, stop exclusive.  One row for each row of
    ``docs``; a null text is empty.
    """
    content = present(F.col(text))
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"), content.alias("content"))
    found = texts.select("row", "key", "content", *[base_spans(F.col("content"), kind).alias(kind) for kind in KINDS])
    loose = [F.when(F.col("content").rlike(HINTS[name]), matches(F.col("content"), pattern)).otherwise(
        F.array().cast(SPAN)) for name, pattern in LOOSE.items()]

    def described(span: Column) -> Column:
        start = F.greatest(span["start"] - CONTEXT, F.lit(0))
        return F.struct(span["start"].alias("start"), span["stop"].alias("stop"), span["found"].alias("found"),
                        F.substring(F.col("content"), start + 1, span["start"] - start).alias("before"))

    base = F.concat(*KINDS)
    proposals = F.transform(F.concat(*loose), described)
    # Only spans and short contexts are kept from here on, not the texts.
    spans = reuse(found.select(
        "row", "key", *KINDS, F.transform(base, described).alias("base"),
        F.filter(proposals, lambda p: ~F.exists(base, lambda b: _overlap(p, b))).alias("proposals")))
    model, threshold = train(spans.select(F.explode("base").alias("s")).select("s.found", "s.before"))

    def places(kind: str) -> Column:
        return F.transform(kind, lambda s: F.struct(s["start"].alias("start"), s["stop"].alias("stop"))).alias(kind)

    result = spans.select("row", F.col("key").alias(key), *[places(kind) for kind in KINDS])
    none = F.array().cast("array<struct<kind:string,start:int,stop:int>>")
    scored = model.transform(_score(spans.select("row", F.explode("proposals").alias("s")).select("row", "s.*")))
    added = scored.filter(vector_to_array("probability")[1] >= threshold).groupBy("row").agg(F.sort_array(
        F.collect_list(F.struct(_kind(F.col("found")).alias("kind"), "start", "stop"))).alias("added"))
    return result.join(added, "row", "left").withColumn("added", F.coalesce("added", none)).drop("row")
