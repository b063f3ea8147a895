from pyspark.sql import functions as F

from fxlake.functions import json_is_falsy, strict_parse_json, variant_number


def _strict(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    return [r[0] for r in df.select(strict_parse_json(F.col("t")).isNotNull()).collect()]


def test_strict_parse_rejects_trailing_text_and_bad_json(spark):
    texts = ['502 Bad Gateway', '{"a":1} x', '{"a":1} {"b":2}', '{"a":1}}', '{"a":1,"a":2}', '{"a":NaN}',
             '{"a": tru}', None, '']
    assert _strict(spark, texts) == [False] * len(texts)


def test_strict_parse_accepts_one_value_with_padding(spark):
    texts = ['{"a":1}', '  {"a":1}\n', '{\n "a": [1, 2, {"q": "}"}]\n}', '[1,2]', '"x"', '3',
             '{"a":"esc \\" quote } brace"}', '{"a":1.50,"b":8.46263e-05,"c":true,"d":null}']
    assert _strict(spark, texts) == [True] * len(texts)


def test_variant_number_reads_numbers_and_numeric_text_only(spark):
    df = spark.createDataFrame([('{"a":0.9,"b":"0.92","c":true,"d":null,"e":"n/a","f":{"x":1},'
                                 '"g":[1],"h":"8.27411e-05","i":-3,"j":"1.5d","k":0}',)], "t string")
    m = df.select(F.explode(F.try_variant_get(F.parse_json("t"), "$", "map<string,variant>")).alias("k", "v"))
    got = {r[0]: r[1] for r in m.select("k", variant_number(F.col("v"))).collect()}
    assert got == {"a": 0.9, "b": 0.92, "c": None, "d": None, "e": None, "f": None, "g": None,
                   "h": 8.27411e-05, "i": -3.0, "j": None, "k": 0.0}


def test_json_falsy(spark):
    df = spark.createDataFrame([('{"a":null,"b":false,"c":0,"d":"","e":{},"f":[],"g":"x","h":1,"i":{"c":1},'
                                 '"j":0.0}',)], "t string")
    doc = F.parse_json("t")
    cols = "abcdefghij"
    row = df.select(*[json_is_falsy(F.try_variant_get(doc, f"$.{c}", "variant")).alias(c) for c in cols],
                    json_is_falsy(F.try_variant_get(doc, "$.missing", "variant")).alias("missing")).first()
    assert [row[c] for c in cols] == [True] * 6 + [False] * 3 + [True]
    assert row["missing"] is True
