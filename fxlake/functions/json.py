"""JSON helpers over Spark's VARIANT type.

``try_parse_json`` already rejects repeated keys, ``NaN`` and bare words, but it
stops after the first JSON value and ignores whatever follows, so
``502 Bad Gateway`` would parse as the number 502.  :func:`strict_parse_json`
adds the missing end-of-input check without leaving the JVM (see its
docstring).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A JSON string literal (escapes included), written without nested repetition
# so long strings do not exhaust the regex engine's stack.
_JSON_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
# A JSON number or literal.
_JSON_SCALAR = r"-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false|null"
# One JSON token: a string, a scalar, or any other single non-blank character.
_TOKEN = _JSON_STRING + "|" + _JSON_SCALAR + r"|\S"
# Closing element appended when checking that text holds exactly one JSON value.
_SENTINEL = "__fxlake_end_of_json_value__"
# Plain numeric text accepted as a rate: digits with an optional fraction and exponent.
NUMERIC_TEXT = r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$"

# Compact JSON text of a number, and of a string holding plain numeric text.
_NUMBER_JSON = r"^-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?$"
_NUMERIC_STRING_JSON = '^"' + NUMERIC_TEXT[1:-1] + '"$'

_NUMBER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def _token_count(text: Column) -> Column:
    """Number of JSON tokens in text: strings, scalars and every other non-blank
    character (brackets, colons, commas, stray text) count one each."""
    return F.regexp_count(text, F.lit(_TOKEN))


def strict_parse_json(text: Column) -> Column:
    """Parse text that is exactly one JSON value (blank padding allowed).

    Returns a VARIANT, or NULL for NULL input, invalid JSON, repeated keys,
    ``NaN`` or trailing text.

    The text is parsed once as the array ``[text,"<sentinel>"]``: it is valid
    with the sentinel as its second and last element only when the text is
    one complete JSON value, since any trailing text either breaks the array
    or moves the sentinel.  Text that itself contains the sentinel falls back
    to comparing token counts.
    """
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_SENTINEL}"]')))
    exact = ((F.try_variant_get(wrapped, "$[1]", "string") == _SENTINEL)
             & F.try_variant_get(wrapped, "$[2]", "variant").isNull())
    by_sentinel = F.when(exact, F.try_variant_get(wrapped, "$[0]", "variant"))
    parsed = F.try_parse_json(text)
    by_tokens = F.when(parsed.isNotNull() & (_token_count(text) == _token_count(F.to_json(parsed))), parsed)
    return F.when(F.instr(text, _SENTINEL) > 0, by_tokens).otherwise(by_sentinel)


def json_kind(v: Column) -> Column:
    """Kind of a VARIANT value: object, array, string, number, boolean, null; NULL when absent."""
    schema = F.schema_of_variant(v)
    return (F.when(v.isNull(), F.lit(None).cast("string"))
            .when(schema.startswith("OBJECT"), F.lit("object"))
            .when(schema.startswith("ARRAY"), F.lit("array"))
            .when(schema == "STRING", F.lit("string"))
            .when(schema == "BOOLEAN", F.lit("boolean"))
            .when(schema == "VOID", F.lit("null"))
            .when(schema.isin(*_NUMBER_TYPES) | schema.startswith("DECIMAL"), F.lit("number"))
            .otherwise(F.lit("other")))


def variant_map(v: Column, path: str = "$") -> Column:
    """The object at ``path`` as MAP<STRING, VARIANT>; NULL when missing or not an object."""
    return F.try_variant_get(v, path, "map<string,variant>")


def variant_text(v: Column, path: str = "$") -> Column:
    """The value at ``path`` read as text (numbers as their JSON text); NULL when missing or null."""
    return F.try_variant_get(v, path, "string")


def variant_number(v: Column) -> Column:
    """A JSON number, or a string holding plain numeric text, as DOUBLE; anything else NULL.

    Works on the value's compact JSON text: a number is written bare and starts
    with a digit or '-', a string starts with a quote, and a plain numeric
    string needs no escapes.
    """
    j = F.to_json(v)
    first = F.ascii(j)
    inner = F.regexp_extract(j, '^"(.*)"$', 1)
    return (F.when(first.between(48, 57) | (first == 45), j.try_cast("double"))
            .when((first == 34) & j.rlike(_NUMERIC_STRING_JSON), inner.try_cast("double")))


def json_is_falsy(v: Column) -> Column:
    """True when the value is missing, null, false, 0, '', {} or []."""
    j = F.to_json(v)
    return (v.isNull()
            | j.isin("null", "false", '""', "{}", "[]")
            | j.rlike(r"^-?0+(?:\.0+)?(?:[eE][+-]?[0-9]+)?$"))
