"""Encoding and decoding the JSON values of feed messages.

Decoding follows these rules: fields match by exact, case-sensitive name and
unknown fields are ignored; a measure is its JSON number (bare NaN and
infinities included), otherwise null (missing, null, quoted or another type);
a value that is not one complete JSON object gives every field null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT = "_corrupt_record"

# Spellings of non-finite numbers that a JSON value may carry.
NON_FINITE = ("NaN", "Infinity", "-Infinity")


def value_text(value: Column) -> Column:
    """The message value (UTF-8 bytes) as text."""
    return value.cast("string")


# White space JSON allows between tokens.
JSON_WHITESPACE = " \t\n\r"
STRICT = {"allowSingleQuotes": "false"}


def is_one_object(text: Column) -> Column:
    """False when the text holds more than one JSON value, which Spark's parser would ignore after the first.

    Most values end in their only closing brace, which two cheap looks at the text
    show.  Only those with more braces are parsed as the first of two array elements,
    which fails unless the value is complete in itself.
    """
    ends = text.endswith("}") | text.rlike(f"}}[{JSON_WHITESPACE}]*$")
    pair = F.from_json(F.concat(F.lit("["), text, F.lit(',{"_end":"1"}]')), "array<map<string,string>>", STRICT)
    # Through a one-element array, so that the value is parsed once for the three looks at it.
    alone = F.transform(F.array(pair), lambda p: (F.size(p) == 2) & p[0].isNotNull() & (p[1]["_end"] == "1"))[0]
    return ends & F.when(text.rlike(r"\}[^}]*\}"), F.coalesce(alone, F.lit(False))).otherwise(F.lit(True))


def decode_struct(text: Column, fields: list[tuple[str, T.DataType]]) -> Column:
    """``from_json`` of ``text`` into the given fields plus a corrupt-record marker."""
    schema = T.StructType([T.StructField(n, t) for n, t in fields]
                          + [T.StructField(CORRUPT, T.StringType())])
    parsed = F.from_json(text, schema, {"columnNameOfCorruptRecord": CORRUPT, "mode": "PERMISSIVE"} | STRICT)
    return F.when(is_one_object(text), parsed)


def top_level_text(text: Column) -> Column:
    """Top-level fields as Spark writes them: strings bare, non-finite numbers in quotes."""
    return F.from_json(text, T.MapType(T.StringType(), T.StringType()), STRICT)


def payload_map(text: Column) -> Column:
    """Top-level fields of a JSON object as ``map<string,string>``; null unless one object.

    Strings lose their quotes, JSON null stays null, numbers and nested values keep
    their JSON text.  Spark writes bare non-finite numbers as quoted text; those
    quotes are removed so NaN reads ``NaN``.
    """
    raw = F.when(is_one_object(text), top_level_text(text))
    quoted = [f'"{s}"' for s in NON_FINITE]
    return F.transform_values(
        raw, lambda k, v: F.when(v.isin(*quoted), F.regexp_replace(v, '"', "")).otherwise(v))


def measure_field(decoded: Column, text: Column, name: str) -> Column:
    """A decoded measure, null when the JSON held it as a quoted string.

    Spark's JSON reader turns the quoted strings "NaN" and "Infinity" into numbers;
    the value is only parsed again for such numbers, so the check costs nothing on
    ordinary rows.
    """
    v = decoded[name]
    quoted = ~top_level_text(text)[name].startswith('"')
    non_finite = F.isnan(v) | (F.abs(v) == F.lit(float("inf")))
    return F.when(non_finite & quoted, F.lit(None).cast("double")).otherwise(v)


def is_bad_json(decoded: Column, text: Column, field_names: list[str]) -> Column:
    """True when the value is not one complete JSON object.

    A syntax error leaves every field null and sets the corrupt marker; a type
    error in one field also sets the marker but keeps the other fields.  Only for
    the rare rows where both signs agree is the text parsed a second time.
    """
    all_null = F.lit(True)
    for n in field_names:
        all_null = all_null & decoded[n].isNull()
    suspect = decoded.isNull() | (decoded[CORRUPT].isNotNull() & all_null)
    return F.when(suspect, payload_map(text).isNull()).otherwise(F.lit(False))


def encode_value(time_text: Column, station: Column, measures: list[tuple[str, Column]]) -> Column:
    """UTF-8 JSON bytes of ``{"time", "station", <measures>}``.

    Non-finite measures are written as bare ``NaN``, ``Infinity`` and
    ``-Infinity`` so that they decode back as numbers.
    """
    js = F.to_json(F.struct(time_text.alias("time"), station.alias("station"),
                            *[c.alias(n) for n, c in measures]))
    names = "|".join(n for n, _ in measures)
    js = F.regexp_replace(js, f'("(?:{names})":)"(NaN|Infinity|-Infinity)"', "$1$2")
    return F.encode(js, "UTF-8")
