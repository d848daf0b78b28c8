"""Decoding list text written as Python literals, without a Python UDF.

The catalogue stores nested lists as the text Python prints for them::

    [{'id': 7, 'logo_path': None, 'name': "D'Arvo Films", 'origin_country': 'US'}]

That is not JSON: strings may use single quotes, ``None``/``True``/``False``
stand for JSON's ``null``/``true``/``false``, and strings may hold ``\\xNN``
escapes.  The text is rewritten into JSON with a few ``regexp_replace``
passes and parsed with a typed ``from_json``, so decoding stays inside the
JVM and whole-stage code generation:

* ``None``, ``True`` and ``False`` are rewritten only outside quoted strings.
  Each match is anchored with ``\\G`` to the end of the previous one and
  skips whole quoted strings (possessive quantifiers), so the word ``None``
  inside a name is kept.
* ``\\xNN`` becomes the JSON escape ``\\u00NN`` unless its backslash is itself
  escaped.
* Single-quoted strings and ``\\'`` are accepted by the JSON reader's
  ``allowSingleQuotes`` and ``allowBackslashEscapingAnyCharacter`` options.

Fields are bound by name, in any order; unknown fields are ignored and
missing ones are null.  Text that is not a well-formed list decodes to null
and can be told apart from a null input with :func:`undecodable`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Element shapes of the three list columns of title details.
COMPANY_TYPE = T.ArrayType(T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("logo_path", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("origin_country", T.StringType()),
]))
GENRE_TYPE = T.ArrayType(T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
]))
COUNTRY_TYPE = T.ArrayType(T.StructType([
    T.StructField("iso_3166_1", T.StringType()),
    T.StructField("name", T.StringType()),
]))

# One quoted string in either quote style, with backslash escapes.
_QUOTED = r"""'(?:[^'\\]|\\.)*+'|"(?:[^"\\]|\\.)*+\""""

# Python constants and their JSON spelling.
_CONSTANTS = (("None", "null"), ("True", "true"), ("False", "false"))

# \\U escapes, for characters beyond U+FFFF: JSON has no such form, so they become the characters.
_WIDE_CODE = r"00(?:0[1-9a-fA-F]|10)[0-9a-fA-F]{4}"
_WIDE_ESCAPE = r"(?<!\\)((?:\\\\)*+)\\U"

_JSON_OPTIONS = {
    "allowSingleQuotes": "true",
    "allowBackslashEscapingAnyCharacter": "true",
    "mode": "PERMISSIVE",
}


def _constant_pattern(word: str) -> str:
    # Everything up to the next bare `word`: whole quoted strings, or any
    # character that cannot start a string or the word.
    return r"(?s)\G((?:" + _QUOTED + r"|[^'\"" + word[0] + r"])*+)" + word


def literal_to_json(text: Column) -> Column:
    """Rewrite Python-literal text into JSON text (null stays null)."""
    out = text
    for word, json_word in _CONSTANTS:
        out = F.regexp_replace(out, _constant_pattern(word), "$1" + json_word)
    # \xNN -> \u00NN when preceded by an even number of backslashes.
    return F.regexp_replace(out, r"(?<!\\)((?:\\\\)*+)\\x([0-9a-fA-F]{2})", r"$1\\u00$2")


def _wide_characters(text: Column) -> Column:
    """Text with its ``\\UNNNNNNNN`` escapes replaced, one distinct escape after another."""
    codes = F.array_distinct(F.regexp_extract_all(text, F.lit(rf"\\U({_WIDE_CODE})"), F.lit(1)))
    replaced = F.aggregate(codes, text, lambda out, code: F.regexp_replace(
        out, F.concat(F.lit(_WIDE_ESCAPE), code), F.concat(F.lit("$1"), F.decode(F.unhex(code), "UTF-32"))))
    return F.when(text.contains("\\U"), replaced).otherwise(text)


def _looks_like_list(text: Column) -> Column:
    trimmed = F.trim(text)
    return trimmed.startswith("[") & trimmed.endswith("]")


def decode_list(text: Column, data_type: T.ArrayType) -> Column:
    """Parse a Python-literal list into a typed array; null if it does not parse."""
    # Inside an object, text that goes on after the list makes the whole fail.
    readable = _wide_characters(text)
    wrapped = F.concat(F.lit('{"v":'), literal_to_json(readable), F.lit("}"))
    parsed = F.from_json(wrapped, f"struct<v:{data_type.simpleString()}>", _JSON_OPTIONS)["v"]
    # An escape that is still there names no character.
    return F.when(_looks_like_list(text) & ~readable.rlike(_WIDE_ESCAPE), parsed)


def undecodable(text: Column, decoded: Column) -> Column:
    """True where list text is present but did not decode."""
    return text.isNotNull() & decoded.isNull()


def companies(text: Column) -> Column:
    """Company list text -> array<struct<id, logo_path, name, origin_country>>."""
    return decode_list(text, COMPANY_TYPE)


def genres(text: Column) -> Column:
    """Genre list text -> array<struct<id, name>>."""
    return decode_list(text, GENRE_TYPE)


def countries(text: Column) -> Column:
    """Production country list text -> array<struct<iso_3166_1, name>>."""
    return decode_list(text, COUNTRY_TYPE)
