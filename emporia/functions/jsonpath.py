"""Decoding of JSON record bodies into a Spark variant, with strict validation.

A body is accepted only when, ignoring surrounding JSON white space, it is
exactly one JSON object.  ``try_parse_json`` alone accepts trailing text after
the first value, so the body is parsed inside a two-element array whose second
element is a sentinel string: trailing text either breaks the parse or moves
the sentinel, and both are detected.  A leading byte-order mark, truncated
text, arrays, ``null`` and empty text all fail.  Where an object repeats a key,
the last value counts; Spark does so only under a session setting, which
:func:`with_parsed` makes.  The body is parsed once per
row; every field is then read from the variant on the JVM side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Second array element used to detect text after the first JSON value.
_SENTINEL_JSON = '"\\u0001"'
_SENTINEL = "\u0001"
NUMBER_TYPES = ("int", "bigint", "double", "decimal")
_STARTS_OBJECT = r"^[ \t\r\n]*\{"
_ENDS_OBJECT = r"\}[ \t\r\n]*$"


def _wrapped(value: Column) -> Column:
    return F.try_parse_json(F.concat(F.lit("["), value, F.lit("," + _SENTINEL_JSON + "]")))


def _valid(value: Column, wrapped: Column) -> Column:
    ok = (
        wrapped.isNotNull()
        & (F.try_variant_get(wrapped, "$[1]", "string") == F.lit(_SENTINEL))
        & F.try_variant_get(wrapped, "$[2]", "variant").isNull()
        & value.rlike(_STARTS_OBJECT)
        & value.rlike(_ENDS_OBJECT)
    )
    return F.coalesce(ok, F.lit(False))


def is_single_object(value: Column) -> Column:
    """True when ``value`` is exactly one JSON object (never null)."""
    return _valid(value, _wrapped(value))


def with_parsed(df: DataFrame, value_col: str = "value", out_col: str = "rec") -> DataFrame:
    """Add ``out_col``: the body as a variant object, null unless it is one JSON object.

    The parse runs once per row: it is its own projection, referenced several
    times by the next one, which Spark does not inline.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    tmp = "_wrapped_body"
    staged = df.withColumn(tmp, _wrapped(F.col(value_col)))
    rec = F.when(_valid(F.col(value_col), F.col(tmp)),
                 F.try_variant_get(F.col(tmp), "$[0]", "variant"))
    return staged.withColumn(out_col, rec).drop(tmp)


def rows_where(df: DataFrame, cond: Column, cols: list[Column]) -> DataFrame:
    """Rows satisfying ``cond``, projected to ``cols``.

    Written as a generator (``inline`` of a zero- or one-element array) so that
    the condition and every later filter are evaluated on the computed columns
    and never pushed back onto the JSON decoding below.
    """
    return df.select(F.inline(F.when(cond, F.array(F.struct(*cols)))))


def get(v: Column, path: str, type_: str = "string") -> Column:
    """Field at ``path`` cast to ``type_``; absent, JSON null or unconvertible give null.

    Digit strings convert to numbers and numbers to their text, so
    ``"during_time": "812"`` reads as 812.  Booleans and padded strings are no numbers.
    """
    value = F.try_variant_get(v, path, type_)
    if type_.split("(")[0] not in NUMBER_TYPES:
        return value
    return number(F.try_variant_get(v, path, "string"), value)


def number(text: Column, value: Column) -> Column:
    """``value``, a field read as a number, unless its ``text`` shows that it is none."""
    return F.when((text == F.trim(text)) & ~text.isin("true", "false"), value)


def get_typed(v: Column, type_: str, path: str = "$") -> Column:
    """Many fields in one pass: the value at ``path`` as a struct, or an array of structs, of type ``type_``.

    A field that is absent or does not convert is null, as is a struct where there is no
    object.  Numbers are read as text and as numbers, and then joined by :func:`number`.
    """
    return F.try_variant_get(v, path, type_)


def get_variant(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "variant")


def is_present(v: Column, path: str) -> Column:
    """The field exists and is not JSON null."""
    sub = get_variant(v, path)
    return F.coalesce(sub.isNotNull() & ~F.is_variant_null(sub), F.lit(False))


def is_object(v: Column, path: str) -> Column:
    """The field exists and holds a JSON object."""
    # Only an object converts to a struct; one without fields copies nothing.
    return F.try_variant_get(v, path, "struct<>").isNotNull()


def get_array(v: Column, path: str) -> Column:
    """Elements of a JSON array field as variants; null when absent or not an array."""
    return F.try_variant_get(v, path, "array<variant>")


def to_json_text(v: Column) -> Column:
    return F.to_json(v)
