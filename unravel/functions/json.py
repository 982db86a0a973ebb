"""JSON helpers over Spark's VARIANT type.

Documents are parsed once with ``try_parse_json`` into a binary VARIANT,
which keeps numbers exact (integers of any length, decimals with their
digits), and every later step navigates that value instead of re-reading
text.  ``try_variant_get`` casts a variant to a declared Spark type; an
object cast to a struct picks keys case-sensitively and yields NULL for a
non-object, which is what the validation rules below rely on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A number that no document holds; it stands after the text in the wrapped parse.
_END_MARK = 7305126490217731853
_REPEATED_KEYS = "spark.sql.variant.allowDuplicateKeys"

# A VARIANT holds integers of up to 38 digits exactly and makes a double of a longer one.
_MANY_DIGITS = "[0-9]{39}"
# All text up to such an integer (strings, other numbers and single characters are passed over), then the integer.
_TO_LONG_INTEGER = (
    r'\G((?:"(?:[^"\\]|\\.)*+"'
    r"|-?[0-9]+(?:[.][0-9]+(?:[eE][+-]?[0-9]+)?|[eE][+-]?[0-9]+)"
    r"|-?[0-9]{1,38}(?![0-9.eE])"
    r'|[^"0-9-])*+)(-?[0-9]{39,})(?![0-9.eE])'
)


def _quote(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def wrapped_sql(text: str) -> str:
    """SQL text: the text parsed as the first element of an array whose second is the end mark.

    ``try_parse_json`` stops after the first complete value and ignores the
    rest.  Inside an array, only a single valid value leaves the mark in second
    place: further values move it, and a stray bracket ends the array before it.
    Integers too long for a VARIANT are quoted first, so that all digits stay.
    """
    exact = f"CASE WHEN {text} RLIKE '{_MANY_DIGITS}' THEN regexp_replace({text}, {_quote(_TO_LONG_INTEGER)}, '$1\"$2\"') ELSE {text} END"
    return f"try_parse_json(concat('[', {exact}, ',{_END_MARK}]'))"


def wrapped(text: Column) -> Column:
    """A text parsed as in ``wrapped_sql``, for ``holds_one_value`` and ``in_wrapped``."""
    exact = F.when(text.rlike(_MANY_DIGITS), F.regexp_replace(text, _TO_LONG_INTEGER, '$1"$2"')).otherwise(text)
    return F.try_parse_json(F.concat(F.lit("["), exact, F.lit(f",{_END_MARK}]")))


def parse(text: Column) -> Column:
    """Parse JSON text into a VARIANT; NULL when the text does not start with a valid value."""
    return F.try_parse_json(text)


def is_wrapped_single_sql(wrapped: str) -> str:
    """SQL text: whether a wrapped parse holds exactly one value before the end mark."""
    return f"coalesce(try_variant_get({wrapped}, '$[1]', 'bigint') = {_END_MARK}, false)"


def holds_one_value(parsed: Column) -> Column:
    """True when the text of a wrapped parse is exactly one JSON value, with nothing but spaces around it."""
    return F.coalesce(F.try_variant_get(parsed, "$[1]", "bigint") == _END_MARK, F.lit(False))


def is_single_value(text: Column) -> Column:
    """True when ``text`` is exactly one JSON value; to read the value too, parse it ``wrapped`` instead."""
    return holds_one_value(wrapped(text))


def in_wrapped(parsed: Column, kind: str = "variant") -> Column:
    """The value of a wrapped parse as ``kind``; NULL when it doesn't fit."""
    return F.try_variant_get(parsed, "$[0]", kind)


def select_parsed(df: DataFrame, *columns: Column | str) -> DataFrame:
    """``df.select`` for columns that parse JSON: of a key that is repeated in an object, the last value counts.

    Spark takes this rule from the session while it resolves the columns, so it is set for that moment only.
    """
    conf = df.sparkSession.conf
    before = conf.get(_REPEATED_KEYS, "false")
    conf.set(_REPEATED_KEYS, "true")
    try:
        return df.select(*columns)
    finally:
        conf.set(_REPEATED_KEYS, before)


def is_null(v: Column) -> Column:
    """True for a missing value or a JSON null."""
    return v.isNull() | F.is_variant_null(v)


def as_string(v: Column) -> Column:
    """A variant as text: a string exactly, a number in its exact spelling, anything else as JSON."""
    return F.try_variant_get(v, "$", "string")


def element_text(v: Column) -> Column:
    """One array element as JSON text; a JSON null element gives NULL."""
    return F.when(is_null(v), F.lit(None).cast("string")).otherwise(F.to_json(v))
