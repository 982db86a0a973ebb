"""Loose value coercion, as JVM-side Column expressions.

Statement feeds spell numbers in many ways: JSON numbers, quoted numbers,
numbers with thousands commas, and ``""`` / ``"null"`` / ``"NULL"`` for a
missing value.  Every leaf is first read as text (a JSON string exactly, a
JSON number in its exact decimal spelling) and converted here.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts that stand for a missing number.
NULL_NUMBER_TEXTS = ("", "null", "NULL")

# An ASCII decimal number: optional sign, digits with an optional fraction
# (or a bare fraction), optional exponent.
DECIMAL_NUMBER = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def _unsep(s: Column) -> Column:
    return F.replace(s, F.lit(","), F.lit(""))


def is_null_number(s: Column) -> Column:
    """True when the text stands for a missing number (NULL included)."""
    return s.isNull() | s.isin(*NULL_NUMBER_TEXTS)


def is_bad_number(s: Column) -> Column:
    """True when a present text is not a number once thousands commas are removed."""
    return ~is_null_number(s) & ~_unsep(s).rlike(DECIMAL_NUMBER)


def to_double(s: Column) -> Column:
    """Decimal text to double; missing spellings and any other text give NULL, commas are ignored."""
    return F.when(~is_null_number(s) & _unsep(s).rlike(DECIMAL_NUMBER), _unsep(s).try_cast("double"))


def to_long(s: Column) -> Column:
    """Text to bigint, exactly, truncating any fraction toward zero.

    The integer part is cut from the text itself, so no value passes through
    a double.  Only exponent spellings go through an exact decimal.
    """
    t = _unsep(s)
    int_part = F.regexp_extract(t, r"^[+-]?[0-9]*", 0)
    plain = F.when(int_part.isin("", "+", "-"), F.lit(0).cast("bigint")).otherwise(int_part.try_cast("bigint"))
    with_exponent = t.try_cast("decimal(38,18)").try_cast("bigint")
    return (
        F.when(is_null_number(s), F.lit(None).cast("bigint"))
        .when(t.rlike("[eE]"), with_exponent)
        .otherwise(plain)
    )


def _lit(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def is_null_number_sql(s: str) -> str:
    """SQL text of ``is_null_number`` for the SQL expression ``s``."""
    return f"({s} IS NULL OR {s} IN ('', 'null', 'NULL'))"


def is_bad_number_sql(s: str) -> str:
    """SQL text of ``is_bad_number`` for the SQL expression ``s``."""
    return f"(NOT {is_null_number_sql(s)} AND NOT (replace({s}, ',', '') RLIKE {_lit(DECIMAL_NUMBER)}))"


def coerce_sql(s: str, kind: str) -> str:
    """SQL text converting the text expression ``s`` to ``string``, ``double`` or ``long``.

    Same rules as ``to_double`` and ``to_long``.
    """
    if kind == "double":
        return f"CASE WHEN {is_null_number_sql(s)} THEN CAST(NULL AS DOUBLE) ELSE try_cast(replace({s}, ',', '') AS DOUBLE) END"
    if kind == "long":
        t = f"replace({s}, ',', '')"
        ip = f"regexp_extract({t}, '^[+-]?[0-9]*', 0)"
        return (
            f"CASE WHEN {is_null_number_sql(s)} THEN CAST(NULL AS BIGINT) "
            f"WHEN {t} RLIKE '[eE]' THEN try_cast(try_cast({t} AS DECIMAL(38,18)) AS BIGINT) "
            f"WHEN {ip} IN ('', '+', '-') THEN CAST(0 AS BIGINT) ELSE try_cast({ip} AS BIGINT) END"
        )
    return s


def coerce(s: Column, kind: str) -> Column:
    """Convert a text column to the spec kind ``string``, ``double`` or ``long``."""
    if kind == "double":
        return to_double(s)
    if kind == "long":
        return to_long(s)
    return s


# Accepted date spellings, matched after trimming spaces.
_DATE_SPELLINGS = (
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "yyyy-MM-dd", 10),
    (r"^[0-9]{4}/[0-9]{2}/[0-9]{2}$", "yyyy/MM/dd", 10),
    (r"^[0-9]{8}$", "yyyyMMdd", 8),
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$", "yyyy-MM-dd", 10),
)


def parse_date(s: Column) -> Column:
    """Statement date text to a date, or NULL when it names no real calendar day.

    Accepts ``YYYY-MM-DD``, ``YYYY/MM/DD``, ``YYYYMMDD`` and
    ``YYYY-MM-DD HH:MM:SS`` (the time is dropped), after trimming spaces.
    """
    t = F.trim(s)
    out = None
    for pattern, fmt, width in _DATE_SPELLINGS:
        value = F.try_to_date(F.substring(t, 1, width), fmt)
        out = (F.when if out is None else out.when)(t.rlike(pattern), value)
    return out.otherwise(F.lit(None).cast("date"))
