"""Lateral unnest operators.

All of them are Spark generators (``posexplode``, ``inline``) over arrays
that were typed per row, so they pipeline with the scan and never shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from unravel.functions import json as J
from unravel.operators.nest import array_of_sql, nest_array, q, raw_type
from unravel.spec import SQL_TYPES, Level


def _default(value, kind: str) -> Column:
    return F.lit(value).cast(SQL_TYPES[kind])


def explode_level(
    df: DataFrame,
    column: str,
    level: Level,
    parents: Sequence[str],
    outer: bool = False,
    defaults: Mapping[str, object] | None = None,
    keep_children: bool = True,
) -> DataFrame:
    """One row per element of the typed array ``column``; parents repeated.

    The element's position becomes ``level.pos`` (0-based) and its fields
    become columns named by the spec.  With ``outer``, a row whose array is
    empty gives one row with a NULL position and the ``defaults`` (NULL for
    fields without one); NULLs inside real elements stay NULL.
    """
    level.check_names(list(parents))
    gen = F.posexplode_outer(column) if outer else F.posexplode(column)
    exploded = df.select(*parents, gen.alias(level.pos, "_e"))
    pos = F.col(level.pos)
    cols = [F.col(p) for p in parents] + [pos]
    for f in level.fields:
        value = F.col("_e")[f.column]
        if outer and defaults and f.column in defaults:
            value = F.when(pos.isNull(), _default(defaults[f.column], f.kind)).otherwise(value)
        cols.append(value.alias(f.column))
    if keep_children:
        own = set(level.columns()) | {"fault"}
        for name in exploded.schema["_e"].dataType.fieldNames():
            if name not in own:
                cols.append(F.col("_e")[name].alias(name))
    return exploded.select(*cols)


def unnest_json(
    df: DataFrame,
    column: str,
    level: Level,
    outer: bool = False,
    defaults: Mapping[str, object] | None = None,
    keep: Sequence[str] | None = None,
    on_error: str = "fail",
) -> DataFrame:
    """Lateral unnest of a JSON array held as text (or as a JSON string holding one).

    Each row of ``df`` is repeated once per element of its ``column`` array,
    with the element's keys read and coerced by ``level`` and its position
    in ``level.pos``.  Missing, ``null`` and ``''`` count as empty.  With
    ``outer`` an empty array gives one row of ``defaults``.  A malformed
    array raises when ``on_error='fail'``; with ``'drop_faulty'`` the rows of
    faulty arrays are left out (use the reject reports to list them).
    """
    keep = list(keep) if keep is not None else [c for c in df.columns if c != column]
    parsed = array_of_sql(f"try_parse_json({q(column)})", raw_type(level))
    staged = J.select_parsed(df, *keep, F.expr(parsed).alias("_raw"))
    typed = staged.select(*keep, F.col("_raw").isNull().alias("_bad"), nest_array("_raw", level).alias("_arr"))
    faulty = F.col("_bad") | F.exists(F.col("_arr"), lambda x: x["fault"].isNotNull())
    if on_error == "fail":
        typed = typed.filter(
            F.when(faulty, F.raise_error(F.concat(F.lit(f"malformed {level.name} array in column {column}: "), F.lit("see rejects")))).otherwise(F.lit(True))
        )
    else:
        typed = typed.filter(~faulty)
    return explode_level(typed, "_arr", level, keep, outer=outer, defaults=defaults, keep_children=False)


def expand_struct(df: DataFrame, column: str, keep: Sequence[str] = ()) -> DataFrame:
    """Every field of the struct ``column`` as its own top-level column."""
    return df.select(*keep, f"{column}.*")


def explode_json(df: DataFrame, column: str, keep: Sequence[str] = (), pos: str = "pos", element: str = "element") -> DataFrame:
    """One JSON text per element of a JSON array text, no schema applied.

    Rows whose text is not a JSON array give no rows; a JSON ``null``
    element gives NULL.
    """
    parsed = J.select_parsed(df, *keep, J.wrapped(F.col(column)).alias("_w"))
    arr = F.when(J.holds_one_value(F.col("_w")), J.in_wrapped(F.col("_w"), "array<variant>"))
    exploded = parsed.select(*keep, F.posexplode(arr).alias(pos, "_e"))
    return exploded.select(*keep, pos, J.element_text(F.col("_e")).alias(element))
