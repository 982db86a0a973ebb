"""Typed nesting of a whole document tree in one narrow projection.

Given a parsed VARIANT array and a ``Level`` spec, build an array of typed
structs, one per element, whose child arrays are typed the same way, and
record the first fault found anywhere below each element.  The work is a
chain of ``transform`` calls evaluated per row inside the executor JVM:
no explode, no shuffle, no Python.  Validating and typing in the same pass
means every document is parsed once, whatever is derived from it later.

The expression is generated as SQL text and handed to Spark in one call;
building it from hundreds of Column objects costs seconds of Python-to-JVM
traffic per query for a tree this size.

Faults are structs ``(reason, level)`` with these reasons:

* ``element_not_object`` - an array element is not a JSON object (``[null]``, ``[5]``);
* ``child_not_array`` - a child value is not missing, null, ``''``, an array,
  or a JSON string holding an array;
* ``bad_number`` - a numeric key holds text that is not a decimal number once
  thousands commas are removed (``''``, ``'null'`` and ``'NULL'`` excepted),
  or a boolean, object or array.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from unravel.functions.coerce import coerce_sql, is_bad_number_sql
from unravel.functions.json import is_wrapped_single_sql, wrapped_sql
from unravel.spec import SQL_TYPES, Level

FAULT_TYPE = "struct<reason:string,level:string>"


def q(name: str) -> str:
    """Quote an identifier for SQL text."""
    return "`" + name.replace("`", "``") + "`"


def fault_sql(reason: str, level: str) -> str:
    return f"named_struct('reason', '{reason}', 'level', '{level}')"


def fault(reason: str, level: str) -> Column:
    return F.expr(fault_sql(reason, level))


def no_fault() -> Column:
    return F.lit(None).cast(FAULT_TYPE)


def raw_type(level: Level) -> str:
    """Struct type reading every scalar key as text and every child as a variant."""
    parts = [f"{q(f.key)}:string" for f in level.fields]
    parts += [f"{q(key)}:variant" for key, _ in level.children]
    return "struct<" + ",".join(parts) + ">"


def typed_type(level: Level, keep_raw: bool = False, with_fault: bool = False) -> str:
    """Struct type of the typed elements ``nest_array`` builds for ``level``."""
    parts = [f"{q(f.column)}:{SQL_TYPES[f.kind]}" for f in level.fields]
    if keep_raw:
        parts += [f"{q(key + '_json')}:string" for key, _ in level.children]
    parts += [f"{q(key)}:array<{typed_type(child, keep_raw, with_fault)}>" for key, child in level.children]
    if with_fault:
        parts.append(f"fault:{FAULT_TYPE}")
    return "struct<" + ",".join(parts) + ">"


def array_of_sql(v: str, element_type: str) -> str:
    """SQL text: the elements of a child value, inline or encoded as a JSON string.

    Missing, JSON null and ``''`` give an empty array; a value that is not an
    array nor a string holding one gives NULL; elements that do not fit
    ``element_type`` (for a struct: non-objects) are NULL.
    """
    target = f"array<{element_type}>"
    empty = f"CAST(array() AS {target})"
    text = f"try_variant_get({v}, '$', 'string')"
    # Bound to a lambda variable, the text is parsed once.
    parsed = f"transform(array({wrapped_sql(text)}), w -> CASE WHEN {is_wrapped_single_sql('w')} THEN try_variant_get(w, '$[0]', '{target}') END)[0]"
    from_text = f"CASE WHEN {text} = '' THEN {empty} ELSE {parsed} END"
    return f"CASE WHEN {v} IS NULL OR is_variant_null({v}) THEN {empty} ELSE coalesce(try_variant_get({v}, '$', '{target}'), {from_text}) END"


def child_text_sql(v: str) -> str:
    """SQL text: a child array's JSON text, decoded when it came encoded as a string."""
    as_array = f"try_variant_get({v}, '$', 'array<variant>')"
    text = f"try_variant_get({v}, '$', 'string')"
    return f"CASE WHEN {v} IS NULL OR is_variant_null({v}) THEN CAST(NULL AS STRING) WHEN {as_array} IS NULL THEN {text} ELSE to_json({v}) END"


def first_fault_sql(items: str, depth: int) -> str:
    x, f = f"x{depth}", f"f{depth}"
    return f"get(filter(transform({items}, {x} -> {x}.fault), {f} -> {f} IS NOT NULL), 0)"


def first_fault(items: Column) -> Column:
    """The first non-NULL ``fault`` among the elements of a typed array."""
    return F.get(F.filter(F.transform(items, lambda x: x["fault"]), lambda f: f.isNotNull()), 0)


def nest_array_sql(raw: str, level: Level, keep_raw: bool = False, depth: int = 0) -> str:
    """SQL text typing an array of raw element structs (see ``raw_type``), recursively.

    NULL elements (non-objects) are kept as typed structs of NULLs with a
    fault, so positions never shift.  Each output element has a ``fault``
    field: its own fault or the first one found below it.
    """
    e, s, t = f"e{depth}", f"s{depth}", f"t{depth}"

    # Stage 1: normalise every child value into an array of raw structs.
    parts = [f"'r', {e}"]
    for key, child in level.children:
        parts.append(f"'c_{key}', {array_of_sql(f'{e}.{q(key)}', raw_type(child))}")
    stage1 = f"transform({raw}, {e} -> named_struct({', '.join(parts)}))"

    # Stage 2: typed scalars, typed children, and this element's own fault.
    r = f"{s}.r"
    own = [f"WHEN {r} IS NULL THEN {fault_sql('element_not_object', level.name)}"]
    numeric = [f for f in level.fields if f.numeric]
    if numeric:
        bad = " OR ".join(is_bad_number_sql(f"{r}.{q(f.key)}") for f in numeric)
        own.append(f"WHEN {bad} THEN {fault_sql('bad_number', level.name)}")
    for key, child in level.children:
        own.append(f"WHEN {s}.{q('c_' + key)} IS NULL THEN {fault_sql('child_not_array', child.name)}")
    own_sql = f"CASE {' '.join(own)} ELSE CAST(NULL AS {FAULT_TYPE}) END"
    parts = [f"'{f.column}', {coerce_sql(f'{r}.{q(f.key)}', f.kind)}" for f in level.fields]
    if keep_raw:
        parts += [f"'{key}_json', {child_text_sql(f'{r}.{q(key)}')}" for key, _ in level.children]
    for key, child in level.children:
        inner = nest_array_sql(f"{s}.{q('c_' + key)}", child, keep_raw, depth + 1)
        empty = f"CAST(array() AS array<{typed_type(child, keep_raw, True)}>)"
        parts.append(f"'{key}', coalesce({inner}, {empty})")
    parts.append(f"'own_fault', {own_sql}")
    stage2 = f"transform({stage1}, {s} -> named_struct({', '.join(parts)}))"

    # Stage 3: fold the children's faults into the element's.
    names = level.columns() + ([key + "_json" for key, _ in level.children] if keep_raw else [])
    names += [key for key, _ in level.children]
    parts = [f"'{n}', {t}.{q(n)}" for n in names]
    folded = ", ".join([f"{t}.own_fault"] + [first_fault_sql(f"{t}.{q(key)}", depth) for key, _ in level.children])
    parts.append(f"'fault', coalesce({folded})")
    return f"transform({stage2}, {t} -> named_struct({', '.join(parts)}))"


def nest_array(raw_sql: str, level: Level, keep_raw: bool = False) -> Column:
    """Column typing the raw element array given as SQL text (see ``nest_array_sql``)."""
    return F.expr(nest_array_sql(raw_sql, level, keep_raw))


def strip_faults_sql(items: str, level: Level, keep_raw: bool = False, depth: int = 0) -> str:
    """SQL text dropping the ``fault`` fields of a typed array, at every depth."""
    x = f"z{depth}"
    names = level.columns() + ([key + "_json" for key, _ in level.children] if keep_raw else [])
    parts = [f"'{n}', {x}.{q(n)}" for n in names]
    parts += [f"'{key}', {strip_faults_sql(f'{x}.{q(key)}', child, keep_raw, depth + 1)}" for key, child in level.children]
    return f"transform({items}, {x} -> named_struct({', '.join(parts)}))"
