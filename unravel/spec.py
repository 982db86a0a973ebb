"""Declarative field specifications.

A ``Level`` lists the JSON keys read from one kind of object, how each value
is coerced and what the output column is called, plus the child arrays the
object holds.  One spec drives the parse schema, the casts, the validation
and the output names, so a key can never be read with one type and declared
with another.
"""

from __future__ import annotations

from dataclasses import dataclass, field

STRING = "string"
DOUBLE = "double"
LONG = "long"

SQL_TYPES = {STRING: "string", DOUBLE: "double", LONG: "bigint"}


@dataclass(frozen=True)
class Field:
    """One JSON key: how to read it and the output column it becomes."""

    key: str
    kind: str = STRING
    name: str | None = None

    @property
    def column(self) -> str:
        return self.name or self.key

    @property
    def numeric(self) -> bool:
        return self.kind in (DOUBLE, LONG)


@dataclass(frozen=True)
class Level:
    """One object level of a document tree.

    ``name`` is the level's label in reject reports, ``pos`` the name of the
    0-based position column its rows get, ``fields`` the scalar keys read and
    ``children`` the child arrays below it, keyed by their JSON key.
    ``defaults`` are the values of the single row an outer unnest emits for
    an object with no children of this level.
    """

    name: str
    pos: str
    fields: tuple[Field, ...]
    children: tuple[tuple[str, "Level"], ...] = ()
    defaults: dict = field(default_factory=dict, hash=False, compare=False)

    def columns(self) -> list[str]:
        return [f.column for f in self.fields]

    def child(self, key: str) -> "Level":
        for k, lvl in self.children:
            if k == key:
                return lvl
        raise KeyError(key)

    def check_names(self, inherited: list[str]) -> None:
        """Raise when an output name repeats an inherited one.

        Spark resolves column names case-insensitively by default, so
        ``bankName`` and ``bankname`` would collide as well.
        """
        seen = {c.lower() for c in inherited}
        for c in self.columns() + [self.pos]:
            if c.lower() in seen:
                raise ValueError(f"output column {c!r} of level {self.name!r} repeats a parent column")
            seen.add(c.lower())
