"""Document fingerprints as Merkle trees over sections, paragraphs and stretches.

A stretch is a few words of a paragraph, a paragraph is a line, and a section
is eight paragraphs.  Stretches end after words with certain last letters, so
an edit changes only the stretches around it.  Every
node's digest covers its children's, so equal roots mean equal texts, and
where roots differ the branches that differ show what was edited.

A fingerprint is text: the root, then ``/`` and the section's digest for each
section, then for each of its paragraphs ``,``, the paragraph's digest, ``=``
and the short digests of its stretches.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECTION_PARAGRAPHS = 8
#: Characters after which a stretch ends: those that end a word before a space, and those that need no space.
WORD_ENDS, ENDS = "dgty.,;:!?", "。，、！？"
#: Most characters of a stretch, where no such character comes.
STRETCH = 96
_DIGEST, _SHORT = 12, 6


def _stretches(paragraph: Column) -> Column:
    return F.regexp_extract_all(paragraph, F.lit(rf"(?s).{{1,{STRETCH}}}?(?:(?<=[{WORD_ENDS}] )|(?<=[{ENDS}])|\z)|.{{{STRETCH}}}"), F.lit(0))


def _paragraph(paragraph: Column) -> Column:
    digests = F.transform(_stretches(paragraph), lambda s: F.lpad(F.lower(F.hex(F.xxhash64(s))), 16, "0"))
    return F.transform(
        F.array(digests),
        lambda d: F.concat(
            F.substring(F.sha2(F.array_join(d, ""), 256), 1, _DIGEST), F.lit("="),
            F.array_join(F.transform(d, lambda x: F.substring(x, 1, _SHORT)), ""), F.lit("#"), F.sha2(F.array_join(d, ""), 256),
        ),
    )[0]


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text; a null text has that of the empty text."""
    # Each paragraph's full digest rides behind a # until its parents are built.
    paragraphs = F.transform(F.split(F.coalesce(text, F.lit("")), "\n"), _paragraph)
    full = lambda nodes: F.sha2(F.array_join(F.transform(nodes, lambda p: F.substring_index(p, "#", -1)), ""), 256)

    def sections(nodes: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(nodes), F.lit(SECTION_PARAGRAPHS))
        return F.transform(starts, lambda s: F.slice(nodes, s, SECTION_PARAGRAPHS))

    def written(nodes: Column) -> Column:
        return F.concat(F.substring(full(nodes), 1, _DIGEST), F.lit(","), F.array_join(F.transform(nodes, lambda p: F.substring_index(p, "#", 1)), ","))

    def tree(parts: Column) -> Column:
        root = F.sha2(F.array_join(F.transform(parts, full), ""), 256)
        return F.concat(root, F.lit("/"), F.array_join(F.transform(parts, written), "/"))

    # A lambda over a one-element array computes each level once, where a column used twice would be computed twice.
    return F.transform(F.transform(F.array(paragraphs), sections), tree)[0]


def _leaves(mark: Column) -> Column:
    """The short digests of all stretches of a fingerprint, without repeats."""
    joined = F.regexp_replace(mark, "^[^/]*|/[^,]*|,[^=]*=", "")
    return F.array_distinct(F.regexp_extract_all(joined, F.lit(f".{{{_SHORT}}}"), F.lit(0)))


def likeness(one: Column, other: Column) -> Column:
    """How much of two fingerprints' stretches agree, from 0 to 1; 1 if and only if the roots are equal."""
    shared = F.transform(
        F.array(F.struct(_leaves(one).alias("a"), _leaves(other).alias("b"))),
        lambda x: 2.0 * F.size(F.array_intersect(x["a"], x["b"])) / F.greatest(F.size(x["a"]) + F.size(x["b"]), F.lit(1)),
    )[0]
    same = F.substring_index(one, "/", 1) == F.substring_index(other, "/", 1)
    return F.when(same, 1.0).otherwise(F.least(shared, F.lit(0.999)))


def edited_paragraphs(one: Column, other: Column) -> Column:
    """Numbers (from 0) of the paragraphs of ``one`` whose branch differs from ``other``'s at the same place.

    Sections with equal digests are passed over without looking at their paragraphs.
    """
    sections = lambda mark: F.slice(F.split(mark, "/"), 2, 1 << 30)
    digests = lambda section: F.transform(F.slice(F.split(section, ","), 2, 1 << 30), lambda p: F.substring_index(p, "=", 1))

    def differing(section: Column, i: Column) -> Column:
        there = F.get(sections(other), i)
        own = F.transform(digests(section), lambda d, k: F.when(~d.eqNullSafe(F.get(digests(there), k)), i * SECTION_PARAGRAPHS + k))
        same = F.substring_index(section, ",", 1).eqNullSafe(F.substring_index(there, ",", 1))
        return F.when(same, F.array().cast("array<int>")).otherwise(F.array_compact(own))

    return F.flatten(F.transform(sections(one), differing))
