"""Groups of similar items from an inverted index, without listing all pairs.

The index has one list per key (a shared shingle, or a shared band of
minimum hashes); items that are similar enough meet in some list.  A large
group of copies fills its lists with pairs that nobody needs: once two items
are known to be in one group, their comparison adds nothing.  So every item
is first compared with a few hubs of its lists, which joins nearly all copies.
Only pairs that are still in different groups are then compared, skipping whole
blocks of a list whose sizes and positions rule a link out, and single pairs
whose outlines do.  Every pair of a list is thus compared, ruled out by an exact
bound, or already answered by the groups of its two items.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from unravel.llm.frames import stored
from unravel.llm.words import OUTLINE_BITS

#: Different hubs that the lists of one item can offer it.
HUBS = 8
#: Index positions that one block of a list spans.
BLOCK = 8


def components(edges: DataFrame) -> DataFrame:
    """Connected components of an edge list: (id, component), component being the smallest id.

    ``edges`` has two long columns, ``a`` and ``b``; ids without an edge don't
    appear.  Alternates large-star and small-star steps, which hang every node
    below a smaller neighbour until each component is one star.  Every step is
    an aggregation and a join on the node, never a collected neighbourhood,
    and each round is checkpointed.
    """
    now = _ordered(edges).checkpoint()
    before = None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        both = _pairs(now, ("a", "b"), ("b", "a"))
        least = both.groupBy("a").agg(F.min(F.least("a", "b")).alias("m"))
        large = _ordered(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")))
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        hung = large.join(least, "a")
        now = _ordered(_pairs(hung, ("b", "m"), ("a", "m"))).checkpoint()
    return now.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        now.select(F.col("b"), F.col("b")).distinct()
    )


def _pairs(rows: DataFrame, *columns: tuple[str, str]) -> DataFrame:
    """(a, b): several pairs of columns of each row.

    A union would repeat the whole plan of ``rows`` for each pair, and the driver
    keeps every plan that has run.
    """
    return rows.select(F.inline(F.array(*(F.struct(F.col(a).alias("a"), F.col(b).alias("b")) for a, b in columns))))


def _ordered(edges: DataFrame) -> DataFrame:
    """Distinct edges from the larger id to the smaller, without loops."""
    return edges.toDF("a", "b").where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def can_link(n: Column, pos: Column, other_n: Column, other_pos: Column, percent: int) -> Column:
    """Whether two sets whose first common element has these positions can be similar enough.

    At most that element and what follows it in the shorter rest is shared;
    a Jaccard similarity of ``percent`` needs percent/(100 + percent) of both sizes.
    """
    return (100 + percent) * (F.least(n - pos, other_n - other_pos)) >= percent * (n + other_n)


def outlines_allow(n: Column, outline: Column, other_n: Column, other_outline: Column, percent: int) -> Column:
    """Whether two sets can be similar enough by their outlines (see ``words.outline``).

    Each bit that only one outline has stands for at least one element that
    only that set has, so this never rules out a link.  A null outline allows all.
    """
    apart = sum((F.bit_count(outline[i].bitwiseXOR(other_outline[i])) for i in range(OUTLINE_BITS // 64)), F.lit(0))
    return F.coalesce((100 + percent) * apart <= (100 - percent) * (n + other_n), F.lit(True))


def linked_groups(entries: DataFrame, outlines: DataFrame, compare: Callable[[DataFrame], DataFrame], percent: int) -> DataFrame:
    """(a, b) edges that connect all items which ``compare`` links, directly or through others.

    ``entries``: index lists with long columns ``key``, ``id``, ``n`` (size of
    the item's set) and ``pos`` (the key's position in the item's order).
    ``outlines``: one row per id with the ``outline`` of its set, or null.
    ``compare`` takes distinct pairs (a, b) with a > b and returns those that
    are linked.
    """
    size = F.count("*").over(Window.partitionBy("key"))
    lists = stored(entries.withColumn("in_list", size).where("in_list > 1").drop("in_list"), "index-lists")

    slot = F.pmod(F.col("key"), F.lit(HUBS))
    hub = lists.groupBy("key").agg(F.min_by(F.struct("id", "n", "pos"), F.xxhash64("id", slot)).alias("hub"))
    star = lists.join(hub, "key").where(
        (F.col("id") != F.col("hub.id")) & can_link(F.col("n"), F.col("pos"), F.col("hub.n"), F.col("hub.pos"), percent)
    )
    tried = stored(_ordered(star.select("id", "hub.id")), "hub-pairs")
    links = stored(compare(tried), "hub-links")

    own = lists.join(components(links), "id", "left").withColumn("component", F.coalesce("component", "id"))
    parts = own.groupBy("key", "component").agg(F.count("*").alias("members"))
    mixed = parts.groupBy("key").agg(F.count("*").alias("parts"), F.max_by("component", "members").alias("main")).where("parts > 1")
    outlined = own.join(mixed.select("key", "main"), "key").join(outlines, "id", "left")
    open_lists = stored(outlined.withColumn("block", F.floor(F.col("pos") / BLOCK)), "open-lists")

    blocks = open_lists.groupBy("key", "block").agg(F.min("n").alias("least_n"), F.max("n").alias("most_n"), F.min("pos").alias("first"))
    probes = open_lists.where("component != main").drop("main", "block")
    most_shared = F.least(F.col("n") - F.col("pos"), F.col("most_n") - F.col("first"))
    fits = (100 + percent) * most_shared >= percent * (F.col("n") + F.col("least_n"))
    reached = probes.join(blocks, "key").where(fits).drop("least_n", "most_n", "first")
    there = open_lists.select(
        "key", "block", *(F.col(c).alias(f"other_{c}") for c in ("id", "n", "pos", "component", "outline"))
    )
    cross = reached.join(there, ["key", "block"]).where(
        (F.col("component") != F.col("other_component"))
        & can_link(F.col("n"), F.col("pos"), F.col("other_n"), F.col("other_pos"), percent)
        & outlines_allow(F.col("n"), F.col("outline"), F.col("other_n"), F.col("other_outline"), percent)
    )
    rest = stored(_ordered(cross.select("id", "other_id")).join(tried, ["a", "b"], "left_anti"), "cross-pairs")
    return links.union(compare(rest))
