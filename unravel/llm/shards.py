"""Shards of nearly equal bytes, by a histogram sort.

Rows have a place on a line: a hash of their text, then one of their id, so
equal texts lie side by side.  The splitters between shards are found by
counting: each round takes the exact bytes in equal cells around every
splitter that isn't good enough yet, and the next round divides the cell that
holds its target.  Only then do rows move, once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from unravel.llm.frames import documents, stored, unused

SHARDS = 16
#: How far a splitter may lie from its target, as a share of a shard's bytes.
TOLERANCE = 0.005
#: Bits of a place; the low ones tell rows with equal texts apart.
PLACE_BITS, ROW_BITS = 60, 23
FIRST_CELLS, CELLS = 12, 8
#: Rows that number themselves together within a shard.
ROWS_NUMBERED = 1_000_000


def place(text: Column, row_id: Column) -> Column:
    """Where a row lies: between 0 and 2**PLACE_BITS, equal texts next to each other."""
    high = F.shiftrightunsigned(F.xxhash64(text), 64 - PLACE_BITS + ROW_BITS)
    return F.shiftleft(high, ROW_BITS).bitwiseOR(F.shiftrightunsigned(F.xxhash64(row_id, F.lit("row")), 64 - ROW_BITS))


def splitters(places: DataFrame, shards: int, tolerance: float = TOLERANCE) -> list[int]:
    """The ``shards - 1`` places that divide the bytes of (place, size) rows most evenly.

    A cell border is taken as soon as it is within the tolerance, so equal
    texts are parted only where their group is too large to stay whole.  What
    reaches the driver is one row for each counted cell.
    """
    total = places.agg(F.sum("size")).first()[0] or 0
    targets = [total * i / shards for i in range(1, shards)]
    best = {i: (abs(t), 0) for i, t in enumerate(targets)}
    width = PLACE_BITS - FIRST_CELLS
    spans = {(0, PLACE_BITS): (0, list(range(shards - 1)))}  # (start, bits): bytes before it, splitters inside
    while spans and total:
        starts = sorted(start for start, _ in spans)
        bits = next(iter(spans))[1]
        inside = F.col("place").bitwiseAND(~((1 << bits) - 1)).isin(starts)
        cells = places.where(inside).groupBy(F.shiftright("place", width).alias("cell")).agg(F.sum("size").alias("size"), F.count("*").alias("rows"))
        counted = {cell: (size, rows) for cell, size, rows in cells.collect()}
        following: dict = {}
        for (start, _), (before, own) in spans.items():
            first = start >> width
            for cell in sorted(c for c in counted if first <= c < first + (1 << bits - width)):
                size, rows = counted[cell]
                for i in own:
                    for border, below in ((cell, before), (cell + 1, before + size)):
                        best[i] = min(best[i], (abs(below - targets[i]), border << width))
                    if before < targets[i] < before + size and best[i][0] > tolerance * total / shards and width and rows > 1:
                        following.setdefault((cell << width, width), (before, []))[1].append(i)
                before += size
        spans = following
        width = max(0, width - CELLS)
    return [best[i][1] for i in range(shards - 1)]


def sharded(docs: DataFrame, shards: int = SHARDS, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with ``shard`` (from 0) and ``slot`` (from 0 without gaps in each shard).

    Shards are nearly equal in bytes: a row counts its text's UTF-8 bytes (none
    for null) plus one.  Existing columns of these names are replaced.
    """
    text = F.col(text_column).cast("string")
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1
    at, part = unused(docs, "place"), unused(docs, "part")
    where = place(text, F.col(id_column))
    places = stored(docs.select(where.alias("place"), size.alias("size")), "places")
    edges = splitters(places, shards)

    def shard(p: str) -> Column:
        out = F.lit(0)
        for edge in edges:
            out = out + (F.col(p) >= edge).cast("int")
        return out

    parts = 16 + places.count() // (shards * ROWS_NUMBERED)
    number = lambda p: F.pmod(F.xxhash64(p), F.lit(parts)).cast("int")
    counts = places.groupBy(shard("place").alias("shard"), number("place").alias(part)).agg(F.count("*").alias("rows"))
    before = Window.partitionBy("shard").orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    first = unused(docs, "first_slot")
    bases = counts.select("shard", part, F.coalesce(F.sum("rows").over(before), F.lit(0)).alias(first))

    dealt = docs.drop("shard", "slot").withColumn(at, where).withColumn("shard", shard(at)).withColumn(part, number(at))
    own = F.row_number().over(Window.partitionBy("shard", part).orderBy(at, id_column)) - 1
    numbered = dealt.withColumn("slot", own).join(F.broadcast(bases), ["shard", part])
    kept = [c for c in docs.columns if c.lower() not in ("shard", "slot")]
    return numbered.select(*kept, "shard", (F.col("slot") + F.col(first)).alias("slot"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents' places in sixteen shards of nearly equal bytes."""
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    rows = documents(spark, data_dir).select("doc_id", "text", (F.octet_length(text).cast("long") + 1).alias("size"), F.crc32(text).alias("text_crc32"))
    return sharded(rows).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
