"""Exact self-join of documents by the Jaccard similarity of their word shingles.

A document's set is its distinct five-word shingles.  Two documents link when
their sets' Jaccard similarity reaches the threshold, and a group is what links
connect.  The join is exact: no candidate is capped, sampled or approximated.

1. *Order.*  Every document counts its shingles into a table of fixed size; the
   tables are added up, so each shingle gets a load.  Shingles of unusual load
   come last in one global order, the others come by hash.
2. *Index.*  Two similar sets share an element among the first
   ``n - ceil(t n) + 1`` of both, so only these are indexed.  Documents with
   equal sets are one class and are indexed at most once per task.
3. *Skip.*  ``links.linked_groups`` compares every document with a few hubs of
   its lists first.  A document very similar to a hub inherits the hub's
   group, so comparisons inside that group are answered already; for the rest,
   whole blocks of index positions are skipped when they can't hold a partner,
   and pairs when the outlines of their sets differ too much.
4. *Compare.*  Candidate pairs are checked on their whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unravel.llm.frames import documents, narrow, stored, without_ids
from unravel.llm.links import components, linked_groups
from unravel.llm.words import U64, outline, shingle_sets

SHINGLE_WORDS = 5
PERCENT = 80
#: Slots of the shingle load table, as a power of two.  Its size never grows with the corpus by itself;
#: more slots tell frequent shingles apart in a larger one.  Results don't depend on it.
LOAD_BITS = 22
_BLOCK_BITS = 12
#: Blocks of the table that a task passes on together.
BLOCKS_AT_ONCE = 64
#: Texts hashed together: bounds a task's memory for many long texts.
TEXTS_AT_ONCE = 500


def shingle_loads(texts: DataFrame, column: str, words: int = SHINGLE_WORDS) -> np.ndarray:
    """How unusual the load of each slot of the shingle table is: 0 for ordinary slots, else 1 to 255 by load.

    All texts are counted.  Each task adds up its own table; the tables'
    blocks are then added up and ranked, and one table of 2**LOAD_BITS bytes arrives here.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(1 << LOAD_BITS, np.uint32)
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                sets = shingle_sets(batch.column(0).slice(at, TEXTS_AT_ONCE), words)
                np.add.at(table, (np.concatenate(sets) >> U64(64 - LOAD_BITS)).astype(np.int64), 1)
        if table.any():
            # A few blocks at a time: a copy of the whole table would double the task's memory.
            blocks = table.reshape(-1, 1 << _BLOCK_BITS)
            for first in range(0, len(blocks), BLOCKS_AT_ONCE):
                some = np.arange(first, min(first + BLOCKS_AT_ONCE, len(blocks)))
                yield pa.RecordBatch.from_pydict({"block": some, "counts": [np.minimum(blocks[b], 2**31 - 1).astype(np.int32).tobytes() for b in some]})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
                own = np.frombuffer(counts.as_buffer(), np.int32 if len(counts.as_buffer()) == 4 << _BLOCK_BITS else np.int64)
                total[block] = total.get(block, 0) + own.astype(np.int64)
        if total:
            yield pa.RecordBatch.from_pydict({"block": list(total), "counts": [b.tobytes() for b in total.values()], "shingles": [int(b.sum()) for b in total.values()]})

    schema = "block long, counts binary"
    tables = texts.select(F.col(column).cast("string")).mapInArrow(count, schema)
    summed = stored(tables.repartition(16, "block").mapInArrow(add, f"{schema}, shingles long"), "shingle-loads")
    mean = (summed.agg(F.sum("shingles")).first()[0] or 0) / (1 << LOAD_BITS)
    usual = mean + 4 * np.sqrt(mean) + 1

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ranks = []
            for block in batch.column(1):
                counts = np.frombuffer(block.as_buffer(), np.int64)
                steps = 1 + 8 * np.log2(np.maximum(counts, usual) / usual)
                ranks.append(np.where(counts > usual, np.minimum(steps, 255), 0).astype(np.uint8).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ranks, pa.binary())], names=["block", "ranks"])

    # Ranked in tasks: the driver gets one byte for each slot, not its count.
    ranked = summed.select("block", "counts").mapInArrow(rank, "block long, ranks binary").toArrow()
    out = np.zeros((1 << LOAD_BITS - _BLOCK_BITS, 1 << _BLOCK_BITS), np.uint8)
    for block, ranks in zip(ranked["block"].to_pylist(), ranked["ranks"]):
        out[block] = np.frombuffer(ranks.as_buffer(), np.uint8)
    return out.reshape(-1)


def set_profiles(texts: DataFrame, loads: np.ndarray, words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """Per row of (id, text): id, n (set size), two digests of the set, its outline, and its indexed shingles in global order.

    ``prefix`` is null for a set that the same task has indexed already.
    """
    table = texts.sparkSession.sparkContext.broadcast(loads)

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[tuple[int, int]] = set()
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                size, one, two, outlines, prefix = [], [], [], [], []
                for own in shingle_sets(part.column(1), words):
                    n = len(own)
                    with np.errstate(over="ignore"):
                        digest = (int(own.sum(dtype=U64).astype(np.int64)), int((own * (own >> U64(7) | U64(1))).sum(dtype=U64).astype(np.int64)))
                    size.append(n)
                    one.append(digest[0])
                    two.append(digest[1])
                    outlines.append(outline(own))
                    if n and digest not in seen:
                        seen.add(digest)
                        rank = table.value[(own >> U64(64 - LOAD_BITS)).astype(np.int64)]
                        kept = np.argsort(rank, kind="stable")[: n - (percent * n + 99) // 100 + 1]
                        prefix.append(own[kept].view(np.int64))
                    else:
                        prefix.append(None)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(size, pa.int64()), pa.array(one, pa.int64()), pa.array(two, pa.int64()), pa.array(outlines, pa.list_(pa.int64())), pa.array(prefix, pa.list_(pa.int64()))],
                    names=["id", "n", "digest", "digest2", "outline", "prefix"],
                )

    return texts.mapInArrow(profile, "id long, n long, digest long, digest2 long, outline array<long>, prefix array<long>")


def similar_pairs(pairs: DataFrame, texts: DataFrame, words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """The pairs (a, b) of ids whose whole texts have similar enough shingle sets.

    ``texts``: (id, text) with one row per id.  Only texts that occur in a pair are moved.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                linked = []
                for x, y in zip(shingle_sets(part.column(2), words), shingle_sets(part.column(3), words)):
                    both = np.sort(np.concatenate([x, y]))
                    shared = int((both[1:] == both[:-1]).sum())
                    linked.append(shared > 0 and 100 * shared >= percent * (len(x) + len(y) - shared))
                yield part.select([0, 1]).filter(pa.array(linked, pa.bool_()))

    ids = stored(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "pair-ids")
    needed = stored(texts.join(narrow(ids), "id", "left_semi"), "pair-texts")
    joined = pairs.join(needed.toDF("a", "text_a"), "a").join(needed.toDF("b", "text_b"), "b")
    return joined.select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long")


def similarity_groups(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = SHINGLE_WORDS, percent: int = PERCENT
) -> DataFrame:
    """One row per input row: the id, ``n_shingles`` and ``component_id``, the smallest id of its group.

    Words are separated by ASCII white space and compared with A-Z as a-z.
    Null texts and texts without words have an empty set and link with nothing.
    Rows that repeat an id are one document whose texts each may link it; a
    null id keeps its row, with a null component.  An empty table gives no rows.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    profiles = stored(set_profiles(texts, shingle_loads(texts, "text", words), words, percent), "set-profiles")

    named = profiles.where("id is not null and n > 0")
    classes = named.groupBy("n", "digest", "digest2").agg(F.min("id").alias("b"), F.count("*").alias("rows")).where("rows > 1")
    equal = named.join(classes, ["n", "digest", "digest2"]).where("id != b").select(F.col("id").alias("a"), "b")

    entries = named.select("id", "n", F.posexplode("prefix").alias("pos", "key")).select("key", "id", "n", F.col("pos").cast("long").alias("pos"))
    # An id with several texts has no outline of its own, so it is compared with every candidate.
    outlines = named.groupBy("id").agg(F.when(F.min("digest") == F.max("digest"), F.any_value("outline")).alias("outline"))
    links = linked_groups(entries, outlines, lambda pairs: similar_pairs(pairs, texts, words, percent), percent)

    groups = components(equal.union(links))
    return profiles.join(groups, "id", "left").select(
        F.col("id").alias(id_column), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id")
    )


def one_of_each_group(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with only the document of the smallest id of each group, and one row for a repeated id.

    Documents without words or without an id stay.
    """
    groups = stored(similarity_groups(docs, id_column, text_column), "groups")
    kept = without_ids(docs, groups.where(F.col(id_column) != F.col("component_id")).select(id_column), id_column)
    repeated = groups.where("component_id is not null").groupBy(id_column).count().where("count > 1").limit(1).count()
    if not repeated:
        return kept
    known = F.col(id_column).isNotNull()
    return kept.where(known).dropDuplicates([id_column]).union(kept.where(~known))


def document_similarity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents: five-word shingles, Jaccard similarity of 0.8 or more."""
    return similarity_groups(documents(spark, data_dir))
