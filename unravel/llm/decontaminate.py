"""Benchmark text inside training documents, found by winnowed fingerprints.

A fingerprint is the smallest of ``WINDOW - GRAM + 1`` consecutive hashes of
``GRAM`` words.  Any ``WINDOW`` words that a document shares with a benchmark
item thus share a fingerprint, whatever stands around them.  Documents and
items are joined on fingerprints, and each hit is extended word by word to
both sides; it counts when at least ``WINDOW`` words in a row agree.  Items
shorter than a window have no such guarantee, so each of them is looked up as
a whole, by its own length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from unravel.llm.frames import BROADCAST_LONGS, documents, stored, without_ids
from unravel.llm.words import ALPHANUMERIC, U64, runs, word_hashes

WINDOW = 10
GRAM = 5
#: Words kept on each side of a fingerprint: enough for every window that holds it.
REACH = WINDOW - GRAM
#: Bits of the filter that tells documents which fingerprints items have; its size is fixed.
FILTER_BITS = 23
TEXTS_AT_ONCE = 500

_MARKS = "marks array<struct<hash: long, position: int, length: int, around: array<long>>>"


def fingerprints(words: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Positions of the winnowed fingerprints of several texts' words, ``at`` being where texts begin."""
    grams = runs(words, GRAM)
    span = WINDOW - GRAM + 1
    if len(words) < WINDOW:
        return np.zeros(0, np.int64)
    text = np.repeat(np.arange(len(at) - 1), np.diff(at))
    best = grams[: len(words) - WINDOW + 1].copy()
    where = np.zeros(len(best), np.int64)
    for i in range(1, span):
        later = grams[i : i + len(best)]
        smaller = later < best
        best[smaller] = later[smaller]
        where[smaller] = i
    whole = text[: len(best)] == text[WINDOW - 1 :]
    return np.unique((np.arange(len(best)) + where)[whole])


def _marker(pad: int, lengths: list[int], known: np.ndarray | None, whole: bool) -> Callable:
    """A mapper from (id, text) batches to rows with word count and marks.

    ``pad`` stands for words beyond a text's end.  ``lengths``: run lengths
    looked up besides fingerprints; with ``whole``, only a text that is exactly
    so long is marked.  ``known``: filter of hashes worth reporting.
    """

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(start, TEXTS_AT_ONCE)
                words, at = word_hashes(part.column(1), ALPHANUMERIC)
                counts = np.diff(at)
                found = [(fingerprints(words, at), GRAM, runs(words, GRAM))]
                for length in lengths:
                    if whole:
                        position = at[:-1][counts == length]
                    else:
                        last = np.repeat(at[1:], counts) - length
                        position = np.flatnonzero(np.arange(len(words)) <= last)
                    found.append((position, WINDOW + length, runs(words, length)))
                rows: list[list[dict]] = [[] for _ in range(part.num_rows)]
                for position, length, hashes in found:
                    own = hashes[position]
                    if known is not None and len(own):
                        keep = known[(own >> U64(64 - FILTER_BITS)).astype(np.int64)]
                        position, own = position[keep], own[keep]
                    text = np.searchsorted(at, position, "right") - 1
                    for t, p, h in zip(text.tolist(), position.tolist(), own.view(np.int64).tolist()):
                        around = None
                        if length == GRAM:
                            a, b = int(at[t]), int(at[t + 1])
                            left, right = words[max(a, p - REACH) : p], words[p + GRAM : min(b, p + GRAM + REACH)]
                            around = [pad] * (REACH - len(left)) + left.view(np.int64).tolist() + right.view(np.int64).tolist() + [pad] * (REACH - len(right))
                        rows[t].append({"hash": h, "position": p - int(at[t]), "length": length, "around": around})
                kind = pa.list_(pa.struct([("hash", pa.int64()), ("position", pa.int32()), ("length", pa.int32()), ("around", pa.list_(pa.int64()))]))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(counts, pa.int64()), pa.array(rows, kind)], names=["id", "n_words", "marks"])

    return mark


def _hash_filter(marks: DataFrame) -> np.ndarray:
    """Which slots of the filter the marks' hashes fall into; FILTER_BITS bits reach the driver."""
    slot = F.shiftrightunsigned("hash", 64 - FILTER_BITS) + 1
    rows = marks.groupBy(F.bitmap_bucket_number(slot).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")).collect()
    known = np.zeros((-(-(1 << FILTER_BITS) // 32768), 32768), bool)
    for bucket, bits in rows:
        known[bucket - 1] = np.unpackbits(np.frombuffer(bits, np.uint8), bitorder="little")
    return known.reshape(-1)


def _agreeing(own: str, other: str, forward: bool) -> Column:
    """How many words next to the fingerprint agree in a row, on one side."""
    start = lambda n: REACH + 1 if forward else REACH + 1 - n
    same = [F.when(F.slice(own, start(n), n) == F.slice(other, start(n), n), n) for n in range(1, REACH + 1)]
    return F.coalesce(F.greatest(*same), F.lit(0))


def contamination(
    docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """One row per document row: the id, ``n_words``, ``n_hit`` and ``items``.

    Words are runs of ASCII letters and digits and all non-ASCII characters,
    A-Z read as a-z.  ``n_hit`` counts the words inside an occurrence of any
    item's window; ``items`` lists those items' ids as sorted strings.  Null
    texts have no words; items without words match nothing, and an item
    without an id counts hits but isn't listed.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_column).cast("string").alias("id"), F.col(item_text).cast("string").alias("text"))
    short = list(range(1, WINDOW))
    marked = items.mapInArrow(_marker(1, short, None, True), f"id string, n_words long, {_MARKS}")
    item_marks = stored(marked.select(F.col("id").alias("item"), F.inline("marks")), "benchmark-marks")
    lengths = sorted(r[0] - WINDOW for r in item_marks.where(F.col("length") > WINDOW).select("length").distinct().collect())
    known = _hash_filter(item_marks)

    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    found = texts.mapInArrow(_marker(2, lengths, known, False), f"id long, n_words long, {_MARKS}")
    found = stored(found.withColumn("row", F.monotonically_increasing_id()), "document-marks")

    there = item_marks.select("item", "hash", "length", F.col("around").alias("item_around"))
    if there.limit(BROADCAST_LONGS // 20 + 1).count() <= BROADCAST_LONGS // 20:
        there = F.broadcast(there)
    left, right = _agreeing("around", "item_around", False), _agreeing("around", "item_around", True)
    whole = F.col("length") > WINDOW
    hits = (
        found.select("row", F.inline("marks")).join(there, ["hash", "length"])
        .withColumn("left", F.when(whole, 0).otherwise(left))
        .withColumn("right", F.when(whole, F.col("length") - WINDOW - GRAM).otherwise(right))
        .where(whole | (F.col("left") + F.col("right") + GRAM >= WINDOW))
        .select("row", "item", (F.col("position") - F.col("left")).alias("first"), (F.col("position") + GRAM + F.col("right") - 1).alias("last"))
    )
    hits = stored(hits, "benchmark-hits")
    covered = hits.select("row", "first", "last").distinct().select("row", F.explode(F.sequence("first", "last")).alias("word")).distinct()
    n_hit = covered.groupBy("row").agg(F.count("*").alias("n_hit"))
    per_row = hits.select("row", "item").distinct().groupBy("row").agg(F.sort_array(F.collect_set("item")).alias("items")).join(n_hit, "row")
    return found.drop("marks").join(per_row, "row", "left").select(
        F.col("id").alias(id_column), "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def without_benchmark(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """``docs`` without the documents that hold a benchmark window; a null id is never dropped."""
    hit = contamination(docs, benchmark, id_column).where("n_hit > 0")
    return without_ids(docs, hit.select(id_column), id_column)


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document lie in ten-word windows of benchmark items, and of which items."""
    benchmark = spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet")
    found = contamination(documents(spark, data_dir), benchmark)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
