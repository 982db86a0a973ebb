"""Long passages that repeat across documents, found and removed.

A passage has at least ``min_words`` words and is found in two ways.

*Paragraphs* (single lines) may differ a little.  Each gets minimum hashes of
its word shingles; paragraphs that agree in one band of them meet, and their
texts decide: they repeat each other when the Jaccard similarity of their
shingles reaches the threshold.  Repeats are grouped by connected components,
the first copy stays and the others are removed.

*Runs* of equal words may span several lines or stand inside a longer one
(see ``runs``).  Both ways keep what comes first by id, text hash and place,
so of all that is removed an earlier copy stays.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unravel.llm.frames import documents, joined_evenly, narrow, stored, unused
from unravel.llm.links import components, linked_groups
from unravel.llm.runs import shared_runs, without_words
from unravel.llm.set_join import PERCENT, SHINGLE_WORDS, similar_pairs
from unravel.llm.words import BETWEEN_SPACES, U64, mixed, outline, shingle_sets, word_hashes

MIN_WORDS = 50
RECALL = 0.999
#: Most minimum hashes that a paragraph may get.
HASHES = 64
#: Documents whose lines are hashed together.
DOCS_AT_ONCE = 200


def tuned_bands(similarity: float, recall: float = RECALL, hashes: int = HASHES) -> tuple[int, int]:
    """(bands, rows): the most selective banding that still finds ``recall`` of the pairs at ``similarity``."""
    for rows in range(hashes, 0, -1):
        hit = similarity**rows
        bands = math.ceil(math.log(1 - recall) / math.log1p(-hit)) if hit < 1 else 1
        if bands * rows <= hashes:
            return bands, rows
    raise ValueError("no banding of so few hashes has this recall")


def band_keys(sets: list[np.ndarray], bands: int, rows: int) -> np.ndarray:
    """One 64-bit key per set and band; sets must not be empty."""
    every = np.concatenate(sets)
    starts = np.cumsum([0, *(len(s) for s in sets[:-1])])
    factors = mixed(np.arange(1, bands * rows + 1, dtype=U64)) | U64(1)
    out = np.empty((len(sets), bands), U64)
    for band in range(bands):
        key = np.full(len(sets), band + 1, U64)
        for factor in factors[band * rows : (band + 1) * rows]:
            key = mixed(key ^ np.minimum.reduceat((every ^ (factor >> U64(1))) * factor, starts))
        out[:, band] = key
    return out


def paragraph_profiles(texts: DataFrame, min_words: int, words: int, percent: int) -> DataFrame:
    """Every long paragraph of (id, text) rows: its place, set size, digests, outline and band keys.

    ``source`` tells texts apart that share an id.  ``bands`` is null where the
    same task has already keyed an equal paragraph.
    """
    bands, rows = tuned_bands(percent / 100)

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[tuple[int, int]] = set()
        for batch in batches:
            for at in range(0, batch.num_rows, DOCS_AT_ONCE):
                part = batch.slice(at, DOCS_AT_ONCE)
                own: list[tuple] = []
                lines: list[str] = []
                for doc, source, text in zip(*(part.column(i).to_pylist() for i in range(3))):
                    for k, line in enumerate((text or "").split("\n")):
                        if len(line) >= 2 * min_words - 1:
                            own.append((doc, source, k))
                            lines.append(line)
                if not lines:
                    continue
                column = pa.array(lines, pa.large_string())
                _, word_at = word_hashes(column, BETWEEN_SPACES)
                counts = np.diff(word_at)
                long = np.flatnonzero(counts >= min_words)
                if not len(long):
                    continue
                sets = shingle_sets(column.take(pa.array(long)), words)
                digests = [(int(s.sum(dtype=U64).astype(np.int64)), int((s * (s >> U64(7) | U64(1))).sum(dtype=U64).astype(np.int64))) for s in sets]
                fresh = []
                for i, digest in enumerate(digests):
                    if digest not in seen:
                        seen.add(digest)
                        fresh.append(i)
                keys: list[np.ndarray | None] = [None] * len(sets)
                if fresh:
                    for i, row in zip(fresh, band_keys([sets[i] for i in fresh], bands, rows)):
                        keys[i] = row.view(np.int64)
                doc, source, place = zip(*(own[i] for i in long.tolist()))
                yield pa.RecordBatch.from_pydict(
                    {
                        "id": pa.array(doc, pa.int64()), "source": pa.array(source, pa.int64()), "paragraph": pa.array(place, pa.int32()),
                        "words": pa.array(counts[long], pa.int64()), "n": pa.array([len(s) for s in sets], pa.int64()),
                        "digest": pa.array([d[0] for d in digests], pa.int64()), "digest2": pa.array([d[1] for d in digests], pa.int64()),
                        "outline": pa.array([outline(s) for s in sets], pa.list_(pa.int64())), "bands": pa.array(keys, pa.list_(pa.int64())),
                    }
                )

    schema = "id long, source long, paragraph int, words long, n long, digest long, digest2 long, outline array<long>, bands array<long>"
    return texts.select("id", F.xxhash64("id", "text").alias("source"), "text").mapInArrow(profile, schema)


def repeated_paragraphs(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
    min_words: int = MIN_WORDS, words: int = SHINGLE_WORDS, percent: int = PERCENT,
) -> DataFrame:
    """Every copy of a paragraph that occurs more than once; columns as in ``repeated_passages``, but ``word``."""
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    found = paragraph_profiles(texts, min_words, words, percent)
    found = stored(found.withColumn("node", F.monotonically_increasing_id()), "paragraphs")

    # Equal paragraphs are one class, for which one of them is compared with others.
    key = ["n", "digest", "digest2"]
    keyed = F.col("bands").isNotNull()
    classes = found.groupBy(*key).agg(F.min(F.when(keyed, F.col("node"))).alias("one"), F.count("*").alias("rows")).where("rows > 1")
    classes = stored(classes, "equal-paragraphs")
    spare = found.where(keyed).select("node", *key).join(classes, key).where("node != one").select("node")
    compared = found.where(keyed).join(narrow(stored(spare, "spare-paragraphs")), "node", "left_anti")
    entries = compared.select(F.explode("bands").alias("key"), F.col("node").alias("id"), "n", F.lit(0).cast("long").alias("pos"))

    def compare(pairs: DataFrame) -> DataFrame:
        nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
        places = stored(found.join(narrow(nodes), "node", "left_semi").select("node", "source", "paragraph"), "passage-places")
        line = F.element_at(F.split("text", "\n"), F.col("paragraph") + 1)
        lines = texts.withColumn("source", F.xxhash64("id", "text")).join(narrow(places), "source")
        return similar_pairs(pairs, lines.select(F.col("node").alias("id"), line.alias("text")), words, percent)

    groups = stored(components(linked_groups(entries, found.select(F.col("node").alias("id"), "outline"), compare, percent)), "paragraph-groups")
    equal = classes.join(groups, F.col("one") == F.col("id"), "left").select(*key, "rows", F.coalesce("component", "one").alias("component"))
    single = groups.join(classes, F.col("id") == F.col("one"), "left_anti").select(F.col("id").alias("node"), "component")
    places, columns = found.drop("outline", "bands"), ["id", "source", "paragraph", "words", "component"]
    copies = joined_evenly(places, equal, key, "rows").select(columns).union(places.join(narrow(single), "node").select(columns))
    copies = stored(copies, "passage-copies")

    place = F.struct("id", "source", "paragraph")
    per_group = copies.groupBy("component").agg(F.count("*").alias("rows"), F.count("*").alias("copies"), F.min(place).alias("first"))
    return joined_evenly(copies, per_group, ["component"], "rows").select(
        F.col("id").alias(id_column), "source", "paragraph", F.col("words").alias("n_words"),
        F.col("component").alias("group_id"), "copies", (~place.eqNullSafe(F.col("first"))).alias("removed"),
    )


def repeated_passages(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
    min_words: int = MIN_WORDS, words: int = SHINGLE_WORDS, percent: int = PERCENT,
) -> DataFrame:
    """Every copy of a passage that occurs more than once, with its group.

    Columns: the id, ``source`` (a hash of id and text), ``paragraph`` (index of
    the line where it begins, from 0), ``word`` (index of its first word in the
    text, or null for a whole line), ``n_words``, ``group_id``, ``copies`` and
    ``removed``: false for the copy that stays, which is the one with the
    smallest id, text hash and place.  Runs are left out where removed
    paragraphs hold all their later copies.  Null and short texts have no
    passages.  Rows equal in id and text are one document.
    """
    lines = stored(repeated_paragraphs(docs, id_column, text_column, min_words, words, percent), "repeated-paragraphs")
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    found = shared_runs(texts.withColumn("source", F.xxhash64("id", "text")), min_words)

    gone = lines.where("removed").select("source", "paragraph", F.lit(True).alias("one_line"), F.lit(True).alias("gone")).distinct()
    runs = stored(found.join(gone, ["source", "paragraph", "one_line"], "left"), "repeated-runs")
    groups = runs.groupBy("group_id").agg(F.count("*").alias("copies"), F.max(F.col("removed") & F.col("gone").isNull()).alias("new")).where("new")
    order = [id_column, "source", "paragraph", "word", "n_words", "group_id", "copies", "removed"]
    return lines.withColumn("word", F.lit(None).cast("long")).select(order).union(
        runs.join(groups, "group_id").withColumnRenamed("id", id_column).select(order)
    )


def without_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with all but one copy of each repeated passage cut out of the texts.

    Every row and column stays; a text that was nothing but repeats becomes empty, a null text stays null.
    """
    found = repeated_passages(docs, id_column, text_column, min_words).where("removed")
    cuts = found.groupBy("source").agg(F.collect_set(F.struct("paragraph", "word", "n_words")).alias("cut"))
    source, cut = unused(docs, "source"), unused(docs, "cut")
    cuts = narrow(stored(cuts, "cuts")).toDF(source, cut)
    keyed = docs.withColumn(source, F.xxhash64(F.col(id_column).cast("long"), F.col(text_column).cast("string")))

    @F.arrow_udf("string")
    def rest(texts: pa.Array, cuts: pa.Array) -> pa.Array:
        out = []
        for text, own in zip(texts.to_pylist(), cuts.to_pylist()):
            if text is not None:
                text = without_words(text, {c["paragraph"] for c in own if c["word"] is None}, [(c["word"], c["n_words"]) for c in own if c["word"] is not None])
            out.append(text)
        return pa.array(out, pa.string())

    cut_text = rest(F.when(F.col(cut).isNotNull(), F.col(text_column).cast("string")), F.col(cut))
    text = F.when(F.col(cut).isNull(), F.col(text_column)).otherwise(cut_text)
    return keyed.join(cuts, source, "left").withColumn(text_column, text).select(docs.columns)


def document_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words or more that repeat in the documents, with the copy that stays."""
    return repeated_passages(documents(spark, data_dir))
