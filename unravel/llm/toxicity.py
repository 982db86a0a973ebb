"""Toxicity as ordered grades: cumulative-link regression on the words of a text.

The chance that a text is graded above ``k`` is ``sigmoid(w . x - t_k)``: one
weight per word, shared by all grades, and one threshold per step between
grades, in order.  A text's severity is its expected grade.

Labels tell toxic from clean only, so the grades of toxic texts are set from
how often they use words that mark toxic texts: one or two uses are grade 1,
more are grade 2.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unravel.llm.frames import documents, stored, without_ids
from unravel.llm.words import ALPHANUMERIC, U64, shingle_sets, word_hashes

#: Labelled texts that the model is fitted on; the choice is by hash of the id.
TRAINING_TEXTS = 20_000
#: Words are told apart by so many bits of their hashes.
WORD_BITS = 20
#: From this likelihood ratio (as a signed root) on, a word gets a weight: its use differs between toxic and clean texts beyond chance.
TELLING = 3.0
#: Keeps the weights of rare words small, which leaves clean texts alone.
PENALTY = 10.0
#: Texts that a word must occur in to get a weight.
LEAST_TEXTS = 3
#: From this likelihood ratio (as a signed root) on, a word marks toxic texts.
MARKED = 4.0
SEVERE_USES = 3
TEXTS_AT_ONCE = 500


@dataclass
class OrdinalModel:
    """``weights`` per word slot and ascending ``thresholds`` between grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, scores: np.ndarray) -> np.ndarray:
        """Per text, the chance of a grade above each threshold."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - scores[:, None], -50, 50)))


@dataclass
class Uses:
    """A sparse matrix of texts by words: only the words that a text uses are listed."""

    text: np.ndarray
    word: np.ndarray
    value: np.ndarray
    texts: int
    words: int

    def scores(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.text, self.value * weights[self.word], self.texts)

    def sums(self, per_text: np.ndarray) -> np.ndarray:
        return np.bincount(self.word, self.value * per_text[self.text], self.words)


def fit_ordinal(x: Uses, grades: np.ndarray, levels: int, penalty: float = 1.0, rounds: int = 400) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds of highest penalised likelihood, by accelerated gradient steps.

    ``grades``: 0 to ``levels`` - 1 per text.  Thresholds stay ordered because
    all but the first are kept as logarithms of their distances.
    """
    n = len(grades)
    scale = np.sqrt(np.bincount(x.word, x.value**2, x.words) / n) + 1e-3
    x = replace(x, value=x.value / scale[x.word])
    p = np.zeros(x.words + levels - 1)
    p[x.words] = 1.0
    ahead = p.copy()
    first, second = np.zeros_like(p), np.zeros_like(p)
    for i in range(1, rounds + 1):
        w, cut = ahead[: x.words], ahead[x.words :]
        gaps = np.exp(cut[1:])
        t = cut[0] + np.concatenate([[0.0], np.cumsum(gaps)])
        up = 1 / (1 + np.exp(np.clip(t - x.scores(w)[:, None], -50, 50)))  # P(grade > k)
        bounds = np.hstack([np.ones((n, 1)), up, np.zeros((n, 1))])
        chance = np.maximum(bounds[np.arange(n), grades] - bounds[np.arange(n), grades + 1], 1e-12)
        slope = np.hstack([np.zeros((n, 1)), up * (1 - up), np.zeros((n, 1))])
        high, low = slope[np.arange(n), grades] / chance, slope[np.arange(n), grades + 1] / chance
        to_t = np.zeros(levels - 1)
        np.add.at(to_t, grades[grades > 0] - 1, high[grades > 0])
        np.add.at(to_t, grades[grades < levels - 1], -low[grades < levels - 1])
        gradient = np.concatenate([x.sums(low - high) + penalty * w, [to_t.sum()], gaps * to_t[::-1].cumsum()[::-1][1:]]) / n
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient**2
        step = 0.1 * (1 - i / (rounds + 1))
        ahead = ahead - step * (first / (1 - 0.9**i)) / (np.sqrt(second / (1 - 0.999**i)) + 1e-8)
    cut = ahead[x.words :]
    return ahead[: x.words] / scale, cut[0] + np.concatenate([[0.0], np.cumsum(np.exp(cut[1:]))])


def _slots(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words, at = word_hashes(texts, ALPHANUMERIC)
    return (words >> U64(64 - WORD_BITS)).astype(np.int64), at


def _uses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per (toxic, text) row: the label, the text's least shingle, and its word slots with their counts."""
    for batch in batches:
        for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
            part = batch.slice(start, TEXTS_AT_ONCE)
            slots, at = _slots(part.column(1))
            own = [np.unique(slots[a:b], return_counts=True) for a, b in zip(at, at[1:])]
            least = [int(s[0].astype(np.int64)) if len(s) else 0 for s in shingle_sets(part.column(1))]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(least, pa.int64()), pa.array([o[0].astype(np.int32) for o in own], pa.list_(pa.int32())), pa.array([o[1].astype(np.int32) for o in own], pa.list_(pa.int32()))],
                names=["toxic", "least", "slots", "counts"],
            )


def train(docs: DataFrame, labels: DataFrame, texts: int = TRAINING_TEXTS) -> OrdinalModel:
    """Fit the model on at most ``texts`` labelled documents.

    Copies of one text (which share their least shingle) count once, so that a
    wrong label on a much copied text carries no weight.  Without both toxic
    and clean texts the model finds nothing toxic.
    """
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
    chosen = F.broadcast(known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(texts))
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(chosen, "doc_id").select("toxic", "text")
    every = rows.mapInArrow(_uses, "toxic int, least long, slots array<int>, counts array<int>")
    every = stored(every.withColumn("row", F.monotonically_increasing_id()), "labelled-words")
    single = every.join(F.broadcast(every.groupBy("least").agg(F.min("row").alias("row")).select("row")), "row")
    labelled = single.select("row", "toxic").toArrow().sort_by("row")
    toxic = labelled["toxic"].to_numpy() > 0
    nothing = OrdinalModel(np.zeros(1 << WORD_BITS, np.float32), np.array([50.0, 51.0]))
    if not toxic.any() or toxic.all():
        return nothing

    # Words are counted in tasks, so that only the telling ones and their uses come to the driver.
    used = single.select("row", (F.col("toxic") > 0).alias("toxic"), F.inline(F.arrays_zip(F.col("slots").alias("slot"), F.col("counts").alias("count"))))
    per_word = used.groupBy("slot").agg(F.count_if("toxic").alias("bad"), F.count_if(~F.col("toxic")).alias("clean"))
    per_word = per_word.where(F.col("bad") + F.col("clean") >= LEAST_TEXTS).toArrow().sort_by("slot")
    slots, bad, clean = (per_word[name].to_numpy() for name in ("slot", "bad", "clean"))
    share = toxic.mean()
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = np.nan_to_num(bad * np.log(bad / (clean + bad) / share)) + np.nan_to_num(clean * np.log(clean / (clean + bad) / (1 - share)))
    sure = np.sign(bad * (1 - share) - clean * share) * np.sqrt(2 * np.maximum(gain, 0))
    telling = np.abs(sure) >= TELLING
    features = slots[telling]
    marked = ((sure > MARKED) & (bad > clean))[telling]

    chosen = F.broadcast(docs.sparkSession.createDataFrame(pa.table({"slot": features})))
    found = used.join(chosen, "slot").select("row", "slot", "count").toArrow().sort_by([("row", "ascending"), ("slot", "ascending")])
    text = np.searchsorted(labelled["row"].to_numpy(), found["row"].to_numpy())
    word, counts = np.searchsorted(features, found["slot"].to_numpy()), found["count"].to_numpy()
    x = Uses(text, word, np.log2(1 + counts), len(toxic), len(features))
    uses = np.bincount(text, counts * marked[word], len(toxic))
    grades = np.where(toxic, np.where(uses >= SEVERE_USES, 2, 1), 0)
    w, thresholds = fit_ordinal(x, grades, 3, PENALTY)
    weights = np.zeros(1 << WORD_BITS, np.float32)
    weights[features] = w
    return OrdinalModel(weights, thresholds)


def graded(docs: DataFrame, model: OrdinalModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row: the id, ``severity`` (expected grade, 0 to 2), ``p_toxic`` (chance of a grade above 0) and ``toxic``.

    A null text is graded like one without words.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def grade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(start, TEXTS_AT_ONCE)
                slots, at = _slots(part.column(1))
                where = np.flatnonzero(own.weights[slots])
                text = np.searchsorted(at, where, "right") - 1
                pairs, counts = np.unique(text << WORD_BITS | slots[where], return_counts=True)
                value = own.weights[pairs & ((1 << WORD_BITS) - 1)] * np.log2(1 + counts)
                above = own.above(np.bincount(pairs >> WORD_BITS, value, part.num_rows))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(above.sum(1)), pa.array(above[:, 0]), pa.array(above[:, 0] >= 0.5)], names=["id", "severity", "p_toxic", "toxic"])

    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    return rows.mapInArrow(grade, "id long, severity double, p_toxic double, toxic boolean").withColumnRenamed("id", id_column)


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those that the model, fitted on their labelled part, finds toxic."""
    marked = graded(docs, train(docs, labels)).where("toxic")
    return without_ids(docs, marked.select("doc_id"))


def labels_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``labels`` table of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Severity of every document, by a model fitted on the labelled ones."""
    docs = documents(spark, data_dir)
    return graded(docs, train(docs, labels_table(spark, data_dir)))
