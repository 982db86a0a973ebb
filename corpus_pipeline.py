"""From raw documents to token ids, in five stages.

Toxic documents go; one document of each group of near-duplicates stays; long
passages keep one copy in the corpus; documents that hold benchmark text go;
the rest is encoded.  Every stage works on all that the one before it kept.
Between stages the documents are written as Parquet in the shared checkpoint
folder, so a lost executor never costs more than the current stage.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unravel.llm import decontaminate, passages, pieces, set_join, toxicity
from unravel.llm.frames import documents, stored

#: Bytes of texts that a Python worker gets at a time.  Spark counts 10,000 rows by default,
#: which takes executors the more memory the longer the texts are.
BATCH_BYTES = 4 << 20

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def in_small_batches(stage: Stage) -> Stage:
    """Let Spark hand texts to Python workers in batches of ``BATCH_BYTES``, also when the stage's result is written later."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
        return stage(spark, docs, data_dir)

    return run_stage


@in_small_batches
def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity grades, learned from the ``labels`` table, don't reject."""
    return toxicity.without_toxic(docs, toxicity.labels_table(spark, data_dir))


@in_small_batches
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of similar ones."""
    return set_join.one_of_each_group(docs)


@in_small_batches
def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with later copies of long passages cut from their texts."""
    return passages.without_repeats(docs).withColumn("n_chars", F.length("text").cast("long"))


@in_small_batches
def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without text of the ``benchmark`` table."""
    return decontaminate.without_benchmark(docs, spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet"))


@in_small_batches
def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document's id, language, source and token ids, and whether the ids give back its text."""
    texts = docs.select("doc_id", "lang", "source", F.sha2(F.coalesce("text", F.lit("")), 256).alias("sha256"), "text")
    both = pieces.encoded(texts, pieces.piece_model(), decoded_column="decoded")
    return both.select("doc_id", "lang", "source", F.size("ids").alias("n_tokens"), "ids", (F.sha2("decoded", 256) == F.col("sha256")).alias("reversible"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("token_ids", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"stage-{name}")
    return docs
