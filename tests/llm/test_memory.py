"""What one Python worker and the driver hold of a corpus, on made-up texts."""

import tracemalloc

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from unravel.llm import toxicity
from unravel.llm.words import BETWEEN_SPACES, word_hashes


def test_stages_hand_over_few_long_texts_at_a_time(spark):
    docs = spark.range(0, 40, 1, 1).select(F.repeat(F.lit("x"), 1 << 20).alias("text"))

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"size": [batch.nbytes]})

    for _, stage in corpus_pipeline.STAGES:
        assert stage.__wrapped__
    stage = corpus_pipeline.in_small_batches(lambda spark, docs, data_dir: docs.mapInArrow(sizes, "size long"))
    try:
        found = [r.size for r in stage(spark, docs, "").collect()]
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    assert sum(found) >= 40 << 20 and max(found) <= 2 * corpus_pipeline.BATCH_BYTES


def test_hashing_words_takes_little_memory():
    text = pa.array(["some words " * 100_000])
    tracemalloc.start()
    words, _ = word_hashes(text, BETWEEN_SPACES)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(words) == 200_000 and len(np.unique(words)) == 2
    assert peak < 24 << 20


def test_only_telling_words_reach_the_driver(spark, monkeypatch):
    """It gets one count for each word, not the words of each text."""
    plain = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(400)), lambda i: F.concat(F.lit("w"), F.pmod(F.xxhash64("doc_id", i), F.lit(5_000)).cast("string"))), " ")
    docs = spark.range(0, 400, 1, 4).toDF("doc_id").withColumn("text", F.concat(plain, F.when(F.col("doc_id") % 4 == 0, " vile vile vile").otherwise(" kind")))
    labels = docs.select("doc_id", (F.col("doc_id") % 4 == 0).alias("toxic"))
    sent = []
    to_arrow = type(docs).toArrow
    monkeypatch.setattr(type(docs), "toArrow", lambda self: sent.append(table := to_arrow(self)) or table)
    found = toxicity.graded(docs, toxicity.train(docs, labels)).collect()
    assert all(r.toxic == (r.doc_id % 4 == 0) for r in found)
    assert sum(t.nbytes for t in sent) < 400_000
