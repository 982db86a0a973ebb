"""Lines that many documents share, found by counting and dropped from the texts.

A line's key is the line without ASCII white space at its ends and with A-Z in
lower case.  Every long enough line becomes one row with the hash of its key and
its position; keys are counted over distinct documents, and the lines of a key
that reaches the threshold go from every document but the one with the largest id.

Common keys (licence notes, menus) may stand in a third of all documents, so they
are joined back to the lines with ``joined_evenly``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from unravel.llm.frames import documents, joined_evenly, stored, unused

MIN_CHARS = 40
MIN_DOCUMENTS = 5
_SPACE = " \t\n\x0b\x0c\r"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_key(line: Column) -> Column:
    """A line without ASCII white space at its ends, A-Z in lower case."""
    return F.translate(F.trim(line, F.lit(_SPACE)), _UPPER, _LOWER)


def long_lines(texts: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """One row per line whose key has ``min_chars`` code points: id, source, position and two hashes of the key.

    ``texts`` has the columns id, source and text; the two hashes have different seeds, so together they are 128 bits.
    """
    lines = texts.select("id", "source", F.posexplode(F.split("text", "\n")).alias("position", "line"))
    keyed = lines.select("id", "source", "position", line_key(F.col("line")).alias("key")).where(F.length("key") >= min_chars)
    return keyed.select("id", "source", "position", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"))


def dropped_positions(texts: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """(source, gone): the positions of the lines that each text loses."""
    lines = stored(long_lines(texts, min_chars), "long-lines")
    per_document = lines.groupBy("h1", "h2", "id").agg(F.count("*").alias("rows"))
    keys = per_document.groupBy("h1", "h2").agg(F.count("*").alias("documents"), F.max("id").alias("keeper"), F.sum("rows").alias("rows"))
    common = stored(keys.where(F.col("documents") >= min_documents), "common-lines")
    found = joined_evenly(lines, common, ["h1", "h2"], "rows")
    return found.where(~F.col("id").eqNullSafe(F.col("keeper"))).groupBy("source").agg(F.collect_set("position").alias("gone"))


def _split_texts(docs: DataFrame, id_column: str, text_column: str, min_chars: int, min_documents: int) -> tuple[DataFrame, Column, Column, Column]:
    """``docs`` with the positions that each text loses, and columns for its lines before, lines lost and text left."""
    source, gone = unused(docs, "source"), unused(docs, "gone")
    doc_id, text = F.col(id_column).cast("long"), F.col(text_column).cast("string")
    texts = docs.select(doc_id.alias("id"), F.xxhash64(doc_id, text).alias("source"), text.alias("text"))
    drops = dropped_positions(texts, min_chars, min_documents).toDF(source, gone)
    joined = docs.withColumn(source, F.xxhash64(doc_id, text)).join(drops, source, "left")
    n_lines = F.size(F.split(F.coalesce(text, F.lit("")), "\n"))
    # The text is split once and bound to a lambda variable, so taking a line from it costs no further split.
    parts = F.struct(F.split(text, "\n").alias("lines"), F.array_except(F.sequence(F.lit(0), n_lines - 1), F.col(gone)).alias("kept"))
    rest = F.transform(F.array(parts), lambda p: F.array_join(F.transform(p["kept"], lambda at: F.get(p["lines"], at)), "\n"))[0]
    return joined, n_lines, F.coalesce(F.size(gone), F.lit(0)), F.when(F.col(gone).isNull(), text).otherwise(rest)


def without_common_lines(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS,
) -> DataFrame:
    """``docs`` without the long lines that ``min_documents`` documents share; the largest id keeps its copies.

    Every row and column stays.  A null text stays null; a text that loses all
    its lines becomes empty.  Rows that repeat an id count as one document, and
    all rows with the largest id keep the line.  Rows without an id count as one
    document below all others.  An empty table stays empty.
    """
    joined, _, _, rest = _split_texts(docs, id_column, text_column, min_chars, min_documents)
    return joined.withColumn(text_column, rest).select(docs.columns)


def document_common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its lines, how many of them are dropped as common, and a digest of the text that stays."""
    joined, n_lines, n_dropped, rest = _split_texts(documents(spark, data_dir).select("doc_id", "text"), "doc_id", "text", MIN_CHARS, MIN_DOCUMENTS)
    return joined.select(
        "doc_id", n_lines.cast("long").alias("n_lines"), n_dropped.cast("long").alias("n_dropped"),
        F.sha2(F.coalesce(rest, F.lit("")).cast("binary"), 256).alias("kept_sha256"),
    )
