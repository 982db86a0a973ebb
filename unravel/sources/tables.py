"""Table and text-file readers."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: An input of fewer splits is dealt over the cores.
FEW_SPLITS = 32


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def spread(df: DataFrame) -> DataFrame:
    """Deal a small input over the cores before its JSON is parsed.

    Row groups can't be split, so a file would be parsed by as many tasks as it
    has row groups, often one, even if Spark plans more splits than cores: the
    others are empty.  So the rows of every input of fewer than ``FEW_SPLITS``
    splits (a few GB) are dealt round-robin; a larger one is never shuffled.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    splits = df.rdd.getNumPartitions()
    return df.repartition(max(cores, splits)) if splits < FEW_SPLITS else df


def read_lines(spark: SparkSession, path: str, source_column: str | None = None) -> DataFrame:
    """Read a folder of UTF-8 text files as one row per line, whatever the files' number and sizes.

    Returns ``line_id``, unique across the input but not consecutive, so no
    global sort is needed; ``source_file``; and ``line``.  ``source_file`` is the
    file's path, or, when the files lie in subfolders ``<source_column>=<value>``,
    that value as text.  Lines end at LF, CR or CR LF; blank lines are lines too.
    """
    if source_column:
        files = spark.read.schema(f"value string, `{source_column}` string").text(path)
        source = F.col(source_column)
    else:
        files = spark.read.text(path)
        source = F.col("_metadata.file_path")
    return spread(files.select(F.monotonically_increasing_id().alias("line_id"), source.alias("source_file"), F.col("value").alias("line")))
