"""Landing derived tables once in the shared checkpoint folder.

Parsing statement JSON is the expensive step of every export job.  A
landed table is written once as Parquet under ``spark.checkpoint.dir`` and
read back by every later job: the write cuts the lineage (a lost executor
never forces a re-parse), and reads get Parquet's column pruning, nested
field pruning and filter pushdown.  A landing is keyed by its input's
path, size and modification time, so changed input lands again.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from unravel.session import checkpoint_root


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def fingerprint(spark: SparkSession, path: str) -> str:
    """Size and modification time of a file or folder, as text."""
    fs, p = _fs(spark, path)
    status = fs.getFileStatus(p)
    size = fs.getContentSummary(p).getLength()
    return f"{path}|{size}|{status.getModificationTime()}"


def land(spark: SparkSession, name: str, source: str, build: Callable[[], DataFrame]) -> DataFrame:
    """Write ``build()`` once under the checkpoint folder and return it read back.

    ``source`` is the input path whose fingerprint keys the landing.  The
    table is written to a fresh folder and renamed into place, so a reader
    never sees a half-written landing; when another job landed it first,
    its copy is used.
    """
    key = hashlib.sha1(fingerprint(spark, source).encode()).hexdigest()[:16]
    target = os.path.join(checkpoint_root(spark), f"{name}-{key}")
    if not exists(spark, os.path.join(target, "_SUCCESS")):
        staging = f"{target}.{uuid.uuid4().hex[:8]}.tmp"
        build().write.mode("errorifexists").parquet(staging)
        fs, src = _fs(spark, staging)
        _, dst = _fs(spark, target)
        if not fs.rename(src, dst):
            fs.delete(src, True)
    return spark.read.parquet(target)
