"""Ordered positions within a key that stay balanced when one key is hot.

A plain ``Window.partitionBy(key).orderBy(...)`` puts every row of a key
into one task.  When one card or customer carries a large share of all
rows, that task holds it alone.  Here rows are first numbered within
``(key, bucket)``, where the bucket is a coarse, order-preserving slice of
the sort key (for example the minute of arrival), and a second window runs
over one summary row per bucket to turn local numbers into global ones.
Only the summaries of a hot key meet in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sequence_within_key(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    value: str,
    bucket: Column,
) -> DataFrame:
    """Add ``seq`` (1-based position within ``key`` by ``order``), ``prev_value``
    (the ``value`` of the previous row of the key, NULL for the first), ``has_prev``
    and ``key_rows`` (rows of the key).

    ``order`` must be unique within a key, and ``bucket`` must not decrease
    along ``order``.
    """
    key = list(key)
    order = list(order)
    b = df.withColumn("_bucket", bucket)
    local_w = Window.partitionBy(*key, "_bucket").orderBy(*order)
    local = b.withColumn("_rn", F.row_number().over(local_w)).withColumn("_lprev", F.lag(value).over(local_w))
    summary = b.groupBy(*key, "_bucket").agg(
        F.count(F.lit(1)).alias("_n"),
        F.max_by(F.col(value), F.struct(*order)).alias("_last"),
    )
    key_w = Window.partitionBy(*key).orderBy("_bucket")
    summary = summary.select(
        *key,
        "_bucket",
        F.coalesce(F.sum("_n").over(key_w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
        F.lag("_last").over(key_w).alias("_bprev"),
        F.lag(F.lit(True)).over(key_w).isNotNull().alias("_bhas"),
        F.sum("_n").over(Window.partitionBy(*key)).alias("key_rows"),
    )
    joined = local.join(summary, on=key + ["_bucket"])
    first_in_bucket = F.col("_rn") == 1
    return joined.select(
        *df.columns,
        (F.col("_offset") + F.col("_rn")).alias("seq"),
        F.when(first_in_bucket, F.col("_bprev")).otherwise(F.col("_lprev")).alias("prev_value"),
        (~first_in_bucket | F.col("_bhas")).alias("has_prev"),
        "key_rows",
    )


def runs_of_equal_values(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    value: str,
    time: str,
    bucket: Column,
) -> DataFrame:
    """Collapse consecutive rows of a key with equal ``value`` (NULL equals NULL) into runs.

    One row per run: ``key``, ``value``, ``valid_from`` (``time`` of its first
    row), ``valid_to`` (``valid_from`` of the next run, NULL for the last) and
    ``rows``.
    """
    key = list(key)
    seq = sequence_within_key(df, key, order, value, bucket)
    starts = seq.filter(~F.col("has_prev") | ~F.col(value).eqNullSafe(F.col("prev_value"))).withColumn("_bucket", bucket)
    # The next start lies in the same bucket, or it is the first one of the next bucket that has any.
    start = F.struct(F.col("seq"), F.col(time).alias("time"))
    local = starts.withColumn("_next", F.lead(start).over(Window.partitionBy(*key, "_bucket").orderBy("seq")))
    heads = starts.groupBy(*key, "_bucket").agg(F.min(start).alias("_head"))
    heads = heads.select(*key, "_bucket", F.lead("_head").over(Window.partitionBy(*key).orderBy("_bucket")).alias("_after"))
    joined = local.join(heads, key + ["_bucket"]).withColumn("_next", F.coalesce("_next", "_after"))
    return joined.select(
        *key,
        F.col(value),
        F.col(time).alias("valid_from"),
        F.col("_next.time").alias("valid_to"),
        (F.coalesce("_next.seq", F.col("key_rows") + 1) - F.col("seq")).cast("int").alias("rows"),
    )
