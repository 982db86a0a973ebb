"""Bounded-memory summaries: frequent items, distinct counts, quantiles."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Reserved item name carrying each partition's row count.
_TOTAL = "\u0000rows"


def _misra_gries(capacity: int):
    """Per-partition Misra-Gries counters over Arrow batches.

    Each batch is counted exactly with pandas, merged into the counters and,
    when more than ``capacity`` items are held, every counter is lowered by
    the (capacity+1)-th largest value.  An item's counter undercounts it by
    at most n / (capacity + 1), where n is the partition's row count.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = pd.Series(dtype="int64")
        rows = 0
        for batch in batches:
            items = batch["item"]
            rows += len(items)
            counts = counts.add(items.value_counts(dropna=True), fill_value=0).astype("int64")
            if len(counts) > capacity:
                cut = counts.nlargest(capacity + 1).iloc[-1]
                counts = counts[counts > cut] - cut
        out = pd.DataFrame({"item": counts.index.astype(str), "count": counts.values.astype("int64")})
        total = pd.DataFrame({"item": [_TOTAL], "count": [rows]})
        yield pd.concat([out, total], ignore_index=True)

    return run


def frequent_items(df: DataFrame, column: str, share: float, error: float) -> DataFrame:
    """Items holding at least ``share`` of the rows, with estimated counts.

    One pass over the data keeps at most ``1 / error`` counters per task
    (Misra-Gries), so memory does not grow with the data.  Estimates lie in
    ``[c - error * N, c]`` for true count ``c`` of ``N`` rows.  Every item
    with ``c >= share * N`` is reported; items are reported when their
    estimate reaches ``share * N - error * N``.  NULL items are counted in
    ``N`` but never reported.
    """
    capacity = int(1.0 / error) + 1
    summaries = df.select(F.col(column).cast("string").alias("item")).mapInPandas(
        _misra_gries(capacity), schema="item string, count long"
    )
    merged = summaries.groupBy("item").agg(F.sum("count").alias("count"))
    # The one-row total joins every candidate on a constant key.
    total = merged.filter(F.col("item") == _TOTAL).select(F.lit(1).alias("_k"), F.col("count").alias("_n"))
    found = merged.filter(F.col("item") != _TOTAL).withColumn("_k", F.lit(1)).join(F.broadcast(total), "_k")
    return found.filter(F.col("count") >= (F.lit(share) - F.lit(error)) * F.col("_n")).select(
        F.col("item").alias(column), F.col("count").alias("estimate")
    )
