"""Small DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from unravel.session import work_dir

#: Longs of a frame that is still broadcast: about 64 MB once hashed.
BROADCAST_LONGS = 2_000_000
#: A key is hot if it has more than one in this many of all rows; so there are fewer hot keys than this.
HOT_KEYS = 10_000
#: A table of keys has this many bits for each, up to 2**MOST_TABLE_BITS bits (32 MB) in all.
BITS_PER_KEY = 16
MOST_TABLE_BITS = 28
#: Bits in one bitmap of Spark's bitmap functions, as a power of two.
_BITMAP_BITS = 15


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared checkpoint directory and read it back.

    This cuts the lineage: a lost executor costs a re-read, not a recomputation.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def narrow(df: DataFrame) -> DataFrame:
    """Mark a frame of longs and arrays for broadcast if all its values together are counted to be few.

    Beyond ``BROADCAST_LONGS`` the frame is returned as it is, and Spark joins
    it by a shuffle with the same result.
    """
    longs = F.lit(len(df.columns))
    for field in df.schema:
        if isinstance(field.dataType, ArrayType):
            # An array of structs holds one value for each of their fields.
            width = len(field.dataType.elementType) if isinstance(field.dataType.elementType, StructType) else 1
            longs = longs + width * F.greatest(F.size(field.name), F.lit(0))
    total = df.agg(F.sum(longs)).first()[0] or 0
    return F.broadcast(df) if total <= BROADCAST_LONGS else df


def joined_evenly(rows: DataFrame, keyed: DataFrame, keys: list[str], count: str) -> DataFrame:
    """Inner join of ``rows`` with a frame that says, in the column ``count``, how many of them have each key.

    Hot keys are fewer than ``HOT_KEYS`` by arithmetic, so their side is broadcast
    and their rows stay where they are.  All others are joined by a shuffle, in
    which no key has many rows.  ``rows`` is read twice and should be stored.
    """
    hot = F.col(count) * HOT_KEYS > rows.count()
    often = F.broadcast(keyed.where(hot).drop(count))
    others = rows.join(F.broadcast(often.select(keys)), keys, "left_anti")
    return rows.join(often, keys).unionByName(others.join(keyed.where(~hot).drop(count), keys))


def key_table(keys: DataFrame) -> np.ndarray:
    """A bit table of hashes, small enough for every task, that finds rows which may have one of them.

    ``keys`` has one column of longs with evenly spread low bits, and should be
    stored.  ``may_hold`` is true for all of them and for few others; the more
    keys there are beyond the table's greatest size, the more others.
    """
    bits = min(max((BITS_PER_KEY * keys.count() - 1).bit_length(), _BITMAP_BITS), MOST_TABLE_BITS)
    slot = F.col(keys.columns[0]).bitwiseAND(F.lit((1 << bits) - 1)) + 1
    slots = keys.select(F.bitmap_bucket_number(slot).alias("part"), F.bitmap_bit_position(slot).alias("bit"))
    # Dealt out first, so that no task has a bitmap of every part.
    parts = slots.repartition("part").groupBy("part").agg(F.bitmap_construct_agg("bit").alias("bitmap")).toArrow()
    table = np.zeros((1 << bits - _BITMAP_BITS, 1 << _BITMAP_BITS - 3), np.uint8)
    for part, bitmap in zip(parts["part"].to_pylist(), parts["bitmap"]):
        table[part - 1] = np.frombuffer(bitmap.as_buffer(), np.uint8)
    return table.reshape(-1)


def may_hold(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which of these hashes may be in a ``key_table``."""
    slot = keys.view(np.int64) & (8 * len(table) - 1)
    return (table[slot >> 3] >> (slot & 7).astype(np.uint8) & 1).astype(bool)


def unused(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it (ignoring case)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def without_ids(docs: DataFrame, ids: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """``docs`` without the rows whose id is in the one column of ``ids``; rows without an id stay."""
    gone = unused(docs, "gone")
    listed = stored(ids.toDF(gone).where(F.col(gone).isNotNull()).distinct(), "removed-ids")
    return docs.join(narrow(listed), docs[id_column].cast("long") == F.col(gone), "left_anti")


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
