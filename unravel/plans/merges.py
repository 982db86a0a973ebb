"""Statement tables that hold only the latest accepted version of each loan order.

The tables are divided into buckets by order number.  A merge reads and rewrites
only the buckets in which its lines change something, each time into a folder of
its own; a small list then names the folder that holds each bucket.  The list is
written last, by one task, so readers see all of a merge or nothing of it, and a
merge that was interrupted is simply run again.

The merged lines themselves are kept too, without their payload.  A line that was
merged before is known by its id, so repeating a batch, or part of one, changes
nothing and writes nothing.
"""

from __future__ import annotations

import os
from functools import reduce
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from unravel.plans import statements as S
from unravel.plans.statement_spec import TABLE_NAMES
from unravel.session import work_dir
from unravel.sinks.landing import exists
from unravel.sources.envelope import split_envelope
from unravel.sources.tables import read_table, spread

EXPORTS = "loan_exports"
#: Choose it so that a bucket of the largest table takes a few hundred MB; it is fixed by a folder's first merge.
BUCKETS = 16
LINES = "lines"
_LINE = ["order_no", "line_id", "received_at", "customerid", "created_time", "loan_status", "card_count"]
_PLACES = "bucket int, folder string"


def _places(spark: SparkSession, path: str) -> dict[int, str]:
    """The folder that holds each bucket, after the last complete merge."""
    listed = os.path.join(path, "_merges")
    if not exists(spark, listed):
        return {}
    merges = spark.read.schema(f"merge int, {_PLACES}").parquet(listed)
    last = merges.agg(F.max("merge")).first()[0]
    return {r.bucket: r.folder for r in merges.where(F.col("merge") == last).collect()}


def _in_places(places: dict[int, str]) -> Column:
    """A filter on the partition columns, so that only the current folders are read."""
    folders: dict[str, list[int]] = {}
    for bucket, folder in places.items():
        folders.setdefault(folder, []).append(bucket)
    return reduce(Column.__or__, ((F.col("folder") == f) & F.col("bucket").isin(b) for f, b in folders.items()), F.lit(False))


def _read(spark: SparkSession, path: str, name: str, places: dict[int, str]) -> DataFrame:
    schema = spark.read.parquet(os.path.join(path, "_columns", name)).schema
    return spark.read.schema(schema.add("folder", "string").add("bucket", "integer")).parquet(os.path.join(path, name)).where(_in_places(places))


def merged_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """A merged statement table, or ``current``: each order's current line with its number of ``versions``."""
    if name == "current":
        return _current(_read(spark, path, LINES, _places(spark, path))).drop("bucket")
    return _read(spark, path, name, _places(spark, path)).drop("folder", "bucket")


def _current(lines: DataFrame) -> DataFrame:
    """Per order number, the line received last (ties: larger ``line_id``)."""
    best = F.max_by(F.struct(*_LINE[1:]), F.struct("received_at", "line_id"))
    return lines.groupBy("bucket", "order_no").agg(best.alias("r"), F.count("*").cast("int").alias("versions")).select("bucket", "order_no", "r.*", "versions")


def merge_latest_orders(lines: DataFrame, path: str, buckets: int = BUCKETS) -> int:
    """Merge a batch of export lines so that the tables hold only each order's latest accepted version.

    Batches may come in any order and may repeat each other.  Rejected lines
    never replace a version.  ``lines`` needs ``line_id``, unique over all
    batches, ``received_at`` and ``line``.  Returns the number of buckets that
    were rewritten.
    """
    spark = lines.sparkSession
    folder = f"m{uuid4().hex[:12]}"
    places = _places(spark, path)
    bucket = F.pmod(F.xxhash64("order_no"), F.lit(len(places) or buckets)).cast("int").alias("bucket")
    if places:
        # Known lines are left out before their payload is parsed, which is the costly part.
        known = _read(spark, path, LINES, places).select("order_no", "line_id")
        _, (order_no, *_) = split_envelope(F.col("line"))
        lines = lines.withColumn("order_no", order_no).join(known, ["order_no", "line_id"], "left_anti").select(*lines.columns)
    nested_path = os.path.join(path, "_orders", folder)
    S.nest_orders(lines).drop("data", "line").write.parquet(nested_path)
    nested = spark.read.parquet(nested_path).where("reject is null")

    new = nested.select(bucket, F.size("cards").alias("card_count"), *_LINE[:-1])
    touched = [r.bucket for r in new.select("bucket").distinct().collect()]
    if places and not touched:
        return 0
    old_places = {b: f for b, f in places.items() if b in touched}

    def write(name: str, fresh: DataFrame, keep: DataFrame | None = None) -> None:
        """Write the touched buckets of a table: what stays of the old rows, and the fresh ones."""
        if not places:
            fresh.drop("bucket").limit(0).write.mode("append").parquet(os.path.join(path, "_columns", name))
        elif old_places:
            old = _read(spark, path, name, old_places).drop("folder")
            fresh = fresh.unionByName(old if keep is None else old.join(keep, ["order_no", "line_id"], "left_semi"))
        # Rebalancing gives each bucket files of a good size, several of them for a large one.
        fresh.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(os.path.join(path, name, f"folder={folder}"))

    write(LINES, new.select("bucket", *_LINE))
    # Written once, since each of the five tables is joined to it.
    current_path = os.path.join(path, "_current", folder)
    _current(_read(spark, path, LINES, dict.fromkeys(touched, folder))).select("order_no", "line_id").write.parquet(current_path)
    current = spark.read.parquet(current_path)
    winners = nested.join(current, ["order_no", "line_id"], "left_semi").select(nested.columns)
    for name, table in S.statement_tables(winners).items():
        write(name, table.withColumn("bucket", bucket), current)

    after = dict.fromkeys(range(len(places) or buckets), folder) | places | dict.fromkeys(touched, folder)
    number = 0 if not places else spark.read.schema("merge int").parquet(os.path.join(path, "_merges")).agg(F.max("merge")).first()[0] + 1
    listed = spark.createDataFrame([(number, b, f) for b, f in after.items()], f"merge int, {_PLACES}")
    listed.coalesce(1).write.mode("append").parquet(os.path.join(path, "_merges"))
    return len(touched)


def merged_items(spark: SparkSession, path: str) -> DataFrame:
    """One row per row of the five merged tables: its place, card, own id and amount, to compare or audit them in one pass."""
    children = {
        "cards": (None, None, "balance"),
        "bills": (None, "bill_id", "new_balance"),
        "installments": ("installment_pos", "shoppingsheet_id", "amount_money"),
        "shopping_sheets": ("shopping_pos", "shopping_id", "shopping_amount_money"),
        "deposits": ("deposit_pos", None, "deposit_balance"),
    }
    parts = []
    for name in TABLE_NAMES:
        table = merged_table(spark, path, name)
        child, item, amount = children[name]
        own = lambda column, kind: (F.col(column) if column in table.columns else F.lit(None)).cast(kind)
        parts.append(
            table.select(
                F.lit(name).alias("table_name"), "order_no", "line_id", "card_pos", own("bill_pos", "int").alias("bill_pos"), own(child, "int").alias("child_pos"),
                "cardId", own(item, "string").alias("item_id"), F.col(amount).alias("amount"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def upsert_latest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge ``loan_exports`` into order-level tables; returns each order number's current version."""
    out = work_dir(spark, "latest-orders")
    merge_latest_orders(spread(read_table(spark, data_dir, EXPORTS)), out)
    return merged_table(spark, out, "current").select("order_no", "line_id", "customerid", "created_time", "loan_status", "versions", "card_count")
