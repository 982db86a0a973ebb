"""What changes from one export of an order to the next, and what is missing in a card's history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from unravel.operators.sequence import sequence_within_key
from unravel.plans import statements as S
from unravel.plans.analytics import arrival_bucket, first_copies
from unravel.plans.exports import orders

#: Columns that place a card row rather than describe the card.
_PLACE = ("line_id", "card_pos", "order_no", "created_time", "cardId")


def version_changes(nested: DataFrame) -> DataFrame:
    """Cards that were added, removed or changed between successive accepted versions of an order.

    Versions are an order's accepted lines by arrival, byte-equal copies counted
    once.  Cards are matched by their exact id; if a version repeats an id, its
    first card counts.  NULL equals NULL.  ``changed_columns`` lists the columns
    that differ.  Each version meets only the one before it, in a join on order,
    version and card, so an order with many versions is spread over tasks.
    """
    first = first_copies(nested)
    versions = sequence_within_key(first.select("order_no", "line_id", "received_at"), ["order_no"], ["received_at", "line_id"], "line_id", arrival_bucket())
    cards = S.cards(first).where("cardId is not null")
    columns = sorted(c for c in cards.columns if c not in _PLACE)
    per_line = cards.groupBy("line_id", "cardId").agg(F.min_by(F.struct(*columns), "card_pos").alias("card"))
    placed = per_line.join(versions.select("order_no", "line_id", F.col("seq").cast("int").alias("version"), "key_rows"), "line_id")

    key = ["order_no", "version", "cardId"]
    now = placed.where("version > 1").select(*key, F.col("card").alias("now"))
    before = placed.where("version < key_rows").select("order_no", (F.col("version") + 1).alias("version"), "cardId", F.col("card").alias("before"))
    both = now.join(before, key, "full")
    differing = F.concat_ws(",", *(F.when(~F.col("now")[c].eqNullSafe(F.col("before")[c]), F.lit(c)) for c in columns))
    change = F.when(F.col("before").isNull(), "added").when(F.col("now").isNull(), "removed").when(differing != "", "changed")
    judged = both.select(*key, change.alias("change"), F.when(change == "changed", differing).alias("changed_columns"))
    return judged.where("change is not null")


def missing_months(bills: DataFrame) -> DataFrame:
    """Runs of months without a statement between each card's first and last one.

    Only months written ``YYYY-MM`` count.  Each card's distinct months are
    compared with the one before, at most 12 for each calendar year however often
    they were exported, so no month is listed that isn't there.
    """
    month = F.col("bill_month")
    dated = bills.where(F.col("cardId").isNotNull() & month.rlike(r"\A[0-9]{4}-(0[1-9]|1[0-2])\z"))
    number = F.substring(month, 1, 4).cast("int") * 12 + F.substring(month, 6, 2).cast("int") - 1
    months = dated.select("cardId", number.alias("month")).distinct()
    gaps = months.withColumn("last", F.lag("month").over(Window.partitionBy("cardId").orderBy("month"))).where("month > last + 1")
    text = lambda m: F.format_string("%04d-%02d", F.floor(m / 12), m % 12 + 1)
    return gaps.select("cardId", text(F.col("last") + 1).alias("gap_from"), text(F.col("month") - 1).alias("gap_to"), (F.col("month") - F.col("last") - 1).alias("months"))


def order_version_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return version_changes(orders(spark, data_dir))


def missing_statement_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return missing_months(S.bills(orders(spark, data_dir)))
