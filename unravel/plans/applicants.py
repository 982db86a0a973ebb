"""What a loan decision needs to know about an applicant: earlier orders and running installment debt."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from unravel.operators.sequence import sequence_within_key
from unravel.plans import statements as S
from unravel.plans.analytics import arrival_bucket, unique_card_transactions
from unravel.plans.exports import orders

#: Microseconds of a day.
_DAY = 86_400_000_000
#: Days for which an earlier order counts as recent.
RECENT_DAYS = 30


def history_at_arrival(nested: DataFrame, recent_days: int = RECENT_DAYS) -> DataFrame:
    """For each order, what its customer's other orders looked like when it first arrived.

    An order arrives with its first accepted line.  Counted are the customer's
    orders that arrived strictly before, those of them that arrived at most
    ``recent_days`` days before, and those whose latest line until then says
    OVERDUE.  Lines that are received later never change a row.

    Arrivals and changes of status are steps in time, and a count is the sum
    of all steps before a moment.  Steps are added up within each day of a
    customer and then over days, so a customer with very many orders is spread
    over tasks.
    """
    lines = S.accepted_orders(nested).select("order_no", "line_id", "received_at", "customerid", (F.upper(F.trim("loan_status")) == "OVERDUE").cast("int").alias("overdue"))
    first = lines.groupBy("order_no").agg(F.min(F.struct("received_at", "line_id", "customerid")).alias("first")).select("order_no", "first.*")
    moment = F.unix_micros("received_at")
    nothing = F.lit(None).cast("string")

    versions = sequence_within_key(lines.drop("customerid"), ["order_no"], ["received_at", "line_id"], "overdue", arrival_bucket())
    change = F.coalesce("overdue", F.lit(0)) - F.coalesce("prev_value", F.lit(0))
    changes = versions.select("order_no", moment.alias("at"), change.alias("overdue")).where("overdue != 0").join(first.select("order_no", "customerid"), "order_no")
    steps = (
        first.select("customerid", moment.alias("at"), F.lit(1).alias("arrived"), F.lit(0).alias("overdue"), F.col("order_no").alias("now"), nothing.alias("recent"))
        .union(first.select("customerid", moment - recent_days * _DAY, F.lit(0), F.lit(0), nothing, "order_no"))
        .union(changes.select("customerid", "at", F.lit(0), "overdue", nothing, nothing))
        .withColumn("day", F.floor(F.col("at") / _DAY))
    )
    totals = {"arrived": F.sum("arrived"), "overdue": F.sum("overdue"), "last": F.max(F.when(F.col("arrived") == 1, F.col("at")))}
    in_day = Window.partitionBy("customerid", "day").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    days_before = Window.partitionBy("customerid").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = steps.groupBy("customerid", "day").agg(*(v.alias(k) for k, v in totals.items())).select(
        "customerid", "day", F.sum("arrived").over(days_before).alias("arrived_0"), F.sum("overdue").over(days_before).alias("overdue_0"), F.max("last").over(days_before).alias("last_0")
    )
    local = steps.select("customerid", "day", "now", "recent", *(v.over(in_day).alias(k) for k, v in totals.items())).where("now is not null or recent is not null")
    both = lambda name: F.coalesce(name, F.lit(0)) + F.coalesce(f"{name}_0", F.lit(0))
    summed = local.join(days, ["customerid", "day"]).select("now", F.coalesce("now", "recent").alias("order_no"), both("arrived").alias("arrived"), both("overdue").alias("overdue"), F.coalesce("last", "last_0").alias("last"))

    here = F.col("now").isNotNull()
    known = summed.groupBy("order_no").agg(
        F.max(F.when(here, F.col("arrived"))).alias("earlier_orders"), F.max(F.when(~here, F.col("arrived"))).alias("older"),
        F.max(F.when(here, F.col("overdue"))).alias("overdue_orders"), F.timestamp_micros(F.max(F.when(here, F.col("last")))).alias("last_arrival"),
    )
    return first.join(known, "order_no").select(
        "order_no", "line_id", "received_at", "customerid", "earlier_orders", (F.col("earlier_orders") - F.col("older")).alias("recent_orders"), "overdue_orders", "last_arrival"
    )


def plans_with_purchases(nested: DataFrame) -> DataFrame:
    """One row per installment plan of a card, as last billed, with the purchase that it pays off.

    A plan is named by card id and transaction id, however many bills and
    exports list it; its values come from the bill with the latest month, then
    from the line received last.  ``running`` tells whether months are left.
    Plans without a known purchase stay.
    """
    key = ["cardId", "shoppingsheet_id"]
    rows = S.installments(nested, extra=("received_at",)).where("cardId is not null and shoppingsheet_id is not null")
    latest = F.struct("bill_month", "received_at", "line_id", -F.col("card_pos"), -F.col("bill_pos"), -F.col("installment_pos"))
    plans = rows.groupBy(*key).agg(F.max_by(F.struct("bill_month", "amount_money", "current_month", "total_month"), latest).alias("plan")).select(*key, "plan.*")
    purchases = unique_card_transactions(nested).select(
        "cardId", F.col("shopping_id").alias("shoppingsheet_id"), F.lit(True).alias("found"), F.col("shopping_amount_money").alias("purchase_amount"),
        F.col("shopping_trans_date").alias("purchase_date"), F.col("shopping_category").alias("purchase_category"),
    )
    return plans.join(purchases, key, "left").select(
        *plans.columns, (F.col("current_month") < F.col("total_month")).alias("running"), F.coalesce("found", F.lit(False)).alias("purchase_found"),
        "purchase_amount", "purchase_date", "purchase_category",
    )


def applicant_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return history_at_arrival(orders(spark, data_dir))


def installment_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return plans_with_purchases(orders(spark, data_dir))
