"""Typed nested card snapshots: explode bills, transactions and deposits.

Snapshots may be delivered twice as exact copies with the same
``snapshot_id``.  Copies are removed after exploding, on the small output
rows keyed by (snapshot_id, positions), rather than shuffling whole nested
snapshots.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unravel.sources.tables import read_table

SNAPSHOTS = "card_snapshots"

# Bills of the snapshots in DuckDB SQL over the card_snapshots table, to test explode_bills.
EXPLODE_BILLS_SQL = """
SELECT DISTINCT snapshot_id, CAST(pos AS INTEGER) AS pos, b.bill_id, b.bill_month, b.bill_date,
       b.new_balance, b.min_payment, b.new_charges,
       CAST(len(b.installments) AS INTEGER) AS installment_count,
       CAST(len(b.shopping_sheets) AS INTEGER) AS shopping_count
FROM (SELECT snapshot_id, generate_subscripts(bills, 1) - 1 AS pos, unnest(bills) AS b FROM card_snapshots)
WHERE b IS NOT NULL
"""

# Deposits of the snapshots in DuckDB SQL over the card_snapshots table, to test expand_struct.
EXPAND_STRUCT_SQL = """
SELECT DISTINCT snapshot_id, CAST(pos AS INTEGER) AS pos, d.period, d.interest, d.balance,
       d.currency_type, d.deposit_type, d.deposit_date
FROM (SELECT snapshot_id, generate_subscripts(deposits, 1) - 1 AS pos, unnest(deposits) AS d FROM card_snapshots)
WHERE d IS NOT NULL
"""

# Transactions of the snapshots' bills in DuckDB SQL, to test snapshot_transactions.
SNAPSHOT_TRANSACTIONS_SQL = """
WITH bills AS (
  SELECT snapshot_id, card_id, card_type, generate_subscripts(bills, 1) - 1 AS bill_pos, unnest(bills) AS b
  FROM card_snapshots
), tx AS (
  SELECT snapshot_id, card_id, card_type, bill_pos, b.bill_month AS bill_month,
         generate_subscripts(b.shopping_sheets, 1) - 1 AS pos, unnest(b.shopping_sheets) AS s
  FROM bills WHERE b IS NOT NULL
)
SELECT DISTINCT snapshot_id, CAST(bill_pos AS INTEGER) AS bill_pos, CAST(pos AS INTEGER) AS pos, card_id, card_type,
       bill_month, s.id, s.amount_money, s.category, s.currency_type, s.trans_date
FROM tx WHERE s IS NOT NULL
"""


def snapshot_bills(snapshots: DataFrame) -> DataFrame:
    """One row per non-null bill element, parent columns dropped, with the sizes of its arrays."""
    rows = snapshots.select("snapshot_id", F.posexplode("bills").alias("pos", "b")).filter(F.col("b").isNotNull())
    out = rows.select(
        "snapshot_id",
        "pos",
        *[F.col(f"b.{c}").alias(c) for c in ("bill_id", "bill_month", "bill_date", "new_balance", "min_payment", "new_charges")],
        F.when(F.col("b.installments").isNotNull(), F.size("b.installments")).cast("int").alias("installment_count"),
        F.when(F.col("b.shopping_sheets").isNotNull(), F.size("b.shopping_sheets")).cast("int").alias("shopping_count"),
    )
    return out.dropDuplicates(["snapshot_id", "pos"])


def snapshot_deposits(snapshots: DataFrame) -> DataFrame:
    """One row per non-null deposit element with the struct's fields as columns."""
    rows = snapshots.select("snapshot_id", F.posexplode("deposits").alias("pos", "d")).filter(F.col("d").isNotNull())
    return rows.select("snapshot_id", "pos", "d.*").dropDuplicates(["snapshot_id", "pos"])


def snapshot_transactions(snapshots: DataFrame) -> DataFrame:
    """Two-level unnest: one row per transaction of each bill, with its card and bill."""
    bills = snapshots.select("snapshot_id", "card_id", "card_type", F.posexplode("bills").alias("bill_pos", "b")).filter(F.col("b").isNotNull())
    tx = bills.select("snapshot_id", "card_id", "card_type", "bill_pos", F.col("b.bill_month").alias("bill_month"), F.posexplode("b.shopping_sheets").alias("pos", "s"))
    tx = tx.filter(F.col("s").isNotNull())
    out = tx.select(
        "snapshot_id", "bill_pos", "pos", "card_id", "card_type", "bill_month",
        *[F.col(f"s.{c}").alias(c) for c in ("id", "amount_money", "category", "currency_type", "trans_date")],
    )
    return out.dropDuplicates(["snapshot_id", "bill_pos", "pos"])


def explode_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshot_bills(read_table(spark, data_dir, SNAPSHOTS))


def expand_struct(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshot_deposits(read_table(spark, data_dir, SNAPSHOTS))


def snapshot_transactions_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshot_transactions(read_table(spark, data_dir, SNAPSHOTS))
