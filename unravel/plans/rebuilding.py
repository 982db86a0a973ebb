"""Nested card JSON rebuilt from the flat statement tables, to send corrected or filtered data back in the source's format."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unravel.plans import statements as S
from unravel.plans.exports import orders
from unravel.plans.loads import write_tables
from unravel.plans.statement_spec import BILL, CARD, DEPOSIT, INSTALLMENT, SHOPPING_SHEET
from unravel.session import work_dir
from unravel.spec import Level


def _lists(rows: DataFrame, level: Level, parent: list[str], name: str) -> DataFrame:
    """One row per parent with the array ``name`` of its elements in their order, under the source's keys."""
    children = [F.coalesce(key, F.array()).alias(key) for key, _ in level.children]
    item = F.struct(*(F.col(f.column).alias(f.key) for f in level.fields), *children)
    placed = F.array_sort(F.collect_list(F.struct(F.col(level.pos).alias("pos"), item.alias("item"))))
    return rows.groupBy(*parent).agg(F.transform(placed, lambda e: e["item"]).alias(name))


def order_documents(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per export line with cards: ``line_id``, ``order_no``, ``created_time`` and ``data``, its cards as JSON text.

    Flattening the result gives the same five tables again.  NULLs have no key,
    missing elements give empty arrays, and placeholder deposits are left out.
    """
    card, bill = ["line_id", "card_pos"], ["line_id", "card_pos", "bill_pos"]
    bills = tables["bills"].join(_lists(tables["installments"], INSTALLMENT, bill, "installments"), bill, "left")
    bills = bills.join(_lists(tables["shopping_sheets"], SHOPPING_SHEET, bill, "shopping_sheets"), bill, "left")
    deposits = tables["deposits"].where("deposit_pos is not null")
    cards = tables["cards"].join(_lists(bills, BILL, card, "bills"), card, "left").join(_lists(deposits, DEPOSIT, card, "deposits"), card, "left")
    lines = _lists(cards, CARD, ["line_id", "order_no", "created_time"], "cards")
    return lines.select("line_id", "order_no", "created_time", F.to_json("cards").alias("data"))


def rebuild_order_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the five statement tables and rebuild every order's document from them alone."""
    written = write_tables(S.statement_tables(orders(spark, data_dir)), work_dir(spark, "statements"))
    return order_documents({name: spark.read.parquet(path) for name, path in written.items()})
