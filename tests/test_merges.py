"""Merging re-exported orders: repeated and overlapping batches, and which buckets a merge writes."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from unravel.plans import merges
from unravel.plans import statements as S
from unravel.sources.tables import read_table


def folders(path, name):
    return {f for f in os.listdir(os.path.join(path, name)) if f.startswith("folder=")}


def rows(frame):
    return sorted(map(repr, frame.collect()))


def test_repeated_batches_change_nothing(spark, sf001, scratch):
    lines = read_table(spark, sf001, "loan_exports").where("line_id % 3 = 0")
    path = os.path.join(scratch, "merged")
    assert merges.merge_latest_orders(lines, path, buckets=4) == 4
    before, places = rows(merges.merged_items(spark, path)), folders(path, "cards")
    assert merges.merge_latest_orders(lines.where("line_id % 2 = 0"), path) == 0
    assert (rows(merges.merged_items(spark, path)), folders(path, "cards")) == (before, places)
    accepted = S.nest_orders(lines).where("reject is null").groupBy("order_no").count()
    assert {r.order_no: r.versions for r in merges.merged_table(spark, path, "current").collect()} == {r.order_no: r["count"] for r in accepted.collect()}


def made_up(spark, rows):
    """Export lines with one card and bill each, from (line_id, minute, order, bill ids)."""
    card = lambda bills: '[{"card_id": "c", "bills": [%s]}]' % ", ".join('{"bill_id": "%s"}' % b for b in bills)
    lines = [(i, minute, f"{order}\tx\td\t\tPASS\t{card(bills) if bills is not None else 'broken'}") for i, minute, order, bills in rows]
    frame = spark.createDataFrame(lines, "line_id long, minute int, line string")
    return frame.selectExpr("line_id", "timestamp'2024-01-01' + make_interval(0, 0, 0, 0, 0, minute) as received_at", "line")


def test_only_touched_buckets_are_written(spark, scratch):
    path = os.path.join(scratch, "merged")
    merges.merge_latest_orders(made_up(spark, [(i, 5, f"o{i}", ["a", "a"]) for i in range(40)]), path, buckets=8)
    # A newer version, an older one, a newer but broken one, one without cards' bills, and a tie that the larger id wins.
    batch = [(100, 9, "o1", ["b"]), (101, 1, "o2", ["old"]), (102, 9, "o3", None), (103, 9, "o4", []), (104, 5, "o5", ["tie"])]
    assert merges.merge_latest_orders(made_up(spark, batch), path) <= 4
    bills = {}
    for r in merges.merged_table(spark, path, "bills").collect():
        bills.setdefault(r.order_no, []).append(r.bill_id)
    assert bills == {f"o{i}": ["a", "a"] for i in range(40) if i != 4} | {"o1": ["b"], "o5": ["tie"]}
    assert {r.order_no: r.versions for r in merges.merged_table(spark, path, "current").where(F.col("versions") > 1).collect()} == {f"o{i}": 2 for i in (1, 2, 4, 5)}
    newest = max(folders(path, "bills"), key=lambda f: os.path.getmtime(os.path.join(path, "bills", f)))
    assert len([b for b in os.listdir(os.path.join(path, "bills", newest)) if b.startswith("bucket=")]) <= 4


def test_an_input_without_accepted_lines(spark, scratch):
    path = os.path.join(scratch, "merged")
    merges.merge_latest_orders(made_up(spark, [(1, 1, "o", None)]), path)
    assert merges.merged_items(spark, path).count() == 0
    merges.merge_latest_orders(made_up(spark, [(2, 1, "o", ["a"])]), path)
    assert merges.merged_table(spark, path, "bills").count() == 1


def test_known_lines_are_not_parsed_again(spark, scratch):
    path = os.path.join(scratch, "merged")
    merges.merge_latest_orders(made_up(spark, [(i, 5, f"o{i}", ["a"]) for i in range(6)]), path)
    first = set(os.listdir(os.path.join(path, "_orders")))
    merges.merge_latest_orders(made_up(spark, [(i, 5, f"o{i}", ["a"]) for i in range(8)]), path)
    (second,) = set(os.listdir(os.path.join(path, "_orders"))) - first
    assert {r.line_id for r in spark.read.parquet(os.path.join(path, "_orders", second)).collect()} == {6, 7}
    assert merges.merged_table(spark, path, "bills").count() == 8
