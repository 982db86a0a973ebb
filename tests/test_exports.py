"""Export jobs on a few made-up lines whose values are known."""

from __future__ import annotations

import json
import os

from unravel.plans import exports


def line(order, cards):
    return "\t".join([order, "c", "2024-01-01", "", "PASS", json.dumps(cards)])


def written(spark, folder, lines):
    """A folder with a ``loan_exports`` table of these lines, received one minute apart."""
    rows = [(i, "f", i, text) for i, text in enumerate(lines)]
    frame = spark.createDataFrame(rows, "line_id long, source_file string, line_no long, line string")
    frame.selectExpr("*", "timestamp'2024-01-01' + make_interval(0, 0, 0, 0, 0, line_id) as received_at").write.parquet(os.path.join(folder, "loan_exports.parquet"))
    return folder


def test_transactions_read_from_plans_never_stop(spark, scratch):
    plan = {"amount_money": "1,000.5", "balance": "abc", "order_index": "7.9", "trans_date": "2024-01-02", "id": 5}
    path = written(spark, scratch, [line("o", [{"card_id": "c", "bills": [{"bill_id": "b", "installments": [plan, {"balance": "1d"}]}]}]), line("p", [])])
    rows = sorted(exports.shopping_from_installments(spark, path).collect(), key=lambda r: r.shopping_pos)
    assert [(r.shopping_amount_money, r.shopping_balance, r.shopping_order_index, r.shopping_trans_date, r.shopping_id) for r in rows] == [
        (1000.5, None, 7, "2024-01-02", "5"), (None, None, None, None, None),
    ]


def test_accepted_lines_with_repeated_keys_and_long_numbers(spark, scratch):
    text = "o\tc\td\t\tPASS\t" + '[{"card_id": 1, "card_id": %s, "deposits": "[{\\"period\\": 1, \\"period\\": 3}]"}]' % ("7" * 45)
    path = written(spark, scratch, [text])
    assert exports.rejected_records(spark, path).count() == 0
    assert [r.card_id for r in exports.extract_strings(spark, path).collect()] == ["7" * 45]
    assert [r.deposit_period for r in exports.flatten_deposits(spark, path).collect()] == [3.0]
