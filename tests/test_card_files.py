"""Card documents read with an inferred schema, against plain-Python readings."""

from __future__ import annotations

import json
import os

import pytest

from unravel.plans import card_files
from unravel.session import work_dir

# Made-up documents: keys that differ in case, values of several types under one key, and odd elements.
BILLS = [
    {"bill_id": "a", "BILL_ID": "b", "new_balance": 1.5, "installments": [{"x": 1}, {"X": "2"}], "flag": True, "none": None},
    {"bill_id": 7, "new_balance": "1,000", "installments": [], "odd key's `name`": "", "object": {"OBJECT": 1}, "empty": {}},
    {"new_balance": 3, "VOID": "void", "installments": "[]", "more": [1, "a", None]},
    {},
]
BODIES = [
    json.dumps({"card_id": "1", "card_type": "借记卡", "bills": BILLS}), json.dumps([{"card_type": "借记卡 ", "bills": [BILLS[0], None, 5]}, {"bills": BILLS[1]}, {"CARD_TYPE": "借记卡"}]),
    json.dumps([{"card_id": 2}, 5]), "", "  ", "{} junk", "[]", '{"bills": [{"bill_id": "first", "bill_id": "last"}]}', "3",
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("cards"))
    frame = spark.createDataFrame(list(enumerate(BODIES)), "doc_id long, body string")
    frame.selectExpr("doc_id", "'f' as source_file", "current_timestamp() as received_at", "body").write.parquet(os.path.join(path, "card_feed.parquet"))
    return path


def test_every_bill_field(spark, folder):
    expected = []
    for i, body in enumerate(BODIES):
        try:
            doc = json.loads(body)
        except ValueError:
            continue
        for c, card in enumerate(doc if isinstance(doc, list) else [doc]):
            bills = card.get("bills") if isinstance(card, dict) else None
            for b, bill in enumerate(bills if isinstance(bills, list) else []):
                for key, v in bill.items() if isinstance(bill, dict) else []:
                    text = v if isinstance(v, str) else str(v).lower() if isinstance(v, bool) else None
                    number = float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None
                    if v is not None:
                        expected.append((i, c, b, key, text, number, len(v) if isinstance(v, list) else None))
    assert sorted(map(repr, map(tuple, card_files.card_bill_all_fields(spark, folder).collect()))) == sorted(map(repr, expected))


def test_report_of_plain_files(spark, scratch):
    for name, bodies in {"one": BODIES[:4], "two": BODIES[4:], "only bad": ["{", ""]}.items():
        with open(os.path.join(scratch, f"{name}.jsonl"), "w", encoding="utf-8", newline="\n") as f:
            f.writelines(b + "\n" for b in bodies)
    out = work_dir(spark, "report")
    found = {os.path.basename(r.source_file): tuple(r)[1:] for r in card_files.report_card_files(spark, scratch, out).collect()}
    assert {k.replace("%20", " "): v for k, v in found.items()} == {"one.jsonl": (4, 2, 4, 1, 5, 4), "two.jsonl": (5, 3, 1, 0, 1, 0), "only bad.jsonl": (2, 2, 0, 0, 0, 0)}
    bills = spark.read.parquet(os.path.join(out, "debit_bills"))
    assert {"bill_id", "BILL_ID_2"} <= set(bills.columns) or {"BILL_ID", "bill_id_2"} <= set(bills.columns)
    assert bills.count() == 4
    assert [r.card_id for r in spark.read.parquet(os.path.join(out, "debit_holders")).collect()] == ["1"]
    assert spark.read.parquet(os.path.join(out, "quarantine")).count() == 7
