"""Applicant histories, installment debt and masked tables against plain-Python versions."""

from __future__ import annotations

import hashlib
import hmac
import os

import pandas as pd
import pytest

from tests.brute_force import flatten, line_faults
from unravel.plans import applicants, masking


def accepted(path):
    lines = pd.read_parquet(os.path.join(path, "loan_exports.parquet"))
    return sorted((r.received_at, r.line_id, r.line) for r in lines.itertuples() if not line_faults(r.line))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_history_knows_only_the_past(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    first, versions, by_customer = {}, {}, {}
    for at, line_id, line in accepted(path):
        order, customer, _, _, status = line.split("\t")[:5]
        if order not in first:
            first[order] = (line_id, at, customer)
            by_customer.setdefault(customer, []).append(order)
        versions.setdefault(order, []).append((at, status.strip(" ").upper() == "OVERDUE"))
    expected = {}
    for order, (line_id, at, customer) in first.items():
        earlier = [o for o in by_customer[customer] if first[o][1] < at]
        recent = sum(at - first[o][1] <= pd.Timedelta(days=30) for o in earlier)
        overdue = sum([late for when, late in versions[o] if when < at][-1] for o in earlier)
        expected[order] = (line_id, customer, len(earlier), recent, overdue, max((first[o][1].timestamp() for o in earlier), default=None))
    found = applicants.applicant_history(spark, path).selectExpr("*", "unix_micros(last_arrival) / 1e6 as last").collect()
    assert {r.order_no: (r.line_id, r.customerid, r.earlier_orders, r.recent_orders, r.overdue_orders, r["last"]) for r in found} == expected
    assert len(found) == len(expected)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_plans_and_their_purchases(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    lines = accepted(path)
    received = {line_id: at for at, line_id, _ in lines}
    tables = flatten((line_id, line) for _, line_id, line in lines)
    plans, purchases = {}, {}
    for r in tables["installments"]:
        if r[7] is not None and r[53] is not None:
            rank = (r[26] is not None, r[26] or "", received[r[0]], r[0], -r[1], -r[21], -r[44])
            plans[r[7], r[53]] = max(plans.get((r[7], r[53]), ((False,),)), (rank, (r[26], r[45], r[47], r[54])), key=lambda x: x[0])
    for r in tables["shopping_sheets"]:
        if r[7] is not None and r[51] is not None:
            rank = (received[r[0]], r[0], -r[21], -r[44])
            if (r[7], r[51]) not in purchases or rank > purchases[r[7], r[51]][0]:
                purchases[r[7], r[51]] = (rank, (r[45], r[60], r[48]))
    expected = []
    for key, (_, (month, amount, now, total)) in plans.items():
        running = None if now is None or total is None else now < total
        expected.append((*key, month, amount, now, total, running, key in purchases, *purchases.get(key, (None, (None,) * 3))[1]))
    found = applicants.installment_purchases(spark, path).collect()
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, expected))
    assert expected


def test_masked_tables(spark, sf001):
    key = b"made up for this test only"
    found = masking.masked_statement_tables(spark, sf001, key).collect()
    token = lambda text: None if text is None else hmac.new(key, text.encode(), hashlib.sha256).hexdigest()
    rows = flatten((line_id, line) for _, line_id, line in accepted(sf001))["shopping_sheets"]
    expected = [(r[0], r[1], r[21], r[44], r[7], *map(token, (r[8], r[17], r[18])), r[51], r[45], *map(token, (r[47], r[54], r[52]))) for r in rows]
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, expected))
    with pytest.raises(ValueError):
        masking.masked_statement_tables(spark, sf001, b"short")
