"""Version changes and missing months against plain-Python versions over the flat tables."""

from __future__ import annotations

import os
import re

import pandas as pd
import pytest

from tests.brute_force import flatten, line_faults
from unravel.plans import histories

CARD_COLUMNS = (
    "balance bankId bankName cardId cardNum cardType cashBalance cashLimit creditLimit currentBillAmt currentBillPaidAmt "
    "currentBillRemainAmt currentBillRemainMinPayment fullCardNum nameOnCard openBank openTime"
).split()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_version_changes(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    lines = pd.read_parquet(os.path.join(path, "loan_exports.parquet")).sort_values(["received_at", "line_id"])
    versions, seen = {}, set()
    for r in lines.itertuples():
        if r.line in seen or line_faults(r.line):
            continue
        seen.add(r.line)
        cards = {}
        for row in flatten([(r.line_id, r.line)])["cards"]:
            values = dict(zip(CARD_COLUMNS, row[4:]))
            if values["cardId"] is not None:
                cards.setdefault(values.pop("cardId"), values)
        versions.setdefault(r.line.split("\t")[0], []).append(cards)
    expected = []
    for order, cards in versions.items():
        for v in range(1, len(cards)):
            before, now = cards[v - 1], cards[v]
            expected += [(order, v + 1, c, "added", None) for c in now.keys() - before.keys()]
            expected += [(order, v + 1, c, "removed", None) for c in before.keys() - now.keys()]
            for c in now.keys() & before.keys():
                names = sorted(k for k in now[c] if now[c][k] != before[c][k])
                expected += [(order, v + 1, c, "changed", ",".join(names))] if names else []
    found = histories.order_version_changes(spark, path).collect()
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, expected))
    assert expected


def gaps_by_listing_every_month(rows):
    months = {}
    for card, month in rows:
        if card is not None and re.fullmatch(r"[0-9]{4}-(0[1-9]|1[0-2])", month or ""):
            months.setdefault(card, set()).add(int(month[:4]) * 12 + int(month[5:]) - 1)
    out = []
    name = lambda m: "%04d-%02d" % (m // 12, m % 12 + 1)
    for card, have in months.items():
        gap = []
        for m in range(min(have), max(have) + 1):
            if m not in have:
                gap.append(m)
            elif gap:
                out.append((card, name(gap[0]), name(gap[-1]), len(gap)))
                gap = []
    return sorted(out)


def test_missing_months(spark):
    rows = [
        ("a", "2023-11"), ("a", "2024-02"), ("a", "2024-02"), ("a", "2024-03"), ("a", "2024-12"), ("b", "2023-12"), ("b", "2024-01"), ("c", "2023-01"),
        ("c", "2023-1"), ("c", "2023-13"), ("c", "2025-00"), ("c", " 2023-05"), ("c", "2023-05\n"), ("c", None), (None, "2023-01"), (None, "2023-09"), ("C", "0001-01"), ("C", "0003-01"),
    ]
    found = histories.missing_months(spark.createDataFrame(rows, "cardId string, bill_month string")).collect()
    assert sorted(map(tuple, found)) == gaps_by_listing_every_month(rows)


def test_missing_months_of_the_exports(spark, sf001):
    lines = pd.read_parquet(os.path.join(sf001, "loan_exports.parquet"))
    bills = flatten(zip(lines.line_id, lines.line))["bills"]
    found = histories.missing_statement_months(spark, sf001).collect()
    assert sorted(map(tuple, found)) == gaps_by_listing_every_month((r[7], r[26]) for r in bills)
