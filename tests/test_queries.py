"""Registered jobs at sf0.01 against DuckDB SQL or plain pandas versions of the same rules."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd
import pytest

from unravel.plans import exports, snapshots


def _rows(df):
    def cell(v):
        if isinstance(v, float):
            return None if math.isnan(v) else round(v, 6)
        return v

    return sorted((tuple(cell(v) for v in r) for r in df), key=repr)


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    for t in ("loan_exports", "card_snapshots"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{os.path.join(sf001, t)}.parquet'")
    return con


@pytest.mark.parametrize(
    "job, sql",
    [
        (exports.parse_envelope, exports.PARSE_ENVELOPE_SQL),
        (snapshots.explode_bills, snapshots.EXPLODE_BILLS_SQL),
        (snapshots.expand_struct, snapshots.EXPAND_STRUCT_SQL),
        (snapshots.snapshot_transactions_table, snapshots.SNAPSHOT_TRANSACTIONS_SQL),
    ],
)
def test_against_duckdb(spark, sf001, duck, job, sql):
    got = job(spark, sf001).collect()
    want = duck.execute(sql).fetchall()
    assert _rows(got) == _rows(want)


def test_dedupe_export_lines(spark, sf001):
    pdf = pd.read_parquet(os.path.join(sf001, "loan_exports.parquet")).sort_values(["received_at", "line_id"])
    g = pdf.groupby("line", sort=False)
    want = sorted((grp.line_id.iloc[0], len(grp)) for _, grp in g)
    got = sorted((r.line_id, r.copies) for r in exports.dedupe_export_lines(spark, sf001).collect())
    assert got == want


def test_card_limit_history(spark, sf001):
    cards = exports.flatten_cards(spark, sf001).toPandas()
    recv = pd.read_parquet(os.path.join(sf001, "loan_exports.parquet"))[["line_id", "received_at"]]
    rows = cards[cards.cardId.notna()].merge(recv, on="line_id").sort_values(["cardId", "received_at", "line_id", "card_pos"])
    want = []
    for card, grp in rows.groupby("cardId"):
        periods = []
        for _, r in grp.iterrows():
            lim = None if pd.isna(r.creditLimit) else r.creditLimit
            if periods and periods[-1][1] == lim:
                periods[-1][2] += 1
            else:
                periods.append([r.received_at, lim, 1])
        for i, (start, lim, n) in enumerate(periods):
            want.append((card, pd.Timestamp(start).tz_localize(None), lim, n))
    got = [(r.cardId, pd.Timestamp(r.valid_from), r.credit_limit, r.rows) for r in exports.card_limit_history(spark, sf001).collect()]
    assert _rows(got) == _rows(want)


def test_latest_card_snapshot(spark, sf001):
    cards = exports.flatten_cards(spark, sf001).toPandas()
    recv = pd.read_parquet(os.path.join(sf001, "loan_exports.parquet"))[["line_id", "received_at"]]
    rows = cards[cards.cardId.notna()].merge(recv, on="line_id")
    rows = rows.assign(neg=-rows.card_pos).sort_values(["received_at", "line_id", "neg"])
    want = sorted((c, g.line_id.iloc[-1], g.card_pos.iloc[-1]) for c, g in rows.groupby("cardId"))
    got = sorted((r.cardId, r.line_id, r.card_pos) for r in exports.latest_card_snapshot(spark, sf001).collect())
    assert got == want


def test_frequent_customers_bounds(spark, sf001):
    pdf = pd.read_parquet(os.path.join(sf001, "loan_exports.parquet"))
    parts = pdf.line.str.split("\t")
    ids = parts[parts.str.len() >= 2].str[1]
    n = len(ids)
    counts = ids.value_counts()
    got = {r.customerid: r.lines_estimate for r in exports.frequent_customers(spark, sf001).collect()}
    for cid, c in counts.items():
        if c >= 0.01 * n:
            assert cid in got
        if c < 0.005 * n:
            assert cid not in got
    for cid, est in got.items():
        assert abs(est - counts[cid]) <= 0.001 * n + 1e-9


def test_approx_distinct_within_bound(spark, sf001):
    cards = exports.flatten_cards(spark, sf001).toPandas()
    exact = cards.groupby("bankId", dropna=False).fullCardNum.nunique()
    got = {r.bankId: r.cards_estimate for r in exports.approx_distinct_cards_by_bank(spark, sf001).collect()}
    for bank, c in exact.items():
        key = None if pd.isna(bank) else bank
        assert abs(got[key] - c) <= 0.05 * c
