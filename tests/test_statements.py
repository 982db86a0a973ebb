"""The statement tables against the plain-Python flattening of the same lines."""

from __future__ import annotations

import math

import pytest

from tests import brute_force as B
from unravel.plans import statements as S
from unravel.sources.tables import read_table


def _norm(rows):
    def cell(v):
        if isinstance(v, float):
            return round(v, 6) if not math.isnan(v) else "nan"
        return v

    return sorted((tuple(cell(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, spark, data_root):
    lines = read_table(spark, f"{data_root}/{request.param}", "loan_exports").select("line_id", "line")
    rows = [(r.line_id, r.line) for r in lines.collect()]
    nested = S.nest_orders(lines).cache()
    yield rows, nested
    nested.unpersist()


def test_rejects_match_rules(case):
    rows, nested = case
    got = {r.line_id: (r.reason, r.level) for r in S.rejects(nested).collect()}
    for line_id, line in rows:
        faults = B.line_faults(line)
        if faults:
            assert line_id in got, line[:80]
            assert got[line_id] in faults
        else:
            assert line_id not in got, (got.get(line_id), line[:120])


@pytest.mark.parametrize("table", ["cards", "bills", "installments", "shopping_sheets", "deposits"])
def test_tables_match_brute_force(case, table):
    rows, nested = case
    expected = B.flatten(rows)[table]
    got = [tuple(r) for r in S.statement_tables(nested)[table].collect()]
    assert _norm(got) == _norm(expected)


def test_table_columns(case):
    _, nested = case
    tables = S.statement_tables(nested)
    assert len(tables["cards"].columns) == 21
    assert len(tables["bills"].columns) == 44
    assert len(tables["installments"].columns) == 56
    assert len(tables["shopping_sheets"].columns) == 62
    assert len(tables["deposits"].columns) == 30
    assert tables["cards"].columns[:4] == ["line_id", "card_pos", "order_no", "created_time"]
