"""Rebuilt order documents flatten to the same tables as the lines they came from."""

from __future__ import annotations

import os

import pandas as pd
import pytest

from tests.brute_force import flatten
from unravel.plans import rebuilding


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_round_trip(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    lines = pd.read_parquet(os.path.join(path, "loan_exports.parquet"))
    expected = flatten(zip(lines.line_id, lines.line))
    found = rebuilding.rebuild_order_json(spark, path).collect()
    again = flatten((r.line_id, "\t".join([r.order_no, "", r.created_time, "", "", r.data])) for r in found)
    for name, rows in expected.items():
        assert sorted(map(repr, again[name])) == sorted(map(repr, rows)), name
    assert len(found) == len({r[0] for r in expected["cards"]})
