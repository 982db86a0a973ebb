"""Runs of equal values against a plain walk through each key's rows."""

from __future__ import annotations

import random
from itertools import groupby

from pyspark.sql import functions as F

from unravel.operators.sequence import runs_of_equal_values


def test_runs_of_equal_values(spark):
    rng = random.Random(23)
    rows = [(rng.choice("aaaab"), at, rng.choice([None, 1.0, 1.0, 2.0])) for at in range(400)] + [("c", 5, None)]
    expected = []
    for key in "abc":
        own = [r for r in rows if r[0] == key]
        runs = [list(run) for _, run in groupby(own, key=lambda r: r[2])]
        for run, after in zip(runs, [*runs[1:], None]):
            expected.append((key, run[0][2], run[0][1], after and after[0][1], len(run)))
    df = spark.createDataFrame(rows, "key string, at long, value double").repartition(5)
    for width in (1, 7, 1000):
        found = runs_of_equal_values(df, ["key"], ["at"], "value", "at", F.floor(F.col("at") / width)).collect()
        assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, expected))
