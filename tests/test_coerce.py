"""Loose number, text and date coercion on rows built here."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from unravel.functions.coerce import is_bad_number, parse_date, to_double, to_long


def test_numbers(spark):
    rows = [("3",), ("3.9",), ("-3.9",), ("1,234.5",), ("",), ("null",), ("NULL",), (None,), ("6222021234567890123",), ("abc",), ("true",), ("１２",), ("2.9",), ("1e3",), (" 5",)]
    df = spark.createDataFrame(rows, "s string")
    got = {r.s: (r.d, r.l, r.bad) for r in df.select("s", to_double(F.col("s")).alias("d"), to_long(F.col("s")).alias("l"), is_bad_number(F.col("s")).alias("bad")).collect()}
    assert got["3"] == (3.0, 3, False)
    assert got["3.9"] == (3.9, 3, False)
    assert got["-3.9"] == (-3.9, -3, False)
    assert got["1,234.5"] == (1234.5, 1234, False)
    assert got["2.9"] == (2.9, 2, False)
    assert got["1e3"] == (1000.0, 1000, False)
    for missing in ("", "null", "NULL", None):
        assert got[missing] == (None, None, False)
    assert got["6222021234567890123"][1] == 6222021234567890123
    assert got["6222021234567890123"][0] == float(6222021234567890123)
    for bad in ("abc", "true", "１２", " 5"):
        assert got[bad][2] is True


def test_dates(spark):
    rows = [("2024-02-29",), ("2023-02-29",), ("2024/03/01",), ("20240301",), ("2024-03-01 12:30:00",), (" 2024-03-01 ",), ("2024-3-1",), ("junk",), (None,)]
    df = spark.createDataFrame(rows, "s string")
    got = {r.s: r.d for r in df.select("s", parse_date(F.col("s")).alias("d")).collect()}
    assert got["2024-02-29"] == dt.date(2024, 2, 29)
    assert got["2023-02-29"] is None
    assert got["2024/03/01"] == dt.date(2024, 3, 1)
    assert got["20240301"] == dt.date(2024, 3, 1)
    assert got["2024-03-01 12:30:00"] == dt.date(2024, 3, 1)
    assert got[" 2024-03-01 "] == dt.date(2024, 3, 1)
    assert got["2024-3-1"] is None and got["junk"] is None and got[None] is None
