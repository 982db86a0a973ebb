"""What counts as exactly one JSON value, and as a decimal number."""

import pytest
from pyspark.sql import functions as F

from unravel.functions import coerce
from unravel.functions.json import in_wrapped, is_single_value, select_parsed, wrapped
from unravel.operators.nest import array_of_sql

ONE = ["[]", " [1, 2]\n", '{"a": "x]y[,:"}', '"text \\" ]"', "12.50", "null", '["a", {"b": []}]']
NOT_ONE = ["", " ", "[] junk", "[1],[2]", "[1]]", "[1", "1,2", '1],[2', '{"a":1},"b":2', "{} {}", None]


def test_single_values(spark):
    rows = [(t, True) for t in ONE] + [(t, False) for t in NOT_ONE]
    for r in spark.createDataFrame(rows, "t string, expected boolean").select("t", "expected", is_single_value(F.col("t")).alias("found")).collect():
        assert r.found == r.expected, r.t


def test_long_integers_keep_their_digits_and_last_keys_win(spark):
    long = "1234567890" * 5
    texts = {
        f'{{"a": {long}}}': long, f'{{"a": -{long} }}': f"-{long}", f'{{"b": "x: {long}, \\" {long}", "c": [1.{long}, {long}.5, {long}e2], "a":{long}}}': long,
        '{"a": 1, "a": 12.50}': "12.5", f'{{"a": "{long}"}}': long, f'{{"a": 1{"0" * 37}}}': "1" + "0" * 37,
    }
    frame = select_parsed(spark.createDataFrame([(t,) for t in texts], "t string"), "t", wrapped(F.col("t")).alias("w"))
    value = F.try_variant_get(in_wrapped(F.col("w")), "$.a", "string")
    assert {r.t: r.a for r in frame.select("t", value.alias("a")).collect()} == texts


def test_children_encoded_as_text(spark):
    texts = {'{"c": "[1, 2]"}': [1, 2], '{"c": "[] junk"}': None, '{"c": ""}': [], '{"c": [3]}': [3], "{}": []}
    child = F.expr("try_variant_get(v, '$.c', 'variant')")
    frame = spark.createDataFrame([(t,) for t in texts], "t string").withColumn("v", F.parse_json("t")).withColumn("c", child)
    assert {r.t: r.found for r in frame.select("t", F.expr(array_of_sql("c", "bigint")).alias("found")).collect()} == texts


@pytest.mark.parametrize("text, value", [("1,234.5", 1234.5), ("-2e3", -2000.0), ("1d", None), ("5f", None), ("NaN", None), ("Infinity", None), ("0x1p3", None), ("null", None)])
def test_only_decimal_text_is_a_number(spark, text, value):
    assert spark.range(1).select(coerce.to_double(F.lit(text))).first()[0] == value
