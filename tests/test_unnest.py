"""Child-array cases of the inner and outer unnest, and line-level rejects, on lines built here."""

from __future__ import annotations

from pyspark.sql import functions as F

from unravel.operators.unnest import unnest_json
from unravel.plans import statements as S
from unravel.plans.statement_spec import DEPOSIT

# Made-up export lines: order number, customer, times, status and a payload.
HEAD = "L1\tU1\t2024-01-01 00:00:00\t\tPASS\t"


def _lines(spark, payloads):
    return spark.createDataFrame([(i, HEAD + p) for i, p in enumerate(payloads)], "line_id long, line string")


def test_deposit_arrays(spark):
    cases = {
        0: ('[{"card_id":"a","deposits":[]}]', 0, 1),
        1: ('[{"card_id":"a"}]', 0, 1),
        2: ('[{"card_id":"a","deposits":null}]', 0, 1),
        3: ('[{"card_id":"a","deposits":""}]', 0, 1),
        4: ('[{"card_id":"a","deposits":[{}]}]', 1, 1),
        5: ('[{"card_id":"a","deposits":[{"balance":1},{"balance":1}]}]', 2, 2),
        6: ('[{"card_id":"a","deposits":"[{\\"balance\\":\\"2\\"}]"}]', 1, 1),
    }
    nested = S.nest_orders(_lines(spark, [c[0] for c in cases.values()]))
    assert nested.filter(F.col("reject").isNotNull()).count() == 0
    inner = {r.line_id: r.n for r in S.deposits(nested, sentinel=False).groupBy("line_id").agg(F.count("*").alias("n")).collect()}
    outer = S.deposits(nested).collect()
    for i, (_, n_inner, n_outer) in cases.items():
        assert inner.get(i, 0) == n_inner
        assert sum(1 for r in outer if r.line_id == i) == n_outer
    sentinel = [r for r in outer if r.line_id == 0][0]
    assert sentinel.deposit_pos is None and sentinel.deposit_balance == 9999.0 and sentinel.deposit_type == "9999"
    empty_obj = [r for r in outer if r.line_id == 4][0]
    assert empty_obj.deposit_pos == 0 and empty_obj.deposit_balance is None
    assert [r.deposit_balance for r in outer if r.line_id == 6] == [2.0]


def test_rejects(spark):
    payloads = [
        "[null]",
        '[{"card_id":"a"},5]',
        '{"card_id":"a"}',
        '[{"card_id":"a"',
        "",
        "null",
        '[{"balance":"abc"}]',
        '[{"bills":[{"installments":{"a":1}}]}]',
        '[{"bills":[{"shopping_sheets":[1]}]}]',
        '[{"deposits":[{"period":true}]}]',
        '[{"card_id":"a"}] junk',
        '[{"card_id":"a"}][]',
        "[]",
    ]
    lines = _lines(spark, payloads).unionByName(spark.createDataFrame([(99, "short\tline")], "line_id long, line string"))
    got = {r.line_id: (r.reason, r.level) for r in S.rejects(S.nest_orders(lines)).collect()}
    assert got[0] == ("element_not_object", "card")
    assert got[1] == ("element_not_object", "card")
    assert got[2] == ("payload_not_array", "envelope")
    assert got[3] == ("payload_not_array", "envelope")
    assert got[4] == ("payload_not_array", "envelope")
    assert got[5] == ("payload_not_array", "envelope")
    assert got[6] == ("bad_number", "card")
    assert got[7] == ("child_not_array", "installment")
    assert got[8] == ("element_not_object", "shopping_sheet")
    assert got[9] == ("bad_number", "deposit")
    assert got[10] == ("payload_not_array", "envelope")
    assert got[11] == ("payload_not_array", "envelope")
    assert 12 not in got
    assert got[99] == ("short_line", "envelope")


def test_unnest_json_text(spark):
    df = spark.createDataFrame([(1, '[{"balance":"1,000.5","period":3}]'), (2, "[]"), (3, None)], "id long, deposits string")
    inner = unnest_json(df, "deposits", DEPOSIT).collect()
    assert [(r.id, r.deposit_pos, r.deposit_balance, r.deposit_period) for r in inner] == [(1, 0, 1000.5, 3.0)]
    outer = unnest_json(df, "deposits", DEPOSIT, outer=True).orderBy("id").collect()
    assert [(r.id, r.deposit_pos) for r in outer] == [(1, 0), (2, None), (3, None)]
