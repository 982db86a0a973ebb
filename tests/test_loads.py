"""Table-writing jobs: merging re-exported orders in any batch order, and repeatable file loads."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from tests.test_exports import line, written
from unravel.plans import loads, merges
from unravel.plans import statements as S
from unravel.session import checkpoint_root
from unravel.sources.tables import read_table


def test_merge_in_any_order_keeps_latest_versions(spark, sf001, scratch):
    lines = read_table(spark, sf001, "loan_exports")
    cut = lines.agg(F.percentile_approx("received_at", 0.5)).first()[0]
    path = os.path.join(scratch, "merged")
    # The later half first: older versions arriving afterwards must not replace newer ones.
    merges.merge_latest_orders(lines.filter(F.col("received_at") > cut), path)
    merges.merge_latest_orders(lines.filter(F.col("received_at") <= cut), path)
    merged_cards = sorted(map(tuple, merges.merged_table(spark, path, "cards").collect()))

    nested = S.nest_orders(lines)
    acc = nested.filter(F.col("reject").isNull())
    best = acc.groupBy("order_no").agg(F.max_by("line_id", F.struct("received_at", "line_id")).alias("line_id"))
    want = sorted(map(tuple, S.cards(nested.join(best.select("line_id"), "line_id", "left_semi")).collect()))
    assert merged_cards == want
    current = merges.merged_table(spark, path, "current")
    assert current.count() == best.count()


def test_file_load_is_repeatable(spark, sf001, scratch):
    lines = read_table(spark, sf001, "loan_exports")
    path = os.path.join(scratch, "loads")
    files = sorted(r.source_file for r in lines.select("source_file").distinct().collect())
    loads.load_new_files(lines.filter(F.col("source_file").isin(files[:1])), path)
    loads.load_new_files(lines, path)
    loads.load_new_files(lines, path)
    loaded = loads.loaded_table(spark, path, "cards").drop("load_run")
    whole = S.cards(S.nest_orders(lines))
    assert sorted(map(tuple, loaded.collect())) == sorted(map(tuple, whole.collect()))


def test_repeated_texts_are_stored_once(spark, scratch):
    """Each of 40 random texts of 100 KB stands in 50 rows; the table takes little more than the texts themselves."""
    text = F.expr("array_join(transform(sequence(1, 1600), i -> sha2(concat(id, '-', i), 256)), '')")
    texts = spark.range(0, 40, 1, 1).select("id", text.alias("bills"))
    rows = texts.select("id", "bills", F.explode(F.sequence(F.lit(1), F.lit(50))).alias("row"))
    folder = loads.write_tables({"cards": rows}, scratch, **loads.REPEATED_TEXTS)["cards"]
    assert sum(os.path.getsize(os.path.join(folder, f)) for f in os.listdir(folder)) < 1.2 * 40 * 1600 * 64
    assert spark.read.parquet(folder).groupBy("bills").count().where("count = 50").count() == 40


def test_full_width_rows_are_counted_while_written(spark, scratch):
    """Made-up lines: one card twice with children in every spelling, one without any, one rejected."""
    card = {"card_id": "a", "deposits": "", "bills": [{"installments": [{}, {}], "shopping_sheets": '[{"id": 1}]'}, {}]}
    lines = [line("o", [card]), line("o", [card]), line("p", [{"card_id": "b", "bills": None}]), line("q", [5])]
    before = set(glob.glob(os.path.join(local_path(spark), "full-width-*")))
    counts = loads.full_width_statement_tables(spark, written(spark, os.path.join(scratch, "lines"), lines))
    assert counts.inputFiles() == []  # the written tables are not read again
    found = {}
    for r in counts.collect():
        found.setdefault(r.table_name, {"rows": r.row_count})[r.raw_column] = r.elements
    assert found == {
        "cards": {"rows": 3, "bills": 4, "deposits": 0},
        "bills": {"rows": 4, "bills": 8, "deposits": 0, "installments": 4, "shopping_sheets": 2},
        "installments": {"rows": 4, "bills": 8, "deposits": 0, "installments": 8, "shopping_sheets": 4},
        "shopping_sheets": {"rows": 2, "bills": 4, "deposits": 0, "installments": 4, "shopping_sheets": 2},
        "deposits": {"rows": 3, "bills": 4, "deposits": 0},
    }
    (folder,) = set(glob.glob(os.path.join(local_path(spark), "full-width-*"))) - before
    for name, n in found.items():
        table = spark.read.parquet(os.path.join(folder, name))
        assert table.count() == n["rows"] and not [c for c in table.columns if c.endswith(("_elements", "_json"))]


def test_full_width_counts_without_lines(spark, scratch):
    counts = loads.full_width_statement_tables(spark, written(spark, scratch, [])).collect()
    assert len(counts) == 16 and {(r.row_count, r.elements) for r in counts} == {(0, 0)}


def local_path(spark) -> str:
    return checkpoint_root(spark).removeprefix("file:")
