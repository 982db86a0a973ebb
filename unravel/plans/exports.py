"""Jobs over the ``loan_exports`` table, each a function of (spark, data_dir).

``data_dir`` is a folder holding ``<table>.parquet`` files.  Every job
reads the whole export table and derives what it needs from one
``nest_orders`` parse.
"""

from __future__ import annotations

import os
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unravel.functions.coerce import coerce
from unravel.operators.unnest import unnest_json as unnest
from unravel.plans import analytics as A
from unravel.plans import derived as D
from unravel.plans import statements as S
from unravel.plans.statement_spec import SHOPPING_SHEET
from unravel.sinks.landing import land
from unravel.sources.envelope import parse_envelope as split_lines
from unravel.sources.tables import read_table, spread
from unravel.spec import STRING

EXPORTS = "loan_exports"
ISSUERS = "issuer_banks"

# The envelope split in DuckDB SQL over the loan_exports table, to test parse_envelope.
PARSE_ENVELOPE_SQL = """
SELECT line_id,
       CAST(len(string_split(line, chr(9))) AS INTEGER) AS field_count,
       string_split(line, chr(9))[1] AS order_no,
       string_split(line, chr(9))[2] AS customerid,
       string_split(line, chr(9))[3] AS created_time,
       string_split(line, chr(9))[4] AS effective_date,
       string_split(line, chr(9))[5] AS loan_status,
       string_split(line, chr(9))[6] AS data
FROM loan_exports
"""


def export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The export lines, spread over the cores when the table is small."""
    return spread(read_table(spark, data_dir, EXPORTS))


def orders(spark: SparkSession, data_dir: str, keep_raw: bool = False) -> DataFrame:
    """Every export line validated and typed (see ``statements.nest_orders``).

    The nested orders are landed once per input and read back, so the
    lines are parsed once however many jobs follow.
    """
    source = os.path.join(data_dir, f"{EXPORTS}.parquet")
    name = "orders-raw" if keep_raw else "orders"
    return land(spark, name, source, lambda: S.nest_orders(export_lines(spark, data_dir), keep_raw=keep_raw).drop("data"))


def parse_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line split on tabs into its six envelope fields, texts exact."""
    return split_lines(export_lines(spark, data_dir))


def rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line that cannot be flattened, with reason and level."""
    return S.rejects(orders(spark, data_dir)).select("line_id", "order_no", "reason", "level")


def flatten_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.cards(orders(spark, data_dir))


def flatten_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.bills(orders(spark, data_dir))


def flatten_bills_with_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bills table at full width, carrying each ancestor's child arrays as JSON text."""
    return S.bills(orders(spark, data_dir, keep_raw=True), keep_raw=True)


def flatten_installments(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.installments(orders(spark, data_dir))


def flatten_shopping_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.shopping_sheets(orders(spark, data_dir))


def shopping_from_installments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction fields read from each bill's installment plans, one row per plan.

    A compatibility table for consumers of the older transaction layout,
    which applied the transaction field list to the ``installments`` array.
    It only shares ``amount_money``, ``currency_type``, ``post_date`` and
    ``trans_date`` with the plan keys; every other field is NULL unless a plan
    holds its key.  Those keys aren't validated, so a number that isn't one gives NULL.
    """
    parents = S.bills(orders(spark, data_dir)).columns
    rows = S.bill_rows(S.card_rows(orders(spark, data_dir, keep_raw=True)))
    as_text = replace(SHOPPING_SHEET, fields=tuple(replace(f, kind=STRING) for f in SHOPPING_SHEET.fields))
    plans = unnest(rows.select(*parents, F.col("installments_json").alias("src")), "src", as_text, keep=parents)
    return plans.withColumns({f.column: coerce(F.col(f.column), f.kind) for f in SHOPPING_SHEET.fields if f.numeric})


def flatten_deposits(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.deposits(orders(spark, data_dir))


def unnest_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner unnest of each card's deposits JSON text (no sentinel rows)."""
    return D.deposits_inner_from_text(orders(spark, data_dir, keep_raw=True))


def unnest_json_or_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outer unnest of each bill's installments JSON text (one NULL row for a bill without plans)."""
    return D.installments_outer_from_text(orders(spark, data_dir, keep_raw=True))


def extract_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.extract_strings(orders(spark, data_dir))


def extract_doubles(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.extract_doubles(orders(spark, data_dir))


def extract_longs(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.extract_longs(orders(spark, data_dir))


def extract_subtrees(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.extract_subtrees(orders(spark, data_dir, keep_raw=True))


def child_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.child_counts(orders(spark, data_dir))


def order_child_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.order_child_counts(orders(spark, data_dir))


def explode_json_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.payload_elements(export_lines(spark, data_dir))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 20 card rows by (line_id, card_pos), text cut to 20 characters."""
    return D.preview(
        S.cards(orders(spark, data_dir)),
        order_by=["line_id", "card_pos"],
        columns=["line_id", "card_pos", "order_no", "cardId", "cardType", "nameOnCard"],
        n=20,
        width=20,
    )


def filter_debit_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.cards_of_type(S.cards(orders(spark, data_dir)))


def card_type_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.card_type_values(S.cards(orders(spark, data_dir)))


def deposit_totals_by_card(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.deposit_totals_by_card(orders(spark, data_dir))


def card_statement_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.card_statement_summary(orders(spark, data_dir))


def latest_card_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.latest_card_snapshot(orders(spark, data_dir))


def card_limit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.card_limit_history(orders(spark, data_dir))


def unique_card_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.unique_card_transactions(orders(spark, data_dir))


def monthly_spend_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.monthly_spend_by_category(A.unique_card_transactions(orders(spark, data_dir)))


def field_fill_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.field_fill_profile(S.bills(orders(spark, data_dir)))


def unknown_card_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.unknown_card_keys(orders(spark, data_dir))


def customer_card_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.customer_card_portfolio(orders(spark, data_dir))


def issuer_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.issuer_enrichment(S.cards(orders(spark, data_dir)), read_table(spark, data_dir, ISSUERS))


def parse_statement_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.parse_statement_dates(S.shopping_sheets(orders(spark, data_dir)))


def top_counterparties(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.top_counterparties(S.shopping_sheets(orders(spark, data_dir)))


def transaction_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.transaction_amount_quantiles(S.shopping_sheets(orders(spark, data_dir)))


def approx_distinct_cards_by_bank(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.approx_distinct_cards_by_bank(S.cards(orders(spark, data_dir)))


def frequent_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.frequent_customers(export_lines(spark, data_dir))


def dedupe_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.dedupe_export_lines(export_lines(spark, data_dir))


def export_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.export_file_audit(orders(spark, data_dir))


def loan_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.loan_status_history(orders(spark, data_dir))


def order_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.order_feature_table(orders(spark, data_dir))
