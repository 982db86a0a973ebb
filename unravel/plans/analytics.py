"""Analytics over the statement tables: histories, de-duplication, profiles and sketches.

Aggregations on keys that can be hot (a customer with a tenth of all lines,
its few cards, an issuer with a third of the cards) use partial
aggregation, or the bucketed windows of ``unravel.operators.sequence``, so
no single task receives a hot key's raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from unravel.functions.coerce import parse_date
from unravel.operators.sequence import runs_of_equal_values, sequence_within_key
from unravel.operators.sketches import frequent_items
from unravel.plans import statements as S
from unravel.plans.statement_spec import CREDIT_CARD
from unravel.sources.envelope import split_envelope

# Slice of arrival time used to split a hot key across tasks.
ARRIVAL_BUCKET = "minute"


def arrival_bucket(col: str = "received_at") -> Column:
    return F.date_trunc(ARRIVAL_BUCKET, F.col(col))


def line_hash(col: str = "line") -> Column:
    """A 256-bit digest of the exact line bytes, so texts up to 100 KB never travel through a shuffle."""
    return F.sha2(F.col(col), 256)


def latest_card_snapshot(orders: DataFrame) -> DataFrame:
    """Per card id, the card row from the latest received accepted line that holds it.

    Ties go to the larger ``line_id``, then the smaller ``card_pos``.  ``max_by``
    aggregates partially before the shuffle, so a hot card costs one row per task.
    """
    rows = S.card_rows(orders, extra=("received_at",)).filter(F.col("cardId").isNotNull())
    keep = ["line_id", "card_pos", "order_no", "received_at", "cardType", "bankId", "fullCardNum", "balance", "creditLimit", "currentBillAmt"]
    rank = F.struct(F.col("received_at"), F.col("line_id"), -F.col("card_pos"))
    best = rows.groupBy("cardId").agg(F.max_by(F.struct(*keep), rank).alias("r"))
    return best.select("cardId", *[F.col("r")[c].alias(c) for c in keep])


def _limit_rows(orders: DataFrame) -> DataFrame:
    return S.card_rows(orders, extra=("received_at",)).filter(F.col("cardId").isNotNull()).select(
        "cardId", "received_at", "line_id", "card_pos", F.col("creditLimit").alias("credit_limit")
    )


def card_limit_history(orders: DataFrame) -> DataFrame:
    """Validity intervals of each card's credit limit, one row per run of an unchanged limit."""
    runs = runs_of_equal_values(
        _limit_rows(orders), ["cardId"], ["received_at", "line_id", "card_pos"], "credit_limit", "received_at", arrival_bucket()
    )
    return runs.select("cardId", "valid_from", "valid_to", "credit_limit", "rows")


def extend_limit_history(history: DataFrame, orders: DataFrame) -> DataFrame:
    """Extend a stored limit history with newly arrived exports.

    New lines must arrive after every line already in ``history``.  Closed
    periods are kept as they are; a card's open period (``valid_to`` NULL) is
    extended when its first new limit is unchanged and closed otherwise.
    """
    new_runs = card_limit_history(orders)
    open_p = history.filter(F.col("valid_to").isNull())
    closed = history.filter(F.col("valid_to").isNotNull())
    w = Window.partitionBy("cardId").orderBy("valid_from")
    first_new = new_runs.withColumn("_i", F.row_number().over(w))
    heads = first_new.filter(F.col("_i") == 1).select(
        "cardId", F.col("valid_from").alias("_nf"), F.col("valid_to").alias("_nt"), F.col("credit_limit").alias("_nl"), F.col("rows").alias("_nr")
    )
    touched = open_p.join(heads, "cardId", "left")
    same = F.col("_nf").isNotNull() & F.col("credit_limit").eqNullSafe(F.col("_nl"))
    old_open = touched.select(
        "cardId",
        "valid_from",
        F.when(same, F.col("_nt")).otherwise(F.col("_nf")).alias("valid_to"),
        "credit_limit",
        (F.col("rows") + F.when(same, F.col("_nr")).otherwise(F.lit(0))).cast("int").alias("rows"),
    )
    merged_heads = open_p.join(heads, "cardId").filter(F.col("credit_limit").eqNullSafe(F.col("_nl"))).select("cardId", F.col("_nf").alias("valid_from"))
    rest = first_new.drop("_i").join(merged_heads, ["cardId", "valid_from"], "left_anti")
    cols = ["cardId", "valid_from", "valid_to", "credit_limit", "rows"]
    return closed.select(*cols).unionByName(old_open.select(*cols)).unionByName(rest.select(*cols))


def unique_card_transactions(orders: DataFrame) -> DataFrame:
    """One row per (card id, transaction id) across re-exported statements.

    Values come from the copy in the latest received line (ties: larger
    line_id, smaller bill_pos, smaller shopping_pos); ``exports`` counts the
    lines holding it and ``copies`` its rows.  The first aggregation is per
    line, so repeated copies inside one export collapse before the shuffle
    on the transaction key.
    """
    rows = S.shopping_sheets(orders, extra=("received_at",)).filter(F.col("cardId").isNotNull() & F.col("shopping_id").isNotNull())
    vals = F.struct("bill_month", "shopping_category", "shopping_amount_money", "shopping_trans_date")
    rank = F.struct(F.col("received_at"), F.col("line_id"), -F.col("bill_pos"), -F.col("shopping_pos"))
    per_line = rows.groupBy("cardId", "shopping_id", "line_id").agg(
        F.count(F.lit(1)).alias("n"), F.max_by(F.struct(rank.alias("k"), vals.alias("v")), rank).alias("best")
    )
    per_key = per_line.groupBy("cardId", "shopping_id").agg(
        F.count(F.lit(1)).cast("int").alias("exports"),
        F.sum("n").cast("int").alias("copies"),
        F.max_by(F.col("best.v"), F.col("best.k")).alias("v"),
    )
    return per_key.select(
        "cardId", "shopping_id", "v.bill_month", "v.shopping_category", "v.shopping_amount_money", "v.shopping_trans_date", "exports", "copies"
    )


def monthly_spend_by_category(unique_tx: DataFrame) -> DataFrame:
    """Spending per bill month and category, each transaction counted once."""
    return unique_tx.groupBy("bill_month", "shopping_category").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("shopping_amount_money").alias("amount_sum"),
        F.count_distinct("cardId").alias("cards"),
    )


def field_fill_profile(table: DataFrame) -> DataFrame:
    """For every column: rows, non-NULL values and empty texts, in one aggregation pass."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, (name, dtype) in enumerate(table.dtypes):
        aggs.append(F.count(F.col(name)).alias(f"n{i}"))
        empty = F.sum(F.when(F.col(name) == "", 1).otherwise(0)) if dtype == "string" else F.lit(0)
        aggs.append(empty.cast("bigint").alias(f"e{i}"))
    wide = table.agg(*aggs)
    entries = [F.struct(F.lit(name).alias("column"), F.col(f"n{i}").alias("non_null"), F.col(f"e{i}").alias("empty_text")) for i, (name, _) in enumerate(table.dtypes)]
    long = wide.select(F.col("_rows").alias("rows"), F.explode(F.array(*entries)).alias("x"))
    return long.select(F.col("x.column").alias("column"), "rows", F.col("x.non_null").alias("non_null"), F.col("x.empty_text").alias("empty_text"))


def unknown_card_keys(orders: DataFrame) -> DataFrame:
    """Per export file and key: card elements holding a key the card table does not read."""
    keys = S.card_rows(orders, extra=("source_file",)).select("source_file", F.explode("unknown_keys").alias("key"))
    return keys.groupBy("source_file", "key").agg(F.count(F.lit(1)).alias("cards"))


def customer_card_portfolio(orders: DataFrame) -> DataFrame:
    """Per customer id: accepted lines, distinct orders, distinct cards and the latest order.

    Both distinct counts aggregate on (customer, value) first, so a customer
    with a tenth of all lines is spread over tasks by its values.
    """
    acc = S.accepted_orders(orders)
    per_line = acc.groupBy("customerid").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("order_no").alias("orders"),
        F.max_by(F.col("order_no"), F.struct("received_at", "line_id")).alias("latest_order_no"),
    )
    card_ids = acc.select("customerid", F.explode(F.transform("cards", lambda c: c["cardId"])).alias("cardId")).filter(F.col("cardId").isNotNull())
    per_card = card_ids.distinct().groupBy("customerid").agg(F.count(F.lit(1)).alias("cards"))
    out = per_line.join(per_card, "customerid", "left")
    return out.select("customerid", "lines", "orders", F.coalesce("cards", F.lit(0)).cast("bigint").alias("cards"), "latest_order_no")


def issuer_enrichment(cards: DataFrame, issuers: DataFrame, broadcast_rows: int = 1_000_000) -> DataFrame:
    """Attach issuer directory rows to every card row; flag unknown issuers and prefix mismatches.

    The directory is broadcast only when its row count is within
    ``broadcast_rows``; otherwise a shuffled join is used.
    """
    directory = issuers.select(
        F.col("bank_id").alias("_bank_id"), F.col("bank_name").alias("issuer_name"), "country", "active", "card_bin"
    )
    if directory.limit(broadcast_rows + 1).count() <= broadcast_rows:
        directory = F.broadcast(directory)
    joined = cards.join(directory, cards["bankId"] == directory["_bank_id"], "left")
    known = F.col("_bank_id").isNotNull()
    bin_match = F.when(known & F.col("fullCardNum").isNotNull(), F.col("fullCardNum").startswith(F.col("card_bin")))
    return joined.select("line_id", "card_pos", "bankId", known.alias("known"), "issuer_name", "country", "active", bin_match.alias("bin_match"))


def parse_statement_dates(shopping: DataFrame) -> DataFrame:
    """Bill and transaction dates parsed from the feed's spellings, with a count of unparseable texts."""
    pairs = [("bill_date", "bill_date"), ("payment_due_date", "payment_due_date"), ("trans_date", "shopping_trans_date"), ("post_date", "shopping_post_date")]
    parsed = [(out, parse_date(F.col(src)), F.col(src)) for out, src in pairs]
    bad = sum((F.when(src.isNotNull() & d.isNull(), 1).otherwise(0) for _, d, src in parsed), F.lit(0))
    return shopping.select("line_id", "card_pos", "bill_pos", "shopping_pos", *[d.alias(out) for out, d, _ in parsed], bad.cast("int").alias("bad_dates"))


def top_counterparties(shopping: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` counterparties in the most transactions, ranked; ties by name."""
    groups = shopping.filter(F.col("shopping_name_on_opposite_card").isNotNull()).groupBy(F.col("shopping_name_on_opposite_card").alias("name")).agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("shopping_amount_money").alias("amount_sum")
    )
    top = groups.orderBy(F.col("transactions").desc(), F.col("name").asc()).limit(n)
    w = Window.orderBy(F.col("transactions").desc(), F.col("name").asc())
    return top.select(F.row_number().over(w).alias("rank"), "name", "transactions", "amount_sum")


def transaction_amount_quantiles(shopping: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of transaction amounts per category."""
    q = shopping.filter(F.col("shopping_amount_money").isNotNull()).groupBy("shopping_category").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("shopping_amount_money", [0.5, 0.9, 0.99], accuracy).alias("q")
    )
    return q.select("shopping_category", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def approx_distinct_cards_by_bank(cards: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct full card numbers per issuer id (HyperLogLog++)."""
    return cards.groupBy("bankId").agg(F.approx_count_distinct("fullCardNum", rsd).cast("double").alias("cards_estimate"))


def frequent_customers(lines: DataFrame, share: float = 0.01, error: float = 0.001) -> DataFrame:
    """Customer ids holding at least ``share`` of the export lines, found in one bounded-memory pass."""
    count, fields = split_envelope(F.col("line"))
    ids = lines.select(count, fields[1]).filter(F.col("field_count") >= 2)
    return frequent_items(ids, "customerid", share, error).select("customerid", F.col("estimate").alias("lines_estimate"))


def dedupe_export_lines(lines: DataFrame) -> DataFrame:
    """One row per distinct line text: its first copy, first and last arrival, and copies."""
    first = F.struct("received_at", "line_id")
    g = lines.groupBy(line_hash().alias("h"), F.length("line").alias("len")).agg(
        F.min_by("line_id", first).alias("line_id"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
        F.count(F.lit(1)).cast("int").alias("copies"),
    )
    return g.select("line_id", "first_received", "last_received", "copies")


def export_file_audit(orders: DataFrame) -> DataFrame:
    """Per export file: lines by outcome, cards in accepted lines, first and last arrival."""
    rejected = F.col("reject").isNotNull()
    return orders.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.when(rejected, 1).otherwise(0)).cast("bigint").alias("rejected"),
        F.sum(F.when(F.col("order_no") == "order_no", 1).otherwise(0)).cast("bigint").alias("headers"),
        F.sum(F.when((F.col("field_count") == 1) & (F.col("order_no") == ""), 1).otherwise(0)).cast("bigint").alias("blank"),
        F.sum(F.when(rejected, 0).otherwise(1)).cast("bigint").alias("accepted"),
        F.sum(F.size("cards")).cast("bigint").alias("cards"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )


def first_copies(orders: DataFrame) -> DataFrame:
    """Accepted lines with byte-equal repeats removed, keeping each text's earliest copy."""
    acc = S.accepted_orders(orders)
    first = acc.groupBy("line_sha").agg(F.min_by("line_id", F.struct("received_at", "line_id")).alias("line_id"))
    return acc.join(first, "line_id", "left_semi")


def loan_status_history(orders: DataFrame) -> DataFrame:
    """Each order's status across its accepted re-exports, one row per version."""
    rows = first_copies(orders).select("order_no", "line_id", "received_at", "loan_status")
    seq = sequence_within_key(rows, ["order_no"], ["received_at", "line_id"], "loan_status", arrival_bucket())
    changed = F.col("has_prev") & ~F.col("loan_status").eqNullSafe(F.col("prev_value"))
    return seq.select("order_no", F.col("seq").cast("int").alias("version"), "line_id", "received_at", "loan_status", changed.alias("changed"))


def current_versions(orders: DataFrame) -> DataFrame:
    """Per order number, the accepted line with the latest arrival (ties: larger line_id), and its version count."""
    acc = S.accepted_orders(orders)
    keep = ["line_id", "customerid", "created_time", "loan_status", "received_at"]
    best = acc.groupBy("order_no").agg(
        F.max_by(F.struct(*keep, F.size("cards").alias("card_count")), F.struct("received_at", "line_id")).alias("r"),
        F.count(F.lit(1)).cast("int").alias("versions"),
    )
    return best.select("order_no", *[F.col("r")[c].alias(c) for c in keep], "versions", F.col("r.card_count").cast("int").alias("card_count"))


def _sum0(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + F.coalesce(x, F.lit(0.0)))


def order_features(orders: DataFrame) -> DataFrame:
    """One feature row per accepted line, computed from its typed arrays without a shuffle."""
    c = F.col("cards")
    bills = F.flatten(F.transform(c, lambda x: x["bills"]))
    shop = F.flatten(F.transform(bills, lambda b: b["shopping_sheets"]))

    def last_bill_balance(card: Column) -> Column:
        ranked = F.filter(
            F.transform(card["bills"], lambda b, i: F.struct(b["bill_month"].alias("m"), (-i).alias("p"), b["new_balance"].alias("v"))),
            lambda r: r["m"].isNotNull(),
        )
        return F.array_max(ranked)["v"]

    return S.accepted_orders(orders).select(
        "order_no",
        "line_id",
        "received_at",
        "loan_status",
        F.size(c).alias("cards"),
        F.size(F.filter(c, lambda x: x["cardType"] == F.lit(CREDIT_CARD))).alias("credit_cards"),
        _sum0(F.transform(c, lambda x: x["creditLimit"])).alias("credit_limit_sum"),
        _sum0(F.transform(c, lambda x: x["balance"])).alias("balance_sum"),
        _sum0(F.transform(c, last_bill_balance)).alias("last_bill_balance_sum"),
        F.aggregate(bills, F.lit(0).cast("bigint"), lambda a, b: a + F.size(b["installments"])).alias("installments"),
        F.size(shop).cast("bigint").alias("transactions"),
        _sum0(F.transform(shop, lambda s: s["shopping_amount_money"])).alias("transaction_amount_sum"),
        _sum0(F.flatten(F.transform(c, lambda x: F.transform(x["deposits"], lambda d: d["deposit_balance"])))).alias("deposit_balance_sum"),
    )


FEATURE_COLUMNS = [
    "cards", "credit_cards", "credit_limit_sum", "balance_sum", "last_bill_balance_sum",
    "installments", "transactions", "transaction_amount_sum", "deposit_balance_sum",
]


def order_feature_table(orders: DataFrame) -> DataFrame:
    """One feature row per order number, from its current accepted version.

    Features are computed per line first; only the small feature rows take
    part in the per-order ``max_by``.
    """
    feats = order_features(orders)
    best = feats.groupBy("order_no").agg(
        F.max_by(F.struct("loan_status", *FEATURE_COLUMNS), F.struct("received_at", "line_id")).alias("r")
    )
    return best.select("order_no", *[F.col("r")[c].alias(c) for c in ["loan_status", *FEATURE_COLUMNS]])
