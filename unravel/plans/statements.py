"""Statement exports to flat tables: cards, bills, installments, transactions, deposits.

``nest_orders`` parses each export line once: it splits the envelope,
parses the payload into a VARIANT, validates every level and types every
value in one per-row projection.  The five flat tables are generators over
its typed arrays, so deriving all of them costs one parse per line and no
shuffle.  Rejected lines keep their reason and text and contribute no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unravel.functions import json as J
from unravel.operators.nest import fault, first_fault, nest_array, no_fault, raw_type, strip_faults_sql
from unravel.operators.unnest import explode_level
from unravel.plans.statement_spec import (
    BILL,
    CARD,
    DEPOSIT,
    DEPOSIT_SENTINEL_NUMBER,
    DEPOSIT_SENTINEL_TEXT,
    INSTALLMENT,
    SHOPPING_SHEET,
)
from unravel.sources.envelope import split_envelope
from unravel.spec import DOUBLE, Level

ORDER_COLUMNS = ["line_id", "order_no", "created_time"]


def nest_orders(lines: DataFrame, keep_raw: bool = False, keep: tuple[str, ...] | None = None) -> DataFrame:
    """Validate and type export lines into one nested row per line.

    ``lines`` needs ``line_id`` and ``line``; other columns listed in
    ``keep`` (default: all but ``line``) are carried along.  The result has
    ``field_count``, the six envelope texts, ``reject`` (a struct of reason
    and level, NULL for accepted lines), ``line_sha`` (a SHA-256 digest of the
    exact line text, for finding repeated deliveries), ``line`` for rejected lines only,
    and ``cards``: the typed card array, each card holding typed ``bills``
    (each with ``installments`` and ``shopping_sheets``) and ``deposits``.
    Rejected lines get an empty ``cards`` array.  Each card also lists its
    ``unknown_keys``: keys the card spec does not read (exact, case-sensitive),
    to watch for schema drift.
    """
    if keep is None:
        keep = tuple(c for c in lines.columns if c != "line")
    count, fields = split_envelope(F.col("line"))
    env = lines.select(*keep, "line", count, *fields)
    parsed = J.select_parsed(env, "*", J.wrapped(F.col("data")).alias("_v"))
    raw_cards = J.in_wrapped(F.col("_v"), f"array<{raw_type(CARD)}>")
    payload_ok = J.holds_one_value(F.col("_v")) & raw_cards.isNotNull()
    read_keys = F.array(*[F.lit(k) for k in READ_CARD_KEYS])
    key_maps = J.in_wrapped(F.col("_v"), "array<map<string,variant>>")
    extra_keys = F.transform(key_maps, lambda m: F.array_except(F.map_keys(m), read_keys))
    staged = J.select_parsed(parsed, *env.columns, payload_ok.alias("_payload_ok"), raw_cards.alias("_raw"), extra_keys.alias("_extra"))
    typed = J.select_parsed(staged, *env.columns, "_payload_ok", "_extra", nest_array("_raw", CARD, keep_raw).alias("_cards"))
    reject = (
        F.when(F.col("field_count") < 6, fault("short_line", "envelope"))
        .when(~F.col("_payload_ok"), fault("payload_not_array", "envelope"))
        .otherwise(F.coalesce(first_fault(F.col("_cards")), no_fault()))
    )
    with_reject = typed.select(*env.columns, "_cards", "_extra", reject.alias("reject"))
    accepted = F.col("reject").isNull()
    out = [c for c in env.columns if c != "line"]
    return with_reject.select(
        *out,
        F.sha2(F.col("line"), 256).alias("line_sha"),
        "reject",
        F.when(~accepted, F.col("line")).alias("line"),
        F.when(accepted, F.zip_with(F.expr(strip_faults_sql("_cards", CARD, keep_raw)), F.col("_extra"), lambda c, k: c.withField("unknown_keys", k)))
        .otherwise(F.array())
        .alias("cards"),
    )


# Card keys the card table reads, plus its two child arrays.
READ_CARD_KEYS = tuple(f.key for f in CARD.fields) + tuple(key for key, _ in CARD.children)


def accepted_orders(nested: DataFrame) -> DataFrame:
    """The lines of ``nest_orders`` that were not rejected."""
    return nested.filter(F.col("reject").isNull())


def rejects(nested: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per rejected line: ``line_id``, ``extra`` line columns, ``order_no``, ``reason``, ``level`` and the line text."""
    return nested.filter(F.col("reject").isNotNull()).select(
        "line_id", *extra, "order_no", F.col("reject.reason").alias("reason"), F.col("reject.level").alias("level"), "line"
    )


def card_rows(orders: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Accepted orders to one row per card, keeping the card's typed child arrays.

    Rejected lines carry an empty ``cards`` array, so no filter is needed:
    a filter on the computed ``reject`` column would be pushed below the
    projection and make Spark evaluate the whole parse twice.
    """
    parents = ["line_id", *extra, "order_no", "created_time"]
    rows = explode_level(orders, "cards", CARD, parents)
    head = ["line_id", "card_pos", "order_no", "created_time", *extra]
    rest = [c for c in rows.columns if c not in head]
    return rows.select(*head, *rest)


def _columns(df: DataFrame, drop: tuple[str, ...]) -> list[str]:
    return [c for c in df.columns if c not in drop]


CARD_CHILDREN = ("bills", "deposits", "bills_json", "deposits_json", "unknown_keys")
BILL_CHILDREN = ("installments", "shopping_sheets", "installments_json", "shopping_sheets_json")


def cards(orders: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per card of every accepted line (see ``CARD`` for the columns).

    ``extra`` names further line columns (such as ``received_at``) to repeat.
    """
    rows = card_rows(orders, extra)
    return rows.select(*_columns(rows, CARD_CHILDREN))


def bill_rows(card_rows_df: DataFrame) -> DataFrame:
    """Cards to one row per bill, card columns repeated, bill child arrays kept."""
    parents = _columns(card_rows_df, ("bills", "deposits"))
    return explode_level(card_rows_df, "bills", BILL, parents)


def bills(orders: DataFrame, keep_raw: bool = False, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per bill, every card column repeated.

    With ``keep_raw`` (needs ``nest_orders(..., keep_raw=True)``) the card's
    ``bills`` and ``deposits`` texts and the bill's ``installments`` and
    ``shopping_sheets`` texts are added, as the full-width table carries them.
    """
    rows = bill_rows(card_rows(orders, extra))
    if not keep_raw:
        return rows.select(*_columns(rows, CARD_CHILDREN + BILL_CHILDREN))
    card_cols = ["line_id", "card_pos", "order_no", "created_time", *extra] + CARD.columns()
    bill_cols = [BILL.pos] + BILL.columns()
    return rows.select(
        *card_cols,
        F.col("bills_json").alias("bills"),
        F.col("deposits_json").alias("deposits"),
        *bill_cols,
        F.col("installments_json").alias("installments"),
        F.col("shopping_sheets_json").alias("shopping_sheets"),
    )


def installments(orders: DataFrame, outer: bool = False, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per installment plan, every bill column repeated.

    With ``outer`` a bill without plans gives one row of NULL plan fields.
    """
    rows = bill_rows(card_rows(orders, extra))
    parents = _columns(rows, CARD_CHILDREN + BILL_CHILDREN)
    return explode_level(rows, "installments", INSTALLMENT, parents, outer=outer, keep_children=False)


def shopping_sheets(orders: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per card transaction, every bill column repeated."""
    rows = bill_rows(card_rows(orders, extra))
    parents = _columns(rows, CARD_CHILDREN + BILL_CHILDREN)
    return explode_level(rows, "shopping_sheets", SHOPPING_SHEET, parents, keep_children=False)


def deposit_defaults() -> dict:
    """Values of the one deposit row a card without deposits gets."""
    return {
        f.column: (DEPOSIT_SENTINEL_NUMBER if f.kind == DOUBLE else DEPOSIT_SENTINEL_TEXT) for f in DEPOSIT.fields
    }


def deposits(orders: DataFrame, sentinel: bool = True, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per deposit, every card column repeated.

    With ``sentinel`` a card without deposits gets one row with a NULL
    ``deposit_pos``, 9999.0 in the numbers and '9999' in the texts, so every
    card appears; without it such cards give no row.
    """
    rows = card_rows(orders, extra)
    parents = _columns(rows, CARD_CHILDREN)
    return explode_level(
        rows, "deposits", DEPOSIT, parents, outer=sentinel, defaults=deposit_defaults() if sentinel else None, keep_children=False
    )


def statement_tables(orders: DataFrame, extra: tuple[str, ...] = ()) -> dict[str, DataFrame]:
    """The five statement tables, by name, from one ``nest_orders`` result; ``extra`` line columns are repeated in each."""
    return {
        "cards": cards(orders, extra),
        "bills": bills(orders, extra=extra),
        "installments": installments(orders, extra=extra),
        "shopping_sheets": shopping_sheets(orders, extra),
        "deposits": deposits(orders, extra=extra),
    }


def full_width_tables(raw_orders: DataFrame) -> dict[str, DataFrame]:
    """The five statement tables with their ancestors' child arrays as JSON text (needs ``nest_orders(..., keep_raw=True)``).

    Every table has the card's ``bills`` and ``deposits`` texts; those below a
    card's bills also have the bill's ``installments`` and ``shopping_sheets``.
    Each text is repeated in every row below it, so the tables are many times
    larger than their input: write them only for consumers that need the texts.
    For each text there is also the number of its elements, as ``<text>_elements``,
    counted once for the card or bill and not for every row below it.
    """

    def counted(rows: DataFrame, *texts: str) -> DataFrame:
        return rows.withColumns({f"{t}_elements": F.json_array_length(f"{t}_json") for t in texts})

    card = counted(card_rows(raw_orders), "bills", "deposits")
    bill = counted(bill_rows(card), "installments", "shopping_sheets")
    typed = ("bills", "deposits", "installments", "shopping_sheets", "unknown_keys")

    def below(rows: DataFrame, column: str, level: Level, **options) -> DataFrame:
        return explode_level(rows, column, level, _columns(rows, typed), keep_children=False, **options)

    tables = {
        "cards": card.drop(*typed),
        "bills": bill.drop(*typed),
        "installments": below(bill, "installments", INSTALLMENT),
        "shopping_sheets": below(bill, "shopping_sheets", SHOPPING_SHEET),
        "deposits": below(card, "deposits", DEPOSIT, outer=True, defaults=deposit_defaults()),
    }
    return {name: t.withColumnsRenamed({c: c.removesuffix("_json") for c in t.columns}) for name, t in tables.items()}
