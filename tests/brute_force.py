"""Plain-Python statement flattening, written independently of the library.

Tests compare the Spark jobs with these loops over a small table's rows.
Numbers are parsed with ``Decimal`` so integer truncation is exact.
"""

from __future__ import annotations

import json
import re
from decimal import Decimal

CARD = [
    ("balance", "d", "balance"), ("bank_id", "s", "bankId"), ("bank_name", "s", "bankName"),
    ("card_id", "s", "cardId"), ("card_num", "s", "cardNum"), ("card_type", "s", "cardType"),
    ("cash_balance", "d", "cashBalance"), ("cash_limit", "d", "cashLimit"), ("credit_limit", "d", "creditLimit"),
    ("current_bill_amt", "d", "currentBillAmt"), ("current_bill_paid_amt", "d", "currentBillPaidAmt"),
    ("current_bill_remain_amt", "d", "currentBillRemainAmt"),
    ("current_bill_remain_min_payment", "d", "currentBillRemainMinPayment"),
    ("full_card_num", "s", "fullCardNum"), ("name_on_card", "s", "nameOnCard"), ("open_bank", "s", "openBank"),
    ("open_time", "s", "openTime"),
]
BILL = [(k, t, k) for k, t in [
    ("adjust", "d"), ("bank_name", "s"), ("bill_date", "s"), ("bill_id", "s"), ("bill_month", "s"), ("bill_type", "s"),
    ("cash_limit", "d"), ("credit_limit", "d"), ("interest", "d"), ("last_balance", "d"), ("last_payment", "d"),
    ("min_payment", "d"), ("new_balance", "d"), ("new_charges", "d"), ("payment_due_date", "s"),
    ("usd_cash_limit", "d"), ("usd_credit_limit", "d"), ("usd_last_balance", "d"), ("usd_last_payment", "d"),
    ("usd_min_payment", "d"), ("usd_new_balance", "d"), ("usd_new_charges", "d"),
]]
INSTALLMENT = [(k, t, k) for k, t in [
    ("amount_money", "d"), ("currency_type", "s"), ("current_month", "l"), ("handing_fee", "d"),
    ("handingfee_desc", "s"), ("installment_desc", "s"), ("installment_type", "s"), ("post_date", "s"),
    ("shoppingsheet_id", "s"), ("total_month", "l"), ("trans_date", "s"),
]]
SHOPPING = [(k, t, "shopping_" + k) for k, t in [
    ("amount_money", "d"), ("balance", "d"), ("card_num", "s"), ("category", "s"), ("currency_type", "s"),
    ("description", "s"), ("id", "s"), ("name_on_opposite_card", "s"), ("opposite_bank", "s"),
    ("opposite_card_no", "s"), ("order_index", "l"), ("post_date", "s"), ("remark", "s"), ("trans_addr", "s"),
    ("trans_channel", "s"), ("trans_date", "s"), ("trans_method", "s"),
]]
DEPOSIT = [
    ("period", "d", "deposit_period"), ("interest", "d", "deposit_interest"), ("balance", "d", "deposit_balance"),
    ("currency_type", "s", "deposit_currency_type"), ("deposit_type", "s", "deposit_type"),
    ("deposit_date", "s", "deposit_date"), ("due_date", "s", "deposit_due_date"),
    ("period_unit", "s", "deposit_period_unit"),
]
NUMBER = re.compile(r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$")
MISSING = object()


def loads(text):
    def bad_constant(name):
        raise ValueError(name)

    return json.loads(text, parse_float=Decimal, parse_constant=bad_constant)


def number_ok(v) -> bool:
    if v is None or isinstance(v, bool):
        return v is None
    if isinstance(v, (int, Decimal)):
        return True
    if isinstance(v, str):
        return v in ("", "null", "NULL") or bool(NUMBER.match(v.replace(",", "")))
    return False


def as_text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return v
    if isinstance(v, int):
        return str(v)
    if isinstance(v, Decimal):
        return str(v)
    return json.dumps(v, default=str)


def as_double(v):
    if v is None or (isinstance(v, str) and v in ("", "null", "NULL")):
        return None
    if isinstance(v, str):
        return float(v.replace(",", ""))
    return float(v)


def as_long(v):
    if v is None or (isinstance(v, str) and v in ("", "null", "NULL")):
        return None
    if isinstance(v, str):
        return int(Decimal(v.replace(",", "")))
    return int(v)


CONVERT = {"s": as_text, "d": as_double, "l": as_long}


def child_array(obj, key):
    """Elements of a child array, or raise ValueError('child_not_array')."""
    v = obj.get(key)
    if v is None or v == "":
        return []
    if isinstance(v, list):
        return v
    if isinstance(v, str):
        try:
            inner = loads(v)
        except ValueError:
            raise ValueError("child_not_array")
        if isinstance(inner, list):
            return inner
    raise ValueError("child_not_array")


def faults_of(obj, spec, level, children):
    """All (reason, level) faults in one object and below it."""
    found = set()
    for key, kind, _ in spec:
        if kind != "s" and key in obj and not number_ok(obj[key]):
            found.add(("bad_number", level))
    for key, (child_spec, child_level, grand) in children.items():
        try:
            items = child_array(obj, key)
        except ValueError:
            found.add(("child_not_array", child_level))
            continue
        for item in items:
            if not isinstance(item, dict):
                found.add(("element_not_object", child_level))
            else:
                found |= faults_of(item, child_spec, child_level, grand)
    return found


BILL_CHILDREN = {"installments": (INSTALLMENT, "installment", {}), "shopping_sheets": (SHOPPING, "shopping_sheet", {})}
CARD_CHILDREN = {"bills": (BILL, "bill", BILL_CHILDREN), "deposits": (DEPOSIT, "deposit", {})}


def line_faults(line: str):
    """The set of faults of an export line; empty when it is accepted."""
    parts = line.split("\t")
    if len(parts) < 6:
        return {("short_line", "envelope")}
    try:
        cards = loads(parts[5])
    except ValueError:
        return {("payload_not_array", "envelope")}
    if not isinstance(cards, list):
        return {("payload_not_array", "envelope")}
    found = set()
    for card in cards:
        if not isinstance(card, dict):
            found.add(("element_not_object", "card"))
        else:
            found |= faults_of(card, CARD, "card", CARD_CHILDREN)
    return found


def values(obj, spec):
    return tuple(CONVERT[kind](obj.get(key)) for key, kind, _ in spec)


def flatten(rows):
    """The five statement tables as lists of tuples, from (line_id, line) pairs."""
    out = {"cards": [], "bills": [], "installments": [], "shopping_sheets": [], "deposits": []}
    for line_id, line in rows:
        if line_faults(line):
            continue
        parts = line.split("\t")
        for ci, card in enumerate(loads(parts[5])):
            card_row = (line_id, ci, parts[0], parts[2]) + values(card, CARD)
            out["cards"].append(card_row)
            for bi, bill in enumerate(child_array(card, "bills")):
                bill_row = card_row + (bi,) + values(bill, BILL)
                out["bills"].append(bill_row)
                for ii, inst in enumerate(child_array(bill, "installments")):
                    out["installments"].append(bill_row + (ii,) + values(inst, INSTALLMENT))
                for si, shop in enumerate(child_array(bill, "shopping_sheets")):
                    out["shopping_sheets"].append(bill_row + (si,) + values(shop, SHOPPING))
            deps = child_array(card, "deposits")
            for di, dep in enumerate(deps):
                out["deposits"].append(card_row + (di,) + values(dep, DEPOSIT))
            if not deps:
                out["deposits"].append(card_row + (None, 9999.0, 9999.0, 9999.0) + ("9999",) * 5)
    return out
