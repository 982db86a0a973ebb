"""The bank-card statement model: every key read at every level.

Card columns are camelCase and bill columns keep their JSON names, so only
case separates ``bankName`` (the card's) from ``bank_name`` (the bill's).
Transaction columns take a ``shopping_`` prefix and deposit columns a
``deposit_`` prefix unless the key already has it.  ``handing_fee`` and
``handingfee_desc`` are the feed's own spellings.
"""

from __future__ import annotations

from unravel.spec import DOUBLE, LONG, STRING, Field, Level

# Installment plans of a bill, in output order.
INSTALLMENT = Level(
    name="installment",
    pos="installment_pos",
    fields=(
        Field("amount_money", DOUBLE),
        Field("currency_type", STRING),
        Field("current_month", LONG),
        Field("handing_fee", DOUBLE),
        Field("handingfee_desc", STRING),
        Field("installment_desc", STRING),
        Field("installment_type", STRING),
        Field("post_date", STRING),
        Field("shoppingsheet_id", STRING),
        Field("total_month", LONG),
        Field("trans_date", STRING),
    ),
)

# Card transactions of a bill, in output order, all prefixed "shopping_".
SHOPPING_SHEET = Level(
    name="shopping_sheet",
    pos="shopping_pos",
    fields=(
        Field("amount_money", DOUBLE, "shopping_amount_money"),
        Field("balance", DOUBLE, "shopping_balance"),
        Field("card_num", STRING, "shopping_card_num"),
        Field("category", STRING, "shopping_category"),
        Field("currency_type", STRING, "shopping_currency_type"),
        Field("description", STRING, "shopping_description"),
        Field("id", STRING, "shopping_id"),
        Field("name_on_opposite_card", STRING, "shopping_name_on_opposite_card"),
        Field("opposite_bank", STRING, "shopping_opposite_bank"),
        Field("opposite_card_no", STRING, "shopping_opposite_card_no"),
        Field("order_index", LONG, "shopping_order_index"),
        Field("post_date", STRING, "shopping_post_date"),
        Field("remark", STRING, "shopping_remark"),
        Field("trans_addr", STRING, "shopping_trans_addr"),
        Field("trans_channel", STRING, "shopping_trans_channel"),
        Field("trans_date", STRING, "shopping_trans_date"),
        Field("trans_method", STRING, "shopping_trans_method"),
    ),
)

# Monthly bills of a card, in output order.
BILL = Level(
    name="bill",
    pos="bill_pos",
    fields=(
        Field("adjust", DOUBLE),
        Field("bank_name", STRING),
        Field("bill_date", STRING),
        Field("bill_id", STRING),
        Field("bill_month", STRING),
        Field("bill_type", STRING),
        Field("cash_limit", DOUBLE),
        Field("credit_limit", DOUBLE),
        Field("interest", DOUBLE),
        Field("last_balance", DOUBLE),
        Field("last_payment", DOUBLE),
        Field("min_payment", DOUBLE),
        Field("new_balance", DOUBLE),
        Field("new_charges", DOUBLE),
        Field("payment_due_date", STRING),
        Field("usd_cash_limit", DOUBLE),
        Field("usd_credit_limit", DOUBLE),
        Field("usd_last_balance", DOUBLE),
        Field("usd_last_payment", DOUBLE),
        Field("usd_min_payment", DOUBLE),
        Field("usd_new_balance", DOUBLE),
        Field("usd_new_charges", DOUBLE),
    ),
    children=(("installments", INSTALLMENT), ("shopping_sheets", SHOPPING_SHEET)),
)

# Sentinel values of the single deposit row of a card without deposits.
DEPOSIT_SENTINEL_NUMBER = 9999.0
DEPOSIT_SENTINEL_TEXT = "9999"

# Deposits of a card, in output order.
DEPOSIT = Level(
    name="deposit",
    pos="deposit_pos",
    fields=(
        Field("period", DOUBLE, "deposit_period"),
        Field("interest", DOUBLE, "deposit_interest"),
        Field("balance", DOUBLE, "deposit_balance"),
        Field("currency_type", STRING, "deposit_currency_type"),
        Field("deposit_type", STRING, "deposit_type"),
        Field("deposit_date", STRING, "deposit_date"),
        Field("due_date", STRING, "deposit_due_date"),
        Field("period_unit", STRING, "deposit_period_unit"),
    ),
)

# Cards of a loan order, in output order.
CARD = Level(
    name="card",
    pos="card_pos",
    fields=(
        Field("balance", DOUBLE, "balance"),
        Field("bank_id", STRING, "bankId"),
        Field("bank_name", STRING, "bankName"),
        Field("card_id", STRING, "cardId"),
        Field("card_num", STRING, "cardNum"),
        Field("card_type", STRING, "cardType"),
        Field("cash_balance", DOUBLE, "cashBalance"),
        Field("cash_limit", DOUBLE, "cashLimit"),
        Field("credit_limit", DOUBLE, "creditLimit"),
        Field("current_bill_amt", DOUBLE, "currentBillAmt"),
        Field("current_bill_paid_amt", DOUBLE, "currentBillPaidAmt"),
        Field("current_bill_remain_amt", DOUBLE, "currentBillRemainAmt"),
        Field("current_bill_remain_min_payment", DOUBLE, "currentBillRemainMinPayment"),
        Field("full_card_num", STRING, "fullCardNum"),
        Field("name_on_card", STRING, "nameOnCard"),
        Field("open_bank", STRING, "openBank"),
        Field("open_time", STRING, "openTime"),
    ),
    children=(("bills", BILL), ("deposits", DEPOSIT)),
)

# The text value of a debit card's card_type.
DEBIT_CARD = "借记卡"
# The text value of a credit card's card_type.
CREDIT_CARD = "信用卡"

# Envelope fields of an export line, by tab position.
ENVELOPE_FIELDS = ("order_no", "customerid", "created_time", "effective_date", "loan_status", "data")

# Envelope columns repeated on every statement row.
ORDER_COLUMNS = ("line_id", "order_no", "created_time")

# Statement table names, in write order.
TABLE_NAMES = ("cards", "bills", "installments", "shopping_sheets", "deposits")
