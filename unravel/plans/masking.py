"""Statement tables for analysts, without readable card numbers and names."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from unravel.plans import statements as S
from unravel.plans.exports import orders
from unravel.plans.loads import write_tables
from unravel.session import work_dir

#: Columns that identify a person or a card.
MASKED = ("cardNum", "fullCardNum", "nameOnCard", "shopping_card_num", "shopping_opposite_card_no", "shopping_name_on_opposite_card")
_BLOCK = 64


def token(text: Column, key: bytes) -> Column:
    """HMAC-SHA256 of a text in hexadecimal: equal for equal texts, and without the key nobody can try out texts.  NULL stays NULL."""
    if not 16 <= len(key) <= _BLOCK:
        raise ValueError("the key must have 16 to 64 bytes")
    inner, outer = (F.lit(bytes(b ^ pad for b in key.ljust(_BLOCK, b"\0"))) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, F.encode(text, "UTF-8")), 256))), 256)


def masked(table: DataFrame, key: bytes) -> DataFrame:
    """``table`` with tokens in place of the texts of all ``MASKED`` columns that it has."""
    return table.withColumns({c: token(F.col(c), key) for c in table.columns if c in MASKED})


def masked_statement_tables(spark: SparkSession, data_dir: str, key: bytes | None = None) -> DataFrame:
    """Write the five masked statement tables; returns the masked transactions.

    Tables written under one key join with each other.  Without a ``key`` a new
    one is drawn and forgotten, so such tables join only among themselves.
    """
    key = key or secrets.token_bytes(32)
    tables = S.statement_tables(orders(spark, data_dir))
    written = write_tables({name: masked(table, key) for name, table in tables.items()}, work_dir(spark, "masked-statements"))
    return spark.read.parquet(written["shopping_sheets"]).select(
        "line_id", "card_pos", "bill_pos", "shopping_pos", "cardId", "cardNum", "fullCardNum", "nameOnCard", "shopping_id", "shopping_amount_money",
        "shopping_card_num", "shopping_opposite_card_no", "shopping_name_on_opposite_card",
    )
