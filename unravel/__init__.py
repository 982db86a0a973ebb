"""Spec-driven unnesting of nested JSON into flat, typed Spark tables.

The first application is bank-card statement exports: tab-separated loan
order lines whose last field is a JSON array of cards, each card holding
bills (with installment plans and transactions) and deposits.  Everything
runs as DataFrame expressions on Spark; nothing is parsed on the driver.
"""

__all__ = ["spec"]
