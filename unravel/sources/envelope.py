"""Tab-separated export envelopes.

An export line is ``order_no \\t customerid \\t created_time \\t
effective_date \\t loan_status \\t data``.  Lines are split at every tab
with no quoting (a leading double quote is literal), so ``split`` is used
rather than the CSV reader, which would treat quotes and empty fields
specially.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ENVELOPE_FIELDS = ("order_no", "customerid", "created_time", "effective_date", "loan_status", "data")


def split_envelope(line: F.Column, names: Sequence[str] = ENVELOPE_FIELDS) -> tuple[F.Column, list[F.Column]]:
    """The number of tab pieces of ``line`` and its first pieces, named.

    A piece beyond the end of the line is NULL; extra pieces are ignored.
    """
    parts = F.split(line, "\t", -1)
    return F.size(parts).alias("field_count"), [F.get(parts, i).alias(n) for i, n in enumerate(names)]


def parse_envelope(lines: DataFrame, keep: Sequence[str] = ("line_id",)) -> DataFrame:
    """One row per line: ``keep`` columns, ``field_count`` and the six envelope fields, texts exact."""
    count, fields = split_envelope(F.col("line"))
    return lines.select(*keep, count, *fields)
