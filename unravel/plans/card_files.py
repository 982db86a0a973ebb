"""Card documents read with one schema that is inferred from all of them.

Every value is looked at, not a sample: one distributed aggregation merges the
types that occur.  The merged schema is then what the documents are read with,
one column per key.  A key whose values have no common type keeps them as they
are, in a VARIANT column.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType, VariantType

from unravel.plans.card_documents import card_rows, corrupt_documents, debit_cards, documents, parsed_documents
from unravel.plans.statement_spec import DEBIT_CARD
from unravel.session import work_dir
from unravel.sources.tables import read_lines

HOLDER_KEYS = ("bank_name", "bank_id", "card_type", "name_on_card", "card_id")


def _storable(kind: DataType) -> DataType:
    """The type itself, or VARIANT where a table can't hold it: no fields, or names that differ only in case."""
    if isinstance(kind, ArrayType):
        return ArrayType(_storable(kind.elementType))
    if isinstance(kind, StructType):
        if not kind.fields or len({f.name.lower() for f in kind}) < len(kind.fields):
            return VariantType()
        return StructType([f.__class__(f.name, _storable(f.dataType)) for f in kind])
    return kind


def inferred_fields(values: DataFrame, column: str) -> dict[str, DataType]:
    """Each key of the objects in a VARIANT column, with the one type that fits all its values."""
    found = values.agg(F.schema_of_variant_agg(column)).first()[0]
    if not found.startswith("OBJECT<"):
        return {}
    # The schema of a VARIANT writes structs as OBJECT, and VOID for keys that are only ever null.
    names = {"OBJECT": "STRUCT", "VOID": "STRING"}
    ddl = re.sub(r"`(?:[^`]|``)*`|[^\s`<>,:]+(?=\s*:)|OBJECT(?=<)|VOID\b", lambda m: names.get(m[0], m[0]), found)
    return {f.name: _storable(f.dataType) for f in DataType.fromDDL(ddl)}


def read_with(values: DataFrame, column: str, fields: dict[str, DataType], keep: tuple[str, ...]) -> DataFrame:
    """One column per field of the objects in a VARIANT column; names that differ only in case get a number."""
    members = values.select(*keep, F.try_variant_get(column, "$", "map<string,variant>").alias("members"))
    taken = {k.lower() for k in keep}
    columns: list[Column] = []
    for key, kind in fields.items():
        name, n = key, 1
        while name.lower() in taken:
            n += 1
            name = f"{key}_{n}"
        taken.add(name.lower())
        value = F.try_element_at("members", F.lit(key))
        columns.append((value if isinstance(kind, VariantType) else F.try_variant_get(value, "$", kind.simpleString())).alias(name))
    return members.select(*keep, *columns)


def bill_values(cards: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """One row per object element of the cards' bills arrays, as a VARIANT ``bill``."""
    bills = cards.select(*keep, "card_pos", F.posexplode(F.try_variant_get("card", "$.bills", "array<variant>")).alias("bill_pos", "bill"))
    return bills.where(F.try_variant_get("bill", "$", "struct<>").isNotNull())


def card_bill_all_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the bills of all card documents with a column for every key found in any of them; returns their values.

    One row per bill and key whose value isn't null: ``text`` for strings and
    truth values, ``number`` for numbers, ``items`` for the length of arrays.
    """
    place = ("doc_id", "card_pos", "bill_pos")
    out = work_dir(spark, "all-bill-fields")
    bill_values(card_rows(documents(spark, data_dir))).write.parquet(os.path.join(out, "values"))
    bills = spark.read.parquet(os.path.join(out, "values"))
    read_with(bills, "bill", inferred_fields(bills, "bill"), place).write.parquet(os.path.join(out, "bills"))

    v = F.col("v")
    kind = F.schema_of_variant(v)
    is_number = kind.rlike("^(BIGINT|DOUBLE|FLOAT|DECIMAL)")
    entries = bills.select(*place, F.explode(F.try_variant_get("bill", "$", "map<string,variant>")).alias("field", "v")).where(~F.is_variant_null(v))
    return entries.select(
        *place, "field", F.when(kind.isin("STRING", "BOOLEAN"), F.try_variant_get(v, "$", "string")).alias("text"),
        F.when(is_number, F.try_variant_get(v, "$", "double")).alias("number"), F.size(F.try_variant_get(v, "$", "array<variant>")).alias("items"),
    ).withColumn("items", F.when(F.col("items") >= 0, F.col("items")))


def report_card_files(spark: SparkSession, folder: str, path: str, source_column: str | None = None) -> DataFrame:
    """The whole card-document job on a folder of JSON Lines files.

    Writes ``debit_bills`` and ``debit_holders``, read with the schema inferred
    from all files, and the corrupt lines to ``quarantine``, each row with its
    ``source_file`` (see ``read_lines``).  Returns one row per file with the
    number of its documents, corrupt lines, cards and bills.
    """
    lines = read_lines(spark, folder, source_column).select(F.col("line_id").alias("doc_id"), "source_file", F.col("line").alias("body"))
    parsed_documents(lines).write.parquet(os.path.join(path, "documents"))
    docs = spark.read.parquet(os.path.join(path, "documents"))
    corrupt_documents(docs).write.parquet(os.path.join(path, "quarantine"))
    # A line with a faulty element is set aside whole.
    usable = docs.join(spark.read.parquet(os.path.join(path, "quarantine")).select("doc_id"), "doc_id", "left_anti")
    card_rows(usable).write.parquet(os.path.join(path, "cards"))
    cards = spark.read.parquet(os.path.join(path, "cards"))

    place = ("source_file", "doc_id", "card_pos")
    card_fields = {k: t for k, t in inferred_fields(cards, "card").items() if k in HOLDER_KEYS}
    read_with(debit_cards(cards), "card", card_fields, place).write.parquet(os.path.join(path, "debit_holders"))
    bills = bill_values(cards, ("source_file", "doc_id"))
    fields = inferred_fields(bills, "bill")
    read_with(bill_values(debit_cards(cards), ("source_file", "doc_id")), "bill", fields, (*place, "bill_pos")).write.parquet(os.path.join(path, "debit_bills"))

    objects = F.filter(F.try_variant_get("card", "$.bills", "array<variant>"), lambda b: F.try_variant_get(b, "$", "struct<>").isNotNull())
    count = F.when(objects.isNotNull(), F.size(objects)).otherwise(0)
    debit = F.coalesce(F.try_variant_get("card", "$.card_type", "string") == DEBIT_CARD, F.lit(False))
    per_card = cards.select("source_file", count.alias("n"), debit.alias("debit")).groupBy("source_file").agg(
        F.count("*").alias("cards"), F.count_if("debit").alias("debit_cards"), F.sum("n").alias("bills"), F.sum(F.when(F.col("debit"), F.col("n")).otherwise(0)).alias("debit_bills")
    )
    corrupt = spark.read.parquet(os.path.join(path, "quarantine")).groupBy("source_file").agg(F.count("*").alias("corrupt"))
    per_file = docs.groupBy("source_file").agg(F.count("*").alias("documents")).join(corrupt, "source_file", "left").join(per_card, "source_file", "left")
    return per_file.select("source_file", *per_file.columns[1:]).fillna(0)
