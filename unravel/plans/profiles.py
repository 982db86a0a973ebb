"""Person documents read with declared schemas, without inference.

A person is ``{name, age, hobby}`` with ``hobby`` a map from id to
``{first, second}``.  The list schema reads a document's ``key`` as a list of
persons, the map schema as a map from id to person.  A document counts only if
its text is exactly one JSON object.  Inside it, a value that doesn't fit becomes
NULL and the rest stays, while a flag tells that something didn't fit, so a missing
value and a misfit are never confused.  Of repeated keys the last one counts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from unravel.functions import json as J
from unravel.session import work_dir
from unravel.sources.tables import read_table, spread

PROFILES = "profile_docs"


def _member(v: Column, key: str, kind: str = "variant") -> Column:
    return F.try_variant_get(v, f"$['{key}']", kind)


def _is_object(v: Column) -> Column:
    return F.try_variant_get(v, "$", "struct<>").isNotNull()


def _age(person: Column) -> Column:
    """The age if it is a JSON integer in int range."""
    return F.when(F.schema_of_variant(_member(person, "age")) == "BIGINT", _member(person, "age", "int"))


def _hobbies(person: Column) -> Column:
    """The hobby entries, null entries kept; NULL unless the hobby is an object of objects and nulls."""
    entries = _member(person, "hobby", "map<string,variant>")
    shaped = F.forall(F.map_values(entries), lambda h: J.is_null(h) | _is_object(h))
    entry = lambda h: F.when(_is_object(h), F.struct(_member(h, "first", "string").alias("first"), _member(h, "second", "string").alias("second")))
    return F.when(shaped, F.transform_values(entries, lambda _, h: entry(h)))


def _person(v: Column) -> Column:
    """One person; NULL for anything but an object."""
    return F.when(_is_object(v), F.struct(_member(v, "name", "string").alias("name"), _age(v).alias("age"), _hobbies(v).alias("hobby")))


def _hobby_fits(person: Column) -> Column:
    return J.is_null(_member(person, "hobby")) | _hobbies(person).isNotNull()


def _fits(v: Column) -> Column:
    """True for a null and for a person of which every value fits."""
    return J.is_null(v) | (_is_object(v) & (J.is_null(_member(v, "age")) | _age(v).isNotNull()) & _hobby_fits(v))


def parsed_profiles(docs: DataFrame, column: str = "body") -> DataFrame:
    """``doc_id``, the text, ``is_document`` (it is one JSON object), and its ``key`` as a VARIANT, an ``items`` array and a ``members`` map."""
    parsed = J.select_parsed(docs, "doc_id", column, J.wrapped(F.col(column)).alias("w"))
    document = J.holds_one_value(F.col("w")) & _is_object(J.in_wrapped(F.col("w")))
    keyed = parsed.select("doc_id", column, document.alias("is_document"), F.when(document, _member(J.in_wrapped(F.col("w")), "key")).alias("key"))
    return keyed.select("*", F.try_variant_get("key", "$", "array<variant>").alias("items"), F.try_variant_get("key", "$", "map<string,variant>").alias("members"))


def persons_of_list(parsed: DataFrame) -> DataFrame:
    """One row per person of the documents whose key is a list; null elements and others that are no objects give none."""
    exploded = parsed.select("doc_id", F.posexplode("items").alias("pos", "v")).where(_is_object(F.col("v")))
    return exploded.select("doc_id", "pos", _person(F.col("v")).alias("p")).select("doc_id", "pos", "p.*")


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return parsed_profiles(spread(read_table(spark, data_dir, PROFILES)))


def parse_json_array_of_struct(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per person of documents whose key is a list of persons."""
    hobbies = F.when(F.col("hobby").isNotNull(), F.size("hobby"))
    return persons_of_list(documents(spark, data_dir)).select("doc_id", "pos", "name", "age", hobbies.alias("hobby_count"))


def select_nested_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """The parsed person list of each document as one nested column."""
    return documents(spark, data_dir).select("doc_id", F.transform("items", _person).alias("key"))


def parse_json_permissive(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per document: persons in the list, and the text when something in it does not fit."""
    fits = F.col("is_document") & (J.is_null(F.col("key")) | F.coalesce(F.forall("items", _fits), F.lit(False)))
    return documents(spark, data_dir).select(
        "doc_id", F.when(F.col("items").isNotNull(), F.size("items")).alias("key_persons"), F.when(~fits, F.col("body")).alias("corrupt_text")
    )


def profile_hobbies_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per person and hobby entry; a person without hobbies gives one row of NULLs."""
    rows = persons_of_list(documents(spark, data_dir)).select("doc_id", "pos", "name", F.explode_outer("hobby").alias("hobby_key", "h"))
    return rows.select("doc_id", "pos", "name", "hobby_key", "h.first", "h.second")


def parse_json_map_of_struct(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per document, person key and hobby key, for documents whose key is a map of persons.

    A person that is null, or whose hobby is missing, null or empty, gives one
    row without a hobby.  A document with any other person or hobby gives no rows.
    """
    shaped = F.forall(F.map_values("members"), lambda p: J.is_null(p) | (_is_object(p) & _hobby_fits(p)))
    people = documents(spark, data_dir).where(shaped).select("doc_id", F.explode("members").alias("person_key", "v"))
    typed = people.select("doc_id", "person_key", _person(F.col("v")).alias("p"))
    rows = typed.select("doc_id", "person_key", "p.name", "p.age", F.explode_outer("p.hobby").alias("hobby_key", "h"))
    return rows.select("doc_id", "person_key", "name", "age", "hobby_key", "h.first", "h.second")


def profile_document_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both declared schemas on every document: which one conforms fully, and its person count.

    Documents that conform to neither are also written with their text, for review.
    """
    docs = documents(spark, data_dir)
    list_ok = F.coalesce(F.forall("items", _fits), F.lit(False))
    map_ok = F.coalesce(F.forall(F.map_values("members"), _fits), F.lit(False))
    persons = F.when(list_ok, F.size("items")).when(map_ok, F.size("members"))
    out = work_dir(spark, "profiles")
    docs.select("doc_id", "body", list_ok.alias("list_ok"), map_ok.alias("map_ok"), persons.alias("persons")).write.parquet(os.path.join(out, "judged"))
    judged = spark.read.parquet(os.path.join(out, "judged"))
    judged.where("not list_ok and not map_ok").select("doc_id", "body").write.parquet(os.path.join(out, "review"))
    return judged.drop("body")
