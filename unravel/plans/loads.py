"""Table-writing jobs: the whole export job, the nested landing and repeatable file loads.

Every job parses each line once into the typed nested orders, writes that,
and derives the five statement tables and the rejects from the written
copy, so a lost executor re-reads Parquet instead of re-parsing JSON.
Output folders live under the shared ``spark.checkpoint.dir`` folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from unravel.plans import statements as S
from unravel.plans.statement_spec import TABLE_NAMES
from unravel.session import work_dir
from unravel.sinks.landing import exists
from unravel.sources.tables import read_lines, read_table, spread

EXPORTS = "loan_exports"
RAW_COLUMNS = ("bills", "deposits", "installments", "shopping_sheets")
#: Rows of one card repeat its texts.  A dictionary with room for them stores each text once, and Zstandard shrinks what repeats beyond it.
REPEATED_TEXTS = {"compression": "zstd", "parquet.dictionary.page.size": str(16 << 20)}


def write_tables(tables: dict[str, DataFrame], path: str, fmt: str = "parquet", mode: str = "errorifexists", **options: str) -> dict[str, str]:
    """Write each table to ``<path>/<name>`` with the writer's ``options``; returns the folder of each."""
    out = {}
    for name, df in tables.items():
        target = os.path.join(path, name)
        df.write.format(fmt).mode(mode).options(**options).save(target)
        out[name] = target
    return out


def flatten_statements(lines: DataFrame, path: str, on_error: str = "quarantine", key: str = "line_id") -> dict[str, str]:
    """Validate, land and flatten export lines into the five statement tables and a rejects table.

    With ``on_error='fail'`` the first rejected line stops the job before
    any table is written; with ``'quarantine'`` rejects are written with
    their reason, level and text.  ``key`` is the line column that the tables
    carry to tell where a row came from.
    """
    nested_path = os.path.join(path, "orders")
    S.nest_orders(lines).drop("data").write.parquet(nested_path)
    return flatten_landed(lines.sparkSession.read.parquet(nested_path), path, on_error, key)


def flatten_landed(nested: DataFrame, path: str, on_error: str = "quarantine", key: str = "line_id") -> dict[str, str]:
    """Write the five statement tables and rejects from landed nested orders."""
    extra = () if key == "line_id" else (key,)
    rejected = S.rejects(nested, extra)
    if on_error == "fail":
        first = rejected.select(key, "reason", "level").limit(1).collect()
        if first:
            r = first[0]
            raise ValueError(f"export line of {key} {r[key]} rejected: {r.reason} at {r.level}")
    tables = S.statement_tables(nested, extra) | {"rejects": rejected}
    return write_tables({n: t.select(key, *(c for c in t.columns if c not in ("line_id", key))) for n, t in tables.items()}, path)


def flatten_export_files(spark: SparkSession, folder: str, path: str, source_column: str | None = None, on_error: str = "quarantine") -> dict[str, str]:
    """The whole export job on a folder of tab-separated text files; the tables carry each row's ``source_file``.

    See ``read_lines`` for ``source_column``.  Nothing is deduplicated, and the
    order of lines or the way that files are split doesn't change the rows.
    """
    return flatten_statements(read_lines(spark, folder, source_column), path, on_error, key="source_file")


def full_width_statement_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the five tables with their ancestors' child arrays as text; returns each text column's rows and array elements.

    The rows are counted as they are written, so the tables, far larger than the exports, are not read again.
    """
    from unravel.plans.exports import orders

    tables, counts = {}, {}
    for name, table in S.full_width_tables(orders(spark, data_dir, keep_raw=True)).items():
        elements = {c: f"{c}_elements" for c in RAW_COLUMNS if c in table.columns}
        counts[name] = Observation()
        sums = (F.coalesce(F.sum(n), F.lit(0)).alias(c) for c, n in elements.items())
        tables[name] = table.observe(counts[name], F.count("*").alias("row_count"), *sums).drop(*elements.values())
    write_tables(tables, work_dir(spark, "full-width"), **REPEATED_TEXTS)
    found = {name: count.get for name, count in counts.items()}
    rows = [(name, c, n["row_count"], n[c]) for name, n in found.items() for c in RAW_COLUMNS if c in n]
    return spark.createDataFrame(rows, "table_name string, raw_column string, row_count bigint, elements bigint")


def _counts(spark: SparkSession, written: dict[str, str]) -> DataFrame:
    parts = [spark.read.parquet(p).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count") for n, p in written.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def statement_export_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole export job over ``loan_exports``; returns the rows written per table."""
    from unravel.plans.exports import orders

    out = work_dir(spark, "statements")
    written = flatten_landed(orders(spark, data_dir), out)
    return _counts(spark, {n: written[n] for n in (*TABLE_NAMES, "rejects")})


def export_to_nested_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land accepted lines as a typed nested order table; returns card and bill counts per line."""
    from unravel.plans.exports import orders

    out = work_dir(spark, "nested-orders")
    orders(spark, data_dir).filter(F.col("reject").isNull()).drop("line").write.parquet(out)
    landed = spark.read.parquet(out)
    return landed.select(
        "line_id",
        "order_no",
        F.size("cards").alias("cards"),
        F.aggregate("cards", F.lit(0).cast("bigint"), lambda acc, c: acc + F.size(c["bills"])).alias("bills"),
    )


def load_new_files(lines: DataFrame, path: str) -> DataFrame:
    """Load every export file not loaded before into the statement tables under ``path``.

    Safe to rerun.  Each run's rows go to ``<table>/load_run=<n>`` and the
    run's files are recorded in ``_loaded/load_run=<n>`` only after all its
    tables are written.  Readers take only runs that are recorded, and a
    run that crashed before recording is redone under the same number, so
    no file is lost or loaded twice.  Returns the loaded-files table.
    """
    spark = lines.sparkSession
    loaded_path = os.path.join(path, "_loaded")
    if exists(spark, loaded_path):
        loaded = spark.read.parquet(loaded_path)
        last = loaded.agg(F.max("load_run")).first()[0] or 0
    else:
        loaded, last = None, 0
    run = last + 1
    new_lines = lines if loaded is None else lines.join(loaded.select("source_file"), "source_file", "left_anti")
    nested_path = os.path.join(path, "_orders", f"load_run={run}")
    S.nest_orders(new_lines).drop("data").write.mode("overwrite").parquet(nested_path)
    nested = spark.read.parquet(nested_path)
    tables = S.statement_tables(nested)
    tables["rejects"] = S.rejects(nested)
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(os.path.join(path, name, f"load_run={run}"))
    files = nested.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(F.when(F.col("reject").isNull(), 1).otherwise(0)).cast("bigint").alias("accepted")
    )
    files.withColumn("load_run", F.lit(run)).select("source_file", "lines", "accepted").write.mode("overwrite").parquet(
        os.path.join(loaded_path, f"load_run={run}")
    )
    return spark.read.parquet(loaded_path)


def loaded_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """A statement table of a repeatable load: only rows of recorded runs."""
    runs = spark.read.parquet(os.path.join(path, "_loaded")).select("load_run").distinct()
    return spark.read.parquet(os.path.join(path, name)).join(runs, "load_run", "left_semi")


def incremental_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the repeatable file load twice over ``loan_exports``; the second run finds nothing new."""
    out = work_dir(spark, "file-loads")
    lines = spread(read_table(spark, data_dir, EXPORTS))
    load_new_files(lines, out)
    result = load_new_files(lines, out)
    return result.select("source_file", "lines", "accepted", F.col("load_run").cast("int").alias("load_run"))
