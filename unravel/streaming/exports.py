"""Structured Streaming jobs over arriving export lines and card documents.

Each job reads a folder of Parquet files as a stream and writes with
``foreachBatch``: every micro-batch writes its output to a
``batch=<id>`` partition in overwrite mode.  A batch replayed after a crash
has the same id and the same input (the source offsets are in the
checkpoint), so it replaces its own earlier output: nothing is lost and
nothing is applied twice.  What later batches need to know of earlier ones
stands in those partitions too.

Each ``run_*`` function processes everything available now and returns
when done, so it can be scheduled like a batch job and resumed later from
the same checkpoint.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from unravel.plans import card_documents as CD
from unravel.plans import statements as S
from unravel.plans.statement_spec import TABLE_NAMES
from unravel.sources.tables import spread


def _stream(spark: SparkSession, source_dir: str, schema: StructType, files_per_batch: int) -> DataFrame:
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)


def _run(stream: DataFrame, handler, checkpoint_dir: str) -> None:
    """Hand each batch to ``handler``, its rows dealt over the cores: a batch is often a single file."""
    query = stream.writeStream.foreachBatch(lambda batch, i: handler(spread(batch), i)).option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
    query.awaitTermination()


def _batch_path(out_dir: str, name: str, batch_id: int) -> str:
    return os.path.join(out_dir, name, f"batch={batch_id}")


def _write_statements(lines: DataFrame, out_dir: str, batch_id: int) -> None:
    """Flatten one batch of export lines into its partition of the five statement tables and rejects."""
    nested_path = _batch_path(out_dir, "_orders", batch_id)
    S.nest_orders(lines).drop("data").write.mode("overwrite").parquet(nested_path)
    nested = lines.sparkSession.read.parquet(nested_path)
    tables = S.statement_tables(nested)
    tables["rejects"] = S.rejects(nested)
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(_batch_path(out_dir, name, batch_id))


def run_statement_export(spark: SparkSession, source_dir: str, schema: StructType, out_dir: str, checkpoint_dir: str, files_per_batch: int = 1) -> None:
    """Flatten arriving export lines into the five statement tables and rejects."""
    _run(_stream(spark, source_dir, schema, files_per_batch), lambda batch, i: _write_statements(batch, out_dir, i), checkpoint_dir)


def statement_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rows per written table of ``run_statement_export``."""
    parts = []
    for name in (*TABLE_NAMES, "rejects"):
        df = spark.read.parquet(os.path.join(out_dir, name)).agg(F.count(F.lit(1)).alias("row_count"))
        parts.append(df.select(F.lit(name).alias("table_name"), "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_line_dedupe(spark: SparkSession, source_dir: str, schema: StructType, out_dir: str, checkpoint_dir: str, files_per_batch: int = 1) -> None:
    """Flatten only the first copy of each line text, and keep what is known of its copies.

    Each batch writes one row per distinct text to its partition of
    ``copies``, which later batches look texts up in; texts are compared by
    SHA-256 digest, so the lines themselves are never read again.  The first
    copies go on to the statement tables of ``run_statement_export``.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        order = F.struct("received_at", "line_id")
        digest = F.coalesce(F.sha2("line", 256), F.lit(""))
        own = batch.groupBy(digest.alias("line_sha")).agg(
            F.min_by("line_id", order).alias("line_id"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
            F.count(F.lit(1)).alias("copies"),
        )
        own.write.mode("overwrite").parquet(_batch_path(out_dir, "copies", batch_id))
        copies = spark.read.parquet(os.path.join(out_dir, "copies"))
        earlier = copies.where(F.col("batch") < batch_id).select("line_sha")
        new = copies.where(F.col("batch") == batch_id).join(earlier, "line_sha", "left_anti").select("line_sha", "line_id")
        first = batch.withColumn("line_sha", digest).join(new, ["line_sha", "line_id"], "left_semi").dropDuplicates(["line_sha"])
        _write_statements(first.select(batch.columns), out_dir, batch_id)

    _run(_stream(spark, source_dir, schema, files_per_batch), handle, checkpoint_dir)


def line_copies(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per distinct line text of ``run_line_dedupe``: its first copy, when copies came, and how many."""
    return (
        spark.read.parquet(os.path.join(out_dir, "copies"))
        .groupBy("line_sha").agg(
            F.min_by("line_id", F.struct("first_received", "line_id")).alias("line_id"),
            F.min("first_received").alias("first_received"),
            F.max("last_received").alias("last_received"),
            F.sum("copies").cast("int").alias("copies"),
        )
        .drop("line_sha")
    )


def run_daily_arrivals(spark: SparkSession, source_dir: str, schema: StructType, out_dir: str, checkpoint_dir: str, files_per_batch: int = 1) -> None:
    """Count accepted orders per creation day as lines (late ones included) arrive.

    Each batch writes its counts per day and order to its own partition;
    ``daily_arrivals`` adds them up, so a late line changes its old day.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Written before filtering: a filter on the verdict would repeat the parse it comes from.
        judged = S.nest_orders(batch).select("order_no", "created_time", "received_at", F.col("reject").isNull().alias("accepted"))
        judged_path = _batch_path(out_dir, "_judged", batch_id)
        judged.write.mode("overwrite").parquet(judged_path)
        day_text = F.substring("created_time", 1, 10)
        day = F.when(day_text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(day_text, "yyyy-MM-dd"))
        accepted = batch.sparkSession.read.parquet(judged_path).where("accepted").withColumn("day", day).where("day is not null")
        late = F.to_date("received_at") > F.date_add("day", 1)
        counts = accepted.groupBy("day", "order_no").agg(F.count(F.lit(1)).alias("lines"), F.count_if(late).alias("late_lines"))
        counts.write.mode("overwrite").parquet(_batch_path(out_dir, "order_days", batch_id))

    _run(_stream(spark, source_dir, schema, files_per_batch), handle, checkpoint_dir)


def daily_arrivals(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per creation day, the accepted ``lines``, distinct ``orders`` and ``late_lines`` that ``run_daily_arrivals`` has counted."""
    orders = spark.read.parquet(os.path.join(out_dir, "order_days")).groupBy("day", "order_no").agg(F.sum("lines").alias("lines"), F.sum("late_lines").alias("late_lines"))
    return orders.groupBy("day").agg(F.sum("lines").alias("lines"), F.count("*").alias("orders"), F.sum("late_lines").alias("late_lines"))


def run_card_file_bills(spark: SparkSession, source_dir: str, schema: StructType, out_dir: str, checkpoint_dir: str, files_per_batch: int = 1) -> None:
    """Append the bill rows of arriving card documents; route unusable bodies to ``rejects``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        docs = CD.parsed_documents(batch).persist()
        CD.bill_rows(CD.card_rows(docs)).write.mode("overwrite").parquet(_batch_path(out_dir, "bills", batch_id))
        CD.corrupt_documents(docs).write.mode("overwrite").parquet(_batch_path(out_dir, "rejects", batch_id))
        docs.unpersist()

    _run(_stream(spark, source_dir, schema, files_per_batch), handle, checkpoint_dir)
