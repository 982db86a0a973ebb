"""Reading tables: small inputs are dealt over the cores, whatever splits Spark plans for them."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from unravel.sources.tables import spread
from unravel.streaming import exports as streams


@pytest.fixture()
def one_row_group(spark, scratch):
    """A folder with one file, which has a single row group but more splits than the session has cores."""
    path = os.path.join(scratch, "lines")
    # The lines are made up for the test.
    line = F.format_string("o%d\tu\t2024-01-0%d 10:00:00\t\tPASS\t[]", "id", F.col("id") % 9 + 1)
    lines = spark.range(4000).select(F.col("id").alias("line_id"), F.timestamp_seconds(F.lit(1704100000) + F.col("id")).alias("received_at"), line.alias("line"))
    lines.coalesce(1).write.parquet(path)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4000")
    yield path
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_the_rows_of_one_row_group_are_dealt(spark, one_row_group):
    lines = spark.read.parquet(one_row_group)
    assert 4 <= lines.rdd.getNumPartitions() < 32
    assert lines.select(F.spark_partition_id()).distinct().count() == 1
    dealt = spread(lines)
    assert dealt.select(F.spark_partition_id()).distinct().count() >= 4
    assert sorted(dealt.collect()) == sorted(lines.collect())


def test_a_batch_of_one_file_is_parsed_by_several_tasks(spark, one_row_group, scratch):
    out = os.path.join(scratch, "out")
    streams.run_daily_arrivals(spark, one_row_group, spark.read.parquet(one_row_group).schema, out, os.path.join(scratch, "checkpoint"))
    judged = spark.read.parquet(os.path.join(out, "_judged"))
    assert judged.select("_metadata.file_path").distinct().count() >= 4
    assert {r.lines for r in streams.daily_arrivals(spark, out).collect()} == {444, 445}
