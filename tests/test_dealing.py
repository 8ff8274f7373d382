"""How many tasks share the rows of the cleaning chain and of the steps after it."""

import pytest
from pyspark.sql import functions as F

from motionframe.operators import dealing, smoothing
from motionframe.operators.smoothing import smooth_lowess
from motionframe.plans.cleaning import segmented_rows
from motionframe.schema import RAW_FIELDS


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(dealing, "TASK_ROWS", 500)
    monkeypatch.setattr(smoothing, "TASK_ROWS", 500)


def recorded(spark, rows=20_000):
    """Made-up recordings of 200 rows, one a second."""
    row = spark.range(rows).select(
        F.format_string("walk %04d.csv", F.expr("id div 200")).alias("recording"), F.lit(1).alias("file_modified"), F.expr("id % 200").alias("seq")
    )
    return row.select("*", *[F.col("seq").cast("double").alias(c) for c in RAW_FIELDS]).withColumn("Speed", F.lit(1.0))


def largest_task(df):
    sizes = [r["count"] for r in df.groupBy(F.spark_partition_id()).count().collect()]
    return sum(sizes), max(sizes)


def test_segments_are_scanned_in_tasks_of_bounded_size(spark, small_tasks):
    rows, most = largest_task(segmented_rows(recorded(spark)))
    assert rows == 20_000 and most <= 2000


def test_segments_are_smoothed_in_tasks_of_bounded_size(spark, small_tasks):
    rows = recorded(spark).withColumn("segment", F.lit(0).cast("long"))
    rows, most = largest_task(smooth_lowess(rows, ["ax"], span_rows=5, iterations=0))
    assert rows == 20_000 and most <= 2000
