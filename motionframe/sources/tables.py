"""Access to the stored input tables (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Read table ``name`` from the folder ``tables`` (``<tables>/<name>.parquet``)."""
    return spark.read.parquet(f"{tables.rstrip('/')}/{name}.parquet")


def sensor_samples(spark: SparkSession, tables: str) -> DataFrame:
    return table(spark, tables, "sensor_samples")


def session_samples(spark: SparkSession, tables: str) -> DataFrame:
    return table(spark, tables, "session_samples")


def labelled_samples(spark: SparkSession, tables: str) -> DataFrame:
    return table(spark, tables, "labelled_samples")


def window_features(spark: SparkSession, tables: str) -> DataFrame:
    return table(spark, tables, "window_features")


def activity_codes(spark: SparkSession, tables: str) -> DataFrame:
    return table(spark, tables, "activity_codes")
